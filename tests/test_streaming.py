"""Streams replayed as several arriving files give their batch form, and a restart or a
second run over the same checkpoint neither loses nor repeats rows."""

import datetime as dt
import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tests.oracle import assert_matches
from tidewater.sources.tables import SCHEMAS, read_table, table_path
from tidewater.streaming import headlines, orders
from tidewater.session import run_folder
from tidewater.sources.tables import ShopTables
from tidewater.streaming.io import read_stream


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _arriving_files(base: str, name: str, order_by: str, parts: int, shuffle: bool = False) -> str:
    """Split a sample table into ``parts`` files in arrival order, with increasing mtimes."""
    table = pq.read_table(table_path(base, name)).sort_by(order_by)
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    n = table.num_rows
    idx = list(range(parts))
    if shuffle:
        idx = idx[::-1]
    for k, i in enumerate(idx):
        chunk = table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        path = os.path.join(folder, f"part-{k:03d}.parquet")
        pq.write_table(chunk, path)
        os.utime(path, (1_000_000 + k, 1_000_000 + k))
    return folder


def test_compaction_keeps_the_resolved_view(spark, sf0001):
    folder = _arriving_files(sf0001, "order_binlog", "seq", 3, shuffle=True)
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    table = orders.upsert_changes(spark, read_stream(spark, folder, SCHEMAS["order_binlog"], max_files=1),
                                  "order_id", out, SCHEMAS["order_binlog"])
    before = _rows(orders.current_rows(spark, table, "order_id", orders.ORDER_COLUMNS))
    winners = table.latest(spark, ["order_id"], [F.col("seq").desc()])
    compacted = table.compact_to(spark, winners, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/compacted")
    assert compacted.rows(spark).count() == winners.count() < table.rows(spark).count()
    assert _rows(orders.current_rows(spark, compacted, "order_id", orders.ORDER_COLUMNS)) == before


@pytest.fixture(scope="module")
def arrived_in_six(spark, sf001):
    """Created orders and successful payments, landed from six batches in arrival order."""
    out = run_folder(spark, "six_batches")
    binlog = read_stream(spark, _arriving_files(sf001, "order_binlog", "op_ts", 6, shuffle=True), SCHEMAS["order_binlog"], 1)
    payments = read_stream(spark, _arriving_files(sf001, "payment_log", "callback_ts", 6), SCHEMAS["payment_log"], 1)
    return orders.created_orders(spark, binlog, out), orders.successful_payments(spark, payments, out)


@pytest.mark.parametrize("job,sql", [
    (lambda created, paid, shop: orders.gmv_minute(created, shop.province_dim), orders.GMV_MINUTE_SQL),
    (lambda created, paid, shop: orders.cumulative_today(created), orders.GMV_CUMULATIVE_TODAY_SQL),
    (lambda created, paid, shop: orders.payment_match(created, paid), orders.PAYMENT_MATCH_SQL),
    (lambda created, paid, shop: orders.payment_timeouts(created, paid), orders.ORDER_TIMEOUT_SQL),
])
def test_order_jobs_are_complete_in_six_batches(spark, sf001, arrived_in_six, job, sql):
    assert_matches(job(*arrived_in_six, ShopTables(spark, sf001)), sf001, sql)


def test_headlines_and_shares_in_reversed_batches(spark, sf0001):
    def stream(name, order_by):
        return read_stream(spark, _arriving_files(sf0001, name, order_by, 3, shuffle=True), SCHEMAS[name], 1)
    payments = stream("payment_log", "callback_ts")
    hours = headlines.hourly_headlines(spark, stream("app_log", "recv_ts"), stream("order_binlog", "op_ts"), payments,
                                       run_folder(spark, "reversed_run"))
    assert_matches(hours, sf0001, headlines.HOURLY_HEADLINES_SQL)
    shares = orders.split_payments(spark, payments, stream("order_detail", "create_ts"), run_folder(spark, "reversed_shares"))
    assert_matches(shares, sf0001, orders.PAYMENT_SPLIT_SQL)


def _replayed(spark, land, rows: list[dict]):
    """What ``land`` makes of made-up log rows, once as one file and once with a file per row."""
    found = []
    for groups in ([rows], [[row] for row in rows]):
        folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        for k, group in enumerate(groups):
            full = [{c.split()[0]: None for c in SCHEMAS["app_log"].split(", ")} | row for row in group]
            target = os.path.join(folder, f"part-{k:03d}.parquet")
            pq.write_table(spark.createDataFrame(full, SCHEMAS["app_log"]).toArrow(), target)
            os.utime(target, (1_000_000 + k, 1_000_000 + k))
        stream = read_stream(spark, folder, SCHEMAS["app_log"], max_files=1)
        found.append(land(spark, stream, tempfile.mkdtemp(prefix="run-", dir="/tmp")))
    return found
