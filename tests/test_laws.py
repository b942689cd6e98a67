"""Laws of the jobs that write: idempotent reruns, partitions left untouched, no lost rows,
and resumption of the daily run after a failure."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from tidewater.plans import daily_run, ods, quality
from tidewater.sources.tables import read_table


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_raw_load_replaces_only_its_day(spark, sf0001):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    ods.load_raw_day(spark, sf0001, root, "app_log", "2026-03-15")
    first = _rows(ods.read_raw(spark, root, "app_log").where(F.col("dt") == "2026-03-15"))
    ods.load_raw_day(spark, sf0001, root, "app_log", "2026-03-16")
    ods.load_raw_day(spark, sf0001, root, "app_log", "2026-03-15")
    again = ods.read_raw(spark, root, "app_log")
    assert _rows(again.where(F.col("dt") == "2026-03-15")) == first
    assert again.where(F.col("dt") == "2026-03-16").count() > 0
    raw = read_table(spark, sf0001, "app_log")
    want = raw.where(F.to_date(F.col("recv_ts")).isin("2026-03-15", "2026-03-16")).count()
    assert again.count() == want


def test_every_arrival_day_together_gives_the_whole_log(spark, sf0001):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    raw = read_table(spark, sf0001, "app_log")
    days = [r[0].isoformat() for r in raw.select(F.to_date("recv_ts")).distinct().collect()]
    for d in days:
        ods.load_raw_day(spark, sf0001, root, "app_log", d)
    assert _rows(ods.read_raw(spark, root, "app_log").drop("dt")) == _rows(raw)


def test_validation_keeps_every_row(spark, sf001):
    out = quality.validate_order_changes(spark, sf001)
    assert out.count() == read_table(spark, sf001, "order_binlog").count()
    assert out.where(F.col("valid") != (F.size("failed_rules") == 0)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_format_roundtrip_is_lossless(spark, folder):
    base = os.path.join(data_root(), folder)
    if not os.path.isdir(base):
        pytest.skip("sample not present")
    got = {r["format"]: (r["rows"], r["mismatched"]) for r in quality.file_format_roundtrip(spark, base).collect()}
    n = read_table(spark, base, "order_binlog").count()
    assert got == {f: (n, 0) for f in ("parquet", "orc", "csv", "json")}


def test_snapshot_merge_equals_latest_over_whole_log(spark, sf001):
    a = quality.snapshot_merge(spark, read_table(spark, sf001, "order_binlog"), "2026-03-16",
                               tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    b = quality.snapshot_merge(spark, read_table(spark, sf001, "order_binlog"), "2026-03-01",
                               tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    assert _rows(a) == _rows(b)


def test_daily_run_resumes_after_failure(spark, sf0001):
    wh = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with pytest.raises(daily_run.StepFailed):
        daily_run.run_day(spark, sf0001, wh, "2026-03-15", stop_before="build_summary")
    resumed = _rows(daily_run.run_day(spark, sf0001, wh, "2026-03-15"))
    clean = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    straight = _rows(daily_run.run_day(spark, sf0001, clean, "2026-03-15"))
    assert resumed == straight and len(resumed) == 1
    for part in ("dws/user_day", "dwd/order_detail", "ods/app_log"):
        assert _rows(spark.read.parquet(f"{wh}/{part}")) == _rows(spark.read.parquet(f"{clean}/{part}"))
    daily_run.run_day(spark, sf0001, wh, "2026-03-16")
    assert _rows(spark.read.parquet(f"{wh}/dws/user_day").where(F.col("day") == "2026-03-15")) == \
        _rows(spark.read.parquet(f"{clean}/dws/user_day").where(F.col("day") == "2026-03-15"))


def test_daily_run_refreshes_a_finished_day(spark, sf0001):
    """Half of the log arrives after the day's first run has finished."""
    base, late, fresh = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(3))
    for file in os.listdir(sf0001):
        if file != "app_log.parquet":
            os.symlink(f"{sf0001}/{file}", f"{base}/{file}")
    log = pq.read_table(f"{sf0001}/app_log.parquet")
    pq.write_table(log.slice(0, log.num_rows // 2), f"{base}/app_log.parquet")
    before = _rows(daily_run.run_day(spark, base, late, "2026-03-15"))
    pq.write_table(log, f"{base}/app_log.parquet")
    spark.catalog.refreshByPath(base)
    after = _rows(daily_run.run_day(spark, base, late, "2026-03-15"))
    assert after == _rows(daily_run.run_day(spark, base, fresh, "2026-03-15")) != before
    for part in ("dws/user_day", "dws/sku_day", "dwd/log_split", "ads/daily_kpi"):
        assert _rows(spark.read.parquet(f"{late}/{part}")) == _rows(spark.read.parquet(f"{fresh}/{part}"))
