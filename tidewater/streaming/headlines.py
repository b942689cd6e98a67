"""The real-time run: log, orders and payments land as clean detail while hourly headline figures stay current."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.columns import MICROS_PER_HOUR, event_kind, money_sum, utc_trunc
from tidewater.operators.dedup import first_per_key
from tidewater.session import run_folder
from tidewater.sources.tables import SCHEMAS
from tidewater.streaming.io import BatchTable, run_available, source_stream, split_ddl, touched_groups


def keep_hours(spark: SparkSession, stream: DataFrame, folder: str, source: str, key: str, order: list[str],
               hour_of: str, figures: dict[str, tuple[str, Callable[[], Column]]]) -> DataFrame:
    """Land one stream's detail, one row per ``key``, and its figures per UTC hour of ``hour_of``.

    The row that counts is the first one by ``order`` of all batches. A batch rewrites the hours
    that its rows fall in, or fell in before, and no others; a retried batch rewrites its own folders.
    ``figures`` maps a column to its type and its aggregate.
    """
    detail = BatchTable(spark, f"{folder}/{source}", f"{SCHEMAS[source]}, hour_start TIMESTAMP")
    hours = BatchTable(spark, f"{folder}/{source}_hours",
                       ", ".join(["hour_start TIMESTAMP", *[f"{name} {kind}" for name, (kind, _) in figures.items()]]))
    first = [F.col(c) for c in order]

    def land(df: DataFrame, batch_id: int) -> None:
        detail.write(first_per_key(df.withColumn("hour_start", utc_trunc(hour_of, MICROS_PER_HOUR)), [key], first), batch_id)
        touched = touched_groups(detail.rows(spark, before_batch=batch_id + 1), batch_id, key, "hour_start", first)
        hours.write(touched.where("hour_start is not null").groupBy("hour_start").agg(
            *[figure().alias(name) for name, (_, figure) in figures.items()]), batch_id)

    run_available(stream.writeStream.foreachBatch(land), f"{folder}/{source}_checkpoint")
    return hours.latest(spark, ["hour_start"], [F.col("batch_id").desc()]).drop("batch_id")


def hourly_headlines(spark: SparkSession, log: DataFrame, orders: DataFrame, payments: DataFrame, folder: str) -> DataFrame:
    """Hourly active devices, page views, new orders and payments, whatever the order of arrival.

    Running again with the same ``folder`` takes up all three streams where they stopped.
    """
    copies = ["recv_ts", *[c.split()[0] for c in split_ddl(SCHEMAS["app_log"]) if c.split()[0] not in ("log_id", "recv_ts")]]
    parts = [
        keep_hours(spark, log, folder, "app_log", "log_id", copies, "ts", {
            "active_devices": ("BIGINT", lambda: F.count_distinct("device_id")),
            "page_views": ("BIGINT", lambda: F.count_if(event_kind("event_type") == "page")),
            "messages": ("BIGINT", lambda: F.count("log_id"))}),
        keep_hours(spark, orders, folder, "order_binlog", "order_id", ["seq"], "create_ts", {
            "orders": ("BIGINT", lambda: F.count("order_id")), "gmv": ("DECIMAL(18,2)", lambda: money_sum("total_amount"))}),
        keep_hours(spark, payments.where("status = 'success'"), folder, "payment_log", "order_id", ["pay_ts", "pay_id", "amount"],
                   "pay_ts", {"paid_orders": ("BIGINT", lambda: F.count("order_id")),
                              "paid_amount": ("DECIMAL(18,2)", lambda: money_sum("amount"))}),
    ]
    hours = reduce(lambda a, b: a.join(b, "hour_start", "full"), parts)
    names = ["active_devices", "page_views", "orders", "gmv", "paid_orders", "paid_amount"]
    held = F.coalesce("messages", F.lit(0)) + F.coalesce("orders", F.lit(0)) + F.coalesce("paid_orders", F.lit(0))
    return hours.where(held > 0).select("hour_start", *[F.coalesce(c, F.lit(0).cast(hours.schema[c].dataType)).alias(c) for c in names])


def realtime_run(spark: SparkSession, base: str, max_files: int | None = None) -> DataFrame:
    streams = [source_stream(spark, base, name, max_files) for name in ("app_log", "order_binlog", "payment_log")]
    return hourly_headlines(spark, *streams, run_folder(spark, "realtime_run"))


HOURLY_HEADLINES_SQL = """
WITH l AS (SELECT epoch_us(ts) // 3600000000 AS h, device_id, lower(trim(event_type)) = 'page' AS is_page FROM (
             SELECT * FROM app_log QUALIFY row_number() OVER (PARTITION BY log_id ORDER BY recv_ts) = 1) WHERE ts IS NOT NULL),
o AS (SELECT epoch_us(create_ts) // 3600000000 AS h, CAST(total_amount AS DECIMAL(18,2)) AS a FROM order_binlog
      QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY seq) = 1),
p AS (SELECT epoch_us(pay_ts) // 3600000000 AS h, CAST(amount AS DECIMAL(18,2)) AS a FROM payment_log WHERE status = 'success'
      QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY pay_ts, pay_id, amount) = 1),
a AS (SELECT h, device_id, is_page, NULL AS o, NULL AS oa, NULL AS p, NULL AS pa FROM l
      UNION ALL SELECT h, NULL, NULL, 1, a, NULL, NULL FROM o UNION ALL SELECT h, NULL, NULL, NULL, NULL, 1, a FROM p)
SELECT to_timestamp(h * 3600) AS hour_start, COUNT(DISTINCT device_id) AS active_devices, COUNT(*) FILTER (WHERE is_page) AS page_views,
       COUNT(o) AS orders, CAST(COALESCE(SUM(oa), 0) AS DECIMAL(18,2)) AS gmv, COUNT(p) AS paid_orders,
       CAST(COALESCE(SUM(pa), 0) AS DECIMAL(18,2)) AS paid_amount
FROM a GROUP BY h
"""
