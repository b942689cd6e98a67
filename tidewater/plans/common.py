"""Cleaning rules shared by the shop's jobs: one row per log message, order and payment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.columns import event_kind, utc_day
from tidewater.operators.dedup import first_per_key

# The period covered by the shop's activity reports, as ISO dates (inclusive).
PERIOD_FIRST_DAY = "2026-03-01"
PERIOD_LAST_DAY = "2026-03-30"


def log_once(app_log: DataFrame, *cols: str) -> DataFrame:
    """One row per ``log_id``: the copy received first (smallest ``recv_ts``).

    Only ``log_id``, ``recv_ts`` and ``cols`` are kept, so the scan reads just those columns;
    they also break ties between copies received at the same instant (the long payload by
    its hash), so the result never depends on partitioning.
    """
    keep = ["log_id", "recv_ts", *[c for c in cols if c not in ("log_id", "recv_ts")]]
    order = [F.col("recv_ts")] + [F.xxhash64(c) if c == "props" else F.col(c) for c in keep[2:]]
    return first_per_key(app_log.select(*keep), ["log_id"], order)


def with_kind(df: DataFrame) -> DataFrame:
    """Add ``kind``: the event type trimmed and lower-cased."""
    return df.withColumn("kind", event_kind("event_type"))


def with_day(df: DataFrame, ts: str = "ts", name: str = "day") -> DataFrame:
    return df.withColumn(name, utc_day(ts))


def first_images(order_binlog: DataFrame, *cols: str) -> DataFrame:
    """One row per order: its lowest-``seq`` change, the image the order was created with."""
    keep = ["order_id", "seq", *[c for c in cols if c not in ("order_id", "seq")]]
    return first_per_key(order_binlog.select(*keep), ["order_id"], [F.col("seq")])


def changes_once(binlog: DataFrame) -> DataFrame:
    """A change log with repeated deliveries of one log position removed."""
    return binlog.dropDuplicates(["seq"])


def lines_once(order_detail: DataFrame) -> DataFrame:
    """Order lines with repeated copies of one ``detail_id`` removed."""
    return order_detail.dropDuplicates(["detail_id"])


def payments_once(payment_log: DataFrame, *cols: str) -> DataFrame:
    """One row per payment attempt: retried callbacks collapse to the earliest callback."""
    keep = ["pay_id", "callback_ts", *[c for c in cols if c not in ("pay_id", "callback_ts")]]
    return first_per_key(payment_log.select(*keep), ["pay_id"], [F.col("callback_ts")] + [F.col(c) for c in keep[2:]])


def first_success(payment_log: DataFrame, *cols: str) -> DataFrame:
    """Per order, its first successful payment: earliest ``pay_ts``, then smallest ``pay_id``."""
    keep = ["order_id", "pay_id", "pay_ts", *[c for c in cols if c not in ("order_id", "pay_id", "pay_ts")]]
    ok = payments_once(payment_log.where(F.col("status") == "success"), *keep)
    return first_per_key(ok, ["order_id"], [F.col("pay_ts"), F.col("pay_id")])


def day_spine(spark, first_day: str = PERIOD_FIRST_DAY, last_day: str = PERIOD_LAST_DAY) -> DataFrame:
    """One row per calendar day from ``first_day`` to ``last_day`` (a few hundred rows at most)."""
    return spark.range(1).select(
        F.explode(F.sequence(F.to_date(F.lit(first_day)), F.to_date(F.lit(last_day)))).alias("day"))
