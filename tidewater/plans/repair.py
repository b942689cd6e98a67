"""Repair between the real-time and offline sides: reconcile daily counts, backfill the
disagreeing days from raw log, and serve a merged view."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.columns import MICROS_PER_DAY, event_kind, utc_day
from tidewater.plans.common import log_once
from tidewater.session import run_folder
from tidewater.sources.files import replace_partition, write_partitions
from tidewater.sources.tables import ShopTables

COUNT_SCHEMA = "event_type STRING, events BIGINT, day DATE"


def _messages(app_log: DataFrame) -> DataFrame:
    log = log_once(app_log, "ts", "event_type").where(F.col("ts").isNotNull())
    return log.select(utc_day("ts").alias("day"), event_kind("event_type").alias("event_type"), "recv_ts", "ts")


def offline_counts(app_log: DataFrame) -> DataFrame:
    """Complete daily event counts per event type, over every row however late."""
    return _messages(app_log).groupBy("day", "event_type").agg(F.count(F.lit(1)).alias("events"))


def realtime_counts(app_log: DataFrame, wait_seconds: int = 3600) -> DataFrame:
    """Daily counts as the real-time side saw them: it stops waiting ``wait_seconds`` after
    each day ends, so rows received later are missing."""
    m = _messages(app_log)
    cutoff = (F.unix_date("day").cast("long") + 1) * MICROS_PER_DAY + wait_seconds * 1_000_000
    return (m.where(F.unix_micros("recv_ts") < cutoff)
            .groupBy("day", "event_type").agg(F.count(F.lit(1)).alias("events")))


def reconcile(offline: DataFrame, realtime: DataFrame, keys=("day", "event_type")) -> DataFrame:
    """Label each key equal, different, only_offline or only_realtime (NULL keys match)."""
    o = offline.select(*[F.col(k).alias(f"o_{k}") for k in keys], F.col("events").alias("offline_events"))
    r = realtime.select(*[F.col(k).alias(f"r_{k}") for k in keys], F.col("events").alias("realtime_events"))
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(f"o_{k}").eqNullSafe(F.col(f"r_{k}"))
    j = o.join(r, cond, "full").withColumn("_o", F.col("offline_events").isNotNull()).withColumn(
        "_r", F.col("realtime_events").isNotNull())
    status = (F.when(F.col("_o") & F.col("_r") & (F.col("offline_events") == F.col("realtime_events")), "equal")
              .when(F.col("_o") & F.col("_r"), "different").when(F.col("_o"), "only_offline").otherwise("only_realtime"))
    return j.select(*[F.when(F.col("_o"), F.col(f"o_{k}")).otherwise(F.col(f"r_{k}")).alias(k) for k in keys],
                    "offline_events", "realtime_events", status.alias("status"))


def reconcile_daily_traffic(spark: SparkSession, base: str) -> DataFrame:
    app_log = ShopTables(spark, base).app_log
    return reconcile(offline_counts(app_log), realtime_counts(app_log))


RECONCILE_DAILY_TRAFFIC_SQL = """
WITH log AS (SELECT CAST(timezone('UTC', ts) AS DATE) AS day, lower(trim(event_type)) AS event_type, recv_ts
             FROM (SELECT * FROM app_log QUALIFY row_number() OVER (PARTITION BY log_id ORDER BY recv_ts) = 1)
             WHERE ts IS NOT NULL),
o AS (SELECT day, event_type, COUNT(*) AS n FROM log GROUP BY 1, 2),
r AS (SELECT day, event_type, COUNT(*) AS n FROM log
      WHERE recv_ts < CAST(day AS TIMESTAMP) AT TIME ZONE 'UTC' + INTERVAL 25 HOUR GROUP BY 1, 2)
SELECT COALESCE(o.day, r.day) AS day, CASE WHEN o.n IS NOT NULL THEN o.event_type ELSE r.event_type END AS event_type,
       o.n AS offline_events, r.n AS realtime_events,
       CASE WHEN o.n IS NOT NULL AND r.n IS NOT NULL AND o.n = r.n THEN 'equal'
            WHEN o.n IS NOT NULL AND r.n IS NOT NULL THEN 'different'
            WHEN o.n IS NOT NULL THEN 'only_offline' ELSE 'only_realtime' END AS status
FROM o FULL JOIN r ON o.day = r.day AND o.event_type IS NOT DISTINCT FROM r.event_type
"""


def backfill_days(spark: SparkSession, app_log: DataFrame, stored_path: str) -> list:
    """Recompute from raw log every day of the stored per-day counts that disagrees with the
    offline counts, replacing only those day partitions (emptying a day that has no rows).
    Returns the days rewritten; a second run finds none."""
    stored = spark.read.schema(COUNT_SCHEMA).parquet(stored_path)
    offline = offline_counts(app_log)
    bad = reconcile(offline, stored).where(F.col("status") != "equal").select("day").distinct()
    days = sorted(r["day"] for r in bad.collect())
    if not days:
        return []
    # The days are a short list of dates; the rewrite reads raw log only, never the table it replaces.
    fresh = offline.where(F.col("day").isin(days))
    present = {r["day"] for r in fresh.select("day").distinct().collect()}
    if present:
        write_partitions(fresh.select("event_type", "events", "day"), stored_path, ["day"])
    for d in days:
        if d not in present:
            replace_partition(spark.createDataFrame([], COUNT_SCHEMA), stored_path, "day", d.isoformat())
    return days


def backfill_traffic_days(spark: SparkSession, base: str) -> DataFrame:
    """Store the real-time daily counts by day, backfill the disagreeing days twice (the
    second run must change nothing) and return the stored result."""
    app_log = ShopTables(spark, base).app_log
    path = run_folder(spark, "backfill_traffic_days")
    realtime_counts(app_log).select("event_type", "events", "day").write.partitionBy("day").parquet(path)
    backfill_days(spark, app_log, path)
    again = backfill_days(spark, app_log, path)
    if again:
        raise RuntimeError(f"backfill is not idempotent: {again}")
    return spark.read.schema(COUNT_SCHEMA).parquet(path).select("day", "event_type", "events")


BACKFILL_TRAFFIC_DAYS_SQL = """
SELECT CAST(timezone('UTC', ts) AS DATE) AS day, lower(trim(event_type)) AS event_type, COUNT(*) AS events
FROM (SELECT * FROM app_log QUALIFY row_number() OVER (PARTITION BY log_id ORDER BY recv_ts) = 1)
WHERE ts IS NOT NULL GROUP BY 1, 2
"""


def merged_view(offline: DataFrame, realtime: DataFrame, cutoff: str) -> DataFrame:
    """Offline rows before ``cutoff`` and real-time rows from it on, labelled by source."""
    cut = F.to_date(F.lit(cutoff))
    return (offline.where(F.col("day") < cut).withColumn("source", F.lit("offline"))
            .unionByName(realtime.where(F.col("day") >= cut).withColumn("source", F.lit("realtime"))))


def merged_traffic_view(spark: SparkSession, base: str, cutoff: str = "2026-03-16") -> DataFrame:
    app_log = ShopTables(spark, base).app_log
    return merged_view(offline_counts(app_log), realtime_counts(app_log), cutoff).select(
        "day", "event_type", "events", "source")


MERGED_TRAFFIC_VIEW_SQL = """
WITH log AS (SELECT CAST(timezone('UTC', ts) AS DATE) AS day, lower(trim(event_type)) AS event_type, recv_ts
             FROM (SELECT * FROM app_log QUALIFY row_number() OVER (PARTITION BY log_id ORDER BY recv_ts) = 1)
             WHERE ts IS NOT NULL)
SELECT day, event_type, COUNT(*) AS events, 'offline' AS source FROM log
WHERE day < DATE '2026-03-16' GROUP BY 1, 2
UNION ALL
SELECT day, event_type, COUNT(*), 'realtime' FROM log
WHERE day >= DATE '2026-03-16' AND recv_ts < CAST(day AS TIMESTAMP) AT TIME ZONE 'UTC' + INTERVAL 25 HOUR GROUP BY 1, 2
"""
