"""Raw layer (ods): each raw source loaded by arrival day into a day-partitioned table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import run_folder
from tidewater.sources.files import replace_partition
from tidewater.sources.tables import ARRIVAL_COLUMN, SCHEMAS, read_table

ODS_DAY = "2026-03-15"


def arrived_on(df: DataFrame, arrival: str, day: str) -> DataFrame:
    """Rows as delivered (no deduplication, no cleaning) whose arrival time falls on UTC ``day``.

    The day is a half-open timestamp range, which Parquet scans push down to skip row
    groups outside it.
    """
    start = dt.datetime.fromisoformat(day).replace(tzinfo=dt.timezone.utc)
    end = start + dt.timedelta(days=1)
    lo, hi = F.lit(start).cast("timestamp"), F.lit(end).cast("timestamp")
    return df.where((F.col(arrival) >= lo) & (F.col(arrival) < hi)).withColumn("dt", F.to_date(F.lit(day)))


def load_raw_day(spark: SparkSession, base: str, ods_root: str, name: str, day: str) -> str:
    """Load one arrival day of raw source ``name`` into ``{ods_root}/{name}``, replacing only
    the partition ``dt = day``; rerunning the load for a day rewrites the same partition."""
    dt.date.fromisoformat(day)
    src = read_table(spark, base, name)
    target = f"{ods_root}/{name}"
    replace_partition(arrived_on(src, ARRIVAL_COLUMN[name], day), target, "dt", day)
    return target


def load_all_raw_day(spark: SparkSession, base: str, ods_root: str, day: str) -> dict[str, str]:
    """Load one arrival day of every raw change and event source, each by its arrival time."""
    return {name: load_raw_day(spark, base, ods_root, name, day) for name in ARRIVAL_COLUMN}


def read_raw(spark: SparkSession, ods_root: str, name: str) -> DataFrame:
    """The day-partitioned raw table of ``name`` under its declared schema plus ``dt``."""
    return spark.read.schema(SCHEMAS[name] + ", dt DATE").parquet(f"{ods_root}/{name}")


def ods_log_daily_load(spark: SparkSession, base: str, day: str = ODS_DAY) -> DataFrame:
    """Load the app log's arrival day ``day`` into a fresh raw table and return that partition."""
    root = run_folder(spark, "ods")
    load_raw_day(spark, base, root, "app_log", day)
    return read_raw(spark, root, "app_log").where(F.col("dt") == F.to_date(F.lit(day)))


ODS_LOG_DAILY_LOAD_SQL = """
SELECT *, DATE '2026-03-15' AS dt FROM app_log
WHERE CAST(timezone('UTC', recv_ts) AS DATE) = DATE '2026-03-15'
"""
