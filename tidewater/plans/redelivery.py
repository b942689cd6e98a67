"""Messages that were delivered before, found as each day's log arrives.

Every day leaves a filter: the hashes of its message ids, packed by segment. A new day's filter is
compared with all earlier ones, and only days that share a hash with it are read. A filter can name a
day in vain but never misses one, so the result is exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.columns import utc_day
from tidewater.operators.dedup import first_per_key
from tidewater.session import run_folder
from tidewater.sources.files import replace_partition, write_partitioned
from tidewater.sources.tables import SCHEMAS, ShopTables

#: Bits of an id's hash that tell its segment; its mark is 32 further ones. With 5 million ids a day, one id in 50 million
#: names another day in vain.
SEGMENT_BITS = 16

LOG_COLUMNS = [c.split()[0] for c in SCHEMAS["app_log"].split(", ")]
COMPARED = [c for c in LOG_COLUMNS if c not in ("log_id", "recv_ts")]
FILTER_SCHEMA = "segment INT, marks ARRAY<INT>, day DATE"
AUDIT_SCHEMA = ("log_id BIGINT, device_id STRING, app_version STRING, recv_ts TIMESTAMP, first_recv_ts TIMESTAMP, "
                "changed_columns ARRAY<STRING>, day DATE")


def marked(ids: DataFrame) -> DataFrame:
    """Each ``log_id`` with its segment of a filter and its mark there."""
    code = F.xxhash64("log_id")
    mark = code.bitwiseAND(F.lit((1 << 32) - 1)) - F.lit(1 << 31)
    return ids.select("log_id", F.shiftrightunsigned(code, 64 - SEGMENT_BITS).cast("int").alias("segment"), mark.cast("int").alias("mark"))


def packed(ids: DataFrame) -> DataFrame:
    """The filter of the ids: a row per segment with all its marks."""
    return marked(ids).groupBy("segment").agg(F.collect_set("mark").alias("marks"))


class RedeliveryAudit:
    """A log stored by arrival day under ``log_path``, its filters, and the redeliveries found in it."""

    def __init__(self, spark: SparkSession, log_path: str, folder: str):
        self.spark, self.log_path, self.folder = spark, log_path, folder

    def log(self) -> DataFrame:
        return self.spark.read.schema(f"{SCHEMAS['app_log']}, day DATE").parquet(self.log_path)

    def filters(self) -> DataFrame:
        return self.spark.read.schema(FILTER_SCHEMA).parquet(f"{self.folder}/filters")

    def shared_marks(self, asked: DataFrame, day: str) -> DataFrame:
        """(segment, mark, day) of the marks in the filter ``asked`` that days before ``day`` have as well."""
        earlier = self.filters().where(F.col("day") < F.lit(day).cast("date"))
        both = F.array_intersect("marks", "asked")
        return earlier.join(asked.select("segment", F.col("marks").alias("asked")), "segment").select("segment", F.explode(both).alias("mark"), "day")

    def earlier_days(self, ids: DataFrame, day: str) -> DataFrame:
        """(log_id, day) of the days before ``day`` that may hold one of the ids."""
        return marked(ids).join(self.shared_marks(packed(ids), day), ["segment", "mark"]).select("log_id", "day")

    def add_day(self, day: str, first_day: bool = False) -> None:
        """Find the redeliveries among the rows that arrived on ``day``; doing so again changes nothing.

        What few ids come back is cached before it meets a log, so that Spark knows its size and need not shuffle the log.
        """
        today = F.col("day") == F.lit(day).cast("date")
        rows = self.log().where(today).drop("day")
        ids = rows.groupBy("log_id").count().persist()
        replace_partition(packed(ids).withColumn("day", F.lit(day)), f"{self.folder}/filters", "day", day)
        kept = [ids]
        days = []
        if not first_day:
            asked = self.spark.read.schema("segment INT, marks ARRAY<INT>").parquet(f"{self.folder}/filters/day={day}")
            shared = self.shared_marks(asked, day).persist()
            kept.append(shared)
            days = [row.day for row in shared.select("day").distinct().collect()]
        order: list[Column | str] = ["recv_ts", *COMPARED]
        again = ids.where("count > 1").select("log_id")
        if days:
            found = marked(ids).join(shared, ["segment", "mark"], "left_semi").select("log_id").persist()
            found.count()
            old = self.log().where(F.col("day").isin(days)).drop("day").join(found, "log_id", "left_semi")
            old = first_per_key(old, ["log_id"], order).withColumn("old", F.lit(True)).persist()
            again = again.unionByName(old.select("log_id")).distinct()
            kept += [found, old]
        again = again.persist()
        again.count()
        copies = rows.join(again, "log_id", "left_semi").withColumn("old", F.lit(False))
        if days:
            copies = copies.unionByName(old)
        window = Window.partitionBy("log_id").orderBy(F.desc("old"), *order)
        told = copies.withColumns({"first": F.first(F.struct(*LOG_COLUMNS)).over(window), "place": F.row_number().over(window)})
        changed = F.filter(F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"first.{c}")), F.lit(c)) for c in COMPARED]), lambda c: c.isNotNull())
        result = told.where("place > 1").select("log_id", "device_id", "app_version", "recv_ts", F.col("first.recv_ts").alias("first_recv_ts"),
                                                changed.alias("changed_columns"), F.lit(day).alias("day"))
        replace_partition(result, f"{self.folder}/redeliveries", "day", day)
        for frame in [again, *reversed(kept)]:
            frame.unpersist()

    def redeliveries(self) -> DataFrame:
        return self.spark.read.schema(AUDIT_SCHEMA).parquet(f"{self.folder}/redeliveries").drop("day")


def log_redelivery_audit(spark: SparkSession, base: str) -> DataFrame:
    """Audit the log one arrival day after another."""
    folder = run_folder(spark, "log_redelivery_audit")
    write_partitioned(ShopTables(spark, base).app_log.withColumn("day", utc_day("recv_ts")), f"{folder}/log", ["day"])
    audit = RedeliveryAudit(spark, f"{folder}/log", folder)
    for i, row in enumerate(audit.log().select("day").distinct().orderBy("day").collect()):
        audit.add_day(str(row.day), first_day=i == 0)
    return audit.redeliveries()


LOG_REDELIVERY_AUDIT_SQL = f"""
WITH r AS (SELECT *, row_number() OVER w AS place, first_value(app_log) OVER w AS f FROM app_log
           WINDOW w AS (PARTITION BY log_id ORDER BY recv_ts, {", ".join(f"{c} NULLS FIRST" for c in COMPARED)}))
SELECT log_id, device_id, app_version, recv_ts, f.recv_ts AS first_recv_ts,
       list_filter([{", ".join(f"CASE WHEN {c} IS DISTINCT FROM f.{c} THEN '{c}' END" for c in COMPARED)}], lambda x: x IS NOT NULL) AS changed_columns
FROM r WHERE place > 1
"""
