"""Comparisons of two versions of a table: loads as bags of rows, and large snapshots by digests."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Keys per range of a stored snapshot, and ranges per folder.
RANGE_KEYS = 1 << 10
FOLDER_RANGES = 1 << 10


def load_diff(first: DataFrame, second: DataFrame) -> DataFrame:
    """Every distinct row that two loads of a table do not hold equally often, with its copies in each.

    NULLs are equal. Copies are added up before the shuffle, so a row repeated without end costs
    one row per task.
    """
    copies = [F.sum(F.col(c)).alias(c) for c in ("first_copies", "second_copies")]
    both = first.withColumns({"first_copies": F.lit(1), "second_copies": F.lit(0)}).unionByName(
        second.withColumns({"first_copies": F.lit(0), "second_copies": F.lit(1)}))
    return both.groupBy(*first.columns).agg(*copies).where("first_copies <> second_copies")


def row_digests(columns: Sequence[str]) -> list[Column]:
    """Two sums of different hashes of all rows, exact whatever their order."""
    return [F.sum(F.xxhash64(F.lit(salt), *columns, *[F.col(c).isNull() for c in columns]).cast("decimal(20,0)")).alias(f"digest_{salt}")
            for salt in (0, 1)]


def store_snapshot(snapshot: DataFrame, path: str, key: str, columns: Sequence[str], range_keys: int = RANGE_KEYS,
                   folder_ranges: int = FOLDER_RANGES) -> None:
    """Store rows in folders of neighbouring keys, with a digest of ``columns`` per range of keys.

    Snapshots can be compared if they were stored with ranges and folders of the same size.
    """
    place = F.floor(F.col(key) / range_keys)
    rows = snapshot.withColumns({"key_range": place, "folder": F.floor(place / folder_ranges)})
    rows.repartition("folder").sortWithinPartitions(key).write.partitionBy("folder").parquet(f"{path}/rows")
    stored = snapshot.sparkSession.read.schema(rows.schema).parquet(f"{path}/rows")
    stored.groupBy("folder", "key_range").agg(F.count("*").alias("n"), *row_digests([key, *columns])).write.parquet(f"{path}/digests")


def differing_ranges(spark: SparkSession, before: str, after: str) -> DataFrame:
    """(folder, key_range) of the ranges whose digests differ, or that only one snapshot has."""
    sides = [spark.read.parquet(f"{path}/digests") for path in (before, after)]
    return sides[0].unionByName(sides[1]).groupBy(*sides[0].columns).count().where("count = 1").select("folder", "key_range").distinct()


def snapshot_diff(spark: SparkSession, before: str, after: str, key: str, columns: Sequence[str], status: str) -> DataFrame:
    """Keys added, removed or changed between two stored snapshots, each key once in either.

    Digests are compared first. Folders without a difference are not read, and of the others only
    differing ranges reach the join.
    """
    ranges = differing_ranges(spark, before, after).persist()
    folders = [row.folder for row in ranges.select("folder").distinct().collect()]

    def rows(path: str, side: str) -> DataFrame:
        read = spark.read.parquet(f"{path}/rows").where(F.col("folder").isin(folders)).join(ranges, ["folder", "key_range"], "left_semi")
        return read.select(key, F.struct(*columns).alias(side))

    both = rows(before, "b").join(rows(after, "a"), key, "full")
    differing = F.filter(F.array(*[F.when(~F.col(f"b.{c}").eqNullSafe(F.col(f"a.{c}")), F.lit(c)) for c in columns]), lambda c: c.isNotNull())
    change = F.when(F.col("b").isNull(), "added").when(F.col("a").isNull(), "removed").otherwise("changed")
    changed = F.when(change == "changed", differing).otherwise(F.array().cast("array<string>"))
    return both.select(key, change.alias("change"), changed.alias("changed_columns"), F.col(f"b.{status}").alias("status_before"),
                       F.col(f"a.{status}").alias("status_after")).where("change <> 'changed' or size(changed_columns) > 0")
