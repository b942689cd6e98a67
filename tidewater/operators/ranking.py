"""Ranking operators: first k per group and quantile scores."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_k(df: DataFrame, by: Sequence[str], order: Sequence[Column], k: int, name: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group under a total ``order``, numbered 1..k in ``name``.

    With an empty ``by`` this is an overall top k, which Spark plans as a take-ordered step
    (each task keeps its own k best rows) rather than a global sort.
    """
    if not by:
        return (df.orderBy(*order).limit(k)
                .withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int")))
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w).cast("int")).where(F.col(name) <= k)


def global_position(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Exact 1-based position of every row under a total ``order``, computed without a
    single-task window.

    Rows are range-partitioned and sorted by ``order``; each partition numbers its rows, and
    a running sum over the (few) partition sizes turns local numbers into global positions.
    The numbered rows are checkpointed so both uses see the same partitioning.
    """
    spark = df.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    numbered = (df.repartitionByRange(parts, *order).sortWithinPartitions(*order)
                .withColumn("_mid", F.monotonically_increasing_id()))
    from tidewater.session import checkpoint_root
    checkpoint_root(spark)
    numbered = numbered.checkpoint(eager=True)
    numbered = numbered.withColumn("_pid", F.shiftright("_mid", 33)).withColumn(
        "_local", F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1)))
    sizes = numbered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.withColumn("_off", F.coalesce(F.sum("_n").over(
        Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))).select("_pid", "_off")
    return (numbered.join(offsets, "_pid")
            .withColumn(name, F.col("_off") + F.col("_local") + 1)
            .drop("_mid", "_pid", "_local", "_off"))


def score_by_position(position: Column, n: Column, buckets: int = 5) -> Column:
    """Score from ``buckets`` for the best positions down to 1: ``buckets - floor(buckets * (pos - 1) / n)``."""
    return (F.lit(buckets) - F.floor(F.lit(buckets) * (position - 1) / n)).cast("int")


def group_position(df: DataFrame, by: Sequence[str], order: Sequence[Column], name: str = "position") -> DataFrame:
    """Exact 1-based position of every row within its group ``by`` under a total ``order``,
    without gathering a group in one task.

    Rows are range-partitioned on (group, order), so a large group spans several
    partitions; each partition numbers its rows, and per (partition, group) the sizes and
    first local numbers, a table of at most partitions + groups rows, turn local numbers
    into positions within the group. The numbered rows are checkpointed so every use sees
    the same partitioning.
    """
    spark = df.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(c) for c in by] + list(order)
    from tidewater.session import checkpoint_root
    checkpoint_root(spark)
    numbered = (df.repartitionByRange(parts, *keys).sortWithinPartitions(*keys)
                .withColumn("_mid", F.monotonically_increasing_id()).checkpoint(eager=True))
    numbered = numbered.withColumn("_pid", F.shiftright("_mid", 33)).withColumn(
        "_local", F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1)))
    pieces = numbered.groupBy("_pid", *by).agg(F.count(F.lit(1)).alias("_n"), F.min("_local").alias("_first"))
    w = Window.partitionBy(*by).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.withColumn("_off", F.coalesce(F.sum("_n").over(w), F.lit(0))).drop("_n")
    cond = F.col("_pid") == F.col("_p_pid")
    for c in by:
        cond = cond & F.col(c).eqNullSafe(F.col(f"_p_{c}"))
    pieces = pieces.select(F.col("_pid").alias("_p_pid"), *[F.col(c).alias(f"_p_{c}") for c in by], "_first", "_off")
    return (numbered.join(pieces, cond)
            .withColumn(name, F.col("_off") + F.col("_local") - F.col("_first") + 1)
            .drop("_mid", "_pid", "_local", "_first", "_off", "_p_pid", *[f"_p_{c}" for c in by]))


def nearest_rank_percentiles(df: DataFrame, by: Sequence[str], value: str, percentiles: dict[str, str]) -> DataFrame:
    """Per group, for each percentile ``p`` (given as exact decimal text, e.g. "0.9"), the
    smallest ``value`` whose 1-based ascending rank r satisfies r >= p * n.

    Ranks come from ``group_position``; the target rank ceil(p * n) is computed in exact
    decimals, and the values are picked with a join, so no group is collected anywhere.
    """
    ranked = group_position(df.select(*by, value), by, [F.col(value).asc()], "_r")
    n = ranked.groupBy(*by).agg(F.count(F.lit(1)).alias("_count"))
    targets = n.select(*by, *[F.ceil(F.lit(p).cast("decimal(10,6)") * F.col("_count")).cast("long").alias(f"_t_{k}")
                              for k, p in percentiles.items()])
    out = targets
    for k in percentiles:
        picked = ranked.select(*[F.col(c).alias(f"_k_{c}") for c in by], F.col("_r").alias(f"_r_{k}"),
                               F.col(value).alias(k))
        cond = F.col(f"_t_{k}") == F.col(f"_r_{k}")
        for c in by:
            cond = cond & F.col(c).eqNullSafe(F.col(f"_k_{c}"))
        out = out.join(picked, cond, "left").drop(*[f"_k_{c}" for c in by], f"_r_{k}")
    return out.select(*by, *percentiles)
