"""Keeping one row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row of each key under ``order``.

    ``order`` should be a total order within a key (add tie-breaking columns), so that the
    result does not depend on partitioning. Spark turns the ``row_number() = 1`` filter into
    a group limit that also runs before the shuffle, so repeated rows are dropped map-side.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def last_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the last row of each key under ``order`` (the first under the reversed order)."""
    return first_per_key(df, keys, [c.desc_nulls_last() for c in order])
