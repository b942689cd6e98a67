"""Approximate nearest neighbours by cosine, through several shifted Hilbert curves.

Every vector gets a place on several curves. Each curve runs through its own random projection
of the unit vectors to a few dimensions, moved by its own shift, so vectors separated by a cell
border of one curve are close on another. A curve is cut into windows of about equal size; a
query is compared with the windows around its own, and the candidates of all curves are merged
and ranked by exact cosine. Vectors of a tight cluster share their places; a hash, another one on
every curve, orders them there, so a cluster of any size fills windows of the usual size.

``reach`` is the share of every curve that a query looks at, the same at every table size.
Clustered vectors need little; vectors without any structure need a large share of every curve
for the same recall, so the default suits those.

Equal vectors enter the curves once, and their smallest ids are put back afterwards. Vectors
that are null, zero, hold null or non-finite components, or differ in length from most others
take no part, neither as query nor as candidate. Fewer candidates than asked for are all
returned, an empty table gives no rows, and further columns are ignored.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.session import checkpoint_root

NEIGHBOURS = 5
CURVES = 8
REACH = 0.3
DIMENSIONS = 6
CELL_BITS = 8
#: Bits below a place on the curve that order the vectors at that place.
TIE_BITS = 15
#: Vectors in a window, and queries compared with it at once.
WINDOW_ROWS = 4096


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Places on a Hilbert curve of points (rows) whose coordinates have ``bits`` bits.

    Works from the highest bit down: each level's orientation follows from the quadrants chosen
    above it, kept by reflecting and exchanging the lower bits of the coordinates.
    """
    x = cells.astype(np.uint64).T.copy()
    for level in range(bits - 1, 0, -1):
        bit, lower = np.uint64(1 << level), np.uint64((1 << level) - 1)
        for axis in x:
            set_here = (axis & bit) != 0
            exchanged = np.where(set_here, np.uint64(0), (x[0] ^ axis) & lower)
            x[0] ^= np.where(set_here, lower, exchanged)
            axis ^= exchanged
    x = np.bitwise_xor.accumulate(x, axis=0)
    flips = np.zeros_like(x[-1])
    for level in range(bits - 1, 0, -1):
        flips ^= np.where(x[-1] & np.uint64(1 << level), np.uint64((1 << level) - 1), np.uint64(0))
    x ^= flips
    key = np.zeros_like(flips)
    for level in range(bits - 1, -1, -1):
        for axis in x:
            key = key << np.uint64(1) | axis >> np.uint64(level) & np.uint64(1)
    return key.astype(np.int64)


def unit_rows(vectors: pd.Series) -> np.ndarray:
    rows = np.stack(vectors.to_numpy()).astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def curve_places(vector: Column, curves: int) -> Column:
    """The vector's keys on all curves."""
    @F.pandas_udf("array<bigint>")
    def places(vectors: pd.Series) -> pd.Series:
        units = unit_rows(vectors)
        random = np.random.default_rng(20)
        keys = []
        for _ in range(curves):
            axes = np.linalg.qr(random.normal(size=(units.shape[1], min(DIMENSIONS, units.shape[1]))))[0]
            spread = units @ axes * math.sqrt(units.shape[1]) / 8 + 0.5 + random.uniform(-0.1, 0.1, axes.shape[1])
            cells = np.clip(spread * (1 << CELL_BITS), 0, (1 << CELL_BITS) - 1)
            keys.append(hilbert_keys(cells, CELL_BITS))
        return pd.Series(list(np.stack(keys, axis=1)))

    return places(vector)


def with_keys(distinct: DataFrame, curves: int) -> DataFrame:
    """The distinct vectors with ``keys``: per curve the place on it, then a hash of vector and curve."""
    def ordered(place: Column, curve: Column) -> Column:
        return F.shiftleft(place, TIE_BITS) + F.pmod(F.xxhash64("embedding", curve), F.lit(1 << TIE_BITS))

    return distinct.withColumn("keys", curve_places(F.col("embedding"), curves)).withColumn("keys", F.transform("keys", ordered))


def in_windows(placed: DataFrame, curves: int, windows: int) -> DataFrame:
    """Every vector once per curve, with the number of its window there."""
    cuts = placed.agg(*[F.percentile_approx(F.element_at("keys", c + 1), [w / windows for w in range(1, windows)], 10 * windows)
                        for c in range(curves)]).first()
    own_windows = F.array(*[F.struct(F.lit(c).alias("curve"), _window(F.element_at("keys", c + 1), cuts[c] or []).alias("window"))
                            for c in range(curves)])
    return placed.select("first_id", "embedding", "asked", F.explode(own_windows).alias("at")).select(
        "first_id", "embedding", "asked", "at.curve", "at.window")


def usable(vectors: DataFrame) -> DataFrame:
    """Vectors with a cosine: finite, not zero and of the most common length."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf))
    kept = vectors.where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)).select("vec_id", "embedding")
    size = kept.agg(F.mode(F.size("embedding"))).first()[0]
    return kept.where(F.size("embedding") == F.lit(size))


def best(k: int):
    """Compare the queries of one window with its vectors and keep each query's ``k`` best."""
    def compare(windows: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if windows.empty or queries.empty:
            return pd.DataFrame({"query": [], "found": [], "score": []})
        ids = windows["first_id"].to_numpy()
        scores = unit_rows(queries["embedding"]) @ unit_rows(windows["embedding"]).T
        order = np.lexsort((np.broadcast_to(ids, scores.shape), -scores), axis=1)[:, :k]
        return pd.DataFrame({"query": np.repeat(queries["first_id"].to_numpy(), order.shape[1]), "found": ids[order].ravel(),
                             "score": np.take_along_axis(scores, order, axis=1).ravel()})

    return compare


def nearest(vectors: DataFrame, is_query: Column, k: int = NEIGHBOURS, curves: int = CURVES, reach: float = REACH) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest others found for every query row."""
    checkpoint_root(vectors.sparkSession)
    rows = usable(vectors).withColumn("asked", is_query)
    distinct = rows.groupBy("embedding").agg(F.min("vec_id").alias("first_id"), F.max("asked").alias("asked"))
    placed = with_keys(distinct, curves).checkpoint()
    n, asked = placed.agg(F.count("*"), F.count_if("asked")).first()
    windows = max(32, math.ceil(n / WINDOW_ROWS))
    groups = math.ceil(asked * reach / WINDOW_ROWS) or 1

    located = in_windows(placed, curves, windows)
    side = min(windows // 2, math.ceil(reach * windows / 2))
    around = F.array_distinct(F.transform(F.sequence(F.lit(-side), F.lit(side)), lambda i: F.pmod(F.col("window") + i, F.lit(windows))))
    queries = located.where("asked").select(
        "first_id", "embedding", "curve", F.pmod(F.xxhash64("first_id"), F.lit(groups)).alias("part"), F.explode(around).alias("window"))
    candidates = located.select("first_id", "embedding", "curve", "window",
                                F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long"))).alias("part"))
    keys = ("curve", "window", "part")
    found = candidates.groupBy(*keys).cogroup(queries.groupBy(*keys)).applyInPandas(
        best(k + 1), "query bigint, found bigint, score double").groupBy("query", "found").agg(F.max("score").alias("score"))
    first = Window.partitionBy("query").orderBy(F.desc("score"), "found")
    found = found.withColumn("place", F.row_number().over(first)).where(F.col("place") <= k + 1)

    # Put equal vectors back: of each, the k + 1 smallest ids can matter.
    copies = rows.withColumn("copy", F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))).where(
        F.col("copy") <= k + 1).join(distinct.select("embedding", "first_id"), "embedding").select(
        F.col("first_id").alias("found"), "vec_id")
    asking = rows.where("asked").join(distinct.select("embedding", "first_id"), "embedding").select(
        F.col("first_id").alias("query"), F.col("vec_id").alias("query_id"))
    ranked = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    per_vector = found.join(copies, "found").withColumn("place", F.row_number().over(ranked)).where(F.col("place") <= k + 1)
    per_query = per_vector.join(asking, "query").where("vec_id <> query_id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("place"))
    return per_query.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)


def _window(key: Column, cuts: list[int]) -> Column:
    """How many cuts lie at or below the key."""
    return F.aggregate(F.lit(cuts).cast("array<bigint>"), F.lit(0), lambda n, cut: n + (cut <= key).cast("int"))


def embedding_neighbours(spark: SparkSession, base_path: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding."""
    return nearest(spark.read.parquet(f"{base_path}/embeddings.parquet"), F.col("vec_id") % 50 == 0)
