"""Near-duplicate documents by SimHash and covering locality-sensitive hashing.

A document's fingerprint has a bit set where more than half of its word shingles' hashes have
it. Documents are linked where their fingerprints differ in at most ``radius`` bits, and a
component is all that such links reach.

Every fingerprint enters 2^(radius+1) - 1 tables, each keyed by the fingerprint under one bit
mask. The masks follow from a code: bit i owns a nonzero vector of radius+1 bits, and the
table of vector v masks the bits whose vectors have odd overlap with v. Any ``radius``
vectors leave some v without odd overlap to all of them, so two fingerprints within the
radius have equal keys in some table: no link is missed, whatever the data.

Only distinct fingerprints enter the tables, so a group of exact copies of any size counts as
one row, and a table's bucket yields a spanning forest of its links, never all pairs.

Null and empty texts have no shingles and fingerprint zero, and are linked like any others.
Rows that repeat a doc_id each get their row; an empty table gives an empty result; further
columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.components import connected_components
from tidewater.session import checkpoint_root

BITS = 64
SEED = 42
SHINGLE_WORDS = 4
RADIUS = 4


def text_fingerprint(text: bytes, shingle_words: int) -> int:
    """Fingerprint of UTF-8 text as a signed integer; only A-Z are lower-cased."""
    words = text.lower().split()
    if not words:
        return 0
    joined = np.frombuffer(line := b" ".join(words), np.uint8)
    gaps = np.flatnonzero(joined == 32)
    starts = np.concatenate(([0], gaps + 1))
    ends = np.concatenate((gaps, [len(line)]))
    span = min(shingle_words, len(words)) - 1
    pairs = zip(starts[:len(starts) - span].tolist(), ends[span:].tolist())
    hashes = np.fromiter((xxhash.xxh64_intdigest(line[a:b], SEED) for a, b in pairs), "<u8", len(words) - span)
    votes = sum(np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
                for part in np.array_split(hashes, len(hashes) // 65536 + 1))
    return int(np.packbits(votes * 2 > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    @F.arrow_udf("bigint")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array((text_fingerprint(t.as_py() or b"", shingle_words) for t in texts), pa.int64())

    return fingerprints(text.cast("binary"))


def covering_masks(radius: int) -> list[int]:
    """One bit mask per table, as signed integers."""
    vectors = [i % (2 ** (radius + 1) - 1) + 1 for i in range(BITS)]
    masks = (sum(1 << i for i, own in enumerate(vectors) if (own & v).bit_count() % 2) for v in range(1, 2 ** (radius + 1)))
    return [mask - (1 << BITS if mask >> (BITS - 1) else 0) for mask in masks]


def forest(members: np.ndarray, radius: int) -> Iterator[tuple[int, int]]:
    """Links that connect whatever chains of fingerprints within the radius connect."""
    rest = members
    while len(rest):
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            here = reached.pop()
            near = np.bitwise_count((rest ^ here).view(np.uint64)) <= radius
            if near.any():
                reached.extend(rest[near])
                yield from ((int(here), int(x)) for x in rest[near])
                rest = rest[~near]


def fingerprint_links(fingerprints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links (a, b) that connect all distinct values of ``fingerprint`` within the radius."""
    tables = F.array(*[F.struct(F.lit(i).alias("table"), F.col("fingerprint").bitwiseAND(F.lit(mask)).alias("key"))
                       for i, mask in enumerate(covering_masks(radius))])
    keyed = (fingerprints.select("fingerprint", F.explode(tables).alias("t"))
             .select("fingerprint", F.xxhash64("t.table", "t.key").alias("bucket")))

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = [(b.column(0).to_numpy(), b.column(1).to_numpy()) for b in batches]
        if not columns:
            return
        prints, buckets = (np.concatenate(c) for c in zip(*columns))
        order = np.argsort(buckets, kind="stable")
        prints, buckets = prints[order], buckets[order]
        edges = np.flatnonzero(np.diff(buckets)) + 1
        starts, ends = np.concatenate(([0], edges)), np.concatenate((edges, [len(buckets)]))
        shared = ends - starts > 1
        links = [link for a, b in zip(starts[shared], ends[shared]) for link in forest(prints[a:b], radius)]
        yield pa.record_batch([pa.array([x[i] for x in links], pa.int64()) for i in (0, 1)], names=["a", "b"])

    return keyed.repartition("bucket").mapInArrow(linked, "a bigint, b bigint")


def with_components(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """The rows with ``fingerprint``, ``component`` and ``component_id`` in place of the text.

    Every component has its own value of ``component``; ``component_id`` is its smallest doc_id,
    which components share if rows with different texts share a doc_id.
    """
    checkpoint_root(docs.sparkSession)
    prints = docs.withColumn("fingerprint", fingerprint(F.col("text"), shingle_words)).drop("text").checkpoint()
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    linked = connected_components(fingerprint_links(distinct.select("fingerprint"), radius), "a", "b")
    grouped = distinct.join(linked.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    named = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    components = grouped.join(named, "component").select("fingerprint", "component", "component_id")
    return prints.join(components, "fingerprint")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """(doc_id, fingerprint, component_id) per row, component_id being the component's smallest doc_id."""
    return with_components(docs.select("doc_id", "text"), shingle_words, radius).select("doc_id", "fingerprint", "component_id")


def document_near_duplicates(spark: SparkSession, base_path: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    found = near_duplicates(spark.read.parquet(f"{base_path}/documents.parquet"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
