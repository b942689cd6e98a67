"""Removal of long word sequences that occur more than once, by a compacted De Bruijn graph.

Every window of ``window`` words is an edge between the sequences without its last and without
its first word. Edges seen at two or more places are repeated. A path runs on through repeated
edges as long as neither end branches, that is, as every occurrence goes on (and came) the
same way; so each document's coordinates spell out the compacted paths it walks along.

Documents meet over anchors (see ``passages``): blocks join with the buckets that count their
edges and find the branches. Then every word in a repeated window goes, in all its places.

Words are what ASCII white space separates, unchanged. Null and empty texts have none and
shorter texts have no window, so they stay whole. Repeated rows are further occurrences, and
doc_id plays no part but to spread the rows. An empty table gives an empty result; further columns pass through,
unless they bear the name of a result column.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidewater.llm import passages

WINDOW_WORDS = 35
GRAM_WORDS = 8
RESULT = "n_words bigint, n_removed bigint, kept string, paths array<struct<start:int,edges:int,path:bigint>>"
#: What is known of an edge: occurs again, comes from several edges, goes on to several.
AGAIN, JOINS, FORKS = 1, 2, 4
_EDGE = np.dtype([("edge", "<u8"), ("before", "<u8"), ("after", "<u8"), ("known", "u1")])


class WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value


def summarised(edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One row per distinct edge with all that its rows tell, and each row's place among them."""
    _, first, place, count = np.unique(edges["edge"], return_index=True, return_inverse=True, return_counts=True)
    out = edges[first]
    differs = np.zeros((2, len(out)), bool)
    for side, column in zip(differs, ("before", "after")):
        side[place[edges[column] != out[column][place]]] = True
    known = np.zeros(len(out), np.uint8)
    np.bitwise_or.at(known, place, edges["known"])
    out["known"] = known | (count > 1) * AGAIN | differs[0] * JOINS | differs[1] * FORKS
    return out, place


class Block:
    """A block's words end to end, with the runs of windows that share an anchor."""

    def __init__(self, docs: pa.Table, window: int):
        self.words = [(t.as_py() or b"").split() for t in docs["text"]]
        self.window = window
        self.bounds = np.cumsum([0, *map(len, self.words)])
        value = WordHashes().__getitem__
        self.values = np.fromiter((value(w) for words in self.words for w in words), np.uint64, self.bounds[-1])
        self.runs = passages.anchored_runs(self.values, self.bounds, window, GRAM_WORDS)

    def edges(self, answers: pa.Table, buckets: int):
        """Starts of the windows with repeated anchors, their distinct edges by bucket, each window's place there."""
        runs = passages.repeated_runs(self.runs, answers, buckets)
        starts = passages.run_windows(runs.first, runs.last)
        edges = np.zeros(len(starts), _EDGE)
        edges["edge"] = passages.gram_hashes(self.values, self.window)[starts]
        # A document's end is a way of its own, told from words by the lowest bit.
        around = np.pad(self.values | np.uint64(1), 1)
        inner = np.ones(len(self.values) + 1, bool)
        inner[self.bounds] = False
        edges["before"] = around[starts] * inner[starts]
        edges["after"] = around[starts + self.window + 1] * inner[starts + self.window]
        distinct, place = summarised(edges)
        home = np.zeros(len(distinct), np.int64)
        home[place] = np.repeat(passages.buckets_of(runs.anchor, buckets), runs.last - runs.first + 1)
        order = np.argsort(home, kind="stable")
        ranks = np.empty_like(order)
        ranks[order] = np.arange(len(order))
        return starts, distinct[order], np.searchsorted(home[order], np.arange(buckets + 1)), ranks[place]

    def ask(self, answers: pa.Table, block: int, buckets: int) -> pa.Table:
        _, distinct, cuts, _ = self.edges(answers, buckets)
        filled = np.flatnonzero(np.diff(cuts))
        return passages.messages(block, 1, filled.tolist(), [distinct[cuts[b]:cuts[b + 1]].tobytes() for b in filled])

    def cut(self, answers: pa.Table, buckets: int) -> list[dict]:
        """The result columns of every document."""
        starts, distinct, _, place = self.edges(answers, buckets)
        second = answers.filter(pc.equal(answers["step"], 1)).sort_by("bucket")
        known = np.zeros(len(self.values) + 1, np.uint8)
        known[starts] = np.frombuffer(b"".join(second["data"].to_pylist()), np.uint8)[place]
        names = np.zeros(len(self.values), np.int64)
        names[starts] = distinct["edge"][place].astype(np.int64)
        again = (known & AGAIN).astype(bool)
        gone = passages.covered(again[:-1], self.window)
        begins = again.copy()
        begins[1:] &= ~again[:-1] | (known[1:] & JOINS).astype(bool) | (known[:-1] & FORKS).astype(bool)
        rows = []
        for words, a, b in zip(self.words, self.bounds[:-1].tolist(), self.bounds[1:].tolist()):
            own = gone[a:b]
            heads = np.flatnonzero(begins[a:b])
            edges = np.add.reduceat(again[a:b], heads, dtype=np.int64) if len(heads) else heads
            rows.append({
                "n_words": b - a, "n_removed": int(own.sum()),
                "kept": b" ".join([w for w, x in zip(words, own.tolist()) if not x] if len(heads) else words).decode(),
                "paths": [{"start": s, "edges": n, "path": p} for s, n, p in
                          zip(heads.tolist(), edges.tolist(), names[a + heads].tolist())]})
        return rows


def answer_edges(asked: pa.Table) -> pa.Table:
    """Per asked edge one byte: what all blocks together know of it."""
    lists = [np.frombuffer(data.as_buffer(), _EDGE) for data in asked["data"]]
    distinct, place = summarised(np.concatenate(lists))
    data = [part.tobytes() for part in np.split(distinct["known"][place], np.cumsum([len(x) for x in lists])[:-1])]
    return asked.set_column(asked.column_names.index("data"), "data", pa.array(data, pa.binary()))


def without_repeated_paths(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """The documents with word counts, the remaining words joined by spaces, and the repeated paths in them.

    Columns that had the names of these before are replaced; all others stay.
    """
    added = StructType.fromDDL(RESULT)
    docs = docs.drop(*added.names).withColumn("text", F.col("text").cast("binary"))
    blocks, buckets = passages.in_blocks(docs)
    message, columns = passages.MESSAGE, docs.columns
    result = StructType(docs.schema.fields + added.fields)
    types = pa.struct([("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept", pa.string()), (
        "paths", pa.list_(pa.struct([("start", pa.int32()), ("edges", pa.int32()), ("path", pa.int64())])))])

    def ask_anchors(key: tuple[pa.Scalar, ...], block: pa.Table) -> pa.Table:
        return passages.ask_anchors(Block(block, window).runs, key[0].as_py(), buckets)

    def ask_edges(key: tuple[pa.Scalar, ...], block: pa.Table, answers: pa.Table) -> pa.Table:
        return Block(block, window).ask(answers, key[0].as_py(), buckets)

    def cut(key: tuple[pa.Scalar, ...], block: pa.Table, answers: pa.Table) -> pa.Table:
        rows = pa.array(Block(block, window).cut(answers, buckets), types)
        out = block.select(columns)
        for name, values in zip(added.names, rows.flatten()):
            out = out.append_column(name, values)
        return out

    known = blocks.applyInArrow(ask_anchors, message).groupBy("bucket").applyInArrow(passages.answer_anchors, message)
    counted = blocks.cogroup(known.groupBy("block")).applyInArrow(ask_edges, message).groupBy("bucket").applyInArrow(answer_edges, message)
    return blocks.cogroup(known.unionByName(counted).groupBy("block")).applyInArrow(cut, result)


def document_repeated_words(spark: SparkSession, base_path: str) -> DataFrame:
    """What remains of every document without sequences of 35 words that occur again anywhere."""
    found = without_repeated_paths(spark.read.parquet(f"{base_path}/documents.parquet").select("doc_id", "text"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"),
                        F.size("paths").cast("long").alias("n_paths"))
