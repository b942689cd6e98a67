"""Removal of byte strings that an earlier document holds as well.

A byte goes if it lies in a string of ``window`` bytes that also starts in a document with a
smaller doc_id; all strings are judged on the input. Documents meet over anchors (see
``passages``). A bucket gathers the distinct strings around its repeated anchors, builds a
run-length index over them and streams them through it: the matching statistics tell for
every window the smallest document that holds it.

A null text counts as empty and a null doc_id as larger than all others. Rows that share a
doc_id don't count against each other. Short texts have no window and stay whole. An empty table gives
an empty result. Further columns pass through, unless they bear the name of a result column.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidewater.llm import passages
from tidewater.llm.run_index import RunLengthIndex, end_to_end

WINDOW_BYTES = 50
GRAM_BYTES = 20
#: Bytes of distinct strings in one index.
INDEX_BYTES = 1 << 18
_LAST = np.iinfo(np.int64).max
#: Answer for a string that an earlier document holds as a whole.
_WHOLE = 0xFFFFFFFF
RESULT = "kept binary, removed array<struct<start:int,end:int>>"


@dataclass
class Strings:
    """Distinct strings, each with its anchor and the smallest doc_id that holds it."""
    texts: pa.LargeBinaryArray
    anchors: np.ndarray
    owners: np.ndarray

    def take(self, order: np.ndarray) -> Strings:
        return Strings(self.texts.take(pa.array(order)), self.anchors[order], self.owners[order])


def distinct_strings(texts: pa.LargeBinaryArray, anchors: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, Strings]:
    """For every text the number of its string, and the strings. Equal texts have equal anchors."""
    coded = texts.dictionary_encode()
    number = coded.indices.to_numpy()
    anchor_of = np.empty(len(coded.dictionary), anchors.dtype)
    anchor_of[number] = anchors
    smallest = np.full(len(coded.dictionary), _LAST)
    np.minimum.at(smallest, number, owners)
    return number, Strings(coded.dictionary, anchor_of, smallest)


class Block:
    """A block's texts end to end, with the runs of windows that share an anchor."""

    def __init__(self, docs: pa.Table, window: int):
        texts = [t.as_py() or b"" for t in docs["text"]]
        self.window, self.data = window, b"".join(texts)
        self.bounds = np.cumsum([0, *map(len, texts)])
        self.values = np.frombuffer(self.data, np.uint8)
        self.runs = passages.anchored_runs(self.values.astype(np.uint64) + np.uint64(1), self.bounds, window, GRAM_BYTES)
        self.ids = docs["doc_id"].cast(pa.int64()).fill_null(_LAST).to_numpy()

    def strings(self, answers: pa.Table, buckets: int) -> tuple[passages.Runs, np.ndarray, np.ndarray, Strings]:
        """The repeated runs, each run's doc_id and the number of its string, and the distinct strings in order."""
        runs = passages.repeated_runs(self.runs, answers, buckets)
        owners = self.ids[np.searchsorted(self.bounds, runs.first, side="right") - 1]
        texts = pa.array([self.data[a:b] for a, b in zip(runs.first.tolist(), (runs.last + self.window).tolist())], pa.large_binary())
        number, distinct = distinct_strings(texts, runs.anchor, owners)
        order = pa.table({"anchor": distinct.anchors, "text": distinct.texts})
        order = pc.sort_indices(order, [("anchor", "ascending"), ("text", "ascending")]).to_numpy()
        return runs, owners, np.argsort(order)[number], distinct.take(order)

    def ask(self, answers: pa.Table, block: int, buckets: int) -> pa.Table:
        *_, distinct = self.strings(answers, buckets)
        cuts = np.searchsorted(passages.buckets_of(distinct.anchors, buckets), np.arange(buckets + 1))
        filled = np.flatnonzero(np.diff(cuts))
        anchors, owners = distinct.anchors.astype("<u4"), distinct.owners.astype("<i8")
        texts, bounds = end_to_end(distinct.texts)
        lengths = np.diff(bounds).astype(np.uint8)
        data = []
        for a, b in zip(cuts[filled], cuts[filled + 1]):
            parts = np.array([b - a], "<u4"), anchors[a:b], owners[a:b], lengths[a:b], texts[bounds[a]:bounds[b]]
            data.append(b"".join([part.tobytes() for part in parts]))
        return passages.messages(block, 1, filled.tolist(), data)

    def removed(self, answers: pa.Table, buckets: int) -> np.ndarray:
        """Which bytes of the block go."""
        runs, owners, number, distinct = self.strings(answers, buckets)
        second = answers.filter(pc.equal(answers["step"], 1)).sort_by("bucket")
        mask = np.frombuffer(b"".join(second["data"].to_pylist()), "<u4")[number].astype(np.uint64)
        mask[owners > distinct.owners[number]] = _WHOLE
        marked = np.zeros(len(self.values), bool)
        for i in range(self.window - GRAM_BYTES + 1):
            hit = (mask >> np.uint64(i) & np.uint64(1)).astype(bool) & (runs.first + i <= runs.last)
            marked[runs.first[hit] + i] = True
        return passages.covered(marked, self.window)


def answer_strings(asked: pa.Table, window: int) -> pa.Table:
    """Per asked string 32 bits: its windows that an earlier document holds, or all bits if one holds the whole."""
    buffers = [data.as_buffer() for data in asked["data"]]
    counts = [int(np.frombuffer(buffer, "<u4", 1)[0]) for buffer in buffers]
    messages = list(zip(buffers, counts))
    anchors = np.concatenate([np.frombuffer(buffer, "<u4", n, 4) for buffer, n in messages])
    owners = np.concatenate([np.frombuffer(buffer, "<i8", n, 4 + 4 * n) for buffer, n in messages])
    lengths = np.concatenate([np.frombuffer(buffer, np.uint8, n, 4 + 12 * n) for buffer, n in messages])
    texts = np.concatenate([np.frombuffer(buffer, np.uint8, offset=4 + 13 * n) for buffer, n in messages])
    bounds = np.cumsum(np.append(0, lengths), dtype=np.int64)
    strings = pa.Array.from_buffers(pa.large_binary(), len(lengths), [None, pa.py_buffer(bounds), pa.py_buffer(texts)])
    number, distinct = distinct_strings(strings, anchors, owners)
    order = np.argsort(distinct.anchors, kind="stable")
    ordered = distinct.take(order)
    # An index holds all strings of its anchors.
    ends = np.flatnonzero(np.append(ordered.anchors[1:] != ordered.anchors[:-1], True)) + 1
    held = end_to_end(ordered.texts)[1][ends]
    masks = np.empty(len(order), np.int64)
    start = size = 0
    while start < len(order):
        last = min(np.searchsorted(held, size + INDEX_BYTES, side="right"), len(ends) - 1)
        end, size = ends[last], held[last]
        masks[order[start:end]] = window_masks(ordered.texts[start:end], ordered.owners[start:end], window)
        start = end
    answers = np.where(owners > distinct.owners[number], _WHOLE, masks[number]).astype("<u4")
    data = [part.tobytes() for part in np.split(answers, np.cumsum(counts)[:-1])]
    return asked.set_column(asked.column_names.index("data"), "data", pa.array(data, pa.binary()))


def window_masks(texts: pa.LargeBinaryArray, owners: np.ndarray, window: int) -> np.ndarray:
    found = RunLengthIndex(texts, owners, window).window_owners(texts)
    return (found < owners[:, None]) @ (1 << np.arange(found.shape[1], dtype=np.int64))


def without_repeats(docs: DataFrame, window: int = WINDOW_BYTES) -> DataFrame:
    """The documents with ``kept`` (the remaining bytes) and ``removed`` (byte ranges) per row.

    Columns that had these names before are replaced; all others stay.
    """
    added = StructType.fromDDL(RESULT)
    docs = docs.drop(*added.names).withColumn("text", F.col("text").cast("binary"))
    blocks, buckets = passages.in_blocks(docs)
    message, columns = passages.MESSAGE, docs.columns
    result = StructType(docs.schema.fields + added.fields)

    def ask_anchors(key: tuple[pa.Scalar, ...], block: pa.Table) -> pa.Table:
        return passages.ask_anchors(Block(block, window).runs, key[0].as_py(), buckets)

    def ask_strings(key: tuple[pa.Scalar, ...], block: pa.Table, answers: pa.Table) -> pa.Table:
        return Block(block, window).ask(answers, key[0].as_py(), buckets)

    def answer(asked: pa.Table) -> pa.Table:
        return answer_strings(asked, window)

    def cut(key: tuple[pa.Scalar, ...], table: pa.Table, answers: pa.Table) -> pa.Table:
        block = Block(table, window)
        gone = block.removed(answers, buckets)
        kept, removed = [], []
        for a, b in zip(block.bounds[:-1].tolist(), block.bounds[1:].tolist()):
            own = gone[a:b]
            if own.any():
                edges = np.flatnonzero(np.diff(own, prepend=False, append=False)).tolist()
                removed.append([{"start": x, "end": y} for x, y in zip(edges[::2], edges[1::2])])
                kept.append(block.values[a:b][~own].tobytes())
            else:
                removed.append([])
                kept.append(block.data[a:b])
        spans = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        return table.select(columns).append_column("kept", pa.array(kept, pa.binary())).append_column("removed", pa.array(removed, spans))

    known = blocks.applyInArrow(ask_anchors, message).groupBy("bucket").applyInArrow(passages.answer_anchors, message)
    marked = blocks.cogroup(known.groupBy("block")).applyInArrow(ask_strings, message).groupBy("bucket").applyInArrow(answer, message)
    return blocks.cogroup(known.unionByName(marked).groupBy("block")).applyInArrow(cut, result)


def document_repeats(spark: SparkSession, base_path: str) -> DataFrame:
    """What remains of every document without the strings of 50 bytes that earlier documents hold."""
    found = without_repeats(spark.read.parquet(f"{base_path}/documents.parquet").select("doc_id", "text"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s.end - s.start)
    return found.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), removed.alias("n_removed"),
                        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
