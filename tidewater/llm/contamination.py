"""Benchmark decontamination with a suffix automaton over the test items.

All items' words form one generalised suffix automaton. Documents stream through it word by
word; at each word it knows the longest run ending there that also occurs in an item. A run
counts once it reaches ``window_words`` words (the length limit), or covers an item that is
shorter than that as a whole (the coverage limit).

Words are runs of letters, digits and non-ASCII characters, with A-Z in lower case.

The items travel to the tasks in parts of at most ``PART_BYTES`` of text, one pass over the
documents per part, so an automaton's size has a bound whatever the size of the benchmark.

Null and empty texts have no words; items without words match nothing, and equal items are all
reported. Without items nothing is hit. Repeated rows each get their result.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.columns import free_name
from tidewater.session import checkpoint_root

WINDOW_WORDS = 10
PART_BYTES = 1 << 20
#: Word bytes stay (A-Z in lower case), all others become a space.
_WORD_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in bytes(range(256)).lower())
_PAIR_BITS = 22

FOUND = pa.struct([("n_words", pa.int64()), ("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
                   ("items", pa.list_(pa.int64()))])
FOUND_DDL = "struct<n_words:bigint, spans:array<struct<start:int,end:int>>, items:array<bigint>>"


def normalised_words(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(_WORD_BYTES).split()


class ItemAutomaton:
    """Generalised suffix automaton of the items, with the items behind every window."""

    def __init__(self, items: tuple[tuple[int, bytes], ...], window_words: int):
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.vocabulary: dict[bytes, int] = {}
        texts = [(item_id, [self.vocabulary.setdefault(w, len(self.vocabulary)) for w in normalised_words(text)])
                 for item_id, text in items]
        texts = [(item_id, words) for item_id, words in texts if words]
        self.pairs = np.zeros(1 << _PAIR_BITS, bool)
        for _, words in texts:
            last = 0
            for word in words:
                last = self._extend(last, word)
            self.pairs[self._pair_keys(np.array(words))] = True
        #: For a state and a window length, the items with that window.
        self.windows: dict[tuple[int, int], set[int]] = {}
        self.sizes = sorted({min(len(words), window_words) for _, words in texts})
        for item_id, words in texts:
            size = min(len(words), window_words)
            for at, state, length in self._matches(words):
                if length >= size:
                    self.windows.setdefault((self._suffix(state, size), size), set()).add(item_id)

    @staticmethod
    def _pair_keys(words: np.ndarray) -> np.ndarray:
        return (words[:-1] * 1_000_003 + words[1:]) & ((1 << _PAIR_BITS) - 1)

    def _state(self, length: int, link: int, following: dict[int, int]) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        return len(self.length) - 1

    def _split(self, state: int, word: int) -> int:
        """The state reached by ``word`` holding exactly the strings that end ``state``'s longest one."""
        target = self.next[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._state(self.length[state] + 1, self.link[target], dict(self.next[target]))
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new = self._state(self.length[last] + 1, 0, {})
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word)
        return new

    def _suffix(self, state: int, size: int) -> int:
        """The state of the last ``size`` words of a match in ``state``."""
        while self.length[self.link[state]] >= size:
            state = self.link[state]
        return state

    def _matches(self, words: list[int]) -> Iterator[tuple[int, int, int]]:
        """Per word: its place, and state and length of the longest match that ends there."""
        state = length = 0
        for at, word in enumerate(words):
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state, length = self.next[state][word], length + 1
            yield at, state, length

    def find(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[int]]:
        """Merged word ranges covered by windows, and the items with these windows.

        A match longer than one word consists of word pairs that occur in items, so the
        automaton starts only on stretches of such pairs that can hold the shortest window.
        """
        if not self.sizes or len(words) < self.sizes[0]:
            return [], set()
        known = np.fromiter(map(self.vocabulary.get, words, [-1] * len(words)), np.int64, len(words))
        breaks = (known[:-1] < 0) | (known[1:] < 0) | ~self.pairs[self._pair_keys(known)]
        cuts = np.concatenate(([0], np.flatnonzero(breaks) + 1, [len(words)]))
        long = np.flatnonzero(np.diff(cuts) >= self.sizes[0])
        spans: list[tuple[int, int]] = []
        items: set[int] = set()
        for start, end in zip(cuts[long].tolist(), cuts[long + 1].tolist()):
            for at, state, length in self._matches(known[start:end].tolist()):
                for size in self.sizes:
                    if size > length:
                        break
                    if found := self.windows.get((self._suffix(state, size), size)):
                        items |= found
                        spans.append((start + at + 1 - size, start + at + 1))
        return merged(spans), items


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sorted ranges without overlaps; ranges that touch become one."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


@lru_cache(maxsize=1)
def _automaton(items: tuple[tuple[int, bytes], ...], window_words: int) -> ItemAutomaton:
    return ItemAutomaton(items, window_words)


def _search(automaton: ItemAutomaton, text: bytes | None, known: dict | None) -> tuple[int, list[tuple[int, int]], set[int]]:
    """A text's number of words, its hit word ranges and the items behind them, with those ``known`` from other parts."""
    words = normalised_words(text)
    spans, hits = automaton.find(words)
    if known:
        spans = merged(spans + [(s["start"], s["end"]) for s in known["spans"]])
        hits |= set(known["items"])
    return len(words), spans, hits


def _find(items: tuple[tuple[int, bytes], ...], window_words: int, text: Column, earlier: Column) -> Column:
    @F.arrow_udf(FOUND_DDL)
    def find(texts: pa.Array, before: pa.Array) -> pa.Array:
        automaton = _automaton(items, window_words)
        rows = []
        for value, known in zip(texts, before):
            n_words, spans, hits = _search(automaton, value.as_py(), known.as_py())
            rows.append({"n_words": n_words, "spans": [{"start": a, "end": b} for a, b in spans], "items": sorted(hits)})
        return pa.array(rows, FOUND)

    return find(text.cast("binary"), earlier)


def _up_to_last_part(docs: DataFrame, items: DataFrame, window_words: int, name: str) -> tuple[DataFrame, tuple[tuple[int, bytes], ...]]:
    """The documents with what all parts of the items but the last have found, in column ``name``, and the last part."""
    sized = items.select("item_id", F.coalesce("text", F.lit("")).cast("binary").alias("text")).where("item_id is not null")
    total = sized.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = total // PART_BYTES + 1
    found = docs.withColumn(name, F.lit(None).cast(FOUND_DDL))
    for part in range(parts):
        rows = sized.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect()
        known = tuple(sorted((r.item_id, bytes(r.text)) for r in rows))
        if part < parts - 1:
            checkpoint_root(docs.sparkSession)
            found = found.withColumn(name, _find(known, window_words, F.col("text"), F.col(name))).checkpoint()
    return found, known


def find_items(docs: DataFrame, items: DataFrame, window_words: int = WINDOW_WORDS, name: str = "contamination") -> DataFrame:
    """Add or replace column ``name``: the number of words, the hit word ranges and the items behind them."""
    found, last = _up_to_last_part(docs, items, window_words, name)
    return found.withColumn(name, _find(last, window_words, F.col("text"), F.col(name)))


_WORD = re.compile(rb"[^ ]+")


def cut_words(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    """The text without the bytes from each range's first to its last word."""
    places = [m.span() for m in _WORD.finditer(text.translate(_WORD_BYTES))]
    kept, start = [], 0
    for first, end in spans:
        kept.append(text[start:places[first][0]])
        start = places[end - 1][1]
    return b"".join([*kept, text[start:]])


def remove_items(docs: DataFrame, items: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """The documents with every hit range cut from ``text``; all other columns stay, whatever their names.

    Texts without a hit, null ones among them, stay as they are. The last search also cuts, so that
    each document goes to Python once and a task keeps a single Python worker.
    """
    name = free_name(docs, "contamination")
    found, last = _up_to_last_part(docs, items, window_words, name)

    @F.arrow_udf("binary")
    def cut(texts: pa.Array, before: pa.Array) -> pa.Array:
        """The texts with a hit, without it; null for all others."""
        automaton = _automaton(last, window_words)
        rows = []
        for value, known in zip(texts, before):
            text = value.as_py()
            _, spans, _ = _search(automaton, text, known.as_py())
            rows.append(cut_words(text, spans) if spans else None)
        return pa.array(rows, pa.binary())

    clean = cut(F.col("text").cast("binary"), F.col(name)).cast("string")
    return found.withColumn("text", F.coalesce(clean, "text")).select(*docs.columns)


def document_contamination(spark: SparkSession, base_path: str) -> DataFrame:
    """Words of benchmark items found in every document."""
    docs = spark.read.parquet(f"{base_path}/documents.parquet").select("doc_id", "text")
    found = find_items(docs, spark.read.parquet(f"{base_path}/benchmark.parquet"))
    hits = F.aggregate("contamination.spans", F.lit(0).cast("long"), lambda n, s: n + s.end - s.start)
    names = F.array_sort(F.transform("contamination.items", lambda i: i.cast("string")))
    return found.select(
        "doc_id", "contamination.n_words", hits.alias("n_hit"),
        F.size("contamination.items").cast("long").alias("n_items"),
        F.sha2(F.array_join(names, ","), 256).alias("items_sha256"), (hits > 0).alias("contaminated"))
