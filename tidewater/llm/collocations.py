"""Word sequences that occur together more often than their parts would by chance.

Phrases of each length are counted as stripes: every prefix keys an associative counter of
the words that follow it. Tasks build stripes from their texts, and equal prefixes meet and merge
element by element. A merged stripe gives the extensions of its prefix, their total, and the
largest of them, which tells whether a longer phrase always takes the shorter one along.

A phrase can only be frequent if its parts are. So each length counts only where the two
phrases one word shorter are frequent, which a filter of fixed size tells: it may let rare phrases
pass, to be counted and dropped, but never stops a frequent one. The stripes of the
most frequent prefixes, at most a thousand per length and language, are split by their next words, so that a
prefix which holds a third of all text is still spread over tasks.

Texts are lower-cased (A-Z), and phrases never cross ``. , ; : ! ?``, a line end or a text's end. Null
texts are empty, a null lang is ``und``. Repeated rows count each time. Texts of any length are
counted whole. An empty table has no phrases. Further columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.session import checkpoint_root

MIN_COUNT = 100
MAX_WORDS = 5
TOP = 2000
#: Text bytes that a task counts at once.
CHUNK_BYTES = 16 << 20
#: The filter has two to this power bits.
FILTER_BITS = 27
#: Stripes of prefixes that hold this share of their language's words or more are split into so many parts.
HOT_SHARE, HOT_PARTS = 0.001, 128

BREAKS = b".,;:!?\n\x0b\x0c\r"
_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t" + BREAKS, b"abcdefghijklmnopqrstuvwxyz " + b"." * len(BREAKS))
_MIX = np.uint64(0x9E3779B97F4A7C15)

#: ``next`` holds the next words, joined by spaces, and ``n`` their counts as 64-bit integers: half the size of arrays.
STRIPES = "lang string, prefix string, part int, next string, n binary"
MERGED = "lang string, prefix string, total bigint, best bigint, next array<string>, n array<bigint>, slots array<bigint>"


def split_words(texts: list[bytes]) -> tuple[np.ndarray, pa.Array]:
    """All words of the texts as numbers, and the words they stand for; number 0 is a break."""
    marked = b".".join([b"", *texts, b""]).translate(_LOWER).replace(b".", b" . ").strip()
    words = pc.ascii_split_whitespace(pa.array([marked], pa.binary()).cast(pa.large_string())).flatten().dictionary_encode()
    return words.indices.to_numpy().astype(np.int64), words.dictionary.cast(pa.string())


def word_hashes(words: list[str]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def filter_slots(lang: str, words: list[np.ndarray]) -> np.ndarray:
    """A phrase's place in the filter, from the hashes of its first, second and further words."""
    mixed = np.uint64(xxhash.xxh3_64_intdigest(lang))
    for hashes in words:
        mixed = (hashes ^ mixed) * _MIX
        mixed ^= mixed >> np.uint64(32)
    return (mixed * _MIX) >> np.uint64(64 - FILTER_BITS)


def packed(words: pa.Array, counts: np.ndarray, offsets: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """The columns ``next`` and ``n`` of stripes that begin and end at ``offsets``."""
    lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), words)
    places = pa.py_buffer((offsets * 8).astype(np.int32).tobytes())
    numbers = pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, places, pa.py_buffer(counts.astype("<i8").tobytes())])
    return pc.binary_join(lists, " "), numbers


def text_stripes(lang: str, texts: list[bytes], length: int, bits: np.ndarray | None, hot: list[str]) -> pa.RecordBatch:
    """Stripes of the phrases of ``length`` words whose shorter parts pass the filter."""
    codes, words = split_words(texts)
    hashes = word_hashes(words.to_pylist())
    free, windows = codes != 0, max(len(codes) - length + 1, 0)
    held = np.logical_and.reduce([free[i:i + windows] for i in range(length)])
    if length > 1:
        slots = filter_slots(lang, [hashes[codes[i:len(codes) - length + 2 + i]] for i in range(length - 1)])
        known = (bits[slots >> np.uint64(6)] >> (slots & np.uint64(63))) & np.uint64(1) == 1
        held &= known[:windows] & known[1:windows + 1]
    at, size = np.flatnonzero(held), len(words)
    levels, number = [], np.zeros(len(at), np.int64)
    for i in range(length - 1):
        level, number = np.unique(number * size + codes[at + i], return_inverse=True)
        levels.append(level)
    found, counts = np.unique(number * size + codes[at + length - 1], return_counts=True)
    heads, prefix = np.unique(found // size, return_inverse=True)
    last, before = found % size, []
    for level in reversed(levels):
        before.append(words.take(pa.array(level[heads] % size)))
        heads = level[heads] // size
    prefixes = pc.binary_join_element_wise(*before[::-1], " ") if before else pa.array([""] * len(heads), pa.string())
    parts = np.where(pc.is_in(prefixes, pa.array(hot, pa.string())).to_numpy(zero_copy_only=False), HOT_PARTS, 1).astype(np.uint64)
    key = prefix * HOT_PARTS + (hashes[last] % parts[prefix]).astype(np.int64)
    order = np.argsort(key, kind="stable")
    starts = np.flatnonzero(np.diff(key[order], prepend=-1))
    prefix, part = np.divmod(key[order][starts], HOT_PARTS)
    return pa.record_batch([
        pa.array([lang] * len(starts), pa.string()), prefixes.take(pa.array(prefix)), pa.array(part, pa.int32()),
        *packed(words.take(pa.array(last[order])), counts[order], np.append(starts, len(order)))], ["lang", "prefix", "part", "next", "n"])


def count_stripes(batches: Iterator[pa.RecordBatch], length: int, bits: Broadcast | None,
                  hot: dict[str, list[str]]) -> Iterator[pa.RecordBatch]:
    """Stripes of (lang, text) rows, language by language, a chunk of text at a time."""
    texts: dict[str, list[bytes]] = {}
    held = 0

    def counted() -> Iterator[pa.RecordBatch]:
        return (text_stripes(lang, own, length, bits and bits.value, hot.get(lang, [""])) for lang, own in texts.items())

    for batch in batches:
        for lang, text in zip(*(column.to_pylist() for column in batch.columns)):
            texts.setdefault(lang, []).append(text)
            held += len(text)
            if held >= CHUNK_BYTES:
                yield from counted()
                texts, held = {}, 0
    yield from counted()


def merge_stripes(batches: Iterator[pa.RecordBatch], min_count: int) -> Iterator[pa.RecordBatch]:
    """Merge sorted stripes of one prefix and part, keeping the next words that reach ``min_count``."""
    def merged(lang, prefix, stripe, words, numbers, counts) -> pa.RecordBatch:
        """One row per stripe, from one row per stripe and next word in the order of ``stripe``."""
        starts = np.flatnonzero(np.diff(stripe, prepend=-1))
        frequent = counts >= min_count
        ends = np.append(0, np.cumsum(np.add.reduceat(frequent, starts, dtype=np.int64)))
        offsets, next_ = pa.array(ends, pa.int32()), words.take(pa.array(numbers[frequent]))
        langs, prefixes = (np.array(c.take(pa.array(stripe[frequent])).to_pylist(), object) for c in (lang, prefix))
        slots = np.zeros(len(next_), np.int64)
        phrases = [f"{a} {b}".lstrip(" ").split(" ") for a, b in zip(prefixes, next_.to_pylist())]
        for one in set(langs):
            rows = np.flatnonzero(langs == one)
            slots[rows] = filter_slots(one, [word_hashes(list(w)) for w in zip(*(phrases[i] for i in rows))])
        of = pa.array(stripe[starts])
        return pa.record_batch([
            lang.take(of), prefix.take(of), pa.array(np.add.reduceat(counts, starts)), pa.array(np.maximum.reduceat(counts, starts)),
            *(pa.ListArray.from_arrays(offsets, pa.array(c)) for c in (next_, counts[frequent], slots))],
            ["lang", "prefix", "total", "best", "next", "n", "slots"])

    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = (pa.concat_tables([rest, table]) if rest else table).combine_chunks()
        lang, prefix, part, next_, n = (column.combine_chunks() for column in table.columns)
        next_, n = pc.split_pattern(next_, " "), np.frombuffer(b"".join(n.to_pylist()), "<i8")
        keys = [c.dictionary_encode().indices.to_numpy() for c in (lang, prefix, part)]
        stripe = np.cumsum(np.any([np.diff(k, prepend=k[:1]) != 0 for k in keys], axis=0))
        first = pa.array(np.flatnonzero(np.diff(stripe, prepend=-1)))
        of = np.repeat(stripe, pc.list_value_length(next_).to_numpy())
        words = next_.flatten().dictionary_encode()
        entries = of * len(words.dictionary) + words.indices.to_numpy()
        order = np.argsort(entries, kind="stable")
        starts = np.flatnonzero(np.diff(entries[order], prepend=-1))
        counts = np.add.reduceat(n[order], starts)
        of, numbers = np.divmod(entries[order][starts], len(words.dictionary))
        done = of < stripe[-1]
        if done.any():
            yield merged(lang.take(first), prefix.take(first), of[done], words.dictionary, numbers[done], counts[done])
        open_ = words.dictionary.take(pa.array(numbers[~done]))
        rest = pa.table([lang[-1:], prefix[-1:], part[-1:], *packed(open_, counts[~done], np.array([0, len(open_)]))], table.column_names)
    if rest:
        counts = counts[~done]
        yield merged(lang[-1:], prefix[-1:], np.zeros(len(counts), np.int64), open_, np.arange(len(counts)), counts)


def frequent_filter(stripes: DataFrame) -> Broadcast:
    """The filter of a length's frequent phrases, never larger than its fixed size."""
    words = stripes.select(F.explode("slots").alias("slot")).groupBy(F.shiftright("slot", 6).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(slot & 63 as int))")).alias("bits")).toArrow()
    bits = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    bits[words["word"].to_numpy()] = words["bits"].to_numpy()
    return stripes.sparkSession.sparkContext.broadcast(bits.view(np.uint64))


def hot_phrases(stripes: DataFrame, totals: DataFrame) -> dict[str, list[str]]:
    """Per language, the phrases that make up ``HOT_SHARE`` of its words: a bounded number."""
    rows = (stripes.join(totals, "lang").select("lang", "prefix", "every", F.explode(F.arrays_zip("next", "n")).alias("e"))
            .where(F.col("e.n") >= HOT_SHARE * F.col("every")).select("lang", F.ltrim(F.concat_ws(" ", "prefix", "e.next")).alias("phrase")))
    found: dict[str, list[str]] = {}
    for row in rows.collect():
        found.setdefault(row.lang, []).append(row.phrase)
    return found


def phrase_stripes(docs: DataFrame, min_count: int = MIN_COUNT, max_words: int = MAX_WORDS) -> list[DataFrame]:
    """Merged stripes of phrases of 1, 2, ... words, complete for all phrases found ``min_count`` times."""
    checkpoint_root(docs.sparkSession)
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    levels, bits, hot = [], None, {}
    for length in range(1, max_words + 1):
        key = ["lang", "prefix", "part"]
        stripes = texts.mapInArrow(partial(count_stripes, length=length, bits=bits, hot=hot), STRIPES).repartition(*key).sortWithinPartitions(*key)
        merged = stripes.mapInArrow(partial(merge_stripes, min_count=min_count), MERGED)
        levels.append((merged if length == 1 else merged.where("size(next) > 0")).checkpoint())
        if length < max_words:
            bits = frequent_filter(levels[-1])
            hot = hot_phrases(levels[-1], levels[0].groupBy("lang").agg(F.sum("total").alias("every")))
    return levels


def words_between(phrase: str, first, last) -> Column:
    """The words of a phrase from place ``first`` to ``last``, counted from 1."""
    return F.array_join(F.slice(F.split(phrase, " "), first, last - first + 1), " ")


def collocations(docs: DataFrame, min_count: int = MIN_COUNT, max_words: int = MAX_WORDS, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of two words or more per language, by how far they exceed chance.

    ``a`` is how often a phrase occurs, ``l`` and ``r`` how often the two sides of its weakest cut do, ``n``
    how many words the language has, and ``score`` is 1000 * a * n / (l * r), rounded down. Phrases
    that only ever occur inside one longer phrase are left to that.
    """
    levels = phrase_stripes(docs, min_count, max_words)
    totals = levels[0].groupBy("lang").agg(F.sum("total").alias("n"))
    stripes = levels[0].select("lang", "prefix", F.lit(1).alias("words"), "best", "next", F.col("n").alias("a"))
    for length, level in enumerate(levels[1:], 2):
        stripes = stripes.unionByName(level.select("lang", "prefix", F.lit(length).alias("words"), "best", "next", F.col("n").alias("a")))
    phrases = (stripes.select("lang", "prefix", "words", F.explode(F.arrays_zip("next", "a")).alias("e"))
               .select("lang", F.ltrim(F.concat_ws(" ", "prefix", "e.next")).alias("phrase"), "words", "e.a").checkpoint())
    longer = stripes.where("words > 2").select("lang", F.col("prefix").alias("phrase"), "best").unionByName(
        phrases.where("words > 2").select("lang", words_between("phrase", F.lit(2), F.col("words")).alias("phrase"), F.col("a").alias("best")))
    taken = longer.groupBy("lang", "phrase").agg(F.max("best").alias("best"))
    candidates = phrases.where("words > 1").join(taken, ["lang", "phrase"], "left").where("best is null or best < a")
    side = lambda name: phrases.select("lang", F.col("phrase").alias(f"{name}_phrase"), F.col("a").alias(name))
    cuts = (candidates.select("lang", "phrase", "words", "a", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
            .withColumns({"l_phrase": words_between("phrase", F.lit(1), F.col("k")),
                          "r_phrase": words_between("phrase", F.col("k") + 1, F.col("words"))})
            .join(side("l"), ["lang", "l_phrase"]).join(side("r"), ["lang", "r_phrase"]).join(totals, "lang"))
    wide = {c: F.col(c).cast("decimal(19,0)") for c in ("a", "n", "l", "r")}
    scored = cuts.withColumns({"above": (wide["a"] * wide["n"]).cast("decimal(35,0)") * F.lit(1000).cast("decimal(4,0)"),
                               "below": (wide["l"] * wide["r"]).cast("decimal(38,0)")}).withColumn("score", F.expr("above div below"))
    best = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))


def document_collocations(spark: SparkSession, base_path: str) -> DataFrame:
    """The strongest collocations of every language of the documents."""
    return collocations(spark.read.parquet(f"{base_path}/documents.parquet"))
