"""Log-probabilities of texts under a log-bilinear neural language model.

Each of the ``CONTEXT`` words before a place has a vector; weighted by distance, they add up to a
prediction. Its products with the vectors of groups, and with those of the classes in a group,
made probabilities, tell the class of the next word. The most frequent words are classes of their own, the others
share classes by their last letters and divide their class's probability by their counts. So the
probabilities over all words add up to one, and every word of the training texts has its own.

Word counts cover all training texts. The vectors are fitted by noise-contrastive estimation to every
place of every text: the texts are dealt to ``ROUNDS`` by their hash, in each round every task starts from
the same vectors and trains on its texts of that round, and the tasks' results are averaged.

A token is a run of characters other than ASCII white space, A-Z lower-cased; a last token ends the text.
Null texts are empty. An unseen word counts as 0.1 occurrences, shared by all unseen words of its class.
Texts of any length are scored whole, piece by piece. Repeated rows each get their result. Without
training texts all words are unseen. Further columns are ignored.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import cache
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import checkpoint_root

#: Words that are classes of their own, and classes that all others share.
OWN_CLASSES, SHARED_CLASSES = 384, 128
#: Groups that the classes are dealt to in turn.
GROUPS = 32
CONTEXT = 5
DIMENSIONS = 16
ROUNDS = 2
NOISE = 64
RATE = 0.2
#: Places that a training step and a matrix product take at once.
STEP, BATCH = 1024, 16384
#: Most words whose counts every task holds; only the occurrences of others are joined to theirs.
COMMON_WORDS = 1 << 17
#: Longer words are known by a digest, which bounds what tasks hold.
WORD_BYTES = 64
#: Text bytes looked at together.
CHUNK_BYTES = 4 << 20
#: Tokens scored together.
CHUNK_TOKENS = 1 << 20
PRIOR = 0.1
END = b"\n"

_SPACE = re.compile(rb"\s")


class Vectors(NamedTuple):
    """The log-bilinear part: vectors of classes before a place, weights by distance, and vectors and
    biases of classes, then groups, at the place."""

    inputs: np.ndarray
    distances: np.ndarray
    outputs: np.ndarray
    bias: np.ndarray


class Model(NamedTuple):
    """A trained model. ``counts`` holds every word of the training texts; the rest is of bounded size."""

    counts: DataFrame
    tokens: int
    types: int
    common: list[bytes]
    common_counts: np.ndarray
    class_weights: np.ndarray
    vectors: Vectors


@cache
def ending_class(ending: bytes) -> int:
    return OWN_CLASSES + zlib.crc32(ending) % SHARED_CLASSES


def shared_class(word: bytes) -> int:
    """The class that a word shares with others, by its last two bytes; ``spark_class`` in Python."""
    return ending_class(word[-2:])


def spark_class(word: Column) -> Column:
    return OWN_CLASSES + F.crc32(F.substring(word, -2, 2)) % SHARED_CLASSES


def text_tokens(text: bytes) -> Iterator[list[bytes]]:
    """The tokens of a text, in lists of about ``CHUNK_BYTES``; the last list closes with the end token."""
    at = 0
    while True:
        cut = _SPACE.search(text, at + CHUNK_BYTES)
        words = text[at:cut.start() if cut else len(text)].lower().split()
        if max(map(len, words), default=0) > WORD_BYTES:
            words = [word if len(word) <= WORD_BYTES else END + hashlib.sha256(word).hexdigest().encode() for word in words]
        if not cut:
            yield words + [END]
            return
        yield words
        at = cut.start()


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def counted(counts: Counter) -> pa.RecordBatch:
        return pa.record_batch([pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])

    counts: Counter = Counter()
    for batch in batches:
        for text in batch.column(0):
            for words in text_tokens(text.as_py()):
                counts.update(words)
                if len(counts) > 500_000:
                    yield counted(counts)
                    counts.clear()
    yield counted(counts)


class Stretch(NamedTuple):
    """Tokens of several texts: their classes, where each one's text begins, and the pieces they form.

    The first ``carried`` tokens are only context: they end the stretch before, within one text.
    """

    classes: np.ndarray
    begins: np.ndarray
    carried: int
    pieces: list[tuple]


def stretches(texts: Iterator[tuple[tuple, bytes]], numbers: dict[bytes, int], classes: np.ndarray) -> Iterator[Stretch]:
    """Stretches of (row, text) pairs. A piece is (row, words, their numbers)."""
    held, carry, size = [], np.zeros(0, np.int64), 0

    def stretch() -> Stretch:
        parts, begins, at, last = [carry], [np.zeros(len(carry), np.int64)], len(carry), None
        begin = 0
        for row, words, known, first in held:
            own = classes[known]
            rare = np.flatnonzero(known < 0)
            own[rare] = [ending_class(words[i][-2:]) for i in rare.tolist()]
            begin = at if first else begin
            parts.append(own)
            begins.append(np.full(len(own), begin))
            at += len(own)
        return Stretch(np.concatenate(parts), np.concatenate(begins), len(carry), [piece[:3] for piece in held])

    for row, text in texts:
        first = True
        for words in text_tokens(text):
            held.append((row, words, np.fromiter(map(numbers.get, words, repeat(-1)), np.int64, len(words)), first))
            first, size = False, size + len(words)
            if size >= CHUNK_TOKENS:
                yield (done := stretch())
                closed = words[-1:] == [END]
                carry = done.classes[:0] if closed else done.classes[max(done.begins[-1], len(done.classes) - CONTEXT):]
                held, size = [], 0
    if held:
        yield stretch()


def context_classes(classes: np.ndarray, begins: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Classes of the words before each place ``at``; before a text begins, a class of its own."""
    before = at - np.arange(1, CONTEXT + 1)[:, None]
    return np.where(before >= begins[at], classes[np.maximum(before, 0)], OWN_CLASSES + SHARED_CLASSES)


def add_rows(table: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    order = np.argsort(rows.astype(np.uint16), kind="stable")
    rows = rows[order]
    starts = np.flatnonzero(np.diff(rows, prepend=-1))
    table[rows[starts]] += np.add.reduceat(values.take(order, axis=0), starts)


def train_step(vectors: Vectors, squares: list[np.ndarray], chance: np.ndarray, classes: np.ndarray, before: np.ndarray,
               draw: np.random.Generator) -> None:
    """Change the vectors by one step of noise-contrastive estimation on places that follow one another.

    ``classes`` are those of the ``CONTEXT`` words before the first place, then of the places; ``before``
    tells how many words of its own text precede each place. Every place's class is told from ``NOISE``
    classes drawn by their frequency, which the step shares, and its group likewise from groups.
    """
    own, size = classes[CONTEXT:], len(chance)
    words, start = vectors.inputs.take(classes, axis=0), vectors.inputs[size]
    shifts = [slice(CONTEXT - c, len(classes) - c) for c in range(1, CONTEXT + 1)]
    outside = [np.flatnonzero(before < c) for c in range(1, CONTEXT + 1)]
    hidden = np.zeros((len(own), DIMENSIONS), np.float32)
    for weights, shift, beyond in zip(vectors.distances, shifts, outside):
        seen = words[shift] * weights
        seen[beyond] = start * weights
        hidden += seen
    steps, to_hidden = Vectors(*map(np.zeros_like, vectors)), np.zeros_like(hidden)
    grouped = np.bincount(np.arange(size) % GROUPS, chance)
    for first, odds, real in ((0, chance, own), (size, grouped, own % GROUPS)):
        noise = draw.choice(len(odds), NOISE, p=odds)
        bias = vectors.bias[first:first + len(odds)] - np.log(NOISE * odds + 1e-30).astype(np.float32)
        of_real, of_noise = vectors.outputs.take(first + real, axis=0), vectors.outputs[first + noise]
        up = 1 / (1 + np.exp(np.einsum("bd,bd->b", hidden, of_real) + bias[real]))
        down = -1 / (1 + np.exp(-(hidden @ of_noise.T + bias[noise])))
        to_hidden += up[:, None] * of_real + down @ of_noise
        for rows, pull, push in ((real, up, up[:, None] * hidden), (noise, down.sum(axis=0), down.T @ hidden)):
            add_rows(steps.outputs, first + rows, push)
            add_rows(steps.bias, first + rows, pull)
    to_words = np.zeros_like(words)
    for weights, step, shift, beyond in zip(vectors.distances, steps.distances, shifts, outside):
        to_start = to_hidden[beyond].sum(axis=0)
        steps.inputs[size] += to_start * weights
        within = to_hidden.copy()
        within[beyond] = 0
        step[:] = np.einsum("bd,bd->d", words[shift], within) + start * to_start
        to_words[shift] += within * weights
    add_rows(steps.inputs, classes, to_words)
    for weights, square, step in zip(vectors, squares, steps):
        square += step * step
        weights += RATE * step / np.sqrt(square + 1e-6)


def train_on(parts: Iterator[Stretch], vectors: Vectors, chance: np.ndarray, draw: np.random.Generator) -> int:
    """Fit the vectors to every place of the stretches; returns the number of places."""
    squares, places = [np.zeros_like(v) for v in vectors], 0
    for part in parts:
        classes = np.concatenate([np.zeros(CONTEXT, np.int64), part.classes])
        before = np.arange(len(part.classes)) - part.begins
        for at in range(part.carried, len(part.classes), STEP):
            train_step(vectors, squares, chance, classes[at:at + STEP + CONTEXT], before[at:at + STEP], draw)
        places += len(part.classes) - part.carried
    return places


def log_share(scores: np.ndarray, own: np.ndarray) -> np.ndarray:
    """Log-probability of one row per column, the rows' scores being made probabilities."""
    scores -= scores.max(axis=0)
    found = scores[own, np.arange(len(own))]
    return found - np.log(np.exp(scores, out=scores).sum(axis=0))


def class_log_probabilities(vectors: Vectors, classes: np.ndarray, context: np.ndarray) -> np.ndarray:
    """Natural log-probability of each class in its context: that of its group, times its own within the group."""
    groups, size = (classes % GROUPS).astype(np.uint8), len(vectors.bias) - GROUPS
    order = np.argsort(groups, kind="stable")
    hidden = sum((vectors.inputs * weights).take(places, axis=0) for weights, places in zip(vectors.distances, context))[order]
    own, ends = classes[order] // GROUPS, np.cumsum(np.bincount(groups, minlength=GROUPS))
    sorted_logs = log_share(vectors.outputs[size:] @ hidden.T + vectors.bias[size:, None], groups[order])
    for group, (start, end) in enumerate(zip([0, *ends], ends)):
        scores = vectors.outputs[group:size:GROUPS] @ hidden[start:end].T + vectors.bias[group:size:GROUPS, None]
        sorted_logs[start:end] += log_share(scores, own[start:end])
    logs = np.empty_like(sorted_logs)
    logs[order] = sorted_logs
    return logs


def common_classes(common: list[bytes]) -> tuple[dict[bytes, int], np.ndarray]:
    """Numbers of the common words, the most frequent first, and their classes in that order."""
    classes = np.fromiter(map(shared_class, common), np.int64, len(common))
    classes[:OWN_CLASSES] = np.arange(min(len(common), OWN_CLASSES))
    return dict(zip(common, range(len(common)))), np.append(classes, 0)


def train_vectors(texts: DataFrame, common: list[bytes], class_weights: np.ndarray) -> Vectors:
    """Fit the vectors to all texts, each in one of ``ROUNDS`` that start from the average of what the tasks have learnt."""
    size, draw = len(class_weights), np.random.default_rng(0)
    chance = class_weights / class_weights.sum()
    bias = np.log(np.concatenate([chance, np.bincount(np.arange(size) % GROUPS, chance)]) + 1e-30)
    vectors = Vectors(draw.normal(0, 0.1, (size + 1, DIMENSIONS)).astype(np.float32), np.full((CONTEXT, DIMENSIONS), 1 / CONTEXT, np.float32),
                      np.zeros((size + GROUPS, DIMENSIONS), np.float32), bias.astype(np.float32))
    words = texts.sparkSession.sparkContext.broadcast(common)
    for turn in range(ROUNDS):
        def trained(batches: Iterator[pa.RecordBatch], start: Vectors = vectors, turn: int = turn) -> Iterator[pa.RecordBatch]:
            own, draw = Vectors(*(v.copy() for v in start)), np.random.default_rng((turn, TaskContext.get().partitionId()))
            rows = ((None, text.as_py()) for batch in batches for text in batch.column(0))
            places = train_on(stretches(rows, *common_classes(words.value)), own, chance, draw)
            flat = np.concatenate([v.ravel() for v in own]).astype(np.float64) * places
            yield pa.record_batch([pa.array([places]), pa.array([flat], pa.list_(pa.float64()))], ["places", "weights"])

        learnt = texts.where(F.pmod(F.xxhash64("text"), F.lit(ROUNDS)) == turn).mapInArrow(trained, "places bigint, weights array<double>").where("places > 0")
        mean = (learnt.select("places", F.posexplode("weights").alias("i", "weight")).groupBy("i")
                .agg((F.sum("weight") / F.sum("places")).alias("mean")).orderBy("i").toArrow()["mean"].to_numpy().astype(np.float32))
        if len(mean):
            ends = np.cumsum([v.size for v in vectors])[:-1]
            vectors = Vectors(*(part.reshape(v.shape) for part, v in zip(np.split(mean, ends), vectors)))
    return vectors


def learn(texts: DataFrame) -> Model:
    """Learn from the column ``text``: counts of all words, and vectors."""
    checkpoint_root(texts.sparkSession)
    texts = texts.select(F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    counts = texts.mapInArrow(count_words, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n")).checkpoint()
    tokens, types = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    size = F.floor(F.log2("n") * 8).alias("size")  # words of like frequency are common together
    least, held = None, 0
    for row in counts.groupBy(size).count().orderBy(F.desc("size")).collect():
        held += row["count"]
        if held > COMMON_WORDS:
            break
        least = row["size"]
    frequent = counts.where(size >= least if least is not None else F.lit(False)).toArrow()
    ranked = sorted(zip((-n for n in frequent["n"].to_pylist()), frequent["word"].to_pylist()))
    common = [word for _, word in ranked]
    weights = np.zeros(OWN_CLASSES + SHARED_CLASSES)
    for row in counts.groupBy(spark_class(F.col("word")).alias("class")).agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect():
        weights[row["class"]] = row["n"] + PRIOR * row["words"]
    for i, (n, word) in enumerate(ranked[:OWN_CLASSES]):
        weights[i] = PRIOR - n
        weights[shared_class(word)] -= weights[i]
    weights[OWN_CLASSES:] = np.maximum(weights[OWN_CLASSES:], 0) + PRIOR
    return Model(counts, tokens, types, common, np.array([-n for n, _ in ranked], np.float64), weights, train_vectors(texts, common, weights))


PIECES = ("row bigint, doc_id bigint, n_tokens bigint, n_known bigint, log_counts double, log_classes double, "
          "words array<binary>, times array<bigint>")


def score_texts(docs: DataFrame, model: Model) -> DataFrame:
    """(doc_id, n_tokens, n_known, base_score, score) of every row of (doc_id, text).

    ``n_known`` counts tokens that the training texts hold. ``score`` is the text's log10-probability
    under the model, ``base_score`` that by the words' frequencies alone.
    """
    checkpoint_root(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model._replace(counts=None))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        numbers, classes = common_classes(known.common)
        log_counts = np.append(np.log10(known.common_counts + PRIOR), 0)
        log_weights = np.log(np.where(known.class_weights > 0, known.class_weights, 1))
        rows = ((doc_id, text) for batch in batches for doc_id, text in zip(*(c.to_pylist() for c in batch.columns)))
        first = TaskContext.get().partitionId() << 33
        numbered = (((first + i, doc_id), text) for i, (doc_id, text) in enumerate(rows))
        for part in stretches(numbered, numbers, classes):
            logs = [class_log_probabilities(known.vectors, part.classes[at:at + BATCH], context_classes(
                part.classes, part.begins, np.arange(at, min(at + BATCH, len(part.classes)))))
                for at in range(part.carried, len(part.classes), BATCH)]
            logs = (np.concatenate(logs) - log_weights[part.classes[part.carried:]]) / np.log(10)
            out, at = [], 0
            for (row, doc_id), words, own in part.pieces:
                rare = Counter(words[i] for i in np.flatnonzero(own < 0).tolist())
                out.append((row, doc_id, len(own), int((own >= 0).sum()), float(log_counts[own].sum()),
                            float(logs[at:at + len(own)].sum()), list(rare), list(rare.values())))
                at += len(own)
            types = [pa.int64()] * 4 + [pa.float64()] * 2 + [pa.list_(pa.binary()), pa.list_(pa.int64())]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*out), types)], [c.split()[0] for c in PIECES.split(", ")])

    given = docs.select(F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    pieces = given.mapInArrow(scored, PIECES).checkpoint()
    rare = (pieces.select("row", F.explode(F.arrays_zip("words", "times")).alias("e")).select("row", "e.words", "e.times")
            .join(model.counts, F.col("words") == F.col("word"), "left"))
    figures = pieces.drop("words", "times").unionByName(rare.select(
        "row", F.lit(None).cast("bigint").alias("doc_id"), F.lit(0).alias("n_tokens"), F.when(F.col("n") > 0, F.col("times")).otherwise(0).alias("n_known"),
        (F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + F.lit(PRIOR))).alias("log_counts"), F.lit(0.0).alias("log_classes")))
    summed = figures.groupBy("row").agg(F.max("doc_id").alias("doc_id"), *[F.sum(c).alias(c) for c in ("n_tokens", "n_known", "log_counts", "log_classes")])
    every = float(np.log10(model.tokens + PRIOR * (model.types + 1)))
    return summed.select("doc_id", "n_tokens", "n_known", (F.col("log_counts") - F.col("n_tokens") * every).alias("base_score"),
                         (F.col("log_counts") + F.col("log_classes")).alias("score"))


def document_scores(spark: SparkSession, base_path: str) -> DataFrame:
    """Score all documents by a model of nine tenths of them; the others are ``held_out``."""
    docs = spark.read.parquet(f"{base_path}/documents.parquet").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    model = learn(docs.where(~held_out))
    return score_texts(docs, model).select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).alias("train_tokens"),
                                           "base_score", "score")
