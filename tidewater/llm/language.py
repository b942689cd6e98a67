"""Language identification by piece probabilities, summed over all segmentations.

A fixed public vocabulary gives the pieces. Every language has its own probability per piece,
and a word's likelihood is the sum over all ways to build it from pieces, found by a forward
pass. A text's likelihood is the product over its words; languages are equally likely before.

Piece probabilities are fitted by expectation maximisation on a bounded sample of about
``SAMPLE_DOCS`` documents per language, with all of their words. Spark counts the pieces; only
their sums, one per piece and language, reach the model.

A null text, or one without a letter, is ``und`` with score 0; so is every text when nothing
is labelled. Texts and words of any length are scored whole. Rows with a null lang or text teach
nothing. Repeated rows each get their result; further columns are ignored.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import checkpoint_root

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
UNKNOWN = "und"
SAMPLE_DOCS = 1000
ROUNDS = 3
#: Bytes of words looked at together; a longer word is looked at alone.
BATCH_BYTES = 1 << 16
#: Words whose likelihoods a task remembers, and text bytes it looks at together.
REMEMBERED_WORDS = 300_000
CHUNK_BYTES = 1 << 20

#: Sums below this are scaled up, so that words of any length stay within a double's range.
_TINY = 1e-100
_LETTERS = bytes(b if b >= 0x80 or chr(b).isalpha() else 0x20 for b in range(256))


def text_words(text: str) -> list[bytes]:
    """Lower-case runs of letters, non-ASCII characters included, each after a space as in the vocabulary."""
    return [b" " + word for word in text.lower().encode().translate(_LETTERS).split()]


def read_pieces(vocabulary_file: str) -> list[bytes]:
    """The vocabulary's pieces, all single bytes among them."""
    with open(vocabulary_file, "rb") as file:
        return sorted({base64.b64decode(line.split()[0]) for line in file if line.strip()} | {bytes([b]) for b in range(256)})


def in_batches(words: Iterable[bytes]) -> Iterator[list[bytes]]:
    """The words by length, in batches of ``BATCH_BYTES`` when padded to the longest."""
    batch: list[bytes] = []
    for word in sorted(words, key=len):
        if batch and len(word) * (len(batch) + 1) > BATCH_BYTES:
            yield batch
            batch = []
        batch.append(word)
    if batch:
        yield batch


class PieceTree:
    """The pieces as a tree of bytes: sorted keys (node, next byte) with the node each leads to."""

    def __init__(self, pieces: list[bytes]):
        nodes = {b"": 0}
        for piece in pieces:
            for size in range(1, len(piece) + 1):
                nodes.setdefault(piece[:size], len(nodes))
        # Words hold no zero bytes. Without steps over them, the padding ends every walk.
        steps = sorted((nodes[start[:-1]] << 8 | start[-1], node) for start, node in nodes.items() if start and start[-1])
        self.keys, self.nodes = (np.array(column, np.int64) for column in zip(*steps))
        self.piece = np.full(len(nodes), -1)
        self.piece[[nodes[piece] for piece in pieces]] = range(len(pieces))
        self.longest = max(map(len, pieces))

    def starting(self, table: np.ndarray, rows: np.ndarray, start: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """All (size, rows, pieces) of the padded words' pieces that start at this byte."""
        node = np.zeros(len(rows), np.int64)
        for end in range(start, min(start + self.longest, table.shape[1])):
            key = node << 8 | table[rows, end]
            at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            on = self.keys[at] == key
            rows, node = rows[on], self.nodes[at[on]]
            if not len(rows):
                return
            piece = self.piece[node]
            whole = piece >= 0
            yield end + 1 - start, rows[whole], piece[whole]


class PieceModel:
    """Probabilities (pieces x languages) and the sums over all segmentations that follow from them."""

    def __init__(self, pieces: list[bytes], languages: list[str], probabilities: np.ndarray | None = None):
        self.languages, self.tree = languages, PieceTree(pieces)
        self.probabilities = np.full((len(pieces), len(languages)), 1 / len(pieces)) if probabilities is None else probabilities

    def forward(self, words: list[bytes], every_byte: bool = False) -> np.ndarray:
        """Logarithms of the words' likelihoods (word, language), or of the sums up to every byte of them."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        width, ring = int(lengths.max()), self.tree.longest + 1
        table = padded(words, width)
        sums = np.zeros((ring, len(words), len(self.languages)))
        sums[0] = 1
        scale, whole = np.zeros(sums.shape[1:]), np.zeros(sums.shape[1:])
        steps = np.zeros((width + 1, *scale.shape)) if every_byte else None
        for start in range(width + 1):
            rows = np.flatnonzero(lengths >= start)
            now = sums[start % ring]
            low = (now < _TINY) & (now > 0)
            if low.any():
                factor = np.where(low, now, 1)
                sums /= factor
                scale += np.log(factor)
            logs = np.log(now[rows]) + scale[rows]
            if every_byte:
                steps[start, rows] = logs
            ended = lengths[rows] == start
            whole[rows[ended]] = logs[ended]
            for size, own, pieces in self.tree.starting(table, rows[~ended], start):
                sums[(start + size) % ring, own] += now[own] * self.probabilities[pieces]
            now[:] = 0
        return steps if every_byte else whole

    def expected_counts(self, words: list[bytes], weights: np.ndarray) -> np.ndarray:
        """How often each piece is used, averaged over the segmentations of the words, which count ``weights`` (word, language) times.

        Goes back from the ends: a piece's share of the segmentations through its end is its
        probability times the sum up to its start, over the sum up to its end.
        """
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        table, sums = padded(words, int(lengths.max())), self.forward(words, every_byte=True)
        through = np.zeros_like(sums)
        through[lengths, np.arange(len(words))] = weights
        counts = np.zeros_like(self.probabilities)
        for start in range(len(sums) - 2, -1, -1):
            for size, rows, pieces in self.tree.starting(table, np.flatnonzero(lengths > start), start):
                share = self.probabilities[pieces] * np.exp(sums[start, rows] - sums[start + size, rows])
                used = share * through[start + size, rows]
                np.add.at(counts, pieces, used)
                through[start, rows] += used
        return counts


def padded(words: list[bytes], width: int) -> np.ndarray:
    """The words' bytes as rows of a table, filled up with zeros."""
    return np.array(words, f"S{width}").view(np.uint8).reshape(len(words), width)


class TextScorer:
    """Language scores of texts, remembering a bounded number of word likelihoods."""

    def __init__(self, model: PieceModel):
        self.model = model
        self.place: dict[bytes, int] = {}
        self.scores = np.zeros((0, len(model.languages)))

    def learn(self, texts: list[list[bytes]]) -> None:
        if len(self.place) > REMEMBERED_WORDS:
            self.place, self.scores = {}, self.scores[:0]
        found = [self.scores]
        for batch in in_batches({w for words in texts for w in words} - self.place.keys()):
            found.append(self.model.forward(batch))
            self.place.update(zip(batch, range(len(self.place), len(self.place) + len(batch))))
        self.scores = np.concatenate(found)

    def score(self, words: list[bytes]) -> tuple[str, float]:
        total = self.scores[np.fromiter(map(self.place.__getitem__, words), np.int64, len(words))].sum(axis=0)
        best = int(total.argmax())
        return self.model.languages[best], float(1 / np.exp(total - total[best]).sum())


def word_counts(docs: DataFrame) -> DataFrame:
    """(lang, word, n), summed per batch before the shuffle."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: dict[tuple[str, bytes], int] = {}
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
                for word in text_words(text):
                    counts[lang, word] = counts.get((lang, word), 0) + 1
            yield pa.record_batch([pa.array([lang for lang, _ in counts], pa.string()), pa.array([w for _, w in counts], pa.binary()),
                                   pa.array(counts.values(), pa.int64())], names=["lang", "word", "n"])

    return docs.select("lang", "text").mapInArrow(counted, "lang string, word binary, n bigint").groupBy("lang", "word").agg(
        F.sum("n").alias("n"))


def piece_counts(words: DataFrame, model: PieceModel) -> DataFrame:
    """(piece, language, n): how often the pieces are used in the counted words, by the model so far."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = {lang: i for i, lang in enumerate(model.languages)}
        total = np.zeros_like(model.probabilities)
        for batch in batches:
            weights: dict[bytes, np.ndarray] = {}
            for lang, word, n in zip(*(batch[c].to_pylist() for c in ("lang", "word", "n"))):
                weights.setdefault(word, np.zeros(len(place)))[place[lang]] += n
            for part in in_batches(weights):
                total += model.expected_counts(part, np.array([weights[word] for word in part]))
        pieces, languages = total.nonzero()
        yield pa.record_batch([pa.array(pieces, pa.int32()), pa.array(languages, pa.int32()), pa.array(total[pieces, languages])],
                              names=["piece", "language", "n"])

    return words.mapInArrow(counted, "piece int, language int, n double").groupBy("piece", "language").agg(F.sum("n").alias("n"))


def learn_languages(labelled: DataFrame, pieces: list[bytes]) -> PieceModel:
    """Fit a model to a sample of documents with ``doc_id``, ``text`` and ``lang``."""
    usable = labelled.where("lang is not null and text is not null")
    sizes = usable.groupBy("lang").count()
    languages = sorted(row.lang for row in sizes.select("lang").collect())
    draw = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 30)) / float(1 << 30)
    model = PieceModel(pieces, languages)
    if not languages:
        return model
    checkpoint_root(labelled.sparkSession)
    words = word_counts(usable.join(sizes, "lang").where(draw * F.col("count") < SAMPLE_DOCS)).checkpoint()
    for _ in range(ROUNDS):
        used = piece_counts(words, model).toArrow()
        counts = np.full_like(model.probabilities, 0.01)
        counts[used["piece"].to_numpy(), used["language"].to_numpy()] += used["n"].to_numpy()
        model.probabilities = counts / counts.sum(axis=0)
    return model


def identify(text: Column, model: PieceModel) -> Column:
    """A struct of the likeliest language and its probability among the learned ones."""
    result = pa.struct([("lang", pa.string()), ("score", pa.float64())])

    @F.arrow_udf("struct<lang:string, score:double>")
    def identified(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = TextScorer(model)
        for texts in batches:
            found: list[tuple[str, float]] = []
            waiting: list[list[bytes]] = []
            held = 0
            for i, text in enumerate(texts):
                value = text.as_py() or ""
                waiting.append(text_words(value) if model.languages and any(map(str.isalpha, value)) else [])
                held += len(value)
                if held > CHUNK_BYTES or i == len(texts) - 1:
                    scorer.learn(waiting)
                    found += [scorer.score(words) if words else (UNKNOWN, 0.0) for words in waiting]
                    waiting, held = [], 0
            yield pa.array([{"lang": lang, "score": score} for lang, score in found], result)

    return identified(text)


def document_languages(spark: SparkSession, base_path: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Predict every document's language, having learned from three quarters of them."""
    docs = spark.read.parquet(f"{base_path}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    pieces = read_pieces(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
    model = learn_languages(docs.where(~held_out), pieces)
    return docs.select("doc_id", held_out.alias("held_out"), identify(F.col("text"), model).alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")
