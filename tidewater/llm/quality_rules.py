"""Text quality by a sparse ensemble of rules over text statistics.

Shallow trees propose conjunctions of thresholds ("upper_share > 0.4 and words > 12"), a
logistic regression with a lasso penalty keeps and weighs the few that help, and the result
is compiled into one Spark column expression over the statistics.

Trees and weights are fitted on about ``SAMPLE_ROWS`` labelled rows; scoring covers all.

A null text counts as empty and is scored like any other. Where the labels hold one value
only, every score is that value; without any labels it is 0.5. A document with several labels
teaches each of them. Repeated rows each get their score; further columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import checkpoint_root

SAMPLE_ROWS = 20_000
TREES = 30
TREE_DEPTH = 3
LASSO = 0.0005
THRESHOLD = 0.3

STATISTICS = ["bytes", "words", "word_bytes", "upper_share", "digit_share", "mark_share", "symbol_share", "line_bytes",
              "distinct_words", "repeated_neighbours", "top_word", "distinct_lines", "bare_words", "other_share"]

_KINDS = np.zeros(256, np.int64)
for _kind, _characters in enumerate(("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", "!?.,;:'\"()-", "|$%&*#@<>{}[]\\/^~_=+`"), 1):
    _KINDS[list(_characters.encode())] = _kind
_KINDS[0x80:] = 5


def text_statistics(text: bytes) -> list[float]:
    """The values of ``STATISTICS`` for UTF-8 text; shares are between 0 and 1."""
    size = max(1, len(text))
    kinds = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    upper, digits, marks, symbols, other = np.bincount(_KINDS, weights=kinds, minlength=6)[1:] / size
    words, lines = text.split(), text.split(b"\n")
    n = max(1, len(words))
    counts: dict[bytes, int] = {}
    for word in words:
        counts[word] = counts.get(word, 0) + 1
    return [len(text), len(words), sum(map(len, words)) / n, upper, digits, marks, symbols, len(text) / len(lines),
            len(counts) / n, sum(map(bytes.__eq__, words, words[1:])) / n, max(counts.values(), default=0) / n,
            len(set(lines)) / len(lines), sum(map(bytes.isalpha, words)) / n, other]


def with_statistics(docs: DataFrame) -> DataFrame:
    """(doc_id, statistics...) per row."""
    schema = pa.schema([("doc_id", pa.int64())] + [(name, pa.float64()) for name in STATISTICS])

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [text_statistics(t.as_py() or b"") for t in batch["text"]]
            values = np.array(rows, float).reshape(-1, len(STATISTICS))
            yield pa.record_batch([batch["doc_id"].cast(pa.int64()), *map(pa.array, values.T.copy())], schema=schema)

    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        measured, "doc_id bigint, " + ", ".join(f"{name} double" for name in STATISTICS))


#: A rule: (statistic, whether the value is above the threshold, threshold), all of which must hold.
Rule = tuple[tuple[str, bool, float], ...]


def tree_paths(node, path: Rule = ()) -> Iterator[Rule]:
    """The conjunctions from a fitted tree's root to all its other nodes."""
    if path:
        yield path
    if node.subtreeDepth() > 0:
        name, threshold = STATISTICS[node.split().featureIndex()], node.split().threshold()
        yield from tree_paths(node.leftChild(), (*path, (name, False, threshold)))
        yield from tree_paths(node.rightChild(), (*path, (name, True, threshold)))


def rule_column(rule: Rule) -> Column:
    """1.0 where all conditions of the rule hold, else 0.0."""
    holds = F.lit(True)
    for name, above, threshold in rule:
        holds &= F.col(name) > threshold if above else F.col(name) <= threshold
    return holds.cast("double")


def score_column(weights: dict[Rule, float], intercept: float) -> Column:
    total = F.lit(float(intercept))
    for rule, weight in weights.items():
        total += rule_column(rule) * float(weight)
    return 1 / (1 + F.exp(-total))


def fit_rules(labelled: DataFrame, label: str) -> Column:
    """The score expression learned from rows with statistics and a 0/1 label."""
    known = labelled.where(F.col(label).isNotNull())
    n = known.count()
    drawn = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 30)) * float(n) < float(SAMPLE_ROWS << 30)
    sample = known.where(drawn).withColumn("label", F.col(label).cast("double")).coalesce(8).checkpoint()
    shares = sample.agg(F.avg("label")).first()[0]
    if shares in (None, 0.0, 1.0):
        return F.lit(0.5 if shares is None else shares)
    forest = RandomForestClassifier(featuresCol="statistics", numTrees=TREES, maxDepth=TREE_DEPTH, seed=7,
                                    featureSubsetStrategy="onethird").fit(
        VectorAssembler(inputCols=STATISTICS, outputCol="statistics").transform(sample))
    rules = sorted({rule for tree in forest.trees for rule in tree_paths(tree._call_java("rootNode"))})
    held = sample.select("label", F.array(*map(rule_column, rules)).alias("held"))
    fitted = LogisticRegression(featuresCol="rules", regParam=LASSO, elasticNetParam=1.0, standardization=False).fit(
        held.select("label", array_to_vector("held").alias("rules")))
    weights = {rule: w for rule, w in zip(rules, fitted.coefficients.toArray()) if w}
    return score_column(weights, fitted.intercept)


def document_quality(spark: SparkSession, base_path: str) -> DataFrame:
    """Score every document's quality, having learned from the labels of four fifths of them."""
    checkpoint_root(spark)
    measured = with_statistics(spark.read.parquet(f"{base_path}/documents.parquet")).checkpoint()
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    labels = spark.read.parquet(f"{base_path}/labels.parquet").select("doc_id", "quality")
    score = fit_rules(measured.where(~held_out).join(labels, "doc_id"), "quality")
    return measured.select("doc_id", held_out.alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= THRESHOLD).cast("int"))
