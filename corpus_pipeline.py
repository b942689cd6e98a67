"""From crawled documents to training tokens.

``STAGES`` lists the stages in order. Each takes (spark, docs, base_path) and returns the documents
that go on, in the columns of ``documents``; the last returns the packed token ids with counts and digests.
Every stage works on all that the one before kept, written as Parquet in between, so a lost
executor costs no more than the stage at hand.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.columns import free_name
from tidewater.llm import byte_bpe, contamination, language, simhash, substrings
from tidewater.session import run_folder


#: Bytes of text that Python workers are sent at once, unless a single text is longer.
BATCH_BYTES = 1 << 20

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def in_small_batches(stage: Stage) -> Stage:
    """Let the stage's texts reach Python by their size, not ten thousand at a time, however long they are."""
    @wraps(stage)
    def bounded(spark: SparkSession, docs: DataFrame, base_path: str) -> DataFrame:
        spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
        return stage(spark, docs, base_path)

    return bounded


def _packed(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text``, with all other columns in one, so that their names clash with no operator's."""
    return docs.select("doc_id", "text", F.struct(*[c for c in docs.columns if c != "text"]).alias("others"))


def _with_text(packed: DataFrame, text: Column, columns: list[str]) -> DataFrame:
    """The documents, unpacked again, with a new text and its length."""
    docs = packed.select(text.alias("text"), "others.*")
    return docs.withColumn("n_chars", F.length("text").cast("long")).select(*columns)


@in_small_batches
def known_languages(spark: SparkSession, docs: DataFrame, base_path: str) -> DataFrame:
    """Drop documents without any language: null, empty, or without a letter.

    If no document is labelled, there are no languages to tell apart, and every text with a letter stays.
    """
    pieces = language.read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], language.VOCABULARY_FILE))
    model = language.learn_languages(docs, pieces)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    name = free_name(docs, "language")
    found = docs.withColumn(name, language.identify(F.col("text"), model))
    return found.where(F.col(f"{name}.lang") != language.UNKNOWN).select(*docs.columns)


@in_small_batches
def one_of_each(spark: SparkSession, docs: DataFrame, base_path: str) -> DataFrame:
    """Keep of every group of near-duplicates the document with the smallest doc_id, once.

    Rows are told apart by doc_id and text, as a doc_id may be null or stand for several texts.
    """
    key = free_name(docs, "key")
    rows = docs.withColumn(key, F.struct(F.col("doc_id").isNull().alias("unnamed"), F.coalesce("doc_id", F.lit(0)).alias("id"),
                                         F.xxhash64("text").alias("text")))
    groups = simhash.with_components(rows.select("text", "doc_id", key)).groupBy("component")
    return rows.join(groups.agg(F.min(key).alias(key)), key, "left_semi").dropDuplicates([key]).select(*docs.columns)


@in_small_batches
def new_text(spark: SparkSession, docs: DataFrame, base_path: str) -> DataFrame:
    """Cut passages that an earlier document holds, with any character they cut in half.

    Documents of which nothing is left go, as do null and empty texts. Of rows that share a doc_id none counts as earlier.
    """
    found = substrings.without_repeats(_packed(docs))
    whole = F.replace(F.make_valid_utf8(F.col("kept").cast("string")), F.lit("�"), F.lit(""))
    text = F.when(F.size("removed") == 0, F.col("text").cast("string")).otherwise(whole)
    return _with_text(found, text, docs.columns).where("n_chars > 0")


@in_small_batches
def without_benchmarks(spark: SparkSession, docs: DataFrame, base_path: str) -> DataFrame:
    """Cut passages of benchmark items. Null texts and repeated rows stay."""
    items = spark.read.parquet(f"{base_path}/benchmark.parquet")
    return _with_text(contamination.remove_items(_packed(docs), items), F.col("text"), docs.columns)


@in_small_batches
def tokens(spark: SparkSession, docs: DataFrame, base_path: str) -> DataFrame:
    """Encode the remaining texts, a null one to no ids. Ids that don't decode to their text end the run with an error.

    Repeated rows each get their ids; columns other than doc_id go.
    """
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE))
    found = byte_bpe.token_round_trip(docs, ranks)
    same = F.col("decoded_sha256") == F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)
    wrong = F.raise_error(F.concat(F.lit("token ids don't decode to the text of document "), F.coalesce(F.col("doc_id").cast("string"), F.lit("null"))))
    return found.withColumn("decoded_sha256", F.when(same, F.col("decoded_sha256")).otherwise(wrong)).drop("text")


STAGES = [
    ("language_id", known_languages),
    ("near_duplicates", one_of_each),
    ("repeated_passages", new_text),
    ("decontamination", without_benchmarks),
    ("tokens", tokens),
]


def run(spark: SparkSession, base_path: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = spark.read.parquet(f"{base_path}/documents.parquet")
    folder = run_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, base_path).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
