"""Stream sources, micro-batch sinks and a runner for finite replays."""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tidewater.operators.dedup import first_per_key
from tidewater.sources.tables import SCHEMAS, table_path


def stream_path(path: str) -> str:
    """A file-stream path for ``path``: folders stream their arriving files; a single local
    file is addressed through a one-file glob, since the file source watches folders."""
    if os.path.isfile(path):
        return f"{path[:-1]}[{path[-1]}]"
    return path


def read_stream(spark: SparkSession, path: str, schema: str, max_files: int | None = None) -> DataFrame:
    """Stream the Parquet files arriving under ``path`` with a declared schema."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(stream_path(path))


def source_stream(spark: SparkSession, base: str, name: str, max_files: int | None = None) -> DataFrame:
    """Stream raw source ``name`` under ``base``."""
    return read_stream(spark, table_path(base, name), SCHEMAS[name], max_files)


def run_available(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process everything available now in micro-batches, then stop; a rerun with the same
    checkpoint resumes after the last committed batch."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def split_ddl(ddl: str) -> list[str]:
    """Split a DDL column list on top-level commas (not those inside ``DECIMAL(18,2)`` or ``<...>``)."""
    out, depth, cur = [], 0, ""
    for ch in ddl:
        if ch in "(<":
            depth += 1
        elif ch in ")>":
            depth -= 1
        if ch == "," and depth == 0:
            out.append(cur.strip())
            cur = ""
        else:
            cur += ch
    if cur.strip():
        out.append(cur.strip())
    return out


def _mkdirs(spark: SparkSession, path: str) -> None:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(p)


def touched_groups(rows: DataFrame, batch_id: int, key: str, group: str, order: Sequence[Column]) -> DataFrame:
    """All rows of the groups that a batch changes, the winner per ``key`` only.

    ``rows`` are a batch-fed table's rows up to the batch. A row that moves its key to another
    group changes both; a group left without rows stays as one row with a NULL ``key``. Earlier
    rows are filtered against the batch's few keys and groups before anything is sorted.
    """
    brought = rows.where(F.col("batch_id") == batch_id).select(key).distinct()
    groups = rows.join(brought, key, "left_semi").select(group).distinct()
    members = rows.join(groups, group, "left_semi").select(key).distinct()
    return groups.join(first_per_key(rows.join(members, key, "left_semi"), [key], order), group, "left")


class BatchTable:
    """A table fed by micro-batches and resolved on read.

    Each micro-batch writes its rows to its own folder ``batch_id=N`` (overwritten when the
    batch is retried, so retries are idempotent); readers see the union of all batches and
    pick the winning row per key. Writes never rewrite earlier batches, so a batch costs
    what it carries.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, partition_by: Sequence[str] = ()):
        self.path = path.rstrip("/")
        self.schema = schema
        self.partition_by = list(partition_by)
        _mkdirs(spark, self.path)

    def write(self, df: DataFrame, batch_id: int) -> None:
        cols = [c.split(None, 1) for c in self._columns()]
        out = df.select(*[F.col(n.strip("`")).cast(t).alias(n.strip("`")) for n, t in cols])
        if self.partition_by:
            # Gather each partition value's rows so a batch writes few files per folder.
            out = out.hint("rebalance", *self.partition_by)
        (out.write.mode("overwrite").partitionBy(*self.partition_by)
         .parquet(f"{self.path}/batch_id={batch_id}"))

    def writer(self, transform: Callable[[DataFrame, int], DataFrame] | None = None) -> Callable[[DataFrame, int], None]:
        def write(df: DataFrame, batch_id: int) -> None:
            self.write(transform(df, batch_id) if transform else df, batch_id)
        return write

    def _columns(self) -> list[str]:
        cols = split_ddl(self.schema)
        parts = [c for c in cols if c.split()[0] in self.partition_by]
        return [c for c in cols if c.split()[0] not in self.partition_by] + parts

    def rows(self, spark: SparkSession, before_batch: int | None = None) -> DataFrame:
        """All rows of all batches (or of batches before ``before_batch``), with ``batch_id``."""
        df = spark.read.schema(", ".join(self._columns()) + ", batch_id BIGINT").parquet(self.path)
        if before_batch is not None:
            df = df.where(F.col("batch_id") < before_batch)
        return df

    def latest(self, spark: SparkSession, keys: Sequence[str], order: Sequence[Column],
               before_batch: int | None = None) -> DataFrame:
        """The winning row per key: first under ``order`` (e.g. newest batch, highest seq)."""
        return first_per_key(self.rows(spark, before_batch), keys, order)

    def once(self, spark: SparkSession, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
        """``latest`` for tables whose batches hold each key once: as long as there is only one batch,
        its rows are read as they are, without a shuffle."""
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.path)
        found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(path)
        batches = [status for status in found if status.getPath().getName().startswith("batch_id=")]
        return self.rows(spark) if len(batches) == 1 else self.latest(spark, keys, order)

    def last_batch(self, spark: SparkSession) -> int | None:
        return self.rows(spark).agg(F.max("batch_id")).first()[0]

    def compact_to(self, spark: SparkSession, resolved: DataFrame, target: str) -> "BatchTable":
        """Write ``resolved`` (this table's resolved view, e.g. ``latest(...)``) to a new
        table at ``target`` as the single batch holding everything up to the last batch
        id, never over the folder being read. Later batches continue in the new table
        with higher ids, and reads of it resolve the same way."""
        last = self.last_batch(spark)
        out = BatchTable(spark, target, self.schema, self.partition_by)
        if last is not None:
            out.write(resolved.drop("batch_id") if "batch_id" in resolved.columns else resolved, last)
        return out

