"""Web archives (WARC) as a Spark data source, and a writer with revisit records.

Reading: ``spark.dataSource.register(WarcSource)``, then
``spark.read.format("warc").load(folder)``. Files are planned into partitions of about equal
bytes. Predicates on the record type and the other header columns reach the reader, which
parses a record's headers first and only then decides whether to decode its payload.

Writing: Spark's own text writer puts one record per row into gzip files, so retried tasks
and any file system Spark knows are covered.

Edge cases: a null html is an empty payload; a null url leaves its header out and reads back
as null; an empty table gives an archive without records; further columns are ignored. Rows
that repeat a page_id with one payload are equal records.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, EqualTo, In, InputPartition, IsNotNull

from tidewater.session import run_folder

PUSHDOWN_CONF = "spark.sql.python.filterPushdown.enabled"
#: Header columns and the record headers they come from.
HEADERS = {
    "record_id": "WARC-Record-ID",
    "record_type": "WARC-Type",
    "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
    "payload_digest": "WARC-Payload-Digest",
}
SCHEMA = pa.schema([(name, pa.string()) for name in HEADERS] + [("content_length", pa.int64()), ("payload", pa.binary())])
#: Records are handed to Spark whenever their payloads reach this many bytes.
BATCH_BYTES = 4 << 20


@dataclass
class Files(InputPartition):
    paths: list[str]


class WarcSource(DataSource):
    """Options: ``path``, and ``partitionBytes`` of compressed files per partition."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return ", ".join(f"{name} string" for name in HEADERS) + ", content_length bigint, payload binary"

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options["path"], int(self.options.get("partitionBytes", 16 << 20)))


class WarcReader(DataSourceReader):
    def __init__(self, path: str, partition_bytes: int):
        self.path = path
        self.partition_bytes = partition_bytes
        self.wanted: dict[str, set[str]] = {}

    def pushFilters(self, filters):
        """Keep equality and membership tests on header columns; hand back all others."""
        for test in filters:
            column = test.attribute[0] if len(getattr(test, "attribute", ())) == 1 else None
            if isinstance(test, EqualTo) and column in HEADERS:
                values = {test.value}
            elif isinstance(test, In) and column in HEADERS:
                values = set(test.value)
            else:
                if not (isinstance(test, IsNotNull) and column in self.wanted):
                    yield test
                continue
            self.wanted[column] = self.wanted.get(column, values) & values

    def partitions(self) -> list[Files]:
        system, root = fs.FileSystem.from_uri(self.path)
        found = [f for f in system.get_file_info(fs.FileSelector(root)) if f.is_file and not f.base_name.startswith(("_", "."))]
        groups: list[Files] = []
        room = 0
        for file in sorted(found, key=lambda f: f.path):
            if room < file.size or not groups:
                groups.append(Files([]))
                room = self.partition_bytes
            groups[-1].paths.append(file.path)
            room -= file.size
        return groups or [Files([])]

    def read(self, partition: Files) -> Iterator[pa.RecordBatch]:
        system, _ = fs.FileSystem.from_uri(self.path)
        rows: list[tuple] = []
        held = 0
        for path in partition.paths:
            with system.open_input_stream(path, compression=None) as raw, \
                    io.BufferedReader(gzip.GzipFile(fileobj=raw), 1 << 20) as file:
                for row in read_records(file, self.wanted):
                    rows.append(row)
                    held += 500 + len(row[-1])
                    if held > BATCH_BYTES:
                        yield as_batch(rows)
                        rows, held = [], 0
        if rows:
            yield as_batch(rows)


def as_batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.record_batch([pa.array(values, field.type) for values, field in zip(zip(*rows), SCHEMA)], schema=SCHEMA)


def read_records(file: io.BufferedReader, wanted: dict[str, set[str]]) -> Iterator[tuple]:
    """The records whose headers pass; the payloads of all others are passed over unread."""
    while line := file.readline():
        if not line.startswith(b"WARC/"):
            continue
        headers = {}
        while (line := file.readline()) not in (b"\r\n", b"\n", b""):
            name, _, value = line.decode("utf-8", "replace").partition(":")
            headers[name.lower()] = value.strip()
        length = int(headers.get("content-length", 0))
        values = {name: headers.get(header.lower()) for name, header in HEADERS.items()}
        if all(values[name] in allowed for name, allowed in wanted.items()):
            yield *values.values(), length, file.read(length)
        else:
            while length > 0 and (skipped := len(file.read(min(length, 1 << 20)))):
                length -= skipped


def base32_sha1(payload: Column) -> Column:
    """SHA-1 as 32 upper-case base32 digits: five bytes are ten hexadecimal or eight base32 digits."""
    digest = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digest, i, 10), 16, 32), 8, "0") for i in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def with_revisits(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Add payload, payload_digest and refers_to: the page with the smallest id of those with
    an equal payload of at least ``min_bytes`` bytes, null for that page itself."""
    paged = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("payload")).withColumn(
        "payload_digest", base32_sha1(F.col("payload")))
    repeated = (paged.where(F.octet_length("payload") >= min_bytes)
                .groupBy("payload_digest").agg(F.min("page_id").alias("first_id"), F.count("*").alias("copies"))
                .where("copies > 1").drop("copies"))
    return paged.join(repeated, "payload_digest", "left").withColumn(
        "refers_to", F.when(F.col("page_id") > F.col("first_id"), F.col("first_id"))).drop("first_id")


def write_archive(pages: DataFrame, path: str) -> None:
    """One response record per page, or a revisit record without payload where refers_to is set."""
    revisit = F.col("refers_to").isNotNull()
    body = F.when(revisit, "").otherwise(F.col("payload"))

    def header(name: str, value: Column) -> Column:
        return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))

    def page_urn(page_id: Column) -> Column:
        return F.concat(F.lit("<urn:page:"), page_id.cast("string"), F.lit(">"))

    record = F.concat(
        F.lit("WARC/1.1\r\n"),
        header("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        header("WARC-Record-ID", page_urn(F.col("page_id"))),
        header("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]+", " ")),
        header("WARC-Refers-To", page_urn(F.col("refers_to"))),
        header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("payload_digest"))),
        F.lit("Content-Type: text/html; charset=utf-8\r\n"),
        header("Content-Length", F.octet_length(body).cast("string")),
        F.lit("\r\n"), body)
    pages.select(record.alias("value")).write.option("lineSep", "\r\n\r\n").text(path, compression="gzip")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """All records below ``path`` under the columns of :class:`WarcSource`."""
    spark.conf.set(PUSHDOWN_CONF, "true")
    spark.dataSource.register(WarcSource)
    return spark.read.format("warc").load(path)


def archived_pages(spark: SparkSession, path: str) -> DataFrame:
    """Per page its record type and the length and digest of its full payload.

    Revisit records take both from the response they refer to, whose payload is the only one
    read. Each record type has its own load, because Spark keeps pushed predicates per load.
    """
    page_id = F.regexp_extract("record_id", r"<urn:page:(-?\d+)>", 1).try_cast("long").alias("page_id")
    responses = read_archive(spark, path).where("record_type = 'response'").select(
        page_id, "record_id", F.octet_length("payload").cast("long").alias("payload_bytes"),
        base32_sha1(F.col("payload")).alias("payload_digest"))
    revisits = read_archive(spark, path).where("record_type = 'revisit'").select(
        page_id, F.col("refers_to").alias("record_id"))
    originals = responses.select("record_id", "payload_bytes", "payload_digest", F.col("page_id").alias("refers_to")).distinct()
    return responses.select("page_id", "payload_bytes", "payload_digest", F.lit("response").alias("record_type"),
                            F.lit(None).cast("long").alias("refers_to")).unionByName(
        revisits.join(originals, "record_id").select(
            "page_id", "payload_bytes", "payload_digest", F.lit("revisit").alias("record_type"), "refers_to"))


def page_archive(spark: SparkSession, base_path: str) -> DataFrame:
    """Archive every crawled page, equal payloads once, and read the archive back."""
    folder = run_folder(spark, "warc")
    write_archive(with_revisits(spark.read.parquet(f"{base_path}/pages.parquet")), folder)
    return archived_pages(spark, folder)
