"""Web archives (WARC files) as a Spark data source, and an archive of pages without repeated payloads.

``register(spark)`` makes the format known to a session::

    pages = spark.read.format("warc").load("s3://crawl/2025-11")
    pages.where("record_type = 'response' and target_uri like 'https://example.org/%'")

Conditions on header columns reach the reader, which parses a record's headers
first and passes over the block of one that isn't wanted. A schema without
``payload`` leaves out all payloads.

Load the archive anew for each query: Spark 4.1 applies the conditions that a
DataFrame of a Python data source was last read with to a later query on the
same DataFrame that has none for the reader.
"""

from __future__ import annotations

import gzip
import io
import uuid
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from typing import IO, Any

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import datasource as ds
from pyspark.sql.types import StructType

from dialcast.session import scratch_dir

#: Header field behind each text column.
HEADERS = {
    "record_id": "WARC-Record-ID",
    "record_type": "WARC-Type",
    "target_uri": "WARC-Target-URI",
    "date": "WARC-Date",
    "refers_to": "WARC-Refers-To",
    "payload_digest": "WARC-Payload-Digest",
}
SCHEMA = ", ".join(f"{name} string" for name in HEADERS) + ", payload_length long, payload binary"
_TYPES = {**dict.fromkeys(HEADERS, pa.string()), "payload_length": pa.int64(), "payload": pa.binary()}

_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP = "application/http; msgtype=response"
_IN_BRACKETS = ("record_id", "refers_to")

BATCH_BYTES = 8 << 20
BATCH_RECORDS = 10_000


def _file_system(path: str) -> tuple[pafs.FileSystem, str]:
    return pafs.FileSystem.from_uri(path if "://" in path or path.startswith("file:") else f"file://{path}")


# -- records --------------------------------------------------------------------
def _header_text(value: str) -> str:
    """A header's value on one line: line breaks are percent-encoded, as in a URI."""
    return value.replace("\r", "%0D").replace("\n", "%0A").strip()


def write_record(record: dict[str, Any]) -> bytes:
    """One record. Its block is an HTTP response with the payload; a revisit's has the headers alone."""
    payload = record["payload"] or b""
    length = len(payload) if record["payload_length"] is None else record["payload_length"]
    http = f"HTTP/1.1 200 OK\r\nContent-Length: {length}\r\n\r\n".encode()
    lines = ["WARC/1.1"]
    for name, header in HEADERS.items():
        if record[name] is not None:
            text = _header_text(record[name])
            lines.append(f"{header}: <{text}>" if name in _IN_BRACKETS else f"{header}: {text}")
    if record["record_type"] == "revisit":
        lines.append(f"WARC-Profile: {_SAME_PAYLOAD}")
    lines += [f"Content-Type: {_HTTP}", f"Content-Length: {len(http) + len(payload)}", "", ""]
    return "\r\n".join(lines).encode() + http + payload + b"\r\n\r\n"


def _read_headers(stream: IO[bytes]) -> dict[str, str]:
    """Header fields up to the empty line, by lower-case name; a folded line continues the one before."""
    fields: dict[str, str] = {}
    name = ""
    while (line := stream.readline()).strip():
        text = line.decode("utf-8", "replace").rstrip("\r\n")
        if text[0] in " \t":
            fields[name] = f"{fields.get(name, '')} {text.strip()}"
        else:
            name, _, value = text.partition(":")
            name = name.strip().lower()
            fields[name] = value.strip()
    return fields


def read_records(stream: IO[bytes], wanted: Callable[[dict[str, Any]], bool], columns: Iterable[str]) -> Iterator[dict[str, Any]]:
    """The wanted records of an open archive; ``wanted`` sees the header columns only."""
    inside = {"payload", "payload_length"} & set(columns)
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {line[:40]!r}")
        fields = _read_headers(stream)
        left = int(fields["content-length"])
        record: dict[str, Any] = {name: fields.get(header.lower()) for name, header in HEADERS.items()}
        for name in _IN_BRACKETS:
            record[name] = record[name] and record[name].removeprefix("<").removesuffix(">")
        if wanted(record):
            if inside:
                http = {}
                if fields.get("content-type", "").startswith("application/http"):
                    begin = stream.tell()
                    stream.readline()
                    http = _read_headers(stream)
                    left -= stream.tell() - begin
                known = http.get("content-length", "") if record["record_type"] == "revisit" else ""
                record["payload_length"] = int(known) if known.isdecimal() else left
                if "payload" in columns and record["record_type"] != "revisit":
                    record["payload"] = stream.read(left)
                    left = 0
            yield record
        stream.seek(left, 1)


# -- reading --------------------------------------------------------------------
_TESTS: dict[type[ds.Filter], Callable[[Any, Any], bool]] = {
    ds.EqualTo: lambda value, other: value is not None and value == other,
    ds.In: lambda value, others: value is not None and value in others,
    ds.StringStartsWith: lambda value, part: value is not None and value.startswith(part),
    ds.StringEndsWith: lambda value, part: value is not None and value.endswith(part),
    ds.StringContains: lambda value, part: value is not None and part in value,
    ds.IsNotNull: lambda value, _: value is not None,
    ds.IsNull: lambda value, _: value is None,
}


@dataclass
class ArchiveFiles(ds.InputPartition):
    """Archive files that one task reads."""

    paths: list[str]


class WarcReader(ds.DataSourceReader):
    def __init__(self, schema: StructType, options: dict[str, str]):
        self.columns = schema.names
        self.path = options["path"]
        self.task_bytes = int(options.get("taskbytes", 128 << 20))
        self.conditions: list[tuple[type[ds.Filter], str, Any]] = []
        if unknown := set(self.columns) - set(_TYPES):
            raise ValueError(f"no such columns in a WARC record: {sorted(unknown)}")

    def pushFilters(self, filters: list[ds.Filter]) -> Iterable[ds.Filter]:
        for condition in filters:
            if type(condition) in _TESTS and condition.attribute[0] in HEADERS:
                self.conditions.append((type(condition), condition.attribute[0], getattr(condition, "value", None)))
            else:
                yield condition

    def partitions(self) -> list[ArchiveFiles]:
        """Small files share a task; a file is never split, as records have no marks to find them by."""
        files, root = _file_system(self.path)
        found = files.get_file_info(pafs.FileSelector(root, recursive=True))
        groups, size = [ArchiveFiles([])], 0
        for info in sorted(found, key=lambda info: info.path):
            if not info.is_file or info.base_name.startswith(("_", ".")) or not info.path.endswith((".warc", ".warc.gz")):
                continue
            if groups[-1].paths and size + info.size > self.task_bytes:
                groups.append(ArchiveFiles([]))
                size = 0
            groups[-1].paths.append(info.path)
            size += info.size
        return groups

    def _wanted(self, record: dict[str, Any]) -> bool:
        return all(_TESTS[kind](record[name], value) for kind, name, value in self.conditions)

    def read(self, partition: ArchiveFiles) -> Iterator[pa.RecordBatch]:
        files, _ = _file_system(self.path)
        schema = pa.schema([(name, _TYPES[name]) for name in self.columns])
        rows: list[dict[str, Any]] = []
        size = 0
        for path in partition.paths:
            with files.open_input_file(path) as raw:
                stream = gzip.GzipFile(fileobj=raw) if path.endswith(".gz") else io.BufferedReader(raw, 1 << 20)
                for record in read_records(stream, self._wanted, self.columns):
                    rows.append(record)
                    size += len(record.get("payload") or b"")
                    if size >= BATCH_BYTES or len(rows) >= BATCH_RECORDS:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)


# -- writing --------------------------------------------------------------------
@dataclass
class WrittenFiles(ds.WriterCommitMessage):
    """Files that a task has finished, still under names that readers pass over."""

    names: list[str]


class WarcWriter(ds.DataSourceArrowWriter):
    """Writes each task's records to files of its own, which the commit gives their final names."""

    def __init__(self, options: dict[str, str]):
        self.path = options["path"]
        self.file_bytes = int(options.get("filebytes", 1 << 30))
        self.suffix = {"none": ".warc", "gzip": ".warc.gz"}[options.get("compression", "none")]
        files, root = _file_system(self.path)
        files.create_dir(root, recursive=True)

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WrittenFiles:
        files, root = _file_system(self.path)
        names: list[str] = []
        out, size = None, 0
        now = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
        try:
            for batch in iterator:
                absent = dict.fromkeys(set(_TYPES) - set(batch.schema.names))
                for row in batch.to_pylist():
                    record = {**absent, **row}
                    record["record_id"] = record["record_id"] or uuid.uuid4().urn
                    record["record_type"] = record["record_type"] or "response"
                    record["date"] = record["date"] or now
                    if out is None or size >= self.file_bytes:
                        if out is not None:
                            out.close()
                        names.append(f"{uuid.uuid4().hex}{self.suffix}")
                        out, size = files.open_output_stream(f"{root}/_{names[-1]}", compression=None), 0
                    data = write_record(record)
                    size += out.write(gzip.compress(data, 5) if self.suffix.endswith(".gz") else data)
        finally:
            if out is not None:
                out.close()
        return WrittenFiles(names)

    def commit(self, messages: list[WrittenFiles | None]) -> None:
        files, root = _file_system(self.path)
        for message in messages:
            for name in message.names if message else []:
                files.move(f"{root}/_{name}", f"{root}/{name}")

    def abort(self, messages: list[WrittenFiles | None]) -> None:
        """Nothing to undo: readers pass over files that were not committed."""


class WarcSource(ds.DataSource):
    """The ``warc`` format.

    Reading takes ``taskBytes`` (files that share a task, 128 MB). Writing
    appends; it takes ``fileBytes`` (largest size of a file, 1 GB) and
    ``compression`` (``none`` or ``gzip``, each record by itself).
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(schema, self.options)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("an archive is never overwritten: write to a new folder, or append")
        return WarcWriter(self.options)


def register(spark: SparkSession) -> None:
    """Make the ``warc`` format known to a session, with conditions passed to its reader."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


# -- pages ----------------------------------------------------------------------
def archive_pages(pages: DataFrame, path: str, least_bytes: int = 1000) -> None:
    """Append a record for each page (``page_id``, ``url``, ``html``) to the archive at ``path``.

    Of pages with equal payloads of ``least_bytes`` or more, the one with the
    largest id is stored and the others refer to it.

    A null payload is an empty one, and a null url is left out. A page without
    an id gets a record id of its own, and refers to an equal one that has an
    id. Rows that repeat an id are records of their own; where it is the largest,
    all of them are stored. Other columns are ignored. No pages give no records.
    """
    spark = pages.sparkSession
    register(spark)
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    keyed = pages.select(
        F.concat(F.lit("urn:page:"), F.col("page_id").cast("long")).alias("record_id"),
        F.col("page_id").cast("long").alias("page_id"),
        F.col("url").cast("string").alias("target_uri"),
        payload.alias("payload"),
        F.sha1(payload).alias("payload_digest"),
        F.octet_length(payload).cast("long").alias("payload_length"),
    )
    # Only payloads that repeat are joined back. They are written out first, so that
    # the join knows their size and can split a payload with very many copies.
    repeated = keyed.where(F.col("payload_length") >= least_bytes).groupBy("payload_digest")
    stored = scratch_dir(spark, "repeated-payloads")
    repeated.agg(F.max("page_id").alias("newest"), F.count(F.lit(1)).alias("copies")).where("copies > 1").write.parquet(stored)
    newest = spark.read.parquet(stored).where("newest is not null").select("payload_digest", "newest")
    revisit = F.col("newest").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("newest"))
    records = keyed.join(newest, "payload_digest", "left").select(
        "record_id",
        F.when(revisit, F.lit("revisit")).otherwise(F.lit("response")).alias("record_type"),
        "target_uri",
        F.when(revisit, F.concat(F.lit("urn:page:"), F.col("newest"))).alias("refers_to"),
        F.concat(F.lit("sha1:"), F.col("payload_digest")).alias("payload_digest"),
        "payload_length",
        F.when(~revisit, F.col("payload")).alias("payload"),
    )
    records.write.format("warc").mode("append").save(path)


def archived_pages(spark: SparkSession, path: str) -> DataFrame:
    """The pages of an archive that ``archive_pages`` wrote, one row per record.

    Length and digest of stored pages are taken from the payloads themselves,
    those of pages that refer to another one from their headers.
    """
    register(spark)

    def page(column: str) -> Column:
        return F.expr(f"CAST(substring_index(IF({column} LIKE 'urn:page:%', {column}, NULL), ':', -1) AS BIGINT)")

    archive = spark.read.format("warc")
    responses = archive.schema("record_id string, record_type string, payload binary").load(path)
    revisits = archive.schema(
        "record_id string, record_type string, refers_to string, payload_digest string, payload_length long"
    ).load(path)
    return (
        responses.where("record_type = 'response'")
        .select(
            page("record_id").alias("page_id"),
            F.octet_length("payload").cast("long").alias("payload_bytes"),
            F.sha1("payload").alias("payload_digest"),
            "record_type",
            F.lit(None).cast("long").alias("refers_to"),
        )
        .unionByName(
            revisits.where("record_type = 'revisit'").select(
                page("record_id").alias("page_id"),
                F.col("payload_length").alias("payload_bytes"),
                F.substring_index("payload_digest", ":", -1).alias("payload_digest"),
                "record_type",
                page("refers_to").alias("refers_to"),
            )
        )
    )
