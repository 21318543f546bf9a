"""JSON hand-off of raw call records: JSON Lines, and JSON array files.

Records are written one JSON object per line with seq, source_file,
received_at and the ten fields (null fields omitted), in parallel, one file
per task. They are read back with the declared schema, never inferred; JSON
Lines files split at line boundaries, so the read scales with the cluster,
unlike one big JSON array.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dialcast.schema import RAW_SCHEMA, RECORD_SCHEMA

# Timestamps are written and read in one explicit, zone-free format.
JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]", "encoding": "UTF-8"}


def write_raw_json(raw: DataFrame, path: str) -> None:
    """Save raw records as JSON Lines, replacing any earlier output."""
    raw.select(*RAW_SCHEMA.fieldNames()).write.mode("overwrite").options(**JSON_OPTIONS).json(path)


def read_raw_json(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON Lines raw records with the declared raw schema."""
    return spark.read.schema(RAW_SCHEMA).options(**JSON_OPTIONS).option("mode", "FAILFAST").json(path)


def read_json_array(spark: SparkSession, path: str) -> DataFrame:
    """Read files that each hold one JSON array of raw records, keeping file order.

    Each file is read whole (an array cannot be split, so many files, not one
    big file, give parallelism) and its elements are numbered in order: ``seq``
    is the element's position in its file and ``source_file`` names the file,
    so (source_file, seq) is the arrival order. Fields are read as nullable
    text whatever their JSON type (numbers and booleans keep their JSON text),
    so one odd value never spoils its neighbours. A file that is not a JSON
    array fails the read, as a truncated hand-off should.
    """
    files = spark.read.text(path, wholetext=True).select(
        F.col("value"), F.col("_metadata.file_path").alias("source_file"), F.col("_metadata.file_modification_time").alias("_mtime")
    )
    elements = F.from_json(F.col("value"), "array<string>", {"mode": "FAILFAST"})
    exploded = files.select(
        "source_file", "_mtime", F.posexplode(elements).alias("pos", "element")
    )
    # A row of its own per record: picking fields from the parsed text would parse it once for each.
    records = exploded.select("pos", "source_file", "_mtime", F.inline(F.array(F.from_json("element", RECORD_SCHEMA))))
    return records.select(
        F.col("pos").cast("bigint").alias("seq"),
        "source_file",
        F.timestamp_add("MICROSECOND", F.unix_micros(F.col("_mtime")), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")).alias("received_at"),
        *RECORD_SCHEMA.fieldNames(),
    )
