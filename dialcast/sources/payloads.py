"""JSON Lines payloads landed by a second dialer vendor.

Each stored line should hold one JSON object with the ten record fields. A line
that is not exactly one JSON object (empty, truncated, an array, a bare value,
trailing text) is flagged corrupt and keeps no field values, so it is
quarantined with its file and line number instead of failing the job.

Spark's own JSON functions write numbers anew (1e9 becomes 1.0E9) and hide the
types of unknown keys, so lines are read by Python's parser, in Arrow batches
and once per line.
"""

from __future__ import annotations

import json
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dialcast.operators.validation import judge
from dialcast.schema import DUPLICATE, RECORD_FIELDS, RECORD_SCHEMA


class Number(str):
    """A JSON number as it was written."""


KINDS = {Number: "number", str: "string", bool: "boolean", type(None): "null", dict: "object", list: "array"}
ABSENT = "absent"


def _no_number(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


_PARSER = json.JSONDecoder(parse_float=Number, parse_int=Number, parse_constant=_no_number)


def read_object(line: str | None) -> dict[str, Any] | None:
    """The members of a line's JSON object, the last of repeated keys; None for any other line.

    Objects nested deeper than Python's recursion limit are not read.
    """
    try:
        value = _PARSER.decode(line or "")
    except (ValueError, RecursionError):
        return None
    return value if isinstance(value, dict) else None


def value_text(value: Any) -> str | None:
    """A JSON value as text: strings decoded, numbers as written, the others as compact JSON."""
    if value is None:
        return None
    if isinstance(value, str):
        # An escape may name half a character, which no UTF-8 text can hold.
        return value.encode("utf-8", "replace").decode("utf-8")
    return _json(value)


def _json(value: Any) -> str:
    if isinstance(value, Number):
        return value
    if isinstance(value, dict):
        return "{" + ",".join(f"{_json(key)}:{_json(item)}" for key, item in value.items()) + "}"
    if isinstance(value, list):
        return "[" + ",".join(map(_json, value)) + "]"
    return json.dumps(value, ensure_ascii=False).encode("utf-8", "replace").decode("utf-8")


def _record_fields(lines: pa.Array) -> pa.Array:
    """The ten record fields of each line; null where it is corrupt."""
    objects = map(read_object, lines.to_pylist())
    records = [None if o is None else {f: value_text(o.get(f)) for f in RECORD_FIELDS} for o in objects]
    return pa.array(records, pa.struct([(f, pa.string()) for f in RECORD_FIELDS]))


def _key_kinds(lines: pa.Array) -> pa.Array:
    """Each line's keys with the types of their values; record fields that it lacks are ``absent``."""
    absent = dict.fromkeys(RECORD_FIELDS, ABSENT)
    objects = map(read_object, lines.to_pylist())
    kinds = [
        None if o is None else list({**absent, **{value_text(key): KINDS[type(value)] for key, value in o.items()}}.items())
        for o in objects
    ]
    return pa.array(kinds, pa.map_(pa.string(), pa.string()))


def parse_payloads(payloads: DataFrame) -> DataFrame:
    """One raw record per stored line: source_file, line_no, is_corrupt and the
    ten fields as nullable text. Repeated lines stay repeated."""
    read = F.arrow_udf(_record_fields, RECORD_SCHEMA)
    return payloads.withColumn("_record", read("payload")).select(
        "source_file", "line_no", F.col("_record").isNull().alias("is_corrupt"), "_record.*", "received_at", "payload"
    )


def payload_schema_drift(payloads: DataFrame) -> DataFrame:
    """Which keys the stored lines hold with which value types, and when: one row
    per key and type, over all lines that are not corrupt. Record fields that a
    line lacks count as ``absent``."""
    read = F.arrow_udf(_key_kinds, T.MapType(T.StringType(), T.StringType()))
    keys = payloads.select("received_at", F.explode(read("payload")).alias("json_key", "value_type"))
    return (
        keys.groupBy("json_key", "value_type")
        .agg(
            F.count(F.lit(1)).alias("line_count"),
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
        )
        .select(
            "json_key",
            "value_type",
            "line_count",
            F.col("json_key").isin(*RECORD_FIELDS).alias("is_declared"),
            "first_received_at",
            "last_received_at",
        )
    )


def quarantine_corrupt(parsed: DataFrame, path: str) -> None:
    """Keep every corrupt line with its file, line number and text, replacing
    an earlier quarantine at ``path``."""
    corrupt = parsed.where(F.col("is_corrupt")).select("source_file", "line_no", "received_at", "payload")
    corrupt.write.mode("overwrite").parquet(path)


def judge_payload_lines(parsed: DataFrame, chunk_rows: int = 100_000) -> DataFrame:
    """One verdict per stored line, copies included, in landing order
    (received_at, source_file, line_no).

    A (source_file, line_no) pair always holds the same text, so copies are
    first collapsed with their multiplicity: copies sit next to each other in
    the order, so the first copy gets the ordinary verdict and every further
    copy is a duplicate when the first was accepted and otherwise repeats the
    first copy's reason. Collapsing before validation keeps the shuffle to
    one row per distinct line. Copies are expanded again in chunks of at most
    ``chunk_rows`` rows spread over tasks, so a line stored a huge number of
    times is not re-emitted by a single task.
    """
    parsed = parsed.drop("payload")
    distinct_lines = parsed.groupBy("source_file", "line_no").agg(
        F.min(F.struct("received_at", *RECORD_FIELDS)).alias("_r"), F.count("*").alias("_copies")
    ).select("source_file", "line_no", "_copies", "_r.*")
    order = F.struct("received_at", "source_file", "line_no")
    verdicts = judge(distinct_lines, order=order, keep=("source_file", "line_no", "_copies"))
    last_chunk = F.floor((F.col("_copies") - 1) / chunk_rows)
    chunks = verdicts.withColumn("_chunk", F.explode(F.sequence(F.lit(0).cast("bigint"), last_chunk)))
    spread = chunks.repartition("source_file", "line_no", "_chunk")
    first = F.col("_chunk") * chunk_rows + 1
    last = F.least(F.col("_copies"), first + chunk_rows - 1)
    copies = spread.withColumn("_copy", F.explode(F.sequence(first, last)))
    reason = F.when(F.col("_copy") == 1, F.col("reason")).otherwise(F.coalesce(F.col("reason"), F.lit(DUPLICATE)))
    return copies.select("source_file", "line_no", "call_id", reason.alias("reason"))
