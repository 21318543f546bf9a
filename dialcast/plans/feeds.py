"""One load from both dialler feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialcast.operators.enrich import enrich
from dialcast.operators.validation import accepted_records, judge, rejected_records
from dialcast.plans.etl import StagedLoad, judged_once
from dialcast.plans.store import APPEND, CallStore, Commit
from dialcast.schema import DEFAULT_ZONE, RECORD_FIELDS
from dialcast.sources.payloads import parse_payloads, quarantine_corrupt

#: Where a rejected record came from, kept beside its reason.
ORIGIN = ("feed", "source_file", "line_no")


def feed_records(raw: DataFrame, lines: DataFrame) -> DataFrame:
    """The records of both feeds with one order: raw records by ``seq``, then parsed
    JSON lines by landing time, file and line. A line stored twice is one record."""
    line = ["source_file", "line_no"]
    stored = lines.groupBy(*line).agg(F.min(F.struct("received_at", *RECORD_FIELDS)).alias("r")).select(*line, "r.*")
    first = raw.select(
        "seq",
        F.lit("records").alias("feed"),
        "source_file",
        F.lit(None).cast("long").alias("line_no"),
        F.struct(
            F.lit(1).alias("feed"),
            F.lit(None).cast("timestamp_ntz").alias("at"),
            F.lit(None).cast("string").alias("file"),
            F.col("seq").alias("n"),
        ).alias("place"),
        *RECORD_FIELDS,
    )
    second = stored.select(
        F.lit(None).cast("long").alias("seq"),
        F.lit("json_lines").alias("feed"),
        *line,
        F.struct(
            F.lit(2).alias("feed"), F.col("received_at").alias("at"), F.col("source_file").alias("file"), F.col("line_no").alias("n")
        ).alias("place"),
        *RECORD_FIELDS,
    )
    return first.unionByName(second)


def stage_feeds(store: CallStore, raw: DataFrame, payloads: DataFrame, zone: str = DEFAULT_ZONE) -> StagedLoad:
    """Stage the calls of both feeds that the table doesn't hold yet."""
    store.ensure_tables()
    segment = store.new_segment_id()
    lines = parse_payloads(payloads)
    quarantine_corrupt(lines, f"{store.root}/corrupt_lines/segment={segment}")
    judged = judged_once(feed_records(raw, lines.drop("payload")), "place")
    known = store.calls().select("call_id")
    verdicts = judge(judged, accepted_ids=known, keep=("seq", *ORIGIN))
    store.write_rejects(rejected_records(verdicts, keep=("seq", *ORIGIN)), segment)
    store.write_calls(enrich(accepted_records(judged, accepted_ids=known, carry=()), zone, dedup=False), segment)
    loaded, rejected = store.read_segments([segment]).count(), store.read_rejects([segment]).count()
    return StagedLoad(store, [Commit(judged.count(), rejected, loaded, APPEND, segment)])


def load_all_feeds(store: CallStore, raw: DataFrame, payloads: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Load raw records and landed JSON lines in one run; returns the calls table.

    Both feeds share one set of accepted ids, which begins with the calls that
    the table holds: each call is loaded once, whichever feed brought it, and a
    second run adds nothing. Rejects keep where they came from, corrupt lines are
    quarantined with file and line, and the run has one log row.
    """
    stage_feeds(store, raw, payloads, zone).commit()
    return store.calls()
