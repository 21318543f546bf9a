"""Batch load jobs: the full reload, incremental merges and daily loads.

Each job is split into a *stage* step, which writes new segments that no
reader sees yet, and a *commit* step, which appends the log rows that make
them visible (see ``CallStore``). Running stage and commit back to back is
the job; a job stopped anywhere before the commit leaves nothing visible and
is simply run again.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialcast.functions import to_local
from dialcast.operators.enrich import bucket_breakdown, enrich, transform_summary
from dialcast.operators.validation import (
    accepted_records,
    judge,
    reject_breakdown,
    rejected_records,
    with_rule_flags,
)
from dialcast.plans.store import APPEND, REPLACE, CallStore, Commit
from dialcast.schema import DEFAULT_ZONE, RECORD_FIELDS
from dialcast.session import scratch_dir

LOG = logging.getLogger("dialcast.load")


@dataclass
class StagedLoad:
    """Segments written by a load, waiting for their commit."""

    store: CallStore
    commits: list[Commit] = field(default_factory=list)

    def commit(self) -> None:
        self.store.commit(self.commits)


def judged_once(records: DataFrame, order: Column | str = "seq") -> DataFrame:
    """The records with their rule flags, stored, so that rejects, calls and
    counts of a load all come from one reading and one judgement of its input."""
    spark = records.sparkSession
    path = scratch_dir(spark, "judged")
    with_rule_flags(records, order).write.parquet(path)
    return spark.read.parquet(path)


def _stage_single(store: CallStore, raw: DataFrame, accepted_ids: DataFrame | None, action: str, zone: str) -> StagedLoad:
    store.ensure_tables()
    segment = store.new_segment_id()
    judged = judged_once(raw.select("seq", *RECORD_FIELDS))
    store.write_rejects(rejected_records(judge(judged, accepted_ids=accepted_ids)), segment)
    store.write_calls(enrich(accepted_records(judged, accepted_ids=accepted_ids), zone, dedup=False), segment)
    # Counts come from what was written (Parquet footers), so the log states
    # exactly what readers will see.
    loaded = store.read_segments([segment]).count()
    rejected = store.read_rejects([segment]).count()
    return StagedLoad(store, [Commit(judged.count(), rejected, loaded, action, segment)])


def stage_call_load(store: CallStore, raw: DataFrame, zone: str = DEFAULT_ZONE) -> StagedLoad:
    """Validate and enrich every raw record into a new full-table segment."""
    return _stage_single(store, raw, None, REPLACE, zone)


def run_call_etl(store: CallStore, raw: DataFrame, zone: str = DEFAULT_ZONE, report: bool = True) -> DataFrame:
    """Replace the calls table with the enriched accepted records of ``raw``,
    keep the rejects with their reasons and log the run. With ``report``, the
    ingest, transform and load summaries are written to the
    ``dialcast.load`` logger. Returns the calls table as readers now see it."""
    stage_call_load(store, raw, zone).commit()
    if report:
        report_summaries(store)
    return store.calls()


def report_summaries(store: CallStore) -> dict[str, list]:
    """Log the summaries of the latest load (each a handful of rows) and
    return them as lists of rows."""
    summaries = {name: df.collect() for name, df in load_summaries(store).items()}
    for name, rows in summaries.items():
        LOG.info("%s summary: %s", name, [row.asDict() for row in rows])
    return summaries


def load_summaries(store: CallStore) -> dict[str, DataFrame]:
    """Ingest, transform and load summaries of the latest state of the store."""
    calls = store.calls()
    rejects = store.latest_rejects()
    log = store.ingestion_log()
    last = log.orderBy(F.desc("id")).limit(1)
    return {
        "ingest": last.select(
            F.col("records_processed").alias("records_read"),
            F.col("records_loaded").alias("records_accepted"),
            F.col("records_rejected").alias("records_rejected"),
        ),
        "rejects": reject_breakdown(rejects),
        "transform": transform_summary(calls),
        "buckets": bucket_breakdown(calls),
        "load": last,
    }


def stage_call_merge(store: CallStore, raw: DataFrame, zone: str = DEFAULT_ZONE) -> StagedLoad:
    """Stage the raw records whose ids were never loaded as an append segment."""
    existing_ids = store.calls().select("call_id")
    return _stage_single(store, raw, existing_ids, APPEND, zone)


def incremental_call_merge(store: CallStore, raw: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Insert calls never loaded before; existing rows are never rewritten.

    Ids already in the table count as accepted, so re-sent calls become
    duplicates and merging the same batch again adds nothing.
    """
    stage_call_merge(store, raw, zone).commit()
    return store.calls()


def stage_daily_load(
    store: CallStore, raw: DataFrame, zone: str = DEFAULT_ZONE, run_dates: list | None = None
) -> StagedLoad:
    """Stage the daily loads of every pending receipt date in one pass.

    Batches are the local dates of ``received_at``; dates already in the log
    are skipped. Processing the pending dates in date order, each in seq
    order, with the accepted ids carried forward, is the same as one ordered
    validation over (receipt date, seq) seeded with the ids already loaded,
    so all pending days share a single shuffle. They also share one segment
    (rows keep their ``run_date``) and are committed together, one log row
    per day.
    """
    store.ensure_tables()
    done = store.logged_run_dates()
    batch = raw.withColumn("run_date", F.to_date(to_local("received_at", zone)))
    if done:
        batch = batch.where(~F.col("run_date").isin(*sorted(done)))
    if run_dates is not None:
        batch = batch.where(F.col("run_date").isin(*run_dates))
    seed = store.calls().select("call_id")
    batch = judged_once(batch.select("seq", "run_date", *RECORD_FIELDS), F.struct("run_date", "seq"))
    segment = store.new_segment_id()

    verdicts = judge(batch, accepted_ids=seed, keep=("seq", "run_date"))
    store.write_rejects(rejected_records(verdicts, keep=("seq", "run_date")), segment)
    accepted = accepted_records(batch, accepted_ids=seed, carry=("seq", "run_date"))
    store.write_calls(enrich(accepted, zone, extra=("run_date",), dedup=False), segment, extra=("run_date",))

    # Per-day counts: one row per pending date, a bounded list.
    processed = {r["run_date"]: r["n"] for r in batch.groupBy("run_date").agg(F.count("*").alias("n")).collect()}
    loaded = store.count_by("calls", segment, "run_date")
    rejected = store.count_by("rejects", segment, "run_date")
    commits = [
        Commit(
            processed=processed[d],
            rejected=rejected.get(d, 0),
            loaded=loaded.get(d, 0),
            action=APPEND,
            segment=segment,
            run_date=d,
        )
        for d in sorted(processed)
    ]
    return StagedLoad(store, commits)


def daily_incremental_load(
    store: CallStore, raw: DataFrame, zone: str = DEFAULT_ZONE, run_dates: list | None = None
) -> DataFrame:
    """Load every pending receipt day and return the per-day log."""
    stage_daily_load(store, raw, zone, run_dates).commit()
    return store.daily_log().orderBy("run_date")
