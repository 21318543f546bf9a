"""Corrections: later copies of a call replace what the calls table holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialcast.operators.enrich import enrich
from dialcast.operators.validation import invalid_records, latest_records
from dialcast.plans.etl import StagedLoad, judged_once
from dialcast.plans.store import REWRITE, CallStore, Commit
from dialcast.schema import CALL_COLUMNS, DEFAULT_ZONE
from dialcast.session import scratch_dir


def stage_calls(
    store: CallStore, changed: DataFrame, processed: int, rejected: int, segment: str, removed: DataFrame | None = None
) -> StagedLoad:
    """Stage new values of calls, whether the table holds them yet or not, and
    take the calls whose ids are in ``removed`` out of it.

    Only calls whose values really differ are written, and only the dates that
    they leave or enter are written anew: one call moves between two dates when
    its start was corrected.
    """
    spark = store.spark
    current = store.calls()
    new, old = F.struct(*CALL_COLUMNS), F.struct(*CALL_COLUMNS)
    pairs = changed.select("call_id", new.alias("new")).join(current.select("call_id", old.alias("old")), "call_id", "left")
    path = scratch_dir(spark, "changes")
    differing = pairs.where(~F.col("new").eqNullSafe(F.col("old")))
    changes = differing.select("new.*", F.col("old.call_date").alias("old_date"), F.lit(False).alias("leaves"))
    if removed is not None:
        leaving = current.join(removed, "call_id", "left_semi").select(*CALL_COLUMNS)
        changes = changes.unionByName(leaving.withColumns({"old_date": F.col("call_date"), "leaves": F.lit(True)}))
    changes.write.parquet(path)
    changes = spark.read.parquet(path)
    # One row per calendar date at most.
    touched = changes.select(F.explode(F.array("call_date", "old_date")).alias("d")).where("d is not null").distinct()
    dates = sorted(row.d for row in touched.collect())
    written = changes.where(~F.col("leaves"))
    if dates:
        staying = current.where(F.col("call_date").isin(*dates)).join(changes.select("call_id"), "call_id", "left_anti")
        store.write_calls(staying.unionByName(written.select(*CALL_COLUMNS)), segment)
    return StagedLoad(store, [Commit(processed, rejected, written.count(), REWRITE, segment, dates=tuple(dates))])


def stage_call_corrections(store: CallStore, raw: DataFrame, zone: str = DEFAULT_ZONE) -> StagedLoad:
    """Stage the last valid record of every call in ``raw``."""
    store.ensure_tables()
    judged = judged_once(raw)
    segment = store.new_segment_id()
    store.write_rejects(invalid_records(judged), segment)
    latest = enrich(latest_records(judged), zone, dedup=False)
    return stage_calls(store, latest, judged.count(), store.read_rejects([segment]).count(), segment)


def apply_call_corrections(store: CallStore, raw: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Add new calls and let the last valid copy of a call replace its earlier values.

    A record counts if it passes every rule but the duplicate rule; of several
    with one call_id the last received does, whatever its start time, and all
    its values are taken. Records that fail are quarantined and change nothing.
    Applying the same records again changes nothing. Returns the table.
    """
    stage_call_corrections(store, raw, zone).commit()
    return store.calls()
