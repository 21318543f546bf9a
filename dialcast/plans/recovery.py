"""Recovery of quarantined records into the calls table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from dialcast.operators.enrich import enrich
from dialcast.operators.recovery import repair_records
from dialcast.operators.validation import accepted_records, judge, rejected_records
from dialcast.plans.etl import StagedLoad, judged_once
from dialcast.plans.store import APPEND, CallStore, Commit
from dialcast.schema import BAD_TYPE, DEFAULT_ZONE, RECORD_FIELDS


def stage_recovery(store: CallStore, raw: DataFrame, zone: str = DEFAULT_ZONE) -> StagedLoad:
    """Stage the quarantined records of ``raw``, the latest load's input, that a repair makes valid.

    Records rejected as ``bad_type`` are tried if the table has no call with
    their id. What stays invalid remains in quarantine, with the reason that the
    repaired record earns, beside the rejects that were not tried.
    """
    quarantine = store.latest_rejects()
    loaded = store.calls().select("call_id")
    tried = (
        raw.select("seq", *RECORD_FIELDS)
        .join(quarantine.where(quarantine["reason"] == BAD_TYPE).select("seq"), "seq", "left_semi")
        .join(loaded, "call_id", "left_anti")
    )
    judged = judged_once(repair_records(tried))
    segment = store.new_segment_id()
    store.write_calls(enrich(accepted_records(judged), zone, dedup=False), segment)
    untried = quarantine.join(judged.select("seq"), "seq", "left_anti")
    store.write_rejects(untried.unionByName(rejected_records(judge(judged))), segment)
    loaded_rows = store.read_segments([segment]).count()
    return StagedLoad(store, [Commit(judged.count(), judged.count() - loaded_rows, loaded_rows, APPEND, segment)])


def recover_rejected_calls(store: CallStore, raw: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Repair quarantined records, add those that are now valid to the calls table
    and return the added calls. Running it again adds nothing."""
    staged = stage_recovery(store, raw, zone)
    staged.commit()
    return store.read_segments([staged.commits[0].segment])
