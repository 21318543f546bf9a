"""Taking faulty landing files back out of the calls table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialcast.operators.enrich import enrich
from dialcast.operators.validation import accepted_records, judge, rejected_records
from dialcast.plans.corrections import stage_calls
from dialcast.plans.etl import StagedLoad, judged_once
from dialcast.plans.store import CallStore
from dialcast.schema import DEFAULT_ZONE, RECORD_FIELDS


def stage_withdrawal(store: CallStore, raw: DataFrame, file_text: str, zone: str = DEFAULT_ZONE) -> StagedLoad:
    """Stage the table and the quarantine without the files whose name contains ``file_text``.

    Only calls that a withdrawn file delivered are judged again, from the copies
    in other files, and only the dates where this changes a call are rewritten.
    """
    store.ensure_tables()
    withdrawn = F.coalesce(F.col("source_file").contains(file_text), F.lit(False))
    # Derived keys make both sides shuffle, so that a call with very many copies can be split.
    key = F.concat(F.lit("i"), F.col("call_id"))
    records = raw.select("seq", withdrawn.alias("withdrawn"), key.alias("id_key"), *RECORD_FIELDS)
    delivered = records.where("withdrawn AND call_id IS NOT NULL").select("call_id").distinct()
    other_copies = records.where("NOT withdrawn").join(delivered.select(key.alias("id_key")), "id_key", "left_semi")
    touched = judged_once(records.where("withdrawn").unionByName(other_copies).drop("id_key"))
    staying = touched.where("NOT withdrawn")

    segment = store.new_segment_id()
    untouched = store.latest_rejects().join(touched.select("seq"), "seq", "left_anti")
    store.write_rejects(untouched.unionByName(rejected_records(judge(staying))), segment)
    accepted = accepted_records(staying)
    removed = touched.where("withdrawn").select("call_id").distinct().join(accepted.select("call_id"), "call_id", "left_anti")
    rejected = store.read_rejects([segment]).count()
    return stage_calls(store, enrich(accepted, zone, dedup=False), touched.count(), rejected, segment, removed)


def withdraw_source_files(store: CallStore, raw: DataFrame, file_text: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Undo what some landing files brought; returns the calls table.

    ``store`` was loaded from all of ``raw``. Files are chosen by a text that
    their name contains, in exact case and without wildcards. A call that a
    withdrawn file delivered first is taken from the next valid copy in another
    file, or leaves the table. The quarantine then holds what the other files
    alone would have left there. Doing it again changes nothing.
    """
    stage_withdrawal(store, raw, file_text, zone).commit()
    return store.calls()
