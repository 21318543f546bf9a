"""Atomic loads: reruns, stopped runs, merges and daily loads."""

import datetime as dt

from pyspark.sql import functions as F

from dialcast.functions import to_local
from dialcast.operators.enrich import enrich
from dialcast.operators.validation import accepted_records
from dialcast.plans import etl, exports
from dialcast.plans.corrections import stage_call_corrections
from dialcast.plans.store import CallStore
from dialcast.schema import CALL_COLUMNS
from dialcast.sources import tables
from tests.records import frame, record


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_reload_is_idempotent_and_logged(spark, sf001, tmp_root):
    raw = tables.raw_calls(spark, sf001)
    seed = tables.ingestion_log(spark, sf001)
    store = CallStore(spark, tmp_root, seed_log=seed)
    first = rows(etl.run_call_etl(store, raw))
    second = rows(etl.run_call_etl(store, raw))
    assert first == second == rows(enrich(accepted_records(raw)))
    log = store.ingestion_log().orderBy("id").collect()
    earlier = seed.count()
    assert len(log) == earlier + 2
    last = log[-1]
    assert last["id"] == seed.agg(F.max("id")).first()[0] + 2
    assert last["records_processed"] == raw.count()
    assert last["records_processed"] == last["records_rejected"] + last["records_loaded"]
    assert last["records_loaded"] == len(first)
    assert rows(store.ingestion_log().orderBy("id").limit(earlier)) == rows(seed)


def test_empty_input_gives_empty_table(spark, tmp_root):
    raw = frame(spark, [record(1, agent_id=None)])
    store = CallStore(spark, tmp_root)
    out = etl.run_call_etl(store, raw)
    assert out.count() == 0 and tuple(out.columns) == CALL_COLUMNS
    assert store.ingestion_log().first()["id"] == 1
    summaries = etl.load_summaries(store)
    assert summaries["transform"].first()["rows_after_dedup"] == 0
    assert summaries["rejects"].collect()[0]["reason"] == "missing_field"


def test_stopped_load_is_invisible_and_restart_is_clean(spark, sf001, tmp_root):
    raw = tables.raw_calls(spark, sf001)
    store = CallStore(spark, tmp_root)
    etl.run_call_etl(store, raw.where(F.col("seq") % 2 == 0))
    before = rows(store.calls())
    staged = etl.stage_call_load(store, raw)
    assert rows(store.calls()) == before
    assert store.ingestion_log().count() == 1
    out = etl.run_call_etl(store, raw)
    assert rows(out) == rows(enrich(accepted_records(raw)))
    assert store.ingestion_log().count() == 2
    assert staged.commits[0].segment not in store.live_segments()[1]


def test_merge_inserts_only_new_ids(spark, sf001, tmp_root):
    raw = tables.raw_calls(spark, sf001)
    loaded = tables.loaded_calls(spark, sf001)
    store = CallStore(spark, tmp_root, base_calls=tables.table_path(sf001, "loaded_calls"))
    merged = etl.incremental_call_merge(store, raw)
    assert merged.select("call_id").distinct().count() == merged.count()
    assert rows(merged.join(loaded.select("call_id"), "call_id", "left_semi").select(*CALL_COLUMNS)) == rows(loaded)
    again = etl.incremental_call_merge(store, raw)
    assert rows(again) == rows(merged)
    assert store.ingestion_log().orderBy(F.desc("id")).first()["records_loaded"] == 0


def test_daily_load_equals_one_ordered_pass_and_resumes(spark, sf001, tmp_root):
    raw = tables.raw_calls(spark, sf001)
    base = tables.table_path(sf001, "loaded_calls")
    full = CallStore(spark, tmp_root + "/full", base_calls=base)
    uninterrupted = rows(etl.daily_incremental_load(full, raw))
    dates = sorted(r[0] for r in raw.select(F.to_date(to_local("received_at", "Asia/Kolkata"))).distinct().collect())
    resumed = CallStore(spark, tmp_root + "/resumed", base_calls=base)
    etl.daily_incremental_load(resumed, raw, run_dates=dates[:3])
    etl.stage_daily_load(resumed, raw, run_dates=dates[3:6])
    etl.daily_incremental_load(resumed, raw, run_dates=dates[:6])
    final = rows(etl.daily_incremental_load(resumed, raw))
    assert final == uninterrupted
    assert len(final) == len(dates)
    assert rows(resumed.calls()) == rows(full.calls())
    for r in final:
        assert r[1] == r[2] + r[3]


def test_table_audit_and_preview(spark, sf001, tmp_root):
    raw = tables.raw_calls(spark, sf001)
    store = CallStore(spark, tmp_root, seed_log=tables.ingestion_log(spark, sf001))
    calls = etl.run_call_etl(store, raw)
    audit = dict(map(tuple, exports.table_audit(store).collect()))
    assert audit == {"calls": calls.count(), "ingestion_log": tables.ingestion_log(spark, sf001).count() + 1}
    preview = exports.preview_calls(calls).collect()
    assert [r["call_id"] for r in preview] == sorted(r["call_id"] for r in calls.select("call_id").collect())[:3]


def test_reports_written_in_order_and_replaced(spark, sf001, tmp_root):
    raw = tables.raw_calls(spark, sf001)
    calls = enrich(accepted_records(raw))
    out = tmp_root + "/reports"
    first = dict(map(tuple, exports.run_reports(spark, calls, out).collect()))
    second = dict(map(tuple, exports.run_reports(spark, calls, out).collect()))
    assert first == second
    assert first["top_agents"] == 3 and first["callback_rate_by_hour"] == 5
    written = spark.read.options(**exports.CSV_OPTIONS).csv(out + "/call_volume_by_date").collect()
    dates = [r["call_date"] for r in written]
    assert dates == sorted(dates)


def test_csv_and_json_round_trips_keep_text(spark, tmp_root):
    from dialcast.sources.rawjson import read_raw_json, write_raw_json

    # Made-up records with awkward text: blanks, quotes, commas, line breaks, Unicode.
    rows_in = [
        record(1, call_id=' CALL,"1"\n', agent_id="", received_at=dt.datetime(2025, 3, 1, 1, 2, 3)),
        record(2, call_id="हिंदी", language=None, received_at=dt.datetime(2025, 3, 1, 1, 2, 4)),
    ]
    raw = frame(spark, rows_in)
    write_raw_json(raw, tmp_root + "/json")
    write_raw_json(raw, tmp_root + "/json")
    assert rows(read_raw_json(spark, tmp_root + "/json")) == rows(raw)
    calls = enrich(accepted_records(raw))
    back = exports.export_calls_csv(spark, calls, tmp_root + "/csv")
    assert back.first()["call_id"] == ' CALL,"1"\n'
    assert back.first()["agent_id"] == ""


def test_log_is_seeded_again_after_a_stop_while_it_was_written(spark, sf001, tmp_root):
    from pathlib import Path

    from dialcast.plans.store import CallStore
    from dialcast.sources import tables

    (Path(tmp_root) / "ingestion_log" / "_temporary" / "0").mkdir(parents=True)
    earlier = tables.ingestion_log(spark, sf001)
    store = CallStore(spark, tmp_root, seed_log=earlier)
    store.ensure_tables()
    assert store.ingestion_log().count() == earlier.count() > 0


def test_load_and_report_summary_and_rerun(spark, sf001, tmp_root):
    from dialcast import jobs
    from dialcast.plans.store import CallStore
    from dialcast.plans.summary import load_and_report
    from dialcast.sources import tables

    raw = tables.raw_calls(spark, sf001)
    first = sorted(map(tuple, load_and_report(spark, raw, tmp_root).collect()))
    assert first == sorted(map(tuple, load_and_report(spark, raw, tmp_root).collect()))
    assert CallStore(spark, tmp_root).ingestion_log().count() == 2
    got = {(section, item): value for section, item, value in first}
    for item, value in jobs.ingest_summary(spark, sf001).first().asDict().items():
        assert got["ingest", item] == value
    assert {i: v for (s, i), v in got.items() if s == "rejects"} == dict(map(tuple, jobs.reject_breakdown(spark, sf001).collect()))
    assert {i: v for (s, i), v in got.items() if s == "buckets"} == dict(map(tuple, jobs.bucket_breakdown(spark, sf001).collect()))
    assert sum(s == "reports" for s, _ in got) == 5
    empty = {(s, i): v for s, i, v in load_and_report(spark, raw.limit(0), tmp_root).collect()}
    assert set(empty.values()) == {0} and not {"rejects", "buckets"} & {s for s, _ in empty}


def test_generated_faults_do_not_depend_on_partitions(spark, sf001):
    from dialcast.operators.synthetic import inject_faults, records_from_calls
    from dialcast.sources import tables

    calls = tables.loaded_calls(spark, sf001)
    one, other = (sorted(map(str, inject_faults(records_from_calls(c)).collect())) for c in (calls, calls.repartition(7)))
    assert one == other


def test_corrections_replace_calls_and_move_them_between_dates(spark, tmp_root):
    store = CallStore(spark, tmp_root)
    first = [record(i, call_id=f"C{i}", start_time=f"2025-03-{i + 1:02}T04:00:00") for i in range(1, 7)]
    etl.run_call_etl(store, frame(spark, first))
    batch = [
        record(20, call_id="C1", call_outcome="dropped", start_time="2025-03-02T04:00:00"),
        record(21, call_id="C1", call_outcome="no_answer", start_time="2025-03-02T04:00:00"),
        record(22, call_id="C1", call_outcome="busy", start_time="2025-03-02T04:00:00"),
        record(23, call_id="C2", start_time="2025-03-06T04:00:00"),
        record(24, call_id="c3", amount_promised=None),
        record(25, call_id=None),
        record(26, call_id="C4", start_time="2025-03-05T04:00:00"),
    ]
    staged = stage_call_corrections(store, frame(spark, batch))
    assert store.calls().count() == 6 and {r.call_outcome for r in store.calls().collect()} == {"connected"}
    staged.commit()
    calls = {r.call_id: r for r in store.calls().collect()}
    assert len(calls) == store.calls().count() == 7
    assert calls["C1"].call_outcome == "no_answer" and calls["C2"].call_date == dt.date(2025, 3, 6)
    assert calls["c3"].is_amount_imputed and calls["C4"].call_date == dt.date(2025, 3, 5)
    # C4 has the values that it had, so its date is left alone.
    assert dt.date(2025, 3, 5) not in staged.commits[0].dates and len(staged.commits[0].dates) == 4
    assert sorted((r.seq, r.reason) for r in store.latest_rejects().collect()) == [(22, "bad_type"), (25, "missing_field")]
    before = rows(store.calls())
    again = stage_call_corrections(store, frame(spark, batch))
    again.commit()
    assert rows(store.calls()) == before and again.commits[0].loaded == 0 and again.commits[0].dates == ()
    # Later loads add to the rewritten dates and replace them.
    etl.incremental_call_merge(store, frame(spark, [record(30, call_id="C9", start_time="2025-03-02T05:00:00")]))
    assert store.calls().count() == 8
    etl.run_call_etl(store, frame(spark, first))
    assert store.calls().count() == 6
