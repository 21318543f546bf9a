"""Versions, feeds, compaction and masked exports of calls, on small made-up records."""

import datetime as dt
import hashlib
import hmac
import random

import pytest
from pyspark.sql import functions as F

from dialcast.functions import keyed_token
from dialcast.operators.customers import attempts_to_first_connect
from dialcast.operators.history import call_revisions
from dialcast.operators.reports import volume_rollup_date_language
from dialcast.plans import etl
from dialcast.plans.compaction import compact_calls
from dialcast.plans.exports import export_masked_calls
from dialcast.plans.feeds import load_all_feeds
from dialcast.plans.store import APPEND, CallStore, Commit
from dialcast.schema import CALLS_SCHEMA, PAYLOAD_SCHEMA
from dialcast.sources.payloads import parse_payloads
from tests.records import frame, record

T0 = dt.datetime(2025, 3, 11, 5)


@pytest.mark.parametrize("stretch", [1, 3, 7, 1000])
def test_versions_do_not_depend_on_how_the_order_is_split(spark, stretch):
    rng = random.Random(8)
    rows, expected = [], {}
    for seq in range(120):
        call, amount = f"C{rng.choice('aaab')}", rng.choice(["1", "2", "2", None])
        rows.append(record(seq, call_id=call, amount_promised=amount, received_at=T0 + dt.timedelta(minutes=seq)))
        versions = expected.setdefault(call, [])
        if not versions or versions[-1][1] != amount:
            versions.append((seq, amount))
    result = {(r.call_id, r.version_no): r for r in call_revisions(frame(spark, rows), stretch=stretch).collect()}
    assert len(result) == sum(map(len, expected.values()))
    for call, versions in expected.items():
        for number, (seq, amount) in enumerate(versions, 1):
            row = result[call, number]
            following = T0 + dt.timedelta(minutes=versions[number][0]) if number < len(versions) else None
            assert (row.first_seq, row.valid_to, row.is_current) == (seq, following, following is None)
            assert (row.amount_promised, row.is_amount_imputed) == (float(amount or 0), amount is None)


def test_feeds_share_accepted_ids_and_one_log_row(spark, tmp_root):
    good = (
        '{"call_id":"%s","agent_id":"A","customer_phone":"1","start_time":"2025-03-11T04:00:00","end_time":"2025-03-11T04:01:00",'
        '"call_outcome":"connected","language":"Hindi","disposition_code":"D","amount_promised":1.50,"retry_flag":false}'
    )
    lines = [good % "C1", good % "J1", good % "J1", "[1]", good % "J2"]
    stored = [("f", i, T0, line) for i, line in enumerate(lines)]
    payloads = spark.createDataFrame(stored + stored[4:], PAYLOAD_SCHEMA)
    raw = frame(spark, [record(1, call_id="C1"), record(2, call_id="C1"), record(3, call_id="J2", language="x")])
    store = CallStore(spark, tmp_root)
    assert sorted(r.call_id for r in load_all_feeds(store, raw, payloads).collect()) == ["C1", "J1", "J2"]
    log = store.ingestion_log().collect()
    assert [(r.records_processed, r.records_rejected, r.records_loaded) for r in log] == [(8, 5, 3)]
    segment = store.live_segments()[1][0]
    rejects = spark.read.parquet(store.reject_path(segment)).collect()
    assert sorted((r.feed, str(r.seq), str(r.line_no), r.reason) for r in rejects) == [
        ("json_lines", "None", "0", "duplicate"),
        ("json_lines", "None", "2", "duplicate"),
        ("json_lines", "None", "3", "missing_field"),
        ("records", "2", "None", "duplicate"),
        ("records", "3", "None", "bad_type"),
    ]
    corrupt = spark.read.parquet(f"{tmp_root}/corrupt_lines").collect()
    assert [(r.source_file, r.line_no, r.payload) for r in corrupt] == [("f", 3, "[1]")]
    assert load_all_feeds(store, raw, payloads).count() == 3


def test_compaction_keeps_rows_and_is_stable(spark, tmp_root):
    store = CallStore(spark, tmp_root)
    for turn in range(3):
        rows = [record(i, call_id=f"C{turn}-{i}", start_time=f"2025-03-{11 + i % 2}T04:00:00") for i in range(40)]
        etl.incremental_call_merge(store, frame(spark, rows))
    before = sorted(map(str, store.calls().collect()))
    one_file = compact_calls(store).collect()
    assert sorted((r.call_date.day, r.calls, r.files_before, r.files_after) for r in one_file) == [(11, 60, 3, 1), (12, 60, 3, 1)]
    assert sorted(map(str, store.calls().collect())) == before
    assert [(r.files_before, r.files_after) for r in compact_calls(store, target_bytes=1).collect()] == [(1, 1), (1, 1)]
    assert store.ingestion_log().count() == 3
    # Files that a later load adds are merged again, those of an unfinished run never seen.
    store.write_calls(store.calls(), store.new_segment_id())
    etl.incremental_call_merge(store, frame(spark, [record(1, call_id="new", start_time="2025-03-12T04:00:00")]))
    again = compact_calls(store).collect()
    assert sorted((r.call_date.day, r.calls, r.files_before, r.files_after) for r in again) == [(11, 60, 1, 1), (12, 61, 2, 1)]
    large = CallStore(spark, f"{tmp_root}/large")
    for _ in range(6):
        segment = large.new_segment_id()
        large.write_calls(store.calls(), segment)
        large.commit([Commit(121, 0, 121, APPEND, segment)])
    size = 15_000
    assert all(1 <= r.files_after <= r.files_before == 6 for r in compact_calls(large, target_bytes=size).collect())
    assert large.calls().count() == 6 * 121


def test_tokens_are_hmacs_and_replace_the_phones(spark, tmp_path):
    phones = ["", " 1", "1", "+911", "é", "1"]
    calls = spark.createDataFrame([(str(i), None, phone) + (None,) * 13 for i, phone in enumerate(phones)], CALLS_SCHEMA)
    for secret in (b"k", b"long " * 30):
        exported = export_masked_calls(calls, str(tmp_path / "out"), secret).collect()
        assert {r.call_id: r.customer_token for r in exported} == {
            str(i): hmac.new(secret, phone.encode(), hashlib.sha256).hexdigest() for i, phone in enumerate(phones)
        }
        assert "customer_phone" not in exported[0]
    with pytest.raises(ValueError):
        keyed_token(F.lit("x"), b"")


def test_json_values_are_read_by_key_and_as_written(spark):
    # Made-up lines: keys that repeat, look-alikes inside texts, and values of every type.
    lines = {
        '{"meta":{"a":"}","amount_promised":1.0},"amount_promised":1.00}': "1.00",
        '{"amount_promised":1.0,"amount_promised":1.00}': "1.00",
        '{"amount_promised":1E+9}': "1E+9",
        '{"amount_promised":-0}': "-0",
        '{"amount_promised":{"b": [1.50, true, null, "\\u00e9"]}}': '{"b":[1.50,true,null,"é"]}',
        '{"amount_promised":"\\ud800x"}': "?x",
        '{"amount_promised":NaN}': None,
        '{"amount_promised":1}{}': None,
        None: None,
    }
    rows = [("f", i, T0, line) for i, line in enumerate(lines)]
    parsed = parse_payloads(spark.createDataFrame(rows, PAYLOAD_SCHEMA)).orderBy("line_no").collect()
    assert [r.amount_promised for r in parsed] == list(lines.values())
    assert [r.is_corrupt for r in parsed] == [value is None for value in lines.values()]


def test_reports_without_calls_and_gaps_between_attempts(spark):
    empty = spark.createDataFrame([], CALLS_SCHEMA)
    assert [tuple(r) for r in volume_rollup_date_language(empty).collect()] == [(0, None, None, 0, 0)]
    assert attempts_to_first_connect(empty).collect() == []
    outcomes = [("a", "dropped")] * 6 + [("a", "connected"), ("a", "dropped"), ("b", "connected"), ("c", "dropped"), ("c", "dropped")]
    rows = [(f"{i:02}", None, phone, T0, T0, outcome) + (None,) * 10 for i, (phone, outcome) in enumerate(outcomes)]
    result = attempts_to_first_connect(spark.createDataFrame(rows, CALLS_SCHEMA), chunk=2).orderBy("attempt_no").collect()
    assert [(r.customers_tried, r.customers_reached) for r in result] == [(3, 1), (2, 0), (1, 0), (1, 0), (1, 0), (1, 0), (1, 1)]
