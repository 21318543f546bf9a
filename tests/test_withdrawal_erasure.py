"""Files taken back, customers erased and contact limits, on small made-up records."""

import datetime as dt
import random

from dialcast.operators.comparison import table_changes
from dialcast.operators.customers import contact_limit_breaches, double_logged_calls
from dialcast.operators.erasure import Sources, without_customers
from dialcast.plans import etl
from dialcast.plans.store import CallStore
from dialcast.plans.withdrawal import withdraw_source_files
from dialcast.schema import CALLS_SCHEMA, PAYLOAD_SCHEMA
from tests.records import frame, record

T0 = dt.datetime(2025, 3, 11, 5)


def calls_frame(spark, rows):
    """Calls from (call_id, phone, start second, end second)."""
    full = [
        (i, "A", phone, T0 + dt.timedelta(seconds=a), T0 + dt.timedelta(seconds=b)) + (None,) * 5 + (b - a,) + (None,) * 5
        for i, phone, a, b in rows
    ]
    return spark.createDataFrame(full, CALLS_SCHEMA)


def test_withdrawn_files_leave_no_trace(spark, tmp_root):
    rows = [
        record(1, call_id="only", source_file="bad%1"),
        record(2, call_id="both", source_file="bad%1", call_outcome="dropped"),
        record(3, call_id="both", source_file="good", start_time="2025-03-12T04:00:00"),
        record(4, call_id="both", source_file="good"),
        record(5, call_id="other", source_file="good"),
        record(6, call_id=None, source_file="bad%1"),
        record(7, call_id=None, source_file="good"),
    ]
    raw, store = frame(spark, rows), CallStore(spark, tmp_root)
    etl.stage_call_load(store, raw).commit()
    for text, left in [("BAD", {"only", "both", "other"}), ("bad%", {"both", "other"}), ("bad%", {"both", "other"})]:
        table = {r.call_id: r for r in withdraw_source_files(store, raw, text).collect()}
        assert set(table) == left
    assert (table["both"].call_outcome, table["both"].call_date) == ("connected", dt.date(2025, 3, 12))
    assert sorted((r.seq, r.reason) for r in store.latest_rejects().collect()) == [(4, "duplicate"), (7, "missing_field")]
    assert withdraw_source_files(store, raw, "").collect() == []
    assert store.latest_rejects().collect() == []


def test_erasure_finds_every_copy_of_a_customer(spark):
    rows = [
        record(1, call_id="a", customer_phone="+91 90000 00001"),
        record(2, call_id="a", customer_phone="9000000002"),
        record(3, call_id="b", customer_phone="9000000002"),
        record(4, call_id=None, customer_phone="9000000001"),
        record(5, call_id=None, customer_phone=None),
        record(6, call_id="c", customer_phone="9000000002"),
        record(7, call_id="d", customer_phone=""),
    ]
    # Made-up lines; those that are cut off can only be searched for the number.
    lines = [
        '{"call_id":"c","customer_phone":"90000 00001"}',
        '{"call_id":"d","customer_phone":"9000000003"}',
        '{"call_id":"x","customer_phone":"+91 9000000001","lang',
        '{"call_id":"x","customer_phone":"19000000001","lang',
        None,
    ]
    payloads = spark.createDataFrame([("f", i, T0, line) for i, line in enumerate(lines)], PAYLOAD_SCHEMA)
    loaded = calls_frame(spark, [("b", "9000000002", 0, 1), ("e", "9000000001", 0, 1)])
    phones = spark.createDataFrame([("9000000001",), ("+919000000001",), ("",), (None,)], "customer_phone string")
    left = without_customers(Sources(frame(spark, rows), payloads, loaded), phones)
    assert sorted(r.seq for r in left.raw_calls.collect()) == [3, 5, 7]
    assert sorted(r.line_no for r in left.call_payloads.collect()) == [1, 3, 4]
    assert [r.call_id for r in left.loaded_calls.collect()] == ["b"]


def test_limits_and_overlaps_match_all_pairs(spark):
    rng = random.Random(5)
    rows = []
    for i in range(150):
        begin = rng.randrange(300)
        length = rng.choice([-5, 0, 1, 20, 5000, 10**8])
        rows.append((f"{i:03}", rng.choice(["9000000001", "+91 9000000001", "9000000002", "0000000000"]), begin, begin + length))
    calls = calls_frame(spark, rows)
    known = sorted((a, i, b, phone[-1]) for i, phone, a, b in rows if phone != "0000000000")
    before = {
        c[1]: sum(e[3] == c[3] and e[:2] < c[:2] and e[0] >= c[0] - 40 for e in known) for c in known
    }
    found = contact_limit_breaches(calls, limit=5, period_seconds=40, bucket_seconds=7).collect()
    assert {r.call_id: r.calls_before for r in found} == {i: n for i, n in before.items() if n >= 5}
    lasting = [c for c in known if c[2] > c[0]]
    pairs = {
        (c[1], d[1]): min(c[2], d[2]) - d[0] for c in lasting for d in lasting if c[3] == d[3] and c[:2] < d[:2] and d[0] < c[2]
    }
    rows = double_logged_calls(calls).collect()
    assert len(rows) == len(pairs) and {(r.first_call_id, r.second_call_id): r.overlap_seconds for r in rows} == pairs


def test_overlaps_are_looked_up_by_lengths_in_use(spark):
    calls = calls_frame(spark, [("a", "9000000001", 0, 60), ("b", "9000000001", 30, 90), ("c", "9000000001", 90, 95)])
    pairs = double_logged_calls(calls)
    assert [(r.first_call_id, r.second_call_id, r.overlap_seconds) for r in pairs.collect()] == [("a", "b", 30)]
    assert "explode([10])" in pairs._jdf.queryExecution().optimizedPlan().toString()


def test_changes_name_columns_in_order(spark):
    schema = "call_id string, x double, y string"
    old = spark.createDataFrame([("same", float("nan"), None), ("gone", 1.0, "a"), ("both", 0.0, None), ("one", -0.0, "a")], schema)
    new = spark.createDataFrame([("same", float("nan"), None), ("new", 1.0, "a"), ("both", None, "a"), ("one", 0.0, "b")], schema)
    assert {tuple(r) for r in table_changes(old, new).collect()} == {
        ("gone", "removed", None),
        ("new", "added", None),
        ("both", "changed", "x,y"),
        ("one", "changed", "y"),
    }
