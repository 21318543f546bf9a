"""Validation rules: one verdict per record, first failing rule wins, in arrival order."""

import pytest

from dialcast.operators.validation import accepted_records, dedup_latest, judge, rejected_records
from tests.records import frame, record


def verdicts(spark, rows, **kw):
    return {r["seq"]: r["reason"] for r in judge(frame(spark, rows), **kw).collect()}


def test_valid_record_is_accepted(spark):
    assert verdicts(spark, [record(1)]) == {1: None}


def test_missing_required_field(spark):
    assert verdicts(spark, [record(1, agent_id=None)]) == {1: "missing_field"}


def test_seen_id_is_duplicate(spark):
    seen = spark.createDataFrame([("CALL_700000000017",)], "call_id string")
    assert verdicts(spark, [record(1)], accepted_ids=seen) == {1: "duplicate"}


def test_malformed_start_time(spark):
    assert verdicts(spark, [record(1, start_time="NOT-A-DATE")]) == {1: "bad_type"}


@pytest.mark.parametrize(
    "first, second, expected",
    [
        ({"start_time": "NOT-A-DATE"}, {}, ("bad_type", None)),
        ({}, {"start_time": "NOT-A-DATE"}, (None, "duplicate")),
        ({}, {"language": None}, (None, "missing_field")),
        ({"start_time": "bad"}, {"end_time": "bad"}, ("bad_type", "bad_type")),
        ({"call_outcome": "busy"}, {"call_outcome": "Connected"}, ("bad_type", "bad_type")),
        ({}, {}, (None, "duplicate")),
    ],
)
def test_order_dependent_rules(spark, first, second, expected):
    rows = [record(10, **first), record(20, **second)]
    got = verdicts(spark, rows)
    assert (got[10], got[20]) == expected


def test_rejected_record_never_blocks_later_ones(spark):
    rows = [record(1, language="hindi"), record(2, agent_id=None), record(3), record(4)]
    assert verdicts(spark, rows) == {1: "bad_type", 2: "missing_field", 3: None, 4: "duplicate"}


def test_arrival_order_not_row_order(spark):
    rows = [record(9), record(3, start_time="x"), record(5)]
    assert verdicts(spark, rows) == {3: "bad_type", 5: None, 9: "duplicate"}


@pytest.mark.parametrize(
    "value, ok",
    [
        ("2024-6-5T1:2:3", True),
        ("2024-06-05t01:02:03", True),
        ("2024-02-29T23:59:59", True),
        ("2025-03-11T10:00:00Z", False),
        ("2025-03-11T10:00:00.5", False),
        ("2025-03-11 10:00:00", False),
        ("2025-02-30T10:00:00", False),
        ("2025-13-01T09:00:00", False),
        ("2025-01-01T24:00:00", False),
        ("2025-01-01T00:00:60", False),
        ("0000-01-01T00:00:00", False),
        ("2025-03-11", False),
        (" 2025-03-11T10:00:00", False),
        ("2025-03-11T10:00:00\n", False),
        ("２０２４-06-15T10:00:00", False),
        ("", False),
    ],
)
def test_time_format(spark, value, ok):
    got = verdicts(spark, [record(1, end_time=value)])
    assert got[1] == (None if ok else "bad_type")


def test_enums_are_exact(spark):
    rows = [
        record(1, call_id="A", language="English "),
        record(2, call_id="B", language="Hindi"),
        record(3, call_id="C", call_outcome="callback_requested"),
        record(4, call_id="D", call_outcome="no answer"),
    ]
    assert verdicts(spark, rows) == {1: "bad_type", 2: None, 3: None, 4: "bad_type"}


def test_empty_text_counts_as_present(spark):
    rows = [record(1, agent_id="", retry_flag="false", amount_promised=None)]
    assert verdicts(spark, rows) == {1: None}


def test_ids_compare_exactly(spark):
    rows = [record(1), record(2, call_id="CALL_700000000017 "), record(3, call_id="call_700000000017")]
    assert verdicts(spark, rows) == {1: None, 2: None, 3: None}


def test_reject_log_uses_unknown_for_null_id(spark):
    rows = [record(1, call_id=None), record(2)]
    rejects = [tuple(r) for r in rejected_records(judge(frame(spark, rows))).collect()]
    assert rejects == [(1, "UNKNOWN", "missing_field")]


def test_accepted_records_are_unchanged_and_unique(spark):
    rows = [record(1, start_time="bad"), record(2, agent_id=" x "), record(3)]
    out = accepted_records(frame(spark, rows)).collect()
    assert len(out) == 1
    assert out[0]["seq"] == 2 and out[0]["agent_id"] == " x " and out[0]["amount_promised"] == "1275.5"


def test_accepted_records_respect_seeded_ids(spark):
    seen = spark.createDataFrame([("CALL_700000000017",)], "call_id string")
    assert accepted_records(frame(spark, [record(1)]), accepted_ids=seen).count() == 0


def test_dedup_latest_keeps_latest_start_then_lowest_seq(spark):
    rows = [
        record(5, start_time="2025-03-11T10:00:00"),
        record(6, start_time="2025-03-11T11:00:00"),
        record(7, start_time="2025-03-11T11:00:00"),
        record(8, start_time="2024-06-16T11:00:00", language="x"),
        record(9, call_id="B"),
    ]
    got = {r["call_id"]: r["seq"] for r in dedup_latest(frame(spark, rows)).collect()}
    assert got == {"CALL_700000000017": 6, "B": 9}


def test_verdicts_do_not_depend_on_partitioning(spark, sf001):
    from dialcast.sources.tables import raw_calls

    raw = raw_calls(spark, sf001)
    a = judge(raw).collect()
    b = judge(raw.repartition(7, "seq")).collect()
    assert sorted(map(tuple, a), key=str) == sorted(map(tuple, b), key=str)
