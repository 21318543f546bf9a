"""Enrichment into the curated calls table."""

import datetime as dt

import pytest

from dialcast.operators.enrich import encode_for_export, enrich
from dialcast.operators.validation import accepted_records
from dialcast.schema import CALL_COLUMNS
from tests.records import frame, record


def enriched(spark, rows):
    return {r["call_id"]: r for r in enrich(accepted_records(frame(spark, rows))).collect()}


def test_columns_in_order(spark):
    assert tuple(enrich(accepted_records(frame(spark, [record(1)]))).columns) == CALL_COLUMNS


@pytest.mark.parametrize(
    "seconds, bucket", [(-60, "short"), (30, "short"), (59, "short"), (60, "medium"), (120, "medium"), (300, "medium"), (301, "long"), (600, "long")]
)
def test_duration_bucket(spark, seconds, bucket):
    end = dt.datetime(2025, 3, 11, 4, 40, 25) + dt.timedelta(seconds=seconds)
    row = enriched(spark, [record(1, end_time=end.strftime("%Y-%m-%dT%H:%M:%S"))])["CALL_700000000017"]
    assert row["call_duration_seconds"] == seconds
    assert row["duration_bucket"] == bucket


@pytest.mark.parametrize(
    "text, amount, imputed",
    [
        (None, 0.0, True),
        ("", 0.0, True),
        ("NaN", 0.0, True),
        ("1,234.50", 0.0, True),
        ("abc", 0.0, True),
        ("3000.0", 3000.0, False),
        ("0.0", 0.0, False),
        ("-500.0", -500.0, False),
        ("1e9", 1e9, False),
        (" 12.5 ", 12.5, False),
        ("+7", 7.0, False),
    ],
)
def test_amount_imputation(spark, text, amount, imputed):
    row = enriched(spark, [record(1, amount_promised=text)])["CALL_700000000017"]
    assert row["amount_promised"] == amount
    assert row["is_amount_imputed"] is imputed


@pytest.mark.parametrize(
    "text, flag",
    [("true", True), ("True", True), (" 1 ", True), ("yes", True), ("Y", True), ("t", True),
     ("false", False), ("no", False), ("0", False), ("F", False), ("", None), ("maybe", None)],
)
def test_retry_flag(spark, text, flag):
    assert enriched(spark, [record(1, retry_flag=text)])["CALL_700000000017"]["retry_flag"] is flag


def test_local_day_boundary(spark):
    rows = [
        record(1, call_id="A", start_time="2024-06-14T18:29:59", end_time="2024-06-14T18:30:30"),
        record(2, call_id="B", start_time="2024-06-14T18:30:00", end_time="2024-06-14T18:31:00"),
    ]
    got = enriched(spark, rows)
    assert (got["A"]["call_hour"], got["A"]["call_date"], got["A"]["is_weekend"]) == (23, dt.date(2024, 6, 14), False)
    assert (got["B"]["call_hour"], got["B"]["call_date"], got["B"]["is_weekend"]) == (0, dt.date(2024, 6, 15), True)
    assert got["B"]["start_time_ist"] == dt.datetime(2024, 6, 15, 0, 0)


def test_session_zone_does_not_change_local_times(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        rows = [record(1, start_time="2024-03-09T21:00:00", end_time="2024-03-09T21:30:00")]
        row = enriched(spark, rows)["CALL_700000000017"]
        exported = encode_for_export(enrich(accepted_records(frame(spark, rows)))).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert row["start_time_ist"] == dt.datetime(2024, 3, 10, 2, 30)
    assert row["call_duration_seconds"] == 1800
    assert exported["start_time_ist"] == "2024-03-10 02:30:00+05:30"
    assert exported["call_date"] == "2024-03-10"


def test_other_zone_is_a_parameter(spark):
    accepted = accepted_records(frame(spark, [record(1, start_time="2024-06-15T10:00:00")]))
    row = enrich(accepted, zone="Europe/London").first()
    assert row["start_time_ist"] == dt.datetime(2024, 6, 15, 11, 0)


def test_export_encoding(spark):
    calls = enrich(accepted_records(frame(spark, [record(1, retry_flag="maybe")])))
    row = encode_for_export(calls).first()
    assert row["start_time_ist"] == "2025-03-11 10:10:25+05:30"
    assert row["end_time_ist"] == "2025-03-11 10:13:00+05:30"
    assert (row["retry_flag"], row["is_weekend"], row["is_amount_imputed"]) == (None, 0, 0)
