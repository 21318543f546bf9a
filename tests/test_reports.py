"""Report semantics on small made-up calls tables."""

import datetime as dt

from dialcast.operators import reports
from dialcast.schema import CALLS_SCHEMA


def call(call_id, agent="AGT_1", outcome="connected", language="Hindi", hour=10, bucket="medium",
         amount=100.0, imputed=False, day=dt.date(2025, 3, 3), duration=120):
    start = dt.datetime.combine(day, dt.time(hour, 0))
    return (call_id, agent, "9000000000", start, start + dt.timedelta(seconds=duration), outcome, language, "D01",
            amount, True, duration, hour, day, day.weekday() >= 5, bucket, imputed)


def frame(spark, rows):
    return spark.createDataFrame(rows, CALLS_SCHEMA)


def test_callback_hours_tie_goes_to_later_hour(spark):
    rows = []
    for hour in range(8):
        rows.append(call(f"A{hour}", hour=hour, outcome="callback_requested"))
        rows.append(call(f"B{hour}", hour=hour, outcome="connected"))
    got = [r["call_hour"] for r in reports.callback_rate_by_hour(frame(spark, rows)).collect()]
    assert got == [7, 6, 5, 4, 3]


def test_top_agents_tie_and_zero_counts(spark):
    rows = [call("1", agent="AGT_A"), call("2", agent="AGT_B"), call("3", agent="AGT_C"), call("4", agent="AGT_D"),
            call("5", agent="AGT_A", outcome="no_answer")]
    got = [tuple(r) for r in reports.top_agents(frame(spark, rows)).collect()]
    assert got == [("AGT_A", 2, 1, 1, 0, 0), ("AGT_D", 1, 1, 0, 0, 0), ("AGT_C", 1, 1, 0, 0, 0)]


def test_duration_analysis_all_imputed_bucket_has_null_mean(spark):
    rows = [
        call("1", bucket="long", amount=0.0, imputed=True),
        call("2", bucket="short", amount=10.005),
        call("3", bucket="short", amount=0.0),
        call("4", bucket="short", amount=0.0, imputed=True),
    ]
    got = {r["duration_bucket"]: r for r in reports.duration_analysis(frame(spark, rows)).collect()}
    assert got["long"]["avg_amount_promised"] is None
    assert got["long"]["pct_of_total"] == 25.0
    assert got["short"]["avg_amount_promised"] == 5.0
    assert got["short"]["total_calls"] == 3


def test_rates_round_half_up(spark):
    rows = [call(str(i), outcome="connected" if i < 1 else "dropped", language="Marathi") for i in range(8)]
    rows += [call(f"x{i}", outcome="connected" if i < 2 else "dropped", language="Hindi") for i in range(3)]
    got = {r["language"]: r["connect_rate_pct"] for r in reports.connect_rate_by_language(frame(spark, rows)).collect()}
    assert got == {"Marathi": 12.5, "Hindi": 66.67}


def test_rollup_levels_add_up(spark):
    rows = [call("1"), call("2", language="English"), call("3", day=dt.date(2025, 3, 4), outcome="dropped")]
    got = {(r["level"], r["call_date"], r["language"]): (r["total_calls"], r["connected"])
           for r in reports.volume_rollup_date_language(frame(spark, rows)).collect()}
    assert got[(0, None, None)] == (3, 2)
    assert got[(1, dt.date(2025, 3, 3), None)] == (2, 2)
    assert got[(2, dt.date(2025, 3, 4), "Hindi")] == (1, 0)


def test_moving_average_counts_missing_days_as_zero(spark):
    rows = [call("1", day=dt.date(2025, 3, 1)), call("2", day=dt.date(2025, 3, 1)), call("3", day=dt.date(2025, 3, 10))]
    got = {r["call_date"]: r["avg_7d"] for r in reports.daily_volume_moving_average(frame(spark, rows)).collect()}
    assert got == {dt.date(2025, 3, 1): 2 / 7, dt.date(2025, 3, 10): 1 / 7}


def test_reports_do_not_depend_on_session_zone(spark, sf001):
    from dialcast.jobs import calls_table

    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        results = []
        for zone in ("UTC", "America/New_York", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            calls = calls_table(spark, sf001)
            results.append((reports.call_volume_by_date(calls).collect(), reports.callback_rate_by_hour(calls).collect()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert results[0] == results[1] == results[2]
