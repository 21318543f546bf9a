"""Physical-plan properties the jobs rely on at scale."""

import pytest
from pyspark.sql import functions as F

from dialcast import jobs
from dialcast.operators.validation import judge
from dialcast.schema import RECORD_FIELDS
from tests.records import BASE

# Jobs that only read (no writes happen while planning them).
READ_ONLY = [
    "ingest_calls", "accepted_calls", "validate_against_loaded", "dedup_latest", "ingest_summary",
    "reject_breakdown", "enrich_calls", "transform_summary", "bucket_breakdown", "connect_rate_by_language",
    "callback_rate_by_hour", "duration_analysis", "top_agents", "call_volume_by_date", "outcome_pivot_by_agent",
    "agent_daily_scorecard", "hourly_outcome_matrix", "language_daily_connect_trend", "volume_rollup_date_language",
    "weekend_vs_weekday_outcomes", "disposition_outcome_matrix", "promised_amount_by_date",
    "daily_volume_moving_average", "agent_rank_by_language", "duration_stats_by_agent", "best_hour_by_language",
    "retry_effectiveness", "team_connect_rate", "agent_language_mismatch", "roster_coverage",
    "calls_outside_employment", "customer_contact_history", "callback_followup", "customer_call_sessions",
    "repeat_customer_histogram", "top_customers", "approx_distinct_customers_by_agent",
    "approx_amount_quantiles_by_language", "approx_top_customers", "sampled_qa_calls", "field_profile",
    "duplicate_id_clusters", "reject_rates_by_file", "reject_trend_by_day", "late_arrival_report",
    "invalid_value_catalog", "amount_parse_audit", "ingest_json_batches", "generate_raw_calls", "inject_call_faults",
]


@pytest.fixture(autouse=True)
def no_cached_tables(spark):
    # Cached results from other tests would replace these plans by in-memory scans.
    spark.catalog.clearCache()


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", READ_ONLY)
def test_no_pairwise_joins(spark, sf001, name):
    text = plan(getattr(jobs, name)(spark, sf001))
    assert "CartesianProduct" not in text
    assert "BroadcastNestedLoopJoin" not in text


def test_reports_prune_columns_and_aggregate_map_side(spark, sf001):
    text = plan(jobs.connect_rate_by_language(spark, sf001))
    assert "received_at" not in text.split("ReadSchema")[1].split("\n")[0]
    assert "partial_count" in text


def test_validation_pushes_null_checks_into_the_scan(spark, sf001):
    text = plan(jobs.accepted_calls(spark, sf001))
    assert "PushedFilters: [IsNotNull(call_id)" in text


def test_curated_table_needs_one_shuffle(spark, sf001):
    assert plan(jobs.enrich_calls(spark, sf001)).count("Exchange hashpartitioning") == 1


def test_sampling_limits_groups_before_the_shuffle(spark, sf001):
    text = plan(jobs.sampled_qa_calls(spark, sf001))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_roster_is_broadcast(spark, sf001):
    assert "BroadcastHashJoin" in plan(jobs.team_connect_rate(spark, sf001))


def test_reports_shuffle_only_their_columns(spark, sf001):
    plan = jobs.connect_rate_by_language(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    aggregates = [line for line in plan.splitlines() if "min(struct" in line]
    assert aggregates and not any("agent_id" in line or "amount_promised" in line for line in aggregates)


def test_verdict_join_splits_an_id_with_very_many_records(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        ids = spark.range(0, 40_000, 1, 8)
        hot = ids.select(
            F.col("id").alias("seq"),
            *[F.lit(BASE[f]).alias(f) for f in RECORD_FIELDS if f != "call_id"],
            F.when(F.col("id") % 2 == 0, "hot").otherwise(F.col("id").cast("string")).alias("call_id"),
        )
        verdicts = judge(hot)
        verdicts.collect()
        assert "skew=true" in verdicts._jdf.queryExecution().executedPlan().toString()
    finally:
        for key in settings:
            spark.conf.unset(key)
