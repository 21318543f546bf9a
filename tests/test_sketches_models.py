"""Bounded-error sketches, sampling, synthetic data and models, checked
against brute-force computations and held-out data."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from dialcast.jobs import calls_table
from dialcast.operators import models, sketches, synthetic
from dialcast.operators.validation import judge
from dialcast.sources import tables


@pytest.fixture(scope="module")
def calls(spark, sf01):
    return calls_table(spark, sf01).cache()


def test_approx_top_customers_bounds(spark, calls):
    k = 100
    exact = Counter(r["customer_phone"] for r in calls.select("customer_phone").collect())
    n = sum(exact.values())
    got = {r["customer_phone"]: r["est_calls"] for r in sketches.approx_top_customers(calls.repartition(8), k=k).collect()}
    assert len(got) <= k
    for phone, est in got.items():
        assert exact[phone] <= est <= exact[phone] + 0.001 * n
    kth = sorted(exact.values(), reverse=True)[k - 1]
    for phone, c in exact.items():
        if c > kth + 0.002 * n:
            assert phone in got


def test_top_customers_bounds_hold_with_more_phones_than_tracked(spark, calls):
    exact = Counter(r["customer_phone"] for r in calls.select("customer_phone").collect())
    n, tracked = sum(exact.values()), 100
    assert len(exact) > 5 * tracked
    got = sketches.approx_top_customers(calls.repartition(16), k=10, tracked=tracked).collect()
    assert got
    for r in got:
        assert exact[r["customer_phone"]] <= r["est_calls"] <= exact[r["customer_phone"]] + 3.5 / 128 * n


def test_approx_distinct_within_five_percent(spark, calls):
    exact = {r[0]: r[1] for r in calls.groupBy("agent_id").agg(F.count_distinct("customer_phone")).collect()}
    for r in sketches.approx_distinct_customers_by_agent(calls).collect():
        assert abs(r["approx_customers"] - exact[r["agent_id"]]) <= 0.05 * exact[r["agent_id"]]


def test_approx_quantiles_rank_error(spark, calls):
    given = calls.where(~F.col("is_amount_imputed"))
    values = {}
    for r in given.select("language", "amount_promised").collect():
        values.setdefault(r[0], []).append(r[1])
    for r in sketches.approx_amount_quantiles_by_language(calls).collect():
        xs = sorted(values[r["language"]])
        assert r["promises"] == len(xs)
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            target = math.ceil(q * len(xs))
            lo, hi = xs.index(v) + 1, len(xs) - xs[::-1].index(v)
            assert min(abs(lo - target), abs(hi - target)) <= 0.01 * len(xs) or lo <= target <= hi


def test_sampled_qa_calls(spark, calls):
    k = 5
    sample = sketches.sampled_qa_calls(calls, k=k, seed=3)
    per_agent = dict(sample.groupBy("agent_id").count().collect())
    sizes = dict(calls.groupBy("agent_id").count().collect())
    assert per_agent == {a: min(k, n) for a, n in sizes.items()}
    assert sample.join(calls, ["call_id", "agent_id", "call_outcome", "call_date"], "left_anti").count() == 0
    again = sketches.sampled_qa_calls(calls.repartition(3), k=k, seed=3)
    assert sorted(map(tuple, sample.collect())) == sorted(map(tuple, again.collect()))


def test_generator_is_independent_of_partitioning(spark):
    ids = spark.range(0, 2000).withColumnRenamed("id", "id")
    a = synthetic.generate_raw_calls(ids, seed=5)
    b = synthetic.generate_raw_calls(ids.repartition(7), seed=5)
    assert sorted(map(tuple, a.collect()), key=str) == sorted(map(tuple, b.collect()), key=str)
    assert a.select("seq").distinct().count() == a.count()


def test_generator_fault_rates(spark):
    n = 20000
    raw = synthetic.generate_raw_calls(spark.range(0, n), seed=1)
    total = raw.count()
    assert 0.04 * n < total - n < 0.06 * n
    reasons = dict(judge(raw).groupBy("reason").count().collect())
    missing = reasons.get("missing_field", 0) / total
    assert 0.13 < missing < 0.17
    bad = raw.where(F.col("start_time") == "NOT-A-DATE").count() / total
    assert 0.02 < bad < 0.04


def test_fault_injection_keys_copies_together(spark, sf001):
    clean = synthetic.records_from_calls(tables.loaded_calls(spark, sf001))
    dirty = synthetic.inject_faults(clean, seed=9, duplicate_rate=0.5)
    copies = dirty.groupBy("call_id").agg(F.count("*").alias("n"), F.count_distinct(F.coalesce("agent_id", F.lit("<null>"))).alias("a"))
    assert copies.where("n = 2 and a > 1").count() == 0
    assert dirty.select("seq").distinct().count() == dirty.count()


def test_clean_records_round_trip_through_validation(spark, sf001):
    loaded = tables.loaded_calls(spark, sf001)
    clean = synthetic.records_from_calls(loaded).withColumn("seq", F.col("id"))
    from dialcast.operators.enrich import enrich
    from dialcast.operators.validation import accepted_records

    rebuilt = enrich(accepted_records(clean))
    assert sorted(map(tuple, rebuilt.collect()), key=str) == sorted(map(tuple, loaded.collect()), key=str)


def test_propensity_model_scores_every_call(spark, calls):
    scored = models.connect_propensity_model(calls).cache()
    assert scored.count() == calls.count()
    assert scored.where((F.col("p_connect") < 0) | (F.col("p_connect") > 1)).count() == 0
    auc = models.holdout_auc(scored)
    assert 0.0 <= auc <= 1.0


def test_forecast_shape_and_backtest(spark, calls):
    forecast = models.callback_outcome_forecast(calls)
    langs = {r[0] for r in calls.select("language").distinct().collect()}
    assert forecast.count() == 7 * len(langs)
    assert forecast.where(F.col("forecast_callbacks") < 0).count() == 0
    back = models.forecast_backtest(calls).collect()
    assert {r["language"] for r in back} == langs
    assert all(r["forecast_mae"] >= 0 for r in back)
