"""Bounded-error summaries and sampling for very large call logs.

All of them aggregate map-side into fixed-size sketches (HyperLogLog,
Greenwald-Khanna quantile summaries, frequent-items counters), so the shuffle
carries sketches, not calls, and a hot key never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dialcast.functions import draw


def approx_distinct_customers_by_agent(calls: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Exact calls and a HyperLogLog estimate of distinct phones per agent.

    The DataSketches HLL keeps small sets as exact coupon lists and switches
    to 2**lg_config_k registers only for large ones (relative standard error
    about 1.04 / 2**(lg_config_k / 2), 0.8% at 14), so the estimate stays
    within a few percent for every agent, small or large, with a sketch whose
    size does not grow with the calls.
    """
    # The sketch ignores empty strings; a fixed prefix keeps the empty phone
    # as a value of its own without merging any two phones.
    phone = F.concat(F.lit("#"), F.col("customer_phone"))
    return calls.groupBy("agent_id").agg(
        F.count(F.lit(1)).alias("calls"),
        F.hll_sketch_estimate(F.hll_sketch_agg(phone, lg_config_k)).cast("double").alias("approx_customers"),
    )


def approx_amount_quantiles_by_language(calls: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 of really given amounts per language.

    The rank error of ``percentile_approx`` is at most 1/accuracy of the
    group size.
    """
    q = F.percentile_approx("amount_promised", [0.5, 0.9, 0.99], accuracy)
    return (
        calls.where(~F.col("is_amount_imputed"))
        .groupBy("language")
        .agg(F.count(F.lit(1)).alias("promises"), q.alias("_q"))
        .select("language", "promises", *[F.col("_q")[i].alias(n) for i, n in enumerate(("p50", "p90", "p99"))])
    )


def approx_top_customers(calls: DataFrame, k: int = 100, tracked: int = 10_000) -> DataFrame:
    """Most-called phones from Spark's frequent-items sketch.

    The sketch keeps at most ``tracked`` phones whatever the number of
    customers. Its counts may be too high, never too low, by a share of all
    calls that shrinks with ``tracked`` (about 3.5 / 16384 at the default).
    """
    top = calls.select(F.expr(f"approx_top_k(customer_phone, {int(k)}, {int(tracked)})").alias("top"))
    return (
        top.select(F.explode("top").alias("t"))
        .select(F.col("t.item").alias("customer_phone"), F.col("t.count").alias("est_calls"))
        .orderBy(F.desc("est_calls"), F.asc("customer_phone"))
    )


def sampled_qa_calls(calls: DataFrame, k: int = 20, seed: int = 7) -> DataFrame:
    """Up to k calls per agent, each call equally likely, repeatable by seed.

    Calls are ranked per agent by a seeded hash of the call id. Spark plans the
    ``row_number() <= k`` filter as a group limit before the shuffle, so even
    the busiest queue sends only k candidate rows per map task.
    """
    key = draw(seed, "call_id", "qa")
    rank = F.row_number().over(Window.partitionBy("agent_id").orderBy(key, F.col("call_id")))
    return (
        calls.select("call_id", "agent_id", "call_outcome", "call_date")
        .withColumn("_rank", rank)
        .where(F.col("_rank") <= k)
        .drop("_rank")
    )
