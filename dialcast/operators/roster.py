"""Reports that match calls to the agent roster.

The calls are pre-aggregated per agent id before the match, so the join only
sees one row per distinct agent id; adaptive execution picks the join from the
measured size of both sides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialcast.functions import pct_half_up

def team_connect_rate(calls: DataFrame, agents: DataFrame) -> DataFrame:
    """Connect rate per roster team; calls of unknown agents form the null team."""
    per_agent = calls.groupBy("agent_id").agg(
        F.count(F.lit(1)).alias("total_calls"), F.count_if(F.col("call_outcome") == "connected").alias("connected")
    )
    matched = per_agent.join(agents.select("agent_id", "team"), "agent_id", "left")
    return (
        matched.groupBy("team")
        .agg(F.sum("total_calls").alias("total_calls"), F.sum("connected").alias("connected"))
        .withColumn("connect_rate_pct", pct_half_up("connected", "total_calls"))
    )


def agent_language_mismatch(calls: DataFrame, agents: DataFrame) -> DataFrame:
    """Per roster agent with calls: calls in a language the agent is not cleared for."""
    per_pair = calls.groupBy("agent_id", "language").agg(F.count(F.lit(1)).alias("n"))
    matched = per_pair.join(agents.select("agent_id", "languages"), "agent_id", "inner")
    cleared = F.coalesce(F.array_contains(F.col("languages"), F.col("language")), F.lit(False))
    return matched.groupBy("agent_id").agg(
        F.sum("n").alias("total_calls"),
        F.coalesce(F.sum(F.when(~cleared, F.col("n"))), F.lit(0)).cast("bigint").alias("mismatched_calls"),
    )


def roster_coverage(calls: DataFrame, agents: DataFrame) -> DataFrame:
    """Agent ids with calls that match no roster row, most calls first."""
    per_agent = calls.groupBy("agent_id").agg(
        F.count(F.lit(1)).alias("calls"), F.min("call_date").alias("first_call_date")
    )
    unknown = per_agent.join(agents.select("agent_id"), "agent_id", "left_anti")
    return unknown.orderBy(F.desc("calls"), F.asc("agent_id"))


def calls_outside_employment(calls: DataFrame, agents: DataFrame) -> DataFrame:
    """Per roster agent: calls dated before the agent was hired or after the
    agent left, which points at mis-attributed calls or a stale roster."""
    per_day = calls.groupBy("agent_id", "call_date").agg(F.count("*").alias("n"))
    matched = per_day.join(agents.select("agent_id", "hired_on", "left_on"), "agent_id", "inner")
    before = F.col("call_date") < F.col("hired_on")
    after = F.col("left_on").isNotNull() & (F.col("call_date") > F.col("left_on"))
    return (
        matched.where(before | after)
        .groupBy("agent_id")
        .agg(
            F.sum(F.when(before, F.col("n")).otherwise(0)).cast("bigint").alias("calls_before_hire"),
            F.sum(F.when(after, F.col("n")).otherwise(0)).cast("bigint").alias("calls_after_leaving"),
            F.min("call_date").alias("first_call_date"),
            F.max("call_date").alias("last_call_date"),
        )
    )
