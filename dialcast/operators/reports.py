"""Business reports over the curated ``calls`` table.

Every report is a grouped aggregate with map-side partial aggregation, so a
hot key (the dialer queue takes a tenth of all calls) is combined before the
shuffle. Windows run only on already-aggregated rows, whose size is bounded
by the number of groups (dates, hours, agents), not by the number of calls.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dialcast.functions import pct_half_up
from dialcast.schema import VALID_OUTCOMES

def _is(outcome: str):
    return F.col("call_outcome") == F.lit(outcome)

def outcome_counts() -> list:
    """One count column per allowed outcome (0, never null, when absent)."""
    return [F.count_if(_is(o)).alias(o) for o in VALID_OUTCOMES]

def connect_rate_by_language(calls: DataFrame) -> DataFrame:
    """Share of calls that connected per language, highest rate first."""
    return (
        calls.groupBy("language")
        .agg(F.count("*").alias("total_calls"), F.count_if(_is("connected")).alias("connected_calls"))
        .withColumn("connect_rate_pct", pct_half_up("connected_calls", "total_calls"))
        .orderBy(F.desc("connect_rate_pct"), F.desc("language"))
    )

def callback_rate_by_hour(calls: DataFrame, k: int = 5) -> DataFrame:
    """The k local hours with the highest callback share, ties to the later hour."""
    return (
        calls.groupBy("call_hour")
        .agg(F.count("*").alias("total_calls"), F.count_if(_is("callback_requested")).alias("callbacks"))
        .withColumn("callback_rate_pct", pct_half_up("callbacks", "total_calls"))
        .orderBy(F.desc("callback_rate_pct"), F.desc("call_hour"))
        .limit(k)
    )

def duration_analysis(calls: DataFrame) -> DataFrame:
    """Per bucket: share of all calls and mean of really given amounts.

    The grand total is a window sum over the (at most three) bucket rows, so
    the calls table is scanned once.
    """
    per_bucket = calls.groupBy("duration_bucket").agg(
        F.count("*").alias("total_calls"),
        F.avg(F.when(~F.col("is_amount_imputed"), F.col("amount_promised"))).alias("_avg"),
    )
    return (
        per_bucket.withColumn("_all", F.sum("total_calls").over(Window.partitionBy()))
        .select(
            "duration_bucket",
            "total_calls",
            pct_half_up("total_calls", "_all").alias("pct_of_total"),
            F.round("_avg", 2).alias("avg_amount_promised"),
        )
        .orderBy(F.desc("total_calls"), F.desc("duration_bucket"))
    )

def outcome_pivot_by_agent(calls: DataFrame) -> DataFrame:
    """Per agent id (exact text): total calls and one count per outcome."""
    return calls.groupBy("agent_id").agg(F.count("*").alias("total_calls"), *outcome_counts())

def top_agents(calls: DataFrame, k: int = 3) -> DataFrame:
    """The k busiest agents with their outcome counts, ties by agent_id descending."""
    return outcome_pivot_by_agent(calls).orderBy(F.desc("total_calls"), F.desc("agent_id")).limit(k)

def call_volume_by_date(calls: DataFrame) -> DataFrame:
    """Calls and connected calls per local call date, oldest first."""
    return (
        calls.groupBy("call_date")
        .agg(F.count("*").alias("total_calls"), F.count_if(_is("connected")).alias("connected"))
        .orderBy("call_date")
    )

def agent_daily_scorecard(calls: DataFrame) -> DataFrame:
    """Per agent and local day: volume, connects, rate, mean talk time, promises."""
    return calls.groupBy("agent_id", "call_date").agg(
        F.count("*").alias("total_calls"),
        F.count_if(_is("connected")).alias("connected"),
        F.avg("call_duration_seconds").alias("avg_duration_seconds"),
        F.coalesce(F.sum(F.when(~F.col("is_amount_imputed"), F.col("amount_promised"))), F.lit(0.0)).alias("promised_total"),
    ).select(
        "agent_id",
        "call_date",
        "total_calls",
        "connected",
        pct_half_up("connected", "total_calls").alias("connect_rate_pct"),
        "avg_duration_seconds",
        "promised_total",
    )

def _share_within(df: DataFrame, group: list[str], count_col: str, out: str) -> DataFrame:
    """Add ``out`` = count_col as a half-up percentage of its group total.

    Runs on aggregated rows only (one per group and sub-key)."""
    total = F.sum(count_col).over(Window.partitionBy(*group))
    return df.withColumn("_group_total", total).withColumn(out, pct_half_up(count_col, "_group_total")).drop("_group_total")

def hourly_outcome_matrix(calls: DataFrame) -> DataFrame:
    """Calls per local start hour and outcome, with the share of that hour."""
    pairs = calls.groupBy("call_hour", "call_outcome").agg(F.count("*").alias("calls"))
    return _share_within(pairs, ["call_hour"], "calls", "pct_of_hour")

def weekend_vs_weekday_outcomes(calls: DataFrame) -> DataFrame:
    """Outcome mix of weekend and weekday calls."""
    pairs = calls.groupBy("is_weekend", "call_outcome").agg(F.count("*").alias("calls"))
    return _share_within(pairs, ["is_weekend"], "calls", "pct_of_group")

def language_daily_connect_trend(calls: DataFrame) -> DataFrame:
    """Daily connect rate per language, by date then language."""
    return (
        calls.groupBy("call_date", "language")
        .agg(F.count("*").alias("total_calls"), F.count_if(_is("connected")).alias("connected"))
        .withColumn("connect_rate_pct", pct_half_up("connected", "total_calls"))
        .orderBy("call_date", "language")
    )

def volume_rollup_date_language(calls: DataFrame) -> DataFrame:
    """Volume per (date, language), per date and in total, in one result.

    The total is there even without calls. All levels add up the counts of the
    finest one, which is computed once.
    """
    finest = calls.groupBy("call_date", "language").agg(
        F.count("*").alias("total_calls"), F.count_if(_is("connected")).alias("connected")
    )
    sums = [F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("total_calls", "connected")]
    no_date, no_language = F.lit(None).cast("date").alias("call_date"), F.lit(None).cast("string").alias("language")

    def level(number: int, counts: DataFrame, date: Column | str, language: Column | str) -> DataFrame:
        return counts.select(F.lit(number).alias("level"), date, language, "total_calls", "connected")

    return (
        level(2, finest, "call_date", "language")
        .union(level(1, finest.groupBy("call_date").agg(*sums), "call_date", no_language))
        .union(level(0, finest.agg(*sums), no_date, no_language))
    )


def disposition_outcome_matrix(calls: DataFrame) -> DataFrame:
    """Wrap-up codes against outcomes, one row per code."""
    return calls.groupBy("disposition_code").agg(F.count("*").alias("total_calls"), *outcome_counts())

def promised_amount_by_date(calls: DataFrame) -> DataFrame:
    """Daily count, total and mean of really promised amounts."""
    given = F.when(~F.col("is_amount_imputed"), F.col("amount_promised"))
    return calls.groupBy("call_date").agg(
        F.count_if(~F.col("is_amount_imputed")).alias("promises"),
        F.coalesce(F.sum(given), F.lit(0.0)).alias("amount_total"),
        F.avg(given).alias("amount_avg"),
    )

def daily_volume_moving_average(calls: DataFrame, days: int = 7) -> DataFrame:
    """Daily volume with its trailing mean over ``days`` calendar days.

    Days without calls count as zero: the frame is a RANGE over the day
    number, so missing days simply contribute nothing to the sum, and the sum
    is always divided by ``days``. The window sees one row per date (bounded
    by the calendar span), never individual calls.
    """
    daily = calls.groupBy("call_date").agg(F.count("*").alias("total_calls"))
    day_no = F.unix_date("call_date")
    frame = Window.orderBy(day_no).rangeBetween(-(days - 1), 0)
    return daily.select(
        "call_date", "total_calls", (F.sum("total_calls").over(frame) / F.lit(float(days))).alias("avg_7d")
    )

def agent_rank_by_language(calls: DataFrame) -> DataFrame:
    """Rank agents by rounded connect rate within each language (ties share)."""
    rates = (
        calls.groupBy("language", "agent_id")
        .agg(F.count("*").alias("total_calls"), F.count_if(_is("connected")).alias("connected"))
        .withColumn("connect_rate_pct", pct_half_up("connected", "total_calls"))
    )
    rank = F.rank().over(Window.partitionBy("language").orderBy(F.desc("connect_rate_pct")))
    return rates.withColumn("rate_rank", rank.cast("int"))

def duration_stats_by_agent(calls: DataFrame) -> DataFrame:
    """Min, max, mean and exact median call duration per agent.

    ``median`` keeps a value -> count map per group and merges it map-side,
    so memory follows the distinct durations (bounded), not the call count.
    """
    return calls.groupBy("agent_id").agg(
        F.count("*").alias("calls"),
        F.min("call_duration_seconds").alias("min_seconds"),
        F.max("call_duration_seconds").alias("max_seconds"),
        F.avg("call_duration_seconds").alias("mean_seconds"),
        F.median("call_duration_seconds").cast("double").alias("median_seconds"),
    )

def best_hour_by_language(calls: DataFrame) -> DataFrame:
    """Per language, the local hour with the highest rounded connect rate
    (ties to the later hour), with that hour's volume and rate."""
    rates = (
        calls.groupBy("language", "call_hour")
        .agg(F.count("*").alias("total_calls"), F.count_if(_is("connected")).alias("connected"))
        .withColumn("connect_rate_pct", pct_half_up("connected", "total_calls"))
    )
    best = F.max(F.struct("connect_rate_pct", "call_hour", "total_calls"))
    return rates.groupBy("language").agg(best.alias("_b")).select(
        "language",
        F.col("_b.call_hour").alias("best_hour"),
        F.col("_b.total_calls").alias("total_calls"),
        F.col("_b.connect_rate_pct").alias("connect_rate_pct"),
    )

def retry_effectiveness(calls: DataFrame) -> DataFrame:
    """Connect rate of retry calls against first attempts (null flag kept)."""
    return (
        calls.groupBy("retry_flag")
        .agg(F.count("*").alias("total_calls"), F.count_if(_is("connected")).alias("connected"))
        .withColumn("connect_rate_pct", pct_half_up("connected", "total_calls"))
    )
