"""Use of phone lines and agents over time.

Times are whole seconds, so calls are combined per second before anything is
ordered: an ordered step holds one day's seconds at most, however many calls
there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dialcast.functions import pct_half_up


def peak_concurrent_calls(calls: DataFrame) -> DataFrame:
    """Per call date, the most calls in progress at a moment when one starts.

    A call is in progress from its start up to, but not including, its end;
    calls begun on earlier dates count. ``peak_at`` is the first such moment.
    Calls without a positive duration are left out.
    """
    lasting = calls.where(F.col("call_duration_seconds") > 0)
    starts = lasting.select(F.col("start_time_ist").alias("moment"), F.lit(1).alias("change"))
    ends = lasting.select(F.col("end_time_ist").alias("moment"), F.lit(-1).alias("change"))
    seconds = (
        starts.unionByName(ends)
        .groupBy("moment")
        .agg(F.sum("change").alias("change"), F.count_if(F.col("change") > 0).alias("starting"))
        .withColumn("day", F.to_date("moment"))
    )
    # Calls still in progress when a day begins: a running total over days.
    days = seconds.groupBy("day").agg(F.sum("change").alias("change"))
    earlier = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select("day", F.coalesce(F.sum("change").over(earlier), F.lit(0)).alias("carried"))
    so_far = F.sum("change").over(Window.partitionBy("day").orderBy("moment"))
    counted = seconds.withColumn("so_far", so_far).join(carried, "day").where(F.col("starting") > 0)
    peak = F.min(F.struct((-F.col("in_progress")).alias("below"), "moment"))
    return (
        counted.withColumn("in_progress", F.col("so_far") + F.col("carried"))
        .groupBy(F.col("day").alias("call_date"))
        .agg(peak.alias("peak"))
        .select("call_date", (-F.col("peak.below")).alias("peak_calls"), F.col("peak.moment").alias("peak_at"))
    )


def agent_occupancy(calls: DataFrame) -> DataFrame:
    """Per agent and call date, the share of time between the first start and the
    last end in which a call runs. Time that several calls cover counts once;
    a call past midnight belongs to the date of its start.
    """
    lasting = calls.where(F.col("call_duration_seconds") > 0)
    day = ("agent_id", "call_date")
    starts = lasting.groupBy(*day, "start_time_ist").agg(
        F.count(F.lit(1)).alias("calls"), F.max("end_time_ist").alias("end_time_ist")
    )
    earlier = Window.partitionBy(*day).orderBy("start_time_ist").rowsBetween(Window.unboundedPreceding, -1)
    # What a call adds to the time covered so far begins where all earlier calls have ended.
    begins = F.greatest("start_time_ist", F.max("end_time_ist").over(earlier))
    added = starts.withColumn("added", F.greatest(F.lit(0), F.timestamp_diff("SECOND", begins, F.col("end_time_ist"))))
    spans = added.groupBy(*day).agg(
        F.sum("calls").alias("calls"),
        F.min("start_time_ist").alias("first_start"),
        F.max("end_time_ist").alias("last_end"),
        F.sum("added").cast("bigint").alias("busy_seconds"),
    )
    return (
        spans.withColumn("span", F.timestamp_diff("SECOND", F.col("first_start"), F.col("last_end")))
        .withColumn("occupancy_pct", pct_half_up("busy_seconds", "span"))
        .drop("span")
    )
