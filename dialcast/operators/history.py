"""Versions of calls over time, from every valid copy that arrived.

A call can be delivered any number of times, so no step keeps all copies of one
call in a task: copies are compared within stretches of the arrival order, and
what crosses a stretch comes from a summary with one row per call and stretch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dialcast.operators.enrich import enrich
from dialcast.operators.validation import BAD, MISSING, with_rule_flags
from dialcast.schema import CALL_COLUMNS, DEFAULT_ZONE

VALUES = [c for c in CALL_COLUMNS if c != "call_id"]


def call_revisions(raw: DataFrame, zone: str = DEFAULT_ZONE, stretch: int = 1_000_000) -> DataFrame:
    """Every version of each call with the time it was in force.

    Copies that only the duplicate rule would reject count, in ``seq`` order. A
    copy opens a version if any curated value differs from the copy before it,
    so values that return later are a new version. ``seq`` is unique, so a
    window never holds more than ``stretch`` rows.
    """
    flagged = with_rule_flags(raw)
    valid = flagged.where(~F.col(MISSING) & ~F.col(BAD))
    copies = enrich(valid, zone, extra=("seq", "received_at"), dedup=False).select(
        "call_id", "seq", "received_at", F.struct(*VALUES).alias("v"), F.floor(F.col("seq") / stretch).alias("part")
    )
    # Within a stretch, keep its first copy and those that differ from the one before.
    inside = Window.partitionBy("call_id", "part").orderBy("seq")
    marked = copies.withColumns({"place": F.row_number().over(inside), "before": F.lag("v").over(inside)})
    kept = marked.where((F.col("place") == 1) | ~F.col("v").eqNullSafe(F.col("before"))).select(
        "call_id", "part", "seq", "received_at", "v", F.row_number().over(inside).alias("place")
    )
    ends = kept.groupBy("call_id", "part").agg(
        F.min_by("v", "seq").alias("first"),
        F.max_by("v", "seq").alias("last"),
        F.count(F.lit(1)).alias("n"),
        F.min(F.struct("seq", "received_at")).alias("opening"),
        F.min(F.when(F.col("place") == 2, F.struct("seq", "received_at"))).alias("second"),
    )
    forward, backward = Window.partitionBy("call_id").orderBy("part"), Window.partitionBy("call_id").orderBy(F.desc("part"))
    # Does the stretch's first copy go on with the version before it?
    goes_on = F.coalesce(F.col("first").eqNullSafe(F.lag("last").over(forward)), F.lit(False)) & (F.col("nth") > 1)
    numbered = ends.withColumn("nth", F.row_number().over(forward)).withColumn("goes_on", goes_on)
    opened = F.col("n") - F.col("goes_on").cast("int")
    next_opening = F.when(F.col("goes_on"), F.col("second")).otherwise(F.col("opening"))
    around = numbered.select(
        "call_id",
        "part",
        "goes_on",
        F.coalesce(F.sum(opened).over(forward.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("earlier"),
        F.last(next_opening, ignorenulls=True).over(backward.rowsBetween(Window.unboundedPreceding, -1)).alias("following"),
    )
    versions = kept.withColumn("next", F.lead("received_at").over(inside)).withColumn("ends_part", F.lead("seq").over(inside).isNull())
    versions = versions.join(around, ["call_id", "part"]).where(~(F.col("goes_on") & (F.col("place") == 1)))
    current = F.col("ends_part") & F.col("following").isNull()
    return versions.select(
        "call_id",
        (F.col("earlier") + F.col("place") - F.col("goes_on").cast("int")).cast("bigint").alias("version_no"),
        F.col("seq").alias("first_seq"),
        F.col("received_at").alias("valid_from"),
        F.when(F.col("ends_part"), F.col("following.received_at")).otherwise(F.col("next")).alias("valid_to"),
        current.alias("is_current"),
        F.col("v.call_outcome").alias("call_outcome"),
        F.col("v.amount_promised").alias("amount_promised"),
        F.col("v.is_amount_imputed").alias("is_amount_imputed"),
    )
