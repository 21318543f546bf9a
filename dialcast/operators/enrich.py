"""Enrichment of accepted records into the curated ``calls`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialcast.functions import duration_bucket, parse_amount, parse_call_time, parse_retry_flag, to_local
from dialcast.schema import CALL_COLUMNS, DEFAULT_ZONE


def enrich(
    accepted: DataFrame,
    zone: str = DEFAULT_ZONE,
    tiebreak: str | None = "seq",
    extra: tuple[str, ...] = (),
    dedup: bool = True,
) -> DataFrame:
    """Turn accepted raw records into the sixteen ``calls`` columns.

    Times are read as UTC and shown in ``zone``; duration is end minus start
    in whole seconds (negative allowed); hour, date and weekend come from the
    local start. A missing or unreadable amount becomes 0.0 and is flagged,
    so a real 0 is not imputed. Should a call_id repeat, the latest start is
    kept, ties to the lowest ``tiebreak`` value. Accepted records are already
    unique per id and partitioned by it, so this grouping adds no shuffle.
    ``extra`` names further columns to keep after the sixteen (``_start`` and
    ``_end`` are the parsed UTC times). ``dedup=False`` skips the per-id
    grouping for inputs known to be unique per id (such as streams).
    """
    df = accepted.withColumns(
        {
            "_start": parse_call_time("start_time"),
            "_end": parse_call_time("end_time"),
            "_amount": parse_amount("amount_promised"),
        }
    )
    if dedup:
        others = [c for c in df.columns if c not in ("call_id", "_start")]
        key = [F.col("_start").alias("_start")]
        if tiebreak is not None:
            key.append((-F.col(tiebreak)).alias("_neg_tiebreak"))
        latest = F.max(F.struct(*key, *others)).alias("_r")
        df = df.groupBy("call_id").agg(latest).select("call_id", "_r._start", *[f"_r.{c}" for c in others])
    local_start = to_local("_start", zone)
    enriched = df.withColumns(
        {
            "start_time_ist": local_start,
            "end_time_ist": to_local("_end", zone),
            "call_duration_seconds": F.timestamp_diff("SECOND", F.col("_start"), F.col("_end")),
            "call_hour": F.hour(local_start).cast("bigint"),
            "call_date": F.to_date(local_start),
            "is_weekend": F.weekday(local_start) >= 5,
            "is_amount_imputed": F.col("_amount").isNull(),
            "amount_promised": F.coalesce(F.col("_amount"), F.lit(0.0)),
            "retry_flag": parse_retry_flag("retry_flag"),
        }
    )
    enriched = enriched.withColumn("duration_bucket", duration_bucket("call_duration_seconds"))
    return enriched.select(*CALL_COLUMNS, *extra)


def transform_summary(calls: DataFrame) -> DataFrame:
    """One row: calls after enrichment and amounts that had to be imputed."""
    return calls.agg(
        F.count(F.lit(1)).alias("rows_after_dedup"),
        F.count_if(F.col("is_amount_imputed")).alias("amounts_imputed"),
    )


def bucket_breakdown(calls: DataFrame) -> DataFrame:
    """Calls per duration bucket, largest first, ties by bucket descending."""
    return (
        calls.groupBy("duration_bucket")
        .agg(F.count(F.lit(1)).alias("call_count"))
        .orderBy(F.desc("call_count"), F.desc("duration_bucket"))
    )


def encode_for_export(calls: DataFrame, offset: str = "+05:30") -> DataFrame:
    """Text encoding of the original store: local times with their UTC offset,
    the date as text and the three flags as 0/1 (null stays null)."""
    def ts_text(c: str):
        # A cast, not date_format: formatting a zoneless timestamp must not
        # pass through the session time zone.
        return F.concat(F.col(c).cast("string"), F.lit(offset))

    return calls.withColumns(
        {
            "start_time_ist": ts_text("start_time_ist"),
            "end_time_ist": ts_text("end_time_ist"),
            "call_date": F.col("call_date").cast("string"),
            "retry_flag": F.col("retry_flag").cast("int"),
            "is_weekend": F.col("is_weekend").cast("int"),
            "is_amount_imputed": F.col("is_amount_imputed").cast("int"),
        }
    ).select(*CALL_COLUMNS)
