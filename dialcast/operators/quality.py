"""Data-quality views over raw records and their verdicts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialcast.functions import parse_amount, pct_half_up, to_local
from dialcast.schema import (
    BAD_TYPE,
    DEFAULT_ZONE,
    DUPLICATE,
    MISSING_FIELD,
    RECORD_FIELDS,
    VALID_LANGUAGES,
    VALID_OUTCOMES,
)

def _long_form(raw: DataFrame, fields) -> DataFrame:
    """Unpivot the given text fields into (field_name, value) rows."""
    return raw.select(*fields).unpivot([], list(fields), "field_name", "value")

def field_profile(raw: DataFrame) -> DataFrame:
    """Per record field: nulls, exact empty strings, distinct values, longest value.

    Values are first counted per (field, value) with map-side combining, so
    frequent values collapse before the shuffle; the per-field figures are
    then a second, small aggregation.
    """
    per_value = (
        _long_form(raw, RECORD_FIELDS)
        .groupBy("field_name", "value")
        .agg(F.count("*").alias("n"))
    )
    # A field without any record still has its row.
    fields = raw.sparkSession.createDataFrame([(f,) for f in RECORD_FIELDS], "field_name string")
    every = fields.select("field_name", F.lit(None).cast("string").alias("value"), F.lit(0).cast("bigint").alias("n"))
    return per_value.unionByName(every).groupBy("field_name").agg(
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("null_count"),
        F.coalesce(F.sum(F.when(F.col("value") == "", F.col("n"))), F.lit(0)).cast("bigint").alias("empty_count"),
        F.count("value").alias("distinct_count"),
        F.max(F.length("value")).cast("bigint").alias("max_length"),
    )

def duplicate_id_clusters(verdicts: DataFrame) -> DataFrame:
    """Call ids held by two or more records, with how their copies were judged.

    ``verdicts`` must carry seq, call_id, call_outcome and reason.
    """
    return (
        verdicts.where(F.col("call_id").isNotNull())
        .groupBy("call_id")
        .agg(
            F.count("*").alias("record_count"),
            F.min("seq").alias("first_seq"),
            F.min(F.when(F.col("reason").isNull(), F.col("seq"))).alias("accepted_seq"),
            F.count_distinct("call_outcome").alias("distinct_outcomes"),
            F.count_if(F.col("reason") == DUPLICATE).alias("rejected_duplicates"),
        )
        .where(F.col("record_count") >= 2)
    )

def _reason_counts() -> list:
    return [
        F.count_if(F.col("reason").isNull()).alias("accepted"),
        F.count_if(F.col("reason") == MISSING_FIELD).alias(MISSING_FIELD),
        F.count_if(F.col("reason") == DUPLICATE).alias(DUPLICATE),
        F.count_if(F.col("reason") == BAD_TYPE).alias(BAD_TYPE),
    ]

def reject_rates_by_file(verdicts: DataFrame) -> DataFrame:
    """Per landing file: records, accepted and per-reason rejects."""
    return verdicts.groupBy("source_file").agg(F.count("*").alias("records"), *_reason_counts())

def reject_trend_by_day(verdicts: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Received and rejected records per local receipt date, oldest first."""
    receipt_date = F.to_date(to_local("received_at", zone))
    return (
        verdicts.groupBy(receipt_date.alias("receipt_date"))
        .agg(F.count("*").alias("records"), F.count_if(F.col("reason").isNotNull()).alias("rejected"))
        .withColumn("reject_rate_pct", pct_half_up("rejected", "records"))
        .orderBy("receipt_date")
    )

def late_arrival_report(enriched: DataFrame, threshold_seconds: int = 86400) -> DataFrame:
    """Per call date: calls, calls that landed later than the threshold after
    their UTC end, and the worst delay. ``enriched`` carries received_at and
    the parsed UTC end ``_end``."""
    delay = F.timestamp_diff("SECOND", F.col("_end"), F.col("received_at"))
    return (
        enriched.withColumn("_delay", delay)
        .groupBy("call_date")
        .agg(
            F.count("*").alias("total_calls"),
            F.count_if(F.col("_delay") > threshold_seconds).alias("late_calls"),
            F.max("_delay").alias("max_delay_seconds"),
        )
        .orderBy("call_date")
    )

def invalid_value_catalog(raw: DataFrame) -> DataFrame:
    """Outcome and language texts outside the allowed sets, with frequencies."""
    allowed = F.when(F.col("field_name") == "call_outcome", F.col("value").isin(*VALID_OUTCOMES)).otherwise(
        F.col("value").isin(*VALID_LANGUAGES)
    )
    return (
        _long_form(raw, ("call_outcome", "language"))
        .where(F.col("value").isNotNull() & ~allowed)
        .groupBy("field_name", "value")
        .agg(F.count("*").alias("record_count"))
    )

def amount_parse_audit(accepted: DataFrame) -> DataFrame:
    """Non-null amount texts of accepted records that are imputed as zero."""
    return (
        accepted.where(F.col("amount_promised").isNotNull() & parse_amount("amount_promised").isNull())
        .groupBy(F.col("amount_promised").alias("value"))
        .agg(F.count("*").alias("record_count"))
    )
