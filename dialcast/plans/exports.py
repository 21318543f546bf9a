"""Exports, report runs and post-load checks over a loaded store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dialcast.functions import keyed_token
from dialcast.operators import reports
from dialcast.operators.enrich import encode_for_export
from dialcast.plans.store import CallStore
from dialcast.schema import CALL_COLUMNS, CALLS_SCHEMA

# Column types of the text export of the calls table.
EXPORT_SCHEMA = T.StructType(
    [
        T.StructField(
            f.name,
            T.StringType()
            if f.name in ("start_time_ist", "end_time_ist", "call_date")
            else T.IntegerType()
            if f.name in ("retry_flag", "is_weekend", "is_amount_imputed")
            else f.dataType,
            True,
        )
        for f in CALLS_SCHEMA.fields
    ]
)

# RFC 4180 quoting on both write and read, so any text survives the trip:
# blanks around values are kept, and a null is written as \N so that it stays
# distinct from an empty string.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "nullValue": "\\N",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# The five business reports, in the order they are run.
REPORTS = {
    "connect_rate_by_language": reports.connect_rate_by_language,
    "callback_rate_by_hour": reports.callback_rate_by_hour,
    "duration_analysis": reports.duration_analysis,
    "top_agents": reports.top_agents,
    "call_volume_by_date": reports.call_volume_by_date,
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write a small, ordered result as one CSV file with a header, replacing
    earlier output. One file is only right for bounded report-sized results;
    the sort order survives because coalescing keeps partition order."""
    df.coalesce(1).write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def export_calls_csv(spark: SparkSession, calls: DataFrame, path: str) -> DataFrame:
    """Export calls in the original store's text encoding and read them back.

    The export is written in parallel (one file per task), replacing any
    earlier export.
    """
    encode_for_export(calls).write.mode("overwrite").options(**CSV_OPTIONS).csv(path)
    return spark.read.schema(EXPORT_SCHEMA).options(**CSV_OPTIONS).csv(path).select(*CALL_COLUMNS)


def export_masked_calls(calls: DataFrame, path: str, secret: bytes) -> DataFrame:
    """Export the calls with a ``customer_token`` in place of each phone number,
    replacing an earlier export at ``path``, and read them back.

    A customer keeps the token in later exports with the same secret. The secret
    is part of the running query, so keep Spark's event logs as private as it.
    """
    token = keyed_token(F.col("customer_phone"), secret).alias("customer_token")
    masked = calls.select(*[token if c == "customer_phone" else c for c in CALL_COLUMNS])
    masked.write.mode("overwrite").parquet(path)
    return calls.sparkSession.read.schema(masked.schema).parquet(path)


def run_reports(spark: SparkSession, calls: DataFrame, out_dir: str) -> DataFrame:
    """Run the five reports, save each as one CSV in its row order and return
    (report_name, row_count) with the data rows actually written."""
    counts = []
    for name, build in REPORTS.items():
        path = f"{out_dir.rstrip('/')}/{name}"
        result = build(calls)
        write_csv(result, path)
        written = spark.read.schema(result.schema).options(**CSV_OPTIONS).csv(path)
        counts.append(written.agg(F.count("*").alias("row_count")).select(F.lit(name).alias("report_name"), "row_count"))
    out = counts[0]
    for df in counts[1:]:
        out = out.unionByName(df)
    return out


def table_audit(store: CallStore) -> DataFrame:
    """The loaded tables and their row counts, as the post-load check."""
    calls = store.calls().agg(F.count("*").alias("row_count")).select(F.lit("calls").alias("table_name"), "row_count")
    log = store.ingestion_log().agg(F.count("*").alias("row_count")).select(
        F.lit("ingestion_log").alias("table_name"), "row_count"
    )
    return calls.unionByName(log)


def preview_calls(calls: DataFrame, n: int = 3) -> DataFrame:
    """The n calls with the smallest call_id (code-point order)."""
    return calls.select("call_id", "agent_id", "call_outcome", "duration_bucket", "call_hour").orderBy("call_id").limit(n)


def sql_report(spark: SparkSession, store: CallStore, sql: str, out_path: str | None = None) -> DataFrame:
    """Run user SQL over the loaded ``calls`` and ``ingestion_log`` tables.

    The tables are registered as temporary views under those names. When
    ``out_path`` is given the result is also saved as CSV, written in parallel
    (a user result can be of any size; a sorted result keeps its order across
    the part files).
    """
    store.calls().createOrReplaceTempView("calls")
    store.ingestion_log().createOrReplaceTempView("ingestion_log")
    result = spark.sql(sql)
    if out_path is not None:
        result.write.mode("overwrite").options(**CSV_OPTIONS).csv(out_path)
    return result
