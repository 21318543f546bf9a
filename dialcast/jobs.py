"""Ready-to-run jobs over a folder of call-centre tables.

Each job takes a session and the folder that holds the Parquet tables
(``raw_calls``, ``call_payloads``, ``loaded_calls``, ``agents``,
``ingestion_log``) and returns a DataFrame. Jobs that write (loads, exports,
reports) write under a fresh folder in the cluster's checkpoint directory
(``spark.checkpoint.dir``) and return what readers see afterwards.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dialcast.operators import (
    comparison,
    customers,
    enrich,
    history,
    lines,
    models,
    quality,
    reports,
    roster,
    sketches,
    synthetic,
    validation,
)
from dialcast.operators.erasure import Sources
from dialcast.plans import corrections, erasure, etl, exports, feeds, recovery, summary, withdrawal
from dialcast.plans.store import CallStore
from dialcast.schema import CALL_COLUMN_FIELDS, CALL_COLUMNS, RECORD_FIELDS
from dialcast.session import scratch_dir
from dialcast.sources import payloads, rawjson, tables


# -- shared inputs ------------------------------------------------------------
def calls_table(spark: SparkSession, base_dir: str, *columns: str) -> DataFrame:
    """The curated calls of the folder's raw records (validated and enriched).

    Accepted records are unique per call id by construction (a later record
    with an accepted id is a duplicate), so enrichment skips its per-id
    latest-start grouping here. With ``columns``, only those are returned, and
    only the record fields they come from are shuffled.
    """
    fields = {field for column in columns or CALL_COLUMNS for field in CALL_COLUMN_FIELDS.get(column, (column,))}
    accepted = validation.accepted_records(tables.raw_calls(spark, base_dir), fields=tuple(sorted(fields)))
    unused = {f: F.lit(None).cast("string") for f in RECORD_FIELDS if f not in accepted.columns}
    calls = enrich.enrich(accepted.withColumns(unused) if unused else accepted, dedup=False)
    return calls.select(*columns) if columns else calls


def _verdicts(spark: SparkSession, base_dir: str, keep: tuple[str, ...] = ("seq",)) -> DataFrame:
    return validation.judge(tables.raw_calls(spark, base_dir), keep=keep)


def _store(spark: SparkSession, base_dir: str, label: str, with_base: bool = False, with_log: bool = True) -> CallStore:
    return CallStore(
        spark,
        scratch_dir(spark, label),
        base_calls=tables.table_path(base_dir, "loaded_calls") if with_base else None,
        seed_log=tables.ingestion_log(spark, base_dir) if with_log else None,
    )


# -- validation ----------------------------------------------------------------
def ingest_calls(spark: SparkSession, base_dir: str) -> DataFrame:
    """One verdict per raw record: seq, call_id, reason (null when accepted)."""
    return _verdicts(spark, base_dir)


def reject_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every rejected raw record with its reason (UNKNOWN for a null id), written and read back."""
    rejects = validation.rejected_records(_verdicts(spark, base_dir))
    path = scratch_dir(spark, "rejects")
    rejects.write.parquet(path)
    return spark.read.schema(rejects.schema).parquet(path)


def accepted_calls(spark: SparkSession, base_dir: str) -> DataFrame:
    """The accepted raw records, unchanged."""
    return validation.accepted_records(tables.raw_calls(spark, base_dir))


def validate_against_loaded(spark: SparkSession, base_dir: str) -> DataFrame:
    """Verdicts when every already-loaded call id counts as accepted."""
    loaded_ids = tables.loaded_calls(spark, base_dir).select("call_id")
    return validation.judge(tables.raw_calls(spark, base_dir), accepted_ids=loaded_ids)


def dedup_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per call id, the valid record with the latest start (duplicate rule off)."""
    return validation.dedup_latest(tables.raw_calls(spark, base_dir))


def ingest_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return validation.ingest_summary(_verdicts(spark, base_dir))


def reject_breakdown(spark: SparkSession, base_dir: str) -> DataFrame:
    return validation.reject_breakdown(validation.rejected_records(_verdicts(spark, base_dir)))


# -- enrichment ----------------------------------------------------------------
def enrich_calls(spark: SparkSession, base_dir: str) -> DataFrame:
    """The sixteen-column curated calls table."""
    return calls_table(spark, base_dir)


def transform_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return enrich.transform_summary(calls_table(spark, base_dir, "is_amount_imputed"))


def bucket_breakdown(spark: SparkSession, base_dir: str) -> DataFrame:
    return enrich.bucket_breakdown(calls_table(spark, base_dir, "duration_bucket"))


# -- business reports -------------------------------------------------------------
def connect_rate_by_language(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.connect_rate_by_language(calls_table(spark, base_dir, "call_outcome", "language"))


def callback_rate_by_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.callback_rate_by_hour(calls_table(spark, base_dir, "call_hour", "call_outcome"))


def duration_analysis(spark: SparkSession, base_dir: str) -> DataFrame:
    calls = calls_table(
        spark, base_dir, "amount_promised", "duration_bucket", "is_amount_imputed"
    )
    return reports.duration_analysis(calls)


def top_agents(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.top_agents(calls_table(spark, base_dir, "agent_id", "call_outcome"))


def call_volume_by_date(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.call_volume_by_date(calls_table(spark, base_dir, "call_date", "call_outcome"))


def outcome_pivot_by_agent(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.outcome_pivot_by_agent(calls_table(spark, base_dir, "agent_id", "call_outcome"))


def agent_daily_scorecard(spark: SparkSession, base_dir: str) -> DataFrame:
    calls = calls_table(
        spark, base_dir, "agent_id", "amount_promised", "call_date", "call_duration_seconds", "call_outcome", "is_amount_imputed"
    )
    return reports.agent_daily_scorecard(calls)


def hourly_outcome_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.hourly_outcome_matrix(calls_table(spark, base_dir, "call_hour", "call_outcome"))


def language_daily_connect_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.language_daily_connect_trend(calls_table(spark, base_dir, "call_date", "call_outcome", "language"))


def volume_rollup_date_language(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.volume_rollup_date_language(calls_table(spark, base_dir, "call_date", "call_outcome", "language"))


def weekend_vs_weekday_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.weekend_vs_weekday_outcomes(calls_table(spark, base_dir, "call_outcome", "is_weekend"))


def disposition_outcome_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.disposition_outcome_matrix(calls_table(spark, base_dir, "call_outcome", "disposition_code"))


def promised_amount_by_date(spark: SparkSession, base_dir: str) -> DataFrame:
    calls = calls_table(
        spark, base_dir, "amount_promised", "call_date", "is_amount_imputed"
    )
    return reports.promised_amount_by_date(calls)


def daily_volume_moving_average(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.daily_volume_moving_average(calls_table(spark, base_dir, "call_date"))


def agent_rank_by_language(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.agent_rank_by_language(calls_table(spark, base_dir, "agent_id", "call_outcome", "language"))


def duration_stats_by_agent(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.duration_stats_by_agent(calls_table(spark, base_dir, "agent_id", "call_duration_seconds"))


def best_hour_by_language(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.best_hour_by_language(calls_table(spark, base_dir, "call_hour", "call_outcome", "language"))


def retry_effectiveness(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.retry_effectiveness(calls_table(spark, base_dir, "call_outcome", "retry_flag"))


# -- roster --------------------------------------------------------------------------
def team_connect_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    calls = calls_table(
        spark, base_dir, "agent_id", "call_outcome"
    )
    return roster.team_connect_rate(calls, tables.agents(spark, base_dir))


def agent_language_mismatch(spark: SparkSession, base_dir: str) -> DataFrame:
    calls = calls_table(
        spark, base_dir, "agent_id", "language"
    )
    return roster.agent_language_mismatch(calls, tables.agents(spark, base_dir))


def roster_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    return roster.roster_coverage(calls_table(spark, base_dir, "agent_id", "call_date"), tables.agents(spark, base_dir))


def calls_outside_employment(spark: SparkSession, base_dir: str) -> DataFrame:
    calls = calls_table(
        spark, base_dir, "agent_id", "call_date"
    )
    return roster.calls_outside_employment(calls, tables.agents(spark, base_dir))


# -- customers -------------------------------------------------------------------------
def customer_contact_history(spark: SparkSession, base_dir: str) -> DataFrame:
    calls = calls_table(
        spark, base_dir, "amount_promised", "call_outcome", "customer_phone", "is_amount_imputed", "start_time_ist"
    )
    return customers.customer_contact_history(calls)


def callback_followup(spark: SparkSession, base_dir: str) -> DataFrame:
    calls = calls_table(
        spark, base_dir, "call_id", "call_outcome", "customer_phone", "start_time_ist"
    )
    return customers.callback_followup(calls)


def customer_call_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    calls = calls_table(
        spark, base_dir, "call_outcome", "customer_phone", "start_time_ist"
    )
    return customers.customer_call_sessions(calls)


def repeat_customer_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    return customers.repeat_customer_histogram(calls_table(spark, base_dir, "customer_phone"))


def top_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    return customers.top_customers(calls_table(spark, base_dir, "call_outcome", "customer_phone"))


def attempts_to_first_connect(spark: SparkSession, base_dir: str) -> DataFrame:
    return customers.attempts_to_first_connect(
        calls_table(spark, base_dir, "call_id", "call_outcome", "customer_phone", "start_time_ist")
    )


def customer_phone_map(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which customer number each phone text of the calls stands for."""
    return customers.customer_phone_map(calls_table(spark, base_dir, "customer_phone"))


def contact_limit_breaches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Calls to customers who had been called seven times or more in the seven days before."""
    return customers.contact_limit_breaches(
        calls_table(spark, base_dir, "agent_id", "call_id", "customer_phone", "start_time_ist")
    )


def double_logged_calls(spark: SparkSession, base_dir: str) -> DataFrame:
    """Calls of both feeds to one customer that run at the same time under different ids."""
    return customers.double_logged_calls(load_all_feeds(spark, base_dir))


# -- phone lines ---------------------------------------------------------------------------
def peak_concurrent_calls(spark: SparkSession, base_dir: str) -> DataFrame:
    return lines.peak_concurrent_calls(
        calls_table(spark, base_dir, "call_duration_seconds", "end_time_ist", "start_time_ist")
    )


def agent_occupancy(spark: SparkSession, base_dir: str) -> DataFrame:
    return lines.agent_occupancy(
        calls_table(spark, base_dir, "agent_id", "call_date", "call_duration_seconds", "end_time_ist", "start_time_ist")
    )


# -- sketches and sampling ---------------------------------------------------------------
def approx_distinct_customers_by_agent(spark: SparkSession, base_dir: str) -> DataFrame:
    return sketches.approx_distinct_customers_by_agent(calls_table(spark, base_dir, "agent_id", "customer_phone"))


def approx_amount_quantiles_by_language(spark: SparkSession, base_dir: str) -> DataFrame:
    calls = calls_table(
        spark, base_dir, "amount_promised", "is_amount_imputed", "language"
    )
    return sketches.approx_amount_quantiles_by_language(calls)


def approx_top_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    return sketches.approx_top_customers(calls_table(spark, base_dir, "customer_phone"))


def sampled_qa_calls(spark: SparkSession, base_dir: str) -> DataFrame:
    return sketches.sampled_qa_calls(calls_table(spark, base_dir, "agent_id", "call_date", "call_id", "call_outcome"))


# -- models -------------------------------------------------------------------------------
def connect_propensity_model(spark: SparkSession, base_dir: str) -> DataFrame:
    calls = calls_table(
        spark, base_dir, "agent_id", "call_date", "call_hour", "call_id", "call_outcome", "language", "retry_flag"
    )
    return models.connect_propensity_model(calls)


def callback_outcome_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    return models.callback_outcome_forecast(calls_table(spark, base_dir, "call_date", "call_outcome", "language"))


def propensity_holdout_auc(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out area under the ROC curve of the connect-propensity model."""
    scored = connect_propensity_model(spark, base_dir)
    auc = models.holdout_auc(scored)
    held_out = scored.where(F.col("is_test")).agg(F.count("*").alias("test_calls"))
    return held_out.select(F.lit(auc).cast("double").alias("auc"), "test_calls")


def forecast_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out check of the callback forecast against a flat recent mean."""
    return models.forecast_backtest(calls_table(spark, base_dir, "call_date", "call_outcome", "language"))


# -- data quality ----------------------------------------------------------------------------
def field_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.field_profile(tables.raw_calls(spark, base_dir))


def duplicate_id_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.duplicate_id_clusters(_verdicts(spark, base_dir, keep=("seq", "call_outcome")))


def reject_rates_by_file(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.reject_rates_by_file(_verdicts(spark, base_dir, keep=("seq", "source_file")))


def reject_trend_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.reject_trend_by_day(_verdicts(spark, base_dir, keep=("seq", "received_at")))


def late_arrival_report(spark: SparkSession, base_dir: str) -> DataFrame:
    accepted = validation.accepted_records(tables.raw_calls(spark, base_dir), carry=("seq", "received_at"))
    return quality.late_arrival_report(enrich.enrich(accepted, extra=("received_at", "_end"), dedup=False))


def invalid_value_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.invalid_value_catalog(tables.raw_calls(spark, base_dir))


def amount_parse_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.amount_parse_audit(validation.accepted_records(tables.raw_calls(spark, base_dir)))


# -- JSON Lines payloads ---------------------------------------------------------------------
def read_call_payloads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parse every stored line; corrupt lines are also quarantined (file, line, text)."""
    parsed = payloads.parse_payloads(tables.call_payloads(spark, base_dir))
    payloads.quarantine_corrupt(parsed, scratch_dir(spark, "quarantine"))
    return parsed.select("source_file", "line_no", "is_corrupt", *RECORD_FIELDS)


def payload_schema_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which keys and value types the landed JSON lines hold, and since when."""
    return payloads.payload_schema_drift(tables.call_payloads(spark, base_dir))


def ingest_json_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    return payloads.judge_payload_lines(payloads.parse_payloads(tables.call_payloads(spark, base_dir)))


# -- loads --------------------------------------------------------------------------------------
def run_call_etl(spark: SparkSession, base_dir: str) -> DataFrame:
    """Full reload of the calls table from raw records; returns the table."""
    store = _store(spark, base_dir, "etl")
    return etl.run_call_etl(store, tables.raw_calls(spark, base_dir))


def append_run_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ingestion log after one full reload."""
    store = _store(spark, base_dir, "runlog")
    etl.run_call_etl(store, tables.raw_calls(spark, base_dir))
    return store.ingestion_log()


def table_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tables and row counts after one full reload."""
    store = _store(spark, base_dir, "audit")
    etl.run_call_etl(store, tables.raw_calls(spark, base_dir))
    return exports.table_audit(store)


def load_calls_by_date(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the calls into date partitions and read the table back."""
    return etl.run_call_etl(_store(spark, base_dir, "bydate"), tables.raw_calls(spark, base_dir))


def load_and_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load, save the five reports, and return the run's counts."""
    log = tables.ingestion_log(spark, base_dir)
    return summary.load_and_report(spark, tables.raw_calls(spark, base_dir), scratch_dir(spark, "run"), log)


def incremental_call_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge the raw batch into the loaded table; returns the merged table."""
    store = _store(spark, base_dir, "merge", with_base=True)
    return etl.incremental_call_merge(store, tables.raw_calls(spark, base_dir))


def apply_call_corrections(spark: SparkSession, base_dir: str) -> DataFrame:
    """Let the last valid copy of each call replace the loaded one; returns the table."""
    store = _store(spark, base_dir, "corrections", with_base=True)
    return corrections.apply_call_corrections(store, tables.raw_calls(spark, base_dir))


def load_all_feeds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load raw records and JSON lines into the loaded table in one run; returns the table."""
    store = _store(spark, base_dir, "feeds", with_base=True)
    return feeds.load_all_feeds(store, tables.raw_calls(spark, base_dir), tables.call_payloads(spark, base_dir))


def reload_preview(spark: SparkSession, base_dir: str) -> DataFrame:
    """What a full load would add to, remove from and change in the loaded calls; nothing is loaded."""
    return comparison.table_changes(tables.loaded_calls(spark, base_dir), calls_table(spark, base_dir))


def withdraw_source_files(spark: SparkSession, base_dir: str, file_text: str = "/hr=14/") -> DataFrame:
    """Load the raw records, then take some landing files back out; returns the table."""
    store, raw = _store(spark, base_dir, "withdrawal"), tables.raw_calls(spark, base_dir)
    etl.stage_call_load(store, raw).commit()
    return withdrawal.withdraw_source_files(store, raw, file_text)


def erase_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Erase the most-called customers from copies of the stored records and the calls table."""
    names = Sources._fields
    sources = Sources(*[tables.read_table(spark, base_dir, name) for name in names])
    return erasure.erase_customers(sources, top_customers(spark, base_dir), scratch_dir(spark, "erasure"))


def recover_rejected_calls(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the raw records, then repair what was rejected for its spelling; returns the calls won back."""
    store, raw = _store(spark, base_dir, "recovery"), tables.raw_calls(spark, base_dir)
    etl.stage_call_load(store, raw).commit()
    return recovery.recover_rejected_calls(store, raw)


def call_revision_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every version of each call with the time it was in force."""
    return history.call_revisions(tables.raw_calls(spark, base_dir))


def daily_incremental_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily loads over every receipt date; returns the per-day log."""
    store = _store(spark, base_dir, "daily", with_base=True, with_log=False)
    return etl.daily_incremental_load(store, tables.raw_calls(spark, base_dir))


def export_calls_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Export the calls table as CSV in the store's text encoding; read it back."""
    return exports.export_calls_csv(spark, calls_table(spark, base_dir), scratch_dir(spark, "export"))


def export_masked_calls(spark: SparkSession, base_dir: str) -> DataFrame:
    """Export the calls without phone numbers, under a secret of this run alone."""
    secret = secrets.token_bytes(32)
    return exports.export_masked_calls(calls_table(spark, base_dir), scratch_dir(spark, "masked"), secret)


def write_raw_json(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hand raw records off as JSON Lines and read them back."""
    path = scratch_dir(spark, "rawjson")
    rawjson.write_raw_json(tables.raw_calls(spark, base_dir), path)
    return rawjson.read_raw_json(spark, path)


def preview_calls(spark: SparkSession, base_dir: str) -> DataFrame:
    calls = calls_table(
        spark, base_dir, "agent_id", "call_hour", "call_id", "call_outcome", "duration_bucket"
    )
    return exports.preview_calls(calls)


def run_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load, then save the five reports as CSV files; returns rows written."""
    store = _store(spark, base_dir, "reports")
    calls = etl.run_call_etl(store, tables.raw_calls(spark, base_dir))
    return exports.run_reports(spark, calls, f"{store.root}/reports")


def sql_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load, then answer a user SQL question over ``calls`` and ``ingestion_log``:
    here, loaded calls and connects per language next to the latest run's counts."""
    store = _store(spark, base_dir, "sql")
    etl.run_call_etl(store, tables.raw_calls(spark, base_dir))
    question = """
        SELECT language, COUNT(*) AS calls, COUNT_IF(call_outcome = 'connected') AS connected,
               (SELECT records_loaded FROM ingestion_log ORDER BY id DESC LIMIT 1) AS records_loaded
        FROM calls
        GROUP BY language
        ORDER BY language
    """
    return exports.sql_report(spark, store, question, f"{store.root}/sql_report")


# -- synthetic data ------------------------------------------------------------------------------
def generate_raw_calls(spark: SparkSession, base_dir: str) -> DataFrame:
    """As many generated dirty records as the folder has raw records (one
    generated call per raw seq, then copies and faults)."""
    ids = tables.raw_calls(spark, base_dir).select(F.col("seq").alias("id"))
    return synthetic.generate_raw_calls(ids)


def inject_call_faults(spark: SparkSession, base_dir: str) -> DataFrame:
    """Faults injected into the loaded (clean) calls, as raw records."""
    clean = synthetic.records_from_calls(tables.loaded_calls(spark, base_dir))
    return synthetic.inject_faults(clean)
