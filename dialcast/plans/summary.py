"""One run from raw records to saved reports, with a summary to show."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dialcast.plans.etl import load_summaries, run_call_etl
from dialcast.plans.exports import run_reports
from dialcast.plans.store import CallStore


def load_and_report(spark: SparkSession, raw: DataFrame, folder: str, seed_log: DataFrame | None = None) -> DataFrame:
    """Load ``raw`` into the calls table under ``folder`` and save the five reports there.

    A run into the same folder replaces calls and reports and adds one row to
    the log, which starts with ``seed_log`` if the folder has none. Returns the
    run's counts as rows of section, item and value.
    """
    store = CallStore(spark, folder, seed_log=seed_log)
    calls = run_call_etl(store, raw, report=False)
    found = {name: summary.collect() for name, summary in load_summaries(store).items()}
    counts: list[tuple[str, str, int]] = []
    for section in ("ingest", "transform"):
        counts += [(section, item, value) for item, value in found[section][0].asDict().items()]
    counts += [("rejects", row.reason, row.rejected_count) for row in found["rejects"]]
    counts += [("buckets", row.duration_bucket, row.call_count) for row in found["buckets"]]
    counts.append(("load", "records_loaded", found["load"][0].records_loaded))
    counts += [("reports", *row) for row in run_reports(spark, calls, f"{store.root}/reports").collect()]
    return spark.createDataFrame(counts, "section string, item string, value bigint")
