"""Load raw call records and write the business reports: ``python -m dialcast INPUT OUTPUT``."""

from __future__ import annotations

import argparse

from dialcast.plans.summary import load_and_report
from dialcast.schema import RAW_SCHEMA
from dialcast.session import build_session


def main() -> None:
    parser = argparse.ArgumentParser(prog="python -m dialcast", description=__doc__)
    parser.add_argument("input", help="raw call records as Parquet")
    parser.add_argument("output", help="folder for the calls table, rejects, run log and reports")
    parser.add_argument("--master", default="local[*]", help="Spark master, unless spark-submit names it")
    options = parser.parse_args()
    spark = build_session(options.master)
    raw = spark.read.schema(RAW_SCHEMA).parquet(options.input)
    load_and_report(spark, raw, options.output).show(100, truncate=False)


if __name__ == "__main__":
    main()
