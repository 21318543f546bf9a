"""Declared-schema readers for the call-centre tables.

Every read names its schema, so no pass is spent on inference and a column
that is absent from some files still has its declared type. Only the columns
a query selects are read from Parquet (column pruning) and its filters are
pushed into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dialcast.schema import AGENTS_SCHEMA, CALLS_SCHEMA, LOG_SCHEMA, PAYLOAD_SCHEMA, RAW_SCHEMA

TABLE_SCHEMAS = {
    "raw_calls": RAW_SCHEMA,
    "call_payloads": PAYLOAD_SCHEMA,
    "loaded_calls": CALLS_SCHEMA,
    "agents": AGENTS_SCHEMA,
    "ingestion_log": LOG_SCHEMA,
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one of the known tables from ``base_dir`` with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(base_dir, name))


def raw_calls(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "raw_calls")


def call_payloads(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "call_payloads")


def loaded_calls(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "loaded_calls")


def agents(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "agents")


def ingestion_log(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "ingestion_log")
