"""Erasure of customers from stored records and from the calls table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from dialcast.operators.erasure import Sources, without_customers
from dialcast.plans.feeds import load_all_feeds
from dialcast.plans.store import CallStore
from dialcast.schema import DEFAULT_ZONE
from dialcast.sources.tables import read_table, table_path


def erase_customers(sources: Sources, phones: DataFrame, target: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Write sources and calls table anew without some customers; returns the table.

    ``phones`` lists their numbers as ``customer_phone``, in any spelling. The
    remaining source records go to ``target``, a new folder, and the calls table
    is loaded from them, so calls, quarantine and log there have never held an
    erased call. The table equals the earlier one without the erased calls.

    Nothing is deleted: the old sources and the old table are their owner's, who
    removes them once the new ones are in use. Until then the erasure is not
    complete.
    """
    spark = phones.sparkSession
    for name, rows in without_customers(sources, phones)._asdict().items():
        rows.write.parquet(table_path(target, name))
    store = CallStore(spark, f"{target}/store", base_calls=table_path(target, "loaded_calls"))
    return load_all_feeds(store, read_table(spark, target, "raw_calls"), read_table(spark, target, "call_payloads"), zone)
