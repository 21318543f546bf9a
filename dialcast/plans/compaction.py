"""Fewer and larger files for the calls table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dialcast.plans.store import COMPACT, CallStore, Commit


def files_by_date(store: CallStore) -> DataFrame:
    """Per call date of the table: its calls, its data files and their share of bytes."""
    path, size = F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_size").alias("size")
    files = store.calls_with(path, size).groupBy("call_date", "path", "size").agg(F.count(F.lit(1)).alias("calls"))
    share = F.col("size") * F.col("calls") / F.sum("calls").over(Window.partitionBy("path"))
    return (
        files.withColumn("share", share)
        .groupBy("call_date")
        .agg(
            F.sum("calls").alias("calls"),
            F.count(F.lit(1)).alias("files"),
            F.sum("share").alias("bytes"),
            F.collect_set(F.regexp_extract("path", "segment=([0-9a-f]+)", 1)).alias("segments"),
        )
    )


def compact_calls(store: CallStore, target_bytes: int = 128 << 20) -> DataFrame:
    """Rewrite dates that have more files than ``target_bytes`` a file asks for.

    The rows stay the same. Readers see the old files until the commit, so a
    stopped run loses and repeats nothing. Dates that an earlier run left in its
    own files are not touched again. Returns one row per date: ``call_date``,
    ``calls``, ``files_before`` and ``files_after``.
    """
    before = files_by_date(store).collect()  # one row per calendar date
    compacted = store.compacted_segments()
    wanted = {row.call_date: max(1, -int(-row.bytes // target_bytes)) for row in before}
    chosen = {
        row.call_date: wanted[row.call_date]
        for row in before
        if row.files > wanted[row.call_date] and not compacted.issuperset(row.segments)
    }
    if chosen:
        segment = store.new_segment_id()
        rows = store.calls().where(F.col("call_date").isin(*chosen))
        parts = F.create_map(*[F.lit(value) for pair in chosen.items() for value in pair])[F.col("call_date")]
        # Each date and part is one task's, so it becomes one file.
        spread = rows.repartition("call_date", F.pmod(F.xxhash64("call_id"), parts))
        spread.write.partitionBy("call_date").parquet(store.segment_path(segment))
        moved = sum(row.calls for row in before if row.call_date in chosen)
        store.commit([Commit(0, 0, moved, COMPACT, segment, dates=tuple(sorted(chosen)))])
    counts = [(row.call_date, row.files) for row in before]
    earlier = store.spark.createDataFrame(counts, "call_date date, files_before long")
    return files_by_date(store).join(earlier, "call_date").select(
        "call_date", "calls", "files_before", F.col("files").alias("files_after")
    )
