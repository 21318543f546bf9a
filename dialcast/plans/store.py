"""The curated calls table, its reject quarantine and its ingestion log.

Loads are atomic without any table-format package. Every load writes its
rows into a fresh segment folder (``calls/segment=<id>/call_date=<d>/``)
that no reader looks at yet, and then commits by appending one row to the
ingestion log that names the segment. The table is the fold of the log:
the segment of the latest ``replace`` commit plus every ``append`` segment
after it (or the base table before any replace). A ``rewrite`` or ``compact``
commit also names call dates: its segment holds all calls of these dates, and
what earlier segments hold of them no longer counts. So:

* a stopped load leaves at most an unnamed segment folder, invisible to
  readers, and the restart writes a new one; no cleanup is needed;
* a log row exists exactly for each finished load;
* a replace never shows stale rows or partitions of an earlier load;
* rows are updated by rewriting the dates that hold them, not the table.

Segments are partitioned by local call date, so reports that filter on
dates read only those folders. One writer at a time is assumed, as with any
scheduled batch job. Superseded segments stay on storage for a retention
job to remove.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dialcast.schema import CALL_COLUMNS, CALLS_SCHEMA, LOG_COLUMNS, LOG_SCHEMA, REJECT_SCHEMA

REPLACE = "replace"
APPEND = "append"
REWRITE = "rewrite"  # new contents for some dates
COMPACT = "compact"  # the same rows of some dates in fewer files; not a load

# The log as stored: the public ingestion_log columns, then the commit record.
STORE_LOG_SCHEMA = T.StructType(
    list(LOG_SCHEMA.fields)
    + [
        T.StructField("run_date", T.DateType(), True),
        T.StructField("action", T.StringType(), True),
        T.StructField("segment", T.StringType(), True),
        T.StructField("dates", T.ArrayType(T.DateType()), True),
    ]
)


def _among(dates: frozenset) -> Column:
    """Whether a call belongs to one of some dates; never null."""
    return F.coalesce(F.col("call_date").isin(*sorted(dates)), F.lit(False))


@dataclass(frozen=True)
class Commit:
    processed: int
    rejected: int
    loaded: int
    action: str
    segment: str | None
    run_date: object = None
    dates: tuple = ()


class CallStore:
    """Calls table, reject quarantine and ingestion log under one root folder.

    ``base_calls`` is the path of the calls table as it stood before the
    first load through this store (its rows count until a replace).
    ``seed_log`` is the earlier ingestion log, copied in when the store's log
    does not exist yet.
    """

    def __init__(self, spark: SparkSession, root: str, base_calls: str | None = None, seed_log: DataFrame | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base_calls = base_calls
        self.seed_log = seed_log
        self.log_path = f"{self.root}/ingestion_log"
        self.calls_root = f"{self.root}/calls"
        self.rejects_root = f"{self.root}/rejects"

    # -- log -----------------------------------------------------------------
    def _stored_log(self) -> DataFrame | None:
        try:
            df = self.spark.read.schema(STORE_LOG_SCHEMA).parquet(self.log_path)
            # A write that was stopped leaves the folder without a finished file.
            return df if df.inputFiles() else None
        except AnalysisException:
            return None

    def ensure_tables(self) -> None:
        """Create the log (seeded with the earlier runs) when it is absent."""
        if self._stored_log() is not None:
            return
        seed = self.seed_log
        if seed is None:
            seed = self.spark.createDataFrame([], LOG_SCHEMA)
        rows = seed.select(
            *LOG_COLUMNS,
            F.lit(None).cast("date").alias("run_date"),
            F.lit(None).cast("string").alias("action"),
            F.lit(None).cast("string").alias("segment"),
            F.lit(None).cast("array<date>").alias("dates"),
        )
        rows.coalesce(1).write.mode("append").parquet(self.log_path)

    def ingestion_log(self) -> DataFrame:
        """One row per finished load, earlier runs included, with the public columns."""
        stored = self._stored_log()
        if stored is None:
            return self.spark.createDataFrame([], LOG_SCHEMA)
        return stored.where(~F.col("action").eqNullSafe(COMPACT)).select(*LOG_COLUMNS)

    def daily_log(self) -> DataFrame:
        """Log rows of daily runs: one per receipt date."""
        stored = self._stored_log()
        if stored is None:
            stored = self.spark.createDataFrame([], STORE_LOG_SCHEMA)
        return stored.where(F.col("run_date").isNotNull()).select(
            "run_date", "records_processed", "records_rejected", "records_loaded"
        )

    def _commits(self) -> list:
        """Commit records in id order. One row per finished run: a bounded list."""
        stored = self._stored_log()
        if stored is None:
            return []
        cols = ["id", "action", "segment", "run_date", "records_loaded", "records_rejected", "dates"]
        return stored.where(F.col("action").isNotNull()).select(*cols).orderBy("id").collect()

    def logged_run_dates(self) -> set:
        return {r["run_date"] for r in self._commits() if r["run_date"] is not None}

    def commit(self, commits: list[Commit]) -> None:
        """Append the log rows of finished loads in one write (the commit point)."""
        if not commits:
            return
        stored = self._stored_log()
        last = stored.agg(F.max("id")).first()[0] if stored is not None else None
        next_id = (last or 0) + 1
        now = datetime.now(timezone.utc)
        rows = [
            (next_id + i, now, c.processed, c.rejected, c.loaded, c.run_date, c.action, c.segment, list(c.dates))
            for i, c in enumerate(commits)
        ]
        self.spark.createDataFrame(rows, STORE_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(self.log_path)

    # -- segments --------------------------------------------------------------
    @staticmethod
    def new_segment_id() -> str:
        return uuid.uuid4().hex

    def segment_path(self, segment: str) -> str:
        return f"{self.calls_root}/segment={segment}"

    def reject_path(self, segment: str) -> str:
        return f"{self.rejects_root}/segment={segment}"

    # Partitioned writes are rebalanced on their partition columns first: an
    # adaptive shuffle that gathers each folder's rows into few tasks, splits
    # folders that are too large and merges tiny ones, so every folder gets a
    # few right-sized files instead of one small file per task.

    def write_calls(self, calls: DataFrame, segment: str, extra: tuple[str, ...] = ()) -> None:
        """Write a calls segment, partitioned by local call date. ``extra``
        columns are stored too (readers of the table ignore them)."""
        (
            calls.select(*CALL_COLUMNS, *extra)
            .hint("rebalance", "call_date")
            .write.mode("errorifexists")
            .partitionBy("call_date")
            .parquet(self.segment_path(segment))
        )

    def write_rejects(self, rejects: DataFrame, segment: str) -> None:
        rejects.write.mode("errorifexists").parquet(self.reject_path(segment))

    def count_by(self, kind: str, segment: str, column: str) -> dict:
        """Rows per value of ``column`` in one written segment (a bounded
        result: the column is a date)."""
        path = self.segment_path(segment) if kind == "calls" else self.reject_path(segment)
        try:
            df = self.spark.read.parquet(path)
        except AnalysisException:
            return {}
        return {r[column]: r["n"] for r in df.groupBy(column).agg(F.count("*").alias("n")).collect()}

    def read_segments(self, segments: list[str]) -> DataFrame:
        if not segments:
            return self.spark.createDataFrame([], CALLS_SCHEMA)
        paths = [self.segment_path(s) for s in segments]
        return self.spark.read.schema(CALLS_SCHEMA).option("basePath", self.calls_root).parquet(*paths).select(*CALL_COLUMNS)

    def read_rejects(self, segments: list[str]) -> DataFrame:
        if not segments:
            return self.spark.createDataFrame([], REJECT_SCHEMA)
        paths = [self.reject_path(s) for s in segments]
        return self.spark.read.schema(REJECT_SCHEMA).option("basePath", self.rejects_root).parquet(*paths).select(*REJECT_SCHEMA.fieldNames())

    def _live(self) -> dict[str | None, frozenset]:
        """Segments that make up the current table (None: the base table), each
        with the dates whose calls later commits hold instead."""
        live: dict[str | None, frozenset] = {None: frozenset()}
        for c in self._commits():
            if c["action"] == REPLACE:
                live = {}
            dates = frozenset(c["dates"] or ())
            if dates:
                live = {segment: hidden | dates for segment, hidden in live.items()}
            if c["segment"] is not None and (dates or c["records_loaded"] > 0) and c["segment"] not in live:
                live[c["segment"]] = frozenset()
        return live

    def compacted_segments(self) -> set[str]:
        """Segments that a compaction wrote."""
        return {c["segment"] for c in self._commits() if c["action"] == COMPACT}

    def live_segments(self) -> tuple[bool, list[str]]:
        """(base still counts, segments of the current table) from the log."""
        live = self._live()
        return None in live, [segment for segment in live if segment is not None]

    def calls(self) -> DataFrame:
        """The current calls table."""
        return self.calls_with()

    def calls_with(self, *extra: Column) -> DataFrame:
        """The current calls table with ``extra`` columns, such as the files' metadata."""
        live = self._live()
        segments = [segment for segment in live if segment is not None]
        table = None
        if segments:
            schema = T.StructType([*CALLS_SCHEMA.fields, T.StructField("segment", T.StringType())])
            reader = self.spark.read.schema(schema).option("basePath", self.calls_root)
            table = reader.parquet(*[self.segment_path(s) for s in segments])
            # Segment and date are folder names, so hidden dates are never read.
            for hidden in {live[s] for s in segments} - {frozenset()}:
                older = [s for s in segments if live[s] == hidden]
                table = table.where(~(F.col("segment").isin(older) & _among(hidden)))
            table = table.select(*CALL_COLUMNS, *extra)
        if None in live and self.base_calls is not None:
            base = self.spark.read.schema(CALLS_SCHEMA).parquet(self.base_calls)
            if live[None]:
                base = base.where(~_among(live[None]))
            base = base.select(*CALL_COLUMNS, *extra)
            table = base if table is None else base.unionByName(table)
        if table is None:
            table = self.spark.createDataFrame([], CALLS_SCHEMA)
        return table

    def latest_rejects(self) -> DataFrame:
        """The quarantined rejects of the most recent finished load."""
        commits = [c for c in self._commits() if c["action"] != COMPACT]
        if not commits or commits[-1]["segment"] is None:
            return self.read_rejects([])
        return self.read_rejects([commits[-1]["segment"]])

    def rejects(self) -> DataFrame:
        """Every quarantined reject of every finished load."""
        segments = []
        for c in self._commits():
            if c["segment"] is not None and c["records_rejected"] > 0 and c["segment"] not in segments:
                segments.append(c["segment"])
        return self.read_rejects(segments)
