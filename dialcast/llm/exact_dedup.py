"""Exact text deduplication against a persistent digest index.

The index is a Parquet table of SHA-256 digests, bucketed and sorted by
digest. A new batch is reduced to one row per distinct text, anti-joined with
the index, and what is new is appended. Only digests and ids cross the
network, never texts, and copies are combined before the shuffle.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dialcast.session import scratch_dir


class DigestIndex:
    """Digests of every text seen so far, with the id that stands for it.

    ``path`` holds the index; opening the same path again, also in another
    session, continues it with the number of buckets that it was made with.
    ``name`` is what the session's catalog calls the table until ``close``. One
    writer at a time.
    """

    def __init__(self, spark: SparkSession, name: str, path: str, buckets: int | None = None):
        self.spark = spark
        self.name = name
        self.buckets = self._stored_buckets(path)
        if self.buckets is None:
            self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
            settings = spark.createDataFrame([(self.buckets,)], "buckets int")
            settings.coalesce(1).write.mode("append").parquet(f"{path}/settings")
        spark.sql(
            f"CREATE TABLE `{name}` (digest STRING, keep_id BIGINT) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION '{path}/entries'"
        )

    def _stored_buckets(self, path: str) -> int | None:
        try:
            row = self.spark.read.schema("buckets int").parquet(f"{path}/settings").first()
        except AnalysisException:
            return None
        return row and row.buckets

    def close(self) -> None:
        """Take the table out of the catalog; its files stay."""
        self.spark.sql(f"DROP TABLE IF EXISTS `{self.name}`")

    def entries(self) -> DataFrame:
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name)

    def add(self, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
        """Add a batch of documents and say which of them stay.

        Texts are equal when identical; a null text is an empty one. Of equal
        texts in a batch the row with the largest id stays; a text that an
        earlier batch brought keeps that batch's id, so none of the new copies
        stays. Adding a batch twice gives the same answer twice. Rows that
        repeat id and text get the same answer. A row without an id stays only
        if no equal text has one. An empty batch gives no rows.

        Returns one row per input row: the id, ``keep_id``, ``group_size``
        (rows of this batch with the text), ``kept`` and ``text_sha256``.
        """
        scratch = scratch_dir(self.spark, "digests")
        docs.select(
            F.col(id_column).cast("long").alias("doc_id"),
            F.sha2(F.coalesce(F.col(text_column), F.lit("")), 256).alias("digest"),
        ).write.parquet(f"{scratch}/batch")
        batch = self.spark.read.parquet(f"{scratch}/batch")
        texts = batch.groupBy("digest").agg(F.max("doc_id").alias("newest"), F.count(F.lit(1)).alias("group_size"))

        fresh = texts.join(self.entries(), "digest", "left_anti").select("digest", F.col("newest").alias("keep_id"))
        fresh.repartition(self.buckets, "digest").write.insertInto(self.name)

        # Written out, so that the join below shuffles both its sides and a text
        # with a large share of the rows can be split over tasks.
        texts.join(self.entries(), "digest").select("digest", "keep_id", "group_size").write.parquet(f"{scratch}/texts")
        return batch.join(self.spark.read.parquet(f"{scratch}/texts"), "digest").select(
            "doc_id",
            "keep_id",
            "group_size",
            F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
            F.col("digest").alias("text_sha256"),
        )

    def keep_new(self, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
        """Add a batch and return its documents that stay, with all their columns.

        Of rows that repeat both id and text, one stays.
        """
        key = "copy_key"
        while key in docs.columns:
            key += "_"

        def keyed(digest: Column, doc_id: Column) -> Column:
            return F.concat_ws(":", digest, doc_id.cast("long").cast("string")).alias(key)

        staying = self.add(docs, id_column, text_column).where("kept")
        digest = F.sha2(F.coalesce(F.col(text_column), F.lit("")), 256)
        return (
            docs.select("*", keyed(digest, F.col(id_column)))
            .join(staying.select(keyed(F.col("text_sha256"), F.col("doc_id"))), key, "left_semi")
            .dropDuplicates([key])
            .drop(key)
        )
