"""Labelled documents for training text classifiers."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled rows that a classifier learns from at most.
SAMPLE_ROWS = 10_000
#: Bytes of their texts.
SAMPLE_BYTES = 256 << 20
#: Examples that a learner sees at least; a small sample is shown again and again.
EXAMPLES = 20_000


def held_out(doc_id: Column) -> Column:
    """A fixed fifth of all documents, whose labels are never learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def train_weights(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str,
    fit: Callable[[list[pa.Array], np.ndarray], np.ndarray],
    sample_rows: int = SAMPLE_ROWS,
    sample_bytes: int = SAMPLE_BYTES,
) -> np.ndarray:
    """Fit float32 weights to the texts of labelled rows that are not held out.

    ``sample_rows`` bounds the ids, chosen by their hash, and ``sample_bytes`` the
    texts that are taken in that order, so one task holds the sample and only
    weights reach the driver. Rows without id or label are not used, nor are ids
    with different labels; of an id's texts the smallest is. ``fit`` gets the
    texts and labels in a fixed order.
    """
    sample = (
        labels.select(F.col("doc_id").alias("sampled_id"), F.col(label_column).cast("int").alias("label"))
        .where(F.col("label").isNotNull() & F.col("sampled_id").isNotNull() & ~held_out(F.col("sampled_id")))
        .groupBy("sampled_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("other"))
        .where("label = other")
        .withColumn("place", F.xxhash64("sampled_id"))
        .select("place", "sampled_id", "label")
        .orderBy("place", "sampled_id")
        .limit(sample_rows)
    )
    texts = docs.select(F.col("doc_id").alias("sampled_id"), F.col("text").cast("string").alias("text"))
    examples = (
        texts.join(F.broadcast(sample), "sampled_id")
        .groupBy("place", "sampled_id", "label")
        .agg(F.min("text").alias("text"))
        .repartition(1)
        .sortWithinPartitions("place", "sampled_id")
        .select("label", "text")
    )

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks, columns, left = [], [], sample_bytes
        for batch in batches:
            sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(), dtype=np.int64)
            batch = batch.slice(0, int(np.searchsorted(sizes, left, side="right")))
            left = left - int(sizes[-1]) if len(batch) == len(sizes) and len(sizes) else 0
            marks.append(batch.column(0).to_numpy(zero_copy_only=False))
            columns.append(batch.column(1))
        weights = fit(columns, np.concatenate(marks) if marks else np.zeros(0, np.int32))
        yield pa.RecordBatch.from_arrays([pa.array([weights.astype("<f4").tobytes()], pa.binary())], ["weights"])

    learned = examples.mapInArrow(learn, "weights binary").first()
    return np.frombuffer(learned.weights, "<f4") if learned else fit([], np.zeros(0, np.int32))


def score_texts(docs: DataFrame, weights: np.ndarray, score: Callable[[pa.Array, np.ndarray], np.ndarray], threshold: float) -> DataFrame:
    """One row per document: doc_id, held_out, score and predicted (0 or 1)."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array(score(batch.column(1), shared.value), pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column(0), scores], ["doc_id", "score"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(scored, "doc_id long, score double").select(
        "doc_id",
        F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )


def keep_texts(docs: DataFrame, weights: np.ndarray, score: Callable[[pa.Array, np.ndarray], np.ndarray], threshold: float) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, whose text scores ``threshold`` or more."""
    shared, place = docs.sparkSession.sparkContext.broadcast(weights), docs.columns.index("text")

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(score(batch.column(place), shared.value) >= threshold))

    return docs.mapInArrow(kept, docs.schema)
