"""Token counts of whole texts; of their pieces only a bounded summary per task is shuffled.

Two tiers answer for nearly every piece: a compact table of the corpus's most
frequent pieces, which every task gets by broadcast, and a cache that each
Python worker fills with the rest. Only what neither knows is encoded.
"""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialcast.llm.token_cache import LONGEST_KEPT, PieceCache, count_ids, read_definition, texts_as_bytes, worker_cache
from dialcast.session import scratch_dir

#: Entries of the broadcast table: at most 64 bytes each, so 8 MB of text.
FREQUENT_PIECES = 1 << 17
#: Distinct pieces that a task counts at once while it looks for frequent ones.
COUNTED_AT_ONCE = 1 << 20


def frequent_pieces(texts: DataFrame, size: int = FREQUENT_PIECES) -> list[bytes]:
    """White-space separated pieces that are at least one in ``size`` over all of ``texts``.

    Each task counts its own texts and hands on a summary of at most ``size``
    pieces that it saw more than once; when its counter is full, the rarer half of it is forgotten.
    """

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()
        for batch in batches:
            for text in texts_as_bytes(batch.column(0)):
                counts.update(text.split())
                if len(counts) > COUNTED_AT_ONCE:
                    counts = Counter(dict(counts.most_common(COUNTED_AT_ONCE // 2)))
        top = [(piece, n) for piece, n in counts.most_common(size) if n > 1 and len(piece) <= LONGEST_KEPT]
        yield pa.RecordBatch.from_arrays(
            [pa.array([p for p, _ in top], pa.binary()), pa.array([n for _, n in top], pa.int64())], ["piece", "n"]
        )

    spark, path = texts.sparkSession, scratch_dir(texts.sparkSession, "frequent-pieces")
    counts = texts.mapInArrow(summarise, "piece binary, n long").groupBy("piece").agg(F.sum("n").alias("n"))
    counts.write.parquet(path)
    counts = spark.read.parquet(path)
    total = counts.agg(F.sum("n")).first()[0] or 0
    # No more than ``size`` pieces can each have such a share of the total.
    return sorted(bytes(row.piece) for row in counts.where(F.col("n") * size >= total).select("piece").collect())


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    limit: int = 2048,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Count the tokens that a ``tokenizers`` vocabulary makes of each text.

    Special strings inside a text count as the vocabulary's special tokens;
    none are added. Returns one row per input row: the id, ``n_bytes`` (UTF-8),
    ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens). A null text is
    an empty one and has none. No rows give no rows.
    """
    spark = docs.sparkSession
    definition = read_definition(tokenizer_path)
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    lengths = PieceCache(definition, count_ids)
    frequent = frequent_pieces(texts.select("text"))
    table = {piece: lengths[piece] for piece in frequent}
    shared = spark.sparkContext.broadcast((uuid.uuid4().hex, definition, table))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, definition, table = shared.value
        length = worker_cache(key, lambda: PieceCache(definition, count_ids, fixed=table)).__getitem__
        for batch in batches:
            sizes = pc.coalesce(pc.binary_length(batch.column(1)), 0).cast(pa.int64())
            tokens = [sum(map(length, text.split())) for text in texts_as_bytes(batch.column(1))]
            columns = [batch.column(0), sizes, pa.array(tokens, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "n_tokens"])

    counted = texts.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
