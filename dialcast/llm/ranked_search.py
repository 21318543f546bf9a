"""Ranked full-text search over an index of document sketches.

The index holds each document's term counts and a small sketch of them: terms
are hashed to coordinates, and each coordinate keeps the largest count. What a
term adds to a score grows with its count, so the sketch stands for the largest
impact at each coordinate, whatever the statistics of the collection become.

A search looks a batch of queries up in all sketches at once, which gives an
upper bound of every score. Documents are then scored exactly by falling bound,
until no bound reaches the worst score that is still listed.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dialcast.llm.tokens import PLAIN_WORDS, hash_tokens, text_blocks
from dialcast.session import scratch_dir

#: Coordinates of a sketch, one byte each; a power of two.
WIDTH = 1024
#: A count that a sketch can't hold stands for any number of occurrences.
MANY = 255
#: Documents whose sketches are unpacked together.
DOCS_AT_ONCE = 2048
#: Queries and query terms that are looked up together, and so sent to every task.
QUERIES_AT_ONCE = 1024
TERMS_AT_ONCE = 1 << 20
#: First portions of a ranking, which bound what one task of the last step sorts.
PORTIONS = 64

LIMIT_OF_IMPACT = 10**6


# -- index ----------------------------------------------------------------------
def _term_counts(terms: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, term and count of each different term of a block of texts, sorted by row and term."""
    rows = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    order = np.lexsort((terms, rows))
    rows, terms = rows[order], terms[order]
    first = np.ones(len(terms), bool)
    first[1:] = (terms[1:] != terms[:-1]) | (rows[1:] != rows[:-1])
    places = np.flatnonzero(first)
    return rows[places], terms[places], np.diff(places, append=len(terms))


def _packed(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Numbers from each bound to the next as one binary value."""
    buffers = [None, pa.py_buffer((bounds * values.itemsize).astype(np.int32)), pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def _unpacked(column: pa.Array, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of a column of binary values, and where each row's begin."""
    bounds = np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    buffer = column.buffers()[2]
    data = b"" if buffer is None else memoryview(buffer)[bounds[0] : bounds[-1]]
    return np.frombuffer(data, kind), (bounds - bounds[0]) // np.dtype(kind).itemsize


def write_index(docs: DataFrame, path: str, id_column: str = "doc_id", text_column: str = "text") -> None:
    """Append documents to the search index at ``path``.

    Terms are runs of ASCII letters and digits and of all other characters that
    aren't ASCII, with A-Z lowered. A null or empty text has none. Each row is a
    document of its own, also where ids repeat or are missing.
    """

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), DOCS_AT_ONCE):
                part = batch.slice(start, DOCS_AT_ONCE)
                for first, data, offsets in text_blocks(part.column(1)):
                    terms, bounds = hash_tokens(data, offsets, PLAIN_WORDS)
                    rows, terms, counts = _term_counts(terms, bounds)
                    size = len(bounds) - 1
                    sketch = np.zeros((size, WIDTH), np.uint8)
                    np.maximum.at(sketch, (rows, terms % np.uint64(WIDTH)), np.minimum(counts, MANY).astype(np.uint8))
                    ends = np.searchsorted(rows, np.arange(size + 1))
                    columns = [
                        part.column(0).slice(first, size),
                        pa.array(np.diff(bounds)),
                        _packed(sketch.ravel(), np.arange(size + 1) * WIDTH),
                        _packed(terms, ends),
                        _packed(counts.astype(np.uint32), ends),
                    ]
                    yield pa.RecordBatch.from_arrays(columns, ["doc_id", "length", "sketch", "terms", "counts"])

    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    indexed = texts.mapInArrow(index, "doc_id long, length long, sketch binary, terms binary, counts binary")
    indexed.write.mode("append").parquet(path)


# -- queries --------------------------------------------------------------------
class Queries(NamedTuple):
    """A batch of queries: their different terms, sorted within each, with their weights."""

    ids: list[int | None]
    terms: np.ndarray
    weights: np.ndarray  # before the statistics are known: how often the query has the term
    bounds: np.ndarray


def _batch(queries: list[tuple[int | None, Counter[int]]]) -> Queries:
    pairs = [pair for _, counts in queries for pair in sorted(counts.items())]
    return Queries(
        [i for i, _ in queries],
        np.array([term for term, _ in pairs], np.uint64),
        np.array([count for _, count in pairs], np.int64),
        np.cumsum([0] + [len(counts) for _, counts in queries]),
    )


def query_batches(items: DataFrame, id_column: str, text_column: str) -> Iterator[Queries]:
    """The queries in batches of bounded size. Rows that share an id are one query with all their terms."""
    rows = items.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    queries: list[tuple[int | None, Counter[int]]] = []
    size = 0
    for row in rows.distinct().orderBy("id").toLocalIterator():
        counts: Counter[int] = Counter()
        for _, data, offsets in text_blocks(pa.array([row.text], pa.string())):
            counts.update(hash_tokens(data, offsets, PLAIN_WORDS)[0].tolist())
        if queries and queries[-1][0] == row.id:
            queries[-1][1].update(counts)
        else:
            if len(queries) >= QUERIES_AT_ONCE or size >= TERMS_AT_ONCE:
                yield _batch(queries)
                queries, size = [], 0
            queries.append((row.id, counts))
        size += len(counts)
    if queries:
        yield _batch(queries)


def document_frequencies(index: DataFrame, terms: np.ndarray) -> np.ndarray:
    """How many documents hold each of some sorted terms."""
    shared = index.sparkSession.sparkContext.broadcast(terms)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = shared.value
        found = np.zeros(len(wanted), np.int64)
        for batch in batches:
            held = _unpacked(batch.column(0), np.uint64)[0]
            at = np.searchsorted(wanted, held)
            at[at == len(wanted)] = 0
            found += np.bincount(at[wanted[at] == held], minlength=len(wanted))
        held = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(found[held])], ["term", "n"])

    totals = np.zeros(len(terms), np.int64)
    if len(terms):
        for row in index.select("terms").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect():
            totals[row.term] = row.n
    return totals


# -- search ---------------------------------------------------------------------
def impact(counts: np.ndarray, damping: np.ndarray | int) -> np.ndarray:
    """What a term's occurrences in a document add to a score, per unit of the term's weight."""
    return (10**9 * counts) // (1000 * counts + 12 * damping)


class _Search:
    """The best documents that one task has seen for each query."""

    def __init__(self, queries: Queries, documents: int, occurrences: int, best: int):
        self.queries, self.documents, self.occurrences, self.best = queries, documents, occurrences, best
        self.listed: list[list[tuple[int, int]]] = [[] for _ in queries.ids]  # heaps of (score, -id)
        self.least = np.ones(len(queries.ids))
        self.lookup = np.zeros((WIDTH, len(queries.ids)))
        owner = np.repeat(np.arange(len(queries.ids)), np.diff(queries.bounds))
        np.add.at(self.lookup, ((queries.terms % np.uint64(WIDTH)).astype(np.int64), owner), queries.weights)

    def add(self, batch: pa.RecordBatch) -> None:
        ids = [i if i is not None else 1 << 63 for i in batch.column(0).to_pylist()]
        # Longer documents than the mean damp each occurrence more.
        damping = 75 + 25 * batch.column(1).to_numpy() * self.documents // self.occurrences
        sketch = _unpacked(batch.column(2), np.uint8)[0].reshape(-1, WIDTH)
        most = np.where(sketch == MANY, LIMIT_OF_IMPACT, impact(sketch.astype(np.int64), damping[:, None]))
        # Whole numbers below 2**53: the product is exact.
        bounds = most.astype(np.float64) @ self.lookup
        terms, starts = _unpacked(batch.column(3), np.uint64)
        counts = _unpacked(batch.column(4), np.uint32)[0]
        for query in np.flatnonzero((bounds >= self.least).any(axis=0)).tolist():
            bound = bounds[:, query]
            hopeful = np.flatnonzero(bound >= self.least[query])
            first, last = self.queries.bounds[query : query + 2]
            wanted, weights = self.queries.terms[first:last], self.queries.weights[first:last]
            listed = self.listed[query]
            for row in hopeful[np.argsort(-bound[hopeful], kind="stable")].tolist():
                if bound[row] < self.least[query]:
                    break
                held = terms[starts[row] : starts[row + 1]]
                at = np.searchsorted(held, wanted)
                at[at == len(held)] = 0
                hit = held[at] == wanted
                found = counts[starts[row] : starts[row + 1]][at[hit]].astype(np.int64)
                score = int((weights[hit] * impact(found, damping[row])).sum())
                if score > 0:
                    if len(listed) < self.best:
                        heapq.heappush(listed, (score, -ids[row]))
                    else:
                        heapq.heappushpop(listed, (score, -ids[row]))
                    if len(listed) == self.best:
                        self.least[query] = listed[0][0]

    def results(self) -> pa.RecordBatch:
        rows = [(i, -neg, score) for i, listed in zip(self.queries.ids, self.listed, strict=True) for score, neg in listed]
        rows = [(i, None if doc == 1 << 63 else doc, score) for i, doc, score in rows]
        columns = [pa.array(column, pa.int64()) for column in zip(*rows, strict=True)] or [pa.array([], pa.int64())] * 3
        return pa.RecordBatch.from_arrays(columns, ["item_id", "doc_id", "score"])


def _search_batch(index: DataFrame, queries: Queries, documents: int, occurrences: int, best: int) -> DataFrame:
    """The best documents of each task for a batch of queries."""
    terms, places = np.unique(queries.terms, return_inverse=True)
    rarity = [
        math.floor(1000 * math.log((2 * documents + 2) / (2 * held + 1))) for held in document_frequencies(index, terms).tolist()
    ]
    weights = queries.weights * np.array(rarity, np.int64)[places]
    shared = index.sparkSession.sparkContext.broadcast(queries._replace(weights=weights))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = _Search(shared.value, documents, occurrences, best)
        for batch in batches:
            for start in range(0, len(batch), DOCS_AT_ONCE):
                task.add(batch.slice(start, DOCS_AT_ONCE))
        yield task.results()

    return index.select("doc_id", "length", "sketch", "terms", "counts").mapInArrow(
        search, "item_id long, doc_id long, score long"
    )


def search_index(
    spark: SparkSession, path: str, items: DataFrame, best: int = 20, id_column: str = "item_id", text_column: str = "text"
) -> DataFrame:
    """The ``best`` documents of an index for each item, by the terms that they share.

    A term counts for more the fewer documents hold it, and for less with each
    further occurrence, the more so in long documents. Returns ``item_id``,
    ``rank`` (from 1), ``doc_id`` and ``score``, a whole number above 0; of equal
    scores the smaller id comes first, a missing one last.

    Rows of ``items`` that share an id, or have none, are one item with the terms
    of all their different texts. An item without terms, or whose terms no
    document holds, has no rows, and neither has any item if the index is empty.
    """
    index = spark.read.parquet(path)
    documents, occurrences = index.agg(F.count_if(F.col("length") > 0), F.coalesce(F.sum("length"), F.lit(0))).first()
    found = scratch_dir(spark, "search")
    spark.createDataFrame([], "item_id long, doc_id long, score long").write.parquet(found)
    if documents:
        for queries in query_batches(items, id_column, text_column):
            _search_batch(index, queries, documents, occurrences, best).write.mode("append").parquet(found)

    def ranked(*keys: str) -> Column:
        return F.row_number().over(Window.partitionBy("item_id", *keys).orderBy(F.desc("score"), F.asc_nulls_last("doc_id")))

    portions = spark.read.parquet(found).withColumn("portion", F.pmod(F.hash("doc_id"), F.lit(PORTIONS)))
    few = portions.withColumn("rank", ranked("portion")).where(F.col("rank") <= best)
    return few.withColumn("rank", ranked()).where(F.col("rank") <= best).select("item_id", "rank", "doc_id", "score")
