"""Join documents whose sets of word 5-grams overlap by three quarters.

The overlap of all pairs is the product of the sparse document by n-gram
matrix with its transpose. Sizes alone rule out nearly all of it:

1. If two sets are similar, the rarest quarter of each must share an n-gram.
   So only these columns are shuffled, and documents that share one of them
   meet in a bucket named after the smallest of them.
2. How many of its rarest n-grams a document shares, and how far down the
   common order they reach, bounds its overlap with each other document. By this
   bound and the sizes, most documents have no possible partner in their bucket
   and leave it.
3. The others are compared by sketches, a bit or two for each n-gram, in which two
   sets differ at most in as many places as they have n-grams not in common. So a
   passage that many texts quote does not keep them. Only for what then still has
   a possible partner are all n-grams fetched.
4. A document of whose n-grams less than three quarters occur in another one of
   the bucket is discarded. The overlaps of the rest are counted by matrix
   products over blocks of columns.
5. A large bucket is cut into blocks of documents, and each pair of blocks is a
   task of its own.

Equal sets are one node throughout, so copies of a text cost nothing here.
Buckets report no pairs but a spanning forest of the links found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialcast.llm.components import connected_components
from dialcast.llm.tokens import WORDS, distinct_per_row, hash_tokens, hash_windows, mix, text_blocks
from dialcast.session import scratch_dir

SHINGLE_WORDS = 5
#: Similar from this many percent of the union on.
PERCENT = 75
#: Counters of how common n-grams are. They only set an order, so that common
#: ones come last; several n-grams may share one.
_COUNTERS = 1 << 20
_COLUMNS = 4096
_ROWS = 256
#: Bits in the map of documents whose n-grams are needed; false hits cost time only.
_MAP_BITS = 1 << 22
#: A block of a bucket holds about so many n-grams and documents.
BLOCK_GRAMS = 2_000_000
BLOCK_DOCUMENTS = 2_000


def _sets(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Per block of texts: first row, distinct n-grams, where each text's begin, their counts, node ids."""
    for first, data, offsets in text_blocks(texts):
        grams, rows = distinct_per_row(*hash_windows(*hash_tokens(data, offsets, WORDS), SHINGLE_WORDS))
        bounds = np.searchsorted(rows, np.arange(len(offsets)))
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(grams ^ np.uint64(0x5DEECE66D)))])
        counts = np.diff(bounds)
        nodes = mix(sums[bounds[1:]] - sums[bounds[:-1]] + counts.astype(np.uint64)).view(np.int64)
        yield first, grams, bounds, counts, nodes


def sketches(grams: np.ndarray, bounds: np.ndarray) -> list[bytes]:
    """Per set of n-grams, whether an odd number of them falls to each bit.

    A set has at least as many bits as n-grams, a power of two. Laying the halves
    of a sketch over each other by exclusive or gives the one of half the size.
    """
    counts = np.diff(bounds)
    bits = np.int64(1) << np.ceil(np.log2(np.maximum(counts, 64))).astype(np.int64)
    ends = np.cumsum(bits)
    rows = np.repeat(np.arange(len(counts)), counts)
    places = (grams & (bits[rows] - 1).astype(np.uint64)).astype(np.int64) + (ends - bits)[rows]
    odd = np.bincount(places, minlength=int(bits.sum())) & 1
    packed = np.packbits(odd.astype(bool), bitorder="little").tobytes()
    return [packed[(end - size) // 8 : end // 8] for end, size in zip(ends.tolist(), bits.tolist(), strict=True)]


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))


def _count_grams(texts: DataFrame) -> np.ndarray:
    """How often n-grams occur, over all documents, in a fixed number of counters.

    Tasks hand on their counters in runs of ``_COLUMNS``, which are added up apart.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = np.zeros(_COUNTERS, np.int64)
        for batch in batches:
            for _, grams, *_ in _sets(batch.column(0)):
                counters += np.bincount((grams >> np.uint64(44)).astype(np.int64), minlength=_COUNTERS)
        packed = np.minimum(counters, 2**31 - 1).astype("<i4")
        runs = [packed[first : first + _COLUMNS].tobytes() for first in range(0, _COUNTERS, _COLUMNS)]
        yield pa.RecordBatch.from_arrays([pa.array(range(len(runs)), pa.int64()), pa.array(runs, pa.binary())], ["run", "counters"])

    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(counters.as_buffer(), "<i4").astype(np.int64) for counters in table["counters"])
        packed = np.minimum(total, 2**31 - 1).astype("<i4").tobytes()
        return pa.table({"run": table["run"][:1], "counters": pa.array([packed], pa.binary())})

    counted = texts.select("text").mapInArrow(count, "run long, counters binary")
    runs = counted.groupBy("run").applyInArrow(add, "run long, counters binary").collect()  # four megabytes in all
    found = b"".join(row.counters for row in sorted(runs, key=lambda row: row.run))
    return np.frombuffer(found, "<i4") if found else np.zeros(_COUNTERS, np.int32)


def _rare_grams(texts: DataFrame, commonness: np.ndarray, percent: int) -> DataFrame:
    """The rarest n-grams of each document: enough that similar ones share one.

    ``last`` is the place of the last of them in the order of all n-grams;
    neighbours in that order may have the same place.
    """
    shared = texts.sparkSession.sparkContext.broadcast(commonness)

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, grams, bounds, counts, nodes in _sets(batch.column(0)):
                rows = np.repeat(np.arange(len(counts)), counts)
                common = shared.value[(grams >> np.uint64(44)).astype(np.int64)]
                order = np.argsort((rows << 31) | common, kind="stable")
                length = counts - (percent * counts + 99) // 100 + 1
                # Copies in one block are one node.
                length[np.setdiff1d(np.arange(len(nodes)), np.unique(nodes, return_index=True)[1])] = 0
                chosen = order[np.arange(len(order)) - bounds[rows] < length[rows]]
                owner = rows[chosen]
                end = order[bounds[owner] + length[owner] - 1]
                last = (common[end].astype(np.int64) << 32) | (grams[end] >> np.uint64(32)).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(grams[chosen].view(np.int64)), *map(pa.array, (nodes[owner], counts[owner], last))],
                    ["gram", "node", "n", "last"],
                )

    return texts.select("text").mapInArrow(rarest, "gram long, node long, n long, last long")


def _buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Name the documents that share an n-gram after the first, one row per n-gram and document.

    Rows come in order of n-gram and node; what is alone with its n-gram goes.
    """
    leader, last, counted = np.zeros((4, 0), np.int64), np.zeros((4, 0), np.int64), False
    for batch in batches:
        rows = np.concatenate([last, np.stack([c.to_numpy() for c in batch.columns])], axis=1)
        fresh = np.ones(rows.shape[1], bool)
        fresh[1:] = (rows[:2, 1:] != rows[:2, :-1]).any(axis=0)
        fresh[: last.shape[1]] = False
        if not fresh.any():
            continue
        rows = np.concatenate([leader, rows[:, fresh]], axis=1)
        starts = np.ones(rows.shape[1], bool)
        starts[1:] = rows[0, 1:] != rows[0, :-1]
        run, first = np.cumsum(starts) - 1, np.flatnonzero(starts)
        other = np.ones(rows.shape[1], bool)
        other[first] = False
        shared = np.unique(run[other])
        leading = rows[:, first[shared[1:] if counted and shared[:1] == [0] else shared]]
        counted = bool(len(shared)) and shared[-1] == run[-1] or (counted and run[-1] == 0)
        bucket = np.concatenate([rows[1, first[run[other]]], leading[1]])
        members = np.concatenate([rows[1:, other], leading[1:]], axis=1)
        leader, last = rows[:, first[-1:]], rows[:, -1:]
        yield pa.RecordBatch.from_arrays([pa.array(bucket), *map(pa.array, members)], ["bucket", "node", "n", "last"])


def possible(n: np.ndarray, shared: np.ndarray, last: np.ndarray, percent: int) -> np.ndarray:
    """Which sets may be similar to another one.

    ``shared`` counts the values among a set's rarest that are also among the
    rarest of others, ``last`` is the place of the last of its rarest. Up to the
    smaller ``last`` of two sets, what both have is among the rarest of both.
    Beyond it, they have at most what the set with that ``last`` has left.
    """
    left = (percent * n + 99) // 100 - 1
    found = np.zeros(len(n), bool)
    for first in range(0, len(n), _ROWS):
        rows = np.arange(first, min(first + _ROWS, len(n)))
        size, place = n[rows, None], last[rows, None]
        beyond = np.maximum(np.where(place <= last, left[rows, None], 0), np.where(last <= place, left, 0))
        may = (100 + percent) * (np.minimum(shared[rows, None], shared) + beyond) >= percent * (size + n)
        may &= 100 * np.minimum(size, n) >= percent * np.maximum(size, n)
        may[rows - first, rows] = False
        found[rows] = may.any(axis=1)
    return found


def near(n: np.ndarray, sketch: list[bytes], percent: int) -> np.ndarray:
    """Which sets may be similar to another one, judged by their sketches."""
    length = np.array([len(s) for s in sketch], np.int64)
    found = np.zeros(len(n), bool)
    for size in np.unique(length).tolist():
        own = np.flatnonzero(length == size)
        longer = np.flatnonzero((length > size) & (percent * n <= 100 * n[own].max()))
        both = np.concatenate([own, longer])
        folded = [np.bitwise_xor.reduce(np.frombuffer(sketch[i], np.uint8).reshape(-1, size)) for i in both.tolist()]
        signs = 1 - 2 * np.unpackbits(np.stack(folded), axis=1).astype(np.float32)
        for first in range(0, len(own), _ROWS):
            rows = np.arange(first, min(first + _ROWS, len(own)))
            differ = (8 * size - signs[rows] @ signs.T) / 2
            may = (100 + percent) * differ <= (100 - percent) * (n[own[rows], None] + n[both])
            may[rows - first, rows] = False
            found[own[rows]] |= may.any(axis=1)
            found[both] |= may.any(axis=0)
    return found


def spanning_links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Link similar sets of distinct values: (index, smallest index it is connected to)."""
    alive = np.arange(len(sets))
    while True:
        sizes = np.array([len(sets[i]) for i in alive], np.int64)
        if len(alive) < 2:
            return []
        owner = np.repeat(np.arange(len(alive)), sizes)
        _, column, counts = np.unique(np.concatenate([sets[i] for i in alive]), return_inverse=True, return_counts=True)
        common = counts[column] > 1
        keep = 100 * np.bincount(owner[common], minlength=len(alive)) >= percent * sizes
        if keep.all():
            break
        alive = alive[keep]
    owner, column = owner[common], (np.cumsum(counts > 1) - 1)[column[common]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    overlap = np.zeros((len(alive), len(alive)), np.float32)
    strips = [slice(row, row + _ROWS) for row in range(0, len(alive), _ROWS)]
    for first in range(0, int(column[-1]) + 1, _COLUMNS):
        start, end = np.searchsorted(column, [first, first + _COLUMNS])
        block = np.zeros((len(alive), _COLUMNS), np.float32)
        block[owner[start:end], column[start:end] - first] = 1
        for rows in strips:
            overlap[rows] += block[rows] @ block.T
    similar = np.zeros(overlap.shape, bool)
    for rows in strips:
        similar[rows] = (100 + percent) * overlap[rows].astype(np.float64) >= percent * (sizes[rows, None] + sizes)
    label = np.arange(len(alive))
    while True:
        lower = np.concatenate([np.where(similar[rows], label, len(alive)).min(axis=1) for rows in strips])
        lower = np.minimum(label, lower)
        lower = lower[lower]
        if (lower == label).all():
            break
        label = lower
    return [(int(alive[i]), int(alive[root])) for i, root in enumerate(label.tolist()) if i != root]


def _needed(nodes: DataFrame) -> np.ndarray:
    """A bit map of node ids, of fixed size."""
    place = F.pmod(F.col("node"), F.lit(_MAP_BITS))
    words = nodes.groupBy(F.floor(place / 32).cast("int").alias("word")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast(pmod(node, {_MAP_BITS}) % 32 as int))")).alias("bits")
    )
    bits = np.zeros(_MAP_BITS // 32, "<u4")
    for row in words.collect():  # at most one row per word of the map
        bits[row.word] = row.bits
    return np.unpackbits(bits.view(np.uint8), bitorder="little").astype(bool)


def _gram_sets(texts: DataFrame, nodes: DataFrame) -> DataFrame:
    """All n-grams of the documents in ``nodes``, once each (and of a few others)."""
    shared = texts.sparkSession.sparkContext.broadcast(_needed(nodes))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        given: set[int] = set()
        for batch in batches:
            for _, grams, bounds, _, nodes in _sets(batch.column(0)):
                rows = []
                for i in np.flatnonzero(shared.value[nodes % _MAP_BITS]).tolist():
                    if (node := int(nodes[i])) not in given:
                        given.add(node)
                        rows.append((node, grams[bounds[i] : bounds[i + 1]].tobytes()))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.binary())], ["node", "grams"]
                )

    return texts.select("text").mapInArrow(sets, "node long, grams binary").dropDuplicates(["node"])


def _candidates(shared: DataFrame, percent: int) -> DataFrame:
    """Deal each bucket's documents to pairs of blocks (one if it is small), and drop those without a possible partner.

    ``shared`` has a row for each n-gram among a document's rarest that is also
    among the rarest of others.
    """
    scratch = scratch_dir(shared.sparkSession, "buckets")
    shared.groupBy("bucket", "node", "n", "last").agg(F.count(F.lit(1)).alias("grams")).write.parquet(f"{scratch}/members")
    members = shared.sparkSession.read.parquet(f"{scratch}/members")
    totals = members.groupBy("node").agg(F.sum("grams").alias("shared"))
    sizes = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("documents"), F.sum("n").alias("total"))
    parts = F.greatest(F.ceil(F.col("total") / BLOCK_GRAMS), F.ceil(F.col("documents") / BLOCK_DOCUMENTS))
    dealt = (
        members.join(totals, "node")
        .join(sizes, "bucket")
        .withColumn("parts", parts)
        .withColumn("own", F.pmod(F.xxhash64("node"), F.col("parts")))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
        .select(
            "bucket", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "node", "n", "shared", "last"
        )
    )

    def keep(table: pa.Table) -> pa.Table:
        n, shared, last = (table[name].to_numpy() for name in ("n", "shared", "last"))
        return table.select(["bucket", "low", "high", "node", "n"]).filter(pa.array(possible(n, shared, last, percent)))

    return dealt.groupBy("bucket", "low", "high").applyInArrow(keep, "bucket long, low long, high long, node long, n long")


def _near_candidates(candidates: DataFrame, sketched: DataFrame, percent: int) -> DataFrame:
    """Drop candidates whose sketch is too far from all others of their block."""

    def keep(table: pa.Table) -> pa.Table:
        kept = near(table["n"].to_numpy(), table["sketch"].to_pylist(), percent)
        return table.select(["bucket", "low", "high", "node"]).filter(pa.array(kept))

    return (
        candidates.join(sketched.dropDuplicates(["node"]), "node")
        .groupBy("bucket", "low", "high")
        .applyInArrow(keep, "bucket long, low long, high long, node long")
    )


def similar_links(texts: DataFrame, sketched: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Links (a, b) between nodes that connect exactly what similar pairs connect.

    ``sketched`` has each node and its ``sketch``.
    """
    spark = texts.sparkSession
    path = scratch_dir(spark, "ngram-candidates")
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shared = (
        _rare_grams(texts, _count_grams(texts), percent)
        .repartition(partitions, "gram")
        .sortWithinPartitions("gram", "node")
        .mapInArrow(_buckets, "bucket long, node long, n long, last long")
    )
    _candidates(shared, percent).write.parquet(f"{path}/possible")
    _near_candidates(spark.read.parquet(f"{path}/possible"), sketched, percent).write.parquet(f"{path}/near")
    candidates = spark.read.parquet(f"{path}/near")

    def link(table: pa.Table) -> pa.Table:
        nodes = table["node"].to_numpy()
        order = np.argsort(nodes)
        grams = table["grams"].combine_chunks() if table.num_rows else []
        sets = [np.frombuffer(grams[int(i)].as_buffer(), np.uint64) for i in order]
        found = spanning_links(sets, percent)
        return pa.table({side: pa.array([int(nodes[order[pair[k]]]) for pair in found], pa.int64()) for k, side in enumerate("ab")})

    return (
        candidates.join(_gram_sets(texts, candidates.select("node")), "node")
        .groupBy("bucket", "low", "high")
        .applyInArrow(link, "a long, b long")
    )


def join_similar(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Group documents that similar pairs connect.

    Needs columns ``doc_id`` and ``text``. Words stand between ASCII white
    space, A-Z lowered; a text of fewer than five words is one n-gram. Two
    documents are linked when their common n-grams are at least ``percent``
    percent of all that either has. Null, empty and blank texts have none and
    are linked with nothing.

    Returns one row per document: doc_id, ``n_shingles`` and ``component_id``,
    the smallest id that links lead to, its own included. Rows that repeat an
    id are linked like others; rows without one lead to the smallest id that
    there is. No rows give no rows.
    """
    spark = docs.sparkSession
    scratch = scratch_dir(spark, "ngram-documents")
    texts = _texts(docs)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, grams, bounds, counts, nodes in _sets(batch.column(1)):
                columns = [batch.column(0).slice(first, len(counts)), pa.array(counts, pa.int64())]
                columns += [pa.array(nodes, mask=counts == 0), pa.array(sketches(grams, bounds), pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "node", "sketch"])

    texts.mapInArrow(measure, "doc_id long, n_shingles long, node long, sketch binary").write.parquet(f"{scratch}/documents")
    measured = spark.read.parquet(f"{scratch}/documents")

    sketched = measured.where("node IS NOT NULL").select("node", "sketch")
    components = connected_components(similar_links(texts, sketched, percent))
    ids = measured.where("node IS NOT NULL").groupBy("node").agg(F.min("doc_id").alias("least"))
    labelled = ids.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = labelled.groupBy("component").agg(F.min("least").alias("component_id"))
    labelled.join(smallest, "component").select("node", "component_id").write.parquet(f"{scratch}/nodes")
    return measured.join(spark.read.parquet(f"{scratch}/nodes"), "node", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )
