"""Pack tokenised documents into training sequences, keeping their order.

Each task lays the tokens of its documents end to end and chooses where to
cut. Documents and sentences end at preferred places; the chosen cuts have the
least sum of padding and of penalties for cutting a document. The least cost
up to a place needs only the cheapest place one window before it, which a
queue of rising costs gives in constant time.
"""

from __future__ import annotations

import uuid
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialcast.llm.token_cache import PieceCache, read_definition, texts_as_bytes, worker_cache

#: Cost, in tokens of padding, of cutting a document at a sentence's end or inside one.
SENTENCE_CUT = 8
INNER_CUT = 64
#: Longer runs without a sentence's end offer a place to cut every so many tokens.
INNER_STEP = 16
#: Windows that a task plans at once; the last of them is planned again with what follows.
WINDOWS_AT_ONCE = 64

PIECES = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("start", pa.int64()),
        ("length", pa.int64()),
        ("ids", pa.binary()),
        ("doc_tokens", pa.int64()),
        ("sequence_id", pa.int64()),
        ("offset", pa.int64()),
    ]
)


def cut_places(doc_ends: np.ndarray, sentence_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places where a window may end, and the penalty of each."""
    places = np.union1d(doc_ends, sentence_ends)
    gaps = np.diff(places, prepend=0)
    wide = np.flatnonzero(gaps > INNER_CUT)
    inner = [np.arange(places[i] - gaps[i] + INNER_STEP, places[i], INNER_STEP) for i in wide]
    places = np.union1d(places, np.concatenate([np.zeros(0, np.int64), *inner]))
    penalties = np.full(len(places), INNER_CUT)
    penalties[np.searchsorted(places, sentence_ends)] = SENTENCE_CUT
    penalties[np.searchsorted(places, doc_ends)] = 0
    return places, penalties


def choose_cuts(places: np.ndarray, penalties: np.ndarray, window: int) -> list[int]:
    """Cuts of least total padding and penalty; the last place is always one.

    Neighbouring places are less than a window apart.
    """
    at, penalty = [0, *places.tolist()], [0, *penalties.tolist()]
    best, before = [0] * len(at), [0] * len(at)
    queue = deque([(0, 0)])  # (cost up to a place plus its position, place), both rising
    for j in range(1, len(at)):
        here = at[j]
        while at[queue[0][1]] < here - window:
            queue.popleft()
        cost, before[j] = queue[0]
        best[j] = cost + window - here + penalty[j]
        key = best[j] + here
        while queue and queue[-1][0] >= key:
            queue.pop()
        queue.append((key, j))
    cuts, j = [], len(at) - 1
    while j:
        cuts.append(at[j])
        j = before[j]
    return cuts[::-1]


def unpadded_lengths(length: int) -> list[int]:
    """A remainder as powers of two, which need no padding, largest first."""
    return [1 << bit for bit in range(length.bit_length() - 1, -1, -1) if length >> bit & 1]


class _Packer:
    """Packs one partition's documents, a bounded run of windows at a time."""

    def __init__(self, window: int, sentence_end: np.ndarray, first_sequence: int):
        self.window = window
        self.sentence_end = sentence_end
        self.sequence = first_sequence
        self.docs: list[tuple[int | None, bytes, int]] = []  # id, tokens, where the rest begins
        self.waiting = 0

    def add(self, doc_id: int | None, ids: bytes) -> list[tuple]:
        self.docs.append((doc_id, ids, 0))
        self.waiting += len(ids) // 4
        return self._emit(last=False) if self.waiting >= WINDOWS_AT_ONCE * self.window else []

    def finish(self) -> list[tuple]:
        return self._emit(last=True) if self.docs else []

    def _emit(self, last: bool) -> list[tuple]:
        lengths = np.array([len(ids) // 4 - start for _, ids, start in self.docs])
        tokens = np.frombuffer(b"".join(ids[4 * start :] for _, ids, start in self.docs), "<u4")
        cuts = choose_cuts(*cut_places(np.cumsum(lengths), np.flatnonzero(self.sentence_end[tokens]) + 1), self.window)
        sizes = np.diff(cuts, prepend=0).tolist()
        rest = sizes.pop()
        if last:
            sizes += unpadded_lengths(rest)
        pieces: list[tuple] = []
        at, docs = 0, self.docs
        _, ids, start = docs[0]
        for size in sizes:
            offset = 0
            while offset < size:
                doc_id, ids, begun = docs[at]
                start = max(start, begun)
                total = len(ids) // 4
                length = min(size - offset, total - start)
                pieces.append((doc_id, start, length, ids[4 * start : 4 * (start + length)], total, self.sequence, offset))
                offset += length
                start += length
                if start == total:
                    at, start = at + 1, 0
            self.sequence += 1
        self.docs = [(doc_id, ids, start if i == 0 else begun) for i, (doc_id, ids, begun) in enumerate(docs[at:])]
        self.waiting = 0 if last else rest
        return pieces


def _sentence_ends(cache: PieceCache) -> np.ndarray:
    """Which ids are punctuation that ends a sentence."""
    vocabulary = cache.tokenizer.get_vocab()
    ends = np.zeros(max(vocabulary.values()) + 1, bool)
    for token, i in vocabulary.items():
        mark = token.removesuffix("</w>")
        ends[i] = any(c in mark for c in ".!?") and not any(c.isalnum() for c in mark)
    return ends


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    window: int = 4096,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Pack every document, followed by ``end_id``, into sequences.

    A sequence has at most ``window`` tokens. One that is shorter is to be
    padded, unless its length is a power of two. Within a partition documents
    keep their order, and each token is in exactly one piece.

    Returns one row per piece of a document in a sequence: the id, ``start``
    (tokens of the document before the piece), ``length``, ``ids`` (unsigned
    32-bit little-endian), ``doc_tokens``, ``sequence_id`` and ``offset`` (where
    the piece begins in the sequence). A null or empty text is its end token
    alone. Rows with equal or null ids are packed as documents of their own. No
    rows give no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast((uuid.uuid4().hex, read_definition(tokenizer_path)))
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, definition = shared.value
        cache = worker_cache(key, lambda: PieceCache(definition, bytes))
        lookup, end = cache.__getitem__, np.array([end_id], "<u4").tobytes()
        packer = _Packer(window, _sentence_ends(cache), TaskContext.get().partitionId() << 40)

        def rows(pieces: list[tuple]) -> pa.RecordBatch:
            columns = list(zip(*pieces, strict=True))
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, PIECES, strict=True)], schema=PIECES)

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), texts_as_bytes(batch.column(1)), strict=True):
                if pieces := packer.add(doc_id, b"".join(map(lookup, text.split())) + end):
                    yield rows(pieces)
        if pieces := packer.finish():
            yield rows(pieces)

    return texts.mapInArrow(
        pack_batches, "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    )
