"""Find documents that hold passages of a benchmark, also in another order.

Documents and benchmark items are compared by greedy string tiling: runs of
words that both share are marked longest first, each word once, and the share
of the item that the tiles cover decides. Shared runs are found by a running
(Karp-Rabin) hash over five words, so a document without a shared run costs one
pass over its words, and nothing is shuffled.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialcast.llm.tokens import PLAIN_WORDS, combine_runs, hash_tokens, text_blocks

#: Words in the shortest run that counts as shared.
RUN = 5
#: Share of an item's words that must be covered.
COVERAGE = 0.75
#: Items are compared in blocks of about so many characters, however many there are.
BLOCK_CHARACTERS = 4 << 20
#: Runs of items that are laid over texts together, unless a single text has more.
ENTRIES_AT_ONCE = 1 << 20
_SLOTS = 1 << 22
#: Scripts written without spaces between words: each character is a word.
_UNSPACED = r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}])"

_PAIRS = "doc_id long, item_id long, item_words long, covered_words long, coverage double, n_tiles long"


def _word_blocks(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per block of texts: first row, hashes of the words, where each text's begin."""
    spaced = pc.replace_substring_regex(texts.cast(pa.large_string()), _UNSPACED, r" \1 ")
    for first, data, offsets in text_blocks(spaced):
        yield first, *hash_tokens(data, offsets, PLAIN_WORDS)


class Tile(NamedTuple):
    item_start: int
    doc_start: int
    length: int


def tile(matches: list[Tile], item_words: int, doc_words: int) -> list[Tile]:
    """Mark shared runs longest first; no word of either side is in two tiles.

    What another tile left of a run is tried again by its remaining length.
    """
    in_item, in_doc = bytearray(item_words), bytearray(doc_words)
    waiting = [(-m.length, m.item_start, m.doc_start) for m in matches]
    heapq.heapify(waiting)
    tiles = []
    while waiting:
        length, item, doc = heapq.heappop(waiting)
        free, start = [], None
        for i in range(-length + 1):
            taken = i == -length or in_item[item + i] or in_doc[doc + i]
            if taken and start is not None:
                free.append((start, i - start))
                start = None
            elif not taken and start is None:
                start = i
        if free == [(0, -length)]:
            in_item[item : item - length] = in_doc[doc : doc - length] = b"\1" * -length
            tiles.append(Tile(item, doc, -length))
        else:
            for start, left in free:
                if left >= RUN:
                    heapq.heappush(waiting, (-left, item + start, doc + start))
    return tiles


class SeedTable:
    """Every run of RUN words of some benchmark items, by hash."""

    def __init__(self, items: list[tuple[int, str]]):
        hashes, owners, places = [], [], []
        self.ids = [item_id for item_id, _ in items]
        self.words = np.zeros(len(items), np.int64)
        for first, tokens, bounds in _word_blocks(pa.array([text for _, text in items], pa.string())):
            for i, (start, end) in enumerate(zip(bounds[:-1], bounds[1:], strict=True), first):
                self.words[i] = end - start
                runs = combine_runs(tokens[start:end], RUN)
                hashes.append(runs)
                owners.append(np.full(len(runs), i))
                places.append(np.arange(len(runs)))
        joined = np.concatenate([np.zeros(0, np.uint64), *hashes])
        order = np.argsort(joined, kind="stable")
        self.hashes = joined[order]
        self.owners = np.concatenate([np.zeros(0, np.int64), *owners])[order]
        self.places = np.concatenate([np.zeros(0, np.int64), *places])[order]
        self.slots = np.zeros(_SLOTS, bool)
        self.slots[self.hashes % np.uint64(_SLOTS)] = True

    def _distinct_runs(self, tokens: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
        """The table's runs in some texts: text, first entry of the run and number of
        entries, once for each text, and all places in the text where it stands."""
        runs = combine_runs(tokens, RUN)
        hits = np.flatnonzero(self.slots[runs % np.uint64(_SLOTS)])
        row = np.searchsorted(bounds, hits, side="right") - 1
        low = np.searchsorted(self.hashes, runs[hits], side="left")
        entries = np.searchsorted(self.hashes, runs[hits], side="right") - low
        real = np.flatnonzero((entries > 0) & (hits + RUN <= bounds[row + 1]))
        real = real[np.lexsort((low[real], row[real]))]
        row, low = row[real], low[real]
        fresh = np.ones(len(real), bool)
        fresh[1:] = (row[1:] != row[:-1]) | (low[1:] != low[:-1])
        first = np.flatnonzero(fresh)
        return row[first], low[first], entries[real][first], np.append(first, len(real)), hits[real] - bounds[row]

    def shared_runs(self, tokens: np.ndarray, bounds: np.ndarray, coverage: float) -> Iterator[np.ndarray]:
        """Longest shared runs of consecutive texts with the items that they may cover,
        as rows of text, item, item start, doc start and length, some texts at a time.

        A phrase can stand often in a text and in very many items. So each text's
        different runs are first laid over the items, and only where they could
        cover enough are all places in the text looked at.
        """
        row, low, entries, spans, places = self._distinct_runs(tokens, bounds)
        total = np.append(0, np.cumsum(entries))
        begin = 0
        while begin < len(row):
            end = int(np.searchsorted(total, total[begin] + ENTRIES_AT_ONCE, side="right")) - 1
            if end < len(row):  # whole texts only
                end = int(np.searchsorted(row, row[end]))
            if end <= begin:
                end = int(np.searchsorted(row, row[begin], side="right"))
            run = np.repeat(np.arange(begin, end), entries[begin:end])
            entry = low[run] + np.arange(len(run)) - (total[run] - total[begin])
            owner, item = self.owners[entry], self.places[entry]
            order = np.lexsort((item, owner, row[run]))
            run, owner, item = run[order], owner[order], item[order]
            fresh = np.ones(len(run), bool)
            fresh[1:] = (owner[1:] != owner[:-1]) | (row[run[1:]] != row[run[:-1]])
            pairs = np.flatnonzero(fresh)
            words = np.minimum(np.diff(item, append=0), RUN)
            words[np.append(pairs[1:], len(run)) - 1] = RUN
            enough = np.add.reduceat(words, pairs) >= coverage * self.words[owner[pairs]]
            kept = np.repeat(enough, np.diff(pairs, append=len(run)))
            yield self._join_runs(row, run[kept], owner[kept], item[kept], spans, places)
            begin = end

    @staticmethod
    def _join_runs(
        row: np.ndarray, run: np.ndarray, owner: np.ndarray, item: np.ndarray, spans: np.ndarray, places: np.ndarray
    ) -> np.ndarray:
        """Every place of each run in its text, neighbouring ones joined to longer runs."""
        times = spans[run + 1] - spans[run]
        place = np.repeat(spans[run] - np.cumsum(times) + times, times) + np.arange(times.sum())
        found = np.stack([np.repeat(row[run], times), np.repeat(owner, times), np.repeat(item, times), places[place]], 1)
        found = found[np.lexsort((found[:, 2], found[:, 3] - found[:, 2], found[:, 1], found[:, 0]))]
        fresh = np.ones(len(found), bool)
        fresh[1:] = (np.diff(found, axis=0) != [0, 0, 1, 1]).any(1)
        starts = np.flatnonzero(fresh)
        return np.column_stack([found[starts], np.diff(starts, append=len(found)) + RUN - 1])

    def covered(self, texts: pa.Array, coverage: float) -> Iterator[tuple[int, int, list[Tile]]]:
        """(row, item, tiles) for every text that covers enough of an item."""
        for first, tokens, bounds in _word_blocks(texts):
            for runs in self.shared_runs(tokens, bounds, coverage):
                pair = np.ones(len(runs), bool)
                pair[1:] = (runs[1:, :2] != runs[:-1, :2]).any(1)
                for part in np.split(runs, np.flatnonzero(pair)[1:]) if len(runs) else []:
                    row, item = part[0, :2].tolist()
                    matches = [Tile(*m) for m in part[:, 2:].tolist()]
                    tiles = tile(matches, int(self.words[item]), int(bounds[row + 1] - bounds[row]))
                    if sum(t.length for t in tiles) >= coverage * self.words[item]:
                        yield first + row, item, tiles


def _item_blocks(items: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """Stream the items in blocks of bounded size."""
    block, size = [], 0
    for row in items.toLocalIterator():
        block.append((row.item_id, row.text))
        size += len(row.text)
        if size >= BLOCK_CHARACTERS:
            yield block
            block, size = [], 0
    if block:
        yield block


def find_contaminated(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """Pairs of a document and a benchmark item of which it holds enough.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text. Words are runs
    of letters and digits, A-Z lowered, and single characters in scripts written
    without spaces, such as Chinese, Japanese and Thai. Returns one row per such
    pair of rows: doc_id, item_id, ``item_words``, ``covered_words``, ``coverage``
    and ``n_tiles``. Clean documents have no row, nor have null or empty texts, nor
    items of fewer than five words, which any text may hold by chance. Texts of any
    length are compared whole, other columns are ignored, and an empty table on
    either side gives no rows.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    found = spark.createDataFrame([], _PAIRS)
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").where("text IS NOT NULL")
    for block in _item_blocks(items):
        shared = spark.sparkContext.broadcast(SeedTable(block))

        def compare(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            seeds = shared.value
            for batch in batches:
                rows = []
                for row, item, tiles in seeds.covered(batch.column(1), coverage):
                    words, covered = int(seeds.words[item]), sum(t.length for t in tiles)
                    rows.append((batch.column(0)[row].as_py(), seeds.ids[item], words, covered, covered / words, len(tiles)))
                columns = list(zip(*rows, strict=True)) or [()] * 6
                kinds = [pa.int64()] * 4 + [pa.float64(), pa.int64()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, kind) for c, kind in zip(columns, kinds, strict=True)],
                    ["doc_id", "item_id", "item_words", "covered_words", "coverage", "n_tiles"],
                )

        found = found.unionByName(texts.mapInArrow(compare, _PAIRS))
    return found
