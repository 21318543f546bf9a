"""Runs of repeated phrases: stretches of words that repeat one phrase in a row.

A block of texts is compressed into a run-length grammar by recompression: by
turns, blocks of one symbol and pairs of two different symbols become new
symbols, everywhere alike. Equal stretches are therefore compressed alike but
for their edges, and how far two places of the text agree is found by climbing
the grammar from both and coming down where they differ.

A run with period p covers two places of the grid 0, p, 2p, ... that are p
apart. So each period needs only its own grid, n log n places for n words, and
extending a pair of neighbouring places both ways gives the whole run.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialcast.llm.tokens import WORDS, combine_runs, hash_tokens, mix, text_blocks

SPACE = 32

#: Grid places that are looked at together.
PLACES_AT_ONCE = 1 << 21

RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


@dataclass
class _Level:
    """One level of the grammar: its symbols, and how they join into larger ones."""

    symbols: np.ndarray
    first: np.ndarray | None  # where each symbol's parts begin, one level below
    joins_blocks: bool = False
    parent: np.ndarray | None = None  # the larger symbol of each, one level above
    begins: np.ndarray | None = None  # where the larger symbols begin in this level

    def at_edge(self, place: np.ndarray, back: bool) -> np.ndarray:
        """Whether a larger symbol begins (read backwards: ends) at each place."""
        if back:
            return self.begins[self.parent[place] + 1] - 1 == place
        return self.begins[self.parent[place]] == place

    def reach(self, a: np.ndarray, b: np.ndarray, back: bool) -> np.ndarray | int:
        """How many symbols agree at two places with equal ones: the rest of the shorter block."""
        if not self.joins_blocks:
            return 1
        if back:
            return np.minimum(a - self.begins[self.parent[a]], b - self.begins[self.parent[b]]) + 1
        return np.minimum(self.begins[self.parent[a] + 1] - a, self.begins[self.parent[b] + 1] - b)


class Grammar:
    """Run-length grammar of a sequence of small numbers that begins and ends with unique ones."""

    def __init__(self, symbols: np.ndarray, longest: int):
        self.levels = [_Level(symbols.astype(np.int64), None)]
        self.unused = int(symbols.max(initial=0)) + 1
        # A round of pairs joins about a quarter of the places.
        for salt in range(int(2.5 * longest.bit_length()) + 1):
            symbols = self.levels[-1].symbols
            self._join(np.concatenate([[True], symbols[1:] != symbols[:-1]]), blocks=True)
            symbols = self.levels[-1].symbols
            side = mix(symbols.astype(np.uint64) + np.uint64(salt << 40)) & np.uint64(1)
            self._join(np.concatenate([[True], side[:-1] >= side[1:]]), blocks=False)

    def _join(self, begins: np.ndarray, blocks: bool) -> None:
        """Add a level where each symbol stands for what begins at a marked place."""
        if begins.all():
            return
        level = self.levels[-1]
        first = np.append(np.flatnonzero(begins), len(begins))
        sizes = np.diff(first)
        symbols = level.symbols[first[:-1]]
        joined = np.flatnonzero(sizes > 1)
        second = sizes[joined] if blocks else level.symbols[first[joined] + 1]
        kinds, which = np.unique((symbols[joined] << 32) | second, return_inverse=True)
        symbols[joined] = self.unused + which
        self.unused += len(kinds)
        level.joins_blocks, level.begins = blocks, first
        level.parent = np.repeat(np.arange(len(sizes)), sizes)
        self.levels.append(_Level(symbols, first))

    def agreement(self, left: np.ndarray, right: np.ndarray, back: bool = False) -> np.ndarray:
        """How many symbols agree from each pair of different places on, these included.

        ``back`` reads towards the beginning.
        """
        step = -1 if back else 1
        turned = []
        who, a, b = np.arange(len(left)), left.copy(), right.copy()
        # Up, as long as both places begin larger symbols that are equal.
        for level, above in zip(self.levels, self.levels[1:], strict=False):
            inside = np.flatnonzero(~(level.at_edge(a, back) & level.at_edge(b, back)))
            inside = inside[level.symbols[a[inside]] == level.symbols[b[inside]]]
            reach = step * level.reach(a[inside], b[inside], back)
            a[inside] += reach
            b[inside] += reach
            up = level.at_edge(a, back) & level.at_edge(b, back)
            up &= above.symbols[level.parent[a]] == above.symbols[level.parent[b]]
            turned.append((who[~up], a[~up], b[~up]))
            who, a, b = who[up], level.parent[a[up]], level.parent[b[up]]
        # Down, into the first symbols that differ.
        for level in reversed(self.levels):
            equal = np.arange(len(who))
            while len(equal):
                equal = equal[level.symbols[a[equal]] == level.symbols[b[equal]]]
                reach = step * (level.reach(a[equal], b[equal], back) if level.parent is not None else 1)
                a[equal] += reach
                b[equal] += reach
            if level.first is not None:
                a, b = (level.first[a + 1] - 1, level.first[b + 1] - 1) if back else (level.first[a], level.first[b])
                who, a, b = (np.concatenate(pair) for pair in zip((who, a, b), turned.pop(), strict=True))
        agreed = np.zeros(len(left), np.int64)
        agreed[who] = step * (a - left[who])
        return agreed


def grid_places(begins: np.ndarray, lengths: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places 0, p, 2p, ... of each text for every period p that fits it twice, in bounded portions.

    Yields the places, counted over all texts, and their periods; each place
    plus its period is in the text too.
    """
    text = np.repeat(np.arange(len(lengths)), lengths // 2)
    period = np.arange(len(text)) - np.repeat(np.cumsum(lengths // 2) - lengths // 2, lengths // 2) + 1
    count = (lengths[text] - 1) // period
    total = np.concatenate([[0], np.cumsum(count)])
    row = 0
    while row < len(text):
        end = max(row + 1, int(np.searchsorted(total, total[row] + PLACES_AT_ONCE, side="right")) - 1)
        counts, periods = count[row:end], period[row:end]
        multiple = np.arange(total[end] - total[row]) - np.repeat(total[row:end] - total[row], counts)
        spread = np.repeat(periods, counts)
        yield np.repeat(begins[text[row:end]], counts) + multiple * spread, spread
        row = end


def periodic_runs(words: np.ndarray, bounds: np.ndarray, least: int, repeats: int = 2) -> np.ndarray:
    """Every run of a block of texts, as rows of text, start, length and period.

    ``words`` are numbers that stand for the words, ``bounds`` says where each
    text begins. A run has at least ``least`` words and ``repeats`` periods, its
    smallest period, and can't be extended. Sorted by text, start and period.
    """
    lengths = np.diff(bounds)
    long_enough = np.flatnonzero(lengths >= max(least, 2))
    if not len(long_enough):
        return np.zeros((0, 4), np.int64)
    lengths = lengths[long_enough]
    # A run agrees with itself a period on over half its length or more, so before or
    # after its grid place over a quarter: a seed of so many words finds it.
    gap = max(1, (least + 3) // 4)
    begins = gap + np.cumsum(lengths + gap) - lengths - gap
    # Unique symbols around each text end all agreement there.
    symbols = np.arange(int(lengths.sum()) + gap * (len(lengths) + 1))
    inside = np.arange(int(lengths.sum())) + np.repeat(begins - np.cumsum(lengths) + lengths, lengths)
    source = np.arange(len(inside)) + np.repeat(bounds[long_enough] - np.cumsum(lengths) + lengths, lengths)
    symbols[inside] = len(symbols) + np.unique(words[source], return_inverse=True)[1]
    grammar = Grammar(symbols, int(lengths.max()))
    seeds = combine_runs(symbols.astype(np.uint64), gap)

    found = [np.zeros((3, 0), np.int64)]
    for place, period in grid_places(begins, lengths):
        likely = (seeds[place] == seeds[place + period]) | (seeds[place - gap] == seeds[place + period - gap])
        place, period = place[likely], period[likely]
        after = grammar.agreement(place, place + period)
        before = grammar.agreement(place - 1, place + period - 1, back=True)
        length = before + after + period
        whole = (length >= repeats * period) & (length >= least)
        rows = np.stack([(place - before)[whole], length[whole], period[whole]])
        found.append(np.unique(rows, axis=1))
    start, length, period = np.concatenate(found, axis=1)
    # The same stretch with a multiple of its smallest period is the same run.
    order = np.lexsort((period, length, start))
    start, length, period = start[order], length[order], period[order]
    fresh = np.ones(len(start), bool)
    fresh[1:] = (start[1:] != start[:-1]) | (length[1:] != length[:-1])
    start, length, period = start[fresh], length[fresh], period[fresh]
    text = np.searchsorted(begins, start, side="right") - 1
    runs = np.stack([long_enough[text], start - begins[text], length, period], axis=1)
    return runs[np.lexsort((runs[:, 3], runs[:, 1], runs[:, 0]))]


def repeated_words(runs: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Which words of a block stand in a run after its first period."""
    first = bounds[runs[:, 0]] + runs[:, 1]
    change = np.zeros(int(bounds[-1]) + 1, np.int64)
    np.add.at(change, first + runs[:, 3], 1)
    np.add.at(change, first + runs[:, 2], -1)
    return np.cumsum(change[:-1]) > 0


def join_words(data: np.ndarray, offsets: np.ndarray, bounds: np.ndarray, kept: np.ndarray) -> pa.Array:
    """Each text of a block as its ``kept`` words, joined by single spaces."""
    inside = WORDS[data] > 0
    edge = np.ones(len(data) + 1, bool)
    edge[1:-1] = inside[1:] != inside[:-1]
    edge[offsets] = True
    cuts = np.flatnonzero(edge)
    word = inside[cuts[:-1]]
    begin, end = cuts[:-1][word][kept], cuts[1:][word][kept]
    # White space follows each kept word that another one of its text follows.
    text = np.searchsorted(bounds, np.flatnonzero(kept), side="right")
    spaces = end[:-1][text[1:] == text[:-1]]
    change = np.zeros(len(data) + 1, np.int8)
    change[begin] += 1
    np.subtract.at(change, end, 1)
    taken = np.cumsum(change[:-1], dtype=np.int8) > 0
    taken[spaces] = True
    data = data.copy()
    data[spaces] = SPACE
    sizes = np.concatenate([[0], np.cumsum(taken)])[offsets]
    texts = pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, [None, pa.py_buffer(sizes), pa.py_buffer(data[taken])])
    return texts.cast(pa.string())


def collapse_repeats(docs: DataFrame, least: int = 12, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Find every run of repeated phrases and write each phrase once.

    Words are what stands between ASCII white space, compared exactly. A run has
    at least ``least`` words and two periods. Returns one row per input row: the
    id, ``runs`` (start, length and period in words, by start, then period) and
    ``collapsed``, the words that no run repeats, joined by single spaces.

    A null text is an empty one: no runs, and nothing is left. Rows that repeat
    an id, or have none, are answered one by one; other columns are ignored, and
    no rows give no rows. A very long text is worked on whole and takes memory
    of about 20 times its length.
    """

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_blocks(batch.column(1)):
                words, bounds = hash_tokens(data, offsets, fold=False)
                runs = periodic_runs(words, bounds, least)
                texts = join_words(data, offsets, bounds, ~repeated_words(runs, bounds))
                fields = [pa.array(column) for column in runs[:, 1:].T]
                ends = np.searchsorted(runs[:, 0], np.arange(len(offsets)))
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(fields, fields=list(RUN)))
                ids = batch.column(0).slice(first, len(texts))
                yield pa.RecordBatch.from_arrays([ids, lists, texts], ["doc_id", "runs", "collapsed"])

    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    return texts.mapInArrow(
        collapse, "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    )
