"""Vectorised tokenising and hashing of Arrow text columns.

Texts are cut into tokens by a byte class table and every token gets a 64-bit
hash, all with numpy over the column's own buffers: no Python object is made
per word. Work goes in segments of bounded size, so a very long text costs
memory for its tokens only, not for several copies of its bytes.

Two equal tokens always have equal hashes, on every machine and in every run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SEGMENT_BYTES = 1 << 20
BLOCK_BYTES = 4 << 20

_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1
_STEPS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xFF51AFD7ED558CCD)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def byte_classes(separators: bytes, symbols: bytes = b"") -> np.ndarray:
    """Class per byte: 0 separates tokens, runs of classes 1 and 2 are tokens."""
    classes = np.ones(256, np.uint8)
    classes[np.frombuffer(separators, np.uint8)] = 0
    if symbols:
        classes[np.frombuffer(symbols, np.uint8)] = 2
    return classes


WHITE_SPACE = b" \t\n\v\f\r"
_ALNUM = b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"
_SYMBOLS = bytes(b for b in range(128) if b not in _ALNUM and b not in WHITE_SPACE)

#: Tokens are what stands between ASCII white space.
WORDS = byte_classes(WHITE_SPACE)
#: Tokens are runs of ASCII letters and digits and of all non-ASCII bytes.
PLAIN_WORDS = byte_classes(WHITE_SPACE + _SYMBOLS)
#: As PLAIN_WORDS, and runs of other visible characters are tokens of their own.
WORDS_AND_SYMBOLS = byte_classes(WHITE_SPACE, _SYMBOLS)

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_STEPS[1]))
_FOLDED_VALUES = _BYTE_VALUES[_FOLD]
_powers: list[np.ndarray] = []


def fold_case(data: np.ndarray) -> np.ndarray:
    """Lower the bytes A-Z."""
    return _FOLD[data]


def _power_tables(length: int) -> list[np.ndarray]:
    """Powers of the odd hash base and of its inverse modulo 2**64."""
    if not _powers or len(_powers[0]) < length:
        tables = []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            table = np.full(max(length, SEGMENT_BYTES + 4096), base & _MASK, np.uint64)
            table[0] = 1
            tables.append(np.multiply.accumulate(table))
        _powers[:] = tables
    return _powers


def text_blocks(texts: pa.Array | pa.ChunkedArray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, bytes, offsets) for runs of rows of a few megabytes.

    A null text is an empty one. A text above the block size is a block alone.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, np.uint8) if buffer is not None and buffer.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + BLOCK_BYTES, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def _segments(data: np.ndarray, classes: np.ndarray) -> Iterator[tuple[int, int]]:
    """Cut bytes into runs of about SEGMENT_BYTES that end after a separator."""
    start = 0
    while start < len(data):
        end = min(start + SEGMENT_BYTES, len(data))
        while end < len(data) and classes[data[end - 1]]:
            gaps = np.flatnonzero(classes[data[end : end + 4096]] == 0)
            end = end + int(gaps[0]) + 1 if len(gaps) else min(end + 4096, len(data))
        yield start, end
        start = end


def hash_tokens(
    data: np.ndarray, offsets: np.ndarray, classes: np.ndarray = WORDS, fold: bool = True
) -> tuple[np.ndarray, np.ndarray]:
    """Hash every token of consecutive texts.

    Returns the token hashes in text order and, per text, where its tokens
    begin (one entry more than texts). ``fold`` lowers A-Z first.
    """
    values = _FOLDED_VALUES if fold else _BYTE_VALUES
    text_starts = offsets[:-1][np.diff(offsets) > 0]
    hashes, starts = [], []
    for begin, end in _segments(data, classes):
        part = data[begin:end]
        kinds = classes[part]
        edge = np.ones(len(part) + 1, bool)
        edge[1:-1] = kinds[1:] != kinds[:-1]
        inside = text_starts[np.searchsorted(text_starts, begin) : np.searchsorted(text_starts, end)]
        edge[inside - begin] = True
        cuts = np.flatnonzero(edge)
        token = kinds[cuts[:-1]] > 0
        first, after = cuts[:-1][token], cuts[1:][token]
        power, inverse = _power_tables(len(part))[:2]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(values[part] * power[: len(part)], out=sums[1:])
        hashes.append(mix((sums[after] - sums[first]) * inverse[first]))
        starts.append(first + begin)
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), offsets)


def combine_runs(tokens: np.ndarray, size: int) -> np.ndarray:
    """Hash the ``size`` tokens from each place on, also across texts."""
    combined = np.zeros(max(0, len(tokens) - size + 1), np.uint64)
    for step in range(size if len(combined) else 0):
        combined += tokens[step : len(tokens) - size + 1 + step] * np.uint64(_STEPS[step % 5] + 2 * (step // 5))
    return mix(combined)


def hash_windows(tokens: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash every run of ``size`` consecutive tokens inside each text.

    Returns the window hashes and the row of each. A text with fewer tokens,
    but at least one, has its whole sequence as its one window.
    """
    counts = np.diff(bounds)
    short = np.flatnonzero((counts > 0) & (counts < size))
    rows = np.repeat(np.arange(len(counts)), counts)
    windows = combine_runs(tokens, size)
    whole = rows[: len(windows)] == rows[len(tokens) - len(windows) :]
    windows, owners = windows[whole], rows[: len(windows)][whole]
    if len(short):
        extra = []
        for row in short:
            value = int(counts[row])
            for step, token in enumerate(tokens[bounds[row] : bounds[row + 1]].tolist()):
                value = (value + token * _STEPS[step % 5]) & _MASK
            extra.append(value)
        windows = np.concatenate([windows, mix(np.array(extra, np.uint64))])
        owners = np.concatenate([owners, short])
    return windows, owners


def distinct_per_row(values: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Drop repeated values within each row; sorted by row, then value."""
    order = np.lexsort((values, rows))
    values, rows = values[order], rows[order]
    fresh = np.ones(len(values), bool)
    fresh[1:] = (values[1:] != values[:-1]) | (rows[1:] != rows[:-1])
    return values[fresh], rows[fresh]
