import random

import numpy as np
import pyarrow as pa

from dialcast.llm import tokens
from tests.llm.corpus import ODD_TEXTS


def hashed(texts, classes=tokens.WORDS, fold=True):
    """Token hashes per text."""
    out = []
    for _, data, offsets in tokens.text_blocks(pa.array(texts, pa.string())):
        hashes, bounds = tokens.hash_tokens(data, offsets, classes, fold)
        out += [hashes[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    return out


def test_hashes_agree_exactly_where_tokens_do(monkeypatch):
    rng = random.Random(1)
    texts = ODD_TEXTS + ["".join(rng.choice("abAB \t\né") for _ in range(rng.randrange(80))) for _ in range(300)]
    expected = [(text or "").encode().lower().split() for text in texts]
    for segment in (1 << 20, 64):
        monkeypatch.setattr(tokens, "SEGMENT_BYTES", segment)
        monkeypatch.setattr(tokens, "BLOCK_BYTES", segment * 4)
        found = hashed(texts)
        assert [len(x) for x in found] == [len(x) for x in expected]
        seen = {}
        for words, hashes in zip(expected, found, strict=True):
            for word, value in zip(words, hashes, strict=True):
                assert seen.setdefault(word, value) == value
        assert len(set(seen.values())) == len(seen)


def test_symbols_can_be_tokens_of_their_own():
    apart, together = hashed(["the*** end", "the *** end"], tokens.WORDS_AND_SYMBOLS)
    assert apart == together and len(apart) == 3
    plain, marked = hashed(["a b", "(a)-b!"], tokens.PLAIN_WORDS)
    assert plain == marked


def test_windows_stay_inside_texts_and_short_texts_have_one():
    rows = [list(range(7)), [], [3], [0, 1, 2, 3, 4], [5, 6]]
    values = np.array([v for row in rows for v in row], np.uint64)
    bounds = np.cumsum([0, *map(len, rows)])
    windows, owners = tokens.hash_windows(values, bounds, 5)
    assert np.bincount(owners, minlength=5).tolist() == [3, 0, 1, 1, 1]
    by_row = [set(windows[owners == i].tolist()) for i in range(5)]
    assert by_row[3] <= by_row[0] and not by_row[2] & by_row[4]
