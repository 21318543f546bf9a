import itertools
import random
import tracemalloc
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from dialcast.llm import packing
from dialcast.llm.token_cache import PieceCache, default_tokenizer, read_definition
from dialcast.llm.token_counts import count_tokens, frequent_pieces
from tests.llm.corpus import ODD_TEXTS, documents

TEXTS = ODD_TEXTS + [
    "Don't stop: it's 3.5% (approx.)!  é ́x <|startoftext|>b<|endoftext|>",
    "İstanbul ΟΔΟΣ ΣΑΣ. straße",
    "漢字 かな 🙂🙂 end",
    "L'ÉTÉ DON'T I'LL Ça Straße×2÷3 «ÞÝÿ» <b>1,234.50</b> ÀÖØßö'sé a\u0301b",
] + ["The quick fox. " * n for n in range(40)]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(default_tokenizer())


def test_counts_equal_whole_text_encoding(spark, library):
    rows = count_tokens(documents(spark, TEXTS), default_tokenizer(), limit=300).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        text = TEXTS[row.doc_id] or ""
        n = len(library.encode(text, add_special_tokens=False).ids)
        assert tuple(row)[1:] == (len(text.encode()), n, n > 300), text[:50]
    assert count_tokens(documents(spark, []), default_tokenizer()).collect() == []


def test_full_piece_cache_is_small_and_keeps_what_is_in_use():
    encoded = []
    cache = PieceCache(read_definition(default_tokenizer()), lambda ids: encoded.append(len(ids)) or ids)
    capacities = cache.capacity, cache.parts.capacity
    cache.capacity = cache.parts.capacity = 5_000
    tracemalloc.start()
    try:
        for n in range(40_000):
            assert len(cache[b"steady"]) and len(cache[b"Word%x." % n])
        held = tracemalloc.get_traced_memory()[0]
    finally:
        tracemalloc.stop()
    assert len(cache) + len(cache.older) <= 10_000
    assert len(encoded) == 40_001
    # A worker's two caches when both are full, at the size of these entries.
    assert held / 10_000 * max(capacities) * 2 < 300e6


def test_frequent_pieces_have_their_share(spark):
    texts = documents(spark, ["a b a a", None, "a b c", "a"]).select("text").coalesce(1)
    assert frequent_pieces(texts, 2) == [b"a"]
    assert frequent_pieces(texts, 4) == [b"a", b"b"]


@pytest.mark.parametrize("window", [64, 4096])
def test_packing_is_an_exact_round_trip(spark, library, window):
    docs = documents(spark, TEXTS).repartition(3, "doc_id")
    pieces = packing.pack_documents(docs, default_tokenizer(), end_id=2, window=window).collect()
    expected = [library.encode(text or "", add_special_tokens=False).ids + [2] for text in TEXTS]
    ids, sequences = defaultdict(list), defaultdict(list)
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        assert p.start == len(ids[p.doc_id]) and p.length > 0 and len(p.ids) == 4 * p.length
        ids[p.doc_id] += np.frombuffer(p.ids, "<u4").tolist()
        sequences[p.sequence_id].append((p.offset, p.length))
        assert p.doc_tokens == len(expected[p.doc_id])
    assert [ids[i] for i in range(len(TEXTS))] == expected
    padding = total = 0
    for parts in sequences.values():
        length = 0
        for offset, size in sorted(parts):
            assert offset == length
            length += size
        assert length <= window
        total += length
        padding += 0 if length & (length - 1) == 0 else window - length
    assert padding <= 0.1 * total


def test_cuts_have_the_least_cost():
    rng = random.Random(5)
    for _ in range(60):
        places = np.cumsum([rng.randrange(1, 7) for _ in range(9)])
        penalties = np.array([rng.choice([0, 1, 3]) for _ in range(9)])
        window = 12

        def cost(cuts, places=places, penalties=penalties):
            ends = [0, *places[list(cuts)].tolist()]
            sizes = [b - a for a, b in itertools.pairwise(ends)]
            return None if max(sizes) > window else sum(window - s for s in sizes) + int(penalties[list(cuts)].sum())

        every = [(*c, 8) for n in range(9) for c in itertools.combinations(range(8), n)]
        best = min(c for c in map(cost, every) if c is not None)
        chosen = packing.choose_cuts(places, penalties, window)
        assert cost(np.searchsorted(places, chosen).tolist()) == best


def test_remainders_need_no_padding():
    assert packing.unpadded_lengths(1234) == [1024, 128, 64, 16, 2]
    assert packing.unpadded_lengths(0) == []


def test_packing_no_rows(spark):
    assert packing.pack_documents(documents(spark, []), default_tokenizer(), end_id=2).collect() == []


def test_checksum_is_unsigned_crc32(spark):
    from dialcast.llm.queries import packed_pieces

    row = packed_pieces(documents(spark, [None])).first()
    assert row.ids_crc32 == zlib.crc32((2).to_bytes(4, "little")) and row.length == 1
