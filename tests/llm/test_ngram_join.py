import itertools
import random
import tracemalloc

import numpy as np
import pytest

from dialcast.llm import ngram_join
from dialcast.llm.components import connected_components
from dialcast.llm.ngram_join import join_similar, near, sketches, spanning_links
from tests.llm.corpus import ODD_TEXTS, documents


def roots(pairs, nodes):
    """Smallest connected node of each, by union-find."""
    parent = {n: n for n in nodes}

    def find(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in pairs:
        a, b = sorted((find(a), find(b)))
        parent[b] = a
    return {n: find(n) for n in nodes}


def similar(a, b):
    return bool(a) and bool(b) and 100 * len(a & b) >= 75 * len(a | b)


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"e{rng.randrange(10**6)}"
    return " ".join(words)


def test_components_match_union_find(spark):
    rng = random.Random(4)
    pairs = [(rng.randrange(80), rng.randrange(80)) for _ in range(60)] + [(100 + i, 101 + i) for i in range(30)]
    linked = {n for a, b in pairs if a != b for n in (a, b)}
    found = connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()
    expected = {n: root for n, root in roots(pairs, range(200)).items() if n in linked and n != root}
    assert dict(map(tuple, found)) == expected
    assert connected_components(spark.createDataFrame([], "a long, b long")).collect() == []


def test_blocked_product_finds_what_pairs_connect(monkeypatch):
    monkeypatch.setattr(ngram_join, "_COLUMNS", 8)
    rng = random.Random(9)
    for _ in range(60):
        sets = [set(rng.sample(range(30), rng.randrange(1, 12))) for _ in range(8)]
        sets += [s ^ {rng.randrange(30)} or {1} for s in sets]
        pairs = [(i, j) for i, j in itertools.combinations(range(16), 2) if similar(sets[i], sets[j])]
        found = spanning_links([np.array(sorted(s), np.uint64) for s in sets], 75)
        assert roots(found, range(16)) == roots(pairs, range(16))


def test_common_ngrams_are_counted_over_all_tasks(spark):
    docs = documents(spark, ["a b c d e"] * 7 + ["f g h i j", None, ""]).repartition(4)
    counters = ngram_join._count_grams(docs)
    assert len(counters) == ngram_join._COUNTERS
    assert sorted(counters[counters > 0].tolist()) == [1, 7]
    assert not ngram_join._count_grams(documents(spark, [])).any()


@pytest.mark.parametrize("percent", [30, 75])
def test_sketches_keep_every_similar_pair_and_drop_quoting_texts(percent):
    rng = np.random.default_rng(5)
    sets = []
    for size in [1, 3, 20, 60, 64, 65, 120, 130, 500, 1000]:
        base = rng.integers(0, 2**63, size, np.uint64)
        sets += [base, base[: max(1, size * 4 // 5)], np.append(base, rng.integers(0, 2**63, size // 3, np.uint64))]
    quoted = rng.integers(0, 2**63, 80, np.uint64)
    quoting = [np.append(quoted, rng.integers(0, 2**63, 720, np.uint64)) for _ in range(300)]
    sets += quoting
    n = np.array([len(s) for s in sets])
    kept = near(n, sketches(np.concatenate(sets), np.append(0, np.cumsum(n))), percent)
    plain = [set(s.tolist()) for s in sets]
    for i, j in itertools.combinations(range(len(sets)), 2):
        if 100 * len(plain[i] & plain[j]) >= percent * len(plain[i] | plain[j]):
            assert kept[i] and kept[j]
    if percent == 75:
        assert not kept[-len(quoting) :].any()


def test_a_full_block_needs_little_memory():
    # 3,000 sets that share half of their values: none is similar to another.
    common = np.arange(60, dtype=np.uint64)
    sets = [np.append(common, np.arange(100 + 15 * i, 115 + 15 * i, dtype=np.uint64)) for i in range(3000)]
    tracemalloc.start()
    try:
        assert spanning_links(sets, 75) == []
        assert tracemalloc.get_traced_memory()[1] < 150_000_000
    finally:
        tracemalloc.stop()


@pytest.mark.parametrize("block", [2000, 3])
def test_components_match_all_pairs(spark, block, monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK_DOCUMENTS", block)
    rng = random.Random(6)
    texts = list(ODD_TEXTS)
    for _ in range(12):
        base = [f"w{rng.randrange(5000)}" for _ in range(rng.choice([3, 6, 9, 40, 120]))]
        texts += [edited(rng, base, rng.randrange(0, 1 + len(base) // 12)) for _ in range(8)]
    passage = " ".join(f"p{i}" for i in range(30))
    texts += [f"{passage} {edited(rng, 'a b c d e f g h'.split(), 8)}" for _ in range(20)]
    sets = [shingles(t) for t in texts]
    pairs = [(i, j) for i, j in itertools.combinations(range(len(texts)), 2) if similar(sets[i], sets[j])]
    expected = roots(pairs, range(len(texts)))
    rows = join_similar(documents(spark, texts).repartition(3)).collect()
    assert {r.doc_id: r.n_shingles for r in rows} == {i: len(s) for i, s in enumerate(sets)}
    assert {r.doc_id: r.component_id for r in rows} == expected


@pytest.mark.parametrize("block", [2000, 3])
def test_texts_of_different_length_match_all_pairs(spark, block, monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK_DOCUMENTS", block)
    rng = random.Random(8)
    texts = []
    for size in [*range(5, 40), *range(40, 200, 8)]:
        words = [f"v{rng.randrange(10**6)}" for _ in range(size)]
        more = [f"v{rng.randrange(10**6)}" for _ in range(rng.randrange(1, 3 + size // 4))]
        texts += [" ".join(words), " ".join(words + more)]
        if size % 3 == 0:
            texts.append(" ".join(words[rng.randrange(1, 2 + size // 6) :]))
    sets = [shingles(t) for t in texts]
    pairs = [(i, j) for i, j in itertools.combinations(range(len(texts)), 2) if similar(sets[i], sets[j])]
    assert len(pairs) > 30
    rows = join_similar(documents(spark, texts).repartition(3)).collect()
    assert {r.doc_id: r.component_id for r in rows} == roots(pairs, range(len(texts)))


def test_no_rows_and_null_ids(spark):
    assert join_similar(documents(spark, [])).collect() == []
    rows = join_similar(documents(spark, ["a b", "a b", "c"], [None, 4, None])).collect()
    assert sorted(str(r.component_id) for r in rows) == ["4", "4", "None"]
