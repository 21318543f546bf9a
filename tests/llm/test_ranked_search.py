import math
import random
import re
from collections import Counter

import pytest

from dialcast.llm import ranked_search
from dialcast.llm.ranked_search import search_index, write_index
from dialcast.session import scratch_dir
from tests.llm.corpus import ODD_TEXTS, documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def terms(text):
    return Counter(TERM.findall((text or "").translate(LOWER)))


def plain_ranking(texts, items, best):
    """Every document scored for every item."""
    counts = {i: terms(text) for i, text in enumerate(texts)}
    documents_held = sum(1 for c in counts.values() if c)
    occurrences = sum(c.total() for c in counts.values())
    held = Counter(term for c in counts.values() for term in c)
    rows = []
    for item, text in items:
        scores = []
        for i, found in counts.items():
            damping = 75 + 25 * found.total() * documents_held // max(occurrences, 1)
            score = sum(
                times
                * math.floor(1000 * math.log((2 * documents_held + 2) / (2 * held[term] + 1)))
                * (10**9 * found[term] // (1000 * found[term] + 12 * damping))
                for term, times in terms(text).items()
                if term in found
            )
            if score > 0:
                scores.append((-score, i))
        rows += [(item, rank + 1, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:best])]
    return sorted(rows)


def items_of(spark, rows):
    """Items with extra columns named as the index's own."""
    return spark.createDataFrame([(*row, "x", 1) for row in rows], "item_id long, text string, terms string, score int")


@pytest.mark.parametrize("queries_at_once", [1024, 3])
def test_rankings_equal_scoring_everything(spark, monkeypatch, queries_at_once):
    monkeypatch.setattr(ranked_search, "QUERIES_AT_ONCE", queries_at_once)
    rng = random.Random(2)
    words = [f"w{int(rng.paretovariate(0.6)) % 3000}" for _ in range(4000)]
    texts = ODD_TEXTS + [" ".join(rng.choices(words, k=rng.choice([1, 5, 40, 300]))) for _ in range(500)] + ["tie w1"] * 30
    items = [(i, ", ".join(rng.choices(words, k=rng.choice([1, 3, 30])))) for i in range(10)]
    items += [(10, None), (11, "?!"), (12, "nowhere"), (13, "TIE tie"), (14, "word1 a É one naïve")]
    path = scratch_dir(spark, "test-search")
    write_index(documents(spark, texts[:200]).repartition(3), path)
    write_index(documents(spark, texts[200:], range(200, len(texts))), path)
    result = sorted(map(tuple, search_index(spark, path, items_of(spark, items), best=7).collect()))
    assert result == plain_ranking(texts, items, 7)


def test_missing_and_repeated_ids_and_empty_tables(spark):
    path, empty = scratch_dir(spark, "test-search"), scratch_dir(spark, "test-search")
    write_index(documents(spark, ["a b", "a b", "a b", "c"], [None, 5, 5, 6]), path)
    items = items_of(spark, [(1, "a"), (1, "a"), (1, "c"), (None, "b"), (None, None)])
    rows = search_index(spark, path, items).collect()
    assert sorted((str(r.item_id), r["rank"], str(r.doc_id)) for r in rows) == [
        ("1", 1, "6"),
        ("1", 2, "5"),
        ("1", 3, "5"),
        ("1", 4, "None"),
        ("None", 1, "5"),
        ("None", 2, "5"),
        ("None", 3, "None"),
    ]
    assert search_index(spark, path, items_of(spark, [])).collect() == []
    write_index(documents(spark, []), empty)
    assert search_index(spark, empty, items).collect() == []
