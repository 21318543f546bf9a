import random
import re

import numpy as np

from dialcast.llm.queries import summarise_repeats
from dialcast.llm.repetition import collapse_repeats, periodic_runs
from tests.llm.corpus import ODD_TEXTS, documents


def plain_runs(words, least):
    """Every run as (start, length, period), by trying each period at each place."""
    shortest = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(least, 2 * period):
                shortest.setdefault((start, length), period)
            start = end + 1
    return sorted(((start, length, period) for (start, length), period in shortest.items()), key=lambda r: (r[0], r[2]))


def random_words(rng):
    words = [rng.randrange(rng.choice([1, 2, 3, 5, 30])) for _ in range(rng.choice([0, 1, 5, 12, 13, 40, 150]))]
    if len(words) > 5 and rng.random() < 0.5:
        start, period = rng.randrange(len(words)), rng.randint(1, len(words) // 2)
        words = [words[i] if i < start else words[min(len(words) - 1, start + (i - start) % period)] for i in range(len(words))]
    return words


def test_runs_equal_a_plain_search():
    rng = random.Random(4)
    for least in [2, 5, 6, 12] * 15:
        texts = [random_words(rng) for _ in range(rng.randint(1, 12))]
        bounds = np.concatenate([[0], np.cumsum([len(t) for t in texts])]).astype(np.int64)
        runs = periodic_runs(np.array([w for t in texts for w in t], np.uint64), bounds, least)
        expected = [(i, *run) for i, text in enumerate(texts) for run in plain_runs(text, least)]
        assert [tuple(run) for run in runs.tolist()] == expected


def test_collapsed_texts_of_odd_rows(spark):
    rng = random.Random(5)
    texts = ODD_TEXTS + [
        "go on \t" * 9,
        "la " * 30 + "\n end",
        "é ü " * 7 + "x",
        *(" ".join(f"w{w}" for w in random_words(rng)) for _ in range(60)),
    ]
    rows = {row.doc_id: row for row in collapse_repeats(documents(spark, texts)).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        if len(words) > 10_000:  # 997 words in turn, 60,000 in all
            assert [tuple(r) for r in rows[i].runs] == [(0, 60_000, 997)] and rows[i].collapsed == " ".join(words[:997])
            continue
        runs = plain_runs(words, 12)
        repeated = {place for start, length, period in runs for place in range(start + period, start + length)}
        assert [tuple(r) for r in rows[i].runs] == runs
        assert rows[i].collapsed == " ".join(w for place, w in enumerate(words) if place not in repeated)


def test_repeated_and_missing_ids_and_no_rows(spark):
    docs = documents(spark, ["a b " * 8, "a b " * 8, "x"], [3, 3, None])
    rows = summarise_repeats(docs).collect()
    assert sorted((str(r.doc_id), r.n_runs, r.length, r.period, r.exponent_milli) for r in rows) == [
        ("3", 1, 16, 2, 8000),
        ("3", 1, 16, 2, 8000),
        ("None", 0, None, None, None),
    ]
    assert summarise_repeats(documents(spark, [])).collect() == []
