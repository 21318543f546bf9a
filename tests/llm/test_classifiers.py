"""Held-out accuracy on small labelled texts that are made up for the tests."""

import random
import zlib

import pytest

from dialcast.llm.quality import score_quality
from dialcast.llm.toxicity import score_toxicity
from tests.llm.corpus import ODD_TEXTS, documents


def invented(count, seed=3):
    """Texts of random syllables; a third are noisy, a third of all hold an insult."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice(["ta", "ri", "mo", "ne", "lu", "so"]) for _ in range(rng.randrange(1, 5)))
    texts, quality, toxic = [], [], []
    for i in range(count):
        words = [word() for _ in range(rng.randrange(20, 200))]
        noisy, rude = i % 3 == 0, rng.random() < 0.33
        if noisy:
            words = [w + "###" for w in words] if i % 2 else [w for w in words for _ in range(6)]
        if rude:
            words.insert(rng.randrange(len(words)), "grumblefrotz")
        texts.append(" ".join(words))
        quality.append(int(not noisy))
        toxic.append(int(rude))
    return texts, quality, toxic


@pytest.mark.parametrize(("score", "column", "threshold"), [(score_quality, "quality", 0.3), (score_toxicity, "toxic", 0.5)])
def test_held_out_accuracy_and_odd_rows(spark, score, column, threshold):
    texts, quality, toxic = invented(600)
    truth = quality if column == "quality" else toxic
    labels = spark.createDataFrame([(i, truth[i]) for i in range(600)] + [(None, 1), (3, None)], f"doc_id long, {column} int")
    docs = documents(spark, texts + ODD_TEXTS)
    rows = {r.doc_id: r for r in score(docs, labels).collect()}
    assert len(rows) == len(texts) + len(ODD_TEXTS)
    for i, row in rows.items():
        assert row.held_out == (zlib.crc32(str(i).encode()) % 5 == 0)
        assert 0 <= row.score <= 1 and row.predicted == int(row.score >= threshold)
    unseen = [i for i in range(600) if rows[i].held_out]
    assert sum(rows[i].predicted == truth[i] for i in unseen) >= 0.97 * len(unseen)
    # A null and an empty text are the same text.
    assert rows[600].score == rows[601].score


@pytest.mark.parametrize(("score", "column"), [(score_quality, "quality"), (score_toxicity, "toxic")])
def test_held_out_labels_are_never_learned_from(spark, score, column):
    texts, quality, _ = invented(40)
    docs = documents(spark, texts)
    fold = [zlib.crc32(str(i).encode()) % 5 == 0 for i in range(40)]
    tables = [
        spark.createDataFrame([(i, quality[i] ^ (flip and fold[i])) for i in range(40)], f"doc_id long, {column} int")
        for flip in (False, True)
    ]
    first, second = ([r.score for r in score(docs, table).orderBy("doc_id").collect()] for table in tables)
    assert first == second


@pytest.mark.parametrize(("score", "column"), [(score_quality, "quality"), (score_toxicity, "toxic")])
def test_without_labels_or_documents(spark, score, column):
    none = spark.createDataFrame([], f"doc_id long, {column} int")
    assert {r.score for r in score(documents(spark, ["a b", None]), none).collect()} == {0.5}
    assert score(documents(spark, []), none).collect() == []
