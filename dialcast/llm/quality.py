"""Quality of texts by a linear model over hashed word n-grams.

Features are single tokens and pairs of neighbours, where runs of symbols are
tokens too and a word that repeats the one before it counts as a repeat
whatever the word. Weights are learned with follow-the-regularised-leader
updates; a score is a sparse dot product of weights and feature shares.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from dialcast.llm.labelled import EXAMPLES, keep_texts, score_texts, train_weights
from dialcast.llm.linear import FollowTheRegularisedLeader, sigmoid
from dialcast.llm.tokens import WORDS_AND_SYMBOLS, hash_tokens, hash_windows, text_blocks

FEATURES = 1 << 20
_REPEAT = np.uint64(0x5265706561740001)
#: A feature's value is its share of the text's features times this.
_SCALE = 8.0


def _features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of consecutive texts, and the row of each."""
    tokens, bounds = hash_tokens(data, offsets, WORDS_AND_SYMBOLS, fold=False)
    rows = np.repeat(np.arange(len(offsets) - 1), np.diff(bounds))
    repeats = np.zeros(len(tokens), bool)
    repeats[1:] = (tokens[1:] == tokens[:-1]) & (rows[1:] == rows[:-1])
    tokens = np.where(repeats, _REPEAT, tokens)
    pairs, pair_rows = hash_windows(tokens, bounds, 2)
    hashed = np.concatenate([tokens, pairs]) % np.uint64(FEATURES)
    return hashed.astype(np.int64), np.concatenate([rows, pair_rows])


def _fit(columns: list[pa.Array], labels: np.ndarray) -> np.ndarray:
    examples = []
    for column in columns:
        for _, data, offsets in text_blocks(column):
            features, rows = _features(data, offsets)
            order = np.argsort(rows, kind="stable")
            features, cuts = features[order], np.searchsorted(rows[order], np.arange(len(offsets)))
            for start, end in zip(cuts[:-1], cuts[1:], strict=True):
                distinct, counts = np.unique(features[start:end], return_counts=True)
                values = _SCALE * counts / max(1, end - start)
                examples.append((distinct.astype(np.int32), values.astype(np.float32)))
    model = FollowTheRegularisedLeader(FEATURES)
    for _ in range(-(-EXAMPLES // len(examples)) if examples else 0):
        for (features, values), label in zip(examples, labels.tolist(), strict=True):
            model.learn(features, values, label)
    return model.weights()


def _score(texts: pa.Array, weights: np.ndarray) -> np.ndarray:
    margins = np.full(len(texts), float(weights[-1]))
    for first, data, offsets in text_blocks(texts):
        features, rows = _features(data, offsets)
        count = len(offsets) - 1
        sums = np.bincount(rows, weights[features], count) * _SCALE
        margins[first : first + count] += sums / np.maximum(1, np.bincount(rows, minlength=count))
    return sigmoid(margins)


#: Texts that score less are rejected.
THRESHOLD = 0.3


def score_quality(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Score every text, learning from ``labels`` (doc_id, quality).

    Needs columns ``doc_id`` and ``text``. Returns one row per document:
    doc_id, ``held_out``, ``score`` (0 to 1, higher is better) and
    ``predicted`` (1 from ``threshold`` on). Null, empty and blank texts get the
    score of a text without features; without usable labels every score is a
    half. Rows with equal ids are scored one by one. No rows give no rows.
    """
    return score_texts(docs, train_weights(docs, labels, "quality", _fit), _score, threshold)


def keep_good(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The documents that ``score_quality`` predicts to be good, with all their columns."""
    return keep_texts(docs, train_weights(docs, labels, "quality", _fit), _score, threshold)
