"""Toxicity of texts by a linear model over character n-grams.

A feature is whether a run of five bytes occurs in the text, in lower case and
with the text's edges as blanks. Its value is the naive Bayes log-count ratio:
how much more often toxic texts hold it than others. A logistic regression
over these values decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from dialcast.llm.labelled import EXAMPLES, score_texts, train_weights
from dialcast.llm.linear import FollowTheRegularisedLeader, sigmoid
from dialcast.llm.tokens import SEGMENT_BYTES, fold_case, text_blocks

FEATURES = 1 << 20
GRAM = 5
#: Features in fewer texts, or with a smaller ratio, say nothing reliable.
MIN_TEXTS = 3
MIN_RATIO = 1.0


def _hashed_grams(data: np.ndarray) -> np.ndarray:
    values = data.astype(np.uint32) + np.uint32(1)
    hashed = np.zeros(max(0, len(values) - GRAM + 1), np.uint32)
    for step in range(GRAM):
        hashed *= np.uint32(0x01000193)
        hashed += values[step : step + len(hashed)]
    hashed ^= hashed >> np.uint32(15)
    hashed *= np.uint32(0x85EBCA6B)
    hashed ^= hashed >> np.uint32(13)
    return hashed % np.uint32(FEATURES)


def _text_features(texts: pa.Array) -> Iterator[np.ndarray]:
    """The distinct features of each text. Long texts are read in segments."""
    last_seen = np.zeros(FEATURES, np.int64)
    for _, data, offsets in text_blocks(texts):
        blank = np.full(len(data) + len(offsets), 32, np.uint8)
        starts = offsets + np.arange(len(offsets))
        keep = np.ones(len(blank), bool)
        keep[starts] = False
        blank[keep] = fold_case(data)
        for start, end in zip(starts[:-1].tolist(), starts[1:].tolist(), strict=True):
            parts = []
            for begin in range(start, end + 1, SEGMENT_BYTES):
                grams = _hashed_grams(blank[begin : min(begin + SEGMENT_BYTES + GRAM - 1, end + 1)])
                places = np.arange(len(grams))
                last_seen[grams] = places
                parts.append(grams[last_seen[grams] == places])
            yield parts[0] if len(parts) == 1 else np.unique(np.concatenate(parts))


def _fit(columns: list[pa.Array], labels: np.ndarray) -> np.ndarray:
    examples = [features for column in columns for features in _text_features(column)]
    held = np.zeros((2, FEATURES))
    for features, label in zip(examples, labels.tolist(), strict=True):
        held[label, features] += 1
    clean, toxic = held
    ratios = np.log((toxic + 1) / (labels.sum() + 2)) - np.log((clean + 1) / (len(labels) - labels.sum() + 2))
    ratios[(toxic + clean < MIN_TEXTS) | (np.abs(ratios) < MIN_RATIO)] = 0.0
    examples = [features[ratios[features] != 0] for features in examples]
    model = FollowTheRegularisedLeader(FEATURES, alpha=0.1, l1=2.0)
    for _ in range(-(-EXAMPLES // len(examples)) if examples else 0):
        for features, label in zip(examples, labels.tolist(), strict=True):
            model.learn(features, ratios[features], label)
    weights = model.weights()
    weights[:-1] *= ratios
    return weights


def _score(texts: pa.Array, weights: np.ndarray) -> np.ndarray:
    margins = np.fromiter((weights[features].sum() for features in _text_features(texts)), np.float64, len(texts))
    return sigmoid(margins + weights[-1])


def score_toxicity(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Score every text, learning from ``labels`` (doc_id, toxic).

    Needs columns ``doc_id`` and ``text``. Returns one row per document:
    doc_id, ``held_out``, ``score`` (0 to 1, higher is more toxic) and
    ``predicted`` (1 from ``threshold`` on). Null and empty texts get the score
    of a text without telling features; without usable labels every score is a
    half. Rows with equal ids are scored one by one. No rows give no rows.
    """
    return score_texts(docs, train_weights(docs, labels, "toxic", _fit), _score, threshold)
