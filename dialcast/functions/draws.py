"""Deterministic pseudo-random draws.

A draw is a hash of (seed, row key, tag), so it does not depend on how the
data is partitioned or in which order tasks run, unlike ``F.rand(seed)``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SCALE = float(1 << 32)


def _hash32(seed: int, key: Column, tag: str) -> Column:
    text = F.concat_ws(":", F.lit(str(seed)), key.cast("string"), F.lit(tag))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")


def draw(seed: int, key, tag: str) -> Column:
    """Uniform double in [0, 1) for the given row key and tag."""
    key = F.col(key) if isinstance(key, str) else key
    return _hash32(seed, key, tag) / F.lit(_SCALE)


def draw_int(seed: int, key, tag: str, low: int, high: int) -> Column:
    """Uniform integer in [low, high] inclusive."""
    key = F.col(key) if isinstance(key, str) else key
    span = high - low + 1
    return (F.pmod(_hash32(seed, key, tag), F.lit(span)) + F.lit(low)).cast("long")
