"""Keyed tokens in place of texts that must not be shown."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK = 64


def keyed_token(text: Column, secret: bytes) -> Column:
    """HMAC-SHA-256 of a text, in hexadecimal digits.

    Equal texts have equal tokens under one secret. Without the secret a token
    can't be traced to its text, not even by trying all texts.
    """
    if not secret:
        raise ValueError("an empty secret protects nothing")
    key = (secret if len(secret) <= BLOCK else hashlib.sha256(secret).digest()).ljust(BLOCK, b"\0")
    inner, outer = (F.lit(bytearray(byte ^ pad for byte in key)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, text.cast("binary")), 256))), 256)
