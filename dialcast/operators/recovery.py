"""Repair of records that were rejected only for the way a value is written."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialcast.schema import VALID_LANGUAGES, VALID_OUTCOMES

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# A call time with T or a blank in the middle, and perhaps a fraction and a Z behind it.
LOOSE_TIME = r"^([0-9]+-[0-9]+-[0-9]+)[Tt ]([0-9]+:[0-9]+:[0-9]+)(?:\.[0-9]+)?Z?\z"


def _repaired_word(field: str, allowed: tuple[str, ...]) -> Column:
    """The allowed value that a text equals but for surrounding blanks and ASCII case, or the text."""
    plain = F.translate(F.trim(F.col(field)), CAPITALS, CAPITALS.lower())
    return F.coalesce(*[F.when(plain == value.lower(), F.lit(value)) for value in allowed], F.col(field))


def repair_records(records: DataFrame) -> DataFrame:
    """The records with outcome, language and times in their strict form where the
    value is clear; all else stays as it is."""
    return records.withColumns(
        {
            "call_outcome": _repaired_word("call_outcome", VALID_OUTCOMES),
            "language": _repaired_word("language", VALID_LANGUAGES),
            "start_time": F.regexp_replace("start_time", LOOSE_TIME, "$1T$2"),
            "end_time": F.regexp_replace("end_time", LOOSE_TIME, "$1T$2"),
        }
    )
