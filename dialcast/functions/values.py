"""Parsing and derivation expressions for call record fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dialcast.schema import LONG_ABOVE, SHORT_BELOW, VALID_LANGUAGES, VALID_OUTCOMES

# year-month-dayThh:mm:ss with a four-digit year (not 0000) and one or two
# ASCII digits for every other part; T or t separates date and time; nothing
# else (no zone, fraction, blank or padding).
CALL_TIME_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}[Tt][0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}\z"

# A decimal number: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent; surrounding blanks are allowed.
AMOUNT_PATTERN = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"

# Ten digits that are not all 0, with or without the country code.
PHONE_PATTERN = r"^(?:\+91)?(?!0{10})([0-9]{10})\z"

# Retry flag spellings, compared after trimming and lower-casing.
RETRY_TRUE = ("true", "t", "yes", "y", "1")
RETRY_FALSE = ("false", "f", "no", "n", "0")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_call_time(c) -> Column:
    """Strictly parse a call time text into ``timestamp_ntz``; null when invalid.

    The text must match CALL_TIME_PATTERN; Spark's zone-free cast then checks
    that it names a real calendar time (month 1-12, a day that exists in its
    month, hours 0-23, minutes and seconds 0-59). The pattern runs first, so
    the cast never sees fractions, offsets or plain dates, which it would
    otherwise accept.
    """
    text = _col(c)
    return F.when(text.rlike(CALL_TIME_PATTERN), F.upper(text).try_cast("timestamp_ntz"))


def parse_amount(c) -> Column:
    """Amount text as a double; null for null, empty, NaN or non-numeric text."""
    text = _col(c)
    stripped = F.regexp_replace(text, r"^\s+|\s+\z", "")
    return F.when(text.rlike(AMOUNT_PATTERN), stripped.try_cast("double"))


def parse_retry_flag(c) -> Column:
    """Retry flag text as a boolean; null for unknown spellings."""
    word = F.lower(F.regexp_replace(_col(c), r"^\s+|\s+\z", ""))
    return F.when(word.isin(*RETRY_TRUE), F.lit(True)).when(word.isin(*RETRY_FALSE), F.lit(False))


def customer_number(c) -> Column:
    """The ten digits of a phone text, however blanks and +91 are written; null for any other text."""
    return F.nullif(F.regexp_extract(F.translate(_col(c), " ", ""), PHONE_PATTERN, 1), F.lit(""))


def is_valid_outcome(c) -> Column:
    return _col(c).isin(*VALID_OUTCOMES)


def is_valid_language(c) -> Column:
    return _col(c).isin(*VALID_LANGUAGES)


def to_local(ts, zone: str) -> Column:
    """Read a zoneless UTC timestamp and express it as local time in ``zone``.

    ``convert_timezone`` is independent of the session time zone, so the
    result is the same whatever zone the session runs in.
    """
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), _col(ts))


def duration_bucket(seconds) -> Column:
    d = _col(seconds)
    return (
        F.when(d < SHORT_BELOW, F.lit("short"))
        .when(d <= LONG_ABOVE, F.lit("medium"))
        .otherwise(F.lit("long"))
    )


def pct_half_up(part: str, whole: str) -> Column:
    """100 * part / whole rounded half up to 2 decimals, as a double.

    Computed in exact integer arithmetic, floor((20000 * part + whole) /
    (2 * whole)) / 100, so the rounding never depends on binary ties.
    """
    return F.expr(f"CAST((`{part}` * 20000 + `{whole}`) DIV (`{whole}` * 2) AS DOUBLE) / 100")
