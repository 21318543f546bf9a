"""Column expressions shared by the operators. All are native Spark
expressions, so they stay inside whole-stage code generation."""

from dialcast.functions.values import (
    customer_number,
    duration_bucket,
    is_valid_language,
    is_valid_outcome,
    parse_amount,
    parse_call_time,
    parse_retry_flag,
    pct_half_up,
    to_local,
)
from dialcast.functions.draws import draw, draw_int
from dialcast.functions.masking import keyed_token

__all__ = [
    "customer_number",
    "draw",
    "draw_int",
    "duration_bucket",
    "is_valid_language",
    "is_valid_outcome",
    "keyed_token",
    "parse_amount",
    "parse_call_time",
    "parse_retry_flag",
    "pct_half_up",
    "to_local",
]
