"""Order-dependent validation of raw call records.

Each record gets one verdict: accepted (reason null) or the first rule it
fails, checked in the order missing_field -> duplicate -> bad_type.
``duplicate`` means an *earlier accepted* record carried the same call_id,
so a rejected record never blocks a later one.

The sequential rule is evaluated without a sequential scan: an id enters the
accepted set exactly at its first record that is neither missing nor bad.
So with ``first_ok = min(order) over valid records of the id``:

    missing_field  if a required field is null
    duplicate      elif the id was seeded, or order > first_ok
    bad_type       elif a time or enum value is invalid
    accepted       otherwise

``first_ok`` is a grouped ``min`` with map-side partial aggregation, so an id
that holds a large share of all rows is combined before the shuffle instead
of landing whole in one task. The accepted records themselves come from
``min(struct(order, fields...))`` per id: raw is read once and a hot id is
also collapsed map-side, before the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialcast.functions import is_valid_language, is_valid_outcome, parse_call_time
from dialcast.schema import (
    BAD_TYPE,
    DUPLICATE,
    MISSING_FIELD,
    RECORD_FIELDS,
    REQUIRED_FIELDS,
    UNKNOWN_ID,
)

ORDER = "_order"
MISSING = "_missing"
BAD = "_bad"


def missing_expr() -> Column:
    """True when any required field is null (empty text counts as present)."""
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in REQUIRED_FIELDS])


def bad_expr() -> Column:
    """True when a time is not a strict calendar time or an enum is unknown."""
    return (
        parse_call_time("start_time").isNull()
        | parse_call_time("end_time").isNull()
        | ~is_valid_outcome("call_outcome")
        | ~is_valid_language("language")
    )


def with_rule_flags(records: DataFrame, order: Column | str = "seq") -> DataFrame:
    """Add the arrival order and the two order-independent rule flags.

    Records that carry them already are returned as they are, so a caller can
    store them once and take several results from there.
    """
    if {ORDER, MISSING, BAD} <= set(records.columns):
        return records
    order_col = F.col(order) if isinstance(order, str) else order
    return records.withColumns({ORDER: order_col, MISSING: missing_expr(), BAD: bad_expr()})


def first_accepted_order(flagged: DataFrame, accepted_ids: DataFrame | None = None) -> DataFrame:
    """Per call_id: order of its first valid record, and whether it was seeded.

    ``accepted_ids`` (a one-column DataFrame of call_id) lists ids that count
    as accepted before the first record, such as ids already loaded.
    """
    valid = flagged.where(~F.col(MISSING) & ~F.col(BAD)).select(
        "call_id", F.col(ORDER).alias("_first_ok"), F.lit(False).alias("_seeded")
    )
    if accepted_ids is not None:
        seeds = accepted_ids.select(
            F.col("call_id"),
            F.lit(None).cast(valid.schema["_first_ok"].dataType).alias("_first_ok"),
            F.lit(True).alias("_seeded"),
        )
        valid = valid.unionByName(seeds)
    return valid.groupBy("call_id").agg(
        F.min("_first_ok").alias("_first_ok"), F.max("_seeded").alias("_seeded")
    )


def judge(
    records: DataFrame,
    order: Column | str = "seq",
    accepted_ids: DataFrame | None = None,
    keep: tuple[str, ...] = ("seq",),
) -> DataFrame:
    """One verdict per record: ``keep`` columns, call_id as given, reason.

    ``order`` must be unique per record and orderable (a column or a struct).
    """
    flagged = with_rule_flags(records, order)
    # The join key is derived from the id, so that both sides are shuffled for
    # the join and adaptive execution can split an id with very many records.
    firsts = first_accepted_order(flagged, accepted_ids).select(
        F.concat(F.lit("i"), F.col("call_id")).alias("_key"), "_first_ok", "_seeded"
    )
    # Records without an id would all hash to one join partition; each gets a
    # key of its own instead. Their verdict is missing_field whatever the join
    # finds, since that rule is checked first.
    key = F.coalesce(F.concat(F.lit("i"), F.col("call_id")), F.concat(F.lit("o"), F.col(ORDER).cast("string")))
    joined = flagged.withColumn("_key", key).join(firsts, "_key", "left")
    earlier_accepted = F.coalesce(F.col("_seeded"), F.lit(False)) | (
        F.col("_first_ok").isNotNull() & (F.col(ORDER) > F.col("_first_ok"))
    )
    reason = (
        F.when(F.col(MISSING), F.lit(MISSING_FIELD))
        .when(earlier_accepted, F.lit(DUPLICATE))
        .when(F.col(BAD), F.lit(BAD_TYPE))
    )
    return joined.select(*keep, "call_id", reason.alias("reason"))


def accepted_records(
    records: DataFrame,
    order: Column | str = "seq",
    accepted_ids: DataFrame | None = None,
    carry: tuple[str, ...] = ("seq",),
    fields: tuple[str, ...] = RECORD_FIELDS,
) -> DataFrame:
    """The accepted records, unchanged: ``carry`` columns, call_id and ``fields``.

    Per call_id, the first valid record in ``order`` is the accepted one
    (later ones are duplicates). Ids listed in ``accepted_ids`` accept none.
    """
    accepted = _one_per_id(records, order, F.min, carry, fields)
    if accepted_ids is not None:
        accepted = accepted.join(accepted_ids.select("call_id"), "call_id", "left_anti")
        accepted = accepted.select(*[c for c in (*carry, *RECORD_FIELDS) if c in accepted.columns])
    return accepted


def latest_records(records: DataFrame, order: Column | str = "seq", carry: tuple[str, ...] = ("seq",)) -> DataFrame:
    """Per call_id, the last valid record in ``order``, unchanged; the duplicate rule is off."""
    return _one_per_id(records, order, F.max, carry, RECORD_FIELDS)


def _one_per_id(
    records: DataFrame, order: Column | str, pick: Callable[[Column], Column], carry: tuple[str, ...], fields: tuple[str, ...]
) -> DataFrame:
    """The first or last valid record of each call_id: ``carry`` columns, call_id and ``fields``."""
    flagged = with_rule_flags(records, order)
    payload = [c for c in carry if c != "call_id"] + [f for f in RECORD_FIELDS if f != "call_id" and f in fields]
    picked = (
        flagged.where(~F.col(MISSING) & ~F.col(BAD))
        .groupBy("call_id")
        .agg(pick(F.struct(F.col(ORDER).alias(ORDER), *payload)).alias("_r"))
    )
    ordered = list(carry) + [f for f in RECORD_FIELDS if f not in carry and (f == "call_id" or f in fields)]
    return picked.select(*[F.col("call_id") if c == "call_id" else F.col(f"_r.{c}").alias(c) for c in ordered])


def invalid_records(records: DataFrame, keep: tuple[str, ...] = ("seq",)) -> DataFrame:
    """Records that fail a rule other than the duplicate rule, with the first that they fail."""
    reason = F.when(F.col(MISSING), F.lit(MISSING_FIELD)).when(F.col(BAD), F.lit(BAD_TYPE))
    return rejected_records(with_rule_flags(records).select(*keep, "call_id", reason.alias("reason")), keep)


def rejected_records(verdicts: DataFrame, keep: tuple[str, ...] = ("seq",)) -> DataFrame:
    """Rejected verdicts, with the literal UNKNOWN for a null call_id."""
    return verdicts.where(F.col("reason").isNotNull()).select(
        *keep, F.coalesce(F.col("call_id"), F.lit(UNKNOWN_ID)).alias("call_id"), "reason"
    )


def dedup_latest(records: DataFrame) -> DataFrame:
    """Among records valid except for the duplicate rule, keep per call_id the
    one with the latest start time, ties to the lowest seq. Returns call_id, seq."""
    flagged = with_rule_flags(records, "seq")
    latest = (
        flagged.where(~F.col(MISSING) & ~F.col(BAD))
        .groupBy("call_id")
        .agg(F.max(F.struct(parse_call_time("start_time").alias("t"), (-F.col("seq")).alias("neg_seq"))).alias("_m"))
    )
    return latest.select("call_id", (-F.col("_m.neg_seq")).alias("seq"))


def ingest_summary(verdicts: DataFrame) -> DataFrame:
    """One row: records read, accepted and rejected (zeros on empty input)."""
    return verdicts.agg(
        F.count(F.lit(1)).alias("records_read"),
        F.count_if(F.col("reason").isNull()).alias("records_accepted"),
        F.count_if(F.col("reason").isNotNull()).alias("records_rejected"),
    )


def reject_breakdown(rejects: DataFrame) -> DataFrame:
    """Rejected records per reason, largest first, ties by reason descending."""
    return (
        rejects.groupBy("reason")
        .agg(F.count(F.lit(1)).alias("rejected_count"))
        .orderBy(F.desc("rejected_count"), F.desc("reason"))
    )
