"""Seeded dirty call records at any size, built as Spark jobs.

Every random choice is a hash draw of (seed, row key, tag), so the output
does not depend on partitioning, task order or executor loss: a recomputed
partition produces the same rows. Arrival order is shuffled with a seeded
bijection of (row id, copy number) onto bigint, so ``seq`` stays unique
without a global sort.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialcast.functions import draw, draw_int
from dialcast.schema import DEFAULT_ZONE, RAW_SCHEMA, RECORD_FIELDS, VALID_LANGUAGES, VALID_OUTCOMES

# Fields a missing-field fault may drop.
DROPPABLE_FIELDS = ("agent_id", "call_outcome", "language", "disposition_code", "retry_flag")

# Text written into a broken start time.
BAD_TIME_TEXT = "NOT-A-DATE"

_PRIME = (1 << 61) - 1  # modulus of the arrival-order permutation


def _iso_text(ts: Column) -> Column:
    """ISO text (T separator) of a zoneless timestamp, without the session zone."""
    return F.regexp_replace(ts.cast("string"), " ", "T")


def _pick(options: tuple[str, ...], index: Column) -> Column:
    return F.element_at(F.array(*[F.lit(o) for o in options]), (index + 1).cast("int"))


def generate_calls(
    ids: DataFrame,
    seed: int = 42,
    agents: int = 20,
    dispositions: int = 5,
    window_start: datetime = datetime(2024, 6, 1),
    window_end: datetime = datetime(2024, 6, 30),
    min_seconds: int = 30,
    max_seconds: int = 600,
    amount_null_rate: float = 0.3,
) -> DataFrame:
    """One clean raw record per row of ``ids`` (a bigint column ``id``).

    Categories are uniform; the start is a uniform second in the window; the
    duration is uniform in [min_seconds, max_seconds]; the amount is missing
    with ``amount_null_rate`` and otherwise uniform in 500-50000 with two
    decimals. Output has the raw-record columns with ``seq`` = id.
    """
    span = int((window_end - window_start).total_seconds())
    start = F.timestamp_add("SECOND", draw_int(seed, "id", "start", 0, span), F.lit(window_start).cast("timestamp_ntz"))
    end = F.timestamp_add("SECOND", draw_int(seed, "id", "duration", min_seconds, max_seconds), start)
    cents = draw_int(seed, "id", "amount", 50000, 5000000)
    amount = F.when(draw(seed, "id", "has_amount") >= amount_null_rate, (cents / F.lit(100.0)).cast("string"))
    return ids.select(
        F.col("id").alias("seq"),
        F.format_string("generated/part-%03d.json", F.pmod(F.col("id"), F.lit(64))).alias("source_file"),
        F.timestamp_add("SECOND", draw_int(seed, "id", "delay", 1, 3600), end).alias("received_at"),
        F.format_string("CALL_%04d", F.col("id")).alias("call_id"),
        F.format_string("AGT_%03d", draw_int(seed, "id", "agent", 1, agents)).alias("agent_id"),
        F.format_string("9%d", draw_int(seed, "id", "phone", 100000000, 999999999)).alias("customer_phone"),
        _iso_text(start).alias("start_time"),
        _iso_text(end).alias("end_time"),
        _pick(VALID_OUTCOMES, draw_int(seed, "id", "outcome", 0, len(VALID_OUTCOMES) - 1)).alias("call_outcome"),
        _pick(VALID_LANGUAGES, draw_int(seed, "id", "language", 0, len(VALID_LANGUAGES) - 1)).alias("language"),
        F.format_string("D%02d", draw_int(seed, "id", "disposition", 1, dispositions)).alias("disposition_code"),
        amount.alias("amount_promised"),
        F.when(draw(seed, "id", "retry") < 0.5, F.lit("true")).otherwise(F.lit("false")).alias("retry_flag"),
    )


def records_from_calls(calls: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Clean raw records (``id`` plus the ten text fields) from curated calls:
    local times go back to UTC text, amounts and flags back to text. ``id``
    is the call's own number, so it does not depend on how the calls are
    partitioned."""
    def to_utc(c: str) -> Column:
        return F.convert_timezone(F.lit(zone), F.lit("UTC"), F.col(c))

    number = F.regexp_extract("call_id", r"([0-9]{1,15})\z", 1).try_cast("bigint")
    return calls.select(
        F.coalesce(number, F.shiftrightunsigned(F.xxhash64("call_id"), 10)).alias("id"),
        "call_id",
        "agent_id",
        "customer_phone",
        _iso_text(to_utc("start_time_ist")).alias("start_time"),
        _iso_text(to_utc("end_time_ist")).alias("end_time"),
        "call_outcome",
        "language",
        "disposition_code",
        F.when(~F.col("is_amount_imputed"), F.col("amount_promised").cast("string")).alias("amount_promised"),
        F.lower(F.col("retry_flag").cast("string")).alias("retry_flag"),
        F.timestamp_add("SECOND", F.lit(60), to_utc("end_time_ist")).alias("received_at"),
    )


def inject_faults(
    clean: DataFrame,
    seed: int = 42,
    duplicate_rate: float = 0.05,
    missing_rate: float = 0.15,
    bad_time_rate: float = 0.03,
    per_copy: bool = False,
) -> DataFrame:
    """Corrupt clean records (a bigint ``id`` plus the ten fields) at set rates.

    A ``duplicate_rate`` share of records gets a second copy. A
    ``missing_rate`` share loses one of the droppable fields, and a
    ``bad_time_rate`` share gets a broken start time. Faults are keyed on the
    record id, so a copy carries the same faults as its original, unless
    ``per_copy`` keys them on each copy. Arrival order is then shuffled.
    """
    originals = clean.withColumn("_copy", F.lit(0))
    copies = clean.where(draw(seed, "id", "duplicate") < duplicate_rate).withColumn("_copy", F.lit(1))
    rows = originals.unionByName(copies)
    fault_key = F.concat_ws("/", F.col("id").cast("string"), F.col("_copy").cast("string")) if per_copy else F.col("id")
    hit_missing = draw(seed, fault_key, "missing") < missing_rate
    which = draw_int(seed, fault_key, "which_field", 0, len(DROPPABLE_FIELDS) - 1)
    dropped = {
        f: F.when(hit_missing & (which == i), F.lit(None).cast("string")).otherwise(F.col(f))
        for i, f in enumerate(DROPPABLE_FIELDS)
    }
    rows = rows.withColumns(dropped)
    rows = rows.withColumn(
        "start_time", F.when(draw(seed, fault_key, "bad_time") < bad_time_rate, F.lit(BAD_TIME_TEXT)).otherwise(F.col("start_time"))
    )
    multiplier = F.lit(int(_PRIME // 3 + 2 * seed + 1)).cast("decimal(38,0)")
    position = F.col("id").cast("decimal(38,0)") * 2 + F.col("_copy")
    seq = F.pmod(position * multiplier, F.lit(_PRIME).cast("decimal(38,0)")).cast("bigint")
    if "source_file" not in rows.columns:
        rows = rows.withColumn("source_file", F.format_string("generated/part-%03d.json", F.pmod(seq, F.lit(64))))
    return rows.withColumn("seq", seq).select(*RAW_SCHEMA.fieldNames())


def generate_raw_calls(ids: DataFrame, seed: int = 42, **rates) -> DataFrame:
    """Clean calls for every id, then copies, dropped fields and bad start
    times, in shuffled arrival order."""
    clean = generate_calls(ids, seed).withColumnRenamed("seq", "id")
    return inject_faults(clean.select("id", "received_at", *RECORD_FIELDS), seed, **rates)
