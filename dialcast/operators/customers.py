"""Per-customer views: contact history, call sessions, callback follow-up.

Phones compare as exact text. A few phones are called very often, so no
step keeps one phone's calls in one task. Ordered per-phone steps split each
phone's timeline into time buckets (minutes to an hour): row-level windows
run per (phone, bucket), and what crosses a bucket boundary (the previous
call, the next call, the next connected call) comes from a per-(phone,
bucket) summary, whose size is bounded by the calendar rather than by the
number of calls. All window frames are linear (``lead``/``lag`` and running
aggregates from the start of the partition).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dialcast.functions import customer_number, pct_half_up

SECONDS_PER_DAY = 86400
#: Stretches of time last two to the power of these seconds: 17 minutes to longer than any call.
STRETCH_BITS = (10, 16, 22, 28, 34, 40)


def _epoch(col: str):
    """Whole seconds of a zoneless timestamp, independent of the session zone."""
    return F.timestamp_diff("SECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col(col))


def customer_contact_history(calls: DataFrame) -> DataFrame:
    """One summary row per customer phone."""
    return calls.groupBy("customer_phone").agg(
        F.count("*").alias("calls"),
        F.count_if(F.col("call_outcome") == "connected").alias("connected"),
        F.count_if(F.col("call_outcome") == "callback_requested").alias("callbacks"),
        F.min("start_time_ist").alias("first_call"),
        F.max("start_time_ist").alias("last_call"),
        F.coalesce(F.sum(F.when(~F.col("is_amount_imputed"), F.col("amount_promised"))), F.lit(0.0)).alias("promised_total"),
    )


def repeat_customer_histogram(calls: DataFrame) -> DataFrame:
    """How many phones were called once, twice, and so on."""
    per_phone = calls.groupBy("customer_phone").agg(F.count("*").alias("calls_per_customer"))
    return per_phone.groupBy("calls_per_customer").agg(F.count("*").alias("customers"))


def top_customers(calls: DataFrame, k: int = 100) -> DataFrame:
    """The k most-called phones, ties by phone ascending; a bounded top-k."""
    return (
        calls.groupBy("customer_phone")
        .agg(F.count("*").alias("calls"), F.count_if(F.col("call_outcome") == "connected").alias("connected"))
        .orderBy(F.desc("calls"), F.asc("customer_phone"))
        .limit(k)
    )


def _per_phone_second(calls: DataFrame, bucket_seconds: int) -> DataFrame:
    """Collapse calls to one row per (phone, start second), with its bucket."""
    return (
        calls.groupBy("customer_phone", "start_time_ist")
        .agg(
            F.count("*").alias("n"),
            F.count_if(F.col("call_outcome") == "connected").alias("n_connected"),
            F.min(F.struct("call_id", "call_outcome")).alias("first_call"),
        )
        .withColumn("t", _epoch("start_time_ist"))
        .withColumn("bucket", F.floor(F.col("t") / bucket_seconds))
    )


def callback_followup(
    calls: DataFrame, horizon_seconds: int = 7 * SECONDS_PER_DAY, bucket_seconds: int = 600
) -> DataFrame:
    """For every callback request: the customer's next call (strictly later
    start, ties by smallest call_id), hours until it, and whether some call of
    that phone starting within the horizon connected."""
    seconds = _per_phone_second(calls, bucket_seconds)
    buckets = seconds.groupBy("customer_phone", "bucket").agg(
        F.min(F.struct("t", "first_call")).alias("bucket_first"),
        F.min(F.when(F.col("n_connected") > 0, F.col("t"))).alias("bucket_connected_t"),
    )
    by_bucket = Window.partitionBy("customer_phone").orderBy("bucket")
    later_buckets = Window.partitionBy("customer_phone").orderBy(F.desc("bucket")).rowsBetween(Window.unboundedPreceding, -1)
    carried = buckets.select(
        "customer_phone",
        "bucket",
        F.lead("bucket_first", 1).over(by_bucket).alias("next_bucket_first"),
        F.min("bucket_connected_t").over(later_buckets).alias("later_connected_t"),
    )
    in_bucket = Window.partitionBy("customer_phone", "bucket").orderBy("t")
    later_in_bucket = Window.partitionBy("customer_phone", "bucket").orderBy(F.desc("t")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    nexts = seconds.join(carried, ["customer_phone", "bucket"]).select(
        "customer_phone",
        "t",
        F.coalesce(F.lead(F.struct("t", "first_call"), 1).over(in_bucket), F.col("next_bucket_first")).alias("nxt"),
        F.coalesce(
            F.min(F.when(F.col("n_connected") > 0, F.col("t"))).over(later_in_bucket), F.col("later_connected_t")
        ).alias("next_connected_t"),
    )
    callbacks = calls.where(F.col("call_outcome") == "callback_requested").select(
        "call_id", "customer_phone", _epoch("start_time_ist").alias("t")
    )
    joined = callbacks.join(nexts, ["customer_phone", "t"], "left")
    return joined.select(
        "call_id",
        "customer_phone",
        F.col("nxt.first_call.call_id").alias("next_call_id"),
        F.col("nxt.first_call.call_outcome").alias("next_outcome"),
        ((F.col("nxt.t") - F.col("t")) / F.lit(3600.0)).alias("hours_to_next"),
        F.coalesce(F.col("next_connected_t") - F.col("t") <= horizon_seconds, F.lit(False)).alias("connected_within_7d"),
    )


def customer_call_sessions(calls: DataFrame, gap_seconds: int = SECONDS_PER_DAY, bucket_seconds: int = 3600) -> DataFrame:
    """Split each phone's calls into sessions separated by more than ``gap_seconds``.

    With buckets no longer than the gap, two calls in one bucket are never a
    gap apart, so only a bucket's first call can open a session: sessions
    follow from a per-(phone, bucket) aggregate and a window over buckets.
    """
    width = min(bucket_seconds, gap_seconds)
    t = _epoch("start_time_ist")
    buckets = calls.groupBy("customer_phone", F.floor(t / width).alias("bucket")).agg(
        F.min(t).alias("first_t"),
        F.max(t).alias("last_t"),
        F.min("start_time_ist").alias("first_start"),
        F.max("start_time_ist").alias("last_start"),
        F.count("*").alias("n"),
        F.count_if(F.col("call_outcome") == "connected").alias("n_connected"),
    )
    by_bucket = Window.partitionBy("customer_phone").orderBy("bucket")
    prev_last = F.lag("last_t", 1).over(by_bucket)
    opened = F.when(prev_last.isNull() | (F.col("first_t") - prev_last > gap_seconds), 1).otherwise(0)
    running = by_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = buckets.withColumn("_open", opened).withColumn("session_no", F.sum("_open").over(running).cast("bigint"))
    return numbered.groupBy("customer_phone", "session_no").agg(
        F.min("first_start").alias("session_start"),
        F.max("last_start").alias("session_end"),
        F.sum("n").cast("bigint").alias("calls"),
        F.sum("n_connected").cast("bigint").alias("connected"),
    )


def attempts_to_first_connect(calls: DataFrame, chunk: int = 100_000) -> DataFrame:
    """How many phones were tried a k-th time without an earlier connect, and how
    many of them that call reached.

    A phone is tried up to its first connected call, or else as often as it was
    called, so one count per phone answers for all of its attempts; calls are
    never numbered one by one. Only the counts that occur are ordered, and they
    are few: their sum is at most the number of calls.
    """
    place = F.struct("start_time_ist", "call_id")
    first = calls.where(F.col("call_outcome") == "connected").groupBy("customer_phone").agg(F.min(place).alias("connect"))
    # A derived key makes both sides shuffle for the join, which can then split a busy phone.
    key = F.concat(F.lit("p"), F.col("customer_phone"))
    tried = calls.select(key.alias("phone"), place.alias("place")).join(
        first.select(key.alias("phone"), "connect"), "phone", "left"
    )
    phones = (
        tried.where(F.col("connect").isNull() | (F.col("place") <= F.col("connect")))
        .groupBy("phone")
        .agg(F.count(F.lit(1)).alias("attempts"), F.first("connect").isNotNull().alias("reached"))
    )
    counts = phones.groupBy("attempts").agg(F.count(F.lit(1)).alias("phones"), F.count_if("reached").alias("reached"))
    rising = Window.orderBy("attempts")
    steps = counts.withColumns(
        {
            "below": F.coalesce(F.lag("attempts").over(rising), F.lit(0)),
            "tried": F.sum("phones").over(Window.orderBy(F.desc("attempts"))),
        }
    )
    # Attempts that no phone stopped at have the same phones as the next count that occurs.
    last_chunk = F.floor((F.col("attempts") - F.col("below") - 1) / chunk)
    chunks = steps.withColumn("chunk", F.explode(F.sequence(F.lit(0).cast("bigint"), last_chunk)))
    begin = F.col("below") + F.col("chunk") * chunk + 1
    numbers = F.sequence(begin, F.least(F.col("attempts"), begin + chunk - 1))
    rows = chunks.repartition("attempts", "chunk").withColumn("attempt_no", F.explode(numbers))
    reached = F.when(F.col("attempt_no") == F.col("attempts"), F.col("reached")).otherwise(F.lit(0)).cast("bigint")
    return rows.select("attempt_no", F.col("tried").alias("customers_tried"), reached.alias("customers_reached")).withColumn(
        "reach_rate_pct", pct_half_up("customers_reached", "customers_tried")
    )


def customer_phone_map(calls: DataFrame) -> DataFrame:
    """Every phone text of the calls with the customer number that it stands for.

    ``calls`` counts the calls with exactly this text, ``spellings`` the texts
    that share its number. Texts that name no number have null for both.
    """
    texts = calls.groupBy("customer_phone").agg(F.count(F.lit(1)).alias("calls"))
    numbered = texts.withColumn("customer_number", customer_number("customer_phone"))
    # Texts without a number get a key of their own, so they don't meet in one task.
    same = Window.partitionBy(F.coalesce("customer_number", F.concat(F.lit(" "), F.col("customer_phone"))))
    spellings = F.when(F.col("customer_number").isNotNull(), F.count(F.lit(1)).over(same))
    return numbered.select("customer_phone", "customer_number", "calls", spellings.alias("spellings"))


def contact_limit_breaches(
    calls: DataFrame, limit: int = 7, period_seconds: int = 7 * SECONDS_PER_DAY, bucket_seconds: int = 3600
) -> DataFrame:
    """Calls to customers who had been called ``limit`` times or more in the period before.

    The period slides with each call and includes its first second. Earlier
    calls with the same start are those with a smaller ``call_id``. What lies in
    a period is the difference of two running totals, one at the call and one at
    the period's begin, so no step compares calls with each other.
    """
    numbered = calls.select(
        "call_id",
        customer_number("customer_phone").alias("customer_number"),
        "agent_id",
        "start_time_ist",
        _epoch("start_time_ist").alias("t"),
    ).where(F.col("customer_number").isNotNull())
    seconds = numbered.groupBy("customer_number", "t").agg(F.count(F.lit(1)).alias("n"))
    at_call = F.struct(F.col("t").alias("at"), F.col("n").alias("calls"), F.lit(1).alias("sign"))
    at_begin = F.struct((F.col("t") - period_seconds).alias("at"), F.lit(0).cast("long").alias("calls"), F.lit(-1).alias("sign"))
    marks = seconds.select("customer_number", "t", "n", F.inline(F.array(at_call, at_begin))).withColumn(
        "bucket", F.floor(F.col("at") / bucket_seconds)
    )
    by_bucket = Window.partitionBy("customer_number").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        marks.groupBy("customer_number", "bucket")
        .agg(F.sum("calls").alias("calls"))
        .select("customer_number", "bucket", F.coalesce(F.sum("calls").over(by_bucket), F.lit(0)).alias("carried"))
    )
    inside = Window.partitionBy("customer_number", "bucket").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    totals = marks.withColumn("inside", F.coalesce(F.sum("calls").over(inside), F.lit(0))).join(
        carried, ["customer_number", "bucket"]
    )
    busy = (
        totals.groupBy("customer_number", "t", "n")
        .agg(F.sum(F.col("sign") * (F.col("inside") + F.col("carried"))).alias("before"))
        .where(F.col("before") + F.col("n") > limit)
    )
    in_second = F.row_number().over(Window.partitionBy("customer_number", "t").orderBy("call_id")) - 1
    return (
        numbered.join(busy.drop("n"), ["customer_number", "t"])
        .withColumn("calls_before", (F.col("before") + in_second).cast("long"))
        .where(F.col("calls_before") >= limit)
        .select("call_id", "customer_number", "agent_id", "start_time_ist", "calls_before")
    )


def double_logged_calls(calls: DataFrame) -> DataFrame:
    """Pairs of calls with one customer that run at the same time.

    A call lasts up to, but not including, its end; calls without a positive
    duration and phones that name no number are left out. A call is looked up by
    the moment at which another starts: it stands in the one or two stretches of
    time that it touches, which are as long as its duration asks for, so neither
    a busy phone nor a call that was never closed makes long lists. The other
    call is looked up once for each length that the calls ask for.
    """
    lasting = calls.where(F.col("call_duration_seconds") > 0).select(
        customer_number("customer_phone").alias("customer_number"),
        "call_id",
        "agent_id",
        _epoch("start_time_ist").alias("begin"),
        _epoch("end_time_ist").alias("end"),
    )
    lasting = lasting.where(F.col("customer_number").isNotNull())
    length = F.col("end") - F.col("begin")
    bits = F.coalesce(*[F.when(length <= 1 << b, F.lit(b)) for b in STRETCH_BITS])
    used = sorted(r.bits for r in lasting.select(bits.alias("bits")).distinct().collect() if r.bits)  # as many as STRETCH_BITS at most
    first = lasting.withColumn("bits", bits).select(
        "customer_number",
        "bits",
        F.explode(F.expr("sequence(shiftright(begin, bits), shiftright(end - 1, bits))")).alias("stretch"),
        F.struct("begin", "call_id", "end", "agent_id").alias("first"),
    )
    second = lasting.withColumn("bits", F.explode(F.array(*map(F.lit, used or STRETCH_BITS[:1])))).select(
        "customer_number",
        "bits",
        F.expr("shiftright(begin, bits)").alias("stretch"),
        F.struct("begin", "call_id", "end", "agent_id").alias("second"),
    )
    earlier = F.struct("first.begin", "first.call_id") < F.struct("second.begin", "second.call_id")
    pairs = first.join(second, ["customer_number", "bits", "stretch"]).where(
        earlier & (F.col("second.begin") < F.col("first.end"))
    )
    return pairs.select(
        F.col("first.call_id").alias("first_call_id"),
        F.col("second.call_id").alias("second_call_id"),
        "customer_number",
        (F.least("first.end", "second.end") - F.col("second.begin")).alias("overlap_seconds"),
        F.col("first.agent_id").eqNullSafe(F.col("second.agent_id")).alias("same_agent"),
    )
