"""Declared schemas and the validation rule set.

Schemas are always declared, never inferred: inference costs a pass over
the data and silently loses a field that is absent from one batch.
"""

from pyspark.sql import types as T

# The ten fields of a raw call record, in record order.
RECORD_FIELDS = (
    "call_id",
    "agent_id",
    "customer_phone",
    "start_time",
    "end_time",
    "call_outcome",
    "language",
    "disposition_code",
    "amount_promised",
    "retry_flag",
)

# Fields that must be present (not null); amount_promised is optional.
REQUIRED_FIELDS = (
    "call_id",
    "agent_id",
    "customer_phone",
    "start_time",
    "end_time",
    "call_outcome",
    "language",
    "disposition_code",
    "retry_flag",
)

# Allowed call outcomes and call languages; matching is exact.
VALID_OUTCOMES = ("connected", "no_answer", "dropped", "callback_requested")
VALID_LANGUAGES = ("Hindi", "English", "Marathi")

# Business time zone of the call centre.
DEFAULT_ZONE = "Asia/Kolkata"

# Duration bucket edges in seconds: below SHORT_BELOW is short, up to and
# including LONG_ABOVE is medium, above it is long.
SHORT_BELOW = 60
LONG_ABOVE = 300

# Rejection reasons, in the order the rules are applied.
MISSING_FIELD = "missing_field"
DUPLICATE = "duplicate"
BAD_TYPE = "bad_type"
REASONS = (MISSING_FIELD, DUPLICATE, BAD_TYPE)

UNKNOWN_ID = "UNKNOWN"

RECORD_SCHEMA = T.StructType([T.StructField(f, T.StringType(), True) for f in RECORD_FIELDS])

RAW_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType(), True),
        T.StructField("source_file", T.StringType(), True),
        T.StructField("received_at", T.TimestampNTZType(), True),
    ]
    + list(RECORD_SCHEMA.fields)
)

PAYLOAD_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType(), True),
        T.StructField("line_no", T.LongType(), True),
        T.StructField("received_at", T.TimestampNTZType(), True),
        T.StructField("payload", T.StringType(), True),
    ]
)

CALLS_SCHEMA = T.StructType(
    [
        T.StructField("call_id", T.StringType(), True),
        T.StructField("agent_id", T.StringType(), True),
        T.StructField("customer_phone", T.StringType(), True),
        T.StructField("start_time_ist", T.TimestampNTZType(), True),
        T.StructField("end_time_ist", T.TimestampNTZType(), True),
        T.StructField("call_outcome", T.StringType(), True),
        T.StructField("language", T.StringType(), True),
        T.StructField("disposition_code", T.StringType(), True),
        T.StructField("amount_promised", T.DoubleType(), True),
        T.StructField("retry_flag", T.BooleanType(), True),
        T.StructField("call_duration_seconds", T.LongType(), True),
        T.StructField("call_hour", T.LongType(), True),
        T.StructField("call_date", T.DateType(), True),
        T.StructField("is_weekend", T.BooleanType(), True),
        T.StructField("duration_bucket", T.StringType(), True),
        T.StructField("is_amount_imputed", T.BooleanType(), True),
    ]
)
CALL_COLUMNS = tuple(f.name for f in CALLS_SCHEMA.fields)

AGENTS_SCHEMA = T.StructType(
    [
        T.StructField("agent_id", T.StringType(), True),
        T.StructField("team", T.StringType(), True),
        T.StructField("site", T.StringType(), True),
        T.StructField("languages", T.ArrayType(T.StringType()), True),
        T.StructField("hired_on", T.DateType(), True),
        T.StructField("left_on", T.DateType(), True),
    ]
)

LOG_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType(), True),
        T.StructField("run_timestamp", T.TimestampType(), True),
        T.StructField("records_processed", T.LongType(), True),
        T.StructField("records_rejected", T.LongType(), True),
        T.StructField("records_loaded", T.LongType(), True),
    ]
)
LOG_COLUMNS = tuple(f.name for f in LOG_SCHEMA.fields)

REJECT_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType(), True),
        T.StructField("call_id", T.StringType(), True),
        T.StructField("reason", T.StringType(), True),
    ]
)

#: Record fields that a curated column is made from, where it is not the field of its name.
CALL_COLUMN_FIELDS = {
    "start_time_ist": ("start_time",),
    "end_time_ist": ("end_time",),
    "call_duration_seconds": ("start_time", "end_time"),
    "duration_bucket": ("start_time", "end_time"),
    "call_hour": ("start_time",),
    "call_date": ("start_time",),
    "is_weekend": ("start_time",),
    "is_amount_imputed": ("amount_promised",),
}
