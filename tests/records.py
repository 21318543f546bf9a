"""Small hand-made raw call records for rule tests (made up for the tests)."""

from __future__ import annotations

from dialcast.schema import RAW_SCHEMA

BASE = {
    "source_file": "test/file.json",
    "received_at": None,
    "call_id": "CALL_700000000017",
    "agent_id": "AGT_0231",
    "customer_phone": "7002003004",
    "start_time": "2025-03-11T04:40:25",
    "end_time": "2025-03-11T04:43:00",
    "call_outcome": "connected",
    "language": "Marathi",
    "disposition_code": "D07",
    "amount_promised": "1275.5",
    "retry_flag": "false",
}


def record(seq: int, **overrides) -> dict:
    row = dict(BASE, seq=seq)
    row.update(overrides)
    return row


def frame(spark, rows: list[dict]):
    names = RAW_SCHEMA.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], RAW_SCHEMA)
