"""The set-based verdict rule equals a sequential scan on every small case."""

import itertools
import random

from dialcast.operators.validation import judge
from dialcast.schema import VALID_LANGUAGES
from tests.records import frame, record

KINDS = {
    "valid": {},
    "missing": {"disposition_code": None},
    "bad": {"language": "hindi"},
    "missing_id": {"call_id": None},
}


def sequential(records):
    """Judge records one by one in seq order, keeping the accepted ids."""
    accepted, out = set(), {}
    for rec in sorted(records, key=lambda r: r["seq"]):
        if rec["call_id"] is None or rec["disposition_code"] is None:
            out[rec["seq"]] = "missing_field"
        elif rec["call_id"] in accepted:
            out[rec["seq"]] = "duplicate"
        elif rec["language"] not in VALID_LANGUAGES:
            out[rec["seq"]] = "bad_type"
        else:
            accepted.add(rec["call_id"])
            out[rec["seq"]] = None
    return out


def build_cases():
    rows, seq = [], 0
    # Every sequence of up to six records of one id.
    for length in range(1, 7):
        for case, kinds in enumerate(itertools.product(["valid", "missing", "bad"], repeat=length)):
            for kind in kinds:
                seq += 1
                rows.append(record(seq, **dict({"call_id": f"L{length}-{case}"}, **KINDS[kind])))
    # Random interleavings of a few ids, with records that have no id at all.
    rng = random.Random(5)
    for case in range(300):
        for _ in range(rng.randint(1, 12)):
            seq += rng.randint(1, 3)
            kind = rng.choice(list(KINDS))
            rows.append(record(seq, **dict({"call_id": f"R{case}-{rng.randint(0, 3)}"}, **KINDS[kind])))
    return rows


def test_judge_matches_sequential_scan(spark):
    rows = build_cases()
    expected = sequential(rows)
    got = {r["seq"]: r["reason"] for r in judge(frame(spark, rows)).collect()}
    assert got == expected


def test_judge_with_seeded_ids_matches_sequential_scan(spark):
    rows = build_cases()
    seeded = {r["call_id"] for r in rows[::7] if r["call_id"] is not None}
    expected_rows = [dict(r) for r in rows]
    preloaded = [dict(record(-i - 1, call_id=c)) for i, c in enumerate(sorted(seeded))]
    expected = sequential(preloaded + expected_rows)
    ids = spark.createDataFrame([(c,) for c in sorted(seeded)], "call_id string")
    got = {r["seq"]: r["reason"] for r in judge(frame(spark, rows), accepted_ids=ids).collect()}
    assert got == {k: v for k, v in expected.items() if k >= 0}
