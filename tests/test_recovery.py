"""Recovery of quarantined records equals a plain pass over them."""

import datetime as dt
import re

import pytest

from dialcast.plans import etl
from dialcast.plans.recovery import recover_rejected_calls
from dialcast.plans.store import CallStore
from dialcast.schema import REQUIRED_FIELDS, VALID_LANGUAGES, VALID_OUTCOMES
from dialcast.sources import tables
from tests.records import frame, record

STRICT = re.compile(r"(\d{4})-(\d{1,2})-(\d{1,2})[Tt](\d{1,2}):(\d{1,2}):(\d{1,2})", re.ASCII)
LOOSE = re.compile(r"([\d]+-\d+-\d+)[Tt ](\d+:\d+:\d+)(\.\d+)?Z?", re.ASCII)
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def time_of(text):
    match = STRICT.fullmatch(text)
    try:
        return match and dt.datetime(*map(int, match.groups()))
    except ValueError:
        return None


def is_valid(r):
    return (
        r["call_outcome"] in VALID_OUTCOMES
        and r["language"] in VALID_LANGUAGES
        and time_of(r["start_time"]) is not None
        and time_of(r["end_time"]) is not None
    )


def repaired(r):
    r = dict(r)
    for field, allowed in (("call_outcome", VALID_OUTCOMES), ("language", VALID_LANGUAGES)):
        plain = r[field].strip(" ").translate(LOWER)
        r[field] = next((v for v in allowed if v.lower() == plain), r[field])
    for field in ("start_time", "end_time"):
        if match := LOOSE.fullmatch(r[field]):
            r[field] = f"{match[1]}T{match[2]}"
    return r


def recovered(records):
    """Calls won back, by id, from records in seq order."""
    complete = [r for r in records if all(r[f] is not None for f in REQUIRED_FIELDS)]
    accepted = {r["call_id"] for r in complete if is_valid(r)}
    calls = {}
    for r in complete:
        if r["call_id"] not in accepted and is_valid(fixed := repaired(r)):
            calls.setdefault(r["call_id"], fixed)
    offset = dt.timedelta(minutes=330)
    return {
        i: (r["agent_id"], time_of(r["start_time"]) + offset, time_of(r["end_time"]) + offset, r["call_outcome"], r["language"])
        for i, r in calls.items()
    }


def check(spark, raw, root):
    store = CallStore(spark, root)
    etl.stage_call_load(store, raw).commit()
    before, rejects = store.calls().count(), store.latest_rejects().count()
    rows = recover_rejected_calls(store, raw).collect()
    expected = recovered(sorted((r.asDict() for r in raw.collect()), key=lambda r: r["seq"]))
    got = {r.call_id: (r.agent_id, r.start_time_ist, r.end_time_ist, r.call_outcome, r.language) for r in rows}
    assert len(rows) == len(got) and got == expected
    assert store.calls().count() == before + len(rows)
    assert store.latest_rejects().count() == rejects - len(rows)
    assert recover_rejected_calls(store, raw).count() == 0
    assert store.latest_rejects().count() == rejects - len(rows)
    return len(rows)


def test_given_records(spark, data_dir, tmp_root):
    assert check(spark, tables.raw_calls(spark, str(data_dir / "odd")), tmp_root) > 0


def test_each_repair_and_each_limit(spark, tmp_root):
    faults = [
        {"call_outcome": " Connected "},
        {"call_outcome": "\tconnected"},
        {"language": "ENGLISH"},
        {"language": "hindi "},
        {"start_time": "2025-03-11 04:40:25.123Z"},
        {"start_time": "2025-03-11  04:40:25"},
        {"end_time": "2025-03-11t04:43:00Z"},
        {"end_time": "2025-03-11T04:43:00z"},
        {"end_time": "2025-03-11T04:43:00."},
        {"start_time": "2025-02-30 04:40:25"},
        {"start_time": "2025-03-11"},
        {"language": " Tamil"},
    ]
    rows = [record(i, call_id=f"C{i}", **fault) for i, fault in enumerate(faults)]
    rows += [record(50, call_id="D", language="HINDI"), record(51, call_id="D", language="english")]
    rows += [record(60, call_id="E", language="HINDI"), record(61, call_id="E"), record(62, call_id="F", agent_id=None)]
    assert check(spark, frame(spark, rows), tmp_root) == 5


@pytest.mark.parametrize("rows", [[], [record(1)]])
def test_nothing_to_recover(spark, tmp_root, rows):
    assert check(spark, frame(spark, rows), tmp_root) == 0
