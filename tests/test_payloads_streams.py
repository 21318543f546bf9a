"""JSON Lines payload parsing and streaming ingest."""

import datetime as dt
import os
from pathlib import Path

from pyspark.sql import functions as F
from dialcast.operators.validation import judge
from dialcast.schema import PAYLOAD_SCHEMA
from dialcast.sources.payloads import judge_payload_lines, parse_payloads

T0 = dt.datetime(2025, 3, 1, 10, 0, 0)

# Made-up payload lines covering the faults a sender can produce.
LINES = [
    '{"call_id":"C1","agent_id":"A","customer_phone":"9","start_time":"2025-03-01T01:00:00","end_time":"2025-03-01T01:01:00","call_outcome":"connected","language":"Hindi","disposition_code":"D01","amount_promised":1e9,"retry_flag":true}',
    '   {"retry_flag":"yes","call_id":"C2","meta":{"x":[1, 2]},"amount_promised":5.50}  ',
    '{"call_id":"C3","amount_promised":null',
    "",
    '[{"call_id":"C4"}]',
    '{"call_id":"C5"} trailing',
    '{"call_id":"C6","agent_id":{"team":"a"},"customer_phone":12345,"amount_promised":"1,234.50"}',
]


def payload_frame(spark, lines, name="f.jsonl", at=T0):
    return spark.createDataFrame([(name, i + 1, at, line) for i, line in enumerate(lines)], PAYLOAD_SCHEMA)


def test_parse_payload_lines(spark):
    got = {r["line_no"]: r for r in parse_payloads(payload_frame(spark, LINES)).collect()}
    assert [got[i]["is_corrupt"] for i in range(1, 8)] == [False, False, True, True, True, True, False]
    assert got[1]["amount_promised"] == "1e9" and got[1]["retry_flag"] == "true"
    assert got[2]["amount_promised"] == "5.50" and got[2]["retry_flag"] == "yes"
    assert got[3]["call_id"] is None and got[5]["call_id"] is None
    assert got[6]["call_id"] is None
    assert got[7]["agent_id"] == '{"team":"a"}' and got[7]["customer_phone"] == "12345"
    assert got[7]["amount_promised"] == "1,234.50"


def test_repeated_lines_judged_once(spark):
    good = LINES[0]
    rows = payload_frame(spark, [good, good.replace("C1", "C9")]).unionByName(payload_frame(spark, [good]))
    verdicts = sorted((r["line_no"], r["reason"] or "") for r in judge_payload_lines(parse_payloads(rows)).collect())
    assert verdicts == [(1, ""), (1, "duplicate"), (2, "")]


def test_landing_order_decides_duplicates(spark):
    good = LINES[0]
    early = payload_frame(spark, [good.replace("connected", "Connected"), good], name="b.jsonl", at=T0)
    late = payload_frame(spark, [good], name="a.jsonl", at=T0 + dt.timedelta(hours=1))
    got = {(r["source_file"], r["line_no"]): r["reason"] for r in judge_payload_lines(parse_payloads(early.unionByName(late))).collect()}
    assert got == {("b.jsonl", 1): "bad_type", ("b.jsonl", 2): None, ("a.jsonl", 1): "duplicate"}


def test_lines_must_be_one_strict_json_object(spark):
    bad = [
        '{"call_id":"a"}{"call_id":"b"}',
        '{"call_id":"a"} x}',
        "{'call_id':'a'}",
        '{"amount_promised":NaN}',
        '{"call_id":"a"}]}',
        '{"call_id":"a"},{"call_id":"b"}',
    ]
    assert all(r["is_corrupt"] and r["call_id"] is None for r in parse_payloads(payload_frame(spark, bad)).collect())
    good = ['{"meta":{"amount_promised":1.0},"amount_promised":1.00}', '{"amount_promised":1E400}', "{}"]
    rows = parse_payloads(payload_frame(spark, good)).orderBy("line_no").collect()
    assert [r["amount_promised"] for r in rows] == ["1.00", "1E400", None] and not any(r["is_corrupt"] for r in rows)


def test_read_json_array_keeps_order_and_text(spark, tmp_root):
    from dialcast.operators.validation import judge
    from dialcast.sources.rawjson import read_json_array

    # Made-up hand-off file: the second record lacks its agent, the third repeats the first one's id.
    text = """[
      {"retry_flag": false, "amount_promised": 80.25, "disposition_code": "D11", "language": "Hindi",
       "call_outcome": "dropped", "start_time": "2025-04-02T06:15:09", "end_time": "2025-04-02T06:15:40",
       "customer_phone": "8123400567", "agent_id": "AGT_0312", "call_id": "CALL_730000000411"},
      {"call_id": "CALL_730000000412", "customer_phone": "8123400568", "language": "Hindi", "amount_promised": null},
      {"call_id": "CALL_730000000411", "agent_id": "AGT_0044", "customer_phone": "8123400999", "language": "Marathi",
       "call_outcome": "no_answer", "start_time": "2025-04-03T01:00:00", "end_time": "2025-04-03T01:00:05",
       "disposition_code": "D02", "retry_flag": "no"}
    ]"""
    path = Path(tmp_root) / "batch.json"
    path.write_text(text)
    raw = read_json_array(spark, str(path))
    rows = raw.orderBy("seq").collect()
    assert [r["seq"] for r in rows] == [0, 1, 2]
    assert rows[0]["amount_promised"] == "80.25" and rows[0]["retry_flag"] == "false"
    assert rows[1]["agent_id"] is None and rows[1]["amount_promised"] is None
    verdicts = {r["seq"]: r["reason"] for r in judge(raw).collect()}
    assert verdicts == {0: None, 1: "missing_field", 2: "duplicate"}


def test_read_json_array_parses_each_record_once(spark, tmp_root):
    from dialcast.sources.rawjson import read_json_array

    # Made-up hand-off file: elements that are no records become records without fields.
    path = Path(tmp_root) / "batch.json"
    path.write_text('[{"call_id": "C1", "language": 5}, null, "text", 7]')
    raw = read_json_array(spark, str(path))
    assert [(r.seq, r.call_id, r.language) for r in raw.orderBy("seq").collect()] == [
        (0, "C1", "5"), (1, None, None), (2, None, None), (3, None, None)
    ]
    # One for the array, one for its records.
    assert raw._jdf.queryExecution().optimizedPlan().toString().count("from_json(") == 2


def test_many_copies_expand_in_chunks(spark):
    good = LINES[0]
    # Made-up store where one line was saved 25 times and another once.
    rows = payload_frame(spark, [good, good.replace("C1", "C2")])
    many = rows.where(F.col("line_no") == 1)
    for _ in range(24):
        rows = rows.unionByName(many)
    got = judge_payload_lines(parse_payloads(rows), chunk_rows=4).collect()
    reasons = sorted((r["line_no"], r["reason"] or "") for r in got)
    assert reasons == [(1, "")] + [(1, "duplicate")] * 24 + [(2, "")]
