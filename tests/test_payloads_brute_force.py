"""Payload parsing equals Python's JSON parser on every stored line."""

import json

import pytest

from dialcast.schema import RECORD_FIELDS
from dialcast.sources.payloads import parse_payloads
from dialcast.sources.tables import call_payloads

JSON_BLANKS = " \t\r\n"


def expected(payload):
    text = payload.strip(JSON_BLANKS)
    try:
        obj = json.loads(text, parse_float=str, parse_int=str)
    except ValueError:
        return True, None
    if not isinstance(obj, dict):
        return True, None
    values = {}
    for field in RECORD_FIELDS:
        v = obj.get(field)
        if v is None:
            values[field] = None
        elif isinstance(v, bool):
            values[field] = "true" if v else "false"
        elif isinstance(v, (dict, list)):
            values[field] = "<container>"
        else:
            values[field] = v
    return False, values


@pytest.mark.parametrize("table", ["sf0.001", "odd"])
def test_parse_matches_python_json(spark, data_dir, table):
    folder = data_dir / table
    if not folder.exists():
        pytest.skip(f"no {table} tables")
    parsed = parse_payloads(call_payloads(spark, str(folder))).collect()
    assert parsed
    for row in parsed:
        corrupt, values = expected(row["payload"])
        assert row["is_corrupt"] == corrupt, row["payload"]
        if not corrupt:
            got = {f: row[f] for f in RECORD_FIELDS}
            for field, value in values.items():
                if value != "<container>":
                    assert got[field] == value, (field, row["payload"])
