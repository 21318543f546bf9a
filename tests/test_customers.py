"""Per-phone ordered steps give the same answer whatever the bucket width."""

import pytest

from dialcast.jobs import calls_table
from dialcast.operators.customers import callback_followup, customer_call_sessions


@pytest.fixture(scope="module")
def calls(spark, data_dir):
    return calls_table(spark, str(data_dir / "sf0.001")).cache()


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.mark.parametrize("width", [60, 900, 86400, 10**9])
def test_followup_independent_of_bucket_width(calls, width):
    assert rows(callback_followup(calls, bucket_seconds=width)) == rows(callback_followup(calls))


@pytest.mark.parametrize("width, gap", [(60, 86400), (900, 3600), (10**9, 86400), (3600, 600)])
def test_sessions_independent_of_bucket_width(calls, width, gap):
    one_bucket_per_gap = customer_call_sessions(calls, gap_seconds=gap, bucket_seconds=gap)
    assert rows(customer_call_sessions(calls, gap_seconds=gap, bucket_seconds=width)) == rows(one_bucket_per_gap)
