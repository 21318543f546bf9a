"""Every job with reference SQL returns the same rows as the DuckDB statement."""

import pytest

from dialcast import jobs
from dialcast.sql import reference_names, reference_sql
from dialcast.testing import duckdb_result, multiset_diff

NAMES = [n for n in reference_names() if hasattr(jobs, n)]

# Reports whose row order is part of the result.
ORDERED = {
    "connect_rate_by_language",
    "callback_rate_by_hour",
    "duration_analysis",
    "top_agents",
    "call_volume_by_date",
    "reject_breakdown",
    "bucket_breakdown",
    "language_daily_connect_trend",
    "roster_coverage",
    "reject_trend_by_day",
    "late_arrival_report",
    "preview_calls",
    "top_customers",
    "daily_incremental_load",
}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def table_dir(request, data_dir):
    path = data_dir / request.param
    if not path.exists():
        pytest.skip(f"no {request.param} tables")
    return str(path)


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference(spark, table_dir, name):
    df = getattr(jobs, name)(spark, table_dir)
    got = [tuple(r) for r in df.collect()]
    cols, ref = duckdb_result(table_dir, reference_sql(name))
    assert list(df.columns) == cols
    only_spark, only_ref = multiset_diff(got, ref)
    assert not only_spark and not only_ref, (only_spark, only_ref)
    if name in ORDERED:
        from dialcast.testing import normalise

        assert [normalise([r]) for r in got] == [normalise([r]) for r in ref]
