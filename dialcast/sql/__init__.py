"""Reference SQL (DuckDB dialect) stating what each job returns.

Each ``<job>.sql`` file is the body of one query. Unless its first line is
``-- standalone`` it continues ``calls_base.sql``, which defines the verdicts
and the curated calls straight from the validation rules, or builds on the
results of other jobs. Tests run these
statements in DuckDB over the same Parquet tables and compare the results
with the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent
_BASE = "calls_base"
# What stands before this line defines other records under the name raw_calls.
RECORDS = "-- calls of these records\n"
# A body that begins with this and the names of other jobs selects from their results.
RESULTS = "-- over the results of "


def reference_names() -> list[str]:
    """Names of the jobs that have reference SQL."""
    return sorted(p.stem for p in _HERE.glob("*.sql") if p.stem != _BASE)


def reference_sql(name: str) -> str:
    """The complete reference statement of one job."""
    return complete_statement((_HERE / f"{name}.sql").read_text())


def complete_statement(body: str) -> str:
    """A query body made complete: standalone bodies as they are, others
    continuing the shared definitions of verdicts and calls."""
    if body.startswith("-- standalone"):
        return body
    if body.startswith(RESULTS):
        names, rest = body[len(RESULTS) :].split("\n", 1)
        results = ",\n".join(f"{name} AS (\n{reference_sql(name)})" for name in names.split(", "))
        return f"WITH {results}\n{rest}"
    base = (_HERE / f"{_BASE}.sql").read_text().rstrip()
    if RECORDS in body:
        records, body = body.split(RECORDS)
        base = f"{records.rstrip()},\n{base[base.index('WITH') + 4:].lstrip()}"
    lines = body.splitlines()
    first = 1 if lines and lines[0].startswith("--") else 0
    rest = "\n".join(lines[first:]).lstrip()
    return f"{base}\n{rest}"
