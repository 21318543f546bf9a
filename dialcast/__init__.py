"""dialcast: Spark-native ETL and analytics for voice-agent call logs.

The package validates raw call records in arrival order, enriches the
accepted ones into a curated ``calls`` table, loads that table atomically
with an audit log, and answers business and data-quality questions over it.

Layout:

* ``functions``  - column expressions (strict time parsing, amount and flag
  parsing, half-up percentages, deterministic random draws).
* ``operators``  - DataFrame -> DataFrame building blocks: validation,
  enrichment, reports, quality profiles, sketches, models, synthetic data.
* ``sources``    - readers and writers: declared-schema table reads, JSON
  Lines payload parsing, JSON hand-off files.
* ``plans``      - whole jobs: the batch ETL, incremental and daily loads,
  exports and report runs, built on an atomic table store.
* ``streaming``  - Structured Streaming versions of ingest and live boards.
"""

from dialcast.schema import (
    CALL_COLUMNS,
    RECORD_FIELDS,
    REQUIRED_FIELDS,
    VALID_LANGUAGES,
    VALID_OUTCOMES,
)

__all__ = [
    "CALL_COLUMNS",
    "RECORD_FIELDS",
    "REQUIRED_FIELDS",
    "VALID_LANGUAGES",
    "VALID_OUTCOMES",
]
