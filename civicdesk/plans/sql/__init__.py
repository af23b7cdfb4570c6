"""Reference SQL for the queries, in DuckDB's dialect, one file per query.

Each file states what its query returns over the input tables registered as
views under their own names (`service_requests`, `raw_records`,
`run_requests`, `dashboard_filters`). Tests run them in DuckDB and compare
with the Spark results.
"""

from __future__ import annotations

from pathlib import Path

SQL_FOLDER = Path(__file__).parent


def load_sql() -> dict[str, str]:
    """All reference SQL texts by query name."""
    return {path.stem: path.read_text() for path in sorted(SQL_FOLDER.glob("*.sql"))}
