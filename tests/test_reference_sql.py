"""Every library job with reference SQL returns what DuckDB returns for that SQL.

Results are compared as multisets of rows, on the regular test folder and on
the small folder of odd rows (nulls, repeats, duplicate keys).
"""

from __future__ import annotations

import pytest

from civicdesk import jobs
from civicdesk.plans.sql import load_sql
from tests.conftest import as_multiset, duck, folder, rows_of

SQL = load_sql()
JOB_NAMES = sorted(name for name in SQL if hasattr(jobs, name))
FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("where", FOLDERS)
@pytest.mark.parametrize("name", JOB_NAMES)
def test_job_matches_reference_sql(spark, name, where):
    path = folder(where)
    result = getattr(jobs, name)(spark, path)
    expected_rel = duck(path).sql(SQL[name])
    assert result.columns == list(expected_rel.columns)
    got = as_multiset(rows_of(result.collect()))
    expected = as_multiset(rows_of(expected_rel.fetchall()))
    assert len(got) == len(expected)
    assert got == expected
