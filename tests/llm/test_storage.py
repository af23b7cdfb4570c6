"""Places of binary files on the stores that clusters use."""

from __future__ import annotations

import pytest

from civicdesk.llm.storage import arrow_location


@pytest.mark.parametrize(
    ("given", "taken"),
    [
        ("/shared/a:b", "/shared/a:b"),
        ("file:/shared/a", "file:/shared/a"),
        ("hdfs://names:8020/a", "hdfs://names:8020/a"),
        ("s3a://bucket/a", "s3://bucket/a"),
        ("dbfs:/jobs/a", "/dbfs/jobs/a"),
        ("dbfs:///jobs/a", "/dbfs/jobs/a"),
        ("wasbs://box@store.blob.core.windows.net/a", "abfss://box@store.dfs.core.windows.net/a"),
    ],
)
def test_locations_are_named_as_arrow_names_them(given, taken):
    assert arrow_location(given) == taken
