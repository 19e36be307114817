"""Each query with reference SQL returns the same rows as DuckDB on the sf0.01 tables."""

from __future__ import annotations

import pytest

from kilang import jobs
from kilang.plans.reference_sql import REFERENCE_SQL
from tests.compare import assert_same_rows

LIBRARY_JOBS = sorted(name for name in REFERENCE_SQL if hasattr(jobs, name))


@pytest.mark.parametrize("name", LIBRARY_JOBS)
def test_matches_reference_sql(spark, sf001, duck_sf001, name):
    df = getattr(jobs, name)(spark, sf001)
    actual = [tuple(r) for r in df.collect()]
    expected = duck_sf001.execute(REFERENCE_SQL[name]).fetchall()
    assert_same_rows(actual, expected)
