"""Every query with reference SQL matches DuckDB over the same sf0.01 tables."""

from __future__ import annotations

import os
from pathlib import Path

import compare
import pytest

from creditguard.plans import jobs, sql_checks
from creditguard.streaming import jobs as stream_jobs


def _job(name):
    return getattr(jobs, name, None) or getattr(stream_jobs, name)


@pytest.mark.parametrize("name", sql_checks.query_names())
def test_matches_reference_sql(spark, sf001, name):
    compare.assert_same(_job(name)(spark, sf001), sf001, sql_checks.sql(name))


@pytest.mark.parametrize("name", sql_checks.query_names())
def test_matches_reference_sql_on_odd_rows(spark, name):
    """The small copy with nulls, repeated rows and repeated keys."""
    folder = Path(os.environ["TEST_DATA_DIR"]) / "odd"
    if not folder.exists():
        pytest.skip("no odd-rows copy of the tables")
    compare.assert_same(_job(name)(spark, str(folder)), str(folder), sql_checks.sql(name))
