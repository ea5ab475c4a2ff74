"""Every job that has reference SQL returns the same rows as DuckDB over the same tables."""

from __future__ import annotations

import pytest

from oracle import compare_frames, duck_connection
from runlytics.plans import JOBS
from runlytics.plans.reference_sql import reference_sql

SQL = reference_sql()
NAMES = sorted(SQL)


def test_every_reference_belongs_to_a_job():
    assert set(SQL) <= set(JOBS)


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sf001(spark, sf001, name):
    result = JOBS[name](spark, sf001).toPandas()
    expected = duck_connection(sf001).execute(SQL[name]).fetchdf()
    assert compare_frames(result, expected) == []


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_odd(spark, odd_dir, name):
    result = JOBS[name](spark, odd_dir).toPandas()
    expected = duck_connection(odd_dir).execute(SQL[name]).fetchdf()
    assert compare_frames(result, expected) == []
