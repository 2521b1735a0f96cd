"""Every ledger job against a plain SQL statement of its result, run by DuckDB."""

from __future__ import annotations

import os

import duckdb
import pytest

from ledgerlens.operators.sql_equivalents import BY_QUERY
from ledgerlens.plans import ledger_jobs as jobs

from .rows import assert_same_rows

TABLES = ("ledger_lines", "name_fixes")


@pytest.fixture(scope="module")
def duck(sf001):
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(sf001, name)}.parquet')")
    yield con
    con.close()


@pytest.mark.parametrize("name", sorted(BY_QUERY))
def test_job_matches_sql(spark, sf001, duck, name):
    df = getattr(jobs, f"{name}_job")(spark, sf001)
    actual = [tuple(r) for r in df.collect()]
    cur = duck.execute(BY_QUERY[name])
    expected = cur.fetchall()
    assert [c[0] for c in cur.description] == df.columns
    assert_same_rows(actual, expected)
