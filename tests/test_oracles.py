"""Every job that has independent DuckDB SQL returns the same rows as that SQL.

The SQL files under ``velodock/sql`` state each result directly from the fetch logs with
DuckDB's JSON functions; they share no code with the Spark jobs.
"""

from __future__ import annotations

import pytest

from compare import diff, duckdb_rows
from velodock import jobs
from velodock.oracles import ORACLE_FILES, oracle_queries

SQL = oracle_queries()


@pytest.mark.parametrize("name", sorted(ORACLE_FILES))
def test_small_scale(spark, sf_small, name):
    cols, expected = duckdb_rows(sf_small, SQL[name])
    df = getattr(jobs, name)(spark, sf_small)
    assert list(df.columns) == cols
    problem = diff(df.collect(), expected)
    assert not problem, problem


@pytest.mark.parametrize("name", sorted(ORACLE_FILES))
def test_odd_rows(spark, odd_dir, name):
    cols, expected = duckdb_rows(odd_dir, SQL[name])
    problem = diff(getattr(jobs, name)(spark, odd_dir).collect(), expected)
    assert not problem, problem
