"""Every query with a plain-SQL statement returns the same rows on Spark as the statement does on DuckDB."""

from __future__ import annotations

import os

import pytest
from compare import compare, duckdb_rows

from deskpulse.operators.duckdb_sql import ORACLE_SQL
from deskpulse.plans import jobs

def _check(spark, tables_dir, name):
    df = getattr(jobs, name)(spark, tables_dir)
    cols, expected = duckdb_rows(tables_dir, ORACLE_SQL[name])
    assert df.columns == cols
    problems = compare([tuple(r) for r in df.collect()], expected)
    assert not problems, "\n".join(problems)


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_matches_sql_statement(spark, small_tables, name):
    _check(spark, small_tables, name)


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_matches_sql_statement_on_odd_rows(spark, data_root, name):
    _check(spark, os.path.join(data_root, "odd"), name)
