"""Helpers that run a query on Spark and its SQL statement on DuckDB and compare the rows."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

TABLES = ["call_feed", "ticket_feed", "roster_extract", "agent_dim", "department_dim", "run_log", "source_marks"]


def tables_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, Decimal):
        return ("n", float(v))
    if isinstance(v, float):
        return ("n", v)
    if isinstance(v, int):
        return ("n", float(v))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v)
    if isinstance(v, dt.date):
        return ("d", v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _close(a, b) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple) and len(a) == 2 and a[:1] == b[:1] == ("n",):
        x, y = a[1], b[1]
        if math.isnan(x) and math.isnan(y):
            return True
        return abs(x - y) <= 1e-9 * max(1.0, abs(x), abs(y))
    return a == b


def _key(row):
    return tuple((0, "") if v is None else (1, repr(v)) for v in row)


def compare(spark_rows: list[tuple], duck_rows: list[tuple]) -> list[str]:
    """Differences between two row multisets (order ignored), as readable lines; empty when equal."""
    left = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    right = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=_key)
    problems = []
    if len(left) != len(right):
        problems.append(f"row count {len(left)} (spark) != {len(right)} (duckdb)")
    for i, (a, b) in enumerate(zip(left, right)):
        if len(a) != len(b) or not all(_close(x, y) for x, y in zip(a, b)):
            problems.append(f"row {i}: spark={a} duckdb={b}")
            if len(problems) > 8:
                break
    return problems
