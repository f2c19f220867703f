"""Order-insensitive comparison of a Spark result with a DuckDB result over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ("impressions", "devices", "sessions", "messaging_ids", "survey_responses",
          "app_catalog", "content", "monthly_ltv")


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(base, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item(), digits)
    if isinstance(v, bool):
        return int(v)
    return v


def spark_rows(df, digits: int = 9):
    return Counter(tuple(_norm(x, digits) for x in r) for r in df.collect())


def duck_rows(con, sql: str, digits: int = 9):
    return Counter(tuple(_norm(x, digits) for x in r) for r in con.execute(sql).fetchall())


def assert_same(df, con, sql: str, digits: int = 9) -> int:
    cols = con.execute(f"SELECT * FROM ({sql}) LIMIT 0").description
    names = [c[0] for c in cols]
    assert list(df.columns) == names, f"columns differ: spark {df.columns} vs sql {names}"
    a, b = spark_rows(df, digits), duck_rows(con, sql, digits)
    if a != b:
        only_a = list((a - b).items())[:5]
        only_b = list((b - a).items())[:5]
        raise AssertionError(
            f"rows differ: spark {sum(a.values())} vs sql {sum(b.values())}; "
            f"spark-only {only_a}; sql-only {only_b}")
    return sum(a.values())
