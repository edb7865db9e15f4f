"""Helpers to compare a Spark result with DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from pathlib import Path

import duckdb

TABLES = ("mediciones", "mediciones_feed", "panel_requests")
SQL_ROOT = Path(__file__).resolve().parent.parent / "airlens"


def reference_sql(name: str) -> str:
    """The SQL of a job; that of jobs over cleaned readings is put behind the SQL that cleans them."""
    matches = sorted(SQL_ROOT.rglob(f"{name}.sql"))
    if not matches:
        raise FileNotFoundError(name)
    sql = matches[0].read_text()
    if "FROM clean_readings" in sql:
        return f"WITH clean_readings AS MATERIALIZED (\n{reference_sql('clean_readings')})\nSELECT * FROM (\n{sql})"
    return sql


def all_reference_sql_names() -> list[str]:
    return sorted(p.stem for p in SQL_ROOT.rglob("*.sql"))


def duckdb_rows(tables_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = Path(tables_dir) / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def norm_rows(rows):
    return [tuple(_norm(v) for v in r) for r in rows]


def assert_same(spark_df, tables_dir: str, sql: str, ordered: bool = False):
    cols, expected = duckdb_rows(tables_dir, sql)
    assert spark_df.columns == cols, (spark_df.columns, cols)
    got = norm_rows(spark_df.collect())
    exp = norm_rows(expected)
    if ordered:
        assert got == exp
    else:
        missing = Counter(exp) - Counter(got)
        extra = Counter(got) - Counter(exp)
        assert not missing and not extra, (list(missing.items())[:5], list(extra.items())[:5])
