"""Run reference SQL in DuckDB over a table folder and compare with Spark."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from collections import Counter

import duckdb
from pyspark.sql import DataFrame


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item") and not isinstance(v, (str, bytes, float)):
        return _norm(v.item())
    return v


def _sort_key(row: tuple) -> tuple:
    # Floats are coarsened only for ordering; values are compared with a
    # tolerance, since sums of doubles depend on summation order.
    return tuple(
        (0, "") if v is None else (1, round(v, 3)) if isinstance(v, float) else (2, str(v)) for v in row
    )


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, float) or isinstance(b, float):
        return isinstance(a, (int, float)) and isinstance(b, (int, float)) and math.isclose(a, b, abs_tol=1e-9)
    return a == b


def spark_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def same_rows(a_rows: list[tuple], b_rows: list[tuple]) -> tuple[bool, list, list]:
    a = sorted((tuple(_norm(v) for v in r) for r in a_rows), key=_sort_key)
    b = sorted((tuple(_norm(v) for v in r) for r in b_rows), key=_sort_key)
    if len(a) != len(b):
        return False, list((Counter(a) - Counter(b)).elements())[:5], list((Counter(b) - Counter(a)).elements())[:5]
    bad = [(x, y) for x, y in zip(a, b) if len(x) != len(y) or not all(_close(p, q) for p, q in zip(x, y))]
    return not bad, [x for x, _ in bad[:5]], [y for _, y in bad[:5]]


def assert_same_rows(df: DataFrame, tables_dir: str, sql: str) -> None:
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(tables_dir, sql)
    assert s_cols == d_cols, f"columns differ: {s_cols} vs {d_cols}"
    ok, only_s, only_d = same_rows(s_rows, d_rows)
    if not ok:
        raise AssertionError(
            f"{len(s_rows)} spark rows vs {len(d_rows)} duckdb rows; "
            f"only in spark: {only_s}; only in duckdb: {only_d}"
        )
