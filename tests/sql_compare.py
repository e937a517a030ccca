"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb


def duck(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[:-len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.{digits}g}")
    if hasattr(v, "as_integer_ratio") and not isinstance(v, (int, bool)):
        return float(f"{float(v):.{digits}g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x, digits) for x in v.values())
    return v


def rows_of(records, digits=10):
    return sorted((tuple(_norm(v, digits) for v in r) for r in records), key=repr)


def _key(row):
    return tuple(v for v in row if not isinstance(v, float))


def _close(a, b) -> bool:
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, float):
            if not math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9):
                return False
        elif x != y:
            return False
    return True


def assert_same(spark_df, data_dir: str, sql: str, digits: int = 15):
    """Same rows in any order; floats equal to about nine significant digits."""
    cols, expected = duck(data_dir, sql)
    got = spark_df.select(*cols).collect()
    g, e = rows_of(got, digits), rows_of(expected, digits)
    pool: dict = {}
    for row in e:
        pool.setdefault(_key(row), []).append(row)
    missing = []
    for row in g:
        cands = pool.get(_key(row), [])
        hit = next((i for i, c in enumerate(cands) if _close(row, c)), None)
        if hit is None:
            missing.append(row)
        else:
            cands.pop(hit)
    left = [r for rows in pool.values() for r in rows]
    if missing or left or len(g) != len(e):
        raise AssertionError(
            f"{len(g)} rows vs {len(e)} expected\nonly in spark: {missing[:5]}\nonly in duckdb: {left[:5]}")
