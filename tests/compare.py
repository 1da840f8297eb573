"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duckdb_rows(folder: str, sql: str, extra_views: dict[str, str] | None = None):
    con = duckdb.connect()
    for path in filter(os.path.isfile, glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    for name, body in (extra_views or {}).items():
        con.execute(f"CREATE VIEW {name} AS {body}")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(r) for r in cur.fetchall()]


def _norm(v, places: int):
    if v is None:
        return None
    if isinstance(v, dict):
        return tuple(_norm(x, places) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        r = round(v, places)
        return 0.0 if r == 0 else r
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def normalise(rows, places: int = 6):
    out = [tuple(_norm(v, places) for v in r) for r in rows]
    return sorted(out, key=repr)


def assert_same(spark_df, folder: str, sql: str, places: int = 6, drop: tuple[str, ...] = ()):
    """Equal columns and rows, leaving the columns in ``drop`` out of both sides."""
    cols, expected = duckdb_rows(folder, f"SELECT * EXCLUDE ({', '.join(drop)}) FROM ({sql})" if drop else sql)
    df = spark_df.drop(*drop) if drop else spark_df
    assert df.columns == cols, (df.columns, cols)
    got = [tuple(r) for r in df.collect()]
    n_got, n_exp = normalise(got, places), normalise(expected, places)
    assert len(n_got) == len(n_exp), (len(n_got), len(n_exp))
    mismatches = [(a, b) for a, b in zip(n_got, n_exp) if a != b]
    assert not mismatches, mismatches[:5]
