"""Compare a Spark result with DuckDB SQL over the same stored tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = [
    "responses", "trade_tape", "chain_quotes", "perp_books", "instrument_meta", "watchlists",
    "option_books", "futures_quotes", "index_prices",
]


def duck_rows(sql: str, base_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(base_dir, t + '.parquet')}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def _key(row):
    return tuple("" if x is None else (round(x, 4) if isinstance(x, float) else str(x)) for x in row)


def assert_same(spark_df, sql: str, base_dir: str, tol: float = 1e-6) -> int:
    """Assert equal multisets of rows (floats within ``tol``); returns the row count."""
    columns = spark_df.columns
    got = sorted((tuple(norm(r[c]) for c in columns) for r in spark_df.collect()), key=_key)
    names, raw = duck_rows(sql, base_dir)
    idx = [names.index(c) for c in columns]
    want = sorted((tuple(norm(r[i]) for i in idx) for r in raw), key=_key)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        for a, b, c in zip(g, w, columns):
            if isinstance(a, float) or isinstance(b, float):
                assert a is not None and b is not None and math.isclose(a, b, rel_tol=tol, abs_tol=tol), (c, g, w)
            else:
                assert a == b, (c, g, w)
    return len(got)
