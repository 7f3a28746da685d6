"""Compare a Spark result with DuckDB SQL over the same Parquet tables, as multisets.

Doubles are compared after rounding to six decimals; integers and doubles
compare by value; null and NaN stay distinct.
"""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb

DIGITS = 6


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, (int, float)):
        f = float(v)
        if math.isnan(f):
            return "NaN"
        if math.isinf(f):
            return "inf" if f > 0 else "-inf"
        r = round(f, DIGITS)
        return 0.0 if r == 0 else r
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, (dt.date, dt.time)):
        return v.isoformat()
    if hasattr(v, "__float__"):
        return _norm(float(v))
    return v


def _key(row):
    return tuple((x is None, type(x).__name__, x if x is not None else 0) for x in row)


def normalise(rows) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=_key)


def diff(spark_df, data_dir: str, sql: str, max_show: int = 3) -> str | None:
    """None when equal; otherwise a short description of the first differences."""
    got_cols = spark_df.columns
    got = spark_df.collect()
    want_cols, want = duckdb_rows(data_dir, sql)
    if list(got_cols) != list(want_cols):
        return f"columns differ: {list(got_cols)} vs {list(want_cols)}"
    g, w = normalise(got), normalise(want)
    if len(g) != len(w):
        return f"row counts differ: spark {len(g)} vs duckdb {len(w)}"
    bad = [(a, b) for a, b in zip(g, w) if a != b]
    if bad:
        return f"{len(bad)} rows differ, e.g. " + "; ".join(f"spark {a} / duckdb {b}" for a, b in bad[:max_show])
    return None
