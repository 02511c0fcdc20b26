"""Helpers to compare a Spark result with a DuckDB result of the same query.

Values are normalised to plain Python (timestamps to UTC microseconds, dates
to ISO text, integral floats to ints); rows are matched after sorting, and
floats are compared with a relative tolerance, since sums may run in any order.
"""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["repo_listing", "catalog_lines", "broker_slots", "broker_lines", "request_log", "reply_log",
          "sample_lines", "linear_models"]


def tables_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duck(tables: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables}/{t}.parquet')")
    return con.execute(sql).df()


def norm(v):
    if v is None:
        return None
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(norm(x) for x in v)
    if isinstance(v, (str, bytes)):
        return v
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if isinstance(v, (np.integer, int)):
        return int(v)
    if isinstance(v, (np.floating, float)):
        f = float(v)
        if math.isnan(f):
            return None
        if f.is_integer() and abs(f) < 2 ** 62:
            return int(f)
        return f
    if v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        if v.hour == 0 and v.minute == 0 and v.second == 0 and v.microsecond == 0 and v.nanosecond == 0:
            return ("ts", int(v.value // 1000))
        return ("ts", int(v.value // 1000))
    if isinstance(v, dt.datetime):
        return norm(pd.Timestamp(v))
    if isinstance(v, dt.date):
        return ("ts", int(pd.Timestamp(v).value // 1000))
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def _sort_key(v):
    if isinstance(v, float):
        return ("n", float(f"{v:.4g}"))
    if isinstance(v, int) and not isinstance(v, bool):
        return ("n", float(v))
    if isinstance(v, tuple):
        return ("t", tuple(_sort_key(x) for x in v))
    return ("o", "" if v is None else str(v))


def rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = [tuple(norm(v) for v in rec) for rec in df[columns].itertuples(index=False, name=None)]
    return sorted(out, key=lambda r: tuple(_sort_key(x) for x in r))


def close(a, b, rel: float = 1e-9, abs_tol: float = 1e-9) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, rel, abs_tol) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def mismatches(spark_rows: list[tuple], duck_rows: list[tuple], rel: float = 1e-9) -> list[tuple]:
    if len(spark_rows) != len(duck_rows):
        return [("row count", len(spark_rows), len(duck_rows))]
    return [(a, b) for a, b in zip(spark_rows, duck_rows) if not close(a, b, rel)]


def spark_pdf(df) -> pd.DataFrame:
    return pd.DataFrame([tuple(r) for r in df.collect()], columns=df.columns)
