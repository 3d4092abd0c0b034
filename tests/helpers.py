"""Comparison of Spark results with DuckDB results, ignoring row order."""

from __future__ import annotations

import math
import os
from datetime import datetime, timezone

import duckdb
import numpy as np
import pandas as pd


def duck_connection(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per Parquet table of the folder."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in sorted(os.listdir(folder)):
        if name.endswith(".parquet"):
            table = name[: -len(".parquet")]
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{os.path.join(folder, name)}')")
    return con


def _norm(value, digits: int = 9):
    if value is None:
        return None
    if isinstance(value, float | np.floating):
        if math.isnan(value):
            return "nan"
        return float(f"{float(value):.{digits}g}")
    if isinstance(value, pd.Timestamp):
        value = value.to_pydatetime()
    if isinstance(value, datetime):
        if value.tzinfo is not None:
            value = value.astimezone(timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, np.ndarray | list | tuple):
        return tuple(_norm(v, digits) for v in value)
    if isinstance(value, np.integer):
        return int(value)
    if isinstance(value, np.bool_):
        return bool(value)
    if hasattr(value, "isoformat"):
        return value.isoformat()
    return value


def _rows(records, columns, digits):
    return sorted((tuple(_norm(r[c], digits) for c in columns) for r in records), key=repr)


def spark_rows(df, digits: int = 9):
    columns = df.columns
    return columns, _rows([r.asDict(recursive=True) for r in df.collect()], columns, digits)


def duck_rows(con, sql: str, columns, digits: int = 9):
    rel = con.sql(sql)
    names = rel.columns
    records = [dict(zip(names, row)) for row in rel.fetchall()]
    return _rows(records, columns, digits)


def _close(a, b, rel: float) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-12)
    return a == b


def assert_same_rows(df, con, sql: str, digits: int = 7, rel: float = 1e-9):
    """Equal row multisets; rows are sorted on values rounded to ``digits``
    significant digits and floats then compared to a relative tolerance, since
    sums in another order differ in the last bits."""
    columns = df.columns
    records = [r.asDict(recursive=True) for r in df.collect()]
    rel_ = con.sql(sql)
    names = rel_.columns
    duck = [dict(zip(names, row)) for row in rel_.fetchall()]
    assert len(records) == len(duck), f"{len(records)} rows from Spark, {len(duck)} from DuckDB"

    def ordered(rows):
        full = [tuple(_norm(r[c], 17) for c in columns) for r in rows]
        keys = [repr(tuple(_norm(r[c], digits) for c in columns)) for r in rows]
        return [f for _, f in sorted(zip(keys, full), key=lambda kv: kv[0])]

    for g, w in zip(ordered(records), ordered(duck)):
        assert _close(g, w, rel), f"first difference: spark {g} duckdb {w}"
