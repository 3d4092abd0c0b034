"""Keyed uniform numbers.

``randomSplit`` and ``rand`` with a fixed seed pick different rows when the
partitioning changes.  A keyed draw depends only on its arguments: the first 8
hex digits of the MD5 of the colon-joined arguments, divided by 2^32.  The same
draw is written in DuckDB as
``CAST(concat('0x', substr(md5(s), 1, 8)) AS BIGINT) / 4294967296``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def _as_column(value) -> Column:
    if isinstance(value, Column):
        return value.cast("string")
    return F.lit(str(value))


def keyed_uniform(seed, *keys) -> Column:
    """A number in [0, 1) fixed by the seed and the keys (columns or literals)."""
    text = F.concat_ws(":", _as_column(seed), *[_as_column(k) for k in keys])
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint") / F.lit(TWO_POW_32)


def keyed_uniform_sql(seed, *keys: str) -> str:
    """The DuckDB form of :func:`keyed_uniform`; keys are SQL expressions."""
    parts = " || ':' || ".join([f"'{seed}'"] + [f"CAST({k} AS VARCHAR)" for k in keys])
    return f"(CAST(concat('0x', substr(md5({parts}), 1, 8)) AS BIGINT) / 4294967296.0)"
