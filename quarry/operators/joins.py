"""Joins whose strategy is chosen from a measured size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A side is broadcast only when it has at most this many rows (and columns are
# narrow): every executor then holds a copy.  Larger sides take a shuffle join,
# where adaptive execution splits skewed keys.
BROADCAST_ROW_LIMIT = 2_000_000


def join_small(
    big: DataFrame,
    small: DataFrame,
    on: str | Sequence[str] | Column,
    how: str = "inner",
    *,
    max_rows: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Join ``big`` to ``small``, broadcasting ``small`` only after counting it.

    The count runs ``small`` once, so cache it first if it is costly to build.
    Beyond ``max_rows`` the join is a shuffle join.
    """
    if small.count() <= max_rows:
        small = F.broadcast(small)
    return big.join(small, on, how)


def equi_join(left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner") -> DataFrame:
    """Inner (or other) join on equal keys; Spark picks the strategy."""
    return left.join(right, on, how)
