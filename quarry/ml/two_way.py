"""Ratings of two sides that meet in a table of values, such as students and exams.

A value is explained as overall mean + rating of its row + rating of its column.
The ratings minimise the squared error plus their own squares, so that a row or
column with few values stays close to the mean.
"""

from __future__ import annotations

from itertools import islice

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows in one block; a task makes its blocks one after the other, so its memory does not follow its share of the rows.
ROWS_PER_BLOCK = 10_000


def column_ratings(cells: DataFrame, n_columns: int, tolerance: float = 1e-12) -> tuple[float, np.ndarray]:
    """The overall mean and the rating of each column from 0 to ``n_columns`` - 1.

    ``cells`` has distinct (``row``, ``column``) with ``n`` values that add up to
    ``total``.  A row's rating follows from those of its columns, so only the
    columns are solved for, by conjugate gradients.  Rows stay in cached blocks
    on the executors, and each pass adds up one array of a number per column.
    """
    by_row = cells.groupBy("row").agg(F.collect_list(F.struct("column", "n", "total")).alias("cells"))

    def block(rows):
        rows = iter(rows)
        while own := [[(c["column"], c["n"], c["total"]) for c in r["cells"]] for r in islice(rows, ROWS_PER_BLOCK)]:
            column, n, total = map(np.array, zip(*(c for row in own for c in row)))
            row = np.repeat(np.arange(len(own)), [len(row) for row in own])
            # The part of a row's sum that its own rating leaves unexplained.
            yield row, column, n.astype(np.float64), total.astype(np.float64), 1 / (1 + np.bincount(row, weights=n))

    blocks = by_row.select("cells").rdd.mapPartitions(block).persist(StorageLevel.MEMORY_AND_DISK)

    def sums(column: np.ndarray, n: np.ndarray, row: np.ndarray, part: np.ndarray, values: np.ndarray) -> np.ndarray:
        left = np.bincount(row, weights=values) * part
        return np.append(np.bincount(column, weights=values - n * left[row], minlength=n_columns), left.sum())

    def product(x: np.ndarray) -> np.ndarray:
        out = blocks.map(lambda b: sums(b[1], b[2], b[0], b[4], b[2] * (x[-1] + x[b[1]]))).treeAggregate(np.zeros(n_columns + 1), np.add, np.add)
        out[:-1] += x[:-1]
        return out

    wanted = blocks.map(lambda b: sums(b[1], b[2], b[0], b[4], b[3])).treeAggregate(np.zeros(n_columns + 1), np.add, np.add)
    weights = blocks.map(lambda b: np.append(np.bincount(b[1], weights=b[2], minlength=n_columns), (1 - b[4]).sum()))
    scale = np.maximum(weights.treeAggregate(np.zeros(n_columns + 1), np.add, np.add) + np.append(np.ones(n_columns), 0), 1e-9)
    x, rest = np.zeros(n_columns + 1), wanted
    direction = eased = rest / scale
    size = first = rest @ eased
    while size > tolerance**2 * first:
        moved = product(direction)
        step = size / (direction @ moved)
        x, rest = x + step * direction, rest - step * moved
        eased = rest / scale
        size, before = rest @ eased, size
        direction = eased + size / before * direction
    blocks.unpersist()
    return float(x[-1]), x[:-1]
