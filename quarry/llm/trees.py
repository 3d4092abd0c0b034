"""Fitted Spark ML tree models as plain data, to be used outside of ``transform``.

A row-wise model call needs one row for each candidate.  Read out as data, the
trees can score candidates while they are still in an array of their document,
as column expressions or in numpy.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


class Split(NamedTuple):
    """An inner node: rows with ``feature`` <= ``limit`` go to ``low``, others to ``high``."""

    feature: int
    limit: float
    low: Split | float
    high: Split | float


def read_trees(model) -> list[tuple[float, Split | float]]:
    """(weight, root) of each tree of a fitted Spark ML ensemble with continuous features."""
    lines = [line.strip() for line in model.toDebugString.splitlines()]
    weights = [float(m[1]) for line in lines if (m := re.match(r"Tree \d+ \(weight ([\d.Ee+-]+)\)", line))]
    nodes = iter([line for line in lines if line.startswith(("If", "Else", "Predict"))])

    def node() -> Split | float:
        line = next(nodes)
        if line.startswith("Predict"):
            return float(line.split(":")[1])
        feature, limit = re.match(r"If \(feature (\d+) <= ([^)]+)\)", line).groups()
        low = node()
        next(nodes)
        return Split(int(feature), float(limit), low, node())

    return [(weight, node()) for weight in weights]


def tree_column(tree: Split | float, features: list[Column]) -> Column:
    """The tree's prediction as a column expression."""
    if isinstance(tree, float):
        return F.lit(tree)
    return F.when(features[tree.feature] <= tree.limit, tree_column(tree.low, features)).otherwise(tree_column(tree.high, features))


def tree_values(tree: Split | float, features: np.ndarray) -> np.ndarray:
    """The tree's prediction for each row of a feature matrix."""
    if isinstance(tree, float):
        return np.full(len(features), tree)
    low = features[:, tree.feature] <= tree.limit
    return np.where(low, tree_values(tree.low, features), tree_values(tree.high, features))
