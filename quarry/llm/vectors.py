"""Checks and packing of embedding vectors for block-wise work in numpy."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_vectors(rows: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """(``id``, ``vector`` of doubles) of the rows whose vector can be compared.

    Null and zero vectors, vectors with null or non-finite components, and
    vectors of another length than most are left out.
    """
    vector = F.col("vector")
    numbers = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = rows.select(F.col(id_column).alias("id"), F.col(vector_column).cast("array<double>").alias("vector")).where(
        vector.isNotNull() & F.coalesce(numbers, F.lit(False)) & F.exists(vector, lambda x: x != 0)
    )
    common = usable.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return usable.where(F.size("vector") == (common["size"] if common else 0))


def matrix(vectors: pd.Series) -> np.ndarray:
    """The vectors of a column as rows of a matrix."""
    return np.stack(vectors.to_numpy()).astype(np.float64)
