"""Tall-matrix operators: a table with one numeric array per row is the matrix X.

Products that reduce over rows (XᵀY) are summed per Arrow batch with NumPy
inside each task and then added up by a grouped aggregate, so each task emits
at most width² partial cells per batch however many rows it reads.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _stack(series: pd.Series, width: int) -> np.ndarray:
    if len(series) == 0:
        return np.zeros((0, width))
    return np.stack(series.to_numpy()).astype(float)


def cross_product(df: DataFrame, a: str, b: str | None = None) -> DataFrame:
    """AᵀB over all rows as ``(i, j, value)``; rows must have fixed-width arrays."""
    b = b or a
    first = df.select(F.size(a).alias("wa"), F.size(b).alias("wb")).first()
    if first is None:
        schema = "i int, j int, value double"
        return df.sparkSession.createDataFrame([], schema)
    wa, wb = int(first["wa"]), int(first["wb"])

    def partial(batches):
        total = np.zeros((wa, wb))
        for pdf in batches:
            if pdf.empty:
                continue
            x = _stack(pdf["_a"], wa)
            y = x if a == b else _stack(pdf["_b"], wb)
            total += x.T @ y
        ii, jj = np.meshgrid(np.arange(wa), np.arange(wb), indexing="ij")
        yield pd.DataFrame({"i": ii.ravel().astype("int32"), "j": jj.ravel().astype("int32"), "value": total.ravel()})

    cols = [F.col(a).cast("array<double>").alias("_a")]
    if b != a:
        cols.append(F.col(b).cast("array<double>").alias("_b"))
    parts = df.select(*cols).mapInPandas(partial, "i int, j int, value double")
    return parts.groupBy("i", "j").agg(F.sum("value").alias("value"))


def transpose_table(df: DataFrame, id_col: str, features: str, position: str = "position", value: str = "value") -> DataFrame:
    """Long form of the matrix: one ``(position, id, value)`` row per cell."""
    return df.select(F.posexplode(features).alias(position, value), id_col).select(position, id_col, value)


def matrix_summary(df: DataFrame, features: str) -> DataFrame:
    """Row count, width (largest row length) and the sum of all cells, in one pass."""
    return df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.max(F.size(features)).alias("width"),
        F.sum(F.aggregate(features, F.lit(0.0), lambda acc, x: acc + x)).alias("total"),
    )


def project_rows(
    df: DataFrame,
    features: str,
    weights: np.ndarray,
    bias: np.ndarray | None = None,
    out: str = "projected",
    activation: str | None = None,
) -> DataFrame:
    """Append X·W (+ b), optionally through a sigmoid, computed with NumPy per Arrow batch.

    For wide W, where one column expression per output unit would be slow.
    W is model-sized and travels inside the task closure.
    """
    weights = np.asarray(weights, dtype=float)
    bias = np.zeros(weights.shape[1]) if bias is None else np.asarray(bias, dtype=float)
    width = weights.shape[0]
    schema = T.StructType(df.schema.fields + [T.StructField(out, T.ArrayType(T.DoubleType()))])

    def apply(batches):
        for pdf in batches:
            if pdf.empty:
                pdf[out] = []
                yield pdf
                continue
            x = _stack(pdf[features], width)
            z = x @ weights + bias
            if activation == "sigmoid":
                z = 1.0 / (1.0 + np.exp(-z))
            pdf[out] = list(z)
            yield pdf

    return df.mapInPandas(apply, schema)


def explode_active_features(df: DataFrame, label: str, features: str, position: str = "index") -> DataFrame:
    """One ``(label, index)`` row per feature whose value equals 1."""
    cells = df.select(label, F.posexplode(features).alias(position, "_v"))
    return cells.where(F.col("_v") == 1).select(label, position)


def to_long(rows: Sequence[Sequence[float]]) -> list[tuple[int, int, float]]:
    """A small local matrix as (i, j, value) triples, for display tables."""
    return [(i, j, float(v)) for i, row in enumerate(rows) for j, v in enumerate(row)]
