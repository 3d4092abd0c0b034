"""Element-wise math on numeric array columns, as Spark higher-order functions.

These replace a local matrix class: each row holds one numeric array, and
every operation is a column expression evaluated inside the task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _arr(values: Sequence[float]) -> Column:
    return F.array(*[F.lit(float(v)) for v in values])


def dot(a: Column, b: Column) -> Column:
    """Σ a_i b_i (arrays of equal length)."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, x: acc + x)


def vector_sum(a: Column) -> Column:
    """Σ a_i."""
    return F.aggregate(a, F.lit(0.0), lambda acc, x: acc + x)


def vector_distance(a: Column, b: Column, squared: bool = False) -> Column:
    """Euclidean distance between two arrays, or its square."""
    sq = F.aggregate(F.zip_with(a, b, lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda acc, x: acc + x)
    return sq if squared else F.sqrt(sq)


def cosine_similarity(a: Column, b: Column) -> Column:
    """a·b / √((a·a)(b·b)); null when either vector is all zeros."""
    return F.try_divide(dot(a, b), F.sqrt(dot(a, a) * dot(b, b)))


def vector_arithmetic(a: Column, op: str, b: Column | float | None = None) -> Column:
    """Element-wise add, subtract, multiply, divide, power (by array or scalar), negate,
    reciprocal and exp.  Inputs are never modified."""
    if op == "negate":
        return F.transform(a, lambda x: -x)
    if op == "reciprocal":
        return F.transform(a, lambda x: F.try_divide(F.lit(1.0), x))
    if op == "exp":
        return F.transform(a, lambda x: F.exp(x))
    binary = {
        "add": lambda x, y: x + y,
        "subtract": lambda x, y: x - y,
        "multiply": lambda x, y: x * y,
        "divide": lambda x, y: F.try_divide(x, y),
        "power": lambda x, y: F.pow(x, y),
    }[op]
    if isinstance(b, Column):
        return F.zip_with(a, b, binary)
    return F.transform(a, lambda x: binary(x, F.lit(float(b))))


def sigmoid(x: Column) -> Column:
    """1 / (1 + e^(−x)), without overflow for large |x|."""
    return F.when(x >= 0, 1.0 / (1.0 + F.exp(-x))).otherwise(F.exp(x) / (1.0 + F.exp(x)))


def vector_sigmoid(a: Column) -> Column:
    """σ per element."""
    return F.transform(a, sigmoid)


def softplus(x: Column) -> Column:
    """ln(1 + e^x) written as max(x, 0) + ln(1 + e^(−|x|)), which never overflows."""
    return F.greatest(x, F.lit(0.0)) + F.log1p(F.exp(-F.abs(x)))


def vector_threshold(a: Column, b: Column) -> Column:
    """1 where a > b, else 0.  Against uniform draws b this is a Bernoulli sample of a."""
    return F.zip_with(a, b, lambda x, y: F.when(x > y, F.lit(1)).otherwise(F.lit(0)))


def bias_term(a: Column, action: str) -> Column:
    """Prepend a constant 1 (``insert``), reset the first element to 1 (``fix``), or drop it."""
    if action == "insert":
        return F.concat(F.array(F.lit(1.0)), a)
    if action == "fix":
        return F.concat(F.array(F.lit(1.0)), F.slice(a, 2, F.size(a)))
    if action == "drop":
        return F.slice(a, 2, F.size(a))
    raise ValueError(f"unknown bias action {action!r}")


def project(a: Column, weights: Sequence[Sequence[float]], bias: Sequence[float] | None = None) -> Column:
    """a·W (+ bias) for a small matrix W given as rows, one expression per output unit.

    Suited to narrow layers; wide ones go through Arrow batches instead
    (see ``quarry.operators.matrix.project_rows``).
    """
    n_out = len(weights[0])
    outs = []
    for j in range(n_out):
        col = [row[j] for row in weights]
        term = dot(a, _arr(col))
        if bias is not None:
            term = term + F.lit(float(bias[j]))
        outs.append(term)
    return F.array(*outs)


def project_transposed(h: Column, weights: Sequence[Sequence[float]], bias: Sequence[float] | None = None) -> Column:
    """h·Wᵀ (+ bias): from the output side of W back to its input side."""
    outs = []
    for i, row in enumerate(weights):
        term = dot(h, _arr(row))
        if bias is not None:
            term = term + F.lit(float(bias[i]))
        outs.append(term)
    return F.array(*outs)
