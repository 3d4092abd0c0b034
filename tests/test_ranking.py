"""Row numbers over buckets equal those of one plain sort."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from quarry.operators.ranking import even_buckets, number_rows


def _frame(spark):
    rng = np.random.default_rng(5)
    keys = rng.permutation(4_000).tolist()
    rows = [(None if k % 3 == 0 else f"g{k % 5}", k * 7 - 900, i) for i, k in enumerate(keys)]
    return rows, spark.createDataFrame(rows, "part string, value bigint, row int")


def test_numbers_within_groups_and_over_all(spark):
    rows, frame = _frame(spark)
    bucket = even_buckets(frame, F.col("value"), rows_per_bucket=300)
    assert 10 <= frame.select(bucket.alias("b")).distinct().count() <= 15
    whole = number_rows(frame, ["value"], bucket=bucket, out="n", start=0)
    assert [r["n"] for r in whole.orderBy("value").collect()] == list(range(len(rows)))
    down = number_rows(frame, [F.col("value").desc()], ["part"], bucket=-bucket)
    assert down.columns == ["part", "value", "row", "position"]
    found = {(r["part"], r["value"]): r["position"] for r in down.collect()}
    for part in {p for p, _, _ in rows}:
        values = sorted((v for p, v, _ in rows if p == part), reverse=True)
        assert [found[part, v] for v in values] == list(range(1, len(values) + 1))


def test_numbers_of_equal_values_and_empty_tables(spark):
    frame = spark.createDataFrame([(1, i) for i in range(50)] + [(None, 50)], "value int, row int")
    bucket = even_buckets(frame, F.col("value"), rows_per_bucket=10)
    numbered = number_rows(frame, ["value", "row"], bucket=bucket).orderBy("position").collect()
    assert [r["row"] for r in numbered] == [50, *range(50)]
    none = frame.limit(0)
    assert number_rows(none, ["row"], bucket=even_buckets(none, F.col("value"))).count() == 0
