"""The as-of join against a plain search.  All rows are made up for the tests."""

from __future__ import annotations

import numpy as np

from quarry.operators.as_of import as_of_join


def test_equals_a_plain_search(spark):
    rng = np.random.default_rng(6)
    days = rng.integers(0, 300, (400, 2)).tolist()
    left = [(None if d % 50 == 49 else k % 4, d, i) for i, (d, k) in enumerate(days[:250])]
    right = [(k % 3, d, f"r{i}") for i, (d, k) in enumerate(days[250:])]
    to_date = "CAST(date_add(DATE '2026-01-01', {}) AS timestamp) AS {}"
    events = spark.createDataFrame(left, "who int, day int, row int").selectExpr("*", to_date.format("day", "at"))
    records = spark.createDataFrame(right, "who int, since_day int, name string").selectExpr("*", to_date.format("since_day", "since"))
    found = {r["row"]: r["seen"] and (r["seen"]["since_day"], r["seen"]["name"]) for r in as_of_join(events, records, "who", "at", "since").collect()}
    want = {i: max(((d, n) for k, d, n in right if k == who and d <= day), default=None) for who, day, i in left}
    assert found == {i: w for i, w in want.items() if left[i][0] is not None} | {i: None for i in want if left[i][0] is None}
