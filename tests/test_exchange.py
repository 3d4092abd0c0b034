"""Files keep every value apart.  All rows are made up for the tests."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest

from quarry.plans.exchange import column_profile
from quarry.sources.files import read_lossless, write_lossless

TEXTS = [None, "", " ", "  a  b ", "a,b", 'say "hi"', '"', '""', "back\\slash\\", '\\"', "\\", "line\nbreak\r\nand\rmore\n", "\ttab", "é 🙂 中", "null", "NaN", "#", "'", "x" * 5_000]
NUMBERS = [None, 0.1, -1e-300, float("nan"), float("inf"), 1 / 3]


@pytest.mark.parametrize("kind", ["json", "csv"])
def test_every_value_survives(spark, tmp_path, kind):
    at = datetime(2026, 2, 3, 4, 5, 6, 789012, tzinfo=timezone.utc)
    rows = [(i, t, NUMBERS[i % 6], None if i % 4 == 0 else at, t) for i, t in enumerate(TEXTS)]
    frame = spark.createDataFrame(rows, "id bigint, text string, number double, at timestamp, last string").coalesce(1)
    write_lossless(frame, f"{tmp_path}/out", kind)
    loaded = read_lossless(spark, f"{tmp_path}/out", kind, frame.schema)
    assert [repr(r) for r in loaded.orderBy("id").collect()] == [repr(r) for r in frame.orderBy("id").collect()]


def test_profile(spark):
    frame = spark.createDataFrame([("ab", float("nan")), ("ab", float("nan")), ("", None), (None, 1.0), ("🙂" * 70, 1.0)], "t string, n double")
    rows = {r["column_name"]: tuple(r)[1:] for r in column_profile(frame).collect()}
    assert rows == {"t": (5, 1, 3, 74), "n": (5, 1, 2, None)}
