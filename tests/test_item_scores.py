"""Best items of each owner: against plain sums, and without candidates for every group of items in between."""

from __future__ import annotations

import numpy as np
import pytest
from quarry.plans import interests


def test_user_based_suggestions_are_not_shuffled_once_scored(spark, tmp_path):
    rows = [(1, "a"), (1, "b"), (2, "b"), (2, "c"), (3, "c"), (3, "c")]
    spark.createDataFrame(rows, "user_id bigint, interest string").write.parquet(str(tmp_path / "interests.parquet"))
    found = interests.user_based_suggestions(spark, str(tmp_path))
    scores = {(r.user_id, r.interest, r.rank): r.score for r in found.collect()}
    assert scores == pytest.approx({(1, "c", 1): 0.5, (2, "a", 1): 0.5, (3, "b", 1): 0.5**0.5})
    after_scoring, _, _ = found._jdf.queryExecution().executedPlan().toString().partition("MapInArrow")
    assert after_scoring and "hashpartitioning" not in after_scoring
