"""Feature lines that the stored tables do not hold."""

from __future__ import annotations

from quarry.plans import datasets


def test_lines_without_features_have_no_categories(spark, tmp_path):
    lines = spark.createDataFrame(
        [(1, "empty", "1"), (2, "empty", "0"), (3, "full", "1 1:2.0"), (4, "full", "0")], "line_id bigint, dataset string, line string"
    )
    lines.write.parquet(f"{tmp_path}/libsvm_lines.parquet")
    found = datasets.categorical_feature_index(spark, str(tmp_path)).collect()
    assert sorted(tuple(r) for r in found) == [("full", 1, 0.0, 0), ("full", 1, 2.0, 1)]
