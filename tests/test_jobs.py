"""Laws of jobs without SQL, and the column helpers and file formats behind them.  Small tables are made up for the tests."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from quarry.functions import vectors
from quarry.plans import datasets, exams, interests, models, votes
from quarry.sources import files


def _rows(df):
    return [r.asDict() for r in df.collect()]


def test_standardized_features_have_unit_spread(spark, sf0001):
    rows = datasets.standardize_features(spark, sf0001)
    name = next(f.name for f in rows.schema.fields if f.dataType.simpleString() == "array<double>")
    cells = rows.select(F.posexplode(name).alias("at", "x")).groupBy("at").agg(F.avg("x").alias("mean"), F.stddev("x").alias("spread"))
    for r in cells.collect():
        assert abs(r["mean"]) < 1e-9 and (abs(r["spread"] - 1) < 1e-9 or r["spread"] == 0)


def test_packed_rows_as_libsvm(spark, tmp_path):
    rows = [(1, "blobs2", " 1", "0.5,0"), (2, "blobs2", "0", "0, -2.25"), (3, "blobs2", "1", "1"), (4, "blobs2", None, "1,2"), (5, "blobs2", "1", "nan,2")]
    spark.createDataFrame(rows, "row_id bigint, dataset string, label string, features string").write.parquet(f"{tmp_path}/feature_rows.parquet")
    lines = {r["row_id"]: r["line"].split() for r in _rows(datasets.csv_to_libsvm(spark, str(tmp_path)))}
    assert {i: [float(line[0]), *line[1:]] for i, line in lines.items() if i < 3} == {1: [1.0, "1:0.5"], 2: [0.0, "2:-2.25"]}
    assert not {4, 5} & set(lines)


def test_split_is_kept_for_a_seed(spark, sf001):
    parts = Counter(r["part"] for r in _rows(datasets.keyed_split(spark, sf001)))
    assert 0.66 < parts["train"] / sum(parts.values()) < 0.74
    assert Counter(r["part"] for r in _rows(datasets.keyed_split(spark, sf001))) == parts


@pytest.mark.parametrize("job", [models.one_vs_rest_wine, models.linear_svm_blobs])
def test_linear_classifiers_beat_guessing(spark, sf001, job):
    assert all(r["test_error"] < 0.5 for r in _rows(job(spark, sf001)))


def test_sampled_states_follow_their_chances(spark, sf0001):
    hidden = _rows(votes.rbm_sample_hidden(spark, sf0001))
    visible = _rows(votes.rbm_sample_visible(spark, sf0001))
    assert hidden and visible and hidden == _rows(votes.rbm_sample_hidden(spark, sf0001))
    assert all(v in (0, 1) for r in hidden + visible for x in r.values() if isinstance(x, list) for v in x)


def test_popular_interests_within_two_percent(spark, sf001):
    exact = {r["interest"]: r["n_users"] for r in _rows(interests.popular_items(spark, sf001))}
    rows = sorted(_rows(interests.approx_popular_interests(spark, sf001)), key=lambda r: r["rank"])
    assert len(rows) == 100 and all(abs(r["est_users"] - exact[r["interest"]]) <= 0.02 * exact[r["interest"]] for r in rows)


def test_approximate_exam_statistics(spark, sf001):
    names = {r["exam_code"]: r["est_students"] for r in _rows(exams.approx_distinct_students_per_exam(spark, sf001))}
    for r in _rows(exams.approx_exam_score_quantiles(spark, sf001)):
        assert r["p50"] <= r["p90"] and names[r["exam_code"]] > 0


def test_vector_helpers(spark):
    a, b = F.array(F.lit(3.0), F.lit(4.0)), F.array(F.lit(4.0), F.lit(0.0))
    columns = {
        "cosine": (vectors.cosine_similarity(a, b), 0.6),
        "sum": (vectors.vector_arithmetic(a, "add", b), [7.0, 4.0]),
        "quotient": (vectors.vector_arithmetic(a, "divide", b), [0.75, None]),
        "square": (vectors.vector_arithmetic(a, "power", 2), [9.0, 16.0]),
        "negative": (vectors.vector_arithmetic(a, "negate"), [-3.0, -4.0]),
        "inverse": (vectors.vector_arithmetic(b, "reciprocal"), [0.25, None]),
        "exponential": (vectors.vector_arithmetic(b, "exp"), [math.exp(4), 1.0]),
        "inserted": (vectors.bias_term(a, "insert"), [1.0, 3.0, 4.0]),
        "fixed": (vectors.bias_term(a, "fix"), [1.0, 4.0]),
        "dropped": (vectors.bias_term(a, "drop"), [4.0]),
        "above": (vectors.vector_threshold(a, b), [0, 1]),
    }
    row = spark.range(1).select(*[c.alias(name) for name, (c, _) in columns.items()]).first()
    for name, (_, want) in columns.items():
        assert row[name] == pytest.approx(want) if name in ("cosine", "exponential") else row[name] == want, name


def test_text_and_libsvm_files(spark, tmp_path):
    frame = spark.createDataFrame([("Ann Lee", 88.5, [0.0, 2.5]), ("Bo", -1.0, [1.0, 0.0])], "name string, score double, x array<double>")
    files.write_text(frame, ["name", "score"], f"{tmp_path}/text")
    assert sorted(r["value"] for r in files.read_text(spark, f"{tmp_path}/text").collect()) == ["Ann Lee, 88.5", "Bo, -1.0"]
    pairs = {tuple(r) for r in files.read_key_value_text(spark, f"{tmp_path}/text").collect()}
    assert pairs == {("Ann Lee", 88.5, True), ("Bo", -1.0, True)}
    files.write_libsvm(frame, "score", "x", f"{tmp_path}/libsvm")
    loaded = {r["label"]: r["features"].toArray().tolist() for r in files.read_libsvm(spark, f"{tmp_path}/libsvm", 2).collect()}
    assert loaded == {88.5: [0.0, 2.5], -1.0: [1.0, 0.0]}
    files.write_csv(frame.drop("x"), f"{tmp_path}/csv")
    assert {tuple(r) for r in files.read_csv(spark, f"{tmp_path}/csv").collect()} == {("Ann Lee", "88.5"), ("Bo", "-1.0")}
