"""Properties of the jobs whose exact output depends on training: splits, errors, sizes, determinism."""

from __future__ import annotations

import math
import tracemalloc

import numpy as np
import pandas as pd
import pytest

from quarry.plans import clusters, models, rbm_training, text_models


def _rows(df):
    return [r.asDict() for r in df.collect()]


def test_classifier_comparison_shares_one_split(spark, sf001):
    rows = _rows(models.classifier_comparison(spark, sf001))
    assert {r["model"] for r in rows} == {"logistic_regression", "decision_tree", "random_forest"}
    assert len({(r["n_train"], r["n_test"]) for r in rows}) == 1
    errors = {r["model"]: r["test_error"] for r in rows}
    assert errors["decision_tree"] < 0.15 and errors["random_forest"] < 0.15
    assert errors["logistic_regression"] < 0.5


def test_regressors_beat_the_mean(spark, sf001):
    rows = _rows(models.regressor_comparison(spark, sf001))
    assert len({r["n_test"] for r in rows}) == 1
    for r in rows:
        if r["model"] != "linear_regression":
            assert r["rmse"] < r["baseline_rmse"]


def test_coefficients_end_with_the_intercept(spark, sf001):
    rows = sorted(_rows(models.logistic_coefficients_export(spark, sf001)), key=lambda r: r["position"])
    assert [r["term"] for r in rows] == ["x1", "x2", "intercept"]
    assert all(math.isfinite(r["value"]) for r in rows)


def test_linear_summary_objective_does_not_rise(spark, sf001):
    rows = sorted(_rows(models.housing_linear_summary(spark, sf001)), key=lambda r: r["iteration"])
    assert 1 <= len(rows) <= 11
    objective = [r["objective"] for r in rows]
    assert all(b <= a + 1e-12 for a, b in zip(objective[1:], objective[2:]))
    assert 0.0 <= rows[0]["train_r2"] <= 1.0


def test_kmeans_sizes_and_centres(spark, sf001):
    rows = _rows(clusters.kmeans_centres(spark, sf001))
    n_points = clusters.kmeans_cost_given(spark, sf001).first()["n_points"]
    assert sum(r["size"] for r in rows) == n_points
    lloyd = {r["centre"]: r for r in _rows(clusters.lloyd_kmeans(spark, sf001))}
    assert sum(r["size"] for r in lloyd.values()) == n_points


def test_start_centres_do_not_depend_on_partitioning(spark, sf001):
    points = clusters.coordinate_points(spark, sf001)
    a = _rows(clusters.sample_centres(points.repartition(1), 3, 7))
    b = _rows(clusters.sample_centres(points.repartition(13), 3, 7))
    assert a == b and len({r["line_id"] for r in a}) == 3


def test_rbm_persistent_model_shape(spark, sf0001):
    rows = _rows(rbm_training.rbm_train_pcd(spark, sf0001, epochs=1))
    assert len(rows) == 16 * 256 + 16 + 256
    assert all(math.isfinite(r["value"]) for r in rows)


def test_partial_fit_pass_equals_one_persistent_epoch(spark, sf0001):
    a = sorted((r["kind"], r["i"], r["j"], r["value"]) for r in _rows(rbm_training.rbm_partial_fit(spark, sf0001)))
    b = sorted((r["kind"], r["i"], r["j"], r["value"]) for r in _rows(rbm_training.rbm_train_pcd(spark, sf0001, epochs=1)))
    assert [x[:3] for x in a] == [x[:3] for x in b]
    assert [x[3] for x in a] == pytest.approx([x[3] for x in b])


def test_text_classifier_parts_add_up(spark, sf001):
    rows = {r["part"]: r for r in _rows(text_models.text_nb_classifier(spark, sf001))}
    kept = text_models.profile_rows(spark, sf001).count()
    assert rows["train"]["n_rows"] + rows["test"]["n_rows"] == kept
    assert all(0.0 <= r["accuracy"] <= 1.0 for r in rows.values())


def test_smoothing_search_chooses_one(spark, sf001):
    rows = _rows(text_models.nb_smoothing_search(spark, sf001))
    assert sorted(r["smoothing"] for r in rows) == [0.1, 0.5, 1.0, 2.0]
    assert sum(r["chosen"] for r in rows) == 1
