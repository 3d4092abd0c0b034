"""Adjusted scores against the exact solution of the penalised least squares."""

from __future__ import annotations

import numpy as np

from quarry.ml import two_way
from quarry.plans import difficulty, histories


def test_adjusted_scores_solve_the_least_squares(spark, sf0001):
    reports = histories.counted_reports(spark, sf0001).toPandas()
    sides = [("student", "student"), ("exam", "exam_code")]
    names = [(kind, name) for kind, column in sides for name in sorted(reports[column].unique())]
    at = {key: i + 1 for i, key in enumerate(names)}
    design = np.zeros((len(reports) + len(names), len(names) + 1))
    design[: len(reports), 0] = 1
    for kind, column in sides:
        design[np.arange(len(reports)), [at[kind, name] for name in reports[column]]] = 1
    design[np.arange(len(reports), len(design)), np.arange(1, len(names) + 1)] = 1
    exact = np.linalg.lstsq(design, np.append(reports["percent"].astype(float), np.zeros(len(names))), rcond=None)[0]
    rows = {(r["kind"], r["name"]): r for r in difficulty.difficulty_adjusted_scores(spark, sf0001).collect()}
    assert sorted(rows) == sorted(names)
    assert np.allclose([rows[key]["adjusted_percent"] for key in names], exact[0] + exact[1:], rtol=1e-7)
    for kind, column in sides:
        counts = reports.groupby(column)["percent"].agg(["count", "mean"])
        assert all(rows[kind, name]["n_scores"] == c and np.isclose(rows[kind, name]["mean_percent"], float(m)) for name, c, m in counts.itertuples())


def test_ratings_do_not_depend_on_the_size_of_blocks(spark, monkeypatch):
    cells = spark.range(300).selectExpr("id % 70 AS row", "CAST(id % 7 + id DIV 70 AS INT) AS column", "1L AS n", "CAST(id * id % 97 AS DOUBLE) AS total")
    cells = cells.dropDuplicates(["row", "column"]).checkpoint()
    mean, ratings = two_way.column_ratings(cells, 11)
    monkeypatch.setattr(two_way, "ROWS_PER_BLOCK", 3)
    again, same = two_way.column_ratings(cells, 11)
    assert np.isclose(mean, again) and np.allclose(ratings, same)
