"""Bernoulli naive Bayes as a ``pyspark.ml`` estimator.

Training counts rows per label and active features per (label, feature) in
one grouped pass over the exploded active features; only the K x d counts
reach the driver.  With N rows and K labels:

    log prior      ln n_c − ln(N + K)
    probability    p_cj = (n_cj + 1) / (n_c + 2)
    score          log prior + Σ_j [x_j ln p_cj + (1 − x_j) ln(1 − p_cj)]

A feature is active when its value equals 1.  Labels are ordered ascending;
the highest score wins and ties go to the smaller label.
"""

from __future__ import annotations

import math

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param.shared import HasFeaturesCol, HasLabelCol, HasPredictionCol
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.matrix import explode_active_features


class BernoulliNaiveBayes(Estimator, HasLabelCol, HasFeaturesCol, HasPredictionCol):
    """Fits class priors and smoothed feature probabilities from 0/1 array features."""

    @keyword_only
    def __init__(self, *, labelCol: str = "label", featuresCol: str = "features", predictionCol: str = "prediction"):
        super().__init__()
        self._setDefault(labelCol="label", featuresCol="features", predictionCol="prediction")
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> BernoulliNaiveBayesModel:
        label, features = self.getLabelCol(), self.getFeaturesCol()
        rows = dataset.select(F.col(label).cast("double").alias("label"), features)
        classes = rows.groupBy("label").agg(F.count(F.lit(1)).alias("n_c"), F.max(F.size(features)).alias("width"))
        active = explode_active_features(rows, "label", features).groupBy("label", "index").agg(
            F.count(F.lit(1)).alias("n_cj")
        )
        class_rows = sorted(classes.collect(), key=lambda r: r["label"])
        counts = {(r["label"], int(r["index"])): int(r["n_cj"]) for r in active.collect()}
        width = max([int(r["width"] or 0) for r in class_rows], default=0)
        n_total = sum(int(r["n_c"]) for r in class_rows)
        k = len(class_rows)
        labels = [float(r["label"]) for r in class_rows]
        log_priors = [math.log(r["n_c"]) - math.log(n_total + k) for r in class_rows]
        probs = [
            [(counts.get((r["label"], j), 0) + 1) / (r["n_c"] + 2) for j in range(width)] for r in class_rows
        ]
        model = BernoulliNaiveBayesModel(labels=labels, log_priors=log_priors, probabilities=probs)
        return self._copyValues(model)


class BernoulliNaiveBayesModel(Model, HasLabelCol, HasFeaturesCol, HasPredictionCol):
    """Scores rows with column expressions; parameters are a few literals."""

    def __init__(self, labels=None, log_priors=None, probabilities=None):
        super().__init__()
        self.labels = list(labels or [])
        self.log_priors = list(log_priors or [])
        self.probabilities = [list(p) for p in (probabilities or [])]

    def parameters(self, spark) -> DataFrame:
        """One row per label and feature: log_prior and p."""
        rows = [
            (self.labels[c], j, self.log_priors[c], self.probabilities[c][j])
            for c in range(len(self.labels))
            for j in range(len(self.probabilities[c]))
        ]
        return spark.createDataFrame(rows, "label double, feature int, log_prior double, p double")

    def score(self, c: int, features) -> F.Column:
        """Log-likelihood score of label index ``c`` for a 0/1 feature array."""
        total = F.lit(self.log_priors[c])
        for j, p in enumerate(self.probabilities[c]):
            x = F.when(F.get(features, j) == 1, 1.0).otherwise(0.0)
            total = total + x * F.lit(math.log(p)) + (1 - x) * F.lit(math.log(1 - p))
        return total

    def _transform(self, dataset: DataFrame) -> DataFrame:
        feats = F.col(self.getFeaturesCol())
        scores = [self.score(c, feats) for c in range(len(self.labels))]
        best = F.lit(None).cast("double")
        best_score = None
        # Ascending labels with a strict comparison: ties keep the smaller label.
        for c, s in enumerate(scores):
            if best_score is None:
                best, best_score = F.lit(self.labels[c]), s
            else:
                better = s > best_score
                best = F.when(better, F.lit(self.labels[c])).otherwise(best)
                best_score = F.when(better, s).otherwise(best_score)
        return dataset.withColumn(self.getPredictionCol(), best)

    def copy(self, extra=None):
        that = super().copy(extra)
        that.labels, that.log_priors = list(self.labels), list(self.log_priors)
        that.probabilities = [list(p) for p in self.probabilities]
        return that
