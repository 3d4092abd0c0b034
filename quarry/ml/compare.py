"""Fitting several models on one shared split and scoring them on held-out rows.

The split is keyed (a row's part depends on its key and the seed only), so
the same rows are held out on any partitioning.  The split is persisted once
and every model reads the same cached rows.  Scores are one aggregate per
model over the test rows; nothing but model-sized data reaches the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark import StorageLevel
from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import IndexToString, StringIndexer, VectorIndexer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.keyed import keyed_uniform


def with_vector(df: DataFrame, array_col: str = "features", out: str = "features") -> DataFrame:
    """Replace an ``array<double>`` column with an ML dense vector column."""
    return df.withColumn(out, array_to_vector(F.col(array_col)))


def keyed_parts(df: DataFrame, key: str, weights: Sequence[float], seed: int) -> list[DataFrame]:
    """Disjoint parts of about the given weights; a row's part depends on its key and the seed."""
    total = float(sum(weights))
    draw = keyed_uniform(seed, F.col(key))
    parts, low = [], 0.0
    for i, w in enumerate(weights):
        high = low + w / total
        cond = draw >= low if i == len(weights) - 1 else (draw >= low) & (draw < high)
        parts.append(df.where(cond))
        low = high
    return parts


def cached_split(df: DataFrame, key: str, train: float = 0.7, seed: int = 1234) -> tuple[DataFrame, DataFrame]:
    """A persisted keyed train/test split shared by every model of a comparison."""
    tagged = df.withColumn("_train", keyed_uniform(seed, F.col(key)) < F.lit(train)).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    return tagged.where("_train").drop("_train"), tagged.where(~F.col("_train")).drop("_train")


def part_sizes(train: DataFrame, test: DataFrame) -> tuple[int, int]:
    """Row counts of the two parts."""
    return train.count(), test.count()


def test_error(predictions: DataFrame, label: str = "label", prediction: str = "prediction") -> float:
    """1 - accuracy, as one aggregate over the scored rows (0 rows give an error of 0)."""
    acc = predictions.agg(F.avg((F.col(label) == F.col(prediction)).cast("double")).alias("a")).first()["a"]
    return 0.0 if acc is None else 1.0 - float(acc)


def rmse(predictions: DataFrame, label: str = "label", prediction: str = "prediction") -> float:
    """Root mean squared error over the scored rows."""
    e = F.col(label) - F.col(prediction)
    value = predictions.agg(F.sqrt(F.avg(e * e)).alias("r")).first()["r"]
    return float("nan") if value is None else float(value)


def mean_baseline_rmse(train: DataFrame, test: DataFrame, label: str = "label") -> float:
    """RMSE on the test rows of always predicting the mean training label."""
    mean = train.agg(F.avg(label).alias("m")).first()["m"]
    return rmse(test.withColumn("_mean", F.lit(float(mean or 0.0))), label, "_mean")


def majority_error(test: DataFrame, label: str = "label") -> float:
    """Test error of always predicting the most common test label."""
    counts = test.groupBy(label).count()
    top = counts.agg(F.max("count").alias("top"), F.sum("count").alias("n")).first()
    return 0.0 if not top["n"] else 1.0 - top["top"] / top["n"]


def label_indexer(all_rows: DataFrame, label: str = "label", out: str = "indexed_label"):
    """A label dictionary fitted on all rows (labels only), in frequency order."""
    return StringIndexer(inputCol=label, outputCol=out, stringOrderType="frequencyDesc").fit(
        all_rows.select(F.col(label).cast("string").alias(label))
    )


def classification_pipeline(
    estimator: Estimator,
    labels_model,
    max_categories: int | None = 4,
    features: str = "features",
) -> Pipeline:
    """Index labels (dictionary fixed beforehand), optionally index features, fit, decode.

    The feature indexer is a pipeline stage, so it is fitted on the training
    rows only; unseen categories at test time are kept, not errors.
    """
    stages = [labels_model]
    feature_col = features
    if max_categories is not None:
        stages.append(
            VectorIndexer(
                inputCol=features, outputCol="indexed_features", maxCategories=max_categories, handleInvalid="keep"
            )
        )
        feature_col = "indexed_features"
    estimator = estimator.copy({estimator.featuresCol: feature_col, estimator.labelCol: "indexed_label"})
    stages.append(estimator)
    stages.append(IndexToString(inputCol="prediction", outputCol="predicted_label", labels=labels_model.labels))
    return Pipeline(stages=stages)


def compare_classifiers(
    spark: SparkSession,
    train: DataFrame,
    test: DataFrame,
    estimators: Mapping[str, Estimator],
    labels_model,
    max_categories: int | None = 4,
) -> tuple[DataFrame, dict[str, PipelineModel]]:
    """Fit each estimator on the training rows; one row per model with its test error."""
    n_train, n_test = part_sizes(train, test)
    as_text = F.col("label").cast("string")
    train_s, test_s = train.withColumn("label", as_text), test.withColumn("label", as_text)
    rows, fitted = [], {}
    for name, est in estimators.items():
        model = classification_pipeline(est, labels_model, max_categories).fit(train_s)
        fitted[name] = model
        err = test_error(model.transform(test_s), "label", "predicted_label")
        rows.append((name, n_train, n_test, err))
    schema = "model string, n_train bigint, n_test bigint, test_error double"
    return spark.createDataFrame(rows, schema), fitted


def regression_pipeline(estimator: Estimator, max_categories: int | None) -> Pipeline:
    """Optionally index features (fitted on training rows), then fit the regressor."""
    if max_categories is None:
        return Pipeline(stages=[estimator])
    indexer = VectorIndexer(
        inputCol="features", outputCol="indexed_features", maxCategories=max_categories, handleInvalid="keep"
    )
    return Pipeline(stages=[indexer, estimator.copy({estimator.featuresCol: "indexed_features"})])


def compare_regressors(
    spark: SparkSession,
    train: DataFrame,
    test: DataFrame,
    estimators: Mapping[str, Estimator],
    max_categories: int | None = None,
) -> tuple[DataFrame, dict[str, PipelineModel]]:
    """Fit each regressor on the training rows; one row per model with test RMSE and the mean baseline."""
    n_test = test.count()
    baseline = mean_baseline_rmse(train, test)
    rows, fitted = [], {}
    for name, est in estimators.items():
        model = regression_pipeline(est, max_categories).fit(train)
        fitted[name] = model
        rows.append((name, n_test, rmse(model.transform(test)), baseline))
    schema = "model string, n_test bigint, rmse double, baseline_rmse double"
    return spark.createDataFrame(rows, schema), fitted
