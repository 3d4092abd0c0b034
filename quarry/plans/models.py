"""Supervised models on the LIBSVM data sets: classifier and regressor comparisons.

Every comparison reads the valid lines of one data set, splits them once by a
keyed draw on ``line_id`` and fits each model on the same cached training
rows.  Fitting is ``pyspark.ml``: trees, forests, boosted trees, logistic and
linear regression, the multilayer perceptron, one-vs-rest, linear SVM and
Gaussian naive Bayes all train with distributed aggregates.  The result of
a job is a small table of scores; the fitted models stay available through
the ``*_models`` helpers for inspection.
"""

from __future__ import annotations

from pyspark.ml.classification import (
    DecisionTreeClassifier,
    LinearSVC,
    LogisticRegression,
    MultilayerPerceptronClassifier,
    NaiveBayes,
    OneVsRest,
    RandomForestClassifier,
)
from pyspark.ml.regression import (
    DecisionTreeRegressor,
    GBTRegressor,
    LinearRegression,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.ml.compare import (
    cached_split,
    compare_classifiers,
    compare_regressors,
    label_indexer,
    part_sizes,
    rmse,
    test_error,
    with_vector,
)
from quarry.plans.datasets import libsvm_points

SEED = 1234


def labelled_vectors(spark: SparkSession, folder: str, dataset: str) -> DataFrame:
    """Valid lines of one LIBSVM data set as ``(line_id, label, features)``; absent features are 0."""
    return with_vector(libsvm_points(spark, folder, dataset).select("line_id", "label", "features"))


def _binary_classifiers(seed: int = SEED) -> dict:
    return {
        "logistic_regression": LogisticRegression(maxIter=10, regParam=0.3, elasticNetParam=0.8),
        "decision_tree": DecisionTreeClassifier(impurity="gini", maxDepth=5, seed=seed),
        "random_forest": RandomForestClassifier(numTrees=10, seed=seed),
    }


def classifier_models(spark: SparkSession, folder: str, seed: int = SEED):
    """Scores and fitted pipelines of the binary-set classifier comparison."""
    rows = labelled_vectors(spark, folder, "blobs2")
    train, test = cached_split(rows, "line_id", 0.7, seed)
    return compare_classifiers(spark, train, test, _binary_classifiers(seed), label_indexer(rows), 4)


def classifier_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Logistic regression, a depth-5 tree and a 10-tree forest on the binary set: held-out errors."""
    return classifier_models(spark, folder)[0]


def wine_models(spark: SparkSession, folder: str, seed: int = SEED):
    """Scores and fitted pipelines of the three-class wine comparison (60/40 split)."""
    rows = labelled_vectors(spark, folder, "wine13")
    train, test = cached_split(rows, "line_id", 0.6, seed)
    labels = label_indexer(rows)
    width = 13
    estimators = {
        "decision_tree": DecisionTreeClassifier(impurity="gini", maxDepth=5, seed=seed),
        "random_forest": RandomForestClassifier(numTrees=10, seed=seed),
        "multilayer_perceptron": MultilayerPerceptronClassifier(
            layers=[width, 5, 4, len(labels.labels)], blockSize=128, maxIter=100, seed=seed
        ),
    }
    return compare_classifiers(spark, train, test, estimators, labels, None)


def wine_classification(spark: SparkSession, folder: str) -> DataFrame:
    """Tree, forest and multilayer perceptron on the wine set: held-out errors."""
    return wine_models(spark, folder)[0]


def regressor_models(spark: SparkSession, folder: str, seed: int = SEED):
    """Scores and fitted pipelines of the housing regressor comparison."""
    rows = labelled_vectors(spark, folder, "housing13")
    train, test = cached_split(rows, "line_id", 0.7, seed)
    estimators = {
        "linear_regression": LinearRegression(maxIter=10, regParam=0.3, elasticNetParam=0.8),
        "decision_tree": DecisionTreeRegressor(impurity="variance", maxDepth=5, seed=seed),
        "random_forest": RandomForestRegressor(numTrees=20, seed=seed),
        "gradient_boosted_trees": GBTRegressor(maxIter=10, stepSize=0.1, seed=seed),
    }
    return compare_regressors(spark, train, test, estimators, None)


def regressor_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Linear regression, a tree, a 20-tree forest and boosted trees on housing: held-out RMSE."""
    return regressor_models(spark, folder)[0]


def blobs_regressor_models(spark: SparkSession, folder: str, seed: int = SEED):
    """Scores and fitted pipelines of the forest and boosted trees fitted to the 0/1 labels."""
    rows = labelled_vectors(spark, folder, "blobs2")
    train, test = cached_split(rows, "line_id", 0.7, seed)
    estimators = {
        "random_forest": RandomForestRegressor(numTrees=20, seed=seed),
        "gradient_boosted_trees": GBTRegressor(maxIter=10, stepSize=0.1, seed=seed),
    }
    return compare_regressors(spark, train, test, estimators, 4)


def blobs_label_regression(spark: SparkSession, folder: str) -> DataFrame:
    """A 20-tree forest and 10-round boosted trees as regressors of the 0/1 labels: held-out RMSE."""
    return blobs_regressor_models(spark, folder)[0]


def housing_linear_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Elastic-net linear regression on all housing rows: objective per iteration, training RMSE and R²."""
    rows = labelled_vectors(spark, folder, "housing13")
    model = LinearRegression(maxIter=10, regParam=0.3, elasticNetParam=0.8).fit(rows)
    summary = model.summary
    history = list(summary.objectiveHistory)
    out = [(i, float(v), float(summary.rootMeanSquaredError), float(summary.r2)) for i, v in enumerate(history)]
    return spark.createDataFrame(out, "iteration int, objective double, train_rmse double, train_r2 double")


def coefficient_table(spark: SparkSession, coefficients, intercept: float) -> DataFrame:
    """``(position, term, value)``: features x1..xn in order, then the intercept last."""
    values = [float(v) for v in coefficients]
    rows = [(i, f"x{i + 1}", v) for i, v in enumerate(values)]
    rows.append((len(values), "intercept", float(intercept)))
    return spark.createDataFrame(rows, "position int, term string, value double")


def logistic_coefficients_export(spark: SparkSession, folder: str) -> DataFrame:
    """Binomial elastic-net logistic regression on every binary row: coefficients, then intercept."""
    rows = labelled_vectors(spark, folder, "blobs2")
    model = LogisticRegression(maxIter=10, regParam=0.3, elasticNetParam=0.8, family="binomial").fit(rows)
    return coefficient_table(spark, model.coefficients.toArray(), model.intercept)


def write_coefficients_line(table: DataFrame, path: str) -> None:
    """Write the coefficient table as one comma-separated text line, intercept last."""
    line = table.agg(
        F.array_join(
            F.transform(
                F.array_sort(F.collect_list(F.struct("position", "value"))), lambda s: s["value"].cast("string")
            ),
            ",",
        ).alias("value")
    )
    line.coalesce(1).write.mode("overwrite").text(path)


def one_vs_rest_wine(spark: SparkSession, folder: str, seed: int = SEED) -> DataFrame:
    """One logistic regression per wine class; the highest margin wins: held-out error."""
    rows = labelled_vectors(spark, folder, "wine13")
    train, test = cached_split(rows, "line_id", 0.7, seed)
    labels = label_indexer(rows)
    ovr = OneVsRest(classifier=LogisticRegression(maxIter=10, tol=1e-6))
    scores, _ = compare_classifiers(spark, train, test, {"one_vs_rest": ovr}, labels, None)
    return scores.select("n_train", "n_test", "test_error")


def linear_svm_blobs(spark: SparkSession, folder: str, c: float = 0.025, seed: int = SEED) -> DataFrame:
    """Linear SVM with hinge loss and penalty 1 / (C n_train), unscaled features: held-out error."""
    rows = labelled_vectors(spark, folder, "blobs2")
    train, test = cached_split(rows, "line_id", 0.7, seed)
    n_train, n_test = part_sizes(train, test)
    svm = LinearSVC(regParam=1.0 / (c * max(n_train, 1)), standardization=False, maxIter=100)
    model = svm.fit(train)
    err = test_error(model.transform(test))
    return spark.createDataFrame([(n_train, n_test, err)], "n_train bigint, n_test bigint, test_error double")


def gaussian_nb_wine(spark: SparkSession, folder: str, seed: int = SEED) -> DataFrame:
    """Gaussian naive Bayes (mean and variance per class and feature) on wine: held-out error."""
    rows = labelled_vectors(spark, folder, "wine13")
    train, test = cached_split(rows, "line_id", 0.7, seed)
    labels = label_indexer(rows)
    scores, _ = compare_classifiers(spark, train, test, {"gaussian_nb": NaiveBayes(modelType="gaussian")}, labels, None)
    return scores.select("n_train", "n_test", "test_error")


def tree_descriptions(spark: SparkSession, fitted: dict) -> DataFrame:
    """One row per line of each fitted tree model's rules: model, tree, weight, line."""
    rows = []
    for name, pipeline in fitted.items():
        model = pipeline.stages[-1] if not hasattr(pipeline.stages[-1], "labels") else pipeline.stages[-2]
        trees = list(model.trees) if hasattr(model, "trees") else [model] if hasattr(model, "depth") else []
        weights = list(model.treeWeights) if hasattr(model, "treeWeights") else [1.0]
        for t, (tree, w) in enumerate(zip(trees, weights)):
            for i, line in enumerate(tree.toDebugString.splitlines()):
                if line.strip():
                    rows.append((name, t, float(w), i, line.rstrip()))
    return spark.createDataFrame(rows, "model string, tree int, tree_weight double, line_no int, rule string")


def describe_trees(spark: SparkSession, folder: str) -> DataFrame:
    """Split rules, leaf values and tree weights of the fitted tree, forest and boosted models."""
    _, classifiers = classifier_models(spark, folder)
    _, regressors = blobs_regressor_models(spark, folder)
    trees = {k: v for k, v in classifiers.items() if k != "logistic_regression"}
    trees.update({f"{k}_regressor": v for k, v in regressors.items()})
    return tree_descriptions(spark, trees)
