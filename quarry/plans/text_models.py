"""Text classifiers: naive Bayes on profile names and the review sentiment comparison.

Both are ``pyspark.ml`` pipelines: tokenizing, hashing, IDF, Word2Vec and
assembling are stages fitted on the training rows only, so the held-out rows
never shape the features.  Splits and folds are keyed draws on the row ids.
"""

from __future__ import annotations

import os
import uuid

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier, NaiveBayes, RandomForestClassifier
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import IDF, HashingTF, VectorAssembler, Word2Vec
from pyspark.ml.functions import array_to_vector
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.keyed import keyed_uniform
from quarry.ml.compare import cached_split, compare_classifiers, label_indexer
from quarry.plans.reviews import distinct_reviews, stop_word_remover, tokenizer
from quarry.session import read_table, require_checkpoint_dir

SEED = 1234
SMOOTHING_GRID = (0.1, 0.5, 1.0, 2.0)


def profile_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Profiles with a name, size and attributes; attributes as a vector, label ``happy``."""
    rows = read_table(spark, folder, "profiles").where(
        F.col("name").isNotNull() & F.col("size").isNotNull() & F.col("attributes").isNotNull()
    )
    return rows.withColumn("attribute_vector", array_to_vector("attributes"))


def profile_pipeline(smoothing: float = 1.0) -> Pipeline:
    """Name tokens hashed into 2^18 buckets, assembled with size, zipcode and attributes; naive Bayes."""
    return Pipeline(
        stages=[
            tokenizer("name", "name_tokens"),
            HashingTF(inputCol="name_tokens", outputCol="name_hashes", numFeatures=1 << 18),
            VectorAssembler(inputCols=["name_hashes", "size", "zipcode", "attribute_vector"], outputCol="features"),
            NaiveBayes(featuresCol="features", labelCol="happy", smoothing=smoothing, modelType="multinomial"),
        ]
    )


def _accuracy(scored: DataFrame) -> DataFrame:
    return scored.agg(
        F.count(F.lit(1)).alias("n_rows"), F.avg((F.col("prediction") == F.col("happy")).cast("double")).alias("accuracy")
    )


def text_nb_classifier(spark: SparkSession, folder: str, seed: int = SEED) -> DataFrame:
    """Naive Bayes on hashed name tokens plus numbers: accuracy on the training and held-out rows.

    The fitted pipeline is saved and loaded back under the checkpoint folder,
    and the reloaded model must score the held-out rows exactly as the
    fitted one did.
    """
    rows = profile_rows(spark, folder)
    train, test = cached_split(rows, "person_id", 0.7, seed)
    model = profile_pipeline().fit(train)
    path = os.path.join(require_checkpoint_dir(spark), f"profile-nb-{uuid.uuid4().hex}")
    model.write().overwrite().save(path)
    reloaded = PipelineModel.load(path)
    a = model.transform(test).select("person_id", F.col("prediction").alias("p1"))
    b = reloaded.transform(test).select("person_id", F.col("prediction").alias("p2"))
    differing = a.join(b, "person_id").where(F.col("p1") != F.col("p2")).count()
    if differing:
        raise RuntimeError(f"reloaded model disagrees on {differing} rows")
    parts = [
        _accuracy(reloaded.transform(train)).select(F.lit("train").alias("part"), "n_rows", "accuracy"),
        _accuracy(reloaded.transform(test)).select(F.lit("test").alias("part"), "n_rows", "accuracy"),
    ]
    return parts[0].unionByName(parts[1])


def nb_smoothing_search(spark: SparkSession, folder: str, seed: int = SEED, folds: int = 3) -> DataFrame:
    """3-fold cross-validated accuracy of each smoothing; the best (ties: smaller) is refitted on all rows."""
    rows = profile_rows(spark, folder).withColumn(
        "fold", F.floor(keyed_uniform(seed, F.col("person_id")) * folds).cast("int")
    ).persist(StorageLevel.MEMORY_AND_DISK)
    pipeline = profile_pipeline()
    nb = pipeline.getStages()[-1]
    grid = ParamGridBuilder().addGrid(nb.smoothing, list(SMOOTHING_GRID)).build()
    evaluator = MulticlassClassificationEvaluator(labelCol="happy", predictionCol="prediction", metricName="accuracy")
    cv = CrossValidator(estimator=pipeline, estimatorParamMaps=grid, evaluator=evaluator, foldCol="fold", numFolds=folds)
    fitted = cv.fit(rows)
    scores = [(float(m[nb.smoothing]), float(v)) for m, v in zip(grid, fitted.avgMetrics)]
    best = max(scores, key=lambda s: (s[1], -s[0]))[0]
    out = [(s, acc, s == best) for s, acc in scores]
    return spark.createDataFrame(out, "smoothing double, mean_accuracy double, chosen boolean")


# -------------------------------------------------------------- sentiment


def labelled_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """One row per review with a sentence and a trimmed label of '1' or '2'; tokens appended."""
    reviews = distinct_reviews(spark, folder).withColumn("label", F.trim("label"))
    kept = reviews.where(F.col("sentence").isNotNull() & F.col("label").isin("1", "2"))
    return tokenizer().transform(kept)


def tf_idf_features(num_features: int = 20) -> Pipeline:
    """Hashed term counts of all tokens scaled by ln((N + 1) / (df + 1))."""
    return Pipeline(
        stages=[
            HashingTF(inputCol="tokens", outputCol="term_counts", numFeatures=num_features),
            IDF(inputCol="term_counts", outputCol="features"),
        ]
    )


def word_vector_features(size: int = 200, seed: int = SEED, partitions: int = 1) -> Pipeline:
    """Mean word vector of the tokens left after English stop words (every word kept)."""
    return Pipeline(
        stages=[
            stop_word_remover("tokens", "kept"),
            Word2Vec(
                vectorSize=size, minCount=0, inputCol="kept", outputCol="features", seed=seed, numPartitions=partitions
            ),
        ]
    )


def sentiment_comparison(spark: SparkSession, folder: str, seed: int = SEED, w2v_partitions: int | None = None) -> DataFrame:
    """TF-IDF and word-vector features, each with a tree and 10- and 30-tree forests: six test errors."""
    rows = labelled_reviews(spark, folder).select("review_id", "label", "tokens")
    train, test = cached_split(rows, "review_id", 0.7, seed)
    labels = label_indexer(rows)
    if w2v_partitions is None:
        w2v_partitions = max(1, spark.sparkContext.defaultParallelism)
    feature_sets = {"tf_idf": tf_idf_features(), "word2vec": word_vector_features(partitions=w2v_partitions)}
    results = []
    for name, features in feature_sets.items():
        fitted = features.fit(train)
        f_train = fitted.transform(train).select("review_id", "label", "features").persist(StorageLevel.MEMORY_AND_DISK)
        f_test = fitted.transform(test).select("review_id", "label", "features").persist(StorageLevel.MEMORY_AND_DISK)
        estimators = {
            "decision_tree": DecisionTreeClassifier(seed=seed),
            "random_forest_10": RandomForestClassifier(numTrees=10, seed=seed),
            "random_forest_30": RandomForestClassifier(numTrees=30, seed=seed),
        }
        scores, _ = compare_classifiers(spark, f_train, f_test, estimators, labels, 2)
        results.append(scores.select(F.lit(name).alias("features"), "model", "n_test", "test_error"))
    return results[0].unionByName(results[1])
