"""Mixed-feature profiles: assembled vectors, p-norm scaling and Bernoulli naive Bayes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.ml.bayes import BernoulliNaiveBayes
from quarry.session import read_table

P_NORMS = (1.0, 1.5, 2.0)


def assembled(profiles: DataFrame) -> DataFrame:
    """Profiles with ``features`` = [size, zipcode, attributes...]; incomplete rows left out."""
    complete = profiles.where(
        F.col("size").isNotNull() & F.col("attributes").isNotNull() & (F.size("attributes") == 3)
    )
    return complete.withColumn(
        "features", F.concat(F.array(F.col("size"), F.col("zipcode")), F.col("attributes"))
    )


def assemble_profile_features(spark: SparkSession, folder: str) -> DataFrame:
    """Each complete profile's size, zipcode and attributes concatenated in one array."""
    return assembled(read_table(spark, folder, "profiles")).select("person_id", "features")


ASSEMBLE_PROFILE_FEATURES_SQL = """
SELECT person_id, list_concat([size, zipcode], attributes) AS features FROM profiles
WHERE size IS NOT NULL AND attributes IS NOT NULL AND len(attributes) = 3
"""


def p_normalize(features, p: float):
    """features / (Σ |x|^p)^(1/p); an all-zero vector stays zeros."""
    norm = F.pow(F.aggregate(features, F.lit(0.0), lambda acc, x: acc + F.pow(F.abs(x), F.lit(p))), F.lit(1.0 / p))
    return F.when(norm == 0, features).otherwise(F.transform(features, lambda x: x / norm))


def normalize_profile_features(spark: SparkSession, folder: str) -> DataFrame:
    """Each assembled profile vector scaled to unit p-norm for p = 1, 1.5 and 2."""
    rows = assembled(read_table(spark, folder, "profiles"))
    per_p = rows.select("person_id", "features", F.explode(F.array(*[F.lit(p) for p in P_NORMS])).alias("p"))
    return per_p.select(
        "person_id",
        "p",
        F.when(F.col("p") == 1.0, p_normalize(F.col("features"), 1.0))
        .when(F.col("p") == 1.5, p_normalize(F.col("features"), 1.5))
        .otherwise(p_normalize(F.col("features"), 2.0))
        .alias("normalized"),
    )


NORMALIZE_PROFILE_FEATURES_SQL = """
WITH a AS (
  SELECT person_id, list_concat([size, zipcode], attributes) AS f FROM profiles
  WHERE size IS NOT NULL AND attributes IS NOT NULL AND len(attributes) = 3
), ps AS (SELECT unnest([1.0, 1.5, 2.0]) AS p), n AS (
  SELECT person_id, f, p, pow(list_sum(list_transform(f, lambda x: pow(abs(x), p))), 1.0 / p) AS norm FROM a, ps
)
SELECT person_id, CAST(p AS DOUBLE) AS p,
  CASE WHEN norm = 0 THEN f ELSE list_transform(f, lambda x: x / norm) END AS normalized
FROM n
"""


def _bernoulli_rows(spark: SparkSession, folder: str) -> DataFrame:
    profiles = read_table(spark, folder, "profiles")
    return profiles.select("person_id", F.col("happy").alias("label"), F.array("fuzzy", "old").alias("features"))


def bernoulli_nb_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fitted class log priors and smoothed probabilities of the fuzzy and old features."""
    model = BernoulliNaiveBayes().fit(_bernoulli_rows(spark, folder))
    return model.parameters(spark)


_BNB_SQL = """
c AS (SELECT happy AS label, count(*) AS n_c FROM profiles GROUP BY 1),
t AS (SELECT count(*) AS n, count(DISTINCT happy) AS k FROM profiles),
f AS (SELECT unnest([0, 1]) AS feature),
a AS (
  SELECT happy AS label, 0 AS feature, count(*) FILTER (WHERE fuzzy = 1) AS n_cj FROM profiles GROUP BY 1
  UNION ALL
  SELECT happy, 1, count(*) FILTER (WHERE old = 1) FROM profiles GROUP BY 1
), params AS (
  SELECT c.label, CAST(f.feature AS INTEGER) AS feature, ln(c.n_c) - ln(t.n + t.k) AS log_prior,
         (coalesce(a.n_cj, 0) + 1.0) / (c.n_c + 2.0) AS p
  FROM c CROSS JOIN t CROSS JOIN f LEFT JOIN a ON a.label = c.label AND a.feature = f.feature
)"""

BERNOULLI_NB_FIT_SQL = f"WITH {_BNB_SQL} SELECT * FROM params"


def bernoulli_nb_predict(spark: SparkSession, folder: str) -> DataFrame:
    """Per profile: the score of labels 0 and 1 and the label with the higher score."""
    rows = _bernoulli_rows(spark, folder)
    model = BernoulliNaiveBayes().fit(rows)
    scored = model.transform(rows)
    by_label = {lab: model.score(c, F.col("features")) for c, lab in enumerate(model.labels)}
    null = F.lit(None).cast("double")
    return scored.select(
        "person_id",
        by_label.get(0.0, null).alias("score_0"),
        by_label.get(1.0, null).alias("score_1"),
        "prediction",
    )


BERNOULLI_NB_PREDICT_SQL = f"""
WITH {_BNB_SQL}, s AS (
  SELECT pr.person_id, pa.label,
    any_value(pa.log_prior) + sum(CASE WHEN (CASE pa.feature WHEN 0 THEN pr.fuzzy ELSE pr.old END) = 1
                                  THEN ln(pa.p) ELSE ln(1 - pa.p) END) AS score
  FROM profiles pr CROSS JOIN params pa GROUP BY pr.person_id, pa.label
)
SELECT person_id,
  max(score) FILTER (WHERE label = 0) AS score_0,
  max(score) FILTER (WHERE label = 1) AS score_1,
  first(label ORDER BY score DESC, label ASC) AS prediction
FROM s GROUP BY person_id
"""
