"""The 0/1 taste-vote matrix: one row of 16 likes per user.

Valid rows hold exactly 16 values, each 0 or 1.  Matrix products are summed
per task and then per cell, never gathered on one machine.  The fixed
restricted Boltzmann machine used by the scoring jobs has 16 visible and 2
hidden units with W[i][j] = 0.1 * (((i + 2j) mod 5) - 2), visible bias
a_i = -0.05 * (i mod 3) and hidden bias b_j = 0.1 * j.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.keyed import keyed_uniform
from quarry.functions.vectors import (
    dot,
    project,
    project_transposed,
    softplus,
    vector_distance,
    vector_sigmoid,
)
from quarry.operators.matrix import cross_product, explode_active_features, matrix_summary, transpose_table
from quarry.session import read_table

WIDTH = 16


def fixed_model(visible: int = WIDTH, hidden: int = 2):
    """The fixed scoring model: (W as visible x hidden rows, visible bias, hidden bias)."""
    weights = [[0.1 * (((i + 2 * j) % 5) - 2) for j in range(hidden)] for i in range(visible)]
    visible_bias = [-0.05 * (i % 3) for i in range(visible)]
    hidden_bias = [0.1 * j for j in range(hidden)]
    return weights, visible_bias, hidden_bias


def is_valid_votes(likes: Column, width: int = WIDTH) -> Column:
    """Non-null, exactly ``width`` values, each 0 or 1."""
    return F.coalesce(
        likes.isNotNull() & (F.size(likes) == width) & F.forall(likes, lambda x: x.isin(0, 1)), F.lit(False)
    )


def valid_votes(spark: SparkSession, folder: str) -> DataFrame:
    """Valid rows as ``(user_id, v)`` with ``v`` an array of doubles."""
    votes = read_table(spark, folder, "taste_votes")
    return votes.where(is_valid_votes(F.col("likes"))).select("user_id", F.col("likes").cast("array<double>").alias("v"))


def likes_cooccurrence(spark: SparkSession, folder: str) -> DataFrame:
    """VᵀV: for each ordered pair of titles, the users liking both."""
    votes = valid_votes(spark, folder)
    cells = cross_product(votes, "v")
    return cells.select("i", "j", F.round("value").cast("bigint").alias("value"))


LIKES_COOCCURRENCE_SQL = """
WITH v AS (
  SELECT likes FROM taste_votes
  WHERE likes IS NOT NULL AND len(likes) = 16 AND list_bool_and(list_transform(likes, lambda x: x IN (0, 1)))
)
SELECT CAST(a.i AS INTEGER) AS i, CAST(b.j AS INTEGER) AS j,
  CAST(coalesce(sum(CAST(v.likes[a.i + 1] * v.likes[b.j + 1] AS BIGINT)), 0) AS BIGINT) AS value
FROM range(16) a(i), range(16) b(j) LEFT JOIN v ON true
GROUP BY a.i, b.j
"""


def likes_long(spark: SparkSession, folder: str) -> DataFrame:
    """One ``(position, user_id, value)`` row per stored vote."""
    votes = read_table(spark, folder, "taste_votes").where(F.col("likes").isNotNull())
    return transpose_table(votes, "user_id", "likes").select(
        F.col("position").cast("int"), "user_id", F.col("value").cast("int")
    )


LIKES_LONG_SQL = """
SELECT CAST(pos - 1 AS INTEGER) AS position, user_id, CAST(likes[pos] AS INTEGER) AS value
FROM (SELECT user_id, likes, unnest(range(1, len(likes) + 1)) AS pos FROM taste_votes WHERE likes IS NOT NULL)
"""


def likes_matrix_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Shape and cell sum of the valid matrix, and counts of the rows left out."""
    votes = read_table(spark, folder, "taste_votes")
    likes = F.col("likes")
    valid = is_valid_votes(likes)
    summary = matrix_summary(votes.where(valid).select(likes.cast("array<double>").alias("v")), "v")
    faults = votes.agg(
        F.count_if(likes.isNull()).alias("n_null"),
        F.count_if(likes.isNotNull() & (F.size(likes) != WIDTH)).alias("n_ragged"),
        F.count_if((F.size(likes) == WIDTH) & ~F.forall(likes, lambda x: F.coalesce(x.isin(0, 1), F.lit(False)))).alias(
            "n_bad_values"
        ),
    )
    return summary.crossJoin(faults).select(
        "n_rows",
        F.lit(WIDTH).alias("width"),
        F.coalesce(F.col("total"), F.lit(0.0)).cast("bigint").alias("total"),
        "n_null",
        "n_ragged",
        "n_bad_values",
    )


LIKES_MATRIX_SUMMARY_SQL = """
SELECT
  count(*) FILTER (WHERE likes IS NOT NULL AND len(likes) = 16
                   AND list_bool_and(list_transform(likes, lambda x: coalesce(x IN (0, 1), false)))) AS n_rows,
  16 AS width,
  CAST(coalesce(sum(list_sum(likes)) FILTER (WHERE likes IS NOT NULL AND len(likes) = 16
                   AND list_bool_and(list_transform(likes, lambda x: coalesce(x IN (0, 1), false)))), 0) AS BIGINT) AS total,
  count(*) FILTER (WHERE likes IS NULL) AS n_null,
  count(*) FILTER (WHERE likes IS NOT NULL AND len(likes) <> 16) AS n_ragged,
  count(*) FILTER (WHERE len(likes) = 16
                   AND NOT list_bool_and(list_transform(likes, lambda x: coalesce(x IN (0, 1), false)))) AS n_bad_values
FROM taste_votes
"""


def active_feature_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """One ``(user_id, position)`` row per title the user likes (value exactly 1)."""
    votes = read_table(spark, folder, "taste_votes").where(F.col("likes").isNotNull())
    return explode_active_features(votes, "user_id", "likes", position="position").select(
        "user_id", F.col("position").cast("int")
    )


ACTIVE_FEATURE_PAIRS_SQL = """
SELECT user_id, CAST(pos - 1 AS INTEGER) AS position
FROM (SELECT user_id, likes, unnest(range(1, len(likes) + 1)) AS pos FROM taste_votes WHERE likes IS NOT NULL)
WHERE likes[pos] = 1
"""

# --------------------------------------------------------- fixed-model scoring


def hidden_probabilities(v: Column, model) -> Column:
    """σ(vW + b)."""
    weights, _, hidden_bias = model
    return vector_sigmoid(project(v, weights, hidden_bias))


def visible_probabilities(h: Column, model) -> Column:
    """σ(hWᵀ + a)."""
    weights, visible_bias, _ = model
    return vector_sigmoid(project_transposed(h, weights, visible_bias))


def free_energy(v: Column, model) -> Column:
    """F(v) = −v·a − Σ_j softplus((vW + b)_j)."""
    weights, visible_bias, hidden_bias = model
    pre = project(v, weights, hidden_bias)
    return -dot(v, F.array(*[F.lit(x) for x in visible_bias])) - F.aggregate(
        pre, F.lit(0.0), lambda acc, x: acc + softplus(x)
    )


def bernoulli_sample(p: Column, seed, key: Column, phase: str) -> Column:
    """0/1 draws: unit j is 1 when its keyed uniform u(seed, key, phase, j) is below p_j."""
    return F.transform(p, lambda x, j: F.when(keyed_uniform(seed, key, F.lit(phase), j) < x, 1).otherwise(0))


def rbm_hidden_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Hidden-unit probabilities of each valid user's votes under the fixed model."""
    votes = valid_votes(spark, folder)
    return votes.select("user_id", hidden_probabilities(F.col("v"), fixed_model()).alias("hidden"))


_FIXED_SQL = """
v AS (
  SELECT user_id, likes FROM taste_votes
  WHERE likes IS NOT NULL AND len(likes) = 16 AND list_bool_and(list_transform(likes, lambda x: x IN (0, 1)))
), pre AS (
  SELECT user_id, likes,
    [list_sum(list_transform(likes, lambda x, i: x * 0.1 * (((i - 1 + 2 * j) % 5) - 2))) + 0.1 * j
     FOR j IN range(2)] AS z
  FROM v
)"""

RBM_HIDDEN_PROBABILITIES_SQL = f"""
WITH {_FIXED_SQL}
SELECT user_id, list_transform(z, lambda x: 1.0 / (1.0 + exp(-x))) AS hidden FROM pre
"""


def rbm_free_energy(spark: SparkSession, folder: str) -> DataFrame:
    """Free energy of each valid user's votes under the fixed model."""
    votes = valid_votes(spark, folder)
    return votes.select("user_id", free_energy(F.col("v"), fixed_model()).alias("free_energy"))


RBM_FREE_ENERGY_SQL = f"""
WITH {_FIXED_SQL}
SELECT user_id,
  -list_sum(list_transform(likes, lambda x, i: x * (-0.05 * ((i - 1) % 3))))
  - list_sum(list_transform(z, lambda x: greatest(x, 0) + ln(1 + exp(-abs(x))))) AS free_energy
FROM pre
"""


def rbm_reconstruction_error(spark: SparkSession, folder: str) -> DataFrame:
    """Σ (v − r)² over valid rows and units, r the mean-field reconstruction."""
    model = fixed_model()
    votes = valid_votes(spark, folder)
    recon = visible_probabilities(hidden_probabilities(F.col("v"), model), model)
    return votes.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.coalesce(F.sum(vector_distance(F.col("v"), recon, squared=True)), F.lit(0.0)).alias("error"),
    )


RBM_RECONSTRUCTION_ERROR_SQL = f"""
WITH {_FIXED_SQL}, p AS (
  SELECT likes, list_transform(z, lambda x: 1.0 / (1.0 + exp(-x))) AS h FROM pre
), r AS (
  SELECT likes,
    [1.0 / (1.0 + exp(-(h[1] * 0.1 * (((i + 0) % 5) - 2) + h[2] * 0.1 * (((i + 2) % 5) - 2) - 0.05 * (i % 3))))
     FOR i IN range(16)] AS rec
  FROM p
)
SELECT count(*) AS n_rows,
  coalesce(sum(list_sum([(likes[k + 1] - rec[k + 1]) * (likes[k + 1] - rec[k + 1]) FOR k IN range(16)])), 0.0) AS error
FROM r
"""


def rbm_sample_hidden(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """0/1 hidden states drawn per user and unit from the fixed model, by keyed draws."""
    votes = valid_votes(spark, folder)
    p = hidden_probabilities(F.col("v"), fixed_model())
    return votes.select("user_id", bernoulli_sample(p, seed, F.col("user_id"), "h").alias("hidden"))


def rbm_sample_visible(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """Visible states drawn from thresholded hidden states under the fixed model."""
    model = fixed_model()
    votes = valid_votes(spark, folder)
    h = F.transform(hidden_probabilities(F.col("v"), model), lambda x: F.when(x > 0.5, 1.0).otherwise(0.0))
    q = visible_probabilities(h, model)
    return votes.select("user_id", bernoulli_sample(q, seed, F.col("user_id"), "v").alias("visible"))


def rbm_resample(spark: SparkSession, folder: str, steps: int = 1, seed: int = 42) -> DataFrame:
    """Each valid user's votes after ``steps`` Gibbs steps (sample h from v, then v from h).

    Steps are column expressions on the same row, so there is no shuffle.
    """
    model = fixed_model()
    votes = valid_votes(spark, folder)
    v = F.col("v")
    for step in range(steps):
        h = bernoulli_sample(hidden_probabilities(v, model), seed, F.col("user_id"), f"h{step}")
        v = bernoulli_sample(visible_probabilities(F.transform(h, lambda x: x.cast("double")), model), seed, F.col("user_id"), f"v{step}")
        v = F.transform(v, lambda x: x.cast("double"))
    return votes.select(
        "user_id", F.col("v").cast("array<int>").alias("votes"), F.transform(v, lambda x: x.cast("int")).alias("resampled")
    )


def rbm_pseudo_likelihood(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """16 · ln σ(F(v′) − F(v)), with v′ the votes with one keyed-random unit flipped."""
    model = fixed_model()
    votes = valid_votes(spark, folder)
    k = F.floor(keyed_uniform(seed, F.col("user_id"), F.lit("flip")) * WIDTH).cast("int")
    flipped = F.transform(F.col("v"), lambda x, i: F.when(i == F.col("k"), 1.0 - x).otherwise(x))
    diff = free_energy(flipped, model) - free_energy(F.col("v"), model)
    # ln σ(x) = −softplus(−x)
    return votes.withColumn("k", k).select(
        "user_id", F.col("k").alias("flipped"), (-WIDTH * softplus(-diff)).alias("score")
    )

