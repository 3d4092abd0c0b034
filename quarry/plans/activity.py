"""Paired series: minutes against friends per user.

All statistics come from one-row aggregates (partial per task, then merged);
per-row jobs join that single row back by broadcast, which is bounded by
construction.  Divisions use ``try_divide`` so a constant series gives nulls,
never an error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import read_table


def paired_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows where both series are present, as ``(user_id, x, y)``."""
    pairs = read_table(spark, folder, "activity_pairs")
    return pairs.where(F.col("friends").isNotNull() & F.col("minutes").isNotNull()).select(
        "user_id", F.col("friends").alias("x"), F.col("minutes").alias("y")
    )


def mean_stddev(df: DataFrame, *cols: str) -> DataFrame:
    """One row: mean and sample standard deviation of each column (null below 2 rows)."""
    return df.agg(*[e for c in cols for e in (F.avg(c).alias(f"mean_{c}"), F.stddev_samp(c).alias(f"sd_{c}"))])


def correlation(x: str, y: str) -> F.Column:
    """Pearson's r as an aggregate: null when either deviation is 0 or undefined."""
    sx, sy = F.stddev_samp(x), F.stddev_samp(y)
    return F.when((sx > 0) & (sy > 0), F.try_divide(F.covar_samp(x, y), sx * sy))


def fit_stats(rows: DataFrame) -> DataFrame:
    """One row: n, means, deviations, r, TSS of y, and the least-squares line."""
    stats = rows.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("x").alias("mean_x"),
        F.stddev_samp("x").alias("sd_x"),
        F.avg("y").alias("mean_y"),
        F.stddev_samp("y").alias("sd_y"),
        correlation("x", "y").alias("r"),
        (F.var_pop("y") * F.count(F.lit(1))).alias("tss"),
    )
    beta = F.when((F.col("n") >= 2) & (F.col("sd_x") > 0), F.when(F.col("sd_y") == 0, F.lit(0.0)).otherwise(
        F.col("r") * F.col("sd_y") / F.col("sd_x")
    ))
    return stats.withColumn("beta", beta).withColumn("alpha", F.col("mean_y") - F.col("beta") * F.col("mean_x"))


def activity_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Means, sample deviations, correlation and TSS of the paired series."""
    s = fit_stats(paired_rows(spark, folder))
    return s.select(
        "n",
        F.col("mean_x").alias("mean_friends"),
        F.col("sd_x").alias("sd_friends"),
        F.col("mean_y").alias("mean_minutes"),
        F.col("sd_y").alias("sd_minutes"),
        "r",
        F.when(F.col("n") > 0, F.col("tss")).alias("tss_minutes"),
    )


_PAIRS_SQL = """
p AS (SELECT user_id, friends AS x, minutes AS y FROM activity_pairs WHERE friends IS NOT NULL AND minutes IS NOT NULL),
s AS (
  SELECT count(*) AS n, avg(x) AS mx, stddev_samp(x) AS sx, avg(y) AS my, stddev_samp(y) AS sy,
    CASE WHEN stddev_samp(x) > 0 AND stddev_samp(y) > 0
         THEN covar_samp(x, y) / (stddev_samp(x) * stddev_samp(y)) END AS r,
    var_pop(y) * count(*) AS tss
  FROM p
), fit AS (
  SELECT *, CASE WHEN n >= 2 AND sx > 0 THEN (CASE WHEN sy = 0 THEN 0.0 ELSE r * sy / sx END) END AS beta FROM s
), line AS (SELECT *, my - beta * mx AS alpha FROM fit)"""

ACTIVITY_STATS_SQL = f"""
WITH {_PAIRS_SQL}
SELECT n, mx AS mean_friends, sx AS sd_friends, my AS mean_minutes, sy AS sd_minutes, r, tss AS tss_minutes FROM line
"""


def activity_least_squares(spark: SparkSession, folder: str) -> DataFrame:
    """Simple least squares of minutes on friends: intercept, slope, r and R²."""
    s = fit_stats(paired_rows(spark, folder))
    ok = (F.col("n") >= 2) & (F.col("sd_x") > 0)
    return s.select(
        "n",
        "alpha",
        "beta",
        F.when(ok, F.col("r")).alias("r"),
        F.when(ok, F.col("r") * F.col("r")).alias("r_squared"),
    )


ACTIVITY_LEAST_SQUARES_SQL = f"""
WITH {_PAIRS_SQL}
SELECT n, alpha, beta, CASE WHEN n >= 2 AND sx > 0 THEN r END AS r,
       CASE WHEN n >= 2 AND sx > 0 THEN r * r END AS r_squared FROM line
"""


def demeaned_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's friends and minutes minus the series means."""
    rows = paired_rows(spark, folder)
    means = rows.agg(F.avg("x").alias("mx"), F.avg("y").alias("my"))
    return rows.crossJoin(F.broadcast(means)).select(
        "user_id", (F.col("x") - F.col("mx")).alias("friends_dev"), (F.col("y") - F.col("my")).alias("minutes_dev")
    )


DEMEANED_ACTIVITY_SQL = f"""
WITH {_PAIRS_SQL}
SELECT user_id, x - mx AS friends_dev, y - my AS minutes_dev FROM p, line
"""


def linear_residuals(rows: DataFrame, fit: DataFrame) -> DataFrame:
    """Per row: prediction α + βx, error y − prediction and its square."""
    joined = rows.crossJoin(F.broadcast(fit.select("alpha", "beta")))
    pred = F.col("alpha") + F.col("beta") * F.col("x")
    return joined.select(
        "user_id", pred.alias("prediction"), (F.col("y") - pred).alias("error"),
        ((F.col("y") - pred) * (F.col("y") - pred)).alias("squared_error"),
    )


def least_squares_residuals(spark: SparkSession, folder: str) -> DataFrame:
    """Per user: the least-squares prediction of minutes, its error and squared error."""
    rows = paired_rows(spark, folder)
    return linear_residuals(rows, fit_stats(rows))


LEAST_SQUARES_RESIDUALS_SQL = f"""
WITH {_PAIRS_SQL}
SELECT user_id, alpha + beta * x AS prediction, y - (alpha + beta * x) AS error,
       (y - (alpha + beta * x)) * (y - (alpha + beta * x)) AS squared_error
FROM p, line
"""


def sum_squared_errors(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """One row: Σ (label − prediction)²."""
    e = F.col(label) - F.col(prediction)
    return df.agg(F.sum(e * e).alias("sse"))


def r_squared(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """One row: 1 − SSE / TSS for any predictions (null when TSS is 0)."""
    e = F.col(label) - F.col(prediction)
    return df.agg(
        (F.lit(1.0) - F.try_divide(F.sum(e * e), F.var_pop(label) * F.count(F.lit(1)))).alias("r_squared")
    )
