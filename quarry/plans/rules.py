"""Rules of the form 'who holds these interests also holds that one'."""

from __future__ import annotations

from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.plans.interests import interest_pairs
from quarry.session import require_checkpoint_dir

MIN_SUPPORT = Fraction(5, 1000)
MIN_CONFIDENCE = Fraction(3, 10)


def association_rules(pairs: DataFrame, min_support: Fraction = MIN_SUPPORT, min_confidence: Fraction = MIN_CONFIDENCE) -> DataFrame:
    """All rules over distinct (``user_id``, ``interest``) whose support and confidence reach the limits.

    Frequent sets come from Spark's FP-growth.  Every part of a frequent set is
    frequent too, so the supports that a rule needs are found by joining the sets
    with themselves.  Both limits are compared in whole numbers.
    """
    require_checkpoint_dir(pairs.sparkSession)
    baskets = pairs.where("interest IS NOT NULL").groupBy("user_id").agg(F.collect_list("interest").alias("items"))
    n_users = pairs.select("user_id").distinct().count()
    least = max(1, -(-n_users * min_support.numerator // min_support.denominator))
    # Half a user less, so that rounding cannot move the limit.
    model = FPGrowth(itemsCol="items", minSupport=min(1.0, (least - 0.5) / max(1, n_users)), minConfidence=1.0).fit(baskets)
    sets = model.freqItemsets.select(F.sort_array("items").alias("items"), F.col("freq").alias("n")).checkpoint()
    whole = sets.where(F.size("items") > 1).select("items", F.col("n").alias("n_users"), F.explode("items").alias("consequent"))
    rules = whole.withColumn("antecedent", F.array_remove("items", F.col("consequent")))
    given = sets.select(F.col("items").alias("antecedent"), F.col("n").alias("n_given"))
    single = sets.where(F.size("items") == 1).select(F.col("items")[0].alias("consequent"), F.col("n").alias("n_consequent"))
    sure = F.col("n_users") * min_confidence.denominator >= F.col("n_given") * min_confidence.numerator
    confidence = F.col("n_users") / F.col("n_given")
    return (
        rules.join(given, "antecedent")
        .where(sure)
        .join(single, "consequent")
        .select("antecedent", "consequent", "n_users", confidence.alias("confidence"), (confidence * n_users / F.col("n_consequent")).alias("lift"))
    )


def interest_association_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Rules that at least 0.5% of all users follow, and at least 30% of those they apply to."""
    return association_rules(interest_pairs(spark, folder))
