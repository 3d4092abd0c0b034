"""What was known at a time: the latest record not after it, or the sum of all values before it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def as_of_join(left: DataFrame, right: DataFrame, key: str, left_time: str, right_time: str, seen: str = "seen", part: str = "month") -> DataFrame:
    """The rows of ``left``, each with a struct ``seen``: its key's ``right`` row with the latest time not after its own.

    ``seen`` is null where there is none, as for a null key; of several such rows at one time, the
    greatest counts.  No row is joined with all rows of its key: both tables are
    read through one window, in order of time.  Windows end with each ``part`` of
    time (as in ``date_trunc``) and hand on their last row, so a key with very
    many rows is spread over several tasks.
    """
    rows = left.select(key, F.col(left_time).alias("_time"), F.struct(*left.columns).alias("_row"))
    records = right.where(F.col(key).isNotNull()).select(key, F.col(right_time).alias("_time"), F.struct(*right.columns).alias("_seen"))
    both = rows.unionByName(records, allowMissingColumns=True).withColumn("_part", F.date_trunc(part, "_time"))
    latest = F.max(F.when(F.col("_seen").isNotNull(), F.struct("_time", "_seen")))
    earlier = Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = both.groupBy(key, "_part").agg(latest.alias("_last")).withColumn("_before", F.last("_last", True).over(earlier))
    # At equal times the records come first.
    so_far = Window.partitionBy(key, "_part").orderBy("_time", F.col("_seen").isNull(), "_seen").rowsBetween(Window.unboundedPreceding, 0)
    found = both.withColumn("_own", F.last("_seen", True).over(so_far)).where(F.col("_row").isNotNull())
    joined = found.join(before.select(key, "_part", "_before"), [key, "_part"], "left")
    return joined.select("_row.*", F.coalesce("_own", "_before._seen").alias(seen))


def known_before(rows: DataFrame, key: str, at: str, known_at: str, value: str, part: str = "month") -> DataFrame:
    """The rows with ``known_n`` and ``known_mean``: other rows of their key whose ``known_at`` is earlier than their ``at``.

    ``known_mean`` is the mean of their ``value``, null where there are none.
    Running sums take the place of a join of each row with all earlier ones.
    They start anew with each ``part`` of time, as in :func:`as_of_join`.
    """
    whole = F.struct(*rows.columns)
    asked = F.struct(F.col(at).alias("time"), whole.alias("row"), F.lit(0).alias("n"), F.lit(0.0).alias("value"))
    told = F.struct(F.col(known_at).alias("time"), F.lit(None).cast(rows.select(whole).schema[0].dataType).alias("row"), F.lit(1).alias("n"), F.col(value).alias("value"))
    events = rows.select(F.col(key).alias("_key"), F.explode(F.array(asked, told)).alias("e")).select("_key", "e.*")
    events = events.withColumn("_part", F.date_trunc(part, "time"))
    earlier = Window.partitionBy("_key").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sums = events.groupBy("_key", "_part").agg(F.sum("n").alias("n"), F.sum("value").alias("value"))
    before = sums.select("_key", "_part", F.sum("n").over(earlier).alias("_n"), F.sum("value").over(earlier).alias("_value"))
    # At equal times the questions come first.
    so_far = Window.partitionBy("_key", "_part").orderBy("time", "n").rowsBetween(Window.unboundedPreceding, 0)
    running = events.select("_key", "_part", "row", F.sum("n").over(so_far).alias("n"), F.sum("value").over(so_far).alias("value"))
    found = running.where("row IS NOT NULL").join(before, ["_key", "_part"])
    own = (F.col(f"row.{known_at}") < F.col(f"row.{at}")).cast("int")
    n = F.col("n") + F.coalesce("_n", F.lit(0)) - own
    total = F.col("value") + F.coalesce("_value", F.lit(0.0)) - own * F.col(f"row.{value}")
    return found.select("row.*", n.alias("known_n"), F.when(n > 0, total / n).alias("known_mean"))
