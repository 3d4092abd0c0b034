"""Consecutive row numbers over whole tables or large groups, without a one-task window.

``row_number()`` over a window without partitions moves every row into one task,
and a window partitioned by a group does so for a hot group.  Here the caller
names a bucket for each row that never falls in the order.  Buckets are numbered
by a window each, and a small table of bucket sizes says how many rows of the
group come before each bucket.

The order must be total (break every tie), as positions are otherwise not
repeatable.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BUCKET = 10_000
MOST_BUCKETS = 16_384


def even_buckets(df: DataFrame, value: Column, rows_per_bucket: int = ROWS_PER_BUCKET) -> Column:
    """A bucket number for each row that rises with the number ``value``, all buckets being of like size.

    Their bounds are approximate quantiles over all rows.  Equal values share a
    bucket, and null goes to the first one.
    """
    n_buckets = min(math.ceil(df.count() / rows_per_bucket), MOST_BUCKETS)
    if n_buckets < 2:
        return F.lit(0)
    shares = [i / n_buckets for i in range(1, n_buckets)]
    cuts = df.agg(F.percentile_approx(value, shares, 10 * n_buckets)).first()[0] or []
    # Two short searches instead of one long one: first among every step-th cut, then among those that follow it.
    step = math.isqrt(len(cuts)) + 1
    lists = [F.split(F.lit(",".join(map(str, c))), ",").cast("array<double>") for c in (cuts, cuts[::step])]
    number = value.cast("double")

    def smaller(among: Column) -> Column:
        place = F.array_position(F.sort_array(F.array_append(among, number)), number)
        return F.coalesce(place - 1, F.lit(0)).cast("int")

    first = F.greatest(smaller(lists[1]) - 1, F.lit(0)) * step
    return first + smaller(F.slice(lists[0], first + 1, F.lit(step)))


def number_rows(
    df: DataFrame, order: Sequence[Column | str], group: Sequence[str] = (), *, bucket: Column, out: str = "position", start: int = 1
) -> DataFrame:
    """Append ``out``: rows numbered from ``start`` by ``order``, restarting per group.

    ``order`` is a list of sort expressions forming a total order within each
    group.  ``bucket`` must not fall in that order; rows that share it are
    numbered in one task.  Null is a group like any other.  The rows are read
    twice, the first time for their groups and buckets only.
    """
    tagged = df.withColumn("_bucket", bucket)
    key = F.struct(*[F.col(c) for c in (*group, "_bucket")])
    sizes = tagged.groupBy(*group, "_bucket").agg(F.count("*").alias("_rows"))
    earlier = Window.partitionBy(*group).orderBy("_bucket")
    before = sizes.select(key.alias("_key"), (F.sum("_rows").over(earlier) - F.col("_rows")).alias("_before"))
    within = F.row_number().over(Window.partitionBy("_key").orderBy(*order))
    numbered = tagged.withColumn("_key", key).withColumn("_within", within).join(before, "_key")
    return numbered.select(*df.columns, (F.col("_before") + F.col("_within") + (start - 1)).alias(out))
