"""k-means on the 2-D points: library k-means, given-centre assignment and Lloyd rounds.

Centres are model-sized (k rows), so they travel as literals inside the
assignment expression; every round is one grouped aggregate over the
persisted points, and only k rows come back to the driver per round.
Cluster ids are stable from 0 and the lower id wins a distance tie.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.keyed import keyed_uniform, keyed_uniform_sql
from quarry.plans.datasets import _POINTS_SQL, coordinate_points

# The three starting centres of the course exercise, in id order.
GIVEN_CENTRES = [(10.0, 30.0), (50.0, 10.0), (80.0, 70.0)]


def nearest_centre(x: Column, y: Column, centres: Sequence[tuple[float, float]]) -> Column:
    """Struct ``(sq_distance, cluster)`` of the nearest centre; a tie goes to the lower id."""
    options = [
        F.struct(((x - F.lit(cx)) ** 2 + (y - F.lit(cy)) ** 2).alias("sq_distance"), F.lit(i).alias("cluster"))
        for i, (cx, cy) in enumerate(centres)
    ]
    return F.array_min(F.array(*options))


def assign_clusters(points: DataFrame, centres: Sequence[tuple[float, float]]) -> DataFrame:
    """Append ``cluster`` and ``sq_distance`` to each point."""
    near = nearest_centre(F.col("x"), F.col("y"), centres)
    return points.withColumn("_near", near).withColumns(
        {"cluster": F.col("_near.cluster"), "sq_distance": F.col("_near.sq_distance")}
    ).drop("_near")


def kmeans_cost(points: DataFrame, centres: Sequence[tuple[float, float]]) -> DataFrame:
    """One row: number of points and total squared distance to the nearest centre."""
    return assign_clusters(points, centres).agg(
        F.count(F.lit(1)).alias("n_points"), F.coalesce(F.sum("sq_distance"), F.lit(0.0)).alias("wssse")
    )


def assign_clusters_given(spark: SparkSession, folder: str) -> DataFrame:
    """Each valid point's nearest given centre and its squared distance."""
    return assign_clusters(coordinate_points(spark, folder), GIVEN_CENTRES).select(
        "line_id", "cluster", "sq_distance"
    )


_GIVEN_SQL = f"""
{_POINTS_SQL}, d AS (
  SELECT line_id, [(x - 10) ^ 2 + (y - 30) ^ 2, (x - 50) ^ 2 + (y - 10) ^ 2, (x - 80) ^ 2 + (y - 70) ^ 2] AS ds
  FROM parsed WHERE valid
), near AS (
  SELECT line_id, list_min(ds) AS sq_distance,
    CAST(list_position(ds, list_min(ds)) - 1 AS INTEGER) AS cluster FROM d
)"""

ASSIGN_CLUSTERS_GIVEN_SQL = f"WITH {_GIVEN_SQL} SELECT line_id, cluster, sq_distance FROM near"


def kmeans_cost_given(spark: SparkSession, folder: str) -> DataFrame:
    """Within-cluster squared error of the valid points for the given centres."""
    return kmeans_cost(coordinate_points(spark, folder), GIVEN_CENTRES)


KMEANS_COST_GIVEN_SQL = f"""
WITH {_GIVEN_SQL} SELECT count(*) AS n_points, coalesce(sum(sq_distance), 0.0) AS wssse FROM near
"""


def sample_centres(points: DataFrame, k: int, seed: int, key: str = "line_id") -> DataFrame:
    """k distinct points drawn without replacement by a keyed draw; the same on any layout.

    Sorting by the draw and taking k is a per-partition top-k followed by a
    merge of k rows per partition, never a full sort.
    """
    ordered = points.orderBy(keyed_uniform(seed, F.col(key)), F.col(key)).limit(k)
    w_rows = ordered.collect()
    rows = [(i, r[key], float(r["x"]), float(r["y"])) for i, r in enumerate(w_rows)]
    spark = points.sparkSession
    return spark.createDataFrame(rows, f"centre int, {key} bigint, x double, y double")


def sample_start_centres(spark: SparkSession, folder: str, k: int = 3, seed: int = 42) -> DataFrame:
    """k = 3 random distinct valid points as starting centres, repeatable for the seed."""
    return sample_centres(coordinate_points(spark, folder), k, seed)


SAMPLE_START_CENTRES_SQL = f"""
WITH {_POINTS_SQL}, r AS (
  SELECT line_id, x, y,
    row_number() OVER (ORDER BY {keyed_uniform_sql(42, "line_id")}, line_id) - 1 AS centre
  FROM parsed WHERE valid
)
SELECT CAST(centre AS INTEGER) AS centre, line_id, x, y FROM r WHERE centre < 3
"""


def lloyd_rounds(points: DataFrame, centres: Sequence[tuple[float, float]], rounds: int = 100):
    """Run ``rounds`` assignment-and-mean updates; returns (centres, sizes of the last assignment).

    A centre without points keeps its position.  Each round is one
    aggregate grouped by cluster over the persisted points.
    """
    points = points.select("x", "y").persist(StorageLevel.MEMORY_AND_DISK)
    current = [tuple(c) for c in centres]
    sizes = [0] * len(current)
    for _ in range(rounds):
        stats = (
            assign_clusters(points, current)
            .groupBy("cluster")
            .agg(F.count(F.lit(1)).alias("n"), F.avg("x").alias("mx"), F.avg("y").alias("my"))
            .collect()
        )
        moved = list(current)
        sizes = [0] * len(current)
        for r in stats:
            moved[r["cluster"]] = (float(r["mx"]), float(r["my"]))
            sizes[r["cluster"]] = int(r["n"])
        if moved == current:
            current = moved
            break
        current = moved
    points.unpersist()
    return current, sizes


def lloyd_kmeans(spark: SparkSession, folder: str, rounds: int = 100) -> DataFrame:
    """100 Lloyd rounds from the given centres: stable ids, final positions and sizes.

    Once a round leaves every centre in place, later rounds would repeat it,
    so the loop stops there with the same result.
    """
    centres, sizes = lloyd_rounds(coordinate_points(spark, folder), GIVEN_CENTRES, rounds)
    rows = [(i, c[0], c[1], sizes[i]) for i, c in enumerate(centres)]
    return spark.createDataFrame(rows, "centre int, x double, y double, size bigint")


def kmeans_centres(spark: SparkSession, folder: str, k: int = 3, max_iter: int = 100, starts: int = 3) -> DataFrame:
    """Library k-means (k-means|| start) on the valid points; the best of a few seeds is kept.

    Returns one row per cluster with its centre, size and the total squared
    error of all points, computed by one aggregate with the final centres.
    """
    points = coordinate_points(spark, folder).persist(StorageLevel.MEMORY_AND_DISK)
    vectors = VectorAssembler(inputCols=["x", "y"], outputCol="features").transform(points)
    best = None
    for s in range(starts):
        model = KMeans(k=k, maxIter=max_iter, tol=1e-9, seed=1234 + s).fit(vectors)
        cost = model.summary.trainingCost
        if best is None or cost < best[0]:
            best = (cost, model)
    centres = sorted((float(c[0]), float(c[1])) for c in best[1].clusterCenters())
    stats = assign_clusters(points, centres).groupBy("cluster").agg(F.count(F.lit(1)).alias("size"))
    total = float(kmeans_cost(points, centres).first()["wssse"])
    table = spark.createDataFrame([(i, c[0], c[1]) for i, c in enumerate(centres)], "cluster int, x double, y double")
    return table.join(stats, "cluster", "left").select(
        "cluster", "x", "y", F.coalesce("size", F.lit(0)).cast("bigint").alias("size"), F.lit(total).alias("wssse")
    )
