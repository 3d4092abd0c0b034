"""Fair ratings of students who took exams of unequal difficulty, and of the exams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.ml.two_way import column_ratings
from quarry.plans.histories import counted_reports
from quarry.session import require_checkpoint_dir


def difficulty_adjusted_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Mean percentage of every student and exam, as it is and adjusted for who met whom.

    Reports are first added up by student and exam, so a student holds no more
    rows than there are exams.  Exams are numbered on the driver, as the catalog bounds them.
    """
    require_checkpoint_dir(spark)
    sums = counted_reports(spark, folder).groupBy("student", "exam_code").agg(F.count("*").alias("n"), F.sum("percent").alias("total")).checkpoint()
    codes = [r["exam_code"] for r in sums.select("exam_code").distinct().orderBy("exam_code").collect()]
    numbers = spark.createDataFrame(list(enumerate(codes)), "column int, exam_code string")
    cells = sums.join(F.broadcast(numbers), "exam_code").select(F.col("student").alias("row"), "column", "n", "total")
    mean, ratings = column_ratings(cells, len(codes))
    rated = spark.createDataFrame([(c, float(r)) for c, r in zip(codes, ratings)], "exam_code string, rating double")
    known = sums.join(F.broadcast(rated), "exam_code")
    n, total = F.sum("n"), F.sum("total")
    unexplained = total - n * mean - F.sum(F.col("n") * F.col("rating"))
    students = known.groupBy(F.lit("student").alias("kind"), F.col("student").alias("name")).agg(
        n.alias("n_scores"), (total / n).alias("mean_percent"), (mean + unexplained / (n + 1)).alias("adjusted_percent")
    )
    exams = known.groupBy(F.lit("exam").alias("kind"), F.col("exam_code").alias("name")).agg(
        n.alias("n_scores"), (total / n).alias("mean_percent"), (mean + F.first("rating")).alias("adjusted_percent")
    )
    return students.union(exams)
