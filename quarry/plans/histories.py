"""Students' exam histories: averages over all exams, and what was known before each exam."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.parsing import trimmed_lower, trimmed_upper
from quarry.operators.as_of import known_before
from quarry.plans.majors import exam_percentages
from quarry.session import read_table


def counted_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Reports with a score and a known exam; ``student`` is the cleaned name."""
    reports = exam_percentages(read_table(spark, folder, "exam_results"), read_table(spark, folder, "exam_catalog"))
    return reports.withColumnRenamed("name", "student")


def unknown_exam_reports(results: DataFrame, catalog: DataFrame) -> DataFrame:
    """The reports set aside because their exam code is not in the catalog."""
    codes = catalog.select(F.col("exam_code").alias("known_code"))
    return results.join(codes, trimmed_upper(F.col("exam_code")) == F.col("known_code"), "left_anti")


def student_transcripts(spark: SparkSession, folder: str) -> DataFrame:
    """Each name's mean percentage over its exams, and how many students bear the name."""
    exams = counted_reports(spark, folder).groupBy("student", "exam_code").agg(F.avg("percent").alias("percent"))
    means = exams.groupBy("student").agg(F.count("*").alias("n_exams"), F.avg("percent").alias("average_percent"))
    names = read_table(spark, folder, "students").select(trimmed_lower(F.col("name")).alias("student"), "student_id").distinct()
    bearers = names.groupBy("student").agg(F.count("*").alias("n_students"))
    return means.join(bearers, "student", "left").withColumn("n_students", F.coalesce("n_students", F.lit(0)))


_REPORTS_SQL = """
WITH r AS (
  SELECT DISTINCT upper(trim(exam_code)) AS exam_code, lower(trim(student_name)) AS student, score, taken_at, loaded_at FROM exam_results
), k AS (
  SELECT r.*, 100 * score / max_score AS percent FROM r JOIN exam_catalog c ON c.exam_code = r.exam_code AND max_score > 0 WHERE score >= 0
)"""

STUDENT_TRANSCRIPTS_SQL = f"""
{_REPORTS_SQL}, e AS (SELECT student, exam_code, avg(percent) AS percent FROM k GROUP BY 1, 2),
n AS (SELECT lower(trim(name)) AS student, count(DISTINCT student_id) AS n FROM students GROUP BY 1)
SELECT student, count(*) AS n_exams, avg(percent) AS average_percent, coalesce(any_value(n), 0) AS n_students
FROM e LEFT JOIN n USING (student) GROUP BY student
"""


def score_history_features(spark: SparkSession, folder: str) -> DataFrame:
    """Every report with the number and mean of the reports of its student, and of its exam, that were loaded before it was taken."""
    rows = counted_reports(spark, folder)
    for key, name in (("student", "student"), ("exam_code", "exam")):
        rows = known_before(rows, key, "taken_at", "loaded_at", "percent").withColumnsRenamed({"known_n": f"{name}_n", "known_mean": f"{name}_mean"})
    order = ["exam_code", "student", "score", "taken_at", "loaded_at", "percent", "student_n", "student_mean", "exam_n", "exam_mean"]
    return rows.select(order)


SCORE_HISTORY_FEATURES_SQL = f"""
{_REPORTS_SQL}, i AS (SELECT row_number() OVER () AS id, * FROM k),
s AS (SELECT a.id, count(*) AS n, avg(b.percent) AS mean FROM i a JOIN i b ON a.student = b.student AND b.loaded_at < a.taken_at AND a.id <> b.id GROUP BY 1),
e AS (SELECT a.id, count(*) AS n, avg(b.percent) AS mean FROM i a JOIN i b ON a.exam_code = b.exam_code AND b.loaded_at < a.taken_at AND a.id <> b.id GROUP BY 1)
SELECT exam_code, student, score, taken_at, loaded_at, percent, coalesce(s.n, 0) AS student_n, s.mean AS student_mean, coalesce(e.n, 0) AS exam_n, e.mean AS exam_mean
FROM i LEFT JOIN s USING (id) LEFT JOIN e USING (id)
"""
