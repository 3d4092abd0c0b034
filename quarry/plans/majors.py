"""Exam results by major, as the students' records stood when each exam was taken."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.parsing import trimmed_lower, trimmed_upper
from quarry.operators.as_of import as_of_join
from quarry.session import read_table


def students_by_name(students: DataFrame) -> DataFrame:
    """(``name``, ``student_id``) for the cleaned names that only one student ever had."""
    ids = students.select(trimmed_lower(F.col("name")).alias("name"), "student_id").groupBy("name")
    lowest, highest = F.min("student_id"), F.max("student_id")
    return ids.agg(lowest.alias("student_id"), highest.alias("_other")).where("student_id = _other").drop("_other")


def exam_percentages(results: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each different report with a score and a known exam, cleaned, with its ``percent`` of the exam's maximum."""
    cleaned = results.select(
        trimmed_upper(F.col("exam_code")).alias("exam_code"), trimmed_lower(F.col("student_name")).alias("name"), "score", "taken_at", "loaded_at"
    ).dropDuplicates()
    exams = catalog.where("max_score > 0").select("exam_code", "max_score")
    percent = 100 * F.col("score") / F.col("max_score")
    return cleaned.where("score >= 0").join(exams, "exam_code").withColumn("percent", percent).drop("max_score")


def exam_scores_by_major(spark: SparkSession, folder: str) -> DataFrame:
    """Students, reports and mean percentage of each major, every report counting for the major of its time."""
    students = read_table(spark, folder, "students")
    reports = exam_percentages(read_table(spark, folder, "exam_results"), read_table(spark, folder, "exam_catalog"))
    known = reports.join(students_by_name(students), "name").select("student_id", "taken_at", "percent")
    records = students.select("student_id", "updated_at", trimmed_lower(F.col("major")).alias("major"))
    placed = as_of_join(known, records, "student_id", "taken_at", "updated_at").where("seen IS NOT NULL")
    # One row for each student and major first: then the few majors need no distinct count over all reports.
    sums = placed.groupBy(F.col("seen.major").alias("major"), "student_id").agg(F.count("*").alias("n"), F.sum("percent").alias("total"))
    return sums.groupBy("major").agg(
        F.count("*").alias("n_students"), F.sum("n").alias("n_scores"), (F.sum("total") / F.sum("n")).alias("mean_percent")
    )


EXAM_SCORES_BY_MAJOR_SQL = """
WITH r AS (
  SELECT DISTINCT upper(trim(exam_code)) AS exam_code, lower(trim(student_name)) AS name, score, taken_at, loaded_at
  FROM exam_results
), n AS (
  SELECT lower(trim(name)) AS name, min(student_id) AS student_id FROM students
  GROUP BY 1 HAVING count(DISTINCT student_id) = 1
), k AS (
  SELECT student_id, taken_at, 100 * score / max_score AS percent
  FROM r JOIN exam_catalog c ON c.exam_code = r.exam_code AND max_score > 0 JOIN n USING (name) WHERE score >= 0
), s AS (SELECT DISTINCT student_id, updated_at, lower(trim(major)) AS major FROM students)
SELECT major, count(DISTINCT k.student_id) AS n_students, count(*) AS n_scores, avg(percent) AS mean_percent
FROM k ASOF JOIN s ON k.student_id = s.student_id AND k.taken_at >= s.updated_at GROUP BY major
"""
