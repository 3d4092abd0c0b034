"""Exam score reports over ``exam_results``.

Score reports arrive as JSON loads: exam codes carry case and space variants,
names carry padding, and reloads repeat whole rows.  Every job first cleans
codes (trimmed, upper case) and names (trimmed), then counts rows that are
equal after cleaning once.  Statistics skip null and negative (absent) scores.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.parsing import trimmed_lower, trimmed_upper
from quarry.operators.ranking import number_rows
from quarry.operators.relational import first_rows, first_under
from quarry.session import read_table

# Declared schema of the JSON score reports (no inference pass over the files).
EXAM_RESULT_SCHEMA = T.StructType(
    [
        T.StructField("exam_code", T.StringType()),
        T.StructField("student_name", T.StringType()),
        T.StructField("score", T.LongType()),
        T.StructField("taken_at", T.TimestampType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

REPORT_TIES = [("taken_at", True), ("student_name", True), ("loaded_at", True)]


def clean_exam_results(raw: DataFrame) -> DataFrame:
    """Cleaned codes and names; rows equal after cleaning kept once."""
    return raw.select(
        trimmed_upper(F.col("exam_code")).alias("exam_code"),
        F.trim(F.col("student_name")).alias("student_name"),
        "score",
        "taken_at",
        "loaded_at",
    ).dropDuplicates()


def kept_scores(raw: DataFrame) -> DataFrame:
    """Cleaned, de-duplicated reports with a present, non-negative score."""
    return clean_exam_results(raw).where(F.col("score").isNotNull() & (F.col("score") >= 0))


def exam_report_frame(raw: DataFrame) -> DataFrame:
    """Per exam: count and mean of kept scores, and the best and worst reports.

    One shuffle removes repeats (hashed on the whole row, so a hot exam is
    spread out); a second, fed by per-task partial aggregates, groups by exam
    and computes the count, mean, best and worst report in the same pass.
    """
    kept = kept_scores(raw)
    keep = ["student_name", "score"]
    stats = kept.groupBy("exam_code").agg(
        F.count(F.lit(1)).alias("n_scores"),
        F.avg("score").alias("mean_score"),
        first_under(kept, [("score", False), *REPORT_TIES], keep).alias("best"),
        first_under(kept, [("score", True), *REPORT_TIES], keep).alias("worst"),
    )
    return stats.select(
        "exam_code",
        "n_scores",
        "mean_score",
        F.col("best.v_student_name").alias("best_name"),
        F.col("best.v_score").alias("best_score"),
        F.col("worst.v_student_name").alias("worst_name"),
        F.col("worst.v_score").alias("worst_score"),
    )


def exam_report(spark: SparkSession, folder: str) -> DataFrame:
    """The flagship report: per exam code, n_scores, mean_score, best and worst reports."""
    return exam_report_frame(read_table(spark, folder, "exam_results"))


# The report as Spark SQL over a view named ``exams``, for the JSON-to-CSV job.
EXAM_REPORT_SPARK_SQL = """
WITH kept AS (
  SELECT DISTINCT upper(trim(exam_code)) AS exam_code, trim(student_name) AS student_name,
         score, taken_at, loaded_at
  FROM exams
), scored AS (
  SELECT * FROM kept WHERE score IS NOT NULL AND score >= 0
)
SELECT exam_code,
       count(*) AS n_scores,
       avg(score) AS mean_score,
       min(named_struct('s', -score, 't', taken_at, 'n', student_name, 'l', loaded_at)).n AS best_name,
       -min(named_struct('s', -score, 't', taken_at, 'n', student_name, 'l', loaded_at)).s AS best_score,
       min(named_struct('s', score, 't', taken_at, 'n', student_name, 'l', loaded_at)).n AS worst_name,
       min(named_struct('s', score, 't', taken_at, 'n', student_name, 'l', loaded_at)).s AS worst_score
FROM scored
GROUP BY exam_code
"""


def run_exam_report_job(spark: SparkSession, exams_json: str, students_json: str, out_dir: str) -> DataFrame:
    """The class job end to end: JSON files in, SQL over views, headed CSV folder out.

    Both feeds are read with declared schemas and registered as the views
    ``exams`` and ``students``; the report is written to ``out_dir``.
    """
    from quarry.plans.students import STUDENT_SCHEMA
    from quarry.sources.files import read_json, sql_over_views, write_csv

    exams = read_json(spark, exams_json, schema=EXAM_RESULT_SCHEMA)
    students = read_json(spark, students_json, schema=STUDENT_SCHEMA)
    report = sql_over_views(spark, EXAM_REPORT_SPARK_SQL, exams=exams, students=students)
    write_csv(report, out_dir)
    return report


EXAM_REPORT_SQL = """
WITH kept AS (
  SELECT DISTINCT upper(trim(exam_code)) AS exam_code, trim(student_name) AS student_name,
         score, taken_at, loaded_at
  FROM exam_results
), scored AS (
  SELECT *,
    row_number() OVER (PARTITION BY exam_code ORDER BY score DESC, taken_at, student_name, loaded_at) AS rb,
    row_number() OVER (PARTITION BY exam_code ORDER BY score ASC, taken_at, student_name, loaded_at) AS rw
  FROM kept WHERE score IS NOT NULL AND score >= 0
)
SELECT exam_code, count(*) AS n_scores, avg(score) AS mean_score,
  max(CASE WHEN rb = 1 THEN student_name END) AS best_name,
  max(CASE WHEN rb = 1 THEN score END) AS best_score,
  max(CASE WHEN rw = 1 THEN student_name END) AS worst_name,
  max(CASE WHEN rw = 1 THEN score END) AS worst_score
FROM scored GROUP BY exam_code
"""


def exam_scores_ranked(spark: SparkSession, folder: str) -> DataFrame:
    """Every kept report with its position inside its exam (score descending).

    Each exam is numbered score by score, so an exam holding a third of all rows
    is spread over many tasks.
    """
    kept = kept_scores(read_table(spark, folder, "exam_results"))
    order = [F.col("score").desc(), F.col("taken_at"), F.col("student_name"), F.col("loaded_at")]
    ranked = number_rows(kept, order, ["exam_code"], bucket=-F.col("score"))
    return ranked.select("exam_code", "position", "student_name", "score", "taken_at")


EXAM_SCORES_RANKED_SQL = """
WITH kept AS (
  SELECT DISTINCT upper(trim(exam_code)) AS exam_code, trim(student_name) AS student_name,
         score, taken_at, loaded_at
  FROM exam_results
)
SELECT exam_code,
  row_number() OVER (PARTITION BY exam_code ORDER BY score DESC, taken_at, student_name, loaded_at) AS position,
  student_name, score, taken_at
FROM kept WHERE score IS NOT NULL AND score >= 0
"""


def top_exam_scores(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """The n best kept reports over all exams, numbered 1..n (a first-rows preview)."""
    kept = kept_scores(read_table(spark, folder, "exam_results"))
    order = [F.col("score").desc(), "taken_at", "exam_code", "student_name", "loaded_at"]
    top = first_rows(kept, n, order)
    return top.select(
        F.col("position").cast("int").alias("position"), "exam_code", "student_name", "score", "taken_at"
    )


TOP_EXAM_SCORES_SQL = """
WITH kept AS (
  SELECT DISTINCT upper(trim(exam_code)) AS exam_code, trim(student_name) AS student_name,
         score, taken_at, loaded_at
  FROM exam_results
), ranked AS (
  SELECT *, row_number() OVER (ORDER BY score DESC, taken_at, exam_code, student_name, loaded_at) AS position
  FROM kept WHERE score IS NOT NULL AND score >= 0
)
SELECT CAST(position AS INTEGER) AS position, exam_code, student_name, score, taken_at
FROM ranked WHERE position <= 5
"""


def approx_exam_score_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile of kept scores per exam.

    ``percentile_approx`` keeps a bounded Greenwald-Khanna summary per exam and
    task and merges them, so a hot exam never gathers its rows; the returned
    quantiles are always values that occur in the data.
    """
    raw = read_table(spark, folder, "exam_results")
    distinct = raw.withColumn("exam_code", trimmed_upper(F.col("exam_code"))).distinct()
    return distinct.where("score >= 0").groupBy("exam_code").agg(
        F.count(F.lit(1)).alias("n_scores"),
        F.percentile_approx("score", [0.5, 0.9], 10000).alias("_q"),
    ).select(
        "exam_code",
        "n_scores",
        F.get(F.col("_q"), 0).alias("p50"),
        F.get(F.col("_q"), 1).alias("p90"),
    )


def approx_distinct_students_per_exam(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct (trimmed, lower-cased) student names per exam.

    HyperLogLog++ sketches (relative error 1%) merge across tasks, so the
    state per exam is a few kilobytes however many reports it holds.
    """
    raw = read_table(spark, folder, "exam_results")
    return raw.select(
        trimmed_upper(F.col("exam_code")).alias("exam_code"),
        trimmed_lower(F.col("student_name")).alias("name"),
    ).groupBy("exam_code").agg(F.approx_count_distinct("name", 0.01).alias("est_students"))
