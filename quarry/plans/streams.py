"""Streaming jobs: running exam statistics, daily exam windows, interest reach and the roster.

Each job reads its table as a file stream with a declared schema and runs
with ``availableNow``: everything present is consumed, in micro-batches, and
the query stops.  State (de-duplication, running aggregates) lives in
Spark's state store under the job's checkpoint, so rerunning on the same
checkpoint resumes without losing or doubling rows.  Each job's result is
the last snapshot its sink wrote, returned as a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.parsing import trimmed_upper
from quarry.streaming.snapshots import (
    file_stream,
    job_folder,
    latest_snapshot,
    run_available,
    snapshot_writer,
)

EXAM_RESULTS_SCHEMA = T.StructType(
    [
        T.StructField("exam_code", T.StringType()),
        T.StructField("student_name", T.StringType()),
        T.StructField("score", T.LongType()),
        T.StructField("taken_at", T.TimestampType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)
INTERESTS_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("interest", T.StringType()),
        T.StructField("added_at", T.TimestampType()),
    ]
)
STUDENTS_SCHEMA = T.StructType(
    [
        T.StructField("student_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("age", T.LongType()),
        T.StructField("gpa", T.DoubleType()),
        T.StructField("gender", T.StringType()),
        T.StructField("major", T.StringType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)


def _seven_days():
    """A report loaded more than this after it was taken is late."""
    return F.expr("INTERVAL 7 DAYS")


def _cleaned_reports(stream: DataFrame) -> DataFrame:
    """Codes trimmed and upper-cased; rows equal after cleaning kept once.

    A repeat may come at any time and in any order, so the state store
    remembers every distinct report for the life of the stream.
    """
    cleaned = stream.withColumn("exam_code", trimmed_upper(F.col("exam_code")))
    return cleaned.dropDuplicates(["exam_code", "student_name", "score", "taken_at", "loaded_at"])


def exam_score_statistics(reports: DataFrame) -> DataFrame:
    """Per exam: count, mean, max and min of present non-negative scores, and late reports."""
    kept = F.col("score").isNotNull() & (F.col("score") >= 0)
    late = F.col("loaded_at") > F.col("taken_at") + _seven_days()
    return reports.groupBy("exam_code").agg(
        F.count(F.when(kept, 1)).alias("n_scores"),
        F.avg(F.when(kept, F.col("score"))).alias("mean_score"),
        F.max(F.when(kept, F.col("score"))).alias("max_score"),
        F.min(F.when(kept, F.col("score"))).alias("min_score"),
        F.count(F.when(late, 1)).alias("n_late"),
    )


def run_exam_score_stream(spark: SparkSession, folder: str, work: str, files_per_trigger: int | None = None) -> DataFrame:
    """Run (or resume) the running exam statistics on ``work``; return the current result."""
    stream = file_stream(spark, folder, "exam_results", EXAM_RESULTS_SCHEMA, files_per_trigger)
    stats = exam_score_statistics(_cleaned_reports(stream))
    out = os.path.join(work, "result")
    run_available(
        stats.writeStream.outputMode("complete").foreachBatch(snapshot_writer(out)), os.path.join(work, "state")
    )
    schema = "exam_code string, n_scores bigint, mean_score double, max_score bigint, min_score bigint, n_late bigint"
    return latest_snapshot(spark, out, schema)


def exam_score_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Per-exam running score statistics over the streamed reports."""
    return run_exam_score_stream(spark, folder, job_folder(spark, "exam-score-stream"))


def daily_windows(reports: DataFrame) -> DataFrame:
    """On-time reports counted and averaged per exam and UTC day taken, with the newest load time of each."""
    kept = F.col("score").isNotNull() & (F.col("score") >= 0) & (F.col("loaded_at") <= F.col("taken_at") + _seven_days())
    return (
        _cleaned_reports(reports)
        .groupBy("exam_code", F.window("taken_at", "1 day").alias("w"))
        .agg(
            F.count(F.when(kept, 1)).alias("n_scores"),
            F.avg(F.when(kept, F.col("score"))).alias("mean_score"),
            F.max("loaded_at").alias("newest_load"),
        )
        .select("exam_code", (F.unix_seconds("w.start") / 86_400).cast("int").alias("day_number"), "n_scores", "mean_score", "newest_load")
    )


def closed_days(windows: DataFrame) -> DataFrame:
    """The days that no on-time report can still change: loads have passed their end by seven days."""
    newest = windows.agg(F.max("newest_load").alias("now"))
    end = F.timestamp_seconds((F.col("day_number") + 1).cast("bigint") * 86_400)
    return windows.crossJoin(F.broadcast(newest)).where(end + _seven_days() < F.col("now")).drop("now")


def run_daily_exam_activity_stream(
    spark: SparkSession, folder: str, work: str, files_per_trigger: int | None = None, ended: bool = True
) -> DataFrame:
    """Run (or resume) the daily windows; return the days that are final.

    The stream keeps every day's state and writes all days after each
    micro-batch.  While more reports may come (``ended`` false), only closed
    days are final; once the source has ended, all of them are.
    """
    stream = file_stream(spark, folder, "exam_results", EXAM_RESULTS_SCHEMA, files_per_trigger)
    out = os.path.join(work, "result")
    run_available(
        daily_windows(stream).writeStream.outputMode("complete").foreachBatch(snapshot_writer(out)),
        os.path.join(work, "state"),
    )
    schema = "exam_code string, day_number int, n_scores bigint, mean_score double, newest_load timestamp"
    windows = latest_snapshot(spark, out, schema)
    final = windows if ended else closed_days(windows)
    return final.where("n_scores > 0").select("exam_code", F.date_from_unix_date("day_number").alias("day"), "n_scores", "mean_score")


def daily_exam_activity_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Per exam and day taken: count and mean of on-time streamed scores."""
    return run_daily_exam_activity_stream(spark, folder, job_folder(spark, "daily-exam-stream"))


def run_interest_popularity_stream(spark: SparkSession, folder: str, work: str, files_per_trigger: int | None = None) -> DataFrame:
    """Run (or resume) the interest reach counts; return the current result.

    Late rows are accepted whenever they come, so a (user, interest) pair must
    be remembered for the life of the stream: the de-duplication state holds
    every distinct pair.  A second query keeps the earliest time per
    interest over all rows, including repeats of a pair.
    """
    stream = file_stream(spark, folder, "interests", INTERESTS_SCHEMA, files_per_trigger)
    reach = stream.dropDuplicates(["user_id", "interest"]).groupBy("interest").agg(F.count(F.lit(1)).alias("n_users"))
    first = stream.groupBy("interest").agg(F.min("added_at").alias("first_added"))
    reach_out, first_out = os.path.join(work, "reach"), os.path.join(work, "first")
    run_available(
        reach.writeStream.outputMode("complete").foreachBatch(snapshot_writer(reach_out)),
        os.path.join(work, "reach-state"),
    )
    run_available(
        first.writeStream.outputMode("complete").foreachBatch(snapshot_writer(first_out)),
        os.path.join(work, "first-state"),
    )
    counts = latest_snapshot(spark, reach_out, "interest string, n_users bigint")
    firsts = latest_snapshot(spark, first_out, "interest string, first_added timestamp")
    return counts.join(firsts, "interest").select("interest", "n_users", "first_added")


def interest_popularity_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct users and first time added per interest, over the streamed interest rows."""
    return run_interest_popularity_stream(spark, folder, job_folder(spark, "interest-stream"))


STUDENT_COLUMNS = ["student_id", "name", "age", "gpa", "gender", "major", "updated_at"]


def run_student_roster_stream(spark: SparkSession, folder: str, work: str, files_per_trigger: int | None = None) -> DataFrame:
    """Run (or resume) the roster upsert; return the current roster.

    The state store keeps, per student, the record with the latest
    ``updated_at``; an older record arriving later loses the comparison, and a
    replayed batch yields the same maxima.
    """
    stream = file_stream(spark, folder, "students", STUDENTS_SCHEMA, files_per_trigger)
    latest = stream.groupBy("student_id").agg(
        F.max_by(F.struct(*STUDENT_COLUMNS), F.col("updated_at")).alias("r")
    ).select("r.*")
    out = os.path.join(work, "roster")
    run_available(latest.writeStream.outputMode("complete").foreachBatch(snapshot_writer(out)), os.path.join(work, "state"))
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in STUDENTS_SCHEMA.fields)
    return latest_snapshot(spark, out, schema).select(*STUDENT_COLUMNS)


def student_roster_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The roster after upserting every streamed student record."""
    return run_student_roster_stream(spark, folder, job_folder(spark, "roster-stream"))


_CLEAN_REPORTS_SQL = """
r AS (
  SELECT DISTINCT upper(trim(exam_code)) AS exam_code, student_name, score, taken_at, loaded_at FROM exam_results
)"""

EXAM_SCORE_STREAM_SQL = f"""
WITH {_CLEAN_REPORTS_SQL}
SELECT exam_code,
  count(*) FILTER (WHERE score >= 0) AS n_scores,
  avg(score) FILTER (WHERE score >= 0) AS mean_score,
  max(score) FILTER (WHERE score >= 0) AS max_score,
  min(score) FILTER (WHERE score >= 0) AS min_score,
  count(*) FILTER (WHERE loaded_at > taken_at + INTERVAL 7 DAYS) AS n_late
FROM r GROUP BY exam_code
"""

DAILY_EXAM_ACTIVITY_STREAM_SQL = f"""
WITH {_CLEAN_REPORTS_SQL}
SELECT exam_code, CAST(taken_at AS DATE) AS day, count(*) AS n_scores, avg(score) AS mean_score
FROM r WHERE score >= 0 AND loaded_at <= taken_at + INTERVAL 7 DAYS
GROUP BY exam_code, CAST(taken_at AS DATE)
"""

INTEREST_POPULARITY_STREAM_SQL = """
SELECT interest, count(DISTINCT user_id) AS n_users, min(added_at) AS first_added FROM interests GROUP BY interest
"""

STUDENT_ROSTER_STREAM_SQL = """
SELECT student_id, name, age, gpa, gender, major, updated_at FROM students
QUALIFY row_number() OVER (PARTITION BY student_id ORDER BY updated_at DESC) = 1
"""
