"""Streaming jobs resume from their checkpoint without losing or doubling rows."""

from __future__ import annotations

import pytest
from helpers import spark_rows
from pyspark.sql import functions as F

from quarry.plans import streams


def test_exam_stream_rerun_on_same_checkpoint_changes_nothing(spark, sf0001, tmp_path):
    work = str(tmp_path / "exam")
    first = spark_rows(streams.run_exam_score_stream(spark, sf0001, work))
    again = spark_rows(streams.run_exam_score_stream(spark, sf0001, work))
    assert first == again
    assert len(first[1]) > 0


def test_roster_rerun_keeps_one_row_per_student(spark, sf0001, tmp_path):
    work = str(tmp_path / "roster")
    streams.run_student_roster_stream(spark, sf0001, work)
    roster = streams.run_student_roster_stream(spark, sf0001, work)
    assert roster.count() == roster.select("student_id").distinct().count()


def test_interest_stream_rerun_does_not_double_pairs(spark, sf0001, tmp_path):
    work = str(tmp_path / "interests")
    first = spark_rows(streams.run_interest_popularity_stream(spark, sf0001, work))
    again = spark_rows(streams.run_interest_popularity_stream(spark, sf0001, work))
    assert first == again


@pytest.fixture(scope="module")
def parts(spark, sf0001, tmp_path_factory):
    """The streamed tables as folders of several files, dealt out of their stored order."""
    folder = tmp_path_factory.mktemp("parts")
    for table in ("exam_results", "interests", "students"):
        spark.read.parquet(f"{sf0001}/{table}.parquet").repartition(3).write.parquet(f"{folder}/{table}.parquet")
    return str(folder)


@pytest.mark.parametrize(
    "job",
    [
        streams.exam_score_stream,
        streams.daily_exam_activity_stream,
        streams.interest_popularity_stream,
        streams.student_roster_stream,
    ],
)
def test_folder_of_files_gives_the_rows_of_one_file(spark, sf0001, parts, job):
    one, several = spark_rows(job(spark, sf0001)), spark_rows(job(spark, parts))
    assert one[1] and len(one[1]) == len(several[1])
    assert [r[:1] for r in one[1]] == [r[:1] for r in several[1]]


def test_daily_stream_resumes_between_files(spark, sf0001, tmp_path):
    reports = spark.read.parquet(f"{sf0001}/exam_results.parquet")
    table, work = str(tmp_path / "exam_results.parquet"), str(tmp_path / "work")
    first = F.xxhash64("student_name") % 2 == 0
    reports.where(first).coalesce(1).write.mode("append").parquet(table)
    half = streams.run_daily_exam_activity_stream(spark, str(tmp_path), work).agg(F.sum("n_scores")).first()[0]
    reports.where(~first).coalesce(1).write.mode("append").parquet(table)
    resumed = streams.run_daily_exam_activity_stream(spark, str(tmp_path), work)
    whole = streams.daily_exam_activity_stream(spark, sf0001)
    assert half < resumed.agg(F.sum("n_scores")).first()[0] == whole.agg(F.sum("n_scores")).first()[0]


def test_a_day_closes_seven_days_after_its_end(spark):
    windows = spark.sql("SELECT * FROM VALUES (10, timestamp'1970-01-12'), (12, timestamp'1970-01-19 00:00:01') AS t(day_number, newest_load)")
    assert [r["day_number"] for r in streams.closed_days(windows).collect()] == [10]


@pytest.mark.parametrize(
    ("job", "result"),
    [
        (streams.run_exam_score_stream, "result"),
        (streams.run_daily_exam_activity_stream, "result"),
        (streams.run_interest_popularity_stream, "reach"),
        (streams.run_student_roster_stream, "roster"),
    ],
)
def test_small_files_share_a_micro_batch(spark, parts, tmp_path, job, result):
    job(spark, parts, str(tmp_path))
    assert [f.name for f in (tmp_path / result).glob("batch=*")] == ["batch=0"]
