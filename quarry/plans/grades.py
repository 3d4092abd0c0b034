"""Grade files: ``name, score`` lines of ``exam_1.txt`` and ``exam_2.txt`` per section.

A line is valid when it holds exactly one comma, a non-empty trimmed name
before it and a plain decimal (optional minus, digits, optional fraction)
after it.  Students are paired across the two files by name, never by line
position; positional pairing is a separate job that shows where files differ.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.parsing import parse_decimal
from quarry.session import read_table


def section_of(path: Column) -> Column:
    """The path without its last ``/file`` part."""
    return F.regexp_extract(path, r"^(.*)/[^/]*$", 1)


def file_of(path: Column) -> Column:
    """The last part of the path."""
    return F.regexp_extract(path, r"([^/]*)$", 1)


def parse_score_line(line: Column) -> tuple[Column, Column, Column]:
    """(name, score, valid) of one ``name, score`` line."""
    parts = F.split(line, ",", -1)
    name = F.trim(F.get(parts, 0))
    score = parse_decimal(F.get(parts, 1))
    valid = (F.size(parts) == 2) & (name != "") & score.isNotNull()
    valid = F.coalesce(valid, F.lit(False))
    return F.when(valid, name), F.when(valid, score), valid


def parsed_lines(lines: DataFrame) -> DataFrame:
    """Each line with its section, file, parsed name and score and a validity flag."""
    name, score, valid = parse_score_line(F.col("line"))
    return lines.select(
        "path",
        "line_no",
        section_of(F.col("path")).alias("section"),
        file_of(F.col("path")).alias("file"),
        name.alias("name"),
        score.alias("score"),
        valid.alias("valid"),
    )


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Text files to ``(path, line_no, line)`` with 1-based line numbers.

    Each file is read whole by one task (grade files are small), which is what
    makes its line numbers exact; many files spread over many tasks.
    """
    files = spark.read.text(path, wholetext=True).withColumn("path", F.input_file_name())
    lines = files.select("path", F.posexplode(F.split(F.col("value"), "\n", -1)).alias("pos", "line"))
    # A final newline ends the last line; it does not start an empty one.
    # Each file is one row before the explode, so its last position is known per row.
    sizes = files.select("path", (F.size(F.split(F.col("value"), "\n", -1)) - 1).alias("_last"))
    lines = lines.join(sizes, "path").where(~((F.col("pos") == F.col("_last")) & (F.col("line") == "")))
    return lines.select("path", (F.col("pos") + 1).cast("bigint").alias("line_no"), "line")


def parse_score_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every grade-file line parsed into name and score, or marked invalid."""
    lines = parsed_lines(read_table(spark, folder, "grade_lines"))
    return lines.select("path", "line_no", "name", "score", "valid")


_PARSE_SQL = r"""
parsed AS (
  SELECT path, line_no, line,
    regexp_extract(path, '^(.*)/[^/]*$', 1) AS section,
    regexp_extract(path, '([^/]*)$', 1) AS file,
    len(string_split(line, ',')) = 2
      AND trim(split_part(line, ',', 1)) <> ''
      AND regexp_matches(trim(split_part(line, ',', 2)), '^-?[0-9]+(\.[0-9]+)?$') AS ok,
    trim(split_part(line, ',', 1)) AS raw_name,
    trim(split_part(line, ',', 2)) AS raw_score
  FROM grade_lines
), lines AS (
  SELECT path, line_no, section, file, coalesce(ok, false) AS valid,
    CASE WHEN ok THEN raw_name END AS name,
    CASE WHEN ok THEN CAST(raw_score AS DOUBLE) END AS score
  FROM parsed
)"""

PARSE_SCORE_LINES_SQL = f"WITH {_PARSE_SQL} SELECT path, line_no, name, score, valid FROM lines"


def paired_average(lines: DataFrame) -> DataFrame:
    """Per section and name with exactly one valid line in each exam file: the mean score.

    One grouped aggregate does the pairing, so there is no join and no
    ordering by line position.
    """
    valid = lines.where(F.col("valid") & F.col("file").isin("exam_1.txt", "exam_2.txt"))
    one = F.col("file") == "exam_1.txt"
    grouped = valid.groupBy("section", "name").agg(
        F.count_if(one).alias("n1"),
        F.count_if(~one).alias("n2"),
        F.sum(F.when(one, F.col("score"))).alias("s1"),
        F.sum(F.when(~one, F.col("score"))).alias("s2"),
        F.min(F.when(one, F.col("line_no"))).alias("line_no"),
    )
    paired = grouped.where((F.col("n1") == 1) & (F.col("n2") == 1))
    return paired.select("section", "name", ((F.col("s1") + F.col("s2")) / 2).alias("average"), "line_no")


def grade_export(spark: SparkSession, folder: str) -> DataFrame:
    """Per section, each student's average of the exam 1 and exam 2 scores."""
    lines = parsed_lines(read_table(spark, folder, "grade_lines"))
    return paired_average(lines).select("section", "name", "average")


GRADE_EXPORT_SQL = f"""
WITH {_PARSE_SQL}, v AS (
  SELECT * FROM lines WHERE valid AND file IN ('exam_1.txt', 'exam_2.txt')
), g AS (
  SELECT section, name,
    count(*) FILTER (WHERE file = 'exam_1.txt') AS n1,
    count(*) FILTER (WHERE file = 'exam_2.txt') AS n2,
    sum(score) FILTER (WHERE file = 'exam_1.txt') AS s1,
    sum(score) FILTER (WHERE file = 'exam_2.txt') AS s2
  FROM v GROUP BY section, name
)
SELECT section, name, (s1 + s2) / 2 AS average FROM g WHERE n1 = 1 AND n2 = 1
"""


def run_grade_export_job(spark: SparkSession, grades_path: str, out_dir: str, rejects_dir: str) -> DataFrame:
    """Grade files in, one ``name, average`` text file per section out.

    Invalid lines are written aside with their path and line number.  Output
    lines follow the exam 1 line order; there is no header.
    """
    from quarry.sources.files import write_csv

    raw = read_numbered_lines(spark, grades_path)
    lines = parsed_lines(raw)
    rejects = raw.join(lines.where(~F.col("valid")).select("path", "line_no"), ["path", "line_no"])
    write_csv(rejects, rejects_dir)
    averages = paired_average(lines)
    out = averages.select(
        "section", "line_no", F.concat_ws(", ", F.col("name"), F.col("average").cast("string")).alias("value")
    )
    out.repartition("section").sortWithinPartitions("section", "line_no").select(
        "section", "value"
    ).write.mode("overwrite").partitionBy("section").text(out_dir)
    return averages


def positional_score_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Line i of exam 1 beside line i of exam 2, per section, with a same-name flag."""
    lines = parsed_lines(read_table(spark, folder, "grade_lines"))
    first = lines.where(F.col("file") == "exam_1.txt").select(
        "section", "line_no", F.col("name").alias("name_1"), F.col("score").alias("score_1")
    )
    second = lines.where(F.col("file") == "exam_2.txt").select(
        "section", "line_no", F.col("name").alias("name_2"), F.col("score").alias("score_2")
    )
    pairs = first.join(second, ["section", "line_no"], "inner")
    return pairs.withColumn("same_name", F.col("name_1") == F.col("name_2"))


POSITIONAL_SCORE_PAIRS_SQL = f"""
WITH {_PARSE_SQL}
SELECT a.section, a.line_no, a.name AS name_1, a.score AS score_1, b.name AS name_2, b.score AS score_2,
       a.name = b.name AS same_name
FROM lines a JOIN lines b ON a.section = b.section AND a.line_no = b.line_no
WHERE a.file = 'exam_1.txt' AND b.file = 'exam_2.txt'
"""


def letter_line_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per file: lines, and lines containing a lower-case 'a' and 'b'."""
    lines = read_table(spark, folder, "grade_lines")
    return lines.groupBy("path").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("line").contains("a")).alias("n_with_a"),
        F.count_if(F.col("line").contains("b")).alias("n_with_b"),
    )


LETTER_LINE_COUNTS_SQL = """
SELECT path, count(*) AS n_lines,
  count(*) FILTER (WHERE contains(line, 'a')) AS n_with_a,
  count(*) FILTER (WHERE contains(line, 'b')) AS n_with_b
FROM grade_lines GROUP BY path
"""
