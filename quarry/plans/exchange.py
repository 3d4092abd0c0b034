"""Tables as files for others: written, read back, and profiled to show that nothing changed."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.session import read_table, require_checkpoint_dir
from quarry.sources.files import read_lossless, write_lossless

EXCHANGED_TABLES = ("students", "reviews")


def column_profile(df: DataFrame) -> DataFrame:
    """(``column_name``, ``n_rows``, ``n_null``, ``n_distinct``, ``n_chars``) for each column of plain values.

    ``n_chars`` counts the code points of a text column and is null for others.
    All columns share one pass, and values are first counted within each task.
    Long texts are told apart by their digest.
    """
    cells = []
    for field in df.schema.fields:
        value = F.col(f"`{field.name}`")
        is_text = isinstance(field.dataType, T.StringType)
        shown = F.when(F.length(value) > 64, F.sha2(value, 256)).otherwise(value) if is_text else value.cast("string")
        chars = F.coalesce(F.length(value), F.lit(0)).cast("bigint") if is_text else F.lit(None).cast("bigint")
        cells.append(F.struct(F.lit(field.name).alias("column_name"), shown.alias("value"), chars.alias("chars")))
    values = df.select(F.explode(F.array(*cells)).alias("cell")).select("cell.*")
    counted = values.groupBy("column_name", "value").agg(F.count("*").alias("n"), F.sum("chars").alias("chars"))
    return counted.groupBy("column_name").agg(
        F.sum("n").alias("n_rows"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("n_null"),
        F.count("value").alias("n_distinct"),
        F.sum("chars").alias("n_chars"),
    )


def file_exchange_report(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write the student feed and the reviews as JSON and as headed CSV, load the files, and profile every column.

    The files stay in ``out_dir``, by default a new folder below the shared
    checkpoint folder.
    """
    target = out_dir or f"{require_checkpoint_dir(spark)}/exchange-{uuid.uuid4().hex}"
    reports = []
    for name in EXCHANGED_TABLES:
        table = read_table(spark, folder, name)
        for kind in ("json", "csv"):
            write_lossless(table, f"{target}/{name}.{kind}", kind)
            loaded = read_lossless(spark, f"{target}/{name}.{kind}", kind, table.schema)
            reports.append(column_profile(loaded).select(F.lit(name).alias("table_name"), F.lit(kind).alias("format"), "*"))
    return reduce(DataFrame.unionByName, reports)


_PROFILED_COLUMNS = {
    "students": {"student_id": 0, "name": 1, "age": 0, "gpa": 0, "gender": 1, "major": 1, "updated_at": 0},
    "reviews": {"review_id": 0, "label": 1, "sentence": 1},
}
FILE_EXCHANGE_REPORT_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, format, '{column}' AS column_name, count(*) AS n_rows, count(*) - count({column}) AS n_null,
    count(DISTINCT {column}) AS n_distinct, {f'coalesce(CAST(sum(length({column})) AS BIGINT), 0)' if text else 'NULL'} AS n_chars
    FROM {table} CROSS JOIN (VALUES ('json'), ('csv')) f (format) GROUP BY format"""
    for table, columns in _PROFILED_COLUMNS.items()
    for column, text in columns.items()
)
