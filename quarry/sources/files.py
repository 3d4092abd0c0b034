"""Scans and sinks for the file formats the jobs use.

Readers return DataFrames; none of them pulls data to the driver.  Writers
write folders of part files, one per task, so output scales with the cluster.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.parsing import parse_decimal, parse_finite_number


def read_text(spark: SparkSession, path: str) -> DataFrame:
    """One row per line, in column ``value``, with the file it came from in ``path``."""
    return spark.read.text(path).withColumn("path", F.input_file_name())


def read_key_value_text(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """Lines ``key<sep>value``: the trimmed key and the value as a decimal (else null)."""
    lines = spark.read.text(path)
    parts = F.split(F.col("value"), sep)
    return lines.select(
        F.trim(F.get(parts, 0)).alias("key"),
        parse_decimal(F.get(parts, 1)).alias("value"),
        (F.size(parts) == 2).alias("well_formed"),
    )


def read_json(spark: SparkSession, path: str, schema: T.StructType | None = None, multi_line: bool = False) -> DataFrame:
    """JSON records.  Give a schema to skip the inference pass over the files.

    ``multi_line=True`` reads a file holding one top-level array as one row per element.
    """
    reader = spark.read.option("multiLine", str(multi_line).lower())
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None, header: bool = True) -> DataFrame:
    """Headed CSV; without a schema every column is a string (no inference pass)."""
    reader = spark.read.option("header", str(header).lower())
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


# Text keeps its spaces, and its quotes are doubled, so that backslashes are ordinary characters.
# An empty field is null, and a quoted empty one is empty text.  Spark's reader takes both for null unless
# it may put another value in the place of the latter.
LOSSLESS_CSV = {"header": "true", "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
EMPTY_TEXT = "\ufdd0empty\ufdd0"
MICROSECONDS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
# A CSV file with line breaks in its texts is read by one task, so files must not grow with the table.
ROWS_PER_FILE = 1_000_000


def write_lossless(df: DataFrame, path: str, kind: str) -> None:
    """A folder of ``json`` or headed ``csv`` files from which :func:`read_lossless` gets back every value."""
    writer = df.write.options(**MICROSECONDS).option("maxRecordsPerFile", ROWS_PER_FILE)
    if kind == "csv":
        writer.options(**LOSSLESS_CSV).csv(path)
    else:
        writer.json(path)


def read_lossless(spark: SparkSession, path: str, kind: str, schema: T.StructType) -> DataFrame:
    """The table behind files of :func:`write_lossless`; a record that does not fit the schema is an error."""
    reader = spark.read.schema(schema).options(**MICROSECONDS).option("mode", "FAILFAST")
    if kind == "csv":
        loaded = reader.options(**LOSSLESS_CSV).option("multiLine", "true").option("emptyValue", EMPTY_TEXT).csv(path)
        texts = [f.name for f in schema.fields if isinstance(f.dataType, T.StringType)]
        return loaded.withColumns({c: F.when(F.col(f"`{c}`") == EMPTY_TEXT, "").otherwise(F.col(f"`{c}`")) for c in texts})
    return reader.json(path)


def read_points_csv(spark: SparkSession, path: str) -> DataFrame:
    """Headerless ``x, y`` lines to ``(x, y, valid)``; see :func:`parse_points`."""
    return parse_points(spark.read.text(path).withColumnRenamed("value", "line"), "line")


def parse_points(lines: DataFrame, col: str = "line") -> DataFrame:
    """Two comma-separated finite numbers per line; other lines get nulls and valid false."""
    parts = F.split(F.col(col), ",")
    x = parse_finite_number(F.get(parts, 0))
    y = parse_finite_number(F.get(parts, 1))
    ok = (F.size(parts) == 2) & x.isNotNull() & y.isNotNull()
    return lines.withColumns(
        {"x": F.when(ok, x), "y": F.when(ok, y), "valid": F.coalesce(ok, F.lit(False))}
    )


def read_libsvm(spark: SparkSession, path: str, num_features: int | None = None) -> DataFrame:
    """LIBSVM files to ``(label, features)`` with Spark's reader (1-based indices)."""
    reader = spark.read.format("libsvm")
    if num_features is not None:
        reader = reader.option("numFeatures", str(num_features))
    return reader.load(path)


def from_rows(spark: SparkSession, rows: Sequence, schema: T.StructType | str) -> DataFrame:
    """Distribute a small in-memory table, such as starting centres."""
    return spark.createDataFrame(list(rows), schema)


def sql_over_views(spark: SparkSession, query: str, **tables: DataFrame) -> DataFrame:
    """Register each table as a temporary view under its keyword and run SQL text."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query)


def write_text(df: DataFrame, cols: Sequence[str | Column], path: str, sep: str = ", ") -> None:
    """One delimited line per row, no header."""
    exprs = [F.col(c).cast("string") if isinstance(c, str) else c.cast("string") for c in cols]
    df.select(F.concat_ws(sep, *exprs).alias("value")).write.mode("overwrite").text(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Headed CSV folder."""
    df.write.mode("overwrite").option("header", "true").csv(path)


def libsvm_line(label: Column, values: Column) -> Column:
    """``label i:v ...`` for a numeric array: 1-based indices, zeros left out."""
    pairs = F.transform(values, lambda v, i: F.when(v != 0, F.concat((i + 1).cast("string"), F.lit(":"), v.cast("string"))))
    kept = F.filter(pairs, lambda p: p.isNotNull())
    return F.concat_ws(" ", label.cast("string"), F.array_join(kept, " "))


def write_libsvm(df: DataFrame, label: str, features: str, path: str, partition_by: str | None = None) -> None:
    """LIBSVM text from a label and a numeric array column, 1-based, zeros left out."""
    out = df.select(
        *([partition_by] if partition_by else []),
        F.rtrim(libsvm_line(F.col(label), F.col(features))).alias("value"),
    )
    writer = out.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.text(path)
