"""Labelled data sets: LIBSVM lines, packed-CSV feature rows and 2-D points.

Parsing is strict and column-level: a malformed line is flagged, never a
failed job.  Features are kept in source order (``f10`` follows ``f9``) and
LIBSVM indices are 1-based on the way in and on the way out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from quarry.functions.keyed import keyed_uniform
from quarry.functions.parsing import FINITE_NUMBER, parse_finite_number
from quarry.operators.joins import join_small
from quarry.operators.ranking import even_buckets, number_rows
from quarry.session import read_table
from quarry.sources.files import libsvm_line, parse_points

# Number of features of each packed-CSV data set.
DATASET_WIDTH = {"blobs2": 2, "wine13": 13, "housing13": 13}

_NUMBER_BODY = FINITE_NUMBER.removeprefix("^").removesuffix(r"\z")
_PAIR = rf"^[0-9]+:{_NUMBER_BODY}\z"

# ------------------------------------------------------------------- LIBSVM


def parse_libsvm_lines(lines: DataFrame, col: str = "line") -> DataFrame:
    """Append ``label``, ``indices`` (1-based), ``values`` and ``valid`` to LIBSVM lines.

    Tokens are split at runs of white space.  A valid line is non-empty, not a
    ``#`` comment, starts with a number and continues with ``i:v`` tokens whose
    indices are at least 1 and strictly increasing.
    """
    text = F.regexp_replace(F.col(col), r"^\s+|\s+$", "")
    tokens = F.split(text, r"\s+")
    pairs = F.slice(tokens, 2, F.greatest(F.size(tokens) - 1, F.lit(0)))
    indices = F.transform(pairs, lambda t: F.substring_index(t, ":", 1).try_cast("int"))
    values = F.transform(pairs, lambda t: F.substring_index(t, ":", -1).try_cast("double"))
    well_formed = (
        (text != "")
        & ~text.startswith("#")
        & F.get(tokens, 0).rlike(FINITE_NUMBER)
        & F.forall(pairs, lambda t: t.rlike(_PAIR))
    )
    sane = (
        F.forall(indices, lambda i: i.isNotNull() & (i >= 1))
        & F.forall(values, lambda v: ~F.isnan(v) & (F.abs(v) < F.lit(float("inf"))))
        & (F.array_sort(F.array_distinct(indices)) == indices)
    )
    label = F.get(tokens, 0).try_cast("double")
    valid = F.coalesce(well_formed & sane & ~F.isnan(label) & (F.abs(label) < F.lit(float("inf"))), F.lit(False))
    return lines.withColumns(
        {
            "_v": valid,
        }
    ).withColumns(
        {
            "label": F.when(F.col("_v"), label),
            "indices": F.when(F.col("_v"), indices),
            "values": F.when(F.col("_v"), values),
            "valid": F.col("_v"),
        }
    ).drop("_v")


def with_widths(parsed: DataFrame) -> DataFrame:
    """Append ``n_features``: the largest index over the valid lines of each data set."""
    widths = parsed.groupBy("dataset").agg(
        F.coalesce(F.max(F.when(F.col("valid"), F.array_max("indices"))), F.lit(0)).cast("int").alias("n_features")
    )
    return join_small(parsed, widths, "dataset")


def dense_features(indices: Column, values: Column, width: Column) -> Column:
    """A dense array of ``width`` values from 1-based sparse indices; absent ones are 0."""
    lookup = F.map_from_arrays(indices, values)
    return F.transform(
        F.sequence(F.lit(1), F.greatest(width, F.lit(1))),
        lambda j: F.coalesce(F.element_at(lookup, j), F.lit(0.0)),
    )


def libsvm_points(spark: SparkSession, folder: str, dataset: str | None = None) -> DataFrame:
    """Valid LIBSVM lines as ``(line_id, dataset, label, features)`` with dense features."""
    lines = read_table(spark, folder, "libsvm_lines")
    if dataset is not None:
        lines = lines.where(F.col("dataset") == dataset)
    parsed = with_widths(parse_libsvm_lines(lines)).where("valid")
    dense = F.when(
        F.col("n_features") > 0, dense_features(F.col("indices"), F.col("values"), F.col("n_features"))
    ).otherwise(F.array().cast("array<double>"))
    return parsed.select("line_id", "dataset", "label", dense.alias("features"), "indices", "values", "n_features")


def parse_libsvm(spark: SparkSession, folder: str) -> DataFrame:
    """Every LIBSVM line parsed, with the width of its data set."""
    parsed = with_widths(parse_libsvm_lines(read_table(spark, folder, "libsvm_lines")))
    return parsed.select("line_id", "dataset", "label", "indices", "values", "valid", "n_features")


_LIBSVM_PARSE_SQL = r"""
t AS (
  SELECT line_id, dataset, regexp_replace(line, '^\s+|\s+$', '', 'g') AS s FROM libsvm_lines
), tok AS (
  SELECT line_id, dataset, s, string_split_regex(s, '\s+') AS toks FROM t
), p AS (
  SELECT line_id, dataset, s, toks[1] AS lab, toks[2:] AS feats FROM tok
), q AS (
  SELECT *,
    list_transform(feats, lambda x: TRY_CAST(split_part(x, ':', 1) AS INTEGER)) AS idx,
    list_transform(feats, lambda x: TRY_CAST(split_part(x, ':', 2) AS DOUBLE)) AS vals
  FROM p
), v AS (
  SELECT *, coalesce(
      s <> '' AND NOT starts_with(s, '#')
      AND regexp_full_match(lab, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
      AND coalesce(list_bool_and(list_transform(feats,
            lambda x: regexp_full_match(x, '[0-9]+:[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'))), true)
      AND coalesce(list_bool_and(list_transform(idx, lambda i: i IS NOT NULL AND i >= 1)), true)
      AND coalesce(list_bool_and(list_transform(vals, lambda x: isfinite(x))), true)
      AND list_sort(list_distinct(idx)) = idx, false) AS valid
  FROM q
), parsed AS (
  SELECT line_id, dataset, valid,
    CASE WHEN valid THEN CAST(lab AS DOUBLE) END AS label,
    CASE WHEN valid THEN idx END AS indices,
    CASE WHEN valid THEN vals END AS "values"
  FROM v
), widths AS (
  SELECT dataset, CAST(coalesce(max(CASE WHEN valid THEN list_max(indices) END), 0) AS INTEGER) AS n_features
  FROM parsed GROUP BY dataset
)"""

PARSE_LIBSVM_SQL = f"""
WITH {_LIBSVM_PARSE_SQL}
SELECT p.line_id, p.dataset, p.label, p.indices, p."values", p.valid, w.n_features
FROM parsed p JOIN widths w USING (dataset)
"""


def class_feature_means(spark: SparkSession, folder: str) -> DataFrame:
    """Element-wise mean feature vector per data set and label.

    Only non-zero entries are exploded and summed; absent features count as
    zeros through the divisor.  The final step collects at most ``width``
    sums per group, never the group's rows.
    """
    parsed = with_widths(parse_libsvm_lines(read_table(spark, folder, "libsvm_lines"))).where("valid")
    counts = parsed.groupBy("dataset", "label").agg(F.count(F.lit(1)).alias("n"), F.first("n_features").alias("width"))
    entries = parsed.select(
        "dataset", "label", F.explode(F.arrays_zip(F.col("indices").alias("j"), F.col("values").alias("v"))).alias("e")
    ).groupBy("dataset", "label", F.col("e.j").alias("j")).agg(F.sum("e.v").alias("s"))
    sums = entries.groupBy("dataset", "label").agg(F.map_from_entries(F.collect_list(F.struct("j", "s"))).alias("m"))
    joined = counts.join(sums, ["dataset", "label"], "left")
    mean = F.transform(
        F.sequence(F.lit(1), F.col("width")),
        lambda j: F.coalesce(F.element_at(F.col("m"), j), F.lit(0.0)) / F.col("n"),
    )
    return joined.select(
        "dataset", "label", "n", F.when(F.col("width") > 0, mean).otherwise(F.array().cast("array<double>")).alias("mean")
    )


CLASS_FEATURE_MEANS_SQL = f"""
WITH {_LIBSVM_PARSE_SQL},
pv AS (SELECT p.*, w.n_features FROM parsed p JOIN widths w USING (dataset) WHERE valid),
c AS (SELECT dataset, label, count(*) AS n, max(n_features) AS width FROM pv GROUP BY 1, 2),
e AS (
  SELECT dataset, label, unnest(indices) AS j, unnest("values") AS v FROM pv
), s AS (SELECT dataset, label, j, sum(v) AS s FROM e GROUP BY 1, 2, 3),
g AS (
  SELECT c.dataset, c.label, c.n, r.j, coalesce(s.s, 0) / c.n AS m
  FROM c, range(1, c.width + 1) r(j)
  LEFT JOIN s ON s.dataset = c.dataset AND s.label = c.label AND s.j = r.j
)
SELECT dataset, label, any_value(n) AS n, list(m ORDER BY j) AS mean FROM g GROUP BY dataset, label
"""


def categorical_feature_index(spark: SparkSession, folder: str, max_categories: int = 2) -> DataFrame:
    """Features with at most ``max_categories`` distinct values, and their category codes.

    Zero is category 0 when present; other values follow in ascending order.
    Zeros are found by counting a feature's non-zero entries against the
    lines of its data set, so absent entries never need to be materialised.
    """
    parsed = with_widths(parse_libsvm_lines(read_table(spark, folder, "libsvm_lines"))).where("valid")
    n_lines = parsed.groupBy("dataset").agg(F.count(F.lit(1)).alias("n_lines"), F.first("n_features").alias("width"))
    nonzero = parsed.select(
        "dataset", F.explode(F.arrays_zip(F.col("indices").alias("j"), F.col("values").alias("v"))).alias("e")
    ).select("dataset", F.col("e.j").alias("feature"), F.col("e.v").alias("value")).where(F.col("value") != 0)
    per_value = nonzero.groupBy("dataset", "feature", "value").agg(F.count(F.lit(1)).alias("c"))
    per_feature = per_value.groupBy("dataset", "feature").agg(
        F.count(F.lit(1)).alias("n_values"), F.sum("c").alias("n_nonzero")
    )
    features = n_lines.where("width > 0").select("dataset", "n_lines", F.explode(F.sequence(F.lit(1), F.col("width"))).alias("feature"))
    stats = features.join(per_feature, ["dataset", "feature"], "left").select(
        "dataset",
        "feature",
        F.coalesce("n_values", F.lit(0)).alias("n_values"),
        (F.coalesce("n_nonzero", F.lit(0)) < F.col("n_lines")).alias("has_zero"),
    )
    kept = stats.where(F.col("n_values") + F.col("has_zero").cast("int") <= max_categories)
    values = kept.join(per_value.select("dataset", "feature", "value"), ["dataset", "feature"], "left").select(
        "dataset", "feature", "has_zero", "value"
    )
    nz = values.where(F.col("value").isNotNull())
    zeros = kept.where("has_zero").select("dataset", "feature", F.lit(0.0).alias("value"), F.lit(True).alias("has_zero"))
    allv = nz.select("dataset", "feature", "value", "has_zero").unionByName(zeros)
    # At most max_categories rows per feature reach this window.
    w = Window.partitionBy("dataset", "feature").orderBy(F.col("value") != 0, "value")
    return allv.select(
        "dataset",
        F.col("feature").cast("int").alias("feature"),
        "value",
        (F.row_number().over(w) - 1).cast("int").alias("category"),
    )


CATEGORICAL_FEATURE_INDEX_SQL = f"""
WITH {_LIBSVM_PARSE_SQL},
pv AS (SELECT p.*, w.n_features FROM parsed p JOIN widths w USING (dataset) WHERE valid),
dense AS (
  SELECT dataset, r.j AS feature,
    coalesce(list_extract(pv."values", list_position(pv.indices, CAST(r.j AS INTEGER))), 0.0) AS value
  FROM pv, range(1, pv.n_features + 1) r(j)
), dv AS (SELECT DISTINCT dataset, feature, value FROM dense),
cat AS (SELECT dataset, feature FROM dv GROUP BY 1, 2 HAVING count(*) <= 2)
SELECT dataset, CAST(feature AS INTEGER) AS feature, value,
  CAST(row_number() OVER (PARTITION BY dataset, feature ORDER BY value <> 0, value) - 1 AS INTEGER) AS category
FROM dv JOIN cat USING (dataset, feature)
"""

# ---------------------------------------------------------- packed CSV rows


def split_packed(df: DataFrame, col: str, n: int, sep: str = ",", prefix: str = "f") -> DataFrame:
    """A delimited string becomes columns ``f1..fn`` of finite doubles (else null)."""
    parts = F.split(F.col(col), sep, -1)
    return df.withColumns({f"{prefix}{i + 1}": parse_finite_number(F.get(parts, i)) for i in range(n)})


def split_packed_features(spark: SparkSession, folder: str) -> DataFrame:
    """Each packed feature string split into f1..f13, with the parsed label and field count."""
    rows = read_table(spark, folder, "feature_rows")
    parsed = split_packed(rows, "features", 13).withColumns(
        {
            "label": parse_finite_number(F.col("label")),
            "n_fields": F.size(F.split(F.col("features"), ",", -1)).cast("int"),
        }
    )
    return parsed.select("row_id", "dataset", "label", "n_fields", *[f"f{i}" for i in range(1, 14)])


_NUM_SQL = r"'[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'"


def _num_sql(expr: str) -> str:
    return f"CASE WHEN regexp_full_match(trim({expr}), {_NUM_SQL}) THEN CAST(trim({expr}) AS DOUBLE) END"


SPLIT_PACKED_FEATURES_SQL = (
    "WITH s AS (SELECT *, string_split(features, ',') AS parts FROM feature_rows)\n"
    f"SELECT row_id, dataset, {_num_sql('label')} AS label, CAST(len(parts) AS INTEGER) AS n_fields, "
    + ", ".join(f"{_num_sql(f'parts[{i}]')} AS f{i}" for i in range(1, 14))
    + " FROM s"
)


def packed_points(rows: DataFrame) -> DataFrame:
    """Packed rows with ``width`` from their data set, ``values`` and a validity flag.

    A row is valid when its label is a number and its features split into
    exactly ``width`` finite numbers.
    """
    mapping = F.create_map(*[x for k, v in DATASET_WIDTH.items() for x in (F.lit(k), F.lit(v))])
    parts = F.split(F.col("features"), ",", -1)
    values = F.transform(parts, lambda p: parse_finite_number(p))
    width = F.element_at(mapping, F.col("dataset"))
    label = parse_finite_number(F.col("label"))
    valid = F.coalesce(
        label.isNotNull() & (F.size(parts) == width) & F.forall(values, lambda v: v.isNotNull()), F.lit(False)
    )
    return rows.withColumns({"width": width, "parsed_label": label, "values": values, "valid": valid})


def csv_to_libsvm_lines(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(LIBSVM lines of valid rows, invalid rows with a reason)."""
    points = packed_points(rows)
    lines = points.where("valid").select(
        "row_id", "dataset", F.rtrim(libsvm_line(F.col("parsed_label"), F.col("values"))).alias("line")
    )
    reason = (
        F.when(F.col("width").isNull(), "unknown data set")
        .when(F.col("parsed_label").isNull(), "label is not a number")
        .when(F.size(F.col("values")) != F.col("width"), "wrong number of fields")
        .otherwise("field is not a finite number")
    )
    rejects = points.where(~F.col("valid")).select("row_id", "dataset", "label", "features", reason.alias("reason"))
    return lines, rejects


def csv_to_libsvm(spark: SparkSession, folder: str) -> DataFrame:
    """Valid packed-CSV rows as LIBSVM lines (1-based indices, zeros left out)."""
    lines, _ = csv_to_libsvm_lines(read_table(spark, folder, "feature_rows"))
    return lines


def run_csv_to_libsvm_job(spark: SparkSession, rows: DataFrame, out_dir: str, rejects_dir: str) -> None:
    """Write one LIBSVM folder per data set (``dataset=<name>``) and the rejects with reasons."""
    from quarry.sources.files import write_csv

    lines, rejects = csv_to_libsvm_lines(rows)
    lines.select("dataset", F.col("line").alias("value")).write.mode("overwrite").partitionBy("dataset").text(out_dir)
    write_csv(rejects, rejects_dir)


def add_row_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Consecutive numbers from 0 in row_id order, without a single-partition window."""
    rows = read_table(spark, folder, "feature_rows").select("row_id")
    return number_rows(rows, ["row_id"], bucket=even_buckets(rows, F.col("row_id")), out="row_number", start=0)


ADD_ROW_IDS_SQL = "SELECT row_id, row_number() OVER (ORDER BY row_id) - 1 AS row_number FROM feature_rows"


def train_test_split(df: DataFrame, key: str, weights=(0.7, 0.3), seed: int = 1234, names=("train", "test")) -> DataFrame:
    """Append ``part``: each row's part is fixed by the seed and its key alone."""
    total = float(sum(weights))
    draw = keyed_uniform(seed, F.col(key))
    expr = F.lit(names[-1])
    cuts = []
    acc = 0.0
    for w in weights[:-1]:
        acc += w / total
        cuts.append(acc)
    # Nested from the last part backwards: each part takes the draws below its cut.
    for name, c in reversed(list(zip(names[:-1], cuts))):
        expr = F.when(draw < c, F.lit(name)).otherwise(expr)
    return df.withColumn("part", expr)


def keyed_split(spark: SparkSession, folder: str, seed: int = 1234) -> DataFrame:
    """Rows assigned to train (70%) or test (30%) by a keyed draw on row_id."""
    rows = read_table(spark, folder, "feature_rows").select("row_id")
    return train_test_split(rows, "row_id", (0.7, 0.3), seed)


def standardize_features(spark: SparkSession, folder: str) -> DataFrame:
    """Wine features scaled to zero mean and unit sample deviation (0 where undefined).

    The statistics are one row, computed by one partial aggregate and joined
    back by broadcast: a one-row side has a size bound by construction.
    """
    rows = packed_points(read_table(spark, folder, "feature_rows").where(F.col("dataset") == "wine13"))
    valid = rows.where(F.size("values") == 13).where(F.forall("values", lambda v: v.isNotNull()))
    stats = valid.agg(
        *[F.avg(F.get("values", j)).alias(f"m{j}") for j in range(13)],
        *[F.stddev_samp(F.get("values", j)).alias(f"s{j}") for j in range(13)],
    )
    joined = valid.crossJoin(F.broadcast(stats))
    scaled = [
        F.when(F.col(f"s{j}").isNull() | (F.col(f"s{j}") == 0) | F.isnan(F.col(f"s{j}")), F.lit(0.0)).otherwise(
            (F.get("values", j) - F.col(f"m{j}")) / F.col(f"s{j}")
        )
        for j in range(13)
    ]
    return joined.select("row_id", F.array(*scaled).alias("scaled"))


# ------------------------------------------------------------------- points


def coordinate_points(spark: SparkSession, folder: str) -> DataFrame:
    """Valid 2-D points as ``(line_id, x, y)``."""
    return parse_points(read_table(spark, folder, "coordinate_lines")).where("valid").select("line_id", "x", "y")


def parse_coordinates(spark: SparkSession, folder: str) -> DataFrame:
    """Every points line parsed into x and y, or marked invalid."""
    return parse_points(read_table(spark, folder, "coordinate_lines")).select("line_id", "x", "y", "valid")


_POINTS_SQL = f"""
pts AS (
  SELECT line_id, string_split(line, ',') AS parts FROM coordinate_lines
), chk AS (
  SELECT line_id, len(parts) = 2
      AND regexp_full_match(trim(parts[1]), {_NUM_SQL})
      AND regexp_full_match(trim(parts[2]), {_NUM_SQL}) AS ok, parts FROM pts
), parsed AS (
  SELECT line_id,
    CASE WHEN ok THEN CAST(trim(parts[1]) AS DOUBLE) END AS x,
    CASE WHEN ok THEN CAST(trim(parts[2]) AS DOUBLE) END AS y,
    coalesce(ok, false) AS valid
  FROM chk
)"""

PARSE_COORDINATES_SQL = f"WITH {_POINTS_SQL} SELECT line_id, x, y, valid FROM parsed"
