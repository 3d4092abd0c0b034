"""Fill-in-the-middle examples: texts cut at two unit boundaries and put in another order.

A unit is a run of ASCII letters or any other single character.  Cuts are drawn
as unit ranks, while a text is cut at code points.  An indexable skip list turns
one into the other: each link of its lanes carries the units and the code points
that it passes, so a few steps along each lane reach a rank exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.worker import small_batches
from quarry.session import read_table

LANE_STEP = 16
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
CHANGED_PERCENT = 90
SUFFIX_FIRST_PERCENT = 20


class UnitSkipList:
    """A text's units below express lanes that pass 16, 256, ... units with each link."""

    def __init__(self, text: str) -> None:
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        letter = ((codes | 32) - 97) < 26
        starts = np.flatnonzero(np.append(True, ~(letter[1:] & letter[:-1]))) if len(codes) else np.zeros(0, dtype=np.int64)
        points = np.diff(starts, append=len(codes))
        units = np.ones_like(points)
        self.n_units = len(units)
        self.lanes = [(units, points)]
        while len(units) > LANE_STEP:
            heads = np.arange(0, len(units), LANE_STEP)
            units, points = np.add.reduceat(units, heads), np.add.reduceat(points, heads)
            self.lanes.append((units, points))

    def code_points_before(self, rank: int) -> int:
        """Code points of the first ``rank`` units."""
        passed = at = 0
        for units, points in reversed(self.lanes):
            at *= LANE_STEP
            while at < len(units) and units[at] <= rank:
                rank -= int(units[at])
                passed += int(points[at])
                at += 1
        return passed


def draws(seed: int, key: Column) -> Column:
    """Four whole numbers below 2**32, fixed by the seed and the key (a null key counts as empty)."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return F.array(*[F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("bigint") for i in range(4)])


def find_cuts(documents: DataFrame, seed: int = 1, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, ``text``, ``draws``, ``n``, ``prefix_end``, ``middle_end``): units of each text, and its cuts in code points."""
    names = ["id", "text", "draws", "n", "prefix_end", "middle_end"]
    key_type = documents.schema[id_column].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text", 4 << 20):
            found = []
            for text, drawn in zip(batch.column("text").to_pylist(), batch.column("draws").to_pylist()):
                units = UnitSkipList(text)
                first, second = sorted(d % (units.n_units + 1) for d in drawn[:2])
                found.append((units.n_units, units.code_points_before(first), units.code_points_before(second)))
            yield pa.RecordBatch.from_arrays([*batch.columns, *(pa.array(c, pa.int64()) for c in zip(*found))], names)

    key = F.col(id_column)
    rows = documents.select(key.alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"), draws(seed, key).alias("draws"))
    schema = f"id {key_type}, text string, draws array<bigint>, n bigint, prefix_end bigint, middle_end bigint"
    return rows.mapInArrow(cut, schema).withColumnRenamed("id", id_column)


def rearrange_texts(documents: DataFrame, seed: int = 1, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, ``n``, ``form``, ``prefix_chars``, ``middle_chars``, ``output``) for each row.

    ``form`` says how ``output`` is built: ``psm`` (prefix, suffix, middle),
    ``spm`` (suffix, prefix, middle) or ``plain``, the text as it is.  Texts that
    are null, empty or hold a marker stay plain, and so does one in ten of the
    others.  Equal rows get equal results, since all draws come from the seed and
    the id; an empty table gives no rows, and other columns are left out.
    """
    cuts = find_cuts(documents, seed, id_column, text_column)
    text, third, fourth = F.col("text"), F.col("draws")[2], F.col("draws")[3]
    marked = text.contains(PREFIX) | text.contains(SUFFIX) | text.contains(MIDDLE)
    form = (
        F.when((text == "") | marked | (third % 100 >= CHANGED_PERCENT), "plain")
        .when(fourth % 100 < SUFFIX_FIRST_PERCENT, "spm")
        .otherwise("psm")
    )
    start, end = F.col("prefix_end").cast("int"), F.col("middle_end").cast("int")
    prefix = F.concat(F.lit(PREFIX), F.substring(text, F.lit(1), start))
    middle = F.concat(F.lit(MIDDLE), F.substring(text, start + 1, end - start))
    suffix = F.concat(F.lit(SUFFIX), F.substring(text, end + 1, F.length(text)))
    output = (
        F.when(F.col("form") == "plain", text)
        .when(F.col("form") == "spm", F.concat(suffix, prefix, middle))
        .otherwise(F.concat(prefix, suffix, middle))
    )
    changed = F.col("form") != "plain"
    return cuts.withColumn("form", form).select(
        id_column,
        "n",
        "form",
        F.when(changed, F.col("prefix_end")).alias("prefix_chars"),
        F.when(changed, F.col("middle_end") - F.col("prefix_end")).alias("middle_chars"),
        output.alias("output"),
    )


def restore_text(output: Column, form: Column) -> Column:
    """The original text, from a rearranged one and its form alone.

    Markers neither occur in such texts nor overlap one another, so the places
    where they stand are certain.
    """
    places = {m: F.locate(m, output) for m in (PREFIX, SUFFIX, MIDDLE)}

    def part(marker: str, ends: Column) -> Column:
        begin = places[marker] + len(marker)
        return F.substring(output, begin, ends - begin)

    whole = F.length(output) + 1
    psm = F.concat(part(PREFIX, places[SUFFIX]), part(MIDDLE, whole), part(SUFFIX, places[MIDDLE]))
    spm = F.concat(part(PREFIX, places[MIDDLE]), part(MIDDLE, whole), part(SUFFIX, places[PREFIX]))
    return F.when(form == "plain", output).when(form == "spm", spm).otherwise(psm)


def document_infilling(spark: SparkSession, folder: str) -> DataFrame:
    """Every document rearranged, with digests of the result and of the text restored from it."""
    rows = rearrange_texts(read_table(spark, folder, "documents"))
    restored = restore_text(F.col("output"), F.col("form"))
    return rows.select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored, 256).alias("restored_sha256"),
    )
