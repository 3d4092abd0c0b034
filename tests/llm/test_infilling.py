"""Rearranged texts against a plain version with regular expressions, and their exact way back.  All texts are made up."""

from __future__ import annotations

import hashlib
import re

import numpy as np
from pyspark.sql import functions as F

from quarry.llm import infilling

ODD = [None, "", "a", "abc", "a1b2 c", "<P> stays", "x<S", "S>x", "<", ">", "<<P>", "🙂 émoji\r\nßtraße \x00", "word " * 50_000, "abc"]


def _plain_version(key, text):
    """(n, form, prefix length, middle length, output), built unit by unit."""
    text = text or ""
    digest = hashlib.sha256(f"1:{key}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    units = re.findall(r"(?s)[A-Za-z]+|[^A-Za-z]", text)
    n = len(units)
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= 90:
        return n, "plain", None, None, text
    a, b = sorted((h1 % (n + 1), h2 % (n + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h4 % 100 < 20:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_equals_the_plain_version_and_restores(spark):
    rng = np.random.default_rng(4)
    made = ["".join(rng.choice(list("abcXYZ <>PSM é🙂\n7"), rng.integers(1, 400))) for _ in range(1_500)]
    texts = [*ODD, *made]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").withColumns({"n": F.lit(0), "id": F.lit(0), "form": F.lit("")})
    rows = infilling.rearrange_texts(frame).withColumn("restored", infilling.restore_text(F.col("output"), F.col("form"))).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r["doc_id"]]
        assert tuple(r[c] for c in ("n", "form", "prefix_chars", "middle_chars", "output")) == _plain_version(r["doc_id"], text)
        assert r["restored"] == (text or "")
    assert {r["form"] for r in rows} == {"plain", "psm", "spm"}


def test_skip_list_reaches_every_rank():
    text = "one two, 3 " * 200
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    lanes = infilling.UnitSkipList(text)
    assert lanes.n_units == len(units) and len(lanes.lanes) > 2
    assert [lanes.code_points_before(r) for r in range(len(units) + 1)] == [0, *np.cumsum([len(u) for u in units]).tolist()]


def test_job_digests(spark, sf0001):
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    rows = infilling.document_infilling(spark, sf0001).collect()
    assert len(rows) == len(texts)
    for r in rows:
        output = _plain_version(r["doc_id"], texts[r["doc_id"]])[4]
        assert r["output_sha256"] == hashlib.sha256(output.encode()).hexdigest()
        assert r["restored_sha256"] == hashlib.sha256((texts[r["doc_id"]] or "").encode()).hexdigest()


def test_empty_table_and_repeated_rows(spark):
    rows = spark.createDataFrame([(1, "same text here"), (1, "same text here"), (None, "no id")], "doc_id bigint, text string")
    assert infilling.rearrange_texts(rows.limit(0)).count() == 0
    assert infilling.rearrange_texts(rows).distinct().count() == 2 and infilling.rearrange_texts(rows).count() == 3
