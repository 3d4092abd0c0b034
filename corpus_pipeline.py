"""Turns raw documents into packed training sequences, one stage after another.

Quality filter, language filter, near-duplicate removal, masking of secrets,
packing.  Every stage reads what the stage before it kept, from Parquet.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import credentials, language, packing, quality, simhash
from quarry.llm.lookups import split_by_listing
from quarry.session import read_table, require_checkpoint_dir


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose perplexity under the model of trusted text is over their language's limit."""
    model = quality.fit_quality(quality.trusted_documents(spark, sf_dir, docs))
    return quality.classify_quality(docs, model).where("accepted").select(docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters, or whose language the model cannot tell."""
    return language.identify_languages(docs, language.fit_languages(docs)).where("lang_accepted").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates.

    Rows that repeat an id and a text are copies too, and one of them stays.
    Only documents that may be copies are shuffled with their texts.
    """
    is_first = F.col("doc_id").eqNullSafe(F.col("component_id"))
    ids = simhash.similar_groups(docs).groupBy("doc_id").agg(F.max(is_first).alias("copy_kept"), F.count("*").alias("n"))
    copies = ids.where("NOT copy_kept OR n > 1").select("doc_id", "copy_kept").checkpoint()
    suspects, single = split_by_listing(docs, copies, "doc_id")
    known = copies.select(F.col("doc_id").alias("copy_id"), "copy_kept")
    kept = suspects.join(known, F.col("doc_id").eqNullSafe(F.col("copy_id")), "left").where("coalesce(copy_kept, true)")
    return single.union(kept.select(docs.columns).dropDuplicates(["doc_id", "text"]))


def mask_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mask, and bring the stored text length up to date."""
    findings, dictionary = credentials.sample_findings(docs)
    forest = credentials.train_forest(spark, findings)
    masked = credentials.mask_secrets(credentials.scan_secrets(docs, forest, dictionary))
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into training sequences, one row for each piece."""
    return packing.pack_documents(docs, packing.read_tokenizer())


STAGES = [
    ("quality", keep_good_text),
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", mask_credentials),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each result is written to the shared folder and read back."""
    folder = f"{require_checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, sf_dir, "documents")
    for number, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{number}-{name}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
