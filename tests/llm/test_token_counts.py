"""Token counts equal the tokenizer's own, text by text.  All texts are made up for the tests."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quarry.llm import token_counts

ODD = [
    None, "", " \n", "a", "It's WE'LL they'd o'clock '''s", "x<|endoftext|>y Z", "émoji 🙂🙂 ÉTÉ İstanbul Σίσυφος",
    "été ́x", "a b c\x85d\x1ce\x0bf\x00", "12345 v2.0!? ...,,, ½ ²", "中文字符 한국어 ಕನ್ನಡ", "long word " * 30_000, "x" * 3_000,
]


def _expected(tokenizer, text):
    return len(tokenizer.encode(text or "", add_special_tokens=False).ids)


def test_counts_equal_the_tokenizer(spark, sf001):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    rng = np.random.default_rng(3)
    letters = list("aaabcdeeeßéÉ'sStT019 .,!<|>́ 🙂Σς中")
    made = ["".join(rng.choice(letters, rng.integers(1, 60))) for _ in range(3_000)]
    texts = [*ODD, *made, ODD[4]]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").withColumn("id", F.lit(1)).withColumn("n_tokens", F.lit("x"))
    with open(path, encoding="utf-8") as file:
        rows = token_counts.count_tokens(frame, file.read())
    assert rows.columns == ["doc_id", "n_bytes", "n_tokens"]
    found = {r["doc_id"]: (r["n_bytes"], r["n_tokens"]) for r in rows.collect()}
    assert found == {i: (len((t or "").encode()), _expected(tokenizer, t)) for i, t in enumerate(texts)}


def test_counts_when_few_pieces_are_remembered(monkeypatch):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        definition = file.read()
    monkeypatch.setattr(token_counts, "CACHED_PIECES", 3)
    counter = token_counts.TokenCounter(definition, token_counts.single_token_words(definition))
    for text in ("zxcvb qwrty plmkn zzzxy vbnmq", "zxcvb qqwer", "one two", "zxcvb qwrty plmkn zzzxy vbnmq" * 2):
        assert counter.count(text) == _expected(counter.tokenizer, text)


def test_job_over_documents(spark, sf0001):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    rows = token_counts.document_token_counts(spark, sf0001).collect()
    assert {r["doc_id"]: r["n_tokens"] for r in rows} == {i: _expected(tokenizer, t) for i, t in texts.items()}
    assert all(r["over_limit"] == (r["n_tokens"] > 2048) for r in rows)


def test_empty_table(spark):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        assert token_counts.count_tokens(spark.createDataFrame([], "doc_id bigint, text string"), file.read()).count() == 0
