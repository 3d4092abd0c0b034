"""Language identification with hashed subword embeddings and a linear softmax.

A text is the average of its subwords' embeddings: letter sequences of two to
four characters within a word and its borders, hashed into buckets.  Training
is stochastic gradient descent in numpy over a bounded sample of labelled
texts.  A temperature and rejection limits are set on texts held out of it.

The softmax is sure of any text, also of one in a language that it never saw.
So a text must also consist of subwords that are common in the language found.
How many is learned from held-out texts, each judged as if its own language were
not among those learned.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import keyed_uniform
from quarry.llm.worker import once_per_worker, small_batches
from quarry.session import read_table

BUCKETS = 1 << 17
DIMENSIONS = 16
SIZES = (2, 3, 4)
# A bucket takes part in few steps, so embeddings learn this much faster than the output weights.
SPARSE_RATE = 20.0
UNKNOWN = "und"
# Rows of the training sample for each language, and the longest text that enters it.
SAMPLE_ROWS = 250
SAMPLE_CHARACTERS = 100_000
# Share of a language's running subwords that its common ones make up.
COMMON_SHARE = 0.9
# A short text is given this many common subwords in advance, so that a few rare names do not reject it.
GIVEN_SUBWORDS = 20


def letter_table() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def subword_buckets(texts: list[str], letters: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash buckets of all subwords, the text that each belongs to, and which texts have letters."""
    joined = np.frombuffer((" " + " ".join(texts) + " " * max(SIZES)).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    ends = np.cumsum([len(t) + 1 for t in texts])
    letter = letters[joined]
    codes = np.where(letter, joined, 0).astype(np.uint32)
    owner = np.repeat(np.arange(len(texts)), np.diff(ends, prepend=0))
    owner = np.concatenate([owner[:1], owner, np.repeat(owner[-1:], max(SIZES) - 1)])
    buckets, owners = [], []
    for size in SIZES:
        value = np.zeros(len(codes) - size + 1, dtype=np.uint32)
        inside = np.ones(len(value), dtype=bool)
        for k in range(size):
            value = (value ^ codes[k : len(codes) - size + 1 + k]) * np.uint32(0x01000193) + np.uint32(size)
            if 0 < k < size - 1 or size == 2 and k == 0:
                inside &= letter[k : len(codes) - size + 1 + k]
        at = np.flatnonzero(inside)
        buckets.append((value[at] ^ (value[at] >> np.uint32(15))) % np.uint32(BUCKETS))
        owners.append(owner[at + 1])
    lettered = np.bincount(owner, weights=letter, minlength=len(texts)) > 0
    return np.concatenate(buckets), np.concatenate(owners), lettered


@dataclass(frozen=True)
class LanguageModel:
    """Languages, each bucket's contribution to their scores, which buckets are common in each, and the limits."""

    languages: list[str]
    table: np.ndarray
    common: np.ndarray
    temperature: float = 1.0
    min_score: float = 0.0
    min_common: float = 0.0

    def scores(self, texts: list[str], letters: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each text's score for each language, its share of subwords common there, and whether it has letters."""
        buckets, owners, lettered = subword_buckets([t.lower() for t in texts], letters)
        n = np.bincount(owners, minlength=len(texts))

        def sums(table: np.ndarray) -> np.ndarray:
            return np.stack([np.bincount(owners, weights=column[buckets], minlength=len(texts)) for column in table], axis=1)

        shares = (sums(self.common) + GIVEN_SUBWORDS) / (n + GIVEN_SUBWORDS)[:, None]
        return sums(self.table) / np.maximum(n, 1)[:, None], shares, lettered

    def predict(self, texts: list[str], letters: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Index of the likeliest language (-1 without letters), its calibrated probability, and whether to accept it."""
        scores, shares, lettered = self.scores(texts, letters)
        best, sure = scores.argmax(axis=1), certainty(scores, self.temperature)
        accepted = lettered & (sure >= self.min_score) & (shares[np.arange(len(texts)), best] >= self.min_common)
        return np.where(lettered, best, -1), np.where(lettered, sure, 0.0), accepted


def certainty(scores: np.ndarray, temperature: float) -> np.ndarray:
    """Softmax probability of the best language of each row."""
    return 1.0 / np.exp((scores - scores.max(axis=1, keepdims=True)) / temperature).sum(axis=1)


def common_buckets(counts: np.ndarray) -> np.ndarray:
    """The most frequent buckets, which together make up ``COMMON_SHARE`` of all counts."""
    order = np.argsort(-counts, kind="stable")
    common = np.zeros(len(counts), dtype=bool)
    common[order[: np.searchsorted(np.cumsum(counts[order]), COMMON_SHARE * counts.sum()) + 1]] = True
    return common


def train(texts: list[str], labels: list[str], epochs: int = 3, rate: float = 0.5, seed: int = 7) -> LanguageModel:
    """Fit on short stretches of the texts; every fifth text is held out for calibration."""
    letters = letter_table()
    languages = sorted(set(labels))
    if len(languages) < 2:
        nothing = np.zeros((1, BUCKETS), np.float32)
        return LanguageModel(languages or [UNKNOWN], nothing, nothing.astype(bool))
    rng = np.random.default_rng(seed)
    held = np.arange(len(texts)) % 5 == 4
    stretches, targets = [], []
    for text, label, out in zip(texts, labels, held):
        words = [] if out else text.lower().split()
        parts = [" ".join(words[i : i + 40]) for i in range(0, len(words), 40)]
        if parts:
            buckets, owners, _ = subword_buckets(parts, letters)
            order = np.argsort(owners, kind="stable")
            stretches.extend(np.split(buckets[order], np.searchsorted(owners[order], np.arange(1, len(parts)))))
            targets.extend([languages.index(label)] * len(parts))
    embeddings = rng.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (BUCKETS, DIMENSIONS)).astype(np.float32)
    weights = np.zeros((DIMENSIONS, len(languages)), dtype=np.float32)
    total, step = epochs * max(1, len(stretches)), 0
    for _ in range(epochs):
        for i in rng.permutation(len(stretches)):
            own, counts = np.unique(stretches[i], return_counts=True)
            step += 1
            if not len(own):
                continue
            share = (counts / counts.sum()).astype(np.float32)
            hidden = share @ embeddings[own]
            scores = hidden @ weights
            error = np.exp(scores - scores.max())
            error /= error.sum()
            error[targets[i]] -= 1
            now = rate * (1 - step / total)
            back = weights @ error
            weights -= now * np.outer(hidden, error).astype(np.float32)
            embeddings[own] -= np.float32(now * SPARSE_RATE) * np.outer(share, back)
    counts = np.zeros((len(languages), BUCKETS))
    for stretch, target in zip(stretches, targets):
        np.add.at(counts[target], stretch, 1)
    model = LanguageModel(languages, np.ascontiguousarray((embeddings @ weights).T), np.stack([common_buckets(c) for c in counts]))
    return calibrate(model, [t for t, out in zip(texts, held) if out], [x for x, out in zip(labels, held) if out], letters)


def calibrate(model: LanguageModel, texts: list[str], labels: list[str], letters: np.ndarray) -> LanguageModel:
    """Choose the temperature of least log loss, and limits that keep right predictions.

    The least share of common subwords is what 99% of the texts stay below in
    every language but their own, unless texts rightly predicted lie there too.
    """
    if not texts:
        return model
    truth = np.array([model.languages.index(x) if x in model.languages else -2 for x in labels])
    parts = [model.scores(texts[i : i + 20], letters) for i in range(0, len(texts), 20)]
    scores, shares = (np.concatenate([part[k] for part in parts]) for k in (0, 1))
    right = scores.argmax(axis=1) == truth

    def loss(temperature: float) -> float:
        sure = certainty(scores, temperature)
        return float(-np.log(np.clip(np.where(right, sure, 1 - sure), 1e-6, 1)).mean())

    temperature = float(min(np.geomspace(0.05, 20, 25), key=loss))
    if not right.any():
        return replace(model, temperature=temperature)
    tie = min(0.5, float(np.quantile(certainty(scores, temperature)[right], 0.001)))
    own = shares[right, truth[right]]
    elsewhere = np.where(np.arange(len(model.languages)) == truth[:, None], 0.0, shares).max(axis=1)
    min_common = min(float(np.quantile(elsewhere[right], 0.99)), 0.9 * float(np.quantile(own, 0.001)))
    return replace(model, temperature=temperature, min_score=0.9 * tie, min_common=min_common)


def fit_languages(
    labelled: DataFrame, sample_rows: int = SAMPLE_ROWS, id_column: str = "doc_id", text_column: str = "text", label_column: str = "lang"
) -> LanguageModel:
    """Train on about ``sample_rows`` texts of each language, chosen by a hash of their ids.

    Rows with a null text or label stay out of the sample.  Of a text over
    100,000 characters, a stretch of that length enters it, from a place chosen
    by a hash of the id.
    """
    rows = labelled.select(
        F.col(id_column).cast("string").alias("id"), F.col(text_column).alias("text"), F.col(label_column).cast("string").alias("label")
    ).where(F.col("text").isNotNull() & F.col("label").isNotNull())
    counts = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    if not counts:
        return train([], [])
    rates = F.create_map(*[F.lit(x) for label, n in counts.items() for x in (label, min(1.0, sample_rows / n))])
    start = 1 + F.floor(keyed_uniform(31, F.col("id")) * F.greatest(F.length("text") - SAMPLE_CHARACTERS, F.lit(0))).cast("int")
    chosen = rows.where(keyed_uniform(23, F.col("id")) < F.element_at(rates, F.col("label"))).withColumn(
        "text", F.substring("text", start, F.lit(SAMPLE_CHARACTERS))
    )
    sample = chosen.toPandas().sort_values(["id", "text"])
    return train(sample["text"].tolist(), sample["label"].tolist())


def identify_languages(documents: DataFrame, model: LanguageModel, text_column: str = "text") -> DataFrame:
    """The rows with ``lang_pred``, ``lang_score`` and ``lang_accepted`` appended; each whole text counts.

    A null text, or one without letters, is ``und`` with score 0 and not
    accepted.  Nor is a text with few subwords that are common in the language
    found, as one in a language that was not learned; a model of fewer than two
    languages accepts every text with letters.  Repeated rows are judged alike, and
    an empty table gives an empty one.  Columns of these three names are replaced.
    """
    kept = documents.select([F.col(f"`{c}`") for c in documents.columns if c not in {"lang_pred", "lang_score", "lang_accepted"}])
    shared = documents.sparkSession.sparkContext.broadcast((model.table, model.common))
    settings = replace(model, table=model.table[:, :0], common=model.common[:, :0])

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters, fitted = once_per_worker("letters", letter_table), replace(settings, table=shared.value[0], common=shared.value[1])
        for batch in small_batches(batches, text_column, 1 << 20):
            found, score, accepted = fitted.predict([t or "" for t in batch.column(text_column).to_pylist()], letters)
            named = [fitted.languages[i] if i >= 0 else UNKNOWN for i in found]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(named, pa.string()), pa.array(score, pa.float64()), pa.array(accepted)],
                [*batch.schema.names, "lang_pred", "lang_score", "lang_accepted"],
            )

    schema = kept.withColumns({"lang_pred": F.lit(""), "lang_score": F.lit(0.0), "lang_accepted": F.lit(True)}).schema
    return kept.mapInArrow(identify, schema)


def held_out(id_column: str = "doc_id") -> Column:
    """Whether a row belongs to the fifth of ids that training never sees."""
    return F.crc32(F.col(id_column).cast("string")) % 5 == 0


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, from a model trained on four fifths of the ids."""
    documents = read_table(spark, folder, "documents")
    model = fit_languages(documents.where(~held_out()))
    found = identify_languages(documents.select("doc_id", "text"), model)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", F.col("lang_score").alias("score"), "lang_accepted")
