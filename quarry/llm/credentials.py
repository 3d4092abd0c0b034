"""Secret scan: known key formats, and a random forest that judges all other candidates.

A key whose format proves it is a secret as it stands.  Further candidates are
values assigned to the name of a credential, and any long unbroken token.  The
forest looks at their length, their changes between kinds of characters, how much
of them common words cover, whether they are part of a path, and the words beside
them.  It learns from labelled examples and from the findings in all documents
that their format, a check digit or the name of a digest proves right or wrong.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.trees import Split, read_trees, tree_values
from quarry.llm.worker import small_batches
from quarry.session import read_table, require_checkpoint_dir

LONG_TOKEN = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")
# Keys that their format proves.  The texts before them are what a document must hold to be searched.
KNOWN_KEYS = {
    ("AKIA", "ASIA"): r"(?<![A-Za-z0-9])A[KS]IA[A-Z0-9]{16}(?![A-Za-z0-9])",
    ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"): r"(?<![A-Za-z0-9])gh[pousr]_[A-Za-z0-9]{36}(?![A-Za-z0-9])",
    ("github_pat_",): r"github_pat_[A-Za-z0-9_]{50,}",
    ("glpat-",): r"glpat-[A-Za-z0-9_-]{20,}",
    ("xox",): r"(?<![A-Za-z0-9])xox[abeprs]-[A-Za-z0-9-]{16,}",
    ("k_live_",): r"(?<![A-Za-z0-9])[rs]k_live_[A-Za-z0-9]{16,}",
    ("AIza",): r"(?<![A-Za-z0-9])AIza[A-Za-z0-9_-]{35}(?![A-Za-z0-9_-])",
    ("npm_",): r"(?<![A-Za-z0-9])npm_[A-Za-z0-9]{36}(?![A-Za-z0-9])",
    ("eyJ",): r"(?<![A-Za-z0-9])eyJ[A-Za-z0-9_-]{8,}+\.eyJ[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]{8,}+",
    ("PRIVATE KEY-----",): r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:(?!-----)[\s\S])*+-----END [A-Z ]{0,20}PRIVATE KEY-----",
    # The password of a login within a URL.
    ("://",): r"://[^\s/:@]{0,64}+:(?P<value>[^\s/:@]{4,128}+)@",
}
KNOWN_PATTERNS = [(needs, re.compile(pattern)) for needs, pattern in KNOWN_KEYS.items()]
# Words that name a credential.
NAMING = r"token|secret|passw|passphrase|api.?key|access.?key|private.?key|credential|auth(?!or(?!iz))|bearer"
NAMING_WORDS = re.compile(rf"(?i){NAMING}")
ASSIGNMENT = re.compile(r"""[=:]>?\s*["']?$""")
ASSIGNED_VALUE = re.compile(r"""[=:]>?[ \t]*["']?([^\s"'`<>&,;(){}\[\]]{7,}[^\s"'`<>&,;(){}\[\].:!?])""")
ASSIGNED_NAME = re.compile(rf"""(?i)(?:{NAMING})[\w.-]{{0,20}}["'\]]{{0,2}}\s{{0,4}}$""")
# Words before a token that is a digest or an identifier.
DIGEST_NAME = re.compile(r"""(?i)\b(?:sha-?[0-9]*|md5|crc32|commit|checksum|digest|integrity|revision|etag|uuid|guid)["']?\s{0,4}[=:-]?\s{0,4}["']?$""")
VARIABLE_NAME = re.compile("[A-Z][A-Z0-9]*(_[A-Z0-9]+)+")
CONTEXT_CHARACTERS = 40
# What all proven findings of one label weigh together at most, where an invented example weighs 1.
FINDINGS = 2_000
DICTIONARY_WORDS = 5_000
MASK = "[secret]"

FEATURES = (
    "length",
    "digit_share",
    "upper_share",
    "kind_changes",
    "different_characters",
    "hexadecimal",
    "dictionary_share",
    "in_path",
    "quoted",
    "assigned",
    "named",
)


class Candidate(NamedTuple):
    """A place that may hold a secret, ends exclusive, and whether its format proves it."""

    start: int
    end: int
    proven: bool


def candidates(text: str) -> list[Candidate]:
    """Known keys, values assigned to the name of a credential, and long tokens, in order and not overlapping.

    Values and tokens hold a digit or a capital after a small letter.  Where
    candidates overlap, a known key counts before a value, and that before a token.
    """
    found = []
    for needs, pattern in KNOWN_PATTERNS:
        if any(part in text for part in needs):
            group = "value" if "value" in pattern.groupindex else 0
            found += [(m.start(group), 0, m.end(group)) for m in pattern.finditer(text)]
    for m in ASSIGNED_VALUE.finditer(text):
        if ASSIGNED_NAME.search(text[max(0, m.start() - CONTEXT_CHARACTERS) : m.start()]) and _mixed(m[1]):
            found.append((m.start(1), 1, m.end(1)))
    found += [(m.start(), 2, m.end()) for m in LONG_TOKEN.finditer(text) if _mixed(m[0])]
    kept: list[tuple[int, int, int]] = []
    for span in sorted(found):
        if not kept or span[0] >= kept[-1][2]:
            kept.append(span)
        elif span[1] < kept[-1][1]:
            kept[-1] = span
    return [Candidate(start, end, rank == 0) for start, rank, end in kept]


def _mixed(token: str) -> bool:
    """Whether a token looks made rather than written; names like SERVICE_KEY_2 are written."""
    return re.search(r"[0-9]|[a-z][A-Z]", token) is not None and VARIABLE_NAME.fullmatch(token) is None


def features(text: str, found: Candidate, dictionary: frozenset[str]) -> list[float]:
    """The forest's view of one candidate and its surroundings, in the order of ``FEATURES``."""
    token, n = text[found.start : found.end], found.end - found.start
    kinds = re.sub(r"[^a-zA-Z0-9]", "-", re.sub("[0-9]", "0", re.sub("[A-Z]", "A", re.sub("[a-z]", "a", token))))
    covered = sum(len(w) for w in re.findall("[A-Za-z]{3,}", token) if w.lower() in dictionary)
    before, after = text[max(0, found.start - CONTEXT_CHARACTERS) : found.start], text[found.end : found.end + 1]
    return [
        float(n),
        kinds.count("0") / n,
        kinds.count("A") / n,
        sum(a != b for a, b in zip(kinds, kinds[1:])) / (n - 1),
        len(set(token)) / min(n, 64),
        float(re.fullmatch("[0-9a-f]+|[0-9A-F]+", token) is not None),
        covered / n,
        float("/" in token or before[-1:] in {"/", ".", "\\", "@"} or after in {"/", "@"}),
        float(before[-1:] in {'"', "'"} and after == before[-1:]),
        float(ASSIGNMENT.search(before) is not None),
        float(NAMING_WORDS.search(before) is not None),
    ]


def common_words(texts: DataFrame, size: int = DICTIONARY_WORDS) -> frozenset[str]:
    """The words of three letters or more that occur in most rows of a one-column DataFrame ``text``."""
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit("[a-z]{3,}+"), F.lit(0)))
    counts = texts.select(F.explode(words).alias("word")).groupBy("word").agg(F.count("*").alias("n"))
    return frozenset(r["word"] for r in counts.orderBy(F.desc("n"), "word").limit(size).collect())


def train_forest(spark: SparkSession, findings: DataFrame, n_trees: int = 20) -> list[tuple[float, Split | float]]:
    """A forest over labelled findings: ``features`` (list of numbers), ``label`` (1: a secret) and ``weight``.

    Without both labels there is nothing to tell apart, and the forest is empty.
    """
    if findings.agg(F.countDistinct("label")).first()[0] < 2:
        return []
    # Every level of the trees passes over the rows, so they lie in no more parts than run at once.
    rows = findings.select(array_to_vector("features").alias("features"), "label", "weight").coalesce(spark.sparkContext.defaultParallelism)
    forest = RandomForestClassifier(numTrees=n_trees, maxDepth=5, seed=11, featureSubsetStrategy="onethird", weightCol="weight")
    return read_trees(forest.fit(rows))


def scan_secrets(
    documents: DataFrame,
    forest: list[tuple[float, Split | float]],
    dictionary: frozenset[str],
    min_share: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """The rows with ``secrets`` (start, end, share of trees) and ``candidates`` (their number) appended.

    Positions are code points of the whole text, ends exclusive.  A candidate is
    a secret if more than ``min_share`` of the trees say so.  A key of a known
    format always is, with share 1.  A null text has none.  Columns of these two
    names are replaced.
    """
    kept = documents.select([F.col(f"`{c}`") for c in documents.columns if c not in {"secrets", "candidates"}])
    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("share", pa.float64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, text_column):
            rows, places = [], []
            counts = np.zeros(batch.num_rows, dtype=np.int64)
            for i, text in enumerate(batch.column(text_column).to_pylist()):
                for found in candidates(text or ""):
                    rows.append(features(text, found, dictionary))
                    places.append((i, found))
                    counts[i] += 1
            secrets: list[list[dict]] = [[] for _ in range(batch.num_rows)]
            if rows:
                matrix = np.array(rows)
                shares = sum((tree_values(tree, matrix) for _, tree in forest), np.zeros(len(rows))) / max(1, len(forest))
                for (i, found), share in zip(places, shares):
                    if found.proven or share > min_share:
                        secrets[i].append({"start": found.start, "end": found.end, "share": 1.0 if found.proven else float(share)})
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(secrets, span), pa.array(counts)], [*batch.schema.names, "secrets", "candidates"]
            )

    empty = F.lit(None).cast("array<struct<start: bigint, end: bigint, share: double>>")
    return kept.mapInArrow(scan, kept.withColumns({"secrets": empty, "candidates": F.lit(None).cast("bigint")}).schema)


def mask_secrets(documents: DataFrame, text_column: str = "text", mask: str = MASK) -> DataFrame:
    """Replace the spans in ``secrets`` by the mask, and drop the scan's columns."""
    text = F.col(text_column)
    state = F.struct(F.lit(0).cast("bigint").alias("at"), F.lit("").alias("text"))

    def cut(done, span):
        clear = F.substring(text, (done["at"] + 1).cast("int"), (span["start"] - done["at"]).cast("int"))
        return F.struct(span["end"].alias("at"), F.concat(done["text"], clear, F.lit(mask)).alias("text"))

    def join(done):
        return F.concat(done["text"], F.substring(text, (done["at"] + 1).cast("int"), F.length(text)))

    masked = F.when(F.size("secrets") > 0, F.aggregate("secrets", state, cut, join)).otherwise(text)
    return documents.withColumn(text_column, masked).drop("secrets", "candidates")


def evidence(text: str, found: Candidate) -> float | None:
    """1 for a proven secret, 0 for what is proven to be something else, None if nothing is known.

    None of this is among the features, so the forest learns how such findings
    look and where they stand.
    """
    if found.proven:
        return 1.0
    token = text[found.start : found.end]
    if re.fullmatch("[0-9]{13,19}", token):
        doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(token))]
        return 0.0 if sum(d - 9 * (d > 9) for d in doubled) % 10 == 0 else None
    return 0.0 if DIGEST_NAME.search(text[max(0, found.start - CONTEXT_CHARACTERS) : found.start]) else None


def labelled_examples(dictionary: frozenset[str], rounds: int = 40) -> list[tuple[list[float], float]]:
    """Features and labels of invented findings: random values and plain names, in and out of a credential's place."""
    draw = random.Random(17)
    words = sorted(dictionary) or ["value", "name", "first", "table"]
    lower, letters = "abcdefghijklmnopqrstuvwxyz", "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"

    def some(signs: str, least: int, most: int) -> str:
        return "".join(draw.choices(signs, k=draw.randint(least, most) - 1)) + draw.choice("0123456789")

    def hexadecimal() -> str:
        return some("0123456789abcdef", 16, 64)

    def name() -> str:
        parts = draw.choices(words, k=6)
        joined = draw.choice(["_".join(parts), "-".join(parts), "".join(p.title() for p in parts)])
        return joined + draw.choice("0123456789")

    places = ["password={}", "password: {}", 'token = "{}"', "secret_key = '{}'", "?api_key={}&page=2", "&access_token={} "]
    places += ["Authorization: Bearer {}", '"client_secret": "{}"', "DB_PASSWORD={}", "auth_token: {}"]
    others = ["{}", '"{}"', "id={}", "({})", 'name = "{}"', "version: {}", "/files/{}/list", "see {}.html", "the token of {}", "?page={}&"]
    made = []
    for _ in range(rounds):
        for place in places:
            values = [hexadecimal(), some(letters + "0123456789", 16, 64), some(letters + "0123456789+/", 40, 44), some(lower + "0123456789!$%*#", 8, 15)]
            made += [(place, value, 1.0) for value in values] + [(place, name(), 0.0)]
        for place in others:
            values = [hexadecimal(), some("0123456789", 13, 20), name(), some(letters + "0123456789+/", 64, 76)]
            made += [(place, value, 0.0) for value in values]
        # Keys of services stand anywhere.
        made += [(place, draw.choice(["AKIA", "ASIA"]) + some(lower.upper() + "234567", 16, 16), 1.0) for place in others[:4]]
    examples = []
    for place, value, label in made:
        before, after = place.split("{}")
        lead = f"{draw.choice(words)} {before}"
        text, start = f"{lead}{value}{after} {draw.choice(words)}", len(lead)
        examples.append((features(text, Candidate(start, start + len(value), False), dictionary), label))
    return examples


def proven_findings(documents: DataFrame, dictionary: frozenset[str], size: int = FINDINGS, text_column: str = "text") -> DataFrame:
    """``features``, ``label`` and ``weight`` of the findings in all documents for which there is evidence.

    Findings repeated with their surroundings count once.  Different ones with
    equal features are one row.  A finding weighs 1, or less where its label has
    over ``size`` of them, so that they weigh ``size`` together.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, text_column):
            kept: dict[tuple[float, bytes], list[float]] = {}
            for text in batch.column(text_column).to_pylist():
                for found in candidates(text or ""):
                    label = evidence(text, found)
                    if label is None:
                        continue
                    seen = text[max(0, found.start - CONTEXT_CHARACTERS) : found.end + 1].encode("utf-8", "surrogatepass")
                    place = label, hashlib.blake2b(seen, digest_size=16).digest()
                    if place not in kept:
                        kept[place] = features(text, found, dictionary)
            if kept:
                labels, places = zip(*kept)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(labels, pa.float64()), pa.array(places, pa.binary()), pa.array(kept.values(), pa.list_(pa.float64()))],
                    ["label", "place", "features"],
                )

    found = documents.select(text_column).mapInArrow(find, "label double, place binary, features array<double>")
    rows = found.dropDuplicates(["label", "place"]).groupBy("label", "features").agg(F.count("*").alias("n")).checkpoint()
    totals = F.broadcast(rows.groupBy("label").agg(F.sum("n").alias("total")))
    return rows.join(totals, "label").select("features", "label", (F.col("n") * F.least(F.lit(1.0), size / F.col("total"))).alias("weight"))


def sample_findings(documents: DataFrame, text_column: str = "text") -> tuple[DataFrame, frozenset[str]]:
    """Labelled findings, and a dictionary of the words common in all documents.

    The findings are the labelled examples and those that all documents prove,
    so both labels are there however rare secrets are.
    """
    require_checkpoint_dir(documents.sparkSession)
    rows = documents.select(F.col(text_column).alias("text"))
    dictionary = common_words(rows)
    made = [(values, label, 1.0) for values, label in labelled_examples(dictionary)]
    examples = documents.sparkSession.createDataFrame(made, "features array<double>, label double, weight double")
    return examples.union(proven_findings(rows, dictionary)), dictionary


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: their number, places and the number of candidates looked at."""
    documents = read_table(spark, folder, "documents")
    findings, dictionary = sample_findings(documents)
    found = scan_secrets(documents.select("doc_id", "text"), train_forest(spark, findings), dictionary)
    return found.select("doc_id", "candidates", F.size("secrets").cast("bigint").alias("n_secrets"), "secrets")
