"""Personal data: candidate spans, boosted trees and calibrated thresholds.

Strict patterns find e-mail addresses, IP addresses, payment cards and phone
numbers that prove themselves.  High-recall generators propose further,
overlapping spans, such as numbers without a country code or written-out
addresses.  Gradient-boosted trees judge these by format and context, and a
threshold set on held-out candidates selects the ones to add.

All of it runs as column expressions: a document's candidates stay in an array
of its row, where the trees are evaluated too, so no text is shuffled.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.trees import Split, read_trees, tree_column
from quarry.session import read_table

LOCAL_PART = "[A-Za-z0-9._%+-]"
# Kind and pattern of the strict spans.  Repetitions are possessive, which finds
# the same matches without backtracking over long runs.  An address may start
# where the last one ended or where its run of characters starts.
STRICT = {
    "email": rf"(?:\G|(?<!{LOCAL_PART})){LOCAL_PART}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?+[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# What makes a document worth searching for each kind.
NEEDS = {"email": r"@", "ip": r"[0-9]\.[0-9]", "card": r"[0-9]", "phone": r"\+[0-9]"}
# High-recall candidates: numbers in phone or card layout, and addresses with the signs written out.
NUMBER = r"\(?[0-9](?:[\x20().-]{0,2}+[0-9]){8,18}+"
WRITTEN_ADDRESS = r"(?i)[a-z0-9._%+-]{1,64}+\x20?[\[(]at[\])]\x20?[a-z0-9-]{1,63}+(?:(?:\.|\x20?[\[(]dot[\])]\x20?)[a-z0-9-]{1,63}+){1,8}+"
CONTEXT_CHARACTERS = 24
CONTEXT_WORDS = r"(?i)\b(?:phone|tel|mobile|call|fax|card|visa|account|mail|contact|e-?mail)\b"
BLOCK = 256
PRECISION = 0.95

SPANS = "array<struct<start: int, end: int, value: string>>"
FEATURES = ("characters", "digits", "separators", "brackets", "dots", "spaces", "joined", "context_word", "written")


def located(text: Column, pattern: str) -> Column:
    """All matches of a pattern, leftmost and not overlapping, with their places in code points.

    The pieces between the matches give the places.  Lengths are added up in
    blocks, so that a text with very many matches stays cheap.
    """
    between, matches = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.arrays_zip(F.transform(between, F.length).alias("gap"), matches.alias("value"))

    def step(done: Column, pair: Column) -> Column:
        start = done["at"] + pair["gap"]
        end = start + F.length(pair["value"])
        span = F.struct(start.alias("start"), end.alias("end"), pair["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(done["found"], F.array(span)).alias("found"))

    def block(done: Column, part: Column) -> Column:
        state = F.struct(done["at"].alias("at"), F.array().cast(SPANS).alias("found"))
        return F.transform(
            F.array(F.aggregate(part, state, step)),
            lambda inner: F.struct(inner["at"].alias("at"), F.concat(done["parts"], F.array(inner["found"])).alias("parts")),
        )[0]

    def walk(all_pairs: Column) -> Column:
        n = F.size(all_pairs) - 1
        blocks = F.transform(
            F.sequence(F.lit(0), F.floor((n - 1) / BLOCK).cast("int")),
            lambda b: F.slice(all_pairs, b * BLOCK + 1, F.least(F.lit(BLOCK), n - b * BLOCK)),
        )
        start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPANS}>").alias("parts"))
        return F.when(n > 0, F.aggregate(blocks, start, block, lambda done: F.flatten(done["parts"]))).otherwise(F.array().cast(SPANS))

    # The one-element array names the pairs, so that the patterns run once.
    return F.transform(F.array(pairs), walk)[0]


def valid(kind: str, value: Column) -> Column:
    """Whether a strict match proves itself."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        part = "0*+(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
        return value.rlike(rf"^(?:{part}|0++)(?:\.(?:{part}|0++)){{3}}\z")
    if kind == "card":
        return F.length(digits).between(13, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def strict_spans(text: Column, kind: str) -> Column:
    """The spans of one strict kind in a text."""
    found = F.when(text.rlike(NEEDS[kind]), located(text, STRICT[kind])).otherwise(F.array().cast(SPANS))
    return F.filter(found, lambda s: valid(kind, s["value"]))


def described(text: Column, spans: Column) -> Column:
    """Candidate spans with their features: format of the span, and the characters around it."""

    def describe(s: Column) -> Column:
        def count(pattern: str) -> Column:
            return (F.length(s["value"]) - F.length(F.regexp_replace(s["value"], pattern, ""))).cast("double")

        lead = F.least(s["start"], F.lit(CONTEXT_CHARACTERS))
        before = F.substring(text, s["start"] - lead + 1, lead)
        after = F.substring(text, s["end"] + 1, F.lit(1))
        numbers = [
            F.length(s["value"]).cast("double"),
            count("[0-9]"),
            count("[^0-9]"),
            count("[()]"),
            count("[.]"),
            count(" "),
            (before.rlike(r"[A-Za-z0-9./_-]\z") | after.rlike("[A-Za-z0-9/_-]")).cast("double"),
            before.rlike(CONTEXT_WORDS).cast("double"),
            s["value"].rlike("[A-Za-z]").cast("double"),
        ]
        return F.struct(s["start"].alias("start"), s["end"].alias("end"), F.array(*numbers).alias("features"))

    return F.transform(spans, describe)


def candidates(text: Column) -> Column:
    """All spans of a text that may be personal data in a loose form, with their features."""
    none = F.array().cast(SPANS)
    numbers = F.when(text.rlike("[0-9]"), located(text, NUMBER)).otherwise(none)
    written = F.when(text.rlike(r"(?i)[\[(]at[\])]"), located(text, WRITTEN_ADDRESS)).otherwise(none)
    return described(text, F.concat(numbers, written))


def with_spans(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """The rows with a column of strict spans for each kind, and ``proposed`` with described candidates."""
    text = F.coalesce(F.col(text_column), F.lit(""))
    strict = {f"{kind}_spans": strict_spans(text, kind) for kind in STRICT}
    return documents.withColumns(strict | {"proposed": candidates(text)})


def _overlaps(a: Column, spans: Column) -> Column:
    return F.exists(spans, lambda b: (a["start"] < b["end"]) & (b["start"] < a["end"]))


def loose_forms(kind: str, value: Column) -> list[tuple[str, Column, float]]:
    """Rewritten forms of a strict span that the strict patterns miss: words before it, the form, its label.

    Phone numbers lose their country code and addresses their signs, and both
    stay personal data.  Bare numbers, dates, cards with a wrong check digit and
    numbers with too many dots look alike but are none.
    """
    if kind == "email":
        spelt = F.regexp_replace(F.regexp_replace(value, "@", " [at] "), r"\.(?=[A-Za-z0-9-]+\z)", " [dot] ")
        return [("", spelt, 1.0), ("", F.regexp_replace(value, "@", " (at) "), 1.0)]
    if kind == "ip":
        return [("", F.concat(value, F.lit("99")), 0.0)]
    if kind == "card":
        wrong = (F.substring(value, -1, 1).cast("int") + 1) % 10
        return [("", F.concat(F.regexp_replace(value, r".\z", ""), wrong.cast("string")), 0.0)]
    national = F.substring(F.lpad(F.regexp_replace(value, "[^0-9]", ""), 15, "0"), 6, 10)
    return [
        ("", F.regexp_replace(value, r"^\+[0-9]{1,3}[\x20.-]*", ""), 1.0),
        ("", F.regexp_replace(national, "^(...)(...)", "$1-$2-"), 1.0),
        ("fax ", F.regexp_replace(national, "^(...)(...)", "$1 $2 "), 1.0),
        ("tel ", F.regexp_replace(national, "^.(..)", "0$1 "), 1.0),
        ("", national, 0.0),
        ("", F.regexp_replace(national, "^.{6}(.)(.)(.)(.)", "20$1$2-0$3-1$4 10"), 0.0),
    ]


def loose_examples(found: DataFrame, text_column: str) -> DataFrame:
    """(``id``, ``features``, ``label``) of the loose forms of all strict spans, each in its own context."""
    text = F.col(text_column)

    def examples(kind: str) -> Column:
        def rewrite(s: Column) -> Column:
            lead = F.least(s["start"], F.lit(CONTEXT_CHARACTERS))
            before, after = F.substring(text, s["start"] - lead + 1, lead), F.substring(text, s["end"] + 1, F.lit(8))
            return F.array(
                *(
                    F.struct(
                        F.concat(before, F.lit(words), form, after).alias("text"),
                        (lead + len(words)).alias("start"),
                        (lead + len(words) + F.length(form)).alias("end"),
                        F.lit(label).alias("label"),
                    )
                    for words, form, label in loose_forms(kind, s["value"])
                )
            )

        return F.flatten(F.transform(f"{kind}_spans", rewrite))

    made = found.select("id", F.explode(F.concat(*map(examples, STRICT))).alias("made")).select("id", "made.*")
    inside = F.filter(candidates(F.col("text")), lambda p: (p["start"] < F.col("end")) & (F.col("start") < p["end"]))
    return made.select("id", F.explode(inside).alias("c"), "label").select("id", "c.features", "label")


def train_selector(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> tuple[list[tuple[float, Split | float]], float]:
    """Boosted trees for candidates, and the score from which they are precise enough.

    They learn from all documents.  The strict spans there are rewritten into
    loose forms, which the strict patterns miss, and keep their context.
    Candidates that overlap no strict span count as no personal data.  Those with
    equal features are one row, weighted by their number.
    The threshold is the lowest at which 95% of the held-out candidates selected
    are right; without one, none is added.
    """
    found = with_spans(documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")))
    strict = F.concat(*(F.col(f"{kind}_spans") for kind in STRICT))
    others = F.filter("proposed", lambda p: ~_overlaps(p, strict))
    held = F.coalesce(F.crc32(F.col("id").cast("string")) % 4 == 0, F.lit(False))
    rows = (
        found.select("id", F.explode(others).alias("c"))
        .select("id", "c.features", F.lit(0.0).alias("label"))
        .union(loose_examples(found, "text"))
        .groupBy(held.alias("held"), "features", "label")
        .agg(F.count("*").cast("double").alias("n"))
        .checkpoint()
    )
    seen = rows.where("NOT held")
    if seen.agg(F.countDistinct("label")).first()[0] < 2:
        return [], float("inf")
    model = GBTClassifier(maxIter=8, maxDepth=3, seed=13, weightCol="n").fit(seen.select(array_to_vector("features").alias("features"), "label", "n"))
    trees = read_trees(model)
    score = F.round(ensemble_score(trees, F.col("features")), 3).alias("score")
    counts = rows.where("held").select(score, "label", "n").groupBy("score").agg(F.sum(F.col("label") * F.col("n")).alias("right"), F.sum("n").alias("n"))
    right = total = 0.0
    threshold = float("inf")
    for row in counts.orderBy(F.desc("score")).collect():
        right, total = right + row["right"], total + row["n"]
        if right >= PRECISION * (total + 1):
            threshold = row["score"]
    return trees, threshold


def ensemble_score(trees: list[tuple[float, Split | float]], features: Column) -> Column:
    """Probability that a candidate is personal data."""
    values = [features[i] for i in range(len(FEATURES))]
    margin = sum((F.lit(weight) * tree_column(tree, values) for weight, tree in trees), F.lit(0.0))
    return 1 / (1 + F.exp(-2 * margin))


def find_personal_data(
    documents: DataFrame, trees: list[tuple[float, Split | float]], threshold: float, text_column: str = "text"
) -> DataFrame:
    """The rows with ``<kind>_spans`` for each strict kind and ``added_spans`` appended.

    Spans hold start and end in code points, ends exclusive.  ``added_spans``
    are the candidates scored at the threshold or over it that overlap no strict
    span.  A null or empty text has none.  Columns of these names are replaced.
    """
    found = with_spans(documents, text_column)
    strict = F.concat(*(F.col(f"{kind}_spans") for kind in STRICT))
    if trees:
        added = F.filter("proposed", lambda p: ~_overlaps(p, strict) & (F.round(ensemble_score(trees, p["features"]), 3) >= threshold))
    else:
        added = F.slice("proposed", 1, 0)
    return found.withColumn("added_spans", F.transform(added, lambda p: F.struct(p["start"].alias("start"), p["end"].alias("end")))).drop(
        "proposed"
    )


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts and digest of the strict spans, and the list of all spans."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    found = find_personal_data(documents, *train_selector(documents))

    def written(kind: str, column: str) -> Column:
        return F.transform(column, lambda s: F.concat_ws(":", F.lit(kind), s["start"].cast("string"), s["end"].cast("string")))

    strict = F.concat(*(written(kind, f"{kind}_spans") for kind in STRICT))
    return found.select(
        "doc_id",
        *(F.size(f"{kind}_spans").cast("bigint").alias(f"n_{kind}") for kind in STRICT),
        F.sha2(F.array_join(strict, ","), 256).alias("base_sha256"),
        F.array_join(F.concat(strict, written("other", "added_spans")), ",").alias("spans"),
    )
