"""Labels of reviews checked against the words of the typical positive and negative review."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.joins import join_small
from quarry.plans.reviews import distinct_reviews, term_frequencies, tokenizer
from quarry.session import require_checkpoint_dir

LABELS = ("1", "2")
CLEAR_DIFFERENCE = 1e-12


def label_profiles(terms: DataFrame, documents: DataFrame) -> DataFrame:
    """(``term``, ``idf``, ``profile_1``, ``profile_2``) over the labelled documents' terms.

    A document's vector holds tf * idf for each term, and a label's profile is
    the mean vector of its documents.
    """
    sizes = documents.agg(F.count("given_label").alias("n"), *[F.count(F.when(F.col("given_label") == c, 1)).alias(f"n_{c}") for c in LABELS])
    sums = [F.sum(F.when(F.col("given_label") == c, F.col("tf")).otherwise(0)).alias(f"tf_{c}") for c in LABELS]
    counted = terms.where("given_label IS NOT NULL").groupBy("term").agg(F.count("*").alias("df"), *sums)
    idf = F.log((F.col("n") + 1) / (F.col("df") + 1))
    profiles = [(F.col(f"tf_{c}") * idf / F.nullif(F.col(f"n_{c}"), F.lit(0))).alias(f"profile_{c}") for c in LABELS]
    return counted.crossJoin(F.broadcast(sizes)).select("term", idf.alias("idf"), *profiles)


def review_label_check(spark: SparkSession, folder: str) -> DataFrame:
    """Each review's cosine with the profile of either label, and the label that it is clearly nearer to."""
    require_checkpoint_dir(spark)
    label = F.trim("label")
    reviews = distinct_reviews(spark, folder).where("sentence IS NOT NULL").withColumn("given_label", F.when(label.isin(*LABELS), label))
    tokens = tokenizer().transform(reviews)
    terms = term_frequencies(tokens.withColumn("review", F.struct("review_id", "given_label")), "review")
    terms = terms.select("review.*", "term", "tf").checkpoint()
    profiles = label_profiles(terms, reviews).checkpoint()

    weight = F.col("tf") * F.col("idf")
    products = [F.sum(weight * F.col(f"profile_{c}")).alias(f"product_{c}") for c in LABELS]
    matched = join_small(terms, profiles, "term").groupBy("review_id").agg(F.sum(weight * weight).alias("square"), *products)
    norms = profiles.agg(*[F.sum(F.col(f"profile_{c}") ** 2).alias(f"square_{c}") for c in LABELS])
    cosines = []
    for c in LABELS:
        length = F.sqrt("square") * F.sqrt(f"square_{c}")
        cosines.append((F.col(f"product_{c}") / F.nullif(length, F.lit(0.0))).alias(f"similarity_{c}"))
    compared = matched.crossJoin(F.broadcast(norms)).select("review_id", *cosines)
    nearer = F.col("similarity_1") - F.col("similarity_2")
    suggested = F.when(nearer >= CLEAR_DIFFERENCE, LABELS[0]).when(nearer <= -CLEAR_DIFFERENCE, LABELS[1])
    rows = reviews.select("review_id", "given_label").join(compared, "review_id", "left")
    return rows.withColumn("suggested_label", suggested)


REVIEW_LABEL_CHECK_SQL = r"""
WITH r AS (
  SELECT DISTINCT review_id, sentence, CASE WHEN trim(label) IN ('1', '2') THEN trim(label) END AS given_label
  FROM reviews WHERE sentence IS NOT NULL
), k AS (
  SELECT review_id, given_label, unnest(list_filter(regexp_split_to_array(lower(sentence), '[ \t\n\r\f\x0B]'), lambda x: x <> '')) AS term FROM r
), tf AS (SELECT review_id, given_label, term, count(*) AS tf FROM k GROUP BY ALL),
n AS (SELECT count(given_label) AS n FROM r),
idf AS (SELECT term, ln((any_value(n) + 1) / (count(*) + 1)) AS idf FROM tf, n WHERE given_label IS NOT NULL GROUP BY term),
w AS (SELECT review_id, given_label, term, tf * idf AS w FROM tf JOIN idf USING (term)),
c AS (SELECT given_label AS label, count(*) AS size FROM r WHERE given_label IS NOT NULL GROUP BY 1),
p AS (SELECT label, term, sum(w) / any_value(size) AS p FROM w JOIN c ON label = given_label GROUP BY label, term),
s AS (
  SELECT w.review_id, p.label, sum(w * p) AS product FROM w JOIN p USING (term) GROUP BY 1, 2
), cosine AS (
  SELECT r.review_id, c.label,
    coalesce(product, 0) / nullif(sqrt((SELECT sum(w * w) FROM w WHERE w.review_id = r.review_id)) * sqrt((SELECT sum(p * p) FROM p WHERE p.label = c.label)), 0) AS cosine
  FROM r CROSS JOIN c LEFT JOIN s ON s.review_id = r.review_id AND s.label = c.label
), paired AS (
  SELECT review_id, max(cosine) FILTER (label = '1') AS similarity_1, max(cosine) FILTER (label = '2') AS similarity_2 FROM cosine GROUP BY 1
)
SELECT review_id, given_label, similarity_1, similarity_2,
  CASE WHEN similarity_1 - similarity_2 >= 1e-12 THEN '1' WHEN similarity_2 - similarity_1 >= 1e-12 THEN '2' END AS suggested_label
FROM r LEFT JOIN paired USING (review_id)
"""
