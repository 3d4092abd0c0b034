"""Interest recommendations: popularity, vocabularies, user and item cosine similarity.

Interests compare exactly as written, and each (user, interest) pair counts
once however often it arrives.  Every job answers for all users or items at
once.  Pair generation goes through :mod:`quarry.operators.pairs`, which
splits the hot interest (or a hot user) into blocks.  Tables of all interests
are numbered bucket by bucket (:func:`quarry.operators.ranking.number_rows`).

User-based suggestions are computed through item co-occurrence:

    score(u, t) = Σ_v sim(u, v) [v holds t]
                = (1 / √n_u) Σ_{i held by u} C(i, t),   C(i, t) = Σ_{v holds i and t} 1 / √n_v

which needs Σ_v n_v² item pairs instead of the Σ_t n_t² user pairs that the
hot interest makes.  Scores are ranked after rounding to 9 decimals, so
mathematically equal scores tie whatever order the sums ran in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from quarry.operators.item_scores import SCORE_DECIMALS, best_items, new_items
from quarry.operators.joins import join_small
from quarry.operators.pairs import blocked_self_join, cosine_pairs, group_sizes
from quarry.operators.ranking import number_rows
from quarry.session import read_table, require_checkpoint_dir


def interest_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct ``(user_id, interest)`` pairs."""
    return read_table(spark, folder, "interests").select("user_id", "interest").distinct()


def popularity(pairs: DataFrame) -> DataFrame:
    """``(interest, n_users, rank)``: rank 1 is the most held, ties by code point."""
    counts = group_sizes(pairs, "interest", "n_users")
    bucket = F.struct(-F.col("n_users"), F.when(F.col("n_users") < 1_000, F.substring("interest", 1, 1)))
    return number_rows(counts, [F.col("n_users").desc(), F.col("interest")], bucket=bucket, out="rank")


def popular_items(spark: SparkSession, folder: str) -> DataFrame:
    """Interests ranked by distinct users holding them."""
    return popularity(interest_pairs(spark, folder)).select("interest", "n_users", "rank")


_PAIRS_SQL = "p AS (SELECT DISTINCT user_id, interest FROM interests)"

POPULAR_ITEMS_SQL = f"""
WITH {_PAIRS_SQL}, c AS (SELECT interest, count(*) AS n_users FROM p GROUP BY 1)
SELECT interest, n_users, row_number() OVER (ORDER BY n_users DESC, interest) AS rank FROM c
"""


def most_popular_new(pairs: DataFrame, k: int) -> DataFrame:
    """(``user_id``, ``rank``, ``interest``, ``n_users``): for every user, the k most popular interests it lacks.

    A user holding n interests finds its answer among the k + n most popular,
    so each user contributes k + n candidate ranks (linear in the input).
    The popularity table is joined by rank, broadcast after a size check; the
    top k per user is a grouped limit that Spark applies before the shuffle.
    """
    ranked = popularity(pairs).cache()
    held = group_sizes(pairs, "user_id", "n_held")
    candidates = held.select(
        "user_id", F.explode(F.sequence(F.lit(1).cast("long"), F.col("n_held").cast("long") + k)).alias("rank")
    )
    named = join_small(candidates, ranked, "rank")
    new = named.join(pairs, ["user_id", "interest"], "left_anti")
    w = Window.partitionBy("user_id").orderBy("rank")
    top = new.withColumn("pos", F.row_number().over(w)).where(F.col("pos") <= k)
    return top.select("user_id", F.col("pos").cast("int").alias("rank"), "interest", "n_users")


def popular_new_items(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """For every user, the k most popular interests the user does not hold."""
    return most_popular_new(interest_pairs(spark, folder).cache(), k)


POPULAR_NEW_ITEMS_SQL = f"""
WITH {_PAIRS_SQL}, c AS (SELECT interest, count(*) AS n_users FROM p GROUP BY 1),
r AS (SELECT interest, n_users, row_number() OVER (ORDER BY n_users DESC, interest) AS pop FROM c),
u AS (SELECT DISTINCT user_id FROM p),
cand AS (
  SELECT u.user_id, r.interest, r.n_users, r.pop FROM u CROSS JOIN r
  WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.user_id = u.user_id AND p.interest = r.interest)
), top AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY pop) AS rk FROM cand
)
SELECT user_id, CAST(rk AS INTEGER) AS rank, interest, n_users FROM top WHERE rk <= 5
"""


def vocabulary(pairs: DataFrame) -> DataFrame:
    """Distinct interests numbered from 0 in code-point order."""
    return number_rows(pairs.select("interest").distinct(), ["interest"], bucket=F.substring("interest", 1, 2), out="item_id", start=0)


def item_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Sorted distinct interests with their positions (upper case first)."""
    return vocabulary(interest_pairs(spark, folder)).select("interest", "item_id")


ITEM_VOCABULARY_SQL = """
SELECT interest, row_number() OVER (ORDER BY interest) - 1 AS item_id FROM (SELECT DISTINCT interest FROM interests)
"""


def user_item_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's 0/1 vector over the vocabulary, as the sorted positions of its ones."""
    pairs = interest_pairs(spark, folder)
    vocab = vocabulary(pairs).cache()
    width = vocab.agg(F.count(F.lit(1)).cast("int").alias("width"))
    ids = join_small(pairs, vocab, "interest")
    vectors = ids.groupBy("user_id").agg(F.array_sort(F.collect_list(F.col("item_id").cast("int"))).alias("item_ids"))
    return vectors.crossJoin(F.broadcast(width)).select(
        "user_id", "item_ids", F.size("item_ids").alias("n_items"), "width"
    )


USER_ITEM_VECTORS_SQL = f"""
WITH {_PAIRS_SQL}, v AS (SELECT interest, row_number() OVER (ORDER BY interest) - 1 AS item_id FROM (SELECT DISTINCT interest FROM p)),
w AS (SELECT CAST(count(*) AS INTEGER) AS width FROM v)
SELECT user_id, list_sort(list(CAST(item_id AS INTEGER))) AS item_ids, CAST(count(*) AS INTEGER) AS n_items,
       any_value(width) AS width
FROM p JOIN v USING (interest), w GROUP BY user_id
"""


def user_similarity_pairs(pairs: DataFrame) -> DataFrame:
    """Cosine similarity of every two users sharing an interest."""
    sims = cosine_pairs(pairs, "interest", "user_id")
    return sims.select(F.col("a").alias("user_a"), F.col("b").alias("user_b"), "shared", "similarity")


def user_similarity(spark: SparkSession, folder: str) -> DataFrame:
    """``(user_a, user_b, shared, similarity)`` for every ordered pair sharing an interest."""
    return user_similarity_pairs(interest_pairs(spark, folder))


_USER_SIM_SQL = f"""
{_PAIRS_SQL}, n AS (SELECT user_id, count(*) AS n FROM p GROUP BY 1),
s AS (
  SELECT a.user_id AS user_a, b.user_id AS user_b, count(*) AS shared
  FROM p a JOIN p b ON a.interest = b.interest AND a.user_id <> b.user_id GROUP BY 1, 2
), sim AS (
  SELECT s.user_a, s.user_b, s.shared, s.shared / sqrt(na.n * nb.n) AS similarity
  FROM s JOIN n na ON na.user_id = s.user_a JOIN n nb ON nb.user_id = s.user_b
)"""

USER_SIMILARITY_SQL = f"WITH {_USER_SIM_SQL} SELECT * FROM sim"


def similar_users(spark: SparkSession, folder: str) -> DataFrame:
    """For every user, all users with positive similarity, ranked best first."""
    sims = user_similarity_pairs(interest_pairs(spark, folder))
    best_first = Window.partitionBy("user_a").orderBy(F.col("similarity").desc(), "user_b")
    return sims.withColumn("rank", F.row_number().over(best_first).cast("bigint")).select("user_a", "rank", "user_b", "similarity")


SIMILAR_USERS_SQL = f"""
WITH {_USER_SIM_SQL}
SELECT user_a, row_number() OVER (PARTITION BY user_a ORDER BY similarity DESC, user_b) AS rank, user_b, similarity
FROM sim
"""


def item_similarity_pairs(pairs: DataFrame) -> DataFrame:
    """Cosine similarity of every two interests held by a common user."""
    sims = cosine_pairs(pairs, "user_id", "interest")
    return sims.select(F.col("a").alias("item_a"), F.col("b").alias("item_b"), "shared", "similarity")


def item_similarity(spark: SparkSession, folder: str) -> DataFrame:
    """``(item_a, item_b, shared, similarity)`` for every ordered pair held together."""
    return item_similarity_pairs(interest_pairs(spark, folder))


_ITEM_SIM_SQL = f"""
{_PAIRS_SQL}, n AS (SELECT interest, count(*) AS n FROM p GROUP BY 1),
s AS (
  SELECT a.interest AS item_a, b.interest AS item_b, count(*) AS shared
  FROM p a JOIN p b ON a.user_id = b.user_id AND a.interest <> b.interest GROUP BY 1, 2
), sim AS (
  SELECT s.item_a, s.item_b, s.shared, s.shared / sqrt(na.n * nb.n) AS similarity
  FROM s JOIN n na ON na.interest = s.item_a JOIN n nb ON nb.interest = s.item_b
)"""

ITEM_SIMILARITY_SQL = f"WITH {_ITEM_SIM_SQL} SELECT * FROM sim"


def similar_items(spark: SparkSession, folder: str) -> DataFrame:
    """For every interest, all interests with positive similarity, ranked best first."""
    sims = item_similarity_pairs(interest_pairs(spark, folder))
    best_first = Window.partitionBy("item_a").orderBy(F.col("similarity").desc(), "item_b")
    return sims.withColumn("rank", F.row_number().over(best_first).cast("bigint")).select("item_a", "rank", "item_b", "similarity")


SIMILAR_ITEMS_SQL = f"""
WITH {_ITEM_SIM_SQL}
SELECT item_a, row_number() OVER (PARTITION BY item_a ORDER BY similarity DESC, item_b) AS rank, item_b, similarity
FROM sim
"""


class SuggestionTables:
    """What suggestions are scored from, for distinct (``user_id``, ``interest``) pairs.

    ``names`` numbers the interests in code-point order, and ``held`` names the
    pairs by those numbers.  ``links`` has a row for every two interests with a
    common user: ``shared`` counts the users that hold both, ``by_item`` is their
    cosine similarity, and ``by_user`` the sum of 1 / sqrt(n_v) over those users v.  Summed over what a user u
    holds and divided by sqrt(n_u), the latter is the sum of the similarities of
    u to all holders of an interest, u included, without a pair of users.
    """

    def __init__(self, pairs: DataFrame) -> None:
        require_checkpoint_dir(pairs.sparkSession)
        self.names = vocabulary(pairs).checkpoint()
        self.n_items = self.names.count()
        numbered = join_small(pairs, self.names, "interest").select(F.col("user_id").alias("owner"), F.col("item_id").alias("item"))
        n_held = F.count("*").over(Window.partitionBy("owner"))
        self.held = numbered.withColumn("weight", 1 / F.sqrt(n_held.cast("double"))).checkpoint()
        # Both orders of two interests have the same sums, so one order is added up, and turned round afterwards.
        together = blocked_self_join(self.held, "owner", "item", carry=("weight",)).where("a < b").groupBy("a", "b")
        shared = together.agg(F.count("*").alias("shared"), F.sum("weight").alias("by_user"))
        own = self.held.groupBy("item").agg(F.count("*").alias("n_users"), F.sum("weight").alias("by_user")).cache()
        sizes = own.select("item", "n_users")
        with_a = join_small(shared, sizes.select(F.col("item").alias("a"), F.col("n_users").alias("n_a")), "a")
        with_b = join_small(with_a, sizes.select(F.col("item").alias("b"), F.col("n_users").alias("n_b")), "b")
        cosine = F.col("shared") / F.sqrt((F.col("n_a") * F.col("n_b")).cast("double"))
        orders = F.array(F.struct(F.col("a").alias("held"), F.col("b").alias("item")), F.struct(F.col("b").alias("held"), F.col("a").alias("item")))
        apart = with_b.select(F.explode(orders).alias("x"), "shared", "by_user", cosine.alias("by_item")).select("x.held", "x.item", "shared", "by_user", "by_item")
        self.links = apart.union(own.select("item", "item", F.lit(0), "by_user", F.lit(0.0))).checkpoint()

    def _scored(self, method: str) -> tuple[DataFrame, DataFrame]:
        """Holdings and links whose products sum to the scores of ``method`` (``user`` or ``item``)."""
        held = self.held if method == "user" else self.held.withColumn("weight", F.lit(1.0))
        return held, self.links.select("held", "item", F.col(f"by_{method}").alias("link")).where("link > 0")

    def best(self, method: str, k: int) -> DataFrame:
        """The k best interests of each user by ``method`` (``user`` or ``item``), see :func:`best_items`."""
        held, links = self._scored(method)
        if method == "item":
            shared = self.links.select("held", "item", F.col("shared").alias("link")).where("link > 0")
            best = best_items(held, shared, self.n_items, k, cosine=True)
        else:
            best = best_items(held, links, self.n_items, k, own=1.0)
        return best.withColumn("method", F.lit(method))

    def new(self, method: str) -> DataFrame:
        """(``user_id``, ``interest``, ``score``, ``rank``) for every interest that a user lacks and ``method`` suggests."""
        ranked = new_items(*self._scored(method), self.n_items)
        named = join_small(ranked, self.names.withColumnRenamed("item_id", "item"), "item")
        return named.select(F.col("owner").alias("user_id"), "interest", "score", "rank")

    def scores(self, method: str, wanted: DataFrame) -> DataFrame:
        """(``user_id``, ``score``) for one interest of each user that the user does not hold; none where it scores 0."""
        asked = join_small(wanted, self.names, "interest").select(F.col("user_id").alias("owner"), F.col("item_id").alias("item"))
        weight = F.col("weight") if method == "user" else F.lit(1.0)
        held = self.held.select("owner", F.col("item").alias("held"), weight.alias("weight"))
        met = asked.join(held, "owner").join(self.links, ["held", "item"])
        score = F.round(F.sum(F.col("weight") * F.col(f"by_{method}")), SCORE_DECIMALS)
        return met.groupBy(F.col("owner").alias("user_id")).agg(score.alias("score")).where("score > 0")


def user_based_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """Interests held by similar users, scored by summed user similarity and ranked."""
    return SuggestionTables(interest_pairs(spark, folder)).new("user")


USER_BASED_SUGGESTIONS_SQL = f"""
WITH {_USER_SIM_SQL}, sc AS (
  SELECT s.user_a AS user_id, p.interest, sum(s.similarity) AS score
  FROM sim s JOIN p ON p.user_id = s.user_b
  WHERE NOT EXISTS (SELECT 1 FROM p q WHERE q.user_id = s.user_a AND q.interest = p.interest)
  GROUP BY 1, 2
)
SELECT user_id, interest, score,
  row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, interest) AS rank
FROM sc WHERE score > 0
"""


def item_based_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """Interests most similar to those each user holds, scored by summed similarity and ranked."""
    return SuggestionTables(interest_pairs(spark, folder)).new("item")


ITEM_BASED_SUGGESTIONS_SQL = f"""
WITH {_ITEM_SIM_SQL}, sc AS (
  SELECT p.user_id, s.item_b AS interest, sum(s.similarity) AS score
  FROM p JOIN sim s ON s.item_a = p.interest
  WHERE NOT EXISTS (SELECT 1 FROM p q WHERE q.user_id = p.user_id AND q.interest = s.item_b)
  GROUP BY 1, 2
)
SELECT user_id, interest, score,
  row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, interest) AS rank
FROM sc WHERE score > 0
"""


def approx_popular_interests(spark: SparkSession, folder: str, k: int = 100, log_registers: int = 16) -> DataFrame:
    """The k interests with the most distinct users, by HyperLogLog sketches.

    No (user, interest) de-duplication shuffle: each task keeps one sketch per
    interest, and sketches merge.  A sketch of few users is a short list; with
    2**16 registers the typical error of a large count is 0.4%.
    """
    raw = read_table(spark, folder, "interests")
    users = F.hll_sketch_estimate(F.hll_sketch_agg("user_id", F.lit(log_registers)))
    est = raw.groupBy("interest").agg(users.alias("est_users"))
    top = est.orderBy(F.col("est_users").desc(), F.col("interest")).limit(k)
    # At most k rows reach this window.
    w = Window.orderBy(F.col("est_users").desc(), F.col("interest"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "interest", "est_users")


def minhash_signatures(pairs: DataFrame, item: str, member: str, num_hashes: int) -> DataFrame:
    """Per item: ``n`` members and the minimum of each of ``num_hashes`` keyed member hashes.

    Minima are partial aggregates, so a hot item is reduced inside every
    task before the shuffle and no member list is ever gathered.
    """
    mins = [F.min(F.xxhash64(F.lit(k), F.col(member))).alias(f"h{k}") for k in range(num_hashes)]
    sig = pairs.groupBy(item).agg(F.count(F.lit(1)).alias("n"), *mins)
    return sig.select(item, "n", F.array(*[F.col(f"h{k}") for k in range(num_hashes)]).alias("signature"))


def approx_similar_items(
    spark: SparkSession, folder: str, bands: int = 16, rows_per_band: int = 4, min_estimate: float = 0.0
) -> DataFrame:
    """Candidate neighbour interests by MinHash banding, with estimated Jaccard overlap of their users.

    Two interests become candidates when all hashes of at least one band
    agree; the estimate is the share of equal signature positions.  Work
    grows with the number of interests and their bucket collisions, not with
    the number of users of the hot interest.  Each interest's candidates are
    ranked by estimate, then by name.
    """
    pairs = interest_pairs(spark, folder)
    k = bands * rows_per_band
    sig = minhash_signatures(pairs, "interest", "user_id", k).persist()
    keys = F.array(
        *[
            F.struct(
                F.lit(b).alias("band"),
                F.xxhash64(*[F.col("signature")[b * rows_per_band + r] for r in range(rows_per_band)]).alias("bucket"),
            )
            for b in range(bands)
        ]
    )
    banded = sig.select("interest", F.explode(keys).alias("k")).select("interest", "k.band", "k.bucket")
    left = banded.withColumnRenamed("interest", "interest_a")
    right = banded.withColumnRenamed("interest", "interest_b")
    candidates = (
        left.join(right, ["band", "bucket"])
        .where(F.col("interest_a") != F.col("interest_b"))
        .select("interest_a", "interest_b")
        .distinct()
    )
    sa = sig.select(F.col("interest").alias("interest_a"), F.col("signature").alias("sa"))
    sb = sig.select(F.col("interest").alias("interest_b"), F.col("signature").alias("sb"))
    scored = candidates.join(sa, "interest_a").join(sb, "interest_b").select(
        "interest_a",
        "interest_b",
        (
            F.aggregate(F.zip_with("sa", "sb", lambda x, y: (x == y).cast("int")), F.lit(0), lambda acc, v: acc + v)
            / F.lit(float(k))
        ).alias("estimate"),
    ).where(F.col("estimate") > F.lit(min_estimate))
    w = Window.partitionBy("interest_a").orderBy(F.col("estimate").desc(), F.col("interest_b"))
    return scored.withColumn("rank", F.row_number().over(w)).select(
        F.col("interest_a").alias("interest"), "rank", F.col("interest_b").alias("neighbour"), "estimate"
    )
