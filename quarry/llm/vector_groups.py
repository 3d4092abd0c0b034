"""Near-duplicate embeddings by search in a robust-pruned graph.

Vectors go to the shards of several nearby centres, so that near copies meet.
How many is set by made pairs at the linking angle: nearly all must share a centre.
Each shard links its vectors into a flat graph: pruned neighbour lists, built on
overlapping parts and united.  Every vector searches the graph from the parts'
medoids and from itself.  The search widens while it finds vectors in range, and
an audit against exact results repeats it with a wider beam where it falls short.

Centres lie apart from each other.  All vectors within half the linking angle of
one centre are near copies of each other; such a ball is counted as a whole, so
a group of copies costs no more than its size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import keyed_uniform
from quarry.llm.components import connected_components
from quarry.llm.vectors import matrix, usable_vectors
from quarry.session import read_table, require_checkpoint_dir

MIN_COSINE = 0.9
SHARD_ROWS = 400
MAX_CENTRES = 4_096
SAMPLE_ROWS = 8_000
PARTS = 2
DEGREE = 12
ALPHA = 1.2
BEAM = 16
# The vectors of so many pairs fit a core's cache.
PAIRS_AT_ONCE = 1_000
MIN_RECALL = 0.98
MIN_SHARED = 0.99


def choose_centres(sample: np.ndarray, wanted: int, apart: float, near: float) -> np.ndarray:
    """Up to ``wanted`` vectors of the sample with cosines below ``apart`` to each other.

    Those with the most of the sample near them come first, so that every large
    group of near copies has a centre.
    """
    crowd = np.array([(sample @ v >= near).sum() for v in sample])
    sample = sample[np.argsort(-crowd, kind="stable")]
    open_rows, chosen = np.ones(len(sample), dtype=bool), []
    while len(chosen) < wanted and open_rows.any():
        chosen.append(int(open_rows.argmax()))
        open_rows &= sample @ sample[chosen[-1]] < apart
    return sample[chosen]


def shards_needed(points: np.ndarray, centres: np.ndarray, min_cosine: float) -> int:
    """To how many nearest centres each vector must go for nearly all linked pairs to share one.

    Measured on made pairs: each point and a copy of it, turned by the largest
    linked angle towards another point.  The more centres there are, the more
    of them a pair needs.
    """
    others = np.roll(points, 1, axis=0)
    others = others - (others * points).sum(axis=1)[:, None] * points
    length = np.linalg.norm(others, axis=1)
    points, others = points[length > 1e-6], others[length > 1e-6] / length[length > 1e-6][:, None]
    needed = []
    for i in range(0, len(points), 500):
        turned = min_cosine * points[i : i + 500] + math.sqrt(1 - min_cosine**2) * others[i : i + 500]
        ranks = [np.argsort(np.argsort(-(side @ centres.T), axis=1), axis=1) for side in (points[i : i + 500], turned)]
        needed.extend(np.maximum(*ranks).min(axis=1) + 1)
    return max(2, int(np.quantile(needed, MIN_SHARED, method="higher"))) if needed else 2


def pruned_neighbours(vectors: np.ndarray, degree: int = DEGREE, alpha: float = ALPHA) -> np.ndarray:
    """Robust pruning within one part: a neighbour is taken unless one taken before is much nearer to it.

    Returns row numbers, padded with -1.
    """
    distance = 1 - vectors @ vectors.T
    n, rows = len(vectors), np.arange(len(vectors))
    reach, left = alpha * distance, distance.copy()
    left[rows, rows] = np.inf
    lists = np.full((n, degree), -1)
    for k in range(min(degree, n - 1)):
        nearest = left.argmin(axis=1)
        lists[:, k] = np.where(left[rows, nearest] < np.inf, nearest, -1)
        left[reach[nearest] <= distance] = np.inf
        left[rows, nearest] = np.inf
    return lists


def build_graph(vectors: np.ndarray, part_rows: int = 128) -> tuple[np.ndarray, np.ndarray]:
    """Neighbour lists (padded with -1) united over overlapping parts, and the parts' medoids."""
    n = len(vectors)
    heads = vectors[np.linspace(0, n - 1, max(1, n // part_rows)).astype(int)]
    near = np.argsort(-(vectors @ heads.T), axis=1)[:, :PARTS]
    linked, medoids = np.zeros((n, n), dtype=bool), []
    for part in range(len(heads)):
        rows = np.flatnonzero((near == part).any(axis=1))
        if len(rows):
            medoids.append(rows[(vectors[rows] @ vectors[rows].mean(axis=0)).argmax()])
            lists = pruned_neighbours(vectors[rows])
            source, column = np.nonzero(lists >= 0)
            linked[rows[source], rows[lists[source, column]]] = True
    linked |= linked.T
    degrees = linked.sum(axis=1)
    lists = np.full((n, max(1, degrees.max(initial=0))), -1)
    source, target = np.nonzero(linked)
    lists[source, np.arange(len(source)) - np.repeat(np.cumsum(degrees) - degrees, degrees)] = target
    return lists, np.unique(medoids)


def range_search(
    vectors: np.ndarray, graph: np.ndarray, medoids: np.ndarray, queries: np.ndarray, own: np.ndarray, min_cosine: float, beam: int
) -> np.ndarray:
    """Cosines of each query to the vectors that its search meets, -2 for others.

    A query looks at the neighbours of its ``beam`` best vectors, and of every
    vector in range, until none is left.  ``own`` is its row in the graph, or -1.
    """
    n, rows = len(vectors), np.arange(len(queries))
    cosines, waiting = np.full((len(queries), n), -2.0), np.zeros((len(queries), n), dtype=bool)
    cosines[:, medoids] = queries @ vectors[medoids].T
    waiting[:, medoids] = True
    inside = own >= 0
    cosines[rows[inside], own[inside]] = 1.0
    waiting[rows[inside], own[inside]] = True
    # Short lists are filled up with the vector itself, which its search has met already.
    neighbours = np.where(graph >= 0, graph, np.arange(n)[:, None])
    while len(rows):
        # A query that has nothing to look at is done, so each round only takes those that are left.
        met = cosines[rows]
        best = np.partition(met, max(0, n - beam), axis=1)[:, max(0, n - beam)]
        at, node = np.nonzero(waiting[rows] & (met >= np.minimum(best, min_cosine)[:, None]))
        query = rows[at]
        waiting[query, node] = False
        rows = rows[np.bincount(at, minlength=len(rows)) > 0]
        seen = np.zeros_like(waiting)
        for i in range(0, len(node), PAIRS_AT_ONCE):
            seen[query[i : i + PAIRS_AT_ONCE, None], neighbours[node[i : i + PAIRS_AT_ONCE]]] = True
        new = np.flatnonzero(seen & (cosines == -2))
        for i in range(0, len(new), PAIRS_AT_ONCE):
            q, v = np.divmod(new[i : i + PAIRS_AT_ONCE], n)
            cosines[q, v] = np.einsum("ij,ij->i", queries[q], vectors[v])
            waiting[q, v] = True
    return cosines


def audited_links(vectors: np.ndarray, queries: np.ndarray, own: np.ndarray, min_cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Linked (query, vector) rows, itself excluded.

    Some of all queries, and of those with links, are compared with every
    vector; the beam widens until the search finds nearly all links of the
    average query, however few it has.
    """
    graph, medoids = build_graph(vectors)
    beam = BEAM
    while True:
        found = range_search(vectors, graph, medoids, queries, own, min_cosine, min(beam, len(vectors))) >= min_cosine
        linked = np.flatnonzero(found.sum(axis=1) > (own >= 0))
        sample = np.unique([i for rows in (np.arange(len(queries)), linked) if len(rows) for i in rows[:: max(1, len(rows) // 24)]])
        exact = queries[sample] @ vectors.T >= min_cosine
        exact[np.flatnonzero(own[sample] >= 0), own[sample][own[sample] >= 0]] = False
        links = exact.sum(axis=1)
        shares = (found[sample] & exact).sum(axis=1)[links > 0] / links[links > 0]
        if beam >= len(vectors) or not len(shares) or shares.mean() >= MIN_RECALL:
            break
        beam *= 4
    inside = own >= 0
    found[np.flatnonzero(inside), own[inside]] = False
    return np.nonzero(found)


def smallest_in_group(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest row reachable from each of ``n`` rows over the links ``a``-``b``."""
    label = np.arange(n)
    while True:
        before = label.copy()
        low = np.minimum(label[a], label[b])
        np.minimum.at(label, a, low)
        np.minimum.at(label, b, low)
        label = label[label]
        if (label == before).all():
            return label


def near_vector_groups(
    rows: DataFrame, min_cosine: float = MIN_COSINE, shard_rows: int = SHARD_ROWS, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """Link vectors with a cosine of at least ``min_cosine`` and group them.

    Returns the id column, ``n_links`` (other vectors linked directly),
    ``component_id`` (smallest id reachable) and ``kept`` (whether that is the
    row's own).  Equal vectors are compared once and counted as often as they
    occur.  Vectors that cannot be compared (see ``usable_vectors``) link with
    nothing and are kept.  Repeated rows count as vectors of their own.
    """
    spark = rows.sparkSession
    require_checkpoint_dir(spark)
    key_type = rows.schema[id_column].dataType.simpleString()
    usable = usable_vectors(rows, id_column, vector_column)
    distinct = usable.groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("copies")).checkpoint()
    n = distinct.count()
    half = math.acos(min_cosine) / 2
    in_ball, near_ball = math.cos(half), math.cos(3 * half)

    sampled = distinct.where(keyed_uniform(17, F.col("id")) < SAMPLE_ROWS / max(1, n)).select("id", "vector").toPandas()
    if sampled.empty:
        sampled = distinct.limit(1).select("id", "vector").toPandas()
    if sampled.empty:
        alone = rows.select(F.col(id_column))
        return alone.select(id_column, F.lit(0).cast("bigint").alias("n_links"), F.col(id_column).alias("component_id"), F.lit(True).alias("kept"))
    points = matrix(sampled.sort_values("id")["vector"])
    points /= np.linalg.norm(points, axis=1)[:, None]
    centres = choose_centres(points, min(MAX_CENTRES, -(-n // shard_rows)), math.cos(2 * half + 1e-6), in_ball)
    overlap = shards_needed(points[(points @ centres.T).max(axis=1) < in_ball], centres, min_cosine)

    def assign(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if frame.empty:
                continue
            vectors = matrix(frame["vector"])
            vectors /= np.linalg.norm(vectors, axis=1)[:, None]
            cosines = vectors @ centres.T
            ball = np.where(cosines.max(axis=1) >= in_ball, cosines.argmax(axis=1), -1)
            ring = cosines >= near_ball
            plain = np.zeros_like(ring)
            np.put_along_axis(plain, np.argsort(-cosines, axis=1)[:, :overlap], True, axis=1)
            plain[ball >= 0] = False
            member = np.arange(len(centres)) == ball[:, None]
            shards = [np.flatnonzero(s).tolist() for s in ring | plain | member]
            rings = [np.flatnonzero(r).tolist() for r in ring & ~member]
            plains = [np.flatnonzero(p).tolist() for p in (plain | ring) & (ball < 0)[:, None]]
            yield pd.DataFrame(
                {
                    "id": frame["id"],
                    "copies": frame["copies"],
                    "unit": [v.tobytes() for v in vectors],
                    "ball": ball,
                    "shards": shards,
                    "rings": rings,
                    "plains": plains,
                }
            )

    placed = distinct.mapInPandas(
        assign,
        f"id {key_type}, copies bigint, unit binary, ball int, shards array<int>, rings array<int>, plains array<int>",
    ).checkpoint()

    # Sizes decide how many blocks a shard is cut into; there are at most as many as centres.
    plain_sizes = {r["shard"]: r["count"] for r in placed.select(F.explode("plains").alias("shard")).groupBy("shard").count().collect()}
    ring_sizes = {r["shard"]: r["count"] for r in placed.select(F.explode("rings").alias("shard")).groupBy("shard").count().collect()}
    balls = placed.where("ball >= 0").groupBy("ball").agg(F.min("id").alias("first"), F.sum("copies").alias("all"), F.count("*").alias("n"))
    ball_sizes = {r["ball"]: r["n"] for r in balls.collect()}
    plain_blocks = {s: -(-k // (2 * shard_rows)) for s, k in plain_sizes.items()}
    ball_blocks = {s: -(-ball_sizes[s] // (2 * shard_rows)) for s in ring_sizes if s in ball_sizes}
    ring_blocks = {s: -(-k // (2 * shard_rows)) for s, k in ring_sizes.items()}

    def deal(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Rows for every block pair to compare: as part of the graph, as a query, or as both."""
        for frame in frames:
            out = []
            for row in frame.itertuples(index=False):
                common = (row.id, row.copies, row.unit, row.ball, row.shards)
                spread = hash((row.id, 29)) & 0x7FFFFFFF
                for shard in row.plains:
                    blocks = plain_blocks[shard]
                    home = spread % blocks
                    for other in range(blocks):
                        if other == home:
                            out.append((f"{shard}:{home}:{home}", shard, True, True, *common))
                        else:
                            out.append((f"{shard}:{home}:{other}", shard, True, False, *common))
                            out.append((f"{shard}:{other}:{home}", shard, False, True, *common))
                for shard in row.rings:
                    if shard in ball_blocks:
                        home = spread % ring_blocks[shard]
                        out.extend((f"{shard}:ball:{b}:{home}", shard, False, True, *common) for b in range(ball_blocks[shard]))
                if row.ball in ball_blocks:
                    home = spread % ball_blocks[row.ball]
                    out.extend((f"{row.ball}:ball:{home}:{r}", row.ball, True, False, *common) for r in range(ring_blocks[row.ball]))
            if out:
                yield pd.DataFrame(out, columns=["pair", "shard", "base", "asks", "id", "copies", "unit", "ball", "shards"])

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("id", ignore_index=True)
        base, asks = np.flatnonzero(group["base"]), np.flatnonzero(group["asks"])
        nothing = pd.DataFrame({"id": group["id"][:0], "links": [], "joined": group["id"][:0]})
        if not len(base) or not len(asks):
            return nothing
        units = np.frombuffer(b"".join(group["unit"]), dtype=np.float64).reshape(len(group), -1)
        place = np.full(len(group), -1)
        place[base] = np.arange(len(base))
        a, b = audited_links(units[base], units[asks], place[asks], min_cosine)
        a, b = asks[a], base[b]
        # A pair that meets in several shards counts in the first; two of one ball are counted with the ball.
        width = max(map(len, group["shards"]))
        shards = np.array([[*s, *[-1] * (width - len(s))] for s in group["shards"]])
        both = (shards[a][:, :, None] == shards[b][:, None, :]) & (shards[a][:, :, None] >= 0)
        first = np.where(both.any(axis=2), shards[a], np.iinfo(np.int32).max).min(axis=1)
        ball = group["ball"].to_numpy()
        counted = (first == group["shard"][0]) & ((ball[a] != ball[b]) | (ball[a] < 0))
        a, b = a[counted], b[counted]
        copies = group["copies"].to_numpy()
        links = np.bincount(a, weights=copies[b], minlength=len(group))
        if ":ball:" in group["pair"][0]:
            links += np.bincount(b, weights=copies[a], minlength=len(group))
        joined = smallest_in_group(len(group), a, b)
        touched = np.flatnonzero((links > 0) | (joined != np.arange(len(group))))
        ids = group["id"].to_numpy()
        return pd.DataFrame({"id": ids[touched], "links": links[touched].astype(np.int64), "joined": ids[joined[touched]]})

    pairs = placed.mapInPandas(
        deal,
        f"pair string, shard int, base boolean, asks boolean, id {key_type}, copies bigint, unit binary, ball int, shards array<int>",
    )
    found = pairs.groupBy("pair").applyInPandas(compare, f"id {key_type}, links bigint, joined {key_type}").checkpoint()
    members = placed.where("ball >= 0").join(F.broadcast(balls), "ball").select("id", (F.col("all") - F.col("copies")).alias("links"), "first")
    all_links = found.union(members)
    groups = connected_components(all_links.select(F.col("id").alias("a"), F.col("joined").alias("b")))
    counts = all_links.groupBy("id").agg(F.sum("links").alias("links"))
    summary = (
        distinct.join(counts, "id", "left")
        .join(groups.withColumnRenamed("node", "id"), "id", "left")
        .select(
            "vector",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "id").alias("component_id"),
        )
    )
    result = rows.select(F.col(id_column).alias("id"), F.col(vector_column).cast("array<double>").alias("vector")).join(summary, "vector", "left")
    component = F.coalesce("component_id", "id")
    return result.select(
        F.col("id").alias(id_column),
        F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
        component.alias("component_id"),
        (component == F.col("id")).alias("kept"),
    )


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of all embeddings with a cosine of 0.9 or more."""
    return near_vector_groups(read_table(spark, folder, "embeddings"))
