"""Approximate nearest neighbours with a forest of hash prefixes.

Every tree gives a vector a long string of hash bits and keeps the strings in a
sorted array.  A query descends to the longest prefix it shares in each tree.
Then all trees ascend together, one bit at a time, until the prefixes hold
enough candidates, whose exact distances decide.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarry.llm.vectors import matrix, usable_vectors
from quarry.session import read_table, require_checkpoint_dir

TREES = 16
HASH_BITS = 30
NEIGHBOURS = 10
SHARD_ROWS = 10_000
QUERY_BLOCK = 10_000
# Candidates to find before the ascent stops, as a share of a shard's rows; one row counts once for each tree.
OPENED = 1.2


class HashForest:
    """Sorted hash strings of one shard of vectors."""

    def __init__(self, vectors: np.ndarray, trees: int = TREES, bits: int = HASH_BITS, seed: int = 5) -> None:
        self.centre = vectors.mean(axis=0)
        self.planes = np.random.default_rng(seed).standard_normal((vectors.shape[1], trees * bits))
        self.bits, self.trees = bits, trees
        hashes = self.hashes(vectors)
        self.order = np.argsort(hashes, axis=0, kind="stable")
        self.sorted = np.ascontiguousarray(np.take_along_axis(hashes, self.order, axis=0).T)

    def hashes(self, vectors: np.ndarray) -> np.ndarray:
        """One hash string (an integer, first bit highest) for each vector and tree."""
        sides = ((vectors - self.centre) @ self.planes > 0).reshape(len(vectors), self.trees, self.bits)
        return sides @ (1 << np.arange(self.bits, dtype=np.int64)[::-1])

    def ranges(self, queries: np.ndarray, wanted: float) -> tuple[np.ndarray, np.ndarray]:
        """For each tree and query, the range of sorted rows that share the final prefix."""
        own = self.hashes(queries)
        low = np.zeros((self.trees, len(queries)), dtype=np.int64)
        high = np.full_like(low, self.sorted.shape[1])
        open_queries = np.arange(len(queries))
        for length in range(self.bits, 0, -1):
            rest = (1 << (self.bits - length)) - 1
            prefix = own[open_queries] & ~np.int64(rest)
            start = np.stack([np.searchsorted(s, prefix[:, t]) for t, s in enumerate(self.sorted)])
            end = np.stack([np.searchsorted(s, prefix[:, t] | rest, side="right") for t, s in enumerate(self.sorted)])
            enough = (end - start).sum(axis=0) >= wanted
            low[:, open_queries[enough]], high[:, open_queries[enough]] = start[:, enough], end[:, enough]
            open_queries = open_queries[~enough]
            if not len(open_queries):
                break
        return low, high

    def candidates(self, queries: np.ndarray, wanted: float) -> Iterator[np.ndarray]:
        """Row numbers that each query opens, in order and without repeats."""
        low, high = self.ranges(queries, wanted)
        for q in range(len(queries)):
            opened = np.zeros(self.sorted.shape[1], dtype=bool)
            for t in range(self.trees):
                opened[self.order[low[t, q] : high[t, q], t]] = True
            yield np.flatnonzero(opened)


def shard_search(shared, neighbours: int, opened: float) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Searches one shard for a block of queries: a broadcast pair of their ids and vectors."""

    def search(shard: pd.DataFrame) -> pd.DataFrame:
        query_ids, points = shared.value
        shard = shard.drop_duplicates("id").sort_values("id", ignore_index=True)
        ids, vectors = shard["id"].to_numpy(), matrix(shard["vector"])
        parts = []
        for query_id, point, rows_ in zip(query_ids, points, HashForest(vectors).candidates(points, opened * len(ids))):
            rows_ = rows_[ids[rows_] != query_id]
            distance = np.sqrt(((vectors[rows_] - point) ** 2).sum(axis=1))
            best = np.lexsort((ids[rows_], distance))[:neighbours]
            parts.append(pd.DataFrame({"query_id": query_id, "id": ids[rows_[best]], "score": distance[best]}))
        return pd.concat(parts)

    return search


def nearest_neighbours(
    rows: DataFrame,
    is_query: Column,
    neighbours: int = NEIGHBOURS,
    opened: float = OPENED,
    shard_rows: int = SHARD_ROWS,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """The nearest rows found for every query, by Euclidean distance.

    ``is_query`` selects the queries among the rows by their id column; every
    other row is a candidate.  Returns ``query_id``, ``rank`` from 1, the id
    column and ``score`` (the distance); equal distances rank by id.  Rows are
    dealt to shards of about ``shard_rows`` by a hash of their id, so groups of
    copies spread out, and each shard has its forest.  Queries come in blocks of
    bounded size, which every shard searches.  Vectors that cannot be compared
    (see ``usable_vectors``) take no part; without candidates a query gives no row.
    Rows that repeat an id are taken to be copies and count once.
    """
    spark = rows.sparkSession
    require_checkpoint_dir(spark)
    usable = usable_vectors(rows, id_column, vector_column)
    key_type = rows.schema[id_column].dataType.simpleString()
    queries = usable.join(rows.where(is_query).select(F.col(id_column).alias("id")).distinct(), "id", "left_semi").checkpoint()
    shards = max(1, -(-usable.count() // shard_rows))
    blocks = max(1, -(-queries.count() // QUERY_BLOCK))
    dealt = usable.withColumn("shard", F.pmod(F.xxhash64("id", F.lit(3)), F.lit(shards)))
    schema = f"query_id {key_type}, id {key_type}, score double"
    found = spark.createDataFrame([], schema)
    for block in range(blocks):
        asked = queries.where(F.pmod(F.xxhash64("id", F.lit(7)), F.lit(blocks)) == block).toPandas().drop_duplicates("id")
        if asked.empty:
            continue
        shared = spark.sparkContext.broadcast((asked["id"].to_numpy(), matrix(asked["vector"])))
        found = found.union(dealt.groupBy("shard").applyInPandas(shard_search(shared, neighbours, opened), schema))
    order = Window.partitionBy("query_id").orderBy("score", "id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= neighbours)
    return ranked.select("query_id", "rank", F.col("id").alias(id_column), "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 nearest embeddings of every hundredth embedding."""
    return nearest_neighbours(read_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)
