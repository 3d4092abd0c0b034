"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import require_checkpoint_dir


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Smallest node reachable from each linked node, as (``node``, ``component``).

    Alternates two steps until nothing changes: every node hands the smallest
    node of its neighbourhood to its larger neighbours, then to its smaller
    ones.  Rounds grow with the logarithm of the graph's size.  Neighbourhoods
    are only reduced to their minimum, never gathered, so a node with very many
    links is no bottleneck.  Each round is cut off with a checkpoint in the
    shared folder.  Links with a null end, and links of a node to itself, are
    left out.
    """
    require_checkpoint_dir(links.sparkSession)
    edges = (
        links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
        .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("u") != F.col("v")))
        .distinct()
        .checkpoint()
    )
    state = _fingerprint(edges)
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        smallest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        larger = both.where("v > u").join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = larger.where("u != v").distinct()
        # From here on u > v, so the smallest of a node's neighbours is its new link.
        smallest = edges.groupBy("u").agg(F.min("v").alias("m"))
        lower = edges.join(smallest, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = lower.union(smallest.select("u", F.col("m").alias("v"))).distinct().checkpoint()
        now = _fingerprint(edges)
        if now == state:
            break
        state = now
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    )


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(u, v))"), F.expr("sum(cast(xxhash64(v, u) as decimal(38, 0)))")).first())
