"""Page rank of a weighted link table, to a proven error bound.

The scores solve x = (1 - d) / n + d (D / n + Px), where P deals each node's score
over its links and D is the score of nodes without links.  Links stay in cached
blocks on the executors; each pass sends the scores out and adds up one array.
"""

from __future__ import annotations

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame


def rank_nodes(links: DataFrame, n_nodes: int, damping: float = 0.85, tolerance: float = 1e-6) -> np.ndarray:
    """The score of each node from 0 to ``n_nodes`` - 1, within ``tolerance`` of the exact one, relatively.

    ``links`` has distinct (``source``, ``target``) with ``share``, the part of
    the source's links that goes there; shares of a source add up to 1.

    One pass shrinks the distance to the solution to ``damping`` of what it was,
    so that distance is at most damping / (1 - damping) times the last change.
    No score is below (1 - damping) / n, which turns it into a relative bound.
    """
    if not n_nodes:
        return np.zeros(0)

    def block(rows):
        values = [(r["source"], r["target"], r["share"]) for r in rows]
        if values:
            source, target, share = zip(*values)
            yield np.array(source), np.array(target), np.array(share, dtype=np.float64)

    blocks = links.select("source", "target", "share").rdd.mapPartitions(block).persist(StorageLevel.MEMORY_AND_DISK)
    nothing = np.zeros(n_nodes)
    has_links = blocks.map(lambda b: np.bincount(b[0], weights=b[2], minlength=n_nodes)).treeAggregate(nothing, np.add, np.add) > 0
    least = (1 - damping) / n_nodes
    scores, change = np.full(n_nodes, 1 / n_nodes), np.inf
    while change * damping / (1 - damping) > tolerance * least:
        # Below this, rounding alone moves the scores.
        if change < 1e-15:
            break
        received = blocks.map(lambda b, x=scores: np.bincount(b[1], weights=x[b[0]] * b[2], minlength=n_nodes)).treeAggregate(nothing, np.add, np.add)
        new = least + damping * (scores[~has_links].sum() / n_nodes + received)
        change, scores = np.abs(new - scores).sum(), new
    blocks.unpersist()
    return scores
