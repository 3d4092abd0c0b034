"""Groups of nodes that are connected by links, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import require_checkpoint_dir


def connected_groups(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """(``node``, ``root``) for every node; ``root`` is the smallest node of its group.

    ``links`` has each link both ways, as (``a``, ``b``).  In each round a node
    takes the smallest root among itself and its neighbours, and then that root's
    own root, so long chains shorten by more than one step.  Every round is
    checkpointed.
    """
    require_checkpoint_dir(nodes.sparkSession)
    roots = nodes.select("node", F.col("node").alias("root")).checkpoint()
    while True:
        near = links.join(roots, F.col("b") == F.col("node")).groupBy("a").agg(F.min("root").alias("near"))
        lowered = roots.join(near, F.col("node") == F.col("a"), "left").select("node", F.col("root").alias("old"), F.least("root", "near").alias("root"))
        above = lowered.select(F.col("node").alias("at"), F.col("root").alias("above"))
        moved = lowered.join(above, F.col("root") == F.col("at")).select("node", "old", F.least("root", "above").alias("root")).checkpoint()
        roots = moved.drop("old")
        if moved.where("root != old").isEmpty():
            return roots
