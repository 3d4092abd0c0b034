"""Merkle manifest of a table: one root digest, and a proof for every row.

Rows are the leaves of one tree for each value of a column, and the roots of
those trees are the leaves of a last one.  Leaves stand in order, and blocks of
1,024 are built apart: each block's builder appends a node to its log as soon as
the node is complete, which is postorder.  The roots of the blocks are leaves of
the next tier of blocks, and so on.  Where a node stands in a log follows from
its height and its last leaf alone, so a proof reads its siblings by position.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.ranking import even_buckets, number_rows
from quarry.session import read_table, require_checkpoint_dir

BLOCK_HEIGHT = 10
DIGEST_BYTES = 32
DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
# How a proof names a step: the sibling stands left or right, or the node has none.
LEFT, RIGHT, ALONE = "<", ">", "-"


def join_digests(*digests: str) -> str:
    """Digest of a node from those of its children, all as hexadecimal text."""
    return sha256("".join(digests).encode()).hexdigest()


def append_log(leaves: list[str]) -> list[str]:
    """All nodes of a block in the order in which they are complete.

    A parent has two children, or one at the right edge.  A block that is not
    full is the last or only one of its tier; both kinds end at a single node.
    """
    height = tree_height(len(leaves))
    log: list[str] = []
    waiting = [""] * (height + 1)
    for i, node in enumerate(leaves):
        log.append(node)
        level = 0
        while level < height and (i >> level & 1 or i == len(leaves) - 1):
            node = join_digests(waiting[level], node) if i >> level & 1 else join_digests(node)
            log.append(node)
            level += 1
        waiting[level] = node
    return log


def tree_height(n_leaves: int) -> int:
    """Levels above the leaves until one node remains."""
    return (n_leaves - 1).bit_length()


def log_position(level: int, last_leaf: int) -> int:
    """Place in the log of the node at ``level`` whose last leaf is ``last_leaf``.

    The subtrees complete before that leaf have 2 * last_leaf - (one bits of
    last_leaf) nodes in all; of those that it completes, lower ones come first.
    """
    return 2 * last_leaf - last_leaf.bit_count() + level


def sibling_steps(log: str, n_leaves: int, height: int) -> Iterator[list[str]]:
    """For each leaf, the steps of its proof up to the top of its block; ``log`` is one long text."""
    width = 2 * DIGEST_BYTES
    for i in range(n_leaves):
        steps = []
        for level in range(height):
            sibling = (i >> level) ^ 1
            if sibling << level >= n_leaves:
                steps.append(ALONE)
                continue
            at = width * log_position(level, min((sibling + 1) << level, n_leaves) - 1)
            steps.append((RIGHT if sibling & 1 else LEFT) + log[at : at + width])
        yield steps


def block_log(block: int, leaves: list[str]) -> bytes:
    """The log of one block.  Any but a tree's only block reaches full height, its top node standing alone."""
    log = append_log(leaves)
    for _ in range(BLOCK_HEIGHT - tree_height(len(leaves)) if block else 0):
        log.append(join_digests(log[-1]))
    return bytes.fromhex("".join(log))


def top_digest() -> Column:
    """The last node of a log, which is the top of its block."""
    return F.substring("log", -DIGEST_BYTES, DIGEST_BYTES)


def build_tiers(leaves: DataFrame) -> list[DataFrame]:
    """The logs of all blocks, tier by tier, for leaves (``tree``, ``place``, ``digest``, ``item``).

    Each row is a block: (``tree``, ``block``, ``items``, ``log``).  ``item`` may
    be anything that goes with a leaf.  Every tier is checkpointed; the last one
    has a single block for each tree.
    """
    tiers: list[DataFrame] = []
    while True:
        members = F.sort_array(F.collect_list(F.struct("place", "digest", "item")))
        blocks = leaves.groupBy("tree", F.shiftright("place", BLOCK_HEIGHT).alias("block")).agg(members.alias("leaves"))
        rows = blocks.select("tree", "block", F.col("leaves.item").alias("items"), F.col("leaves.digest").alias("digests"))
        names = ["tree", "block", "items", "log"]

        def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                blocks = zip(batch.column("block").to_pylist(), batch.column("digests").to_pylist())
                logs = pa.array([block_log(block, [d.hex() for d in digests]) for block, digests in blocks], pa.binary())
                yield pa.RecordBatch.from_arrays([*batch.columns[:3], logs], names)

        tier = rows.mapInArrow(build, rows.withColumnRenamed("digests", "log").withColumn("log", F.lit(b"")).schema).checkpoint()
        tiers.append(tier)
        if tier.where("block > 0").isEmpty():
            return tiers
        leaves = tier.select("tree", F.col("block").alias("place"), top_digest().alias("digest"), F.lit(0).alias("item"))


def prove_leaves(tiers: list[DataFrame], roots: DataFrame) -> DataFrame:
    """(``tree``, ``place``, ``item``, ``digest``, ``proof``, ``about``) for every leaf of the lowest tier.

    ``roots`` has one row for each ``tree``: ``above``, the steps that lead on
    from its root, and ``about``, anything that each of its leaves should carry.
    """
    blocks = tiers[-1].join(roots, "tree")
    for tier in reversed(tiers[:-1]):
        parents = _prove_in_blocks(blocks)
        blocks = tier.join(parents.select("tree", F.col("place").alias("block"), F.col("proof").alias("above"), "about"), ["tree", "block"])
    return _prove_in_blocks(blocks)


def _prove_in_blocks(blocks: DataFrame) -> DataFrame:
    """One row for each leaf of the blocks; its siblings are read from the block's log by their positions."""
    rows = blocks.select("tree", "above", "about", "block", "items", "log")
    names = ["tree", "above", "about", "place", "item", "digest", "steps"]
    item = rows.schema["items"].dataType.elementType.simpleString()
    about = rows.schema["about"].dataType.simpleString()
    schema = f"tree string, above array<string>, about {about}, place bigint, item {item}, digest binary, steps array<string>"

    def prove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (batch.slice(i, 1) for batch in batches for i in range(batch.num_rows)):
            block, log, items = row.column("block")[0].as_py(), row.column("log")[0].as_py(), row.column("items").flatten()
            n = len(items)
            steps = pa.array(sibling_steps(log.hex(), n, BLOCK_HEIGHT if block else tree_height(n)), pa.list_(pa.string()))
            starts = [DIGEST_BYTES * log_position(0, leaf) for leaf in range(n)]
            digests = pa.array([log[at : at + DIGEST_BYTES] for at in starts], pa.binary())
            places = pa.array([(block << BLOCK_HEIGHT) + leaf for leaf in range(n)], pa.int64())
            shared = [column.take(pa.array([0] * n)) for column in row.columns[:3]]
            yield pa.RecordBatch.from_arrays([*shared, places, items, digests, steps], names)

    return rows.mapInArrow(prove, schema).select("tree", "place", "item", "digest", F.concat("steps", "above").alias("proof"), "about")


def record_digest(*values: Column) -> Column:
    """Digest of a row: each value as its length in bytes, a colon and its text; null as a dash."""
    texts = [v.cast("string") for v in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def fold_proof(leaf: Column, proof: Column) -> Column:
    """The root that a leaf digest leads to by the steps of a proof."""

    def step(node: Column, sibling: Column) -> Column:
        digest = F.substring(sibling, 2, 2 * DIGEST_BYTES)
        return F.sha2(F.when(sibling.startswith(LEFT), F.concat(digest, node)).otherwise(F.concat(node, digest)), 256)

    return F.aggregate(proof, leaf, step)


def proof_digest(proof: Column) -> Column:
    """Digest of all sibling digests of a proof in a row."""
    return F.sha2(F.array_join(F.transform(proof, lambda s: F.substring(s, 2, 2 * DIGEST_BYTES)), ""), 256)


def build_manifest(
    rows: DataFrame, leaf: Column, id_column: str = "doc_id", tree_column: str = "lang", carried: dict[str, Column] | None = None
) -> DataFrame:
    """(id, ``leaf``, ``subroot``, ``root``, ``proof``, and the ``carried`` values) for every row.

    ``leaf`` is the digest of a row.  Leaves stand in order of the id, a number;
    rows that repeat an id are ordered by digest, and each has a leaf of its own.
    There is one tree for each value of ``tree_column``, null being the first.
    An empty table has no root and gives no rows.
    """
    require_checkpoint_dir(rows.sparkSession)
    tree = F.coalesce(F.concat(F.lit("="), F.col(tree_column).cast("string")), F.lit(""))
    extras = carried or {}
    item = F.struct(F.col(id_column).alias("id"), *[value.alias(f"carried_{name}") for name, value in extras.items()])
    leaves = rows.select(tree.alias("tree"), item.alias("item"), F.unhex(leaf).alias("digest"))
    number = F.col("item.id")
    placed = number_rows(leaves, [number, "digest"], ["tree"], bucket=even_buckets(leaves, number), out="place", start=0)
    tiers = build_tiers(placed)

    subroots = tiers[-1].select(F.col("tree").alias("item"), top_digest().alias("digest"))
    ordered = number_rows(subroots, ["item"], bucket=F.substring("item", 1, 3), out="place", start=0)
    top = build_tiers(ordered.withColumn("tree", F.lit("")))
    root = top[-1].select("tree", F.array().cast("array<string>").alias("above"), F.lower(F.hex(top_digest())).alias("about"))
    about = F.struct(F.lower(F.hex("digest")).alias("subroot"), F.col("about").alias("root"))
    trees = prove_leaves(top, root).select(F.col("item").alias("tree"), F.col("proof").alias("above"), about.alias("about"))
    return prove_leaves(tiers, trees).select(
        F.col("item.id").alias(id_column),
        F.lower(F.hex("digest")).alias("leaf"),
        "about.subroot",
        "about.root",
        "proof",
        *[F.col(f"item.carried_{name}").alias(name) for name in extras],
    )


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Leaf, roots and proof of every document, and whether a later copy of the table still proves right.

    In the copy, the stored length of one document in seven is one too high, so
    exactly those of them that have a length must fail.
    """
    documents = read_table(spark, folder, "documents")
    values = {name: F.col(name) for name in DOCUMENT_FIELDS}
    changed = values | {"n_chars": F.col("n_chars") + 1}
    is_changed = F.crc32(F.col("doc_id").cast("string")) % 7 == 0
    copied = F.when(is_changed, F.unhex(record_digest(*changed.values())))
    rows = build_manifest(documents, record_digest(*values.values()), carried={"copied": copied})
    seen = F.coalesce(F.lower(F.hex("copied")), F.col("leaf"))
    folded = rows.select(
        "doc_id", "leaf", "subroot", "root", proof_digest(F.col("proof")).alias("proof_sha256"), fold_proof(seen, F.col("proof")).alias("folded_root")
    )
    return folded.withColumn("verified", F.col("folded_root") == F.col("root"))
