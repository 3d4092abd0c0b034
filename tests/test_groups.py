"""Connected groups of a long chain, a ring and single nodes."""

from __future__ import annotations

from quarry.operators.groups import connected_groups


def test_chains_rings_and_single_nodes(spark):
    chain = [(i, i + 1) for i in range(1, 40)]
    ring = [(100, 103), (103, 101), (101, 102), (102, 100)]
    links = spark.createDataFrame([pair for a, b in chain + ring for pair in ((a, b), (b, a))], "a int, b int")
    nodes = spark.createDataFrame([(n,) for n in [*range(1, 41), *range(100, 104), 7_000]], "node int")
    roots = {r["node"]: r["root"] for r in connected_groups(nodes, links).collect()}
    assert roots == {**{n: 1 for n in range(1, 41)}, **{n: 100 for n in range(100, 104)}, 7_000: 7_000}
