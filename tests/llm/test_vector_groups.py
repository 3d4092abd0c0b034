"""Search for near vectors in the pruned graph."""

from __future__ import annotations

import numpy as np

from quarry.llm import vector_groups


def test_each_round_of_the_search_takes_only_queries_that_are_not_done(monkeypatch):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(300, 16))
    vectors[:40] = vectors[0] + 0.05 * rng.normal(size=(40, 16))
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    graph, medoids = vector_groups.build_graph(vectors)
    sizes, partition = [], np.partition
    monkeypatch.setattr(np, "partition", lambda a, *args, **options: sizes.append(len(a)) or partition(a, *args, **options))
    found = vector_groups.range_search(vectors, graph, medoids, vectors, np.arange(300), 0.9, 16)
    assert sizes[0] == 300 and sizes[-1] < 100
    met = found > -2
    assert np.allclose(found[met], (vectors @ vectors.T)[met])
    assert (found[:40, :40] >= 0.9).all() and not met.all()


def test_a_search_without_vectors_in_range_ends():
    vectors = np.eye(5)
    graph, medoids = vector_groups.build_graph(vectors)
    found = vector_groups.range_search(vectors, graph, medoids, -vectors, np.full(5, -1), 0.9, 2)
    assert found.shape == (5, 5) and found.max() <= 0
