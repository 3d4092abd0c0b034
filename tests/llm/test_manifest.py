"""The manifest against a tree that is built whole, level by level.  All rows are made up for the tests."""

from __future__ import annotations

import zlib
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from quarry.llm import manifest


def _digest(text):
    return sha256(text.encode()).hexdigest()


def _proofs(nodes):
    """The root, and for each node its siblings with their side, from the plain definition."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, i in zip(paths, at):
            if i ^ 1 < len(nodes):
                path.append((i % 2, nodes[i ^ 1]))
            else:
                path.append((0, ""))
        at = [i // 2 for i in at]
        nodes = [_digest("".join(nodes[i : i + 2])) for i in range(0, len(nodes), 2)]
    return nodes[0], paths


def _fold(node, path):
    for is_right, sibling in path:
        node = _digest(sibling + node if is_right else node + sibling)
    return node


def _expected(rows):
    """Every result column by document, for rows (doc_id, source, lang, n_chars, text) with different ids."""

    def leaf(row):
        return _digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))

    trees = {}
    for row in sorted(rows, key=lambda r: r[0]):
        trees.setdefault(row[2], []).append(row)
    names = sorted(trees, key=lambda n: b"" if n is None else b"=" + n.encode())
    built = {n: _proofs([leaf(r) for r in trees[n]]) for n in names}
    root, above = _proofs([built[n][0] for n in names])
    found = {}
    for name, upper in zip(names, above):
        for row, path in zip(trees[name], built[name][1]):
            steps = path + upper
            copy = row
            if zlib.crc32(str(row[0]).encode()) % 7 == 0 and row[3] is not None:
                copy = (*row[:3], row[3] + 1, row[4])
            folded = _fold(leaf(copy), steps)
            proof = _digest("".join(s for _, s in steps))
            found[row[0]] = (leaf(row), built[name][0], root, proof, folded, folded == root)
    return found


def _found(frame):
    columns = ["leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    return {r["doc_id"]: tuple(r[c] for c in columns) for r in frame.collect()}


def _write(spark, rows, folder):
    frame = spark.createDataFrame(rows, "doc_id bigint, source string, lang string, n_chars bigint, text string")
    frame.withColumns({"tree": F.lit(1), "item": F.lit("x")}).write.parquet(f"{folder}/documents.parquet")
    return str(folder)


@pytest.mark.parametrize("block_height", [2, 10])
def test_equals_whole_trees(spark, tmp_path, monkeypatch, block_height):
    monkeypatch.setattr(manifest, "BLOCK_HEIGHT", block_height)
    languages = ["en"] * 40 + [None] * 17 + ["fr"] * 16 + ["é"] * 1 + ["de"] * 5 + [""] * 3
    rows = [(i * 13 % 997 - 5, None if i % 9 == 0 else "web", lang, None if i % 5 == 0 else i, "🙂 text" * (i % 4) or None) for i, lang in enumerate(languages)]
    assert _found(manifest.document_manifest(spark, _write(spark, rows, tmp_path))) == _expected(rows)


def test_logs_list_nodes_where_positions_say():
    for n in range(1, 40):
        leaves = [_digest(str(i)) for i in range(n)]
        log = manifest.append_log(leaves)
        level, nodes = 0, leaves
        while True:
            ends = [min((j + 1) << level, n) - 1 for j in range(len(nodes))]
            assert [log[manifest.log_position(level, e)] for e in ends] == nodes
            if len(nodes) == 1:
                break
            nodes, level = [_digest("".join(nodes[i : i + 2])) for i in range(0, len(nodes), 2)], level + 1
        assert log[-1] == nodes[0] and len(log) == manifest.log_position(level, n - 1) + 1


def test_documents_of_the_tables(spark, sf0001):
    documents = spark.read.parquet(f"{sf0001}/documents.parquet")
    rows = [tuple(r) for r in documents.select(*manifest.DOCUMENT_FIELDS).collect()]
    assert _found(manifest.document_manifest(spark, sf0001)) == _expected(rows)


def test_repeated_rows_single_rows_and_empty_tables(spark, tmp_path):
    row = (7, "web", "en", 3, "abc")
    twice = manifest.document_manifest(spark, _write(spark, [row, row, (None, None, None, None, None)], tmp_path / "a")).collect()
    assert len(twice) == 3 and len({r["leaf"] for r in twice}) == 2 and len({r["root"] for r in twice}) == 1
    alone = manifest.document_manifest(spark, _write(spark, [row], tmp_path / "b")).first()
    assert alone["leaf"] == alone["subroot"] == alone["root"] and alone["proof_sha256"] == _digest("")
    assert manifest.document_manifest(spark, _write(spark, [], tmp_path / "c")).count() == 0
