"""The Merkle manifest against a plain tree over all leaves."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tidemark.llm import merkle

SCHEMA = "doc_id long, text string, lang string, tree string, position int"


def _hash(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def _leaf(values) -> str:
    return _hash(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def _tree(leaves: list[str]) -> tuple[str, list[list[str]]]:
    """Root and every leaf's siblings, from the leaf upwards."""
    proofs, nodes, level = [[] for _ in leaves], leaves, 0
    while len(nodes) > 1:
        for k, proof in enumerate(proofs):
            if (k >> level) ^ 1 < len(nodes):
                proof.append(nodes[(k >> level) ^ 1])
        nodes, level = [_hash(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)], level + 1
    return nodes[0], proofs


def _manifest(rows: list[tuple]) -> list[tuple]:
    """(id, leaf, subroot, root, siblings) of every row."""
    groups: dict = {}
    for row in rows:
        groups.setdefault(row[2], []).append((row[0] is not None, row[0] or 0, _leaf(row)))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [_tree([leaf for *_, leaf in sorted(groups[g])]) for g in order]
    root, above = _tree([subroot for subroot, _ in trees])
    return [(name if known else None, leaf, subroot, root, proof + path) for g, (subroot, proofs), path in zip(order, trees, above)
            for (known, name, leaf), proof in zip(sorted(groups[g]), proofs)]


def _rows() -> list[tuple]:
    draw = random.Random(8)
    rows = [(i, f"text é {draw.random()}", draw.choice(["en", "en", "en", "de", None]), "x", 1) for i in range(150)]
    rows += [(200, "", "fr", None, None), (None, None, None, None, None), (None, "b", "en", "y", 2), (7, "again", "en", "x", 1), (7, "again", "en", "x", 1)]
    rows += [(300 + i, "word " * 30_000, "éa", "", 0) for i in range(2)] + [(400, "", "", "", None)]
    return draw.sample(rows, len(rows))


@pytest.mark.parametrize("height", [2, 10])
def test_proofs_match_a_plain_tree(spark, tmp_path, height):
    rows, folder = _rows(), str(tmp_path / "manifest")
    docs = spark.createDataFrame(rows, SCHEMA).repartition(4)
    merkle.write_manifest(docs, folder, height=height)  # in small blocks, proofs need nodes of others
    proofs = merkle.prove(spark, folder, height=height).withColumn("again", merkle.folded(F.col("leaf"), F.col("proof")))
    found = [(r.id, r.leaf, r.subroot, r.root, [p.digest for p in r.proof if p.digest]) for r in proofs.collect()]
    assert sorted(found, key=str) == sorted(_manifest(rows), key=str)
    assert proofs.where("again <> root").count() == 0
    assert proofs.where(merkle.folded(F.sha2(F.lit("another leaf"), 256), F.col("proof")) == F.col("root")).count() == 0

    chosen = spark.createDataFrame([(7,), (200,), (149,), (999,), (7,)], "id long")
    some = [(r.id, r.leaf, r.subroot, r.root, [p.digest for p in r.proof if p.digest]) for r in merkle.prove(spark, folder, chosen, height).collect()]
    assert sorted(some) == sorted(x for x in _manifest(rows) if x[0] in (7, 149, 200))


def test_small_manifests(spark, tmp_path):
    one = [(3, "only", "en", None, None)]
    for name, rows in (("one", one), ("none", [])):
        merkle.write_manifest(spark.createDataFrame(rows, SCHEMA), str(tmp_path / name))
        found = merkle.prove(spark, str(tmp_path / name)).collect()
        assert [(r.id, r.leaf, r.subroot, r.root, r.proof) for r in found] == [(3, _leaf(r), _leaf(r), _leaf(r), []) for r in rows]


def test_nodes_are_fetched_once():
    import numpy as np

    assert merkle.missing_nodes(np.arange(8), 8) == []
    assert merkle.missing_nodes(np.array([0]), 8) == [(0, 1), (1, 1), (2, 1)]
    assert merkle.missing_nodes(np.array([0, 1, 5]), 7) == [(0, 4), (1, 1), (1, 3)]
