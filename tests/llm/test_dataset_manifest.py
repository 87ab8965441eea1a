"""The manifest against a plain tree that keeps every level."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from streamtally.llm import dataset_manifest as manifests

SCHEMA = "id bigint, kind string, text string, digest string, tree int"


def _hash(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _leaf(*values) -> str:
    return _hash("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def _plain_tree(leaves: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The top, and each leaf's siblings as pairs of what stands before and after."""
    proofs: list[list[tuple[str, str]]] = [[] for _ in leaves]
    level, under = leaves, [[i] for i in range(len(leaves))]
    while len(level) > 1:
        for j, members in enumerate(under):
            pair = (level[j - 1], "") if j % 2 else ("", level[j + 1] if j + 1 < len(level) else "")
            for i in members:
                proofs[i].append(pair)
        level = [_hash("".join(level[j : j + 2])) for j in range(0, len(level), 2)]
        under = [sum(under[j : j + 2], []) for j in range(0, len(under), 2)]
    return level[0], proofs


def _plain_manifest(rows: list[tuple]) -> list[tuple]:
    kinds = sorted({r[1] for r in rows}, key=lambda k: (k is not None, (k or "").encode()))
    ordered = {k: sorted((r for r in rows if r[1] == k), key=lambda r: (r[0] is not None, r[0] or 0, _leaf(*r))) for k in kinds}
    trees = {k: _plain_tree([_leaf(*r) for r in ordered[k]]) for k in kinds}
    root, upper = _plain_tree([trees[k][0] for k in kinds])
    return [(r[0], _leaf(*r), proof + upper[i], trees[k][0], root) for i, k in enumerate(kinds) for r, proof in zip(ordered[k], trees[k][1])]


def _proved(spark, rows):
    # Two columns are named like columns of the operator.
    table = spark.createDataFrame([(*r, "other", 1) for r in rows], SCHEMA)
    digest = manifests.row_digest(F.col("id"), F.col("kind"), F.col("text"))
    return manifests.prove(manifests.build(table, "kind", "id", digest, {"id": F.col("id")}))


@pytest.mark.parametrize("levels", [1, 3, 8])
def test_proofs_equal_those_of_a_whole_tree(spark, monkeypatch, levels):
    monkeypatch.setattr(manifests, "LEVELS", levels)
    monkeypatch.setattr(manifests, "SUBTREE", 1 << levels)
    sizes = {None: 1, "": 2, "é": 17, "z": 5, "a": 61, "=": 8}
    rows = [(i * 3 % 64, kind, f"text {i}") for kind, n in sizes.items() for i in range(n)]
    rows += [(None, "a", None), (9, "a", "text"), (9, "a", "text"), (1, "a", "x" * 50_000)]
    found = [(r.id, r.leaf, [tuple(step) for step in r.proof], r.subroot, r.root) for r in _proved(spark, rows).collect()]
    assert sorted(found, key=str) == sorted(_plain_manifest(rows), key=str)


def test_only_true_rows_lead_to_the_root(spark):
    rows = [(i, "ab"[i % 2], str(i)) for i in range(40)]
    proved = _proved(spark, rows)
    changed = F.when(F.col("id") == 7, _leaf(7, "b", "8")).otherwise(F.col("leaf"))
    ends = proved.select("id", (manifests.folded(changed, F.col("proof")) == F.col("root")).alias("true"), manifests.proof_digest(F.col("proof")).alias("siblings"), "proof")
    for row in ends.collect():
        assert row.true == (row.id != 7)
        assert row.siblings == _hash("".join(before + after for before, after in row.proof))


def test_small_tables(spark):
    assert _proved(spark, []).count() == 0
    only = _proved(spark, [(1, None, None)]).first()
    assert (only.leaf, only.subroot, only.root, only.proof) == (_leaf(1, None, None),) * 3 + ([],)
