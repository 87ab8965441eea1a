"""Merkle manifest of a dataset: one root digest, and a proof for every row.

Rows are the leaves of one tree for each value of a grouping column, in order of a key.
Runs of two nodes are hashed into the node above them until one is left, the subroot.
The subroots, in order of their group, are the leaves of a last tree, whose top is the root.

Only every eighth level is stored.  A proof needs the nodes in between as well: they are
grown again from the stored level below, an aligned subtree at a time, give the siblings
of its 256 nodes, and are forgotten.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamtally.llm.shared_storage import stored

#: Levels from one stored level to the next, and the nodes of a stored level below one of the next.
LEVELS = 8
SUBTREE = 1 << LEVELS

PROOF = "array<struct<before:string,after:string>>"


@dataclass(frozen=True)
class Manifest:
    """The stored levels of the groups' trees and of the tree over their subroots, leaves first."""

    groups: list[DataFrame]
    top: list[DataFrame]


def row_digest(*values: Column) -> Column:
    """Hex SHA-256 of a row: each value's length in bytes, a colon and its text; a dash for a null."""
    texts = [value.cast("string") for value in values]
    fields = [F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts]
    return F.sha2(F.concat(*fields).cast("binary"), 256)


def build(rows: DataFrame, group: str, key: str, digest: Column, keep: dict[str, Column]) -> Manifest:
    """Manifest of ``rows``, each with its ``digest`` as its leaf.

    Leaves are ordered by ``key``, nulls first, and by digest where keys are equal;
    repeated rows are leaves of their own.  Groups are ordered by the bytes of their text,
    a null first.  The columns of ``keep`` are stored with the leaves.
    """
    # A text in place of the group: it can be joined, and that of a null sorts first.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    kept = F.struct(*(column.alias(name) for name, column in keep.items()))
    levels = _grow(rows.select(tree.alias("tree"), F.col(key).alias("key"), digest.alias("digest"), kept.alias("row")))
    subroots = levels[0].where("nodes = 1").select("tree", "digest")
    for level in levels[1:]:
        subroots = subroots.unionByName(level.where("nodes = 1").select("tree", "digest"))
    return Manifest(levels, _grow(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("key"), "digest", F.struct("tree").alias("row"))))


def prove(manifest: Manifest) -> DataFrame:
    """The kept columns of every row, its ``leaf`` and ``proof``, and the ``subroot`` and ``root`` above it.

    A proof lists, from the leaf upwards, the digests before and after the node in its
    run; both are empty for a node that is alone.
    """
    root = manifest.top[-1].select("digest").first()
    summit = manifest.top[0].select("tree").distinct().withColumn("proof", F.array().cast(PROOF))
    # Stored, so that Spark knows how small it is and does not shuffle the leaves' proofs to join it.
    subroots = stored(_descend(manifest.top, summit).select("row.tree", F.col("digest").alias("subroot"), "proof"), "manifest-subroots")
    leaves = _descend(manifest.groups, subroots.select("tree", "proof")).join(subroots.select("tree", "subroot"), "tree")
    return leaves.select("row.*", F.col("digest").alias("leaf"), "proof", "subroot", F.lit(root and root[0]).cast("string").alias("root"))


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and a proof lead to."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]).cast("binary"), 256))


def proof_digest(proof: Column) -> Column:
    """Digest of all siblings in a proof, in order."""
    siblings = F.transform(proof, lambda step: F.concat(step["before"], step["after"]))
    return F.sha2(F.array_join(siblings, "").cast("binary"), 256)


def _grow(leaves: DataFrame) -> list[DataFrame]:
    """The stored levels of all trees: ``tree, position, nodes, digest``, ``nodes`` being the number in that tree and level."""
    levels = [_placed(leaves)]
    nodes = levels[0].agg(F.max("nodes")).first()[0] or 0
    while nodes > 1:
        tops = _subtrees(levels[-1]).mapInArrow(_tops, "tree string, position long, nodes long, digest string")
        levels.append(stored(tops, "manifest-level"))
        nodes = -(-nodes // SUBTREE)
    return levels


def _placed(leaves: DataFrame) -> DataFrame:
    """Number the leaves of each tree from 0 in order of key and digest.

    Tasks sort a range each; a row's number within its task is shifted by the number of
    rows that the tree has in earlier tasks.
    """
    order = ["tree", "key", "digest"]
    ranged = stored(leaves, "manifest-rows").repartitionByRange(*order).sortWithinPartitions(*order)
    # The id holds the task's number above the row's number within the task.
    numbered = stored(ranged.withColumn("id", F.monotonically_increasing_id()), "manifest-sorted")
    numbered = numbered.withColumn("task", F.shiftright("id", 33)).withColumn("at", F.col("id").bitwiseAND((1 << 33) - 1))
    counts = numbered.groupBy("tree", "task").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    before = F.coalesce(F.sum("n").over(tree.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # Stored, so that Spark knows its size and can choose the join by it.
    shifts = stored(counts.select("tree", "task", (before - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("nodes")), "manifest-shifts")
    return numbered.join(shifts, ["tree", "task"]).select("tree", (F.col("at") + F.col("shift")).alias("position"), "nodes", "digest", "row")


def _subtrees(level: DataFrame) -> DataFrame:
    """The nodes of a stored level gathered by the node that stands for them in the next."""
    members = F.sort_array(F.collect_list(F.struct(*(name for name in level.columns if name not in ("tree", "nodes")))))
    above = F.floor(F.col("position") / SUBTREE).alias("above")
    return level.where("nodes > 1").groupBy("tree", above, "nodes").agg(members.alias("members"))


def _descend(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The leaves with their proofs, given those of the ``tops`` of their trees (tree, proof)."""
    proved = None
    for level in reversed(levels):
        single = level.where("nodes = 1").join(tops, "tree")
        if proved is not None:
            above = proved.select("tree", F.col("position").alias("above"), "proof")
            schema = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in single.schema)
            single = single.unionByName(_subtrees(level).join(above, ["tree", "above"]).mapInArrow(_with_siblings, schema))
        proved = single
    return proved


def _grown(digests: list[str], nodes: int) -> list[list[str]]:
    """All levels of a subtree from the stored one upwards, in a tree with ``nodes`` nodes at that level."""
    levels = [digests]
    for _ in range(min(LEVELS, (nodes - 1).bit_length())):
        below = levels[-1]
        levels.append([hashlib.sha256("".join(below[i : i + 2]).encode()).hexdigest() for i in range(0, len(below), 2)])
    return levels


def _tops(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The top of each subtree."""
    for batch in batches:
        nodes = batch.column("nodes").to_pylist()
        tops = [_grown([m["digest"] for m in members], n)[-1][0] for members, n in zip(batch.column("members").to_pylist(), nodes)]
        yield pa.RecordBatch.from_pydict({"tree": batch.column("tree"), "position": batch.column("above"), "nodes": pa.array([-(-n // SUBTREE) for n in nodes], pa.int64()), "digest": pa.array(tops, pa.string())})


def _with_siblings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The members of each subtree, with the siblings within it in front of the proof of its top."""
    for batch in batches:
        for i in range(batch.num_rows):
            subtree = batch.slice(i, 1)
            members = subtree.column("members").flatten()
            nodes, above = subtree.column("nodes"), subtree.column("proof").flatten()
            levels = _grown(members.field("digest").to_pylist(), nodes[0].as_py())[:-1]
            befores, afters = [], []
            upper = (above.field("before").to_pylist(), above.field("after").to_pylist())
            sides = [([level[j - 1] if j % 2 else "" for j in range(len(level))], [level[j + 1] if j % 2 == 0 and j + 1 < len(level) else "" for j in range(len(level))]) for level in levels]
            for j in range(len(members)):
                befores += [before[j >> k] for k, (before, _) in enumerate(sides)] + upper[0]
                afters += [after[j >> k] for k, (_, after) in enumerate(sides)] + upper[1]
            steps = pa.StructArray.from_arrays([pa.array(befores, pa.string()), pa.array(afters, pa.string())], ["before", "after"])
            each = len(levels) + len(above)
            proofs = pa.ListArray.from_arrays(pa.array(range(0, each * len(members) + 1, each) if each else [0] * (len(members) + 1), pa.int32()), steps)
            same = pa.array([0] * len(members))
            fields = {field.name: members.field(field.name) for field in members.type}
            columns = {"tree": subtree.column("tree").take(same), "nodes": nodes.take(same), **fields, "proof": proofs}
            names = ["tree", *(name for name in ("position", "nodes", "digest", "row") if name in columns), "proof"]
            yield pa.RecordBatch.from_pydict({name: columns[name] for name in names})
