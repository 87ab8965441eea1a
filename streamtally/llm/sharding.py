"""Sharding by a weighted hash tree: region, rack, shard.

A key descends the tree from the top.  At each level every child draws a number
from the key and the child's own name, scaled by the child's weight (the sum of its
shards' weights), and the best draw wins.  A child's draw depends on nothing but
its name and weight, so a change of weights moves keys only towards subtrees that
gained weight or away from those that lost it; all other choices stay.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows of a shard are numbered in this many groups side by side.
SLOT_GROUPS = 2048


@dataclass(frozen=True)
class Shard:
    """A shard's number, its place in the tree and its share of the keys."""

    number: int
    region: str
    rack: str
    weight: float = 1.0


def shard_tree(shards: int, per_rack: int = 2, racks: int = 2) -> list[Shard]:
    """``shards`` equal shards, filled into racks and regions in order."""
    return [Shard(i, f"region-{i // (per_rack * racks)}", f"rack-{i // per_rack}") for i in range(shards)]


def with_new_region(tree: list[Shard], weight: float = 1.0) -> list[Shard]:
    """The tree with one more shard in a region of its own, so that rows move only into that shard."""
    number = max((s.number for s in tree), default=-1) + 1
    return [*tree, Shard(number, f"region-of-{number}", f"rack-of-{number}", weight)]


def _best(key: Column, children: dict[str, tuple[float, Column]]) -> Column:
    """What the child with the best weighted draw leads to; ties go to the first name."""
    if len(children) == 1:
        return next(iter(children.values()))[1]
    draws = []
    for name, (weight, _) in children.items():
        # 53 hashed bits as a number within (0, 1); its logarithm makes the odds follow the weights.
        uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(name)), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
        draws.append(-F.log(uniform) / F.lit(float(weight)))
    least, results = F.least(*draws), [result for _, result in children.values()]
    chosen = F.when(draws[0] == least, results[0])
    for draw, result in zip(draws[1:], results[1:]):
        chosen = chosen.when(draw == least, result)
    return chosen


def shard_of(key: Column, tree: list[Shard]) -> Column:
    """Number of the shard that a key belongs to; shards without weight get no key."""
    regions: dict[str, dict[str, list[Shard]]] = defaultdict(lambda: defaultdict(list))
    for shard in sorted(tree, key=lambda s: (s.region, s.rack, s.number)):
        if shard.weight > 0:
            regions[shard.region][shard.rack].append(shard)
    if not regions:
        raise ValueError("no shard has any weight")
    top = {}
    for region, racks in regions.items():
        within = {}
        for rack, shards in racks.items():
            leaves = {f"{region}/{rack}/{s.number}": (s.weight, F.lit(s.number)) for s in shards}
            within[f"{region}/{rack}"] = (sum(s.weight for s in shards), _best(key, leaves))
        top[region] = (sum(weight for weight, _ in within.values()), _best(key, within))
    return _best(key, top)


def with_slots(rows: DataFrame, shard: str, key: str, groups: int = SLOT_GROUPS) -> DataFrame:
    """Add ``slot``: the rows of each shard numbered from 0 without a gap.

    Rows are numbered within hash groups of their key, shifted by the sizes of the
    shard's earlier groups, so that no task has to hold a shard.  The table of sizes
    has at most shards times ``groups`` rows.  Rows with equal keys get neighbouring
    slots in no fixed order.
    """
    grouped = rows.withColumn("_group", F.pmod(F.xxhash64(key), F.lit(groups)).cast("int"))
    before = Window.partitionBy(shard).orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    shifts = grouped.groupBy(shard, "_group").agg(F.count("*").alias("_n")).select(shard, "_group", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_shift"))
    numbered = grouped.withColumn("_at", F.row_number().over(Window.partitionBy(shard, "_group").orderBy(key)) - 1)
    return numbered.join(F.broadcast(shifts), [shard, "_group"]).withColumn("slot", F.col("_shift") + F.col("_at")).select(*rows.columns, "slot")


def assign(documents: DataFrame, tree: list[Shard], grown: list[Shard], doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Shard and slot of every document, and its shard in the ``grown`` tree.

    Only the id decides, so equal texts may lie in different shards and repeated rows
    lie in the same one.  ``size`` is the text's length in UTF-8 bytes plus 1; a null
    text counts as empty.
    """
    content = F.coalesce(F.col(text), F.lit("")).cast("binary")
    key = F.col("doc_id")
    placed = documents.select(F.col(doc_id).alias("doc_id"), (F.octet_length(content) + 1).cast("long").alias("size"), F.crc32(content).alias("text_crc32"))
    placed = placed.withColumn("shard", shard_of(key, tree).cast("int")).withColumn("grown_shard", shard_of(key, grown).cast("int"))
    slots = with_slots(placed, "shard", "doc_id")
    return slots.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", F.col("slot").cast("long").alias("slot"), "grown_shard")
