"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamtally.llm.shared_storage import stored


def smallest_reachable(links: DataFrame) -> DataFrame:
    """For each node of ``links`` (a, b), the smallest node that links lead to, itself included.

    Nodes are hung on ever smaller neighbours until every component is a star
    around its smallest node, which takes a number of steps logarithmic in the
    component's size.  Each step stores its links, so no step depends on an
    earlier one's executors.  Minimums are combined before the shuffle, and the
    joins hold one row for each node on one side, so that a node with very many
    links can be split.  Returns node, component; isolated nodes are not included.
    """
    stars = stored(links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low")).distinct(), "links")
    state = None
    while True:
        both = stars.unionByName(stars.select(F.col("low").alias("node"), F.col("node").alias("low")))
        hung = _hang(both, F.col("low") > F.col("node"))
        stars = stored(_hang(hung, F.lit(True)), "links")
        # The smaller nodes only ever fall; an unchanged checksum means that nothing moved.
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first()
        if now == state:
            return stars.select("node", F.col("low").alias("component"))
        state = now


def _hang(links: DataFrame, moved: Column) -> DataFrame:
    """Link the ``moved`` neighbours of every node, and the node, to its smallest neighbour."""
    least = links.groupBy("node").agg(F.min("low").alias("least")).withColumn("least", F.least("node", "least"))
    neighbours = links.where(moved).join(least, "node").select(F.col("low").alias("node"), F.col("least").alias("low"))
    return neighbours.unionByName(least.select("node", F.col("least").alias("low"))).where("node > low").distinct()
