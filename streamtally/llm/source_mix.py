"""Mix sources towards target weights, repeating documents where a source is short.

Sources may overlap: a document counts for every source that holds it.  Documents with
the same sources form a pattern, and only patterns enter the plan.  Their words are routed
to the sources' targets as a flow in which a second use of the same words costs more than
a first, and a third more than a second, so nothing is repeated while fresh words are left.
Then each pattern's share is drawn from its documents by a seeded hash.
"""

from __future__ import annotations

from collections import defaultdict, deque

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamtally.llm.components import smallest_reachable
from streamtally.llm.shared_storage import stored
from streamtally.operators.ordering import global_rank

#: Times that a document can be used.
REPEATS = 3
#: Draws are counted in 4,096 bins for each pattern to find where its share ends.
BIN_SHIFT = 51
#: Documents of each size, in powers of two, that can fill what the last draw leaves open.
FILLERS = 4


def cycled_weights(sources: DataFrame, source: str = "source", weights: tuple[float, ...] = (1, 2, 3)) -> DataFrame:
    """``source, weight`` for each distinct source: the weights in turn, by code point, a null last."""
    distinct = sources.select(F.col(source).alias("source")).distinct().withColumn("last", F.col("source").isNull())
    ranked = global_rank(distinct, ["last", "source"])
    return ranked.select("source", F.element_at(F.array(*map(F.lit, weights)), (F.col("rank") % len(weights) + 1).cast("int")).cast("double").alias("weight"))


def mix(documents: DataFrame, sources: Column, size: Column, weights: DataFrame, identity: list[str], keep: dict[str, Column], seed: int = 0) -> DataFrame:
    """How much of every document a mix takes that is as large as all documents together.

    ``sources`` is the array of sources that hold a document; null is a source like any
    other, a repeated one counts once, and a document without any is not taken.  ``weights``
    (source, weight) has one row for each.  Targets share the total by weight, but none
    exceeds ``REPEATS`` times what its source holds.

    Returns the columns of ``keep``, ``size``, ``sources`` (an array of source, source_size
    and target) and ``taken``: a multiple of ``size``, repeats counted.  ``identity`` names
    the columns that draws are made from; equal rows are drawn in any order.
    """
    # A text in place of a source: it can be joined, also for a null.
    named = F.array_sort(F.array_distinct(F.transform(sources, _name)))
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *identity), 1)
    kept = F.struct(*(column.alias(name) for name, column in keep.items())) if keep else F.struct(F.lit(0))
    sized = documents.select(named.alias("members"), size.cast("long").alias("size"), draw.alias("draw"), F.monotonically_increasing_id().alias("row_key"), kept.alias("row"))
    sized = stored(sized, "mix-documents")
    patterns = stored(sized.groupBy("members").agg(F.sum("size").alias("words")).where(F.size("members") > 0), "mix-patterns")
    held = patterns.select(F.explode("members").alias("member"), "words").groupBy("member").agg(F.sum("words").alias("source_size"))
    held = held.join(weights.select(_name(F.col("source")).alias("member"), "source", "weight"), "member")
    total = patterns.agg(F.sum("words")).first()[0] or 0
    targets = _with_targets(stored(held, "mix-sources"), total)
    shares = stored(_shares(patterns, targets), "mix-shares")
    cuts = stored(_cuts(sized, shares), "mix-cuts")
    drawn = (F.struct("draw", "row_key") <= F.col("last")) | F.array_contains("fillers", F.col("row_key"))
    taken = F.col("size") * (F.col("copies") + F.coalesce(drawn, F.lit(False)).cast("int"))
    return sized.join(cuts, "members", "left").select("row.*", "size", "sources", F.coalesce(taken, F.lit(0)).cast("long").alias("taken"))


def _name(source: Column) -> Column:
    return F.coalesce(F.concat(F.lit("="), source), F.lit(">"))


def _with_targets(sources: DataFrame, total: int) -> DataFrame:
    """Add ``target``: all targets rise in proportion to their weights until they hold the total, some stopping at their limit."""
    limit = F.col("source_size") * REPEATS
    level, higher = -1.0, 0.0
    while higher > level:
        level = higher
        full = limit <= F.col("weight") * level
        fixed, weight = sources.agg(F.sum(F.when(full, limit).otherwise(0)), F.sum(F.when(~full, F.col("weight")))).first()
        higher = (total - fixed) / weight if weight else level
    return sources.withColumn("target", F.least(limit.cast("double"), F.col("weight") * level))


def _shares(patterns: DataFrame, targets: DataFrame) -> DataFrame:
    """``members, words, share, sources``: the words to take from each pattern.

    Sources that no document links are planned apart, side by side.
    """
    links = patterns.select(F.col("members")[0].alias("a"), F.explode("members").alias("b"))
    groups = smallest_reachable(links)
    with_group = patterns.withColumn("first", F.col("members")[0]).join(groups.withColumnRenamed("node", "first"), "first", "left")
    with_group = with_group.select("members", "words", F.coalesce("component", "first").alias("group"))
    of_source = targets.join(groups.withColumnRenamed("node", "member"), "member", "left").select("member", "target", F.coalesce("component", "member").alias("group"))
    planned = with_group.groupBy("group").cogroup(of_source.groupBy("group")).applyInPandas(_planned, "members array<string>, share long")
    described = patterns.select("members", F.explode("members").alias("member")).join(targets, "member")
    described = described.groupBy("members").agg(F.sort_array(F.collect_list(F.struct("source", "source_size", "target"))).alias("sources"))
    return patterns.join(planned, "members").join(described, "members")


def _planned(patterns: pd.DataFrame, sources: pd.DataFrame) -> pd.DataFrame:
    members = [list(m) for m in patterns["members"]]
    flow = route(list(zip(members, patterns["words"].tolist())), {m: round(t) for m, t in zip(sources["member"], sources["target"])})
    shares = [sum(flow[i].values()) for i in range(len(members))]
    return pd.DataFrame({"members": members, "share": shares})


def route(patterns: list[tuple[list[str], int]], targets: dict[str, int], repeats: int = REPEATS) -> dict[int, dict[str, int]]:
    """The cheapest flow of words from patterns, numbered in order, to targets.

    The words of a pattern can be used ``repeats`` times, each use costing more than the
    one before.  Only the uses cost anything, so the cheapest flow comes from opening them
    one after the other, each time sending all that finds a way; a way may take back what
    was sent to a source before if its pattern can serve another one.
    """
    flow: dict[int, dict[str, int]] = defaultdict(lambda: defaultdict(int))
    served: dict[str, set[int]] = defaultdict(set)
    need, unused = dict(targets), [0] * len(patterns)
    for _ in range(repeats):
        unused = [left + words for left, (_, words) in zip(unused, patterns)]
        while way := _way(patterns, unused, need, flow, served):
            sent = min(unused[way[0][0]], need[way[-1][1]], *(flow[p][way[i][1]] for i, (p, _) in enumerate(way[1:])))
            unused[way[0][0]] -= sent
            need[way[-1][1]] -= sent
            for i, (pattern, source) in enumerate(way):
                flow[pattern][source] += sent
                served[source].add(pattern)
                if i:
                    flow[pattern][way[i - 1][1]] -= sent
    return flow


def _way(patterns, unused, need, flow, served) -> list[tuple[int, str]]:
    """The shortest way from unused words to a source in need, as pairs of a pattern and the source it serves more."""
    came: dict[str, tuple[int, str | None]] = {}
    queue = deque((p, None) for p, left in enumerate(unused) if left > 0)
    seen = {p for p, _ in queue}
    while queue:
        pattern, freed = queue.popleft()
        for source in patterns[pattern][0]:
            if source in came:
                continue
            came[source] = (pattern, freed)
            if need[source] > 0:
                way = []
                while source is not None:
                    pattern, freed = came[source]
                    way.append((pattern, source))
                    source = freed
                return way[::-1]
            for other in served[source]:
                if other not in seen and flow[other][source] > 0:
                    seen.add(other)
                    queue.append((other, source))
    return []


def _cuts(sized: DataFrame, shares: DataFrame) -> DataFrame:
    """Each pattern's whole ``copies``, its ``last`` document by draw that is taken once more, and the ``fillers`` beyond it."""
    shares = shares.withColumn("copies", F.when(F.col("words") > 0, F.floor(F.col("share") / F.col("words"))).otherwise(0))
    shares = shares.select("members", "sources", "copies", (F.col("share") - F.col("copies") * F.col("words")).alias("rest"))
    bins = sized.groupBy("members", F.shiftright("draw", BIN_SHIFT).alias("bin")).agg(F.sum("size").alias("words"))
    up_to = F.sum("words").over(Window.partitionBy("members").orderBy("bin"))
    fits = F.col("up_to") <= F.col("rest")
    ends = bins.withColumn("up_to", up_to).join(shares, "members").groupBy("members").agg(F.min(F.when(~fits, F.col("bin"))).alias("end"), F.max(F.when(fits, F.col("up_to")).otherwise(0)).alias("below"))
    shares = stored(shares.join(ends, "members"), "mix-bins")

    # Only the bin in which a share ends is added up document by document.
    ending = sized.join(shares, "members").where(F.shiftright("draw", BIN_SHIFT) == F.col("end"))
    so_far = F.col("below") + F.sum("size").over(Window.partitionBy("members").orderBy("draw", "row_key"))
    ending = ending.withColumn("so_far", so_far).where("so_far <= rest").groupBy("members").agg(F.max(F.struct("draw", "row_key")).alias("last"), F.max("so_far").alias("so_far"))
    before = F.struct((F.shiftleft("end", BIN_SHIFT) - 1).alias("draw"), F.lit((1 << 63) - 1).alias("row_key"))
    shares = shares.join(ending, "members", "left").withColumn("last", F.coalesce("last", before))
    shares = stored(shares.withColumn("open", F.col("rest") - F.coalesce("so_far", "below")), "mix-ends")

    others = sized.join(shares.select("members", "last", "open"), "members").where((F.col("size") > 0) & (F.col("size") <= F.col("open")) & (F.struct("draw", "row_key") > F.col("last")))
    alike = Window.partitionBy("members", F.length(F.bin("size"))).orderBy("draw", "row_key")
    pool = others.withColumn("nth", F.row_number().over(alike)).where(F.col("nth") <= FILLERS)
    pool = pool.groupBy("members").agg(F.sort_array(F.collect_list(F.struct("size", "draw", "row_key")), asc=False).alias("pool"))
    start = F.struct(F.col("open").alias("open"), F.array().cast("array<long>").alias("keys"))
    fill = lambda state, d: F.when(d["size"] <= state["open"], F.struct((state["open"] - d["size"]).alias("open"), F.concat(state["keys"], F.array(d["row_key"])).alias("keys"))).otherwise(state)
    filled = shares.join(pool, "members", "left").withColumn("fillers", F.aggregate(F.coalesce("pool", F.array().cast("array<struct<size:bigint,draw:bigint,row_key:bigint>>")), start, fill)["keys"])
    return filled.select("members", "sources", "copies", "last", "fillers")
