"""Prefix trie of conversations: which openings they share, and what sharing them saves.

A node is a distinct sequence of first turns, a turn being a role and a text.  The
textless root stands for the empty sequence.  A conversation is a member of every node
whose turns it starts with; a model that reads each node once, rather than once for each
member, saves the words of the node's last turn for all members but one.

Conversations are dealt out in ranges of their turns, so a node's members lie side by
side.  A task sorts its range as matrices of turn ids and adds up every node of a depth
at once.  Only the nodes on the paths of a range's first and last conversation can have
members in other ranges; Spark adds those up from their parts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamtally.llm.shared_storage import stored
from streamtally.llm.words import word_count

#: Turns that a matrix holds side by side; longer conversations go on in the next matrix.
WIDTH = 16
#: Turns that one task sorts at most, about, unless a single conversation has more.
RANGE_TURNS = 2_000_000

#: ``key`` names a node that may lie in several ranges, ``parent_key`` a parent that may.
#: ``on_first`` and ``on_last`` tell whose path the node is on, ``is_tip`` that the last
#: conversation ends there; the words are those of the path before and up to the node.
PARTS = """shard int, depth long, key binary, parent_key binary, conv_id long, parent_conv_id long, n_convs long, n_children long,
    n_leaves long, saved_tokens long, ends string, on_first boolean, on_last boolean, is_tip boolean, words_before long, words_here long"""


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each node of the trie of ``turns`` (conv_id, turn, role, text).

    Returns ``conv_id`` (the smallest member), ``depth`` (number of turns),
    ``parent_conv_id`` (the parent's ``conv_id``, null for the root), ``n_convs``
    (members), ``n_children``, ``n_leaves`` (childless nodes from here down),
    ``saved_tokens`` (words saved from here down) and ``ends_sha256`` (digest of the
    comma-joined ids of the members that end here, ascending).

    Turns are taken in order of ``turn``, nulls first; a null role or text is empty, and
    repeated rows are turns of their own.  Turns with the same number are ordered by
    their content.  Ids in ``conversations`` (conv_id) count as conversations even
    without turns.  Rows without a ``conv_id`` belong to no conversation; without any
    conversation there is no node.
    """
    rows = stored(_sequences(turns, conversations), "trie-conversations")
    n_turns = rows.agg(F.coalesce(F.sum(F.size("turns")), F.lit(0))).first()[0]
    shards = max(int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions")), n_turns // RANGE_TURNS + 1)
    # The id in the key spreads equal conversations over several ranges.
    parts = stored(rows.repartitionByRange(shards, "turns", "conv_id").mapInArrow(_range_nodes, PARTS), "trie-parts")
    shared, names = _recombined(parts.where("key is not null"))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    # Parents are looked up within the range, so that a parent of very many nodes is no single key.
    inner = parts.where("key is null").withColumnRenamed("ends", "ends_sha256").join(names, ["shard", "parent_key"], "left")
    inner = inner.withColumn("parent_conv_id", F.coalesce("shared_parent", "parent_conv_id"))
    return inner.select(columns).unionByName(shared.select(columns))


def _sequences(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """``conv_id, turns, words``: digests and word counts of each conversation's turns, in order."""
    role, text = (F.coalesce(F.col(name), F.lit("")) for name in ("role", "text"))
    content = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary")))
    turn = F.struct("turn", content.alias("content"), word_count("text").alias("words"))
    said = turns.select("conv_id", turn.alias("said"))
    if conversations is not None:
        said = said.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    rows = said.where("conv_id is not null").groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(F.sort_array(F.collect_list("said")).alias("said"))
    return rows.select("conv_id", F.col("said.content").alias("turns"), F.col("said.words").alias("words"))


def _recombined(parts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Whole nodes from their parts in several ranges, and their ``conv_id`` for each range and key.

    Each range counts the nodes on its first path as new and its last conversation as the
    end of a leaf.  Where a neighbour has the same nodes, that is put right here.
    """
    spans = parts.groupBy("key").agg(F.min("shard").alias("first_shard"), F.max("shard").alias("last_shard"))
    parts = parts.join(spans, "key")
    again = F.col("on_first") & (F.col("first_shard") < F.col("shard"))
    seams = parts.groupBy("shard").agg(
        F.max(F.when(again, F.col("depth"))).alias("again_depth"),
        F.max(F.when(again, F.col("words_here"))).alias("again_words"),
        F.max(F.col("is_tip") & (F.col("last_shard") > F.col("shard"))).alias("goes_on"),
    )
    parts = parts.join(seams, "shard")
    whole = parts.groupBy("key").agg(
        F.first("depth").alias("depth"),
        F.first("parent_key").alias("parent_key"),
        F.min("conv_id").alias("conv_id"),
        F.sum("n_convs").alias("n_convs"),
        F.sum(F.col("n_children") - F.when(again & (F.col("depth") < F.col("again_depth")), 1).otherwise(0)).alias("n_children"),
        F.sum(F.col("n_leaves") - F.when(F.col("on_last") & F.col("goes_on"), 1).otherwise(0)).alias("n_leaves"),
        F.sum(F.col("saved_tokens") + F.when(again, F.col("again_words") - F.col("words_before")).otherwise(0)).alias("saved_tokens"),
    )
    ids = parts.where("ends is not null").select("key", "shard", "ends").repartition("key").sortWithinPartitions("key", "shard")
    whole = stored(whole.join(ids.mapInArrow(_hash_ends, "key binary, ends_sha256 string"), "key", "left"), "trie-shared-nodes")
    parents = whole.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"))
    nodes = whole.join(parents, "parent_key", "left").fillna(hashlib.sha256().hexdigest(), ["ends_sha256"])
    names = parts.select("shard", "key").join(whole.select("key", F.col("conv_id").alias("shared_parent")), "key")
    return nodes, names.withColumnRenamed("key", "parent_key")


def _hash_ends(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest of each key's joined ids, which arrive in order, a part at a time."""
    key = state = None
    for batch in batches:
        for of, ids in zip(batch.column("key").to_pylist(), batch.column("ends").to_pylist()):
            if of != key:
                if state:
                    yield _digest_row(key, state)
                key, state = of, hashlib.sha256(ids.encode())
            else:
                state.update(b"," + ids.encode())
    if state:
        yield _digest_row(key, state)


def _digest_row(key: bytes, state) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"key": pa.array([key], pa.binary()), "ends_sha256": [state.hexdigest()]})


def _range_nodes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All nodes of one range of conversations, a depth at a time."""
    table = pa.Table.from_batches(list(batches)).combine_chunks() if (batches := [b for b in batches if b.num_rows]) else None
    if table is None:
        return
    turns = table["turns"].chunk(0)
    digests = turns.flatten().cast(pa.binary(16))
    raw = np.frombuffer(digests.buffers()[1], ">u8", 2 * len(digests), 16 * digests.offset).reshape(-1, 2) if len(digests) else np.empty((0, 2), ">u8")
    words = table["words"].chunk(0).flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    lengths = turns.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    shard = TaskContext.get().partitionId()
    for columns in level_sums(table["conv_id"].to_numpy(), lengths, raw, words):
        n = len(columns["conv_id"])
        yield pa.RecordBatch.from_pydict({"shard": pa.array(np.full(n, shard), pa.int32()), **columns})


def turn_ids(digests: np.ndarray) -> np.ndarray:
    """Number the distinct digests, given as two halves, in their order."""
    order = np.lexsort(digests.T[::-1])
    changed = np.any(digests[order][1:] != digests[order][:-1], axis=1)
    ids = np.zeros(len(digests), np.int64)
    ids[order[1:]] = np.cumsum(changed)
    return ids


def turn_matrix(rows: np.ndarray, left: int, lengths: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``WIDTH`` turns of each row from turn ``left`` on, padded with -1, and their places in ``ids``."""
    across = left + np.arange(WIDTH)
    places = np.where(across < lengths[rows][:, None], (np.cumsum(lengths) - lengths)[rows][:, None] + across, -1)
    return np.where(places < 0, -1, ids[places]), places


def sort_conversations(conv_ids: np.ndarray, lengths: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of the conversations by their turns, then by id, and a mark for each turn that starts a node.

    ``ids`` holds the turns of all conversations, one after the other.
    """
    order, group = np.lexsort((conv_ids, lengths > 0)), np.zeros(len(lengths), np.int64)
    blocks = range(0, int(lengths.max(initial=0)), WIDTH)
    for left in blocks:
        # Conversations that ended further left keep their places, before those that go on.
        at = np.flatnonzero(lengths[order] > left)
        rows = order[at]
        matrix, _ = turn_matrix(rows, left, lengths, ids)
        by = np.lexsort((conv_ids[rows], lengths[rows] > left + WIDTH, *matrix.T[::-1], group[rows]))
        order[at] = rows = rows[by]
        group[rows] = np.cumsum(_changes(matrix[by], group[rows])[:, -1])

    starts = np.zeros(len(ids), bool)
    group[:] = 0
    for left in blocks:
        rows = order[lengths[order] > left]
        matrix, places = turn_matrix(rows, left, lengths, ids)
        changed = _changes(matrix, group[rows])
        starts[places[places >= 0]] = changed[places >= 0]
        group[rows] = np.cumsum(changed[:, -1])
    return order, starts


def _changes(matrix: np.ndarray, group: np.ndarray) -> np.ndarray:
    """Where the turns up to a column differ from the row above; rows of another ``group`` differ from the start."""
    changed = np.ones(matrix.shape, bool)
    changed[1:] = matrix[1:] != matrix[:-1]
    changed[1:, 0] |= group[1:] != group[:-1]
    return np.logical_or.accumulate(changed, axis=1)


def level_sums(conv_ids: np.ndarray, lengths: np.ndarray, digests: np.ndarray, words: np.ndarray) -> Iterator[dict]:
    """The columns of ``PARTS`` but ``shard``, for the nodes of one depth after the other."""
    order, starts = sort_conversations(conv_ids, lengths, turn_ids(digests))
    end = np.cumsum(lengths)
    first = end - lengths
    # A conversation ends a leaf unless the next one goes on from it or repeats it.
    running = lambda values: np.concatenate([[0], np.cumsum(values)])
    n_new, all_words, new_words = running(starts), running(words), running(words * starts)
    shared = lengths - (n_new[end] - n_new[first])
    leaf = np.ones(len(order), np.int64)
    leaf[order[:-1]] = shared[order[1:]] < lengths[order[:-1]]

    edges = (order[0], order[-1])
    keys = [list(accumulate((digests[first[r] : end[r]][i].tobytes() for i in range(lengths[r])), lambda key, turn: hashlib.md5(key + turn).digest(), initial=bytes(16))) for r in edges]
    rows, parents, smallest_above, edges_above = order, None, None, {}
    for depth in range(int(lengths.max(initial=0)) + 1):
        rows = rows[lengths[rows] >= depth]
        since = first[rows] + max(depth - 1, 0)
        at = np.flatnonzero(starts[since]) if depth else np.zeros(1, np.int64)
        total = lambda values: np.add.reduceat(values.astype(np.int64), at)
        n_convs, smallest = np.diff(at, append=len(rows)), np.minimum.reduceat(conv_ids[rows], at)
        goes_on = lengths[rows] > depth
        children = np.zeros(len(rows), np.int64)
        children[goes_on] = starts[first[rows[goes_on]] + depth]
        saved = (all_words[end[rows]] - all_words[since]) - (new_words[end[rows]] - new_words[since])
        n_ends = total(~goes_on)

        # Nodes that other ranges may share lie at either end.
        on = [lengths[r] >= depth for r in edges]
        edges_here = ({len(at) - 1: keys[1][depth]} if on[1] else {}) | ({0: keys[0][depth]} if on[0] else {})
        above = parents[rows[at]] if depth else np.full(1, -1)
        ends = [hashlib.sha256().hexdigest()] * len(at)
        for i in np.flatnonzero(n_ends):
            joined = ",".join(map(str, conv_ids[rows[at[i] : at[i] + n_ends[i]]].tolist()))
            ends[i] = joined if i in edges_here else hashlib.sha256(joined.encode()).hexdigest()
        for i in edges_here:
            ends[i] = ends[i] if n_ends[i] else None
        before = all_words[since] - all_words[first[rows]]
        here = all_words[first[rows] + depth] - all_words[first[rows]]
        parent_keys = [edges_above.get(i) for i in above.tolist()]
        yield {
            "depth": np.full(len(at), depth),
            "key": pa.array([edges_here.get(i) for i in range(len(at))], pa.binary()),
            "parent_key": pa.array(parent_keys, pa.binary()),
            "conv_id": smallest,
            "parent_conv_id": pa.array(smallest_above[above] if depth else [None], pa.int64(), mask=np.array([k is not None for k in parent_keys]) if depth else None),
            "n_convs": n_convs,
            "n_children": total(children),
            "n_leaves": total(leaf[rows]),
            "saved_tokens": total(saved),
            "ends": pa.array(ends, pa.string()),
            "on_first": np.arange(len(at)) == (0 if on[0] else -1),
            "on_last": np.arange(len(at)) == (len(at) - 1 if on[1] else -1),
            "is_tip": np.arange(len(at)) == (len(at) - 1 if lengths[edges[1]] == depth else -1),
            "words_before": before[at],
            "words_here": here[at],
        }
        parents = np.zeros(len(lengths), np.int64)
        parents[rows] = np.repeat(np.arange(len(at)), n_convs)
        smallest_above, edges_above = smallest, edges_here
