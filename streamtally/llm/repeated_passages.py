"""Removal of long passages that stand in more than one place.

A byte goes if some string of ``LENGTH`` bytes covers it that also starts elsewhere.
Sorting every suffix of a corpus would show such strings as neighbours, but hardly
any suffix needs it.  Each window of that length has an anchor, its ``ANCHOR``-byte
string with the least hash, which depends on the window's content alone; consecutive
windows with one anchor form a run.  Equal windows thus lie in runs with equal anchors:

* Runs that are equal as a whole are repeated as a whole; counting hashes shows them.
* Different runs around equal anchors are ordered by what follows the anchor.  This is
  suffix sorting in the deep-shallow manner: multikey quicksort over a few bytes, then
  blind tries for groups that agree for longer.  Neighbours in that order share the
  longest continuation, and comparing what precedes the anchor tells which windows agree.
* Anchors with very many different runs, such as around a passage that a large part of
  the corpus quotes, have the hashes of their single windows counted instead, so that
  no task has to hold them all.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamtally.llm.shared_storage import stored
from streamtally.llm.text_batches import text_blocks

LENGTH = 400
ANCHOR = 144
SHALLOW = 4
#: Different runs around one anchor that are compared in one task.
SORTED_TOGETHER = 1000

_BASE = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(3).integers(1, 1 << 63, 256, dtype=np.uint64)


def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base, dtype=np.uint64)
    powers[:1] = 1
    return np.multiply.accumulate(powers)


class Hasher:
    """Hashes of any substrings of a block of bytes, by one pass over the block."""

    def __init__(self, data: np.ndarray):
        n = len(data) + 1
        self.before = np.zeros(n, dtype=np.uint64)
        np.cumsum(_BYTE_VALUES[data] * _powers(_BASE, n)[:-1], out=self.before[1:])
        self.shift = _powers(pow(_BASE, -1, 1 << 64), n)

    def __call__(self, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
        """Hash of the bytes from ``start`` up to ``end``."""
        x = (self.before[end] - self.before[start]) * self.shift[start]
        x = (x ^ (x >> np.uint64(32))) * np.uint64(_BASE)
        return x ^ (x >> np.uint64(29))


def runs(data: np.ndarray, ends: np.ndarray, length: int = LENGTH, anchor: int = ANCHOR) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor, for texts that end at ``ends`` in ``data``.

    Returns for each run the start of its first window, the number of windows, the
    anchor's place, the anchor's hash and the hash of all bytes that the run covers.
    """
    n = len(data) - length + 1
    if n <= 0:
        return tuple(np.zeros(0, dtype=t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
    hashed = Hasher(data)
    every = hashed(slice(0, len(data) - anchor + 1), slice(anchor, None))
    bits = np.uint64(len(data).bit_length())
    place = np.uint64((1 << int(bits)) - 1)
    least = (every & ~place) | np.arange(len(every), dtype=np.uint64)  # the leftmost of equals is the least
    width, reach = length - anchor + 1, 1
    while reach * 2 <= width:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    if width > reach:
        least = np.minimum(least[: reach - width], least[width - reach :])
    at = (least & place).astype(np.int64)
    left = np.repeat(ends, np.diff(ends, prepend=0))[:n] - np.arange(n)
    whole = left >= length
    first = whole.copy()
    first[1:] &= (at[1:] != at[:-1]) | ~whole[:-1]
    start = np.flatnonzero(first)
    last = whole.copy()
    last[:-1] &= first[1:] | ~whole[1:]
    windows = np.flatnonzero(last) - start + 1
    return start, windows, at[start], every[at[start]], hashed(start, start + windows - 1 + length)


def multikey_groups(keys: list[bytes], depth: int, until: int) -> Iterator[list[int]]:
    """Multikey quicksort of keys that agree up to ``depth``: ordered groups that agree up to ``until``."""
    waiting = [(list(range(len(keys))), depth)]
    while waiting:
        items, depth = waiting.pop()
        if len(items) < 2 or depth == until:
            if items:
                yield items
            continue
        pivot = keys[items[len(items) // 2]][depth]
        parts: tuple[list[int], ...] = ([], [], [])
        for i in items:
            parts[(keys[i][depth] >= pivot) + (keys[i][depth] > pivot)].append(i)
        waiting += [(parts[2], depth), (parts[1], depth + 1), (parts[0], depth)]


class _Branch:
    """A place where keys part: how many bytes they share, and what follows each next byte."""

    def __init__(self, depth: int, following: dict[int, _Branch | int]):
        self.depth, self.following = depth, following


def blind_trie_order(items: list[int], keys: list[bytes]) -> list[int]:
    """Order items by a trie that knows only the bytes at which different keys part."""
    root: _Branch | int = items[0]
    for item in items[1:]:
        key, node = keys[item], root
        # Go down blindly to some leaf: none shares more with the key.
        while isinstance(node, _Branch):
            node = node.following[key[node.depth]] if key[node.depth] in node.following else next(iter(node.following.values()))
        depth = common_prefix(key, keys[node])
        other, above, node = keys[node][depth], None, root
        while isinstance(node, _Branch) and node.depth < depth:
            above, node = node, node.following[key[node.depth]]
        if isinstance(node, _Branch) and node.depth == depth:
            node.following[key[depth]] = item
            continue
        branch = _Branch(depth, {other: node, key[depth]: item})
        if above is None:
            root = branch
        else:
            above.following[key[above.depth]] = branch
    order, waiting = [], [root]
    while waiting:
        node = waiting.pop()
        if isinstance(node, _Branch):
            waiting += [node.following[byte] for byte in sorted(node.following, reverse=True)]
        else:
            order.append(node)
    return order


def common_prefix(a: bytes, b: bytes) -> int:
    """Length of the longest common prefix."""
    n = min(len(a), len(b))
    return n - ((int.from_bytes(a[:n]) ^ int.from_bytes(b[:n])).bit_length() + 7) // 8


def deep_shallow_order(strings: list[bytes], shared: int) -> list[int]:
    """Order of strings that agree in their first ``shared`` bytes; equal ones stay as they come."""
    longest = max(map(len, strings))
    # Of equal length and all different, so that no key is the beginning of another.
    keys = [s.ljust(longest, b"\0") + i.to_bytes(4) for i, s in enumerate(strings)]
    return [i for group in multikey_groups(keys, shared, min(shared + SHALLOW, longest)) for i in blind_trie_order(group, keys)]


def repeated_windows(covered: list[bytes], before: list[int], length: int = LENGTH, anchor: int = ANCHOR) -> list[list[tuple[int, int]]]:
    """For runs around equal anchors, which of their windows stand in another of the runs too.

    ``covered`` holds each run's bytes and ``before`` how many of them precede the
    anchor.  Returns ranges (first, number of windows) within each run.
    """
    right = [bytes_[n:] for bytes_, n in zip(covered, before)]
    left = [bytes_[:n][::-1] for bytes_, n in zip(covered, before)]
    order = deep_shallow_order(right, anchor)
    shared = [common_prefix(right[a], right[b]) for a, b in zip(order, order[1:])]
    found: list[list[tuple[int, int]]] = [[] for _ in covered]
    for at, own in enumerate(order):
        # A window is named by how many of its bytes precede the anchor.
        fewest = length - len(right[own])
        for step in (-1, 1):
            other, after, reached = at, length, fewest - 1
            while 0 <= other + step < len(order):
                after = min(after, shared[min(other, other + step)])
                other += step
                least = max(fewest, length - after)
                if least > before[own] or reached == before[own]:
                    break  # what follows agrees ever less
                most = common_prefix(left[own], left[order[other]])
                if most > reached and most >= least:
                    found[own].append((before[own] - most, most - least + 1))
                    reached = most
    return found


def _texts_as_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[bytes], np.ndarray, np.ndarray]]:
    for block in text_blocks(batches, "text"):
        texts = [text or b"" for text in block.column("text").to_pylist()]
        yield block, texts, np.frombuffer(b"".join(texts), np.uint8), np.cumsum([len(text) for text in texts])


def _find_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block, texts, data, ends in _texts_as_blocks(batches):
        start, windows, place, anchor, content = runs(data, ends)
        text = np.searchsorted(ends, start, side="right")
        begin = (ends - [len(t) for t in texts])[text]
        columns = {
            "row": block.column("row").take(pa.array(text)),
            "start": pa.array((start - begin).astype(np.int32)),
            "windows": pa.array(windows.astype(np.int32)),
            "before": pa.array((place - start).astype(np.int32)),
            "anchor": pa.array(anchor.view(np.int64)),
            "content": pa.array(content.view(np.int64)),
        }
        yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))


def _fetch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Bytes of the wanted runs; hashes of single windows instead where there are too many runs."""
    names = ("anchor", "row", "start", "before", "covered", "window")
    kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.binary(), pa.int64())
    for block in text_blocks(batches, "text"):
        rows = []
        for row, text, wanted in zip(*(block.column(c).to_pylist() for c in ("row", "text", "wanted"))):
            for run in wanted:
                start, windows = run["start"], run["windows"]
                covered = text[start : start + windows - 1 + LENGTH]
                if run["crowded"]:
                    hashes = Hasher(np.frombuffer(covered, np.uint8))(slice(0, windows), slice(LENGTH, None))
                    rows += [(run["anchor"], row, start + i, None, None, h) for i, h in enumerate(hashes.view(np.int64).tolist())]
                else:
                    rows.append((run["anchor"], row, start, run["before"], covered, None))
        for i in range(0, len(rows), 20_000):
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows[i : i + 20_000]), kinds)], names)


def _compare_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated windows of runs that come sorted by anchor."""
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
    found = []
    for _, group in groupby(rows, key=lambda r: r[0]):
        _, ids, starts, before, covered = zip(*group)
        for row, start, ranges in zip(ids, starts, repeated_windows(covered, before)):
            found += [(row, start + first, windows) for first, windows in ranges]
        if len(found) > 10_000:
            yield _marks(found)
            found = []
    if found:
        yield _marks(found)


def _marks(found: list[tuple[int, int, int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*found), (pa.int64(), pa.int32(), pa.int32()))], ["row", "start", "windows"])


def repeated(texts: DataFrame) -> DataFrame:
    """Ranges of repeated windows (row, start, windows) in ``texts`` (row, text as bytes)."""
    partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = stored(texts.mapInArrow(_find_runs, "row bigint, start int, windows int, before int, anchor bigint, content bigint"), "runs")
    contents = found.groupBy("anchor", "content").agg(F.count("*").alias("copies"), F.min(F.struct("row", "start", "windows", "before")).alias("run"))
    contents = stored(contents, "runs")
    whole = found.join(contents.where("copies > 1").select("anchor", "content"), ["anchor", "content"]).select("row", "start", "windows")

    varied = contents.groupBy("anchor").agg(F.count("*").alias("contents")).where("contents > 1")
    wanted = contents.join(varied, "anchor").select("run.*", "anchor", (F.col("contents") > SORTED_TOGETHER).alias("crowded"))
    wanted = wanted.groupBy("row").agg(F.collect_list(F.struct("start", "windows", "before", "anchor", "crowded")).alias("wanted"))
    fetched = texts.join(wanted, "row").mapInArrow(_fetch, "anchor bigint, row bigint, start int, before int, covered binary, window bigint")
    fetched = stored(fetched, "runs")

    few = fetched.where("window is null").select("anchor", "row", "start", "before", "covered")
    sorted_runs = few.repartition(partitions, "anchor").sortWithinPartitions("anchor")
    compared = sorted_runs.mapInArrow(_compare_runs, "row bigint, start int, windows int")
    crowded = fetched.where("window is not null").select("anchor", "window", "row", "start")
    again = crowded.groupBy("anchor", "window").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    single = crowded.join(again, ["anchor", "window"]).select("row", "start", F.lit(1).alias("windows"))
    return whole.unionByName(compared).unionByName(single)


def _cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in text_blocks(batches, "text"):
        kept, removed, spans = [], [], []
        for text, starts, windows in zip(*(block.column(c).to_pylist() for c in ("text", "starts", "windows"))):
            parts, at, n = [], 0, 0
            for start, end in sorted((a, a + w - 1 + LENGTH) for a, w in zip(starts or (), windows or ())):
                if start > at or (start == at == 0):
                    parts.append(text[at:start])
                    n += 1
                at = max(at, end)
            parts.append((text or b"")[at:])
            kept.append(b"".join(parts))
            removed.append(len(text or b"") - len(kept[-1]))
            spans.append(n)
        columns = {
            "doc_id": block.column("doc_id"),
            "n_bytes": pa.array([r + len(k) for r, k in zip(removed, kept)], pa.int64()),
            "n_removed": pa.array(removed, pa.int64()),
            "n_spans": pa.array(spans, pa.int64()),
            "kept_sha256": pa.array([hashlib.sha256(k).hexdigest() for k in kept], pa.string()),
            "kept": pa.array(kept, pa.binary()),
        }
        yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))


def remove_repeated(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """What is left of every text without its repeated passages.

    Returns n_bytes, n_removed, n_spans (stretches removed), kept_sha256 and the
    ``kept`` bytes, which may end within a character.  Null texts count as empty.  A
    text of at least ``LENGTH`` bytes that has an exact copy goes whole, and so do both
    copies of a repeated row.
    """
    texts = documents.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"))
    # Repeated rows share a number, and so do their results.
    texts = texts.select(F.xxhash64("doc_id", "text").alias("row"), "doc_id", "text")
    marks = repeated(texts.where(F.octet_length("text") >= LENGTH).select("row", "text"))
    marks = marks.groupBy("row").agg(F.collect_list("start").alias("starts"), F.collect_list("windows").alias("windows"))
    return texts.join(marks, "row", "left").select("doc_id", "text", "starts", "windows").mapInArrow(
        _cut, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string, kept binary"
    )
