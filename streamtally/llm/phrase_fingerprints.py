"""Document fingerprints by locally consistent parsing.

A text is cut into short phrases, each phrase gets a name that depends only on its
content, and the sequence of names is cut again, level by level.  Where to cut is
decided by deterministic coin tossing: each symbol is replaced by the lowest bit in
which it differs from its left neighbour, a few times over, until the labels are
tiny; a phrase starts at every local maximum.  A cut thus depends on a few symbols
around it and not on its offset, so equal passages get equal names inside, wherever
they stand.  The fingerprint is a fixed-size sketch of the names, repeats included.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamtally.llm.text_batches import boundaries, code_points, text_blocks, texts_of

#: Places of a fingerprint; each takes four hexadecimal digits.
SLOTS = 64
#: Names of lower levels stand for syllables that any two texts share.
FIRST_LEVEL = 2
LONG_RUN = 4
TOSSES = 3

_MIX = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.random.default_rng(5).integers(1, 1 << 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _MIX
    return x ^ (x >> np.uint64(29))


def _toss_table() -> np.ndarray:
    """New label for each left neighbour (high byte) and symbol (low byte)."""
    left, own = np.divmod(np.arange(1 << 16), 256)
    lowest = np.bitwise_count(((left ^ own) & -(left ^ own)) - 1) % 8
    return (2 * lowest + ((own >> lowest) & 1)).astype(np.uint8)


_TOSS = _toss_table()


def _phrase_starts(symbols: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Where phrases start; ``first`` marks the first symbol of each text, neighbours differ."""
    left = np.concatenate([[np.uint64(0)], symbols[:-1]])
    left[first] = 0
    differs = symbols ^ left
    lowest = np.bitwise_count((differs & (~differs + np.uint64(1))) - np.uint64(1))
    labels = 2 * (lowest & 63) + ((symbols >> (lowest & 63)) & np.uint64(1)).astype(np.uint8)
    for _ in range(TOSSES):
        pairs = labels.astype(np.uint16)
        pairs[1:] |= labels[:-1].astype(np.uint16) << 8
        pairs[first] &= 255
        labels = _TOSS[pairs]
    peak = (labels[1:-1] > labels[:-2]) & (labels[1:-1] > labels[2:])
    # The second and the last symbol of a text never start a phrase, so a phrase has at least two.
    starts = first.copy()
    starts[1:-1] |= peak & ~first[:-2] & ~first[2:]
    return np.flatnonzero(starts)


def phrase_names(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Text number and name of every phrase from ``FIRST_LEVEL`` up, of each symbol of a long run, and of each text as a whole."""
    names = code_points(texts).astype(np.uint64) + np.uint64(1)
    owner = np.repeat(np.arange(len(texts), dtype=np.int64), np.diff(boundaries(texts)))
    found: list[tuple[np.ndarray, np.ndarray]] = []
    level = 0
    while len(names):
        # A run of one symbol becomes a single symbol that knows the run's length.
        start = np.flatnonzero(np.concatenate([[True], (names[1:] != names[:-1]) | (owner[1:] != owner[:-1])]))
        runs = np.diff(np.append(start, len(names)))
        names, owner = names[start], owner[start]
        if level < FIRST_LEVEL:
            # Long runs would otherwise end up in one name, which any change of length changes.
            repeated = runs >= LONG_RUN
            found.append((np.repeat(owner[repeated], runs[repeated]), np.repeat(_mixed(names[repeated]), runs[repeated])))
        runs = runs.astype(np.uint64)
        long = runs > 1
        names[long] = _mixed(names[long] + runs[long] * _MIX)
        first = np.concatenate([[True], owner[1:] != owner[:-1]])
        alone = first & np.concatenate([first[1:], [True]])
        found.append((owner[alone], _mixed(names[alone])))
        names, owner, first = names[~alone], owner[~alone], first[~alone]
        if not len(names):
            break
        start = _phrase_starts(names, first)
        place = np.arange(len(names)) - np.repeat(start, np.diff(np.append(start, len(names))))
        names = _mixed(np.add.reduceat(names * _MULTIPLIERS[place & 63], start))
        owner = owner[start]
        level += 1
        if level >= FIRST_LEVEL:
            found.append((owner, _mixed(names)))
    return tuple(np.concatenate(part) for part in zip(*found)) if found else (np.zeros(0, np.int64), np.zeros(0, np.uint64))


def _numbered(owner: np.ndarray, names: np.ndarray) -> np.ndarray:
    """Names that also tell a text's first occurrence from its second, and so on."""
    order = np.argsort(names ^ _mixed(owner.astype(np.uint64) + _MIX))
    same = (names[order][1:] == names[order][:-1]) & (owner[order][1:] == owner[order][:-1])
    at = np.arange(len(order))
    start = np.maximum.accumulate(np.where(np.concatenate([[True], ~same]), at, 0)) if len(order) else at
    numbered = np.empty_like(names)
    numbered[order] = _mixed(names[order] + (at - start).astype(np.uint64) * _MIX)
    return numbered


def sketches(texts: list[str]) -> np.ndarray:
    """A row of ``SLOTS`` numbers for each text: the least name in each slot, 0 for none."""
    owner, names = phrase_names(texts)
    names = _numbered(owner, names)
    place = owner.astype(np.uint64) * np.uint64(SLOTS) + (names >> np.uint64(58))
    low = np.uint64((1 << 34) - 1)
    both = np.sort((place << np.uint64(34)) | (names & low))
    place = both >> np.uint64(34)
    least = np.concatenate([[True], place[1:] != place[:-1]]) if len(both) else np.zeros(0, bool)
    table = np.zeros(len(texts) * SLOTS, dtype=np.uint16)
    table[place[least].astype(np.int64)] = (both[least] & low) % np.uint64(65535) + np.uint64(1)
    return table.reshape(len(texts), SLOTS)


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Share of equal slots among those that either sketch fills; 1 if both are empty."""
    filled = ((a | b) > 0).sum(axis=1)
    return np.where(filled > 0, ((a == b) & (a > 0)).sum(axis=1) / np.maximum(filled, 1), 1.0)


def written(sketch: np.ndarray) -> list[str]:
    """Sketches as hexadecimal strings."""
    return [row.astype(">u2").tobytes().hex() for row in sketch]


def _in_order(documents: DataFrame) -> DataFrame:
    """Rows (doc_id, text) in tasks that each hold a range of ids from high to low, and after it the next document.

    The document after the lowest is the highest.  Ranges come from quantiles of the
    ids, and only one id for each range passes through the driver, so that the texts
    are shuffled just once.
    """
    spark = documents.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    lowest = -(1 << 63)
    rows = documents.select(F.coalesce("doc_id", F.lit(lowest)).alias("place"), "doc_id", "text")
    places = rows.select(F.col("place").cast("double").alias("at"))
    quantiles = places.approxQuantile("at", [i / parts for i in range(1, parts)], 0.1 / parts)
    cuts = [-float("inf"), *sorted(set(quantiles) or {0.0}), float("inf")]
    ranged = Bucketizer(splits=cuts, inputCol="at", outputCol="range").transform(rows.withColumn("at", F.col("place").cast("double")))
    ranged = ranged.select("place", "doc_id", "text", F.col("range").cast("int").alias("range"))
    heads = sorted((r["range"], r["head"]) for r in ranged.groupBy("range").agg(F.max("place").alias("head")).collect())
    above = [(head, heads[(i + 1) % len(heads)][0]) for i, (_, head) in enumerate(heads)]
    guests = F.broadcast(spark.createDataFrame(above, "place bigint, guest_in int"))
    home = F.struct(F.col("range"), F.lit(False).alias("guest"))
    both = F.array(home, F.struct(F.col("guest_in").alias("range"), F.lit(True).alias("guest")))
    dealt = ranged.join(guests, "place", "left").select("place", "doc_id", "text", F.explode(F.when(F.col("guest_in").isNull(), F.array(home)).otherwise(both)).alias("to"))
    dealt = dealt.select("place", "doc_id", "text", "to.range", "to.guest")
    return dealt.repartitionById(len(cuts) - 1, F.col("range")).sortWithinPartitions("guest", F.desc("place")).select("doc_id", "text", "guest")


def _compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: tuple[list, list[str], np.ndarray] | None = None
    for block in text_blocks(batches, "text"):
        # Of repeated rows that come as the next document, the first is enough.
        own = np.flatnonzero(~block.column("guest").to_numpy(zero_copy_only=False))
        last = len(own) < block.num_rows
        block = block.slice(0, len(own) + last)
        ids, texts = block.column("doc_id").to_pylist(), texts_of(block, "text")
        sketch = sketches(texts)
        if held:
            ids, texts, sketch = held[0] + ids, held[1] + texts, np.concatenate([held[2], sketch])
        if len(ids) > 1:
            edited = [text[: len(text) - len(text) // 3] + after[: len(text) // 3] for text, after in zip(texts, texts[1:])]
            changed = sketches(edited)
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": pa.array(ids[:-1], pa.int64()),
                    "n_chars": pa.array([len(text) for text in texts[:-1]], pa.int64()),
                    "edited_sha256": [hashlib.sha256(text.encode()).hexdigest() for text in edited],
                    "fingerprint": written(sketch[:-1]),
                    "edited_fingerprint": written(changed),
                    "near_edited": likeness(sketch[:-1], changed),
                    "near_next": likeness(sketch[:-1], sketch[1:]),
                }
            )
        if last:
            return
        held = ids[-1:], texts[-1:], sketch[-1:]


def compare_with_edits(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint every whole text, and what it becomes when its last third is overwritten.

    The new ending is the beginning of the document with the next lower id.  Returns
    the digest and fingerprint of the edited text, and how like the text's own
    fingerprint are those of the edited text and of the next document.  Null texts
    count as empty; empty texts have an all-zero fingerprint.  Of repeated ids, each
    row follows another.  A row without an id comes after all others.
    """
    rows = documents.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text"))
    schema = "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return _in_order(rows).mapInArrow(_compare, schema)
