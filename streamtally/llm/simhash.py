"""Near-duplicates by SimHash fingerprints, found with Golay-code fuzzy hashing.

A fingerprint holds 64 bits and is cut into three segments, each padded to the
23 bits of the binary Golay code.  That code is perfect: any 23-bit word is
within three bits of exactly one of 4,096 codewords.  If two fingerprints differ
in at most four bits, some two segments hold at most two of them together, so a
word half way between the two is at most one flip away from either.  Each
fingerprint therefore gets as keys the codeword numbers of itself and of all its
one-bit neighbours, for each pair of segments; only about ten are distinct.  Two
close fingerprints share a key for certain, and whatever shares a key is compared.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamtally.llm.components import smallest_reachable
from streamtally.llm.shared_storage import stored
from streamtally.llm.text_batches import text_blocks

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
#: First bit and length of each segment.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
#: x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1, which generates the Golay code.
GENERATOR = 0b110001110101
#: A key with more fingerprints than this is compared in blocks of this size.
BLOCK = 4096


def fingerprint(text: bytes, words: int = SHINGLE_WORDS) -> int:
    """SimHash of a UTF-8 text: a bit is set if over half of the shingle hashes have it."""
    parts = text.lower().split()  # on bytes, only A-Z and ASCII white space count
    if not parts:
        return 0
    joined = b" ".join(parts)
    ends = list(accumulate(len(part) + 1 for part in parts))
    starts = [0, *ends]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a : b - 1], SEED) for a, b in zip(starts, ends[words - 1 :] or ends[-1:])), dtype="<u8")
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return int(np.packbits(bits.sum(axis=0, dtype=np.int64) * 2 > len(hashes), bitorder="little").view("<u8")[0])


def _remainder(words: np.ndarray) -> np.ndarray:
    """What is left of 23-bit words on division by the generator: 0 for codewords."""
    words = words.copy()
    for bit in range(22, 10, -1):
        words ^= ((words >> bit) & 1) * (GENERATOR << (bit - 11))
    return words


def _errors() -> np.ndarray:
    """For each remainder, the only pattern of up to three flipped bits that leaves it."""
    patterns = np.array([sum(1 << bit for bit in bits) for n in range(4) for bits in combinations(range(23), n)], dtype=np.int64)
    table = np.zeros(1 << 11, dtype=np.int64)
    table[_remainder(patterns)] = patterns
    return table


ERRORS = _errors()


def codeword_numbers(words: np.ndarray) -> np.ndarray:
    """Number (0 to 4,095) of the codeword nearest to each 23-bit word."""
    return (words ^ ERRORS[_remainder(words)]) >> 11


def fuzzy_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the fingerprints: the position of each key's fingerprint, and the key."""
    cut = [((fingerprints >> np.uint64(first)) & np.uint64((1 << n) - 1)).astype(np.int64) for first, n in SEGMENTS]
    near = [codeword_numbers(np.stack([part, *(part ^ (1 << bit) for bit in range(n))], axis=1)) for part, (_, n) in zip(cut, SEGMENTS)]
    positions, keys = [], []
    for pair, (i, j) in enumerate(combinations(range(len(SEGMENTS)), 2)):
        found = np.concatenate([(near[i] << 12) | near[j][:, :1], (near[i][:, :1] << 12) | near[j][:, 1:]], axis=1)
        found.sort(axis=1)
        new = np.ones(found.shape, dtype=bool)
        new[:, 1:] = found[:, 1:] != found[:, :-1]
        positions.append(np.nonzero(new)[0])
        keys.append(found[new] | (pair << 24))
    return np.concatenate(positions), np.concatenate(keys)


def spanning_links(fingerprints: np.ndarray, max_bits: int = MAX_BITS) -> Iterator[tuple[int, np.ndarray]]:
    """Links that connect whatever chains of close fingerprints connect, one for each fingerprint at most.

    Yields a position and those of newly reached fingerprints.  What is reached is
    not compared with the rest of its own group again, so no list of pairs arises.
    """
    left = np.arange(len(fingerprints))
    while len(left) > 1:
        waiting, left = [left[0]], left[1:]
        while waiting and len(left):
            at = waiting.pop()
            close = np.bitwise_count(fingerprints[left] ^ fingerprints[at]) <= max_bits
            if close.any():
                reached, left = left[close], left[~close]
                waiting.extend(reached)
                yield at, reached


def _links_within_keys(max_bits: int):
    """Link close fingerprints with equal keys in partitions sorted by key."""

    def within(keys: np.ndarray, prints: np.ndarray, ids: np.ndarray) -> Iterator[pa.RecordBatch]:
        starts = np.flatnonzero(np.concatenate([[True], (keys[1:] != keys[:-1]).any(axis=1)]))
        sizes = np.diff(np.append(starts, len(keys)))
        pairs = starts[sizes == 2]
        pairs = pairs[np.bitwise_count(prints[pairs] ^ prints[pairs + 1]) <= max_bits]
        low, high = [ids[pairs]], [ids[pairs + 1]]
        for start, size in zip(starts[sizes > 2], sizes[sizes > 2]):
            own = ids[start : start + size]
            for at, reached in spanning_links(prints[start : start + size], max_bits):
                low.append(np.full(len(reached), own[at]))
                high.append(own[reached])
        found = np.unique(np.stack([np.concatenate(low), np.concatenate(high)], axis=1), axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(found[:, 0], pa.int64()), pa.array(found[:, 1], pa.int64())], ["a", "b"])

    def link(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            columns = [batch.column(c).to_numpy() for c in ("key", "block", "fingerprint", "id")]
            rows = np.stack(columns, axis=1)
            rows = rows if held is None else np.concatenate([held, rows])
            # The last key may go on in the next batch.
            whole = np.flatnonzero((rows[1:, :2] != rows[:-1, :2]).any(axis=1))
            cut = whole[-1] + 1 if len(whole) else 0
            if cut:
                yield from within(rows[:cut, :2], rows[:cut, 2].view(np.uint64), rows[:cut, 3])
            held = rows[cut:]
        if held is not None and len(held):
            yield from within(held[:, :2], np.ascontiguousarray(held[:, 2]).view(np.uint64), held[:, 3])

    return link


def _keyed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        positions, keys = fuzzy_keys(batch.column("fingerprint").to_numpy().view(np.uint64))
        taken = batch.take(pa.array(positions))
        yield pa.RecordBatch.from_arrays([pa.array(keys), taken.column("fingerprint"), taken.column("id")], ["key", "fingerprint", "id"])


def close_links(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) between ids whose distinct ``fingerprint`` values (id, fingerprint) chain together.

    Keys that very many fingerprints share are cut into blocks, and every two
    blocks meet in a task of their own; none holds more than two blocks.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"the keys find up to {MAX_BITS} differing bits, not {max_bits}")
    keyed = fingerprints.select("fingerprint", "id").mapInArrow(_keyed, "key bigint, fingerprint bigint, id bigint")
    large = keyed.groupBy("key").agg(F.ceil(F.count("*") / BLOCK).alias("blocks")).where("blocks > 1")
    own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks"))
    other = F.explode(F.when(F.col("blocks").isNull(), F.array(F.lit(0).cast("bigint"))).otherwise(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)))
    met = (
        keyed.join(large, "key", "left")
        .select("key", "fingerprint", "id", "blocks", F.coalesce(own, F.lit(0)).alias("own"), other.alias("other"))
        .select("key", (F.least("own", "other") * F.coalesce("blocks", F.lit(0)) + F.greatest("own", "other")).alias("block"), "fingerprint", "id")
    )
    partitions = int(fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return met.repartition(partitions, "key", "block").sortWithinPartitions("key", "block").mapInArrow(_links_within_keys(max_bits), "a bigint, b bigint")


def with_fingerprint(documents: DataFrame, keep: dict[str, Column], text: str = "text", words: int = SHINGLE_WORDS) -> DataFrame:
    """The ``keep`` columns with the ``fingerprint`` of the whole text, as a signed 64-bit number.

    Null, empty and blank texts have fingerprint 0; texts with fewer words than a
    shingle are hashed as one.
    """
    source = documents.select(F.struct(*(c.alias(name) for name, c in keep.items())).alias("kept"), F.col(text).cast("binary").alias("text"))

    def mark(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "text"):
            found = np.array([fingerprint(t or b"", words) for t in block.column("text").to_pylist()], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([block.column("kept"), pa.array(found.view(np.int64))], ["kept", "fingerprint"])

    return source.mapInArrow(mark, f"kept {source.schema['kept'].dataType.simpleString()}, fingerprint bigint").select("kept.*", "fingerprint")


def near_duplicate_groups(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Every document with its fingerprint and the smallest id that chains of close fingerprints lead to.

    Equal fingerprints are linked, those of empty texts too.  Only distinct
    fingerprints are compared, each in the name of its smallest document.
    Repeated rows are returned as often as they come; a row without an id is in
    no group and gets a null component.
    """
    marked = stored(with_fingerprint(documents, {"doc_id": F.col(doc_id).cast("bigint")}, text, words), "fingerprints")
    distinct = stored(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("id")).where("id is not null"), "fingerprints")
    components = smallest_reachable(close_links(distinct, max_bits))
    named = distinct.join(components, distinct["id"] == components["node"], "left").select("fingerprint", F.coalesce("component", "id").alias("component_id"))
    return marked.join(named, "fingerprint", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id")
    )
