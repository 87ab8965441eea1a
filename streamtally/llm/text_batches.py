"""Texts as numpy arrays, a bounded block at a time.

Operators that work on characters receive Arrow batches from Spark.  A batch
may hold thousands of long documents, so it is cut into blocks of a bounded
number of bytes before anything is widened to integers; only a single text
longer than the bound makes a larger block.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence, Sized

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 19


def text_blocks(batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut each batch into runs of rows whose ``column`` holds about ``max_bytes`` in all."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        block = np.cumsum(sizes, dtype=np.int64) // max_bytes
        cuts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            yield batch.slice(start, end - start)


def texts_of(batch: pa.RecordBatch, column: str) -> list[str]:
    """The texts of a column, an empty text for each null."""
    return [text or "" for text in batch.column(column).to_pylist()]


def code_points(texts: list[str]) -> np.ndarray:
    """All code points of the texts, one after the other."""
    return np.frombuffer("".join(texts).encode("utf-32-le"), dtype="<u4")


def boundaries(texts: Sequence[Sized]) -> np.ndarray:
    """Where each text starts in ``code_points``; the last entry is the total length."""
    return np.concatenate([[0], np.cumsum([len(text) for text in texts], dtype=np.int64)]).astype(np.int64)
