"""Language identification with error-correcting output codes.

Every language gets a codeword of +1/-1 bits.  For each bit one binary
classifier over hashed character n-grams tells the languages with +1 from those
with -1; its weights are log odds, computed from n-gram counts that Spark sums
over all training documents.  A text is decoded to the codeword with the least
total loss, where each bit counts by how well its classifier separates the
training languages.  If the runner-up is nearly as close, the result is flagged.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamtally.llm.text_batches import boundaries, code_points, text_blocks, texts_of

UNDETERMINED = "und"
BUCKETS = 1 << 13
EXHAUSTIVE_UP_TO = 5
#: Turns a classifier's mean log odds for one n-gram into the scale of its loss.
MARGIN_SCALE = 12.0
AMBIGUOUS_BELOW = 0.2

_STEP = np.uint32(0x9E3779B1)
_SHIFT = np.uint32(32 - 13)


def ngram_counts(texts: list[str]) -> np.ndarray:
    """Counts of hashed one- to three-character n-grams: one row for each text.

    Case and digits carry no information and are folded.  N-grams do not cross texts.
    """
    lowered = [text.lower() + "  " for text in texts]
    codes = code_points(lowered)
    codes = np.where((codes >= 48) & (codes < 58), np.uint32(48), codes).astype(np.uint32)
    ends = boundaries(lowered)
    row = np.repeat(np.arange(len(texts), dtype=np.int64) * BUCKETS, np.diff(ends))
    counts = np.zeros(len(texts) * BUCKETS, dtype=np.int64)
    rolled = np.zeros_like(codes)
    for size in (1, 2, 3):
        length = len(codes) - size + 1
        rolled = rolled[:length] * _STEP + codes[size - 1 :] + np.uint32(size)
        mixed = (rolled ^ (rolled >> np.uint32(15))) * np.uint32(0x85EBCA6B)
        counts += np.bincount(row[:length] + (mixed >> _SHIFT), minlength=len(counts))
    return counts.reshape(len(texts), BUCKETS)


def code_matrix(languages: int) -> np.ndarray:
    """Codewords (+1/-1), one row for each language.

    Few languages get every distinct split as a bit; more get random splits, the
    best of several fixed draws by the least distance between two codewords.
    """
    if languages <= EXHAUSTIVE_UP_TO:
        splits = np.arange(max(1, 2 ** (languages - 1) - 1))
        bits = [np.ones_like(splits), *((splits >> i) & 1 for i in range(languages - 1))]
        return np.stack(bits[:languages]) * 2 - 1
    rng = np.random.default_rng(7)
    length = int(np.ceil(10 * np.log2(languages)))
    best, best_distance = None, -1
    for _ in range(50):
        code = rng.integers(0, 2, (languages, length)) * 2 - 1
        code[0, np.abs(code.sum(axis=0)) == languages] *= -1
        distance = ((length - code @ code.T) // 2 + np.eye(languages, dtype=int) * length).min()
        if distance > best_distance:
            best, best_distance = code, distance
    return best


@dataclass(frozen=True)
class LanguageModel:
    """Languages, their codewords, and each bit's n-gram weights and reliability."""

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    reliability: np.ndarray

    @classmethod
    def from_counts(cls, languages: list[str], counts: np.ndarray) -> LanguageModel:
        """Fit the bit classifiers from n-gram counts, one row for each language."""
        code = code_matrix(len(languages))
        shares = (counts + 0.5) / (counts + 0.5).sum(axis=1, keepdims=True)
        side = lambda sign: (code.T == sign) @ shares / np.maximum((code.T == sign).sum(axis=1, keepdims=True), 1)
        above, below = side(1), side(-1)
        weights = np.where(below.sum(axis=1, keepdims=True) > 0, np.log(np.maximum(above, 1e-12) / np.maximum(below, 1e-12)), 1.0)
        separation = np.maximum((code * (shares @ weights.T)).min(axis=0), 1e-3)
        return cls(languages, code, weights.astype(np.float32), separation / separation.sum())

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language, score from 0 to 1 and ambiguity flag of each text."""
        counts = ngram_counts(texts).astype(np.float32)
        margins = counts @ self.weights.T / np.maximum(counts.sum(axis=1, keepdims=True), 1)
        losses = np.logaddexp(0, -MARGIN_SCALE * margins[:, None, :] * self.code[None, :, :]) @ self.reliability
        closeness = np.exp(-4 * (losses - losses.min(axis=1, keepdims=True)))
        closeness /= closeness.sum(axis=1, keepdims=True)
        best = closeness.argmax(axis=1)
        score = closeness[np.arange(len(texts)), best]
        ranked = np.sort(closeness, axis=1)
        ambiguous = (ranked[:, -1] - ranked[:, -2] < AMBIGUOUS_BELOW) if len(self.languages) > 1 else np.zeros(len(texts), bool)
        lettered = np.array([any(map(str.isalpha, text)) for text in texts], dtype=bool)
        names = [self.languages[i] if known else UNDETERMINED for i, known in zip(best, lettered)]
        return names, np.where(lettered, score, 0.0).astype(float), ambiguous & lettered


def fit(documents: DataFrame, text: str = "text", lang: str = "lang") -> LanguageModel | None:
    """Learn from every row with a language and a text; None if there is no such row.

    Each task sums the counts of what it reads, so what is shuffled and what
    reaches the driver is bounded by languages times n-gram buckets.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for block in text_blocks(batches, "text"):
            counts = ngram_counts(texts_of(block, "text"))
            names = np.array(block.column("lang").to_pylist(), dtype=object)
            for name in set(names):
                totals[name] = totals.get(name, 0) + counts[names == name].sum(axis=0)
        for name, total in totals.items():
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_pydict(
                {"lang": pa.array([name] * len(used), pa.string()), "bucket": used.astype(np.int32), "n": total[used]}
            )

    rows = (
        documents.select(F.col(text).alias("text"), F.col(lang).alias("lang"))
        .where("lang is not null and text is not null")
        .mapInArrow(count, "lang string, bucket int, n bigint")
        .groupBy("lang", "bucket")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    languages = sorted(set(rows.column("lang").to_pylist()))
    if not languages:
        return None
    counts = np.zeros((len(languages), BUCKETS))
    place = {name: i for i, name in enumerate(languages)}
    counts[[place[name] for name in rows.column("lang").to_pylist()], rows.column("bucket").to_numpy()] = rows.column("n").to_numpy()
    return LanguageModel.from_counts(languages, counts)


def identify(documents: DataFrame, model: LanguageModel | None, keep: dict[str, Column], text: str = "text") -> DataFrame:
    """Predict the language of every whole text.

    Returns the ``keep`` columns with ``lang_pred``, ``score`` and ``ambiguous``.
    A null text, a text without a letter, and any text without a model give
    ``und`` with score 0.  Equal texts get equal results.
    """
    source = documents.select(F.struct(*(c.alias(name) for name, c in keep.items())).alias("kept"), F.col(text).alias("text"))

    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "text"):
            texts = texts_of(block, "text")
            names, score, ambiguous = model.predict(texts) if model else ([UNDETERMINED] * len(texts), np.zeros(len(texts)), np.zeros(len(texts), bool))
            yield pa.RecordBatch.from_arrays(
                [block.column("kept"), pa.array(names, pa.string()), pa.array(score), pa.array(ambiguous)],
                ["kept", "lang_pred", "score", "ambiguous"],
            )

    kept = source.schema["kept"].dataType.simpleString()
    found = source.mapInArrow(predict, f"kept {kept}, lang_pred string, score double, ambiguous boolean")
    return found.select("kept.*", "lang_pred", "score", "ambiguous")
