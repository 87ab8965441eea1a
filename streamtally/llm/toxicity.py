"""Toxicity scores from averaged subword embeddings.

A text is a bag of character n-grams (three to six characters, with word ends
marked).  The n-grams whose document frequencies differ most between toxic and
clean training texts get an embedding each; a text's vector is the average of
the embeddings it contains, with one base vector that every text has, and a
linear softmax turns it into a probability.  Embeddings and softmax are trained
together.  A misspelt insult shares most of its n-grams with the known word and
so lands near it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamtally.llm.text_batches import boundaries, code_points, text_blocks, texts_of

BUCKET_BITS = 20
SIZES = (3, 4, 5, 6)
VOCABULARY = 3000
DIMENSIONS = 12
EPOCHS = 150
#: Labelled documents of either class that a model is fitted on at most.
MAX_DOCUMENTS_PER_CLASS = 2000
#: Tasks over the training sample; each sends one frequency vector for either class.
SAMPLE_TASKS = 6

_STEP = np.uint32(0x01000193)
_MIX = np.uint32(0x9E3779B1)


def subwords(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram size: text number and bucket of every n-gram, in text order.

    Words are runs of letters and digits in lower case.  An n-gram lies within a
    word, or takes in the blank before or after it.
    """
    padded = [f" {text.lower()} " for text in texts]
    codes = code_points(padded)
    in_word = ((codes >= 97) & (codes <= 122)) | ((codes >= 48) & (codes <= 57)) | ((codes >= 0xC0) & ((codes < 0x2000) | (codes > 0x206F)) & (codes != 0x3000))
    codes = np.where(in_word, codes, np.uint32(32)).astype(np.uint32)
    text_number = np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(boundaries(padded)))
    rolled = codes[:-1] * _STEP + codes[1:]
    inner = np.ones(max(len(codes) - 1, 0), dtype=bool)
    for size in range(3, SIZES[-1] + 1):
        length = max(len(codes) - size + 1, 0)
        inner = inner[:length] & in_word[size - 2 : size - 2 + length]
        rolled = rolled[:length] * _STEP + codes[size - 1 :]
        at = np.flatnonzero(inner)
        mixed = rolled[at] * _MIX
        yield text_number[at], ((mixed ^ (mixed >> np.uint32(13))) * _MIX) >> np.uint32(32 - BUCKET_BITS)


@dataclass(frozen=True)
class ToxicityModel:
    """What each n-gram bucket adds to the log odds, whether it has an embedding, and the base log odds."""

    gains: np.ndarray
    known: np.ndarray
    base: float
    bias: float

    def scores(self, texts: list[str]) -> np.ndarray:
        """Probability that each text is toxic."""
        total, n = np.full(len(texts), self.base), np.ones(len(texts))
        for number, bucket in subwords(texts):
            hit = self.known[bucket]
            number, bucket = number[hit], bucket[hit]
            total += np.bincount(number, weights=self.gains[bucket], minlength=len(texts))
            n += np.bincount(number, minlength=len(texts))
        return 1 / (1 + np.exp(-np.clip(total / n + self.bias, -50, 50)))


def train(shares: np.ndarray, toxic: np.ndarray, seed: int = 11) -> tuple[np.ndarray, float]:
    """Fit embeddings and softmax together, by Adam over all texts at once.

    ``shares`` has a row for each text and a column for each embedding: the part
    that it has in the text's average.  Returns each embedding's projection on the
    softmax, and the bias.  Both classes weigh the same.
    """
    rng = np.random.default_rng(seed)
    weight = np.where(toxic == 1, 0.5 / toxic.sum(), 0.5 / (1 - toxic).sum()).astype(np.float32)
    wanted = np.stack([1 - toxic, toxic], axis=1).astype(np.float32)
    values = [rng.normal(0, 0.1, shape).astype(np.float32) for shape in ((shares.shape[1], DIMENSIONS), (DIMENSIONS, 2), (2,))]
    first, second = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    for step in range(1, EPOCHS + 1):
        embeddings, softmax, bias = values
        average = shares @ embeddings
        logits = average @ softmax + bias
        p = np.exp(logits - logits.max(axis=1, keepdims=True))
        error = (p / p.sum(axis=1, keepdims=True) - wanted) * weight[:, None]
        gradients = [shares.T @ (error @ softmax.T) + 1e-6 * embeddings, average.T @ error + 1e-4 * softmax, error.sum(axis=0)]
        for i, g in enumerate(gradients):
            first[i] = 0.9 * first[i] + 0.1 * g
            second[i] = 0.99 * second[i] + 0.01 * g * g
            values[i] = values[i] - 0.05 * (first[i] / (1 - 0.9**step)) / (np.sqrt(second[i] / (1 - 0.99**step)) + 1e-8)
    embeddings, softmax, bias = values
    return embeddings @ (softmax[:, 1] - softmax[:, 0]), float(bias[1] - bias[0])


def fit(documents: DataFrame, labels: DataFrame, max_per_class: int = MAX_DOCUMENTS_PER_CLASS) -> ToxicityModel | None:
    """Learn from ``documents`` (doc_id, text) and ``labels`` (doc_id, toxic); None without both classes.

    At most ``max_per_class`` labelled documents of either class are used, chosen by
    a hash of their ids.  Rows whose label is neither 0 nor 1 are not used.
    """
    labelled = labels.where("toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    chosen = [labelled.where(F.col("toxic") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_per_class) for k in (0, 1)]
    sample = (
        documents.select("doc_id", "text")
        .join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id")
        .select("text", "toxic")
        .repartition(SAMPLE_TASKS)
        .checkpoint()
    )

    def frequencies(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, n = np.zeros((2, 1 << BUCKET_BITS), dtype=np.int32), np.zeros(2, dtype=np.int64)
        for block in text_blocks(batches, "text"):
            toxic = block.column("toxic").to_numpy()
            n += np.bincount(toxic, minlength=2)
            for number, bucket in subwords(texts_of(block, "text")):
                once = np.unique((number.astype(np.int64) << BUCKET_BITS) | bucket)
                for k in (0, 1):
                    seen[k] += np.bincount(once[toxic[once >> BUCKET_BITS] == k] & ((1 << BUCKET_BITS) - 1), minlength=1 << BUCKET_BITS).astype(np.int32)
        for k in (0, 1):
            used = np.flatnonzero(seen[k] > 0)
            yield pa.RecordBatch.from_pydict({"toxic": np.full(len(used) + 1, k, np.int32), "bucket": np.append(used, -1).astype(np.int32), "n": np.append(seen[k][used], n[k]).astype(np.int64)})

    counted = sample.mapInArrow(frequencies, "toxic int, bucket int, n bigint")
    counted = counted.groupBy("bucket").agg(*(F.sum(F.when(F.col("toxic") == k, F.col("n")).otherwise(0)).alias(f"n{k}") for k in (0, 1)))
    sizes = counted.where("bucket = -1").first()
    if not sizes or not sizes["n0"] or not sizes["n1"]:
        return None
    rate = [(F.col(f"n{k}") + 0.5) / (sizes[f"n{k}"] + 1.0) for k in (0, 1)]
    pooled = (rate[0] + rate[1]) / 2
    apart = F.abs(rate[1] - rate[0]) / F.sqrt(pooled * (1 - pooled / 1.01))
    top = counted.where("bucket >= 0 and n0 + n1 >= 3").orderBy(apart.desc(), "bucket").limit(VOCABULARY).toArrow()
    buckets = np.sort(top.column("bucket").to_numpy())
    place = np.full(1 << BUCKET_BITS, -1, dtype=np.int32)
    place[buckets] = np.arange(len(buckets))

    def bags(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = len(buckets) + 1
        for block in text_blocks(batches, "text"):
            counts = np.zeros(block.num_rows * width)
            for number, bucket in subwords(texts_of(block, "text")):
                known = place[bucket] >= 0
                counts += np.bincount(number[known].astype(np.int64) * width + place[bucket[known]], minlength=len(counts))
            counts = counts.reshape(-1, width)
            counts[:, -1] = 1  # the base vector
            shares = (counts / counts.sum(axis=1, keepdims=True)).astype("<f4")
            yield pa.RecordBatch.from_arrays([block.column("toxic"), pa.array([x.tobytes() for x in shares], pa.binary())], ["toxic", "shares"])

    rows = sample.mapInArrow(bags, "toxic int, shares binary").toArrow()
    shares = np.frombuffer(b"".join(rows.column("shares").to_pylist()), "<f4").reshape(rows.num_rows, -1)
    gains, bias = train(shares, rows.column("toxic").to_numpy())
    table = np.zeros(1 << BUCKET_BITS, dtype=np.float32)
    table[buckets] = gains[:-1]
    return ToxicityModel(table, place >= 0, float(gains[-1]), bias)


def score(documents: DataFrame, model: ToxicityModel | None, keep: dict[str, Column], text: str = "text") -> DataFrame:
    """Add ``toxicity`` (0 to 1) to the ``keep`` columns of every row.

    A null text is scored as an empty one.  Without a model every score is 0.
    """
    source = documents.select(F.struct(*(c.alias(name) for name, c in keep.items())).alias("kept"), F.col(text).alias("text"))

    def rate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "text"):
            scores = model.scores(texts_of(block, "text")) if model else np.zeros(block.num_rows)
            yield pa.RecordBatch.from_arrays([block.column("kept"), pa.array(scores, pa.float64())], ["kept", "toxicity"])

    return source.mapInArrow(rate, f"kept {source.schema['kept'].dataType.simpleString()}, toxicity double").select("kept.*", "toxicity")
