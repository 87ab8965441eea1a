"""A four-batch feed checked batch by batch: per-batch counts, snapshots and arrival windows."""

from __future__ import annotations

from pyspark.sql import functions as F

from streamtally.functions.timeline import MICROS
from streamtally.operators.counts import cumulative_snapshots, explode_tokens, word_counts
from streamtally.operators.windows import windowed_counts

# Made-up batches: batch 2 is an empty file (no lines).
BATCHES = {0: ["a b a"], 1: ["b c"], 2: [], 3: ["a"]}


def lines(spark, interval_s):
    rows = [(b, b * interval_s * MICROS, v) for b, vs in BATCHES.items() for v in vs]
    df = spark.createDataFrame(rows, "batch_id long, us long, value string")
    return df.withColumn("arrival_ts", F.timestamp_micros("us"))


def as_dict(df, key_cols):
    return {tuple(r[c] for c in key_cols): r["cnt"] for r in df.collect()}


def test_counts_per_batch_and_snapshots(spark):
    df = lines(spark, 2)
    per_batch = word_counts(explode_tokens(df, keep=["batch_id"]), by=["batch_id"])
    assert as_dict(per_batch, ["batch_id", "word"]) == {
        (0, "a"): 2, (0, "b"): 1, (1, "b"): 1, (1, "c"): 1, (3, "a"): 1,
    }
    emitting = spark.createDataFrame([(0,), (1,), (2,), (3,)], "batch_id long")
    snaps = cumulative_snapshots(per_batch, emitting, 3)
    got = as_dict(snaps, ["batch_id", "word"])
    assert got == {
        (0, "a"): 2, (0, "b"): 1,
        (1, "a"): 2, (1, "b"): 2, (1, "c"): 1,
        (2, "a"): 2, (2, "b"): 2, (2, "c"): 1,
        (3, "a"): 3, (3, "b"): 2, (3, "c"): 1,
    }


def _windows(spark, interval, length, slide):
    toks = explode_tokens(lines(spark, interval), keep=["arrival_ts"])
    w = windowed_counts(toks, "arrival_ts", length, slide, keys=["word"])
    out = {}
    for r in w.select((F.unix_micros("window_end") / MICROS).cast("long").alias("end"), "word", "cnt").collect():
        out.setdefault(r["end"], {})[r["word"]] = r["cnt"]
    return out


def test_arrival_windows(spark):
    assert _windows(spark, 2, 4, 2) == {
        2: {"a": 2, "b": 1}, 4: {"a": 2, "b": 2, "c": 1}, 6: {"b": 1, "c": 1}, 8: {"a": 1}, 10: {"a": 1},
    }
    assert _windows(spark, 5, 20, 10) == {
        10: {"a": 2, "b": 2, "c": 1}, 20: {"a": 3, "b": 2, "c": 1}, 30: {"a": 1},
    }
