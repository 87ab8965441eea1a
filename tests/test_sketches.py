"""Distinct-count and heavy-hitter estimates against exact counts over whole tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from streamtally.operators.counts import explode_tokens
from streamtally.plans import wordcount


def test_distinct_words_per_batch_within_error(spark, sf001):
    est = wordcount.distinct_words_per_batch(spark, sf001)
    counts = wordcount.socket_batch_word_counts(spark, sf001, interval_s=60)
    exact = counts.groupBy("batch_id").agg(F.count(F.lit(1)).alias("n"))
    rows = est.join(exact, "batch_id", "full_outer").collect()
    assert rows and all(r["n"] is not None and r["n_words_est"] is not None for r in rows)
    assert all(abs(r["n_words_est"] - r["n"]) <= 0.06 * r["n"] for r in rows)


def test_heavy_hitters_guarantees(spark, sf001):
    found = {r["word"]: r["cnt_est"] for r in wordcount.heavy_hitter_words(spark, sf001).collect()}
    exact = {r["word"]: r["cnt"] for r in wordcount.running_word_count(spark, sf001).collect()}
    n = sum(exact.values())
    must = {w for w, c in exact.items() if c >= 0.001 * n}
    assert must <= set(found)
    assert all(exact[w] >= 0.0005 * n for w in found)
    assert all(abs(found[w] - exact[w]) <= 0.0005 * n for w in found)


def test_tokens_of_null_lines_are_empty(spark):
    df = spark.createDataFrame([(None,), ("a",)], "value string")
    assert explode_tokens(df).count() == 1
