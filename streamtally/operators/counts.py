"""Tokenising and counting operators (work on tables and, where noted, on streams).

Counting is ``groupBy(...).count()``: Catalyst plans a partial hash aggregate
before the shuffle, so a word that makes up a third of all tokens is combined
map-side and only one row per task and word crosses the network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamtally.functions.text import PATTERNS, split_trimmed, trimmed_body


def explode_tokens(df: DataFrame, value_col: str = "value", mode: str = "whitespace", keep: list[str] | None = None, with_pos: bool = False) -> DataFrame:
    """One row per token of ``value_col``: ``keep`` columns, optional 0-based ``pos``, ``word``.

    Works on streaming DataFrames as well.  A null value yields no rows.  The
    trimmed line is projected first, so its regular expression runs once per
    line rather than once per use.
    """
    keep = list(keep or [])
    if mode not in PATTERNS:
        raise ValueError(f"unknown tokeniser {mode!r}; expected one of {sorted(PATTERNS)}")
    split_pattern, trailing = PATTERNS[mode]
    staged = df.select(*keep, F.col(value_col).alias("_value"),
                       trimmed_body(F.col(value_col), trailing).alias("_body"))
    toks = split_trimmed(F.col("_value"), F.col("_body"), split_pattern)
    if with_pos:
        return staged.select(*keep, F.posexplode(toks).alias("pos", "word"))
    return staged.select(*keep, F.explode(toks).alias("word"))


def word_counts(token_rows: DataFrame, by: list[str] | None = None) -> DataFrame:
    """``by`` columns, ``word`` and a 64-bit ``cnt`` of occurrences (streams too)."""
    by = list(by or [])
    return token_rows.groupBy(*by, "word").agg(F.count(F.lit(1)).alias("cnt"))


def top_n_per_group(df: DataFrame, group: list[str], order: list, n: int, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows of each group in the given order, numbered 1..n.

    ``row_number() <= n`` is planned with a group limit that keeps only the
    top ``n`` per group inside each task before the shuffle, so a huge group
    never travels whole.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def cumulative_snapshots(batch_counts: DataFrame, emitting_batches: DataFrame, last_batch) -> DataFrame:
    """Complete-mode snapshots as a table: for each emitting batch, every word seen so far.

    ``batch_counts`` holds ``batch_id, word, cnt`` per batch; ``emitting_batches``
    the ``batch_id`` values that emit a snapshot; ``last_batch`` is the last
    of them (a number or a scalar Column).  Each word's running total is
    computed over its own batches (a per-word window bounded by the number of
    batches), then carried forward to the emitting batches up to the word's
    next change through an equi-join, with no cross product.
    """
    w = Window.partitionBy("word").orderBy("batch_id")
    runs = batch_counts.select(
        "word", "batch_id",
        F.sum("cnt").over(w).alias("total"),
        F.coalesce(F.lead("batch_id").over(w), F.lit(last_batch) + 1).alias("_next"),
    )
    spread = runs.select(
        "word", "total", F.explode(F.sequence(F.col("batch_id"), F.col("_next") - 1)).alias("batch_id")
    )
    return spread.join(emitting_batches.select("batch_id").distinct(), on="batch_id", how="inner").select(
        "batch_id", "word", F.col("total").alias("cnt")
    )
