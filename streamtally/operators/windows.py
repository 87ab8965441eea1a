"""Time-window counting: arrival-time windows, event-time windows, changelogs and watermarks.

Windows are half-open ``[start, start + length)`` with starts on multiples of
the slide, aligned to ``origin`` (the epoch by default).  Counting uses
Spark's ``window`` expression: each row is expanded to its ``length / slide``
windows inside the scan stage and partially aggregated there, so only
per-task ``(window, key)`` totals are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamtally.functions.timeline import MICROS


def _window(ts_col: str, length_s: int, slide_s: int, origin_us: int = 0):
    if length_s % slide_s:
        raise ValueError("window length must be a multiple of the slide")
    start_offset = (origin_us // MICROS) % slide_s
    return F.window(ts_col, f"{length_s} seconds", f"{slide_s} seconds", f"{start_offset} seconds")


def windowed_counts(df: DataFrame, ts_col: str, length_s: int, slide_s: int, keys: list[str] | None = None, origin_us: int = 0, value_col: str | None = None) -> DataFrame:
    """``window_start, window_end, keys..., cnt`` for every window holding rows.

    ``cnt`` counts rows, or sums ``value_col`` when given (for pre-counted
    input).  Works on streaming DataFrames too.
    """
    keys = list(keys or [])
    measure = F.count(F.lit(1)) if value_col is None else F.sum(value_col)
    agg = df.groupBy(_window(ts_col, length_s, slide_s, origin_us).alias("w"), *keys).agg(
        measure.cast("long").alias("cnt")
    )
    return agg.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), *keys, "cnt"
    )


def changelog(df: DataFrame, ts_col: str, length_s: int, slide_s: int, keys: list[str], batch_col: str = "batch_id") -> DataFrame:
    """Update-mode output as a table: per batch, the windows it touched with their new totals.

    One row per ``(batch, window, key)`` present in the batch, holding the
    total over all batches up to and including it.  Rows are first counted per
    batch (combined map-side), then a running sum per ``(window, key)`` gives
    the totals; a window/key group holds at most one row per batch.
    """
    per_batch = windowed_counts(df, ts_col, length_s, slide_s, keys=[batch_col, *keys])
    w = Window.partitionBy("window_start", *keys).orderBy(batch_col).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return per_batch.select(
        batch_col, "window_start", "window_end", *keys, F.sum("cnt").over(w).alias("cnt")
    )


def batch_event_high_marks(df: DataFrame, ts_col: str, batch_col: str = "batch_id") -> DataFrame:
    """Per batch, the greatest event time seen in all *earlier* batches (null for the first).

    The per-batch maxima are one row per batch, so the running maximum runs
    over a table whose size is set by the number of batches, not the data.
    """
    per_batch = df.groupBy(batch_col).agg(F.max(ts_col).alias("_batch_max"))
    w = Window.orderBy(batch_col).rowsBetween(Window.unboundedPreceding, -1)
    return per_batch.select(batch_col, F.max("_batch_max").over(w).alias("prior_max_ts"))


def late_revisions(changes: DataFrame, high_marks: DataFrame, batch_col: str = "batch_id") -> DataFrame:
    """Changelog rows that revise a window that had already closed when their batch arrived.

    A window is closed for batch ``b`` when its end is at or before the
    greatest event time seen before ``b``.
    """
    return changes.join(high_marks, on=batch_col, how="inner").where(
        F.col("window_end") <= F.col("prior_max_ts")
    ).drop("prior_max_ts")


def watermarked_counts(df: DataFrame, ts_col: str, length_s: int, slide_s: int, delay_s: int, keys: list[str], batch_col: str = "batch_id") -> DataFrame:
    """Final window counts of an append-mode query with a watermark ``delay_s`` behind.

    Before batch ``b`` the watermark is the greatest event time of earlier
    batches minus the delay.  A row older than the watermark is dropped; a
    kept row counts in those of its windows that end after the watermark.
    Rows are pre-counted per ``(batch, window, key)`` before the watermark
    test, so only aggregated rows meet the per-batch watermark table.
    """
    marks = batch_event_high_marks(df, ts_col, batch_col).select(
        batch_col, (F.col("prior_max_ts") - F.expr(f"INTERVAL {delay_s} SECONDS")).alias("_wm")
    )
    kept = df.join(marks, on=batch_col, how="inner").where(
        F.col("_wm").isNull() | (F.col(ts_col) >= F.col("_wm"))
    )
    per = windowed_counts(kept, ts_col, length_s, slide_s, keys=[batch_col, "_wm", *keys])
    live = per.where(F.col("_wm").isNull() | (F.col("window_end") > F.col("_wm")))
    return live.groupBy("window_start", "window_end", *keys).agg(F.sum("cnt").cast("long").alias("cnt"))
