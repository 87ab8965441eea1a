"""Sessions of activity: runs of events with no long pause between them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamtally.functions.timeline import MICROS


def activity_sessions(events: DataFrame, keys: list[str], ts_col: str, gap_s: int) -> DataFrame:
    """``keys..., session_start, session_end, n_records``: a pause of more than ``gap_s`` starts a new session.

    Events are first summed up in slots of ``gap_s``.  Two events of one slot are less
    than ``gap_s`` apart and so in one session, which makes the summary exact.  It is
    combined before the shuffle: a key that holds a third of all events sends one row
    per task and slot, and only slots are put in order.
    """
    gap_us = gap_s * MICROS
    us = F.unix_micros(ts_col)
    slot = F.floor((us - F.pmod(us, F.lit(gap_us))) / F.lit(gap_us))
    slots = events.groupBy(*keys, slot.alias("_slot")).agg(
        F.min(us).alias("_first"), F.max(us).alias("_last"), F.count(F.lit(1)).alias("_n"))
    ordered = Window.partitionBy(*keys).orderBy("_slot")
    paused = slots.withColumn("_new", F.coalesce(F.col("_first") - F.lag("_last").over(ordered) > gap_us, F.lit(True)))
    numbered = paused.withColumn("_session", F.sum(F.col("_new").cast("long")).over(ordered))
    return numbered.groupBy(*keys, "_session").agg(
        F.timestamp_micros(F.min("_first")).alias("session_start"), F.timestamp_micros(F.max("_last")).alias("session_end"),
        F.sum("_n").alias("n_records"),
    ).drop("_session")
