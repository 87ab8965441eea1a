"""Word counts over time windows that close for good.

A clock runs ``delay_s`` behind the latest time seen.  A window that it has passed is
written once, and its counts are dropped from the stored state.  Each arrival batch is
judged by the clock before it, however many batches a trigger takes.

The clock is the latest time in the rows or, for a live feed, the wall clock, which also
closes windows while the feed is idle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from streamtally.functions.timeline import MICROS
from streamtally.operators.windows import windowed_counts
from streamtally.streaming.in_order import StoredBatches, take_in_order
from streamtally.streaming.jobs import Runner, drain
from streamtally.streaming.sinks import epoch_path, read_epochs, read_newest_json, read_one_json, write_epoch, write_small_json
from streamtally.streaming.workspace import RunDirs

COUNTS = "window_start timestamp, window_end timestamp, word string, cnt bigint"


def close_windows(rows: DataFrame | StoredBatches, words: Callable[[DataFrame], DataFrame], run: RunDirs, length_s: int, slide_s: int, delay_s: int,
                  origin_us: int = 0, keep_late: bool = True, wall_clock: Callable[[], int] | None = None, start: Runner = drain) -> StreamingQuery:
    """Count words in windows and write each window once, when the clock has passed its end.

    ``words`` turns rows into ``batch_id, ts, word``.  A row behind the clock still counts in
    those of its windows that are open.  With ``keep_late`` its closed windows get it as an
    addition, which the readers add up; without, a row whose time the clock has passed is
    dropped.  ``wall_clock`` gives the time in microseconds.
    """

    def handle(df: DataFrame | None, epoch: int) -> None:
        spark = rows.sparkSession
        before = read_one_json(spark, run.out("clock"), epoch - 1) or {"clock_us": None, "open_epoch": None, "next_end_us": None}
        open_counts = spark.createDataFrame([], COUNTS)
        if before["open_epoch"] is not None:
            open_counts = spark.read.schema(COUNTS).parquet(epoch_path(run.out("open"), before["open_epoch"]))
        counts = seen_us = None
        if df is not None:
            counts = _judged(words(df).where(F.col("ts").isNotNull()), before["clock_us"], length_s, slide_s, delay_s, origin_us, keep_late).persist()
            seen_us = counts.agg(F.max("latest_us")).first()[0]
            counts = None if seen_us is None else counts
        clock_us = max((t for t in (before["clock_us"], seen_us, wall_clock and wall_clock()) if t is not None), default=None)
        now = {"clock_us": clock_us, "open_epoch": before["open_epoch"], "next_end_us": before["next_end_us"]}
        closed_us = None if clock_us is None else clock_us - delay_s * MICROS
        due = before["next_end_us"] is not None and closed_us is not None and before["next_end_us"] <= closed_us
        if counts is not None or due:
            if counts is not None:
                write_epoch(_summed(counts.where("late")), run.out("late"), epoch)
                open_counts = open_counts.unionByName(counts.where("not late").select(open_counts.columns))
            totals = _summed(open_counts).persist()
            passed = F.lit(False) if closed_us is None else F.unix_micros("window_end") <= closed_us
            write_epoch(totals.where(passed), run.out("closed"), epoch)
            write_epoch(totals.where(~passed), run.out("open"), epoch)
            now |= {"open_epoch": epoch, "next_end_us": totals.where(~passed).agg(F.min(F.unix_micros("window_end"))).first()[0]}
            totals.unpersist()
        if counts is not None:
            counts.unpersist()
        write_small_json(spark, run.out("clock"), epoch, [now])

    if isinstance(rows, StoredBatches):
        return take_in_order(rows, handle, run, start=None if start is drain else start, on_idle=lambda epoch: handle(None, epoch))
    if wall_clock:
        # Ticks without a line keep the triggers, and with them the clock, going.
        ticks = rows.sparkSession.readStream.format("rate").load().select(F.lit(True).alias("is_tick"))
        rows = rows.unionByName(ticks, allowMissingColumns=True)
    return start(rows.writeStream.foreachBatch(handle).option("checkpointLocation", run.checkpoint()))


def _judged(words: DataFrame, clock_us: int | None, length_s: int, slide_s: int, delay_s: int, origin_us: int, keep_late: bool) -> DataFrame:
    """Window counts of each batch, ``late`` where its clock had passed the window, and the batch's ``latest_us``."""
    latest = words.groupBy("batch_id").agg(F.max(F.unix_micros("ts")).alias("latest_us"))
    # One row for each batch of the trigger.
    earlier = F.max("latest_us").over(Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1))
    clocks = latest.withColumn("passed_us", F.greatest(earlier, F.lit(clock_us).cast("long")) - delay_s * MICROS)
    judged = words.join(clocks, "batch_id")
    if not keep_late:
        judged = judged.where(F.col("passed_us").isNull() | (F.unix_micros("ts") >= F.col("passed_us")))
    counts = windowed_counts(judged, "ts", length_s, slide_s, ["passed_us", "latest_us", "word"], origin_us)
    counts = counts.withColumn("late", F.coalesce(F.unix_micros("window_end") <= F.col("passed_us"), F.lit(False)))
    return counts if keep_late else counts.where("not late")


def _summed(counts: DataFrame) -> DataFrame:
    return counts.groupBy("window_start", "window_end", "word").agg(F.sum("cnt").alias("cnt"))


def read_closed(spark: SparkSession, run: RunDirs) -> DataFrame:
    """Every closed window, late additions included."""
    return _summed(read_epochs(spark, run.out("closed"), COUNTS).unionByName(read_epochs(spark, run.out("late"), COUNTS)))


def read_all(spark: SparkSession, run: RunDirs) -> DataFrame:
    """All windows of a job whose input has ended, which closes those still open."""
    state = read_newest_json(spark, run.out("clock"))
    closed = read_closed(spark, run)
    if state is None or state["open_epoch"] is None:
        return closed
    return _summed(closed.unionByName(spark.read.schema(COUNTS).parquet(epoch_path(run.out("open"), state["open_epoch"]))))
