"""Alerts for topic partitions that have gone silent, raised by the clock.

One query notes in which batches each partition delivered records.  Another runs on a
clock of its own, so alerts are raised on time even while every feed is idle.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from streamtally.functions.timeline import MICROS, slot_start
from streamtally.streaming.jobs import drain, keep_running
from streamtally.streaming.sinks import read_epochs, read_parts, read_small_json, write_epoch, write_part, write_small_json
from streamtally.streaming.workspace import RunDirs

PARTITION = ["topic", "partition"]


@dataclass(frozen=True)
class StallWatch:
    """``watched`` partitions (``topic, partition``), from ``first_batch`` on; ``silent_batches`` without a record are a stall."""

    run: RunDirs
    watched: DataFrame
    first_batch: int
    silent_batches: int
    origin_us: int
    interval_s: int


def note_activity(records: DataFrame, run: RunDirs) -> StreamingQuery:
    """Note the batches in which each partition has records: one row per partition and batch."""

    def handle(df: DataFrame, epoch: int) -> None:
        write_epoch(df.select(*PARTITION, "batch_id").distinct(), run.out("activity"), epoch)

    return drain(records.writeStream.foreachBatch(handle).option("checkpointLocation", run.checkpoint("activity")))


def _pauses(spark: SparkSession, watch: StallWatch, since: int) -> DataFrame:
    """``topic, partition, batch_id, next_batch``: batches with records from ``since`` on, and the next such batch."""
    noted = read_epochs(spark, watch.run.out("activity"), "topic string, partition int, batch_id bigint")
    begin = watch.watched.select(*PARTITION, F.lit(watch.first_batch - 1).cast("long").alias("batch_id"))
    active = noted.unionByName(begin).where(F.col("batch_id") >= since).distinct()
    following = F.lead("batch_id").over(Window.partitionBy(*PARTITION).orderBy("batch_id"))
    return active.withColumn("next_batch", following)


def raise_due_alerts(spark: SparkSession, watch: StallWatch, now: int) -> None:
    """Raise the alerts that came due after the last check, up to the end of batch ``now``.

    Only activity since the last check, and one stall's length before it, is read.
    """
    checks = read_small_json(spark, watch.run.out("checks"), "checked bigint").where(F.col("checked") < now)
    last = checks.agg(F.max("checked")).first()[0]
    last = watch.first_batch - 1 if last is None else last
    due = F.col("batch_id") + watch.silent_batches
    stalls = _pauses(spark, watch, last - watch.silent_batches).where(
        (due > last) & (due <= now) & (F.coalesce("next_batch", F.lit(now + 1)) > due))
    alerts = stalls.select(*PARTITION, (F.col("batch_id") + 1).alias("silent_from"),
                           slot_start(due + 1, watch.origin_us, watch.interval_s).alias("alert_at"))
    write_part(alerts, watch.run.out("alerts"), f"{now:012d}")
    write_small_json(spark, watch.run.out("checks"), now, [{"checked": now}])


def alert_by_clock(spark: SparkSession, watch: StallWatch) -> StreamingQuery:
    """Check for stalls after every batch interval, whether or not records arrive, until the query is stopped."""

    def tick(_: DataFrame, epoch: int) -> None:
        ended = (time.time_ns() // 1000 - watch.origin_us) // (watch.interval_s * MICROS) - 1
        raise_due_alerts(spark, watch, ended)

    ticks = spark.readStream.format("rate").load()
    return keep_running(ticks.writeStream.foreachBatch(tick).option("checkpointLocation", watch.run.checkpoint("clock")),
                        f"{watch.interval_s} seconds")


def read_alerts(spark: SparkSession, watch: StallWatch) -> DataFrame:
    """``topic, partition, silent_from, alert_at, resumed_batch_id`` (null while the partition is silent)."""
    alerts = read_parts(spark, watch.run.out("alerts"), "topic string, partition int, silent_from bigint, alert_at timestamp")
    resumed = _pauses(spark, watch, watch.first_batch - 1).select(
        *PARTITION, (F.col("batch_id") + 1).alias("silent_from"), F.col("next_batch").alias("resumed_batch_id"))
    return alerts.join(resumed, on=[*PARTITION, "silent_from"], how="left")
