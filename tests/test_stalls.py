"""Stall alerts of made-up partitions: the same however often the clock is read, and raised without any record."""

from __future__ import annotations

import time

from pyspark.sql import functions as F

from streamtally.sources.tables import SCHEMAS
from streamtally.streaming import stalls
from streamtally.streaming.workspace import RunDirs

PARTITIONS = "topic string, partition int"


def test_alerts_do_not_depend_on_how_often_the_clock_is_read(spark, tmp_path):
    active = {0: [0, 1, 4, 5, 9], 1: [3], 2: [0, 3, 6, 9]}
    rows = [("t", p, b) for p, batches in active.items() for b in batches]
    log = spark.createDataFrame(rows, f"{PARTITIONS}, batch_id long")
    log.select(F.lit(None).cast("binary").alias("key"), F.lit(None).cast("binary").alias("value"), "topic", "partition",
               F.col("batch_id").alias("offset"), F.timestamp_seconds("batch_id").alias("timestamp"), F.lit(0).alias("timestampType"),
               "batch_id").write.parquet(str(tmp_path / "log"))
    for checks in ([10], [2, 3, 6, 10], [10, 10]):
        run = RunDirs.create(spark, "stalls")
        watch = stalls.StallWatch(run, log.select("topic", "partition").distinct(), 0, 3, 0, 5)
        stalls.note_activity(spark.readStream.schema(SCHEMAS["topic_records"]).parquet(str(tmp_path / "log")), run)
        for now in checks:
            stalls.raise_due_alerts(spark, watch, now)
        got = {(r.partition, r.silent_from, int(r.alert_at.timestamp()), r.resumed_batch_id) for r in stalls.read_alerts(spark, watch).collect()}
        assert got == {(0, 6, 45, 9), (1, 0, 15, 3), (1, 4, 35, None)}


def test_clock_raises_alerts_while_feeds_are_idle(spark):
    now_us = time.time_ns() // 1000
    watch = stalls.StallWatch(RunDirs.create(spark, "idle"), spark.createDataFrame([("t", 0)], PARTITIONS), 0, 2, now_us, 1)
    query = stalls.alert_by_clock(spark, watch)
    try:
        until = time.monotonic() + 60
        while not (found := stalls.read_alerts(spark, watch).collect()) and time.monotonic() < until:
            time.sleep(1)
    finally:
        query.stop()
    assert [(r.silent_from, r.resumed_batch_id) for r in found] == [(0, None)]
