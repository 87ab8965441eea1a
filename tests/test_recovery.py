"""Failure between a batch's output and its position commit, and an exact source replay."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from streamtally.plans import settings as S
from streamtally.plans import topics
from streamtally.sources.shards import read_shards_stream
from streamtally.sources.tables import stream_table
from streamtally.sources.topics import partition_bounds, start_offsets
from streamtally.sources.tables import read_table
from streamtally.streaming import jobs
from streamtally.streaming.workspace import RunDirs


def test_failure_after_output_before_commit_is_replayed_once(spark, sf0001):
    calls = []

    def fail_first_batch(batch_id, ranges):
        calls.append(batch_id)
        if len(calls) == 1:
            raise RuntimeError("injected failure after the batch output was written")

    starts = start_offsets(partition_bounds(read_table(spark, sf0001, "topic_records"), [S.TEXT_TOPIC]))
    run = RunDirs.create(spark, "failure_injection")

    def stream():
        return stream_table(spark, sf0001, "topic_records").where(F.col("topic") == S.TEXT_TOPIC)

    with pytest.raises(Exception):
        jobs.offset_report(stream(), starts, run, S.FIRST_ARCHIVE_BATCH, S.LAST_ARCHIVE_BATCH,
                           on_batch=fail_first_batch)
    assert jobs.read_position_history(spark, run).count() == starts.count()  # only the initial positions

    jobs.offset_report(stream(), starts, RunDirs.resume(run.root), S.FIRST_ARCHIVE_BATCH, S.LAST_ARCHIVE_BATCH,
                       on_batch=fail_first_batch)
    jobs.close_idle_span(spark, run, S.LAST_ARCHIVE_BATCH, on_batch=fail_first_batch)
    assert calls[1:] == list(range(S.FIRST_ARCHIVE_BATCH, S.LAST_ARCHIVE_BATCH + 1))  # once for each batch
    got = jobs.read_ranges(spark, run).select("batch_id", "topic", "partition", "from_offset", "until_offset")
    want = topics.checkpointed_offset_report(spark, sf0001).select(
        "batch_id", "topic", "partition", "from_offset", "until_offset"
    )
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_custom_source_two_shards(spark, tmp_path):
    # Made-up source records: ids 0-19 in two shards, each value the id's last digit.
    rows = [(i, i % 2, i // 2, str(i % 10), i * 1_000_000) for i in range(20)]
    stored = spark.createDataFrame(rows, "event_id long, shard int, seq long, value string, us long").select(
        "event_id", "shard", "seq", "value", F.timestamp_micros("us").alias("stored_at")
    )
    path = str(tmp_path / "shards")
    stored.write.parquet(path)
    run = RunDirs.create(spark, "two_shards")
    stream = read_shards_stream(spark, path)
    jobs.drain(stream.writeStream.format("parquet").option("path", run.out("rows"))
               .option("checkpointLocation", run.checkpoint()))
    got = spark.read.parquet(run.out("rows"))
    digits = {r["value"]: r["count"] for r in got.groupBy("value").count().collect()}
    assert digits == {str(d): 2 for d in range(10)}
    assert sorted(r["shard"] for r in got.groupBy("shard").count().collect()) == [0, 1]


def test_snapshots_across_micro_batches(spark, sf001, tmp_path):
    from streamtally.functions.timeline import utc_micros
    from streamtally.plans import wordcount
    from streamtally.sources.feeds import socket_lines
    from streamtally.sources.tables import SCHEMAS

    lines = socket_lines(read_table(spark, sf001, "feed_lines"))
    feed = str(tmp_path / "feed")
    cuts = [utc_micros("2026-03-02 01:00:00"), utc_micros("2026-03-02 02:00:00")]
    us = F.unix_micros("arrival_ts")
    for part in [us < cuts[0], (us >= cuts[0]) & (us < cuts[1]), us >= cuts[1]]:
        lines.where(part).coalesce(1).write.mode("append").parquet(feed)
    run = RunDirs.create(spark, "snapshots_three_triggers")
    stream = spark.readStream.schema(SCHEMAS["feed_lines"]).option("maxFilesPerTrigger", 1).parquet(feed)
    query = jobs.batch_snapshots(stream, run, S.ARRIVAL_ORIGIN_US, S.SNAPSHOT_BATCH_S)
    assert query.lastProgress["batchId"] >= 2
    got = jobs.read_batch_snapshots(spark, run)
    want = wordcount.complete_snapshots(spark, sf001)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0


def test_partition_hook_sees_each_group_in_offset_order(spark):
    from streamtally.streaming.jobs import call_per_partition

    # Made-up records: two log partitions in one batch, one of them spread over many chunks.
    rows = [(0, "t", 0, o, b"v") for o in range(5000)] + [(0, "t", 1, o, b"w") for o in range(3)]
    df = spark.createDataFrame(rows, "batch_id long, topic string, partition int, offset long, value binary")
    df = df.repartition(1)
    ranges = spark.createDataFrame([(0, "t", 0, 0, 5000), (0, "t", 1, 0, 3)],
                                   "batch_id long, topic string, partition int, from_offset long, until_offset long")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "700")
    try:
        calls = call_per_partition(df, ranges, check_ordered).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert sorted((r["partition"], r["n_rows"]) for r in calls) == [(0, 5000), (1, 3)]


def check_ordered(batch_id, topic, partition, lo, hi, chunks):
    last = -1
    for chunk in chunks:
        offsets = chunk["offset"].tolist()
        assert offsets == sorted(offsets) and offsets[0] > last
        last = offsets[-1]


def test_redelivered_batches_change_no_totals(spark, sf0001):
    from streamtally.sources.feeds import socket_lines

    run = RunDirs.create(spark, "totals_redelivery")

    def feed():
        return socket_lines(stream_table(spark, sf0001, "feed_lines"))

    jobs.merge_word_totals(feed(), run, S.ARRIVAL_ORIGIN_US, S.SINK_BATCH_S)
    first = sorted(map(tuple, jobs.read_word_totals(spark, run).collect()))
    # A second query with its own checkpoint delivers every batch again.
    jobs.merge_word_totals(feed(), run, S.ARRIVAL_ORIGIN_US, S.SINK_BATCH_S, checkpoint_name="again")
    assert sorted(map(tuple, jobs.read_word_totals(spark, run).collect())) == first


def test_redelivered_records_are_archived_once(spark, sf0001):
    run = RunDirs.create(spark, "archive_redelivery")
    jobs.merge_into_archive(stream_table(spark, sf0001, "topic_records"), run)
    first = jobs.read_archive(spark, run).count()
    jobs.merge_into_archive(stream_table(spark, sf0001, "topic_records"), run, checkpoint_name="again")
    archive = jobs.read_archive(spark, run)
    assert archive.count() == first
    assert archive.select("topic", "partition", "offset").distinct().count() == first


def test_rewritten_text_batch_replaces_its_directory(spark, tmp_path):
    from streamtally.streaming.sinks import read_text_batches, write_text_batches

    # Made-up rendered lines for two batches; batch 1 is written twice.
    path = str(tmp_path / "text")
    write_text_batches(spark.createDataFrame([(0, "(a,2)"), (1, "(b,1)")], "batch_id long, line string"), path)
    write_text_batches(spark.createDataFrame([(1, "(b,1)"), (1, "(c\r,1)")], "batch_id long, line string"), path)
    got = sorted(map(tuple, read_text_batches(spark, path).collect()))
    assert got == [(0, "(a,2)"), (1, "(b,1)"), (1, "(c\r,1)")]


def test_report_restarts_from_positions_with_a_fresh_checkpoint(spark, sf0001, tmp_path):
    from streamtally.sources.tables import SCHEMAS

    records = read_table(spark, sf0001, "topic_records").where(F.col("topic") == S.TEXT_TOPIC)
    starts = start_offsets(partition_bounds(read_table(spark, sf0001, "topic_records"), [S.TEXT_TOPIC]))
    feed = str(tmp_path / "feed")
    run = RunDirs.create(spark, "fresh_checkpoint")

    def report(name):
        stream = spark.readStream.schema(SCHEMAS["topic_records"]).parquet(feed)
        jobs.offset_report(stream, starts, run, S.FIRST_ARCHIVE_BATCH, S.LAST_ARCHIVE_BATCH, checkpoint_name=name)

    records.where("batch_id < 1000").write.parquet(feed)
    report("first")
    records.where("batch_id >= 1000").write.mode("append").parquet(feed)
    report("second")  # a new query: reads both files again, resumes from the committed positions
    jobs.close_idle_span(spark, run, S.LAST_ARCHIVE_BATCH)
    got = jobs.read_ranges(spark, run).select("batch_id", "topic", "partition", "from_offset", "until_offset")
    want = topics.checkpointed_offset_report(spark, sf0001).select(
        "batch_id", "topic", "partition", "from_offset", "until_offset")
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0
