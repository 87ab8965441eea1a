"""Stored batches are handed on whole, once and in order, whichever files hold them."""

from __future__ import annotations

from functools import partial

import pytest
from pyspark.sql import functions as F

from streamtally.sources.tables import SCHEMAS
from streamtally.streaming import jobs, stored_tables
from streamtally.streaming.closing_windows import close_windows, read_all, read_closed
from streamtally.streaming.in_order import read_late_rows, stored_lines, stored_records, take_in_order
from streamtally.streaming.workspace import RunDirs

STARTS = "topic string, partition int, start long"
# Made-up records (offset, archive batch) of one partition; the file with the later ones is written first.
LATER, EARLIER = [(3, 1), (4, 2)], [(0, 0), (1, 0), (2, 1)]


def _land(spark, path, rows):
    records = spark.createDataFrame(rows, "offset long, batch_id long").select(
        F.lit(None).cast("binary").alias("key"), F.lit(b"a b").alias("value"), F.lit("t").alias("topic"), F.lit(0).alias("partition"),
        "offset", F.timestamp_seconds("batch_id").alias("timestamp"), F.lit(0).alias("timestampType"), "batch_id")
    records.coalesce(1).write.mode("append").parquet(path)


@pytest.fixture
def archive(spark, tmp_path):
    path = str(tmp_path / "log")
    for rows in (LATER, EARLIER):
        _land(spark, path, rows)
    return stored_records(spark, path, SCHEMAS["topic_records"], 1)


def test_each_record_and_hook_once_from_files_in_the_wrong_order(spark, archive):
    run, called = RunDirs.create(spark, "in_order"), []
    starts = spark.createDataFrame([("t", 0, 0)], STARTS)
    jobs.offset_report(archive, starts, run, 0, 2, on_batch=lambda batch, ranges: called.append(batch), on_partition=jobs.log_partition)
    assert called == [0, 1, 2]
    calls = jobs.read_calls(spark, run).orderBy("batch_id").select("batch_id", "from_offset", "until_offset", "n_rows").collect()
    assert list(map(tuple, calls)) == [(0, 0, 2, 2), (1, 2, 4, 2), (2, 4, 5, 1)]
    assert [r.next_offset for r in jobs.read_commits(spark, run).orderBy("batch_id").collect()] == [2, 4, 5]


def test_totals_from_files_in_the_wrong_order(spark, archive):
    run = RunDirs.create(spark, "in_order_totals")
    stored_tables.count_topic_words(archive, spark.createDataFrame([("t", 0, 1)], STARTS), run)
    assert sorted(map(tuple, stored_tables.read_topic_totals(spark, run).collect())) == [("a", 4), ("b", 4)]


def test_a_stopped_job_goes_on_and_gets_late_records(spark, archive):
    run, seen = RunDirs.create(spark, "in_order_again"), []
    note = lambda rows, epoch: seen.append(sorted(r.offset for r in rows.collect()))
    take_in_order(archive, note, run)
    assert seen == [[0, 1], [2, 3], [4]]
    take_in_order(archive, note, run)
    assert len(seen) == 3
    _land(spark, archive.path, [(5, 3), (9, 1), (2, 1)])  # a new record, a late one and one that was stored again
    take_in_order(archive, note, run)
    assert seen[3:] == [[5, 9]]
    _land(spark, archive.path, [(6, 4), (8, 0)])
    take_in_order(archive, note, run, late_aside=True)
    assert seen[4:] == [[6]] and [r.offset for r in read_late_rows(archive, run).collect()] == [8]


def test_a_running_job_takes_in_later_batches(spark, archive):
    run, seen = RunDirs.create(spark, "in_order_live"), []
    query = take_in_order(archive, lambda rows, _: seen.extend(r.offset for r in rows.collect()), run, start=partial(jobs.keep_running, interval="0 seconds"))
    try:
        while len(seen) < 5:
            assert query.isActive
        _land(spark, archive.path, [(7, 5)])
        while len(seen) < 6:
            assert query.isActive
    finally:
        query.stop()
    assert seen[-1] == 7


def test_lines_in_order_of_arrival(spark, tmp_path):
    path, seen = str(tmp_path / "lines"), []
    for seconds in ([25, 3], [1, 12, -4]):
        rows = spark.createDataFrame([(s, "sock-1") for s in seconds], "line_id long, feed string")
        rows = rows.select("line_id", "feed", F.lit(None).cast("long").alias("file_id"), F.lit(0).cast("long").alias("line_no"), F.timestamp_seconds("line_id").alias("arrival_ts"), F.lit("a").alias("value"))
        rows.coalesce(1).write.mode("append").parquet(path)
    lines = stored_lines(spark, path, SCHEMAS["feed_lines"], 2, 0, 10)
    take_in_order(lines, lambda rows, _: seen.append(sorted((r.batch_id, r.line_id) for r in rows.collect())), RunDirs.create(spark, "lines_in_order"))
    assert seen == [[(-1, -4), (0, 1), (0, 3)], [(1, 12), (2, 25)]]


def _land_lines(spark, path, seconds):
    rows = spark.createDataFrame([(s,) for s in seconds], "line_id long").select(
        "line_id", F.lit("sock-1").alias("feed"), F.timestamp_seconds("line_id").alias("arrival_ts"), F.lit("a").alias("value"))
    rows.coalesce(1).write.mode("append").parquet(path)


def test_windows_are_written_once_and_get_lines_stored_later(spark, tmp_path):
    path, run = str(tmp_path / "lines"), RunDirs.create(spark, "windows_in_order")
    _land_lines(spark, path, [1000, 1001, 2000])
    _land_lines(spark, path, [3, 5, 14])
    lines = stored_lines(spark, path, SCHEMAS["timed_lines"], 1, 0, 10)
    words = lambda df: df.select("batch_id", F.col("arrival_ts").alias("ts"), F.col("value").alias("word"))
    counts = lambda rows: sorted((int(r.window_start.timestamp()), r.cnt) for r in rows.collect())
    close_windows(lines, words, run, 10, 10, 0)
    assert counts(read_closed(spark, run)) == [(0, 2), (10, 1), (1000, 2)]
    _land_lines(spark, path, [7, 2001])
    close_windows(lines, words, run, 10, 10, 0)
    assert counts(read_closed(spark, run)) == [(0, 3), (10, 1), (1000, 2)]
    assert counts(read_all(spark, run)) == [(0, 3), (10, 1), (1000, 2), (2000, 2)]
