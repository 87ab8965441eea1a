"""Arrival batches that are cut by micro-batches, or come out of order, give the same results as whole ones."""

from __future__ import annotations

from functools import partial

import pytest
from pyspark.sql import functions as F

from streamtally.sources.tables import SCHEMAS
from streamtally.streaming import jobs, stored_tables
from streamtally.streaming.closing_windows import close_windows, read_all, read_closed
from streamtally.streaming.sinks import read_text_batches
from streamtally.streaming.workspace import RunDirs

# Made-up lines: (line_id, arrival second, text).  Batches are ten seconds long.
LINES = [(1, 1, "a b"), (2, 4, "a c"), (3, 8, "b"), (4, 12, "a"), (5, 15, "d a"), (6, 31, "c c")]
WHOLE, CUT, UNORDERED = [[0, 1, 2, 3, 4, 5]], [[0], [1, 2, 3], [4], [5]], [[5], [3], [0, 4], [2, 1]]
COUNTS = {(0, "a", 2), (0, "b", 2), (0, "c", 1), (1, "a", 2), (1, "d", 1), (3, "c", 2)}


@pytest.fixture(params=[WHOLE, CUT, UNORDERED], ids=["whole", "cut", "unordered"])
def feed(request, spark, tmp_path):
    path = str(tmp_path / "feed")
    for file in request.param:
        rows = [(*LINES[i], "sock-01", None, i) for i in file]
        lines = spark.createDataFrame(rows, "line_id long, s long, value string, feed string, file_id long, line_no long")
        lines.withColumn("arrival_ts", F.timestamp_seconds("s")).drop("s").coalesce(1).write.mode("append").parquet(path)
    return lambda: spark.readStream.schema(SCHEMAS["feed_lines"]).option("maxFilesPerTrigger", 1).parquet(path)


def test_saved_and_delivered_counts(spark, feed):
    run = RunDirs.create(spark, "split_counts")
    jobs.batch_word_counts(feed(), run, 0, 10, save_text=True, on_row=jobs.log_line, preview_rows=1, on_preview=jobs.log_preview)
    assert set(map(tuple, read_text_batches(spark, run.out("text")).collect())) == {(b, f"({w},{n})") for b, w, n in COUNTS}
    delivered = list(map(tuple, jobs.read_delivered(spark, run).collect()))
    assert sorted(delivered) == sorted((b, f"{w}===={n}") for b, w, n in COUNTS)


def test_snapshots(spark, feed):
    run = RunDirs.create(spark, "split_snapshots")
    jobs.batch_snapshots(feed(), run, 0, 10)
    got = sorted(map(tuple, jobs.read_batch_snapshots(spark, run).collect()))
    first = [(0, "a", 2), (0, "b", 2), (0, "c", 1)]
    assert got == sorted([*first, (1, "a", 4), (1, "b", 2), (1, "c", 1), (1, "d", 1), (3, "a", 4), (3, "b", 2), (3, "c", 3), (3, "d", 1)])


def test_totals_count_each_line_once(spark, feed):
    run = RunDirs.create(spark, "split_totals")
    for query in ("main", "again"):
        jobs.merge_word_totals(feed(), run, 0, 10, checkpoint_name=query)
        assert set(map(tuple, jobs.read_word_totals(spark, run).collect())) == {("a", 4, 1), ("b", 2, 0), ("c", 3, 3), ("d", 1, 1)}


def test_published_totals(spark, feed):
    run = RunDirs.create(spark, "split_publish")
    stored_tables.publish_word_totals(feed(), run, 0, 10)
    got = sorted((r.batch_id, r.key.decode(), r.value.decode()) for r in stored_tables.read_published(spark, run).collect())
    assert got == [(0, "a", "2"), (0, "b", "2"), (0, "c", "1"), (1, "a", "4"), (1, "d", "1"), (3, "c", "3")]


def _words(df):
    stamped = df.withColumn("batch_id", F.floor(F.unix_seconds("arrival_ts") / 10)).withColumnRenamed("arrival_ts", "ts")
    return stamped.select("batch_id", "ts", F.explode(F.split("value", " ")).alias("word"))


@pytest.mark.parametrize("delay_s", [60, 0])
def test_windows_keep_lines_that_come_late(spark, feed, delay_s):
    run = RunDirs.create(spark, "split_windows")
    close_windows(feed(), _words, run, 10, 10, delay_s)
    got = {(r.window_start.timestamp() // 10, r.word, r.cnt) for r in read_all(spark, run).collect()}
    assert got == COUNTS


def test_an_idle_feed_still_closes_its_windows(spark, feed):
    run, now = RunDirs.create(spark, "idle_windows"), [20_000_000]
    query = close_windows(feed(), _words, run, 10, 10, 0, wall_clock=lambda: now[0], start=partial(jobs.keep_running, interval="0 seconds"))
    try:
        while read_closed(spark, run).count() < 5:  # the last line's time closes all windows before its own
            assert query.isActive
        assert {r.window_start.timestamp() for r in read_closed(spark, run).collect()} == {0, 10}
        now[0] = 40_000_000
        while read_closed(spark, run).count() < 6:
            assert query.isActive
    finally:
        query.stop()
    assert {(r.window_start.timestamp() // 10, r.word, r.cnt) for r in read_closed(spark, run).collect()} == COUNTS


def test_a_running_job_takes_in_files_that_land_meanwhile(spark, tmp_path):
    path = str(tmp_path / "feed")
    def land(text):
        row = spark.createDataFrame([(text,)], "value string").select(F.lit(1).cast("long").alias("line_id"), "value")
        row.write.mode("append").parquet(path)

    land("a b")
    run = RunDirs.create(spark, "running")
    lines = spark.readStream.schema("line_id long, value string").parquet(path)
    query = jobs.running_word_counts(lines, run, start=partial(jobs.keep_running, interval="0 seconds"))
    try:
        query.processAllAvailable()
        land("a")
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert sorted(map(tuple, jobs.read_last_snapshot(spark, run).collect())) == [("a", 2), ("b", 1)]


def _records(spark, rows):
    return spark.createDataFrame(rows, "offset long, batch_id long").select(
        F.lit(None).cast("binary").alias("key"), F.lit(b"v").alias("value"), F.lit("t").alias("topic"), F.lit(0).alias("partition"),
        "offset", F.timestamp_seconds("batch_id").alias("timestamp"), F.lit(0).alias("timestampType"), "batch_id")


def test_offset_ranges_of_a_cut_batch(spark, tmp_path):
    path = str(tmp_path / "log")
    for rows in ([(0, 0), (1, 0)], [(2, 0), (3, 0), (4, 1)]):
        _records(spark, rows).coalesce(1).write.mode("append").parquet(path)
    stream = spark.readStream.schema(SCHEMAS["topic_records"]).option("maxFilesPerTrigger", 1).parquet(path)
    run = RunDirs.create(spark, "split_offsets")
    jobs.offset_report(stream, spark.createDataFrame([("t", 0, 0)], "topic string, partition int, start long"), run, 0, 1)
    ranges = jobs.read_ranges(spark, run).select("batch_id", "from_offset", "until_offset").collect()
    assert sorted(map(tuple, ranges)) == [(0, 0, 4), (1, 4, 5)]
    assert sorted((r.batch_id, r.next_offset) for r in jobs.read_commits(spark, run).collect()) == [(0, 4), (1, 5)]


def test_record_delivered_again_under_a_new_batch_number(spark, tmp_path):
    path = str(tmp_path / "log")
    for rows in ([(0, 0), (1, 0)], [(1, 7), (2, 7)]):
        _records(spark, rows).coalesce(1).write.mode("append").parquet(path)
    stream = spark.readStream.schema(SCHEMAS["topic_records"]).option("maxFilesPerTrigger", 1).parquet(path)
    run = RunDirs.create(spark, "renumbered")
    jobs.merge_into_archive(stream, run)
    assert sorted((r.offset, r.batch_id) for r in jobs.read_archive(spark, run).collect()) == [(0, 0), (1, 0), (2, 7)]
