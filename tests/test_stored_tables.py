"""Tables that streams keep: deletions, late and repeated records, restarts; and sessions of made-up senders."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from streamtally.operators.counts import explode_tokens, word_counts
from streamtally.operators.sessions import activity_sessions
from streamtally.plans import streams, topics
from streamtally.functions.utf8 import decode_utf8
from streamtally.sources.tables import SCHEMAS, read_table
from streamtally.sources.topics import log_records, offsets_at, records_from
from streamtally.streaming import stored_tables
from streamtally.streaming.workspace import RunDirs


def _write(spark, path, rows, topic="t"):
    """Append one file of made-up records: (partition, offset, key, value)."""
    records = spark.createDataFrame([(p, o, k, v) for p, o, k, v in rows], "partition int, offset long, key binary, value binary")
    records.select("key", "value", F.lit(topic).alias("topic"), "partition", "offset",
                   F.timestamp_seconds("offset").alias("timestamp"), F.lit(0).alias("timestampType"),
                   F.lit(0).cast("long").alias("batch_id")).coalesce(1).write.mode("append").parquet(path)


def _stream(spark, path):
    return spark.readStream.schema(SCHEMAS["topic_records"]).option("maxFilesPerTrigger", 1).parquet(path)


FILES = [
    [(0, 0, b"a", b"1"), (0, 1, b"b", b"1"), (0, 2, None, b"no key"), (1, 0, b"a", b"other partition")],
    [(0, 3, b"a", None), (0, 4, b"b", b""), (0, 5, b"", b"empty key")],
    [(0, 6, b"c", b"1"), (0, 7, b"c", None), (0, 8, b"c", b"back")],
]


@pytest.mark.parametrize("order", [[0, 1, 2], [2, 1, 0, 1]], ids=["in order", "late and again"])
def test_current_values(spark, tmp_path, order):
    path = str(tmp_path / "log")
    for file in order:
        _write(spark, path, FILES[file])
    run = RunDirs.create(spark, "current_values")
    stored_tables.keep_current_values(_stream(spark, path), run)
    got = {(r.partition, bytes(r.key), bytes(r.value), r.offset) for r in stored_tables.read_current_values(spark, run).collect()}
    assert got == {(1, b"a", b"other partition", 0), (0, b"b", b"", 4), (0, b"", b"empty key", 5), (0, b"c", b"back", 8)}


def test_topic_words_are_counted_once_over_restarts(spark, tmp_path):
    path = str(tmp_path / "log")
    starts = spark.createDataFrame([("t", 0, 1)], "topic string, partition int, start long")
    run = RunDirs.create(spark, "topic_words")
    _write(spark, path, [(0, 0, None, b"skipped"), (0, 1, None, b"a b"), (0, 1, None, b"a b"), (1, 0, None, b"new")])
    stored_tables.count_topic_words(_stream(spark, path), starts, run)
    _write(spark, path, [(0, 1, None, b"a b"), (0, 4, None, b"a"), (0, 5, None, None), (0, 6, None, b"\xff")])
    for query in ("main", "fresh checkpoint"):
        stored_tables.count_topic_words(_stream(spark, path), starts, run, query)
        got = {r.word: r.cnt for r in stored_tables.read_topic_totals(spark, run).collect()}
        assert got == {"a": 2, "b": 1, "new": 1, "�": 1}


def test_topic_word_totals_match_a_plain_count(spark, sf0001):
    records = records_from(log_records(read_table(spark, sf0001, "topic_records"), ["text-feed"]), topics.supplied_starts(spark, sf0001))
    plain = word_counts(explode_tokens(records.select(decode_utf8("value").alias("value"))))
    assert sorted(map(tuple, streams.topic_word_totals(spark, sf0001).collect())) == sorted(map(tuple, plain.collect()))


def test_sessions(spark):
    # Pauses of exactly the gap do not end a session; a microsecond more does.
    gap = 300_000_000
    stamps = {"a": [0, gap, 2 * gap, 3 * gap + 1, 3 * gap + 1], "b": [-5, 10 * gap]}
    rows = [(k, us) for k, all_us in stamps.items() for us in all_us]
    events = spark.createDataFrame(rows, "k string, us long").select("k", F.timestamp_micros("us").alias("ts"))
    got = activity_sessions(events, ["k"], "ts", 300).select("k", F.unix_micros("session_start"), F.unix_micros("session_end"), "n_records")
    assert sorted(map(tuple, got.collect())) == [
        ("a", 0, 2 * gap, 3), ("a", 3 * gap + 1, 3 * gap + 1, 2), ("b", -5, -5, 1), ("b", 10 * gap, 10 * gap, 1)]


def test_positions_at_a_moment(spark):
    # Made-up log: stamps go back at offset 2; partition 1 ends before the moment.
    rows = [(0, 0, 5, 0), (0, 1, 20, 0), (0, 2, 7, 0), (0, 3, 30, 0), (1, 4, 3, 0), (1, 5, 99, -1)]
    log = spark.createDataFrame(rows, "partition int, offset long, s long, timestampType int").select(
        F.lit("t").alias("topic"), "partition", "offset", F.timestamp_seconds("s").alias("timestamp"), "timestampType")
    assert {(r.partition, r.next_offset) for r in offsets_at(log, 10_000_000).collect()} == {(0, 1), (1, 6)}
