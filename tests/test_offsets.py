"""Offset ranges, positions and gaps on a hand-made topic log (idle partitions, gaps, repeats)."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from streamtally.functions.utf8 import decode_utf8, is_invalid_utf8
from streamtally.operators.offsets import (
    archive_offset_ranges,
    batch_offset_summary,
    final_positions,
    offset_gaps,
    offset_ranges,
    partitions_per_batch,
)
from streamtally.sources.topics import (
    latest_positions,
    log_records,
    partition_bounds,
    start_offsets,
    starting_offsets_json,
)

# A made-up log: batch_id, partition, offset; offset 114 is before the supplied
# start, 115 is delivered twice, partition 1 is idle in batch 1.
LOG = [(0, 0, 114), (0, 0, 115), (0, 0, 115), (0, 0, 116), (0, 1, 42), (1, 0, 119), (1, 2, 208), (1, 2, 209), (0, 2, 207)]


def archive(spark):
    df = spark.createDataFrame(LOG, "batch_id long, partition int, offset long")
    return df.withColumn("topic", F.lit("t"))


def supplied(spark):
    # Made-up commits; partition 2 has two commits at the same instant.
    commits = spark.createDataFrame(
        [(1, "g", "t", 0, 115, "2026-03-01 00:00:00"), (2, "g", "t", 1, 42, "2026-03-01 00:00:00"),
         (3, "g", "t", 2, 208, "2026-03-01 00:00:00"), (4, "g", "t", 2, 3, "2026-03-01 00:00:00")],
        "commit_id long, group_id string, topic string, partition int, next_offset long, committed_at string",
    ).withColumn("committed_at", F.to_timestamp("committed_at"))
    return latest_positions(commits, "g")


def test_ranges_with_supplied_starts(spark):
    log = archive(spark)
    starts = start_offsets(partition_bounds(log), supplied(spark))
    ranges = offset_ranges(batch_offset_summary(log), starts, 0, 1)
    got = sorted(tuple(r) for r in ranges.select("batch_id", "partition", "from_offset", "until_offset").collect())
    assert got == [(0, 0, 115, 117), (0, 1, 42, 43), (0, 2, 208, 208), (1, 0, 117, 120), (1, 1, 43, 43), (1, 2, 208, 210)]
    single = archive_offset_ranges(batch_offset_summary(log), 0, 1, positions=supplied(spark))
    assert sorted(tuple(r) for r in single.select("batch_id", "partition", "from_offset", "until_offset").collect()) == got
    counts = sorted(tuple(r) for r in partitions_per_batch(ranges).collect())
    assert counts == [(0, 3), (1, 3)]
    pos = sorted(tuple(r) for r in final_positions(log, starts).select("partition", "next_offset").collect())
    assert pos == [(0, 120), (1, 43), (2, 210)]


def test_ties_go_to_greater_offset_and_json_lists_every_partition(spark):
    starts = start_offsets(partition_bounds(archive(spark)), supplied(spark))
    spec = json.loads(starting_offsets_json(starts))
    assert spec == {"t": {"0": 115, "1": 42, "2": 208}}


def test_gaps(spark):
    gaps = offset_gaps(archive(spark), bucket_size=4)
    got = sorted(tuple(r) for r in gaps.select("partition", "gap_from", "gap_until", "n_missing").collect())
    assert got == [(0, 117, 119, 2)]


def test_log_records_keep_one_copy(spark):
    assert log_records(archive(spark)).count() == len(set(LOG))


def test_utf8_decode_and_validity(spark):
    raw = [(bytes([0x61, 0xFF]),), (None,), (b"",), ("é".encode(),), (bytes([0xED, 0xA0, 0x80]),)]
    df = spark.createDataFrame(raw, "b binary")
    rows = df.select(decode_utf8("b").alias("s"), is_invalid_utf8("b").alias("bad")).collect()
    assert [r["s"] for r in rows] == ["a�", None, "", "é", "���"]
    assert [r["bad"] for r in rows] == [True, False, False, False, True]


def test_subscribe_from_group_positions(spark, sf001):
    from streamtally.plans import topics

    everything = topics.kafka_subscribe(spark, sf001)
    from_group = topics.kafka_subscribe(spark, sf001, group_id="grp-wordcount")
    assert from_group.count() <= everything.count()
    assert from_group.exceptAll(everything).count() == 0


def test_integrity_finds_differing_copies_and_regressions(spark):
    from streamtally.operators.offsets import archive_integrity

    # Made-up archive: offset 3 has two different copies; offset 5 went back to batch 0
    # after offset 4 was read in batch 2 (and sits in the next bucket).
    rows = [(0, 1, b"a"), (1, 1, b"b"), (2, 2, b"c"), (3, 2, b"d"), (3, 2, b"x"), (4, 2, b"e"), (5, 0, b"f"), (6, 3, b"g")]
    df = spark.createDataFrame(rows, "offset long, batch_id long, value binary").select(
        F.lit("t").alias("topic"), F.lit(0).alias("partition"), "offset", "batch_id", "value")
    got = sorted(tuple(r) for r in archive_integrity(df, bucket_size=5).select("offset", "issue").collect())
    assert got == [(3, "copies_differ"), (5, "batch_regression")]
