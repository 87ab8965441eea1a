"""The sharded custom source: per-shard offsets, executor-side reads and exact replays."""

from __future__ import annotations

import json

from streamtally.sources.shards import ShardRange, ShardStreamReader, read_shards_stream, register, shard_positions
from streamtally.sources.tables import read_table, table_path


def test_offsets_and_replay(spark, sf001):
    stored = read_table(spark, sf001, "shard_records")
    latest = shard_positions(stored)
    reader = ShardStreamReader({"path": table_path(sf001, "shard_records"), "latest": latest})
    start, end = reader.initialOffset(), reader.latestOffset()
    assert set(start) == set(end) and all(v == 0 for v in start.values())
    parts = reader.partitions(start, end)
    first = [list(b.to_pylist()) for p in parts for b in reader.read(p)]
    again = [list(b.to_pylist()) for p in parts for b in reader.read(p)]
    assert first == again
    per_shard = {}
    for batch in first:
        for row in batch:
            per_shard[row["shard"]] = per_shard.get(row["shard"], 0) + 1
    expected = {r["shard"]: r["count"] for r in stored.groupBy("shard").count().collect()}
    assert per_shard == expected


def test_split_range_reads_each_row_once(spark, sf001):
    stored = read_table(spark, sf001, "shard_records")
    latest = json.loads(shard_positions(stored))
    reader = ShardStreamReader({"path": table_path(sf001, "shard_records"), "latest": json.dumps(latest)})
    shard = sorted(latest)[0]
    mid = latest[shard] // 2
    lo = sum(b.num_rows for b in reader.read(ShardRange(int(shard), 0, mid)))
    hi = sum(b.num_rows for b in reader.read(ShardRange(int(shard), mid, latest[shard])))
    whole = sum(b.num_rows for b in reader.read(ShardRange(int(shard), 0, latest[shard])))
    assert lo + hi == whole == stored.where(f"shard = {shard}").count()


def test_batch_read_of_the_source(spark, sf001):
    register(spark)
    stored = read_table(spark, sf001, "shard_records")
    df = (spark.read.format("sharded_records").option("path", table_path(sf001, "shard_records"))
          .option("latest", shard_positions(stored)).load())
    assert df.count() == stored.count()


def test_small_ranges_read_each_row_once(spark, sf001):
    stored = read_table(spark, sf001, "shard_records")
    register(spark)
    df = (spark.read.format("sharded_records").option("path", table_path(sf001, "shard_records"))
          .option("latest", shard_positions(stored)).option("maxRowsPerPartition", "7").load())
    assert df.rdd.getNumPartitions() > 4
    assert sorted(map(tuple, df.select("shard", "seq", "event_id").collect())) == sorted(
        map(tuple, stored.select("shard", "seq", "event_id").collect()))


def test_running_query_takes_in_records_stored_later(spark, tmp_path):
    def store(first: int, last: int, shards: int) -> None:
        rows = spark.range(first, last).selectExpr(
            f"cast(id % {shards} as int) as shard", f"id div {shards} as seq", "id as event_id", "cast(id as string) as value", "timestamp_seconds(id) as stored_at")
        rows.coalesce(1).write.mode("append").parquet(str(tmp_path / "stored"))

    store(0, 30, 3)
    stream = read_shards_stream(spark, str(tmp_path / "stored")).select("shard", "seq", "event_id")
    query = (stream.writeStream.format("memory").queryName("shards_taken_in")
             .option("checkpointLocation", str(tmp_path / "checkpoint")).start())
    try:
        query.processAllAvailable()
        assert spark.table("shards_taken_in").count() == 30
        store(30, 60, 3)
        spark.range(5).selectExpr("7 as shard", "id as seq", "id + 100 as event_id", "'x' as value", "timestamp_seconds(id) as stored_at").write.mode("append").parquet(str(tmp_path / "stored"))
        query.processAllAvailable()
        taken = sorted(r.event_id for r in spark.table("shards_taken_in").collect())
        assert taken == [*range(60), *range(100, 105)]
    finally:
        query.stop()
