"""Closed arrival windows, the live log source options and the shape of the main plans."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from streamtally.plans import streams, wordcount
from streamtally.sources.topics import starting_offsets_json, subscribe_options


def test_closed_windows_are_final_and_complete(spark, data_dir):
    path = str(data_dir / "odd")
    closed = streams.arrival_clock_windows_live(spark, path)
    full = wordcount.arrival_window_short(spark, path)
    last = full.agg(F.max("window_end")).first()[0]
    got = {(r["window_end"], r["word"]): r["cnt"] for r in closed.collect()}
    want = {(r["window_end"], r["word"]): r["cnt"] for r in full.collect()}
    assert all(want[k] == v for k, v in got.items())
    # Every window that ended at least one slide before the last one is closed.
    assert {k for k in want if (last - k[0]).total_seconds() >= 4} <= set(got)


def test_subscribe_options_and_start_map(spark):
    opts = subscribe_options("b1:9092,b2:9092", ["text-feed"], group_id="g")
    assert opts["subscribe"] == "text-feed" and opts["kafka.enable.auto.commit"] == "false"
    starts = spark.createDataFrame([("t", 0, 731), ("t", 1, None)], "topic string, partition int, start long")
    assert json.loads(starting_offsets_json(starts)) == {"t": {"0": 731, "1": -2}}


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_word_count_plan_is_one_shuffle_with_pushdown(spark, sf001):
    plan = _plan(wordcount.socket_batch_word_counts(spark, sf001))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "partial_count" in plan
    assert "StringStartsWith(feed,sock-)" in plan
    assert "ReadSchema: struct<feed:string,arrival_ts:timestamp,value:string>" in plan
    assert "Python" not in plan


def test_offset_report_reads_the_log_once(spark, sf001):
    from streamtally.plans import topics

    plan = _plan(topics.offset_ranges_all(spark, sf001))
    assert plan.count("topic_records.parquet") == 1
    assert "Python" not in plan
