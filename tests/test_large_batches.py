"""A batch that holds most of the rows is written by several tasks, and loses none."""

from __future__ import annotations

from pyspark.sql import functions as F

from streamtally.streaming import jobs, sinks
from streamtally.streaming.workspace import RunDirs


def test_ingest_splits_a_large_batch(spark):
    run = RunDirs.create(spark, "large-batch")
    batch = F.when(F.col("id") < 900, 0).otherwise(F.col("id") % 10)
    lines = spark.range(1000).select(
        F.col("id").alias("line_id"), F.lit("sock-01").alias("feed"), F.timestamp_seconds(batch * 2).alias("arrival_ts"), F.lit("same").alias("value"))
    lines.write.parquet(run.out("feed"))
    jobs.ingest_lines(spark.readStream.schema(lines.schema).parquet(run.out("feed")), run, 0, 2, rows_per_task=200)
    table = jobs.read_ingested(spark, run)
    assert sorted(r.line_id for r in table.collect()) == list(range(1000))
    files = {r.batch_id: r.n for r in table.select("batch_id", F.input_file_name().alias("file")).distinct().groupBy("batch_id").agg(F.count("*").alias("n")).collect()}
    assert files.pop(0) > 1 and set(files.values()) == {1}


def test_text_batches_split_and_replaced(spark):
    path = RunDirs.create(spark, "large-text").out("text")
    lines = spark.range(500).select(F.floor(F.col("id") / 450).alias("batch_id"), F.format_string("(w%d,1)", "id").alias("line"))
    for _ in range(2):
        sinks.write_text_batches(lines, path, rows_per_task=100)
    written = sinks.read_text_batches(spark, path)
    assert sorted(map(tuple, written.collect())) == sorted(map(tuple, lines.collect()))
    assert spark.read.text(f"{path}/batch_id=0").select(F.input_file_name()).distinct().count() > 1
