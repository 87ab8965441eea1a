"""Laws that tie the jobs together, checked over whole tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from streamtally.plans import topics, wordcount


def total(df, col="cnt"):
    return df.agg(F.sum(col)).first()[0] or 0


def test_batch_counts_sum_to_the_running_count(spark, sf001):
    per_batch = wordcount.socket_batch_word_counts(spark, sf001)
    running = wordcount.socket_running_word_count(spark, sf001)
    regrouped = per_batch.groupBy("word").agg(F.sum("cnt").alias("cnt"))
    assert regrouped.exceptAll(running.select("word", "cnt")).count() == 0
    assert total(per_batch) == total(running)


def test_offset_ranges_are_contiguous(spark, sf001):
    from pyspark.sql import Window

    ranges = topics.offset_ranges_all(spark, sf001)
    w = Window.partitionBy("topic", "partition").orderBy("batch_id")
    broken = ranges.withColumn("prev", F.lag("until_offset").over(w)).where(
        (F.col("prev").isNotNull() & (F.col("prev") != F.col("from_offset")))
        | (F.col("from_offset") > F.col("until_offset"))
    )
    assert broken.count() == 0
    last = ranges.where("batch_id = 2159").select("topic", "partition", "until_offset")
    ends = topics.consumer_lag(spark, sf001).select("topic", "partition", "log_end").distinct()
    joined = last.join(ends, ["topic", "partition"])
    assert joined.where("until_offset != log_end").count() == 0
