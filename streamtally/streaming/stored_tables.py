"""Tables that streams keep up to date: current values, totals with positions, published totals.

Each micro-batch writes a new version or its own epoch, named after the attempt, so a
retry replaces what the failed attempt wrote.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from streamtally.functions.utf8 import decode_utf8
from streamtally.operators.counts import explode_tokens, word_counts
from streamtally.operators.windows import windowed_counts
from streamtally.sources.feeds import with_batch_id
from streamtally.sources.topics import LOG_KEY, one_per_key
from streamtally.streaming.in_order import StoredBatches
from streamtally.streaming.jobs import Runner, drain, for_each_batch
from streamtally.streaming.merged_table import MergedTable
from streamtally.streaming.sinks import (
    attempt_tag,
    epoch_path,
    read_epochs,
    read_small_json,
    write_epoch,
    write_small_json,
    written_epochs,
)
from streamtally.streaming.workspace import RunDirs

ENTRY = ["topic", "partition", "key"]
ENTRY_SCHEMA = "topic string, partition int, key binary, offset bigint, value binary, timestamp timestamp"


def _entries(run: RunDirs) -> MergedTable:
    def fold(rows: DataFrame) -> DataFrame:
        last = rows.groupBy(*ENTRY).agg(F.max("offset").alias("offset"), F.max_by(F.struct("value", "timestamp"), "offset").alias("_record"))
        return last.select(*ENTRY, "offset", "_record.*")

    return MergedTable(run.out("entries"), ENTRY_SCHEMA, fold)


def keep_current_values(records: DataFrame | StoredBatches, run: RunDirs, checkpoint_name: str = "main", start: Runner = drain) -> StreamingQuery:
    """Keep the record with the greatest offset of every ``(topic, partition, key)``; records without a key are skipped.

    Deletion markers stay in the stored table as rows without a value: they keep an older
    record that comes late, or again, from bringing the entry back.
    """
    entries = _entries(run)

    def handle(df: DataFrame, epoch: int) -> None:
        rows = df.where(F.col("key").isNotNull()).select(*ENTRY, "offset", "value", "timestamp")
        entries.merge(entries.fold(rows), attempt_tag(checkpoint_name, epoch))

    return for_each_batch(records, handle, run, checkpoint_name, start)


def read_current_values(spark: SparkSession, run: RunDirs) -> DataFrame:
    """``topic, partition, key, offset, value, timestamp`` of the entries that are not deleted."""
    return _entries(run).read(spark).where(F.col("value").isNotNull())


def _progress(run: RunDirs) -> MergedTable:
    """Rows of words with their counts, and rows of log partitions with their next offsets."""

    def fold(rows: DataFrame) -> DataFrame:
        totals = rows.groupBy("word", "topic", "partition").agg(F.sum("cnt").alias("cnt"), F.max("next_offset").alias("next_offset"))
        return totals.select("word", "cnt", "topic", "partition", "next_offset")

    return MergedTable(run.out("progress"), "word string, cnt bigint, topic string, partition int, next_offset bigint", fold)


def count_topic_words(records: DataFrame | StoredBatches, starts: DataFrame, run: RunDirs, checkpoint_name: str = "main", start: Runner = drain) -> StreamingQuery:
    """Count the words of topic values from saved positions, else from ``starts`` (``topic, partition, start``).

    Counts and next positions are rows of one change set, so either both are saved or
    neither.  Records below a partition's position are counted already and are skipped, also
    when a new query with a fresh checkpoint reads them again.  Records of a partition must come
    in the order of their offsets, as from a live topic or from ``stored_records``; a partition
    that ``starts`` does not list is read from its first record.
    """
    progress = _progress(run)

    def handle(df: DataFrame, epoch: int) -> None:
        spark = df.sparkSession
        tag = attempt_tag(checkpoint_name, epoch)
        saved = progress.read(spark, before=progress.number_of(spark, tag)).where(F.col("topic").isNotNull())
        positions = saved.select("topic", "partition", "next_offset")
        given = starts.select("topic", "partition", F.col("start").alias("next_offset"))
        positions = positions.unionByName(given.join(positions, on=["topic", "partition"], how="left_anti"))
        fresh = df.select(*LOG_KEY, "value").join(positions, on=["topic", "partition"], how="left").where(
            F.col("next_offset").isNull() | (F.col("offset") >= F.col("next_offset"))).drop("next_offset")
        lines = one_per_key(fresh, LOG_KEY).select(decode_utf8("value").alias("value"))
        reached = fresh.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("next_offset"))
        counts = word_counts(explode_tokens(lines))
        changes = counts.unionByName(reached, allowMissingColumns=True)
        progress.merge(changes.select("word", "cnt", "topic", "partition", "next_offset"), tag)

    return for_each_batch(records, handle, run, checkpoint_name, start, late_aside=True)


def read_topic_totals(spark: SparkSession, run: RunDirs) -> DataFrame:
    """``word, cnt`` up to the saved positions."""
    return _progress(run).read(spark).where(F.col("topic").isNull()).select("word", "cnt")


def running_totals(rows: DataFrame, run: RunDirs, count: Callable[[DataFrame], DataFrame], keys: str,
                   render: Callable[[DataFrame], DataFrame] = lambda changes: changes, start: Runner = drain) -> StreamingQuery:
    """After each arrival batch, append the new running total of everything that it counts.

    ``count`` turns rows into ``batch_id``, the columns of ``keys`` (a schema) and ``cnt``;
    ``render`` gives the changes the form in which they are written.  A micro-batch starts from
    the totals of the newest epoch that ended before its first arrival batch and adds the
    counts made since, so it reads no older data.  If a batch was cut, or rows come late, the
    totals that they change are written again from that batch on.
    """
    names = [field.split()[0] for field in keys.split(", ")]

    def handle(df: DataFrame, epoch: int) -> None:
        spark = df.sparkSession
        reader = spark.read.schema(f"batch_id bigint, {keys}, cnt bigint")
        write_epoch(count(df), run.out("counts"), epoch)
        counts = reader.parquet(epoch_path(run.out("counts"), epoch))
        first, last = counts.agg(F.min("batch_id"), F.max("batch_id")).first()
        if first is None:
            return
        ends = {row.epoch: row.last_batch for row in read_small_json(spark, run.out("ends"), "epoch bigint, last_batch bigint")
                .where(F.col("epoch") < epoch).collect()}
        base = max((e for e, end in ends.items() if end < first), default=-1)
        since = reader.parquet(*(epoch_path(run.out("counts"), e) for e in written_epochs(spark, run.out("counts")) if base < e <= epoch))
        if base >= 0:
            totals = spark.read.schema(f"{keys}, cnt bigint").parquet(epoch_path(run.out("totals"), base))
            since = since.unionByName(totals.withColumn("batch_id", F.lit(first - 1)))
        per_batch = since.groupBy(*names, F.greatest("batch_id", F.lit(first - 1)).alias("batch_id")).agg(F.sum("cnt").alias("cnt"))
        changed = per_batch.join(counts.select(*names).distinct(), on=names, how="left_semi")
        total = F.sum("cnt").over(Window.partitionBy(*names).orderBy("batch_id"))
        changes = changed.select("batch_id", *names, total.alias("cnt")).where(F.col("batch_id") >= first)
        write_epoch(render(changes).withColumn("epoch", F.lit(epoch).cast("long")), run.out("changes"), epoch)
        write_epoch(since.groupBy(*names).agg(F.sum("cnt").alias("cnt")), run.out("totals"), epoch)
        write_small_json(spark, run.out("ends"), epoch, [{"epoch": epoch, "last_batch": max([last, *ends.values()])}])

    return start(rows.writeStream.foreachBatch(handle).option("checkpointLocation", run.checkpoint()))


def read_changes(spark: SparkSession, run: RunDirs, keys: str, value: str = "cnt bigint") -> DataFrame:
    """``batch_id``, the columns of ``keys`` and the last ``value`` written for them."""
    names = ["batch_id", *(field.split()[0] for field in keys.split(", "))]
    column = value.split()[0]
    written = read_epochs(spark, run.out("changes"), f"batch_id bigint, {keys}, {value}, epoch bigint")
    return written.groupBy(*names).agg(F.max_by(column, "epoch").alias(column))


def publish_word_totals(lines: DataFrame, run: RunDirs, origin_us: int, interval_s: int, start: Runner = drain) -> StreamingQuery:
    """After each arrival batch, publish a record for every word in it: the word and its running total, as bytes."""

    def count(df: DataFrame) -> DataFrame:
        stamped = with_batch_id(df, "arrival_ts", origin_us, interval_s)
        return word_counts(explode_tokens(stamped, keep=["batch_id"]), by=["batch_id"])

    def as_records(changes: DataFrame) -> DataFrame:
        return changes.select("batch_id", F.col("word").cast("binary").alias("key"), F.col("cnt").cast("string").cast("binary").alias("value"))

    return running_totals(lines, run, count, "word string", as_records, start)


def read_published(spark: SparkSession, run: RunDirs) -> DataFrame:
    """``batch_id, key, value``: the last record published for each batch and word."""
    return read_changes(spark, run, "key binary", "value binary")


CHANGELOG_KEYS = "window_start timestamp, word string"


def window_changelog(events: DataFrame, run: RunDirs, length_s: int, slide_s: int) -> StreamingQuery:
    """Append the event windows that each arrival batch changed, with their new totals, to a changelog table."""

    def count(df: DataFrame) -> DataFrame:
        return windowed_counts(df, "ts", length_s, slide_s, keys=["batch_id", "word"]).select("batch_id", "window_start", "word", "cnt")

    return running_totals(events, run, count, CHANGELOG_KEYS)
