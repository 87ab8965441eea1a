"""Topic-log jobs in table form: subscription, decoding, offset ranges and group positions.

The topic archive is read as the log source would deliver it: one row per
``(topic, partition, offset)``, whatever the number of times a batch was
archived.  Aggregates that are idempotent (min, max) read the archive as is
and skip the de-duplication shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.functions.utf8 import decode_utf8, is_invalid_utf8
from streamtally.operators.counts import explode_tokens, word_counts
from streamtally.operators.offsets import (
    archive_integrity,
    archive_offset_ranges,
    batch_offset_summary,
    final_positions,
    offset_gaps,
    partitions_per_batch,
    positions_as_of_batches,
)
from streamtally.operators.sessions import activity_sessions
from streamtally.plans import settings as S
from streamtally.sources.tables import SCHEMAS, read_table
from streamtally.sources.topics import (
    LOG_COLUMNS,
    LOG_KEY,
    NO_TIMESTAMP,
    latest_positions,
    log_records,
    offsets_at,
    one_per_key,
    partition_bounds,
    read_starting_offsets,
    records_from,
    start_offsets,
    starting_offsets_json,
)
from streamtally.streaming.sinks import read_parts, write_part
from streamtally.streaming.workspace import RunDirs


def _archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "topic_records")


def _commits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "offset_commits")


def kafka_subscribe(spark: SparkSession, tables_dir: str, group_id: str | None = None) -> DataFrame:
    """Typed log records of the subscribed topics: from the group's committed positions, else the earliest.

    Without a group (the default) every partition is read from its earliest
    retained offset; nothing is ever committed back.
    """
    records = log_records(_archive(spark, tables_dir), S.SUBSCRIBED_TOPICS)
    if group_id is not None:
        bounds = partition_bounds(_archive(spark, tables_dir), S.SUBSCRIBED_TOPICS)
        starts = start_offsets(bounds, latest_positions(_commits(spark, tables_dir), group_id))
        records = records_from(records, starts)
    return records.select(*LOG_COLUMNS)


def supplied_starts(spark: SparkSession, tables_dir: str, topic: str = S.TEXT_TOPIC) -> DataFrame:
    """``topic, partition, start``: start offsets supplied by an outside store, clamped to the log."""
    bounds = partition_bounds(_archive(spark, tables_dir), [topic])
    supplied = latest_positions(_commits(spark, tables_dir), S.SUPPLIED_GROUP).where(F.col("topic") == topic)
    return start_offsets(bounds, supplied, clamp_to_log_start=True)


def kafka_start_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``topic, partition, offset`` of the records read from supplied start offsets (inclusive).

    The starts are rendered as the complete map that a live subscription takes, and read from it.
    """
    records = log_records(_archive(spark, tables_dir).select(*LOG_KEY), [S.TEXT_TOPIC])
    starts = read_starting_offsets(spark, starting_offsets_json(supplied_starts(spark, tables_dir)))
    return records_from(records, starts).select("topic", "partition", "offset")


def record_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``topic, partition, offset, key, value`` with key and value bytes decoded as UTF-8."""
    records = log_records(_archive(spark, tables_dir))
    return records.select(
        "topic", "partition", "offset", decode_utf8("key").alias("key"), decode_utf8("value").alias("value")
    )


def invalid_utf8_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records whose key or value bytes are not well-formed UTF-8, raw value kept."""
    records = _archive(spark, tables_dir).select(
        "topic", "partition", "offset",
        is_invalid_utf8("key").alias("bad_key"), is_invalid_utf8("value").alias("bad_value"), "value",
    )
    # Filter before de-duplicating: only the rare bad records are shuffled.
    return one_per_key(records.where(F.col("bad_key") | F.col("bad_value")), ["topic", "partition", "offset"])


def topic_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``topic, partition, offset, value``: every text-feed record's value decoded as UTF-8."""
    records = log_records(_archive(spark, tables_dir), [S.TEXT_TOPIC])
    return records.select("topic", "partition", "offset", decode_utf8("value").alias("value"))


def record_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``value``: the decoded payload of every text-feed record, one row per record (equal values repeat)."""
    records = log_records(_archive(spark, tables_dir).select("topic", "partition", "offset", "value"), [S.TEXT_TOPIC])
    return records.select(decode_utf8("value").alias("value"))


def topic_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``batch_id, word, cnt``: whitespace tokens of text-feed values per archive batch."""
    records = log_records(_archive(spark, tables_dir), [S.TEXT_TOPIC])
    lines = records.select("batch_id", decode_utf8("value").alias("value"))
    return word_counts(explode_tokens(lines, mode="whitespace", keep=["batch_id"]), by=["batch_id"])


def _ranges(spark: SparkSession, tables_dir: str, topics: list[str] | None, positions: DataFrame | None = None) -> DataFrame:
    archive = _archive(spark, tables_dir)
    if topics is not None:
        archive = archive.where(F.col("topic").isin(topics))
    return archive_offset_ranges(batch_offset_summary(archive), S.FIRST_ARCHIVE_BATCH, S.LAST_ARCHIVE_BATCH,
                                 positions=positions, clamp_to_log_start=True)


def offset_ranges_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``batch_id, topic, partition, from_offset, until_offset`` for every batch and partition."""
    return _ranges(spark, tables_dir, None)


def batch_partition_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``batch_id, n_partitions`` of a subscription to all topics, idle partitions included."""
    return partitions_per_batch(_ranges(spark, tables_dir, None))


def checkpointed_offset_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text-feed ranges per batch and partition with the batch's partition count."""
    ranges = _ranges(spark, tables_dir, [S.TEXT_TOPIC])
    counts = partitions_per_batch(ranges)
    return ranges.join(counts, on="batch_id", how="inner").select(
        "batch_id", "topic", "partition", "from_offset", "until_offset", "n_partitions"
    )


def supplied_offset_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text-feed ranges per batch when reading starts at offsets from an outside store."""
    supplied = latest_positions(_commits(spark, tables_dir), S.SUPPLIED_GROUP).where(F.col("topic") == S.TEXT_TOPIC)
    return _ranges(spark, tables_dir, [S.TEXT_TOPIC], supplied)


def group_starts(spark: SparkSession, tables_dir: str, group_id: str, topic: str) -> DataFrame:
    """Start offsets of ``group_id`` on ``topic``: its last commit before the job began, else the log start."""
    bounds = partition_bounds(_archive(spark, tables_dir), [topic])
    committed = latest_positions(_commits(spark, tables_dir), group_id, before_us=S.ARRIVAL_ORIGIN_US)
    return start_offsets(bounds, committed.where(F.col("topic") == topic), clamp_to_log_start=False)


def committed_group_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``group_id, topic, partition, next_offset`` after the word-count group read the whole span."""
    archive = _archive(spark, tables_dir).where(F.col("topic") == S.TEXT_TOPIC)
    starts = group_starts(spark, tables_dir, S.WORDCOUNT_GROUP, S.TEXT_TOPIC)
    return final_positions(archive.select("topic", "partition", "offset"), starts).select(
        F.lit(S.WORDCOUNT_GROUP).alias("group_id"), "topic", "partition", "next_offset"
    )


def commit_positions_per_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``batch_id, group_id, topic, partition, next_offset`` a new group commits after each batch."""
    ranges = _ranges(spark, tables_dir, None)
    return ranges.select(
        "batch_id", F.lit(S.NEW_GROUP).alias("group_id"), "topic", "partition",
        F.col("until_offset").alias("next_offset"),
    )


def partition_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``batch_id, topic, partition, from_offset, until_offset, n_rows`` per non-idle text-feed partition."""
    archive = _archive(spark, tables_dir).where(F.col("topic") == S.TEXT_TOPIC)
    ranges = _ranges(spark, tables_dir, [S.TEXT_TOPIC])
    rows = log_records(archive.select("topic", "partition", "offset", "batch_id")).groupBy(
        "batch_id", "topic", "partition"
    ).agg(F.count(F.lit(1)).alias("n_rows"))
    return ranges.join(rows, on=["batch_id", "topic", "partition"], how="inner").select(
        "batch_id", "topic", "partition", "from_offset", "until_offset", "n_rows"
    )


def group_lag_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``batch_id, group_id, topic, partition, next_offset, log_end, lag`` after every archive batch.

    Each group's committed position as of the end of the batch against the end
    of the archived log after that batch (log end read from its start).
    """
    archive = _archive(spark, tables_dir)
    ranges = archive_offset_ranges(batch_offset_summary(archive), S.FIRST_ARCHIVE_BATCH, S.LAST_ARCHIVE_BATCH)
    partitions = ranges.where(F.col("batch_id") == S.FIRST_ARCHIVE_BATCH).select("topic", "partition")
    positions = positions_as_of_batches(_commits(spark, tables_dir), partitions, S.ARRIVAL_ORIGIN_US,
                                        S.ARCHIVE_BATCH_S, S.FIRST_ARCHIVE_BATCH, S.LAST_ARCHIVE_BATCH)
    ends = ranges.select("batch_id", "topic", "partition", F.col("until_offset").alias("log_end"))
    return positions.join(ends, on=["batch_id", "topic", "partition"], how="inner").select(
        "batch_id", "group_id", "topic", "partition", "next_offset", "log_end",
        (F.col("log_end") - F.col("next_offset")).alias("lag"),
    )


def resume_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``group_id, topic, partition, next_offset, committed_at``: where each group restarts."""
    return latest_positions(_commits(spark, tables_dir))


def consumer_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``group_id, topic, partition, next_offset, log_end, lag, status`` for positions on archived partitions."""
    positions = latest_positions(_commits(spark, tables_dir))
    bounds = partition_bounds(_archive(spark, tables_dir))
    joined = positions.join(bounds, on=["topic", "partition"], how="inner")
    status = (
        F.when(F.col("next_offset") < F.col("log_start"), F.lit("behind_start"))
        .when(F.col("next_offset") > F.col("log_end"), F.lit("beyond_end"))
        .otherwise(F.lit("ok"))
    )
    return joined.select(
        "group_id", "topic", "partition", "next_offset", "log_end",
        (F.col("log_end") - F.col("next_offset")).alias("lag"), status.alias("status"),
    )


def offset_gap_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``topic, partition, gap_from, gap_until, n_missing``: runs of absent offsets."""
    return offset_gaps(_archive(spark, tables_dir))


def topic_replay_integrity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``topic, partition, offset, issue``: archived records whose copies differ or whose batch goes back."""
    return archive_integrity(_archive(spark, tables_dir))


def archived_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The archive merged idempotently: one row per record with its archive batch."""
    return log_records(_archive(spark, tables_dir)).select(*LOG_COLUMNS, "batch_id")


def key_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``topic, key, session_start, session_end, n_records``: when and for how long each key was active."""
    stamped = _archive(spark, tables_dir).where(
        F.col("key").isNotNull() & F.col("timestamp").isNotNull() & (F.col("timestampType") != NO_TIMESTAMP))
    records = log_records(stamped.select(*LOG_KEY, "key", "timestamp"))
    return activity_sessions(records, ["topic", "key"], "timestamp", S.SESSION_GAP_S)


def rewind_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``group_id, topic, partition, next_offset, n_records``: the word-count group set back to a moment.

    The new positions are committed to a table with the columns of ``offset_commits``, which
    ``latest_positions`` reads when the group starts again; what it will read is counted from there.
    """
    run = RunDirs.create(spark, "rewind_group")
    archive = _archive(spark, tables_dir).where(F.col("topic") == S.TEXT_TOPIC)
    commits = offsets_at(archive, S.REWIND_TO_US).select(
        F.monotonically_increasing_id().alias("commit_id"), F.lit(S.WORDCOUNT_GROUP).alias("group_id"), "topic", "partition",
        "next_offset", F.current_timestamp().alias("committed_at"))
    write_part(commits, run.out("commits"), "rewind")
    committed = latest_positions(read_parts(spark, run.out("commits"), SCHEMAS["offset_commits"]), S.WORDCOUNT_GROUP)
    to_read = records_from(archive.select(*LOG_KEY).distinct(), committed.select("topic", "partition", F.col("next_offset").alias("start")))
    counts = to_read.groupBy("topic", "partition").agg(F.count(F.lit(1)).alias("n_records"))
    return committed.join(counts, on=["topic", "partition"], how="left").select(
        "group_id", "topic", "partition", "next_offset", F.coalesce("n_records", F.lit(0)).alias("n_records"))
