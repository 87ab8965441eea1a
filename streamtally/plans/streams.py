"""The streaming jobs, run over the archive tables as replayed feeds.

Each function starts a Structured Streaming query on a stream read of the
archive table (every file present is read once, then new files as they
land), runs it until the available input is drained, and returns what its
sinks hold.  Run folders live under the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.operators.counts import explode_tokens, top_n_per_group
from streamtally.plans import settings as S
from streamtally.operators.parsing import parse_lines
from streamtally.plans.topics import group_starts, supplied_starts
from streamtally.sources.feeds import SOCKET_PREFIX, socket_lines, with_batch_id
from streamtally.sources.shards import read_shards_stream
from streamtally.sources.tables import SCHEMAS, read_table, stream_table, table_path
from streamtally.sources.topics import partition_bounds, start_offsets
from streamtally.streaming import jobs, stalls, stored_tables
from streamtally.streaming.closing_windows import close_windows, read_all
from streamtally.streaming.in_order import StoredBatches, stored_lines, stored_records
from streamtally.streaming.sinks import read_epochs, read_text_batches, write_epoch
from streamtally.streaming.workspace import RunDirs


def _socket_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return socket_lines(stream_table(spark, tables_dir, "feed_lines"))


def line_stream_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``line_id, feed, batch_id, value``: socket lines landed in a table partitioned by 2 s batch."""
    run = RunDirs.create(spark, "line_stream_ingest")
    jobs.ingest_lines(_socket_stream(spark, tables_dir), run, S.ARRIVAL_ORIGIN_US, S.SOCKET_BATCH_S)
    return jobs.read_ingested(spark, run)


def socket_word_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``batch_id, word, cnt``: per 2 s batch whitespace counts, previewing each batch."""
    run = RunDirs.create(spark, "socket_word_count")
    jobs.batch_word_counts(_socket_stream(spark, tables_dir), run, S.ARRIVAL_ORIGIN_US, S.SOCKET_BATCH_S,
                           preview_rows=S.PREVIEW_ROWS, on_preview=jobs.log_preview)
    return jobs.read_batch_counts(spark, run)


def save_batch_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``batch_id, line``: per 5 s batch single-space counts saved as one text directory per batch."""
    run = RunDirs.create(spark, "save_batch_counts")
    jobs.batch_word_counts(_socket_stream(spark, tables_dir), run, S.ARRIVAL_ORIGIN_US, S.SINK_BATCH_S,
                           mode="space", save_text=True)
    return read_text_batches(spark, run.out("text"))


def foreach_row_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``batch_id, line``: per 5 s batch single-space counts handed to a row callback as ``word====count``."""
    run = RunDirs.create(spark, "foreach_row_counts")
    jobs.batch_word_counts(_socket_stream(spark, tables_dir), run, S.ARRIVAL_ORIGIN_US, S.SINK_BATCH_S,
                           mode="space", on_row=jobs.log_line)
    return jobs.read_delivered(spark, run)


def running_word_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``word, cnt``: the last complete snapshot of a running count over socket lines."""
    run = RunDirs.create(spark, "running_word_count")
    jobs.running_word_counts(_socket_stream(spark, tables_dir), run)
    return jobs.read_last_snapshot(spark, run)


def complete_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``batch_id, word, cnt``: the complete running count written after every 60 s socket batch."""
    run = RunDirs.create(spark, "complete_snapshots")
    jobs.batch_snapshots(_socket_stream(spark, tables_dir), run, S.ARRIVAL_ORIGIN_US, S.SNAPSHOT_BATCH_S)
    return jobs.read_batch_snapshots(spark, run)


def micro_batch_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``batch_id, n_rows``: socket lines per 2 s batch from a job on a 2-second trigger."""
    run = RunDirs.create(spark, "micro_batch_run")
    jobs.rows_per_batch(_socket_stream(spark, tables_dir), run, S.ARRIVAL_ORIGIN_US, S.SOCKET_BATCH_S,
                        f"{S.SOCKET_BATCH_S} seconds")
    return jobs.read_rows_per_batch(spark, run)


def running_count_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``word, cnt, last_batch_id``: a totals table merged once per 5 s batch."""
    run = RunDirs.create(spark, "running_count_upsert")
    jobs.merge_word_totals(_socket_stream(spark, tables_dir), run, S.ARRIVAL_ORIGIN_US, S.SINK_BATCH_S)
    return jobs.read_word_totals(spark, run)


def _short_arrival_windows(spark: SparkSession, tables_dir: str, job: str) -> DataFrame:
    """``window_start, window_end, word, cnt`` over 4 s windows every 2 s, each written once as arrivals pass its end.

    Lines are taken in the order of their arrival; a line that is stored too late for its
    windows is added to them.  The end of the feed closes the last windows.
    """
    run = RunDirs.create(spark, job)
    lines = stored_lines(spark, table_path(tables_dir, "feed_lines"), SCHEMAS["feed_lines"], S.SOCKET_BATCHES_PER_TRIGGER,
                         S.ARRIVAL_ORIGIN_US, S.SOCKET_BATCH_S, F.col("feed").startswith(SOCKET_PREFIX))
    words = lambda df: explode_tokens(df, mode="whitespace", keep=["batch_id", "arrival_ts"]).withColumnRenamed("arrival_ts", "ts")
    close_windows(lines, words, run, *S.SHORT_WINDOW, delay_s=0, origin_us=S.ARRIVAL_ORIGIN_US)
    return read_all(spark, run)


def arrival_window_short_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``window_end, word, cnt``: whitespace counts over 4 s arrival windows, emitted once each as they close."""
    return _short_arrival_windows(spark, tables_dir, "arrival_window_short").select("window_end", "word", "cnt")


def arrival_window_long_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``window_end, word, cnt``: single-space counts over 20 s arrival windows every 10 s.

    Runs on a 5-second trigger in update mode with a checkpoint; the window
    table is the changelog compacted to each window's latest total.
    """
    run = RunDirs.create(spark, "arrival_window_long")
    tokens = explode_tokens(_socket_stream(spark, tables_dir), mode="space", keep=["arrival_ts"])
    length, slide = S.LONG_WINDOW
    jobs.window_count_updates(tokens, run, "arrival_ts", length, slide, origin_us=S.ARRIVAL_ORIGIN_US,
                              trigger_interval=f"{S.SINK_BATCH_S} seconds")
    return jobs.read_current_windows(spark, run).select("window_end", "word", "cnt")


def arrival_clock_windows_live(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``window_start, window_end, word, cnt``: 4 s / 2 s arrival windows emitted once each, as they close.

    Here the stored arrivals drive the clock; on a live feed ``close_windows`` takes the wall
    clock, which closes windows while the feed is idle too.
    """
    return _short_arrival_windows(spark, tables_dir, "arrival_clock_windows")


def watermarked_event_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``window_start, window_end, word, cnt``: event windows that close 10 minutes behind the latest event; later rows are dropped."""
    run = RunDirs.create(spark, "watermarked_event_windows")
    lines = stored_lines(spark, table_path(tables_dir, "timed_lines"), SCHEMAS["timed_lines"], S.MINUTES_PER_TRIGGER, S.ARRIVAL_ORIGIN_US, S.SNAPSHOT_BATCH_S)
    events = lambda df: parse_lines(df, ["batch_id"]).where(F.col("reason").isNull())
    close_windows(lines, events, run, *S.EVENT_WINDOW, delay_s=S.WATERMARK_DELAY_S, keep_late=False)
    return read_all(spark, run)


def _timed_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = with_batch_id(stream_table(spark, tables_dir, "timed_lines"), "arrival_ts",
                          S.ARRIVAL_ORIGIN_US, S.SNAPSHOT_BATCH_S)
    return parse_lines(lines, ["line_id", "value", "batch_id"])


def event_window_update_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``window_start, window_end, word, cnt``: event-window counts kept in update mode, late rows included.

    Malformed lines go to a quarantine table by a second query on the same feed.
    """
    run = RunDirs.create(spark, "event_window_update")
    parsed = _timed_stream(spark, tables_dir)
    jobs.quarantine(parsed.where(F.col("reason").isNotNull()).select("line_id", "value", "reason"), run)
    length, slide = S.EVENT_WINDOW
    jobs.window_count_updates(parsed.where(F.col("reason").isNull()), run, "ts", length, slide)
    return jobs.read_current_windows(spark, run)


def update_changelog_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``batch_id, window_start, word, cnt``: the changelog table of event windows, appended after each 60 s batch."""
    run = RunDirs.create(spark, "update_changelog")
    stored_tables.window_changelog(_timed_stream(spark, tables_dir).where(F.col("reason").isNull()), run, *S.EVENT_WINDOW)
    return stored_tables.read_changes(spark, run, stored_tables.CHANGELOG_KEYS)


def parse_event_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``line_id, word, ts``: well-formed event lines routed by a stream; malformed ones are quarantined."""
    run = RunDirs.create(spark, "parse_event_lines")
    jobs.route_event_lines(_timed_stream(spark, tables_dir), run)
    return jobs.read_accepted(spark, run)


def event_line_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``line_id, value, reason``: the quarantine table of malformed event lines written by the router."""
    run = RunDirs.create(spark, "event_line_validation")
    jobs.route_event_lines(_timed_stream(spark, tables_dir), run)
    return jobs.read_rejected(spark, run)


def invalid_utf8_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``topic, partition, offset, bad_key, bad_value, value``: the quarantine of undecodable records."""
    run = RunDirs.create(spark, "invalid_utf8_records")
    jobs.quarantine_invalid_records(_topic_stream(spark, tables_dir, None), run)
    return spark.read.schema(
        "topic string, partition int, offset bigint, bad_key boolean, bad_value boolean, value binary"
    ).parquet(run.out("invalid"))


def window_count_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``window_start, window_end, word, cnt, updated_batch_id``: the window changelog applied as upserts."""
    run = RunDirs.create(spark, "window_count_upsert")
    parsed = _timed_stream(spark, tables_dir).where(F.col("reason").isNull())
    length, slide = S.EVENT_WINDOW
    jobs.window_count_updates(parsed, run, "ts", length, slide, batch_col="batch_id")
    return jobs.read_current_windows(spark, run, with_batch=True)


def _topic_stream(spark: SparkSession, tables_dir: str, topics: list[str] | None) -> DataFrame:
    records = stream_table(spark, tables_dir, "topic_records")
    return records if topics is None else records.where(F.col("topic").isin(topics))


def _archived_topics(spark: SparkSession, tables_dir: str, topics: list[str] | None) -> StoredBatches:
    return stored_records(spark, table_path(tables_dir, "topic_records"), SCHEMAS["topic_records"], S.ARCHIVE_BATCHES_PER_TRIGGER, topics)


def _report(spark: SparkSession, tables_dir: str, name: str, topics: list[str] | None, starts: DataFrame,
            on_partition=None) -> RunDirs:
    run = RunDirs.create(spark, name)
    jobs.offset_report(_archived_topics(spark, tables_dir, topics), starts, run, S.FIRST_ARCHIVE_BATCH,
                       S.LAST_ARCHIVE_BATCH, on_batch=jobs.log_batch, on_partition=on_partition)
    jobs.close_idle_span(spark, run, S.LAST_ARCHIVE_BATCH, on_batch=jobs.log_batch)
    return run


def _log_starts(spark: SparkSession, tables_dir: str, topics: list[str]) -> DataFrame:
    return start_offsets(partition_bounds(read_table(spark, tables_dir, "topic_records"), topics))


def topic_offset_checkpoint_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text-feed offset ranges and partition counts per 5 s batch, from a checkpointed stream."""
    run = _report(spark, tables_dir, "topic_offset_checkpoint", [S.TEXT_TOPIC],
                  _log_starts(spark, tables_dir, [S.TEXT_TOPIC]))
    return jobs.read_ranges(spark, run).select(
        "batch_id", "topic", "partition", "from_offset", "until_offset", "n_partitions"
    )


def topic_supplied_offsets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text-feed offset ranges per batch when the stream starts at externally supplied offsets."""
    run = _report(spark, tables_dir, "topic_supplied_offsets", [S.TEXT_TOPIC], supplied_starts(spark, tables_dir))
    return jobs.read_ranges(spark, run).select("batch_id", "topic", "partition", "from_offset", "until_offset")


def topic_offset_commit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``group_id, topic, partition, next_offset``: the word-count group's positions after the stream."""
    starts = group_starts(spark, tables_dir, S.WORDCOUNT_GROUP, S.TEXT_TOPIC)
    run = _report(spark, tables_dir, "topic_offset_commit", [S.TEXT_TOPIC], starts)
    return jobs.read_positions(spark, run).select(
        F.lit(S.WORDCOUNT_GROUP).alias("group_id"), "topic", "partition", "next_offset"
    )


def commit_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``batch_id, group_id, topic, partition, next_offset``: positions a new group commits per batch."""
    run = _report(spark, tables_dir, "commit_offsets", None, _log_starts(spark, tables_dir, None))
    return jobs.read_commits(spark, run).select(
        "batch_id", F.lit(S.NEW_GROUP).alias("group_id"), "topic", "partition", "next_offset"
    )


def foreach_partition_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per partition-hook call: non-idle text-feed partitions of each batch with their ranges."""
    run = _report(spark, tables_dir, "foreach_partition_sink", [S.TEXT_TOPIC],
                  _log_starts(spark, tables_dir, [S.TEXT_TOPIC]), on_partition=jobs.log_partition)
    return jobs.read_calls(spark, run)


def topic_value_print_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``topic, partition, offset, value``: text-feed values decoded and handed to a callback."""
    run = RunDirs.create(spark, "topic_value_print")
    jobs.deliver_values(_archived_topics(spark, tables_dir, [S.TEXT_TOPIC]), run, jobs.log_line)
    return jobs.read_delivered_values(spark, run)


def topic_archive_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The topic archive merged batch by batch on ``(topic, partition, offset)``."""
    run = RunDirs.create(spark, "topic_archive_merge")
    jobs.merge_into_archive(_archived_topics(spark, tables_dir, None), run)
    return jobs.read_archive(spark, run)


def compacted_topic_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``partition, key, value, offset, timestamp``: the current value of every key of the profile topic."""
    run = RunDirs.create(spark, "compacted_topic_table")
    stored_tables.keep_current_values(_archived_topics(spark, tables_dir, [S.PROFILE_TOPIC]), run)
    return stored_tables.read_current_values(spark, run).select("partition", "key", "value", "offset", "timestamp")


def stalled_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``topic, partition, silent_from, alert_at, resumed_batch_id``: five minutes or more without a record.

    The archive is replayed first and the clock then set to its end; a live job keeps
    ``stalls.alert_by_clock`` running instead.
    """
    run = RunDirs.create(spark, "stalled_partitions")
    watched = read_table(spark, tables_dir, "topic_records").select("topic", "partition").distinct()
    watch = stalls.StallWatch(run, watched, S.FIRST_ARCHIVE_BATCH, S.SILENT_BATCHES, S.ARRIVAL_ORIGIN_US, S.ARCHIVE_BATCH_S)
    stalls.note_activity(_topic_stream(spark, tables_dir, None), run)
    stalls.raise_due_alerts(spark, watch, S.LAST_ARCHIVE_BATCH)
    return stalls.read_alerts(spark, watch)


def topic_word_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``word, cnt``: words of the text feed from supplied positions on, saved together with the next positions."""
    run = RunDirs.create(spark, "topic_word_totals")
    stored_tables.count_topic_words(_archived_topics(spark, tables_dir, [S.TEXT_TOPIC]), supplied_starts(spark, tables_dir), run)
    return stored_tables.read_topic_totals(spark, run)


def word_totals_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``batch_id, key, value``: topic records with the new total of every word of each 60 s socket batch."""
    run = RunDirs.create(spark, "word_totals_publish")
    stored_tables.publish_word_totals(_socket_stream(spark, tables_dir), run, S.ARRIVAL_ORIGIN_US, S.SNAPSHOT_BATCH_S)
    return stored_tables.read_published(spark, run)


def _shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_shards_stream(spark, table_path(tables_dir, "shard_records"))


def custom_stream_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``shard, seq, event_id, value``: every stored record read through the sharded stream source."""
    run = RunDirs.create(spark, "custom_stream_source")
    writer = (_shards(spark, tables_dir).select("shard", "seq", "event_id", "value")
              .writeStream.format("parquet").option("path", run.out("records"))
              .option("checkpointLocation", run.checkpoint()))
    jobs.drain(writer)
    return spark.read.schema("shard int, seq bigint, event_id bigint, value string").parquet(run.out("records"))


def custom_source_preview_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``batch_id, event_id, shard, seq, value``: the first ten stored records of each 2 s batch."""
    run = RunDirs.create(spark, "custom_source_preview")

    def preview(df: DataFrame, epoch: int) -> None:
        stamped = with_batch_id(df, "stored_at", S.ARRIVAL_ORIGIN_US, S.CUSTOM_SOURCE_BATCH_S)
        first = top_n_per_group(stamped, ["batch_id"], ["shard", "seq", "event_id"], S.PREVIEW_ROWS)
        write_epoch(first.select("batch_id", "event_id", "shard", "seq", "value", "rank"), run.out("preview"), epoch)

    jobs.drain(_shards(spark, tables_dir).writeStream.foreachBatch(preview).option("checkpointLocation", run.checkpoint()))
    parts = read_epochs(spark, run.out("preview"), "batch_id bigint, event_id bigint, shard int, seq bigint, value string, rank int")
    # The first rows of a batch are among the first rows of the micro-batches holding it.
    first = top_n_per_group(parts.drop("rank"), ["batch_id"], ["shard", "seq", "event_id"], S.PREVIEW_ROWS)
    return first.select("batch_id", "event_id", "shard", "seq", "value")
