"""Structured Streaming jobs over line feeds, event lines and topic logs.

Each job takes a *streaming* DataFrame, wires the same operators the table
forms use, and writes through idempotent sinks under a ``RunDirs`` folder
with a checkpoint per query, so a stopped job resumes where it left off.

Batches are numbered from each row's arrival instant (or archive batch
number), never from the micro-batch id: a replay that delivers many arrival
batches in one micro-batch, or one arrival batch across two micro-batches,
writes the same per-batch results as a live feed that fires every interval.
Per-batch counts are written as partial counts per micro-batch.  Whatever is
derived from a whole batch -- text directories, previews, snapshots, delivered
rows -- is rebuilt from all its partial counts whenever a micro-batch adds to it.
"""

from __future__ import annotations

import itertools
import logging
import sys
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Observation, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from streamtally.functions.text import arrow_line, offset_range_line, tuple_line
from streamtally.functions.utf8 import decode_utf8
from streamtally.operators.counts import cumulative_snapshots, explode_tokens, top_n_per_group, word_counts
from streamtally.operators.parsing import well_formed
from streamtally.operators.offsets import batch_offset_summary, offset_ranges, partitions_per_batch
from streamtally.shipping import ship_by_value
from streamtally.sources.feeds import with_batch_id
from streamtally.sources.files import number_lines
from streamtally.sources.topics import LOG_KEY, one_per_key
from streamtally.streaming.in_order import StoredBatches, take_in_order
from streamtally.streaming.merged_table import MergedTable
from streamtally.streaming.sinks import (
    ROWS_PER_TASK,
    attempt_tag,
    batch_sizes,
    cluster_batches,
    deliver_rows,
    read_parts,
    read_version,
    read_versions,
    version_for,
    write_part,
    write_version,
    read_epochs,
    read_latest,
    write_epoch,
    read_small_json,
    write_small_json,
    write_text_batches,
)
from streamtally.streaming.workspace import RunDirs

ship_by_value(sys.modules[__name__])

log = logging.getLogger(__name__)

COUNT_SCHEMA = "batch_id bigint, word string, cnt bigint"


# --------------------------------------------------------------------------- runners
#
# Jobs with a ``start`` argument drain what is there and stop; given
# ``functools.partial(keep_running, interval=...)`` they return the running query instead.

Runner = Callable[[DataStreamWriter], StreamingQuery]


def drain(writer: DataStreamWriter) -> StreamingQuery:
    """Run a query over everything available now, in as many micro-batches as its limits allow, then stop."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def run_on_interval(writer: DataStreamWriter, interval: str) -> StreamingQuery:
    """Run a query on a processing-time trigger until the backlog is drained, then stop it."""
    query = writer.trigger(processingTime=interval).start()
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    if query.exception() is not None:
        raise query.exception()
    return query


def keep_running(writer: DataStreamWriter, interval: str) -> StreamingQuery:
    """Start a query on a processing-time trigger and leave it running; the caller stops it."""
    return writer.trigger(processingTime=interval).start()


def for_each_batch(rows: DataFrame | StoredBatches, handle: Callable[[DataFrame, int], None], run: RunDirs,
                   checkpoint_name: str = "main", start: Runner = drain, late_aside: bool = False) -> StreamingQuery:
    """Call ``handle(rows, epoch)`` for each micro-batch of a stream, or of a stored table in the order of its batches."""
    if isinstance(rows, StoredBatches):
        return take_in_order(rows, handle, run, checkpoint_name, None if start is drain else start, late_aside=late_aside)
    return start(rows.writeStream.foreachBatch(handle).option("checkpointLocation", run.checkpoint(checkpoint_name)))


# --------------------------------------------------------------------------- line feeds

def archive_live_feeds(lines: DataFrame, run: RunDirs, interval: str) -> StreamingQuery:
    """Archive growing text feeds (``follow_text_feeds``) until the returned query is stopped.

    Every line is stamped with the time of the micro-batch that took it in.  A job started
    again on the same folders goes on after the last line archived.
    """
    stamped = lines.select("line_id", "feed", F.current_timestamp().alias("arrival_ts"), "value")
    return keep_running(stamped.writeStream.format("parquet").option("path", run.out("archive"))
                        .option("checkpointLocation", run.checkpoint("archive")), interval)


def read_live_archive(spark: SparkSession, run: RunDirs) -> DataFrame:
    return spark.read.schema("line_id bigint, feed string, arrival_ts timestamp, value string").parquet(run.out("archive"))


INGESTED_SCHEMA = "line_id bigint, feed string, batch_id bigint, value string"


def ingest_lines(lines: DataFrame, run: RunDirs, origin_us: int, interval_s: int, start: Runner = drain,
                 rows_per_task: int = ROWS_PER_TASK) -> StreamingQuery:
    """Land a line feed in a table partitioned by arrival batch: ``line_id, feed, batch_id, value``.

    A micro-batch that is repeated after a failure replaces what it wrote, so a restart
    from the checkpoint neither loses nor repeats rows.  Every batch directory receives
    one file for each ``rows_per_task`` of its lines rather than one per task.
    """

    def handle(df: DataFrame, epoch: int) -> None:
        stamped = with_batch_id(df, "arrival_ts", origin_us, interval_s).select("line_id", "feed", "batch_id", "value")
        clustered = cluster_batches(stamped, batch_sizes(stamped), rows_per_task=rows_per_task)
        write_epoch(clustered, run.out("lines"), epoch, partition_by=["batch_id"])

    return for_each_batch(lines, handle, run, start=start)


def read_ingested(spark: SparkSession, run: RunDirs) -> DataFrame:
    return read_epochs(spark, run.out("lines"), INGESTED_SCHEMA)


def batch_word_counts(
    lines: DataFrame,
    run: RunDirs,
    origin_us: int,
    interval_s: int,
    mode: str = "whitespace",
    preview_rows: int | None = None,
    on_preview: Callable[[int, DataFrame], None] | None = None,
    save_text: bool = False,
    on_row: Callable | None = None,
    ts_col: str = "arrival_ts",
    prepare: Callable[[DataFrame], DataFrame] | None = None,
) -> StreamingQuery:
    """Count words within each arrival batch, with no state carried across batches.

    Per micro-batch it writes partial counts, optionally the first
    ``preview_rows`` counts of every batch (and hands them to ``on_preview``
    on the driver), one ``(word,count)`` text directory per batch, and the
    ``word====count`` rows handed to ``on_row`` on the executors.  Batches
    are numbered from ``ts_col`` (the arrival instant, or a file's
    modification time for watched directories).  ``prepare`` is applied to the
    rows of each micro-batch first; it may use them several times, they are read once.
    """

    def handle(df: DataFrame, epoch: int) -> None:
        if prepare:
            df.persist()
        stamped = with_batch_id(prepare(df) if prepare else df, ts_col, origin_us, interval_s)
        counts = word_counts(explode_tokens(stamped, mode=mode, keep=["batch_id"]), by=["batch_id"]).persist()
        try:
            write_epoch(counts, run.out("counts"), epoch)
            touched = _batch_span(counts)
            if touched is None:
                return
            # An earlier micro-batch may have counted a part of the same batches.
            whole = read_batch_counts(df.sparkSession, run, *touched).join(
                counts.select("batch_id").distinct(), on="batch_id", how="left_semi")
            if preview_rows:
                order = [F.col("cnt").desc(), F.col("word").asc()]
                preview = top_n_per_group(whole, ["batch_id"], order, preview_rows)
                write_epoch(preview, run.out("preview"), epoch)
                if on_preview is not None:
                    on_preview(epoch, preview)
            if save_text:
                write_text_batches(whole.select("batch_id", tuple_line("word", "cnt").alias("line")), run.out("text"))
            if on_row is not None:
                # The newest batch may still grow; it is delivered once a later one has begun.
                before = _newest_batch(df.sparkSession, run, epoch)
                newest = max(touched[1], touched[1] if before is None else before)
                write_small_json(df.sparkSession, run.out("newest"), epoch, [{"epoch": epoch, "batch_id": newest}])
                ready = whole.where(F.col("batch_id") < newest)
                if before is not None and before < newest:
                    ready = ready.unionByName(read_batch_counts(df.sparkSession, run, before, before)).distinct()
                write_epoch(_delivered(ready, on_row), run.out("delivered"), epoch)
        finally:
            counts.unpersist()
            df.unpersist()

    writer = lines.writeStream.foreachBatch(handle).option("checkpointLocation", run.checkpoint())
    query = drain(writer)
    if on_row is not None:
        spark = lines.sparkSession
        newest = _newest_batch(spark, run)
        if newest is not None:  # the input has ended, and with it the newest batch
            write_part(_delivered(read_batch_counts(spark, run, newest, newest), on_row), run.out("last"), f"{newest:012d}")
    return query


def _batch_span(rows: DataFrame) -> tuple[int, int] | None:
    """The least and greatest ``batch_id``, None without rows."""
    low, high = rows.agg(F.min("batch_id"), F.max("batch_id")).first()
    return None if low is None else (int(low), int(high))


def _newest_batch(spark: SparkSession, run: RunDirs, before: int | None = None) -> int | None:
    """The newest batch that micro-batches (those ``before`` an epoch, if given) have seen."""
    seen = read_small_json(spark, run.out("newest"), "epoch bigint, batch_id bigint")
    if before is not None:
        seen = seen.where(F.col("epoch") < before)
    return seen.agg(F.max("batch_id")).first()[0]


def _delivered(counts: DataFrame, on_row: Callable) -> DataFrame:
    return deliver_rows(counts.select("batch_id", arrow_line("word", "cnt").alias("line")), on_row)


def read_batch_counts(spark: SparkSession, run: RunDirs, first: int | None = None, last: int | None = None) -> DataFrame:
    """``batch_id, word, cnt`` summed over all micro-batches, for batches ``first`` to ``last`` if given."""
    parts = read_epochs(spark, run.out("counts"), COUNT_SCHEMA)
    if first is not None:
        parts = parts.where(F.col("batch_id").between(first, last))
    return parts.groupBy("batch_id", "word").agg(F.sum("cnt").cast("long").alias("cnt"))


def read_delivered(spark: SparkSession, run: RunDirs) -> DataFrame:
    """``batch_id, line`` as last handed to the row callback.

    A batch that got late lines was delivered again; its counts only grow, so the
    greatest count of each word is the last.
    """
    schema = "batch_id bigint, line string"
    rows = read_epochs(spark, run.out("delivered"), schema).unionByName(read_parts(spark, run.out("last"), schema))
    count = F.regexp_extract("line", "====([0-9]+)$", 1).cast("long")
    word = F.regexp_replace("line", "====[0-9]+$", "")
    return rows.groupBy("batch_id", word.alias("word")).agg(F.max_by("line", count).alias("line")).select("batch_id", "line")


def running_word_counts(lines: DataFrame, run: RunDirs, start: Runner = drain) -> StreamingQuery:
    """Keep a running count of every word; after each micro-batch write the complete table.

    State is unbounded (every word ever seen), which is the job's definition.
    """
    counts = word_counts(explode_tokens(lines, mode="whitespace"))

    def snapshot(df: DataFrame, epoch: int) -> None:
        write_epoch(df, run.out("snapshots"), epoch)

    writer = (counts.writeStream.outputMode("complete").foreachBatch(snapshot)
              .option("checkpointLocation", run.checkpoint()))
    return start(writer)


def batch_snapshots(lines: DataFrame, run: RunDirs, origin_us: int, interval_s: int, start: Runner = drain) -> StreamingQuery:
    """After every arrival batch with lines, write the complete running word count as of that batch.

    Each micro-batch stores its own batches' counts.  From the first batch that it
    adds to, snapshots are then written anew: the snapshot before that batch plus the
    counts of all micro-batches since, in batch order, into
    ``snapshots/batch_id=<id>``.  So a batch may be split between micro-batches or
    come late, and a retry replaces its own snapshots.
    """
    schema = "word string, cnt bigint, batch_id bigint"

    def handle(df: DataFrame, epoch: int) -> None:
        spark = df.sparkSession
        stamped = with_batch_id(df, "arrival_ts", origin_us, interval_s)
        write_epoch(word_counts(explode_tokens(stamped, keep=["batch_id"]), by=["batch_id"]), run.out("counts"), epoch)
        write_epoch(stamped.select("batch_id").distinct(), run.out("batches"), epoch)
        added = _batch_span(read_latest(spark, run.out("batches"), "batch_id bigint", before=epoch + 1))
        if added is None:
            return
        emitting = read_epochs(spark, run.out("batches"), "batch_id bigint").where(F.col("batch_id") >= added[0]).distinct()
        last = _batch_span(emitting)[1]
        counts = read_batch_counts(spark, run, added[0], last)
        prev = _snapshot_before(spark, run.out("snapshots"), schema, added[0])
        if prev is not None:
            counts = counts.unionByName(prev.select("batch_id", "word", "cnt"))
        snaps = cumulative_snapshots(counts, emitting, last)
        # No snapshot has more rows than there are words.
        sizes = emitting.withColumn("n_rows", F.lit(counts.select("word").distinct().count()))
        (cluster_batches(snaps, sizes).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(run.out("snapshots")))

    writer = lines.writeStream.foreachBatch(handle).option("checkpointLocation", run.checkpoint())
    return start(writer)


def _snapshot_before(spark: SparkSession, path: str, schema: str, batch_id: int) -> DataFrame | None:
    """The newest snapshot written for a batch before ``batch_id`` (its batch number kept)."""
    from streamtally.streaming.sinks import _fs

    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return None
    written = sorted(
        int(st.getPath().getName().split("=", 1)[1])
        for st in fs.listStatus(hpath)
        if st.isDirectory() and st.getPath().getName().startswith("batch_id=")
    )
    earlier = [b for b in written if b < batch_id]
    if not earlier:
        return None
    return spark.read.schema(schema).parquet(path).where(F.col("batch_id") == earlier[-1])


def read_batch_snapshots(spark: SparkSession, run: RunDirs) -> DataFrame:
    return spark.read.schema("word string, cnt bigint, batch_id bigint").parquet(run.out("snapshots")).select(
        "batch_id", "word", "cnt"
    )


def read_last_snapshot(spark: SparkSession, run: RunDirs) -> DataFrame:
    snap = read_latest(spark, run.out("snapshots"), "word string, cnt bigint")
    return snap if snap is not None else spark.createDataFrame([], "word string, cnt bigint")


def rows_per_batch(lines: DataFrame, run: RunDirs, origin_us: int, interval_s: int, trigger_interval: str) -> StreamingQuery:
    """Process a feed on a fixed processing-time trigger and record rows per arrival batch."""

    def handle(df: DataFrame, epoch: int) -> None:
        stamped = with_batch_id(df, "arrival_ts", origin_us, interval_s)
        write_epoch(stamped.groupBy("batch_id").agg(F.count(F.lit(1)).alias("n_rows")), run.out("rows"), epoch)

    writer = lines.writeStream.foreachBatch(handle).option("checkpointLocation", run.checkpoint())
    return run_on_interval(writer, trigger_interval)


def read_rows_per_batch(spark: SparkSession, run: RunDirs) -> DataFrame:
    parts = read_epochs(spark, run.out("rows"), "batch_id bigint, n_rows bigint")
    return parts.groupBy("batch_id").agg(F.sum("n_rows").cast("long").alias("n_rows"))


def _word_totals(run: RunDirs) -> MergedTable:
    def fold(rows: DataFrame) -> DataFrame:
        return rows.groupBy("word").agg(F.sum("cnt").alias("cnt"), F.max("last_batch_id").alias("last_batch_id"))

    return MergedTable(run.out("totals"), "word string, cnt bigint, last_batch_id bigint", fold)


def merge_word_totals(lines: DataFrame, run: RunDirs, origin_us: int, interval_s: int,
                      checkpoint_name: str = "main", start: Runner = drain) -> StreamingQuery:
    """Upsert each batch's word counts into a totals table keyed by word, each line once.

    An attempt (query and epoch) merges the counts of lines not yet in the ledger
    and only then adds its lines to the ledger.  A retried attempt replaces its
    changes from the same inputs; lines delivered again -- even by another query
    writing to the same tables (``checkpoint_name``) -- are known by their
    ``line_id``.  Only the ledger of the batches at hand is read.
    """
    totals = _word_totals(run)

    def handle(df: DataFrame, epoch: int) -> None:
        spark = df.sparkSession
        tag = attempt_tag(checkpoint_name, epoch)
        stamped = with_batch_id(df, "arrival_ts", origin_us, interval_s)
        span = _batch_span(stamped)
        if span is None:
            return
        applied = read_parts(spark, run.out("ledger"), "batch_id bigint, line_id bigint", exclude=tag)
        fresh = stamped.join(applied.where(F.col("batch_id").between(*span)), on=["batch_id", "line_id"], how="left_anti")
        counts = word_counts(explode_tokens(fresh, mode="whitespace", keep=["batch_id"]), by=["batch_id"])
        totals.merge(counts.groupBy("word").agg(F.sum("cnt").alias("cnt"), F.max("batch_id").alias("last_batch_id")), tag)
        write_part(stamped.select("batch_id", "line_id"), run.out("ledger"), tag)

    writer = lines.writeStream.foreachBatch(handle).option("checkpointLocation", run.checkpoint(checkpoint_name))
    return start(writer)


def read_word_totals(spark: SparkSession, run: RunDirs) -> DataFrame:
    return _word_totals(run).read(spark)


FILE_LINE_SCHEMA = "file_path string, file_name string, modified_at timestamp, line_no bigint, value string"


def land_file_lines(lines: DataFrame, run: RunDirs, start: Runner = drain) -> StreamingQuery:
    """Store the lines of watched files (``watch_lines``) with their positions in the files."""

    def handle(df: DataFrame, epoch: int) -> None:
        df.persist()  # numbering needs the lines twice; each file is opened once
        try:
            write_epoch(number_lines(df).select("file_path", "file_name", "modified_at", "line_no", "value"), run.out("file_lines"), epoch)
        finally:
            df.unpersist()

    return for_each_batch(lines, handle, run, start=start)


def read_file_lines(spark: SparkSession, run: RunDirs) -> DataFrame:
    return read_epochs(spark, run.out("file_lines"), FILE_LINE_SCHEMA)


def drain_one_file_per_batch(lines: DataFrame, run: RunDirs, skip_line: str | None = None) -> StreamingQuery:
    """Drain a directory backlog taking one file per micro-batch; record each batch's file and line count.

    ``lines`` comes from ``watch_lines``, limited to one file per trigger; the file
    source takes files oldest first, so batches follow landing order.  Lines equal to
    ``skip_line`` are not counted.
    """
    counted = F.lit(True) if skip_line is None else F.col("value") != skip_line

    def handle(df: DataFrame, epoch: int) -> None:
        # The micro-batch is one file, so its tasks count while they read, with no shuffle.
        seen = Observation()
        df.observe(seen, F.max("file_path").alias("file_path"), F.count_if(counted).alias("n_rows")).write.format("noop").mode("append").save()
        found = seen.get
        # A zero-byte file has no row that names it.
        rows = [{"batch_id": epoch, **found}] if found["file_path"] is not None else []
        write_small_json(df.sparkSession, run.out("files"), epoch, rows)

    return for_each_batch(lines, handle, run)


def read_drained_files(spark: SparkSession, run: RunDirs, listing: DataFrame, batches: int) -> DataFrame:
    """``batch_id, file_path, n_rows`` for every drained batch, zero-line files included.

    A zero-byte file has no rows, so its micro-batch records nothing; since
    the file source takes files oldest first, the batches without a record
    are matched, in order, with the zero-byte files of ``listing``.
    """
    seen = read_small_json(spark, run.out("files"), "batch_id bigint, file_path string, n_rows bigint")
    seen_rows = seen.select("batch_id", "file_path", "n_rows")
    empty_batches = spark.range(batches).select(F.col("id").alias("batch_id")).join(
        seen_rows.select("batch_id"), on="batch_id", how="left_anti"
    ).withColumn("_k", F.row_number().over(Window.orderBy("batch_id")))
    empty_files = listing.where(F.col("length") == 0).join(seen_rows.select("file_path"), on="file_path", how="left_anti")
    empty_files = empty_files.withColumn("_k", F.row_number().over(Window.orderBy("modified_at", "file_path")))
    named = empty_batches.join(empty_files, on="_k", how="inner").select(
        "batch_id", "file_path", F.lit(0).cast("long").alias("n_rows")
    )
    return seen_rows.unionByName(named)


# --------------------------------------------------------------------------- windows

def _current_windows(run: RunDirs) -> MergedTable:
    columns = ["window_end", "cnt", "updated_batch_id", "epoch"]

    def fold(rows: DataFrame) -> DataFrame:
        last = rows.groupBy("window_start", "word").agg(F.max_by(F.struct(*columns), "epoch").alias("last"))
        return last.select("window_start", "word", "last.*")

    schema = "window_start timestamp, word string, window_end timestamp, cnt bigint, updated_batch_id bigint, epoch bigint"
    return MergedTable(run.out("windows"), schema, fold)


def window_count_updates(rows: DataFrame, run: RunDirs, ts_col: str, length_s: int, slide_s: int,
                         origin_us: int = 0, batch_col: str | None = None,
                         trigger_interval: str | None = None) -> StreamingQuery:
    """Stateful window counts in update mode; each micro-batch's changed rows replace those of a table.

    No watermark: every late row revises its windows and no state is evicted.
    With ``batch_col`` the last batch that changed each window is carried along.
    """
    updated = F.max(batch_col) if batch_col else F.max(F.lit(None).cast("bigint"))
    table = _current_windows(run)
    grouped = rows.groupBy(
        F.window(ts_col, f"{length_s} seconds", f"{slide_s} seconds", f"{(origin_us // 1_000_000) % slide_s} seconds").alias("w"),
        "word",
    ).agg(F.count(F.lit(1)).alias("cnt"), updated.alias("updated_batch_id"))
    changes = grouped.select(
        F.col("w.start").alias("window_start"), "word", F.col("w.end").alias("window_end"), "cnt", "updated_batch_id"
    )

    def merge_changes(df: DataFrame, epoch: int) -> None:
        table.merge(df.withColumn("epoch", F.lit(epoch).cast("long")), attempt_tag("main", epoch))

    writer = (changes.writeStream.outputMode("update").foreachBatch(merge_changes)
              .option("checkpointLocation", run.checkpoint()))
    return run_on_interval(writer, trigger_interval) if trigger_interval else drain(writer)


def read_current_windows(spark: SparkSession, run: RunDirs, with_batch: bool = False) -> DataFrame:
    """The current count of every ``(window_start, word)``."""
    extra = ["updated_batch_id"] if with_batch else []
    return _current_windows(run).read(spark).select("window_start", "window_end", "word", "cnt", *extra)


def route_event_lines(parsed: DataFrame, run: RunDirs, strict: bool = False) -> StreamingQuery:
    """Split parsed event lines into an accepted table and a quarantine table, per micro-batch.

    ``parsed`` carries ``line_id, value, word, ts, reason``; well-formed lines
    go to ``accepted`` unchanged, with ``word`` and ``ts``, and malformed ones to
    ``rejected`` with the rule they broke, both written per epoch (replaced on
    retry), so no line is lost, repeated or allowed to fail the job -- unless
    ``strict`` is set, in which case the first malformed line fails the query.
    """

    def handle(df: DataFrame, epoch: int) -> None:
        rows = (well_formed(df, strict=True) if strict else df).persist()
        try:
            write_epoch(rows.where(F.col("reason").isNull()).select("line_id", "value", "word", "ts"), run.out("accepted"), epoch)
            write_epoch(rows.where(F.col("reason").isNotNull()).select("line_id", "value", "reason"),
                        run.out("rejected"), epoch)
        finally:
            rows.unpersist()

    writer = parsed.writeStream.foreachBatch(handle).option("checkpointLocation", run.checkpoint())
    return drain(writer)


def read_accepted(spark: SparkSession, run: RunDirs) -> DataFrame:
    return read_epochs(spark, run.out("accepted"), "line_id bigint, word string, ts timestamp")


def read_rejected(spark: SparkSession, run: RunDirs) -> DataFrame:
    return read_epochs(spark, run.out("rejected"), "line_id bigint, value string, reason string")


def quarantine_invalid_records(records: DataFrame, run: RunDirs) -> StreamingQuery:
    """Append records whose key or value is not well-formed UTF-8 to a quarantine table, once each.

    The validity test runs before de-duplication, so the de-duplication state
    holds only the keys of bad records.
    """
    from streamtally.functions.utf8 import is_invalid_utf8

    bad = records.select(
        "topic", "partition", "offset",
        is_invalid_utf8("key").alias("bad_key"), is_invalid_utf8("value").alias("bad_value"), "value",
    ).where(F.col("bad_key") | F.col("bad_value")).dropDuplicates(LOG_KEY)
    return quarantine(bad, run, "invalid")


def quarantine(rows: DataFrame, run: RunDirs, name: str = "rejected") -> StreamingQuery:
    """Append rows (typically malformed input with its reason) to a quarantine table."""
    writer = (rows.writeStream.format("parquet").option("path", run.out(name))
              .option("checkpointLocation", run.checkpoint(name)))
    return drain(writer)


# --------------------------------------------------------------------------- topic logs

def _positions_schema() -> str:
    return "topic string, partition int, start bigint, last_batch bigint"


def offset_report(
    records: DataFrame | StoredBatches,
    starts: DataFrame,
    run: RunDirs,
    first_batch: int,
    last_batch: int,
    on_batch: Callable[[int, list[Row]], None] | None = None,
    on_partition: Callable | None = None,
    checkpoint_name: str = "main",
    start: Runner = drain,
) -> StreamingQuery:
    """Report per-batch offset ranges of a topic subscription and commit positions after each batch.

    ``records`` is a live subscription, which keeps each partition's order, or a stored archive
    (``stored_records``), whose files may come in any order.
    ``starts`` (``topic, partition, start``) seeds the positions table of a new
    run; after that every attempt reads the newest committed positions, so a
    restart -- from the checkpoint, or by a new query with a fresh checkpoint
    (``checkpoint_name``) -- begins where the last committed batch ended.
    Records before a partition's position are never read.  Per micro-batch:
    the ranges of the batches it covers (idle partitions included), one
    ``[topic]..`` report line per range, the driver hook (once for each batch, with its
    ranges; again with what was added if a batch was cut), the per-partition
    hook with the partition's rows in offset order, and -- only after all
    output is written -- the new positions.
    """
    spark = records.sparkSession
    pos_path = run.out("positions")
    if read_version(spark, pos_path, _positions_schema()) is None:
        seed = starts.select("topic", "partition", "start", F.lit(first_batch - 1).cast("long").alias("last_batch"))
        write_version(seed, pos_path, 0, "seed")

    def handle(df: DataFrame, epoch: int) -> None:
        s = df.sparkSession
        tag = attempt_tag(checkpoint_name, epoch)
        number = version_for(s, pos_path, tag)
        # Positions committed before this attempt (a failed try of it is ignored).
        positions = read_version(s, pos_path, _positions_schema(), before=number)
        batch_lo = int(positions.agg(F.max("last_batch")).first()[0]) + 1
        starts_now = positions.select("topic", "partition", "start")
        # Ranges need only the record keys; the partition hook gets whole records.
        cols = df.columns if on_partition is not None else [*LOG_KEY, "batch_id"]
        fresh = df.select(*cols).join(starts_now, on=["topic", "partition"], how="inner").where(
            F.col("offset") >= F.col("start")  # the rest of a batch that was cut comes under its old number
        ).drop("start")
        # Min and max per (partition, batch) ignore repeated deliveries, so the
        # summary needs no de-duplication; it is small and reused below.
        summary = batch_offset_summary(fresh).persist()
        try:
            span = _batch_span(summary)
            if span is None:
                return
            rows = one_per_key(fresh, LOG_KEY) if on_partition is not None else None
            _report_span(s, summary, rows, starts_now, min(batch_lo, span[0]), max(batch_lo - 1, span[1]), tag,
                         number, run, on_batch, on_partition, reported=batch_lo - 1)
        finally:
            summary.unpersist()

    return for_each_batch(records, handle, run, checkpoint_name, start, late_aside=True)


def _report_span(spark, summary, rows, starts_now, batch_lo, batch_hi, tag, number, run, on_batch,
                 on_partition, reported=None):
    every = offset_ranges(summary, starts_now, batch_lo, batch_hi)
    counts = partitions_per_batch(every)
    # Of batches reported before, only what was added.
    ranges = (every if reported is None else every.where((F.col("batch_id") > reported) | (F.col("until_offset") > F.col("from_offset")))).persist()
    try:
        report = ranges.join(counts, on="batch_id", how="inner").withColumn(
            "line", offset_range_line("topic", "partition", "from_offset", "until_offset")
        )
        write_part(report, run.out("ranges"), tag)
        if on_batch is not None:
            in_order = report.orderBy("batch_id", "topic", "partition").toLocalIterator()
            for batch_id, of_batch in itertools.groupby(in_order, key=lambda row: row.batch_id):
                on_batch(batch_id, list(of_batch))
        if on_partition is not None:
            write_part(call_per_partition(rows, ranges, on_partition), run.out("calls"), tag)
        write_part(ranges.select("batch_id", "topic", "partition", F.col("until_offset").alias("next_offset")),
                   run.out("commits"), tag)
        ends = every.where(F.col("batch_id") == batch_hi).select(
            "topic", "partition", F.col("until_offset").alias("start"), F.lit(batch_hi).cast("long").alias("last_batch")
        )
        write_version(ends, run.out("positions"), number, tag)
    finally:
        ranges.unpersist()


def close_idle_span(spark: SparkSession, run: RunDirs, last_batch: int, on_batch: Callable | None = None) -> None:
    """Report the batches after the last record up to ``last_batch``: every partition idle.

    A clock-driven consumer keeps ticking when no records arrive; an archive
    replay ends with its last record, so the remaining ticks are reported here.
    """
    tag = attempt_tag("idle", last_batch)
    number = version_for(spark, run.out("positions"), tag)
    positions = read_version(spark, run.out("positions"), _positions_schema(), before=number)
    done = int(positions.agg(F.max("last_batch")).first()[0])
    if done >= last_batch:
        return
    empty = spark.createDataFrame([], "topic string, partition int, batch_id bigint, lo bigint, hi bigint")
    _report_span(spark, empty, None, positions.select("topic", "partition", "start"), done + 1, last_batch,
                 tag, number, run, on_batch, None)


def read_ranges(spark: SparkSession, run: RunDirs) -> DataFrame:
    """Each batch's range per log partition; the parts of a batch that was cut are joined."""
    parts = read_parts(spark, run.out("ranges"),
                       "batch_id bigint, topic string, partition int, from_offset bigint, until_offset bigint, n_partitions int")
    return parts.groupBy("batch_id", "topic", "partition").agg(
        F.min("from_offset").alias("from_offset"), F.max("until_offset").alias("until_offset"), F.max("n_partitions").alias("n_partitions"))


def read_commits(spark: SparkSession, run: RunDirs) -> DataFrame:
    """``batch_id, topic, partition, next_offset``: the positions recorded after each batch's output."""
    parts = read_parts(spark, run.out("commits"), "batch_id bigint, topic string, partition int, next_offset bigint")
    return parts.groupBy("batch_id", "topic", "partition").agg(F.max("next_offset").alias("next_offset"))


def read_positions(spark: SparkSession, run: RunDirs) -> DataFrame:
    latest = read_version(spark, run.out("positions"), _positions_schema())
    return latest.select("topic", "partition", F.col("start").alias("next_offset"))


def read_position_history(spark: SparkSession, run: RunDirs) -> DataFrame:
    """Every committed position with the last batch it covers and its version."""
    return read_versions(spark, run.out("positions"), _positions_schema())


CALL_KEY = ["batch_id", "topic", "partition", "from_offset", "until_offset"]


def _key_runs(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[tuple, pd.DataFrame]]:
    """``(key, chunk)`` for each run of equal ``CALL_KEY`` values inside each Arrow batch."""
    for pdf in batches:
        if pdf.empty:
            continue
        keys = pdf[CALL_KEY]
        change = (keys != keys.shift()).any(axis=1).to_numpy()
        change[0] = True
        bounds = np.flatnonzero(change).tolist() + [len(pdf)]
        for lo, hi in zip(bounds[:-1], bounds[1:]):
            yield tuple(keys.iloc[lo].tolist()), pdf.iloc[lo:hi]


def _call_groups(batches: Iterator[pd.DataFrame], fn: Callable) -> Iterator[pd.DataFrame]:
    calls: list[tuple] = []
    for key, runs in itertools.groupby(_key_runs(batches), key=lambda kr: kr[0]):
        seen = [0]

        def chunks(runs=runs, seen=seen):
            for _, chunk in runs:
                seen[0] += len(chunk)
                yield chunk

        rows = chunks()
        fn(*key, rows)
        for _ in rows:  # count what the hook left unread
            pass
        calls.append((*key, seen[0]))
    yield pd.DataFrame(calls, columns=[*CALL_KEY, "n_rows"])


def call_per_partition(rows: DataFrame, ranges: DataFrame, fn: Callable) -> DataFrame:
    """Call ``fn(batch_id, topic, partition, from, until, chunks)`` once per batch and log partition with rows.

    Rows are clustered by ``(batch_id, topic, partition)`` -- so one hot log
    partition is spread over its batches -- and sorted by offset inside each
    task, which may hold several log partitions.  The hook is called once per
    group; ``chunks`` iterates over the group's rows in offset order as pandas
    frames of one Arrow batch at most, so a large group is never held whole.
    Returns one row per call with the number of rows it was given.
    """
    keyed = rows.join(ranges, on=["batch_id", "topic", "partition"], how="inner")
    ordered = keyed.repartition("batch_id", "topic", "partition").sortWithinPartitions(
        "batch_id", "topic", "partition", "offset"
    )
    return ordered.mapInPandas(
        lambda it: _call_groups(it, fn),
        "batch_id bigint, topic string, partition int, from_offset bigint, until_offset bigint, n_rows bigint",
    )


def read_calls(spark: SparkSession, run: RunDirs) -> DataFrame:
    """What the partition hook was given for each batch; a batch that was cut took one call for each part."""
    parts = read_parts(spark, run.out("calls"),
                       "batch_id bigint, topic string, partition int, from_offset bigint, until_offset bigint, n_rows bigint")
    return parts.groupBy("batch_id", "topic", "partition").agg(
        F.min("from_offset").alias("from_offset"), F.max("until_offset").alias("until_offset"), F.sum("n_rows").alias("n_rows"))


def deliver_values(records: DataFrame | StoredBatches, run: RunDirs, fn: Callable) -> StreamingQuery:
    """Decode each record value as UTF-8 and hand ``(topic, partition, offset, value)`` to ``fn``.

    The checkpoint belongs to this run only and no position is committed
    anywhere, so a new run replays the topic from its earliest offset.
    """

    def handle(df: DataFrame, epoch: int) -> None:
        decoded = one_per_key(df, LOG_KEY).select(
            "topic", "partition", "offset", decode_utf8("value").alias("value")
        )
        write_epoch(deliver_rows(decoded, fn), run.out("delivered"), epoch)

    return for_each_batch(records, handle, run)


def read_delivered_values(spark: SparkSession, run: RunDirs) -> DataFrame:
    parts = read_epochs(spark, run.out("delivered"), "topic string, partition int, offset bigint, value string")
    return one_per_key(parts, LOG_KEY)


ARCHIVE_SCHEMA = ("key binary, value binary, topic string, partition int, offset bigint, "
                  "timestamp timestamp, timestampType int, batch_id bigint")


def merge_into_archive(records: DataFrame | StoredBatches, run: RunDirs, checkpoint_name: str = "main", start: Runner = drain) -> StreamingQuery:
    """Merge each batch of topic records into an archive table keyed by ``(topic, partition, offset)``.

    A record already archived (a re-delivered or retried batch, even from
    another query writing the same archive) is not written again: the
    micro-batch is de-duplicated, anti-joined with the archive restricted to
    its own offsets (Parquet statistics prune the rest) and written as
    this attempt's part, which a retry of the same attempt replaces.  The
    per-partition positions reached are recorded after the merge.
    """

    def handle(df: DataFrame, epoch: int) -> None:
        spark = df.sparkSession
        tag = attempt_tag(checkpoint_name, epoch)
        batch = one_per_key(df, LOG_KEY).persist()
        try:
            bounds = batch.agg(F.min("offset"), F.max("offset")).first()
            if bounds[0] is None:
                return
            existing = read_parts(spark, run.out("archive"), ARCHIVE_SCHEMA, exclude=tag).where(
                F.col("offset").between(bounds[0], bounds[1])
            ).select(*LOG_KEY)
            new = batch.join(existing, on=LOG_KEY, how="left_anti")
            write_part(new.sortWithinPartitions(*LOG_KEY), run.out("archive"), tag)
            highs = batch.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("next_offset"))
            write_part(highs, run.out("positions"), tag)
        finally:
            batch.unpersist()

    return for_each_batch(records, handle, run, checkpoint_name, start)


def read_archive_positions(spark: SparkSession, run: RunDirs) -> DataFrame:
    """``topic, partition, next_offset`` reached by all merges so far."""
    parts = read_parts(spark, run.out("positions"), "topic string, partition int, next_offset bigint")
    return parts.groupBy("topic", "partition").agg(F.max("next_offset").alias("next_offset"))


def read_archive(spark: SparkSession, run: RunDirs) -> DataFrame:
    return read_parts(spark, run.out("archive"), ARCHIVE_SCHEMA)


def log_line(*row) -> None:
    """A row callback that logs the row at debug level."""
    log.debug("row %s", row)


def log_partition(batch_id, topic, partition, from_offset, until_offset, chunks) -> None:
    """A partition callback that logs the offset range and row count at debug level."""
    n = sum(len(chunk) for chunk in chunks)
    log.debug("[topic]%s[partition]%s[fromOffset]%s[untilOffset]%s rows=%d",
              topic, partition, from_offset, until_offset, n)


def log_batch(batch_id: int, ranges: list[Row]) -> None:
    """A driver hook that logs the partition count of a batch."""
    log.info("batch %d: %d partitions", batch_id, ranges[0].n_partitions)


def log_preview(epoch: int, preview: DataFrame) -> None:
    """A driver hook that logs the first rows of every batch."""
    for row in preview.orderBy("batch_id", "rank").toLocalIterator():
        log.info("batch %d preview %s", row.batch_id, row)
