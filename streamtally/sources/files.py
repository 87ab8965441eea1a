"""Watching landing directories: each new file is read once, line by line.

Spark's file source lists the watched path on every trigger, hands each file it
has not seen before to the next micro-batch, and logs it in the checkpoint, so a
job that is started again goes on with the files that it has not read yet.  Names
beginning with ``.`` or ``_`` are skipped by its listing.  Files already present
before the watch began are dropped by their modification time, read from the
``_metadata`` column, so the selection matches ``feeds.new_file_predicate``.

Large files are read by several tasks, a range of bytes each.  No task knows how
many lines stand before its range, so ``number_lines`` counts the lines of every
range and adds up the counts of those before it.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamtally.sources.feeds import new_file_predicate

LINE_SCHEMA = "value string"
LISTING_TASKS_CONF = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


@contextmanager
def shared_listing_tasks(spark: SparkSession) -> Iterator[None]:
    """Let a few tasks for each core look up the files of a micro-batch, many files each.

    Spark looks up every file of a micro-batch before reading it, by default in a task
    of its own, which takes longer than reading a small file.
    """
    before = spark.conf.get(LISTING_TASKS_CONF)
    spark.conf.set(LISTING_TASKS_CONF, str(min(int(before), max(32, 4 * spark.sparkContext.defaultParallelism))))
    try:
        yield
    finally:
        spark.conf.set(LISTING_TASKS_CONF, before)


def watch_lines(spark: SparkSession, path: str, since_us: int, max_files_per_trigger: int | None = None,
                max_file_age: str | None = None) -> DataFrame:
    """Lines of the files landing under ``path``: ``value, file_path, file_name, modified_at, range_start``.

    Lines end at ``\\n`` only, so a trailing ``\\r`` stays in the line.  ``range_start``
    is where the range of bytes starts that the line was read with.  Files that are
    older than the newest one by more than ``max_file_age`` (a week if not given) are
    neither read nor remembered, which bounds the log of files seen.
    """
    reader = spark.readStream.schema(LINE_SCHEMA).format("text").option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if max_file_age:
        reader = reader.option("maxFileAge", max_file_age)
    rows = reader.load(path).select(
        "value",
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
        F.col("_metadata.file_block_start").alias("range_start"),
    )
    return rows.where(new_file_predicate("file_name", "modified_at", since_us))


def number_lines(lines: DataFrame) -> DataFrame:
    """Add ``line_no``, the 0-based position of each line within its file.

    ``lines`` holds whole files as ``watch_lines`` reads them: one of its micro-batches.
    Only a row for each range of bytes is grouped and joined; the lines stay in the
    tasks that read them unless there are too many ranges to broadcast.
    """
    key = ["file_path", "range_start"]
    rows = lines.withColumn("_row", F.monotonically_increasing_id())
    earlier = Window.partitionBy("file_path").orderBy("range_start").rowsBetween(Window.unboundedPreceding, -1)
    ranges = rows.groupBy(*key).agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_lines"))
    ranges = ranges.select(*key, "_first", F.coalesce(F.sum("_lines").over(earlier), F.lit(0)).alias("_before"))
    numbered = rows.join(ranges, on=key).withColumn("line_no", F.col("_before") + F.col("_row") - F.col("_first"))
    return numbered.select(*lines.columns, "line_no")


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """``file_path, file_name, modified_at, length`` of the files matching ``path`` (a glob).

    The same metadata listing the file source performs on every trigger,
    hidden names excluded; only file metadata reaches the driver.
    """
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(path)
    fs = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    rows = []
    for status in fs.globStatus(pattern) or []:
        entries = fs.listStatus(status.getPath()) if status.isDirectory() else [status]
        for entry in entries:
            name = entry.getPath().getName()
            if entry.isFile() and not name.startswith((".", "_")):
                rows.append((entry.getPath().toString(), name, entry.getModificationTime() * 1000, entry.getLen()))
    listed = spark.createDataFrame(rows, "file_path string, file_name string, mtime_us bigint, length bigint")
    return listed.select("file_path", "file_name", F.timestamp_micros("mtime_us").alias("modified_at"), "length")
