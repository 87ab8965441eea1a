"""Typed readers for the archive tables the jobs run on.

Every table is read with a declared schema -- nothing is inferred -- so a
malformed or drifting file fails loudly instead of changing types, and Parquet
column pruning and filter pushdown apply from the first scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS: dict[str, str] = {
    # Files that landed in watched directories.
    "landed_files": "file_id bigint, dir string, file_name string, modified_at timestamp",
    # Free-text lines from socket feeds and landed files.
    "feed_lines": (
        "line_id bigint, feed string, file_id bigint, line_no bigint, "
        "arrival_ts timestamp, value string"
    ),
    # word,time lines from event feeds.
    "timed_lines": "line_id bigint, feed string, arrival_ts timestamp, value string",
    # Archive of a partitioned topic log (the log source's row schema plus batch_id).
    "topic_records": (
        "key binary, value binary, topic string, partition int, offset bigint, "
        "timestamp timestamp, timestampType int, batch_id bigint"
    ),
    # Consumer-group position commits.
    "offset_commits": (
        "commit_id bigint, group_id string, topic string, partition int, "
        "next_offset bigint, committed_at timestamp"
    ),
    # Records stored by a sharded custom source.
    "shard_records": "event_id bigint, shard int, seq bigint, value string, stored_at timestamp",
}


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` under ``base_dir`` (``<base_dir>/<name>.parquet``)."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Batch read of table ``name`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def stream_table(spark: SparkSession, base_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of table ``name``: every file already there, then each new one once.

    The table may be a directory of Parquet parts or a single Parquet file; a
    single file is watched through its parent directory with a name filter,
    since a file stream needs a directory to list.
    """
    path = table_path(base_dir, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base_dir)


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()
