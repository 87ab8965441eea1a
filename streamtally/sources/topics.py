"""Partitioned topic logs: subscription, start positions and the live connector's options.

A log record is identified by ``(topic, partition, offset)``.  An archive of
the log may hold a record twice (a batch delivered again); every reader here
keeps one row per record.  Positions are "next offset to read" values, the
exclusive end of what a consumer has finished.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LOG_KEY = ["topic", "partition", "offset"]
LOG_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp", "timestampType"]
NO_TIMESTAMP = -1  # timestampType of a record without a timestamp
EARLIEST = -2  # the live connector's marker for "earliest retained offset"


def one_per_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row per ``keys`` value (the first of the others), for a batch DataFrame.

    Written as the aggregate ``dropDuplicates`` stands for, with partial
    de-duplication before the shuffle; used instead of it because set
    operations such as ``exceptAll`` over a ``dropDuplicates`` plan fail in the
    optimizer.  Column order is kept.
    """
    others = [F.first(c).alias(c) for c in df.columns if c not in keys]
    if not others:
        return df.distinct()
    return df.groupBy(*keys).agg(*others).select(*df.columns)


def log_records(archive: DataFrame, topics: list[str] | None = None) -> DataFrame:
    """One row per log record of the subscribed topics (all topics when ``None``).

    The topic filter is pushed into the Parquet scan; repeated deliveries are
    dropped by an aggregate on the record key.
    """
    df = archive if topics is None else archive.where(F.col("topic").isin(list(topics)))
    return one_per_key(df, LOG_KEY)


def partition_bounds(archive: DataFrame, topics: list[str] | None = None) -> DataFrame:
    """Per ``(topic, partition)``: ``log_start`` (smallest offset) and ``log_end`` (greatest + 1).

    Min and max are idempotent, so repeated deliveries need no de-duplication
    and the aggregate is combined map-side before its shuffle.
    """
    df = archive if topics is None else archive.where(F.col("topic").isin(list(topics)))
    return df.groupBy("topic", "partition").agg(
        F.min("offset").alias("log_start"), (F.max("offset") + 1).alias("log_end")
    )


def offsets_at(archive: DataFrame, moment_us: int) -> DataFrame:
    """``topic, partition, next_offset``: the first record stamped at or after a moment, else the log end.

    Stamps need not rise with the offset; no record of that moment or later lies before the position.
    """
    from_then = (F.col("timestampType") != NO_TIMESTAMP) & (F.unix_micros("timestamp") >= moment_us)
    return archive.groupBy("topic", "partition").agg(
        F.coalesce(F.min(F.when(from_then, F.col("offset"))), F.max("offset") + 1).alias("next_offset"))


def latest_positions(commits: DataFrame, group_id: str | None = None, before_us: int | None = None) -> DataFrame:
    """The position each group restarts from on each partition.

    The winning commit is the one with the latest ``committed_at``; ties go to
    the greater ``next_offset`` and then the greater ``commit_id``, so an
    out-of-order older offset committed later wins, as the last commit does.
    Optionally restricted to one group and to commits before ``before_us``.
    """
    df = commits
    if group_id is not None:
        df = df.where(F.col("group_id") == group_id)
    if before_us is not None:
        df = df.where(F.unix_micros("committed_at") < F.lit(before_us))
    best = F.max(F.struct("committed_at", "next_offset", "commit_id")).alias("best")
    return df.groupBy("group_id", "topic", "partition").agg(best).select(
        "group_id", "topic", "partition",
        F.col("best.next_offset").alias("next_offset"),
        F.col("best.committed_at").alias("committed_at"),
    )


def start_offsets(bounds: DataFrame, positions: DataFrame | None = None, clamp_to_log_start: bool = True) -> DataFrame:
    """Start offset of every partition in ``bounds``: the supplied position, else the log start.

    With ``clamp_to_log_start`` a supplied position below the retained log
    start also begins at the log start.  Both inputs hold one row per
    partition, so the join is between small tables.
    """
    if positions is None:
        return bounds.select("topic", "partition", F.col("log_start").alias("start"))
    pos = positions.select("topic", "partition", F.col("next_offset").alias("_supplied"))
    joined = bounds.join(pos, on=["topic", "partition"], how="left")
    start = F.coalesce(F.col("_supplied"), F.col("log_start"))
    if clamp_to_log_start:
        start = F.greatest(start, F.col("log_start"))
    return joined.select("topic", "partition", start.alias("start"))


def records_from(records: DataFrame, starts: DataFrame) -> DataFrame:
    """Records at or after each partition's start offset (the start is inclusive)."""
    return records.join(starts, on=["topic", "partition"], how="inner").where(
        F.col("offset") >= F.col("start")
    ).drop("start")


def starting_offsets_json(starts: DataFrame) -> str:
    """Render start offsets as the live connector's ``startingOffsets`` JSON.

    Every partition is listed (the connector requires a complete map); a
    partition without a position gets the earliest marker.  The input holds
    one row per partition, which is the only data collected to the driver.
    """
    spec: dict[str, dict[str, int]] = {}
    for row in starts.select("topic", "partition", "start").collect():
        start = EARLIEST if row["start"] is None else int(row["start"])
        spec.setdefault(row["topic"], {})[str(row["partition"])] = start
    return json.dumps(spec, sort_keys=True)


def read_starting_offsets(spark: SparkSession, rendered: str) -> DataFrame:
    """``topic, partition, start`` of a map that ``starting_offsets_json`` rendered."""
    rows = [(topic, int(partition), start) for topic, starts in json.loads(rendered).items() for partition, start in starts.items()]
    return spark.createDataFrame(rows, "topic string, partition int, start bigint")


def subscribe_options(bootstrap_servers: str, topics: list[str], starting_offsets: str = "earliest", group_id: str | None = None,
                      fail_on_data_loss: bool = True) -> dict[str, str]:
    """Options for ``readStream.format("kafka")``: the listed topics, auto-commit off.

    The query fails if offsets that it still needs are gone from the log, unless
    ``fail_on_data_loss`` is off.

    Structured Streaming never commits to the broker; progress lives in the
    query checkpoint and, for group positions, in a positions table.
    """
    opts = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": ",".join(topics),
        "startingOffsets": starting_offsets,
        "kafka.enable.auto.commit": "false",
        "failOnDataLoss": str(fail_on_data_loss).lower(),
    }
    if group_id is not None:
        opts["kafka.group.id"] = group_id
    return opts


def read_topic_stream(spark, options: dict[str, str]):
    """The live log source (``format("kafka")``) with options from ``subscribe_options``.

    Needs the Spark Kafka connector on the classpath.  Its rows have the same
    columns as the archive (``key, value, topic, partition, offset, timestamp,
    timestampType``), so every topic operator here runs on it unchanged.
    """
    return spark.readStream.format("kafka").options(**options).load().select(*LOG_COLUMNS)
