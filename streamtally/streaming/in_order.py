"""Stored tables replayed in the order of their batches, whichever files hold them.

Spark's file source hands out files as they were written.  Where a table's files do not
follow its batches, a job would see later records first, and a limit on files would cut
batches in two.  Here every trigger asks the table itself for its next whole batches; the
statistics of the Parquet files keep Spark from reading others.
"""

from __future__ import annotations

import logging
import threading
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from streamtally.functions.timeline import MICROS, interval_index
from streamtally.sources.topics import LOG_KEY
from streamtally.streaming.sinks import read_epochs, read_one_json, write_epoch, write_small_json
from streamtally.streaming.workspace import RunDirs

log = logging.getLogger(__name__)

Handler = Callable[[DataFrame, int], None]


@dataclass(frozen=True)
class StoredBatches:
    """A table of Parquet files whose rows have a ``batch_id``, taken ``per_trigger`` batches at a time.

    ``keys`` identify a row, ``numbered`` adds the batch number and ``within`` selects the
    rows of batches ``first`` to ``last`` by stored columns.
    """

    sparkSession: SparkSession
    path: str
    schema: str
    per_trigger: int
    keys: list[str]
    within: Callable[[int, int], Column]
    numbered: Callable[[DataFrame], DataFrame] = lambda rows: rows

    def read(self) -> DataFrame:
        """All rows in the files there now, with the time at which their file was written as ``file_time``."""
        rows = self.sparkSession.read.schema(self.schema).parquet(self.path)
        return self.numbered(rows.select("*", F.col("_metadata.file_modification_time").alias("file_time")))


def stored_records(spark: SparkSession, path: str, schema: str, per_trigger: int, topics: list[str] | None = None) -> StoredBatches:
    """The archive of a topic log in the order of its archive batches."""
    subscribed = (lambda rows: rows) if topics is None else (lambda rows: rows.where(F.col("topic").isin(topics)))
    return StoredBatches(spark, path, schema, per_trigger, LOG_KEY, lambda first, last: F.col("batch_id").between(first, last), subscribed)


def stored_lines(spark: SparkSession, path: str, schema: str, per_trigger: int, origin_us: int, interval_s: int, only: Column | None = None) -> StoredBatches:
    """Stored lines in the order of their arrival, in batches of ``interval_s``; ``only`` selects feeds."""
    start = lambda batch: F.timestamp_micros(F.lit(origin_us + batch * interval_s * MICROS))
    within = lambda first, last: (F.col("arrival_ts") >= start(first)) & (F.col("arrival_ts") < start(last + 1))
    numbered = lambda rows: (rows if only is None else rows.where(only)).withColumn("batch_id", interval_index("arrival_ts", origin_us, interval_s))
    return StoredBatches(spark, path, schema, per_trigger, ["line_id"], within, numbered)


def take_in_order(batches: StoredBatches, handle: Handler, run: RunDirs, name: str = "main",
                  start: Callable[[DataStreamWriter], StreamingQuery] | None = None, on_idle: Callable[[int], None] | None = None,
                  late_aside: bool = False) -> StreamingQuery:
    """Hand each trigger the next whole batches until none is left; given ``start``, go on with what is stored later.

    A row that is stored after its batch was handed on comes with the next trigger, under its
    old batch number; rows that were only stored again do not.  A job that needs strict order
    has such rows put ``late_aside``, in a table that ``read_late_rows`` reads.  ``on_idle`` is
    called on triggers that find nothing new.
    """
    spark, caught_up = batches.sparkSession, threading.Event()

    def on_tick(_: DataFrame, epoch: int) -> None:
        done = read_one_json(spark, run.out(f"taken-{name}"), epoch - 1) or {"last": None, "files_until": -1}
        rows, late, taken = (None, None, done) if caught_up.is_set() else _next_rows(batches, done)
        if late is not None and late_aside:
            log.warning("rows of batches that were handed on before are put aside")
            write_epoch(late, run.out(f"late-{name}"), epoch)
        elif late is not None:
            rows = late if rows is None else rows.unionByName(late)
        if rows is not None:
            handle(rows.drop("file_time"), epoch)
        elif on_idle is not None:
            on_idle(epoch)
        write_small_json(spark, run.out(f"taken-{name}"), epoch, [taken])
        if rows is None and late is None and start is None:
            caught_up.set()

    # The clock has something new at every trigger; its rows are not used.
    ticks = spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
    writer = ticks.writeStream.foreachBatch(on_tick).option("checkpointLocation", run.checkpoint(name))
    if start is not None:
        return start(writer)
    query = writer.trigger(processingTime="0 seconds").start()
    while query.isActive and not caught_up.wait(0.05):
        pass
    query.stop()
    if query.exception() is not None:
        raise query.exception()
    return query


def read_late_rows(batches: StoredBatches, run: RunDirs, name: str = "main") -> DataFrame:
    """The rows put aside because their batch had been handed on."""
    return read_epochs(batches.sparkSession, run.out(f"late-{name}"), f"{batches.schema}, file_time timestamp").drop("file_time")


def _next_rows(batches: StoredBatches, done: dict) -> tuple[DataFrame | None, DataFrame | None, dict]:
    """The next batches' rows and late rows of earlier ones, None without any, and what is done with them."""
    table, last = batches.read(), done["last"]
    seen = F.col("file_time") <= F.timestamp_micros(F.lit(done["files_until"]))
    until, oldest = table.where(~seen).agg(F.max(F.unix_micros("file_time")), F.min("batch_id")).first()
    waiting = table if last is None else table.where(batches.within(last + 1, (1 << 31) - 1))
    first, newest = waiting.agg(F.min("batch_id"), F.max("batch_id")).first()
    taken = {"last": last, "files_until": done["files_until"] if until is None else until}
    rows = late = None
    if first is not None:
        taken["last"] = min(newest, first + batches.per_trigger - 1)
        rows = table.where(batches.within(first, taken["last"]))
    if last is not None and oldest is not None and oldest <= last:
        before = F.col("batch_id") <= last
        known = table.where(seen & before).select(*batches.keys)
        late = table.where(~seen & before).join(known, batches.keys, "left_anti").select(*table.columns)
        late = None if late.isEmpty() else late
    return rows, late, taken
