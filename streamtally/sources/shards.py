"""A user-defined sharded source, exposed to Spark as a replayable stream.

The source stores records in shards; a record's position is ``(shard, seq)``.
Spark sees it through the Python data source API:

* ``initialOffset`` / ``latestOffset`` report one position per shard,
* ``partitions(start, end)`` turns an offset range into one input partition
  per shard that has new records,
* ``read`` runs on the executors and returns the records of one shard range,
* ``commit`` is told what has been processed, ``stop`` releases the source.

Reading the same offset range again returns the same rows, which is what
lets a query restart from its checkpoint.  This implementation serves shards
stored as a Parquet dataset (``path``); each executor reads only its shard's
row groups, selected by Parquet statistics.
"""

from __future__ import annotations

import json
import logging
import sys

import pyarrow as pa
import pyarrow.dataset as ds
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition

from streamtally.shipping import ship_by_value

ship_by_value(sys.modules[__name__])

log = logging.getLogger(__name__)

SOURCE_NAME = "sharded_records"
SCHEMA = "shard int, seq bigint, event_id bigint, value string, stored_at timestamp"


class ShardRange(InputPartition):
    """Records ``start <= seq < end`` of one shard."""

    def __init__(self, shard: int, start: int, end: int):
        self.shard, self.start, self.end = shard, start, end


def _read_range(path: str, part: ShardRange):
    dataset = ds.dataset(path, format="parquet")
    filt = (ds.field("shard") == part.shard) & (ds.field("seq") >= part.start) & (ds.field("seq") < part.end)
    table = dataset.to_table(columns=["shard", "seq", "event_id", "value", "stored_at"], filter=filt)
    # Stored files may carry nanosecond or zone-less timestamps (instants in
    # UTC); Spark takes microsecond UTC instants.
    table = table.cast(pa.schema([
        ("shard", pa.int32()), ("seq", pa.int64()), ("event_id", pa.int64()),
        ("value", pa.string()), ("stored_at", pa.timestamp("us", tz="UTC")),
    ]))
    # Deterministic order inside the range, repeated records included.
    table = table.sort_by([("seq", "ascending"), ("event_id", "ascending")])
    yield from table.to_batches()


DEFAULT_RANGE_ROWS = 1_000_000


def split_ranges(shard: int, start: int, end: int, max_rows: int) -> list[ShardRange]:
    """``[start, end)`` of one shard cut into ranges of at most ``max_rows`` positions.

    A shard holding a large share of the records is read by many tasks.
    """
    return [ShardRange(shard, lo, min(lo + max_rows, end)) for lo in range(start, end, max_rows)]


def file_positions(file: pq.ParquetFile) -> dict[str, int]:
    """Next position of every shard in a stored file.

    Footer statistics tell it for row groups of one shard.  Of others, the two position
    columns are read, a row group at a time.
    """
    ends: dict[str, int] = {}
    columns = {file.metadata.schema.column(i).path: i for i in range(file.metadata.num_columns)}
    for group in range(file.metadata.num_row_groups):
        shard, seq = (file.metadata.row_group(group).column(columns[name]).statistics for name in ("shard", "seq"))
        if shard and seq and shard.has_min_max and seq.has_min_max and shard.min == shard.max:
            found = [(shard.min, seq.max)]
        else:
            last = file.read_row_group(group, columns=["shard", "seq"]).group_by("shard").aggregate([("seq", "max")])
            found = zip(last.column("shard").to_pylist(), last.column("seq_max").to_pylist())
        for number, newest in found:
            ends[str(number)] = max(ends.get(str(number), 0), newest + 1)
    return ends


class ShardStreamReader(DataSourceStreamReader):
    """Looks for files stored since ``since`` at every trigger, so a running query takes in new records.

    The records of a shard must become visible in the order of their positions.
    """

    def __init__(self, options: dict[str, str]):
        self.path = options["path"]
        self.latest = {str(k): int(v) for k, v in json.loads(options["latest"]).items()}
        self.since = int(options["since"]) if "since" in options else None
        self.max_rows = int(options.get("maxRowsPerPartition", DEFAULT_RANGE_ROWS))
        self.committed: dict[str, int] | None = None

    def initialOffset(self) -> dict:
        return {shard: 0 for shard in self.latest}

    def latestOffset(self) -> dict:
        if self.since is not None:
            stored = ds.dataset(self.path, format="parquet")
            newest = self.since
            for info in stored.filesystem.get_file_info(stored.files):
                modified_us = info.mtime_ns // 1000
                # Files as old as the newest one known may be new; to read their positions again does no harm.
                if modified_us >= self.since:
                    newest = max(newest, modified_us)
                    with stored.filesystem.open_input_file(info.path) as file:
                        for shard, end in file_positions(pq.ParquetFile(file)).items():
                            self.latest[shard] = max(self.latest.get(shard, 0), end)
            self.since = newest
        return dict(self.latest)

    def partitions(self, start: dict, end: dict):
        return [
            part
            for shard in sorted(end, key=int)
            for part in split_ranges(int(shard), int(start.get(shard, 0)), int(end[shard]), self.max_rows)
        ]

    def read(self, partition: ShardRange):
        return _read_range(self.path, partition)

    def commit(self, end: dict) -> None:
        self.committed = dict(end)
        log.info("sharded source committed %s", end)

    def stop(self) -> None:
        log.info("sharded source stopped at %s", self.committed)


class ShardBatchReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self.path = options["path"]
        self.latest = {str(k): int(v) for k, v in json.loads(options["latest"]).items()}
        self.max_rows = int(options.get("maxRowsPerPartition", DEFAULT_RANGE_ROWS))

    def partitions(self):
        return [
            part
            for shard, end in sorted(self.latest.items(), key=lambda kv: int(kv[0]))
            for part in split_ranges(int(shard), 0, end, self.max_rows)
        ]

    def read(self, partition: ShardRange):
        return _read_range(self.path, partition)


class ShardedSource(DataSource):
    """Options: ``path`` of the stored shards, ``latest`` (a JSON map shard -> next seq),
    ``maxRowsPerPartition`` (positions per input partition, default one million) and, for
    streams that are to take in later files, ``since`` (modification time in microseconds of
    the newest file that ``latest`` covers)."""

    @classmethod
    def name(cls) -> str:
        return SOURCE_NAME

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema):
        return ShardBatchReader(self.options)

    def streamReader(self, schema):
        return ShardStreamReader(self.options)


def register(spark: SparkSession) -> None:
    spark.dataSource.register(ShardedSource)


def shard_positions(stored: DataFrame) -> str:
    """JSON map shard -> next position, computed by a Spark aggregate (one row per shard)."""
    rows = stored.groupBy("shard").agg((F.max("seq") + 1).alias("next")).collect()
    return json.dumps({str(r["shard"]): int(r["next"]) for r in rows}, sort_keys=True)


def read_shards_stream(spark: SparkSession, path: str) -> DataFrame:
    """The sharded source as a streaming DataFrame of all records stored by the time of each trigger.

    A Spark aggregate finds the positions of what is stored now; the source itself
    looks only into files that come later.
    """
    register(spark)
    stored = spark.read.schema("shard int, seq bigint").parquet(path)
    newest = stored.agg(F.unix_micros(F.max("_metadata.file_modification_time"))).first()[0]
    reader = spark.readStream.format(SOURCE_NAME).option("path", path).option("latest", shard_positions(stored))
    return reader.option("since", str(newest or 0)).load()
