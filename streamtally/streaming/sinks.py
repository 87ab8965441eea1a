"""Idempotent sinks for ``foreachBatch`` and the readers of what they wrote.

``foreachBatch`` delivers each micro-batch at least once: after a failure the
same ``epoch`` is replayed.  Every writer here therefore derives its target
from the epoch and overwrites it, so a retry replaces its own earlier attempt
instead of adding a second copy.  Outputs that must be applied once (merges,
position commits) are versioned by epoch and read back as "latest version
before this epoch".
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.shipping import ship_by_value

ship_by_value(sys.modules[__name__])

EPOCH_DIR = "epoch="
#: Rows of one batch that one task writes at most, about.
ROWS_PER_TASK = 1_000_000


def epoch_path(path: str, epoch: int) -> str:
    return f"{path}/{EPOCH_DIR}{epoch:012d}"


def write_epoch(df: DataFrame, path: str, epoch: int, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as the output of ``epoch`` under ``path``, replacing a retried attempt."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(epoch_path(path, epoch))


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def written_epochs(spark: SparkSession, path: str) -> list[int]:
    """Epochs with a completed output under ``path`` (a ``_SUCCESS`` marker), ascending."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    epochs = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(EPOCH_DIR):
            marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(marker):
                epochs.append(int(name[len(EPOCH_DIR):]))
    return sorted(epochs)


def read_epochs(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All completed epoch outputs under ``path`` as one DataFrame (empty if none)."""
    epochs = written_epochs(spark, path)
    empty = spark.createDataFrame([], schema)
    if not epochs:
        return empty
    # With the base path, outputs that are themselves partitioned can be read together.
    written = spark.read.schema(schema).option("basePath", path).parquet(*[epoch_path(path, e) for e in epochs])
    return written.select(*empty.columns)


def read_latest(spark: SparkSession, path: str, schema: str, before: int | None = None) -> DataFrame | None:
    """The newest completed epoch output under ``path`` (older than ``before`` if given)."""
    epochs = [e for e in written_epochs(spark, path) if before is None or e < before]
    if not epochs:
        return None
    return spark.read.schema(schema).parquet(epoch_path(path, epochs[-1]))


def write_parallelism(spark: SparkSession) -> int:
    """Tasks used to write a partitioned output: the session's shuffle partition count.

    A numbered repartition is kept as is by adaptive execution, so many small
    batch directories are written in parallel instead of by one coalesced task.
    """
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def batch_sizes(rows: DataFrame, batch_col: str = "batch_id") -> DataFrame:
    """``batch_col, n_rows`` of every batch."""
    return rows.groupBy(batch_col).agg(F.count(F.lit(1)).alias("n_rows"))


def cluster_batches(rows: DataFrame, sizes: DataFrame, batch_col: str = "batch_id", rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Bring the rows of each batch together for writing: one task for every ``rows_per_task`` rows that it has.

    ``sizes`` states how many rows each batch has (``batch_col, n_rows``).  Only batches
    too large for one task are broadcast, so there is at most one for every
    ``rows_per_task`` rows; their rows are spread by a hash of all columns.
    """
    large = sizes.where(F.col("n_rows") > rows_per_task).select(batch_col, F.ceil(F.col("n_rows") / rows_per_task).alias("_pieces"))
    piece = F.coalesce(F.pmod(F.xxhash64(*rows.columns), "_pieces"), F.lit(0))
    spread = rows.join(F.broadcast(large), batch_col, "left")
    return spread.repartition(write_parallelism(rows.sparkSession), batch_col, piece).select(*rows.columns)


def write_small_json(spark: SparkSession, path: str, epoch: int, rows: list[dict]) -> None:
    """Write a handful of driver-side rows as the JSON-lines output of ``epoch`` (replaced on retry).

    For per-micro-batch records that are a few rows by construction (one per
    file or per batch); it skips a distributed write job for them.
    """
    import json

    fs, _ = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(f"{epoch_path(path, epoch)}.json")
    out = fs.create(target, True)
    try:
        out.write(bytearray("".join(json.dumps(r) + "\n" for r in rows).encode("utf-8")))
    finally:
        out.close()


def read_one_json(spark: SparkSession, path: str, epoch: int) -> dict | None:
    """The only row that ``write_small_json`` wrote for ``epoch``, without listing the others; None if there is none."""
    import json

    fs, target = _fs(spark, f"{epoch_path(path, epoch)}.json")
    if not fs.exists(target):
        return None
    stream = fs.open(target)
    try:
        return json.loads(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def read_newest_json(spark: SparkSession, path: str) -> dict | None:
    """The row that ``write_small_json`` wrote for the newest epoch."""
    fs, hpath = _fs(spark, path)
    names = [status.getPath().getName() for status in fs.listStatus(hpath)] if fs.exists(hpath) else []
    epochs = [int(name[len(EPOCH_DIR):-len(".json")]) for name in names if name.startswith(EPOCH_DIR)]
    return read_one_json(spark, path, max(epochs)) if epochs else None


def read_small_json(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All rows written by ``write_small_json`` under ``path``."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).json(f"{path}/{EPOCH_DIR}*.json")


def attempt_tag(query: str, epoch: int) -> str:
    """Name of one query's output for one epoch: unique across queries, equal for a retry."""
    return f"{query}-{epoch:012d}"


def _dirs(spark: SparkSession, path: str, prefix: str) -> list[str]:
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    names = [status.getPath().getName() for status in fs.listStatus(hpath) if status.isDirectory()]
    return sorted(name for name in names if name.startswith(prefix))


def _is_complete(spark: SparkSession, folder: str) -> bool:
    fs, marker = _fs(spark, f"{folder}/_SUCCESS")
    return fs.exists(marker)


def _complete_dirs(spark: SparkSession, path: str, prefix: str) -> list[str]:
    return [name for name in _dirs(spark, path, prefix) if _is_complete(spark, f"{path}/{name}")]


def write_part(df: DataFrame, path: str, tag: str) -> None:
    """Write ``df`` as part ``tag`` of ``path``, replacing an earlier attempt with the same tag."""
    df.write.mode("overwrite").parquet(f"{path}/part={tag}")


def read_parts(spark: SparkSession, path: str, schema: str, exclude: str | None = None) -> DataFrame:
    """All complete parts of ``path`` except ``exclude`` (the attempt being rewritten)."""
    names = [n for n in _complete_dirs(spark, path, "part=") if n != f"part={exclude}"]
    if not names:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{path}/{n}" for n in names])


def _begun_versions(spark: SparkSession, path: str) -> list[tuple[int, str]]:
    """Number and tag of every version of ``path``, complete or not, ascending: one listing."""
    split = (name[2:].split("-", 1) for name in _dirs(spark, path, "v="))
    return sorted((int(number), tag) for number, tag in split)


def versions_of(spark: SparkSession, path: str, after: int = -1) -> list[tuple[int, str]]:
    """Number and tag of the complete versions of ``path`` numbered above ``after``, ascending."""
    return [v for v in _begun_versions(spark, path) if v[0] > after and _is_complete(spark, version_path(path, *v))]


def newest_version(spark: SparkSession, path: str, before: int | None = None) -> tuple[int, str] | None:
    """Number and tag of the newest complete version of ``path`` (numbered below ``before`` if given).

    Only the newest versions are tested for completeness, however many there are.
    """
    begun = (v for v in reversed(_begun_versions(spark, path)) if before is None or v[0] < before)
    return next((v for v in begun if _is_complete(spark, version_path(path, *v))), None)


def version_for(spark: SparkSession, path: str, tag: str) -> int:
    """Version number of attempt ``tag``: its earlier number on a retry, else the next one."""
    for number, seen in _begun_versions(spark, path):
        if seen == tag and _is_complete(spark, version_path(path, number, tag)):
            return number
    newest = newest_version(spark, path)
    return newest[0] + 1 if newest else 0


def version_path(path: str, number: int, tag: str) -> str:
    return f"{path}/v={number:012d}-{tag}"


def write_version(df: DataFrame, path: str, number: int, tag: str) -> None:
    df.write.mode("overwrite").parquet(version_path(path, number, tag))


def read_version(spark: SparkSession, path: str, schema: str, before: int | None = None) -> DataFrame | None:
    """The newest complete version of ``path`` (numbered below ``before`` if given)."""
    newest = newest_version(spark, path, before)
    return spark.read.schema(schema).parquet(version_path(path, *newest)) if newest else None


def read_versions(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Every complete version of ``path`` with its number as ``version``."""
    versions = versions_of(spark, path)
    if not versions:
        return spark.createDataFrame([], f"{schema}, version bigint")
    parts = [spark.read.schema(schema).parquet(version_path(path, n, t)).withColumn("version", F.lit(n).cast("long"))
             for n, t in versions]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def write_text_batches(lines: DataFrame, path: str, batch_col: str = "batch_id", rows_per_task: int = ROWS_PER_TASK) -> None:
    """Write ``lines`` (``batch_col``, ``line``) as one text directory per batch.

    Directories are ``<path>/<batch_col>=<id>``; dynamic partition overwrite
    replaces exactly the batches being written, so a retried batch overwrites
    its own directory and leaves all others alone.  Rows are clustered by
    batch first, so a batch becomes one file for every ``rows_per_task`` lines
    instead of one for each task that held some of them.
    """
    rows = lines.select(batch_col, "line")
    (cluster_batches(rows, batch_sizes(rows, batch_col), batch_col, rows_per_task)
     .write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").option("lineSep", "\n")
     .partitionBy(batch_col).text(path))


def read_text_batches(spark: SparkSession, path: str, batch_col: str = "batch_id") -> DataFrame:
    """``batch_col, line`` read back from text batch directories (lines end at ``\\n`` only)."""
    df = spark.read.schema(f"value string, {batch_col} bigint").option("lineSep", "\n").text(path)
    return df.select(batch_col, F.col("value").alias("line"))


def _deliver(batches: Iterator[pd.DataFrame], fn: Callable, columns: list[str]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        for row in zip(*(pdf[c] for c in columns)):
            fn(*row)
        yield pdf


def deliver_rows(df: DataFrame, fn: Callable) -> DataFrame:
    """Rows of ``df`` after handing each one to ``fn(*row)`` on the executors.

    Rows travel to Python in Arrow batches; the returned DataFrame is exactly
    what was handed over, so it can be recorded as the delivery log.  A retried
    task calls ``fn`` again for its rows (at-least-once).
    """
    columns = df.columns
    return df.mapInPandas(lambda it: _deliver(it, fn, columns), df.schema)
