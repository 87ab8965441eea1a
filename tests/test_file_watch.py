"""Watched folders: every file once, and line numbers that hold across byte ranges."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F
from streamtally.sources.files import number_lines, watch_lines
from streamtally.streaming import jobs
from streamtally.streaming.workspace import RunDirs

LANDED_S = 1_800_000_000  # after the start of the watch


def _land(folder, name: str, lines: list[str], at: int = LANDED_S) -> None:
    path = folder / name
    path.write_bytes("".join(f"{line}\n" for line in lines).encode())
    os.utime(path, (at, at))


@pytest.fixture
def small_ranges(spark):
    """Files are read in ranges of 1,000 bytes."""
    for name in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes"):
        spark.conf.set(name, "1000")
    yield
    for name in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes"):
        spark.conf.unset(name)


def test_a_drained_file_takes_one_job(spark, tmp_path):
    for i in range(3):
        _land(tmp_path, f"{i}.txt", ["line"] * (i + 1), at=LANDED_S + i)
    run = RunDirs.create(spark, "drain")
    query = jobs.drain_one_file_per_batch(watch_lines(spark, str(tmp_path), 0, max_files_per_trigger=1), run)
    found = jobs.read_small_json(spark, run.out("files"), "batch_id bigint, n_rows bigint").collect()
    assert sorted(map(tuple, found)) == [(0, 1), (1, 2), (2, 3)]
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup(str(query.runId))) == 3


@pytest.fixture
def counted_lines(spark, tmp_path):
    """The lines of two watched files, and a count of how often one is read."""
    reads = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def read(value):
        reads.add(1)
        return value

    _land(tmp_path, "a.txt", ["one", "two"])
    _land(tmp_path, "b.txt", ["one"])
    return watch_lines(spark, str(tmp_path), 0).withColumn("value", read("value")), reads


def test_numbered_lines_are_read_once(spark, counted_lines):
    lines, reads = counted_lines
    run = RunDirs.create(spark, "lines_once")
    jobs.land_file_lines(lines, run)
    found = jobs.read_file_lines(spark, run).select("file_name", "line_no", "value").collect()
    assert sorted(map(tuple, found)) == [("a.txt", 0, "one"), ("a.txt", 1, "two"), ("b.txt", 0, "one")]
    assert reads.value == 3


def test_lines_counted_by_position_are_read_once(spark, counted_lines):
    lines, reads = counted_lines
    run = RunDirs.create(spark, "counts_once")
    jobs.batch_word_counts(lines, run, LANDED_S * 1_000_000, 2, ts_col="modified_at", prepare=number_lines)
    assert sorted(map(tuple, jobs.read_batch_counts(spark, run).collect())) == [(0, "one", 2), (0, "two", 1)]
    assert reads.value == 3
