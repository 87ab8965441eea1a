"""A keyed table that a stream merges its changes into, without rewriting it each time.

Every micro-batch adds a small change set: the rows of the keys that it touched.  The
table is what ``fold`` makes of all of them.  Each ``fold_every``-th change set is folded
with those before it into one whole version, so reading the table takes that version and
fewer than ``fold_every`` change sets, however long the stream has been running.

``fold`` brings several rows of a key down to one.  It has to give the same result
whether rows are folded at once or in steps, as sums, maxima and "the latest wins" do.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from streamtally.streaming.sinks import newest_version, version_for, version_path, versions_of, write_version

FOLD_EVERY = 16


@dataclass(frozen=True)
class MergedTable:
    """A table under ``path`` with the columns of ``schema``; attempts at the same change set carry the same tag."""

    path: str
    schema: str
    fold: Callable[[DataFrame], DataFrame]
    fold_every: int = FOLD_EVERY

    def number_of(self, spark: SparkSession, tag: str) -> int:
        """The number of the change set ``tag``: the one it had on an earlier attempt, else the next."""
        return version_for(spark, f"{self.path}/changes", tag)

    def merge(self, changes: DataFrame, tag: str) -> None:
        """Add a change set, replacing what an earlier attempt with the same tag added."""
        spark = changes.sparkSession
        number = self.number_of(spark, tag)
        write_version(changes, f"{self.path}/changes", number, tag)
        if number % self.fold_every == self.fold_every - 1:
            write_version(self.fold(self._rows(spark, number, number + 1)), f"{self.path}/whole", number, tag)

    def read(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """The table, or what it was before change set ``before``."""
        return self.fold(self._rows(spark, before, before))

    def _rows(self, spark: SparkSession, whole_before: int | None, changes_before: int | None) -> DataFrame:
        """The newest whole version and the change sets since, not folded yet."""
        whole = newest_version(spark, f"{self.path}/whole", whole_before)
        since = versions_of(spark, f"{self.path}/changes", after=whole[0] if whole else -1)
        paths = [version_path(f"{self.path}/changes", *v) for v in since if changes_before is None or v[0] < changes_before]
        if whole:
            paths.append(version_path(f"{self.path}/whole", *whole))
        return spark.read.schema(self.schema).parquet(*paths) if paths else spark.createDataFrame([], self.schema)
