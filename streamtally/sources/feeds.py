"""Line feeds and watched directories.

A line feed is a table (or stream) of ``value`` strings with an arrival
instant.  Socket-style feeds are the ones whose name starts with ``sock-``;
file feeds carry the id of the landed file each line came from.

Directory watching follows Spark's file source rules: a file counts once, when
it lands; names beginning with ``.`` or ``_`` are hidden (Spark's own listing
skips them too); files that were already there when the watch began are
ignored.  The same predicate is used on live listings (``_metadata`` columns)
and on the landed-files archive, so both give the same selection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamtally.functions.timeline import interval_index

SOCKET_PREFIX = "sock-"


def socket_lines(lines: DataFrame) -> DataFrame:
    """Lines of socket feeds only."""
    return lines.where(F.col("feed").startswith(SOCKET_PREFIX))


def with_batch_id(df: DataFrame, ts_col: str, origin_us: int, interval_s: int, name: str = "batch_id") -> DataFrame:
    """Stamp each row with the number of the ``interval_s`` batch its instant falls in."""
    return df.withColumn(name, interval_index(ts_col, origin_us, interval_s))


def is_visible_name(file_name: Column | str) -> Column:
    """False for hidden names (leading ``.`` or ``_``)."""
    col = F.col(file_name) if isinstance(file_name, str) else file_name
    return ~(col.startswith(".") | col.startswith("_"))


def new_file_predicate(file_name: Column | str, modified_at: Column | str, since_us: int) -> Column:
    """A visible file modified at or after the start of the watch."""
    mtime = F.col(modified_at) if isinstance(modified_at, str) else modified_at
    return is_visible_name(file_name) & (F.unix_micros(mtime) >= F.lit(since_us))


def new_files(landed: DataFrame, since_us: int, dirs: list[str] | None = None) -> DataFrame:
    """Landed files a watch started at ``since_us`` reads, each ``file_id`` once.

    A name that lands again later is a new file with its own id.
    """
    sel = landed.where(new_file_predicate("file_name", "modified_at", since_us))
    if dirs is not None:
        sel = sel.where(F.col("dir").isin(list(dirs)))
    return sel


def lines_of_files(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Lines of the selected files with the file's provenance columns.

    The file list is metadata; Spark broadcasts it when its measured size is
    small (adaptive execution checks the real size at runtime) and falls
    back to a shuffle join otherwise.
    """
    return lines.join(
        files.select("file_id", "dir", "file_name", "modified_at"), on="file_id", how="inner"
    )
