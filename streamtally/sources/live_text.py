"""Text feeds that grow: a stream source that follows files while lines are appended to them.

Each feed is a folder ``feed=<name>`` of text files.  Files may grow, and new ones may
appear (a rolled log); a file must not shrink.  The position in a file is the byte
after the last line feed taken in, so a line that is still being written waits for its
end, and the same positions always give the same lines.
"""

from __future__ import annotations

import io
import sys
from collections.abc import Iterator
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from streamtally.shipping import ship_by_value

ship_by_value(sys.modules[__name__])

FEED_FOLDER = "feed="
RANGE_BYTES = 64 << 20
LINES_PER_BATCH = 10_000


class TextRange(InputPartition):
    """The lines of a file that begin at ``start <= byte < end``; ``first_id`` numbers the first byte."""

    def __init__(self, path: str, start: int, end: int, first_id: int):
        self.path, self.start, self.end, self.first_id = path, start, end, first_id


def text_ranges(start: dict[str, int], end: dict[str, int], range_bytes: int = RANGE_BYTES) -> list[TextRange]:
    """New text of all files, cut into ranges.

    Lines are numbered by the bytes taken in before them over all files, which makes the
    numbers unique and the same again when a batch is repeated.
    """
    taken = sum(start.values())
    ranges = []
    for path in sorted(end):
        begin = start.get(path, 0)
        ranges += [TextRange(path, low, min(low + range_bytes, end[path]), taken + low - begin)
                   for low in range(begin, end[path], range_bytes)]
        taken += end[path] - begin
    return ranges


class LiveTextReader(DataSourceStreamReader):
    def __init__(self, options: dict[str, str]):
        self.root = options["path"]

    def _files(self):
        from pyarrow import fs

        return fs.FileSystem.from_uri(self.root)

    def initialOffset(self) -> dict:
        return {}

    def latestOffset(self) -> dict:
        from pyarrow import fs

        files, root = self._files()
        ends = {}
        for info in files.get_file_info(fs.FileSelector(root, allow_not_found=True, recursive=True)):
            folder, name = info.path[len(root):].strip("/").rpartition("/")[::2]
            if info.is_file and folder.startswith(FEED_FOLDER) and "/" not in folder and name[0] not in "._":
                with files.open_input_file(info.path) as file:
                    ends[f"{folder}/{name}"] = end_of_last_line(file, info.size)
        return ends

    def partitions(self, start: dict, end: dict) -> list[TextRange]:
        return text_ranges(start, end)

    def read(self, partition: TextRange) -> Iterator:
        import pyarrow as pa

        files, root = self._files()
        feed = unquote(partition.path.split("/")[0][len(FEED_FOLDER):])
        with files.open_input_file(f"{root}/{partition.path}") as file:
            ids, values = [], []
            for position, line in lines_between(io.BufferedReader(file, 1 << 20), partition.start, partition.end):
                ids.append(partition.first_id + position - partition.start)
                values.append(line.decode("utf-8", "replace"))
                if len(ids) == LINES_PER_BATCH:
                    yield pa.RecordBatch.from_pydict({"line_id": ids, "feed": [feed] * len(ids), "value": values})
                    ids, values = [], []
            if ids:
                yield pa.RecordBatch.from_pydict({"line_id": ids, "feed": [feed] * len(ids), "value": values})


def end_of_last_line(file, size: int, step: int = 1 << 16) -> int:
    """The byte after the last line feed of a file's first ``size`` bytes, found from the end; 0 without one."""
    high = size
    while high > 0:
        low = max(0, high - step)
        file.seek(low)
        found = file.read(high - low).rfind(b"\n")
        if found >= 0:
            return low + found + 1
        high = low
    return 0


def lines_between(file, start: int, end: int) -> Iterator[tuple[int, bytes]]:
    """Position and bytes of every line that begins at ``start <= byte < end``, without its line feed."""
    position = start
    if start > 0:  # a line that began before belongs to the range before
        file.seek(start - 1)
        position += len(file.readline()) - 1
    while position < end:
        line = file.readline()
        yield position, line.removesuffix(b"\n")
        position += len(line)


class LiveText(DataSource):
    """Option ``path``: the folder that holds the feeds' folders, on storage that all nodes can read."""

    @classmethod
    def name(cls) -> str:
        return "live_text"

    def schema(self) -> str:
        return "line_id bigint, feed string, value string"

    def streamReader(self, schema) -> LiveTextReader:
        return LiveTextReader(self.options)


def follow_text_feeds(spark: SparkSession, path: str) -> DataFrame:
    """``line_id, feed, value`` of every whole line under ``path``, as a stream."""
    spark.dataSource.register(LiveText)
    return spark.readStream.format("live_text").option("path", path).load()
