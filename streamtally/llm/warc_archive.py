"""WARC archives compressed with a shared Zstandard dictionary.

A dictionary is built from a sample of the records.  Every archive file starts with
a skippable frame that holds it, followed by one frame for each record, so that any
record can be read alone.  Pages with the same long payload are stored once; the
others become revisit records that refer to it.

Spark's own writer puts the files into any file system that it can reach and only
publishes those of tasks that succeeded.  It ends each row with a line feed, which
here is the one byte of content of a skippable frame, so the files remain plain
sequences of frames.
"""

from __future__ import annotations

import hashlib
import re
import struct
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.llm.text_batches import text_blocks

MIN_REVISIT_BYTES = 1000
DICTIONARY_BYTES = 64 << 10
#: Records that the dictionary is built from, and bytes taken into account of each.
SAMPLE_RECORDS = 2000
SAMPLE_BYTES = 16 << 10
ARCHIVE_BYTES = 64 << 20
LEVEL = 3
READ_BYTES = 32 << 10

DICTIONARY_MAGIC = 0x184D2A5D
FILLER_MAGIC = 0x184D2A50
_FILLER = struct.pack("<II", FILLER_MAGIC, 1)


def record_id(page_id: int | None) -> str:
    """The WARC id of a page's record; a page without an id has an empty number."""
    return f"<urn:page:{'' if page_id is None else page_id}>"


def record(page_id: int | None, url: str | None, digest: str, size: int, date: str, payload: bytes = b"", refers_to: int | None = None) -> bytes:
    """One WARC record of a payload of ``size`` bytes: the payload itself, or a revisit of the record that holds it.

    Blanks and line ends within a URL are percent-encoded.
    """
    fields = [
        ("WARC-Type", "response" if refers_to is None else "revisit"),
        ("WARC-Record-ID", record_id(page_id)),
        ("WARC-Date", date),
        ("WARC-Target-URI", re.sub(r"\s", lambda blank: quote(blank[0]), url or "")),
        ("WARC-Payload-Digest", f"sha1:{digest}"),
        ("WARC-Payload-Length", str(size)),
    ]
    if refers_to is not None:
        fields += [("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"), ("WARC-Refers-To", record_id(refers_to))]
    fields.append(("Content-Length", str(len(payload))))
    head = "".join(f"{name}: {value}\r\n" for name, value in fields)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + payload + b"\r\n\r\n"


def parse(data: bytes) -> tuple[dict[str, str], bytes]:
    """Header fields and body of a record."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    return fields, rest[: int(fields["Content-Length"])]


def frames(data: bytes) -> Iterator[bytes]:
    """The records of an archive file, decompressed with the dictionary in its first frame."""
    view, at, reader = memoryview(data), 0, zstandard.ZstdDecompressor()
    while at < len(data):
        (magic,) = struct.unpack_from("<I", view, at)
        if magic & 0xFFFFFFF0 == FILLER_MAGIC:
            (size,) = struct.unpack_from("<I", view, at + 4)
            if magic == DICTIONARY_MAGIC:
                reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(bytes(view[at + 8 : at + 8 + size])))
            at += 8 + size
            continue
        one, parts = reader.decompressobj(), []
        while not one.eof:
            if at >= len(data):
                raise ValueError("the archive ends within a record")
            parts.append(one.decompress(view[at : at + READ_BYTES]))
            at = min(at + READ_BYTES, len(data))
        at -= len(one.unused_data)
        yield b"".join(parts)


def build_dictionary(pages: DataFrame, date: str) -> bytes:
    """A Zstandard dictionary from at most ``SAMPLE_RECORDS`` of the ``pages`` (page_id, url, payload).

    Small tables may not suffice for a trained dictionary; the sampled records
    themselves then serve as one.  Empty if there is no record.
    """
    ids = pages.select("page_id").orderBy(F.xxhash64("page_id"), "page_id").limit(SAMPLE_RECORDS).distinct()
    payload = F.substring("payload", 1, SAMPLE_BYTES).alias("payload")
    sample = pages.join(F.broadcast(ids), "page_id").select("page_id", "url", payload).limit(SAMPLE_RECORDS).collect()
    records = [record(r.page_id, r.url, hashlib.sha1(r.payload).hexdigest(), len(r.payload), date, bytes(r.payload)) for r in sample]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, records).as_bytes()
    except zstandard.ZstdError:
        return b"".join(records)[:DICTIONARY_BYTES]


def write_archives(
    pages: DataFrame, path: str, page_id: str = "page_id", url: str = "url", payload: str = "html", captured: datetime | None = None
) -> None:
    """Write one record for each page to archive files in ``path``, which must not exist yet.

    All records are dated ``captured`` (an instant with a time zone), or the time of this call.

    Of pages with equal payloads of at least ``MIN_REVISIT_BYTES``, the one with the
    largest id keeps the payload.  Null payloads are stored as empty ones.  Only ids
    and digests are compared, and records are compressed before they are shuffled.  A page that is
    repeated as a whole gets a record each time, and pages without an id keep their
    payloads.
    """
    date = (captured or datetime.now(timezone.utc)).astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    source = pages.select(
        F.col(page_id).cast("bigint").alias("page_id"), F.col(url).alias("url"), F.coalesce(F.col(payload), F.lit("")).cast("binary").alias("payload")
    )
    marked = source.withColumn("digest", F.sha1("payload")).withColumn("page", F.concat_ws("/", "page_id", "digest"))
    long = marked.where(F.octet_length("payload") >= MIN_REVISIT_BYTES).select("page", "page_id", "digest")
    holders = long.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n")
    revisits = long.join(holders, "digest").where("page_id < refers_to").select("page", "refers_to").distinct()

    total = source.agg(F.sum(F.octet_length("payload"))).first()[0] or 0
    dictionary = build_dictionary(source, date)

    def compress(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = zstandard.ZstdCompressor(level=LEVEL, dict_data=zstandard.ZstdCompressionDict(dictionary))
        for block in text_blocks(batches, "payload"):
            frames_ = [writer.compress(record(size=len(row["payload"]), date=date, **row)) for row in block.drop_columns(["page"]).to_pylist()]
            sizes = pc.cast(pc.binary_length(block.column("payload")), pa.int64())
            columns = [*(block.column(c) for c in ("page", "page_id", "url", "digest")), sizes, pa.array(frames_, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["page", "page_id", "url", "digest", "size", "frame"])

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = zstandard.ZstdCompressor(level=LEVEL, dict_data=zstandard.ZstdCompressionDict(dictionary))
        first = [struct.pack("<II", DICTIONARY_MAGIC, len(dictionary)) + dictionary]
        for block in text_blocks(batches, "frame"):
            data = list(first)
            for row in block.to_pylist():
                frame = row.pop("frame")
                data.append(frame if row["refers_to"] is None else writer.compress(record(date=date, **row)))
            yield pa.RecordBatch.from_arrays([pa.array([d + _FILLER for d in data], pa.binary())], ["value"])
            first = []

    packed = marked.select("page", "page_id", "url", "digest", "payload").mapInArrow(
        compress, "page string, page_id bigint, url string, digest string, size bigint, frame binary"
    )
    archives = packed.repartition(max(1, -(-total // ARCHIVE_BYTES)), "page").join(revisits, "page", "left")
    lines = archives.select("page_id", "url", "digest", "size", "frame", "refers_to").mapInArrow(write, "value binary")
    lines.select(F.col("value").cast("string")).write.text(path)


def read_archives(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """Every record of the archive files in ``path``.

    Returns page_id, url, record_type, payload_digest (hex), payload_bytes,
    refers_to, and the stored payload, which revisits lack.  Payloads are checked
    against their digests.
    """

    def unpack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                rows = []
                for data in frames(content.as_py()):
                    fields, body = parse(data)
                    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
                    if fields["WARC-Type"] == "response" and hashlib.sha1(body).hexdigest() != digest:
                        raise ValueError(f"record {fields['WARC-Record-ID']} does not match its digest")
                    rows.append((_page_number(fields["WARC-Record-ID"]), fields["WARC-Target-URI"], fields["WARC-Type"], digest, int(fields["WARC-Payload-Length"]), _page_number(fields.get("WARC-Refers-To", "")), body if with_payload else None))
                    if len(rows) == 1000:
                        yield _record_batch(rows)
                        rows = []
                if rows:
                    yield _record_batch(rows)

    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select("content")
    return files.mapInArrow(unpack, ", ".join(f"{name} {kind}" for name, kind in _RECORD_COLUMNS.items()))


_RECORD_COLUMNS = {"page_id": "bigint", "url": "string", "record_type": "string", "payload_digest": "string", "payload_bytes": "bigint", "refers_to": "bigint", "payload": "binary"}
_ARROW_TYPES = {"bigint": pa.int64(), "string": pa.string(), "binary": pa.binary()}


def _page_number(name: str) -> int | None:
    digits = name.removesuffix(">").rpartition(":")[2]
    return int(digits) if digits else None


def _record_batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = [pa.array(column, _ARROW_TYPES[kind]) for column, kind in zip(zip(*rows), _RECORD_COLUMNS.values())]
    return pa.RecordBatch.from_arrays(columns, list(_RECORD_COLUMNS))
