"""Splittable reader for gzipped WARC files, so that many tasks can read one large file in parallel.

Each task scans its byte range for the gzip magic bytes and accepts an offset only if the data there decompresses to
WARC records. It then reads members sequentially. A task owns the records that start in its range and reads past the
end to finish the last one, so every record is read exactly once regardless of the split boundaries.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm.files import open_file
from tillwise.llm.warc.records import (
    VERSION_PREFIX,
    WarcRecord,
    parse_records,
    payload_digest,
)
from tillwise.sources.tables import arrow_schema

RECORD_SCHEMA = (
    "file string, offset bigint, stored_bytes bigint, record_type string, url string, fields map<string, string>, "
    "http_fields map<string, string>, payload binary, payload_digest string"
)
SPLIT_BYTES = 32 << 20

_GZIP_MAGIC = b"\x1f\x8b\x08"
# Deflate stores incompressible data verbatim, but inserts a block header after at most this many bytes.
_MAX_STORED_BLOCK_BYTES = 65_535
_READ_BYTES = 1 << 20
_STEP_BYTES = 1 << 14
_BATCH_BYTES = 4 << 20


class GzipMember(NamedTuple):
    """A gzip member's byte range and records. An empty record list marks a corrupt byte range."""

    start: int
    end: int
    records: list[WarcRecord]


def read_warc(
    spark: SparkSession, path: str, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Read the ``.warc.gz`` files at a path, folder or glob into one ``RECORD_SCHEMA`` row per record.

    ``offset`` and ``stored_bytes`` locate the gzip member. Field names are lowercased. ``payload_digest`` is the
    base32 SHA-1 of the payload that was read; revisit records have no payload and use their declared digest.
    A corrupt or truncated byte range becomes one row of type ``damaged``, and reading resumes after it. Empty files
    and folders produce no rows. Each member must fit in a task's memory.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.gz")
        .load(path)
        .filter("length > 0")
    )
    starts = F.sequence(
        F.lit(0).cast("bigint"), F.col("length") - 1, F.lit(split_bytes).cast("bigint")
    )
    splits = files.select("path", F.explode(starts).alias("start"))
    n_splits = splits.count()
    schema = arrow_schema(RECORD_SCHEMA)

    def read_splits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split in (split for batch in batches for split in batch.to_pylist()):
            with open_file(split["path"]) as file:
                members = ArchiveReader(file).members(
                    split["start"], split["start"] + split_bytes
                )
                yield from _to_record_batches(
                    (row for member in members for row in _rows(split["path"], member)),
                    schema,
                )

    return splits.repartition(max(n_splits, 1)).mapInArrow(read_splits, RECORD_SCHEMA)


class ArchiveReader:
    """Locates and decompresses the gzip members of an open file."""

    def __init__(self, file: pa.NativeFile):
        self._file, self._size = file, file.size()
        self._window, self._window_start = b"", 0

    def members(self, start: int, end: int) -> Iterator[GzipMember]:
        """Yield the members that start in a range, plus any corrupt ranges after them or at the start of the file."""
        position = self._entry_point(start, end)
        in_split = start == 0
        while position < self._size and (in_split or position < end):
            member = self._next_member(position, self._size)
            next_start = member.start if member else self._size
            if in_split and next_start > position:
                yield GzipMember(position, next_start, [])
            if member is None or member.start >= end:
                return
            position = member.end
            in_split = member.start >= start
            if in_split:
                yield member

    def _entry_point(self, start: int, end: int) -> int:
        """Find a top-level member boundary from which every member in the range is reachable.

        A payload may be a nested archive whose members look valid. Their chain breaks within one stored block,
        as does a chain that hits corrupt data; in both cases the search restarts from an earlier offset.
        """
        stride = _MAX_STORED_BLOCK_BYTES
        while start > 0:
            candidate = self._next_member(start, end)
            if candidate is None:
                return self._size
            if self._starts_long_chain(candidate):
                return candidate.start
            start, stride = start - stride, 2 * stride
        return 0

    def _starts_long_chain(self, first: GzipMember) -> bool:
        member = first
        while (
            member
            and member.end < self._size
            and member.end - first.start <= _MAX_STORED_BLOCK_BYTES
        ):
            member = self._member_at(member.end)
        return member is not None

    def _next_member(self, position: int, end: int) -> GzipMember | None:
        """Return the first valid member that starts at or after ``position`` and before ``end``."""
        while position < min(end, self._size):
            magic_offset = self._read(position).find(_GZIP_MAGIC)
            if magic_offset < 0:
                position += _STEP_BYTES - len(_GZIP_MAGIC) + 1
            elif position + magic_offset < end and (
                member := self._member_at(position + magic_offset)
            ):
                return member
            else:
                position += magic_offset + 1
        return None

    def _member_at(self, start: int) -> GzipMember | None:
        """Return the member at ``start`` if it has a WARC header, a valid checksum and complete records."""
        decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)
        content = bytearray()
        position = start
        while not decompressor.eof:
            compressed = self._read(position)
            position += len(compressed)
            try:
                content += decompressor.decompress(compressed)
            except zlib.error:
                return None
            if not compressed or not VERSION_PREFIX.startswith(
                content[: len(VERSION_PREFIX)]
            ):
                return None
        records = parse_records(bytes(content))
        return (
            GzipMember(start, position - len(decompressor.unused_data), records)
            if records
            else None
        )

    def _read(self, position: int) -> bytes:
        """Read up to ``_STEP_BYTES`` through a read-ahead buffer to reduce requests to remote storage."""
        end = min(position + _STEP_BYTES, self._size)
        if position < self._window_start or end > self._window_start + len(
            self._window
        ):
            self._window = self._file.read_at(
                min(_READ_BYTES, self._size - position), position
            )
            self._window_start = position
        return self._window[position - self._window_start : end - self._window_start]


def _rows(path: str, member: GzipMember) -> Iterator[dict[str, Any]]:
    location = {
        "file": path,
        "offset": member.start,
        "stored_bytes": member.end - member.start,
    }
    if not member.records:
        yield location | {"record_type": "damaged", "payload": b""}
    for record in member.records:
        record_type, (http_fields, payload) = (
            record.fields["warc-type"],
            record.message(),
        )
        declared_digest = (
            record.fields.get("warc-payload-digest", "").rpartition(":")[2] or None
        )
        yield location | {
            "record_type": record_type,
            "url": record.fields.get("warc-target-uri"),
            "fields": record.fields,
            "http_fields": http_fields,
            "payload": payload,
            "payload_digest": (
                declared_digest if record_type == "revisit" else payload_digest(payload)
            ),
        }


def _to_record_batches(
    rows: Iterable[dict[str, Any]], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += len(row["payload"]) + 1024
        if buffered_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)
