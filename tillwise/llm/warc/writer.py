"""WARC writer that deduplicates page payloads."""

from __future__ import annotations

import gzip
import itertools
import string
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from typing import Any
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.corpus import coalesce_empty
from tillwise.llm.files import new_file
from tillwise.llm.warc.records import format_header, format_record, payload_digest
from tillwise.operators.joins import lookup_join, salted_join
from tillwise.sources.storage import JsonStore, truncate_lineage

# WARC extension fields that store page ids.
PAGE_FIELD = "X-Page-Id"
ORIGINAL_FIELD = "X-Refers-To-Page-Id"


def write_warc(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    date: datetime | None = None,
    gzip_level: int = 3,
) -> DataFrame:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html`` to a new shared folder.

    The payload is the UTF-8 encoded HTML, or empty if null. Among identical payloads of at least ``min_revisit_bytes``,
    the page with the smallest id is a ``response`` and the others are ``revisit`` records that refer to it. A page
    without an id is always a response, a missing URL becomes ``about:blank``, and duplicate rows are all written.
    Other columns are ignored. ``date`` is the capture time and defaults to now.

    Each non-empty partition produces one file, which is rewritten on task retry. Returns ``file`` and ``n_records``
    for each file written.
    """
    store = JsonStore(pages.sparkSession, folder)
    if store.names():
        raise FileExistsError(f"{folder} is not empty")
    captured_at = (
        (date or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for i in range(0, len(batch), 64)
            for row in batch[i : i + 64].to_pylist()
        )
        first_row = next(rows, None)
        if first_row is None:
            return
        name = f"part-{TaskContext.get().partitionId():05d}.warc.gz"
        n_records = 0
        with new_file(folder, name) as stream:
            for page in itertools.chain([first_row], rows):
                stream.write(
                    gzip.compress(_record(page, captured_at), gzip_level, mtime=0)
                )
                n_records += 1
        yield pa.record_batch({"file": [f"{folder}/{name}"], "n_records": [n_records]})

    encoded_pages = pages.select(
        F.col("page_id").cast("bigint").alias("page_id"),
        coalesce_empty("url").cast("binary").alias("url"),
        coalesce_empty("html").cast("binary").alias("payload"),
    )
    pages_with_originals = _with_original_ids(encoded_pages, min_revisit_bytes)
    files = truncate_lineage(
        pages_with_originals.mapInArrow(
            write_partition, "file string, n_records bigint"
        )
    )
    store.publish("_SUCCESS", {"date": captured_at})
    return files


def _with_original_ids(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Add ``original``, the id of the page a row revisits. Duplicate detection shuffles only ids and digests."""
    # Use SHA-256 because SHA-1 collisions can be crafted.
    hashed = pages.withColumn("digest", F.sha2("payload", 256))
    digests = truncate_lineage(
        hashed.filter(F.length("payload") >= min_bytes).select("page_id", "digest")
    )
    groups = digests.groupBy("digest").agg(
        F.min("page_id").alias("original"), F.max("page_id").alias("last")
    )
    originals = groups.filter("original < last").drop("last")
    revisits = truncate_lineage(
        salted_join(digests, originals, ["digest"])
        .filter("page_id > original")
        .distinct()
    )
    return lookup_join(hashed, revisits, ["page_id", "digest"], "left").drop("digest")


def _record(page: dict[str, Any], captured_at: str) -> bytes:
    payload = page["payload"]
    original_id = page["original"]
    digest = payload_digest(payload)
    fields = {
        "WARC-Type": "response" if original_id is None else "revisit",
        "WARC-Record-ID": _record_id(page["page_id"], digest, captured_at),
        "WARC-Date": captured_at,
        "WARC-Target-URI": quote(page["url"], safe=string.punctuation) or "about:blank",
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        PAGE_FIELD: page["page_id"],
    }
    http = format_header(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    if original_id is None:
        return format_record(fields, http + payload)
    revisit_fields = {
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "WARC-Refers-To": _record_id(original_id, digest, captured_at),
        "WARC-Refers-To-Date": captured_at,
        ORIGINAL_FIELD: original_id,
    }
    return format_record(fields | revisit_fields, http)


def _record_id(page_id: int | None, digest: str, captured_at: str) -> str:
    """Build a deterministic record id, so revisits can derive their original's id and task retries reproduce it."""
    return (
        f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}/{digest}/{captured_at}').urn}>"
    )
