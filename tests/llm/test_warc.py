import base64
import gzip
import hashlib
import random
from pathlib import Path

import pyarrow as pa
import pytest

from tests.llm.made_up import generate_text, table
from tillwise.llm.files import new_file
from tillwise.llm.reports import archive_pages
from tillwise.llm.warc.reader import ArchiveReader, read_warc
from tillwise.llm.warc.writer import write_warc

PAGES_SCHEMA = "page_id bigint, url string, html string"


def member(block, level=6):
    """Build a gzip member containing one WARC record, formatted as a third-party writer would."""
    header = (
        b"WARC/1.0\r\nwarc-type: resource\r\nX-Note: folded\r\n line\r\nContent-Length: %d\r\n\r\n"
        % len(block)
    )
    return gzip.compress(header + block + b"\r\n\r\n", level)


def read_in_splits(content, split_bytes):
    reader = ArchiveReader(pa.BufferReader(content))
    members = (
        m
        for start in range(0, len(content), split_bytes)
        for m in reader.members(start, start + split_bytes)
    )
    return [(m.start, m.records[0].block if m.records else None) for m in members]


def expected_blocks_with_offsets(members, blocks):
    return [(sum(map(len, members[:i])), block) for i, block in enumerate(blocks)]


def sha1_base32(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


@pytest.mark.parametrize("size", [1, 2, 7, 100, 10**6])
def test_reads_each_record_once_for_any_split_size(size):
    blocks = [
        b"",
        b"\x1f\x8b\x08" * 9,
        gzip.compress(b"not a record"),
        member(b"inner") * 2,
        b"last",
    ]
    members = [member(block, level=0) for block in blocks]
    assert read_in_splits(b"".join(members), size) == expected_blocks_with_offsets(
        members, blocks
    )


@pytest.mark.parametrize("size", [9_001, 70_000, 10**7])
def test_handles_large_records_and_nested_archives(size):
    rng = random.Random(4)
    nested = b"".join(member(rng.randbytes(900)) for _ in range(300))
    blocks = [
        *(rng.randbytes(rng.choice([10, 5_000, 90_000])) for _ in range(30)),
        nested,
        b"x",
        nested,
    ]
    members = list(map(member, blocks))
    assert read_in_splits(b"".join(members), size) == expected_blocks_with_offsets(
        members, blocks
    )


@pytest.mark.parametrize("size", [1, 50, 10**6])
def test_reports_corrupt_members_once_and_continues_reading(size):
    # Synthetic gzip members, some deliberately corrupted.
    members = [
        b"junk",
        member(b"a"),
        member(b"b")[:-6] + b"000000",
        member(b"c"),
        member(b"d")[:30],
    ]
    assert read_in_splits(b"".join(members), size) == expected_blocks_with_offsets(
        members, [None, b"a", None, b"c", None]
    )


def test_edge_case_pages_round_trip(spark, tmp_path):
    warc_dir = str(tmp_path / "with blank")
    warc_like_html = "a\r\n\r\nWARC/1.1\r\n\r\né🍔"
    rows = [
        (page_id, f"http://a.example/{page_id}", "<p>common</p>")
        for page_id in range(-5, 200)
    ]
    rows += [
        (300, None, None),
        (301, "x://a b\r\nEvil: 1", ""),
        (302, "x://é", warc_like_html),
        (302, "x://é", warc_like_html),
    ]
    rows += [
        (None, "x://no-id", "<p>common</p>"),
        (303, "x://long", generate_text(1, 200_000)),
    ]
    files = write_warc(table(spark, rows, PAGES_SCHEMA), warc_dir).collect()
    assert sum(file.n_records for file in files) == len(rows)
    assert all(
        gzip.decompress(Path(file.file).read_bytes()).startswith(b"WARC/1.1\r\n")
        for file in files
    )

    records = read_warc(spark, warc_dir, split_bytes=50_000).collect()
    by_page = {record.fields.get("x-page-id"): record for record in records}
    assert len(records) == len(rows)
    for page_id, _, html in rows:
        record, payload = (
            by_page[None if page_id is None else str(page_id)],
            (html or "").encode(),
        )
        original_id = {301: "300", **dict.fromkeys(range(-4, 200), "-5")}.get(page_id)
        assert (record.payload_digest, record.http_fields["content-length"]) == (
            sha1_base32(payload),
            str(len(payload)),
        )
        assert (record.record_type, record.payload) == (
            ("revisit", b"") if original_id else ("response", payload)
        )
        assert record.fields.get("warc-refers-to") == (
            original_id and by_page[original_id].fields["warc-record-id"]
        )
    assert [by_page[page].url for page in ("300", "301")] == [
        "about:blank",
        "x://a%20b%0D%0AEvil:%201",
    ]
    with pytest.raises(FileExistsError):
        write_warc(table(spark, [], PAGES_SCHEMA), warc_dir)


def test_small_payloads_are_not_deduplicated(spark, out_dir):
    write_warc(
        table(
            spark, [(n, "x://a", "abc"[: 2 + n % 2]) for n in range(4)], PAGES_SCHEMA
        ),
        out_dir,
        min_revisit_bytes=3,
    )
    records = read_warc(spark, out_dir).selectExpr("fields['x-page-id']", "record_type")
    assert sorted(records.collect()) == [
        ("0", "response"),
        ("1", "response"),
        ("2", "response"),
        ("3", "revisit"),
    ]


def test_partial_write_is_not_visible_and_retries_are_idempotent(spark, out_dir):
    with pytest.raises(RuntimeError), new_file(out_dir, "part-0.warc.gz") as stream:
        stream.write(member(b"first") + member(b"second")[:20])
        raise RuntimeError("stopped by the test")
    assert read_warc(spark, out_dir).isEmpty()
    for _ in range(2):
        with new_file(out_dir, "part-0.warc.gz") as stream:
            stream.write(member(b"first") + member(b"second"))
    records = (
        read_warc(spark, out_dir)
        .orderBy("offset")
        .selectExpr("payload", "fields['x-note']")
    )
    assert records.collect() == [(b"first", "folded line"), (b"second", "folded line")]


def test_empty_table_produces_no_records(spark, out_dir):
    assert write_warc(table(spark, [], PAGES_SCHEMA), out_dir).isEmpty()
    assert read_warc(spark, out_dir).isEmpty()


def test_archive_pages_reports_every_page(spark, corpus, tmp_path):
    pages = [tuple(page.values()) for page in corpus["pages"]]
    duplicates = [(page_id + 10_000, url, html) for page_id, url, html in pages[:9]]
    table(spark, pages + duplicates, PAGES_SCHEMA).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    expected = [
        (n, len(html.encode()), sha1_base32(html.encode()), "response", None, url)
        for n, url, html in pages
    ]
    expected += [
        (n, len(html.encode()), sha1_base32(html.encode()), "revisit", n - 10_000, url)
        for n, url, html in duplicates
    ]
    assert sorted(archive_pages(spark, str(tmp_path)).collect()) == sorted(expected)
