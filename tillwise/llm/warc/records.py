"""Serialization and parsing of WARC records."""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Mapping
from typing import NamedTuple

VERSION_PREFIX = b"WARC/"
BLANK_LINE = b"\r\n\r\n"


class WarcRecord(NamedTuple):
    """A record's header fields, keyed by lowercase name, and its content block."""

    fields: dict[str, str]
    block: bytes

    def message(self) -> tuple[dict[str, str], bytes]:
        """Return the HTTP headers and raw payload. For non-HTTP records, the payload is the entire block."""
        if (
            not self.fields.get("content-type", "")
            .lower()
            .startswith("application/http")
        ):
            return {}, self.block
        header, *payload = re.split(rb"\r?\n\r?\n", self.block, maxsplit=1)
        return _parse_fields(header), b"".join(payload)


def format_header(first_line: str, fields: Mapping[str, object]) -> bytes:
    """Serialize a WARC or HTTP header, omitting fields whose value is None."""
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join([first_line, *lines]).encode() + BLANK_LINE


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a complete, uncompressed WARC record."""
    return (
        format_header("WARC/1.1", {**fields, "Content-Length": len(block)})
        + block
        + BLANK_LINE
    )


def parse_records(content: bytes) -> list[WarcRecord]:
    """Parse ``content`` into records, returning an empty list if any part is malformed or truncated."""
    records, start = [], 0
    while start < len(content):
        header_end = content.find(BLANK_LINE, start)
        if header_end < 0 or not content.startswith(VERSION_PREFIX, start):
            return []
        fields = _parse_fields(content[start:header_end])
        if "warc-type" not in fields or not re.fullmatch(
            "[0-9]{1,18}", fields.get("content-length", "")
        ):
            return []
        block_start = header_end + len(BLANK_LINE)
        block_end = block_start + int(fields["content-length"])
        if not content.startswith(BLANK_LINE, block_end):
            return []
        records.append(WarcRecord(fields, content[block_start:block_end]))
        start = block_end + len(BLANK_LINE)
    return records


def payload_digest(payload: bytes) -> str:
    """Return the payload's SHA-1 in uppercase base32, the conventional WARC digest format."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _parse_fields(header: bytes) -> dict[str, str]:
    unfolded = re.sub(r"\r?\n[ \t]+", " ", header.decode(errors="replace"))
    parts = (line.partition(":") for line in unfolded.split("\n")[1:])
    return {
        name.strip().lower(): value.strip() for name, colon, value in parts if colon
    }
