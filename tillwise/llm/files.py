"""Binary file I/O on shared storage from within tasks, using Arrow file systems."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem


def open_file(location: str) -> pa.NativeFile:
    """Open an absolute path or a URI for random access."""
    fs, path = _resolve_filesystem(location)
    return fs.open_input_file(path)


@contextmanager
def new_file(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically, so that task failures, retries and speculative execution are safe.

    Data goes to a dot-prefixed temporary file, which Spark's file listings ignore, and is renamed on success.
    """
    fs, path = _resolve_filesystem(folder)
    fs.create_dir(path)
    temp_path = f"{path}/.draft-{uuid.uuid4().hex}"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    fs.move(temp_path, f"{path}/{name}")


def _resolve_filesystem(location: str) -> tuple[FileSystem, str]:
    local_match = re.fullmatch(r"(?:file:(?://)?)?(/.*)", location, re.DOTALL)
    if local_match:
        return LocalFileSystem(), local_match[1]
    return FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", location), safe=":/@"))
