"""Shared storage utilities: working directories, reliable checkpoints and small JSON documents.

All I/O uses the Hadoop FileSystem API, so paths may be on HDFS or an object store.
"""

from __future__ import annotations

import atexit
import hashlib
import json
import shutil
import tempfile
import uuid
from bisect import bisect_left
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark import StorageLevel
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all executors reach: ``spark.checkpoint.dir``.

    Only a local session may leave that unset, and then gets a temporary folder that lasts as long as the process.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    if not shared_dir:
        if sc.master.split("[")[0] != "local":
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="tillwise-")
        atexit.register(shutil.rmtree, shared_dir, ignore_errors=True)
    # Spark only reads this setting at startup, so a value set later must be applied explicitly.
    fs, path = _resolve_hadoop_path(spark, shared_dir)
    if not f"{checkpoint_dir}/".startswith(
        f"{fs.makeQualified(path).toString().rstrip('/')}/"
    ):
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def resolve_output_folder(spark: SparkSession, out_dir: str | None) -> str:
    """Return ``out_dir`` if given, otherwise a unique path under the shared directory."""
    return out_dir or f"{get_shared_folder(spark)}/tillwise-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a unique temporary path under the shared directory and delete it when the ``with`` block exits."""
    scratch_dir = f"{get_shared_folder(spark)}/tillwise-scratch-{uuid.uuid4().hex}"
    try:
        yield scratch_dir
    finally:
        fs, path = _resolve_hadoop_path(spark, scratch_dir)
        fs.delete(path, True)


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether the path exists and is a file."""
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.exists(path) and fs.getFileStatus(path).isFile()


def safe_overwrite_writer(
    rows: DataFrame, path: str, *partition_cols: str
) -> DataFrameWriter:
    """Return an overwrite-mode writer, or raise if ``path`` contains anything other than previous Spark output."""
    output_prefixes = ("part-", "_", ".", *(f"{column}=" for column in partition_cols))
    unexpected_entries = [
        name
        for name in JsonStore(rows.sparkSession, path).names()
        if not name.startswith(output_prefixes)
    ]
    if unexpected_entries:
        raise FileExistsError(
            f"{path} holds {unexpected_entries[0]}, so it is not an earlier output that may be replaced"
        )
    writer = rows.write.mode("overwrite")
    return writer.partitionBy(*partition_cols) if partition_cols else writer


def hash_values(values: Any) -> str:
    """Return a short hash of JSON-serialisable values, used as a storage key for results derived from them."""
    return hashlib.sha256(json.dumps(values).encode()).hexdigest()[:16]


def fingerprint_input_files(rows: DataFrame) -> str:
    """Return a fingerprint that changes when an input file is added, removed or rewritten. Reads only file metadata."""
    input_files = rows.inputFiles()
    if not input_files:
        return hash_values([])
    files_df = rows.sparkSession.read.format("binaryFile").load(input_files)
    return hash_values(
        files_df.selectExpr(
            "count(*)", "bit_xor(xxhash64(path, length, modificationTime))"
        ).first()
    )


def truncate_lineage(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to the shared directory so that it survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist the DataFrame for the duration of a ``with`` block."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@contextmanager
def kept_on_disk(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``cached``, but for data of any size: blocks are stored compressed on executor disks, like shuffle files."""
    try:
        yield rows.persist(StorageLevel.DISK_ONLY)
    finally:
        rows.unpersist()


class JsonStore:
    """A directory of JSON documents, such as saved models."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_type = _path_type(spark)
        self._files, self._path = _resolve_hadoop_path(spark, path)

    def names(self) -> list[str]:
        """Return the entry names, or an empty list if the directory doesn't exist."""
        if not self._files.exists(self._path):
            return []
        return [
            status.getPath().getName() for status in self._files.listStatus(self._path)
        ]

    def size(self) -> int:
        """Return the total size in bytes of all files under the directory."""
        return self._files.getContentSummary(self._path).getLength()

    def has(self, name: str) -> bool:
        """Return whether an entry with this name exists."""
        return self._files.exists(self._path_type(self._path, name))

    def read(self, name: str) -> Any:
        """Load a document."""
        stream = self._files.open(self._path_type(self._path, name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write(self, name: str, document: Any) -> None:
        """Write a document, overwriting any existing one."""
        content = json.dumps(document).encode()
        stream = self._files.create(self._path_type(self._path, name), True)
        try:
            stream.write(content)
        finally:
            stream.close()

    def publish(self, name: str, document: Any) -> None:
        """Create a new document atomically by writing a temporary file and renaming it."""
        if self.has(name):
            raise FileExistsError(
                f"{self._path}/{name} exists; is another job writing to this folder?"
            )
        temp_name = f"_draft-{uuid.uuid4().hex}"
        self.write(temp_name, document)
        if not self._files.rename(
            self._path_type(self._path, temp_name), self._path_type(self._path, name)
        ):
            raise OSError(f"could not write {self._path}/{name}")


class Journal:
    """Append-only progress log for a resumable job, with documents indexed consecutively from 0."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = JsonStore(spark, path)

    @classmethod
    def of_job(cls, spark: SparkSession, base_dir: str, job_config: Any) -> Journal:
        """Return the journal keyed by a hash of the JSON-serialisable ``job_config``, so no other job resumes from it."""
        return cls(spark, f"{base_dir}/{hash_values(job_config)}")

    def length(self) -> int:
        """Count the documents by binary search, since a long-running stream writes too many to list."""
        upper_bound = 1
        while self.has(upper_bound - 1):
            upper_bound *= 2
        return bisect_left(
            range(upper_bound),
            True,
            lo=upper_bound // 2,
            key=lambda index: not self.has(index),
        )

    def has(self, index: int) -> bool:
        """Return whether a document exists at this index."""
        return self._folder.has(self._name(index))

    def get(self, index: int) -> Any:
        """Return the document at this index, or None if it doesn't exist."""
        return self._folder.read(self._name(index)) if self.has(index) else None

    def latest(self) -> Any:
        """Return the latest document, or None if the journal is empty."""
        return self.get(self.length() - 1)

    def put(self, index: int, document: Any) -> None:
        """Append a document atomically when the caller already knows the next index."""
        self._folder.publish(self._name(index), document)

    def add(self, document: Any) -> None:
        """Append a document atomically."""
        self.put(self.length(), document)

    @staticmethod
    def _name(index: int) -> str:
        return f"{index:06d}.json"


def _resolve_hadoop_path(spark: SparkSession, location: str) -> tuple[Any, Any]:
    """Return the Hadoop FileSystem and Path objects for a location."""
    path = _path_type(spark)(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def _path_type(spark: SparkSession) -> Any:
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")
