"""A versioned, merge-on-read Parquet table that supports upserts by key without rewriting other rows.

Each version adds one folder (a part) with the new rows and the keys they replace, and becomes visible once its
journal entry is committed. A failure before the commit leaves the previous version intact. Writing an existing
version is a no-op, so replaying a micro-batch or merge is idempotent. Concurrent writers are not supported.
Parts are sorted by key, so a lookup of a few keys skips most of each file.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillwise.columns import WEIGHT_COLUMN
from tillwise.functions.sqltext import identifier
from tillwise.operators.joins import lookup_join, filter_by_keys
from tillwise.sources.storage import JsonStore, Journal, truncate_lineage
from tillwise.sources.tables import create_local_dataframe

# Above this many parts, the recent ones are compacted to keep reads cheap.
MAX_PARTS = 12


class VersionedTable:
    """A table with consecutive versions numbered from 0; version -1 is the empty table. Keys must not be null.

    Write to a table with either ``append`` or ``replace``, never both.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, key: Sequence[str]):
        self.key = list(key)
        self._spark = spark
        self._path = path
        self._schema = schema
        self._columns = [identifier(name) for name in StructType.fromDDL(schema).names]
        self._journal = Journal(spark, f"{path}/_versions")

    @property
    def version(self) -> int:
        """The latest committed version."""
        return self._journal.length() - 1

    def has(self, version: int) -> bool:
        """Return whether this version has been committed."""
        return self._journal.has(version)

    def read(
        self, version: int | None = None, keys: DataFrame | None = None
    ) -> DataFrame:
        """Read the table as of a version, by default the latest.

        ``keys`` holds distinct values of the key, or of a key prefix, to filter on before any other processing.
        """
        parts = self._parts(self.version if version is None else version)
        if not parts:
            return create_local_dataframe(self._spark, [], self._schema)
        return self._rows(self._surviving(parts, keys))

    def added(self, version: int) -> DataFrame:
        """Return the rows written by a version."""
        return self._rows(self._scan([self._entry(version)["change"]]))

    def withdrawn(self, version: int) -> DataFrame:
        """Return the rows replaced or deleted by a version."""
        keys = self._scan([self._entry(version)["change"]]).select(*self.key).distinct()
        # A read by key evaluates ``keys`` three times, so materialise it unless the table is empty.
        return self.read(version - 1, truncate_lineage(keys) if version > 0 else keys)

    def changes(self, version: int) -> DataFrame:
        """Return a version's changelog: added rows with ``n_rows`` 1, and replaced or deleted rows with -1."""
        retractions = self.withdrawn(version).withColumn(WEIGHT_COLUMN, F.lit(-1))
        return (
            self.added(version)
            .withColumn(WEIGHT_COLUMN, F.lit(1))
            .unionByName(retractions)
        )

    def expired_folders(self, keep_versions: int = 2) -> list[str]:
        """List folders that no retained version references. A retention job may delete them while no writer is active."""
        entries = map(
            self._entry,
            range(max(self.version + 1 - keep_versions, 0), self.version + 1),
        )
        referenced = {
            part["name"]
            for entry in entries
            for part in (entry["change"], *entry["parts"])
        }
        names = JsonStore(self._spark, self._path).names()
        return [
            f"{self._path}/{name}"
            for name in sorted(names)
            if name.startswith("rows-") and name not in referenced
        ]

    def append(self, version: int, df: DataFrame) -> None:
        """Commit a version that appends rows."""
        self._commit(version, self._marked(df), replaces=False)

    def replace(
        self, version: int, df: DataFrame, keys: DataFrame | None = None
    ) -> None:
        """Commit a version that replaces all rows for the keys in ``df`` and deletes any ``keys`` absent from it."""
        records = self._marked(df)
        if keys is not None and version > 0:
            tombstones = keys.selectExpr(*self.key, "true AS _key_only")
            records = records.unionByName(tombstones, allowMissingColumns=True)
        self._commit(version, records, replaces=version > 0)

    def _marked(self, df: DataFrame) -> DataFrame:
        return df.selectExpr(*self._columns, "false AS _key_only")

    def _commit(self, version: int, records: DataFrame, replaces: bool) -> None:
        if self.has(version):
            return
        previous_parts = self._parts(version - 1)
        new_part = self._write(
            records.withColumn("_version", F.lit(version).cast("bigint")), replaces
        )
        parts = [*previous_parts, new_part]
        if len(parts) > MAX_PARTS:
            parts = self._merge_recent(parts)
        self._journal.put(version, {"change": new_part, "parts": parts})

    def _entry(self, version: int) -> dict:
        entry = self._journal.get(version)
        if entry is None:
            raise ValueError(f"{self._path} has no version {version}")
        return entry

    def _parts(self, version: int) -> list[dict]:
        return self._entry(version)["parts"] if version >= 0 else []

    def _write(self, records: DataFrame, replaces: bool) -> dict:
        name = f"rows-{uuid.uuid4().hex}"
        records.sort(*self.key).write.parquet(f"{self._path}/{name}")
        return {
            "name": name,
            "replaces": replaces,
            "bytes": JsonStore(self._spark, f"{self._path}/{name}").size(),
        }

    def _scan(self, parts: list[dict]) -> DataFrame:
        reader = self._spark.read.schema(
            f"{self._schema}, _key_only boolean, _version bigint"
        )
        return reader.parquet(*(f"{self._path}/{part['name']}" for part in parts))

    def _rows(self, records: DataFrame) -> DataFrame:
        return records.filter("NOT _key_only").selectExpr(*self._columns)

    def _surviving(self, parts: list[dict], keys: DataFrame | None = None) -> DataFrame:
        """Return the rows and tombstones in ``parts`` that are not superseded by a later part in the list."""
        upsert_parts = [part for part in parts[1:] if part["replaces"]]
        records = (
            self._scan(parts)
            if keys is None
            else filter_by_keys(self._scan(parts), keys)
        )
        if not upsert_parts:
            return records
        if keys is None:
            updates = self._scan(upsert_parts)
        else:
            updates = records = truncate_lineage(records)
        latest_versions = updates.groupBy(self.key).agg(
            F.max("_version").alias("_newest")
        )
        joined = lookup_join(records, latest_versions, self.key, "left")
        return joined.filter("_newest IS NULL OR _version >= _newest").drop("_newest")

    def _merge_recent(self, parts: list[dict]) -> list[dict]:
        """Compact the most recent parts, skipping the oldest ones that are larger than all later parts combined."""
        sizes = [part["bytes"] for part in parts]
        merge_start = next(
            (i for i in range(len(parts) - 2) if sizes[i] <= sum(sizes[i + 1 :])),
            len(parts) - 2,
        )
        replaces = merge_start > 0 and any(
            part["replaces"] for part in parts[merge_start:]
        )
        merged = self._surviving(parts[merge_start:])
        return [
            *parts[:merge_start],
            self._write(
                merged if replaces else merged.filter("NOT _key_only"), replaces
            ),
        ]
