"""Distributed input for iterative model fitting: distinct feature vectors weighted by row count.

Baskets, hours and stores are highly repetitive, so one ``groupBy`` reduces the data by orders of magnitude
without loss: a weighted fit on the distinct vectors equals the fit on all rows. With few duplicates the
table stays large, but it is still processed one partition at a time.
"""

from __future__ import annotations

import io
import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property, reduce
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructType

import tillwise
from tillwise.columns import WEIGHT_COLUMN
from tillwise.functions.hashing import GOLDEN_GAMMA, mix64
from tillwise.functions.sqltext import identifier
from tillwise.sources.storage import Journal, cached, truncate_lineage

# Pickle this package's functions by value so that executors don't need it installed.
cloudpickle.register_pickle_by_value(tillwise)

GROUP = "_group"
SLOT = "_slot"
_FEATURE = "_feature"

# A pass uses all cores as long as the number of points per task stays within these bounds.
MIN_POINTS_PER_TASK = 10_000
MAX_POINTS_PER_TASK = 2_000_000
# Maximum number of partial summaries merged at each node of the tree aggregation.
FAN_IN = 16

_PAYLOAD_SCHEMA = StructType().add("cell", BinaryType())

Merge = Callable[[np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class Block:
    """One Arrow batch of points as NumPy arrays; ``values`` has a row per feature and a column per point."""

    values: np.ndarray
    weights: np.ndarray
    groups: np.ndarray | None = None
    slots: np.ndarray | None = None

    @classmethod
    def from_arrow(cls, batch: pa.RecordBatch | pa.Table) -> Block:
        """Build a block from an Arrow batch with the schema produced by ``select_block_columns``."""
        names = batch.column_names
        values = np.array(
            [np.asarray(batch[name]) for name in names if name.startswith(_FEATURE)],
            dtype=float,
        )
        optional_arrays = (
            np.asarray(batch[name]) if name in names else None for name in (GROUP, SLOT)
        )
        return cls(
            values, np.asarray(batch[WEIGHT_COLUMN], dtype=float), *optional_arrays
        )

    def of_group(self, group: int | None) -> Block:
        """Return the points in ``group``, or all points if it is None."""
        if group is None:
            return self
        mask = self.groups == group
        slots = None if self.slots is None else self.slots[mask]
        return Block(
            self.values.compress(mask, axis=1), self.weights[mask], None, slots
        )

    def summarise(
        self, summary_fn: Callable[[Block], np.ndarray], merge_fn: Merge = np.add
    ) -> np.ndarray:
        """Apply ``summary_fn`` to this block. ``merge_fn`` is unused and exists to match ``Points.summarise``."""
        return summary_fn(self)

    @cached_property
    def coordinates(self) -> np.ndarray:
        """The feature values, with the one-hot index appended as the last row if present."""
        return (
            self.values if self.slots is None else np.vstack([self.values, self.slots])
        )

    @cached_property
    def identities(self) -> np.ndarray:
        """A hash of each point and its group."""
        hashes = (
            np.zeros(len(self.weights), np.uint64)
            if self.groups is None
            else self.groups.astype(np.uint64)
        )
        for row in self.coordinates:
            hashes = mix64((hashes + GOLDEN_GAMMA) ^ row.view(np.uint64))
        return hashes

    @cached_property
    def weighted_values(self) -> np.ndarray:
        """Each point multiplied by its weight."""
        return self.values * self.weights

    @cached_property
    def centred(self) -> tuple[np.ndarray, np.ndarray]:
        """The points' common offset from zero and the values minus that offset, for numerically stable dot products."""
        origin = np.clip(0, self.values.min(axis=1), self.values.max(axis=1))
        return origin, self.values - origin[:, None]

    @cached_property
    def squared_norms(self) -> np.ndarray:
        """The squared norm of each centred point, excluding one-hot features."""
        return np.square(self.centred[1]).sum(axis=0)


@dataclass(frozen=True)
class Points:
    """A checkpointed table of ``features`` and ``n_rows``, created by ``weighted_points``.

    An optional ``_group`` ID lets models for different subsets be fitted in the same passes. An optional ``_slot``
    holds the active index among ``n_slots`` additional one-hot features, which are never materialised.
    ``blocks`` stores the same points as one serialised Arrow batch per row, avoiding per-value conversion on each pass.
    """

    table: DataFrame
    blocks: DataFrame
    features: tuple[str, ...]
    group_rows: dict[int | None, int]
    n_slots: int
    partitions: int
    fingerprint: int

    @property
    def n_rows(self) -> int:
        """The number of input rows that the points represent."""
        return sum(self.group_rows.values())

    @property
    def width(self) -> int:
        """The number of dimensions, including one-hot features."""
        return len(self.features) + self.n_slots

    def has_rows(self, group: int | None = None) -> bool:
        """Return whether ``group`` has any points. If it is None, check the whole table."""
        return self.n_rows > 0 if group is None else group in self.group_rows

    def of_group(self, group: int | None) -> DataFrame:
        """Return the rows in ``group``, or all rows if it is None."""
        return self.table if group is None else self.table.filter(F.col(GROUP) == group)

    def summarise(
        self, summary_fn: Callable[[Block], np.ndarray], merge_fn: Merge = np.add
    ) -> np.ndarray:
        """Summarise every block on the executors in one pass, then tree-reduce the model-sized results."""
        if not self.n_rows:
            raise ValueError("there are no rows to work on")

        def summarise_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            blocks = (
                Block.from_arrow(pa.ipc.open_stream(payload).read_all())
                for payload in _iter_payloads(batches)
            )
            return _merge_summaries(map(summary_fn, blocks), merge_fn)

        def merge_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return _merge_summaries(
                map(_deserialise_array, _iter_payloads(batches)), merge_fn
            )

        partials_df, num_partitions = (
            self.blocks.mapInArrow(summarise_partition, _PAYLOAD_SCHEMA),
            self.partitions,
        )
        while num_partitions > FAN_IN:
            num_partitions = math.ceil(num_partitions / FAN_IN)
            partials_df = partials_df.repartition(num_partitions).mapInArrow(
                merge_partition, _PAYLOAD_SCHEMA
            )
        return reduce(
            merge_fn, (_deserialise_array(row.cell) for row in partials_df.collect())
        )

    def progress(self, folder: str, job: Any) -> Journal:
        """Return a fit's progress journal, keyed by these points and the initialisation and settings in ``job``."""
        return Journal.of_job(
            self.table.sparkSession,
            folder,
            [self.fingerprint, self.n_rows, self.features, job],
        )


def select_block_columns(
    table: DataFrame, features: Sequence[str], *keep: str
) -> DataFrame:
    """Select the ``keep`` columns and those needed to build a ``Block``.

    Features are aliased by position because Arrow functions misparse dots in column names.
    """
    feature_exprs = (
        f"{identifier(name)} AS {_FEATURE}{i}" for i, name in enumerate(features)
    )
    extra_cols = (
        name for name in (WEIGHT_COLUMN, GROUP, SLOT) if name in table.columns
    )
    return table.selectExpr(*map(identifier, keep), *feature_exprs, *extra_cols)


@contextmanager
def weighted_points(
    rows: DataFrame,
    features: Sequence[str],
    *,
    weight: str | None = None,
    group: Column | None = None,
    slot: Column | None = None,
    n_slots: int = 0,
) -> Iterator[Points]:
    """Aggregate rows into weighted points and cache them for repeated passes.

    The cache is backed by a reliable checkpoint, so losing an executor only re-reads its partitions from
    the checkpoint and never rescans the input. Null or non-finite features raise ``ValueError``.
    """
    feature_cols = [identifier(name) for name in features]
    extra_cols = [
        column.cast("int").alias(name)
        for name, column in ((GROUP, group), (SLOT, slot))
        if column is not None
    ]
    row_count = F.sum(weight) if weight else F.count("*")
    table = truncate_lineage(
        rows.groupBy(*feature_cols, *extra_cols).agg(row_count.alias(WEIGHT_COLUMN))
    )

    group_totals = _collect_group_totals(table, feature_cols)
    if any(row.n_unusable for row in group_totals):
        raise ValueError(
            f"the features {', '.join(features)} must be finite and not null"
        )

    num_partitions = _estimate_num_partitions(
        sum(row.n_points for row in group_totals),
        rows.sparkSession.sparkContext.defaultParallelism,
    )
    current_partitions = max((row.partitions for row in group_totals), default=1)
    partitioned_df = (
        table.repartition(num_partitions)
        if num_partitions > current_partitions
        else table.coalesce(num_partitions)
    )
    sorted_df = (
        partitioned_df if group is None else partitioned_df.sortWithinPartitions(GROUP)
    )
    with cached(
        select_block_columns(sorted_df, features).mapInArrow(
            _serialise_batches, _PAYLOAD_SCHEMA
        )
    ) as blocks:
        yield Points(
            table=table,
            blocks=blocks,
            features=tuple(features),
            group_rows={row.number: row.n_rows for row in group_totals},
            n_slots=n_slots,
            partitions=num_partitions,
            fingerprint=sum(row.fingerprint for row in group_totals),
        )


def _estimate_num_partitions(n_points: int, cores: int) -> int:
    return max(
        1,
        min(cores, math.ceil(n_points / MIN_POINTS_PER_TASK)),
        math.ceil(n_points / MAX_POINTS_PER_TASK),
    )


def _collect_group_totals(table: DataFrame, features: list[str]) -> list[Row]:
    """Collect one row of totals per group to the driver."""
    is_finite = " AND ".join(
        f"abs(double({name})) < double('Infinity')" for name in features
    )
    agg_exprs = (
        "count(*) AS n_points",
        f"sum({WEIGHT_COLUMN}) AS n_rows",
        f"count_if(({is_finite}) IS NOT TRUE) AS n_unusable",
        "max(_partition) + 1 AS partitions",
        f"bit_xor(xxhash64({', '.join(map(identifier, table.columns))})) AS fingerprint",
    )
    group_id = F.expr(f"{GROUP if GROUP in table.columns else 'int(NULL)'} AS number")
    return (
        table.withColumn("_partition", F.spark_partition_id())
        .groupBy(group_id)
        .agg(*map(F.expr, agg_exprs))
        .collect()
    )


def _serialise_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        buffer = io.BytesIO()
        with pa.ipc.new_stream(buffer, batch.schema) as stream:
            stream.write_batch(batch)
        yield _to_payload_batch(buffer)


def _merge_summaries(
    summaries: Iterator[np.ndarray], merge_fn: Merge
) -> Iterator[pa.RecordBatch]:
    first = next(summaries, None)
    if first is not None:
        buffer = io.BytesIO()
        np.save(buffer, reduce(merge_fn, summaries, first))
        yield _to_payload_batch(buffer)


def _to_payload_batch(buffer: io.BytesIO) -> pa.RecordBatch:
    return pa.record_batch({"cell": pa.array([buffer.getvalue()], pa.binary())})


def _iter_payloads(batches: Iterable[pa.RecordBatch]) -> Iterator[bytes]:
    return (payload.as_py() for batch in batches for payload in batch["cell"])


def _deserialise_array(packed: bytes) -> np.ndarray:
    return np.load(io.BytesIO(packed))
