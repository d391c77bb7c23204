"""Fit a two-component Gaussian mixture per group, such as per kitchen timer."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.columns import WEIGHT_COLUMN
from tillwise.functions.density import PARAMETER_COLUMNS, finite_or_null
from tillwise.operators.groups import fit_groups
from tillwise.operators.points import GROUP, Points
from tillwise.operators.two_gaussians.fit import (
    OUTCOME_SCHEMA,
    Limits,
    fit_packed,
    fit_points,
)
from tillwise.operators.two_gaussians.model import (
    DEFAULT_START,
    Parameters,
    filter_valid_starts,
    with_default_start,
)
from tillwise.sources.tables import arrow_schema, fields, create_local_dataframe

# Small groups are fitted together in slices of about this many values to bound memory usage.
VALUES_PER_SLICE = 50_000


def fit_per_group(
    df: DataFrame,
    key: str,
    column: str,
    *,
    weight: str | None = None,
    starts: DataFrame | None = None,
    default: Parameters = DEFAULT_START,
    limits: Limits = Limits(),
) -> DataFrame:
    """Fit each key's finite values, initialising from its row in ``starts`` if valid, otherwise from ``default``.

    Returns one row per key that has finite values, with ``own_start`` and the columns of ``OUTCOME_SCHEMA``.
    Each fit stops independently, and a collapsed fit doesn't fail the job.
    """
    weight_col = F.col(weight) if weight else F.lit(1)
    values = df.select(
        key, finite_or_null(column).alias("x"), weight_col.alias(WEIGHT_COLUMN)
    ).filter("x IS NOT NULL")
    schema = f"{fields([key], df.schema[key].dataType.simpleString())}, own_start boolean, {OUTCOME_SCHEMA}"
    batch_schema = arrow_schema(schema)

    def with_initial_parameters(keyed_df: DataFrame) -> DataFrame:
        if starts is None:
            return keyed_df.withColumns(
                {"own_start": F.lit(False), **default.checked().columns()}
            )
        return with_default_start(
            keyed_df.join(filter_valid_starts(starts, key), key, "left"), default
        )

    def fit_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chain.from_iterable(map(_iter_slices, batches)):
            x, weights = (
                np.asarray(field, dtype=float)
                for field in batch["values"].flatten().flatten()
            )
            initial_parameters = np.column_stack(
                [batch[name] for name in PARAMETER_COLUMNS]
            )
            results = fit_packed(
                x,
                weights,
                np.asarray(batch["values"].value_lengths()),
                initial_parameters,
                limits,
            )
            yield pa.record_batch(
                [batch[key], batch["own_start"], *results.columns()],
                schema=batch_schema,
            )

    def fit_small_groups(small_groups_df: DataFrame) -> DataFrame:
        packed = small_groups_df.groupBy(key).agg(
            F.collect_list(F.struct("x", WEIGHT_COLUMN)).alias("values")
        )
        return with_initial_parameters(packed).mapInArrow(fit_batches, schema)

    def fit_large_groups(points: Points, group_ids_df: DataFrame) -> DataFrame:
        group_rows = with_initial_parameters(group_ids_df).collect()
        initial_parameters = [
            Parameters(*(row[name] for name in PARAMETER_COLUMNS)) for row in group_rows
        ]
        results = fit_points(
            points, initial_parameters, [row[GROUP] for row in group_rows], limits
        )
        result_rows = (
            (row[key], row.own_start, *result)
            for row, *result in zip(group_rows, *results.columns())
        )
        return create_local_dataframe(df.sparkSession, result_rows, schema)

    return fit_groups(values, key, ["x"], fit_small_groups, fit_large_groups)


def _iter_slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    slice_ids = np.cumsum(batch["values"].value_lengths()) // VALUES_PER_SLICE
    offsets = np.flatnonzero(np.diff(slice_ids, prepend=-1))
    return (batch[start:end] for start, end in pairwise([*offsets, len(batch)]))
