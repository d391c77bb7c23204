"""Fit a separate k-means model for each group or time period."""

from __future__ import annotations

import datetime
from collections.abc import Iterator, Sequence
from dataclasses import astuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.columns import WEIGHT_COLUMN
from tillwise.functions.sqltext import identifier
from tillwise.operators import groups
from tillwise.operators.kmeans.fit import KMeansFit, StoppingCriteria, refine
from tillwise.operators.kmeans.model import KMeansModel
from tillwise.operators.points import Block, Points, select_block_columns
from tillwise.operators.profiles import count_rows
from tillwise.sources.storage import JsonStore, Journal, cached, truncate_lineage
from tillwise.sources.tables import (
    arrow_schema,
    to_arrow_table,
    fields,
    create_local_dataframe,
)


def segment_schema(features: Sequence[str]) -> str:
    """Return the DDL schema for the output of ``segment_rows``."""
    return f"segment bigint, {fields(features, 'double')}, n_rows bigint, sse double, rounds int"


def segment_rows(segments: Sequence[int], fit: KMeansFit) -> Iterator[tuple]:
    """Yield each segment of a finished fit with its centroid, row count, squared error and iteration count."""
    for segment, centre, size, error in zip(
        segments, fit.centres, fit.sizes, fit.errors
    ):
        yield segment, *centre, size, error, fit.rounds


def refine_per_group(
    df: DataFrame,
    key: str,
    start: KMeansModel,
    stopping: StoppingCriteria = StoppingCriteria(),
) -> DataFrame:
    """Fit each group from the same initial model and return one row per group and segment.

    Each group's convergence threshold is based on its own feature variances.
    """
    points = truncate_lineage(count_rows(df, key, *map(identifier, start.features)))
    return _refine_groups(points, key, start, stopping)


def refine_period_by_period(
    df: DataFrame,
    period_col: str,
    start: KMeansModel,
    model_dir: str,
    stopping: StoppingCriteria = StoppingCriteria(),
) -> DataFrame:
    """Fit each date in ``period_col``, warm-starting from the previous period, and measure each centroid's ``drift``.

    Models are stored in ``model_dir``, keyed by period and a hash of the initial model and input rows. Later runs
    reuse a model only if both are unchanged, so fitting resumes at the first changed period. ``current.json``
    holds the models of the last completed run.
    """
    spark, history = df.sparkSession, []
    weighted_df = truncate_lineage(
        count_rows(df, period_col, *map(identifier, start.features))
    )
    period_aggs = (
        F.count("*"),
        F.sum(WEIGHT_COLUMN),
        F.bit_xor(F.xxhash64(*map(identifier, weighted_df.columns))),
    )
    # Sort before caching so that filtering on one period can skip the cached batches of other periods.
    with cached(weighted_df.sortWithinPartitions(period_col)) as points:
        for day, n_points, *fingerprint in sorted(
            points.groupBy(period_col).agg(*period_aggs).collect()
        ):
            model = (
                KMeansModel.from_document(history[-1]["model"]) if history else start
            )
            journal = Journal.of_job(
                spark,
                f"{model_dir}/{day}",
                [model.to_document(), fingerprint, astuple(stopping)],
            )
            if not journal.has(0):
                fit_fn = (
                    _refine_small_groups
                    if n_points <= groups.MAX_ROWS_IN_TASK
                    else _refine_groups
                )
                fitted_df = fit_fn(
                    points.filter(F.col(period_col) == F.lit(str(day)).cast("date")),
                    period_col,
                    model,
                    stopping,
                )
                journal.put(0, _build_version_record(day, model, fitted_df))
            history.append(journal.get(0))
    JsonStore(spark, model_dir).write("current.json", history)

    centre_fields = fields(start.features, "double")
    schema = f"{period_col} date, segment bigint, {centre_fields}, n_rows bigint, drift double, rounds int"
    return create_local_dataframe(
        spark, (row for version in history for row in _version_rows(version)), schema
    )


def _refine_groups(
    points: DataFrame, key: str, start: KMeansModel, stopping: StoppingCriteria
) -> DataFrame:
    def fit_small(small_groups_df: DataFrame) -> DataFrame:
        # Work scales with the number of groups, so set the partition count to stop AQE coalescing small partitions.
        n_partitions = int(
            small_groups_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        return _refine_small_groups(
            small_groups_df.repartition(n_partitions, key), key, start, stopping
        )

    def fit_large(batch: Points, group_ids_df: DataFrame) -> DataFrame:
        fits = {
            key_value: KMeansFit(start.centres, group_id)
            for key_value, group_id in group_ids_df.collect()
        }
        refine(batch, list(fits.values()), stopping)
        rows = (
            (key_value, *row)
            for key_value, fit in fits.items()
            for row in segment_rows(start.segments, fit)
        )
        return create_local_dataframe(
            points.sparkSession, rows, _schema(points, key, start)
        )

    return groups.fit_groups(points, key, start.features, fit_small, fit_large)


def _refine_small_groups(
    points: DataFrame, key: str, start: KMeansModel, stopping: StoppingCriteria
) -> DataFrame:
    schema = _schema(points, key, start)
    pa_schema = arrow_schema(schema)

    def fit_group(group: pa.Table) -> pa.Table:
        (fit,) = refine(Block.from_arrow(group), [KMeansFit(start.centres)], stopping)
        return to_arrow_table(
            (
                (group[key][0].as_py(), *row)
                for row in segment_rows(start.segments, fit)
            ),
            pa_schema,
        )

    return (
        select_block_columns(points, start.features, key)
        .groupBy(key)
        .applyInArrow(fit_group, schema)
    )


def _schema(points: DataFrame, key: str, start: KMeansModel) -> str:
    return f"{fields([key], points.schema[key].dataType.simpleString())}, {segment_schema(start.features)}"


def _build_version_record(
    day: datetime.date, start: KMeansModel, fitted_df: DataFrame
) -> dict:
    segments = sorted(fitted_df.collect(), key=lambda row: row.segment)
    model = start.moved_to([[row[name] for name in start.features] for row in segments])
    return {
        "period": day.isoformat(),
        "model": model.to_document(),
        "sizes": [row.n_rows for row in segments],
        "drifts": np.linalg.norm(model.centres - start.centres, axis=1).tolist(),
        "rounds": segments[0].rounds,
    }


def _version_rows(version: dict) -> Iterator[tuple]:
    day = datetime.date.fromisoformat(version["period"])
    model = version["model"]
    for segment, centre, size, drift in zip(
        model["segments"], model["centres"], version["sizes"], version["drifts"]
    ):
        yield day, segment, *centre, size, drift, version["rounds"]
