"""Shuffle helpers that scale the partition count with the row count to bound per-task memory.

Spark partially aggregates a task's entire input before a shuffle. When keys are nearly unique, that saves
nothing and holds a whole file split in a hash table. Such data is repartitioned first and aggregated afterwards.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from tillwise.operators.joins import hot_key_predicate

ROWS_PER_TASK = 750_000
# A key is skewed if its row count exceeds this fraction of ROWS_PER_TASK.
SKEW_THRESHOLD = 0.25


def estimate_num_partitions(df: DataFrame) -> int:
    """Return the partition count for ``df``: one, or a multiple of the cluster's cores. Triggers a count."""
    min_partitions = math.ceil(df.count() / ROWS_PER_TASK)
    cores = df.sparkSession.sparkContext.defaultParallelism
    return cores * math.ceil(min_partitions / cores) if min_partitions > 1 else 1


def reduce_by_key(
    df: DataFrame, keys: Sequence[str], agg_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``agg_fn`` with bounded partition sizes. It must aggregate each key independently.

    Skewed keys are not repartitioned, so they still benefit from map-side aggregation. The input is counted and
    sampled first, so pass a materialised table.
    """
    num_partitions = estimate_num_partitions(df)
    if num_partitions == 1:
        return agg_fn(df)
    non_skewed_df, skewed_df = _split_skewed_keys(df, keys)
    return agg_fn(non_skewed_df.repartition(num_partitions, *keys)).union(
        agg_fn(skewed_df)
    )


def repartition_by_key(
    df: DataFrame, keys: Sequence[str], num_partitions: int, in_order: bool = False
) -> DataFrame:
    """Hash-partition by ``keys``, or range-partition if ``in_order``.

    If the data fits in one partition, the partition count is left to Spark.
    """
    repartition = df.repartitionByRange if in_order else df.repartition
    return (
        repartition(num_partitions, *keys) if num_partitions > 1 else repartition(*keys)
    )


def deduplicate_skewed_keys(
    df: DataFrame, keys: Sequence[str], num_partitions: int
) -> DataFrame:
    """Drop duplicate rows for skewed keys, which ``repartition_by_key`` would send to a single task.

    Use only when duplicates do not affect the result.
    """
    if num_partitions == 1:
        return df
    non_skewed_df, skewed_df = _split_skewed_keys(df, keys)
    return non_skewed_df.union(skewed_df.distinct())


def _split_skewed_keys(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    is_skewed = hot_key_predicate(df, keys, SKEW_THRESHOLD * ROWS_PER_TASK)
    return df.filter(~is_skewed), df.filter(is_skewed)
