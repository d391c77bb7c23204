"""Per-group model fitting for many groups with heavily skewed sizes.

A group within the size limit is fitted entirely inside one task, which needs a single shuffle regardless
of the number of iterations. Larger groups stay distributed and are fitted with one pass per iteration.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.columns import WEIGHT_COLUMN
from tillwise.operators.joins import lookup_join
from tillwise.operators.points import GROUP, Points, weighted_points
from tillwise.sources.storage import truncate_lineage, scratch_folder
from tillwise.sources.tables import create_local_dataframe

MAX_ROWS_IN_TASK = 100_000
# Approximate number of large groups per batch; limits the model parameters sent with each pass.
GROUPS_PER_WAVE = 500


def fit_groups(
    df: DataFrame,
    key: str,
    features: Sequence[str],
    fit_small: Callable[[DataFrame], DataFrame],
    fit_large: Callable[[Points, DataFrame], DataFrame],
) -> DataFrame:
    """Fit each group of weighted rows according to its size and union the results. Null keys are dropped.

    ``fit_small`` receives the rows of all small groups. ``fit_large`` receives the points of a batch of large
    groups and a small lookup table from key to ``_group`` ID. The input is read more than once.
    """
    df = df.filter(F.col(key).isNotNull())
    large_keys_df = truncate_lineage(
        df.groupBy(key).count().filter(F.col("count") > MAX_ROWS_IN_TASK).select(key)
    )
    n_batches = math.ceil(large_keys_df.count() / GROUPS_PER_WAVE)
    if not n_batches:
        return fit_small(df)

    results = [fit_small(lookup_join(df, large_keys_df, [key], "anti"))]
    for keys_df, batch_df in _iter_group_batches(df, large_keys_df, key, n_batches):
        group_ids = (
            (row[key], group_id) for group_id, row in enumerate(keys_df.collect())
        )
        group_ids_df = create_local_dataframe(
            df.sparkSession, group_ids, f"{keys_df.schema.toDDL()}, {GROUP} int"
        )
        joined_df = batch_df.join(F.broadcast(group_ids_df), key)
        with weighted_points(
            joined_df, features, weight=WEIGHT_COLUMN, group=F.col(GROUP)
        ) as points:
            if points.n_rows:
                results.append(truncate_lineage(fit_large(points, group_ids_df)))
    return reduce(DataFrame.unionByName, results)


def _iter_group_batches(
    df: DataFrame, large_keys_df: DataFrame, key: str, n_batches: int
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield each batch's keys and a DataFrame containing at least the rows for those keys.

    Multiple batches are staged as partitioned Parquet so that each reads only its own partition.
    """
    if n_batches == 1:
        yield large_keys_df, df
        return
    batch_expr = F.pmod(F.xxhash64(key), F.lit(n_batches))
    batched_df = lookup_join(df, large_keys_df, [key], "semi").withColumn(
        "wave", batch_expr
    )
    with scratch_folder(df.sparkSession) as staging_dir:
        batched_df.hint("rebalance", "wave").write.partitionBy("wave").parquet(
            staging_dir
        )
        staged_df = df.sparkSession.read.schema(batched_df.schema).parquet(staging_dir)
        for batch_id in range(n_batches):
            yield large_keys_df.filter(batch_expr == batch_id), staged_df.filter(
                F.col("wave") == batch_id
            )
