"""Exact global ranking without moving all rows to a single partition."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from tillwise.sources.storage import truncate_lineage
from tillwise.sources.tables import create_local_dataframe

# Ranks up to this limit use Spark's top-k; larger ranks use a distributed sort.
TOP_K_LIMIT = 100_000


def with_rows_before(
    df: DataFrame, order: Sequence[str], name: str, weight: str | None = None
) -> DataFrame:
    """Add column ``name`` with the count, or total ``weight``, of preceding rows. ``order`` must be a unique sort key.

    Rows are range-partitioned and counted within each partition; only one total per partition is collected.
    Range boundaries are sampled, so the partitioned data is checkpointed first to keep them stable.
    """
    row_weight = F.col(weight) if weight else F.lit(1)
    partitioned_df = truncate_lineage(
        df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id())
    )
    totals = sorted(partitioned_df.groupBy("_range").agg(F.sum(row_weight)).collect())
    offsets = zip(
        (partition_id for partition_id, _ in totals),
        accumulate((total for _, total in totals), initial=0),
    )
    offsets_df = create_local_dataframe(
        df.sparkSession, offsets, "_range int, _offset bigint"
    )
    window = (
        Window.partitionBy("_range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    preceding_total = F.col("_offset") + F.sum(row_weight).over(window) - row_weight
    return partitioned_df.join(F.broadcast(offsets_df), "_range").select(
        *df.columns, preceding_total.alias(name)
    )


def order_statistic(
    df: DataFrame, order: Sequence[str], bucket: Column, place: Callable[[int], int]
) -> Row | None:
    """Return the ``order`` values at 1-based rank ``place(n)`` among n rows, or None if the rank is out of range.

    ``bucket`` is a low-cardinality expression that preserves the sort order, such as the date of a timestamp.
    One pass counts the rows per bucket, and only the bucket containing the target rank is sorted.
    """
    bucketed_df = df.select(*order, bucket.alias("_bucket"))
    histogram = sorted(bucketed_df.groupBy("_bucket").count().collect())
    remaining = place(sum(count for _, count in histogram))
    for value, count in histogram:
        if 1 <= remaining <= count:
            return _row_at(
                bucketed_df.filter(F.col("_bucket") == value).select(*order), remaining
            )
        remaining -= count
    return None


def _row_at(df: DataFrame, place: int) -> Row:
    order = df.columns
    if place <= TOP_K_LIMIT:
        return df.orderBy(*order).limit(place).offset(place - 1).collect()[0]
    ranked_df = with_rows_before(
        df.groupBy(*order).count(), order, "_before", weight="count"
    )
    return (
        ranked_df.filter(f"_before < {place} AND _before + count >= {place}")
        .select(*order)
        .collect()[0]
    )
