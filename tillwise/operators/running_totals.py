"""Incrementally maintained aggregates that update only the groups that changed."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillwise.columns import WEIGHT_COLUMN
from tillwise.operators.profiles import with_dominance
from tillwise.operators.versioned_table import VersionedTable
from tillwise.sources.storage import cached

Transform = Callable[[DataFrame], DataFrame]


def update_totals(
    table: VersionedTable,
    version: int,
    updates_df: DataFrame,
    aggregations: Mapping[str, Callable[[str], Column]],
    finalise_fn: Transform = lambda df: df,
) -> None:
    """Merge ``updates_df`` into the previous totals and write the result as ``version``.

    ``aggregations`` maps each measure to its aggregate (sum, min or max); the other columns are the grouping keys.
    ``finalise_fn`` adds columns derived from all rows that share a table key.
    """
    group_cols = [name for name in updates_df.columns if name not in aggregations]

    def aggregate(df: DataFrame) -> DataFrame:
        return df.groupBy(group_cols).agg(
            *(agg_fn(name).alias(name) for name, agg_fn in aggregations.items())
        )

    with cached(aggregate(updates_df)) as changes_df:
        changed_keys_df = changes_df.select(*table.key).distinct()
        previous_df = table.read(version - 1, changed_keys_df).select(
            *changes_df.columns
        )
        table.replace(
            version, finalise_fn(aggregate(previous_df.unionByName(changes_df)))
        )


class SegmentCounts:
    """Persisted row counts and dominance flags per group and segment, updated incrementally from a versioned table."""

    def __init__(self, spark: SparkSession, path: str, group_schema: str):
        schema = f"{group_schema}, segment bigint, {WEIGHT_COLUMN} bigint, group_rows bigint, dominant boolean"
        self.table = VersionedTable(
            spark, path, schema, StructType.fromDDL(group_schema).names
        )

    def follow(self, source: VersionedTable, enrich_fn: Transform) -> None:
        """Apply each unprocessed version of ``source`` once, retracting its old rows and adding its new ones.

        ``enrich_fn`` adds the group and ``segment`` columns that the source lacks.
        """
        group_cols = self.table.key
        for version in range(self.table.version + 1, source.version + 1):
            changes_df = enrich_fn(source.changes(version)).select(
                *group_cols, "segment", WEIGHT_COLUMN
            )
            update_totals(
                self.table,
                version,
                changes_df,
                {WEIGHT_COLUMN: F.sum},
                lambda df: with_dominance(df, group_cols),
            )
