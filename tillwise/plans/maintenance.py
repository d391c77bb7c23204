"""Jobs for incrementally updating stored tables."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.operators.backfill import backfill, read_tagged_days
from tillwise.operators.corrections import CorrectedFeatures
from tillwise.operators.running_totals import SegmentCounts
from tillwise.plans.inputs import read_centres
from tillwise.sources.storage import hash_values, resolve_output_folder
from tillwise.sources.tables import read_table


def ticket_features_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert ``line_updates`` into the feature table, building it first if needed, and return the table.

    The latest update per ticket and item replaces all lines for that key and marks the ticket's rows ``updated``.
    Updates are idempotent and can be applied in any order or in batches. The table is rebuilt if ``ticket_lines``
    has changed.
    """
    return _merge_updates(
        spark, data_dir, resolve_output_folder(spark, out_dir)
    ).features.read()


def store_segments_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally refresh the stored row counts per location and segment from ``line_updates``.

    Returns the counts and dominant segments before any corrections and after all of them. Counts are specific to
    the source history and the centres, and are rebuilt when either changes.
    """
    output_folder = resolve_output_folder(spark, out_dir)
    model = read_centres(spark, data_dir)
    corrected = _merge_updates(spark, data_dir, output_folder)
    path = (
        f"{corrected.history_folder}/segment_counts-{hash_values(model.to_document())}"
    )
    counts = SegmentCounts(spark, path, "location string")
    counts.follow(corrected.features, model.assign)

    def read_snapshot(version: int | None, suffix: str) -> DataFrame:
        nonzero_df = counts.table.read(version).filter("n_rows > 0")
        return nonzero_df.selectExpr(
            "location",
            "segment",
            f"n_rows AS rows_{suffix}",
            f"dominant AS dominant_{suffix}",
        )

    comparison_df = (
        read_snapshot(0, "before")
        .join(read_snapshot(None, "after"), ["location", "segment"], "full")
        .fillna(0)
        .fillna(False)
    )
    return comparison_df.select(
        "location",
        "segment",
        "rows_before",
        "rows_after",
        "dominant_before",
        "dominant_after",
    )


def daily_tagging_backfill(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    first: datetime.date | None = None,
    last: datetime.date | None = None,
) -> DataFrame:
    """Backfill segment assignments in ``tagged_by_day`` from ``first`` to ``last`` using the predefined centres.

    Interrupted runs resume, and reruns overwrite only the days in their range. Returns a summary of the whole table.
    """
    path = f"{resolve_output_folder(spark, out_dir)}/tagged_by_day"
    backfill(
        read_table(spark, data_dir, "ticket_lines"),
        read_centres(spark, data_dir),
        path,
        first,
        last,
    )
    return (
        read_tagged_days(spark, path)
        .groupBy("order_date", "segment")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("ticket_id").alias("n_tickets"),
            F.sum("squared_distance").alias("sse"),
        )
    )


def _merge_updates(
    spark: SparkSession, data_dir: str, folder: str
) -> CorrectedFeatures:
    corrected = CorrectedFeatures(
        read_table(spark, data_dir, "ticket_lines"), f"{folder}/corrected"
    )
    corrected.merge(read_table(spark, data_dir, "line_updates"))
    return corrected
