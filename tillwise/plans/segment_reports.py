"""Segment reports based on the predefined centres in ``segment_centres``; no model is fitted.

Each ticket is assigned to the nearest centre by squared Euclidean distance, breaking ties by lowest segment ID.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from tillwise.columns import MENU_ITEMS, TICKET_KEY
from tillwise.functions.calendar import week_of
from tillwise.operators.diagnostics import (
    find_top_baskets,
    distance_percentiles,
    find_distance_outliers,
    compute_silhouette_scores,
)
from tillwise.operators.lines import get_store_sites
from tillwise.operators.profiles import (
    DEFAULT_SUMMARIES,
    Summary,
    count_rows,
    build_dominance_history,
    select_summaries,
    profile,
    build_store_report,
)
from tillwise.plans.inputs import read_centres, read_features, read_tagged_features
from tillwise.sources.tables import read_table


def kmeans_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each ticket to a segment, with its squared distance and margin over the second-nearest centre."""
    return read_tagged_features(spark, data_dir).select(
        *TICKET_KEY, "segment", "squared_distance", "margin"
    )


def segment_profile(
    spark: SparkSession,
    data_dir: str,
    *,
    summaries: Mapping[str, Summary] = DEFAULT_SUMMARIES,
    order: Sequence[str] | None = None,
) -> DataFrame:
    """Profile each segment, by default with mean item counts, mean hour and tickets per store."""
    return profile(
        read_tagged_features(spark, data_dir),
        "segment",
        select_summaries(summaries, order),
    )


def store_modal_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each site to its store's most frequent segments, keeping ties and sites that match no known store."""
    sites_df = get_store_sites(read_table(spark, data_dir, "ticket_lines"))
    return build_store_report(segment_profile(spark, data_dir), sites_df, "segment")


def store_segment_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each location's dominant segments by week, flagging changes and counting streaks."""
    week = week_of("order_timestamp").alias("week_start")
    counts_df = count_rows(
        read_tagged_features(spark, data_dir), "location", week, "segment"
    )
    return build_dominance_history(counts_df, "location", "week_start", "segment")


def segment_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure segment separation using the exact silhouette score of every ticket."""
    return compute_silhouette_scores(
        read_features(spark, data_dir), read_centres(spark, data_dir)
    )


def segment_outliers(
    spark: SparkSession, data_dir: str, *, count: int = 100
) -> DataFrame:
    """Return each segment's tickets farthest from the centre, with the feature contributing most to the distance."""
    return find_distance_outliers(
        read_features(spark, data_dir), read_centres(spark, data_dir), TICKET_KEY, count
    )


def segment_top_baskets(
    spark: SparkSession, data_dir: str, *, count: int = 10
) -> DataFrame:
    """Return each segment's most frequent baskets and their lift relative to the whole chain."""
    return find_top_baskets(read_tagged_features(spark, data_dir), MENU_ITEMS, count)


def approx_distance_quantiles(
    spark: SparkSession, data_dir: str, *, percents: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate squared-distance percentiles per location and segment, for setting outlier thresholds."""
    return distance_percentiles(
        read_tagged_features(spark, data_dir), ["location", "segment"], percents
    )
