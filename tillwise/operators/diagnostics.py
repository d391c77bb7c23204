"""Clustering quality metrics, segment summaries and outlier detection."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.columns import WEIGHT_COLUMN
from tillwise.functions.distance import squared_distance, squared_differences
from tillwise.functions.sqltext import double, identifier, text
from tillwise.operators.kmeans.model import KMeansModel
from tillwise.operators.mixture.model import MixtureModel
from tillwise.operators.profiles import count_rows, profile
from tillwise.operators.ranking import order_statistic
from tillwise.sources.storage import truncate_lineage
from tillwise.sources.tables import create_local_dataframe, staged

# Log densities within this tolerance of the threshold are treated as ties.
DENSITY_TIE_TOLERANCE = 1e-9


def compute_silhouette_scores(df: DataFrame, model: KMeansModel) -> DataFrame:
    """Compute each segment's mean and minimum silhouette and the ``overall`` mean, using squared Euclidean distance.

    A row's mean squared distance to a segment is its squared distance to the segment's mean plus the segment's
    variance. The result is therefore exact without computing pairwise distances.
    """
    schema = f"segment bigint, {WEIGHT_COLUMN} bigint, silhouette double, lowest double, overall double"
    points_df = truncate_lineage(
        model.assign(count_rows(df, *map(identifier, model.features)))
    )
    means = profile(
        points_df, "segment", dict.fromkeys(model.features, "mean"), weighted=True
    ).collect()
    if not means:
        return create_local_dataframe(df.sparkSession, [], schema)

    sizes = {segment: size for segment, size, *_ in means}
    distance_cols = {
        segment: f"_to_mean{position}" for position, segment in enumerate(sizes)
    }
    distances_df = points_df.withColumns(
        {
            distance_cols[segment]: F.expr(squared_distance(model.features, mean))
            for segment, _, *mean in means
        }
    )
    variance = F.expr(
        f"sum({WEIGHT_COLUMN} * {_segment_case_expr(distance_cols)}) / sum({WEIGHT_COLUMN})"
    )
    variances = dict(distances_df.groupBy("segment").agg(variance).collect())
    mean_distances = {
        segment: f"({distance_cols[segment]} + {double(variances[segment])})"
        for segment in sizes
    }

    intra_sql = _segment_case_expr(
        {
            s: f"{mean_distances[s]} * {double(n / (n - 1))}" if n > 1 else "NULL"
            for s, n in sizes.items()
        }
    )
    inter_sql = f"least({', '.join(f'if(segment = {s}L, NULL, {mean_distances[s]})' for s in sizes)}, NULL)"
    scored_df = distances_df.selectExpr(
        "segment", WEIGHT_COLUMN, f"{intra_sql} AS own", f"{inter_sql} AS other"
    ).withColumn(
        "value", F.expr("coalesce(try_divide(other - own, greatest(own, other)), 0)")
    )
    totals = (
        scored_df.groupBy("segment")
        .agg(F.expr(f"sum({WEIGHT_COLUMN} * value)"), F.min("value"))
        .collect()
    )
    overall = math.fsum(total for _, total, _ in totals) / sum(sizes.values())
    report_rows = (
        (segment, sizes[segment], total / sizes[segment], min_score, overall)
        for segment, total, min_score in totals
    )
    return create_local_dataframe(df.sparkSession, report_rows, schema)


def find_distance_outliers(
    df: DataFrame, model: KMeansModel, key_cols: Sequence[str], top_n: int
) -> DataFrame:
    """Return the ``top_n`` rows farthest from each segment's centroid, with the feature contributing most."""
    outliers_df = _top_per_segment(
        model.assign(df), [F.desc("squared_distance"), *key_cols], top_n
    )
    squared_diffs = {
        s: f"array({', '.join(squared_differences(model.features, c))})"
        for s, c in zip(model.segments, model.centres)
    }
    feature_names = f"array({', '.join(map(text, model.features))})"
    return outliers_df.withColumn(
        "_gaps", F.expr(_segment_case_expr(squared_diffs))
    ).selectExpr(
        "segment",
        "place",
        *map(identifier, key_cols),
        "squared_distance",
        f"element_at({feature_names}, int(array_position(_gaps, array_max(_gaps)))) AS main_feature",
    )


def find_top_baskets(
    assigned_df: DataFrame, basket_cols: Sequence[str], top_n: int
) -> DataFrame:
    """Return each segment's ``top_n`` most frequent baskets, with their segment ``share`` and ``lift`` over all rows."""
    baskets_df = truncate_lineage(count_rows(assigned_df, "segment", *basket_cols))
    sizes = dict(baskets_df.groupBy("segment").agg(F.sum(WEIGHT_COLUMN)).collect())
    with_totals_df = baskets_df.withColumn(
        "_everywhere", F.sum(WEIGHT_COLUMN).over(Window.partitionBy(*basket_cols))
    )
    share = F.col(WEIGHT_COLUMN) / F.expr(
        _segment_case_expr({segment: f"{size}L" for segment, size in sizes.items()})
    )
    lift = share * sum(sizes.values()) / F.col("_everywhere")
    top_df = _top_per_segment(
        with_totals_df, [F.desc(WEIGHT_COLUMN), *basket_cols], top_n
    )
    return top_df.select(
        "segment",
        "place",
        *basket_cols,
        WEIGHT_COLUMN,
        share.alias("share"),
        lift.alias("lift"),
    )


def distance_percentiles(
    assigned_df: DataFrame, group_cols: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Estimate percentiles of ``squared_distance`` per group, using mergeable sketches with a rank error of 0.1%."""
    estimates = F.percentile_approx(
        "squared_distance", [percent / 100 for percent in percentiles], accuracy=1000
    )
    estimates_df = assigned_df.groupBy(*group_cols).agg(
        F.count("*").alias(WEIGHT_COLUMN), estimates.alias("squared_distance")
    )
    pairs = F.arrays_zip(F.lit(list(percentiles)).alias("percent"), "squared_distance")
    return estimates_df.select(*group_cols, WEIGHT_COLUMN, F.inline(pairs)).select(
        *group_cols, "percent", WEIGHT_COLUMN, "squared_distance"
    )


def label_agreement(points_df: DataFrame, first_col: str, second_col: str) -> DataFrame:
    """Return the weighted contingency table of two label columns, with their adjusted Rand index."""
    cells = points_df.groupBy(first_col, second_col).agg(F.sum(WEIGHT_COLUMN)).collect()
    first_sizes, second_sizes = Counter(), Counter()
    for a, b, size in cells:
        first_sizes[a] += size
        second_sizes[b] += size

    # Use Python integers because pair counts overflow 64 bits at about four billion rows.
    shared_pairs, first_pairs, second_pairs, total_pairs = (
        sum(math.comb(size, 2) for size in sizes)
        for sizes in (
            [size for *_, size in cells],
            first_sizes.values(),
            second_sizes.values(),
            [first_sizes.total()],
        )
    )
    denominator = (
        first_pairs + second_pairs
    ) * total_pairs - 2 * first_pairs * second_pairs
    adjusted_rand = (
        2 * (shared_pairs * total_pairs - first_pairs * second_pairs) / denominator
        if denominator
        else 1.0
    )
    return create_local_dataframe(
        points_df.sparkSession,
        ((a, b, size, size / first_sizes[a], adjusted_rand) for a, b, size in cells),
        f"{first_col} bigint, {second_col} bigint, {WEIGHT_COLUMN} bigint, {first_col}_share double, adjusted_rand double",
    )


def component_shares(df: DataFrame, model: MixtureModel, group_col: str) -> DataFrame:
    """Compute posterior-weighted component shares for each group and for the whole dataset."""
    scored_df = model.score(count_rows(df, group_col, *map(identifier, model.features)))
    posteriors_df = scored_df.select(
        group_col,
        WEIGHT_COLUMN,
        F.col("component").alias("likeliest"),
        F.posexplode("posteriors"),
    )
    components_df = posteriors_df.withColumn(
        "component", F.lit(list(model.components))[F.col("pos")].cast("bigint")
    )
    totals_df = truncate_lineage(
        components_df.groupBy(group_col, "component").agg(
            F.expr(f"sum({WEIGHT_COLUMN} * col) AS expected_rows"),
            F.expr(f"sum({WEIGHT_COLUMN}) AS group_rows"),
            F.expr(f"sum(if(component = likeliest, {WEIGHT_COLUMN}, 0)) AS hard_rows"),
        )
    )
    # One row per component, so it is small enough to broadcast.
    overall_df = totals_df.groupBy("component").agg(
        F.expr("sum(expected_rows) / sum(group_rows) AS chain_share")
    )
    shares_df = totals_df.join(F.broadcast(overall_df), "component").withColumn(
        "share", F.expr("expected_rows / group_rows")
    )
    return shares_df.select(
        group_col, "component", "expected_rows", "share", "chain_share", "hard_rows"
    )


def find_density_outliers(
    df: DataFrame, model: MixtureModel, output_cols: Sequence[str], fraction: float
) -> DataFrame:
    """Return the ``fraction`` of rows with the lowest ``log_density``, including ties at the exact ``threshold``."""
    with staged(model.score(df).select(*output_cols, "log_density")) as scored_df:
        bucket = F.floor(F.asinh("log_density") * 64)
        cutoff = order_statistic(
            scored_df,
            ["log_density"],
            bucket,
            lambda n: math.ceil(Fraction(str(fraction)) * n),
        )
        with_threshold_df = scored_df.withColumn(
            "threshold", F.lit(cutoff.log_density if cutoff else None).cast("double")
        )
        return truncate_lineage(
            with_threshold_df.filter(
                F.col("log_density") <= F.col("threshold") + DENSITY_TIE_TOLERANCE
            )
        )


def _top_per_segment(
    df: DataFrame, order_by: Sequence[str | Column], top_n: int
) -> DataFrame:
    """Return the first ``top_n`` rows of each segment, ranked by ``order_by``.

    For ``top_n`` up to 1,000, Spark applies the limit in each task before the shuffle, which avoids skew.
    """
    ranked_df = df.withColumn(
        "place", F.row_number().over(Window.partitionBy("segment").orderBy(*order_by))
    )
    return ranked_df.filter(F.col("place") <= top_n)


def _segment_case_expr(expressions: dict[int, str]) -> str:
    """Build a SQL CASE expression that selects the expression for the row's ``segment``."""
    cases = " ".join(
        f"WHEN {segment}L THEN {expression}"
        for segment, expression in expressions.items()
    )
    return f"CASE segment {cases} END" if expressions else "NULL"
