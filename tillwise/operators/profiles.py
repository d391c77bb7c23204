"""Aggregations over labelled rows: per-segment profiles and the dominant segment of each group."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tillwise.columns import MEASURES, STORE_FLAGS, STORE_PREFIX, STORES, WEIGHT_COLUMN
from tillwise.functions.sqltext import identifier, text
from tillwise.operators.encoding import flag_names
from tillwise.sources.tables import create_local_dataframe

Summary = str | Callable[[Column], Column]

_WEIGHTED_AGG_TEMPLATES = {
    "mean": "sum(double({column}) * {weight}) / sum({weight})",
    "sum": "sum({column} * {weight})",
}


def build_default_summaries(
    measures: Sequence[str], flags: Sequence[str]
) -> Mapping[str, Summary]:
    """Return the default aggregations: mean basket and hour, and ticket count per store."""
    return {**dict.fromkeys(measures, "mean"), **dict.fromkeys(flags, "sum")}


DEFAULT_SUMMARIES = build_default_summaries(MEASURES, STORE_FLAGS)


def profile(
    df: DataFrame,
    label_col: str,
    summaries: Mapping[str, Summary] = DEFAULT_SUMMARIES,
    weighted: bool = False,
) -> DataFrame:
    """Return one row per label with its ``n_rows`` and an aggregate for each column in ``summaries``.

    A summary is the name of a SQL aggregate or a function that maps a column to an aggregate. If ``weighted``,
    each row represents ``n_rows`` identical rows, and only means and sums are supported.
    """
    if weighted and not can_derive_from_sums(summaries):
        raise ValueError("weighted rows can only be summarised by 'mean' and 'sum'")

    def build_agg_expr(name: str, summary: Summary) -> Column:
        if weighted:
            return F.expr(
                _WEIGHTED_AGG_TEMPLATES[summary].format(
                    column=name, weight=WEIGHT_COLUMN
                )
            )
        return (
            F.expr(f"{identifier(summary)}({name})")
            if isinstance(summary, str)
            else summary(F.col(name))
        )

    row_count = F.sum(WEIGHT_COLUMN) if weighted else F.count("*")
    agg_exprs = (
        build_agg_expr(identifier(column), summary).alias(column)
        for column, summary in summaries.items()
    )
    return df.groupBy(label_col).agg(row_count.alias(WEIGHT_COLUMN), *agg_exprs)


def build_profile_from_sums(
    df: DataFrame,
    label_col: str,
    summaries: Mapping[str, Summary],
    sizes: Sequence[float],
    sums: Mapping[str, Sequence[float]],
) -> DataFrame:
    """Build the ``profile`` table from precomputed sizes and column sums, indexed by label.

    ``df`` supplies the column types and is not scanned.
    """
    is_integral = {
        column: summary == "sum"
        and isinstance(df.schema[column].dataType, IntegralType)
        for column, summary in summaries.items()
    }

    def compute_value(column: str, label: int) -> float:
        value = sums[column][label] / (
            sizes[label] if summaries[column] == "mean" else 1
        )
        return round(value) if is_integral[column] else value

    fields = (
        f"{identifier(column)} {'bigint' if is_integral[column] else 'double'}"
        for column in summaries
    )
    rows = (
        (i, round(size), *(compute_value(column, i) for column in summaries))
        for i, size in enumerate(sizes)
        if size
    )
    return create_local_dataframe(
        df.sparkSession,
        rows,
        ", ".join([f"{label_col} int", f"{WEIGHT_COLUMN} bigint", *fields]),
    )


def can_derive_from_sums(summaries: Mapping[str, Summary]) -> bool:
    """Return whether all summaries can be derived from counts and sums."""
    return all(summary in _WEIGHTED_AGG_TEMPLATES for summary in summaries.values())


def select_summaries(
    summaries: Mapping[str, Summary], columns: Sequence[str] | None
) -> Mapping[str, Summary]:
    """Return the summaries for ``columns`` in that order, or all summaries if ``columns`` is None."""
    missing_cols = [column for column in columns or () if column not in summaries]
    if missing_cols:
        raise ValueError(f"no summary is given for {', '.join(missing_cols)}")
    return (
        summaries
        if columns is None
        else {column: summaries[column] for column in columns}
    )


def count_rows(df: DataFrame, *keys: str | Column) -> DataFrame:
    """Count the rows for each distinct combination of ``keys``, as ``n_rows``."""
    return df.groupBy(*keys).agg(F.count("*").alias(WEIGHT_COLUMN))


def with_dominance(counts_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Add the ``group_rows`` total and flag each group's most frequent labels as ``dominant``, including ties.

    ``counts_df`` must have one ``n_rows`` count per group and label.
    """
    window = Window.partitionBy(*group_cols)
    n_rows = F.col(WEIGHT_COLUMN)
    return counts_df.withColumns(
        {
            "group_rows": F.sum(n_rows).over(window),
            "dominant": (n_rows > 0) & (n_rows == F.max(n_rows).over(window)),
        }
    )


def unpivot_store_counts(
    profile_df: DataFrame, id_cols: Sequence[str], stores: Sequence[str]
) -> DataFrame:
    """Unpivot a profile's store flag sums into ``store`` and ``n_rows`` columns, retaining ``id_cols``."""
    if not stores:
        return profile_df.selectExpr(
            *id_cols, "'' AS store", f"0L AS {WEIGHT_COLUMN}"
        ).limit(0)
    pairs = ", ".join(
        f"{text(store)}, {identifier(name)}"
        for store, name in flag_names(stores, STORE_PREFIX).items()
    )
    return profile_df.selectExpr(
        *id_cols, f"stack({len(stores)}, {pairs}) AS (store, {WEIGHT_COLUMN})"
    )


def build_store_report(
    profile_df: DataFrame,
    sites_df: DataFrame,
    label_col: str,
    extra_cols: Sequence[str] = (),
    stores: Sequence[str] = STORES,
) -> DataFrame:
    """Left-join each site to its store's dominant labels, using a profile that sums the store flags.

    Ties produce one row per label. Sites whose location matches no store with data get nulls.
    """
    dominant_df = with_dominance(
        unpivot_store_counts(profile_df, [label_col, *extra_cols], stores), ["store"]
    ).filter("dominant")
    lookup_df = dominant_df.selectExpr(
        "store",
        label_col,
        "group_rows AS store_rows",
        f"{WEIGHT_COLUMN} AS segment_rows",
        *extra_cols,
    )
    # Small enough to broadcast: at most one row per listed store and label.
    return sites_df.join(
        F.broadcast(lookup_df), F.col("location") == F.col("store"), "left"
    )


def build_dominance_history(
    counts_df: DataFrame, group_col: str, period_col: str, label_col: str
) -> DataFrame:
    """Return the dominant labels per group and period, with a ``changed`` flag and the current ``streak`` length.

    Each window partition has one row per period, so its size is bounded by the number of periods.
    """
    periods_df = (
        with_dominance(counts_df.repartition(group_col), [group_col, period_col])
        .filter("dominant")
        .groupBy(group_col, period_col)
        .agg(
            F.max("group_rows").alias(WEIGHT_COLUMN),
            F.sort_array(F.collect_list(label_col)).alias("dominant"),
            (F.max(WEIGHT_COLUMN) / F.max("group_rows")).alias("share"),
        )
    )
    window = Window.partitionBy(group_col).orderBy(period_col)
    flagged_df = periods_df.withColumns(
        {
            "changed": F.col("dominant") != F.lag("dominant").over(window),
            "_place": F.row_number().over(window),
        }
    )
    streak_start = F.coalesce(
        F.max(F.when(F.col("changed"), F.col("_place"))).over(window), F.lit(1)
    )
    return flagged_df.withColumn("streak", F.col("_place") - streak_start + 1).drop(
        "_place"
    )
