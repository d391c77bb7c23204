"""Validate order lines, extract store locations and apply corrections."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.columns import LINE_KEY, REQUIRED_COLUMNS
from tillwise.operators.joins import lookup_join

_COMPLETE_PREDICATE = " AND ".join(f"{name} IS NOT NULL" for name in REQUIRED_COLUMNS)


def line_status() -> Column:
    """Build a status column: 'null_<column>' for the first required column that is null, otherwise 'ok'."""
    when_clauses = " ".join(
        f"WHEN {name} IS NULL THEN 'null_{name}'" for name in REQUIRED_COLUMNS
    )
    return F.expr(f"CASE {when_clauses} ELSE 'ok' END")


def filter_complete_lines(lines: DataFrame) -> DataFrame:
    """Return lines with a non-null ticket, item, location and timestamp."""
    return lines.filter(_COMPLETE_PREDICATE)


def filter_incomplete_lines(lines: DataFrame) -> DataFrame:
    """Return lines with a null in any required column, with the reason in ``status``."""
    return lines.filter(f"NOT ({_COMPLETE_PREDICATE})").withColumn(
        "status", line_status()
    )


def prepare_ticket_lines(lines: DataFrame) -> DataFrame:
    """Select the five columns needed to build tickets from complete lines, filling null ``item_count`` with 0."""
    return filter_complete_lines(lines).selectExpr(
        *REQUIRED_COLUMNS, "coalesce(item_count, 0) AS item_count"
    )


def with_clean_coordinates(lines: DataFrame) -> DataFrame:
    """Replace NaN coordinates with nulls."""
    return lines.withColumns(
        {name: F.expr(f"nanvl({name}, NULL)") for name in ("lat", "long")}
    )


def get_store_sites(lines: DataFrame) -> DataFrame:
    """Return distinct (location, lat, long) rows; a relocated store has more than one."""
    return (
        with_clean_coordinates(lines)
        .filter("location IS NOT NULL")
        .select("location", "lat", "long")
        .distinct()
    )


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the most recently received complete update per ticket and item, breaking ties by highest ``update_id``.

    Uses an aggregation rather than a window so that frequently updated lines are reduced map-side before the shuffle.
    Also supports streaming DataFrames.
    """
    value_struct = F.struct(*(name for name in updates.columns if name not in LINE_KEY))
    latest = F.max_by(value_struct, F.struct("received_at", "update_id"))
    return (
        filter_complete_lines(updates)
        .groupBy(*LINE_KEY)
        .agg(latest.alias("latest"))
        .select(*LINE_KEY, "latest.*")
    )


def apply_corrections(lines: DataFrame, corrections: DataFrame) -> DataFrame:
    """Upsert corrections by ticket and item, replacing all matching lines. Expects at most one correction per key."""
    unchanged_df = lookup_join(lines, corrections.select(*LINE_KEY), LINE_KEY, "anti")
    return unchanged_df.unionByName(corrections.select(*lines.columns))
