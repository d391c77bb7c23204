"""Jobs for ingesting and profiling order lines before modelling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.operators.lines import (
    filter_complete_lines,
    filter_incomplete_lines,
    get_store_sites,
    with_clean_coordinates,
)
from tillwise.operators.partitioning import reduce_by_key
from tillwise.operators.sketches import estimate_tickets
from tillwise.operators.tickets import find_conflicts, get_ticket_headers
from tillwise.session import run_concurrently
from tillwise.sources.storage import cached, resolve_output_folder
from tillwise.sources.tables import read_table, write_table
from tillwise.sources.till_csv import (
    filter_accepted_lines,
    parse_till_lines,
    filter_quarantined_lines,
    filter_skipped_lines,
)


def load_ticket_lines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write complete order lines to ``accepted_lines`` and the rest to ``rejected_lines``, noting the null column.

    NaN coordinates become null; other values are unchanged. Both tables are overwritten, so reruns are
    idempotent. Returns the distinct written lines with their ``status`` and number of ``copies``.
    """
    output_folder = resolve_output_folder(spark, out_dir)
    lines_df = with_clean_coordinates(read_table(spark, data_dir, "ticket_lines"))
    accepted_df, rejected_df = run_concurrently(
        spark,
        lambda: write_table(
            filter_complete_lines(lines_df), f"{output_folder}/accepted_lines"
        ),
        lambda: write_table(
            filter_incomplete_lines(lines_df), f"{output_folder}/rejected_lines"
        ),
    )
    combined_df = accepted_df.withColumn("status", F.lit("ok")).unionByName(rejected_df)
    columns = combined_df.columns
    return reduce_by_key(
        combined_df,
        columns,
        lambda df: df.groupBy(columns).agg(F.count("*").alias("copies")),
    )


def ingest_till_exports(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse till CSV exports into the typed table ``till_lines``, writing invalid lines to ``till_quarantine``.

    Headers and blank lines are recorded in ``till_skipped``. Returns every written line with its status and values.
    """
    output_folder = resolve_output_folder(spark, out_dir)
    with cached(
        parse_till_lines(read_table(spark, data_dir, "till_exports"))
    ) as parsed_df:
        accepted_df = write_table(
            filter_accepted_lines(parsed_df), f"{output_folder}/till_lines"
        )
        excluded_dfs = run_concurrently(
            spark,
            lambda: write_table(
                filter_quarantined_lines(parsed_df), f"{output_folder}/till_quarantine"
            ),
            lambda: write_table(
                filter_skipped_lines(parsed_df), f"{output_folder}/till_skipped"
            ),
        )
    combined_df = accepted_df.withColumn("status", F.lit("ok"))
    for excluded_df in excluded_dfs:
        combined_df = combined_df.unionByName(excluded_df, allowMissingColumns=True)
    return combined_df.select(parsed_df.drop("file_name", "raw_line").columns)


def ticket_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tickets with duplicate items or multiple timestamps or stores, with counts for each conflict type."""
    return find_conflicts(read_table(spark, data_dir, "ticket_lines"))


def distinct_ticket_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticket's distinct location and timestamp pairs with the hour; conflicting tickets are included."""
    return get_ticket_headers(read_table(spark, data_dir, "ticket_lines")).withColumn(
        "hour", F.hour("order_timestamp")
    )


def distinct_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct combinations of location and coordinates in the order lines."""
    return get_store_sites(read_table(spark, data_dir, "ticket_lines"))


def approx_store_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct ticket counts per location and month, with totals, without shuffling ticket rows."""
    return estimate_tickets(read_table(spark, data_dir, "ticket_lines"))
