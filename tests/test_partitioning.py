"""Run large-table code paths on small inputs to check that partition sizes are bounded and results are unchanged."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests import made_up
from tests.compare import assert_rows_equal, run_reference_sql
from tests.made_up import make_timestamp, make_line
from tillwise.operators import joins, partitioning
from tillwise.operators.tickets import build_features, aggregate_ticket_items
from tillwise.plans import features, features_sql, ingest, ingest_sql
from tillwise.sources.tables import read_table
from tillwise.streaming import lines, results_sql

ROWS_PER_TASK = 300


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(partitioning, "ROWS_PER_TASK", ROWS_PER_TASK)
    monkeypatch.setattr(joins, "HOT_KEY_SAMPLE", 0.5)


@pytest.fixture(scope="module")
def busy_dir(tmp_path_factory):
    """Write skewed data: edge cases, many regular tickets, one ticket with many orders and a heavily duplicated line."""
    regular_lines = [
        make_line(10_000 + n, time=make_timestamp(n % 24)) for n in range(1200)
    ]
    hot_ticket_lines = [
        make_line(9000, item, time=make_timestamp(n // 60, n % 60))
        for n in range(400)
        for item in ("fries", "tea")
    ]
    rows = [
        *made_up.make_edge_case_tables()["ticket_lines"],
        *regular_lines,
        *regular_lines[:800],
        *hot_ticket_lines,
        *[make_line(9001)] * 400,
    ]
    return made_up.write_tables(
        tmp_path_factory.mktemp("busy"), {"ticket_lines": rows}, files=2
    )


def max_partition_rows(df):
    return (
        df.select(F.spark_partition_id().alias("task"))
        .groupBy("task")
        .count()
        .agg(F.max("count"))
        .first()[0]
    )


def assert_matches_sql_without_skew(result, sql, data_dir):
    assert_rows_equal(result, run_reference_sql(sql, data_dir))
    assert max_partition_rows(result) <= ROWS_PER_TASK


def test_hot_key_is_distributed_across_partitions(spark):
    df = spark.range(0, 3000, numPartitions=10).selectExpr(
        "if(id % 3 > 0, NULL, id) AS id"
    )
    repartitioned_df = partitioning.reduce_by_key(df, ["id"], lambda input_df: input_df)
    assert_rows_equal(repartitioned_df, df)
    assert max_partition_rows(repartitioned_df) <= ROWS_PER_TASK


def test_loading_lines_bounds_partition_size(spark, busy_dir):
    assert_matches_sql_without_skew(
        ingest.load_ticket_lines(spark, busy_dir), ingest_sql.LOADED_LINES, busy_dir
    )


def test_conflict_and_header_jobs_bound_partition_size(spark, busy_dir):
    assert_matches_sql_without_skew(
        ingest.ticket_conflicts(spark, busy_dir), ingest_sql.TICKET_CONFLICTS, busy_dir
    )
    assert_matches_sql_without_skew(
        ingest.distinct_ticket_headers(spark, busy_dir),
        ingest_sql.TICKET_HEADERS,
        busy_dir,
    )


def test_large_micro_batch_deduplication_bounds_partition_size(
    spark, busy_dir, out_dir
):
    totals_df = lines.stream_hourly_item_counts(
        spark, busy_dir, out_dir, files_per_batch=1
    )
    assert_rows_equal(
        totals_df, run_reference_sql(results_sql.HOURLY_ITEM_COUNTS, busy_dir)
    )
    rows_per_file = [
        pq.read_metadata(file).num_rows
        for file in Path(out_dir).glob("*/seen/rows-*/*.parquet")
    ]
    assert max(rows_per_file) <= ROWS_PER_TASK


def test_item_aggregation_and_pivot_bound_partition_size(spark, busy_dir):
    assert (
        max_partition_rows(
            aggregate_ticket_items(read_table(spark, busy_dir, "ticket_lines"))
        )
        <= ROWS_PER_TASK
    )
    assert_matches_sql_without_skew(
        features.pivot_item_counts(spark, busy_dir), features_sql.ITEM_VECTORS, busy_dir
    )
    wide_df = features.fill_missing_counts(spark, busy_dir)
    assert_matches_sql_without_skew(wide_df, features_sql.WIDE_ITEM_COUNTS, busy_dir)


def test_build_features_bounds_partition_size(spark, busy_dir):
    features_df = build_features(read_table(spark, busy_dir, "ticket_lines"))
    assert_matches_sql_without_skew(features_df, features_sql.TICKET_FEATURES, busy_dir)
