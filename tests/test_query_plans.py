"""Test the physical plan properties that determine job performance at scale."""

import re

import pytest

from tillwise.plans import ingest, segment_reports, waiting_times
from tillwise.plans.inputs import read_features
from tillwise.sources.tables import read_table
from tillwise.sources.till_csv import filter_accepted_lines, parse_till_lines


def get_final_plan(df):
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.mark.parametrize(
    "job",
    [
        segment_reports.kmeans_assign,
        segment_reports.segment_profile,
        segment_reports.store_segment_changes,
        segment_reports.segment_outliers,
        segment_reports.approx_distance_quantiles,
        ingest.approx_store_tickets,
    ],
)
def test_lines_are_scanned_once_without_python_udfs_or_single_partition_shuffle(
    spark, sample_dir, job
):
    plan = get_final_plan(job(spark, sample_dir))
    (scan,) = re.findall("FileScan.*", plan)
    assert "IsNotNull(ticket_id)" in scan and "lat#" not in scan
    assert not re.search("Python|Arrow|SinglePartition|NestedLoop|Cartesian", plan)


def test_downstream_filter_on_features_does_not_duplicate_scan(spark, sample_dir):
    features_df = read_features(spark, sample_dir).filter(
        "location > '3' AND month(order_timestamp) = 2"
    )
    assert get_final_plan(features_df.select("location")).count("FileScan") == 1


def test_till_line_regex_is_evaluated_once_with_downstream_filter(spark, sample_dir):
    accepted_df = filter_accepted_lines(
        parse_till_lines(read_table(spark, sample_dir, "till_exports"))
    )
    assert get_final_plan(accepted_df).count("regexp_extract_all") == 1


def test_outliers_apply_window_group_limit_before_shuffle(spark, sample_dir):
    assert re.search(
        "WindowGroupLimit.*Partial",
        get_final_plan(segment_reports.segment_outliers(spark, sample_dir)),
    )


def test_readings_are_scored_without_shuffle_when_initial_parameter_table_is_small(
    spark, sample_dir
):
    assert not re.search(
        "hashpartitioning|Python",
        get_final_plan(waiting_times.em_responsibility(spark, sample_dir)),
    )
