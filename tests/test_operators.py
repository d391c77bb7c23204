"""Test the relational operators on small datasets, including code paths normally used only for large inputs."""

import math
from collections import defaultdict
from operator import itemgetter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import brute_force, made_up
from tests.compare import (
    assert_rows_equal,
    compute_reference_features,
    to_matrix,
    records,
    run_reference_sql,
)
from tests.made_up import make_line
from tillwise.columns import TICKET_KEY
from tillwise.operators import joins, ranking
from tillwise.operators.diagnostics import label_agreement, compute_silhouette_scores
from tillwise.operators.encoding import flagged_value, with_flag_columns
from tillwise.operators.kmeans.model import KMeansModel
from tillwise.operators.profiles import select_summaries, profile
from tillwise.operators.sketches import estimate_tickets
from tillwise.operators.splits import random_split, time_split
from tillwise.operators.tickets import build_features, pivot_counts
from tillwise.plans import features, ingest, segment_reports
from tillwise.plans.inputs import read_centres
from tillwise.plans.segment_reports_sql import NEAREST_CENTRES
from tillwise.sources.tables import LINE_SCHEMA, create_local_dataframe


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing and automatic broadcast joins so small shuffles span multiple partitions."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


def max_partition_fraction(df):
    sizes = [
        size
        for _, size in df.select(F.spark_partition_id().alias("task"))
        .groupBy("task")
        .count()
        .collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_plain_join_and_distributes_duplicate_rows(
    spark, many_partitions, monkeypatch, how
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    hot_key = 1 if how == "anti" else 2
    facts_df = spark.range(0, 9000, numPartitions=32).selectExpr(
        f"if(id % 3 > 0, {hot_key}, nullif(id, 6)) AS id"
    )
    lookup_df = spark.range(0, 9000, 2).withColumn("value", F.col("id") * 2)
    joined_df = joins.lookup_join(facts_df, lookup_df, ["id"], how)
    assert_rows_equal(joined_df, facts_df.join(lookup_df, "id", how))
    assert max_partition_fraction(joined_df) < 0.3


def test_skewed_ticket_is_distributed_across_partitions(spark, many_partitions):
    lines_df = spark.range(6000).selectExpr(
        "if(id % 3 > 0, 0, id) AS ticket_id",
        "if(id % 2 = 0, 'burger', 'tea') AS item_name",
        "2L AS item_count",
        "'1' AS location",
        "timestamp_ntz'2025-01-01' + make_dt_interval(0, 0, int(id)) AS order_timestamp",
    )
    features_df = build_features(lines_df)
    assert features_df.filter("ticket_id = 0").groupBy("burger").count().collect() == [
        (2, 4001)
    ]
    assert max_partition_fraction(features_df) < 0.3


def test_rows_before_counts_across_partitions(spark, many_partitions):
    df = spark.range(500).selectExpr("id * 7919 % 500 AS value", "2 AS size")
    assert sorted(
        ranking.with_rows_before(df, ["value"], "before", "size").collect()
    ) == [(value, 2, 2 * value) for value in range(500)]


@pytest.mark.parametrize("top_k_limit", [1000, 0])
def test_order_statistic_with_many_ties(
    spark, many_partitions, monkeypatch, top_k_limit
):
    monkeypatch.setattr(ranking, "TOP_K_LIMIT", top_k_limit)
    values = sorted([*range(-50, 50), *[7] * 100])
    df = create_local_dataframe(spark, zip(values), "value int")
    for rank in (1, 158, 159, 201):
        result = ranking.order_statistic(
            df, ["value"], F.floor(df.value / 20), lambda n: rank
        )
        assert result == ((values[rank - 1],) if rank <= len(values) else None)


def test_split_is_exact_balanced_and_seeded(spark, sample_dir):
    split = records(features.train_test_split(spark, sample_dir))
    row_key = itemgetter(*TICKET_KEY, "hour")
    assert sorted(map(row_key, split)) == sorted(
        map(row_key, compute_reference_features(sample_dir))
    )
    assert sum(row["subset"] == "test" for row in split) == -(-33 * len(split) // 100)
    strata = defaultdict(list)
    for row in split:
        for stratum in (
            row["location"],
            row["hour"],
            ("month", row["order_timestamp"].month),
        ):
            strata[stratum].append(row["subset"] == "test")
    assert all(
        abs(sum(s) - 0.33 * len(s)) <= 1 + 2.5 * math.sqrt(len(s))
        for s in strata.values()
    )


@pytest.mark.parametrize(("share", "size"), [(0, 0), (0.07, 7), (0.335, 34), (1, 100)])
def test_split_depends_on_seed_but_not_on_partitioning_or_row_order(spark, share, size):
    def get_test_ids(df, seed):
        return {
            row.id
            for row in random_split(df, ["id"], share, seed).collect()
            if row.subset == "test"
        }

    test_ids = get_test_ids(spark.range(100), 1)
    assert len(test_ids) == size
    assert test_ids == get_test_ids(spark.range(99, -1, -1, 3), 1)
    assert (test_ids != get_test_ids(spark.range(100), 2)) == (0 < share < 1)


def test_time_split_handles_cutoff_in_session_timezone_dst_gap(spark):
    df = create_local_dataframe(
        spark,
        [(n, made_up.DST_GAP_TIMESTAMP) for n in range(10)],
        "id int, time timestamp_ntz",
    )
    test_df = time_split(df, "time", ["id"], 0.3).filter("subset = 'test'")
    assert sorted(row.id for row in test_df.collect()) == [7, 8, 9]


def test_one_hot_encoding_round_trips_edge_case_values(spark):
    values = [name for name in made_up.EDGE_CASE_LOCATIONS if name != "North_1"] + [
        "a.b`c"
    ]
    df = create_local_dataframe(spark, zip([*values, "other", None]), "value string")
    decoded_df = with_flag_columns(df, "value", values, "is_").select(
        "value", flagged_value(values, "is_")
    )
    assert dict(decoded_df.collect()) == {
        **dict(zip(values, values)),
        "other": None,
        None: None,
    }


def test_decoding_uses_last_set_flag_and_strict_encoding_rejects_unknown_values(spark):
    assert spark.sql("SELECT 1 AS is_a, 1 AS is_b").select(
        flagged_value(["a", "b"], "is_")
    ).first() == ("b",)
    with pytest.raises(Exception, match="unknown value: c"):
        with_flag_columns(
            spark.sql("SELECT 'c' AS value"), "value", ["a", "b"], "is_", strict=True
        ).collect()


def test_pivot_rejects_or_sums_duplicate_items(spark):
    lines_df = create_local_dataframe(
        spark,
        [
            make_line(1, count=2),
            make_line(1, count=3),
            make_line(2, "tea"),
            make_line(3, count=None),
        ],
        LINE_SCHEMA,
    )
    assert sorted(pivot_counts(lines_df, ["burger", "fries"], "sum").collect()) == [
        (1, 5, 0),
        (2, 0, 0),
        (3, 0, 0),
    ]
    with pytest.raises(Exception, match="burger is repeated on ticket 1"):
        pivot_counts(lines_df).collect()


def test_build_features_with_custom_menu_and_stores(spark):
    lines_df = create_local_dataframe(
        spark,
        [make_line(1, "chef's tea", 2, "a b"), make_line(1, location="a b")],
        LINE_SCHEMA,
    )
    (row,) = records(
        build_features(lines_df, ["chef's tea"], ["a b", "c"]).drop(*TICKET_KEY)
    )
    assert row == {"chef's tea": 2, "hour": 12, "store_a b": 1, "store_c": 0}


def test_profile_column_order_defaults_to_summary_order(spark):
    df = spark.range(4).selectExpr("0 AS label", "id AS a", "id * 2 AS b")
    assert records(profile(df, "label", {"b": "max", "a": "mean"})) == [
        {"label": 0, "n_rows": 4, "b": 6, "a": 1.5}
    ]
    with pytest.raises(ValueError, match="no summary"):
        select_summaries({"a": "mean"}, ["b"])


def test_silhouette_matches_pairwise_brute_force(spark, odd_dir):
    matrix = to_matrix(compute_reference_features(odd_dir))
    model = read_centres(spark, odd_dir)
    labels = brute_force.assign_nearest_centres(matrix, model.centres)[0]
    pairwise_distances = brute_force.squared_distances(matrix, matrix)
    scores = []
    for label, distances in zip(labels, pairwise_distances):
        intra_cluster = distances[labels == label].sum() / ((labels == label).sum() - 1)
        nearest_cluster = min(
            distances[labels == j].mean() for j in set(labels) - {label}
        )
        scores.append(
            (nearest_cluster - intra_cluster) / max(intra_cluster, nearest_cluster)
        )
    scores = np.array(scores)
    expected = [
        {
            "segment": model.segments[j],
            "n_rows": (labels == j).sum(),
            "silhouette": scores[labels == j].mean(),
        }
        | {"lowest": scores[labels == j].min(), "overall": scores.mean()}
        for j in set(labels)
    ]
    assert_rows_equal(segment_reports.segment_silhouette(spark, odd_dir), expected)


@pytest.mark.parametrize(
    ("values", "expected"),
    [([0, 0, 9], [1, 0]), ([0, 1], [0])],
    ids=["alone", "one segment"],
)
def test_silhouette_is_zero_when_undefined(spark, values, expected):
    result = compute_silhouette_scores(
        create_local_dataframe(spark, zip(values), "a int"),
        KMeansModel.numbered(["a"], [[0], [10]]),
    )
    assert [row.silhouette for row in sorted(result.collect())] == expected


@pytest.mark.parametrize(
    "cells", [[(0, 0, 1)], [(0, 5, 9)], [(0, 1, 10**13), (1, 0, 10**13)]]
)
def test_adjusted_rand_is_one_for_identical_clusterings_of_any_size(spark, cells):
    df = create_local_dataframe(spark, cells, "a bigint, b bigint, n_rows bigint")
    assert {row.adjusted_rand for row in label_agreement(df, "a", "b").collect()} == {1}


def test_distance_percentiles_are_within_rank_error(spark, data_dir):
    distances = defaultdict(list)
    for row in run_reference_sql(NEAREST_CENTRES, data_dir):
        distances[row["location"], row["segment"]].append(row["squared_distance"])
    result = segment_reports.approx_distance_quantiles(spark, data_dir).collect()
    assert sorted(row[:3] for row in result) == sorted(
        (*group, p) for group in distances for p in (50, 90, 99)
    )
    for location, segment, percentile, n_rows, estimate in result:
        values = np.array(distances[location, segment])
        assert n_rows == len(values)
        assert (
            (values < estimate).mean() - 0.005
            <= percentile / 100
            <= (values <= estimate).mean() + 0.005
        )


def test_ticket_estimates_cover_every_cube_level(spark, data_dir):
    exact_counts = run_reference_sql(
        """SELECT ['location_month', 'location', 'month', 'all'][grouping(location, month) + 1] AS level,
                  location, month, count(*) AS n_lines, count(DISTINCT ticket_id) AS n_tickets
           FROM (SELECT *, date_trunc('month', order_timestamp)::DATE AS month FROM ticket_lines)
           WHERE ticket_id IS NOT NULL AND location IS NOT NULL AND month IS NOT NULL
           GROUP BY CUBE (location, month)""",
        data_dir,
    )
    expected = {tuple(row.values())[:4]: row["n_tickets"] for row in exact_counts}
    estimates = {
        row[:4]: row.n_tickets
        for row in ingest.approx_store_tickets(spark, data_dir).collect()
    }
    assert estimates == pytest.approx(expected, rel=0.05, abs=2)


def test_high_cardinality_ticket_estimates_are_accurate_and_ignore_duplicates(spark):
    lines_df = spark.range(0, 200_000, numPartitions=1).selectExpr(
        "id AS ticket_id",
        "'1' AS location",
        "timestamp_ntz'2025-01-01' AS order_timestamp",
    )
    (estimate,) = {row.n_tickets for row in estimate_tickets(lines_df).collect()}
    (estimate_with_duplicates,) = {
        row.n_tickets
        for row in estimate_tickets(lines_df.union(lines_df).repartition(3)).collect()
    }
    assert estimate == estimate_with_duplicates == pytest.approx(200_000, rel=0.02)
