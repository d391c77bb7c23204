import csv
import json
from collections import Counter
from operator import itemgetter
from pathlib import Path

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
from tests.made_up import make_timestamp, make_line
from tests.stops import stopped_at
from tillwise.columns import (
    FEATURES,
    GMM_LABEL,
    KMEANS_LABEL,
    MEASURES,
    STORE_FLAGS,
    STORES,
    TICKET_KEY,
)
from tillwise.operators.kmeans.model import KMeansModel
from tillwise.operators.kmeans.seeding import KMeansSearch
from tillwise.operators.mixture.model import MixtureModel
from tillwise.operators.segmentation import segment
from tillwise.operators.tickets import build_features
from tillwise.plans import segmentation
from tillwise.plans.features import train_test_split
from tillwise.plans.ingest_sql import STORE_SITES
from tillwise.sources.tables import LINE_SCHEMA, create_local_dataframe

SIX_TICKETS = [
    *[
        make_line(1, "burger", 2, "1", make_timestamp(12, 5)),
        make_line(1, "fries", 1, "1", make_timestamp(12, 5)),
    ],
    *[
        make_line(2, "burger", 2, "1", make_timestamp(13, 10)),
        make_line(2, "fries", 3, "1", make_timestamp(13, 10)),
    ],
    *[
        make_line(3, "salad", 3, "2", make_timestamp(11)),
        make_line(4, "shake", 2, "2", make_timestamp(23, 30)),
    ],
    *[
        make_line(5, "burger", 3, "3", make_timestamp(22)),
        make_line(5, "shake", 1, "3", make_timestamp(22)),
        make_line(6, "shake", 3, "3", make_timestamp(21, 45)),
    ],
]


def read_csv_report(folder, name):
    """Read a report with the standard library CSV reader, independently of Spark."""
    rows = []
    for path in sorted(Path(folder, name).glob("*.csv")):
        with path.open(newline="") as csv_file:
            rows += csv.DictReader(csv_file)
    return rows


def expected_profile(rows, labels, label_col):
    return [
        {label_col: label, "n_rows": (labels == label).sum()}
        | dict(zip(MEASURES, rows[labels == label, :5].mean(axis=0)))
        | dict(zip(STORE_FLAGS, rows[labels == label, 5:].sum(axis=0).astype(int)))
        for label in sorted(set(labels))
    ]


def dominant_labels(tickets, labels, location):
    counts = Counter(
        label
        for ticket, label in zip(tickets, labels)
        if ticket["location"] == location in STORES
    )
    return {
        label: size for label, size in counts.items() if size == max(counts.values())
    }, counts.total()


def test_segmentation_matches_hand_computed_values(spark):
    features_df = build_features(
        create_local_dataframe(spark, SIX_TICKETS, LINE_SCHEMA)
    )
    result = segment(features_df, search=KMeansSearch(2))
    assert [row[KMEANS_LABEL] for row in sorted(result.labelled().collect())] == [
        1,
        1,
        1,
        0,
        0,
        0,
    ]
    night, noon = sorted(result.profile().collect())
    assert night[1:10] == (3, 1, 0, 0, 2, 22, 0, 1, 2)
    assert noon[1:10] == pytest.approx((3, 4 / 3, 4 / 3, 1, 0, 12, 2, 1, 0))
    assert night.sse + noon.sse == pytest.approx(28)


def test_existing_label_column_is_ignored_unless_listed_as_feature(spark):
    labelled_df = segment(
        build_features(create_local_dataframe(spark, SIX_TICKETS, LINE_SCHEMA)),
        search=KMeansSearch(2),
    ).labelled()
    assert segment(labelled_df, search=KMeansSearch(1)).fit.inertia == pytest.approx(
        569 / 3
    )
    resegmented = segment(labelled_df, [*FEATURES, KMEANS_LABEL], KMeansSearch(1))
    assert resegmented.fit.inertia == pytest.approx(569 / 3 + 6 / 4)
    assert [row[KMEANS_LABEL] for row in resegmented.labelled().collect()] == [0] * 6


def test_report_uses_custom_aggregations_and_column_order(spark, tmp_path, out_dir):
    segmentation.kmeans_segment_report(
        spark,
        made_up.write_tables(tmp_path / "data", {"ticket_lines": SIX_TICKETS}),
        out_dir,
        k=2,
        method="random",
        summaries={
            "burger": "max",
            "location": F.count_distinct,
            "fries": "sum",
            "hour": "median",
        },
        order=["hour", "fries", "location"],
        report_name="mine",
    )
    assert [list(row.items()) for row in read_csv_report(out_dir, "mine")] == [
        [(KMEANS_LABEL, "0"), ("hour", "22.0"), ("fries", "0"), ("location", "2")],
        [(KMEANS_LABEL, "1"), ("hour", "12.0"), ("fries", "4"), ("location", "2")],
    ]


def test_kmeans_reports_and_export_match_saved_model(spark, data_dir, out_dir):
    tickets = compute_reference_features(data_dir)
    rows = to_matrix(tickets)
    report_df = segmentation.kmeans_segment_report(spark, data_dir, out_dir)
    labels = brute_force.assign_nearest_centres(
        rows, KMeansModel.load(spark, f"{out_dir}/kmeans_model").centres
    )[0]
    assert brute_force.scatter(rows, labels) <= 1.01 * brute_force.scatter(
        rows, brute_force.assign_hour_bands(rows)
    )
    profile = expected_profile(rows, labels, KMEANS_LABEL)
    for row in profile:
        row["sse"] = rows[labels == row[KMEANS_LABEL]].var(axis=0).sum() * row["n_rows"]
    assert_rows_equal(report_df, profile)
    assert list(read_csv_report(out_dir, "cluster_summary")[0]) == [
        KMEANS_LABEL,
        *FEATURES,
    ]

    expected_tagged = [
        ticket
        | {
            KMEANS_LABEL: label,
            "store": ticket["location"] if ticket["location"] in STORES else None,
        }
        for ticket, label in zip(tickets, labels)
    ]
    assert_rows_equal(
        segmentation.tagged_tickets_export(spark, data_dir, out_dir), expected_tagged
    )

    expected = []
    columns = ("store", KMEANS_LABEL, "store_rows", "segment_rows", "segment_hour")
    for site in run_reference_sql(STORE_SITES, data_dir):
        dominant, total = dominant_labels(tickets, labels, site["location"])
        matches = [
            (site["location"], j, total, size, rows[labels == j, 4].mean())
            for j, size in dominant.items()
        ]
        expected += [
            site | dict(zip(columns, match)) for match in matches or [[None] * 5]
        ]
    assert_rows_equal(segmentation.store_segments(spark, data_dir, out_dir), expected)
    assert len(read_csv_report(out_dir, "store_locations")) == len(expected)


def test_split_profiles_match_subset_totals_with_low_sse(spark, data_dir, out_dir):
    tickets = compute_reference_features(data_dir)
    get_key = itemgetter(*TICKET_KEY)
    subset_by_key = {
        get_key(row): row["subset"]
        for row in records(train_test_split(spark, data_dir))
    }
    result = records(segmentation.kmeans_split_profiles(spark, data_dir, out_dir))
    for subset in ("train", "test", "all"):
        rows = to_matrix(
            [
                ticket
                for ticket in tickets
                if subset in ("all", subset_by_key[get_key(ticket)])
            ]
        )
        profile = to_matrix(
            [row for row in result if row["subset"] == subset],
            ["n_rows", *STORE_FLAGS, "sse"],
        )
        *totals, sse = profile.sum(axis=0)
        assert totals == [len(rows), *rows[:, 5:].sum(axis=0)]
        assert sse <= 1.01 * brute_force.scatter(
            rows, brute_force.assign_hour_bands(rows)
        )
    assert sum(row["n_rows"] for row in result if row["subset"] == "test") == -(
        -33 * len(tickets) // 100
    )
    for name in ("train_cluster_summary", "test_cluster_summary", "cluster_summary"):
        assert [row[KMEANS_LABEL] for row in read_csv_report(out_dir, name)] == [
            "0",
            "1",
            "2",
        ]


def test_elbow_curve_inertia_is_correct_and_within_baseline_bounds(
    spark, data_dir, out_dir
):
    rows = to_matrix(compute_reference_features(data_dir))
    curve = records(segmentation.elbow_curve(spark, data_dir, out_dir))
    assert curve[0]["centres"][0] == pytest.approx(rows.mean(axis=0))
    for k, point in enumerate(curve, start=1):
        assert (point["k"], len(point["centres"]), point["n_rows"]) == (k, k, len(rows))
        assert point["inertia"] == pytest.approx(
            brute_force.assign_nearest_centres(rows, point["centres"])[1].sum()
        )
        assert point["inertia"] <= 1.01 * brute_force.scatter(
            rows, brute_force.assign_hour_bands(rows, k)
        )
        reference_centres = brute_force.fit_kmeans(
            rows, [made_up.make_centre((24 * j + 12) // k) for j in range(k)]
        )[0]
        assert (
            point["inertia"]
            <= 1.1
            * brute_force.assign_nearest_centres(rows, reference_centres)[1].sum()
        )
    assert [
        float(row["inertia"]) for row in read_csv_report(out_dir, "elbow_curve")
    ] == [p["inertia"] for p in curve]


def test_gmm_report_matches_saved_model(spark, data_dir, out_dir):
    rows = to_matrix(compute_reference_features(data_dir))
    report_df = segmentation.gmm_segment_report(spark, data_dir, out_dir)
    model = MixtureModel.load(spark, f"{out_dir}/gmm_model")
    responsibilities, log_density = brute_force.posteriors(
        rows, model.weights, model.means, model.covariances
    )
    expected = [
        row
        | {
            "weight": model.weights[row[GMM_LABEL]],
            "converged": True,
            "mean_log_likelihood": log_density.mean(),
        }
        for row in expected_profile(rows, responsibilities.argmax(axis=1), GMM_LABEL)
    ]
    assert_rows_equal(report_df, expected, tolerance=1e-7)
    assert list(read_csv_report(out_dir, "gmm_cluster_summary")[0]) == [
        GMM_LABEL,
        *FEATURES,
    ]


def test_full_run_outputs_are_consistent_after_failure_and_restart(
    spark, odd_dir, out_dir
):
    with stopped_at(segmentation, "write_summary_csv", 3):
        segmentation.segmentation_full_run(spark, odd_dir, out_dir, seed=1)
    assert not json.loads(Path(out_dir, "run.json").read_text())["complete"]
    result = records(segmentation.segmentation_full_run(spark, odd_dir, out_dir))
    assert json.loads(Path(out_dir, "run.json").read_text())["complete"]

    tickets = compute_reference_features(odd_dir)
    rows = to_matrix(tickets)
    store_counts = {
        report: to_matrix(
            [row for row in result if row["report"] == report], STORE_FLAGS
        )
        .sum(axis=0)
        .tolist()
        for report in ("train", "test", "all", "mixture")
    }
    assert (
        store_counts["all"]
        == store_counts["mixture"]
        == rows[:, 5:].sum(axis=0).tolist()
    )
    assert (
        np.add(store_counts["train"], store_counts["test"]).tolist()
        == store_counts["all"]
    )

    tagged = read_csv_report(out_dir, "clustering_output")
    labels = np.array([int(row[KMEANS_LABEL]) for row in tagged])
    profile = [
        {"report": "all"} | row
        for row in expected_profile(to_matrix(tagged), labels, "segment")
    ]
    assert sum(row.pop("n_rows") for row in profile) == len(rows)
    assert_rows_equal([row for row in result if row["report"] == "all"], profile)
    assert {
        (row["store"], int(row[KMEANS_LABEL]))
        for row in read_csv_report(out_dir, "store_locations")
        if row["store"]
    } == {
        (store, label)
        for store in STORES
        for label in dominant_labels(tagged, labels, store)[0]
    }
    assert [row["k"] for row in read_csv_report(out_dir, "elbow_curve")] == list(
        "123456789"
    )
    assert json.loads(Path(out_dir, "gmm_model", "fit.json").read_text())["converged"]


def test_configured_run_infers_stores_and_produces_consistent_reports(
    spark, data_dir, out_dir
):
    result = records(segmentation.segmentation_configured_run(spark, data_dir, out_dir))
    get_common_fields = itemgetter(*TICKET_KEY, *MEASURES)
    assert sorted(map(get_common_fields, result)) == sorted(
        map(get_common_fields, compute_reference_features(data_dir))
    )
    counts = Counter((row["location"], row[KMEANS_LABEL]) for row in result)
    for row in result:
        assert (row["store"], row["segment_rows"]) == (
            row["location"],
            counts[row["location"], row[KMEANS_LABEL]],
        )
        assert row["dominant"] == (
            row["segment_rows"]
            == max(counts[row["location"], label] for label in range(4))
        )

    stores = sorted({row["location"] for row in result})
    labels = [row[KMEANS_LABEL] for row in result]
    measures = to_matrix(result, [*MEASURES[:4], "soda", "coffee", "hour"])
    rows = np.hstack(
        [measures, [[row["location"] == store for store in stores] for row in result]]
    )
    assert (
        brute_force.assign_nearest_centres(
            rows, KMeansModel.load(spark, f"{out_dir}/kmeans_model").centres
        )[0].tolist()
        == labels
    )
    assert set(labels) == {0, 1, 2, 3}
    assert brute_force.scatter(rows, labels) <= 1.01 * brute_force.scatter(
        rows, measures[:, -1] // 6
    )


def test_single_ticket_produces_test_set_without_training_set(spark, tmp_path):
    data_dir = made_up.write_tables(tmp_path, {"ticket_lines": [make_line(1)]})
    result = segmentation.segmentation_full_run(spark, data_dir).collect()
    assert sorted((row.report, row.store_1) for row in result) == [
        ("all", 1),
        ("mixture", 1),
        ("test", 1),
    ]
