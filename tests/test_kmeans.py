import itertools
import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import brute_force, made_up
from tests.compare import (
    assert_rows_equal,
    compute_reference_features,
    to_matrix,
    records,
)
from tests.made_up import make_timestamp, make_line
from tests.stops import calls_of, stopped_at
from tillwise.columns import FEATURES, MEASURES, STORE_FLAGS, TICKET_KEY
from tillwise.operators import groups
from tillwise.operators import points as points_module
from tillwise.operators.kmeans import open_vocabulary
from tillwise.operators.kmeans.fit import KMeansFit, StoppingCriteria, refine
from tillwise.operators.kmeans.model import KMeansModel
from tillwise.operators.kmeans.rollout import match_segment_ids
from tillwise.operators.kmeans.sampling import draw_sample
from tillwise.operators.kmeans.seeding import KMeansSearch, find_best_fits
from tillwise.operators.kmeans.starts import initialise_centres
from tillwise.operators.moments import Scaling
from tillwise.operators.points import Points, weighted_points
from tillwise.plans import kmeans_fits
from tillwise.plans.inputs import read_centres, read_features
from tillwise.sources.storage import Journal
from tillwise.sources.tables import read_table, create_local_dataframe


def expected_segments(matrix, initial_model, features=FEATURES):
    centres, rounds = brute_force.fit_kmeans(
        matrix, initial_model.centres[:, : len(features)]
    )
    labels, errors = brute_force.assign_nearest_centres(matrix, centres)
    return [
        {"segment": segment, **dict(zip(features, centres[j]))}
        | {
            "n_rows": (labels == j).sum(),
            "sse": errors[labels == j].sum(),
            "rounds": rounds,
        }
        for j, segment in enumerate(initial_model.segments)
    ]


def test_fit_from_centres_matches_brute_force_and_saved_model_reproduces_labels(
    spark, data_dir, out_dir
):
    expected = expected_segments(
        to_matrix(compute_reference_features(data_dir)), read_centres(spark, data_dir)
    )
    assert_rows_equal(
        kmeans_fits.kmeans_fit_from_centres(spark, data_dir, out_dir), expected
    )

    labelled_df = KMeansModel.load(spark, f"{out_dir}/kmeans_model").assign(
        read_features(spark, data_dir)
    )
    assert dict(labelled_df.groupBy("segment").count().collect()) == {
        row["segment"]: row["n_rows"] for row in expected
    }


def test_interrupted_fit_resumes_only_on_same_input(
    spark, sample_dir, odd_dir, out_dir
):
    expected = expected_segments(
        to_matrix(compute_reference_features(sample_dir)),
        read_centres(spark, sample_dir),
    )
    with stopped_at(Points, "summarise", 3):
        kmeans_fits.kmeans_fit_from_centres(spark, sample_dir, out_dir)
    with calls_of(Points, "summarise") as summarise_calls:
        assert_rows_equal(
            kmeans_fits.kmeans_fit_from_centres(spark, sample_dir, out_dir), expected
        )
    assert len(summarise_calls) == expected[0]["rounds"] + 1 - 2

    expected = expected_segments(
        to_matrix(compute_reference_features(odd_dir)), read_centres(spark, odd_dir)
    )
    assert_rows_equal(
        kmeans_fits.kmeans_fit_from_centres(spark, odd_dir, out_dir), expected
    )


def test_best_of_trials_matches_brute_force(spark, data_dir, out_dir):
    matrix = to_matrix(compute_reference_features(data_dir))
    expected = []
    centres_by_trial = {}
    trials = KMeansModel.several_from_table(
        read_table(spark, data_dir, "trial_centres"), "trial_id"
    )
    for trial_id, initial_model in trials.items():
        segments = expected_segments(matrix, initial_model)
        sizes, centres_by_trial[trial_id] = [
            row["n_rows"] for row in segments
        ], to_matrix(segments)
        expected.append(
            {
                "trial_id": trial_id,
                "rounds": segments[0]["rounds"],
                "inertia": sum(row["sse"] for row in segments),
            }
            | {"smallest_segment": min(sizes), "largest_segment": max(sizes)}
        )
    min_inertia = min(row["inertia"] for row in expected)
    best_trial_id = min(
        row["trial_id"]
        for row in expected
        if row["inertia"] <= min_inertia * (1 + 1e-9)
    )

    result = kmeans_fits.kmeans_best_of_trials(spark, data_dir, out_dir)
    assert_rows_equal(
        result, [row | {"best": row["trial_id"] == best_trial_id} for row in expected]
    )
    assert KMeansModel.load(spark, f"{out_dir}/kmeans_model").centres == pytest.approx(
        centres_by_trial[best_trial_id]
    )


def brute_force_assignment(overlap, new_ids, old_ids):
    n_pairs = min(len(new_ids), len(old_ids))
    choices = itertools.product(
        itertools.combinations(new_ids, n_pairs),
        itertools.permutations(old_ids, n_pairs),
    )
    pairings = (list(zip(*choice)) for choice in choices)
    best_pairing = dict(
        min(
            pairings,
            key=lambda pairing: (-sum(overlap[pair] for pair in pairing), pairing),
        )
    )
    unused_ids = itertools.count(max(old_ids) + 1)
    return {
        segment: best_pairing[segment] if segment in best_pairing else next(unused_ids)
        for segment in new_ids
    }


def test_segment_id_mapping_matches_brute_force():
    rng = random.Random(0)
    for _ in range(300):
        new_ids, old_ids = (
            sorted(rng.sample(range(-3, 9), rng.randint(1, 5))) for _ in range(2)
        )
        overlap = Counter(
            {
                pair: rng.choice([0, 0, 1, 2, 7])
                for pair in itertools.product(new_ids, old_ids)
            }
        )
        assert match_segment_ids(overlap, new_ids, old_ids) == brute_force_assignment(
            overlap, new_ids, old_ids
        )


def test_rollout_relabels_every_row_and_saved_model_reproduces_labels(
    spark, data_dir, out_dir
):
    tickets = compute_reference_features(data_dir)
    old_model = read_centres(spark, data_dir)
    kmeans_fits.kmeans_best_of_trials(spark, data_dir, f"{out_dir}/trials")
    new_model = KMeansModel.load(spark, f"{out_dir}/trials/kmeans_model")
    old_labels, new_labels = (
        np.take(
            m.segments,
            brute_force.assign_nearest_centres(to_matrix(tickets), m.centres)[0],
        )
        for m in (old_model, new_model)
    )
    id_mapping = brute_force_assignment(
        Counter(zip(new_labels, old_labels)), new_model.segments, old_model.segments
    )
    expected = [
        {name: ticket[name] for name in TICKET_KEY}
        | {
            "old_segment": old_id,
            "fitted_segment": new_id,
            "segment": id_mapping[new_id],
        }
        for ticket, old_id, new_id in zip(tickets, old_labels, new_labels)
    ]
    result = kmeans_fits.segment_model_rollout(spark, data_dir, out_dir)
    assert_rows_equal(result, expected)
    labelled_df = KMeansModel.load(spark, f"{out_dir}/kmeans_model").assign(
        read_features(spark, data_dir)
    )
    assert_rows_equal(
        labelled_df.select(*TICKET_KEY, "segment"),
        result.select(*TICKET_KEY, "segment"),
    )
    assert (
        dict(
            row[:2]
            for row in spark.read.parquet(f"{out_dir}/segment_pairing").collect()
        )
        == id_mapping
    )


def test_fixed_start_elbow_matches_brute_force(spark, data_dir):
    matrix = to_matrix(compute_reference_features(data_dir))
    expected = []
    for k in range(1, 10):
        centres, rounds = brute_force.fit_kmeans(
            matrix,
            [made_up.make_centre(math.floor((24 * j + 12) / k)) for j in range(k)],
        )
        inertia = brute_force.assign_nearest_centres(matrix, centres)[1].sum()
        ratio = inertia / expected[-1]["inertia"] if expected else None
        expected.append({"k": k, "rounds": rounds, "inertia": inertia, "ratio": ratio})
    assert_rows_equal(kmeans_fits.elbow_curve_fixed_start(spark, data_dir), expected)


def test_seeded_restarts_report_correct_inertia_and_save_best_model_per_method(
    spark, data_dir, out_dir
):
    matrix = to_matrix(compute_reference_features(data_dir))
    result = records(kmeans_fits.kmeans_seeded_restarts(spark, data_dir, out_dir))
    for method in ("k-means++", "random"):
        fits = [fit for fit in result if fit["method"] == method]
        assert [fit["restart"] for fit in fits] == list(range(10))
        for fit in fits:
            assert fit["inertia"] == pytest.approx(
                brute_force.assign_nearest_centres(matrix, fit["centres"])[1].sum()
            )
        (best_inertia,) = (fit["inertia"] for fit in fits if fit["best"])
        assert best_inertia == min(fit["inertia"] for fit in fits)
        assert best_inertia <= 1.01 * brute_force.scatter(
            matrix, brute_force.assign_hour_bands(matrix)
        )
        saved_model = KMeansModel.load(spark, f"{out_dir}/kmeans_models/{method}")
        assert brute_force.assign_nearest_centres(matrix, saved_model.centres)[
            1
        ].sum() == pytest.approx(best_inertia)


@pytest.mark.parametrize("in_memory", [1000, 3], ids=["in memory", "by joins"])
def test_open_vocabulary_matches_explicit_one_hot_encoding(
    spark, data_dir, out_dir, monkeypatch, in_memory
):
    monkeypatch.setattr(open_vocabulary, "MAX_VOCABULARY_IN_MEMORY", in_memory)
    tickets = compute_reference_features(data_dir)
    locations = sorted({ticket["location"] for ticket in tickets})
    matrix = np.hstack(
        [
            to_matrix(tickets, MEASURES),
            [[t["location"] == name for name in locations] for t in tickets],
        ]
    )
    result = kmeans_fits.kmeans_open_vocabulary(spark, data_dir, out_dir)

    model = open_vocabulary.OpenVocabularyModel.load(
        spark, f"{out_dir}/open_vocabulary_model"
    )
    vocabulary, *proportions = zip(*sorted(model.vocabulary.collect()))
    assert list(vocabulary) == locations
    centres = np.hstack([model.numeric.centres, proportions])
    assert brute_force.fit_kmeans(matrix, centres)[1] == 1
    labels, errors = brute_force.assign_nearest_centres(matrix, centres)
    expected = [
        {
            "segment": j,
            "feature": name,
            "mean": values.mean(),
            "n_rows": len(values),
            "sse": values.var() * len(values),
        }
        for j in set(labels)
        for name, values in zip(
            [*MEASURES, *(f"store_{name}" for name in locations)], matrix[labels == j].T
        )
    ]
    assert_rows_equal(result, expected)
    assert brute_force.scatter(matrix, labels) <= 1.01 * brute_force.scatter(
        matrix, brute_force.assign_hour_bands(matrix)
    )
    inertia = (
        model.assign(read_features(spark, data_dir))
        .agg(F.sum("squared_distance"))
        .first()[0]
    )
    assert inertia == pytest.approx(errors.sum())


def test_open_vocabulary_in_memory_and_join_paths_agree_when_clustered_by_store(
    spark, monkeypatch
):
    counts_df = spark.range(3000).selectExpr(
        "string(if(id % 10 = 0, id % 70, id % 3)) AS location",
        "id % 7 / 5 AS a",
        "1L AS n_rows",
    )
    in_memory_model = open_vocabulary.fit_open_vocabulary(counts_df, ["a"], "location")
    monkeypatch.setattr(open_vocabulary, "MAX_VOCABULARY_IN_MEMORY", 2)
    join_model = open_vocabulary.fit_open_vocabulary(counts_df, ["a"], "location")
    assert_rows_equal(join_model.vocabulary, in_memory_model.vocabulary)
    assert join_model.numeric.centres == pytest.approx(in_memory_model.numeric.centres)
    top_stores_df = (
        join_model.assign(counts_df.filter("location IN ('0', '1', '2')"))
        .select("location", "segment")
        .distinct()
    )
    assert sorted(row.segment for row in top_stores_df.collect()) == [0, 1, 2]


def test_standardised_fit_matches_brute_force(spark, data_dir, out_dir):
    matrix = to_matrix(compute_reference_features(data_dir))
    initial_model = read_centres(spark, data_dir)
    offsets = np.r_[matrix.mean(axis=0)[:5], np.zeros(9)]
    scales = np.r_[matrix.std(axis=0)[:5], np.ones(9)]
    centres, rounds = brute_force.fit_kmeans(
        (matrix - offsets) / scales, (initial_model.centres - offsets) / scales
    )
    labels, errors = brute_force.assign_nearest_centres(
        (matrix - offsets) / scales, centres
    )
    expected = [
        {"segment": initial_model.segments[j], "n_rows": (labels == j).sum()}
        | dict(zip(MEASURES, matrix[labels == j, :5].mean(axis=0)))
        | dict(zip(STORE_FLAGS, matrix[labels == j, 5:].sum(axis=0).astype(int)))
        | {"sse": errors[labels == j].sum(), "rounds": rounds}
        for j in set(labels)
    ]
    assert_rows_equal(
        kmeans_fits.kmeans_standardised(spark, data_dir, out_dir), expected
    )
    assert Scaling.load(spark, f"{out_dir}/kmeans_model").scales == pytest.approx(
        scales
    )


@pytest.mark.parametrize(
    ("in_task", "per_wave"),
    [(100_000, 500), (20, 500), (20, 3)],
    ids=["small", "large", "waves"],
)
def test_per_store_fits_match_brute_force_on_every_execution_path(
    spark, odd_dir, monkeypatch, in_task, per_wave
):
    monkeypatch.setattr(groups, "MAX_ROWS_IN_TASK", in_task)
    monkeypatch.setattr(groups, "GROUPS_PER_WAVE", per_wave)
    tickets = compute_reference_features(odd_dir)
    initial_model = read_centres(spark, odd_dir)
    expected = [
        {"location": location} | segment
        for location in {ticket["location"] for ticket in tickets}
        for segment in expected_segments(
            to_matrix(
                [ticket for ticket in tickets if ticket["location"] == location],
                MEASURES,
            ),
            initial_model,
            MEASURES,
        )
    ]
    assert_rows_equal(kmeans_fits.kmeans_per_store(spark, odd_dir), expected)


def expected_months(spark, data_dir):
    tickets = compute_reference_features(data_dir)
    model = read_centres(spark, data_dir)
    expected = []
    months = np.array(
        [ticket["order_timestamp"].date().replace(day=1) for ticket in tickets]
    )
    for month in sorted(set(months)):
        segments = expected_segments(to_matrix(tickets)[months == month], model)
        for segment, drift in zip(
            segments, np.linalg.norm(to_matrix(segments) - model.centres, axis=1)
        ):
            segment_fields = {
                name: segment[name] for name in ("segment", *FEATURES, "n_rows")
            }
            expected.append(
                {
                    "month_start": month,
                    **segment_fields,
                    "drift": drift,
                    "rounds": segment["rounds"],
                }
            )
        model = model.moved_to(to_matrix(segments))
    return expected


def test_monthly_refit_resumes_from_last_committed_month(spark, sample_dir, out_dir):
    with stopped_at(Journal, "put", 8):
        kmeans_fits.kmeans_monthly_refit(spark, sample_dir, out_dir)
    with calls_of(Journal, "put") as commits:
        assert_rows_equal(
            kmeans_fits.kmeans_monthly_refit(spark, sample_dir, out_dir),
            expected_months(spark, sample_dir),
        )
    assert len(commits) == 12 - 7


def test_monthly_refit_recomputes_months_affected_by_late_lines_or_changed_centres(
    spark, tmp_path, out_dir
):
    history = [
        make_line(n, count=n % 3, time=make_timestamp(n % 24, month=1 + n % 4))
        for n in range(60)
    ]
    data_dir = made_up.write_tables(tmp_path / "data", {"ticket_lines": history})
    kmeans_fits.kmeans_monthly_refit(spark, data_dir, out_dir)
    made_up.add_file_atomically(
        data_dir,
        "ticket_lines",
        [make_line(100, count=9, time=make_timestamp(5, month=3))],
    )
    with calls_of(Journal, "put") as commits:
        assert_rows_equal(
            kmeans_fits.kmeans_monthly_refit(spark, data_dir, out_dir),
            expected_months(spark, data_dir),
        )
    assert [version["period"] for _, _, version in commits] == [
        "2025-03-01",
        "2025-04-01",
    ]
    made_up.add_file_atomically(
        data_dir, "segment_centres", [(1, *made_up.make_centre(8))]
    )
    assert_rows_equal(
        kmeans_fits.kmeans_monthly_refit(spark, data_dir, out_dir),
        expected_months(spark, data_dir),
    )


def test_monthly_refit_distributes_large_months(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(groups, "MAX_ROWS_IN_TASK", 20)
    assert_rows_equal(
        kmeans_fits.kmeans_monthly_refit(spark, odd_dir),
        expected_months(spark, odd_dir),
    )


def test_holdout_check_matches_brute_force(spark, data_dir):
    tickets = sorted(
        compute_reference_features(data_dir),
        key=lambda t: (t["order_timestamp"], t["ticket_id"], t["location"]),
    )
    initial_model = read_centres(spark, data_dir)
    n_test = -(-33 * len(tickets) // 100)
    train = to_matrix(tickets[:-n_test])
    test = to_matrix(tickets[-n_test:])
    (train_labels, train_errors), (test_labels, test_errors) = (
        brute_force.assign_nearest_centres(
            test, brute_force.fit_kmeans(matrix, initial_model.centres)[0]
        )
        for matrix in (train, test)
    )
    expected = [
        {
            "train_segment": initial_model.segments[i],
            "test_segment": initial_model.segments[j],
            "n_rows": n_rows,
        }
        | {"train_sse": train_errors[(train_labels == i) & (test_labels == j)].sum()}
        | {
            "test_sse": test_errors[(train_labels == i) & (test_labels == j)].sum(),
            "agreement": (train_labels == test_labels).mean(),
        }
        for (i, j), n_rows in Counter(zip(train_labels, test_labels)).items()
    ]
    assert_rows_equal(kmeans_fits.kmeans_holdout_check(spark, data_dir), expected)


def test_sampled_fit_scores_every_row_exactly(spark, data_dir):
    matrix = to_matrix(compute_reference_features(data_dir))
    result = records(kmeans_fits.kmeans_sampled_fit(spark, data_dir))
    labels, errors = brute_force.assign_nearest_centres(matrix, to_matrix(result))
    assert [row["n_rows"] for row in result] == np.bincount(labels).tolist()
    assert [row["sse"] for row in result] == pytest.approx(np.bincount(labels, errors))
    assert errors.sum() <= 1.02 * brute_force.scatter(
        matrix, brute_force.assign_hour_bands(matrix)
    )


def test_tree_aggregation_gives_same_seeded_fit(spark, monkeypatch):
    df = spark.range(3000).selectExpr("id % 7 * 10 + id % 3 AS a", "id % 101 AS `b.c`")
    with weighted_points(df, ["a", "b.c"]) as points:
        (baseline_fit,) = find_best_fits(points, [KMeansSearch(4, restarts=2)])
    monkeypatch.setattr(points_module, "MIN_POINTS_PER_TASK", 10)
    monkeypatch.setattr(points_module, "FAN_IN", 2)
    with weighted_points(df.repartition(5), ["a", "b.c"]) as points:
        assert points.partitions == spark.sparkContext.defaultParallelism
        (tree_fit,) = find_best_fits(points, [KMeansSearch(4, restarts=2)])
    assert tree_fit.centres.tolist() == baseline_fit.centres.tolist()


def test_fit_recovers_from_checkpoint_after_cache_loss_without_rereading_input(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    with weighted_points(
        spark.range(100).mapInArrow(count_rows, "id bigint"), ["id"]
    ) as points:
        (fit,) = refine(
            points,
            [KMeansFit(np.array([[0.0], [1.0]]))],
            after_pass=spark.catalog.clearCache,
        )
    assert (
        fit.centres.tolist()
        == brute_force.fit_kmeans(np.arange(100.0)[:, None], [[0], [1]])[0].tolist()
    )
    assert rows_read.value == 100


def test_sample_preserves_total_weight_and_includes_outlier(spark):
    df = spark.range(50_000).selectExpr("if(id = 7, 1e6, id / 1000) AS a")
    with weighted_points(df, ["a"]) as points:
        sample = draw_sample(points, 500, seed=1)
    assert len(sample.weights) == 500
    assert sample.weights.sum() == pytest.approx(50_000, rel=0.15)
    assert sample.weights[sample.values[0] == 1e6].tolist() == [1]


def sample_initial_centres(df, search):
    initialisers = search.starts(seed=3)
    with weighted_points(df, ["a"]) as points:
        initialise_centres(points, initialisers)
    return np.array([initialiser.centres().ravel() for initialiser in initialisers])


def test_random_init_samples_rows_uniformly_and_independently(spark):
    # A quarter of the rows share one value; the other 15,000 are distinct.
    centres = sample_initial_centres(
        spark.range(20_000).selectExpr("greatest(id, 4999) AS a"),
        KMeansSearch(2, "random", 1000),
    )
    assert np.bincount(centres.ravel().astype(int) // 5000) == pytest.approx(
        [500] * 4, abs=65
    )
    assert len(np.unique(centres)) > 1350 and abs(np.corrcoef(centres.T)[0, 1]) < 0.1


def test_random_init_samples_without_replacement(spark):
    centres = sample_initial_centres(
        create_local_dataframe(spark, zip([1, 1, 2, 3]), "a int"),
        KMeansSearch(4, "random", 20),
    )
    assert (np.sort(centres) == [1, 1, 2, 3]).all()


@pytest.mark.parametrize("method", ["k-means++", "random"])
def test_init_is_independent_of_partitioning_and_can_select_any_point(
    spark, monkeypatch, method
):
    df = spark.range(30_000).selectExpr("if(id = 12345, 1e9, id) AS a")
    centres = sample_initial_centres(df, KMeansSearch(3, method))
    monkeypatch.setattr(points_module, "MIN_POINTS_PER_TASK", 100)
    assert (
        sample_initial_centres(df.repartition(7), KMeansSearch(3, method)) == centres
    ).all()
    assert (centres[:, 1] == 1e9).all() == (method == "k-means++")


def test_no_empty_segments_given_enough_distinct_rows(spark):
    with weighted_points(
        spark.range(100_000).selectExpr("if(id < 4, id, 0) AS a"), ["a"]
    ) as points:
        (fit,) = find_best_fits(points, [KMeansSearch(4, "random")])
    assert fit.sizes.tolist() == [99_997, 1, 1, 1]


@pytest.mark.parametrize("method", ["k-means++", "random"])
def test_more_segments_than_distinct_rows(spark, method):
    with weighted_points(spark.range(10).selectExpr("id % 2 AS a"), ["a"]) as points:
        (fit,) = find_best_fits(points, [KMeansSearch(4, method)])
    assert fit.inertia == 0
    assert sorted(fit.sizes) == [0, 0, 5, 5]


def test_large_value_does_not_reduce_precision_for_other_rows(spark):
    with weighted_points(
        create_local_dataframe(spark, [(5,), (7_000_000_001,)], "a bigint"), ["a"]
    ) as points:
        (fit,) = refine(points, [KMeansFit(np.array([[1.0], [4.0], [9.0]]))])
    assert (fit.centres.tolist(), fit.errors.tolist()) == (
        [[1], [5], [7_000_000_001]],
        [0, 0, 0],
    )


def test_fit_stops_at_max_rounds(spark):
    with weighted_points(spark.range(100), ["id"]) as points:
        (fit,) = refine(
            points,
            [KMeansFit(np.array([[0.0], [1.0]]))],
            StoppingCriteria(max_rounds=1),
        )
    assert (fit.rounds, fit.centres.tolist(), fit.sizes.tolist()) == (
        1,
        [[0], [50]],
        [26, 74],
    )


def test_single_centre_has_null_margin_and_label_preserves_other_columns(spark):
    model = KMeansModel.numbered(["a"], [[1]])
    df = create_local_dataframe(spark, [(3, "mine")], "a int, margin string")
    assert records(model.assign(df)) == [
        {"a": 3, "segment": 0, "squared_distance": 4, "margin": None}
    ]
    assert records(model.label(df, "kind")) == [{"a": 3, "margin": "mine", "kind": 0}]


@pytest.mark.parametrize(
    ("rows", "schema", "complaint"),
    [
        ([], "segment bigint, a double", "at least one"),
        ([(0, 1.0)], "segment bigint, b double", "lack the column"),
        ([(0, made_up.NAN)], "segment bigint, a double", "finite"),
        ([(0, None)], "segment bigint, a double", "finite"),
        ([(0, 1.0), (0, 2.0)], "segment bigint, a double", "distinct"),
    ],
)
def test_rejects_invalid_centres(spark, rows, schema, complaint):
    with pytest.raises(ValueError, match=complaint):
        KMeansModel.from_table(create_local_dataframe(spark, rows, schema), ["a"])


@pytest.mark.parametrize("value", [None, made_up.NAN, made_up.INF])
def test_rejects_null_and_non_finite_features(spark, value):
    with pytest.raises(ValueError, match="finite"), weighted_points(
        create_local_dataframe(spark, [(value,)], "a double"), ["a"]
    ):
        pass
