"""Test jobs against hand-computed results for a few tickets and readings with ties, nulls and an empty segment."""

import math
from datetime import date

import pytest

from tests import made_up
from tests.compare import assert_rows_equal
from tests.made_up import NAN, make_timestamp, make_line
from tillwise.plans import features, ingest, kmeans_fits, segment_reports, waiting_times

MONDAY = make_timestamp(8, day=6)
LINES = [
    *[make_line(1, "burger", 2, "1", make_timestamp(8))] * 2,
    # Equidistant from the centres at hours 8 and 16.
    make_line(2, "burger", 2, "1", make_timestamp(12)),
    *[
        make_line(3, "fries", 1, "2", make_timestamp(16)),
        make_line(3, "tea", None, "2", MONDAY, lat=NAN),
    ],
    *[
        make_line(4, "burger", 1, "9", make_timestamp(9)),
        make_line(4, "burger", 3, "9", make_timestamp(9)),
    ],
    *[
        make_line(5, "tea", -1, "kiosk", make_timestamp(16)),
        make_line(None, location="3"),
    ],
]
CENTRES = [
    (segment, *made_up.make_centre(hour, (0, 0, 0, 0)))
    for segment, hour in enumerate([8, 16, 1000])
]
WAIT_TIMES = {1: [0, 2, 14, 16], 2: [None, NAN], 3: [14, 16], None: [0, 2]}
INITIAL_PARAMETERS = [
    (1, 15, 1, 1, 1, 0.5),
    (2, 15, 1, 1, 1, 0.25),
    (3, 8, 500, 1, 1, 0.5),
    (4, 15, 1, 0, 1, 0.5),
]

# The log density of a standard normal at its mean and one standard deviation from it.
LOG_PDF_AT_MEAN = -math.log(2 * math.pi) / 2
LOG_PDF_AT_ONE_STD = LOG_PDF_AT_MEAN - 0.5
LOG_HALF = math.log(0.5)

EXPECTED = {
    ingest.ticket_conflicts: [
        (1, 2, 1, 1, 0, 1, 1, make_timestamp(8), make_timestamp(8)),
        (3, 2, 2, 0, 0, 2, 1, make_timestamp(16), MONDAY),
        (4, 2, 1, 1, 1, 1, 1, make_timestamp(9), make_timestamp(9)),
    ],
    ingest.distinct_ticket_headers: [
        *[
            (1, "1", make_timestamp(8), 8),
            (2, "1", make_timestamp(12), 12),
            (3, "2", make_timestamp(16), 16),
        ],
        *[
            (3, "2", MONDAY, 8),
            (4, "9", make_timestamp(9), 9),
            (5, "kiosk", make_timestamp(16), 16),
        ],
    ],
    ingest.distinct_stores: [
        ("2", None, -41.0),
        *((name, 31.0, -41.0) for name in ("1", "2", "3", "9", "kiosk")),
    ],
    features.pivot_item_counts: [
        (1, 3, [0], [2]),
        (2, 3, [0], [2]),
        (3, 3, [1], [1]),
        (5, 3, [2], [-1]),
    ],
    features.onehot_encode: [
        *[
            (1, "1", make_timestamp(8), [1, 0, 0], "1"),
            (2, "1", make_timestamp(12), [1, 0, 0], "1"),
            (3, "2", make_timestamp(16), [0, 1, 0], "2"),
        ],
        *[
            (3, "2", MONDAY, [0, 1, 0], "2"),
            (5, "kiosk", make_timestamp(16), [0, 0, 1], "kiosk"),
        ],
    ],
    kmeans_fits.kmeans_inertia: [(1, 3, 2, 5, 30.0), (2, 2, 1, 5, 158.0)],
    segment_reports.store_modal_segment: [
        ("1", 31.0, -41.0, "1", 0, 2, 2),
        *(
            ("2", lat, -41.0, "2", segment, 2, 1)
            for lat in (31.0, None)
            for segment in (0, 1)
        ),
        *((name, 31.0, -41.0, None, None, None, None) for name in ("3", "9", "kiosk")),
    ],
    segment_reports.store_segment_changes: [
        *[
            ("1", date(2024, 12, 30), 2, [0], 1.0, None, 1),
            ("kiosk", date(2024, 12, 30), 1, [1], 1.0, None, 1),
        ],
        *[
            ("2", date(2024, 12, 30), 1, [1], 1.0, None, 1),
            ("2", date(2025, 1, 6), 1, [0], 1.0, True, 1),
        ],
    ],
    segment_reports.segment_outliers: [
        *[
            (0, 1, 2, "1", make_timestamp(12), 21.0, "hour"),
            (0, 2, 1, "1", make_timestamp(8), 5.0, "burger"),
        ],
        *[
            (0, 3, 3, "2", MONDAY, 2.0, "fries"),
            (1, 1, 3, "2", make_timestamp(16), 2.0, "fries"),
        ],
        (1, 2, 5, "kiosk", make_timestamp(16), 0.0, "burger"),
    ],
    segment_reports.segment_top_baskets: [
        *[(0, 1, 2, 0, 0, 0, 2, 2 / 3, 5 / 3), (0, 2, 0, 1, 0, 0, 1, 1 / 3, 5 / 6)],
        *[(1, 1, 0, 0, 0, 0, 1, 0.5, 2.5), (1, 2, 0, 1, 0, 0, 1, 0.5, 1.25)],
    ],
    waiting_times.em_classify_readings: [
        *[
            (1, 2, 2, 0, 15.0, 1.0, 0.5),
            (2, 0, 0, 2, None, None, None),
            (3, 2, 0, 0, 15.0, None, 0.0),
        ]
    ],
    waiting_times.em_log_likelihood: [
        (1, True, 8, 8 * (LOG_PDF_AT_ONE_STD + LOG_HALF), 0.0),
        (
            2,
            True,
            8,
            8 * LOG_PDF_AT_ONE_STD + 4 * math.log(3 / 16),
            4 * math.log(4 / 3),
        ),
        (3, True, 8, 8 * (LOG_PDF_AT_MEAN + LOG_HALF) - 200, 196.0),
        (4, False, 8, None, None),
    ],
    waiting_times.em_update: [
        (trial, 4.0, 4.0, 15.0, 1.0, 1.0, 1.0, 0.5) for trial in (1, 2)
    ],
    waiting_times.em_best_of_trials: [
        (
            1,
            "converged",
            1,
            15.0,
            1.0,
            1.0,
            1.0,
            0.5,
            8 * (LOG_PDF_AT_ONE_STD + LOG_HALF),
            True,
        ),
        (
            2,
            "converged",
            2,
            15.0,
            1.0,
            1.0,
            1.0,
            0.5,
            8 * (LOG_PDF_AT_ONE_STD + LOG_HALF),
            False,
        ),
        (
            3,
            "collapsed",
            0,
            8.0,
            500.0,
            1.0,
            1.0,
            0.5,
            8 * (LOG_PDF_AT_MEAN + LOG_HALF) - 200,
            False,
        ),
        (4, "unusable", *[None] * 7, False),
    ],
    waiting_times.em_fit_per_series: [
        (
            1,
            True,
            4,
            1,
            "converged",
            15.0,
            1.0,
            1.0,
            1.0,
            0.5,
            4 * (LOG_PDF_AT_ONE_STD + LOG_HALF),
        ),
        (
            3,
            False,
            2,
            0,
            "collapsed",
            15.0,
            1.0,
            1.0,
            1.0,
            0.25,
            2 * (LOG_PDF_AT_ONE_STD + math.log(0.75)),
        ),
    ],
}


@pytest.fixture(scope="module")
def small_dir(tmp_path_factory):
    wait_times = [(series, x) for series, values in WAIT_TIMES.items() for x in values]
    tables = {
        "ticket_lines": LINES,
        "segment_centres": CENTRES,
        "trial_centres": [
            *((1, *centre) for centre in CENTRES),
            (2, *CENTRES[0]),
            (2, 1, *CENTRES[0][1:]),
        ],
        "readings": [
            (reading_id, series, x, None)
            for reading_id, (series, x) in enumerate(wait_times)
        ],
        "trial_starts": INITIAL_PARAMETERS,
        "series_starts": [INITIAL_PARAMETERS[0], (3, 15, 1, 1, 1, 1)],
    }
    return made_up.write_tables(tmp_path_factory.mktemp("small"), tables)


def assert_rows(result_df, expected_rows):
    assert_rows_equal(
        result_df,
        [dict(zip(result_df.columns, row, strict=True)) for row in expected_rows],
    )


@pytest.mark.parametrize("job", EXPECTED)
def test_job_output_matches_hand_computed_rows(spark, small_dir, job):
    assert_rows(job(spark, small_dir), EXPECTED[job])


def test_burger_count_covariances(spark, small_dir):
    result_df = features.feature_covariance(spark, small_dir)
    expected = [
        *[
            ("burger", "burger", 0.8, 0.96, 1.0, 0.96 / 14.48),
            ("burger", "salad", 0.8, 0.0, None, None),
        ],
        *[
            ("burger", "fries", 0.8, -0.32, -2 / 3, None),
            ("burger", "store_1", 0.8, 0.48, 1.0, None),
        ],
    ]
    assert_rows(
        result_df.filter(
            "feature_a = 'burger' AND feature_b RLIKE 'burger|salad|fries|store_1'"
        ),
        expected,
    )


def test_order_time_peaks_for_bimodal_and_single_ticket_locations(spark, tmp_path):
    timestamps = [
        make_timestamp(5, 30),
        make_timestamp(6, 30),
        make_timestamp(22, 30),
        make_timestamp(23, 30),
    ]
    lines = [
        *(
            make_line(ticket_id, time=timestamp)
            for ticket_id, timestamp in enumerate(timestamps)
        ),
        make_line(9, location="2", time=make_timestamp(0)),
    ]
    result_df = waiting_times.em_order_time_peaks(
        spark, made_up.write_tables(tmp_path, {"ticket_lines": lines})
    )
    expected = [
        ("1", 4, "converged", 23.0, 6.0, 0.5, 0.5, 0.5, 4 * LOG_PDF_AT_ONE_STD),
        (
            "2",
            1,
            "collapsed",
            19.0,
            12.0,
            2.0,
            2.0,
            0.5,
            LOG_PDF_AT_MEAN + 2 * LOG_HALF - 18,
        ),
    ]
    assert_rows(result_df.drop("iterations"), expected)
