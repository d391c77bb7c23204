"""Test that streaming results are independent of micro-batch boundaries and restarts."""

import datetime

import numpy as np
import pytest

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
from tests.test_jobs_against_sql import REFERENCE_SQL
from tillwise.functions.density import PARAMETER_COLUMNS
from tillwise.operators.kmeans.model import KMeansModel
from tillwise.operators.two_gaussians.model import DEFAULT_START
from tillwise.plans.features_sql import COMPLETE_PREDICATE
from tillwise.plans.inputs import read_centres
from tillwise.plans.waiting_times_sql import PARAMETER_TRACE
from tillwise.sources.storage import Journal
from tillwise.sources.tables import LINE_SCHEMA, create_local_dataframe
from tillwise.streaming import lines, readings, segments, tickets
from tillwise.streaming.job import STATE_SETTINGS, stream_files, stream_table
from tillwise.streaming.results_sql import TILL_FILE_TOTALS

SIDE_TABLE_QUERIES = {
    lines.stream_till_ingest: {
        "till_ingest/till_lines": f"SELECT sum(n_ok) AS n FROM ({TILL_FILE_TOTALS})",
        "till_ingest/till_quarantine": f"SELECT sum(n_malformed + n_incomplete) AS n FROM ({TILL_FILE_TOTALS})",
    },
    lines.stream_line_upserts: {
        "line_upserts/incomplete_updates": f"SELECT count(*) AS n FROM line_updates WHERE NOT ({COMPLETE_PREDICATE})"
    },
    lines.stream_hourly_item_counts: {},
    tickets.stream_ticket_tagging: {
        "ticket_tagging/incomplete_lines": f"SELECT count(*) AS n FROM ticket_lines WHERE NOT ({COMPLETE_PREDICATE})"
    },
    tickets.stream_store_segments: {},
    readings.stream_mixture_monitor: {},
}
JOB_CLASSES = {
    lines.stream_till_ingest: lines.TillIngest,
    lines.stream_line_upserts: lines.LineUpserts,
    lines.stream_hourly_item_counts: lines.HourlyItemCounts,
    tickets.stream_ticket_tagging: tickets.TicketTagging,
    tickets.stream_store_segments: tickets.DailyStoreSegments,
    readings.stream_mixture_monitor: readings.MixtureMonitor,
    readings.stream_em_online: readings.OnlineTwoGaussians,
}


def fail_before_batch_commit(job_class, failing_batch_id, run_job):
    """Inject a failure after the batch is written but before Spark commits it, forcing a replay on restart."""
    original_absorb = job_class.absorb

    def process_batch_then_fail(job, batch_df, batch_id):
        original_absorb(job, batch_df, batch_id)
        if batch_id == failing_batch_id:
            raise RuntimeError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(job_class, "absorb", process_batch_then_fail)
        run_job()


def run_with_restarts(spark, job, data_dir, out_dir):
    """Run three micro-batches, failing the second once mid-write and once just before Spark commits it."""

    def run_job():
        return job(spark, data_dir, out_dir, files_per_batch=1)

    with stopped_at(
        Journal, "put", 1, when=lambda journal, version, document: version == 1
    ):
        run_job()
    fail_before_batch_commit(JOB_CLASSES[job], 1, run_job)
    return run_job()


@pytest.mark.parametrize("job", SIDE_TABLE_QUERIES)
def test_results_match_reference_sql_across_batches_and_restarts(
    spark, odd_dir, out_dir, job
):
    assert_rows_equal(
        run_with_restarts(spark, job, odd_dir, out_dir),
        run_reference_sql(REFERENCE_SQL[job], odd_dir),
    )
    for table, count_sql in SIDE_TABLE_QUERIES[job].items():
        assert (
            spark.read.parquet(f"{out_dir}/{table}").count()
            == run_reference_sql(count_sql, odd_dir)[0]["n"]
            > 0
        )


def test_late_lines_reassign_ticket_and_conflict_excludes_it_permanently(
    spark, tmp_path, out_dir
):
    data_dir = made_up.write_tables(
        tmp_path / "data",
        {"ticket_lines": [make_line(1), make_line(2, time=make_timestamp(20))]},
    )

    def run_report(*late_lines):
        made_up.add_file_atomically(data_dir, "ticket_lines", late_lines)
        result_df = tickets.stream_store_segments(spark, data_dir, out_dir)
        return sorted(result_df.select("segment", "segment_rows", "day_rows").collect())

    assert run_report() == [(7, 1, 2), (5_000_000_000, 1, 2)]
    assert run_report(make_line(1, "tea", 1, time=make_timestamp(13))) == [
        (5_000_000_000, 2, 3)
    ]
    assert run_report(make_line(1, "tea", 2)) == [(7, 1, 1)]
    assert run_report(make_line(1, "fries")) == [(7, 1, 1)]


def test_restart_rejects_changed_centres(spark, tmp_path, out_dir):
    data_dir = made_up.write_tables(tmp_path / "data", {"ticket_lines": [make_line(1)]})
    tickets.stream_ticket_tagging(spark, data_dir, out_dir)
    made_up.add_file_atomically(
        data_dir, "segment_centres", [(1, *made_up.make_centre(8))]
    )
    with pytest.raises(ValueError, match="other centres"):
        tickets.stream_ticket_tagging(spark, data_dir, out_dir)


def test_long_lived_ticket_is_written_incrementally_until_counts_change(
    spark, tmp_path, out_dir
):
    data_dir = made_up.write_tables(tmp_path / "data", {})
    job = tickets.TicketTagging(spark, out_dir, read_centres(spark, data_dir))
    for day, item in enumerate(["burger", "burger", "tea", "fries"], 1):
        made_up.add_file_atomically(
            data_dir,
            "ticket_lines",
            [
                make_line(9, item, time=make_timestamp(hour, day=day))
                for hour in range(20)
            ]
            * 2,
        )
        result_df = job.drain(stream_table(spark, data_dir, "ticket_lines"))
    assert [job.tagged.added(version).count() for version in range(4)] == [
        20,
        20,
        20,
        80,
    ]
    assert_rows_equal(
        result_df,
        run_reference_sql(REFERENCE_SQL[tickets.stream_ticket_tagging], data_dir),
    )


def test_running_job_updates_without_state_store_and_limits_lookback_to_batch_dates(
    spark, tmp_path, out_dir
):
    data_dir = made_up.write_tables(
        tmp_path / "data",
        {
            "ticket_lines": [
                make_line(1, count=2),
                make_line(3, time=make_timestamp(1, day=9)),
            ]
        },
    )
    job = lines.HourlyItemCounts(spark, out_dir)
    (query,) = job.start(stream_table(spark, data_dir, "ticket_lines"))
    try:
        query.processAllAvailable()
        made_up.add_file_atomically(
            data_dir,
            "ticket_lines",
            [make_line(1, count=2), make_line(1, count=3), make_line(2, "tea")],
        )
        query.processAllAvailable()
        assert sorted(
            job.result().select("n_lines", "n_orders", "burger").collect()
        ) == [(1, 1, 1), (3, 2, 5)]
        assert not query.recentProgress[0].stateOperators
    finally:
        query.stop()
    batch_df = job.prepare(
        create_local_dataframe(
            spark, [make_line(4, time=make_timestamp(23, day=9))], LINE_SCHEMA
        )
    )
    assert [row.ticket_id for row in job.seen_before(batch_df, 2).collect()] == [3, 3]


def test_uses_rocksdb_state_store_without_changing_session_config(
    spark, odd_dir, out_dir
):
    main_query, quarantine_query = lines.LineUpserts(spark, out_dir).start(
        stream_table(spark, odd_dir, "line_updates")
    )
    try:
        main_query.processAllAvailable()
        assert any(
            "rocksdb" in name
            for name in main_query.recentProgress[0].stateOperators[0].customMetrics
        )
    finally:
        main_query.stop()
        quarantine_query.stop()
    assert not any(spark.conf.get(name, None) for name in STATE_SETTINGS)


def log_likelihood(x, u0, u1, std0, std1, alpha):
    model = [1 - alpha, alpha], [[u0], [u1]], [[[std0**2]], [[std1**2]]]
    return brute_force.posteriors(x[:, None], *model)[1].sum()


def test_online_mixture_preserves_overall_mean_and_variance(spark, odd_dir, out_dir):
    x = to_matrix(
        run_reference_sql("SELECT x FROM readings WHERE isfinite(x)", odd_dir), ["x"]
    ).ravel()
    n, skipped, u0, u1, std0, std1, alpha = run_with_restarts(
        spark, readings.stream_em_online, odd_dir, out_dir
    ).first()
    assert (n, skipped) == (len(x), 5)
    assert (1 - alpha) * u0 + alpha * u1 == pytest.approx(x.mean())
    assert (1 - alpha) * (u0**2 + std0**2) + alpha * (
        u1**2 + std1**2
    ) == pytest.approx(np.square(x).mean())


def test_online_mixture_likelihood_is_no_worse_than_one_batch_em_iteration(
    spark, sample_dir
):
    x = to_matrix(
        run_reference_sql("SELECT x FROM readings WHERE isfinite(x)", sample_dir), ["x"]
    ).ravel()
    model = (
        readings.stream_em_online(spark, sample_dir).select(*PARAMETER_COLUMNS).first()
    )
    (first_iteration,) = (
        row
        for row in run_reference_sql(PARAMETER_TRACE, sample_dir)
        if row["iteration"] == 1
    )
    assert log_likelihood(x, *model) >= first_iteration["log_likelihood"]


def test_online_component_with_zero_weight_keeps_initial_mean_and_std(spark, tmp_path):
    rows = [(1, 1, 500.0, None), (2, 1, 500.0, None)]
    data_dir = made_up.write_tables(tmp_path, {"readings": rows}, files=2)
    result = readings.stream_em_online(spark, data_dir, files_per_batch=1).first()
    assert result == (2, 0, 500, DEFAULT_START.u1, 1e-6, DEFAULT_START.std1, 0)


def test_online_kmeans_counts_each_ticket_exactly_once(spark, data_dir, out_dir):
    rows = to_matrix(compute_reference_features(data_dir))
    fail_before_batch_commit(
        segments.TicketLearningPipeline,
        0,
        lambda: segments.stream_kmeans_online(spark, data_dir, out_dir),
    )
    result = records(segments.stream_kmeans_online(spark, data_dir, out_dir))
    sizes = to_matrix(result, ["n_rows"]).ravel()
    centres = to_matrix(result)
    assert sizes.sum() == len(rows)
    assert sizes @ centres == pytest.approx(rows.sum(axis=0))
    reference_centres = brute_force.fit_kmeans(
        rows, read_centres(spark, data_dir).centres
    )[0]
    assert (
        brute_force.assign_nearest_centres(rows, centres)[1].sum()
        <= 1.1 * brute_force.assign_nearest_centres(rows, reference_centres)[1].sum()
    )


def test_online_models_reflect_ticket_inserts_updates_and_deletes(
    spark, tmp_path, out_dir
):
    initial_lines = [make_line(n, time=make_timestamp(n)) for n in range(24)] + [
        make_line(50, time=make_timestamp(3, month=2))
    ]
    data_dir = made_up.write_tables(tmp_path / "data", {"ticket_lines": initial_lines})
    late_lines = [
        make_line(1, "fries", 5, time=make_timestamp(1)),
        make_line(2, time=make_timestamp(2)),
        make_line(50, count=2),
        make_line(60, time=make_timestamp(9, month=3)),
    ]
    for new_lines in ([], late_lines):
        made_up.add_file_atomically(data_dir, "ticket_lines", new_lines)
        centres = records(segments.stream_kmeans_online(spark, data_dir, out_dir))
        drift_report = segments.stream_segment_drift_refit(
            spark, data_dir, out_dir
        ).collect()
    rows = to_matrix(compute_reference_features(data_dir))
    sizes = to_matrix(centres, ["n_rows"]).ravel()
    assert sizes.sum() == len(rows) == 25 and sizes @ to_matrix(
        centres
    ) == pytest.approx(rows.sum(axis=0))
    assert [
        (row.month_start.month, row.n_rows, row.drifted) for row in drift_report
    ] == [(1, 24, None), (3, 1, None)]


def test_drift_report_matches_monthly_replay(spark, sample_dir, out_dir):
    def run_job():
        return segments.stream_segment_drift_refit(spark, sample_dir, out_dir)

    features = compute_reference_features(sample_dir)
    rows = to_matrix(features)
    months = np.array([row["order_timestamp"].month for row in features])
    fail_before_batch_commit(segments.TicketLearningPipeline, 0, run_job)
    report = run_job().collect()
    centres = read_centres(spark, sample_dir).centres
    assert sum(row.n_rows for row in report) == len(rows) and any(
        row.drifted for row in report
    )
    for row in report:
        month = row.month_start.month
        labels, squared_distances = brute_force.assign_nearest_centres(
            rows[months == month], centres
        )
        assert row.mean_squared_distance == pytest.approx(squared_distances.mean())
        assert row.excess == pytest.approx(
            1
            - brute_force.scatter(rows[months == month], labels)
            / squared_distances.sum()
        )
        if row.drifted:
            centres = brute_force.fit_kmeans(
                rows[np.isin(months, [month - 1, month])], centres
            )[0]
            assert np.array(row.refit_centres) == pytest.approx(centres)


class BatchFeeder:
    """Feed a job one micro-batch of (month, hour) tickets per call, restarting the query each time."""

    schema = "order_timestamp timestamp_ntz, hour int"

    def __init__(self, spark, folder, job_class):
        self.spark, self.path = spark, f"{folder}/input"
        self.job = job_class(
            spark, f"{folder}/job", KMeansModel.numbered(["hour"], [[4], [12], [1000]])
        )

    def __call__(self, tickets):
        batch_df = create_local_dataframe(
            self.spark,
            [(make_timestamp(hour, month=month), hour) for month, hour in tickets],
            self.schema,
        )
        batch_df.write.mode("append").parquet(self.path)
        return self.job.drain(stream_files(self.spark, self.path, self.schema))


def test_online_kmeans_assigns_each_batch_using_current_centres(spark, out_dir):
    feed = BatchFeeder(spark, out_dir, segments.OnlineKMeans)
    assert feed([(1, 0), (1, 2), (1, 10)]).collect() == [
        (0, 1, 2),
        (1, 10, 1),
        (2, 1000, 0),
    ]
    assert feed([(1, 6)]).collect() == [(0, 1, 2), (1, 8, 2), (2, 1000, 0)]


def test_model_is_refit_and_replaced_on_drift_but_not_on_stable_or_late_data(
    spark, out_dir
):
    def make_month_tickets(month, *hours):
        return [(month, hour + offset) for hour in hours for offset in (-1, 0, 1)] * 20

    feed = BatchFeeder(spark, out_dir, segments.DriftRefit)
    assert [
        row.drifted
        for row in feed(
            make_month_tickets(1, 4, 12) * 2 + make_month_tickets(3, 4, 18)
        ).collect()
    ] == [False, None]
    feed(make_month_tickets(3, 4, 18) + make_month_tickets(4, 4, 18) * 2)
    report = feed(make_month_tickets(1, 4, 22) * 2).collect()

    assert [row[:3] + (row.drifted,) for row in report] == [
        (datetime.date(2025, 1, 1), 0, 480, False),
        (datetime.date(2025, 3, 1), 0, 240, True),
        (datetime.date(2025, 4, 1), 1, 240, False),
    ]
    assert report[1].mean_squared_distance == pytest.approx(18 + 2 / 3)
    assert (
        report[1].refit_mean_squared_distance
        == report[2].mean_squared_distance
        == pytest.approx(2 / 3)
    )
    assert (
        report[1].refit_centres
        == feed.job.current_model().centres.tolist()
        == [[4], [18], [1000]]
    )
