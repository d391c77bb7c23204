import json
import math
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_rows_equal, records, run_reference_sql
from tests.made_up import INF, NAN
from tillwise.functions.density import PARAMETER_COLUMNS, with_densities
from tillwise.operators import groups, joins
from tillwise.operators.two_gaussians.column import (
    fit_column,
    fit_column_multistart,
    summarise_column,
)
from tillwise.operators.two_gaussians.fit import Limits, fit_packed
from tillwise.operators.two_gaussians.model import DEFAULT_START, Parameters
from tillwise.plans import waiting_times, waiting_times_sql
from tillwise.sources.tables import create_local_dataframe

WELL_SEPARATED_PARAMETERS = Parameters(u0=0, u1=100, std0=1, std1=1, alpha=0.5)


def column(spark, values):
    """Build a DataFrame whose value column is named after a model parameter, to catch name collisions."""
    return create_local_dataframe(spark, enumerate(values), "id int, alpha double")


def sample_two_gaussians(offset=0.0):
    rng = np.random.default_rng(0)
    return offset + np.r_[rng.normal(3, 1.5, 3000), rng.normal(10, 0.75, 7000)]


def test_fit_matches_hand_computed_values(spark):
    fit = fit_column(
        column(spark, [0, 2, 100, 102, None, NAN, -INF]),
        "alpha",
        WELL_SEPARATED_PARAMETERS,
    )
    constant_term = 4 * math.log(0.5) - 2 * math.log(2 * math.pi)
    assert (fit.n, fit.skipped, fit.status) == (4, 3, "converged")
    # The first standard deviation update uses the previous mean; with the updated mean it would be 1.
    assert [step.std0 for step in fit.history] == pytest.approx([1, math.sqrt(2), 1, 1])
    assert fit.history[-1] == pytest.approx((1, 101, 1, 1, 0.5))
    assert fit.likelihoods == pytest.approx(
        [
            constant_term - 4,
            constant_term - 2 * math.log(2) - 1,
            constant_term - 2,
            constant_term - 2,
        ]
    )
    assert [row.converged for row in fit.parameter_trace().collect()] == [
        False,
        False,
        False,
        True,
    ]
    assert sorted(fit.gamma_trace("id").collect()) == [
        (i, t, i // 2) for i in range(4) for t in (1, 2, 3)
    ]
    assert [row.component for row in sorted(fit.classify().collect())] == [
        0,
        0,
        1,
        1,
        None,
        None,
        None,
    ]


def test_summary_reports_previous_iteration_likelihood_only_when_converged(spark):
    df = column(spark, [0, 2, 100, 102])
    capped_fit = fit_column(
        df, "alpha", WELL_SEPARATED_PARAMETERS, Limits(max_iterations=1)
    )
    converged_fit = fit_column(
        df, "alpha", WELL_SEPARATED_PARAMETERS, Limits(max_iterations=1, tolerance=0.5)
    )
    assert capped_fit.summary().select("status", "log_likelihood").first() == (
        "capped",
        capped_fit.likelihoods[1],
    )
    assert converged_fit.summary().select("status", "log_likelihood").first() == (
        "converged",
        capped_fit.likelihoods[0],
    )


def test_standard_deviations_are_clamped_to_minimum(spark):
    assert fit_column(
        column(spark, [0, 0, 100, 100]), "alpha", WELL_SEPARATED_PARAMETERS
    ).history[-1] == (0, 100, 1e-6, 1e-6, 0.5)


def test_iteration_is_discarded_on_component_collapse(spark):
    fit = fit_column(column(spark, [0, 1, 2]), "alpha", WELL_SEPARATED_PARAMETERS)
    assert (fit.status, fit.history, fit.gamma_trace("id").count()) == (
        "collapsed",
        [WELL_SEPARATED_PARAMETERS],
        0,
    )


def test_fit_recovers_known_mixture_parameters(spark):
    fit = fit_column(
        column(spark, sample_two_gaussians()), "alpha", limits=Limits(max_iterations=50)
    )
    assert fit.status == "converged"
    assert fit.history[-1] == pytest.approx((10, 3, 0.75, 1.5, 0.3), abs=0.06)


@settings(deadline=None, derandomize=True)
@given(st.lists(st.integers(-2000, 60_000), min_size=1, max_size=30))
def test_log_likelihood_is_non_decreasing(thousandths):
    x = np.array(thousandths) / 1000
    fits = [
        fit_packed(
            x,
            np.ones(len(x)),
            np.array([len(x)]),
            [DEFAULT_START],
            Limits(max_iterations),
        )
        for max_iterations in range(6)
    ]
    likelihoods = [fit.log_likelihood[0] for fit in fits]
    assert all(
        after >= before - 1e-6 for before, after in zip(likelihoods, likelihoods[1:])
    )


def test_densities_are_numerically_stable_for_extreme_values(spark):
    df = create_local_dataframe(
        spark, [(490.0,), (-490.0,), (1e200,), (-1e200,)], "x double"
    )
    scored = with_densities(df.withColumns(DEFAULT_START.columns()), "x").collect()
    assert [(row.f0, row.f1, row.gamma) for row in scored] == [
        (0, 0, 0),
        (0, 0, 1),
        (0, 0, 0),
        (0, 0, 1),
    ]
    assert scored[0].log_density == pytest.approx(
        math.log(0.75 / math.sqrt(2 * math.pi)) - 475**2 / 2
    )


@pytest.mark.parametrize(
    "flaw",
    [{"std0": 0}, {"std1": -1}, {"alpha": 0}, {"alpha": 1}, {"u0": NAN}, {"u1": None}],
)
def test_fit_rejects_invalid_initial_parameters(spark, flaw):
    with pytest.raises(ValueError, match="unusable"):
        fit_column(column(spark, [1]), "alpha", DEFAULT_START._replace(**flaw))


def test_em_fit_writes_traces_and_skipped_row_count(spark, odd_dir, out_dir):
    waiting_times.em_fit(spark, odd_dir, out_dir)
    assert json.loads(Path(out_dir, "fit.json").read_text())["skipped"] == 5
    trace_queries = {
        "parameter_trace": waiting_times_sql.PARAMETER_TRACE,
        "gamma_trace": waiting_times_sql.GAMMA_TRACE,
    }
    for table, sql in trace_queries.items():
        assert_rows_equal(
            spark.read.parquet(f"{out_dir}/{table}"), run_reference_sql(sql, odd_dir)
        )


@pytest.mark.parametrize("per_wave", [500, 2])
def test_fit_of_series_over_task_row_limit_matches_reference_sql(
    spark, odd_dir, monkeypatch, per_wave
):
    monkeypatch.setattr(groups, "MAX_ROWS_IN_TASK", 20)
    monkeypatch.setattr(groups, "GROUPS_PER_WAVE", per_wave)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    assert_rows_equal(
        waiting_times.em_fit_per_series(spark, odd_dir),
        run_reference_sql(waiting_times_sql.SERIES_FITS, odd_dir),
    )


def test_approximate_fit_is_close_to_exact_fit(spark, data_dir, out_dir):
    (exact,) = run_reference_sql(waiting_times_sql.COLUMN_FIT, data_dir)
    (approximate,) = records(waiting_times.em_fit_approx(spark, data_dir, out_dir))
    assert approximate == pytest.approx(
        {name: exact[name] for name in ("n", *PARAMETER_COLUMNS)}, abs=0.005
    )
    assert (
        spark.read.parquet(f"{out_dir}/reading_summary")
        .groupBy()
        .sum("n_rows")
        .first()[0]
        == exact["n"]
    )


@pytest.mark.parametrize("offset", [0, -7, 1e9])
def test_summary_is_compact_and_accurate_regardless_of_offset(spark, offset):
    df = column(spark, sample_two_gaussians(offset))
    initial_params = DEFAULT_START._replace(u0=15 + offset, u1=1 + offset)
    summary_df = summarise_column(df, "alpha")
    assert summary_df.count() < 2000
    approximate = fit_column_multistart(summary_df, "x", [initial_params], "n_rows")
    exact = fit_column_multistart(df, "alpha", [initial_params])
    assert approximate.parameters == pytest.approx(exact.parameters, abs=0.005)
