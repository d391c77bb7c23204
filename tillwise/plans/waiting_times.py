"""Two-component Gaussian mixture jobs for a numeric column, mainly to separate fast and slow kitchen timer readings.

Null, NaN and infinite values are skipped. A fit runs at most ten EM iterations and ends with status 'converged',
'capped' or, if a component loses all its weight, 'collapsed'. Components are never reordered.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.columns import WEIGHT_COLUMN
from tillwise.functions.calendar import time_of_day
from tillwise.functions.density import PARAMETER_COLUMNS, flush_to_zero
from tillwise.operators.profiles import count_rows
from tillwise.operators.two_gaussians.column import (
    ColumnFit,
    fit_column,
    fit_column_multistart,
    summarise_column,
)
from tillwise.operators.two_gaussians.fit import MIN_COMPONENT_WEIGHT, Limits, maximise
from tillwise.operators.two_gaussians.grouped import fit_per_group
from tillwise.operators.two_gaussians.model import (
    DEFAULT_START,
    PARAMETER_SCHEMA,
    Parameters,
    score_by_key,
    compute_sufficient_stats,
)
from tillwise.plans.inputs import read_features
from tillwise.session import run_concurrently
from tillwise.sources.storage import JsonStore, truncate_lineage, resolve_output_folder
from tillwise.sources.tables import (
    collect_model,
    read_table,
    create_local_dataframe,
    write_table,
)

# Initial parameters for the evening and midday peaks, in hours.
PEAK_HOURS_START = Parameters(u0=19.0, u1=12.0, std0=2.0, std1=2.0, alpha=0.5)
# Log-likelihoods within this relative tolerance of the maximum count as ties.
LIKELIHOOD_TIE_TOLERANCE = 1e-9


def fit_and_save(
    df: DataFrame,
    column: str,
    keep: Sequence[str],
    out_dir: str,
    start: Parameters = DEFAULT_START,
    limits: Limits = Limits(),
) -> ColumnFit:
    """Fit a numeric column and write ``fit.json``, ``parameter_trace`` and a ``gamma_trace`` with the ``keep`` columns."""
    fit = fit_column(df, column, start, limits)
    run_concurrently(
        df.sparkSession,
        lambda: write_table(fit.parameter_trace(), f"{out_dir}/parameter_trace"),
        lambda: write_table(fit.gamma_trace(*keep), f"{out_dir}/gamma_trace"),
    )
    final_state = (
        {"status": fit.status, **fit.history[-1]._asdict()} if fit.history else {}
    )
    JsonStore(df.sparkSession, out_dir).write(
        "fit.json", {"n": fit.n, "skipped": fit.skipped, **final_state}
    )
    return fit


def em_fit(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit two Gaussians to all readings and save the parameter and per-reading responsibility (gamma) traces."""
    readings = read_table(spark, data_dir, "readings")
    return fit_and_save(
        readings, "x", ["reading_id"], resolve_output_folder(spark, out_dir)
    ).summary()


def em_parameter_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the convergence trace: the parameters, log-likelihood and its relative change at each iteration."""
    return _fit_readings(spark, data_dir).parameter_trace()


def em_responsibility_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the responsibility of component 1 used to weight each reading in each EM iteration."""
    return _fit_readings(spark, data_dir).gamma_trace("reading_id")


def em_classify_readings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Assign each reading to a fitted component, write ``classified_readings`` and return aggregates per series."""
    path = f"{resolve_output_folder(spark, out_dir)}/classified_readings"
    classified_df = write_table(
        _fit_readings(spark, data_dir).classify().drop("measured_at"), path
    )
    return (
        classified_df.filter("series_id IS NOT NULL")
        .groupBy("series_id")
        .agg(
            F.expr("count_if(component = 0) AS n0"),
            F.expr("count_if(component = 1) AS n1"),
            F.expr("count_if(component IS NULL) AS skipped"),
            F.expr("avg(if(component = 0, x, NULL)) AS mean0"),
            F.expr("avg(if(component = 1, x, NULL)) AS mean1"),
            F.expr("avg(gamma) AS mean_gamma"),
        )
    )


def em_responsibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each reading with its ``series_starts`` parameters, or the defaults if those are missing or invalid.

    Returns both component densities, the mixture log density and the responsibility of component 1.
    """
    readings = read_table(spark, data_dir, "readings")
    initial_params_df = read_table(spark, data_dir, "series_starts")
    scored_df = score_by_key(
        readings.drop("measured_at"), "x", initial_params_df, "series_id"
    )
    return scored_df.select(
        "reading_id",
        "own_start",
        flush_to_zero("f0"),
        flush_to_zero("f1"),
        "log_density",
        flush_to_zero("gamma"),
    )


def em_fit_per_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each series independently, initialising from ``series_starts`` and falling back to the defaults."""
    readings = read_table(spark, data_dir, "readings")
    initial_params_df = read_table(spark, data_dir, "series_starts")
    return fit_per_group(readings, "series_id", "x", starts=initial_params_df)


def em_log_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log-likelihood of each trial in ``trial_starts`` and its ``gap`` to the maximum, without fitting."""
    trial_ids, valid_trials = _read_trials(spark, data_dir)
    # Include the default parameters so that the values are counted even if no trial is valid.
    stats, _ = compute_sufficient_stats(
        read_table(spark, data_dir, "readings"),
        "x",
        [*valid_trials.values(), DEFAULT_START],
    )
    log_likelihoods = dict(zip(valid_trials, stats.log_likelihood))
    max_log_likelihood = max(log_likelihoods.values(), default=None)
    scores = {
        trial_id: (log_likelihood, max_log_likelihood - log_likelihood)
        for trial_id, log_likelihood in log_likelihoods.items()
    }
    rows = (
        (
            trial_id,
            trial_id in valid_trials,
            int(stats.n[-1]),
            *scores.get(trial_id, (None, None)),
        )
        for trial_id in trial_ids
    )
    return create_local_dataframe(
        spark,
        rows,
        "trial_id bigint, usable boolean, n bigint, log_likelihood double, gap double",
    )


def em_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one EM iteration for each valid trial in ``trial_starts``, in a single scan.

    ``weight0`` and ``weight1`` are the summed responsibilities of each component. Trials that collapse are omitted.
    """
    _, valid_trials = _read_trials(spark, data_dir)
    stats, _ = compute_sufficient_stats(
        read_table(spark, data_dir, "readings"), "x", list(valid_trials.values())
    )
    updates = zip(valid_trials, stats.weights, maximise(stats))
    rows = (
        (trial_id, *weights, *parameters)
        for trial_id, weights, parameters in updates
        if weights.min() >= MIN_COMPONENT_WEIGHT
    )
    return create_local_dataframe(
        spark,
        rows,
        f"trial_id bigint, weight0 double, weight1 double, {PARAMETER_SCHEMA}",
    )


def em_best_of_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each valid trial in ``trial_starts`` and flag the highest log-likelihood, breaking ties by lowest trial ID."""
    schema = f"trial_id bigint, status string, iterations int, {PARAMETER_SCHEMA}, log_likelihood double, best boolean"
    trial_ids, valid_trials = _read_trials(spark, data_dir)
    fits = fit_column_multistart(
        read_table(spark, data_dir, "readings"), "x", list(valid_trials.values())
    )
    if fits is None:
        return create_local_dataframe(spark, [], schema)

    max_log_likelihood = max(fits.log_likelihood, default=0)
    within_tolerance = (
        fits.log_likelihood
        >= max_log_likelihood - LIKELIHOOD_TIE_TOLERANCE * abs(max_log_likelihood)
    )
    best_id = next(
        (
            trial_id
            for trial_id, is_candidate in zip(valid_trials, within_tolerance)
            if is_candidate
        ),
        None,
    )
    results = {
        trial_id: (status, iterations, *parameters, log_likelihood)
        for trial_id, _, iterations, status, *parameters, log_likelihood in zip(
            valid_trials, *fits.columns()
        )
    }
    invalid_result = ("unusable", None, *[None] * len(PARAMETER_COLUMNS), None)
    return create_local_dataframe(
        spark,
        (
            (trial_id, *results.get(trial_id, invalid_result), trial_id == best_id)
            for trial_id in trial_ids
        ),
        schema,
    )


def em_order_time_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each location's two daily peaks by fitting two Gaussians to its tickets' times of day."""
    minute_counts_df = count_rows(
        read_features(spark, data_dir),
        "location",
        time_of_day("order_timestamp").alias("x"),
    )
    return fit_per_group(
        truncate_lineage(minute_counts_df),
        "location",
        "x",
        weight=WEIGHT_COLUMN,
        default=PEAK_HOURS_START,
    ).drop("own_start")


def em_fit_approx(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit a compact histogram of the readings, saved as ``reading_summary`` for reuse with other initial parameters."""
    path = f"{resolve_output_folder(spark, out_dir)}/reading_summary"
    histogram_df = write_table(
        summarise_column(read_table(spark, data_dir, "readings"), "x"), path
    )
    fits = fit_column_multistart(
        histogram_df, "x", [DEFAULT_START], weight=WEIGHT_COLUMN
    )
    return create_local_dataframe(
        spark,
        [(fits.n[0], *fits.parameters[0])] if fits else [],
        f"n bigint, {PARAMETER_SCHEMA}",
    )


def _fit_readings(spark: SparkSession, data_dir: str) -> ColumnFit:
    return fit_column(read_table(spark, data_dir, "readings"), "x")


def _read_trials(
    spark: SparkSession, data_dir: str
) -> tuple[list[int], dict[int, Parameters]]:
    """Return all trial IDs in ascending order, and the initial parameters of the valid trials keyed by ID."""
    rows = collect_model(read_table(spark, data_dir, "trial_starts"))
    initial_params = {trial_id: Parameters(*values) for trial_id, *values in rows}
    trial_ids = sorted(initial_params)
    return trial_ids, {
        trial_id: initial_params[trial_id]
        for trial_id in trial_ids
        if initial_params[trial_id].usable
    }
