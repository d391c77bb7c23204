"""Fitting and scoring jobs for full-covariance Gaussian mixtures over the 14 ticket features."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from tillwise.columns import FEATURES, MEASURES, TICKET_KEY
from tillwise.operators.diagnostics import (
    component_shares,
    label_agreement,
    find_density_outliers,
)
from tillwise.operators.kmeans.fit import KMeansFit, refine
from tillwise.operators.kmeans.seeding import SEGMENTS, SWEEP_SIZES
from tillwise.operators.mixture.fit import (
    MixtureFit,
    fit_seeded,
    refine_mixture_resumably,
    refine_mixtures,
)
from tillwise.operators.profiles import count_rows, profile
from tillwise.operators.splits import SEED
from tillwise.plans.inputs import (
    feature_points,
    read_centres,
    read_features,
    read_mixture,
)
from tillwise.session import run_concurrently
from tillwise.sources.storage import resolve_output_folder
from tillwise.sources.tables import create_local_dataframe

# Parameters below this magnitude are floating-point noise and are reported as 0.
SMALLEST_PARAMETER = 1e-8

_OUTCOME_SCHEMA = "rounds int, converged boolean, mean_log_likelihood double"


def gmm_seeded_fit(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    k: int = SEGMENTS,
    seed: int = SEED,
) -> DataFrame:
    """Fit a mixture initialised from seeded k-means labels, save it as ``gmm_model`` and return its parameters."""
    with feature_points(spark, data_dir) as points:
        fits = fit_seeded(points, [k], seed)
    rows = []
    for fit in fits:
        fit.save(spark, f"{resolve_output_folder(spark, out_dir)}/gmm_model")
        model = fit.model
        components = zip(
            model.components,
            model.weights,
            model.means.tolist(),
            model.covariances.tolist(),
        )
        rows += [(*component, *_convergence_summary(fit)) for component in components]
    schema = f"component int, weight double, mean array<double>, covariance array<array<double>>, {_OUTCOME_SCHEMA}"
    return create_local_dataframe(spark, rows, schema)


def gmm_fit_from_start(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit to convergence from the predefined mixture and save the result as ``gmm_model``.

    An interrupted fit resumes from its checkpoint. Returns one row per component and ordered pair of features.
    """
    schema = (
        "component bigint, feature_a string, feature_b string, "
        f"weight double, mean_a double, covariance double, {_OUTCOME_SCHEMA}"
    )
    output_folder = resolve_output_folder(spark, out_dir)
    initial_model = read_mixture(spark, data_dir)
    with feature_points(spark, data_dir) as points:
        if not points.has_rows():
            return create_local_dataframe(spark, [], schema)
        fit = refine_mixture_resumably(
            points, initial_model, f"{output_folder}/gmm_progress"
        )
    fit.save(spark, f"{output_folder}/gmm_model")
    return create_local_dataframe(spark, _parameter_rows(fit), schema)


def gmm_component_sweep(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, seed: int = SEED
) -> DataFrame:
    """Compare mixtures of one to nine components by their BIC, and save the best as ``gmm_model``."""
    with feature_points(spark, data_dir) as points:
        fits = fit_seeded(points, SWEEP_SIZES, seed)
    n_rows = points.n_rows
    best_fit = min(fits, key=lambda fit: fit.bic(n_rows), default=None)
    if best_fit:
        best_fit.save(spark, f"{resolve_output_folder(spark, out_dir)}/gmm_model")
    rows = (
        (
            k,
            n_rows,
            fit.n_parameters,
            fit.mean_log_likelihood,
            fit.bic(n_rows),
            fit.converged,
            fit is best_fit,
        )
        for k, fit in zip(SWEEP_SIZES, fits)
    )
    schema = (
        "k int, n_rows bigint, n_parameters int, "
        "mean_log_likelihood double, bic double, converged boolean, best boolean"
    )
    return create_local_dataframe(spark, rows, schema)


def gmm_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each ticket to its most probable component of the predefined mixture, with the posterior probability."""
    scored_df = read_mixture(spark, data_dir).score(read_features(spark, data_dir))
    return scored_df.select(*TICKET_KEY, "component", "posterior", "log_density")


def gmm_segment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each component of the predefined mixture by mean item counts, mean hour and tickets per store."""
    counts_df = count_rows(read_features(spark, data_dir), *FEATURES)
    return profile(
        read_mixture(spark, data_dir).score(counts_df), "component", weighted=True
    )


def gmm_store_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the posterior-weighted share of each predefined component, per location and chain-wide."""
    return component_shares(
        read_features(spark, data_dir), read_mixture(spark, data_dir), "location"
    )


def gmm_unusual_tickets(
    spark: SparkSession, data_dir: str, *, share: float = 0.01
) -> DataFrame:
    """Return the lowest-density ``share`` of tickets under the predefined mixture, including ties at the threshold."""
    features_df = read_features(spark, data_dir)
    model = read_mixture(spark, data_dir)
    return find_density_outliers(features_df, model, [*TICKET_KEY, *MEASURES], share)


def kmeans_gmm_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the predefined k-means and mixture models independently and compare their labels for each ticket."""
    kmeans_model, mixture_model = read_centres(spark, data_dir), read_mixture(
        spark, data_dir
    )
    with feature_points(spark, data_dir) as points:
        if points.has_rows():
            (kmeans_fit,), (mixture_fit,) = run_concurrently(
                spark,
                lambda: refine(points, [KMeansFit(kmeans_model.centres)]),
                lambda: refine_mixtures(points, [MixtureFit(mixture_model)]),
            )
            kmeans_model, mixture_model = (
                kmeans_model.moved_to(kmeans_fit.centres),
                mixture_fit.model,
            )
        return label_agreement(
            mixture_model.score(kmeans_model.assign(points.table)),
            "segment",
            "component",
        )


def _convergence_summary(fit: MixtureFit) -> tuple:
    return fit.rounds, fit.converged, fit.mean_log_likelihood


def _parameter_rows(fit: MixtureFit) -> Iterator[tuple]:
    model = fit.model
    for (component_index, a, b), covariance in np.ndenumerate(model.covariances):
        values = (
            model.weights[component_index],
            model.means[component_index, a],
            covariance,
        )
        thresholded = (
            value if abs(value) >= SMALLEST_PARAMETER else 0.0 for value in values
        )
        yield model.components[component_index], model.features[a], model.features[
            b
        ], *thresholded, *_convergence_summary(fit)
