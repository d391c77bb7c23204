"""Fit Gaussian mixtures with expectation-maximisation (EM), sharing passes across any number of models.

One-hot store features are collinear, so their full covariance matrix is singular. MLlib's estimator neither handles
this nor accepts an initial model. This implementation adds a small ridge to each diagonal to keep densities comparable.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Sequence
from dataclasses import astuple, dataclass

import numpy as np
from pyspark.sql import SparkSession

from tillwise.operators.kmeans.fit import KMeansFit, membership_matrix
from tillwise.operators.kmeans.seeding import KMeansSearch, find_best_fits
from tillwise.operators.kmeans.starts import initialise_centres
from tillwise.operators.mixture.model import MixtureModel
from tillwise.operators.moments import (
    FREE_SUMS,
    MEANS,
    SCATTERS,
    WEIGHTS,
    block_moments,
    merge_moments,
)
from tillwise.operators.points import Block, Points
from tillwise.operators.splits import SEED
from tillwise.sources.storage import JsonStore

# A component whose posteriors sum to less than this keeps its previous mean and covariance.
MIN_COMPONENT_ROWS = 1e-6
# Number of additional initialisations to try when outliers distort the k-means initialisation.
MAX_INIT_RETRIES = 4


@dataclass(frozen=True)
class MixtureSettings:
    """EM settings: stop when the mean log-likelihood changes by less than ``tolerance``; add ``ridge`` to variances."""

    max_rounds: int = 100
    tolerance: float = 1e-3
    ridge: float = 1e-6


@dataclass(eq=False)
class MixtureFit:
    """State of one EM fit. ``mean_log_likelihood`` is set on completion, evaluated under the final model."""

    model: MixtureModel
    rounds: int = 0
    previous_likelihood: float | None = None
    converged: bool = False
    mean_log_likelihood: float | None = None

    @property
    def n_parameters(self) -> int:
        """The number of free parameters in the model."""
        k, d = self.model.means.shape
        return k * (1 + d + d * (d + 1) // 2) - 1

    def bic(self, n_rows: int) -> float:
        """Return the Bayesian information criterion; lower is better."""
        return float(
            self.n_parameters * np.log(n_rows) - 2 * n_rows * self.mean_log_likelihood
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model along with its convergence summary."""
        self.model.save(spark, folder)
        summary = {
            "rounds": self.rounds,
            "converged": self.converged,
            "mean_log_likelihood": self.mean_log_likelihood,
        }
        JsonStore(spark, folder).write("fit.json", summary)

    def advance(
        self, moments: np.ndarray, n_rows: int, settings: MixtureSettings
    ) -> None:
        """Update the model from one pass's moments, or record the final log-likelihood if the fit has stopped."""
        log_likelihood = float(moments[FREE_SUMS][0] / n_rows)
        if self.converged or self.rounds >= settings.max_rounds:
            self.mean_log_likelihood = log_likelihood
            return
        self.model = _maximise(self.model, moments, settings.ridge)
        self.converged = (
            self.rounds > 0
            and abs(log_likelihood - self.previous_likelihood) < settings.tolerance
        )
        self.previous_likelihood = log_likelihood
        self.rounds += 1


def refine_mixtures(
    points: Points,
    fits: Sequence[MixtureFit],
    settings: MixtureSettings = MixtureSettings(),
    on_pass_end: Callable[[], None] = lambda: None,
) -> Sequence[MixtureFit]:
    """Run distributed EM to completion with one Spark job per iteration; each fit stops independently."""
    while pending := [fit for fit in fits if fit.mean_log_likelihood is None]:
        for fit, moments in zip(
            pending,
            _compute_moments(points, [fit.model for fit in pending], _soft_moments),
        ):
            fit.advance(moments, points.n_rows, settings)
        on_pass_end()
    return fits


def refine_mixture_resumably(
    points: Points,
    initial_model: MixtureModel,
    checkpoint_dir: str,
    settings: MixtureSettings = MixtureSettings(),
) -> MixtureFit:
    """Run EM for one mixture, saving each iteration to ``checkpoint_dir`` so an interrupted fit can resume."""
    checkpoints = points.progress(
        checkpoint_dir, [initial_model.to_document(), astuple(settings)]
    )
    state = checkpoints.latest()
    fit = (
        MixtureFit(**{**state, "model": MixtureModel.from_document(state["model"])})
        if state
        else MixtureFit(initial_model)
    )

    def save_checkpoint() -> None:
        if fit.mean_log_likelihood is None:
            checkpoints.put(
                fit.rounds - 1, {**vars(fit), "model": fit.model.to_document()}
            )

    return refine_mixtures(points, [fit], settings, save_checkpoint)[0]


def fit_from_centres(
    points: Points,
    centre_sets: Sequence[np.ndarray],
    settings: MixtureSettings = MixtureSettings(),
) -> Sequence[MixtureFit]:
    """Fit one mixture per set of k-means centres, initialised from the cluster proportions, means and covariances."""
    spherical_models = [
        _init_spherical_mixture(points.features, centres) for centres in centre_sets
    ]
    models_with_moments = zip(
        spherical_models, _compute_moments(points, spherical_models, _hard_moments)
    )
    return refine_mixtures(
        points,
        [MixtureFit(_maximise(*pair, settings.ridge)) for pair in models_with_moments],
        settings,
    )


def fit_seeded(
    points: Points,
    component_counts: Sequence[int],
    seed: int = SEED,
    settings: MixtureSettings = MixtureSettings(),
) -> Sequence[MixtureFit]:
    """Fit one mixture per component count, initialised with seeded k-means. Return an empty list for empty input."""
    if not points.has_rows():
        return []
    return fit_from_kmeans(
        points,
        find_best_fits(points, [build_init_search(k) for k in component_counts], seed),
        seed,
        settings,
    )


def build_init_search(k: int) -> KMeansSearch:
    """Build the k-means search used to initialise a mixture."""
    return KMeansSearch(k, restarts=1)


def fit_from_kmeans(
    points: Points,
    kmeans_fits: Sequence[KMeansFit],
    seed: int = SEED,
    settings: MixtureSettings = MixtureSettings(),
) -> list[MixtureFit]:
    """Fit one mixture from each completed k-means fit.

    K-means may form a cluster from just a few outliers. If a cluster has too few rows to estimate a covariance,
    additional seeded initialisations, with random rows as centres, are fitted in the same passes. The mixture with
    the highest log-likelihood is kept.
    """
    retry_initialisers = [
        (
            KMeansSearch(len(fit.centres), "random", MAX_INIT_RETRIES).starts(seed)
            if fit.sizes.min() <= points.width
            else []
        )
        for fit in kmeans_fits
    ]
    initialise_centres(points, [init for inits in retry_initialisers for init in inits])
    candidates_per_fit = [
        [fit.centres, *(init.centres() for init in inits)]
        for fit, inits in zip(kmeans_fits, retry_initialisers)
    ]
    mixture_fits = iter(
        fit_from_centres(
            points,
            [centres for candidates in candidates_per_fit for centres in candidates],
            settings,
        )
    )
    return [
        max(
            itertools.islice(mixture_fits, len(candidates)),
            key=lambda fit: fit.mean_log_likelihood,
        )
        for candidates in candidates_per_fit
    ]


def _init_spherical_mixture(
    features: tuple[str, ...], centres: np.ndarray
) -> MixtureModel:
    """Create an equal-weight mixture with identity covariances at the given centres.

    A component keeps its identity covariance only if no rows are assigned to it.
    """
    k, d = centres.shape
    return MixtureModel(
        features,
        tuple(range(k)),
        np.full(k, 1 / k),
        centres,
        np.tile(np.eye(d), (k, 1, 1)),
    )


def _compute_moments(
    points: Points,
    models: list[MixtureModel],
    moments_fn: Callable[[Block, MixtureModel], np.ndarray],
) -> list[np.ndarray]:
    stacked = points.summarise(
        lambda block: np.vstack([moments_fn(block, model) for model in models]),
        merge_moments,
    )
    return np.split(
        stacked, np.cumsum([len(model.components) for model in models])[:-1]
    )


def _hard_moments(block: Block, model: MixtureModel) -> np.ndarray:
    return block_moments(block, membership_matrix(block, model.means))


def _soft_moments(block: Block, model: MixtureModel) -> np.ndarray:
    posteriors, log_density = model.posteriors(block.values)
    moments = block_moments(block, posteriors)
    moments[FREE_SUMS][0] = log_density @ block.weights
    return moments


def _maximise(model: MixtureModel, moments: np.ndarray, ridge: float) -> MixtureModel:
    effective_counts = moments[WEIGHTS]
    means = model.means.copy()
    covariances = model.covariances.copy()
    for i in np.flatnonzero(effective_counts >= MIN_COMPONENT_ROWS):
        means[i] = moments[MEANS][i]
        covariances[i] = _regularise_covariance(
            moments[SCATTERS][i] / effective_counts[i], ridge
        )
    weights = np.maximum(
        effective_counts / effective_counts.sum(), np.finfo(float).tiny
    )
    return MixtureModel(model.features, model.components, weights, means, covariances)


def _regularise_covariance(covariance: np.ndarray, ridge: float) -> np.ndarray:
    """Symmetrise the covariance and add ``ridge`` to its diagonal.

    If the ridge is lost to rounding and Cholesky factorisation fails, also add a jitter of 1e-12 times each variance.
    """
    regularised = (covariance + covariance.T) / 2 + ridge * np.eye(len(covariance))
    try:
        np.linalg.cholesky(regularised)
    except np.linalg.LinAlgError:
        return regularised + np.diag(1e-12 * covariance.diagonal())
    return regularised
