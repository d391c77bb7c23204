"""Fit any number of two-component Gaussian mixtures in shared passes using expectation-maximisation (EM).

Each iteration weights every value by its responsibility for each component. The new mean is the weighted mean,
and the new variance is computed around the *previous* mean. This has the same fixed points as the standard M-step,
and lets a component initialised far from the data first widen enough to cover it.

One pass computes both the current log-likelihood and the sufficient statistics for the next update. It runs on
Arrow batches, as the equivalent SQL must be planned and compiled again on every iteration, which is slower.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np

from tillwise.functions.density import LOG_SQRT_TAU, PARAMETER_COLUMNS
from tillwise.operators.points import Block, Points
from tillwise.operators.two_gaussians.model import (
    PARAMETER_SCHEMA,
    Parameters,
    SufficientStats,
)

MIN_STD = 1e-6
# A component whose total weight is below this threshold has collapsed, which stops the fit.
MIN_COMPONENT_WEIGHT = 1e-6

OUTCOME_SCHEMA = f"n bigint, iterations int, status string, {PARAMETER_SCHEMA}, log_likelihood double"


@dataclass(frozen=True)
class Limits:
    """Stop after ``max_iterations``, or once the relative change in log-likelihood is below ``tolerance``."""

    max_iterations: int = 10
    tolerance: float = 1e-6

    def __post_init__(self) -> None:
        if self.max_iterations < 0 or not self.tolerance >= 0:
            raise ValueError("the iteration cap and the tolerance must not be negative")


@dataclass(eq=False)
class FitResults:
    """The current state of several fits; ``log_likelihood`` is evaluated at ``parameters``."""

    n: np.ndarray
    iterations: np.ndarray
    status: np.ndarray
    parameters: np.ndarray
    log_likelihood: np.ndarray

    def columns(self) -> list[np.ndarray]:
        """Return one array per column of ``OUTCOME_SCHEMA``."""
        return [
            self.n,
            self.iterations,
            self.status,
            *self.parameters.T,
            self.log_likelihood,
        ]


def fit_points(
    points: Points,
    starts: Sequence[Parameters],
    groups: Sequence[int] | None = None,
    limits: Limits = Limits(),
    on_iteration: Callable[[FitResults], None] = lambda state: None,
) -> FitResults:
    """Run distributed EM on univariate points. Each fit uses all points or, if ``groups`` is given, its own group."""
    group_ids = [None] * len(starts) if groups is None else list(groups)

    def compute_stats(active_indices: np.ndarray, parameters: np.ndarray) -> np.ndarray:
        def summarise_block(block: Block) -> np.ndarray:
            group_blocks = (
                block.of_group(group_ids[index]) for index in active_indices
            )
            return np.vstack(
                [
                    _block_sums(group_block, fit_parameters)
                    for group_block, fit_parameters in zip(group_blocks, parameters)
                ]
            )

        return points.summarise(summarise_block)

    return _run_em(
        [start.checked() for start in starts], compute_stats, limits, on_iteration
    )


def fit_packed(
    x: np.ndarray,
    weights: np.ndarray,
    lengths: np.ndarray,
    starts: np.ndarray,
    limits: Limits,
) -> FitResults:
    """Fit groups stored contiguously in an array. Iterations are vectorised to avoid a Python loop over groups."""

    def compute_stats(active_indices: np.ndarray, parameters: np.ndarray) -> np.ndarray:
        active_mask = np.repeat(
            np.isin(np.arange(len(lengths)), active_indices), lengths
        )
        return _packed_sums(
            x[active_mask], weights[active_mask], lengths[active_indices], parameters
        )

    return _run_em(starts, compute_stats, limits, lambda state: None)


def maximise(stats: SufficientStats) -> np.ndarray:
    """Compute the updated parameters of each fit (M-step). A component with zero weight gets NaN."""
    with np.errstate(all="ignore"):
        stds = np.maximum(np.sqrt(stats.squares / stats.weights), MIN_STD)
        alpha = np.minimum(stats.weights[:, 1] / stats.n, np.nextafter(1, 0))
        return np.column_stack([stats.values / stats.weights, stds, alpha])


def relative_change(before: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Return the absolute change divided by ``abs(before)``, or by 1 where ``before`` is 0."""
    with np.errstate(invalid="ignore"):
        return np.abs(after - before) / np.where(before == 0, 1, np.abs(before))


def _run_em(
    starts: Sequence[Sequence[float]],
    compute_stats: Callable[[np.ndarray, np.ndarray], np.ndarray],
    limits: Limits,
    on_iteration: Callable[[FitResults], None],
) -> FitResults:
    """Run one fit per initialisation until it is 'converged', 'collapsed' or 'capped'.

    ``compute_stats`` takes the indices and parameters of the active fits and makes one pass over the data.
    """
    num_fits = len(starts)
    state = FitResults(
        n=np.zeros(num_fits, np.int64),
        iterations=np.zeros(num_fits, np.int32),
        status=np.full(num_fits, "capped", object),
        parameters=np.array(starts, dtype=float).reshape(
            num_fits, len(PARAMETER_COLUMNS)
        ),
        log_likelihood=np.full(num_fits, np.nan),
    )
    active_indices = np.arange(num_fits)
    while active_indices.size:
        stats = SufficientStats.from_matrix(
            compute_stats(active_indices, state.parameters[active_indices])
        )
        converged = (
            relative_change(state.log_likelihood[active_indices], stats.log_likelihood)
            < limits.tolerance
        )
        state.n[active_indices], state.log_likelihood[active_indices] = (
            stats.n,
            stats.log_likelihood,
        )
        on_iteration(state)

        next_parameters = maximise(stats)
        should_continue = ~converged & (
            state.iterations[active_indices] < limits.max_iterations
        )
        is_valid = (stats.weights.min(axis=1) >= MIN_COMPONENT_WEIGHT) & np.isfinite(
            next_parameters
        ).all(axis=1)
        state.status[active_indices[converged]] = "converged"
        state.status[active_indices[should_continue & ~is_valid]] = "collapsed"
        active_indices = active_indices[should_continue & is_valid]
        state.parameters[active_indices] = next_parameters[should_continue & is_valid]
        state.iterations[active_indices] += 1
    return state


def _block_sums(block: Block, parameters: np.ndarray) -> np.ndarray:
    if not len(block.weights):
        return np.zeros((1, 8))
    return _packed_sums(
        block.values[0], block.weights, np.array([len(block.weights)]), parameters[None]
    )


def _packed_sums(
    x: np.ndarray, weights: np.ndarray, lengths: np.ndarray, parameters: np.ndarray
) -> np.ndarray:
    """Compute the ``SufficientStats`` matrix, one row per group, in log space to avoid underflow on outliers."""
    means = parameters[:, 0:2].T
    stds = parameters[:, 2:4].T
    alpha = parameters[:, 4]
    log_coefficients = (
        np.array([np.log1p(-alpha), np.log(alpha)]) - np.log(stds) - LOG_SQRT_TAU
    )
    with np.errstate(all="ignore"):
        deviations = x - np.repeat(means, lengths, axis=1)
        log_densities = (
            np.repeat(log_coefficients, lengths, axis=1)
            - np.square(deviations / np.repeat(stds, lengths, axis=1)) / 2
        )
        max_log_density = log_densities.max(axis=0)
        scaled_densities = np.exp(log_densities - max_log_density)
        total = scaled_densities.sum(axis=0)
        weighted_gammas = scaled_densities * (weights / total)
        terms = (
            weights,
            weights * (max_log_density + np.log(total)),
            weighted_gammas,
            weighted_gammas * x,
            weighted_gammas * deviations * deviations,
        )
        return np.vstack(
            [
                np.add.reduceat(term, np.cumsum(lengths) - lengths, axis=-1)
                for term in terms
            ]
        ).T
