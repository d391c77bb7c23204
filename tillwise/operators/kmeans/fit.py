"""Fit multiple k-means models with Lloyd's algorithm, sharing each pass over the points.

MLlib's estimator fits one model at a time and supports neither initial centres nor k = 1. An elbow curve with ten
restarts needs 90 models; here they take only as many Spark jobs as the slowest to converge. Hundreds of
centres are far beyond what code generation can handle, so blocks are scored by matrix multiplication instead.
"""

from __future__ import annotations

import itertools
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import astuple, dataclass

import numpy as np

from tillwise.operators.kmeans.model import KMeansModel
from tillwise.operators.points import Block, Points

# Absolute tolerance for tied squared distances, so rounding error never decides between equidistant centres.
DISTANCE_TIE_TOLERANCE = 1e-9
# Relative tolerance within which an inertia ties with the lowest.
INERTIA_TIE_TOLERANCE = 1e-9
# Maximum number of distance matrix elements when scoring several models against a block at once.
_STACK_CELLS = 1 << 19


@dataclass(frozen=True)
class StoppingCriteria:
    """Stop once the sum of squared centre shifts is at most ``tolerance`` times the mean feature variance."""

    max_rounds: int = 300
    tolerance: float = 1e-4


@dataclass(eq=False)
class KMeansFit:
    """Training state of one model, fitted on one ``group`` of points, or on all points if ``group`` is None.

    Once done, ``sizes``, ``errors`` and ``sums`` hold each final cluster's row count,
    sum of squared distances to its centre, and coordinate sums.
    """

    centres: np.ndarray
    group: int | None = None
    rounds: int = 0
    threshold: float | None = None
    stopped: bool = False
    sizes: np.ndarray | None = None
    errors: np.ndarray | None = None
    sums: np.ndarray | None = None

    @property
    def done(self) -> bool:
        """Whether iteration has stopped and the final cluster statistics are available."""
        return self.sizes is not None

    @property
    def means(self) -> np.ndarray:
        """The mean of each cluster, or its centre if the cluster is empty."""
        return self._means(self.sizes, self.sums)

    @property
    def inertia(self) -> float:
        """The sum of squared distances from each row to its nearest centre."""
        return float(self.errors.sum())

    @property
    def scatter(self) -> np.ndarray:
        """Each cluster's sum of squared distances to its own mean."""
        return np.maximum(
            self.errors - self.sizes * np.square(self.means - self.centres).sum(axis=1),
            0,
        )

    def advance(self, stats: np.ndarray, criteria: StoppingCriteria) -> None:
        """Update the centres from one pass's statistics, or store the statistics if iteration has stopped."""
        sizes = stats[:, 0]
        errors = stats[:, 1]
        sums = stats[:, 2:]
        if self.stopped:
            self.sizes, self.errors, self.sums = (
                np.rint(sizes).astype(np.int64),
                errors,
                sums,
            )
            return
        means = self._means(sizes, sums)
        squared_shifts = np.square(means - self.centres).sum(axis=1)
        if self.threshold is None:
            # Total variance is within-cluster plus between-cluster variance, so no extra pass is needed.
            n_rows = max(sizes.sum(), 1)
            between_ss = sizes @ np.square(means - sums.sum(axis=0) / n_rows).sum(
                axis=1
            )
            within_ss = max(errors.sum() - sizes @ squared_shifts, 0)
            self.threshold = float(
                criteria.tolerance * (within_ss + between_ss) / n_rows / sums.shape[1]
            )
        self.centres = means
        self.rounds += 1
        self.stopped = (
            bool(squared_shifts.sum() <= self.threshold)
            or self.rounds >= criteria.max_rounds
        )

    def _means(self, sizes: np.ndarray, sums: np.ndarray) -> np.ndarray:
        return np.divide(
            sums, sizes[:, None], out=self.centres.copy(), where=sizes[:, None] > 0
        )


def refine(
    points: Points | Block,
    fits: Sequence[KMeansFit],
    criteria: StoppingCriteria = StoppingCriteria(),
    after_pass: Callable[[], None] = lambda: None,
) -> Sequence[KMeansFit]:
    """Run all fits to completion, each stopping independently. On ``Points``, each iteration is one Spark job."""
    while not all(fit.done for fit in fits):
        run_pass(points, fits, criteria)
        after_pass()
    return fits


def run_pass(
    points: Points | Block, fits: Sequence[KMeansFit], criteria: StoppingCriteria
) -> None:
    """Advance every unfinished fit with a single pass over the points."""
    pending = [fit for fit in fits if not fit.done]
    split_indices = np.cumsum([len(fit.centres) for fit in pending])
    for fit, stats in zip(
        pending,
        np.split(
            points.summarise(lambda block: _compute_cluster_stats(block, pending)),
            split_indices,
        ),
    ):
        fit.advance(stats, criteria)


def select_best_fit[Finished](fits: Sequence[Finished]) -> Finished:
    """Return the first fit with the lowest inertia, within ``INERTIA_TIE_TOLERANCE``."""
    min_inertia = min(fit.inertia for fit in fits)
    return next(
        fit
        for fit in fits
        if fit.inertia <= min_inertia + abs(min_inertia) * INERTIA_TIE_TOLERANCE
    )


def score(points: Points, models: Sequence[KMeansModel]) -> Sequence[KMeansFit]:
    """Evaluate all models in one pass without updating their centres."""
    return refine(points, [KMeansFit(model.centres, stopped=True) for model in models])


def refine_with_checkpoints(
    points: Points,
    initial_model: KMeansModel,
    checkpoint_dir: str,
    criteria: StoppingCriteria = StoppingCriteria(),
) -> KMeansFit:
    """Refine one model, saving each iteration to ``checkpoint_dir`` so that an interrupted fit can resume."""
    checkpoint_store = points.progress(
        checkpoint_dir, [initial_model.to_document(), astuple(criteria)]
    )
    checkpoint = checkpoint_store.latest()
    fit = (
        KMeansFit(**{**checkpoint, "centres": np.array(checkpoint["centres"])})
        if checkpoint
        else KMeansFit(initial_model.centres)
    )

    def save_checkpoint() -> None:
        if fit.sizes is None:
            state = {
                "rounds": fit.rounds,
                "threshold": fit.threshold,
                "stopped": fit.stopped,
            }
            checkpoint_store.put(
                fit.rounds - 1, {"centres": fit.centres.tolist(), **state}
            )

    return refine(points, [fit], criteria, save_checkpoint)[0]


def membership_matrix(
    block: Block, centres: np.ndarray, n_models: int = 1
) -> np.ndarray:
    """Return a one-hot (centres x points) matrix of nearest-centre assignments. Ties go to the first centre.

    ``centres`` may stack several models with the same k, in which case each point is assigned one centre per model.
    """
    distances = _relative_distances(block, centres).reshape(
        n_models, -1, len(block.weights)
    )
    is_nearest = (
        distances <= distances.min(axis=1, keepdims=True) + DISTANCE_TIE_TOLERANCE
    )
    unassigned = ~is_nearest[:, 0]
    for centre_mask in is_nearest.swapaxes(0, 1)[1:]:
        centre_mask &= unassigned
        unassigned ^= centre_mask
    return is_nearest.reshape(len(centres), -1).astype(float)


def _relative_distances(block: Block, centres: np.ndarray) -> np.ndarray:
    """Return (centres x points) squared distances, omitting a per-point term that is constant across centres."""
    origin, values = block.centred
    dense = centres[:, : len(origin)] - origin
    one_hot = centres[:, len(origin) :]
    distances = (-2 * dense) @ values
    distances += (np.square(dense).sum(axis=1) + np.square(one_hot).sum(axis=1))[
        :, None
    ]
    if block.slots is not None:
        distances -= 2 * one_hot[:, block.slots]
    return distances


def _compute_cluster_stats(block: Block, fits: list[KMeansFit]) -> np.ndarray:
    """Return one row per cluster of each fit, holding its total weight, squared error and coordinate sums."""
    blocks = {group: block.of_group(group) for group in {fit.group for fit in fits}}
    fits_by_group_and_k = defaultdict(list)
    stats_by_fit = {}
    for fit in fits:
        fits_by_group_and_k[fit.group, len(fit.centres)].append(fit)
    for (group, k), group_fits in fits_by_group_and_k.items():
        batch_size = max(1, _STACK_CELLS // (k * len(blocks[group].weights) or 1))
        for batch in itertools.batched(group_fits, batch_size):
            stats_by_fit.update(
                zip(batch, _compute_stacked_stats(blocks[group], batch))
            )
    return np.vstack([stats_by_fit[fit] for fit in fits])


def _compute_stacked_stats(block: Block, fits: Sequence[KMeansFit]) -> list[np.ndarray]:
    centres = np.vstack([fit.centres for fit in fits])
    n_dense = len(block.values)
    stats = np.zeros((len(centres), 2 + centres.shape[1]))
    if not len(block.weights):
        return np.split(stats, len(fits))
    membership = membership_matrix(block, centres, len(fits))
    n_categories = centres.shape[1] - n_dense
    stats[:, 0] = membership @ block.weights
    stats[:, 2 : 2 + n_dense] = membership @ block.weighted_values.T
    if block.slots is not None:
        stats[:, 2 + n_dense :] = [
            np.bincount(block.slots, row * block.weights, n_categories)
            for row in membership
        ]
    stats_by_fit = np.split(stats, len(fits))
    for fit, fit_stats, fit_membership in zip(
        fits, stats_by_fit, np.split(membership, len(fits))
    ):
        # Computing squared errors doubles the cost, and only the first and last passes need them.
        if fit.stopped or fit.threshold is None:
            fit_stats[:, 1] = fit_membership @ (
                block.weights * _squared_errors(block, fit.centres, fit_membership)
            )
    return stats_by_fit


def _squared_errors(
    block: Block, centres: np.ndarray, membership: np.ndarray
) -> np.ndarray:
    dense = centres[:, : len(block.values)]
    one_hot = centres[:, len(block.values) :]
    residuals = block.values - dense.T @ membership
    errors = np.einsum("fp,fp->p", residuals, residuals)
    if block.slots is not None:
        errors += (
            membership
            * (
                np.square(one_hot).sum(axis=1)[:, None]
                + 1
                - 2 * one_hot[:, block.slots]
            )
        ).sum(axis=0)
    return errors
