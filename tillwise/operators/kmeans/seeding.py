"""Seeded k-means that runs several independently initialised restarts and keeps the best fit."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from tillwise.operators.kmeans.fit import KMeansFit, StoppingCriteria, refine, run_pass
from tillwise.operators.kmeans.starts import (
    INIT_METHODS,
    CentreInitialiser,
    initialise_centres,
)
from tillwise.operators.points import Points
from tillwise.operators.splits import SEED

# Default number of segments, and the values of k compared in a sweep.
SEGMENTS = 3
SWEEP_SIZES = range(1, 10)


@dataclass(frozen=True)
class KMeansSearch:
    """Search settings for one model: ``k`` centres and ``restarts`` initialisations, on one group or all points."""

    k: int = SEGMENTS
    method: str = "k-means++"
    restarts: int = 10
    group: int | None = None

    def __post_init__(self) -> None:
        if self.k < 1 or self.restarts < 1:
            raise ValueError("k and the number of restarts must be at least 1")
        if self.method not in INIT_METHODS:
            raise ValueError(
                f"the start method must be one of {', '.join(INIT_METHODS)}, not {self.method!r}"
            )

    def starts(self, seed: int) -> list[CentreInitialiser]:
        """Create one empty initialiser per restart, each with an independent random stream."""
        seed_key = (
            seed % 2**64,
            self.k,
            INIT_METHODS.index(self.method),
            0 if self.group is None else self.group % 2**32 + 1,
        )
        return [
            CentreInitialiser(self.k, self.method, self.group, (*seed_key, restart))
            for restart in range(self.restarts)
        ]


class BatchedKMeansSearch:
    """Run several searches over the same points, initialising and fitting all restarts in shared passes.

    Requesting a result runs only the passes that search still needs, so it can be used before slower searches finish.
    """

    def __init__(
        self,
        points: Points,
        searches: Sequence[KMeansSearch],
        seed: int = SEED,
        stopping: StoppingCriteria = StoppingCriteria(),
    ):
        self._points = points
        self._seed = seed
        self._stopping = stopping
        initialisers_by_search = {
            search: search.starts(seed) if points.has_rows(search.group) else []
            for search in searches
        }
        initialise_centres(
            points,
            [init for inits in initialisers_by_search.values() for init in inits],
        )
        self._fits = {
            search: [
                KMeansFit(init.centres(points.n_slots), init.group) for init in inits
            ]
            for search, inits in initialisers_by_search.items()
        }

    def restarts(self, search: KMeansSearch) -> list[KMeansFit]:
        """Run a search to completion and return its fits, or an empty list if it has no input rows."""
        while not all(fit.done for fit in self._fits[search]):
            run_pass(
                self._points,
                [fit for fits in self._fits.values() for fit in fits],
                self._stopping,
            )
        return self._fits[search]

    def best(self, search: KMeansSearch) -> KMeansFit | None:
        """Return a search's best fit, or None if it has no input rows.

        For points without one-hot slots, empty clusters are reseeded where possible.
        """
        fits = self.restarts(search)
        return (
            _reseed_empty_clusters(
                self._points, select_best_fit(fits), self._seed, self._stopping
            )
            if fits
            else None
        )


def find_best_fits(
    points: Points,
    searches: Sequence[KMeansSearch],
    seed: int = SEED,
    stopping: StoppingCriteria = StoppingCriteria(),
) -> list[KMeansFit | None]:
    """Return the best fit for each search, or None for a search with no input rows."""
    return list(
        map(BatchedKMeansSearch(points, searches, seed, stopping).best, searches)
    )


def select_best_fit(fits: Sequence[KMeansFit]) -> KMeansFit:
    """Return the fit with the lowest inertia, sorting its centres so labels don't depend on the selected restart."""
    best = min(fits, key=lambda fit: fit.inertia)
    order = sorted(range(len(best.centres)), key=best.centres.tolist().__getitem__)
    return replace(
        best,
        centres=best.centres[order],
        sizes=best.sizes[order],
        errors=best.errors[order],
        sums=best.sums[order],
    )


def _reseed_empty_clusters(
    points: Points, fit: KMeansFit, seed: int, stopping: StoppingCriteria
) -> KMeansFit:
    """Reseed empty clusters with k-means++ and refit, repeating while the inertia decreases."""
    while fit.inertia and not fit.sizes.all() and not points.n_slots:
        initialiser = CentreInitialiser(
            len(fit.centres),
            "k-means++",
            fit.group,
            (seed % 2**64,),
            fit.centres[None, fit.sizes > 0],
        )
        initialise_centres(points, [initialiser])
        reseeded_fit = select_best_fit(
            refine(points, [KMeansFit(initialiser.centres(), fit.group)], stopping)
        )
        if reseeded_fit.inertia >= fit.inertia:
            break
        fit = reseeded_fit
    return fit
