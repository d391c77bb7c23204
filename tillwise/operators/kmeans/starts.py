"""Sample initial centres from the full dataset, one centre per pass, sharing passes across any number of initialisers.

Weighted sampling gives each point an exponential variate divided by its weight and selects the smallest such key.
The variate is derived from a hash of the point and the draw's seed, so each task can sample independently and
results do not depend on partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from tillwise.functions.hashing import mix64
from tillwise.operators.points import Block, Points

INIT_METHODS = ("k-means++", "random")

# Layout of a draw's summary: smallest sampling key, total sampling weight, selected point as in ``Block.coordinates``.
_TIME, _MASS, _WINNER = 0, 1, slice(2, None)


@dataclass(eq=False)
class CentreInitialiser:
    """Incrementally select ``k`` initial centres from one group or all points; ``key`` seeds the sampling.

    'random' samples rows uniformly without replacement. 'k-means++' is the greedy variant: it samples a few candidates
    weighted by squared distance to the existing centres and keeps the one that minimises inertia. Inertia is only
    known after the next pass, so ``options`` holds one set of centres for each candidate from the latest draw.
    """

    k: int
    method: str
    group: int | None
    key: tuple[int, ...]
    options: np.ndarray | None = None

    @property
    def n_drawn(self) -> int:
        """The number of centres sampled so far."""
        return 0 if self.options is None else self.options.shape[1]

    @property
    def done(self) -> bool:
        """Whether all centres have been sampled and only one candidate set remains."""
        return self.n_drawn == self.k and len(self.options) == 1

    @property
    def races(self) -> tuple[int, int]:
        """The number of candidate sets in the next pass, and the number of draws per set."""
        is_greedy = self.method == "k-means++" and 0 < self.n_drawn < self.k
        return len(self.options) if self.n_drawn else 1, (
            2 + int(math.log(self.k)) if is_greedy else 1
        )

    def centres(self, n_slots: int = 0) -> np.ndarray:
        """Return the selected centres, expanding any slot index into one-hot features."""
        (selected,) = self.options
        return (
            np.hstack([selected[:, :-1], selected[:, -1:] == np.arange(n_slots)])
            if n_slots
            else selected
        )

    def advance(self, summaries: np.ndarray) -> None:
        """Select the best candidate set from one pass's summaries and extend it with each newly sampled point."""
        option_summaries = summaries.reshape(*self.races, -1)
        best_index = option_summaries[:, 0, _MASS].argmin()
        candidates = option_summaries[best_index, :, _WINNER]
        if not self.n_drawn:
            self.options = candidates[:, None]
        elif self.n_drawn == self.k:
            self.options = self.options[[best_index]]
        else:
            # If all sampling weights are zero, there are fewer points than centres, so duplicate the first centre.
            candidates = np.where(
                np.isfinite(option_summaries[best_index, :, _TIME, None]),
                candidates,
                self.options[best_index, 0],
            )
            self.options = np.array(
                [[*self.options[best_index], candidate] for candidate in candidates]
            )


def initialise_centres(
    points: Points | Block, initialisers: Sequence[CentreInitialiser]
) -> None:
    """Run all initialisers to completion in at most ``max(k) + 1`` passes."""
    while pending := [init for init in initialisers if not init.done]:
        summaries = points.summarise(
            lambda block: _sample_candidates_for_starts(block, pending),
            _merge_candidates,
        )
        split_indices = np.cumsum([math.prod(init.races) for init in pending])
        for init, init_summaries in zip(pending, np.split(summaries, split_indices)):
            init.advance(init_summaries)


def _sample_candidates_for_starts(
    block: Block, initialisers: list[CentreInitialiser]
) -> np.ndarray:
    blocks_by_group = {
        group: block.of_group(group) for group in {init.group for init in initialisers}
    }
    return np.vstack(
        [_sample_candidates(blocks_by_group[init.group], init) for init in initialisers]
    )


def _sample_candidates(block: Block, initialiser: CentreInitialiser) -> np.ndarray:
    summaries = np.zeros((*initialiser.races, 2 + len(block.coordinates)))
    summaries[..., _TIME] = np.inf
    if len(block.weights):
        seeds = np.random.SeedSequence(
            [*initialiser.key, initialiser.n_drawn]
        ).generate_state(initialiser.races[1], np.uint64)
        exp_variates = -np.log(
            ((mix64(block.identities ^ seeds[:, None]) >> np.uint64(12)) + 0.5) / 2**52
        )
        for summary, weights in zip(summaries, _sampling_weights(block, initialiser)):
            sampled_indices = (weights / exp_variates).argmax(axis=1)
            if weights.any():
                summary[:, _TIME] = (
                    exp_variates[np.arange(len(exp_variates)), sampled_indices]
                    / weights[sampled_indices]
                )
            summary[:, _MASS], summary[:, _WINNER] = (
                weights.sum(),
                block.coordinates[:, sampled_indices].T,
            )
    return summaries.reshape(math.prod(initialiser.races), -1)


def _sampling_weights(block: Block, initialiser: CentreInitialiser) -> np.ndarray:
    """Return each point's unnormalised sampling probability, with one row per candidate set."""
    if not initialiser.n_drawn:
        return block.weights[None]
    if initialiser.method == "random":
        return np.maximum(
            block.weights
            - (_squared_distances(block, initialiser.options[0]) == 0).sum(axis=0),
            0,
        )[None]
    min_distances = _squared_distances(block, initialiser.options[0, :-1]).min(
        axis=0, initial=np.inf
    )
    return block.weights * np.minimum(
        min_distances, _squared_distances(block, initialiser.options[:, -1])
    )


def _squared_distances(block: Block, centres: np.ndarray) -> np.ndarray:
    """Compute squared distances with one row per centre. A one-hot slot mismatch adds 2."""
    origin, values = block.centred
    numeric_centres = centres[:, : len(origin)] - origin
    distances = (-2 * numeric_centres) @ values
    distances += np.square(numeric_centres).sum(axis=1)[:, None]
    distances += block.squared_norms
    if block.slots is not None:
        distances += 2 * (centres[:, -1:] != block.slots)
    return np.maximum(distances, 0, out=distances)


def _merge_candidates(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    merged = np.where(one[:, _TIME, None] <= other[:, _TIME, None], one, other)
    merged[:, _MASS] = one[:, _MASS] + other[:, _MASS]
    return merged
