"""Fitted segmentations: a model, the labels that it gives, and the profile of its segments."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.columns import FEATURES, GMM_LABEL, KMEANS_LABEL, MENU_ITEMS, STORE_FLAGS
from tillwise.operators.kmeans.fit import KMeansFit
from tillwise.operators.kmeans.model import KMeansModel
from tillwise.operators.kmeans.seeding import KMeansSearch, find_best_fits
from tillwise.operators.mixture.fit import MixtureFit
from tillwise.operators.points import Block, Points, weighted_points
from tillwise.operators.profiles import (
    DEFAULT_SUMMARIES,
    Summary,
    can_derive_from_sums,
    profile,
    build_profile_from_sums,
)
from tillwise.operators.splits import SEED


@dataclass(frozen=True)
class Segmentation:
    """A k-means fit of some rows through their points. Without rows there is no fit, and the tables are empty."""

    rows: DataFrame
    points: Points
    fit: KMeansFit | None

    @property
    def model(self) -> KMeansModel | None:
        """The fitted centres, numbered from 0."""
        return (
            KMeansModel.numbered(self.points.features, self.fit.centres)
            if self.fit
            else None
        )

    def labelled(self) -> DataFrame:
        """The rows with the number of their nearest centre."""
        if not self.fit:
            return self.rows.withColumn(KMEANS_LABEL, F.lit(None).cast("int"))
        return self.model.label(self.rows, KMEANS_LABEL)

    def profile(
        self, summaries: Mapping[str, Summary] = DEFAULT_SUMMARIES
    ) -> DataFrame:
        """Each non-empty segment's size, its summaries, and ``sse``, the scatter of its rows about their mean.

        The fit's last pass has already summed the features, so their means and sums need no further job.
        """
        features = self.points.features
        scatter = self.fit.scatter if self.fit else []
        if (
            self.fit
            and can_derive_from_sums(summaries)
            and set(summaries) <= set(features)
        ):
            sums = dict(zip(features, self.fit.sums.T))
            summary = build_profile_from_sums(
                self.rows, KMEANS_LABEL, summaries, self.fit.sizes, sums
            )
        else:
            summary = profile(self.labelled(), KMEANS_LABEL, summaries)
        return summary.withColumn(
            "sse", F.get(F.lit(np.asarray(scatter, dtype=float)), KMEANS_LABEL)
        )


def segment(
    rows: DataFrame,
    features: Sequence[str] = FEATURES,
    search: KMeansSearch = KMeansSearch(),
    seed: int = SEED,
) -> Segmentation:
    """Cluster any rows by k-means on the given columns; other columns, such as earlier labels, play no part."""
    with weighted_points(rows, features) as points:
        return Segmentation(rows, points, *find_best_fits(points, [search], seed))


def build_centres_at_hours(hours: Iterable[float]) -> np.ndarray:
    """Centres over the ticket features that differ only in their hour: one of every item, and no store."""
    return np.array(
        [[1] * len(MENU_ITEMS) + [hour] + [0] * len(STORE_FLAGS) for hour in hours],
        dtype=float,
    )


def build_mixture_profile(
    points: Points,
    fit: MixtureFit | None,
    summaries: Mapping[str, Summary] = DEFAULT_SUMMARIES,
) -> DataFrame:
    """The profile of the rows that each component wins, with its ``weight`` and the outcome of the whole fit."""
    totals, weights = np.zeros((0, 1 + points.width)), np.zeros(0)
    if fit:
        model, weights = fit.model, fit.model.weights

        def totals_of(block: Block) -> np.ndarray:
            wins = (
                model.posteriors(block.values)[0].argmax(axis=0)
                == np.arange(len(weights))[:, None]
            )
            return wins @ np.vstack([block.weights, block.weighted_values]).T

        totals = points.summarise(totals_of)

    sums = dict(zip(points.features, totals[:, 1:].T))
    return build_profile_from_sums(
        points.table, GMM_LABEL, summaries, totals[:, 0], sums
    ).withColumns(
        {
            "weight": F.get(F.lit(weights), GMM_LABEL),
            "converged": F.lit(fit and fit.converged).cast("boolean"),
            "mean_log_likelihood": F.lit(fit and fit.mean_log_likelihood).cast(
                "double"
            ),
        }
    )
