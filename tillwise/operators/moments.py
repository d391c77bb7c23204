"""Single-pass weighted means and covariances.

Each block is centred on its own mean, and blocks are merged with the pairwise update of Chan, Golub and LeVeque
(1979). Unlike raw sums of squares, this is numerically stable for large values and gives exactly zero variance
for a constant feature.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.sqltext import double, identifier
from tillwise.operators.points import Block, Points
from tillwise.sources.storage import JsonStore
from tillwise.sources.tables import create_local_dataframe

# Moments are packed into an array of shape (components, 2 + d, d + 1). Each component has a row starting with
# its weight and an auxiliary sum, a row with its mean, and its scatter matrix. These slices select each field.
WEIGHTS = np.s_[:, 0, 0]
FREE_SUMS = np.s_[:, 0, 1]
MEANS = np.s_[:, 1, :-1]
SCATTERS = np.s_[:, 2:, :-1]

COVARIANCE_SCHEMA = "feature_a string, feature_b string, mean_a double, covariance double, correlation double, variance_share double"


def block_moments(block: Block, memberships: np.ndarray) -> np.ndarray:
    """Compute a block's moments per component, given each point's fractional membership in each component."""
    n_features = len(block.values)
    moments = np.zeros((len(memberships), 2 + n_features, n_features + 1))
    for component, weights in enumerate(memberships * block.weights):
        total_weight = weights.sum()
        if total_weight > 0:
            mean = block.values @ weights / total_weight
            centred = block.values - mean[:, None]
            moments[WEIGHTS][component] = total_weight
            moments[MEANS][component] = mean
            moments[SCATTERS][component] = (centred * weights) @ centred.T
    return moments


def merge_moments(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the moments of two sets of points."""
    merged = left + right
    total_weights = np.where(merged[WEIGHTS] > 0, merged[WEIGHTS], 1)
    right_fraction = right[WEIGHTS] / total_weights
    delta = right[MEANS] - left[MEANS]
    merged[MEANS] = left[MEANS] + delta * right_fraction[:, None]
    merged[SCATTERS] += np.einsum(
        "p,pa,pb->pab", left[WEIGHTS] * right_fraction, delta, delta
    )
    return merged


def mean_and_covariance(points: Points) -> tuple[np.ndarray, np.ndarray]:
    """Return the weighted mean and population covariance of all points."""
    moments = points.summarise(
        lambda block: block_moments(block, np.ones((1, len(block.weights)))),
        merge_moments,
    )
    covariance = moments[SCATTERS][0] / points.n_rows
    return moments[MEANS][0], (covariance + covariance.T) / 2


def covariance_table(points: Points) -> DataFrame:
    """Return one row per ordered feature pair. Diagonal rows include the feature's share of the total variance."""
    rows = []
    if points.n_rows:
        mean, covariance = mean_and_covariance(points)
        stddevs = np.sqrt(covariance.diagonal())
        total_variance = covariance.trace()
        for (a, b), value in np.ndenumerate(covariance):
            scale = stddevs[a] * stddevs[b]
            correlation = np.clip(value / scale, -1, 1) if scale else None
            variance_share = (
                value / total_variance if a == b and total_variance else None
            )
            rows.append(
                (
                    points.features[a],
                    points.features[b],
                    mean[a],
                    value,
                    correlation,
                    variance_share,
                )
            )
    return create_local_dataframe(points.table.sparkSession, rows, COVARIANCE_SCHEMA)


@dataclass(frozen=True)
class Scaling:
    """A linear rescaling of features: ``(value - offset) / scale``."""

    features: Sequence[str]
    offsets: Sequence[float]
    scales: Sequence[float]

    @classmethod
    def standardising(cls, points: Points, columns: Sequence[str]) -> Scaling:
        """Fit a scaling that standardises ``columns`` to zero mean and unit variance.

        Other features are unchanged, and constant columns are only centred.
        """
        mean, covariance = mean_and_covariance(points)
        stddevs = np.sqrt(covariance.diagonal())
        is_selected = np.isin(points.features, columns)
        scales = np.where(is_selected & (stddevs > 0), stddevs, 1.0)
        return cls(
            list(points.features),
            np.where(is_selected, mean, 0.0).tolist(),
            scales.tolist(),
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Scaling:
        """Load saved scaling parameters from ``folder``."""
        return cls(**JsonStore(spark, folder).read("scaling.json"))

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the scaling parameters, usually alongside the model fitted on the scaled features."""
        JsonStore(spark, folder).write("scaling.json", asdict(self))

    @property
    def scaled_features(self) -> tuple[str, ...]:
        """The names of the columns that ``apply`` adds."""
        return tuple(f"scaled_{name}" for name in self.features)

    def apply(self, df: DataFrame) -> DataFrame:
        """Add a scaled copy of every feature column."""
        scaled_cols = (
            F.expr(f"({identifier(name)} - {double(offset)}) / {double(scale)}")
            for name, offset, scale in zip(self.features, self.offsets, self.scales)
        )
        return df.withColumns(dict(zip(self.scaled_features, scaled_cols)))

    def apply_to(self, vectors: np.ndarray) -> np.ndarray:
        """Scale vectors given in feature order, such as cluster centres."""
        return (vectors - self.offsets) / self.scales
