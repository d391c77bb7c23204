"""Full-covariance Gaussian mixture model and DataFrame scoring."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.columns import FEATURES
from tillwise.functions.density import LOG_SQRT_TAU
from tillwise.functions.sqltext import identifier
from tillwise.sources.storage import JsonStore
from tillwise.sources.tables import collect_model

_MODEL_FILE = "mixture.json"
_SCORE_SCHEMA = (
    "component bigint, posterior double, log_density double, posteriors array<double>"
)


@dataclass(eq=False)
class MixtureModel:
    """Gaussian mixture parameters for the named features. Component IDs are sorted, and ties go to the lowest ID."""

    features: tuple[str, ...]
    components: tuple[int, ...]
    weights: np.ndarray
    means: np.ndarray
    covariances: np.ndarray
    _whiteners: np.ndarray = field(init=False, repr=False)
    _log_heights: np.ndarray = field(init=False, repr=False)

    def __post_init__(self) -> None:
        k, d = len(self.components), len(self.features)
        if not k or list(self.components) != sorted(set(self.components)):
            raise ValueError(
                "a mixture needs at least one component, with distinct and ascending numbers"
            )
        if (self.weights.shape, self.means.shape, self.covariances.shape) != (
            (k,),
            (k, d),
            (k, d, d),
        ):
            raise ValueError(
                f"wrong sizes: each component needs a weight, {d} means and a {d} by {d} covariance"
            )
        if not all(
            np.isfinite(values).all()
            for values in (self.weights, self.means, self.covariances)
        ):
            raise ValueError("a mixture's values must be finite and not null")
        if (self.weights <= 0).any():
            raise ValueError("a mixture's weights must be positive")
        if not np.allclose(
            self.covariances, self.covariances.transpose(0, 2, 1), rtol=1e-9, atol=1e-12
        ):
            raise ValueError("covariances must be symmetric")
        try:
            cholesky_factors = np.linalg.cholesky(self.covariances)
        except np.linalg.LinAlgError:
            raise ValueError("covariances must be positive definite") from None
        self._whiteners = np.array(
            [_triangular_inverse(factor) for factor in cholesky_factors]
        )
        half_log_dets = np.log(cholesky_factors.diagonal(axis1=1, axis2=2)).sum(axis=1)
        self._log_heights = np.log(self.weights) - half_log_dets - d * LOG_SQRT_TAU

    @classmethod
    def from_table(
        cls, df: DataFrame, features: Sequence[str] = FEATURES
    ) -> MixtureModel:
        """Build a model from a DataFrame with ``component``, ``weight``, ``mean`` and ``covariance`` columns.

        Array values must be in feature order.
        """
        rows = sorted(collect_model(df), key=lambda row: row.component)
        columns = {
            f"{name}s": [row[name] for row in rows]
            for name in ("component", "weight", "mean", "covariance")
        }
        return cls.from_document({"features": features, **columns})

    @classmethod
    def from_document(cls, document: dict) -> MixtureModel:
        """Build a model from a dict produced by ``to_document``."""
        try:
            arrays = [
                np.array(document[name], dtype=float)
                for name in ("weights", "means", "covariances")
            ]
        except (TypeError, ValueError):
            raise ValueError(
                "wrong sizes: the components' means or covariances differ in shape"
            ) from None
        return cls(tuple(document["features"]), tuple(document["components"]), *arrays)

    def to_document(self) -> dict:
        """Return the model as a JSON-serialisable dict."""
        return {
            "features": list(self.features),
            "components": list(self.components),
            "weights": self.weights.tolist(),
            "means": self.means.tolist(),
            "covariances": self.covariances.tolist(),
        }

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> MixtureModel:
        """Load a saved model from ``folder``."""
        return cls.from_document(JsonStore(spark, folder).read(_MODEL_FILE))

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model at full precision, including its feature names."""
        JsonStore(spark, folder).write(_MODEL_FILE, self.to_document())

    def posteriors(
        self, values: np.ndarray, deterministic: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the posteriors (one row per component) and log densities of ``values`` (one column per point).

        Computation is in log space to avoid underflow on outliers. Matrix multiplication may round differently
        depending on a point's position in the batch; ``deterministic`` avoids that at some cost in speed.
        """
        log_probs = np.empty((len(self.components), values.shape[1]))
        for log_prob, mean, whitener, log_coeff in zip(
            log_probs, self.means, self._whiteners, self._log_heights
        ):
            centred = values - mean[:, None]
            whitened = (
                _triangular_product(whitener, centred)
                if deterministic
                else whitener @ centred
            )
            log_prob[:] = log_coeff - sum(np.square(whitened, out=whitened)) / 2
        max_log_prob = log_probs.max(axis=0)
        scaled_probs = np.exp(log_probs - max_log_prob)
        total = sum(scaled_probs)
        return scaled_probs / total, max_log_prob + np.log(total)

    def score(self, df: DataFrame) -> DataFrame:
        """Add the most probable ``component``, its ``posterior``, the ``log_density`` and all ``posteriors``.

        Scoring uses an Arrow UDF because the quadratic forms have too many terms for Spark code generation.
        """
        components = np.array(self.components, dtype=np.int64)

        def score_batch(*columns):
            posteriors, log_density = self.posteriors(
                np.array([np.asarray(c) for c in columns], dtype=float), True
            )
            offsets = np.arange(0, posteriors.size + 1, len(components), dtype=np.int32)
            scores = {
                "component": pa.array(components[posteriors.argmax(axis=0)]),
                "posterior": pa.array(posteriors.max(axis=0)),
                "log_density": pa.array(log_density),
                "posteriors": pa.ListArray.from_arrays(offsets, posteriors.T.ravel()),
            }
            return pa.StructArray.from_arrays(list(scores.values()), names=list(scores))

        score_udf = F.arrow_udf(score_batch, _SCORE_SCHEMA)
        return (
            df.withColumn("_score", score_udf(*map(identifier, self.features)))
            .select("*", "_score.*")
            .drop("_score")
        )

    def label(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add only the most probable component, as the integer column ``output_col``."""
        passthrough_cols = ", ".join(
            identifier(column) for column in df.columns if column != output_col
        )
        nested_df = df.selectExpr(
            f"struct({passthrough_cols}) AS _row", *map(identifier, self.features)
        )
        return self.score(nested_df).selectExpr(
            "_row.*", f"int(component) AS {identifier(output_col)}"
        )


def _triangular_inverse(lower: np.ndarray) -> np.ndarray:
    """Invert a lower triangular matrix by forward substitution.

    Avoids ``np.linalg.inv``, whose multithreaded solver can deadlock after a fork.
    """
    inverse = np.eye(len(lower))
    for i, row in enumerate(lower):
        inverse[i] = (inverse[i] - row[:i] @ inverse[:i]) / row[i]
    return inverse


def _triangular_product(lower: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    product = np.zeros_like(matrix)
    for i, row in enumerate(matrix):
        product[i:] += lower[i:, i, None] * row
    return product
