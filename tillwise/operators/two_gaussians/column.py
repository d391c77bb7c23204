"""Fit a two-component Gaussian mixture to a whole column and record its iteration history."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.columns import WEIGHT_COLUMN
from tillwise.functions.density import finite_or_null, flush_to_zero, with_densities
from tillwise.functions.sqltext import identifier
from tillwise.operators.points import weighted_points
from tillwise.operators.two_gaussians.fit import (
    OUTCOME_SCHEMA,
    Limits,
    FitResults,
    fit_points,
    relative_change,
)
from tillwise.operators.two_gaussians.model import (
    DEFAULT_START,
    PARAMETER_SCHEMA,
    Parameters,
    cross_join_parameters,
)
from tillwise.sources.storage import truncate_lineage
from tillwise.sources.tables import create_local_dataframe

# Together these limit the width of histogram bins near the mean to about 0.02 standard deviations.
BINS_PER_DOUBLING = 128
MAX_OFFSET_IN_STDS = 4

_FINITE, _SKIPPED = 0, 1


@dataclass(frozen=True)
class ColumnFit:
    """A completed fit. ``history`` and ``likelihoods`` start at iteration 0, and are empty if no value is finite."""

    rows: DataFrame
    column: str
    n: int
    skipped: int
    status: str | None
    history: list[Parameters]
    likelihoods: list[float]

    def summary(self) -> DataFrame:
        """Return one row with the final parameters. If converged, the log-likelihood is the previous iteration's."""
        rows = []
        if self.history:
            log_likelihood = self.likelihoods[-2 if self.status == "converged" else -1]
            rows.append(
                (
                    self.n,
                    len(self.history) - 1,
                    self.status,
                    *self.history[-1],
                    log_likelihood,
                )
            )
        return create_local_dataframe(self.rows.sparkSession, rows, OUTCOME_SCHEMA)

    def parameter_trace(self) -> DataFrame:
        """Return the parameters, log-likelihood and its relative change at the start and after each iteration."""
        changes = [
            None,
            *relative_change(
                np.array(self.likelihoods[:-1]), np.array(self.likelihoods[1:])
            ),
        ]
        converged_at = len(self.history) - 1 if self.status == "converged" else None
        rows = (
            (
                iteration,
                *parameters,
                self.likelihoods[iteration],
                changes[iteration],
                iteration == converged_at,
            )
            for iteration, parameters in enumerate(self.history)
        )
        schema = f"iteration int, {PARAMETER_SCHEMA}, log_likelihood double, relative_change double, converged boolean"
        return create_local_dataframe(self.rows.sparkSession, rows, schema)

    def gamma_trace(self, *passthrough_cols: str) -> DataFrame:
        """Return ``passthrough_cols`` and the responsibility ``gamma`` for each finite value and ``iteration``.

        Responsibilities are recomputed from the parameters in one scan, so the fit doesn't need to store them.
        """
        values = self._values(*map(identifier, passthrough_cols)).filter(
            "x IS NOT NULL"
        )
        scored = with_densities(cross_join_parameters(values, self.history[:-1]), "x")
        return scored.select(
            "kept.*", F.expr("position + 1 AS iteration"), flush_to_zero("gamma")
        )

    def classify(self) -> DataFrame:
        """Add ``gamma`` and the predicted ``component`` using the final parameters; both are null for skipped values."""
        parameters = self.history[-1] if self.history else DEFAULT_START
        scored = with_densities(
            self._values("*").withColumns(parameters.columns()), "x"
        )
        return scored.selectExpr("kept.*", "gamma", "int(gamma > 0.5) AS component")

    def _values(self, *passthrough_cols: str) -> DataFrame:
        """Select the value as ``x``, nesting ``passthrough_cols`` in a struct to avoid collisions with score columns."""
        return self.rows.select(
            F.struct(*passthrough_cols).alias("kept"),
            finite_or_null(self.column).alias("x"),
        )


def fit_column(
    df: DataFrame,
    column: str,
    start: Parameters = DEFAULT_START,
    limits: Limits = Limits(),
) -> ColumnFit:
    """Fit a two-component Gaussian mixture to a numeric column's finite values, scanning the input once."""
    start.checked()
    history, log_likelihoods, status = [], [], None

    def record_iteration(state: FitResults) -> None:
        history.append(Parameters(*state.parameters[0].tolist()))
        log_likelihoods.append(float(state.log_likelihood[0]))

    value = finite_or_null(column)
    values = df.select(
        F.coalesce(value, F.lit(0.0)).alias("x"), value.isNull().alias("skipped")
    )
    with weighted_points(
        values, ["x"], group=F.when(F.col("skipped"), _SKIPPED).otherwise(_FINITE)
    ) as points:
        if points.has_rows(_FINITE):
            (status,) = fit_points(
                points, [start], [_FINITE], limits, record_iteration
            ).status
    n, num_skipped = (points.group_rows.get(group, 0) for group in (_FINITE, _SKIPPED))
    return ColumnFit(df, column, n, num_skipped, status, history, log_likelihoods)


def fit_column_multistart(
    df: DataFrame,
    column: str,
    starts: Sequence[Parameters],
    weight: str | None = None,
    limits: Limits = Limits(),
) -> FitResults | None:
    """Fit a column's finite values from several initialisations in shared passes. Return None if no value is finite."""
    finite_df = df.withColumn(column, finite_or_null(column)).dropna(
        subset=[identifier(column)]
    )
    with weighted_points(finite_df, [column], weight=weight) as points:
        return fit_points(points, starts, limits=limits) if points.has_rows() else None


def summarise_column(df: DataFrame, column: str) -> DataFrame:
    """Build a compact histogram for ``fit_column_multistart``, with the mean ``x`` and ``n_rows`` of each bin.

    Bins are log-spaced around zero, so one scan suffices without a known range and outliers are not clipped.
    The column is rebinned around its mean only if the mean is far from zero relative to the standard deviation.
    """
    values = df.select(finite_or_null(column).alias("x")).filter("x IS NOT NULL")

    def build_histogram(centre: float) -> DataFrame:
        offset = F.col("x") - centre
        bins = values.groupBy(
            F.signum(offset), F.floor(F.log2(F.abs(offset)) * BINS_PER_DOUBLING)
        )
        return truncate_lineage(
            bins.agg(F.avg("x").alias("x"), F.count("*").alias(WEIGHT_COLUMN)).select(
                "x", WEIGHT_COLUMN
            )
        )

    histogram = build_histogram(0.0)
    mean, mean_square = histogram.selectExpr(
        *(
            f"sum({WEIGHT_COLUMN} * {term}) / sum({WEIGHT_COLUMN})"
            for term in ("x", "x * x")
        )
    ).first()
    has_enough_resolution = mean is None or mean * mean <= MAX_OFFSET_IN_STDS**2 * (
        mean_square - mean * mean
    )
    return histogram if has_enough_resolution else build_histogram(mean)
