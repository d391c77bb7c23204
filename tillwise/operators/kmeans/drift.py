"""Monthly drift detection and refitting for k-means models."""

from __future__ import annotations

import datetime
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.columns import WEIGHT_COLUMN
from tillwise.functions.calendar import day_of
from tillwise.operators.kmeans.fit import KMeansFit, refine
from tillwise.operators.kmeans.model import KMeansModel
from tillwise.operators.points import weighted_points
from tillwise.sources.tables import create_local_dataframe

REPORT_SCHEMA = (
    "month_start date, model_version int, n_rows bigint, mean_squared_distance double, excess double, "
    "drifted boolean, refit_mean_squared_distance double, refit_centres array<array<double>>"
)


def month_number(timestamp_col: str) -> Column:
    """Return the number of months since year 0, so that consecutive months have consecutive numbers."""
    return F.year(day_of(timestamp_col)) * 12 + F.month(day_of(timestamp_col)) - 1


@dataclass(frozen=True)
class MonthMetrics:
    """Fit metrics for one month under the model active in that month.

    ``excess`` is the fraction of inertia that would be removed by moving each centroid to the mean of its rows.
    """

    month: int
    model_version: int
    n_rows: int
    mean_error: float
    excess: float


@dataclass(frozen=True)
class Refit:
    """The centroids and mean squared distance of a refit triggered by drift."""

    month: int
    centres: list[list[float]]
    mean_error: float


@dataclass(frozen=True)
class DriftRule:
    """Thresholds that trigger a refit, and the trailing window of months to refit on.

    ``max_excess`` detects shifting segments. ``max_growth``, the allowed relative increase in mean squared distance
    over the last refit, detects new kinds of rows. Months with fewer than ``min_rows`` rows never trigger a refit.
    """

    max_excess: float = 0.05
    max_growth: float = 0.5
    min_rows: int = 150
    refit_months: int = 2

    def is_broken(self, metrics: MonthMetrics, last_refit: Refit | None) -> bool:
        """Return whether the month has drifted."""
        exceeds_growth = (
            last_refit is not None
            and metrics.mean_error > last_refit.mean_error * (1 + self.max_growth)
        )
        return metrics.n_rows >= self.min_rows and (
            exceeds_growth or metrics.excess > self.max_excess
        )


@dataclass
class ModelHistory:
    """Model versions and monthly metrics. Version 0 is the initial model; a refit takes effect the next month."""

    start: KMeansModel
    refits: list[Refit] = field(default_factory=list)
    months: dict[int, MonthMetrics] = field(default_factory=dict)

    @classmethod
    def from_document(cls, document: dict) -> ModelHistory:
        """Deserialise a history from the output of ``to_document``."""
        refits = [Refit(**refit) for refit in document["refits"]]
        months = {
            metrics["month"]: MonthMetrics(**metrics) for metrics in document["months"]
        }
        return cls(KMeansModel.from_document(document["start"]), refits, months)

    def to_document(self) -> dict:
        """Serialise the history to a JSON-compatible dict."""
        return {
            "start": self.start.to_document(),
            "refits": [asdict(refit) for refit in self.refits],
            "months": [asdict(metrics) for metrics in self.months.values()],
        }

    def model(self, version: int) -> KMeansModel:
        """Return the model with the given version number."""
        return (
            self.start.moved_to(self.refits[version - 1].centres)
            if version
            else self.start
        )

    def check(
        self, monthly_points_df: DataFrame, months: Sequence[int], rule: DriftRule
    ) -> None:
        """Check the given months of weighted points in chronological order, refitting whenever drift is detected.

        One pass scores all months, and those after a refit are rescored. Months up to the last refit only have
        their metrics updated, so late-arriving rows never invalidate a newer model. Negative weights retract rows.
        """
        self.months = {
            month: metrics
            for month, metrics in self.months.items()
            if month not in months
        }
        net_points_df = _net_points_after_retractions(monthly_points_df, months)
        with weighted_points(
            net_points_df,
            self.start.features,
            weight=WEIGHT_COLUMN,
            group=F.col("month"),
        ) as points:
            pending = sorted(points.group_rows)
            while pending:
                fits = [
                    KMeansFit(
                        self.model(self._version_in(month)).centres, month, stopped=True
                    )
                    for month in pending
                ]
                for fit in refine(points, fits):
                    month = pending.pop(0)
                    self.months[month] = self._figures(month, fit)
                    last_refit = self.refits[-1] if self.refits else None
                    if (
                        last_refit is None or month > last_refit.month
                    ) and rule.is_broken(self.months[month], last_refit):
                        self._refit(monthly_points_df, month, rule)
                        break

    def report(self, spark: SparkSession, rule: DriftRule) -> DataFrame:
        """Return one row per month, with any refitted centroids. ``drifted`` is null for months too small to check."""
        refits = {
            refit.month: (True, refit.mean_error, refit.centres)
            for refit in self.refits
        }
        rows = (
            (
                datetime.date(month // 12, month % 12 + 1, 1),
                m.model_version,
                m.n_rows,
                m.mean_error,
                m.excess,
            )
            + refits.get(
                month, (False if m.n_rows >= rule.min_rows else None, None, None)
            )
            for month, m in sorted(self.months.items())
        )
        return create_local_dataframe(spark, rows, REPORT_SCHEMA)

    def _version_in(self, month: int) -> int:
        return sum(refit.month < month for refit in self.refits)

    def _figures(self, month: int, fit: KMeansFit) -> MonthMetrics:
        n_rows = int(fit.sizes.sum())
        excess = float(1 - fit.scatter.sum() / fit.inertia) if fit.inertia else 0.0
        return MonthMetrics(
            month, self._version_in(month), n_rows, fit.inertia / n_rows, excess
        )

    def _refit(self, monthly_points_df: DataFrame, month: int, rule: DriftRule) -> None:
        recent_df = _net_points_after_retractions(
            monthly_points_df, range(month - rule.refit_months + 1, month + 1)
        )
        with weighted_points(
            recent_df, self.start.features, weight=WEIGHT_COLUMN
        ) as points:
            (fit,) = refine(points, [KMeansFit(self.model(len(self.refits)).centres)])
        self.refits.append(
            Refit(month, fit.centres.tolist(), fit.inertia / points.n_rows)
        )


def _net_points_after_retractions(
    monthly_points_df: DataFrame, months: Sequence[int]
) -> DataFrame:
    """Return the points in the given months whose net weight is positive after retractions."""
    filtered_df = monthly_points_df.filter(F.col("month").isin(list(months)))
    return (
        filtered_df.groupBy(filtered_df.drop(WEIGHT_COLUMN).columns)
        .agg(F.sum(WEIGHT_COLUMN).alias(WEIGHT_COLUMN))
        .filter(F.col(WEIGHT_COLUMN) > 0)
    )
