"""The parameters of a mixture of two Gaussians, and scoring values under given parameters in SQL."""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.columns import WEIGHT_COLUMN
from tillwise.functions.density import (
    PARAMETER_COLUMNS,
    finite_or_null,
    has_valid_parameters,
    with_densities,
)
from tillwise.functions.sqltext import double
from tillwise.operators.joins import lookup_join
from tillwise.operators.profiles import count_rows
from tillwise.sources.tables import fields

PARAMETER_SCHEMA = fields(PARAMETER_COLUMNS, "double")


class Parameters(NamedTuple):
    """Means and standard deviations of components 0 and 1, and the weight ``alpha`` of component 1."""

    u0: float
    u1: float
    std0: float
    std1: float
    alpha: float

    @property
    def usable(self) -> bool:
        """Whether these values describe a proper mixture."""
        finite = all(value is not None and math.isfinite(value) for value in self)
        return finite and self.std0 > 0 and self.std1 > 0 and 0 < self.alpha < 1

    def checked(self) -> Parameters:
        """These parameters, or an error if they aren't usable."""
        if not self.usable:
            raise ValueError(
                f"unusable {self}: values must be finite, stds positive and alpha between 0 and 1"
            )
        return self

    def columns(self) -> dict[str, Column]:
        """The values as literal columns."""
        return {name: F.lit(float(value)) for name, value in self._asdict().items()}


# Component 0 starts above the usual waiting times and component 1 below them.
DEFAULT_START = Parameters(u0=15.0, u1=1.0, std0=1.0, std1=1.0, alpha=0.25)


class SufficientStats(NamedTuple):
    """What a pass over the values yields, with a row for each set of parameters.

    The last three have a column per component: its total weight, its weighted sum of the values, and that of
    their squared distances from its mean.
    """

    n: np.ndarray
    log_likelihood: np.ndarray
    weights: np.ndarray
    values: np.ndarray
    squares: np.ndarray

    @classmethod
    def from_matrix(cls, totals: np.ndarray) -> SufficientStats:
        """Name the eight columns of a matrix."""
        return cls(
            totals[:, 0], totals[:, 1], totals[:, 2:4], totals[:, 4:6], totals[:, 6:8]
        )


def compute_sufficient_stats(
    rows: DataFrame, column: str, sets: Sequence[Parameters]
) -> tuple[SufficientStats, int]:
    """The sums of a column's finite values under each set of parameters, and the number of other values.

    This is one scan and one aggregate, and each distinct value is scored once.
    """
    values = count_rows(rows, finite_or_null(column).alias("x"))
    terms = (
        *("int(x IS NOT NULL)", "log_density"),
        *("gamma0", "gamma"),
        *("gamma0 * x", "gamma * x"),
        *("gamma0 * (x - u0) * (x - u0)", "gamma * (x - u1) * (x - u1)"),
        "int(x IS NULL)",
    )
    aggregates = (
        F.expr(f"coalesce(sum({WEIGHT_COLUMN} * {term}), 0)") for term in terms
    )
    totals = np.zeros((len(sets), len(terms)))
    for position, *sums in (
        with_densities(cross_join_parameters(values, sets), "x")
        .groupBy("position")
        .agg(*aggregates)
        .collect()
    ):
        totals[position] = sums
    return SufficientStats.from_matrix(totals), int(totals[:, -1].max(initial=0))


def cross_join_parameters(rows: DataFrame, sets: Sequence[Parameters]) -> DataFrame:
    """Repeat every row for each of a few sets of parameters, adding their columns and their ``position``."""
    structs = (
        f"struct({position}, {', '.join(map(double, values))})"
        for position, values in enumerate(sets)
    )
    typed = f"CAST(array({', '.join(structs)}) AS array<struct<position int, {PARAMETER_SCHEMA}>>)"
    return rows.selectExpr("*", f"inline({typed})")


def filter_valid_starts(starts: DataFrame, key: str) -> DataFrame:
    """The rows of a table of per-key parameters that describe a proper mixture."""
    return starts.filter(has_valid_parameters()).select(key, *PARAMETER_COLUMNS)


def with_default_start(rows: DataFrame, default: Parameters) -> DataFrame:
    """Fill in ``default`` where a left join found no parameters, and note in ``own_start`` where it did."""
    filled = {
        name: F.coalesce(name, value)
        for name, value in default.checked().columns().items()
    }
    return rows.withColumns({"own_start": F.col("alpha").isNotNull(), **filled})


def score_by_key(
    rows: DataFrame,
    column: str,
    starts: DataFrame,
    key: str,
    default: Parameters = DEFAULT_START,
) -> DataFrame:
    """Score each value under its key's parameters, or ``default``. A non-finite value and its scores become null."""
    joined = lookup_join(
        rows.withColumn(column, finite_or_null(column)),
        filter_valid_starts(starts, key),
        [key],
        "left",
    )
    return with_densities(with_default_start(joined, default), column)
