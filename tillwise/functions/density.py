"""Column expressions for the densities of a two-component Gaussian mixture.

The five parameters are read from the columns ``u0``, ``u1``, ``std0``, ``std1`` and ``alpha``, so they
may be literals or vary by row. Computation is done in log space: 39 standard deviations from both means
the densities underflow to zero, but the log-likelihood and posterior are still defined.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.sqltext import double, identifier

PARAMETER_COLUMNS = ("u0", "u1", "std0", "std1", "alpha")
LOG_SQRT_TAU = math.log(math.tau) / 2

# Doubles lose precision close to zero, so reports show anything smaller as 0.
UNDERFLOW_THRESHOLD = 1e-300


def finite_or_null(column: str) -> Column:
    """Cast the column to double, replacing NaN and infinite values with null."""
    value = f"double({identifier(column)})"
    return F.expr(f"if(abs({value}) < double('Infinity'), {value}, NULL)")


def has_valid_parameters() -> Column:
    """Check whether the row's parameters define a valid mixture."""
    all_finite = " AND ".join(
        f"abs({name}) < double('Infinity')" for name in PARAMETER_COLUMNS
    )
    return F.expr(
        f"coalesce({all_finite} AND std0 > 0 AND std1 > 0 AND alpha > 0 AND alpha < 1, false)"
    )


def flush_to_zero(column: str) -> Column:
    """Replace values below ``UNDERFLOW_THRESHOLD`` with 0 in a non-negative column."""
    return (
        F.when(F.col(column) < UNDERFLOW_THRESHOLD, 0.0)
        .otherwise(F.col(column))
        .alias(column)
    )


def with_densities(df: DataFrame, column: str) -> DataFrame:
    """Score ``column`` using each row's mixture parameters. Null inputs produce null outputs.

    Adds ``f0`` and ``f1`` (the component densities), ``log_density`` (of the mixture), ``gamma`` (the
    posterior of component 1) and ``gamma0`` (the posterior of component 0, accurate even near zero).
    """
    x = identifier(column)
    log_normaliser = double(LOG_SQRT_TAU)
    standardised = df.selectExpr(
        "*",
        f"({x} - u0) / std0 AS _z0",
        f"({x} - u1) / std1 AS _z1",
        "log1p(-alpha) - ln(std0) AS _height0",
        "ln(alpha) - ln(std1) AS _height1",
    )
    # With equal standard deviations, an extreme value's z-scores round to the same double, so subtract the means instead.
    z_diff = "if(std0 = std1, (u1 - u0) / std0, _z0 - _z1)"
    with_log_odds = standardised.selectExpr(
        "*", f"_height1 - _height0 + nanvl({z_diff} * (_z0 + _z1) / 2, 0) AS _log_odds"
    )
    return with_log_odds.selectExpr(
        *map(identifier, df.columns),
        f"exp(-_z0 * _z0 / 2 - ln(std0) - {log_normaliser}) AS f0",
        f"exp(-_z1 * _z1 / 2 - ln(std1) - {log_normaliser}) AS f1",
        "greatest(_height0 - _z0 * _z0 / 2, _height1 - _z1 * _z1 / 2)"
        f" + log1p(exp(-abs(_log_odds))) - {log_normaliser} AS log_density",
        "1 / (1 + exp(-_log_odds)) AS gamma",
        "1 / (1 + exp(_log_odds)) AS gamma0",
    )
