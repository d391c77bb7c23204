"""Lloyd's algorithm for one-hot features whose cardinality is too high to broadcast on every pass.

Iterations, tie-breaking and stopping criteria match ``fit.refine``. Only the query plan differs: the centres' one-hot
coordinates (their shares) are stored in a DataFrame with one row per start and slot. Each iteration processes all
starts with a single join and aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.columns import WEIGHT_COLUMN
from tillwise.functions.sqltext import double, identifier
from tillwise.operators.joins import hot_key_predicate, salted_join
from tillwise.operators.kmeans.fit import DISTANCE_TIE_TOLERANCE, StoppingCriteria
from tillwise.operators.kmeans.starts import CentreInitialiser
from tillwise.operators.points import SLOT, Points
from tillwise.sources.storage import truncate_lineage
from tillwise.sources.tables import create_local_dataframe


@dataclass(eq=False)
class JoinBasedFit:
    """State of one fit: numeric centres, squared norms of their shares and, once finished, the ``shares`` by slot."""

    centres: np.ndarray
    norms: np.ndarray
    rounds: int = 0
    stopped: bool = False
    inertia: float | None = None
    shares: DataFrame | None = None

    def advance(self, totals: np.ndarray, threshold: float, max_rounds: int) -> None:
        """Update the centres from one iteration's totals, given as one row per segment."""
        non_empty = totals[:, 0] > 0
        sizes, squared_slot_sizes, cross_terms, *feature_sums = totals[non_empty].T
        centres = np.transpose(feature_sums) / sizes[:, None]
        norms = squared_slot_sizes / sizes**2
        share_shifts = norms - 2 * cross_terms / sizes + self.norms[non_empty]
        total_shift = (
            np.square(centres - self.centres[non_empty]).sum() + share_shifts.sum()
        )
        self.centres[non_empty], self.norms[non_empty] = centres, norms
        self.rounds += 1
        self.stopped = bool(total_shift <= threshold) or self.rounds >= max_rounds


def refine_by_joins(
    points: Points,
    initialisers: Sequence[CentreInitialiser],
    stopping: StoppingCriteria = StoppingCriteria(),
) -> list[JoinBasedFit]:
    """Run Lloyd's algorithm from completed initialisers with the same ``k``; each fit stops independently."""
    spark = points.table.sparkSession
    initial_centres = [init.centres() for init in initialisers]
    fits = [
        JoinBasedFit(centres[:, :-1].copy(), np.ones(len(centres)))
        for centres in initial_centres
    ]
    share_rows = (
        (start_id, int(slot), (centres[:, -1] == slot) * 1.0)
        for start_id, centres in enumerate(initial_centres)
        for slot in set(centres[:, -1])
    )
    shares = create_local_dataframe(
        spark, share_rows, f"start int, {SLOT} int, shares array<double>"
    )
    threshold = stopping.tolerance * _mean_variance(points)
    is_hot_key = hot_key_predicate(points.table, [SLOT])

    while pending := {
        start_id: fit for start_id, fit in enumerate(fits) if fit.inertia is None
    }:
        exploded_df = points.table.withColumn("start", F.explode(F.lit(list(pending))))
        joined_df = salted_join(
            exploded_df, shares, ["start", SLOT], "left", is_hot_key
        )
        slot_sums = truncate_lineage(_sum_by_slot(joined_df, points.features, pending))
        totals = _totals(slot_sums, len(points.features))
        for start_id, fit in pending.items():
            if fit.stopped:
                fit.inertia = float(totals[start_id][:, 0].sum())
                fit.shares = slot_sums.filter(F.col("start") == start_id).select(
                    SLOT, "shares"
                )
            else:
                fit.advance(totals[start_id][:, 1:], threshold, stopping.max_rounds)
        sizes = create_local_dataframe(
            spark,
            ((start_id, rows[:, 1]) for start_id, rows in totals.items()),
            "start int, sizes array<double>",
        )
        updated_shares_expr = "transform(shares, (share, at) -> coalesce(try_divide(segments[at][1], sizes[at]), share)) AS shares"
        shares = slot_sums.join(F.broadcast(sizes), "start").selectExpr(
            "start", SLOT, updated_shares_expr
        )
    return fits


def _sum_by_slot(
    joined_df: DataFrame, features: Sequence[str], fits: dict[int, JoinBasedFit]
) -> DataFrame:
    """Aggregate each segment's error, size and feature sums by start and slot, keeping the ``shares`` used."""
    k = len(next(iter(fits.values())).centres)
    feature_cols = [identifier(name) for name in features]
    model_rows = (
        (start_id, fit.centres.tolist(), fit.norms) for start_id, fit in fits.items()
    )
    schema = "start int, _centres array<array<double>>, _norms array<double>"
    distance_expr = " + ".join(
        f"pow({name} - _centre[{i}], 2)" for i, name in enumerate(feature_cols)
    )
    assigned_df = (
        joined_df.join(
            F.broadcast(
                create_local_dataframe(joined_df.sparkSession, model_rows, schema)
            ),
            "start",
        )
        .withColumn("shares", F.expr(f"coalesce(shares, array_repeat(0D, {k}))"))
        .withColumn(
            "_far",
            F.expr(
                f"transform(_centres, (_centre, at) -> {distance_expr} + _norms[at] + 1 - 2 * shares[at])"
            ),
        )
        .withColumn(
            "_near",
            F.expr(
                f"transform(_far, _one -> _one <= array_min(_far) + {double(DISTANCE_TIE_TOLERANCE)})"
            ),
        )
        .withColumn("_segment", F.expr("array_position(_near, true) - 1"))
    )

    def build_sums_expr(segment: int) -> str:
        terms = (f"_far[{segment}]", "1", *feature_cols)
        return f"array({', '.join(f'sum(if(_segment = {segment}, double({WEIGHT_COLUMN}) * {term}, 0))' for term in terms)})"

    return assigned_df.groupBy("start", SLOT, "shares").agg(
        F.expr(f"array({', '.join(map(build_sums_expr, range(k)))}) AS segments")
    )


def _totals(slot_sums: DataFrame, n_features: int) -> dict[int, np.ndarray]:
    """Collect the totals for each start as an array with one row per segment.

    The columns are error, size, sum of squared slot sizes, sum of slot size times share, and the feature sums.
    """
    feature_terms = (f"col[{2 + i}]" for i in range(n_features))
    terms = (
        "col[0]",
        "col[1]",
        "col[1] * col[1]",
        "col[1] * shares[pos]",
        *feature_terms,
    )
    exploded_df = slot_sums.select("start", "shares", F.posexplode("segments"))
    rows = np.array(
        sorted(
            exploded_df.groupBy("start", "pos")
            .agg(*(F.expr(f"sum({term})") for term in terms))
            .collect()
        )
    )
    return {
        int(start_id): rows[rows[:, 0] == start_id, 2:] for start_id in set(rows[:, 0])
    }


def _mean_variance(points: Points) -> float:
    mean = (
        points.summarise(lambda block: block.weighted_values.sum(axis=1))
        / points.n_rows
    )
    scatter = points.summarise(
        lambda block: np.square(block.values - mean[:, None]) @ block.weights
    )
    slot_shares = points.table.groupBy(SLOT).agg(
        (F.sum(WEIGHT_COLUMN) / points.n_rows).alias("share")
    )
    return (
        scatter.sum() / points.n_rows
        + slot_shares.selectExpr("sum(share * (1 - share))").first()[0]
    ) / points.width
