"""Fast approximate k-means on a weighted sample with a caller-specified maximum size.

The sample is the lightweight coreset of Bachem, Lucic and Krause (2018), which favours points far from the mean.
It is drawn using priority sampling (Duffield, Lund and Thorup, 2007).
"""

from __future__ import annotations

from dataclasses import replace

import numpy as np
from pyspark.sql import functions as F

from tillwise.columns import WEIGHT_COLUMN
from tillwise.functions.distance import squared_distance
from tillwise.functions.sqltext import double, identifier
from tillwise.operators.kmeans.fit import KMeansFit, refine
from tillwise.operators.kmeans.seeding import KMeansSearch, select_best_fit
from tillwise.operators.kmeans.starts import initialise_centres
from tillwise.operators.points import Block, Points, select_block_columns
from tillwise.operators.splits import SEED


def fit_on_sample(
    points: Points, search: KMeansSearch, sample_size: int, seed: int = SEED
) -> np.ndarray:
    """Fit centres in memory on at most ``sample_size`` sampled points, without iterating over the full dataset."""
    sample = draw_sample(points, sample_size, seed)
    initialisers = search.starts(seed)
    initialise_centres(sample, initialisers)
    return select_best_fit(
        refine(
            sample, [KMeansFit(init.centres(points.n_slots)) for init in initialisers]
        )
    ).centres


def draw_sample(points: Points, sample_size: int, seed: int) -> Block:
    """Sample at most ``sample_size`` points, reweighted to give unbiased estimates for the full dataset.

    A point's importance gives equal weight to its fraction of the rows and its fraction of the scatter about the mean.
    """
    (global_fit,) = refine(
        points, [KMeansFit(np.zeros((1, points.width)), stopped=True)]
    )
    distance_expr = squared_distance(
        points.features, global_fit.means[0, : len(points.features)]
    )
    importance_expr = f"{double(1 / global_fit.sizes[0])} + ({distance_expr}) / {double(global_fit.scatter[0] or 1)}"
    hash_cols = ", ".join(
        identifier(name) for name in points.table.columns if name != WEIGHT_COLUMN
    )
    uniform_expr = f"(shiftrightunsigned(xxhash64({seed}L, {hash_cols}), 11) + 1) / {double(2**53)}"
    importance_df = points.table.selectExpr(
        "*", f"{WEIGHT_COLUMN} * ({importance_expr}) AS _importance"
    )
    priority_df = importance_df.withColumn(
        "_priority", F.expr(f"_importance / ({uniform_expr})")
    )
    priority_df = select_block_columns(
        priority_df, points.features, "_importance", "_priority"
    )
    top_rows = priority_df.orderBy(F.desc("_priority")).limit(sample_size + 1).toArrow()

    priority_threshold = (
        top_rows["_priority"][sample_size].as_py()
        if len(top_rows) > sample_size
        else 0.0
    )
    block = Block.from_arrow(top_rows[:sample_size])
    inverse_probabilities = np.maximum(
        1, priority_threshold / np.asarray(top_rows["_importance"][:sample_size])
    )
    return replace(block, weights=block.weights * inverse_probabilities)
