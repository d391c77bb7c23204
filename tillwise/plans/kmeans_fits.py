"""Jobs that fit and compare k-means models beyond the standard segmentation.

Unless stated otherwise, jobs cluster the 14 unscaled features. Each iteration assigns rows to their nearest centre,
breaking ties by lowest segment id, and moves each centre to its cluster mean; empty clusters keep their centre.
Jobs return an empty DataFrame if there are no tickets.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tillwise.columns import (
    FEATURES,
    MEASURES,
    STORE_FLAGS,
    STORE_PREFIX,
    TICKET_KEY,
    WEIGHT_COLUMN,
)
from tillwise.functions.calendar import month_of
from tillwise.operators.kmeans.fit import (
    KMeansFit,
    select_best_fit,
    refine,
    refine_with_checkpoints,
    score,
)
from tillwise.operators.kmeans.grouped import (
    refine_per_group,
    refine_period_by_period,
    segment_rows,
    segment_schema,
)
from tillwise.operators.kmeans.model import KMeansModel
from tillwise.operators.kmeans.open_vocabulary import (
    fit_open_vocabulary,
    create_profile_table,
)
from tillwise.operators.kmeans.rollout import match_segment_ids
from tillwise.operators.kmeans.sampling import fit_on_sample
from tillwise.operators.kmeans.seeding import (
    SEGMENTS,
    SWEEP_SIZES,
    KMeansSearch,
    BatchedKMeansSearch,
)
from tillwise.operators.kmeans.starts import INIT_METHODS
from tillwise.operators.moments import Scaling
from tillwise.operators.points import Points, weighted_points
from tillwise.operators.profiles import DEFAULT_SUMMARIES, count_rows, profile
from tillwise.operators.segmentation import build_centres_at_hours
from tillwise.operators.splits import SEED, TEST_SHARE, time_split
from tillwise.plans.inputs import (
    feature_points,
    read_centres,
    read_features,
    staged_features,
)
from tillwise.sources.storage import truncate_lineage, resolve_output_folder
from tillwise.sources.tables import (
    fields,
    read_table,
    create_local_dataframe,
    write_table,
)

# Lower bound on the requested sample size, unless the caller asks for a smaller one.
SMALL_SAMPLE_SIZE = 1_000

_ROLLOUT_LABELS = ("old_segment", "fitted_segment", "segment")


def kmeans_fit_from_centres(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Refine the predefined centres to convergence and save them as ``kmeans_model``. Resumes if interrupted."""
    output_dir = resolve_output_folder(spark, out_dir)
    initial_model = read_centres(spark, data_dir)
    with feature_points(spark, data_dir) as points:
        if not points.has_rows():
            return create_local_dataframe(spark, [], segment_schema(FEATURES))
        fit = refine_with_checkpoints(
            points, initial_model, f"{output_dir}/kmeans_progress"
        )
    initial_model.moved_to(fit.centres).save(spark, f"{output_dir}/kmeans_model")
    return create_local_dataframe(
        spark, segment_rows(initial_model.segments, fit), segment_schema(FEATURES)
    )


def kmeans_inertia(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the inertia and number of non-empty clusters for each set of ``trial_centres``, without fitting."""
    trials = _read_trials(spark, data_dir)
    with feature_points(spark, data_dir) as points:
        fits = score(points, list(trials.values())) if points.has_rows() else []
    rows = (
        (
            trial_id,
            len(fit.centres),
            np.count_nonzero(fit.sizes),
            points.n_rows,
            fit.inertia,
        )
        for trial_id, fit in zip(trials, fits)
    )
    return create_local_dataframe(
        spark,
        rows,
        "trial_id bigint, n_centres int, used_centres int, n_rows bigint, inertia double",
    )


def kmeans_best_of_trials(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit from each set of ``trial_centres`` and save the first with the lowest inertia as ``kmeans_model``."""
    schema = "trial_id bigint, rounds int, inertia double, smallest_segment bigint, largest_segment bigint, best boolean"
    trials = _read_trials(spark, data_dir)
    with feature_points(spark, data_dir) as points:
        if not (trials and points.has_rows()):
            return create_local_dataframe(spark, [], schema)
        fits, best_id = _fit_trials(points, trials)

    trials[best_id].moved_to(fits[best_id].centres).save(
        spark, f"{resolve_output_folder(spark, out_dir)}/kmeans_model"
    )
    rows = (
        (
            trial_id,
            fit.rounds,
            fit.inertia,
            fit.sizes.min(),
            fit.sizes.max(),
            trial_id == best_id,
        )
        for trial_id, fit in fits.items()
    )
    return create_local_dataframe(spark, rows, schema)


def segment_model_rollout(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replace the predefined centres with the best trial's fit, keeping segment ids stable.

    New segments are mapped to old ids to maximise the number of rows whose id is unchanged. The relabelled model is
    saved as ``kmeans_model`` and the mapping as ``segment_pairing``. Returns ``retagged_tickets``: each row's segment
    in the old model, in the new model as fitted, and after relabelling.
    """
    output_dir = resolve_output_folder(spark, out_dir)
    old_model = read_centres(spark, data_dir)
    trials = _read_trials(spark, data_dir)
    mapping_rows = []
    with staged_features(spark, data_dir) as features, weighted_points(
        features, FEATURES
    ) as points:
        relabelled = features.limit(0).selectExpr(
            "*", *(f"0L AS {name}" for name in _ROLLOUT_LABELS)
        )
        if trials and points.has_rows():
            fits, best_id = _fit_trials(points, trials)
            new_model = trials[best_id].moved_to(fits[best_id].centres)
            crosstab = (
                _with_both_segments(points.table, old_model, new_model)
                .groupBy("fitted_segment", "old_segment")
                .sum(WEIGHT_COLUMN)
            )
            overlap_counts = {
                (fitted_id, old_id): n_rows
                for fitted_id, old_id, n_rows in crosstab.collect()
            }
            id_mapping = match_segment_ids(
                overlap_counts, new_model.segments, old_model.segments
            )
            new_model.renumbered(id_mapping).save(spark, f"{output_dir}/kmeans_model")
            relabelled = new_model.renumbered(id_mapping).assign(
                _with_both_segments(features, old_model, new_model)
            )
            mapping_rows = [
                (*pair, pair[1] in old_model.segments, overlap_counts.get(pair, 0))
                for pair in id_mapping.items()
            ]
        schema = "fitted_segment bigint, segment bigint, inherited boolean, shared_rows bigint"
        write_table(
            create_local_dataframe(spark, mapping_rows, schema),
            f"{output_dir}/segment_pairing",
        )
        return write_table(
            relabelled.select(*TICKET_KEY, *_ROLLOUT_LABELS),
            f"{output_dir}/retagged_tickets",
        )


def elbow_curve_fixed_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a deterministic elbow curve, initialising each k with centres evenly spaced over the day.

    ``ratio`` is the fraction of inertia remaining after adding the k-th segment.
    """
    initial_fits = [
        KMeansFit(build_centres_at_hours((24 * i + 12) // k for i in range(k)))
        for k in SWEEP_SIZES
    ]
    with feature_points(spark, data_dir) as points:
        fits = refine(points, initial_fits) if points.has_rows() else []
    rows = (
        (
            len(fit.centres),
            fit.rounds,
            fit.inertia,
            fit.inertia / prev_fit.inertia if prev_fit and prev_fit.inertia else None,
        )
        for prev_fit, fit in zip([None, *fits], fits)
    )
    return create_local_dataframe(
        spark, rows, "k int, rounds int, inertia double, ratio double"
    )


def kmeans_seeded_restarts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    k: int = SEGMENTS,
    seed: int = SEED,
) -> DataFrame:
    """Compare ten k-means++ and ten random initialisations, saving each method's best as ``kmeans_models/<method>``.

    Every fit starts directly from the sampled rows, so ``rounds`` is comparable between the two methods.
    """
    output_dir = resolve_output_folder(spark, out_dir)
    with feature_points(spark, data_dir) as points:
        searches = [KMeansSearch(k, method) for method in INIT_METHODS]
        restarts = list(
            map(BatchedKMeansSearch(points, searches, seed).restarts, searches)
        )

    rows = []
    for method, fits in zip(INIT_METHODS, filter(None, restarts)):
        best_index = np.argmin([fit.inertia for fit in fits])
        KMeansModel.numbered(FEATURES, fits[best_index].centres).save(
            spark, f"{output_dir}/kmeans_models/{method}"
        )
        rows += [
            (method, i, fit.rounds, fit.inertia, fit.centres.tolist(), i == best_index)
            for i, fit in enumerate(fits)
        ]
    schema = "method string, restart int, rounds int, inertia double, centres array<array<double>>, best boolean"
    return create_local_dataframe(spark, rows, schema)


def kmeans_open_vocabulary(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    k: int = SEGMENTS,
    seed: int = SEED,
) -> DataFrame:
    """Segment tickets, one-hot encoding every location in the data so that new stores need no code change.

    Returns one row per segment and feature. The centres and locations are saved as ``open_vocabulary_model``.
    """
    counts = truncate_lineage(
        count_rows(read_features(spark, data_dir), "location", *MEASURES)
    )
    model = fit_open_vocabulary(counts, MEASURES, "location", KMeansSearch(k), seed)
    if model is None:
        return create_profile_table(spark)
    model.save(spark, f"{resolve_output_folder(spark, out_dir)}/open_vocabulary_model")
    return model.profile(counts, STORE_PREFIX)


def kmeans_standardised(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Refine the predefined centres with counts and hour standardised, so that the hour does not dominate.

    The profile is in original units and ``sse`` in scaled units. The centres and scaling are saved as ``kmeans_model``.
    """
    initial_model = read_centres(spark, data_dir)
    with feature_points(spark, data_dir) as points:
        if not points.has_rows():
            columns = f"{fields(MEASURES, 'double')}, {fields(STORE_FLAGS, 'bigint')}"
            return create_local_dataframe(
                spark,
                [],
                f"segment bigint, n_rows bigint, {columns}, sse double, rounds int",
            )
        scaling = Scaling.standardising(points, MEASURES)
    scaled_df = scaling.apply(points.table)
    with weighted_points(
        scaled_df, scaling.scaled_features, weight=WEIGHT_COLUMN
    ) as scaled_points:
        (fit,) = refine(
            scaled_points, [KMeansFit(scaling.apply_to(initial_model.centres))]
        )

    model = KMeansModel(scaled_points.features, initial_model.segments, fit.centres)
    model_dir = f"{resolve_output_folder(spark, out_dir)}/kmeans_model"
    model.save(spark, model_dir)
    scaling.save(spark, model_dir)
    assigned_df = model.assign(scaled_df).withColumnRenamed("squared_distance", "sse")
    summary = profile(
        assigned_df, "segment", {**DEFAULT_SUMMARIES, "sse": "sum"}, weighted=True
    )
    return summary.withColumn("rounds", F.lit(fit.rounds))


def kmeans_per_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refine the predefined centres per location, on basket and hour features, to compare segments across stores."""
    initial_model = KMeansModel.from_table(
        read_table(spark, data_dir, "segment_centres"), MEASURES
    )
    return refine_per_group(read_features(spark, data_dir), "location", initial_model)


def kmeans_monthly_refit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Refit each month, warm-starting from the previous month's centres, and measure each centre's drift.

    Each month's model is saved in ``monthly_models``; later runs refit from the first new or changed month.
    """
    monthly_features = read_features(spark, data_dir).withColumn(
        "month_start", month_of("order_timestamp")
    )
    models_dir = f"{resolve_output_folder(spark, out_dir)}/monthly_models"
    return refine_period_by_period(
        monthly_features, "month_start", read_centres(spark, data_dir), models_dir
    )


def kmeans_holdout_check(
    spark: SparkSession, data_dir: str, *, test_share: float = TEST_SHARE
) -> DataFrame:
    """Check whether segments fitted on earlier tickets generalise to a holdout set of the latest ones.

    The predefined centres are refined separately on the train and test splits. Test rows are then cross-tabulated by
    their segment under each model; ``agreement`` is the fraction assigned the same segment by both.
    """
    initial_model = read_centres(spark, data_dir)
    with staged_features(spark, data_dir) as features:
        split_df = time_split(
            features, "order_timestamp", ["ticket_id", "location"], test_share
        )
        with weighted_points(
            split_df, FEATURES, group=F.col("subset") == "test"
        ) as points:
            crosstab = (
                _collect_holdout_crosstab(points, initial_model)
                if points.has_rows(0) and points.has_rows(1)
                else []
            )

    n_matching = sum(
        n_rows
        for train_segment, test_segment, n_rows, *_ in crosstab
        if train_segment == test_segment
    )
    n_test = sum(n_rows for _, _, n_rows, *_ in crosstab)
    return create_local_dataframe(
        spark,
        ((*row, n_matching / n_test) for row in crosstab),
        "train_segment bigint, test_segment bigint, n_rows bigint, train_sse double, test_sse double, agreement double",
    )


def kmeans_sampled_fit(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = SEGMENTS,
    sample_size: int = 10_000,
    seed: int = SEED,
) -> DataFrame:
    """Fit in memory on a weighted sample, then score every row exactly once.

    The sample has at most ``sample_size`` distinct points, further capped at the larger of 20% of the rows and 1,000.
    """
    rows = []
    with feature_points(spark, data_dir) as points:
        if points.has_rows():
            centres = fit_on_sample(
                points,
                KMeansSearch(k),
                min(sample_size, max(points.n_rows // 5, SMALL_SAMPLE_SIZE)),
                seed,
            )
            rows = segment_rows(
                range(k), *score(points, [KMeansModel.numbered(FEATURES, centres)])
            )
    report = create_local_dataframe(spark, rows, segment_schema(FEATURES))
    return report.withColumn("segment", F.col("segment").cast("int")).drop("rounds")


def _collect_holdout_crosstab(points: Points, start: KMeansModel) -> list[Row]:
    """Cross-tabulate test rows by segment under the train and test fits, with row counts and each fit's SSE."""
    test_df = points.of_group(1)
    for subset, fit in zip(
        ("train", "test"),
        refine(points, [KMeansFit(start.centres, 0), KMeansFit(start.centres, 1)]),
    ):
        column_mapping = {
            "segment": f"{subset}_segment",
            "squared_distance": f"{subset}_sse",
        }
        test_df = (
            start.moved_to(fit.centres)
            .assign(test_df)
            .withColumnsRenamed(column_mapping)
        )
    agg_exprs = (
        F.expr(f"sum({WEIGHT_COLUMN} * {term})")
        for term in ("1", "train_sse", "test_sse")
    )
    return test_df.groupBy("train_segment", "test_segment").agg(*agg_exprs).collect()


def _with_both_segments(
    df: DataFrame, old_model: KMeansModel, new_model: KMeansModel
) -> DataFrame:
    with_old_segment = old_model.assign(df).withColumnRenamed("segment", "old_segment")
    return new_model.assign(with_old_segment).withColumnRenamed(
        "segment", "fitted_segment"
    )


def _fit_trials(
    points: Points, trials: dict[int, KMeansModel]
) -> tuple[dict[int, KMeansFit], int]:
    """Fit all trials and return the fits by trial id, plus the id of the first trial with the lowest inertia."""
    fits = refine(
        points, [KMeansFit(initial_model.centres) for initial_model in trials.values()]
    )
    return dict(zip(trials, fits)), list(trials)[fits.index(select_best_fit(fits))]


def _read_trials(spark: SparkSession, data_dir: str) -> dict[int, KMeansModel]:
    return KMeansModel.several_from_table(
        read_table(spark, data_dir, "trial_centres"), "trial_id"
    )
