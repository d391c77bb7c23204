"""Ticket segmentation jobs: fit clustering models, profile the segments and write reports.

By default, k-means keeps the best of ten k-means++ initialisations on the 14 unscaled features. Existing labels
are never used as inputs. Reports are written as CSV directories under ``out_dir``, overwriting previous output.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from contextlib import AbstractContextManager
from dataclasses import asdict, dataclass, replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.columns import (
    FEATURES,
    KMEANS_LABEL,
    MENU_ITEMS,
    STORE_PREFIX,
    STORES,
    TICKET_KEY,
    WEIGHT_COLUMN,
)
from tillwise.functions.sqltext import identifier
from tillwise.operators.encoding import flag_names, flagged_value, with_flag_columns
from tillwise.operators.kmeans.fit import KMeansFit
from tillwise.operators.kmeans.seeding import (
    SEGMENTS,
    SWEEP_SIZES,
    KMeansSearch,
    BatchedKMeansSearch,
    find_best_fits,
)
from tillwise.operators.lines import get_store_sites
from tillwise.operators.mixture.fit import fit_from_kmeans, build_init_search
from tillwise.operators.points import Points, weighted_points
from tillwise.operators.profiles import (
    DEFAULT_SUMMARIES,
    Summary,
    select_summaries,
    unpivot_store_counts,
    build_store_report,
    build_default_summaries,
)
from tillwise.operators.segmentation import Segmentation, build_mixture_profile, segment
from tillwise.operators.splits import SEED, random_split
from tillwise.operators.tickets import build_features
from tillwise.plans.features import write_features
from tillwise.plans.inputs import feature_points, read_features, staged_features
from tillwise.session import run_concurrently
from tillwise.sources.csv_files import write_csv, write_summary_csv
from tillwise.sources.storage import JsonStore, truncate_lineage, resolve_output_folder
from tillwise.sources.tables import read_table, create_local_dataframe

# Limit on inferred stores: each becomes a one-hot column, and the GMM fits a full covariance matrix over them.
MAX_STORES = 1_000

# Output directory name for each profile report.
REPORTS = {
    "train": "train_cluster_summary",
    "test": "test_cluster_summary",
    "all": "cluster_summary",
    "mixture": "gmm_cluster_summary",
}


@dataclass(frozen=True)
class Settings:
    """Configuration for a segmentation run. If ``stores`` is None, every distinct ticket location is a store."""

    k: int = SEGMENTS
    method: str = "k-means++"
    menu: Sequence[str] = MENU_ITEMS
    stores: Sequence[str] | None = STORES
    seed: int = SEED


@dataclass(frozen=True)
class SegmentationResult:
    """The reports of a segmentation run, read back from storage, and the stores that were one-hot encoded."""

    stores: Sequence[str]
    profiles: Mapping[str, DataFrame]
    tagged_tickets: DataFrame
    store_locations: DataFrame

    def all_profiles(self) -> DataFrame:
        """Union the four profiles into one DataFrame keyed by ``report`` and ``segment``."""
        return _union_with_label(
            "report",
            {
                name: df.toDF("segment", *df.columns[1:])
                for name, df in self.profiles.items()
            },
        )


def run_segmentation(
    lines: DataFrame, out_dir: str, settings: Settings = Settings()
) -> SegmentationResult:
    """Run the segmentation pipeline on the given order lines and write all reports.

    Features are built once, and all k-means fits share the same passes over the data. The overall profile, tagged
    tickets and store report use the same fit. Output is deterministic for given settings, so an interrupted run
    can be rerun safely; ``run.json`` records completion.
    """
    spark = lines.sparkSession
    seed = settings.seed
    search = KMeansSearch(settings.k, settings.method)
    write_manifest = partial(JsonStore(spark, out_dir).write, "run.json")
    write_manifest({**asdict(settings), "complete": False})

    features, stores = _prepare_features_and_stores(lines, out_dir, settings)
    summaries = build_default_summaries(
        [*settings.menu, "hour"], list(flag_names(stores, STORE_PREFIX).values())
    )
    with _split_points(features, list(summaries), seed) as points:
        report_searches = [*_build_subset_searches(search), build_init_search(SEGMENTS)]
        elbow_searches = [replace(search, k=k) for k in SWEEP_SIZES]
        batched_search = BatchedKMeansSearch(
            points, [*report_searches, *elbow_searches], seed
        )
        train, test, overall, init_fit = map(batched_search.best, report_searches)
        segmentation = Segmentation(features, points, overall)
        _save_model(segmentation, out_dir)
        kmeans_profiles, gmm_profiles, tagged_df, (_, store_locations_df), _ = (
            run_concurrently(
                spark,
                lambda: _write_profiles(
                    _build_subset_profiles(segmentation, train, test, summaries),
                    out_dir,
                    summaries,
                ),
                lambda: _write_profiles(
                    _fit_mixture(points, init_fit, out_dir, seed, summaries),
                    out_dir,
                    summaries,
                ),
                lambda: _write_tagged_tickets(segmentation, out_dir, stores),
                lambda: _write_store_report(
                    segmentation.profile(summaries), lines, out_dir, stores
                ),
                lambda: _write_elbow_curve(
                    points, list(map(batched_search.best, elbow_searches)), out_dir
                ),
            )
        )
    write_manifest(
        {
            **asdict(settings),
            "stores": stores,
            "complete": True,
            "feature_rows": points.n_rows,
        }
    )
    return SegmentationResult(
        stores, kmeans_profiles | gmm_profiles, tagged_df, store_locations_df
    )


def segmentation_full_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    k: int = SEGMENTS,
    method: str = "k-means++",
    menu: Sequence[str] = MENU_ITEMS,
    stores: Sequence[str] | None = STORES,
    seed: int = SEED,
) -> DataFrame:
    """Run the full pipeline: features, four profiles, the elbow curve, tagged tickets and the store report."""
    lines = read_table(spark, data_dir, "ticket_lines")
    settings = Settings(k, method, menu, stores, seed)
    return run_segmentation(
        lines, resolve_output_folder(spark, out_dir), settings
    ).all_profiles()


def segmentation_configured_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    settings: Settings = Settings(
        4, "random", (*MENU_ITEMS, "soda", "coffee"), stores=None
    ),
) -> DataFrame:
    """Run the full pipeline, by default with drinks on the menu, four segments and every location as a store.

    Returns the tagged tickets joined to the written reports on store and label. ``segment_rows`` is the row count
    from the profile, and ``dominant`` indicates whether the store report lists that label for the store.
    """
    result = run_segmentation(
        read_table(spark, data_dir, "ticket_lines"),
        resolve_output_folder(spark, out_dir),
        settings,
    )
    join_keys = ["store", KMEANS_LABEL]
    counts_df = unpivot_store_counts(
        result.profiles["all"], [KMEANS_LABEL], result.stores
    ).withColumnRenamed(WEIGHT_COLUMN, "segment_rows")
    dominant_df = result.store_locations.select(
        *join_keys, F.lit(True).alias("dominant")
    ).distinct()
    # Both tables have at most one row per store and label, so they are safe to broadcast.
    joined_df = result.tagged_tickets.join(
        F.broadcast(counts_df), join_keys, "left"
    ).join(F.broadcast(dominant_df), join_keys, "left")
    columns = (*TICKET_KEY, *settings.menu, "hour", *join_keys, "segment_rows")
    return joined_df.selectExpr(
        *map(identifier, columns), "dominant IS NOT NULL AS dominant"
    )


def kmeans_segment_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    k: int = SEGMENTS,
    method: str = "k-means++",
    summaries: Mapping[str, Summary] = DEFAULT_SUMMARIES,
    order: Sequence[str] | None = None,
    report_name: str = REPORTS["all"],
    seed: int = SEED,
) -> DataFrame:
    """Cluster tickets into k segments and report each segment's typical basket and hour, stores and dispersion.

    The model is saved as ``kmeans_model``. Use ``segment`` to get both the model and the labelled rows.
    """
    output_dir = resolve_output_folder(spark, out_dir)
    summaries = select_summaries(summaries, order)
    segmentation = segment(
        read_features(spark, data_dir), FEATURES, KMeansSearch(k, method), seed
    )
    _save_model(segmentation, output_dir)
    profile_df = segmentation.profile(summaries)
    _write_profile(profile_df, f"{output_dir}/{report_name}", summaries)
    return profile_df


def kmeans_split_profiles(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    k: int = SEGMENTS,
    method: str = "k-means++",
    seed: int = SEED,
) -> DataFrame:
    """Fit and profile the training, test and full datasets separately. Stable segments appear in all three."""
    with staged_features(spark, data_dir) as features, _split_points(
        features, FEATURES, seed
    ) as points:
        train, test, overall = find_best_fits(
            points, _build_subset_searches(KMeansSearch(k, method)), seed
        )
        profiles = _build_subset_profiles(
            Segmentation(features, points, overall), train, test
        )
    _write_profiles(profiles, resolve_output_folder(spark, out_dir))
    return _union_with_label("subset", profiles)


def elbow_curve(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    method: str = "k-means++",
    seed: int = SEED,
) -> DataFrame:
    """Return the inertia and centroids of the best fit for k = 1 to 9, for choosing k manually."""
    with feature_points(spark, data_dir) as points:
        fits = find_best_fits(
            points, [KMeansSearch(k, method) for k in SWEEP_SIZES], seed
        )
    return _write_elbow_curve(points, fits, resolve_output_folder(spark, out_dir))


def tagged_tickets_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    k: int = SEGMENTS,
    method: str = "k-means++",
    seed: int = SEED,
) -> DataFrame:
    """Export all feature rows with their segment label and store to ``clustering_output``, and read them back."""
    with staged_features(spark, data_dir) as features:
        segmentation = segment(features, FEATURES, KMeansSearch(k, method), seed)
        return _write_tagged_tickets(
            segmentation, resolve_output_folder(spark, out_dir)
        )


def store_segments(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    k: int = SEGMENTS,
    method: str = "k-means++",
    seed: int = SEED,
) -> DataFrame:
    """Write each site's coordinates and its store's most frequent segments to ``store_locations``."""
    lines = read_table(spark, data_dir, "ticket_lines")
    segmentation = segment(
        build_features(lines), FEATURES, KMeansSearch(k, method), seed
    )
    return _write_store_report(
        segmentation.profile(), lines, resolve_output_folder(spark, out_dir)
    )[0]


def gmm_segment_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, seed: int = SEED
) -> DataFrame:
    """Segment tickets with a three-component Gaussian mixture model (GMM) and profile each component.

    The weights, means, covariances and convergence status are saved as ``gmm_model``.
    """
    output_dir = resolve_output_folder(spark, out_dir)
    with feature_points(spark, data_dir) as points:
        (init_fit,) = find_best_fits(points, [build_init_search(SEGMENTS)], seed)
        profiles = _fit_mixture(points, init_fit, output_dir, seed)
    _write_profiles(profiles, output_dir)
    return profiles["mixture"]


def _prepare_features_and_stores(
    lines: DataFrame, out_dir: str, settings: Settings
) -> tuple[DataFrame, Sequence[str]]:
    features = write_features(lines, out_dir, settings.menu, settings.stores or ())
    if settings.stores is not None:
        return features, settings.stores
    stores = sorted(
        row.location
        for row in features.select("location")
        .distinct()
        .limit(MAX_STORES + 1)
        .collect()
    )
    if len(stores) > MAX_STORES:
        raise ValueError(
            f"there are over {MAX_STORES} locations; list the stores, or use kmeans_open_vocabulary"
        )
    return with_flag_columns(features, "location", stores, STORE_PREFIX), stores


def _split_points(
    features: DataFrame, columns: Sequence[str], seed: int
) -> AbstractContextManager[Points]:
    """Build weighted points from materialised features, split into training (group 0) and test (group 1) sets."""
    return weighted_points(
        random_split(features, TICKET_KEY, seed=seed),
        columns,
        group=F.col("subset") == "test",
    )


def _build_subset_searches(search: KMeansSearch) -> list[KMeansSearch]:
    return [replace(search, group=0), replace(search, group=1), search]


def _build_subset_profiles(
    overall: Segmentation,
    train: KMeansFit | None,
    test: KMeansFit | None,
    summaries: Mapping[str, Summary] = DEFAULT_SUMMARIES,
) -> dict[str, DataFrame]:
    """Profile each subset. Each fit already holds its subset's aggregates, so only the input schema is needed."""
    fits = {"train": train, "test": test, "all": overall.fit}
    empty_df = overall.rows.limit(0)
    return {
        name: Segmentation(empty_df, overall.points, fit).profile(summaries)
        for name, fit in fits.items()
    }


def _save_model(segmentation: Segmentation, out_dir: str) -> None:
    if segmentation.model:
        segmentation.model.save(
            segmentation.rows.sparkSession, f"{out_dir}/kmeans_model"
        )


def _fit_mixture(
    points: Points,
    init_fit: KMeansFit | None,
    out_dir: str,
    seed: int,
    summaries: Mapping[str, Summary] = DEFAULT_SUMMARIES,
) -> dict[str, DataFrame]:
    """Fit and save the GMM, and return its profile under its ``REPORTS`` key."""
    (fit,) = fit_from_kmeans(points, [init_fit], seed) if init_fit else [None]
    if fit:
        fit.save(points.table.sparkSession, f"{out_dir}/gmm_model")
    return {"mixture": build_mixture_profile(points, fit, summaries)}


def _write_profile(
    profile_df: DataFrame, path: str, columns: Iterable[str]
) -> DataFrame:
    return write_summary_csv(
        profile_df.selectExpr(profile_df.columns[0], *map(identifier, columns)), path
    )


def _write_profiles(
    profiles: Mapping[str, DataFrame], out_dir: str, columns: Iterable[str] = FEATURES
) -> dict[str, DataFrame]:
    return {
        name: _write_profile(profile_df, f"{out_dir}/{REPORTS[name]}", columns)
        for name, profile_df in profiles.items()
    }


def _write_elbow_curve(
    points: Points, fits: Sequence[KMeansFit | None], out_dir: str
) -> DataFrame:
    curve_df = create_local_dataframe(
        points.table.sparkSession,
        (
            (len(fit.centres), points.n_rows, fit.inertia, fit.centres.tolist())
            for fit in fits
            if fit
        ),
        "k int, n_rows bigint, inertia double, centres array<array<double>>",
    )
    write_summary_csv(curve_df.select("k", "inertia"), f"{out_dir}/elbow_curve")
    return curve_df


def _write_tagged_tickets(
    segmentation: Segmentation, out_dir: str, stores: Sequence[str] = STORES
) -> DataFrame:
    tagged_df = segmentation.labelled().withColumn(
        "store", flagged_value(stores, STORE_PREFIX)
    )
    return write_csv(tagged_df, f"{out_dir}/clustering_output")


def _write_store_report(
    profile_df: DataFrame,
    lines: DataFrame,
    out_dir: str,
    stores: Sequence[str] = STORES,
) -> tuple[DataFrame, DataFrame]:
    """Write ``store_locations`` and return the full report along with the exported columns, read back from CSV."""
    renamed_df = profile_df.withColumnRenamed("hour", "segment_hour")
    report_df = truncate_lineage(
        build_store_report(
            renamed_df, get_store_sites(lines), KMEANS_LABEL, ["segment_hour"], stores
        )
    )
    export_df = report_df.select("location", "lat", "long", "store", KMEANS_LABEL)
    return report_df, write_csv(export_df, f"{out_dir}/store_locations")


def _union_with_label(column: str, dfs_by_label: Mapping[str, DataFrame]) -> DataFrame:
    labelled_dfs = (
        df.select(F.lit(label).alias(column), "*") for label, df in dfs_by_label.items()
    )
    return reduce(DataFrame.unionByName, labelled_dfs)
