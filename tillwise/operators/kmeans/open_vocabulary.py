"""K-means over numeric columns and a one-hot encoded category whose vocabulary is learned from the data.

The one-hot columns are never materialised. For a row with value v, the squared distance to a centre across all one-hot
features is ``norm + 1 - 2 * share``, where ``share`` is the centre's coordinate for v and ``norm`` is the sum of its
squared shares. The cost per row is therefore independent of the vocabulary size.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.columns import WEIGHT_COLUMN
from tillwise.functions.sqltext import double, identifier, text
from tillwise.operators.encoding import learn_vocabulary, with_vocabulary_index
from tillwise.operators.joins import lookup_join
from tillwise.operators.kmeans.fit import KMeansFit, select_best_fit, refine
from tillwise.operators.kmeans.joined_shares import refine_by_joins
from tillwise.operators.kmeans.model import KMeansModel
from tillwise.operators.kmeans.seeding import KMeansSearch
from tillwise.operators.kmeans.starts import initialise_centres
from tillwise.operators.points import SLOT, weighted_points
from tillwise.operators.splits import SEED
from tillwise.sources.storage import JsonStore, truncate_lineage
from tillwise.sources.tables import create_local_dataframe, write_table

# Up to this vocabulary size, the shares are sent to the executors on every pass; above it, they are joined.
# Both strategies produce the same model.
MAX_VOCABULARY_IN_MEMORY = 20_000


@dataclass(frozen=True, eq=False)
class OpenVocabularyModel:
    """Centres over the numeric features, plus a ``vocabulary`` table mapping each value to its share in each centre."""

    numeric: KMeansModel
    vocabulary: DataFrame
    norms: Sequence[float]

    @property
    def category(self) -> str:
        """The name of the one-hot encoded categorical column."""
        return self.vocabulary.columns[0]

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> OpenVocabularyModel:
        """Load a saved model."""
        vocabulary = spark.read.parquet(f"{folder}/vocabulary")
        return cls(
            KMeansModel.load(spark, folder),
            vocabulary,
            JsonStore(spark, folder).read("norms.json"),
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the centres together with their vocabulary."""
        write_table(self.vocabulary, f"{folder}/vocabulary")
        JsonStore(spark, folder).write("norms.json", list(self.norms))
        self.numeric.save(spark, folder)

    def assign(self, rows: DataFrame) -> DataFrame:
        """Assign segments as in ``KMeansModel.assign`` and add the share columns.

        Out-of-vocabulary values are encoded as all zeros.
        """
        share_cols = _share_column_names(len(self.norms))
        one_hot_distances = [
            f"{double(norm)} + coalesce(1 - 2 * {share}, 0)"
            for norm, share in zip(self.norms, share_cols)
        ]
        return self.numeric.assign(
            lookup_join(rows, self.vocabulary, [self.category], "left"),
            one_hot_distances,
        )

    def profile(self, counts: DataFrame, prefix: str) -> DataFrame:
        """Compute the mean and sum of squared errors of every numeric and one-hot feature per non-empty segment.

        ``counts`` is a materialised DataFrame of weighted rows.
        """
        assigned_df = self.assign(counts)
        centre = F.lit(self.numeric.centres.tolist())[F.col("segment").cast("int")]
        residuals = (
            F.col(identifier(name)) - F.col("_centre")[i]
            for i, name in enumerate(self.numeric.features)
        )
        residuals_df = assigned_df.withColumn("_centre", centre).select(
            "segment", WEIGHT_COLUMN, F.posexplode(F.array(*residuals))
        )
        agg_exprs = (
            F.expr(f"sum({WEIGHT_COLUMN} * {term})")
            for term in ("1", "col", "col * col")
        )

        rows, sizes = [], {}
        for segment, i, size, residual_sum, sum_squares in (
            residuals_df.groupBy("segment", "pos").agg(*agg_exprs).collect()
        ):
            mean = self.numeric.centres[segment, i] + residual_sum / size
            sse = max(sum_squares - residual_sum * residual_sum / size, 0)
            rows.append((segment, self.numeric.features[i], mean, size, sse))
            sizes[segment] = size
        return create_profile_table(counts.sparkSession, rows).union(
            self._flag_profile(assigned_df, sizes, prefix)
        )

    def _flag_profile(
        self, assigned_df: DataFrame, sizes: dict[int, int], prefix: str
    ) -> DataFrame:
        mean_exprs = (
            f"struct({segment}, {_segment_share_expr(segment, size)}, {size}L)"
            for segment, size in sizes.items()
        )
        means_df = assigned_df.groupBy(self.category).agg(
            F.expr(f"array({', '.join(mean_exprs)}) AS means")
        )
        feature_expr = f"concat({text(prefix)}, {identifier(self.category)}) AS feature"
        return means_df.selectExpr(
            feature_expr, f"inline(means) AS (segment, mean, {WEIGHT_COLUMN})"
        ).selectExpr(
            "segment",
            "feature",
            "mean",
            WEIGHT_COLUMN,
            f"{WEIGHT_COLUMN} * mean * (1 - mean) AS sse",
        )


def create_profile_table(spark: SparkSession, rows: Sequence[tuple] = ()) -> DataFrame:
    """Create a DataFrame with the segment profile schema."""
    return create_local_dataframe(
        spark,
        rows,
        f"segment int, feature string, mean double, {WEIGHT_COLUMN} bigint, sse double",
    )


def fit_open_vocabulary(
    counts: DataFrame,
    features: Sequence[str],
    category_col: str,
    search: KMeansSearch = KMeansSearch(),
    seed: int = SEED,
) -> OpenVocabularyModel | None:
    """Fit a model to a materialised DataFrame of weighted rows, or return None if it is empty.

    ``category_col`` must not contain nulls.
    """
    vocabulary = truncate_lineage(learn_vocabulary(counts, category_col))
    vocab_size = vocabulary.count()
    initialisers = search.starts(seed)
    if not vocab_size:
        return None

    indexed_df = with_vocabulary_index(counts, vocabulary, category_col)
    with weighted_points(
        indexed_df,
        features,
        weight=WEIGHT_COLUMN,
        slot=F.col("position"),
        n_slots=vocab_size,
    ) as points:
        initialise_centres(points, initialisers)
        if vocab_size > MAX_VOCABULARY_IN_MEMORY:
            join_fit = select_best_fit(refine_by_joins(points, initialisers))
            numeric_centres, norms, shares = (
                join_fit.centres,
                join_fit.norms,
                join_fit.shares,
            )
        else:
            fit = select_best_fit(
                refine(
                    points,
                    [KMeansFit(init.centres(vocab_size)) for init in initialisers],
                )
            )
            numeric_centres, one_hot_centres = np.hsplit(fit.centres, [len(features)])
            norms = np.square(one_hot_centres).sum(axis=1)
            shares = create_local_dataframe(
                counts.sparkSession,
                enumerate(one_hot_centres.T),
                f"{SLOT} int, shares array<double>",
            )
    share_cols = (
        F.col("shares")[segment].alias(name)
        for segment, name in enumerate(_share_column_names(search.k))
    )
    vocab_shares = vocabulary.join(shares, F.col("position") == F.col(SLOT)).select(
        category_col, *share_cols
    )
    return OpenVocabularyModel(
        KMeansModel.numbered(features, numeric_centres),
        truncate_lineage(vocab_shares),
        norms.tolist(),
    )


def _segment_share_expr(segment: int, size: int) -> str:
    """Build a SQL expression for the fraction of a segment's rows that are in the current group."""
    return f"sum(if(segment = {segment}, {WEIGHT_COLUMN}, 0)) / {size}L"


def _share_column_names(k: int) -> list[str]:
    return [f"share_{segment}" for segment in range(k)]
