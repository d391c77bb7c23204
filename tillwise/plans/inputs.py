"""Readers for the job inputs shared through a data folder."""

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

from tillwise.columns import FEATURES
from tillwise.operators.kmeans.model import KMeansModel
from tillwise.operators.mixture.model import MixtureModel
from tillwise.operators.points import Points, weighted_points
from tillwise.operators.tickets import (
    assemble_tickets,
    select_baskets,
    build_features,
    with_hour_and_flags,
)
from tillwise.sources.tables import read_table, staged


def read_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``ticket_lines`` and build the ticket features."""
    return build_features(read_table(spark, data_dir, "ticket_lines"))


@contextmanager
def staged_features(spark: SparkSession, data_dir: str) -> Iterator[DataFrame]:
    """Stage the features for reuse within a ``with`` block, materialising only their keys and item counts."""
    with staged(
        select_baskets(assemble_tickets(read_table(spark, data_dir, "ticket_lines")))
    ) as baskets_df:
        yield with_hour_and_flags(baskets_df)


def feature_points(
    spark: SparkSession, data_dir: str
) -> AbstractContextManager[Points]:
    """Return a context manager that yields the features as weighted points for fitting."""
    return weighted_points(read_features(spark, data_dir), FEATURES)


def read_centres(spark: SparkSession, data_dir: str) -> KMeansModel:
    """Load the predefined centres from ``segment_centres``."""
    return KMeansModel.from_table(read_table(spark, data_dir, "segment_centres"))


def read_mixture(spark: SparkSession, data_dir: str) -> MixtureModel:
    """Load the predefined mixture from ``mixture_components``."""
    return MixtureModel.from_table(read_table(spark, data_dir, "mixture_components"))


def read_tagged_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the features and assign each row to its nearest predefined centre."""
    return read_centres(spark, data_dir).assign(read_features(spark, data_dir))
