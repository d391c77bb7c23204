"""Feature engineering jobs that turn order lines into model inputs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.columns import MENU_ITEMS, STORE_PREFIX, STORES, TICKET_KEY, WEIGHT_COLUMN
from tillwise.operators.encoding import decode, encode, learn_vocabulary
from tillwise.operators.lines import filter_incomplete_lines
from tillwise.operators.moments import covariance_table
from tillwise.operators.splits import SEED, TEST_SHARE, random_split
from tillwise.operators.tickets import (
    assemble_tickets,
    get_consistent_items,
    build_item_vectors,
    pivot_counts,
    with_hour_and_flags,
)
from tillwise.plans.inputs import feature_points, read_features
from tillwise.session import run_concurrently
from tillwise.sources.storage import truncate_lineage, resolve_output_folder
from tillwise.sources.tables import read_table, write_table


def write_features(
    lines: DataFrame,
    output_path: str,
    items: Sequence[str] = MENU_ITEMS,
    stores: Sequence[str] = STORES,
) -> DataFrame:
    """Write and return the feature table, stored in the ``tickets/status=ok`` partition.

    The same pass writes conflicting tickets to ``tickets/status=conflicting_counts``. Incomplete lines are
    quarantined in ``set_aside/incomplete_lines`` with the rejection reason.
    """
    tickets = with_hour_and_flags(assemble_tickets(lines, items), stores)
    tickets_with_status = tickets.selectExpr(
        "*", "if(conflicting, 'conflicting_counts', 'ok') AS status"
    ).drop("conflicting")
    saved_tickets, _ = run_concurrently(
        lines.sparkSession,
        lambda: write_table(tickets_with_status, f"{output_path}/tickets", "status"),
        lambda: write_table(
            filter_incomplete_lines(lines), f"{output_path}/set_aside/incomplete_lines"
        ),
    )
    return saved_tickets.filter("status = 'ok'").drop("status")


def ticket_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build and write the feature table: four item counts, the hour and nine store flags per ticket.

    Lines missing a ticket, item, location or time are quarantined, as are tickets with conflicting counts for an
    item. A ticket recorded at several times or locations has a row for each, with the ticket-level counts.
    """
    return write_features(
        read_table(spark, data_dir, "ticket_lines"),
        resolve_output_folder(spark, out_dir),
    )


def pivot_item_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build a sparse count vector per ticket over all item names, saving their indices as ``item_vocabulary``."""
    items = get_consistent_items(read_table(spark, data_dir, "ticket_lines"))
    vocabulary = write_table(
        learn_vocabulary(items, "item_name"),
        f"{resolve_output_folder(spark, out_dir)}/item_vocabulary",
    )
    return build_item_vectors(items, vocabulary)


def fill_missing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot menu item counts to one row per non-conflicting ticket, filling missing items with 0."""
    return pivot_counts(
        get_consistent_items(read_table(spark, data_dir, "ticket_lines"))
    )


def onehot_vocabulary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Learn the locations in the feature table and save them with their flag column names as ``store_vocabulary``."""
    vocabulary = learn_vocabulary(read_features(spark, data_dir), "location")
    column_name = F.concat(F.lit(STORE_PREFIX), "location").alias("column_name")
    store_vocabulary = vocabulary.select(
        "location", "position", column_name, WEIGHT_COLUMN
    )
    return write_table(
        store_vocabulary, f"{resolve_output_folder(spark, out_dir)}/store_vocabulary"
    )


def onehot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode each feature row over the locations found in the data, and decode the flags as ``store``."""
    df = truncate_lineage(read_features(spark, data_dir).select(*TICKET_KEY))
    vocabulary = truncate_lineage(learn_vocabulary(df, "location"))
    return decode(
        encode(df, vocabulary, "location").drop("status"),
        vocabulary,
        "location",
        "store",
    )


def onehot_encode_new_lines(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    vocabulary_path: str | None = None,
) -> DataFrame:
    """One-hot encode each update's location with a saved vocabulary, and decode the flags as ``store``.

    Without ``vocabulary_path`` the vocabulary is first learned from the order history. Updates never extend
    it: those with a missing or unseen location get no flags and are written to ``set_aside/unknown_locations``.
    """
    output_path = resolve_output_folder(spark, out_dir)
    vocabulary = (
        spark.read.parquet(vocabulary_path)
        if vocabulary_path
        else onehot_vocabulary(spark, data_dir, output_path)
    )
    updates = read_table(spark, data_dir, "line_updates")
    unmatched_updates = (
        encode(updates, vocabulary, "location").filter("status != 'ok'").drop("flags")
    )
    write_table(
        unmatched_updates.distinct(), f"{output_path}/set_aside/unknown_locations"
    )
    encoded_updates = encode(
        updates.select("update_id", "location").distinct(), vocabulary, "location"
    )
    return decode(encoded_updates, vocabulary, "location", "store")


def train_test_split(
    spark: SparkSession,
    data_dir: str,
    *,
    test_share: float = TEST_SHARE,
    seed: int = SEED,
) -> DataFrame:
    """Label an exact fraction of feature rows 'test' and the rest 'train', using a reproducible random split."""
    df = truncate_lineage(read_features(spark, data_dir).select(*TICKET_KEY, "hour"))
    return random_split(df, TICKET_KEY, test_share, seed)


def feature_covariance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise feature covariances and correlations, and each feature's share of the total variance.

    Features are not scaled before clustering, so the variance shares show which ones dominate the segmentation.
    """
    with feature_points(spark, data_dir) as points:
        return covariance_table(points)
