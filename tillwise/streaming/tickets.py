"""Assemble tickets from a stream of order lines and tag them with segments.

Lines can arrive arbitrarily late and a ticket can have any number of them, so one state store entry per ticket would
be unbounded. State is kept in two Parquet tables instead: each ticket's distinct items with their counts, and the
tagged rows, one per distinct ticket header. Each batch writes the rows for the headers it contains.
A ticket's existing rows are rewritten only if its menu counts change, which happens at most once per menu item.
"""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillwise.columns import LINE_KEY, MENU_ITEMS
from tillwise.functions.calendar import day_of
from tillwise.functions.sqltext import text
from tillwise.operators.joins import lookup_join
from tillwise.operators.kmeans.model import KMeansModel
from tillwise.operators.lines import prepare_ticket_lines, filter_incomplete_lines
from tillwise.operators.running_totals import SegmentCounts
from tillwise.operators.tickets import FEATURE_SCHEMA, features_of
from tillwise.operators.versioned_table import VersionedTable
from tillwise.plans.inputs import read_centres
from tillwise.session import run_concurrently
from tillwise.sources.storage import Journal, truncate_lineage, resolve_output_folder
from tillwise.streaming.job import StreamJob, stream_table

_TICKET_KEY = ["ticket_id"]
_ITEM_KEY = [*LINE_KEY, "item_count"]
# Sort by timestamp before location so that a long-lived ticket's recent rows are stored together.
_HEADER_KEY = ["ticket_id", "order_timestamp", "location"]


class TicketTagging(StreamJob):
    """Maintains ``tagged_tickets``, quarantining rejected data in ``incomplete_lines`` and ``conflicting_tickets``."""

    def __init__(self, spark: SparkSession, folder: str, model: KMeansModel):
        super().__init__(spark, folder)
        self._model = model
        item_schema = "ticket_id bigint, item_name string, item_count bigint"
        self._items = VersionedTable(
            spark, f"{folder}/ticket_items", item_schema, LINE_KEY
        )
        self._retired = VersionedTable(
            spark, f"{folder}/conflicting_tickets", "ticket_id bigint", _TICKET_KEY
        )
        self.tagged = VersionedTable(
            spark,
            f"{folder}/tagged_tickets",
            f"{FEATURE_SCHEMA}, segment bigint",
            _HEADER_KEY,
        )

    def start(self, stream_df: DataFrame, **trigger: Any) -> list[StreamingQuery]:
        centres_journal = Journal(self.spark, f"{self.folder}/_centres")
        if not centres_journal.has(0):
            centres_journal.put(0, self._model.to_document())
        if centres_journal.get(0) != self._model.to_document():
            raise ValueError(
                f"{self.folder} was started with other centres; give these a new folder"
            )
        return super().start(stream_df, **trigger)

    def model_for(self, batch_id: int) -> KMeansModel:
        """Return the model used to tag the given batch."""
        return self._model

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        # Conflicts are permanent, so drop any further lines for tickets already marked as conflicting.
        lines_df = lookup_join(
            prepare_ticket_lines(batch_df),
            self._retired.read(batch_id - 1),
            _TICKET_KEY,
            "anti",
        )
        items_df = truncate_lineage(self._items_so_far(lines_df, batch_id))
        tickets_df = truncate_lineage(_aggregate_ticket_totals(items_df))
        run_concurrently(
            self.spark,
            lambda: self._write_rows(lines_df, tickets_df, batch_id),
            lambda: self._items.append(
                batch_id, items_df.filter("is_new AND NOT conflicting")
            ),
            lambda: self._retired.append(batch_id, tickets_df.filter("conflicting")),
            lambda: self._append(
                filter_incomplete_lines(batch_df), "incomplete_lines", batch_id
            ),
        )

    def result(self) -> DataFrame:
        return self.tagged.read()

    def _items_so_far(self, lines_df: DataFrame, batch_id: int) -> DataFrame:
        """Merge incoming and stored items for the batch's tickets, with counts and ``conflicting``/``is_new`` flags."""
        existing_df = self._items.read(
            batch_id - 1, lines_df.select(_TICKET_KEY).distinct()
        )
        combined_df = lines_df.selectExpr(*_ITEM_KEY, "true AS is_new").union(
            existing_df.selectExpr(*_ITEM_KEY, "false")
        )
        return combined_df.groupBy(*LINE_KEY).agg(
            F.min("item_count").alias("item_count"),
            (F.min("item_count") != F.max("item_count")).alias("conflicting"),
            F.bool_and("is_new").alias("is_new"),
        )

    def _write_rows(
        self, lines_df: DataFrame, tickets_df: DataFrame, batch_id: int
    ) -> None:
        changed_ids_df = tickets_df.filter("recounted OR conflicting").select(
            _TICKET_KEY
        )
        stale_keys_df = truncate_lineage(
            self.tagged.read(batch_id - 1, changed_ids_df).select(_HEADER_KEY)
        )
        headers_df = truncate_lineage(
            lines_df.select(_HEADER_KEY).union(stale_keys_df).distinct()
        )
        features_df = features_of(
            lookup_join(headers_df, tickets_df.drop("recounted"), _TICKET_KEY)
        )
        self.tagged.replace(
            batch_id, self.model_for(batch_id).assign(features_df), stale_keys_df
        )


class DailyStoreSegments(TicketTagging):
    """Also maintains ``daily_segments``: ticket counts per location, day and segment, with dominant segments flagged."""

    def __init__(self, spark: SparkSession, folder: str, model: KMeansModel):
        super().__init__(spark, folder, model)
        self._counts = SegmentCounts(
            spark, f"{folder}/daily_segments", "order_date date, location string"
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        super().absorb(batch_df, batch_id)
        self._counts.follow(
            self.tagged,
            lambda df: df.withColumn("order_date", day_of("order_timestamp")),
        )

    def result(self) -> DataFrame:
        dominant_df = self._counts.table.read().filter("dominant")
        count_exprs = ("n_rows AS segment_rows", "group_rows AS day_rows")
        return dominant_df.selectExpr("location", "order_date", "segment", *count_exprs)


def stream_ticket_tagging(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain each ticket's features and segment. A late line may reassign a ticket or, on conflict, remove it."""
    job = TicketTagging(
        spark,
        f"{resolve_output_folder(spark, out_dir)}/ticket_tagging",
        read_centres(spark, data_dir),
    )
    return job.drain(stream_table(spark, data_dir, "ticket_lines", files_per_batch))


def stream_store_segments(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain the dominant segments per location and day, counting only the latest version of each ticket."""
    job = DailyStoreSegments(
        spark,
        f"{resolve_output_folder(spark, out_dir)}/store_segments",
        read_centres(spark, data_dir),
    )
    return job.drain(stream_table(spark, data_dir, "ticket_lines", files_per_batch))


def _aggregate_ticket_totals(items_df: DataFrame) -> DataFrame:
    """Aggregate menu counts per ticket, with ``recounted`` (a new item changed them) and ``conflicting`` flags."""
    count_exprs = (
        F.expr(f"sum(if(item_name = {text(item)}, item_count, 0))").alias(item)
        for item in MENU_ITEMS
    )
    affects_counts = (
        F.col("is_new")
        & F.col("item_name").isin(*MENU_ITEMS)
        & (F.col("item_count") != 0)
    )
    return items_df.groupBy(_TICKET_KEY).agg(
        *count_exprs,
        F.bool_or(affects_counts).alias("recounted"),
        F.bool_or("conflicting").alias("conflicting"),
    )
