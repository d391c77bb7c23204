"""Streaming jobs that ingest, upsert and aggregate order lines."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillwise.columns import LINE_KEY, MENU_ITEMS, TICKET_KEY
from tillwise.functions.calendar import day_of, hour_start_of
from tillwise.operators.lines import (
    prepare_ticket_lines,
    filter_incomplete_lines,
    get_latest_updates,
)
from tillwise.operators.partitioning import (
    repartition_by_key,
    estimate_num_partitions,
    deduplicate_skewed_keys,
)
from tillwise.operators.running_totals import update_totals
from tillwise.operators.versioned_table import VersionedTable
from tillwise.session import run_concurrently
from tillwise.sources.storage import cached, resolve_output_folder
from tillwise.sources.tables import LINE_SCHEMA, fields
from tillwise.sources.till_csv import (
    STATUSES,
    filter_accepted_lines,
    parse_till_lines,
    filter_quarantined_lines,
)
from tillwise.streaming.job import StatefulStreamJob, StreamJob, stream_table

_RECORD_SCHEMA = (
    "order_date date, ticket_id bigint, location string, order_timestamp timestamp_ntz, "
    "item_name string, item_count bigint"
)


class TillIngest(StreamJob):
    """Parses till exports into ``till_lines`` and ``till_quarantine``, and maintains ``file_totals``."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        count_fields = fields((f"n_{status}" for status in STATUSES), "bigint")
        schema = f"file_name string, {count_fields}, first_order timestamp_ntz, last_order timestamp_ntz"
        self._totals = VersionedTable(
            spark, f"{folder}/file_totals", schema, ["file_name"]
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return parse_till_lines(stream_df)

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        status_flags = {
            f"n_{status}": (F.col("status") == status).cast("int")
            for status in STATUSES
        }
        order_time = F.when(F.col("status") == "ok", F.col("order_timestamp"))
        agg_funcs = {
            **dict.fromkeys(status_flags, F.sum),
            "first_order": F.min,
            "last_order": F.max,
        }
        with cached(batch_df) as parsed_df:
            metrics_df = parsed_df.withColumns(
                {**status_flags, "first_order": order_time, "last_order": order_time}
            )
            self._append(filter_accepted_lines(parsed_df), "till_lines", batch_id)
            run_concurrently(
                self.spark,
                lambda: self._append(
                    filter_quarantined_lines(parsed_df), "till_quarantine", batch_id
                ),
                lambda: update_totals(
                    self._totals,
                    batch_id,
                    metrics_df.select("file_name", *agg_funcs),
                    agg_funcs,
                ),
            )

    def result(self) -> DataFrame:
        return self._totals.read()


class LineUpserts(StatefulStreamJob):
    """Keeps the latest update of each ticket and item in ``current_lines``; the rest go to ``incomplete_updates``."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = f"{LINE_SCHEMA}, update_id bigint, received_at timestamp_ntz"
        self.table = VersionedTable(spark, f"{folder}/current_lines", schema, LINE_KEY)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return get_latest_updates(stream_df)

    def store(self, changed: DataFrame, batch_id: int) -> None:
        self.table.replace(batch_id, changed)

    def start(self, stream_df: DataFrame, **trigger: Any) -> list[StreamingQuery]:
        name = "incomplete_updates"
        incomplete_writer = (
            filter_incomplete_lines(stream_df)
            .writeStream.format("parquet")
            .option("path", f"{self.folder}/{name}")
        )
        return [
            *super().start(stream_df, **trigger),
            self._start(incomplete_writer, name, trigger),
        ]


class HourlyItemCounts(StreamJob):
    """Maintains ``hourly_totals`` per location, deduplicating lines across all batches.

    ``seen`` stores every distinct line, plus one record with a null item per order. Duplicates share an order date
    and the table is sorted by that date, so each batch reads only the dates it contains.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = f"location string, hour_start timestamp_ntz, {fields(('n_lines', 'n_orders', *MENU_ITEMS), 'bigint')}"
        self._totals = VersionedTable(
            spark, f"{folder}/hourly_totals", schema, ["hour_start", "location"]
        )
        self._seen = VersionedTable(
            spark, f"{folder}/seen", _RECORD_SCHEMA, ["order_date", *TICKET_KEY]
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        line_and_order_rows = F.expr(
            "stack(2, item_name, item_count, NULL, NULL) AS (item_name, item_count)"
        )
        return prepare_ticket_lines(stream_df).select(
            day_of("order_timestamp").alias("order_date"),
            *TICKET_KEY,
            line_and_order_rows,
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        self._seen.append(batch_id, self._unseen(batch_df, batch_id))
        self._count(self._seen.added(batch_id), batch_id)

    def seen_before(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Return earlier batches' records for this batch's order dates. Distinct dates are few enough to collect."""
        order_dates = [
            row.order_date for row in batch_df.select("order_date").distinct().collect()
        ]
        return self._seen.read(batch_id - 1).filter(
            F.col("order_date").isin(order_dates)
        )

    def result(self) -> DataFrame:
        return self._totals.read()

    def _unseen(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the batch's distinct new records, range-partitioned by the table key to avoid a shuffle on write."""
        seen_df = self.seen_before(batch_df, batch_id).withColumn(
            "is_new", F.lit(False)
        )
        combined_df = batch_df.withColumn("is_new", F.lit(True)).unionByName(seen_df)
        key = self._seen.key
        num_partitions = estimate_num_partitions(combined_df)
        partitioned_df = repartition_by_key(
            deduplicate_skewed_keys(combined_df, key, num_partitions),
            key,
            num_partitions,
            in_order=True,
        )
        return (
            partitioned_df.groupBy(batch_df.columns)
            .agg(F.bool_and("is_new").alias("is_new"))
            .filter("is_new")
            .drop("is_new")
        )

    def _count(self, new_df: DataFrame, batch_id: int) -> None:
        item = F.col("item_name")
        metrics = {
            "n_lines": item.isNotNull().cast("int"),
            "n_orders": item.isNull().cast("int"),
            **{
                name: F.when(item == name, F.col("item_count")).otherwise(0)
                for name in MENU_ITEMS
            },
        }
        metrics_df = new_df.withColumns(
            {"hour_start": hour_start_of("order_timestamp"), **metrics}
        )
        update_totals(
            self._totals,
            batch_id,
            metrics_df.select(*self._totals.key, *metrics),
            dict.fromkeys(metrics, F.sum),
        )


def stream_till_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Ingest CSV till exports and return each file's line counts by status and first and last order timestamps."""
    job = TillIngest(spark, f"{resolve_output_folder(spark, out_dir)}/till_ingest")
    return job.drain(stream_table(spark, data_dir, "till_exports", files_per_batch))


def stream_line_upserts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert line corrections and return the current lines. An older update never overwrites a newer one."""
    job = LineUpserts(spark, f"{resolve_output_folder(spark, out_dir)}/line_upserts")
    return job.drain(stream_table(spark, data_dir, "line_updates", files_per_batch))


def stream_hourly_item_counts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Count lines, orders and menu items sold per location and hour, handling duplicate and late lines."""
    job = HourlyItemCounts(
        spark, f"{resolve_output_folder(spark, out_dir)}/hourly_item_counts"
    )
    return job.drain(stream_table(spark, data_dir, "ticket_lines", files_per_batch))
