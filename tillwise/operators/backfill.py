"""Backfill of segment-tagged order history into a table partitioned by day."""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.calendar import day_of
from tillwise.operators.joins import filter_by_keys
from tillwise.operators.kmeans.model import KMeansModel
from tillwise.operators.tickets import FEATURE_SCHEMA, build_features
from tillwise.sources.storage import (
    JsonStore,
    Journal,
    truncate_lineage,
    scratch_folder,
)
from tillwise.sources.tables import create_local_dataframe, write_table

DAYS_PER_COMMIT = 128
ROWS_PER_TASK = 5_000_000

_ROW_SCHEMA = f"{FEATURE_SCHEMA}, segment bigint, squared_distance double"
_PARTITION_PREFIX = "order_date="


def backfill(
    lines: DataFrame,
    model: KMeansModel,
    path: str,
    first: datetime.date | None = None,
    last: datetime.date | None = None,
    days_per_commit: int = DAYS_PER_COMMIT,
) -> None:
    """Overwrite the daily partitions from ``first`` to ``last`` (all by default), leaving the others untouched.

    Partitions are committed in chronological batches. Rerunning an interrupted call resumes after the last
    committed day; rerunning a completed call starts a new run and overwrites its partitions again.
    """
    spark = lines.sparkSession
    journal = Journal.of_job(
        spark, f"{path}/_progress", [str(first), str(last), model.to_document()]
    )
    progress = journal.latest()
    if progress and not progress["finished"]:
        first = datetime.date.fromisoformat(progress["through"]) + datetime.timedelta(
            days=1
        )

    batch_expr = F.floor(F.unix_date("order_date") / days_per_commit)
    tagged = _build_tagged_rows(lines, model, first, last).withColumn(
        "stretch", batch_expr
    )
    with scratch_folder(spark) as staging_dir:
        tagged.write.partitionBy("stretch").parquet(staging_dir)
        staged = spark.read.schema(tagged.schema).parquet(staging_dir)
        batches = sorted(
            staged.groupBy("stretch")
            .agg(F.count("*"), F.collect_set("order_date"))
            .collect()
        )
        _clear_stale_partitions(
            spark, path, first, last, {day for *_, days in batches for day in days}
        )
        for batch, n_rows, days in batches:
            _overwrite_day_partitions(
                staged.filter(F.col("stretch") == batch).drop("stretch"),
                n_rows,
                len(days),
                path,
            )
            journal.add({"through": max(days).isoformat(), "finished": False})
    journal.add({"finished": True})


def read_tagged_days(spark: SparkSession, path: str) -> DataFrame:
    """Read the backfilled table. Filters on ``order_date`` use partition pruning."""
    return spark.read.schema(f"{_ROW_SCHEMA}, order_date date").parquet(path)


def _build_tagged_rows(
    lines: DataFrame,
    model: KMeansModel,
    first: datetime.date | None,
    last: datetime.date | None,
) -> DataFrame:
    in_range = _in_range(day_of("order_timestamp"), first, last)
    if first or last:
        # A ticket's counts depend on all its lines, including those outside the date range.
        lines = filter_by_keys(
            lines,
            truncate_lineage(
                lines.filter(in_range).select("ticket_id").dropna().distinct()
            ),
        )
    features = (
        build_features(lines)
        .filter(in_range)
        .withColumn("order_date", day_of("order_timestamp"))
    )
    return model.assign(features).drop("margin")


def _in_range(
    day: Column, first: datetime.date | None, last: datetime.date | None
) -> Column:
    return (day >= first if first else F.lit(True)) & (
        day <= last if last else F.lit(True)
    )


def _overwrite_day_partitions(
    df: DataFrame, n_rows: int, n_days: int, path: str
) -> None:
    """Overwrite the daily partitions present in ``df``.

    Range partitioning by timestamp writes one file for a typical day and splits days too large for one task.
    """
    n_tasks = max(
        min(n_days, df.sparkSession.sparkContext.defaultParallelism),
        n_rows // ROWS_PER_TASK,
    )
    writer = df.repartitionByRange(
        n_tasks, "order_timestamp", "ticket_id"
    ).write.partitionBy("order_date")
    writer.option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(path)


def _clear_stale_partitions(
    spark: SparkSession,
    path: str,
    first: datetime.date | None,
    last: datetime.date | None,
    staged: set[datetime.date],
) -> None:
    """Clear in-range partitions with no staged rows, since dynamic overwrite would leave their old data in place."""
    for name in JsonStore(spark, path).names():
        if name.startswith(_PARTITION_PREFIX):
            day = datetime.date.fromisoformat(name.removeprefix(_PARTITION_PREFIX))
            if day not in staged and (first or day) <= day <= (last or day):
                write_table(
                    create_local_dataframe(spark, [], _ROW_SCHEMA), f"{path}/{name}"
                )
