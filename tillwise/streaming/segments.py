"""Incrementally update k-means segments from a stream of completed tickets.

The learners accept any stream of feature rows. ``TicketLearningPipeline`` feeds a learner from a stream of order lines
instead. If a late line changes a ticket that was already processed, the ticket's previous rows are retracted.
"""

from __future__ import annotations

from abc import abstractmethod

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.columns import WEIGHT_COLUMN
from tillwise.functions.sqltext import identifier
from tillwise.operators.kmeans.drift import DriftRule, ModelHistory, month_number
from tillwise.operators.kmeans.model import KMeansModel
from tillwise.operators.versioned_table import VersionedTable
from tillwise.plans.inputs import read_centres
from tillwise.sources.storage import Journal, resolve_output_folder
from tillwise.sources.tables import fields, create_local_dataframe
from tillwise.streaming.job import StreamJob, stream_table
from tillwise.streaming.tickets import TicketTagging


class OnlineLearner(StreamJob):
    """Base class for jobs that incrementally train a model on tickets."""

    @abstractmethod
    def model_before(self, batch_id: int) -> KMeansModel:
        """Return the model as of the start of the given batch."""

    @abstractmethod
    def take_in(self, changes_df: DataFrame, batch_id: int) -> None:
        """Train on feature rows with their originally assigned ``segment`` and ``n_rows`` (1 = insert, -1 = retract)."""

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        self.take_in(
            self.model_before(batch_id)
            .assign(batch_df)
            .withColumn(WEIGHT_COLUMN, F.lit(1)),
            batch_id,
        )


class TicketLearningPipeline(TicketTagging):
    """Assembles tickets from order lines, passes every row change to a learner and returns the learner's result."""

    def __init__(self, learner: OnlineLearner):
        super().__init__(learner.spark, learner.folder, learner.model_before(0))
        self._learner = learner

    def model_for(self, batch_id: int) -> KMeansModel:
        return self._learner.model_before(batch_id)

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        super().absorb(batch_df, batch_id)
        self._learner.take_in(self.tagged.changes(batch_id), batch_id)

    def result(self) -> DataFrame:
        return self._learner.result()


class OnlineKMeans(OnlineLearner):
    """Adds each row to its nearest cluster once, saving the centres and cluster sizes per batch in ``models``."""

    def __init__(self, spark: SparkSession, folder: str, start: KMeansModel):
        super().__init__(spark, folder)
        self._models = Journal(spark, f"{folder}/models")
        initial_sums = np.zeros_like(start.centres)
        self._initial = {
            **start.to_document(),
            "sizes": [0] * len(initial_sums),
            "sums": initial_sums.tolist(),
        }

    def model_before(self, batch_id: int) -> KMeansModel:
        return KMeansModel.from_document(
            self._models.get(batch_id - 1) or self._initial
        )

    def take_in(self, changes_df: DataFrame, batch_id: int) -> None:
        if self._models.has(batch_id):
            return
        state = self._models.get(batch_id - 1) or self._initial
        model = KMeansModel.from_document(state)
        sizes = np.array(state["sizes"])
        sums = np.array(state["sums"])
        weighted_sums = (
            F.expr(f"sum(double({identifier(name)}) * {WEIGHT_COLUMN})")
            for name in model.features
        )
        for segment, size_delta, *sum_deltas in (
            changes_df.groupBy("segment")
            .agg(F.sum(WEIGHT_COLUMN), *weighted_sums)
            .collect()
        ):
            sizes[model.segments.index(segment)] += size_delta
            sums[model.segments.index(segment)] += sum_deltas
        updated_model = model.moved_to(
            np.divide(
                sums, sizes[:, None], out=model.centres.copy(), where=sizes[:, None] > 0
            )
        )
        self._models.put(
            batch_id,
            {
                **updated_model.to_document(),
                "sizes": sizes.tolist(),
                "sums": sums.tolist(),
            },
        )

    def result(self) -> DataFrame:
        state = self._models.latest() or self._initial
        rows = (
            (s, *centre, size)
            for s, centre, size in zip(
                state["segments"], state["centres"], state["sizes"]
            )
        )
        return create_local_dataframe(
            self.spark,
            rows,
            f"segment bigint, {fields(state['features'], 'double')}, n_rows bigint",
        )


class DriftRefit(OnlineLearner):
    """Evaluates each month's tickets against the active model and refits it when drift is detected.

    ``monthly_points`` stores all tickets as weighted points, so a month is always evaluated on all its rows so far,
    regardless of batch boundaries. ``models`` stores the full model history as of each batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        start: KMeansModel,
        rule: DriftRule = DriftRule(),
    ):
        super().__init__(spark, folder)
        self._initial, self._rule = start, rule
        schema = (
            f"month int, {fields(start.features, 'double')}, {WEIGHT_COLUMN} bigint"
        )
        self._points = VersionedTable(
            spark, f"{folder}/monthly_points", schema, ["month"]
        )
        self._histories = Journal(spark, f"{folder}/models")

    def current_model(self) -> KMeansModel:
        """Return the active model for tagging new tickets."""
        return self.model_before(self._histories.length())

    def model_before(self, batch_id: int) -> KMeansModel:
        history = self._history(self._histories.get(batch_id - 1))
        return history.model(len(history.refits))

    def take_in(self, changes_df: DataFrame, batch_id: int) -> None:
        if self._histories.has(batch_id):
            return
        feature_cols = (F.col(name).cast("double") for name in self._initial.features)
        grouped = changes_df.groupBy(
            month_number("order_timestamp").alias("month"), *feature_cols
        )
        self._points.append(
            batch_id,
            grouped.agg(F.sum(WEIGHT_COLUMN).alias(WEIGHT_COLUMN)).filter(
                F.col(WEIGHT_COLUMN) != 0
            ),
        )
        months = [
            row.month
            for row in self._points.added(batch_id).select("month").distinct().collect()
        ]
        history = self._history(self._histories.get(batch_id - 1))
        history.check(self._points.read(batch_id), months, self._rule)
        self._histories.put(batch_id, history.to_document())

    def result(self) -> DataFrame:
        return self._history(self._histories.latest()).report(self.spark, self._rule)

    def _history(self, document: dict | None) -> ModelHistory:
        return (
            ModelHistory.from_document(document)
            if document
            else ModelHistory(self._initial)
        )


def stream_kmeans_online(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Run single-pass online k-means on a stream of completed tickets, starting from the predefined centres."""
    folder = f"{resolve_output_folder(spark, out_dir)}/kmeans_online"
    job = TicketLearningPipeline(
        OnlineKMeans(spark, folder, read_centres(spark, data_dir))
    )
    return job.drain(stream_table(spark, data_dir, "ticket_lines", files_per_batch))


def stream_segment_drift_refit(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    min_rows: int = DriftRule.min_rows,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Monitor streaming tickets for drift from the predefined centres, and refit on recent months when detected.

    Returns one row per month with the active ``model_version`` and its fit metrics. Months that ``drifted`` also
    include the new centres and their fit on the training months. ``drifted`` is null for months with fewer than
    ``min_rows`` rows, because their metrics are too noisy to be reliable.
    """
    folder = f"{resolve_output_folder(spark, out_dir)}/segment_drift"
    job = TicketLearningPipeline(
        DriftRefit(
            spark, folder, read_centres(spark, data_dir), DriftRule(min_rows=min_rows)
        )
    )
    return job.drain(stream_table(spark, data_dir, "ticket_lines", files_per_batch))
