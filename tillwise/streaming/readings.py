"""Streaming jobs for kitchen timer readings: Gaussian mixture monitoring and online training."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.operators.running_totals import update_totals
from tillwise.operators.two_gaussians.fit import MIN_STD
from tillwise.operators.two_gaussians.model import (
    DEFAULT_START,
    PARAMETER_SCHEMA,
    Parameters,
    score_by_key,
    compute_sufficient_stats,
)
from tillwise.operators.versioned_table import VersionedTable
from tillwise.sources.storage import Journal, resolve_output_folder
from tillwise.sources.tables import read_table, create_local_dataframe
from tillwise.streaming.job import StreamJob, stream_table

# Readings with a log density below this threshold count as alarms.
ALARM_THRESHOLD = -20.0


class MixtureMonitor(StreamJob):
    """Scores each reading against its timer's mixture model and maintains daily metrics in ``daily_figures``."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        starts: DataFrame,
        alarm_level: float = ALARM_THRESHOLD,
    ):
        super().__init__(spark, folder)
        self._starts = starts
        self._alarm_level = alarm_level
        schema = "reading_date date, n bigint, skipped bigint, alarms bigint, sum_log_density double, sum_gamma double"
        self._days = VersionedTable(
            spark, f"{folder}/daily_figures", schema, ["reading_date"]
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter("measured_at IS NOT NULL").selectExpr(
            "series_id", "x", "date(measured_at) AS reading_date"
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        metrics = {
            "n": F.col("x").isNotNull().cast("int"),
            "skipped": F.col("x").isNull().cast("int"),
            "alarms": F.when(F.col("log_density") < self._alarm_level, 1).otherwise(0),
            "sum_log_density": F.col("log_density"),
            "sum_gamma": F.col("gamma"),
        }
        scored_df = score_by_key(batch_df, "x", self._starts, "series_id").withColumns(
            metrics
        )
        update_totals(
            self._days,
            batch_id,
            scored_df.select("reading_date", *metrics),
            dict.fromkeys(metrics, F.sum),
        )

    def result(self) -> DataFrame:
        return self._days.read().selectExpr(
            "reading_date",
            "n",
            "skipped",
            "try_divide(sum_log_density, n) AS mean_log_density",
            "try_divide(sum_gamma, n) AS mean_gamma",
            "alarms",
        )


class OnlineTwoGaussians(StreamJob):
    """Runs online EM, weighting each ``x`` once with the current model and saving a model per batch in ``models``.

    Each model stores the sufficient statistics for the next batch: the total weight, mean and scatter per component.
    """

    def __init__(
        self, spark: SparkSession, folder: str, start: Parameters = DEFAULT_START
    ):
        super().__init__(spark, folder)
        self._models = Journal(spark, f"{folder}/models")
        self._initial = {
            "n": 0,
            "skipped": 0,
            "parameters": start.checked(),
            "weights": [0, 0],
            "scatters": [0, 0],
        }

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select("x")

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self._models.has(batch_id):
            self._models.put(
                batch_id,
                _update_model(
                    self._models.get(batch_id - 1) or self._initial, batch_df
                ),
            )

    def result(self) -> DataFrame:
        model = self._models.latest() or self._initial
        row = (model["n"], model["skipped"], *model["parameters"])
        return create_local_dataframe(
            self.spark, [row], f"n bigint, skipped bigint, {PARAMETER_SCHEMA}"
        )


def stream_mixture_monitor(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Track the daily fit of the timers' mixture models. Falling likelihood or alarms indicate a refit is needed."""
    params_df = read_table(spark, data_dir, "series_starts")
    job = MixtureMonitor(
        spark, f"{resolve_output_folder(spark, out_dir)}/mixture_monitor", params_df
    )
    return job.drain(stream_table(spark, data_dir, "readings", files_per_batch))


def stream_em_online(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Fit a two-component Gaussian mixture to a stream of readings in a single pass."""
    job = OnlineTwoGaussians(
        spark, f"{resolve_output_folder(spark, out_dir)}/em_online"
    )
    return job.drain(stream_table(spark, data_dir, "readings", files_per_batch))


def _update_model(model: dict, batch_df: DataFrame) -> dict:
    """Return the model after one online EM step on the batch."""
    params = Parameters(*model["parameters"])
    # Clip the mixing weight to the open interval (0, 1) to avoid log(0) when scoring the batch.
    alpha = np.clip(params.alpha, np.nextafter(0, 1), np.nextafter(1, 0))
    stats, skipped = compute_sufficient_stats(
        batch_df, "x", [params._replace(alpha=alpha)]
    )
    skipped += model["skipped"]
    if not stats.n[0]:
        return {**model, "skipped": skipped}

    old_means = np.array(params[:2])
    old_stds = np.array(params[2:4])
    weights = model["weights"] + stats.weights[0]
    divisors = np.where(weights > 0, weights, 1)
    means = np.where(
        weights > 0,
        (model["weights"] * old_means + stats.values[0]) / divisors,
        old_means,
    )
    # The stored and batch scatters are both centred on the old means, so sum them and recentre on the new means.
    scatters = np.maximum(
        model["scatters"] + stats.squares[0] - weights * np.square(means - old_means), 0
    )
    stds = np.where(
        weights > 0, np.maximum(np.sqrt(scatters / divisors), MIN_STD), old_stds
    )
    return {
        "n": model["n"] + int(stats.n[0]),
        "skipped": skipped,
        "parameters": [
            *means.tolist(),
            *stds.tolist(),
            float(weights[1] / weights.sum()),
        ],
        "weights": weights.tolist(),
        "scatters": scatters.tolist(),
    }
