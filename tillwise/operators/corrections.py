"""A materialized feature table, updated incrementally from corrected and late-arriving lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.columns import LINE_KEY
from tillwise.operators.joins import filter_by_keys
from tillwise.operators.lines import (
    apply_corrections,
    prepare_ticket_lines,
    get_latest_updates,
)
from tillwise.operators.tickets import FEATURE_SCHEMA, build_features
from tillwise.operators.versioned_table import VersionedTable
from tillwise.session import run_concurrently
from tillwise.sources.storage import (
    truncate_lineage,
    fingerprint_input_files,
    kept_on_disk,
)
from tillwise.sources.tables import SCHEMAS


class CorrectedFeatures:
    """Maintains features in ``folder`` for a file-backed history of ``lines``, applying corrections in batches.

    There are two tables. ``corrections`` holds the latest update per ticket and item, so batches can arrive in
    any order. ``features`` is initialized from the history alone, and its version v + 1 is derived from version v
    of the corrections. If a merge is interrupted between the two writes, the next merge completes it.

    Features are stored in ``history_folder``, which is named with a fingerprint of the history's files. When those
    files change, the next merge rebuilds the features from scratch and reapplies the stored corrections.
    """

    def __init__(self, lines: DataFrame, folder: str):
        spark = lines.sparkSession
        schema = f"{FEATURE_SCHEMA}, updated boolean"
        self._lines = lines
        self.history_folder = f"{folder}/history-{fingerprint_input_files(lines)}"
        self.corrections = VersionedTable(
            spark, f"{folder}/corrections", SCHEMAS["line_updates"], LINE_KEY
        )
        self.features = VersionedTable(
            spark, f"{self.history_folder}/features", schema, ["ticket_id"]
        )

    def merge(self, updates: DataFrame) -> None:
        """Apply a batch of updates, rebuilding only the affected tickets."""
        run_concurrently(
            self._lines.sparkSession,
            self._write_initial_features,
            lambda: self._record(updates),
        )
        for version in range(self.features.version, self.corrections.version + 1):
            self._rebuild_touched(version)

    def _write_initial_features(self) -> None:
        if not self.features.has(0):
            # Persist because the table sorts on write, which reads the input twice (first to sample range bounds).
            with kept_on_disk(build_features(self._lines)) as features:
                self.features.append(0, features.withColumn("updated", F.lit(False)))

    def _rebuild_touched(self, version: int) -> None:
        """Recompute features for the tickets changed by this version of the corrections.

        Each step measures or samples its input before reading it, so every intermediate result is materialized.
        """
        changed = truncate_lineage(
            self.corrections.added(version).select("ticket_id").distinct()
        )
        # Version 0 contains only the changed tickets, so it needs no filtering.
        corrections = (
            truncate_lineage(self.corrections.read(version, changed))
            if version
            else self.corrections.read(0)
        )
        with kept_on_disk(
            filter_by_keys(prepare_ticket_lines(self._lines), changed)
        ) as lines:
            corrected_lines = truncate_lineage(apply_corrections(lines, corrections))
        with kept_on_disk(build_features(corrected_lines)) as features:
            self.features.replace(
                version + 1, features.withColumn("updated", F.lit(True)), changed
            )

    def _record(self, updates: DataFrame) -> None:
        """Upsert the batch's latest update per key, unless the stored update is at least as recent."""
        version = self.corrections.version + 1
        recency = F.struct("received_at", "update_id")
        latest_updates = truncate_lineage(get_latest_updates(updates))
        stored_updates = self.corrections.read(
            version - 1, latest_updates.select(*LINE_KEY)
        )
        # Both sides have one row per ticket and item, so the join has no key skew.
        joined = latest_updates.join(
            stored_updates.select(*LINE_KEY, recency.alias("stored")),
            list(LINE_KEY),
            "left",
        )
        upserts = joined.filter(
            F.col("stored").isNull() | (recency > F.col("stored"))
        ).drop("stored")
        self.corrections.replace(version, upserts)
