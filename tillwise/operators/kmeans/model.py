"""K-means model that stores cluster centres and assigns rows to the nearest one."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tillwise.columns import FEATURES
from tillwise.functions.distance import squared_distance
from tillwise.functions.sqltext import identifier
from tillwise.sources.storage import JsonStore
from tillwise.sources.tables import collect_model

_FILE = "centres.json"


@dataclass(frozen=True, eq=False)
class KMeansModel:
    """A k-means model with one centre per segment over the named features.

    Ties go to the first segment listed, which has the lowest ID unless the model was ``renumbered``.
    """

    features: tuple[str, ...]
    segments: tuple[int, ...]
    centres: np.ndarray

    def __post_init__(self) -> None:
        if not self.segments:
            raise ValueError("a model needs at least one centre")
        if len(set(self.segments)) < len(self.segments):
            raise ValueError("segment numbers must be distinct")
        if self.centres.shape != (len(self.segments), len(self.features)):
            raise ValueError("a model needs one value per segment and feature")
        if not np.isfinite(self.centres).all():
            raise ValueError("centres must be finite and not null")

    @classmethod
    def numbered(
        cls, features: Sequence[str], centres: Sequence[Sequence[float]]
    ) -> KMeansModel:
        """Create a model with sequential segment IDs starting at 0."""
        return cls(
            tuple(features), tuple(range(len(centres))), np.array(centres, dtype=float)
        )

    @classmethod
    def from_table(
        cls, centres_df: DataFrame, features: Sequence[str] = FEATURES
    ) -> KMeansModel:
        """Build a model from a DataFrame with a ``segment`` column and one column per feature."""
        return cls._from_rows(
            _collect_centres(centres_df, ["segment", *features]), features
        )

    @classmethod
    def several_from_table(
        cls, centres_df: DataFrame, key_col: str, features: Sequence[str] = FEATURES
    ) -> dict[int, KMeansModel]:
        """Build one model per distinct value of ``key_col``, in ascending key order."""
        rows_by_key = defaultdict(list)
        for row in _collect_centres(centres_df, [key_col, "segment", *features]):
            rows_by_key[row[key_col]].append(row)
        return {
            key: cls._from_rows(rows_by_key[key], features)
            for key in sorted(rows_by_key)
        }

    @classmethod
    def _from_rows(cls, rows: list[Row], features: Sequence[str]) -> KMeansModel:
        rows = sorted(rows, key=lambda row: row.segment)
        centres = np.array(
            [[row[name] for name in features] for row in rows], dtype=float
        )
        return cls(tuple(features), tuple(row.segment for row in rows), centres)

    @classmethod
    def from_document(cls, document: dict) -> KMeansModel:
        """Deserialise a model from the output of ``to_document``."""
        return cls(
            tuple(document["features"]),
            tuple(document["segments"]),
            np.array(document["centres"], dtype=float),
        )

    def to_document(self) -> dict:
        """Serialise the model to a JSON-compatible dict."""
        return {
            "features": list(self.features),
            "segments": list(self.segments),
            "centres": self.centres.tolist(),
        }

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> KMeansModel:
        """Load a saved model."""
        return cls.from_document(JsonStore(spark, folder).read(_FILE))

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the centres at full precision, along with their feature names."""
        JsonStore(spark, folder).write(_FILE, self.to_document())

    def moved_to(self, centres: Sequence[Sequence[float]]) -> KMeansModel:
        """The same segments with other centres."""
        return KMeansModel(self.features, self.segments, np.array(centres, dtype=float))

    def renumbered(self, id_mapping: Mapping[int, int]) -> KMeansModel:
        """Return a copy with remapped segment IDs. Centre order is preserved, so tie-breaking is unchanged."""
        return KMeansModel(
            self.features,
            tuple(id_mapping[segment] for segment in self.segments),
            self.centres,
        )

    def assign(self, df: DataFrame, extra_distances: Sequence[str] = ()) -> DataFrame:
        """Add the nearest ``segment``, its ``squared_distance`` and the ``margin`` to the second nearest.

        The centres are inlined as literals in a single projection, avoiding joins, shuffles and Python UDFs.
        ``extra_distances`` holds one SQL expression per segment for features that are not materialised as columns.
        """
        distance_cols = [f"_distance{i}" for i in range(len(self.segments))]
        distances = [squared_distance(self.features, centre) for centre in self.centres]
        if extra_distances:
            distances = [
                f"{distance} + {extra}"
                for distance, extra in zip(distances, extra_distances, strict=True)
            ]
        min_distance = f"least({', '.join(distance_cols)}, NULL)"
        when_clauses = " ".join(
            f"WHEN {name} THEN {segment}L"
            for name, segment in zip(distance_cols, self.segments)
        )
        return df.withColumns(
            dict(zip(distance_cols, map(F.expr, distances)))
        ).selectExpr(
            *map(identifier, df.drop("segment", "squared_distance", "margin").columns),
            f"CASE {min_distance} {when_clauses} END AS segment",
            f"{min_distance} AS squared_distance",
            f"get(sort_array(array({', '.join(distance_cols)})), 1) - {min_distance} AS margin",
        )

    def label(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add only the nearest segment, as the integer column ``output_col``."""
        passthrough_cols = ", ".join(
            identifier(column) for column in df.columns if column != output_col
        )
        nested_df = df.selectExpr(
            f"struct({passthrough_cols}) AS _row", *map(identifier, self.features)
        )
        return self.assign(nested_df).selectExpr(
            "_row.*", f"int(segment) AS {identifier(output_col)}"
        )


def _collect_centres(centres_df: DataFrame, columns: list[str]) -> list[Row]:
    missing_cols = [name for name in columns if name not in centres_df.columns]
    if missing_cols:
        raise ValueError(f"the centres lack the column(s) {', '.join(missing_cols)}")
    return collect_model(centres_df.select(*map(identifier, columns)))
