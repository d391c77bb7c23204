"""Corpus table schemas, readers and helpers for filtering documents by id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.operators.joins import lookup_join
from tillwise.sources.tables import conform_to_schema, table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}
# Key for line and word counts. It includes a hash of the text because rows with the same id may differ.
TEXT_KEY = ["doc_id", "body"]


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read one of the tables in ``SCHEMAS`` from a data directory."""
    path = table_path(data_dir, table_name)
    return conform_to_schema(spark.read.parquet(path), SCHEMAS[table_name], path)


def coalesce_empty(column: str = "text") -> Column:
    """Replace nulls in a text column with the empty string."""
    return F.coalesce(F.col(column), F.lit(""))


def select_arrow_texts(df: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Select the id and text for Arrow functions, making null text empty and replacing invalid UTF-8 with U+FFFD."""
    return df.select(
        F.col(id_col).cast("bigint").alias(id_col),
        F.make_valid_utf8(coalesce_empty()).alias("text"),
    )


def select_with_text_key(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Select the ``TEXT_KEY`` columns, followed by the given columns."""
    return docs.select("doc_id", F.xxhash64("text").alias("body"), *columns)


def pack_row() -> Column:
    """Pack all input columns into a ``row`` struct to avoid name collisions with an operator's own columns."""
    return F.struct("*").alias("row")


def unpack_row(df: DataFrame, **updates: Column) -> DataFrame:
    """Expand the ``pack_row`` struct back into columns, adding or replacing those in ``updates``."""
    row = F.col("row")
    for name, value in updates.items():
        row = row.withField(name, value)
    return df.select(row.alias("row")).select("row.*")


def semi_join_documents(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows whose ``doc_id`` is in the materialised ``ids``, with columns unchanged."""
    return _join_on_doc_id(docs, ids, "semi")


def anti_join_documents(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows whose ``doc_id`` is null or not in the materialised ``ids``, with columns unchanged."""
    return _join_on_doc_id(docs, ids, "anti")


def _join_on_doc_id(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    # The documents are shuffled only if the id table is too large to broadcast.
    packed = docs.select("doc_id", pack_row())
    return unpack_row(lookup_join(packed, ids.select("doc_id"), ["doc_id"], how))
