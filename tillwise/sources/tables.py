"""Input table schemas, table I/O and helpers for small driver-side tables."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillwise.columns import FEATURES
from tillwise.functions.density import PARAMETER_COLUMNS
from tillwise.functions.sqltext import identifier
from tillwise.sources.csv_files import read_csv
from tillwise.sources.storage import safe_overwrite_writer, scratch_folder


def fields(names: Iterable[str], data_type: str) -> str:
    """Build a DDL schema string for columns of the same type."""
    return ", ".join(f"{identifier(name)} {data_type}" for name in names)


LINE_SCHEMA = (
    "ticket_id bigint, item_name string, item_count bigint, location string, "
    "order_timestamp timestamp_ntz, lat double, long double"
)
SCHEMAS = {
    "ticket_lines": LINE_SCHEMA,
    "line_updates": f"update_id bigint, {LINE_SCHEMA}, received_at timestamp_ntz",
    "till_exports": "line_id bigint, file_name string, raw_line string",
    "readings": "reading_id bigint, series_id bigint, x double, measured_at timestamp_ntz",
    "series_starts": f"series_id bigint, {fields(PARAMETER_COLUMNS, 'double')}",
    "trial_starts": f"trial_id bigint, {fields(PARAMETER_COLUMNS, 'double')}",
    "segment_centres": f"segment bigint, {fields(FEATURES, 'double')}",
    "trial_centres": f"trial_id bigint, segment bigint, {fields(FEATURES, 'double')}",
    "mixture_components": "component bigint, weight double, mean array<double>, covariance array<array<double>>",
}

MAX_MODEL_ROWS = 100_000


def conform_to_schema(rows: DataFrame, schema: str, source: str) -> DataFrame:
    """Select the schema's columns and cast them to their declared types, raising if any is missing.

    Passing the schema to the file reader is not enough, because it silently fills missing columns with nulls.
    """
    expected_schema = StructType.fromDDL(schema)
    actual_columns = rows.columns
    missing_columns = [
        name for name in expected_schema.names if name not in actual_columns
    ]
    if missing_columns:
        raise ValueError(f"{source} lacks the column(s) {', '.join(missing_columns)}")
    return rows.selectExpr(
        *(
            f"CAST({identifier(f.name)} AS {f.dataType.simpleString()}) AS {identifier(f.name)}"
            for f in expected_schema
        )
    )


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table under ``data_dir``, which may be a single Parquet file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table declared in ``SCHEMAS`` from ``data_dir``."""
    path = table_path(data_dir, name)
    return conform_to_schema(spark.read.parquet(path), SCHEMAS[name], path)


def read_files(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read files in the given format. CSV files require a header, and their columns are read as strings."""
    return (
        read_csv(spark, path)
        if file_format == "csv"
        else spark.read.format(file_format).load(path)
    )


def read_lines(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read order lines from Parquet, ORC, CSV or JSON files and conform them to ``LINE_SCHEMA``."""
    return conform_to_schema(read_files(spark, path, file_format), LINE_SCHEMA, path)


def write_table(rows: DataFrame, path: str, *partition_cols: str) -> DataFrame:
    """Write a Parquet table partitioned by ``partition_cols``, overwriting any previous output, and read it back."""
    safe_overwrite_writer(rows, path, *partition_cols).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Stage a DataFrame as temporary Parquet for a ``with`` block. Unlike a checkpoint, this allows column pruning."""
    with scratch_folder(rows.sparkSession) as staging_dir:
        yield write_table(rows, staging_dir)


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def to_arrow_table(rows: Iterable[Sequence], schema: pa.Schema) -> pa.Table:
    """Build an Arrow table from row tuples."""
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Convert a small driver-side result to a local DataFrame that can be read without launching tasks."""
    return spark.createDataFrame(to_arrow_table(rows, arrow_schema(schema)), schema)


def collect_model(df: DataFrame, limit: int = MAX_MODEL_ROWS) -> list[Row]:
    """Collect a table of model parameters to the driver, raising if it has more than ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"a model table may have at most {limit} rows")
    return rows
