"""CSV report I/O with lossless round trips for whitespace, empty strings, quotes and nulls."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillwise.sources.storage import safe_overwrite_writer

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
}

# Cap the file size: values may contain newlines, so files are not splittable and each is read by a single task.
ROWS_PER_FILE = 2_000_000


def read_csv(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read CSV files with a header. An empty field is null and ``""`` is the empty string."""
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=True, mode="FAILFAST", enforceSchema=False
    )
    # Spark also reads ``""`` as null unless nullValue is a sentinel that never occurs in the data.
    return reader.csv(path, schema=schema, nullValue=uuid.uuid4().hex)


def write_csv(df: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame of any size to CSV in parallel, overwriting any previous export, and read it back."""
    safe_overwrite_writer(df, path).options(
        **_CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE
    ).csv(path)
    return read_csv(df.sparkSession, path, df.schema)


def write_summary_csv(summary_df: DataFrame, path: str) -> DataFrame:
    """Write a table with one row per segment or model as a single file, ordered by its first column."""
    return write_csv(
        summary_df.repartition(1).sortWithinPartitions(summary_df.columns[0]), path
    )
