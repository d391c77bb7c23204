"""Train/test splits of exact size. Both splits scan their input three times, so pass a materialised table."""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.calendar import day_of
from tillwise.operators.ranking import order_statistic
from tillwise.sources.tables import create_local_dataframe

TEST_SHARE = 0.33
SEED = 42


def random_split(
    df: DataFrame,
    key_cols: Sequence[str],
    test_share: float = TEST_SHARE,
    seed: int = SEED,
) -> DataFrame:
    """Add ``subset``: 'test' for exactly ``ceil(test_share * n)`` randomly sampled rows, otherwise 'train'.

    Sampling hashes the seed and each row's unique key, so it is independent of row order and partitioning.
    """
    hashed_df = df.withColumn(
        "_draw", F.xxhash64(F.lit(seed).cast("bigint"), *key_cols)
    )
    return _mark_last_rows_as_test(
        hashed_df, ["_draw", *key_cols], F.shiftright("_draw", 52), test_share
    ).drop("_draw")


def time_split(
    df: DataFrame,
    timestamp_col: str,
    key_cols: Sequence[str],
    test_share: float = TEST_SHARE,
) -> DataFrame:
    """Add ``subset``: 'test' for the latest ``ceil(test_share * n)`` rows, otherwise 'train'. Ties are broken by key."""
    return _mark_last_rows_as_test(
        df, [timestamp_col, *key_cols], F.unix_date(day_of(timestamp_col)), test_share
    )


def _mark_last_rows_as_test(
    df: DataFrame, sort_cols: list[str], bucket: Column, test_share: float
) -> DataFrame:
    if not 0 <= test_share <= 1:
        raise ValueError(f"the test share must lie between 0 and 1, not {test_share}")
    # Parse as an exact decimal: in floating point, 0.07 * 100 is slightly greater than 7.
    exact_share = Fraction(str(test_share))
    first_test_row = order_statistic(
        df, sort_cols, bucket, lambda n: n - math.ceil(exact_share * n) + 1
    )
    if first_test_row is None:
        return df.withColumn("subset", F.lit("train"))
    # Use a typed row, since a Python literal would convert a timezone-naive timestamp to the session time zone.
    cutoff_df = create_local_dataframe(
        df.sparkSession, [first_test_row], df.select(*sort_cols).schema.toDDL()
    )
    is_test = F.struct(*sort_cols) >= cutoff_df.select(F.struct(*sort_cols)).scalar()
    return df.withColumn("subset", F.when(is_test, "test").otherwise("train"))
