"""One-hot encoding: flag columns for a short fixed list, flag arrays for a vocabulary learned from data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.columns import WEIGHT_COLUMN
from tillwise.functions.sqltext import identifier, text
from tillwise.operators.joins import lookup_join
from tillwise.operators.ranking import with_rows_before


def flag_names(values: Sequence[str], prefix: str) -> dict[str, str]:
    """Map each value to the column name ``prefix + value``, adding underscores to keep names safe and unique.

    Spark column names are case-insensitive, and ``${`` triggers variable substitution.
    """
    names, used_names = {}, set()
    for value in values:
        names[value] = (prefix + value).replace("${", "$_{")
        while names[value].upper().casefold() in used_names:
            names[value] += "_"
        used_names.add(names[value].upper().casefold())
    return names


def with_flag_columns(
    df: DataFrame, column: str, values: Sequence[str], prefix: str, strict: bool = False
) -> DataFrame:
    """Add the 0/1 columns named by ``flag_names``. Unknown values produce all zeros, or an error if ``strict``."""
    value_sql = identifier(column)
    if strict:
        error_sql = f"raise_error(concat({text(f'unknown {column}: ')}, coalesce({value_sql}, 'null')))"
        value_sql = f"if({value_sql} IN ({', '.join(map(text, values))}), {value_sql}, {error_sql})"
    flags = flag_names(values, prefix).items()
    return df.selectExpr(
        "*",
        *(f"int({value_sql} <=> {text(v)}) AS {identifier(name)}" for v, name in flags),
    )


def flagged_value(values: Sequence[str], prefix: str) -> Column:
    """Return the value whose flag column is 1: null if no flag is set, or the last value if several are."""
    cases = [
        f"WHEN {identifier(name)} = 1 THEN {text(value)}"
        for value, name in flag_names(values, prefix).items()
    ]
    return F.expr(f"CASE {' '.join(reversed(cases))} END" if cases else "string(NULL)")


def learn_vocabulary(df: DataFrame, column: str) -> DataFrame:
    """Return the column's distinct non-null values with their ``position`` in code point order and row count.

    The vocabulary stays distributed, so high-cardinality columns such as free text are supported.
    """
    counts_df = (
        df.filter(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count("*").alias(WEIGHT_COLUMN))
    )
    return with_rows_before(counts_df, [column], "position").select(
        column, F.col("position").cast("int"), WEIGHT_COLUMN
    )


def with_vocabulary_index(
    df: DataFrame, vocabulary_df: DataFrame, column: str
) -> DataFrame:
    """Add each value's ``position`` in the vocabulary, or null for out-of-vocabulary values."""
    return lookup_join(df, vocabulary_df.select(column, "position"), [column], "left")


def encode(df: DataFrame, vocabulary_df: DataFrame, column: str) -> DataFrame:
    """Add ``status`` ('ok', 'missing' or 'unseen') and, where it is 'ok', the one-hot ``flags`` array."""
    trailing_zeros = f"{vocabulary_df.count() - 1} - position"
    return with_vocabulary_index(df, vocabulary_df, column).selectExpr(
        *map(identifier, df.columns),
        f"CASE WHEN {identifier(column)} IS NULL THEN 'missing' WHEN position IS NULL THEN 'unseen' ELSE 'ok' END"
        " AS status",
        f"concat(array_repeat(0, position), array(1), array_repeat(0, {trailing_zeros})) AS flags",
    )


def decode(
    df: DataFrame, vocabulary_df: DataFrame, column: str, output_col: str
) -> DataFrame:
    """Decode each row's one-hot ``flags`` to a value of the vocabulary's ``column``, added as ``output_col``."""
    indexed_df = df.withColumn("position", F.expr("int(array_position(flags, 1)) - 1"))
    lookup_df = vocabulary_df.select("position", F.col(column).alias(output_col))
    return lookup_join(indexed_df, lookup_df, ["position"], "left").select(
        *df.columns, output_col
    )
