"""Many-to-one joins that handle key skew by broadcasting or salting."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, TimestampNTZType

from tillwise.functions.sqltext import identifier

BROADCAST_BYTES = 32 << 20
MAX_HOT_KEYS = 1000
HOT_KEY_SAMPLE = 0.01
NUM_SALTS = 256


def lookup_join(
    facts_df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join facts to a lookup table of scalar columns with one row per key; ``how`` is inner, left, semi or anti.

    The lookup table is broadcast if its estimated size is small enough; otherwise ``salted_join`` is used.
    The inputs are evaluated eagerly, so pass stored or checkpointed tables.
    """
    return _broadcast_or_salted_join(
        facts_df,
        lookup_df,
        keys,
        how,
        lookup_df.agg(_size_in_bytes(lookup_df)).first()[0],
    )


def salted_join(
    facts_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    is_hot: Column | None = None,
) -> DataFrame:
    """Join facts to a lookup table of any size with one row per key; ``how`` is inner, left, semi or anti.

    Hot keys are salted to spread their fact rows across tasks, and only those keys' lookup rows are replicated.
    Detecting them takes an extra pass over the facts, unless ``is_hot`` is a precomputed ``hot_key_predicate``.
    """
    keys = list(keys)
    is_hot = hot_key_predicate(facts_df, keys) if is_hot is None else is_hot
    # Hashing the partition ID spreads duplicate rows too and, unlike a random salt, is stable across task retries.
    salt = F.pmod(
        F.hash(F.spark_partition_id(), *map(identifier, facts_df.columns)),
        F.lit(NUM_SALTS),
    )
    salted_df = facts_df.withColumn("_salt", F.when(is_hot, salt).otherwise(0))
    replicated_df = lookup_df.withColumn(
        "_salt",
        F.explode(F.sequence(F.lit(0), F.when(is_hot, NUM_SALTS - 1).otherwise(0))),
    )
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def filter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows that match ``keys``, which must be distinct and materialised.

    A leading ID column and any date or timestamp keys also get range filters, so Parquet can skip row groups.
    """
    numeric_keys = {}
    for position, field in enumerate(keys.schema):
        if isinstance(field.dataType, LongType) and position == 0:
            numeric_keys[field.name] = F.col(field.name).cast("double")
        elif isinstance(field.dataType, (DateType, TimestampNTZType)):
            numeric_keys[field.name] = F.unix_date(F.col(field.name).cast("date"))
    size, *max_values = keys.agg(
        _size_in_bytes(keys), *map(F.max, numeric_keys.values())
    ).first()
    if not size:
        return df.limit(0)
    if numeric_keys:
        df = df.filter(
            _key_range_predicate(
                keys,
                {
                    name: max_value - numeric_keys[name]
                    for name, max_value in zip(numeric_keys, max_values)
                },
            )
        )
    return _broadcast_or_salted_join(df, keys, keys.columns, "semi", size).select(
        *map(identifier, df.columns)
    )


def _broadcast_or_salted_join(
    facts_df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str, size: int
) -> DataFrame:
    if size <= BROADCAST_BYTES:
        return facts_df.join(F.broadcast(lookup_df), list(keys), how)
    return salted_join(facts_df, lookup_df, keys, how)


def _key_range_predicate(
    keys: DataFrame, offsets_from_max: Mapping[str, Column]
) -> Column:
    """Build a predicate that covers all keys with at most 65 ranges per column.

    IDs and timestamps mostly increase, so a batch has many recent values and a few old ones. Values are bucketed by
    the log of their offset from the maximum, so one old value doesn't widen a range to cover everything after it.
    """
    range_dfs = (
        keys.groupBy(F.ceil(F.log2(offset + 1)).alias("magnitude"))
        .agg(F.min(name).alias("low"), F.max(name).alias("high"))
        .select(F.lit(name), F.col("low").cast("string"), F.col("high").cast("string"))
        for name, offset in offsets_from_max.items()
    )
    predicates = {name: [] for name in offsets_from_max}
    for name, low, high in reduce(DataFrame.union, range_dfs).collect():
        data_type = keys.schema[name].dataType.simpleString()
        predicates[name].append(
            f"{identifier(name)} BETWEEN CAST('{low}' AS {data_type}) AND CAST('{high}' AS {data_type})"
        )
    return F.expr(
        " AND ".join(f"({' OR '.join(clauses)})" for clauses in predicates.values())
    )


def _size_in_bytes(table: DataFrame) -> Column:
    string_cols = [
        identifier(field.name)
        for field in table.schema
        if isinstance(field.dataType, StringType)
    ]
    sizes = [
        str(8 + 8 * len(table.columns)),
        *(f"coalesce(octet_length({name}), 0)" for name in string_cols),
    ]
    return F.expr(f"coalesce(sum({' + '.join(sizes)}), 0)")


def hot_key_predicate(
    facts_df: DataFrame, keys: Sequence[str], min_rows: float = 0
) -> Column:
    """Build a predicate matching the most frequent keys among those with roughly ``min_rows`` rows or more.

    Frequencies are estimated from a sample, which affects only partition balance, never the result.
    """
    hash_sql = f"xxhash64({', '.join(map(identifier, keys))})"
    counts_df = (
        facts_df.selectExpr(f"{hash_sql} AS digest")
        .sample(HOT_KEY_SAMPLE, seed=0)
        .groupBy("digest")
        .count()
    )
    frequent_df = counts_df.filter(
        F.col("count") > max(1, int(min_rows * HOT_KEY_SAMPLE))
    )
    hot_keys = frequent_df.orderBy(F.desc("count")).limit(MAX_HOT_KEYS).collect()
    return F.expr(
        f"{hash_sql} IN ({', '.join(f'{row.digest}L' for row in hot_keys)})"
        if hot_keys
        else "false"
    )
