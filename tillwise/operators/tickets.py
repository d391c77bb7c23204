"""Aggregate order lines into tickets.

The data can be heavily skewed on ticket_id, for example when every delivery is recorded on one standing ticket.
These operators therefore use fixed-size aggregates and never collect all of a ticket's lines in one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.columns import (
    LINE_KEY,
    MENU_ITEMS,
    STORE_FLAGS,
    STORE_PREFIX,
    STORES,
    TICKET_KEY,
)
from tillwise.functions.sqltext import identifier, text
from tillwise.operators.encoding import with_flag_columns, with_vocabulary_index
from tillwise.operators.joins import lookup_join
from tillwise.operators.lines import prepare_ticket_lines
from tillwise.operators.partitioning import (
    reduce_by_key,
    repartition_by_key,
    estimate_num_partitions,
    deduplicate_skewed_keys,
)
from tillwise.sources.storage import truncate_lineage
from tillwise.sources.tables import fields

FEATURE_SCHEMA = (
    "ticket_id bigint, location string, order_timestamp timestamp_ntz, "
    f"{fields(MENU_ITEMS, 'bigint')}, hour int, {fields(STORE_FLAGS, 'int')}"
)

# A ticket's salt buckets are tracked in a bigint bitmask, so there can be at most 64.
_NUM_SALT_BUCKETS = 64
_SALTED_TICKET_KEY = ["ticket_id", "_salt"]


def build_features(
    lines: DataFrame, items: Sequence[str] = MENU_ITEMS, stores: Sequence[str] = STORES
) -> DataFrame:
    """Build the segmentation feature table: item counts, hour and store flags per ticket, time and location."""
    return features_of(assemble_tickets(lines, items), stores)


def features_of(tickets: DataFrame, stores: Sequence[str] = STORES) -> DataFrame:
    """Drop conflicting tickets from the assembled tickets and add the hour and store flags."""
    return with_hour_and_flags(select_baskets(tickets), stores)


def select_baskets(tickets: DataFrame) -> DataFrame:
    """Select the keys and item counts of non-conflicting tickets, from which all other features are derived."""
    return tickets.filter("NOT conflicting").drop("conflicting")


def with_hour_and_flags(
    baskets: DataFrame, stores: Sequence[str] = STORES
) -> DataFrame:
    """Add the order hour and one-hot store flags."""
    return with_flag_columns(
        baskets.withColumn("hour", F.hour("order_timestamp")),
        "location",
        stores,
        STORE_PREFIX,
    )


def assemble_tickets(lines: DataFrame, items: Sequence[str] = MENU_ITEMS) -> DataFrame:
    """Return one row per header (ticket, location, time) with the ticket-level count of each of ``items``.

    Duplicate lines count once. A ticket is ``conflicting`` if any item, listed or not, has two different counts.

    Lines are partitioned by ticket and a salt derived from the header, which spreads out tickets with many
    headers. Nearly all tickets have one header and are complete after grouping by header. Only the rest have
    their totals joined back, and those totals are replicated only to the salt buckets the ticket uses.
    """
    count_cols = [f"_count{index}" for index in range(len(items))]
    num_partitions = estimate_num_partitions(lines)
    partial_aggs = _aggregate_ticket_parts(lines, items, count_cols, num_partitions)
    by_salt = partial_aggs.groupBy(*_SALTED_TICKET_KEY).agg(
        F.expr("count(location) AS _headers"),
        F.expr(f"bool_or(_clash) OR {_any_varies(count_cols)} AS _clash"),
        *(F.expr(f"min({count_col}) AS {count_col}") for count_col in count_cols),
    )
    by_ticket = repartition_by_key(by_salt, ["ticket_id"], num_partitions).groupBy(
        "ticket_id"
    )
    totals = by_ticket.agg(
        F.expr("sum(_headers) AS _headers"),
        F.expr(f"bool_or(_clash) OR {_any_varies(count_cols)} AS _conflicting"),
        F.expr("bit_or(shiftleft(1L, _salt)) AS _salts"),
        *(F.expr(f"min({count_col}) AS _whole{count_col}") for count_col in count_cols),
    )
    salted_totals = (
        totals.filter("_headers > 1 OR _conflicting")
        .selectExpr("*", f"explode(sequence(0, {_NUM_SALT_BUCKETS - 1})) AS _salt")
        .filter("getbit(_salts, _salt) = 1")
    )
    headers = partial_aggs.filter("location IS NOT NULL").join(
        salted_totals, _SALTED_TICKET_KEY, "left"
    )
    return headers.selectExpr(
        *TICKET_KEY,
        *(
            f"coalesce(_whole{count_col}, {count_col}, 0) AS {identifier(item)}"
            for count_col, item in zip(count_cols, items)
        ),
        "coalesce(_conflicting, _clash) AS conflicting",
    )


def _aggregate_ticket_parts(
    lines: DataFrame, items: Sequence[str], count_cols: list[str], num_partitions: int
) -> DataFrame:
    """Aggregate lines by header and, in the same shuffle, lines of unlisted items by ticket and item.

    ``_clash`` is set if a group has two different counts for one item. Groups for unlisted items exist only to
    detect such conflicts, and have a null location and timestamp.
    """
    is_listed = f"item_name IN ({', '.join(map(text, items))})"
    grouping_expr = (
        f"explode(if({is_listed}, array(true), array(true, false))) AS by_header"
    )
    keyed = (
        prepare_ticket_lines(lines)
        .selectExpr("*", grouping_expr)
        .selectExpr(
            "ticket_id",
            "if(by_header, location, item_name) AS name",
            "if(by_header, order_timestamp, NULL) AS time",
            "if(by_header, NULL, item_count) AS _unlisted",
            *(
                f"if(item_name = {text(item)}, item_count, NULL) AS {count_col}"
                for item, count_col in zip(items, count_cols)
            ),
        )
    )
    deduplicated = deduplicate_skewed_keys(
        keyed, ["ticket_id", "name", "time"], num_partitions
    )
    salted = repartition_by_key(
        deduplicated.withColumn(
            "_salt", F.expr(f"pmod(hash(name, time), {_NUM_SALT_BUCKETS})")
        ),
        _SALTED_TICKET_KEY,
        num_partitions,
    )
    # This DataFrame is consumed twice, and Spark avoids a second scan only if both subplans stay identical.
    # ``_clash``, which both consumers need, references every aggregate to prevent column pruning, and the header
    # columns depend on an aggregate to block predicate pushdown.
    return salted.groupBy(*_SALTED_TICKET_KEY, "name", "time").agg(
        F.expr(f"{_any_varies([*count_cols, '_unlisted'])} AS _clash"),
        F.expr("if(min(_unlisted) IS NULL, name, NULL) AS location"),
        F.expr("if(min(_unlisted) IS NULL, time, NULL) AS order_timestamp"),
        *(F.expr(f"min({count_col}) AS {count_col}") for count_col in count_cols),
    )


def _any_varies(columns: Sequence[str]) -> str:
    return " OR ".join(f"NOT min({column}) <=> max({column})" for column in columns)


def get_ticket_headers(lines: DataFrame) -> DataFrame:
    """Return the distinct (ticket, location, time) headers of the complete lines."""
    return reduce_by_key(
        lines,
        TICKET_KEY,
        lambda df: prepare_ticket_lines(df).select(*TICKET_KEY).distinct(),
    )


def aggregate_ticket_items(lines: DataFrame) -> DataFrame:
    """Return the number of lines, minimum item count and ``conflicting`` flag per ticket and item name."""
    aggregates = (
        F.count("*").alias("n_lines"),
        F.min("item_count").alias("item_count"),
        (F.min("item_count") != F.max("item_count")).alias("conflicting"),
    )
    return reduce_by_key(
        lines,
        ["ticket_id"],
        lambda df: prepare_ticket_lines(df).groupBy(*LINE_KEY).agg(*aggregates),
    )


def find_conflicts(lines: DataFrame) -> DataFrame:
    """Summarise tickets that can't be pivoted to a single row because of repeated items or multiple headers."""
    stack_expr = "stack(2, item_name, NULL, item_count, location, order_timestamp, NULL) AS (name, time, item_count)"
    return reduce_by_key(
        prepare_ticket_lines(lines).selectExpr("ticket_id", stack_expr),
        ["ticket_id"],
        _summarise_conflicts,
    )


def _summarise_conflicts(records: DataFrame) -> DataFrame:
    """Summarise conflicts from two records per line: an item record (null time) and a header record (null count)."""
    partial_aggs = records.groupBy("ticket_id", "name", "time").agg(
        F.expr("count(*) AS lines"),
        F.expr("min(item_count) != max(item_count) AS conflicting"),
    )
    count_exprs = {
        "n_lines": "sum(if(time IS NULL, lines, 0))",
        "n_items": "count_if(time IS NULL)",
        "repeated_items": "count_if(time IS NULL AND lines > 1)",
        "conflicting_items": "count_if(conflicting)",
        "n_headers": "count(time)",
    }
    by_location = partial_aggs.groupBy(
        "ticket_id", F.expr("if(time IS NULL, NULL, name) AS location")
    ).agg(
        *(F.expr(expr).alias(name) for name, expr in count_exprs.items()),
        F.min("time").alias("first_order"),
        F.max("time").alias("last_order"),
    )
    by_ticket = by_location.groupBy("ticket_id").agg(
        *(F.sum(name).alias(name) for name in count_exprs),
        F.count("location").alias("n_locations"),
        F.min("first_order").alias("first_order"),
        F.max("last_order").alias("last_order"),
    )
    return by_ticket.filter("repeated_items > 0 OR n_headers > 1")


def get_consistent_items(lines: DataFrame) -> DataFrame:
    """Return one (ticket_id, item_name, item_count) row per item, excluding tickets with conflicting counts."""
    items = truncate_lineage(aggregate_ticket_items(lines).drop("n_lines"))
    conflicting_ids = truncate_lineage(
        items.filter("conflicting").select("ticket_id").distinct()
    )
    return lookup_join(
        items.drop("conflicting"), conflicting_ids, ["ticket_id"], "anti"
    )


def pivot_counts(
    lines: DataFrame, items: Sequence[str] = MENU_ITEMS, on_repeat: str = "error"
) -> DataFrame:
    """Pivot to one row per ticket and one count column per item in a single shuffle, filling missing items with 0.

    A listed item repeated within a ticket raises an error, or is summed if ``on_repeat`` is 'sum'.
    """
    if on_repeat not in ("error", "sum"):
        raise ValueError(f"on_repeat must be 'error' or 'sum', not {on_repeat!r}")

    def build_count_expr(item: str) -> Column:
        is_item = F.col("item_name") == item
        total = F.coalesce(F.sum(F.when(is_item, F.col("item_count"))), F.lit(0))
        duplicate_error = F.raise_error(
            F.concat(F.lit(f"{item} is repeated on ticket "), "ticket_id")
        )
        return (
            total
            if on_repeat == "sum"
            else F.when(F.count_if(is_item) > 1, duplicate_error).otherwise(total)
        )

    count_exprs = [build_count_expr(item).alias(item) for item in items]
    return reduce_by_key(
        lines, ["ticket_id"], lambda df: df.groupBy("ticket_id").agg(*count_exprs)
    )


def build_item_vectors(items: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Pivot items to one sparse count vector per ticket, since free-text names make the vocabulary unbounded."""
    entry = F.when(F.col("item_count") != 0, F.struct("position", "item_count"))
    indexed = repartition_by_key(
        with_vocabulary_index(items, vocabulary, "item_name"),
        ["ticket_id"],
        estimate_num_partitions(items),
    )
    return (
        indexed.groupBy("ticket_id")
        .agg(F.sort_array(F.collect_list(entry)).alias("entries"))
        .select(
            "ticket_id",
            F.lit(vocabulary.count()).alias("width"),
            F.col("entries.position").alias("positions"),
            F.col("entries.item_count").alias("counts"),
        )
    )
