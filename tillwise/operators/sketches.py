"""Approximate distinct counts at several grouping levels in one scan, using HyperLogLog sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.columns import TICKET_KEY
from tillwise.functions.calendar import month_of

# 2**15 registers give a standard error of 0.6%.
_LOG_REGISTERS = 15


def estimate_tickets(lines_df: DataFrame) -> DataFrame:
    """Count lines and estimate distinct tickets per location and month, per location, per month and overall.

    Only the finest grain scans the input. Coarser levels merge its sketches, so tickets are not double-counted.
    """
    sketches_df = (
        lines_df.filter(" AND ".join(f"{name} IS NOT NULL" for name in TICKET_KEY))
        .groupBy("location", month_of("order_timestamp").alias("month_start"))
        .agg(
            F.count("*").alias("n_lines"),
            F.hll_sketch_agg("ticket_id", _LOG_REGISTERS).alias("sketch"),
        )
    )
    level = F.lit(["location_month", "location", "month", "all"])[
        F.grouping_id().cast("int")
    ]
    cube_df = sketches_df.cube("location", "month_start").agg(
        level.alias("level"),
        F.sum("n_lines").alias("n_lines"),
        F.hll_union_agg("sketch").alias("sketch"),
    )
    # Self-union for determinism: an unmerged sketch's estimate depends on input order, while a merged
    # sketch's estimate depends only on its registers.
    estimate = F.hll_sketch_estimate(F.hll_union("sketch", "sketch"))
    return cube_df.select(
        "level", "location", "month_start", "n_lines", estimate.alias("n_tickets")
    )
