"""Date and time expressions for ``timestamp_ntz`` columns, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def day_of(timestamp_col: str) -> Column:
    """Return the calendar date."""
    return F.col(timestamp_col).cast("date")


def week_of(timestamp_col: str) -> Column:
    """Return the Monday on or before the date."""
    return F.trunc(day_of(timestamp_col), "week")


def month_of(timestamp_col: str) -> Column:
    """Return the first day of the month."""
    return F.trunc(day_of(timestamp_col), "month")


def hour_start_of(timestamp_col: str) -> Column:
    """Truncate to the hour. Avoids ``date_trunc``, which is affected by DST gaps in the session time zone."""
    return day_of(timestamp_col).cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(timestamp_col)
    )


def time_of_day(timestamp_col: str) -> Column:
    """Return fractional hours since midnight, at minute precision."""
    return F.hour(timestamp_col) + F.minute(timestamp_col) / 60
