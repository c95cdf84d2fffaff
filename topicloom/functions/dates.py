"""Date expressions evaluated in UTC, regardless of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

_SECONDS_PER_DAY = 86_400


def _utc_date(timestamp: str) -> str:
    return f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / {_SECONDS_PER_DAY})))"


def utc_year(timestamp: str) -> Column:
    """Return the timestamp's year in UTC."""
    return expr(f"year({_utc_date(timestamp)})")


def utc_month_start(timestamp: str) -> Column:
    """Return the first day of the timestamp's month in UTC."""
    return expr(f"trunc({_utc_date(timestamp)}, 'month')")


def previous_period_value(value: str, period: str, partition_by: str) -> Column:
    """Return the value at ``period - 1``, or null if absent. Assumes one row per partition key and integer period."""
    window = f"OVER (PARTITION BY {partition_by} ORDER BY {period})"
    return expr(
        f"if(lag({period}) {window} = {period} - 1, lag({value}) {window}, NULL)"
    )
