"""Column expressions shared across reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    count,
    date_from_unix_date,
    floor,
    lit,
    nullifzero,
    trunc,
    unix_seconds,
)

_SECONDS_PER_DAY = 86_400


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return trunc(utc_day(timestamp), "month")


def sum_or_zero(values: Column | str) -> Column:
    """Sum an integer column, returning 0 if there are no non-null values."""
    return coalesce(F.sum(values), lit(0))


def rounded_mean(counts: Column | str) -> Column:
    """Return the mean count, rounded half up to two decimals using exact integer arithmetic."""
    n = nullifzero(count(counts))
    return call_function("div", 200 * F.sum(counts) + n, 2 * n) / 100
