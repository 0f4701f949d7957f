"""Aggregate expressions shared across reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    percentile,
    when,
)

from claimloom.functions.claims import has_status
from claimloom.functions.exact import percent, ratio
from claimloom.schemas import MONEY_TOTAL


def alias_columns(**columns: Column) -> list[Column]:
    """Alias each expression with its keyword name, for use in ``select`` and ``agg``."""
    return [column.alias(name) for name, column in columns.items()]


def row_count() -> Column:
    """Count the rows in the group."""
    return count(lit(1))


def status_count(status: str) -> Column:
    """Count the rows whose status exactly matches ``status``."""
    return count_if(has_status(status))


def status_rate(status: str) -> Column:
    """Return the percentage of rows with this status, out of all rows including null statuses."""
    return percent(status_count(status), row_count())


def total(amount: Column | str) -> Column:
    """Sum a monetary column, returning 0 if there are no non-null values."""
    return coalesce(F.sum(amount), lit(0)).cast(MONEY_TOTAL)


def billed_with_status(status: str) -> Column:
    """Sum the billed amount of claims with this status, returning 0 if there are none."""
    return total(when(has_status(status), col("claim_amount")))


def mean(value: Column | str, places: int = 2) -> Column:
    """Return the exactly rounded mean of integers or decimals, or null if there are no values."""
    return ratio(F.sum(value), count(value), places)


def distinct_count(df: DataFrame, column: str) -> Column:
    """Return the exact count of distinct non-null values in a column, as a scalar subquery.

    Combined with other aggregates, a distinct count would shuffle all their partial results once
    per distinct value. As a separate subquery, it shuffles only the values.
    """
    return df.agg(count_distinct(column)).scalar()


def _day_percentiles(days: Column | str) -> Column:
    """Return exact p50 and p90. Memory use is one counter per distinct day value, not per row."""
    return percentile(days, [0.5, 0.9])


def median_days(days: Column | str) -> Column:
    """Return the exact interpolated median of integer day counts."""
    return _day_percentiles(days)[0]


def p90_days(days: Column | str) -> Column:
    """Return the exact interpolated 90th percentile of integer day counts.

    Shares its aggregation buffer with the median. The exact result is a multiple of 0.1, so
    rounding only removes floating-point noise.
    """
    return F.round(_day_percentiles(days)[1], 1)
