"""Claim pre-aggregation, which lets multiple reports share one scan of the cleaned table.

A pre-aggregated row represents ``pooled_claims`` claims with the same grouping keys and holds their
summed amounts. The measures here use that count as a weight, so a report gives the same result on
the cleaned table and on any pre-aggregate that retains the report's grouping columns.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, percentile, when, zeroifnull

from claimloom.functions.claims import has_status
from claimloom.functions.exact import percent, ratio
from claimloom.policy import APPROVED, UNDERPAID_GAP_PCT

_WEIGHT_COLUMN = "pooled_claims"

# Every pre-aggregate groups by these columns. Their combined cardinality is low.
_OUTCOME_COLUMNS = ("status", "processing_days", "sla_breach", "icd10_flag")
_MONEY_COLUMNS = ("claim_amount", "approved_amount", "payment_gap", "underpaid_pct")


def underpaid_pct(threshold_pct: int = UNDERPAID_GAP_PCT) -> Column:
    """Return the payment gap percentage for underpaid claims, and null otherwise.

    The percentage is already rounded, so a 20.004% gap does not exceed a threshold of 20.
    """
    gap_pct = col("payment_gap_pct")
    return when(has_status(APPROVED) & (gap_pct > threshold_pct), gap_pct)


def ensure_weighted(claims: DataFrame) -> DataFrame:
    """Add a weight of 1 to each row unless the weight column already exists."""
    if _WEIGHT_COLUMN in claims.columns:
        return claims
    return claims.withColumn(_WEIGHT_COLUMN, lit(1).cast("long"))


def preaggregate_claims(clean_claims: DataFrame, *keys: str) -> DataFrame:
    """Aggregate cleaned claims by the keys, the outcome columns and a null flag for each amount."""
    null_flags = (isnull(name).alias(f"lacks_{name}") for name in _MONEY_COLUMNS)
    return (
        clean_claims.withColumn("underpaid_pct", underpaid_pct())
        .groupBy(*keys, *_OUTCOME_COLUMNS, *null_flags)
        .agg(
            count("*").alias(_WEIGHT_COLUMN),
            *(F.sum(name).alias(name) for name in _MONEY_COLUMNS),
        )
    )


def count_if(condition: Column) -> Column:
    """Count the claims matching a condition."""
    return zeroifnull(F.sum(when(condition, col(_WEIGHT_COLUMN))))


def claim_count() -> Column:
    """Count the claims in the group."""
    return zeroifnull(F.sum(_WEIGHT_COLUMN))


def status_count(status: str) -> Column:
    """Count the claims with exactly this status."""
    return count_if(has_status(status))


def status_rate(status: str) -> Column:
    """Return the percentage of claims with this status.

    The denominator counts all claims, including those with a null status.
    """
    return percent(status_count(status), claim_count())


def flag_count(flag_col: str) -> Column:
    """Count the claims whose 0/1 flag is set."""
    return count_if(col(flag_col) == 1)


def flag_rate(flag_col: str, scale: int = 2) -> Column:
    """Return the percentage of all claims whose 0/1 flag is set."""
    return percent(flag_count(flag_col), claim_count(), scale)


def mean(column: Column | str, scale: int = 2) -> Column:
    """Return the exactly rounded per-claim mean of an amount or integer column.

    The result is null if there are no non-null values.
    """
    is_summed = isinstance(column, str) and column in _MONEY_COLUMNS
    column = col(column) if isinstance(column, str) else column
    total = F.sum(column if is_summed else column * col(_WEIGHT_COLUMN))
    return ratio(total.cast("decimal(28, 2)"), count_if(column.isNotNull()), scale)


def _day_percentiles(days_col: str) -> Column:
    return percentile(days_col, [0.5, 0.9], col(_WEIGHT_COLUMN))


def median_days(days_col: str) -> Column:
    """Return the exact interpolated median of integer days."""
    return _day_percentiles(days_col)[0]


def p90_days(days_col: str) -> Column:
    """Return the exact interpolated 90th percentile of integer days, always a multiple of 0.1."""
    return F.round(_day_percentiles(days_col)[1], 1)
