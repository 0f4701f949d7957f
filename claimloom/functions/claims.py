"""Predicates and derived columns for claims. Dates must be parsed unless noted otherwise."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    datediff,
    isnull,
    lit,
    md5,
    substring_index,
    trunc,
    try_divide,
    when,
)

from claimloom import policy
from claimloom.functions.parsing import iso_date, matches
from claimloom.schemas import BILL_KEY, PERCENT


def null_as_false(condition: Column) -> Column:
    """Return the condition with null treated as false."""
    return coalesce(condition, lit(False))


def bucketize(value: Column, bounds: Mapping[str, int]) -> Column:
    """Return the last label whose lower bound the value exceeds, or null if there is none."""
    return coalesce(
        *(when(value > bound, label) for label, bound in reversed(bounds.items()))
    )


def clip(value: Column, lower: float, upper: float) -> Column:
    """Clamp the value to ``[lower, upper]``, preserving nulls."""
    return when(value < lower, lower).when(value > upper, upper).otherwise(value)


def has_status(status: str) -> Column:
    """Return whether the claim's status exactly matches ``status``."""
    return col("status") == status


def has_missing_ids() -> Column:
    """Return whether the claim ID or patient ID is null."""
    return isnull("claim_id") | isnull("patient_id")


def has_invalid_status() -> Column:
    """Return whether the status is null or unrecognised."""
    return ~null_as_false(col("status").isin(*policy.VALID_STATUSES))


def has_invalid_code() -> Column:
    """Return whether the ICD-10 code is null or malformed, without checking a code list."""
    return ~null_as_false(matches(col("icd10_code"), policy.ICD10_PATTERN))


def is_over_approved() -> Column:
    """Return whether a claim was approved for more than the billed amount."""
    return has_status(policy.APPROVED) & (col("approved_amount") > col("claim_amount"))


def is_underpaid(gap_pct: int = policy.UNDERPAID_GAP_PCT) -> Column:
    """Return whether an approved claim's unrounded payment gap exceeds ``gap_pct`` percent."""
    exceeds_gap = col("approved_amount") * 100 < col("claim_amount") * (100 - gap_pct)
    return has_status(policy.APPROVED) & exceeds_gap


def _is_valid_date(col_name: str) -> Column:
    return iso_date(col(col_name).cast("string")).isNotNull()


def submitted_after(as_of: date | Column) -> Column:
    """Return whether the submission date is after ``as_of``; false if it is null or invalid.

    This and :func:`submitted_before_service` also accept unparsed dates. ISO date strings sort
    chronologically, so only the few rows flagged by the string comparison need to be parsed.
    """
    sorts_after = col("submission_date") > lit(as_of).cast("string")
    return null_as_false(sorts_after & _is_valid_date("submission_date"))


def submitted_before_service() -> Column:
    """Return whether submission precedes service; false if either date is null or invalid."""
    sorts_before = col("submission_date") < col("service_date")
    return null_as_false(
        sorts_before
        & _is_valid_date("submission_date")
        & _is_valid_date("service_date")
    )


def processing_days() -> Column:
    """Return the days from submission to decision. Null if undecided; can be negative."""
    return datediff("decision_date", "submission_date")


def submission_lag_days() -> Column:
    """Return the days from service to submission."""
    return datediff("submission_date", "service_date")


def age_days(as_of: date) -> Column:
    """Return the days from submission to ``as_of``."""
    return datediff(lit(as_of), "submission_date")


def sla_threshold(sla_days: Mapping[str, int] = policy.SLA_DAYS) -> Column:
    """Return the SLA in days for the claim type, using the default for unknown or null types."""
    claim_type = col("claim_type")
    thresholds = (when(claim_type == name, days) for name, days in sla_days.items())
    return coalesce(*thresholds, lit(policy.DEFAULT_SLA_DAYS))


def sla_breach(threshold: Column) -> Column:
    """Return 1 if processing time exceeds the threshold, else 0 (including undecided claims)."""
    return null_as_false(processing_days() > threshold).cast("int")


def payment_gap() -> Column:
    """Return the billed amount minus the approved amount."""
    return col("claim_amount") - col("approved_amount")


def payment_gap_pct() -> Column:
    """Return the payment gap as a percentage of the bill, to two decimals; null for a zero bill."""
    return try_divide(payment_gap() * 100, "claim_amount").cast(PERCENT)


def claim_risk_tier() -> Column:
    """Return the risk tier for the billed amount, or null if the amount is not positive."""
    return bucketize(col("claim_amount"), policy.RISK_TIERS)


def service_month() -> Column:
    """Return the first day of the service month."""
    return trunc("service_date", "month")


def year_month() -> Column:
    """Return the service month as ``YYYY-MM``."""
    return substring_index(col("service_date").cast("string"), "-", 2)


def pending_age_bucket(as_of: date) -> Column:
    """Return the claim's age bucket regardless of status; null if submitted after ``as_of``."""
    return bucketize(age_days(as_of), policy.AGE_BUCKETS)


def dedup_hash() -> Column:
    """Hash the bill key for deduplication. Nulls use a sentinel, as ``concat_ws`` skips them."""
    key_parts = (coalesce(col(name).cast("string"), lit("<null>")) for name in BILL_KEY)
    return md5(concat_ws("|", *key_parts))


def seconds_between(start_col: str, end_col: str) -> Column:
    """Return the exact seconds between two naive timestamps, regardless of session time zone."""
    return (col(end_col) - col(start_col)).cast("decimal(18,6)")
