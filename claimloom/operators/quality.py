"""The eight data quality rules and claim-level error flags."""

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    concat,
    count_if,
    explode,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    size,
    struct,
    to_date,
    unhex,
    when,
)

from claimloom import policy
from claimloom.functions import claims as claim
from claimloom.functions.exact import percent
from claimloom.functions.measures import alias_columns, row_count
from claimloom.functions.parsing import iso_date
from claimloom.operators.cleaning import coerce_dates
from claimloom.operators.joins import equi_join
from claimloom.schemas import AMOUNT_COLUMNS, BILL_KEY, DATE_COLUMNS, PERCENT

PASS = "PASS"
FAIL = "FAIL"

DUPLICATE_RULE = "duplicate_rate_under_1pct"

# The columns of the clean table that the rules read.
RULE_INPUT_COLUMNS = (
    "claim_id",
    "status",
    "submission_date",
    *AMOUNT_COLUMNS,
    "dedup_hash",
)


class RowRule(NamedTuple):
    """A row-level validation rule. ``label`` prefixes its violation count in reports."""

    name: str
    label: str
    broken: Column


def row_rules(as_of: date) -> list[RowRule]:
    """Return all rules except the duplicate check. Null amounts and dates pass comparison rules."""
    missing_approved_amount = claim.has_status(policy.APPROVED) & isnull(
        "approved_amount"
    )
    return [
        RowRule("no_null_claim_ids", "Null count", isnull("claim_id")),
        RowRule("no_null_claim_amounts", "Null count", isnull("claim_amount")),
        RowRule("positive_claim_amounts", "Non-positive", col("claim_amount") <= 0),
        RowRule("valid_status_values", "Invalid", claim.has_invalid_status()),
        RowRule(
            "no_future_submission_dates", "Future dates", claim.submitted_after(as_of)
        ),
        RowRule("approved_le_claimed", "Over-approved", claim.is_over_approved()),
        RowRule(
            "approved_claims_have_amount",
            "Missing approved_amount",
            missing_approved_amount,
        ),
    ]


def check_status(passed: Column) -> Column:
    """Map a boolean column to ``PASS`` or ``FAIL``."""
    return when(passed, PASS).otherwise(FAIL)


def _rule_result(rule_name: str, label: str, passed: Column, metric: Column) -> Column:
    return struct(
        *alias_columns(
            rule=lit(rule_name),
            status=check_status(passed),
            violations=col(rule_name),
            detail=concat(lit(f"{label}: "), metric.cast("string")),
        )
    )


def _rule_counts(as_of: date) -> list[Column]:
    violation_counts = (
        count_if(rule.broken).alias(rule.name) for rule in row_rules(as_of)
    )
    return [row_count().alias("total_rows"), *violation_counts]


def _count_clean_violations(clean: DataFrame, as_of: date) -> DataFrame:
    """Count rule violations and distinct bills.

    Violation counts shuffle no input rows. A second scan for bills shuffles only 16-byte hashes.
    """
    bill_count = clean.select(unhex("dedup_hash")).distinct().agg(row_count())
    return clean.agg(*_rule_counts(as_of)).withColumn("bills", bill_count.scalar())


def _evaluate_rules(
    counts: DataFrame, as_of: date, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Build the eight rule ``results`` from the violation counts and distinct ``bills`` count."""
    rules = row_rules(as_of)
    counts = counts.withColumn(DUPLICATE_RULE, col("total_rows") - col("bills"))
    results = [
        _rule_result(name, label, col(name) == 0, col(name)) for name, label, _ in rules
    ]
    duplicate_count = col(DUPLICATE_RULE)
    total_rows = greatest("total_rows", lit(1))
    rate = concat(
        percent(duplicate_count, total_rows).cast(PERCENT).cast("string"), lit("%")
    )
    results.append(
        _rule_result(
            DUPLICATE_RULE, "Dup rate", duplicate_count * 100 < total_rows, rate
        )
    )
    return counts.select(*group_cols, "total_rows", array(*results).alias("results"))


def _overall_status() -> Column:
    return check_status(~array_contains("results.status", FAIL)).alias("overall_status")


def validate_clean_claims(clean: DataFrame, as_of: date) -> DataFrame:
    """Validate the clean table and return one row per rule, with the overall status."""
    results_df = _evaluate_rules(_count_clean_violations(clean, as_of), as_of)
    return results_df.select(inline("results"), _overall_status())


def validation_report(clean: DataFrame, as_of: date) -> DataFrame:
    """Return a single-row summary of the ``passed`` and ``failed`` rules and their counts."""
    passed = F.filter("results", lambda result: result.status == PASS)
    failed = F.filter("results", lambda result: result.status == FAIL)
    return _evaluate_rules(_count_clean_violations(clean, as_of), as_of).select(
        *alias_columns(
            passed=passed,
            failed=failed,
            total_rules=size("results"),
            pass_count=size(passed),
            fail_count=size(failed),
        ),
        _overall_status(),
    )


def validate_sources(raw: DataFrame, as_of: date) -> DataFrame:
    """Evaluate each rule on the raw records per source to identify which sources send bad data."""
    records = coerce_dates(raw)
    group_cols = ["source_name"]
    bill_counts = (
        records.select(*group_cols, *BILL_KEY)
        .distinct()
        .groupBy(*group_cols)
        .agg(row_count().alias("bills"))
    )
    counts = records.groupBy(*group_cols).agg(*_rule_counts(as_of))
    return (
        _evaluate_rules(
            equi_join(counts, bill_counts, group_cols, "inner", nulls_match=True),
            as_of,
            group_cols,
        )
        .select("*", inline("results"))
        .select("source_name", "rule", "total_rows", "violations", "status")
    )


def rule_violations(clean: DataFrame, as_of: date) -> DataFrame:
    """Return one row per clean claim and violated row-level rule, for remediation."""
    violated_rules = array(*(when(rule.broken, rule.name) for rule in row_rules(as_of)))
    return clean.select(
        "ingest_seq",
        explode(violated_rules).alias("rule"),
        "claim_id",
        "status",
        "claim_amount",
        "approved_amount",
    ).filter(isnotnull("rule"))


def is_flagged() -> Column:
    """Check whether a clean claim is flagged for an invalid ICD-10 code or an SLA breach."""
    return (col("icd10_flag") == 1) | (col("sla_breach") == 1)


def error_flags(clean: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return the error type and severity of each flagged claim.

    An invalid code takes precedence over an SLA breach. High-value risk tiers are marked critical.
    """
    has_invalid_code = col("icd10_flag") == 1
    is_critical = col("claim_risk_tier").isin(*policy.CRITICAL_TIERS)
    return clean.filter(is_flagged()).select(
        "ingest_seq",
        "claim_id",
        when(has_invalid_code, "Invalid ICD-10 Code")
        .otherwise("SLA Breach")
        .alias("error_type"),
        when(is_critical, "Critical").otherwise("Major").alias("error_severity"),
        *passthrough_cols,
    )


def daily_defects(raw: DataFrame) -> DataFrame:
    """Count defects in raw records by source and sent date. Accepts batch or streaming input."""
    invalid_date_flags = [
        isnotnull(name) & iso_date(col(name)).isNull() for name in DATE_COLUMNS
    ]
    return raw.groupBy("source_name", to_date("sent_at").alias("sent_date")).agg(
        *alias_columns(
            total_rows=row_count(),
            null_ids=count_if(claim.has_missing_ids()),
            null_amounts=count_if(isnull("claim_amount")),
            invalid_codes=count_if(claim.has_invalid_code()),
            invalid_statuses=count_if(claim.has_invalid_status()),
            unreadable_dates=count_if(greatest(*invalid_date_flags)),
            over_approved=count_if(claim.is_over_approved()),
        )
    )
