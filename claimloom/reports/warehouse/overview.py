"""Claim volumes, approval rates and amounts: overall, by status, by month and by patient cohort."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    day,
    desc,
    floor,
    lag,
    month,
    when,
    year,
)

from claimloom.functions import claims as claim
from claimloom.functions.exact import percent
from claimloom.functions.measures import (
    distinct_count,
    mean,
    alias_columns,
    row_count,
    status_count,
    status_rate,
    total,
)
from claimloom.operators.joins import lookup
from claimloom.policy import APPROVED, DENIED, PENDING

EXECUTIVE_VIEW = "vw_executive_kpis"


def status_distribution(claims: DataFrame) -> DataFrame:
    """Return claim counts, percentages and amounts by status, most frequent first."""
    return (
        claims.groupBy("status")
        .agg(
            *alias_columns(
                total_claims=row_count(),
                pct_of_total=percent(row_count(), claims.agg(row_count()).scalar()),
                avg_claim_amount=mean("claim_amount"),
                total_billed=total("claim_amount"),
                total_approved=total("approved_amount"),
            )
        )
        .orderBy(desc("total_claims"), "status")
    )


def _previous_month_value(column: str) -> Column:
    """Return the column's value for the previous month that has claims.

    The unpartitioned window is safe because there is only one row per month.
    """
    return lag(column).over(Window.orderBy("month"))


def monthly_trend(claims: DataFrame) -> DataFrame:
    """Return volume, billing and approval rate by service month, with month-over-month changes."""
    monthly_totals = claims.groupBy(claim.service_month().alias("month")).agg(
        *alias_columns(
            total_claims=row_count(),
            approved_claims=status_count(APPROVED),
            denied_claims=status_count(DENIED),
            pending_claims=status_count(PENDING),
            total_billed=total("claim_amount"),
            avg_claim_amount=mean("claim_amount"),
            approval_rate_pct=status_rate(APPROVED),
        )
    )
    # Subtract the rates over a common denominator so that the difference is rounded only once.
    volume, approved = (
        col(c).cast("decimal(15,0)") for c in ("total_claims", "approved_claims")
    )
    prev_volume = _previous_month_value("total_claims")
    prev_approved = _previous_month_value("approved_claims")
    rate_change = percent(
        approved * prev_volume - prev_approved * volume, volume * prev_volume
    )
    return monthly_totals.select(
        "*",
        (col("total_claims") - prev_volume).alias("mom_volume_change"),
        rate_change.alias("mom_approval_rate_change"),
    ).orderBy("month")


def approval_rate_change(claims: DataFrame) -> DataFrame:
    """Return the unrounded approval rate per service month and its month-over-month change."""
    return (
        claims.groupBy(claim.service_month().alias("month"))
        .agg((status_count(APPROVED) * 100 / row_count()).alias("approval_rate"))
        .withColumn(
            "mom_change", col("approval_rate") - _previous_month_value("approval_rate")
        )
    )


def executive_kpis(claims: DataFrame) -> DataFrame:
    """Return a single row of KPIs: volume, rates, turnaround, amounts and distinct counts."""
    return claims.agg(
        *alias_columns(
            total_claims=row_count(),
            approved=status_count(APPROVED),
            denied=status_count(DENIED),
            pending=status_count(PENDING),
            approval_rate_pct=status_rate(APPROVED),
            denial_rate_pct=status_rate(DENIED),
            avg_tat_days=mean(claim.processing_days(), 1),
            total_billed=F.sum("claim_amount"),
            total_approved=F.sum("approved_amount"),
            collection_ratio_pct=percent(
                F.sum("approved_amount"), F.sum("claim_amount")
            ),
            avg_claim_value=mean("claim_amount"),
        )
    ).withColumns(
        {
            "active_providers": distinct_count(claims, "provider_id"),
            "active_payers": distinct_count(claims, "payer_id"),
            "unique_patients": distinct_count(claims, "patient_id"),
        }
    )


def _age_decade() -> Column:
    """Return the patient's age at service, floored to a decade; null if service predates birth."""
    service_yyyymmdd, birth_yyyymmdd = (
        year(name) * 10_000 + month(name) * 100 + day(name)
        for name in ("service_date", "date_of_birth")
    )
    return when(
        service_yyyymmdd >= birth_yyyymmdd,
        floor((service_yyyymmdd - birth_yyyymmdd) / 100_000) * 10,
    ).cast("int")


def patient_cohort_outcomes(claims: DataFrame, patients: DataFrame) -> DataFrame:
    """Summarise cost, denials and turnaround by patient insurance type, gender and age decade."""
    return (
        lookup(claims, patients, ["patient_id"], spread_by="claim_id", how="inner")
        .groupBy("insurance_type", "gender", _age_decade().alias("age_decade"))
        .agg(
            *alias_columns(
                unique_patients=count_distinct("patient_id"),
                total_claims=row_count(),
                total_billed=total("claim_amount"),
                denial_rate_pct=status_rate(DENIED),
                avg_tat_days=mean(claim.processing_days()),
            )
        )
    )
