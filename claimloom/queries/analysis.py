"""Reports on the clean table. Each cleans the feed first, reading only the columns it needs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from claimloom.queries.cleaning import clean_claims
from claimloom.queries.snapshot import AS_OF
from claimloom.reports.analysis import (
    dashboard,
    denials,
    kpis,
    leakage,
    performance,
    turnaround,
)
from claimloom.session import cached, checkpoint


def headline_kpis(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Return the headline KPIs as a single row."""
    with cached(
        clean_claims(spark, data_dir, as_of).select(*kpis.KPI_INPUTS)
    ) as clean_df:
        return checkpoint(kpis.headline_kpis(clean_df))


def bi_measures(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Return the approval rate, collection ratio and SLA compliance as fractions."""
    return kpis.bi_measures(clean_claims(spark, data_dir, as_of))


def provider_performance(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return turnaround, denial and SLA metrics by provider."""
    return performance.provider_performance(clean_claims(spark, data_dir, as_of))


def payer_performance(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return turnaround, approval and payment metrics by payer."""
    return performance.payer_performance(clean_claims(spark, data_dir, as_of))


def diagnosis_performance(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return turnaround, denial and SLA metrics by diagnosis category."""
    return performance.diagnosis_performance(clean_claims(spark, data_dir, as_of))


def claim_type_performance(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return turnaround, denial and SLA metrics by claim type."""
    return performance.claim_type_performance(clean_claims(spark, data_dir, as_of))


def denial_analysis(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return denial counts and amounts by reason."""
    return denials.denial_analysis(clean_claims(spark, data_dir, as_of))


def denial_pareto(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Return the denial reasons whose cumulative share is within the Pareto threshold."""
    return denials.denial_pareto(clean_claims(spark, data_dir, as_of))


def denial_trend(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Return denial counts and amounts by month."""
    return denials.denial_trend(clean_claims(spark, data_dir, as_of))


def filing_delay_outcomes(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return denial metrics by payer and filing delay bucket."""
    return denials.filing_delay_outcomes(clean_claims(spark, data_dir, as_of))


def errors_by_provider(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Count malformed diagnosis codes by provider."""
    return denials.errors_by_provider(clean_claims(spark, data_dir, as_of))


def tat_matrix(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Return turnaround statistics by claim type and status."""
    return turnaround.tat_matrix(clean_claims(spark, data_dir, as_of))


def monthly_tat(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Return monthly turnaround, its rolling average and the SLA breach rate."""
    return turnaround.monthly_tat(clean_claims(spark, data_dir, as_of))


def tat_distribution(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Count adjudicated claims by turnaround bucket."""
    return turnaround.tat_distribution(clean_claims(spark, data_dir, as_of))


def sla_compliance(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return SLA compliance by claim type."""
    return turnaround.sla_compliance(clean_claims(spark, data_dir, as_of))


def financial_leakage(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return underpayment totals by payer."""
    return leakage.financial_leakage(clean_claims(spark, data_dir, as_of))


def pending_risk(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Return pending claim amounts by risk tier."""
    return leakage.pending_risk(clean_claims(spark, data_dir, as_of))


def pending_aging(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Return pending claim amounts by payer, risk tier and age bucket."""
    return leakage.pending_aging(clean_claims(spark, data_dir, as_of), as_of)


def financial_summary(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the total billed, approved, denied, pending and underpaid amounts."""
    return leakage.financial_summary(clean_claims(spark, data_dir, as_of))


def status_share(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Dashboard panel: claims by status."""
    return dashboard.status_share(clean_claims(spark, data_dir, as_of))


def recent_monthly_volume(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Dashboard panel: claim volume and approvals for the most recent months."""
    return dashboard.recent_monthly_volume(clean_claims(spark, data_dir, as_of))


def median_tat_by_type(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Dashboard panel: median turnaround by claim type."""
    return dashboard.median_tat_by_type(clean_claims(spark, data_dir, as_of))


def top_denial_reasons(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Dashboard panel: the most frequent denial reasons."""
    return dashboard.top_denial_reasons(clean_claims(spark, data_dir, as_of))


def sla_breach_by_type(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Dashboard panel: SLA breach rate by claim type, rated green, yellow or red."""
    return dashboard.sla_breach_by_type(clean_claims(spark, data_dir, as_of))


def denied_value_by_payer(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Dashboard panel: denied amount by payer."""
    return dashboard.denied_value_by_payer(clean_claims(spark, data_dir, as_of))
