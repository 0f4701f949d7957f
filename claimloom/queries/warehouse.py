"""Query entry points for the warehouse reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from claimloom.operators import history, sketches
from claimloom.queries.snapshot import AS_OF, FIRST_DAY
from claimloom.reports.warehouse import (
    backlog,
    denials,
    overview,
    rankings,
    revenue,
    tickets,
    turnaround,
)
from claimloom.session import new_scratch_path
from claimloom.sources.inputs import read_input, read_inputs
from claimloom.sources.tables import Table

_DIMENSIONS = ("providers", "payers", "diagnosis_codes")


def status_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return claim counts and amounts by status."""
    return overview.status_distribution(read_input(spark, data_dir, "claims"))


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly volume, billing and approval rate, with month-over-month changes."""
    return overview.monthly_trend(read_input(spark, data_dir, "claims"))


def approval_rate_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unrounded monthly approval rate and its month-over-month change."""
    return overview.approval_rate_change(read_input(spark, data_dir, "claims"))


def executive_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the executive KPIs as a single-row temp view and return it."""
    kpis = overview.executive_kpis(read_input(spark, data_dir, "claims"))
    kpis.createOrReplaceTempView(overview.EXECUTIVE_VIEW)
    return spark.table(overview.EXECUTIVE_VIEW)


def patient_cohort_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return claim outcomes by patient insurance type, gender and age group."""
    return overview.patient_cohort_outcomes(
        **read_inputs(spark, data_dir, "claims", "patients")
    )


def tat_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return turnaround time percentiles by claim type and status."""
    return turnaround.tat_percentiles(read_input(spark, data_dir, "claims"))


def sla_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SLA breaches and the average days over SLA by claim type."""
    return turnaround.sla_breaches(read_input(spark, data_dir, "claims"))


def decision_curve(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return each payer's Kaplan-Meier time-to-decision curve, censoring undecided claims."""
    return turnaround.decision_curve(read_input(spark, data_dir, "claims"), as_of)


def bottleneck_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return turnaround time by payer, claim type and provider, each adjusted for the other two."""
    return turnaround.bottleneck_attribution(read_input(spark, data_dir, "claims"))


def provider_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank providers by turnaround time and by denial rate."""
    return rankings.provider_ranking(
        **read_inputs(spark, data_dir, "claims", "providers")
    )


def provider_tat_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the turnaround time rank and quartile for each provider name."""
    return rankings.provider_tat_quartiles(
        **read_inputs(spark, data_dir, "claims", "providers")
    )


def payer_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score payers on turnaround time and approval rate."""
    return rankings.payer_scorecard(**read_inputs(spark, data_dir, "claims", "payers"))


def denial_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return denied amounts by denial reason."""
    return denials.denial_impact(read_input(spark, data_dir, "claims"))


def resubmission_success(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return resubmission outcomes by original denial reason."""
    return denials.resubmission_success(read_input(spark, data_dir, "claims"))


def resubmission_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each initial denial's resubmission chain and final recovered amount."""
    return denials.resubmission_chains(read_input(spark, data_dir, "claims"))


def error_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ticket resolution rates and times by error type and severity."""
    return tickets.error_resolution(read_input(spark, data_dir, "claim_errors"))


def error_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare claim outcomes for each error type against claims with no error tickets."""
    return tickets.error_impact(
        **read_inputs(spark, data_dir, "claims", "claim_errors")
    )


def repeated_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count errors that recur on the same claim, by provider and error type."""
    return tickets.repeated_errors(
        **read_inputs(spark, data_dir, "claims", "claim_errors")
    )


def pending_bottlenecks(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return stuck pending claims in order of follow-up priority."""
    tables = read_inputs(spark, data_dir, "claims", *_DIMENSIONS, "claim_errors")
    return backlog.pending_bottlenecks(**tables, as_of=as_of)


def pending_backlog_daily(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return each payer's daily backlog of undecided claims over the snapshot period."""
    return backlog.pending_backlog_daily(
        read_input(spark, data_dir, "claims"), FIRST_DAY, as_of
    )


def underpayment_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue lost to underpayments by claim type, diagnosis category and payer."""
    return revenue.underpayment_leakage(
        **read_inputs(spark, data_dir, "claims", *_DIMENSIONS)
    )


def double_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bills that were paid more than once."""
    return revenue.double_payments(read_input(spark, data_dir, "claims"))


def revenue_at_risk_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up claim amounts by payer type, payer and month, with subtotals."""
    return revenue.revenue_at_risk_rollup(
        **read_inputs(spark, data_dir, "claims", "payers")
    )


def claim_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each claim's status history as SCD Type 2 validity intervals."""
    return history.claim_status_history(read_input(spark, data_dir, "claim_changes"))


def approx_payer_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate percentiles of turnaround time, billed amount and payment gap by payer."""
    return sketches.payer_percentiles(read_input(spark, data_dir, "claims"))


def approx_unique_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store patient and provider distinct-count sketches per payer and month, then roll them up."""
    table = Table(spark, new_scratch_path(spark, "reach-sketches"))
    sketches_df = table.replace(
        sketches.build_distinct_count_sketches(read_input(spark, data_dir, "claims"))
    )
    return sketches.estimate_distinct_counts(sketches_df)
