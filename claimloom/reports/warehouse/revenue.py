"""Revenue reports: underpayments, duplicate payments and revenue at risk."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, when

from claimloom import policy
from claimloom.functions import claims as claim
from claimloom.functions.measures import (
    billed_with_status,
    mean,
    alias_columns,
    row_count,
    total,
)
from claimloom.operators.dimensions import (
    with_diagnosis_category,
    with_payer,
    with_provider,
)
from claimloom.operators.subtotals import compute_subtotals
from claimloom.schemas import BILL_KEY, MONEY_TOTAL


def underpayment_leakage(
    claims: DataFrame,
    providers: DataFrame,
    payers: DataFrame,
    diagnosis_codes: DataFrame,
    gap_pct: int = policy.UNDERPAID_GAP_PCT,
) -> DataFrame:
    """Summarise underpayments to known providers by claim type, diagnosis category and payer name."""
    underpaid = claims.filter(claim.is_underpaid(gap_pct))
    underpaid = with_payer(
        with_provider(underpaid, providers, "left_semi"), payers, "inner"
    )
    return (
        with_diagnosis_category(underpaid, diagnosis_codes)
        .groupBy("claim_type", "diagnosis_category", "payer_name")
        .agg(
            *alias_columns(
                underpaid_claims=row_count(),
                total_leakage=total(claim.payment_gap()),
                avg_underpayment_pct=mean(claim.payment_gap_pct()),
                max_single_gap=F.max(claim.payment_gap()),
            )
        )
        .orderBy(
            desc("total_leakage"), "claim_type", "diagnosis_category", "payer_name"
        )
    )


def double_payments(claims: DataFrame) -> DataFrame:
    """Find bills paid by the same payer under multiple claim ids, largest overpayment first.

    All payments for a bill except the highest count as recoverable overpayments.
    """
    group_keys = ["payer_id", *BILL_KEY]
    paid_claims = claims.filter(
        claim.has_status(policy.APPROVED) & (col("approved_amount") > 0)
    )
    return (
        paid_claims.dropna(subset=group_keys)
        .groupBy(*group_keys)
        .agg(
            *alias_columns(
                payments=row_count(),
                first_claim_id=F.min("claim_id"),
                last_claim_id=F.max("claim_id"),
                total_paid=total("approved_amount"),
                overpaid=(total("approved_amount") - F.max("approved_amount")).cast(
                    MONEY_TOTAL
                ),
            )
        )
        .filter(col("payments") > 1)
        .orderBy(desc("overpaid"), "first_claim_id")
    )


def revenue_at_risk_rollup(claims: DataFrame, payers: DataFrame) -> DataFrame:
    """Roll up amounts by payer type, payer and service month; ``level`` identifies the subtotal."""
    amount_aggs = {
        "total_billed": total("claim_amount"),
        "total_approved": total("approved_amount"),
        "total_denied": billed_with_status(policy.DENIED),
        "total_pending": billed_with_status(policy.PENDING),
        "total_underpaid": total(when(claim.is_underpaid(), claim.payment_gap())),
    }
    monthly_totals = claims.groupBy(
        "payer_id", claim.service_month().alias("month")
    ).agg(*alias_columns(total_claims=row_count(), **amount_aggs))
    levels = {
        "month": ["payer_type", "payer_id", "month"],
        "payer": ["payer_type", "payer_id"],
        "payer_type": ["payer_type"],
    }
    enriched_totals = monthly_totals.join(payers, "payer_id", "left")
    return compute_subtotals(
        enriched_totals, levels, **{name: total(name) for name in amount_aggs}
    )
