"""Provider and payer rankings.

Claims are aggregated by id before joining a dimension, so a high-volume provider or payer cannot
skew the join. Providers grow with the data and use distributed ranking; payers are few enough for
an unpartitioned window.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, desc, rank

from claimloom.functions.claims import processing_days
from claimloom.functions.exact import percent, ratio, sortable_ratio
from claimloom.functions.measures import (
    mean,
    alias_columns,
    row_count,
    status_count,
    status_rate,
)
from claimloom.operators.ordering import with_rank
from claimloom.policy import APPROVED, DENIED
from claimloom.reports.warehouse.turnaround import filter_decided_claims


def provider_ranking(claims: DataFrame, providers: DataFrame) -> DataFrame:
    """Rank providers by rounded mean turnaround and by exact denial rate, using decided claims."""
    measures = {
        "total_claims": row_count(),
        "avg_tat_days": mean("days", 1),
        "avg_claim_amount": mean("claim_amount"),
        "denial_rate_pct": status_rate(DENIED),
    }
    provider_dim = providers.select(
        "provider_id", "provider_name", "specialty", "state"
    )
    totals = (
        filter_decided_claims(claims)
        .groupBy("provider_id")
        .agg(
            *alias_columns(
                **measures,
                denial_rate=sortable_ratio(status_count(DENIED), row_count())
            )
        )
        .join(provider_dim, "provider_id")
    )
    ranked = with_rank(totals, "denial_rank_best", col("denial_rate"), "provider_id")
    ranked = with_rank(
        ranked,
        "tat_rank_best",
        col("avg_tat_days"),
        "provider_id",
        quartile="tat_quartile",
    )
    return ranked.select(
        *provider_dim.columns,
        *measures,
        "tat_rank_best",
        "denial_rank_best",
        "tat_quartile"
    ).orderBy("avg_tat_days", "provider_id")


def provider_tat_quartiles(claims: DataFrame, providers: DataFrame) -> DataFrame:
    """Rank providers by exact mean turnaround, grouping providers that share a name."""
    total_days = F.sum("days")
    total_decisions = F.sum("decisions")
    tat_by_name = (
        claims.groupBy("provider_id")
        .agg(
            *alias_columns(
                days=F.sum(processing_days()), decisions=count(processing_days())
            )
        )
        .join(providers, "provider_id")
        .groupBy("provider_name")
        .agg(
            *alias_columns(
                avg_tat_days=ratio(total_days, total_decisions, 1),
                exact=sortable_ratio(total_days, total_decisions),
            )
        )
    )
    ranked = with_rank(
        tat_by_name, "tat_rank", col("exact"), "provider_name", quartile="tat_quartile"
    )
    return ranked.drop("exact")


def payer_scorecard(claims: DataFrame, payers: DataFrame) -> DataFrame:
    """Return turnaround, approval and payment metrics per payer, best score first.

    The composite score is the mean of the payer's turnaround rank and approval rate rank.
    """
    totals = claims.groupBy("payer_id").agg(
        *alias_columns(
            total_claims=row_count(),
            avg_tat_days=mean(processing_days(), 1),
            avg_claim_amount=mean("claim_amount"),
            total_billed=F.sum("claim_amount"),
            total_approved=F.sum("approved_amount"),
            payment_ratio_pct=percent(F.sum("approved_amount"), F.sum("claim_amount")),
            approval_rate_pct=status_rate(APPROVED),
            denial_rate_pct=status_rate(DENIED),
            approval_rate=sortable_ratio(status_count(APPROVED), row_count()),
        )
    )
    tat_rank = rank().over(Window.orderBy(asc_nulls_last("avg_tat_days")))
    approval_rank = rank().over(Window.orderBy(desc("approval_rate")))
    return (
        payers.select("payer_id", "payer_name", "payer_type")
        .join(totals, "payer_id")
        .withColumn("composite_score", (tat_rank + approval_rank) / 2)
        .drop("approval_rate")
        .orderBy("composite_score", "payer_id")
    )
