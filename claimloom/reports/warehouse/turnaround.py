"""Turnaround time (TAT) reports: distributions, SLA breaches and bottleneck attribution."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    count,
    count_if,
    datediff,
    desc,
    inline,
    isnotnull,
    least,
    lit,
    product,
    struct,
    when,
)

from claimloom import policy
from claimloom.functions import claims as claim
from claimloom.functions.exact import percent
from claimloom.functions.measures import (
    mean,
    median_days,
    alias_columns,
    p90_days,
    row_count,
)
from claimloom.operators.joins import lookup_small
from claimloom.operators.ordering import inclusive_running_sum
from claimloom.session import cached, checkpoint

_FACTORS = {"payer": "payer_id", "claim_type": "claim_type", "provider": "provider_id"}


def filter_decided_claims(claims: DataFrame) -> DataFrame:
    """Filter to claims with a decision date, regardless of status, adding turnaround as ``days``."""
    return claims.filter(isnotnull("decision_date")).withColumn(
        "days", claim.processing_days()
    )


def tat_percentiles(claims: DataFrame) -> DataFrame:
    """Return the mean, median, 90th percentile and range of turnaround by claim type and status."""
    return (
        filter_decided_claims(claims)
        .groupBy("claim_type", "status")
        .agg(
            *alias_columns(
                claim_count=row_count(),
                avg_tat_days=mean("days", 1),
                median_tat_days=median_days("days"),
                p90_tat_days=p90_days("days"),
                min_days=F.min("days"),
                max_days=F.max("days"),
            )
        )
        .orderBy(asc_nulls_last("claim_type"), desc("avg_tat_days"), "status")
    )


def sla_breaches(
    claims: DataFrame, sla_days: Mapping[str, int] = policy.WAREHOUSE_SLA_DAYS
) -> DataFrame:
    """Return the SLA breach rate and mean days over SLA for decided claims, by claim type."""
    excess_days = col("days") - claim.sla_threshold(sla_days)
    days_over_sla = when(excess_days > 0, excess_days)
    return (
        filter_decided_claims(claims)
        .groupBy("claim_type")
        .agg(
            *alias_columns(
                total_claims=row_count(),
                sla_breaches=count(days_over_sla),
                breach_rate_pct=percent(count(days_over_sla), row_count()),
                avg_days_over_sla=mean(days_over_sla, 1),
            )
        )
        .orderBy(desc("breach_rate_pct"), "claim_type")
    )


def decision_curve(claims: DataFrame, as_of: date) -> DataFrame:
    """Estimate the share of each payer's claims decided within ``days`` (Kaplan-Meier).

    Turnaround reports exclude undecided claims, which biases them in favour of payers that delay
    difficult ones. Here those claims are right-censored at ``as_of`` and count towards the risk set
    (``waiting``) until then. Approved or denied claims without a decision date have an unknown
    duration and are excluded.
    """
    duration_days = datediff(least("decision_date", lit(as_of)), "submission_date")
    has_final_status = claim.null_as_false(
        col("status").isin(policy.APPROVED, policy.DENIED)
    )
    payer_window = Window.partitionBy("payer_id")
    at_risk_count = inclusive_running_sum(
        row_count(), payer_window.orderBy(desc("days"))
    )
    survival_prob = product(1 - col("decided") / col("waiting")).over(
        payer_window.orderBy("days")
    )
    return (
        claims.filter(isnotnull("decision_date") | ~has_final_status)
        .withColumn("days", duration_days)
        .filter(col("days") >= 0)
        .groupBy("payer_id", "days")
        .agg(
            *alias_columns(
                waiting=at_risk_count, decided=count_if(col("decision_date") <= as_of)
            )
        )
        .filter(col("decided") > 0)
        .withColumn("share_decided", 1 - survival_prob)
    )


def _refit_effect(factor: str, other_effects: Column) -> Column:
    """Return the mean partial residual (``excess`` days net of other effects) per factor level."""
    factor_window = Window.partitionBy(_FACTORS[factor])
    residual = col("excess") - col("claims") * other_effects
    return F.sum(residual).over(factor_window) / F.sum("claims").over(factor_window)


def _run_backfit_iteration(cells: DataFrame, fitted: DataFrame) -> DataFrame:
    """Update the payer, claim type and provider effects in that order, in one pass over cells.

    The first two updates need only totals per payer and claim type. That small table is broadcast
    to the cells, which are already partitioned by provider and so are not shuffled.
    """
    payer_effect, claim_type_effect, provider_effect = (
        col(f"{factor}_effect") for factor in _FACTORS
    )
    join_keys = ["payer_id", "claim_type"]
    updated_effects = (
        fitted.groupBy(*join_keys)
        .agg(
            *alias_columns(
                excess=F.sum(col("excess") - col("claims") * provider_effect),
                claims=F.sum("claims"),
                claim_type_effect=F.max(claim_type_effect),
            )
        )
        .withColumn("payer_effect", _refit_effect("payer", claim_type_effect))
        .withColumn("claim_type_effect", _refit_effect("claim_type", payer_effect))
        .drop("excess", "claims")
    )
    return lookup_small(
        cells, updated_effects, join_keys, spread_by="provider_id"
    ).withColumn(
        "provider_effect", _refit_effect("provider", payer_effect + claim_type_effect)
    )


def bottleneck_attribution(claims: DataFrame, sweeps: int = 10) -> DataFrame:
    """Return turnaround per payer, claim type and provider, raw and adjusted for the other factors.

    Turnaround is modelled as the overall mean plus one effect per factor, fitted by backfitting,
    so that a provider is not penalised for billing slow payers. Claims are scanned once and
    aggregated into cells, one per combination of payer, claim type and provider.
    """
    group_keys = list(_FACTORS.values())
    totals = (
        filter_decided_claims(claims)
        .filter(col("days") >= 0)
        .dropna(subset=group_keys)
        .groupBy(*group_keys)
        .agg(*alias_columns(claims=row_count(), days=F.sum("days")))
        .repartition("provider_id")
        .sortWithinPartitions("provider_id")
    )
    with cached(totals):
        overall_mean = totals.agg(F.sum("days") / F.sum("claims")).first()[0] or 0.0
        cells = totals.withColumn("excess", col("days") - col("claims") * overall_mean)
        fitted = cells.withColumns(
            {f"{factor}_effect": lit(0.0) for factor in _FACTORS}
        )
        for _ in range(sweeps):
            fitted = _run_backfit_iteration(cells, fitted)
        return checkpoint(_summarise_effects(fitted, overall_mean))


def _summarise_effects(fitted: DataFrame, overall_mean: float) -> DataFrame:
    effect_structs = (
        struct(
            *alias_columns(
                factor=lit(factor),
                member=col(column).cast("string"),
                effect=col(f"{factor}_effect"),
            )
        )
        for factor, column in _FACTORS.items()
    )
    return (
        fitted.select("claims", "days", inline(array(*effect_structs)))
        .groupBy("factor", "member")
        .agg(
            *alias_columns(
                total_claims=F.sum("claims"),
                avg_tat_days=F.sum("days") / F.sum("claims"),
                adjusted_tat_days=F.max("effect") + overall_mean,
            )
        )
    )
