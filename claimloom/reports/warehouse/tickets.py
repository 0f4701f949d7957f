"""Error ticket reports: resolution time, financial impact and recurring errors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    isnotnull,
    least,
    lit,
    nullifzero,
    struct,
)

from claimloom.functions.claims import processing_days, seconds_between
from claimloom.functions.exact import percent, ratio
from claimloom.functions.measures import (
    billed_with_status,
    mean,
    alias_columns,
    row_count,
    status_rate,
    total,
)
from claimloom.operators.joins import lookup
from claimloom.policy import DENIED

# Ticket severities, most severe first. Unlisted values sort last.
SEVERITIES = ["Critical", "Major", "Minor"]


def error_resolution(claim_errors: DataFrame) -> DataFrame:
    """Summarise ticket volume, resolution rate and resolution time by error type and severity."""
    resolution_seconds = seconds_between("detected_at", "resolved_at")
    resolved_count = count("resolved_at")
    severity_rank = nullifzero(array_position(lit(SEVERITIES), col("error_severity")))
    return (
        claim_errors.groupBy("error_type", "error_severity")
        .agg(
            *alias_columns(
                affected_claims=count_distinct("claim_id"),
                total_errors=row_count(),
                resolved_errors=resolved_count,
                open_errors=row_count() - resolved_count,
                resolution_rate_pct=percent(resolved_count, row_count(), 1),
                avg_resolution_hours=ratio(
                    F.sum(resolution_seconds), count(resolution_seconds) * 3600, 1
                ),
            )
        )
        .orderBy(severity_rank.asc_nulls_last(), desc("affected_claims"), "error_type")
    )


def error_impact(claims: DataFrame, claim_errors: DataFrame) -> DataFrame:
    """Summarise turnaround, denials and amounts by error type, including claims with no ticket."""
    claim_error_types = claim_errors.select("claim_id", "error_type").distinct()
    return (
        claims.join(claim_error_types.withColumn("ticket", lit(1)), "claim_id", "left")
        .groupBy(isnotnull("ticket").alias("has_ticket"), "error_type")
        .agg(
            *alias_columns(
                total_claims=row_count(),
                total_billed=total("claim_amount"),
                denied_amount=billed_with_status(DENIED),
                denial_rate_pct=status_rate(DENIED),
                avg_tat_days=mean(processing_days()),
            )
        )
    )


def _tickets_per_issue(claim_errors: DataFrame) -> DataFrame:
    """Count all ``tickets`` and ``reopened`` tickets per claim and error type.

    A ticket counts as reopened if it was detected after another was resolved. To avoid a pairwise
    self-join, each ticket is compared only with the earliest-resolved ticket. The reverse
    comparison determines whether that ticket itself counts as reopened.
    """
    issue_keys = ["claim_id", "error_type"]
    tickets = claim_errors.filter(isnotnull("claim_id"))
    first_resolved = (
        tickets.filter(isnotnull("resolved_at"))
        .groupBy(*issue_keys)
        .agg(F.min(struct("resolved_at", "error_id", "detected_at")).alias("first"))
    )
    is_other_ticket = col("error_id") != col("first.error_id")
    detected_after_first = count_if(
        is_other_ticket & (col("detected_at") > col("first.resolved_at"))
    )
    resolved_before_first = count_if(
        is_other_ticket & (col("first.detected_at") > col("resolved_at"))
    )
    reopened_count = detected_after_first + least(resolved_before_first, lit(1))
    return (
        lookup(
            tickets, first_resolved, issue_keys, spread_by="error_id", nulls_match=True
        )
        .groupBy(*issue_keys)
        .agg(*alias_columns(tickets=row_count(), reopened=reopened_count))
    )


def repeated_errors(claims: DataFrame, claim_errors: DataFrame) -> DataFrame:
    """Count repeated and reopened tickets on the same claim, by provider and error type."""
    return (
        _tickets_per_issue(claim_errors)
        .join(claims, "claim_id")
        .groupBy("provider_id", "error_type")
        .agg(
            *alias_columns(
                tickets=F.sum("tickets"),
                affected_claims=row_count(),
                repeat_tickets=F.sum("tickets") - row_count(),
                reopened_tickets=F.sum("reopened"),
                max_tickets_per_claim=F.max("tickets"),
            )
        )
        .filter(col("repeat_tickets") > 0)
    )
