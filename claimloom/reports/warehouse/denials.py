"""Why claims are denied, and what filing them again recovers.

Claims with the same patient, provider and diagnosis form an *episode*. One episode can hold any
number of claims, so it is first reduced to a few rows per day of submission. Windows then run over
days, which the calendar bounds, and no pairs of claims are ever formed.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    datediff,
    desc,
    explode,
    isnotnull,
    isnull,
    lag,
    lit,
    struct,
    unix_date,
    when,
)

from claimloom.functions.claims import has_status, null_as_false
from claimloom.functions.exact import percent
from claimloom.functions.measures import (
    mean,
    alias_columns,
    row_count,
    status_count,
    total,
)
from claimloom.operators.ordering import inclusive_running_sum, with_running_total
from claimloom.policy import APPROVED, DENIED, PENDING
from claimloom.schemas import MONEY_TOTAL

_EPISODE_KEYS = ["patient_id", "provider_id", "icd10_code"]


def denial_impact(claims: DataFrame) -> DataFrame:
    """Frequency and cost of each stated denial reason, with a running total from the costliest."""
    reasons = (
        claims.filter(has_status(DENIED) & isnotnull("denial_reason"))
        .groupBy("denial_reason")
        .agg(
            *alias_columns(
                denial_count=row_count(),
                total_denied_amount=total("claim_amount"),
                avg_denied_amount=mean("claim_amount"),
            )
        )
    )
    order = (desc("total_denied_amount"), "denial_reason")
    reasons = with_running_total(
        reasons, "cumulative", col("total_denied_amount"), *order
    )
    all_denials = reasons.agg(F.sum("denial_count")).scalar()
    return reasons.select(
        "denial_reason",
        "denial_count",
        percent(col("denial_count"), all_denials).alias("pct_of_denials"),
        "total_denied_amount",
        "avg_denied_amount",
        col("cumulative").cast(MONEY_TOTAL).alias("cumulative_denied_amount"),
    ).orderBy(*order)


def _episode_claims(claims: DataFrame) -> DataFrame:
    """The claims that can take part in a refiling, with the money each one ``recovered``."""
    return (
        claims.dropna(subset=_EPISODE_KEYS)
        .filter(col("status").isin(APPROVED, PENDING, DENIED))
        .withColumn("recovered", when(has_status(APPROVED), col("approved_amount")))
    )


def resubmission_success(claims: DataFrame) -> DataFrame:
    """By denial reason: denials that were followed up, and how the follow-ups ended.

    Every later claim of the episode counts as a follow-up of every earlier denial, so one payment
    can be recovered several times. :func:`resubmission_chains` counts each once.
    """
    outcomes = {
        "claims": row_count(),
        "approved": status_count(APPROVED),
        "denied": status_count(DENIED),
        "recovered": F.sum("recovered"),
    }
    reason = when(has_status(DENIED), col("denial_reason"))
    days = (
        _episode_claims(claims)
        .groupBy(
            *_EPISODE_KEYS,
            *alias_columns(day=unix_date("submission_date"), denial_reason=reason),
        )
        .agg(*alias_columns(**outcomes))
    )
    # Going backwards in time, the frame of later days only grows, so each sum costs one addition.
    later_days = (
        Window.partitionBy(*_EPISODE_KEYS)
        .orderBy(desc("day"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    denials = col("denials")
    followed_up = days.select(
        "denial_reason",
        col("denied").alias("denials"),
        *(F.sum(name).over(later_days).alias(name) for name in outcomes),
    ).filter((denials > 0) & (col("claims") > 0))
    pairs = {name: F.sum(denials * col(name)) for name in outcomes}
    return (
        followed_up.groupBy("denial_reason")
        .agg(
            *alias_columns(
                total_resubmissions=F.sum(denials),
                successful=pairs["approved"],
                still_denied=pairs["denied"],
                success_rate_pct=percent(pairs["approved"], pairs["claims"]),
                recovered_amount=pairs["recovered"].cast(MONEY_TOTAL),
            )
        )
        .orderBy(desc("total_resubmissions"), "denial_reason")
    )


def _daily_first_last_claims(claims: DataFrame) -> DataFrame:
    """The ids of the first and the last claim of each episode's day."""
    ends = claims.groupBy(*_EPISODE_KEYS, "submission_date").agg(
        array_distinct(array(F.min("claim_id"), F.max("claim_id"))).alias("ends")
    )
    return ends.select(explode("ends").alias("claim_id"), lit(True).alias("ends_day"))


def resubmission_chains(claims: DataFrame) -> DataFrame:
    """Each denial followed through its refilings to the end, so that a recovery counts once.

    A claim continues the one before it in its episode if that one was denied on an earlier day.
    Only the first and last claim of a day can therefore be linked. Each of the others is a chain of
    its own and gets a window of its own, which leaves an episode at most two rows per day.
    """
    candidates = _episode_claims(claims)
    lane = [*_EPISODE_KEYS, "lone_claim"]
    in_order = Window.partitionBy(*lane).orderBy("submission_date", "claim_id")
    denied_on = when(has_status(DENIED), col("submission_date"))
    continues = null_as_false(lag(denied_on).over(in_order) < col("submission_date"))
    attempt = struct(
        "submission_date",
        "claim_id",
        "status",
        "denial_reason",
        "claim_amount",
        "recovered",
    )
    return (
        candidates.join(_daily_first_last_claims(candidates), "claim_id", "left")
        .withColumn("lone_claim", when(isnull("ends_day"), col("claim_id")))
        .withColumn("starts", (~continues).cast("int"))
        .filter(has_status(DENIED) | (col("starts") == 0))
        .withColumn("chain_no", inclusive_running_sum("starts", in_order))
        .groupBy(*lane, "chain_no")
        .agg(
            *alias_columns(
                first=F.min(attempt), last=F.max(attempt), attempts=row_count()
            )
        )
        .select(
            *alias_columns(
                first_claim_id=col("first.claim_id"),
                denial_reason=col("first.denial_reason"),
                denied_amount=col("first.claim_amount"),
                last_claim_id=col("last.claim_id"),
                final_status=col("last.status"),
                attempts=col("attempts"),
                days_elapsed=datediff("last.submission_date", "first.submission_date"),
                recovered_amount=col("last.recovered"),
            )
        )
    )
