"""Backlog reports on claims awaiting a decision."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_add,
    date_sub,
    desc,
    explode,
    greatest,
    inline,
    isnull,
    lit,
    sequence,
    struct,
    when,
)

from claimloom import policy
from claimloom.functions import claims as claim
from claimloom.functions.measures import alias_columns, row_count
from claimloom.operators.dimensions import (
    with_diagnosis_category,
    with_payer,
    with_provider,
)
from claimloom.operators.ordering import inclusive_running_sum
from claimloom.schemas import MONEY_TOTAL


def pending_bottlenecks(
    claims: DataFrame,
    providers: DataFrame,
    payers: DataFrame,
    diagnosis_codes: DataFrame,
    claim_errors: DataFrame,
    as_of: date,
) -> DataFrame:
    """Return stuck pending claims that have a known provider and payer, oldest first."""
    # Compare the date column directly so the predicate is pushed down to the Parquet scan.
    is_before_cutoff = col("submission_date") < date_sub(
        lit(as_of), policy.STUCK_AFTER_DAYS
    )
    stuck = claims.filter(claim.has_status(policy.PENDING) & is_before_cutoff)
    stuck = with_payer(with_provider(stuck, providers, "inner"), payers, "inner")
    open_ticket_counts = (
        claim_errors.filter(isnull("resolved_at"))
        .groupBy("claim_id")
        .agg(row_count().alias("error_count"))
    )
    return (
        with_diagnosis_category(stuck, diagnosis_codes)
        .join(open_ticket_counts, "claim_id", "left")
        .select(
            "claim_id",
            claim.age_days(as_of).alias("days_pending"),
            "claim_amount",
            "claim_type",
            "provider_name",
            "payer_name",
            "diagnosis_category",
            coalesce("error_count", lit(0)).alias("error_count"),
            claim.bucketize(claim.age_days(as_of), policy.PENDING_PRIORITIES).alias(
                "priority_flag"
            ),
        )
        .orderBy(desc("days_pending"), desc("error_count"), "claim_id")
    )


def _backlog_delta(event_date: Column, opened: int, stuck: int) -> Column:
    return struct(*alias_columns(day=event_date, opened=lit(opened), stuck=lit(stuck)))


def _daily_backlog_deltas(
    claims: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return dated backlog deltas for each payer, clamping earlier dates to ``start_date``."""
    submission_date = col("submission_date")
    decision_date = col("decision_date")
    stuck_date = date_add(submission_date, policy.STUCK_AFTER_DAYS + 1)
    becomes_open, becomes_stuck = (
        decision_date.isNull() | (decision_date > day)
        for day in (submission_date, stuck_date)
    )
    deltas = array(
        _backlog_delta(when(becomes_open, submission_date), opened=1, stuck=0),
        _backlog_delta(when(becomes_open, decision_date), opened=-1, stuck=0),
        _backlog_delta(when(becomes_stuck, stuck_date), opened=0, stuck=1),
        _backlog_delta(when(becomes_stuck, decision_date), opened=0, stuck=-1),
    )
    return (
        claims.select("payer_id", "claim_amount", inline(deltas))
        .filter(col("day") <= lit(end_date))
        .select(
            "payer_id",
            *alias_columns(
                backlog_date=greatest("day", lit(start_date)),
                open_claims=col("opened"),
                open_amount=col("opened").cast("decimal(1,0)") * col("claim_amount"),
                stuck_claims=col("stuck"),
            ),
        )
    )


def pending_backlog_daily(
    claims: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return each payer's daily backlog over a date range, to show when bottlenecks formed.

    A claim is open from its submission through the day before its decision, regardless of status.
    The backlog is a running sum of deltas, so the compute cost per claim does not depend on how
    long it stays open.
    """
    measures = ("open_claims", "open_amount", "stuck_claims")
    date_spine = explode(sequence(lit(start_date), lit(end_date)))
    zero_deltas = (
        claims.select("payer_id")
        .distinct()
        .select(
            "payer_id",
            *alias_columns(backlog_date=date_spine, **dict.fromkeys(measures, lit(0))),
        )
    )
    payer_window = Window.partitionBy("payer_id").orderBy("backlog_date")
    return (
        _daily_backlog_deltas(claims, start_date, end_date)
        .unionByName(zero_deltas)
        .groupBy("payer_id", "backlog_date")
        .agg(
            *(
                inclusive_running_sum(F.sum(name), payer_window).alias(name)
                for name in measures
            )
        )
        .withColumn("open_amount", col("open_amount").cast(MONEY_TOTAL))
    )
