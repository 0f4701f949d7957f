"""Audit the cleaning pipeline: which records were dropped or corrected, and why."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from claimloom.functions import claims as claim
from claimloom.functions.measures import alias_columns, row_count
from claimloom.operators.cleaning import correct_records
from claimloom.operators.duplicates import duplicate_claims
from claimloom.operators.joins import lookup
from claimloom.schemas import BILL_KEY
from claimloom.session import materialise

NULL_IDS = "drop_null_ids"
FUTURE_DATES = "remove_future_dates"
DATE_SEQUENCE = "remove_invalid_date_sequence"
DUPLICATES = "remove_duplicates"

# The steps that drop records, in execution order.
STEP_NOTES = {
    NULL_IDS: "The claim id or the patient id is missing",
    FUTURE_DATES: "The submission lies after the as-of date",
    DATE_SEQUENCE: "The submission precedes the service",
    DUPLICATES: "A later record describes the same bill",
}
_ROW_LEVEL_STEPS = (NULL_IDS, FUTURE_DATES, DATE_SEQUENCE)


def with_failed_step(raw: DataFrame, as_of: date) -> DataFrame:
    """Add ``step``: the first row-level check that the record fails, or null if all pass."""
    return raw.withColumn(
        "step",
        when(claim.has_missing_ids(), NULL_IDS)
        .when(claim.submitted_after(as_of), FUTURE_DATES)
        .when(claim.submitted_before_service(), DATE_SEQUENCE),
    )


def surviving_records(raw: DataFrame, as_of: date) -> DataFrame:
    """Return the ``ingest_seq`` of each record retained in the clean table."""
    bills = correct_records(raw, as_of).groupBy(*BILL_KEY)
    return bills.agg(F.max("ingest_seq").alias("ingest_seq")).select("ingest_seq")


def rejected_claims(raw: DataFrame, as_of: date) -> DataFrame:
    """Return each raw record that cleaning drops, with the ``step`` that dropped it.

    Duplicates are detected from the bill key alone. Full records are filtered without a shuffle,
    unless the duplicates' ``ingest_seq`` values are too many to broadcast.
    """
    duplicate_ids = materialise(
        duplicate_claims(raw, as_of).select("ingest_seq"), "duplicates"
    )
    duplicate_flags = duplicate_ids.withColumn("later_step", lit(DUPLICATES))
    joined = lookup(
        with_failed_step(raw, as_of),
        duplicate_flags,
        ["ingest_seq"],
        spread_by="claim_id",
    )
    flagged = joined.withColumn("step", coalesce("step", "later_step")).drop(
        "later_step"
    )
    return flagged.filter(isnotnull("step"))


def transform_report(raw: DataFrame, clean: DataFrame, as_of: date) -> DataFrame:
    """Report row counts before and after each filtering step between ``raw`` and ``clean``.

    The feed is scanned once; ``clean`` is only counted. ``rows_corrected`` sums the null amounts
    and malformed codes that reach their correction steps, so a record can be counted twice.
    """
    step = col("step")
    counts = with_failed_step(raw, as_of).agg(
        *alias_columns(
            total_rows_in=row_count(),
            rows_corrected=count_if(~claim.has_missing_ids() & isnull("claim_amount"))
            + count_if(step.isNull() & claim.has_invalid_code()),
            **{name: count_if(step == name) for name in _ROW_LEVEL_STEPS},
        )
    )
    counts = counts.withColumn("total_rows_out", clean.agg(row_count()).scalar())

    rows_in = col("total_rows_in")
    rows_out = col("total_rows_out")
    steps, rows_before = [], rows_in
    for step_no, name in enumerate(STEP_NOTES, start=1):
        rows_after = rows_out if name == DUPLICATES else rows_before - col(name)
        columns = alias_columns(
            step_no=lit(step_no),
            step=lit(name),
            rows_before=rows_before,
            rows_after=rows_after,
            rows_affected=rows_before - rows_after,
        )
        steps.append(struct(*columns))
        rows_before = rows_after
    return counts.select(
        inline(array(*steps)),
        rows_in,
        rows_out,
        (rows_in - rows_out).alias("rows_dropped"),
        "rows_corrected",
    )
