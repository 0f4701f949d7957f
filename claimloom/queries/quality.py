"""Data quality checks for the feed and clean table, and warehouse constraint checks."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, sort_array

from claimloom.operators import constraints, duplicates, quality
from claimloom.plans.warehouse import check_keys
from claimloom.queries.cleaning import clean_claims
from claimloom.queries.snapshot import AS_OF
from claimloom.session import cached, checkpoint, new_scratch_path
from claimloom.sources.inputs import WAREHOUSE_TABLES, read_feed, read_inputs
from claimloom.sources.store import ClaimStore


def _run_quality_check(
    judge: Callable[[DataFrame, date], DataFrame],
    spark: SparkSession,
    data_dir: str,
    as_of: date,
) -> DataFrame:
    """Run a check on the clean claims, caching the input columns because the rules scan them twice."""
    with cached(
        clean_claims(spark, data_dir, as_of).select(*quality.RULE_INPUT_COLUMNS)
    ) as clean_df:
        return checkpoint(judge(clean_df, as_of))


def validate_clean_claims(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the per-rule and overall pass/fail status of the clean table."""
    return _run_quality_check(quality.validate_clean_claims, spark, data_dir, as_of)


def validation_report(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return a one-row report listing the clean table's passed and failed quality rules."""
    report_df = _run_quality_check(quality.validation_report, spark, data_dir, as_of)
    return report_df.withColumns(
        {
            column: array_join(sort_array(f"{column}.rule"), ", ")
            for column in ("passed", "failed")
        }
    )


def validate_sources(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the pass/fail status of each quality rule per source, before cleaning."""
    return quality.validate_sources(read_feed(spark, data_dir), as_of)


def rule_violations(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the clean claims that violate each quality rule."""
    return quality.rule_violations(clean_claims(spark, data_dir, as_of), as_of)


def error_flags(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Write an error flag for each clean claim with an invalid ICD-10 code or an SLA breach."""
    table = ClaimStore(spark, new_scratch_path(spark, "error-flags")).error_flags
    flags_df = quality.error_flags(clean_claims(spark, data_dir, as_of), "year_month")
    return table.replace(flags_df.hint("rebalance", "year_month")).drop("year_month")


def attribute_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return providers and payers with conflicting attributes in the feed."""
    return duplicates.attribute_conflicts(read_feed(spark, data_dir))


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check warehouse primary and unique keys, and whether the feed's ``claim_id`` is a candidate key."""
    tables = read_inputs(spark, data_dir, *WAREHOUSE_TABLES, "raw_claims")
    keys = [*constraints.WAREHOUSE_KEYS, constraints.FEED_KEY]
    return check_keys(tables, new_scratch_path(spark, "key-check"), keys)


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return foreign key violations in claims and error tickets."""
    return constraints.check_foreign_keys(
        read_inputs(spark, data_dir, *WAREHOUSE_TABLES)
    )


def check_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the warehouse's not-null, maximum length and numeric range constraints."""
    return constraints.check_columns(read_inputs(spark, data_dir, *WAREHOUSE_TABLES))
