"""Queries for the full cleaning pipeline, its individual steps and row count reconciliation."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull

from claimloom.operators import accounting, cleaning, duplicates
from claimloom.queries.snapshot import AS_OF
from claimloom.schemas import DATE_COLUMNS
from claimloom.session import new_scratch_path
from claimloom.sources.inputs import read_feed
from claimloom.sources.store import ClaimStore


def clean_claims(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Return the clean table, with one corrected and enriched row per bill."""
    return cleaning.clean_claims(read_feed(spark, data_dir), as_of)


def clean_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop records with a null claim or patient ID, and fill missing amounts and denial reasons."""
    raw_df = read_feed(spark, data_dir).withColumn(
        "amount_was_missing", isnull("claim_amount")
    )
    return cleaning.clean_missing_values(raw_df).select(
        "ingest_seq",
        "claim_id",
        "patient_id",
        "provider_specialty",
        "claim_amount",
        "amount_was_missing",
        "denial_reason",
    )


def approx_impute_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate medians for missing amounts in one scan; exact medians need two."""
    return cleaning.approximate_imputations(
        cleaning.drop_null_ids(read_feed(spark, data_dir))
    )


def standardise_dates(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the parsed dates of the records that pass the submission date checks."""
    valid_df = cleaning.standardise_dates(read_feed(spark, data_dir), as_of)
    return valid_df.select("ingest_seq", "claim_id", *DATE_COLUMNS)


def flag_invalid_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's diagnosis code before and after malformed codes are replaced."""
    raw_df = read_feed(spark, data_dir).withColumn("original_code", col("icd10_code"))
    return cleaning.flag_invalid_codes(raw_df).select(
        "ingest_seq",
        "original_code",
        "icd10_code",
        "icd10_flag",
        "diagnosis",
        "diagnosis_category",
    )


def claim_features(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the ten derived columns for every record, with no other cleaning applied."""
    raw_df = read_feed(spark, data_dir)
    enriched_df = cleaning.add_features(cleaning.coerce_dates(raw_df), as_of)
    return enriched_df.drop(*(name for name in raw_df.columns if name != "ingest_seq"))


def duplicate_claims(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return each record dropped by deduplication, paired with the record that superseded it."""
    return duplicates.duplicate_claims(read_feed(spark, data_dir), as_of)


def duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster records of the same bill, linking them across new claim IDs and corrected amounts."""
    return duplicates.duplicate_clusters(read_feed(spark, data_dir))


def rejected_claims(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Quarantine the records dropped during cleaning so they can be corrected at the source."""
    quarantine = ClaimStore(
        spark, new_scratch_path(spark, "rejected-claims")
    ).rejected_claims
    stored_df = quarantine.replace(
        accounting.rejected_claims(read_feed(spark, data_dir), as_of)
    )
    return stored_df.select(
        "ingest_seq",
        "step",
        "source_name",
        "claim_id",
        "patient_id",
        "service_date",
        "submission_date",
        "claim_amount",
    )


def transform_report(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return row counts before and after each filter step, with dropped and corrected totals."""
    raw_df = read_feed(spark, data_dir)
    return accounting.transform_report(
        raw_df, accounting.surviving_records(raw_df, as_of), as_of
    )
