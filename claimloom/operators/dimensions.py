"""Enrich claims with dimension attributes, handling large dimensions and skewed join keys."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import min_by

from claimloom.operators.joins import lookup


def with_provider(
    claims: DataFrame, providers: DataFrame, how: str = "left"
) -> DataFrame:
    """Add the provider's name, specialty and state."""
    attributes = providers.select("provider_id", "provider_name", "specialty", "state")
    return lookup(claims, attributes, ["provider_id"], spread_by="claim_id", how=how)


def with_payer(claims: DataFrame, payers: DataFrame, how: str = "left") -> DataFrame:
    """Add the payer's name and type."""
    attributes = payers.select("payer_id", "payer_name", "payer_type")
    return lookup(claims, attributes, ["payer_id"], spread_by="claim_id", how=how)


def with_diagnosis_category(claims: DataFrame, diagnosis_codes: DataFrame) -> DataFrame:
    """Add ``diagnosis_category``, null if unknown. Duplicate codes use the lowest ``code_id``."""
    first_category = min_by("category", "code_id").alias("diagnosis_category")
    categories = diagnosis_codes.groupBy("icd10_code").agg(first_category)
    return lookup(claims, categories, ["icd10_code"], spread_by="claim_id")
