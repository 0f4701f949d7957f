"""Split the wide clean table into star schema fact and dimension tables. IDs remain strings."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit
from pyspark.sql.types import StructType

from claimloom.operators.constraints import REQUIRED, missing_required_reason
from claimloom.operators.latest import latest_per_key
from claimloom.operators.ordering import with_running_total
from claimloom.schemas import INPUT_TABLES, INT, TEXT, build_schema

_STRING_ID_COLUMNS = ("claim_id", "patient_id", "provider_id", "payer_id")


def star_schema(table: str) -> StructType:
    """Return a warehouse table's schema with string IDs. The fact table adds ``processing_days``."""
    columns = {
        f.name: TEXT if f.name in _STRING_ID_COLUMNS else f.dataType
        for f in INPUT_TABLES[table]
    }
    return (
        build_schema(**columns, processing_days=INT)
        if table == "claims"
        else build_schema(**columns)
    )


def _get_latest_attributes(clean: DataFrame, key: str, **attributes: str) -> DataFrame:
    """Return one row per key with the attributes from its latest claim, including nulls.

    Attribute combinations are deduplicated first to reduce the number of rows to sort.
    """
    distinct_attributes = (
        clean.filter(isnotnull(key))
        .groupBy(key, *(col(source).alias(name) for name, source in attributes.items()))
        .agg(F.max("ingest_seq").alias("ingest_seq"))
    )
    return latest_per_key(distinct_attributes, [key], ["ingest_seq"])


def _claims(clean: DataFrame) -> DataFrame:
    return latest_per_key(
        clean.dropna(subset=REQUIRED["claims"]), ["claim_id"], ["ingest_seq"]
    )


def _build_patient_dim(clean: DataFrame) -> DataFrame:
    return clean.select("patient_id").dropna().distinct()


def _build_provider_dim(clean: DataFrame) -> DataFrame:
    return _get_latest_attributes(
        clean,
        "provider_id",
        provider_name="provider_name",
        specialty="provider_specialty",
        state="provider_state",
    )


def _build_payer_dim(clean: DataFrame) -> DataFrame:
    return _get_latest_attributes(
        clean, "payer_id", payer_name="payer_name", payer_type="payer_type"
    )


def _build_diagnosis_code_dim(clean: DataFrame) -> DataFrame:
    """Build the diagnosis code dimension, assigning surrogate keys in alphabetical order.

    Flagged rows are excluded because their placeholder code does not identify a single diagnosis.
    """
    codes = _get_latest_attributes(
        clean.filter(col("icd10_flag") == 0),
        "icd10_code",
        description="diagnosis",
        category="diagnosis_category",
    )
    return with_running_total(codes, "code_id", lit(1), "icd10_code")


def _build_empty_table(clean: DataFrame) -> DataFrame:
    return clean.select().filter(lit(False))


_TABLE_BUILDERS = {
    "claims": _claims,
    "patients": _build_patient_dim,
    "providers": _build_provider_dim,
    "payers": _build_payer_dim,
    "diagnosis_codes": _build_diagnosis_code_dim,
    "claim_errors": _build_empty_table,
    "claim_audit_log": _build_empty_table,
}


def star_table(clean: DataFrame, table: str, loaded_at: datetime) -> DataFrame:
    """Build a warehouse table in its declared schema. Columns missing from the feed are null."""
    df = _TABLE_BUILDERS[table](clean).withColumn(
        "created_at", lit(loaded_at.isoformat())
    )
    available_cols = set(df.columns)
    return df.select(
        *(
            (col(f.name) if f.name in available_cols else lit(None))
            .cast(f.dataType)
            .alias(f.name)
            for f in star_schema(table)
        )
    )


def incomplete_claims(clean: DataFrame) -> DataFrame:
    """Return clean rows missing fields required by the fact table, with the rejection ``reason``."""
    return clean.withColumn("reason", missing_required_reason("claims")).filter(
        isnotnull("reason")
    )
