"""Explicit schemas for the claim feed, the clean table and the warehouse. Nothing is inferred."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
MONEY = DecimalType(12, 2)
MONEY_GAP = DecimalType(13, 2)
MONEY_TOTAL = DecimalType(22, 2)
PERCENT = DecimalType(18, 2)


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


DATE_COLUMNS = ("service_date", "submission_date", "decision_date")
AMOUNT_COLUMNS = ("claim_amount", "approved_amount")

# Natural key: records that match on these columns describe the same bill.
BILL_KEY = ("patient_id", "provider_id", "service_date", "claim_amount")

# Fields of a source claim record, in the column order of delivered CSV files.
RECORD_FIELDS = {
    "claim_id": TEXT,
    "patient_id": TEXT,
    "provider_id": TEXT,
    "provider_name": TEXT,
    "provider_specialty": TEXT,
    "provider_state": TEXT,
    "payer_id": TEXT,
    "payer_name": TEXT,
    "payer_type": TEXT,
    "icd10_code": TEXT,
    "diagnosis": TEXT,
    "diagnosis_category": TEXT,
    "claim_type": TEXT,
    "service_date": DATE,
    "submission_date": DATE,
    "decision_date": DATE,
    "claim_amount": MONEY,
    "approved_amount": MONEY,
    "status": TEXT,
    "denial_reason": TEXT,
}

# Non-key attributes of a warehouse claim.
CLAIM_VALUE_FIELDS = {
    "patient_id": LONG,
    "provider_id": LONG,
    "payer_id": LONG,
    "icd10_code": TEXT,
    "service_date": DATE,
    "submission_date": DATE,
    "decision_date": DATE,
    "claim_amount": MONEY,
    "approved_amount": MONEY,
    "status": TEXT,
    "denial_reason": TEXT,
    "claim_type": TEXT,
}

CLEAN_CLAIMS = build_schema(
    ingest_seq=LONG,
    **RECORD_FIELDS,
    icd10_flag=INT,
    processing_days=INT,
    submission_lag_days=INT,
    sla_threshold=INT,
    sla_breach=INT,
    payment_gap=MONEY_GAP,
    payment_gap_pct=PERCENT,
    claim_risk_tier=TEXT,
    year_month=TEXT,
    pending_age_bucket=TEXT,
    dedup_hash=TEXT,
)

AUDIT_LOG = build_schema(
    log_id=LONG,
    operation=TEXT,
    table_name=TEXT,
    record_count=LONG,
    status=TEXT,
    message=TEXT,
    executed_at=TIMESTAMP,
)

RECEIPTS = build_schema(
    file_name=TEXT,
    accepted_rows=LONG,
    rejected_rows=LONG,
    missing_amounts=LONG,
    total_billed=MONEY_TOTAL,
)

INPUT_TABLES = {
    "raw_claims": build_schema(
        ingest_seq=LONG,
        **(RECORD_FIELDS | dict.fromkeys(DATE_COLUMNS, TEXT)),
        source_name=TEXT,
        sent_at=TIMESTAMP,
    ),
    "claim_file_lines": build_schema(
        line_id=LONG, file_name=TEXT, line_no=INT, line_text=TEXT
    ),
    "claims": build_schema(claim_id=LONG, **CLAIM_VALUE_FIELDS, created_at=TIMESTAMP),
    "claim_changes": build_schema(
        change_id=LONG,
        operation=TEXT,
        changed_at=TIMESTAMP,
        claim_id=LONG,
        **CLAIM_VALUE_FIELDS,
    ),
    "claim_errors": build_schema(
        error_id=LONG,
        claim_id=LONG,
        error_type=TEXT,
        error_severity=TEXT,
        detected_at=TIMESTAMP,
        resolved_at=TIMESTAMP,
        resolved_by=TEXT,
    ),
    "patients": build_schema(
        patient_id=LONG,
        date_of_birth=DATE,
        gender=TEXT,
        state=TEXT,
        insurance_type=TEXT,
        created_at=TIMESTAMP,
    ),
    "providers": build_schema(
        provider_id=LONG,
        provider_name=TEXT,
        specialty=TEXT,
        npi_number=TEXT,
        state=TEXT,
        created_at=TIMESTAMP,
    ),
    "payers": build_schema(
        payer_id=LONG,
        payer_name=TEXT,
        payer_type=TEXT,
        contact_email=TEXT,
        created_at=TIMESTAMP,
    ),
    "diagnosis_codes": build_schema(
        code_id=LONG, icd10_code=TEXT, description=TEXT, category=TEXT
    ),
    "claim_audit_log": AUDIT_LOG,
}
