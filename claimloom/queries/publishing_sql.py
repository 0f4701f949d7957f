"""Expected output of the publishing jobs, in DuckDB SQL."""

from claimloom.queries import analysis_sql, loads_sql, warehouse_sql
from claimloom.queries.cleaning_sql import CLEAN_CLAIMS
from claimloom.queries.sql_parts import TODAY, sum_amount_sql, count_if_sql

EXPORT_MASTER = f"""
SELECT nullif(COLUMNS(['claim_id', 'patient_id', 'provider_id', 'provider_name',
                       'provider_specialty', 'provider_state', 'payer_id', 'payer_name',
                       'payer_type', 'icd10_code', 'diagnosis', 'diagnosis_category', 'claim_type',
                       'status', 'denial_reason']), ''),
       service_date::VARCHAR AS service_date, submission_date::VARCHAR AS submission_date,
       decision_date::VARCHAR AS decision_date, year_month, claim_amount, approved_amount,
       payment_gap, payment_gap_pct, processing_days, submission_lag_days, sla_threshold,
       sla_breach, claim_risk_tier, pending_age_bucket
FROM ({CLEAN_CLAIMS})
"""

RUN_ANALYSIS_FROM_DATABASE = "\nUNION ALL\n".join(
    f"""SELECT 'pbi_{name}' AS export_name, count(*) AS row_count, {column_count} AS column_count,
               coalesce(sum("{control_column}"), 0)::BIGINT AS control_total
        FROM ({sql})"""
    for name, column_count, control_column, sql in [
        ("master_claims", 29, "sla_breach", CLEAN_CLAIMS),
        ("provider_performance", 10, "total_claims", analysis_sql.PROVIDER_PERFORMANCE),
        ("payer_performance", 10, "total_claims", analysis_sql.PAYER_PERFORMANCE),
        (
            "diagnosis_performance",
            6,
            "total_claims",
            analysis_sql.DIAGNOSIS_PERFORMANCE,
        ),
        ("denial_analysis", 6, "count", analysis_sql.DENIAL_ANALYSIS),
        ("errors_by_provider", 3, "error_count", analysis_sql.ERRORS_BY_PROVIDER),
        ("denial_trend", 3, "denials", analysis_sql.DENIAL_TREND),
        ("tat_matrix", 7, "count", analysis_sql.TAT_MATRIX),
        ("monthly_tat", 7, "total_claims", analysis_sql.MONTHLY_TAT),
        ("sla_compliance", 5, "total", analysis_sql.SLA_COMPLIANCE),
        ("financial_leakage", 4, "claims", analysis_sql.FINANCIAL_LEAKAGE),
        ("pending_risk", 4, "count", analysis_sql.PENDING_RISK),
    ]
)

RUN_ANALYSIS = f"SELECT * EXCLUDE (control_total) FROM ({RUN_ANALYSIS_FROM_DATABASE})"

REFRESH_BI_EXPORTS = f"""
SELECT 1 AS run_no, * FROM ({RUN_ANALYSIS_FROM_DATABASE})
UNION ALL
SELECT 2, * FROM ({RUN_ANALYSIS_FROM_DATABASE.replace(TODAY, "DATE '2024-06-30'")})
"""

PUBLISH_WAREHOUSE = f"""
WITH changed AS ({loads_sql.MERGE_CLAIM_CHANGES})
SELECT 'before' AS stage, * FROM ({warehouse_sql.EXECUTIVE_KPIS})
UNION ALL
SELECT 'after', * FROM ({warehouse_sql.EXECUTIVE_KPIS.replace("FROM claims", "FROM changed")})
"""


def _exceeds_length_sql(**max_lengths: int) -> str:
    return " OR ".join(
        f"length({column}) > {max_length}" for column, max_length in max_lengths.items()
    )


def _validation_cte(
    table: str, row_id: str, column_violation: str, unique: str = "", **parents: str
) -> str:
    checks = [(column_violation, "column_rule")]
    if unique:
        is_earlier_duplicate = (
            f"rival.{unique} = own.{unique} AND rival.{row_id} < own.{row_id}"
        )
        valid_rows = f"(FROM {table} WHERE NOT coalesce({column_violation}, false))"
        checks.append(
            (
                f"EXISTS (FROM {valid_rows} AS rival WHERE {is_earlier_duplicate})",
                "repeated_key",
            )
        )
    for reason, parent_filter in (
        ("missing_parent", "true"),
        ("refused_parent", "reason IS NULL"),
    ):
        for column, parent in parents.items():
            parent_exists = f"EXISTS (FROM judged_{parent} WHERE {column} = own.{column} AND {parent_filter})"
            checks.append((f"own.{column} IS NOT NULL AND NOT {parent_exists}", reason))
    when_clauses = " ".join(
        f"WHEN {predicate} THEN '{reason}'" for predicate, reason in checks
    )
    return f"""judged_{table} AS (
        SELECT *, '{table}' AS source_table, {row_id} AS row_id, CASE {when_clauses} END AS reason
        FROM {table} AS own)"""


_JUDGED = {
    "payers": _validation_cte(
        "payers",
        "payer_id",
        f"payer_name IS NULL OR {_exceeds_length_sql(payer_name=100, payer_type=50, contact_email=100)}",
    ),
    "providers": _validation_cte(
        "providers",
        "provider_id",
        "provider_name IS NULL OR "
        + _exceeds_length_sql(provider_name=150, specialty=100, npi_number=20, state=5),
        unique="npi_number",
    ),
    "patients": _validation_cte(
        "patients",
        "patient_id",
        _exceeds_length_sql(gender=10, state=5, insurance_type=50),
    ),
    "diagnosis_codes": _validation_cte(
        "diagnosis_codes",
        "code_id",
        f"icd10_code IS NULL OR {_exceeds_length_sql(icd10_code=20, description=255, category=100)}",
        unique="icd10_code",
    ),
    "claims": _validation_cte(
        "claims",
        "claim_id",
        "service_date IS NULL OR submission_date IS NULL OR claim_amount IS NULL OR "
        "abs(claim_amount) >= 1e10 OR abs(approved_amount) >= 1e10 OR "
        + _exceeds_length_sql(
            icd10_code=20, status=30, denial_reason=255, claim_type=50
        ),
        patient_id="patients",
        provider_id="providers",
        payer_id="payers",
        icd10_code="diagnosis_codes",
    ),
    "claim_errors": _validation_cte(
        "claim_errors",
        "error_id",
        _exceeds_length_sql(error_type=100, error_severity=20, resolved_by=100),
        claim_id="claims",
    ),
    "claim_audit_log": _validation_cte(
        "claim_audit_log",
        "log_id",
        _exceeds_length_sql(operation=50, table_name=50, status=20),
    ),
}

LOAD_WAREHOUSE = f"WITH {', '.join(_JUDGED.values())}\n" + "\nUNION ALL\n".join(
    f"SELECT source_table AS table_name, row_id, reason FROM judged_{table} WHERE reason NOT NULL"
    for table in _JUDGED
)

BUILD_STAR_SCHEMA = f"""
WITH clean AS ({CLEAN_CLAIMS}),
fact AS (
    SELECT claim_id, patient_id, provider_id, payer_id, icd10_code, service_date, submission_date,
           decision_date, claim_amount, approved_amount, status, denial_reason, claim_type,
           processing_days
    FROM clean
    WHERE service_date IS NOT NULL AND submission_date IS NOT NULL AND claim_amount IS NOT NULL
    QUALIFY ingest_seq = max(ingest_seq) OVER (PARTITION BY claim_id)),
provider AS (
    SELECT provider_id, provider_name, provider_specialty AS specialty, provider_state AS state
    FROM clean QUALIFY ingest_seq = max(ingest_seq) OVER (PARTITION BY provider_id)),
payer AS (
    SELECT payer_id, payer_name, payer_type
    FROM clean QUALIFY ingest_seq = max(ingest_seq) OVER (PARTITION BY payer_id)),
code AS (
    SELECT icd10_code, diagnosis_category AS category FROM clean WHERE icd10_flag = 0
    QUALIFY ingest_seq = max(ingest_seq) OVER (PARTITION BY icd10_code))
SELECT fact.*, provider_name, specialty, state, payer_name, payer_type, category
FROM fact LEFT JOIN provider USING (provider_id) LEFT JOIN payer USING (payer_id)
    LEFT JOIN code USING (icd10_code)
"""

RUN_WAREHOUSE_REPORTS = "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS report_name, count(*) AS row_count,
               coalesce(sum({control_column}), 0)::BIGINT AS control_total
        FROM ({sql})"""
    for name, control_column, sql in [
        ("status_distribution", "total_claims", warehouse_sql.STATUS_DISTRIBUTION),
        ("monthly_trend", "total_claims", warehouse_sql.MONTHLY_TREND),
        ("tat_percentiles", "claim_count", warehouse_sql.TAT_PERCENTILES),
        ("sla_breaches", "total_claims", warehouse_sql.SLA_BREACHES),
        ("provider_ranking", "total_claims", warehouse_sql.PROVIDER_RANKING),
        ("denial_impact", "denial_count", warehouse_sql.DENIAL_IMPACT),
        ("error_resolution", "total_errors", warehouse_sql.ERROR_RESOLUTION),
        ("pending_bottlenecks", "error_count", warehouse_sql.PENDING_BOTTLENECKS),
        ("payer_scorecard", "total_claims", warehouse_sql.PAYER_SCORECARD),
        (
            "underpayment_leakage",
            "underpaid_claims",
            warehouse_sql.UNDERPAYMENT_LEAKAGE,
        ),
        (
            "resubmission_success",
            "total_resubmissions",
            warehouse_sql.RESUBMISSION_SUCCESS,
        ),
        ("executive_kpis", "total_claims", warehouse_sql.EXECUTIVE_KPIS),
    ]
)

LOAD_CLAIMS_TO_DATABASE = f"""
SELECT year_month, count(*) AS total_claims, {sum_amount_sql("claim_amount")} AS total_billed,
       {sum_amount_sql("approved_amount")} AS total_approved,
       {count_if_sql("icd10_flag = 1 OR sla_breach = 1")} AS flagged_claims,
       max(submission_date) AS last_submission, count(DISTINCT denial_reason) AS distinct_reasons
FROM ({CLEAN_CLAIMS}) GROUP BY 1
"""
