"""The quality and constraint checks in DuckDB SQL."""

from claimloom.queries.cleaning_sql import CLEAN_CLAIMS
from claimloom.queries.sql_parts import (
    BAD_STATUS,
    TODAY,
    count_if_sql,
    with_parsed_dates_sql,
)

# Maps each rule name to its label and the predicate that matches violating rows.
_RULES = {
    "no_null_claim_ids": ("Null count", "claim_id IS NULL"),
    "no_null_claim_amounts": ("Null count", "claim_amount IS NULL"),
    "positive_claim_amounts": ("Non-positive", "claim_amount <= 0"),
    "valid_status_values": ("Invalid", BAD_STATUS),
    "no_future_submission_dates": ("Future dates", f"submission_date > {TODAY}"),
    "approved_le_claimed": (
        "Over-approved",
        "status = 'Approved' AND approved_amount > claim_amount",
    ),
    "approved_claims_have_amount": (
        "Missing approved_amount",
        "status = 'Approved' AND approved_amount IS NULL",
    ),
}

_ALL = "\nUNION ALL\n"

_CLEAN_COUNTS = _ALL.join(
    f"""SELECT '{rule}' AS rule, {count_if_sql(predicate)} AS violations, violations = 0 AS passed,
               '{label}: ' || violations AS detail
        FROM clean"""
    for rule, (label, predicate) in _RULES.items()
)

VALIDATE_CLEAN_CLAIMS = f"""
WITH clean AS ({CLEAN_CLAIMS}),
results AS (
    {_CLEAN_COUNTS}
    UNION ALL
    SELECT 'duplicate_rate_under_1pct', count(*) - count(DISTINCT dedup_hash) AS surplus,
           surplus = 0 OR surplus * 100 < count(*),
           printf('Dup rate: %.2f%%', surplus * 100 / greatest(count(*), 1))
    FROM clean)
SELECT rule, if(passed, 'PASS', 'FAIL') AS status, violations, detail,
       if(bool_and(passed) OVER (), 'PASS', 'FAIL') AS overall_status
FROM results
"""

VALIDATION_REPORT = f"""
SELECT coalesce(string_agg(rule, ', ' ORDER BY rule) FILTER (WHERE status = 'PASS'), '') AS passed,
       coalesce(string_agg(rule, ', ' ORDER BY rule) FILTER (WHERE status = 'FAIL'), '') AS failed,
       count(*)::INT AS total_rules, ({count_if_sql("status = 'PASS'")})::INT AS pass_count,
       ({count_if_sql("status = 'FAIL'")})::INT AS fail_count, min(overall_status) AS overall_status
FROM ({VALIDATE_CLEAN_CLAIMS})
"""

_SOURCE_COUNTS = _ALL.join(
    f"""SELECT source_name, '{rule}' AS rule, count(*) AS total_rows, {count_if_sql(predicate)} AS violations,
               violations = 0 AS passed
        FROM dated GROUP BY source_name"""
    for rule, (_, predicate) in _RULES.items()
)

VALIDATE_SOURCES = f"""
WITH dated AS ({with_parsed_dates_sql("raw_claims")}),
results AS (
    {_SOURCE_COUNTS}
    UNION ALL
    SELECT source_name, 'duplicate_rate_under_1pct', count(*),
           count(*) - count(DISTINCT (patient_id, provider_id, service_date, claim_amount))
               AS surplus,
           surplus * 100 < count(*)
    FROM dated GROUP BY source_name)
SELECT * EXCLUDE (passed), if(passed, 'PASS', 'FAIL') AS status FROM results
"""

RULE_VIOLATIONS = f"WITH clean AS ({CLEAN_CLAIMS})\n" + _ALL.join(
    f"""SELECT ingest_seq, '{rule}' AS rule, claim_id, status, claim_amount, approved_amount
        FROM clean WHERE {predicate}"""
    for rule, (_, predicate) in _RULES.items()
)

ERROR_FLAGS = f"""
SELECT ingest_seq, claim_id,
       if(icd10_flag = 1, 'Invalid ICD-10 Code', 'SLA Breach') AS error_type,
       if(claim_amount > 5000, 'Critical', 'Major') AS error_severity
FROM ({CLEAN_CLAIMS})
WHERE icd10_flag = 1 OR sla_breach = 1
"""

ATTRIBUTE_CONFLICTS = """
WITH variants AS (
    SELECT 'provider' AS entity, provider_id AS entity_id, provider_name AS entity_name,
           provider_specialty AS entity_kind, provider_state AS state,
           count(*) AS row_count, max(ingest_seq) AS last_ingest_seq
    FROM raw_claims WHERE provider_id IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT 'payer', payer_id, payer_name, payer_type, NULL, count(*), max(ingest_seq)
    FROM raw_claims WHERE payer_id IS NOT NULL GROUP BY ALL)
SELECT *, last_ingest_seq = max(last_ingest_seq) OVER same AS is_latest
FROM variants
WINDOW same AS (PARTITION BY entity, entity_id)
QUALIFY count(*) OVER same > 1
"""


def _key_check_sql(table: str, column: str, kind: str) -> str:
    return f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, '{kind}' AS key_kind,
           count(*) AS total_rows, count(*) - count({column}) AS null_rows,
           (SELECT count({column})
            FROM (SELECT {column} FROM {table} GROUP BY ALL HAVING count(*) > 1))
               AS repeated_values,
           count({column}) - count(DISTINCT {column}) AS surplus_rows
    FROM {table}"""


_KEY_CHECKS = _ALL.join(
    [
        _key_check_sql("payers", "payer_id", "primary"),
        _key_check_sql("providers", "provider_id", "primary"),
        _key_check_sql("patients", "patient_id", "primary"),
        _key_check_sql("diagnosis_codes", "code_id", "primary"),
        _key_check_sql("claims", "claim_id", "primary"),
        _key_check_sql("claim_errors", "error_id", "primary"),
        _key_check_sql("claim_audit_log", "log_id", "primary"),
        _key_check_sql("raw_claims", "claim_id", "primary"),
        _key_check_sql("providers", "npi_number", "unique"),
        _key_check_sql("diagnosis_codes", "icd10_code", "unique"),
    ]
)

CHECK_UNIQUE_KEYS = f"""
SELECT *, if(surplus_rows > 0 OR (key_kind = 'primary' AND null_rows > 0), 'FAIL', 'PASS') AS status
FROM ({_KEY_CHECKS})
"""

CHECK_FOREIGN_KEYS = _ALL.join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, {row_id} AS row_id,
               {column}::VARCHAR AS missing_value
        FROM {table} ANTI JOIN {parent} USING ({column}) WHERE {column} IS NOT NULL"""
    for table, row_id, column, parent in [
        ("claims", "claim_id", "patient_id", "patients"),
        ("claims", "claim_id", "provider_id", "providers"),
        ("claims", "claim_id", "payer_id", "payers"),
        ("claims", "claim_id", "icd10_code", "diagnosis_codes"),
        ("claim_errors", "error_id", "claim_id", "claims"),
    ]
)


def _column_checks_sql(
    table: str, required: str = "", amounts: str = "", **lengths: int
) -> str:
    checks = [(name, "not_null", f"{name} IS NULL") for name in required.split()]
    checks += [
        (name, "numeric_range", f"abs({name}) >= 10000000000")
        for name in amounts.split()
    ]
    checks += [
        (name, "max_length", f"length({name}) > {max_length}")
        for name, max_length in lengths.items()
    ]
    return _ALL.join(
        f"""SELECT '{table}' AS table_name, '{column}' AS column_name, '{rule}' AS rule,
                   {count_if_sql(predicate)} AS violations
            FROM {table}""" for column, rule, predicate in checks
    )


_COLUMN_CHECKS = _ALL.join(
    [
        _column_checks_sql(
            "payers", "payer_name", payer_name=100, payer_type=50, contact_email=100
        ),
        _column_checks_sql(
            "providers",
            "provider_name",
            provider_name=150,
            specialty=100,
            npi_number=20,
            state=5,
        ),
        _column_checks_sql("patients", gender=10, state=5, insurance_type=50),
        _column_checks_sql(
            "diagnosis_codes",
            "icd10_code",
            icd10_code=20,
            description=255,
            category=100,
        ),
        _column_checks_sql(
            "claims",
            required="service_date submission_date claim_amount",
            amounts="claim_amount approved_amount",
            icd10_code=20,
            status=30,
            denial_reason=255,
            claim_type=50,
        ),
        _column_checks_sql(
            "claim_errors", error_type=100, error_severity=20, resolved_by=100
        ),
        _column_checks_sql("claim_audit_log", operation=50, table_name=50, status=20),
    ]
)

CHECK_COLUMNS = (
    f"SELECT *, if(violations = 0, 'PASS', 'FAIL') AS status FROM ({_COLUMN_CHECKS})"
)
