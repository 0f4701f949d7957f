"""DuckDB reference queries for the expected streaming output once all input is processed."""

from claimloom.queries.cleaning_sql import valid_submissions_sql
from claimloom.queries.loads_sql import EXTRACT_CSV, MERGE_CLAIM_CHANGES
from claimloom.queries.sql_parts import (
    BAD_CODE,
    BAD_STATUS,
    SLA,
    TAT,
    TODAY,
    VALID_CHANGES,
    parse_date_sql,
    mean,
    sum_amount_sql,
    count_if_sql,
    with_parsed_dates_sql,
)

STREAM_INGEST_CLAIMS = f"""
WITH judged AS (
    SELECT *, CASE WHEN claim_id IS NULL OR patient_id IS NULL THEN 'drop_null_ids'
                   WHEN submission_date > {TODAY} THEN 'remove_future_dates'
                   WHEN service_date > submission_date THEN 'remove_invalid_date_sequence'
                   ELSE 'accepted' END AS outcome,
           {BAD_CODE} AS bad_code
    FROM ({with_parsed_dates_sql("raw_claims")}))
SELECT ingest_seq, outcome, claim_id, if(bad_code, 'Z99.999', icd10_code) AS icd10_code,
       bad_code::INT AS icd10_flag, {TAT}::INT AS processing_days,
       coalesce({TAT} > {SLA}, false)::INT AS sla_breach
FROM judged WHERE outcome = 'accepted'
UNION ALL BY NAME
SELECT ingest_seq, outcome, claim_id FROM judged WHERE outcome <> 'accepted'
"""

STREAM_DEDUPLICATE = f"""
SELECT ingest_seq, claim_id, patient_id, provider_id, service_date, claim_amount, status,
       decision_date, approved_amount, count(*) OVER bill AS copies
FROM ({valid_submissions_sql("raw_claims")})
WHERE claim_id IS NOT NULL AND patient_id IS NOT NULL
WINDOW bill AS (PARTITION BY patient_id, provider_id, service_date, claim_amount)
QUALIFY ingest_seq = max(ingest_seq) OVER bill
"""

_UNREADABLE = " OR ".join(
    f"({col_name} IS NOT NULL AND {parse_date_sql(col_name)} IS NULL)"
    for col_name in ("service_date", "submission_date", "decision_date")
)

STREAM_DAILY_QUALITY = f"""
SELECT source_name, sent_at::DATE AS sent_date, count(*) AS total_rows,
       {count_if_sql("claim_id IS NULL OR patient_id IS NULL")} AS null_ids,
       {count_if_sql("claim_amount IS NULL")} AS null_amounts, {count_if_sql(BAD_CODE)} AS invalid_codes,
       {count_if_sql(BAD_STATUS)} AS invalid_statuses, {count_if_sql(_UNREADABLE)} AS unreadable_dates,
       {count_if_sql("status = 'Approved' AND approved_amount > claim_amount")} AS over_approved
FROM raw_claims GROUP BY 1, 2
"""

STREAM_PAYER_KPIS = f"""
SELECT payer_id, count(*) AS total_claims, {count_if_sql("status = 'Approved'")} AS approved,
       {count_if_sql("status = 'Denied'")} AS denied, {count_if_sql("status = 'Pending'")} AS pending,
       {sum_amount_sql("claim_amount")} AS total_billed, {sum_amount_sql("approved_amount")} AS total_approved,
       {mean("processing_days", 1)} AS avg_tat_days
FROM ({MERGE_CLAIM_CHANGES}) GROUP BY 1
"""

STREAM_SLA_ALERTS = f"""
WITH states AS (
    SELECT *, (max(changed_at) OVER ())::DATE AS clock, submission_date + {SLA} AS due_date
    FROM ({VALID_CHANGES}) QUALIFY change_id = max(change_id) OVER (PARTITION BY claim_id))
SELECT claim_id, payer_id, claim_type, claim_amount, due_date,
       (clock - due_date)::INT AS days_overdue
FROM states WHERE operation <> 'DELETE' AND status = 'Pending' AND due_date < clock
"""

STREAM_CLAIM_TICKETS = """
SELECT error_id, claim_id, error_type, error_severity, claim_amount, provider_id, provider_name,
       (epoch_us(detected_at) - epoch_us(claims.created_at)) / 3600000000 AS hours_to_detect
FROM claim_errors JOIN claims USING (claim_id) LEFT JOIN providers USING (provider_id)
WHERE detected_at BETWEEN claims.created_at AND claims.created_at + INTERVAL 720 HOUR
"""

STREAM_CSV_DELIVERIES = f"""
SELECT file_name, {count_if_sql("rejected_line IS NULL")} AS accepted_rows,
       count(rejected_line) AS rejected_rows,
       {count_if_sql("rejected_line IS NULL AND claim_amount IS NULL")} AS missing_amounts,
       {sum_amount_sql("claim_amount")} AS total_billed
FROM ({EXTRACT_CSV}) GROUP BY 1
"""
