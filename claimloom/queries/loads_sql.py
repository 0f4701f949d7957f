"""Expected output of the load jobs, in DuckDB SQL."""

from claimloom.queries.cleaning_sql import (
    CLEAN_CLAIMS,
    TRANSFORM_REPORT,
    clean_claims_sql,
)
from claimloom.queries.quality_sql import ERROR_FLAGS, VALIDATE_CLEAN_CLAIMS
from claimloom.queries.sql_parts import (
    TAT,
    VALID_CHANGES,
    sum_amount_sql,
    count_if_sql,
    with_parsed_dates_sql,
)
from claimloom.schemas import AMOUNT_COLUMNS, RECORD_FIELDS

_FIELD = '"(?:[^"]|"")*"|[^,"]*'


def _field_sql(position: int, name: str) -> str:
    expr = f"fields[{position}]"
    expr = f"""nullif(if({expr} LIKE '"%', replace({expr}[2:-2], '""', '"'), {expr}), '')"""
    if name in AMOUNT_COLUMNS:
        is_valid_amount = (
            rf"regexp_full_match({expr}, '-?[0-9]{{1,10}}(\.[0-9]{{1,2}})?')"
        )
        expr = f"if({is_valid_amount}, try_cast({expr} AS DECIMAL(12, 2)), NULL)"
    return f"{expr} AS {name}"


_DELIVERED = f"""
SELECT row_number() OVER (ORDER BY file_name, line_no, line_id) AS ingest_seq, file_name,
       {", ".join(_field_sql(position, name) for position, name in enumerate(RECORD_FIELDS, start=1))},
       if(fields IS NULL, line_text, NULL) AS rejected_line
FROM (SELECT *, CASE WHEN regexp_full_match(line_text || ',', '(?:(?:{_FIELD}),){{20}}')
                     THEN regexp_extract_all(line_text || ',', '({_FIELD}),', 1) END AS fields
      FROM claim_file_lines WHERE line_no <> 1 AND line_text <> '')
"""

EXTRACT_DATAFRAME = f"""
SELECT * EXCLUDE (sent_at) REPLACE ('raw_claims' AS source_name) FROM ({with_parsed_dates_sql("raw_claims")})
"""

EXTRACT_CSV = (
    f"SELECT * EXCLUDE (ingest_seq) FROM ({with_parsed_dates_sql(f'({_DELIVERED})')})"
)

RUN_ETL_FROM_CSV = f"""
WITH feed AS (
    SELECT * EXCLUDE (file_name, rejected_line), file_name AS source_name, NULL AS sent_at
    FROM ({_DELIVERED}) WHERE rejected_line IS NULL)
SELECT * EXCLUDE (ingest_seq) FROM ({clean_claims_sql("feed")})
"""

EXTRACTION_SUMMARY = """
SELECT source_name, count(*) AS rows_extracted, count(*) OVER () AS total_sources,
       (SELECT count(*) FROM raw_claims) AS total_rows
FROM raw_claims GROUP BY 1
"""

RUN_ETL = f"""
WITH rules AS ({VALIDATE_CLEAN_CLAIMS})
SELECT (SELECT if(bool_and(status = 'PASS'), 'SUCCESS', 'SUCCESS_WITH_WARNINGS') FROM rules)
           AS run_status,
       (SELECT count(DISTINCT source_name) FROM raw_claims) AS total_sources,
       total_rows_in, total_rows_out, rows_dropped, rows_corrected,
       (SELECT count(*) FROM ({ERROR_FLAGS})) AS error_flag_rows,
       (SELECT count(*) FROM rules WHERE status = 'PASS') AS pass_count,
       (SELECT count(*) FROM rules WHERE status = 'FAIL') AS fail_count,
       total_rows_out AS audit_record_count
FROM ({TRANSFORM_REPORT}) WHERE step_no = 1
"""

RESTART_ETL = f"""
WITH loads AS (
    SELECT 1 AS load_no, count(*) AS record_count
    FROM ({clean_claims_sql("raw_claims", "DATE '2024-06-30'")})
    UNION ALL
    SELECT 2, count(*) FROM ({CLEAN_CLAIMS}))
SELECT load_no, 'LOAD' AS operation, 'claims_clean' AS table_name, 'SUCCESS' AS status,
       record_count, (SELECT record_count FROM loads WHERE load_no = 2) AS final_clean_rows,
       (SELECT count(*) FROM ({ERROR_FLAGS})) AS final_flag_rows
FROM loads
"""

INCREMENTAL_CLEAN_LOAD = f"""
WITH batch_1 AS (SELECT * FROM raw_claims WHERE sent_at < DATE '2024-01-01'),
batch_2 AS (
    SELECT * FROM raw_claims WHERE sent_at >= DATE '2024-01-01' AND sent_at < DATE '2024-12-01'),
batch_3 AS (SELECT * FROM raw_claims WHERE sent_at >= DATE '2024-12-01' OR sent_at IS NULL)
SELECT ingest_seq, batch_no, claim_id, patient_id, provider_id, service_date, claim_amount,
       approved_amount, status, icd10_flag, processing_days, sla_breach
FROM (SELECT 1 AS batch_no, * FROM ({clean_claims_sql("batch_1")})
      UNION ALL SELECT 2, * FROM ({clean_claims_sql("batch_2")})
      UNION ALL SELECT 3, * FROM ({clean_claims_sql("batch_3")}))
QUALIFY ingest_seq
    = max(ingest_seq) OVER (PARTITION BY patient_id, provider_id, service_date, claim_amount)
"""

REFRESH_RECENT_MONTHS = f"""
SELECT year_month, refreshed, count(*) AS total_claims, {sum_amount_sql("claim_amount")} AS total_billed,
       {count_if_sql("pending_age_bucket = '45d+'")} AS aged_claims,
       max(submission_date) AS last_submission
FROM (SELECT *, false AS refreshed FROM ({clean_claims_sql("raw_claims", "DATE '2024-11-30'")})
      WHERE year_month IS NULL OR year_month < '2024-10'
      UNION ALL
      SELECT *, true FROM ({CLEAN_CLAIMS}) WHERE year_month >= '2024-10')
GROUP BY 1, 2
"""

MERGE_CLAIM_CHANGES = f"""
WITH deciding AS (
    SELECT * FROM ({VALID_CHANGES}) QUALIFY change_id = max(change_id) OVER (PARTITION BY claim_id))
SELECT * EXCLUDE (change_id), {TAT}::INT AS processing_days, change_id AS last_change_id
FROM (SELECT * EXCLUDE (created_at) FROM claims ANTI JOIN deciding USING (claim_id)
      UNION ALL BY NAME
      SELECT * EXCLUDE (operation, changed_at) FROM deciding WHERE operation <> 'DELETE')
"""
