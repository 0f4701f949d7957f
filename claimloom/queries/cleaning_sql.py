"""The cleaning queries in DuckDB SQL."""

from claimloom.queries.sql_parts import (
    BAD_CODE,
    SLA,
    TAT,
    TODAY,
    parse_date_sql,
    rounded_quotient_sql,
    with_parsed_dates_sql,
)

_BILL = "patient_id, provider_id, service_date, claim_amount"

_MEDIAN = "(round(median((claim_amount * 100)::BIGINT))::BIGINT * 0.01)::DECIMAL(12, 2)"


def _features_sql(today: str) -> str:
    return f"""
    {TAT}::INT AS processing_days,
    (submission_date - service_date)::INT AS submission_lag_days,
    {SLA} AS sla_threshold,
    coalesce({TAT} > {SLA}, false)::INT AS sla_breach,
    claim_amount - approved_amount AS payment_gap,
    CASE WHEN claim_amount > 0
         THEN {rounded_quotient_sql("100 * (claim_amount - approved_amount)", "claim_amount")}
    END::DECIMAL(18, 2) AS payment_gap_pct,
    CASE WHEN claim_amount > 25000 THEN 'Critical' WHEN claim_amount > 5000 THEN 'High'
         WHEN claim_amount > 1000 THEN 'Medium' WHEN claim_amount > 0 THEN 'Low'
    END AS claim_risk_tier,
    strftime(service_date, '%Y-%m') AS year_month,
    CASE WHEN {today} - submission_date >= 46 THEN '45d+'
         WHEN {today} - submission_date >= 31 THEN '31-45d'
         WHEN {today} - submission_date >= 16 THEN '16-30d'
         WHEN {today} - submission_date >= 0 THEN '0-15d'
    END AS pending_age_bucket,
    md5(coalesce(patient_id, '<null>') || '|' || coalesce(provider_id, '<null>') || '|'
        || coalesce(service_date::VARCHAR, '<null>') || '|'
        || coalesce(claim_amount::VARCHAR, '<null>')) AS dedup_hash"""


def _fill_missing_sql(source: str) -> str:
    return f"""
    WITH identified AS (
        SELECT * FROM {source} WHERE claim_id IS NOT NULL AND patient_id IS NOT NULL),
    medians AS (
        SELECT provider_specialty, {_MEDIAN} AS typical FROM identified GROUP BY ALL)
    SELECT identified.* REPLACE (
               CASE WHEN claim_amount IS NOT NULL THEN claim_amount
                    WHEN provider_specialty IS NULL THEN (SELECT {_MEDIAN} FROM identified)
                    ELSE typical END AS claim_amount,
               coalesce(denial_reason, 'Not Applicable') AS denial_reason),
           identified.claim_amount IS NULL AS amount_was_missing
    FROM identified LEFT JOIN medians USING (provider_specialty)"""


def valid_submissions_sql(source: str, today: str = TODAY) -> str:
    """Build SQL that parses dates and drops rows submitted after ``today`` or before the service date."""
    return f"""
    SELECT * FROM ({with_parsed_dates_sql(source)})
    WHERE (submission_date > {today}) IS NOT TRUE
      AND (service_date > submission_date) IS NOT TRUE"""


def clean_claims_sql(source: str, today: str = TODAY) -> str:
    """Build the clean claims query for any relation with the raw feed schema."""
    return f"""
    SELECT * EXCLUDE (source_name, sent_at, amount_was_missing, bad_code)
             REPLACE (CASE WHEN bad_code THEN 'Z99.999' ELSE icd10_code END AS icd10_code),
           bad_code::INT AS icd10_flag,
           {_features_sql(today)}
    FROM (SELECT *, {BAD_CODE} AS bad_code
          FROM ({valid_submissions_sql(f"({_fill_missing_sql(source)})", today)}))
    QUALIFY ingest_seq = max(ingest_seq) OVER (PARTITION BY {_BILL})"""


_BEFORE_DEDUPLICATION = valid_submissions_sql(f"({_fill_missing_sql('raw_claims')})")

CLEAN_CLAIMS = clean_claims_sql("raw_claims")

CLEAN_MISSING_VALUES = f"""
SELECT ingest_seq, claim_id, patient_id, provider_specialty, claim_amount, amount_was_missing,
       denial_reason
FROM ({_fill_missing_sql("raw_claims")})
"""

STANDARDISE_DATES = f"""
SELECT ingest_seq, claim_id, service_date, submission_date, decision_date
FROM ({valid_submissions_sql("raw_claims")})
"""

FLAG_INVALID_CODES = f"""
SELECT ingest_seq, icd10_code AS original_code,
       CASE WHEN {BAD_CODE} THEN 'Z99.999' ELSE icd10_code END AS icd10_code,
       ({BAD_CODE})::INT AS icd10_flag, diagnosis, diagnosis_category
FROM raw_claims
"""

CLAIM_FEATURES = f"SELECT ingest_seq, {_features_sql(TODAY)} FROM ({with_parsed_dates_sql('raw_claims')})"

DUPLICATE_CLAIMS = f"""
SELECT ingest_seq, claim_id, claim_amount,
       max(ingest_seq) OVER bill AS kept_ingest_seq,
       arg_max(claim_id, ingest_seq) OVER bill AS kept_claim_id,
       claim_id = kept_claim_id AS same_claim_id,
       count(*) OVER bill AS group_size
FROM ({_BEFORE_DEDUPLICATION})
WINDOW bill AS (PARTITION BY {_BILL})
QUALIFY ingest_seq < kept_ingest_seq
"""

DUPLICATE_CLUSTERS = f"""
WITH RECURSIVE records AS (
    SELECT * FROM raw_claims WHERE claim_id IS NOT NULL AND patient_id IS NOT NULL),
links AS (
    SELECT ingest_seq AS one, min(ingest_seq) OVER (PARTITION BY claim_id) AS other
    FROM records WHERE claim_id <> ''
    UNION
    SELECT ingest_seq, min(ingest_seq) OVER (PARTITION BY {_BILL})
    FROM records
    WHERE provider_id IS NOT NULL AND service_date IS NOT NULL AND claim_amount IS NOT NULL),
both_ways AS (
    SELECT one, other FROM links WHERE one <> other
    UNION
    SELECT other, one FROM links WHERE one <> other),
reached(ingest_seq, origin) AS (
    SELECT other, other FROM links WHERE one <> other
    UNION
    SELECT other, origin FROM reached JOIN both_ways ON ingest_seq = one WHERE origin < other),
members AS (SELECT ingest_seq, min(origin) AS cluster_id FROM reached GROUP BY ALL)
SELECT ingest_seq, claim_id, cluster_id,
       count(*) OVER same AS cluster_size,
       count(DISTINCT claim_id) OVER same AS distinct_claim_ids,
       ingest_seq = max(ingest_seq) OVER same AS is_latest
FROM members JOIN records USING (ingest_seq)
WINDOW same AS (PARTITION BY cluster_id)
"""

REJECTED_CLAIMS = f"""
SELECT ingest_seq,
       CASE WHEN claim_id IS NULL OR patient_id IS NULL THEN 'drop_null_ids'
            WHEN {parse_date_sql("submission_date")} > {TODAY} THEN 'remove_future_dates'
            WHEN {parse_date_sql("service_date")} > {parse_date_sql("submission_date")}
                THEN 'remove_invalid_date_sequence'
            ELSE 'remove_duplicates' END AS step,
       source_name, claim_id, patient_id, service_date, submission_date, claim_amount
FROM raw_claims
WHERE ingest_seq NOT IN (SELECT ingest_seq FROM ({CLEAN_CLAIMS}))
"""

TRANSFORM_REPORT = f"""
WITH identified AS ({_fill_missing_sql("raw_claims")}),
dated AS ({with_parsed_dates_sql("identified")}),
possible AS ({valid_submissions_sql("identified")}),
totals AS (
    SELECT [(SELECT count(*) FROM raw_claims),
            (SELECT count(*) FROM identified),
            (SELECT count(*) FROM dated WHERE (submission_date > {TODAY}) IS NOT TRUE),
            (SELECT count(*) FROM possible),
            (SELECT count(*) FROM ({CLEAN_CLAIMS}))] AS sizes,
           (SELECT count(*) FROM identified WHERE amount_was_missing)
               + (SELECT count(*) FROM possible WHERE {BAD_CODE}) AS rows_corrected)
SELECT step_no, step, sizes[step_no] AS rows_before, sizes[step_no + 1] AS rows_after,
       rows_before - rows_after AS rows_affected,
       sizes[1] AS total_rows_in, sizes[5] AS total_rows_out, sizes[1] - sizes[5] AS rows_dropped,
       rows_corrected
FROM (SELECT *, unnest([1, 2, 3, 4]) AS step_no,
             unnest(['drop_null_ids', 'remove_future_dates', 'remove_invalid_date_sequence',
                     'remove_duplicates']) AS step
      FROM totals)
"""
