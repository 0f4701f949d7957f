"""DuckDB SQL reference implementations of the reports on the clean table."""

from claimloom.queries.cleaning_sql import CLEAN_CLAIMS
from claimloom.queries.sql_parts import (
    TODAY,
    mean,
    sum_amount_sql,
    rate_sql,
    rounded_quotient_sql,
    count_if_sql,
)

_CLEAN = f"WITH clean AS ({CLEAN_CLAIMS})"
_APPROVED = "status = 'Approved'"
_DENIED = "status = 'Denied'"
_PENDING = "status = 'Pending'"
_BREACH = "sla_breach = 1"
_UNDERPAID = "status = 'Approved' AND payment_gap_pct > 20"
_MEDIAN = "quantile_cont(processing_days, 0.5)"
_P90 = "round(quantile_cont(processing_days, 0.9), 1)"
_BILLED = sum_amount_sql("claim_amount")
_PAID = sum_amount_sql("approved_amount")

HEADLINE_KPIS = f"""{_CLEAN}
SELECT count(*) AS total_claims, {count_if_sql(_APPROVED)} AS approved_claims,
       {count_if_sql(_DENIED)} AS denied_claims, {count_if_sql(_PENDING)} AS pending_claims,
       {rate_sql(_APPROVED)} AS approval_rate_pct, {rate_sql(_DENIED)} AS denial_rate_pct,
       {rate_sql(_PENDING)} AS pending_rate_pct, {mean("processing_days", 1)} AS avg_tat_days,
       {_MEDIAN} AS median_tat_days, {_P90} AS p90_tat_days, {rate_sql(_BREACH)} AS sla_breach_rate_pct,
       {_BILLED} AS total_billed, {_PAID} AS total_approved,
       {mean("claim_amount")} AS avg_claim_value,
       {rounded_quotient_sql(f"100 * {_PAID}", _BILLED)} AS collection_ratio_pct,
       {sum_amount_sql("payment_gap")} AS total_financial_leakage,
       {rate_sql("icd10_flag = 1")} AS icd10_error_rate_pct,
       count(DISTINCT patient_id) AS unique_patients,
       count(DISTINCT provider_id) AS unique_providers
FROM clean
"""

BI_MEASURES = f"""{_CLEAN}
SELECT {count_if_sql(_APPROVED)} / nullif(count(*), 0) AS approval_rate,
       {_PAID} / nullif({_BILLED}, 0) AS collection_ratio,
       1 - {count_if_sql(_BREACH)} / nullif(count(*), 0) AS sla_compliance
FROM clean
"""

PROVIDER_PERFORMANCE = f"""{_CLEAN}
SELECT provider_id, provider_name, provider_specialty, count(*) AS total_claims,
       {mean("processing_days")} AS avg_tat_days, {_MEDIAN} AS median_tat_days,
       {count_if_sql(_BREACH)} AS sla_breach_count, {rate_sql(_DENIED)} AS denial_rate_pct,
       {mean("claim_amount")} AS avg_claim_amount, {rate_sql(_BREACH)} AS sla_breach_rate_pct
FROM clean
WHERE provider_id IS NOT NULL AND provider_name IS NOT NULL AND provider_specialty IS NOT NULL
GROUP BY 1, 2, 3 ORDER BY avg_tat_days DESC NULLS LAST
"""

PAYER_PERFORMANCE = f"""{_CLEAN}
SELECT payer_id, payer_name, payer_type, count(*) AS total_claims,
       {mean("processing_days")} AS avg_tat_days, {rate_sql(_APPROVED)} AS approval_rate_pct,
       {mean("payment_gap")} AS avg_payment_gap, {_BILLED} AS total_billed,
       {_PAID} AS total_approved, {rounded_quotient_sql(f"100 * {_PAID}", _BILLED)} AS payment_ratio_pct
FROM clean WHERE payer_id IS NOT NULL AND payer_name IS NOT NULL AND payer_type IS NOT NULL
GROUP BY 1, 2, 3 ORDER BY avg_tat_days DESC NULLS LAST
"""


def _case_mix_sql(key: str) -> str:
    return f"""{_CLEAN}
    SELECT {key}, count(*) AS total_claims, {mean("processing_days")} AS avg_tat_days,
           {mean("claim_amount")} AS avg_claim_amount, {rate_sql(_DENIED)} AS denial_rate_pct,
           {rate_sql(_BREACH, 0)} AS sla_breach_pct
    FROM clean WHERE {key} IS NOT NULL GROUP BY 1 ORDER BY avg_tat_days DESC NULLS LAST"""


DIAGNOSIS_PERFORMANCE = _case_mix_sql("diagnosis_category")

CLAIM_TYPE_PERFORMANCE = _case_mix_sql("claim_type")

_REASONS = f"""{_CLEAN},
reasons AS (
    SELECT denial_reason, count(*) AS count, {_BILLED} AS total_amount,
           {mean("claim_amount")} AS avg_amount,
           {rounded_quotient_sql("100 * count(*)", "sum(count(*)) OVER ()")} AS pct_of_denials
    FROM clean WHERE {_DENIED} GROUP BY 1)"""


def _cumulative_pct_sql(order_by: str) -> str:
    basis_points = (
        f"sum(round(pct_of_denials * 100)::BIGINT) OVER (ORDER BY {order_by})"
    )
    return f"{basis_points} / 100 AS cumulative_pct"


DENIAL_ANALYSIS = f"""{_REASONS}
SELECT *, {_cumulative_pct_sql("denial_reason")} FROM reasons ORDER BY count DESC
"""

DENIAL_PARETO = f"""{_REASONS}
SELECT * FROM (
    SELECT 'reason' AS accumulate_by, *, {_cumulative_pct_sql("denial_reason")} FROM reasons
    UNION ALL
    SELECT 'count', *, {_cumulative_pct_sql("count DESC, denial_reason")} FROM reasons)
WHERE cumulative_pct <= 80
"""

DENIAL_TREND = f"""{_CLEAN}
SELECT year_month, count(*) AS denials, {_BILLED} AS denied_amount
FROM clean WHERE {_DENIED} AND year_month IS NOT NULL GROUP BY 1 ORDER BY 1
"""

FILING_DELAY_OUTCOMES = f"""{_CLEAN}
SELECT payer_id,
       CASE WHEN submission_lag_days <= 3 THEN '0-3d' WHEN submission_lag_days <= 7 THEN '4-7d'
            WHEN submission_lag_days <= 30 THEN '8-30d' WHEN submission_lag_days <= 90 THEN '31-90d'
            ELSE '90d+' END AS filing_delay,
       count(*) AS total_claims, {mean("submission_lag_days")} AS avg_lag_days,
       {rate_sql(_DENIED)} AS denial_rate_pct, {sum_amount_sql("claim_amount", _DENIED)} AS denied_amount
FROM clean WHERE payer_id IS NOT NULL AND submission_lag_days IS NOT NULL
GROUP BY 1, 2 ORDER BY payer_id, avg_lag_days
"""

ERRORS_BY_PROVIDER = f"""{_CLEAN}
SELECT provider_name, provider_specialty, count(*) AS error_count
FROM clean WHERE icd10_flag = 1 AND provider_name IS NOT NULL AND provider_specialty IS NOT NULL
GROUP BY 1, 2 ORDER BY error_count DESC
"""

TAT_MATRIX = f"""{_CLEAN}
SELECT claim_type, status, count(*) AS count, {mean("processing_days", 1)} AS avg_tat,
       {_MEDIAN} AS median_tat, {_P90} AS p90_tat, max(processing_days) AS max_tat
FROM clean WHERE processing_days IS NOT NULL AND claim_type IS NOT NULL AND status IS NOT NULL
GROUP BY 1, 2 ORDER BY 1, 2
"""

MONTHLY_TAT = f"""{_CLEAN},
months AS (
    SELECT year_month, {mean("processing_days")} AS avg_tat, {_MEDIAN} AS median_tat,
           {mean("sla_breach")} AS sla_breach_rate, count(*) AS total_claims
    FROM clean WHERE processing_days IS NOT NULL AND year_month IS NOT NULL GROUP BY 1)
SELECT *, round(sla_breach_rate * 100) AS sla_breach_rate_pct,
       {rounded_quotient_sql("sum(avg_tat::DECIMAL(12, 2)) OVER recent", "count(*) OVER recent")}
           AS rolling_avg_tat
FROM months WINDOW recent AS (ORDER BY year_month ROWS 2 PRECEDING) ORDER BY year_month
"""

TAT_DISTRIBUTION = f"""{_CLEAN},
buckets(bucket_no, bucket, fewest, most) AS (
    VALUES (1, '≤10d', 0, 10), (2, '11-20d', 11, 20), (3, '21-30d', 21, 30), (4, '31-45d', 31, 45),
           (5, '45d+', 46, 2147483647))
SELECT bucket_no, bucket, count(processing_days) AS count,
       {rounded_quotient_sql("100 * count(processing_days)", "SELECT count(processing_days) FROM clean", 1)}
           AS pct
FROM buckets LEFT JOIN clean ON processing_days BETWEEN fewest AND most GROUP BY 1, 2 ORDER BY 1
"""

SLA_COMPLIANCE = f"""{_CLEAN}
SELECT claim_type, count(*) AS total, {count_if_sql("sla_breach = 0")} AS within_sla,
       {count_if_sql(_BREACH)} AS sla_breach, {rate_sql("sla_breach = 0")} AS compliance_pct
FROM clean WHERE processing_days IS NOT NULL AND claim_type IS NOT NULL GROUP BY 1 ORDER BY 1
"""

FINANCIAL_LEAKAGE = f"""{_CLEAN}
SELECT payer_name, count(*) AS claims, {sum_amount_sql("payment_gap")} AS total_gap,
       {mean("payment_gap_pct")} AS avg_gap_pct
FROM clean WHERE {_UNDERPAID} AND payer_name IS NOT NULL GROUP BY 1 ORDER BY total_gap DESC
"""

PENDING_RISK = f"""{_CLEAN}
SELECT claim_risk_tier, count(*) AS count, {_BILLED} AS total_at_risk,
       {mean("processing_days")} AS avg_pending_days
FROM clean WHERE {_PENDING} AND claim_risk_tier IS NOT NULL GROUP BY 1 ORDER BY 1
"""

PENDING_AGING = f"""{_CLEAN}
SELECT payer_id, claim_risk_tier, pending_age_bucket, count(*) AS pending_claims,
       {_BILLED} AS total_at_risk, {mean(f"{TODAY} - submission_date")} AS avg_age_days,
       max({TODAY} - submission_date)::INT AS max_age_days
FROM clean WHERE {_PENDING} GROUP BY 1, 2, 3
"""

FINANCIAL_SUMMARY = f"""{_CLEAN}
SELECT {_BILLED} AS total_billed, {_PAID} AS total_approved,
       {sum_amount_sql("claim_amount", _DENIED)} AS total_denied,
       {sum_amount_sql("claim_amount", _PENDING)} AS total_pending,
       {sum_amount_sql("payment_gap", _UNDERPAID)} AS total_underpaid,
       {rounded_quotient_sql(f"100 * {_PAID}", _BILLED, 1)} AS collection_ratio_pct
FROM clean
"""

STATUS_SHARE = f"""{_CLEAN}
SELECT status, count(*) AS count, {rounded_quotient_sql("100 * count(*)", "sum(count(*)) OVER ()", 1)} AS pct
FROM clean WHERE status IS NOT NULL GROUP BY 1 ORDER BY 2 DESC
"""

RECENT_MONTHLY_VOLUME = f"""{_CLEAN}
SELECT year_month, count(*) AS total, {count_if_sql(_APPROVED)} AS approved,
       100 * approved / total AS approval_rate
FROM clean WHERE year_month IS NOT NULL GROUP BY 1
QUALIFY row_number() OVER (ORDER BY year_month DESC) <= 18 ORDER BY 1
"""

MEDIAN_TAT_BY_TYPE = f"""{_CLEAN}
SELECT claim_type, {_MEDIAN} AS median_tat
FROM clean WHERE processing_days IS NOT NULL AND claim_type IS NOT NULL GROUP BY 1 ORDER BY 2
"""

TOP_DENIAL_REASONS = f"""{_CLEAN}
SELECT denial_reason, count(*) AS count, substring(denial_reason, 1, 35) AS label
FROM clean WHERE {_DENIED} GROUP BY 1
QUALIFY row_number() OVER (ORDER BY count(*) DESC, denial_reason) <= 6 ORDER BY 2
"""

SLA_BREACH_BY_TYPE = f"""{_CLEAN}
SELECT claim_type, 100 * {count_if_sql(_BREACH)} / count(*) AS breach_rate_pct,
       if(breach_rate_pct <= 15, 'green', if(breach_rate_pct <= 30, 'yellow', 'red')) AS band
FROM clean WHERE claim_type IS NOT NULL GROUP BY 1 ORDER BY 2 DESC
"""

DENIED_VALUE_BY_PAYER = f"""{_CLEAN}
SELECT payer_name, {_BILLED} AS denied_amount
FROM clean WHERE {_DENIED} AND payer_name IS NOT NULL GROUP BY 1 ORDER BY 2
"""
