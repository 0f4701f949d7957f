"""DuckDB reference queries for the warehouse reports."""

from claimloom.queries.sql_parts import (
    TAT,
    TODAY,
    VALID_CHANGES,
    mean,
    sum_amount_sql,
    rate_sql,
    rounded_quotient_sql,
    count_if_sql,
)

_APPROVED = "status = 'Approved'"
_DENIED = "status = 'Denied'"
_PENDING = "status = 'Pending'"
_UNDERPAID = "status = 'Approved' AND approved_amount < claim_amount * 0.8"
_MONTH = "date_trunc('month', service_date)::DATE"
_CODES = "(SELECT DISTINCT ON (icd10_code) * FROM diagnosis_codes ORDER BY code_id)"

STATUS_DISTRIBUTION = f"""
SELECT status, count(*) AS total_claims,
       {rounded_quotient_sql("100 * count(*)", "sum(count(*)) OVER ()")} AS pct_of_total,
       {mean("claim_amount")} AS avg_claim_amount,
       {sum_amount_sql("claim_amount")} AS total_billed, {sum_amount_sql("approved_amount")} AS total_approved
FROM claims GROUP BY status ORDER BY total_claims DESC
"""

MONTHLY_TREND = f"""
WITH months AS (
    SELECT {_MONTH} AS month, count(*) AS total_claims, {count_if_sql(_APPROVED)} AS approved_claims,
           {count_if_sql(_DENIED)} AS denied_claims, {count_if_sql(_PENDING)} AS pending_claims,
           {sum_amount_sql("claim_amount")} AS total_billed, {mean("claim_amount")} AS avg_claim_amount,
           {rate_sql(_APPROVED)} AS approval_rate_pct
    FROM claims GROUP BY 1),
compared AS (
    SELECT *, lag(total_claims) OVER (ORDER BY month) AS last_total,
           approved_claims * last_total
               - lag(approved_claims) OVER (ORDER BY month) * total_claims AS gain
    FROM months)
SELECT * EXCLUDE (last_total, gain), total_claims - last_total AS mom_volume_change,
       {rounded_quotient_sql("100 * gain", "total_claims * last_total")} AS mom_approval_rate_change
FROM compared ORDER BY month
"""

APPROVAL_RATE_CHANGE = f"""
SELECT *, approval_rate - lag(approval_rate) OVER (ORDER BY month) AS mom_change
FROM (SELECT {_MONTH} AS month, 100 * {count_if_sql(_APPROVED)} / count(*) AS approval_rate
      FROM claims GROUP BY 1)
"""

EXECUTIVE_KPIS = f"""
SELECT count(*) AS total_claims, {count_if_sql(_APPROVED)} AS approved, {count_if_sql(_DENIED)} AS denied,
       {count_if_sql(_PENDING)} AS pending, {rate_sql(_APPROVED)} AS approval_rate_pct,
       {rate_sql(_DENIED)} AS denial_rate_pct, {mean(TAT, 1)} AS avg_tat_days,
       sum(claim_amount)::DECIMAL(22, 2) AS total_billed,
       sum(approved_amount)::DECIMAL(22, 2) AS total_approved,
       {rounded_quotient_sql("100 * sum(approved_amount)", "sum(claim_amount)")} AS collection_ratio_pct,
       {mean("claim_amount")} AS avg_claim_value, count(DISTINCT provider_id) AS active_providers,
       count(DISTINCT payer_id) AS active_payers, count(DISTINCT patient_id) AS unique_patients
FROM claims
"""

PATIENT_COHORT_OUTCOMES = f"""
WITH aged AS (
    SELECT *, year(service_date) - year(date_of_birth)
              - (strftime(service_date, '%m%d') < strftime(date_of_birth, '%m%d'))::INT AS years
    FROM claims JOIN patients USING (patient_id))
SELECT insurance_type, gender,
       CASE WHEN date_of_birth <= service_date THEN years // 10 * 10 END::INT AS age_decade,
       count(DISTINCT patient_id) AS unique_patients, count(*) AS total_claims,
       {sum_amount_sql("claim_amount")} AS total_billed, {rate_sql(_DENIED)} AS denial_rate_pct,
       {mean(TAT)} AS avg_tat_days
FROM aged GROUP BY 1, 2, 3
"""

TAT_PERCENTILES = f"""
SELECT claim_type, status, count(*) AS claim_count, {mean(TAT, 1)} AS avg_tat_days,
       quantile_cont({TAT}, 0.5) AS median_tat_days,
       round(quantile_cont({TAT}, 0.9), 1) AS p90_tat_days,
       min({TAT})::INT AS min_days, max({TAT})::INT AS max_days
FROM claims WHERE decision_date IS NOT NULL
GROUP BY 1, 2 ORDER BY claim_type NULLS LAST, avg_tat_days DESC
"""

SLA_BREACHES = f"""
SELECT claim_type, count(*) AS total_claims, {count_if_sql("excess > 0")} AS sla_breaches,
       {rate_sql("excess > 0")} AS breach_rate_pct,
       {mean("CASE WHEN excess > 0 THEN excess END", 1)} AS avg_days_over_sla
FROM (SELECT claim_type,
             {TAT} - CASE claim_type WHEN 'Emergency' THEN 10 WHEN 'Inpatient' THEN 20 ELSE 30 END
                 AS excess
      FROM claims WHERE decision_date IS NOT NULL)
GROUP BY 1 ORDER BY breach_rate_pct DESC
"""

DECISION_CURVE = f"""
WITH waits AS (
    SELECT payer_id, coalesce(decision_date <= {TODAY}, false) AS ended,
           (if(ended, decision_date, {TODAY}) - submission_date)::INT AS days
    FROM claims
    WHERE decision_date IS NOT NULL OR coalesce(status, '') NOT IN ('Approved', 'Denied')),
steps AS (SELECT payer_id, days, count(*) AS decided FROM waits WHERE ended GROUP BY ALL),
counted AS (
    SELECT payer_id, days,
           (SELECT count(*) FROM waits WHERE waits.payer_id IS NOT DISTINCT FROM steps.payer_id
                                         AND waits.days >= steps.days) AS waiting,
           decided
    FROM steps WHERE days >= 0)
SELECT *, 1 - product(1 - decided / waiting) OVER earlier AS share_decided
FROM counted WINDOW earlier AS (PARTITION BY payer_id ORDER BY days)
"""


def _backfit_sql(sweeps: int) -> str:
    query = "SELECT * FROM usable"
    for effect, factor_col in [
        ("a", "payer_id"),
        ("b", "claim_type"),
        ("c", "provider_id"),
    ] * sweeps:
        other_effects = " - ".join(name for name in "abc" if name != effect)
        update_expr = f"avg(days - overall - {other_effects}) OVER (PARTITION BY {factor_col}) AS {effect}"
        query = f"SELECT * REPLACE ({update_expr}) FROM ({query})"
    return query


BOTTLENECK_ATTRIBUTION = f"""
WITH usable AS (
    SELECT payer_id, claim_type, provider_id, {TAT} AS days, avg({TAT}) OVER () AS overall,
           0 AS a, 0 AS b, 0 AS c
    FROM claims
    WHERE payer_id IS NOT NULL AND claim_type IS NOT NULL AND provider_id IS NOT NULL
      AND {TAT} >= 0),
fitted AS ({_backfit_sql(10)}),
members AS (
    SELECT 'payer' AS factor, payer_id::VARCHAR AS member, days, overall + a AS net FROM fitted
    UNION ALL SELECT 'claim_type', claim_type, days, overall + b FROM fitted
    UNION ALL SELECT 'provider', provider_id::VARCHAR, days, overall + c FROM fitted)
SELECT factor, member, count(*) AS total_claims, avg(days) AS avg_tat_days,
       max(net) AS adjusted_tat_days
FROM members GROUP BY ALL
"""

PROVIDER_RANKING = f"""
WITH totals AS (
    SELECT provider_id, provider_name, specialty, state, count(*) AS total_claims,
           {mean(TAT, 1)} AS avg_tat_days, {mean("claim_amount")} AS avg_claim_amount,
           {rate_sql(_DENIED)} AS denial_rate_pct, {count_if_sql(_DENIED)} / count(*) AS denial_rate
    FROM providers JOIN claims USING (provider_id)
    WHERE decision_date IS NOT NULL GROUP BY 1, 2, 3, 4)
SELECT * EXCLUDE (denial_rate), rank() OVER (ORDER BY avg_tat_days) AS tat_rank_best,
       rank() OVER (ORDER BY denial_rate) AS denial_rank_best,
       (ntile(4) OVER (ORDER BY avg_tat_days, provider_id))::INT AS tat_quartile
FROM totals ORDER BY avg_tat_days
"""

PROVIDER_TAT_QUARTILES = f"""
SELECT provider_name, {mean(TAT, 1)} AS avg_tat_days,
       rank() OVER (ORDER BY sum({TAT}) / count({TAT}) NULLS LAST) AS tat_rank,
       (ntile(4) OVER (ORDER BY sum({TAT}) / count({TAT}) NULLS LAST, provider_name))::INT
           AS tat_quartile
FROM providers JOIN claims USING (provider_id) GROUP BY provider_name
"""

PAYER_SCORECARD = f"""
WITH totals AS (
    SELECT payer_id, payer_name, payer_type, count(*) AS total_claims,
           {mean(TAT, 1)} AS avg_tat_days, {mean("claim_amount")} AS avg_claim_amount,
           {sum_amount_sql("claim_amount")} AS total_billed,
           sum(approved_amount)::DECIMAL(22, 2) AS total_approved,
           {rounded_quotient_sql("100 * sum(approved_amount)", "sum(claim_amount)")} AS payment_ratio_pct,
           {rate_sql(_APPROVED)} AS approval_rate_pct, {rate_sql(_DENIED)} AS denial_rate_pct,
           {count_if_sql(_APPROVED)} / count(*) AS approval_rate
    FROM payers JOIN claims USING (payer_id) GROUP BY 1, 2, 3)
SELECT * EXCLUDE (approval_rate),
       (rank() OVER (ORDER BY avg_tat_days NULLS LAST)
        + rank() OVER (ORDER BY approval_rate DESC)) / 2 AS composite_score
FROM totals ORDER BY composite_score
"""

DENIAL_IMPACT = f"""
SELECT denial_reason, count(*) AS denial_count,
       {rounded_quotient_sql("100 * count(*)", "sum(count(*)) OVER ()")} AS pct_of_denials,
       {sum_amount_sql("claim_amount")} AS total_denied_amount, {mean("claim_amount")} AS avg_denied_amount,
       (sum(sum(claim_amount)) OVER (ORDER BY sum(claim_amount) DESC, denial_reason))
           ::DECIMAL(22, 2) AS cumulative_denied_amount
FROM claims WHERE {_DENIED} AND denial_reason IS NOT NULL
GROUP BY 1 ORDER BY total_denied_amount DESC, denial_reason
"""

RESUBMISSION_SUCCESS = f"""
WITH pairs AS (
    SELECT earlier.claim_id, earlier.denial_reason, later.status, later.approved_amount
    FROM claims earlier JOIN claims later USING (patient_id, provider_id, icd10_code)
    WHERE earlier.status = 'Denied' AND later.status IN ('Approved', 'Pending', 'Denied')
      AND earlier.submission_date < later.submission_date)
SELECT denial_reason, count(DISTINCT claim_id) AS total_resubmissions,
       {count_if_sql(_APPROVED)} AS successful, {count_if_sql(_DENIED)} AS still_denied,
       {rate_sql(_APPROVED)} AS success_rate_pct,
       sum(if({_APPROVED}, approved_amount, NULL))::DECIMAL(22, 2) AS recovered_amount
FROM pairs GROUP BY 1 ORDER BY total_resubmissions DESC
"""

RESUBMISSION_CHAINS = """
WITH RECURSIVE linked AS (
    SELECT *, CASE WHEN lag(status) OVER episode = 'Denied'
                    AND lag(submission_date) OVER episode < submission_date
                   THEN lag(claim_id) OVER episode END AS continues
    FROM claims
    WHERE patient_id IS NOT NULL AND provider_id IS NOT NULL AND icd10_code IS NOT NULL
      AND status IN ('Approved', 'Pending', 'Denied')
    WINDOW episode AS (
        PARTITION BY patient_id, provider_id, icd10_code ORDER BY submission_date, claim_id)),
walked(first_id, last_id, attempts) AS (
    SELECT claim_id, claim_id, 1::BIGINT FROM linked WHERE continues IS NULL AND status = 'Denied'
    UNION ALL
    SELECT first_id, claim_id, attempts + 1 FROM walked JOIN linked ON continues = last_id)
SELECT first_id AS first_claim_id, head.denial_reason, head.claim_amount AS denied_amount,
       last_id AS last_claim_id, tail.status AS final_status, attempts,
       (tail.submission_date - head.submission_date)::INT AS days_elapsed,
       if(tail.status = 'Approved', tail.approved_amount, NULL) AS recovered_amount
FROM walked JOIN claims head ON head.claim_id = first_id JOIN claims tail ON tail.claim_id = last_id
QUALIFY attempts = max(attempts) OVER (PARTITION BY first_id)
"""

ERROR_RESOLUTION = f"""
SELECT error_type, error_severity, count(DISTINCT claim_id) AS affected_claims,
       count(*) AS total_errors, count(resolved_at) AS resolved_errors,
       {count_if_sql("resolved_at IS NULL")} AS open_errors,
       {rate_sql("resolved_at IS NOT NULL", 1)} AS resolution_rate_pct,
       {rounded_quotient_sql("sum(micros)", "count(micros) * 3600000000", 1)} AS avg_resolution_hours
FROM (SELECT *, epoch_us(resolved_at) - epoch_us(detected_at) AS micros FROM claim_errors)
GROUP BY 1, 2
ORDER BY list_position(['Critical', 'Major', 'Minor'], error_severity), affected_claims DESC
"""

ERROR_IMPACT = f"""
SELECT kinds.claim_id IS NOT NULL AS has_ticket, error_type, count(*) AS total_claims,
       {sum_amount_sql("claim_amount")} AS total_billed, {sum_amount_sql("claim_amount", _DENIED)} AS denied_amount,
       {rate_sql(_DENIED)} AS denial_rate_pct, {mean(TAT)} AS avg_tat_days
FROM claims LEFT JOIN (SELECT DISTINCT claim_id, error_type FROM claim_errors) kinds
    ON kinds.claim_id = claims.claim_id
GROUP BY 1, 2
"""

REPEATED_ERRORS = f"""
WITH tickets AS (
    SELECT *, count(*) OVER (PARTITION BY claim_id, error_type) AS alike,
           EXISTS (SELECT 1 FROM claim_errors other
                   WHERE other.claim_id = this.claim_id AND other.error_id <> this.error_id
                     AND other.error_type IS NOT DISTINCT FROM this.error_type
                     AND other.resolved_at < this.detected_at) AS reopened
    FROM claim_errors this)
SELECT provider_id, error_type, count(*) AS tickets, count(DISTINCT claim_id) AS affected_claims,
       count(*) - count(DISTINCT claim_id) AS repeat_tickets,
       {count_if_sql("reopened")} AS reopened_tickets, max(alike) AS max_tickets_per_claim
FROM tickets JOIN claims USING (claim_id) GROUP BY 1, 2 HAVING repeat_tickets > 0
"""

PENDING_BOTTLENECKS = f"""
SELECT claim_id, ({TODAY} - submission_date)::INT AS days_pending, claim_amount, claim_type,
       provider_name, payer_name, category AS diagnosis_category,
       (SELECT count(*) FROM claim_errors
        WHERE claim_errors.claim_id = claims.claim_id AND resolved_at IS NULL) AS error_count,
       if(days_pending <= 30, 'MEDIUM', if(days_pending <= 45, 'HIGH', 'CRITICAL')) AS priority_flag
FROM claims JOIN providers USING (provider_id) JOIN payers USING (payer_id)
    LEFT JOIN {_CODES} USING (icd10_code)
WHERE {_PENDING} AND {TODAY} - submission_date > 15
ORDER BY 2 DESC, 8 DESC
"""

PENDING_BACKLOG_DAILY = f"""
WITH calendar AS (
    SELECT payer_id,
           unnest(generate_series(DATE '2023-01-01', {TODAY}, INTERVAL 1 DAY))::DATE AS backlog_date
    FROM (SELECT DISTINCT payer_id FROM claims))
SELECT calendar.payer_id, backlog_date, count(claim_id) AS open_claims,
       {sum_amount_sql("claim_amount")} AS open_amount,
       {count_if_sql("backlog_date - submission_date > 15")} AS stuck_claims
FROM calendar LEFT JOIN claims
    ON claims.payer_id IS NOT DISTINCT FROM calendar.payer_id AND submission_date <= backlog_date
   AND coalesce(decision_date, DATE '9999-12-31') > backlog_date
GROUP BY 1, 2
"""

UNDERPAYMENT_LEAKAGE = f"""
SELECT claim_type, category AS diagnosis_category, payer_name, count(*) AS underpaid_claims,
       {sum_amount_sql("gap")} AS total_leakage, {mean("gap_pct")} AS avg_underpayment_pct,
       max(gap) AS max_single_gap
FROM (SELECT *, claim_amount - approved_amount AS gap,
             {rounded_quotient_sql("100 * gap", "claim_amount")}::DECIMAL(18, 2) AS gap_pct
      FROM claims WHERE {_UNDERPAID})
    SEMI JOIN providers USING (provider_id) JOIN payers USING (payer_id)
    LEFT JOIN {_CODES} USING (icd10_code)
GROUP BY 1, 2, 3 ORDER BY total_leakage DESC
"""

DOUBLE_PAYMENTS = f"""
SELECT payer_id, patient_id, provider_id, service_date, claim_amount, count(*) AS payments,
       min(claim_id) AS first_claim_id, max(claim_id) AS last_claim_id,
       {sum_amount_sql("approved_amount")} AS total_paid,
       (total_paid - max(approved_amount))::DECIMAL(22, 2) AS overpaid
FROM claims
WHERE {_APPROVED} AND approved_amount > 0
  AND payer_id IS NOT NULL AND patient_id IS NOT NULL AND provider_id IS NOT NULL
GROUP BY 1, 2, 3, 4, 5 HAVING payments > 1 ORDER BY overpaid DESC
"""

REVENUE_AT_RISK_ROLLUP = f"""
SELECT CASE grouping(payer_type, payer_id, month)
           WHEN 0 THEN 'month' WHEN 1 THEN 'payer' WHEN 3 THEN 'payer_type' ELSE 'total'
       END AS level,
       payer_type, payer_id, month, count(*) AS total_claims,
       {sum_amount_sql("claim_amount")} AS total_billed, {sum_amount_sql("approved_amount")} AS total_approved,
       {sum_amount_sql("claim_amount", _DENIED)} AS total_denied,
       {sum_amount_sql("claim_amount", _PENDING)} AS total_pending,
       {sum_amount_sql("claim_amount - approved_amount", _UNDERPAID)} AS total_underpaid
FROM (SELECT *, {_MONTH} AS month FROM claims) LEFT JOIN payers USING (payer_id)
GROUP BY ROLLUP (payer_type, payer_id, month)
"""

CLAIM_STATUS_HISTORY = f"""
WITH states AS (
    SELECT claim_id, change_id, changed_at, operation = 'DELETE' AS is_deleted,
           if(operation = 'DELETE', NULL, status) AS status
    FROM ({VALID_CHANGES})),
marked AS (
    SELECT *, (lag(is_deleted) OVER log IS DISTINCT FROM is_deleted
               OR lag(status) OVER log IS DISTINCT FROM status)::INT AS starts
    FROM states WINDOW log AS (PARTITION BY claim_id ORDER BY change_id)),
numbered AS (
    SELECT *, (sum(starts) OVER (PARTITION BY claim_id ORDER BY change_id))::INT AS version_no
    FROM marked)
SELECT claim_id, version_no, status, is_deleted, min(change_id) AS first_change_id,
       count(*) AS change_count, arg_min(changed_at, change_id) AS valid_from,
       lead(arg_min(changed_at, change_id)) OVER (PARTITION BY claim_id ORDER BY version_no)
           AS valid_to
FROM numbered GROUP BY 1, 2, 3, 4
"""
