"""Shared SQL fragments for the DuckDB reference queries.

The queries favour simplicity, using self-joins and unpartitioned windows, and share no code with
the Spark implementation so that they can validate it independently.
"""

TODAY = "DATE '2025-01-05'"

TAT = "(decision_date - submission_date)"

SLA = """CASE claim_type
    WHEN 'Emergency' THEN 10 WHEN 'Pharmacy' THEN 15 WHEN 'Inpatient' THEN 20 ELSE 30 END"""

BAD_CODE = (
    r"NOT coalesce(regexp_full_match(icd10_code, '[A-Z][0-9]{2}(\.[0-9]+)?'), false)"
)

BAD_STATUS = (
    "coalesce(status, '') NOT IN ('Approved', 'Denied', 'Pending', 'Resubmitted')"
)

VALID_CHANGES = """
SELECT DISTINCT * FROM claim_changes
WHERE operation = 'DELETE'
   OR (operation IN ('INSERT', 'UPDATE')
       AND service_date IS NOT NULL AND submission_date IS NOT NULL AND claim_amount IS NOT NULL)
"""


def count_if_sql(condition: str) -> str:
    """Build SQL that counts the rows matching a condition."""
    return f"count(*) FILTER (WHERE {condition})"


def sum_amount_sql(amount: str, condition: str = "true") -> str:
    """Build SQL that sums an amount over the rows matching a condition, defaulting to 0."""
    return f"coalesce(sum({amount}) FILTER (WHERE {condition}), 0)::DECIMAL(22, 2)"


def rounded_quotient_sql(numerator: str, denominator: str, scale: int = 2) -> str:
    """Build SQL for a quotient rounded half away from zero.

    Uses integer arithmetic because decimal division in DuckDB is inexact.
    """
    num, denom = (
        f"(({x})::DECIMAL(34, 2) * 100)::HUGEINT" for x in (numerator, denominator)
    )
    factor = 10**scale
    magnitude = (
        f"((2 * {factor} * abs({num}) + abs({denom})) // nullif(2 * abs({denom}), 0))"
    )
    return f"((sign({num}) * sign({denom}) * {magnitude})::DOUBLE / {factor})"


def mean(expr: str, scale: int = 2) -> str:
    """Build SQL for the rounded mean of the non-null values."""
    return rounded_quotient_sql(f"sum({expr})", f"count({expr})", scale)


def rate_sql(condition: str, scale: int = 2) -> str:
    """Build SQL for the rounded percentage of rows matching a condition."""
    return rounded_quotient_sql(f"100 * {count_if_sql(condition)}", "count(*)", scale)


def parse_date_sql(expr: str) -> str:
    """Build SQL that parses a YYYY-MM-DD string as a date, yielding null if it is invalid."""
    is_iso = f"regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND {expr} >= '0001'"
    return f"CASE WHEN {is_iso} THEN try_cast({expr} AS DATE) END"


def with_parsed_dates_sql(source: str) -> str:
    """Build a query that selects from ``source`` and parses its three date columns."""
    return f"""
    SELECT * REPLACE (
        {parse_date_sql("service_date")} AS service_date,
        {parse_date_sql("submission_date")} AS submission_date,
        {parse_date_sql("decision_date")} AS decision_date)
    FROM {source}"""
