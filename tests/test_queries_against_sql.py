"""Check that each built-in query with a SQL equivalent matches DuckDB's values and types."""

from collections.abc import Mapping
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from claimloom.queries import (
    analysis,
    analysis_sql,
    cleaning,
    cleaning_sql,
    loads,
    loads_sql,
    publishing,
    publishing_sql,
    quality,
    quality_sql,
    streams,
    streams_sql,
    warehouse,
    warehouse_sql,
)
from claimloom.queries.catalog import QUERIES, discover_queries
from claimloom.session import overridden
from tests.support import (
    LARGE_TABLE_SETTINGS,
    assert_same_rows,
    run_sql,
    lower_size_thresholds,
)

SQL_MODULES = {
    cleaning: cleaning_sql,
    quality: quality_sql,
    warehouse: warehouse_sql,
    analysis: analysis_sql,
    loads: loads_sql,
    publishing: publishing_sql,
    streams: streams_sql,
}

# These queries depend on the current time or are approximate, so they are tested separately.
QUERIES_WITHOUT_SQL = {
    "append_audit_log",
    "approx_impute_amounts",
    "approx_payer_percentiles",
    "approx_unique_patients",
}

# Columns used to verify row order for reports that return sorted results.
SORT_COLUMNS = {
    "status_distribution": ["total_claims"],
    "monthly_trend": ["month"],
    "tat_percentiles": ["claim_type", "avg_tat_days"],
    "sla_breaches": ["breach_rate_pct"],
    "provider_ranking": ["avg_tat_days"],
    "payer_scorecard": ["composite_score"],
    "denial_impact": ["total_denied_amount", "denial_reason"],
    "error_resolution": ["affected_claims"],
    "pending_bottlenecks": ["days_pending", "error_count"],
    "underpayment_leakage": ["total_leakage"],
    "double_payments": ["overpaid"],
    "resubmission_success": ["total_resubmissions"],
    "provider_performance": ["avg_tat_days"],
    "payer_performance": ["avg_tat_days"],
    "diagnosis_performance": ["avg_tat_days"],
    "claim_type_performance": ["avg_tat_days"],
    "denial_analysis": ["count"],
    "errors_by_provider": ["error_count"],
    "denial_trend": ["year_month"],
    "filing_delay_outcomes": ["payer_id", "filing_delay"],
    "tat_matrix": ["claim_type", "status"],
    "monthly_tat": ["year_month"],
    "tat_distribution": ["bucket_no"],
    "sla_compliance": ["claim_type"],
    "financial_leakage": ["total_gap"],
    "pending_risk": ["claim_risk_tier"],
    "status_share": ["count"],
    "recent_monthly_volume": ["year_month"],
    "median_tat_by_type": ["median_tat"],
    "top_denial_reasons": ["count"],
    "sla_breach_by_type": ["breach_rate_pct"],
    "denied_value_by_payer": ["denied_amount"],
}

# Queries that use a different plan for large tables or perform date/time calculations.
SIZE_DEPENDENT_QUERIES = [
    "clean_claims",
    "duplicate_claims",
    "duplicate_clusters",
    "attribute_conflicts",
    "check_foreign_keys",
    "patient_cohort_outcomes",
    "bottleneck_attribution",
    "provider_ranking",
    "provider_tat_quartiles",
    "denial_impact",
    "denial_pareto",
    "error_resolution",
    "repeated_errors",
    "pending_bottlenecks",
    "pending_backlog_daily",
    "underpayment_leakage",
    "claim_status_history",
    "run_etl_from_csv",
    "build_star_schema",
    "load_warehouse",
    "rejected_claims",
    "stream_daily_quality",
    "stream_claim_tickets",
]

SQL_BY_QUERY = {
    name: getattr(sql_module, name.upper())
    for module, sql_module in SQL_MODULES.items()
    for name in discover_queries(module)
    if name not in QUERIES_WITHOUT_SQL
}


def get_selected_queries(request: pytest.FixtureRequest) -> list[str]:
    """Return the query names for the selected tests that use the requesting fixture."""
    test_items = (
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    )
    return [item.callspec.params["name"] for item in test_items]


def run_queries_concurrently(
    spark: SparkSession, names: list[str], data_dir: str, settings: Mapping[str, str]
) -> dict[str, Future]:
    """Run queries concurrently in separate sessions, since one small query uses few cores."""

    def run_query(name: str) -> pa.Table:
        session = spark.newSession()
        with overridden(session, settings):
            return QUERIES[name](session, data_dir).toArrow()

    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(run_query, name) for name in reversed(names)}


@pytest.fixture(scope="module")
def on_awkward(request, spark, awkward_dir):
    return run_queries_concurrently(
        spark, get_selected_queries(request), awkward_dir, {}
    )


@pytest.fixture(scope="module")
def on_empty(request, spark, empty_dir):
    return run_queries_concurrently(spark, get_selected_queries(request), empty_dir, {})


@pytest.fixture(scope="module")
def as_if_large(request, spark, awkward_dir):
    settings = LARGE_TABLE_SETTINGS | {
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.ansi.enabled": "false",
    }
    with pytest.MonkeyPatch.context() as patch:
        lower_size_thresholds(patch)
        return run_queries_concurrently(
            spark, get_selected_queries(request), awkward_dir, settings
        )


@pytest.mark.parametrize("name", SQL_BY_QUERY)
def test_matches_sql_on_edge_case_tables(name, on_awkward, awkward_dir):
    result = on_awkward[name].result()
    assert result.num_rows > 0
    assert_same_rows(
        result, run_sql(SQL_BY_QUERY[name], awkward_dir), SORT_COLUMNS.get(name, ())
    )


@pytest.mark.parametrize("name", SQL_BY_QUERY)
def test_matches_sql_on_empty_tables(name, on_empty, empty_dir):
    assert_same_rows(on_empty[name].result(), run_sql(SQL_BY_QUERY[name], empty_dir))


@pytest.mark.parametrize("name", SIZE_DEPENDENT_QUERIES)
def test_matches_sql_with_large_table_plans_and_non_default_config(
    name, as_if_large, awkward_dir
):
    expected = run_sql(SQL_BY_QUERY[name], awkward_dir)
    assert_same_rows(as_if_large[name].result(), expected, SORT_COLUMNS.get(name, ()))
