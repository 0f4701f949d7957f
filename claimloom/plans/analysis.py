"""Analysis job that builds all reports and BI exports from the clean table."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from claimloom.operators.joins import measure
from claimloom.plans.database_load import read_clean_claims
from claimloom.plans.etl import run_etl
from claimloom.reports.analysis import (
    dashboard,
    denials,
    kpis,
    leakage,
    performance,
    turnaround,
)
from claimloom.reports.analysis.pooling import preaggregate_claims
from claimloom.session import concurrently, materialise
from claimloom.sources import exports
from claimloom.sources.database import Database
from claimloom.sources.store import ClaimStore
from claimloom.sources.tables import Table

EXPORTS = {
    exports.MASTER_EXPORT: exports.master_claims,
    "pbi_provider_performance": performance.provider_performance,
    "pbi_payer_performance": performance.payer_performance,
    "pbi_diagnosis_performance": performance.diagnosis_performance,
    "pbi_denial_analysis": denials.denial_analysis,
    "pbi_errors_by_provider": denials.errors_by_provider,
    "pbi_denial_trend": denials.denial_trend,
    "pbi_tat_matrix": turnaround.tat_matrix,
    "pbi_monthly_tat": turnaround.monthly_tat,
    "pbi_sla_compliance": turnaround.sla_compliance,
    "pbi_financial_leakage": leakage.financial_leakage,
    "pbi_pending_risk": leakage.pending_risk,
}

DASHBOARD_TABLES = {
    "headline_kpis": kpis.headline_kpis,
    "denial_pareto": denials.denial_pareto,
    "tat_distribution": turnaround.tat_distribution,
    "financial_summary": leakage.financial_summary,
    "status_share": dashboard.status_share,
    "recent_monthly_volume": dashboard.recent_monthly_volume,
    "median_tat_by_type": dashboard.median_tat_by_type,
    "top_denial_reasons": dashboard.top_denial_reasons,
    "sla_breach_by_type": dashboard.sla_breach_by_type,
    "denied_value_by_payer": dashboard.denied_value_by_payer,
}

# Maps the grouping columns of each pre-aggregate to the reports derived from it.
_REPORTS_BY_GRAIN = {
    ("denial_reason",): ("pbi_denial_analysis", "denial_pareto", "top_denial_reasons"),
    ("year_month", "claim_type"): (
        "headline_kpis",
        "pbi_denial_trend",
        "pbi_tat_matrix",
        "pbi_monthly_tat",
        "pbi_sla_compliance",
        "tat_distribution",
        "status_share",
        "recent_monthly_volume",
        "median_tat_by_type",
        "sla_breach_by_type",
    ),
    ("payer_id", "payer_name", "payer_type"): (
        "pbi_payer_performance",
        "pbi_financial_leakage",
        "financial_summary",
        "denied_value_by_payer",
    ),
    ("diagnosis_category", "claim_risk_tier"): (
        "pbi_diagnosis_performance",
        "pbi_pending_risk",
    ),
}

# The column summed for each export's control total. Defaults to ``total_claims``.
_CONTROL_COLUMNS = {
    exports.MASTER_EXPORT: "sla_breach",
    "pbi_denial_analysis": "count",
    "pbi_errors_by_provider": "error_count",
    "pbi_denial_trend": "denials",
    "pbi_tat_matrix": "count",
    "pbi_sla_compliance": "total",
    "pbi_financial_leakage": "claims",
    "pbi_pending_risk": "count",
}


def run_analysis(clean: DataFrame, output_dir: str) -> dict[str, Table]:
    """Overwrite the twelve CSV exports ``<output_dir>/<name>`` and the ``<output_dir>/dashboard`` tables.

    Returns the dashboard tables by name. ``clean`` should be the stored table, as it is scanned
    eight times with column pruning: for four pre-aggregates, the master export, the two provider
    reports, and the distinct counts.
    """
    spark = clean.sparkSession
    reports = EXPORTS | DASHBOARD_TABLES
    reports["headline_kpis"] = partial(kpis.headline_kpis, clean)
    tables = {
        name: Table(spark, f"{output_dir}/dashboard/{name}")
        for name in DASHBOARD_TABLES
    }
    outputs = tables | {
        name: exports.Export(spark, f"{output_dir}/{name}") for name in EXPORTS
    }

    def write_report(name: str, claims: DataFrame) -> None:
        outputs[name].replace(reports[name](claims))

    def write_reports_for_grain(keys: tuple[str, ...]) -> None:
        sized_table = measure(preaggregate_claims(clean, *keys), "pool")
        # Coalesce a small pre-aggregate to one partition so its reports need no shuffle.
        aggregated_df = (
            sized_table.table.coalesce(1) if sized_table.is_small else sized_table.table
        )
        concurrently(
            spark,
            [
                partial(write_report, name, aggregated_df)
                for name in _REPORTS_BY_GRAIN[keys]
            ],
        )

    direct_reports = [
        name
        for name in reports
        if not any(name in names for names in _REPORTS_BY_GRAIN.values())
    ]
    jobs = [partial(write_reports_for_grain, keys) for keys in _REPORTS_BY_GRAIN]
    concurrently(
        spark, jobs + [partial(write_report, name, clean) for name in direct_reports]
    )
    return tables


def run_analysis_from_database(database: Database, output_dir: str) -> dict[str, Table]:
    """Read the clean table from a database and pass it to :func:`run_analysis`.

    The table is read once in full, so all reports use a consistent snapshot and string comparisons
    follow Spark's semantics rather than the database's collation.
    """
    return run_analysis(
        materialise(read_clean_claims(database), "claims-clean"), output_dir
    )


def refresh_bi_exports(raw: DataFrame, location: str, as_of: date) -> dict[str, Table]:
    """Run the scheduled refresh: load the feed into ``location``, then overwrite its exports."""
    run_etl(raw, location, as_of)
    return run_analysis(ClaimStore(raw.sparkSession, location).clean.read(), location)


def export_receipts(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read each export back from ``output_dir`` and return its size and control total."""
    control_cols = {
        name: _CONTROL_COLUMNS.get(name, "total_claims") for name in EXPORTS
    }
    return exports.receipts(spark, output_dir, control_cols)
