"""Build and validate the star schema, and run its reports."""

from collections.abc import Callable, Mapping, Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from claimloom.clock import now
from claimloom.functions.claims import processing_days
from claimloom.operators import admission, constraints, star
from claimloom.reports.warehouse import (
    backlog,
    denials,
    overview,
    rankings,
    revenue,
    tickets,
    turnaround,
)
from claimloom.session import concurrently, materialise
from claimloom.sources.inputs import WAREHOUSE_TABLES
from claimloom.sources.tables import Table


def _build_and_write_tables(
    spark: SparkSession, location: str, builders: Mapping[str, Callable[[], DataFrame]]
) -> dict[str, DataFrame]:
    """Build and overwrite ``<location>/<name>`` for each name, and return the stored tables."""

    def write_table(name: str) -> DataFrame:
        return Table(spark, f"{location}/{name}").replace(builders[name]())

    return dict(
        zip(
            builders,
            concurrently(spark, [partial(write_table, name) for name in builders]),
        )
    )


def build_star_schema(clean_df: DataFrame, location: str) -> dict[str, DataFrame]:
    """Rebuild the seven warehouse tables from the stored clean table, and return them.

    Rows missing a required value are written to an additional table, ``incomplete_claims``.
    """
    loaded_at = now()
    builders = {
        name: partial(star.star_table, clean_df, name, loaded_at)
        for name in WAREHOUSE_TABLES
    }
    builders["incomplete_claims"] = partial(star.incomplete_claims, clean_df)
    return _build_and_write_tables(clean_df.sparkSession, location, builders)


def load_warehouse(
    tables: Mapping[str, DataFrame], location: str
) -> dict[str, DataFrame]:
    """Overwrite the seven tables with the rows that satisfy their constraints, and return them.

    Rejected rows are written in full, as JSON, to an additional ``quarantine`` table. Parent tables
    are validated first, so rejections cascade from a dimension to its claims and their tickets.
    """
    spark, validated = tables["claims"].sparkSession, {}

    def validate_table(name: str) -> DataFrame:
        return materialise(
            admission.with_rejection_reason(name, tables[name], validated),
            f"judged-{name}",
        )

    def get_accepted_rows(name: str) -> DataFrame:
        df = admission.accepted_rows(validated[name])
        return (
            df.withColumn("processing_days", processing_days())
            if name == "claims"
            else df
        )

    def get_rejected_rows() -> DataFrame:
        return reduce(
            DataFrame.union,
            (admission.rejected_rows(*item) for item in validated.items()),
        )

    for names in admission.tables_by_dependency_level():
        validated |= zip(
            names,
            concurrently(spark, [partial(validate_table, name) for name in names]),
        )
    builders = {name: partial(get_accepted_rows, name) for name in WAREHOUSE_TABLES}
    return _build_and_write_tables(
        spark, location, builders | {"quarantine": get_rejected_rows}
    )


def open_star_schema(spark: SparkSession, location: str) -> dict[str, DataFrame]:
    """Read the tables written by :func:`build_star_schema` or :func:`load_warehouse`."""
    return {
        name: Table(spark, f"{location}/{name}").read() for name in WAREHOUSE_TABLES
    }


def register_views(tables: Mapping[str, DataFrame]) -> None:
    """Register the tables and executive KPIs as temp views, adding ``processing_days`` to claims."""
    claims = tables["claims"].withColumn("processing_days", processing_days())
    views = {
        **tables,
        "claims": claims,
        overview.EXECUTIVE_VIEW: overview.executive_kpis(claims),
    }
    for name, view in views.items():
        view.createOrReplaceTempView(name)


def check_keys(
    tables: Mapping[str, DataFrame],
    location: str,
    keys: Sequence[constraints.Key] = constraints.WAREHOUSE_KEYS,
) -> DataFrame:
    """Write duplicate key values to ``<location>/repeated_keys``; return a check result per key."""
    duplicates_table = Table(
        tables[keys[0].table].sparkSession, f"{location}/repeated_keys"
    )
    duplicates_df = duplicates_table.replace(
        constraints.find_duplicate_keys(tables, keys)
    )
    return constraints.check_unique_keys(tables, duplicates_df, keys)


def check_warehouse(
    tables: Mapping[str, DataFrame], location: str
) -> dict[str, DataFrame]:
    """Check unique, foreign key and column constraints, then write and return the results."""
    checks = {
        "unique_keys": partial(check_keys, tables, location),
        "foreign_keys": partial(constraints.check_foreign_keys, tables),
        "columns": partial(constraints.check_columns, tables),
    }
    return _build_and_write_tables(tables["claims"].sparkSession, location, checks)


def run_warehouse_reports(
    tables: Mapping[str, DataFrame], location: str, as_of: date
) -> dict[str, DataFrame]:
    """Write and return the twelve standard reports, and register the executive view over claims.

    A DataFrame's file listing is fixed at creation, so all reports read the same table snapshots.
    """
    claims = tables["claims"]
    providers = tables["providers"]
    payers = tables["payers"]
    dimensions = (providers, payers, tables["diagnosis_codes"])
    errors = tables["claim_errors"]
    reports = {
        "provider_ranking": partial(rankings.provider_ranking, claims, providers),
        "payer_scorecard": partial(rankings.payer_scorecard, claims, payers),
        "denial_impact": partial(denials.denial_impact, claims),
        "resubmission_success": partial(denials.resubmission_success, claims),
        "pending_bottlenecks": partial(
            backlog.pending_bottlenecks, claims, *dimensions, errors, as_of
        ),
        "underpayment_leakage": partial(
            revenue.underpayment_leakage, claims, *dimensions
        ),
        "error_resolution": partial(tickets.error_resolution, errors),
        "tat_percentiles": partial(turnaround.tat_percentiles, claims),
        "sla_breaches": partial(turnaround.sla_breaches, claims),
        "status_distribution": partial(overview.status_distribution, claims),
        "monthly_trend": partial(overview.monthly_trend, claims),
        "executive_kpis": partial(overview.executive_kpis, claims),
    }
    overview.executive_kpis(claims).createOrReplaceTempView(overview.EXECUTIVE_VIEW)
    return _build_and_write_tables(claims.sparkSession, location, reports)
