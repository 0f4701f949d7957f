"""Publishing jobs: BI exports, the star schema, standard reports and database loads."""

import uuid
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if, lit, zeroifnull

from claimloom.functions.measures import alias_columns, row_count, total
from claimloom.operators.dimensions import (
    with_diagnosis_category,
    with_payer,
    with_provider,
)
from claimloom.operators.quality import is_flagged
from claimloom.plans import analysis, database_load, publication, warehouse
from claimloom.queries.cleaning import clean_claims
from claimloom.queries.snapshot import AS_OF
from claimloom.session import checkpoint, new_scratch_path
from claimloom.sources import exports
from claimloom.sources.database import Database, embedded_database
from claimloom.sources.inputs import (
    WAREHOUSE_TABLES,
    read_feed,
    read_input,
    read_inputs,
)
from claimloom.sources.tables import Table

# The earlier as-of date used to restate the exports.
RESTATED_AS_OF = date(2024, 6, 30)

# The column summed for each report's control total; defaults to ``total_claims``.
_CONTROL_COLUMNS = {
    "tat_percentiles": "claim_count",
    "denial_impact": "denial_count",
    "error_resolution": "total_errors",
    "pending_bottlenecks": "error_count",
    "underpayment_leakage": "underpaid_claims",
    "resubmission_success": "total_resubmissions",
}


def _stored_clean_claims(spark: SparkSession, data_dir: str, as_of: date) -> DataFrame:
    """Write the clean table and read it back. It is unpartitioned because these jobs scan every month."""
    table = Table(spark, f"{new_scratch_path(spark, 'load')}/claims_clean")
    return table.replace(clean_claims(spark, data_dir, as_of))


def export_master(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Write the claim-level CSV export for BI tools and read it back."""
    export = exports.Export(
        spark, f"{new_scratch_path(spark, 'exports')}/{exports.MASTER_EXPORT}"
    )
    master_df = exports.master_claims(clean_claims(spark, data_dir, as_of))
    export.replace(master_df)
    return export.read(master_df.schema)


def run_analysis(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Run the full analysis on the stored clean table and return each export's row and column counts."""
    export_dir = new_scratch_path(spark, "exports")
    analysis.run_analysis(_stored_clean_claims(spark, data_dir, as_of), export_dir)
    return analysis.export_receipts(spark, export_dir).drop("control_total")


def refresh_bi_exports(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Publish the exports, overwrite them with restated data and summarise each run's output."""
    raw_df = read_feed(spark, data_dir)
    location = new_scratch_path(spark, "bi")
    summaries = []
    for run_no, run_as_of in enumerate((as_of, RESTATED_AS_OF), start=1):
        analysis.refresh_bi_exports(raw_df, location, run_as_of)
        summary_df = analysis.export_receipts(spark, location)
        summaries.append(
            checkpoint(summary_df.select(lit(run_no).alias("run_no"), "*"))
        )
    return reduce(DataFrame.unionByName, summaries)


def run_analysis_from_database(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, url: str | None = None
) -> DataFrame:
    """Load a database, run the full analysis against it and summarise each export.

    Uses an embedded, process-local database if no JDBC ``url`` is given.
    """
    database = Database(spark, url) if url else embedded_database(spark)
    database_load.load_database(_stored_clean_claims(spark, data_dir, as_of), database)
    export_dir = new_scratch_path(spark, "exports")
    analysis.run_analysis_from_database(database, export_dir)
    return analysis.export_receipts(spark, export_dir)


def load_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load rows that satisfy the warehouse constraints and list quarantined rows with their reasons."""
    tables = read_inputs(spark, data_dir, *WAREHOUSE_TABLES)
    loaded_tables = warehouse.load_warehouse(
        tables, new_scratch_path(spark, "warehouse")
    )
    return loaded_tables["quarantine"].drop("record")


def publish_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the warehouse and query its KPI view from a new session before and after claim changes."""
    namespace = f"warehouse_{uuid.uuid4().hex}"
    published_warehouse = publication.PublishedWarehouse(
        spark, namespace, new_scratch_path(spark, "published")
    )
    published_warehouse.publish(read_inputs(spark, data_dir, *WAREHOUSE_TABLES))

    def snapshot_kpis(stage: str) -> DataFrame:
        statement = f"SELECT '{stage}' AS stage, * FROM {namespace}.vw_executive_kpis"
        kpis_df = spark.newSession().sql(statement)
        return spark.createDataFrame(kpis_df.toArrow(), kpis_df.schema)

    before_df = snapshot_kpis("before")
    published_warehouse.apply_changes(read_input(spark, data_dir, "claim_changes"))
    return before_df.unionByName(snapshot_kpis("after"))


def build_star_schema(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Build the star schema from the clean table and return the fact table joined to its dimensions."""
    clean_df = _stored_clean_claims(spark, data_dir, as_of)
    star_tables = warehouse.build_star_schema(
        clean_df, new_scratch_path(spark, "star-schema")
    )
    fact_df = star_tables["claims"].drop("created_at")
    enriched_df = with_payer(
        with_provider(fact_df, star_tables["providers"]), star_tables["payers"]
    )
    return with_diagnosis_category(enriched_df, star_tables["diagnosis_codes"]).select(
        *fact_df.columns,
        "provider_name",
        "specialty",
        "state",
        "payer_name",
        "payer_type",
        col("diagnosis_category").alias("category"),
    )


def run_warehouse_reports(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Write the twelve standard reports and return the row count and control total of each."""
    tables = read_inputs(
        spark,
        data_dir,
        "claims",
        "providers",
        "payers",
        "diagnosis_codes",
        "claim_errors",
    )
    reports = warehouse.run_warehouse_reports(
        tables, new_scratch_path(spark, "reports"), as_of
    )
    summaries = (
        report_df.agg(
            *alias_columns(
                report_name=lit(name),
                row_count=row_count(),
                control_total=zeroifnull(
                    F.sum(_CONTROL_COLUMNS.get(name, "total_claims"))
                ),
            )
        )
        for name, report_df in reports.items()
    )
    return reduce(DataFrame.unionByName, summaries)


def load_claims_to_database(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, url: str | None = None
) -> DataFrame:
    """Load a database twice to demonstrate idempotency and return monthly claim totals.

    Uses an embedded, process-local database if no JDBC ``url`` is given.
    """
    database = Database(spark, url) if url else embedded_database(spark)
    clean_df = _stored_clean_claims(spark, data_dir, as_of)
    for _ in range(2):
        database_load.load_database(clean_df, database)
    claims_by_month = database_load.read_clean_claims(database).groupBy("year_month")
    return claims_by_month.agg(
        *alias_columns(
            total_claims=row_count(),
            total_billed=total("claim_amount"),
            total_approved=total("approved_amount"),
            flagged_claims=count_if(is_flagged()),
            last_submission=F.max("submission_date"),
            distinct_reasons=count_distinct("denial_reason"),
        )
    )
