"""Load jobs that each write to a new scratch location and summarise the stored output."""

from contextlib import suppress
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, row_number

from claimloom.clock import now
from claimloom.functions.claims import null_as_false
from claimloom.functions.measures import alias_columns, row_count, total
from claimloom.operators import accounting, cleaning
from claimloom.plans import etl, incremental
from claimloom.queries.snapshot import AS_OF
from claimloom.session import new_scratch_path
from claimloom.sources import deliveries, inputs
from claimloom.sources.audit_log import build_load_entry
from claimloom.sources.inputs import read_feed, read_input
from claimloom.sources.store import ClaimStore
from claimloom.sources.tables import Table
from claimloom.streaming.replay import split_by_period

# As-of dates of the initial loads in the restart and refresh jobs, and the first month to refresh.
LOAD_BEFORE_RESTART = date(2024, 6, 30)
LOAD_BEFORE_REFRESH = date(2024, 11, 30)
FIRST_REFRESHED_MONTH = "2024-10"

# The ``sent_at`` dates on which the second and third incremental batches start.
BATCH_STARTS = (date(2024, 1, 1), date(2024, 12, 1))

_REPORT_FIGURES = """
    pipeline_status string,
    extraction struct<total_sources: bigint>,
    transformation struct<total_rows_in: bigint, rows_dropped: bigint, rows_corrected: bigint>,
    validation struct<pass_count: bigint, fail_count: bigint>
"""


class _SimulatedFailure(Exception):
    """Raised partway through a load to exercise failure recovery."""


def _table_row_count(table: Table) -> Column:
    return table.read().agg(row_count()).scalar()


def _restore_deliveries(spark: SparkSession, data_dir: str) -> str:
    csv_dir = new_scratch_path(spark, "csv-deliveries")
    deliveries.write_deliveries(
        read_input(spark, data_dir, "claim_file_lines"), csv_dir
    )
    return csv_dir


def extract_dataframe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the feed as a single source, casting each column to its declared type."""
    return inputs.extract_dataframe(read_feed(spark, data_dir), "raw_claims")


def extract_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the delivered CSV files into typed records and quarantine malformed lines."""
    parsed_df = deliveries.read_deliveries(
        spark, _restore_deliveries(spark, data_dir), "\n"
    )
    store = ClaimStore(spark, new_scratch_path(spark, "csv-extract"))
    store.rejected_lines.replace(deliveries.rejected_lines(parsed_df))
    return parsed_df.drop("ingest_seq", "file_path", "line_no")


def extraction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the extraction log and return per-source and total row counts."""
    store = ClaimStore(spark, new_scratch_path(spark, "extraction"))
    log_df = store.extraction_log.replace(
        inputs.extraction_log(read_feed(spark, data_dir), now())
    )
    return inputs.extraction_summary(log_df)


def append_audit_log(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return a copy of the warehouse audit log with a new load entry appended."""
    audit_log = ClaimStore(spark, new_scratch_path(spark, "audit-log")).audit_log
    audit_log.adopt(read_input(spark, data_dir, "claim_audit_log"))
    audit_log.append(
        build_load_entry(
            accounting.surviving_records(read_feed(spark, data_dir), as_of).count()
        )
    )
    return audit_log.read()


def run_etl(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Run the full load and return a one-row summary of its report and output tables."""
    location = new_scratch_path(spark, "etl")
    etl.run_etl(read_feed(spark, data_dir), location, as_of)
    store = ClaimStore(spark, location)
    return spark.read.json(store.report_path, _REPORT_FIGURES, multiLine=True).select(
        col("pipeline_status").alias("run_status"),
        "extraction.total_sources",
        "transformation.total_rows_in",
        _table_row_count(store.clean).alias("total_rows_out"),
        "transformation.rows_dropped",
        "transformation.rows_corrected",
        _table_row_count(store.error_flags).alias("error_flag_rows"),
        "validation.*",
        store.audit_log.read()
        .select("record_count")
        .scalar()
        .alias("audit_record_count"),
    )


def run_etl_from_csv(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Run the full load on the delivered CSV files and return the clean table."""
    csv_dir = _restore_deliveries(spark, data_dir)
    location = new_scratch_path(spark, "csv-etl")
    etl.run_etl_from_csv(spark, csv_dir, location, as_of, line_ending="\n")
    return ClaimStore(spark, location).clean.read().drop("ingest_seq")


def restart_etl(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Run an initial load, fail the next one partway, restart it and return the audit log."""

    def simulate_failure(table: Table) -> None:
        raise _SimulatedFailure(table.location)

    raw_df = read_feed(spark, data_dir)
    location = new_scratch_path(spark, "etl-restart")
    etl.run_etl(raw_df, location, LOAD_BEFORE_RESTART)
    with suppress(_SimulatedFailure):
        etl.run_etl(raw_df, location, as_of, on_written=simulate_failure)
    etl.run_etl(raw_df, location, as_of)

    store = ClaimStore(spark, location)
    return store.audit_log.read().select(
        row_number().over(Window.orderBy("log_id")).alias("load_no"),
        "operation",
        "table_name",
        "status",
        "record_count",
        *alias_columns(
            final_clean_rows=_table_row_count(store.clean),
            final_flag_rows=_table_row_count(store.error_flags),
        ),
    )


def incremental_clean_load(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Merge three batches into the clean table, replaying the last to exercise idempotency."""
    location = new_scratch_path(spark, "incremental-load")
    batches = list(
        enumerate(
            split_by_period(read_feed(spark, data_dir), "sent_at", BATCH_STARTS), 1
        )
    )
    for batch_no, batch_df in [*batches, batches[-1]]:
        incremental.merge_batch(batch_df, location, as_of, batch_no)
    merged_df = ClaimStore(spark, location).clean.read()
    return merged_df.select(
        "ingest_seq",
        "batch_no",
        "claim_id",
        "patient_id",
        "provider_id",
        "service_date",
        "claim_amount",
        "approved_amount",
        "status",
        "icd10_flag",
        "processing_days",
        "sla_breach",
    )


def refresh_recent_months(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Refresh the recent month partitions of an earlier load and summarise every month."""
    raw_df = read_feed(spark, data_dir)
    location = new_scratch_path(spark, "month-refresh")
    initial_df = cleaning.clean_claims(raw_df, LOAD_BEFORE_REFRESH, gather_months=True)
    ClaimStore(spark, location).clean.replace(initial_df)
    incremental.refresh_months(raw_df, location, as_of, FIRST_REFRESHED_MONTH)
    claims_by_month = ClaimStore(spark, location).clean.read().groupBy("year_month")
    return claims_by_month.agg(
        *alias_columns(
            refreshed=null_as_false(col("year_month") >= FIRST_REFRESHED_MONTH),
            total_claims=row_count(),
            total_billed=total("claim_amount"),
            aged_claims=count_if(col("pending_age_bucket") == "45d+"),
            last_submission=F.max("submission_date"),
        )
    )


def merge_claim_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the CDC log into a copy of the warehouse claims table and return the result."""
    cdc_table = incremental.ClaimCdcTable(
        spark, new_scratch_path(spark, "change-merge")
    )
    cdc_table.adopt(read_input(spark, data_dir, "claims"))
    cdc_table.merge(read_input(spark, data_dir, "claim_changes"))
    return cdc_table.claims().drop("created_at")
