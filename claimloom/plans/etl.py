"""Full load: extract, clean, validate, overwrite the tables, and write the audit log and report."""

import logging
from collections.abc import Callable
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull

from claimloom.clock import now
from claimloom.functions.measures import row_count
from claimloom.operators import accounting, quality
from claimloom.operators.cleaning import clean_claims
from claimloom.session import concurrently, overridden
from claimloom.sources import deliveries, files, headers
from claimloom.sources.audit_log import build_load_entry
from claimloom.sources.inputs import extraction_log
from claimloom.sources.store import ClaimStore
from claimloom.sources.tables import Table, partition_value

logger = logging.getLogger(__name__)

_WRITE_CONF = {
    # Each task writes up to this many month partitions at once before falling back to a sort.
    "spark.sql.maxConcurrentOutputFileWriters": "32",
    # Whole-stage codegen can fuse the cleaning steps into a method too large to JIT-compile.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


def _extraction_section(log_df: DataFrame, table: Table) -> dict[str, Any]:
    """Write the unbounded source list as JSON with Spark, and return its totals and path."""
    sources, rows = (
        table.replace(log_df).agg(row_count(), F.sum("rows_extracted")).first()
    )
    return {
        "total_sources": sources,
        "total_rows": rows or 0,
        "sources_location": table.paths[0],
    }


def _transformation_section(
    raw_df: DataFrame, clean_df: DataFrame, as_of: date
) -> dict[str, Any]:
    steps = accounting.transform_report(raw_df, clean_df, as_of).collect()
    for step in steps:
        logger.info("Step %s dropped %d records.", step.step, step.rows_affected)
    step_cols = ("step", "rows_before", "rows_after", "rows_affected")
    total_cols = ("total_rows_in", "total_rows_out", "rows_dropped", "rows_corrected")
    return {
        "steps": [
            {name: step[name] for name in step_cols}
            | {"notes": accounting.STEP_NOTES[step.step]}
            for step in steps
        ],
        **{name: steps[0][name] for name in total_cols},
    }


def _validation_section(clean_df: DataFrame, as_of: date) -> dict[str, Any]:
    section = quality.validation_report(clean_df, as_of).first().asDict(recursive=True)
    for rule in section["failed"]:
        logger.warning("Quality rule %(rule)s failed (%(detail)s).", rule)
    return section


def update_error_flags(store: ClaimStore) -> None:
    """Recompute the error flags for the month partitions that changed in the clean table.

    The flags table records which clean table folders it was derived from, so this is a no-op when
    the flags are up to date and recovers from a job that failed between the two writes.
    """
    flags = store.error_flags
    folders = store.clean.folders
    changed = set(
        map(partition_value, set(folders) ^ set(flags.notes.get("clean_folders", ())))
    )
    if changed or not flags.exists:
        flags_df = quality.error_flags(
            store.clean.read(changed.__contains__), "year_month"
        )
        flags.replace_partitions(flags_df, changed.__contains__, clean_folders=folders)


def run_etl(
    raw_df: DataFrame,
    location: str,
    as_of: date,
    approximate: bool = False,
    on_written: Callable[[Table], None] = lambda table: None,
) -> dict[str, Any]:
    """Load a feed into the :class:`ClaimStore` at ``location`` and return the audit report.

    Failed quality rules do not block the load; they set its status to ``SUCCESS_WITH_WARNINGS``.
    The clean table is written first and downstream steps read it back, so cleaning runs once. The
    audit entry is written after the tables, so an interrupted run logs no success and is safe to
    rerun. ``on_written`` is called after the clean table and the error flags are each committed.
    """
    spark, started_at = raw_df.sparkSession, now()
    store = ClaimStore(spark, location)

    def write_clean_table() -> DataFrame:
        cleaned_df = clean_claims(
            raw_df,
            as_of,
            approximate=approximate,
            gather_months=True,
            move_only_repeats=True,
        )
        with overridden(spark, _WRITE_CONF):
            stored_df = store.clean.replace(cleaned_df)
        on_written(store.clean)
        return stored_df

    def write_error_flags() -> None:
        update_error_flags(store)
        on_written(store.error_flags)

    log_df = extraction_log(raw_df, started_at)
    clean_df, extraction = concurrently(
        spark,
        [write_clean_table, lambda: _extraction_section(log_df, store.extraction_log)],
    )
    transformation, validation, _ = concurrently(
        spark,
        [
            lambda: _transformation_section(raw_df, clean_df, as_of),
            lambda: _validation_section(clean_df, as_of),
            write_error_flags,
        ],
    )
    store.audit_log.append(build_load_entry(transformation["total_rows_out"]))

    report = {
        "pipeline_status": (
            "SUCCESS_WITH_WARNINGS" if validation["failed"] else "SUCCESS"
        ),
        "run_timestamp": started_at.isoformat(),
        "as_of": as_of.isoformat(),
        "elapsed_seconds": round((now() - started_at).total_seconds(), 2),
        "extraction": extraction,
        "transformation": transformation,
        "validation": validation,
        "output_location": location,
    }
    files.write_json(spark, store.report_path, report)
    logger.info(
        "Loaded %(total_rows_out)d of %(total_rows_in)d records.", transformation
    )
    return report


def _ingest_by_header(store: ClaimStore, parsed: headers.Deliveries) -> DataFrame:
    store.rejected_files.replace(parsed.unusable_files)
    return _ingest_deliveries(store, parsed.lines)


def _ingest_deliveries(store: ClaimStore, lines_df: DataFrame) -> DataFrame:
    """Quarantine malformed lines and return the rest as a feed, with file names as source names."""
    store.rejected_lines.replace(deliveries.rejected_lines(lines_df))
    return deliveries.accepted_records(lines_df).withColumnRenamed(
        "file_name", "source_name"
    )


def load_csv_by_header(spark: SparkSession, input_dir: str, location: str) -> DataFrame:
    """Load CSV files with any column layout into ``delivered_claims``, ready for cleaning.

    Unusable files and malformed records are quarantined. The source-provided ``ingest_seq`` is kept
    if every record has one. Otherwise all records are numbered in arrival order.
    """
    store = ClaimStore(spark, location)
    raw_df = _ingest_by_header(store, headers.read_by_header(spark, input_dir))
    if raw_df.filter(isnull("stated_seq")).isEmpty():
        raw_df = raw_df.withColumn("ingest_seq", col("stated_seq"))
    return store.delivered_claims.replace(raw_df.drop("stated_seq", "line_no"))


def run_etl_from_csv(
    spark: SparkSession,
    input_dir: str,
    location: str,
    as_of: date,
    approximate: bool = False,
    line_ending: str | None = None,
    by_header: bool = False,
) -> dict[str, Any]:
    """Run the full load on a CSV directory, with one source per file, quarantining malformed lines.

    Columns are mapped by position, or by each file's header names if ``by_header`` is set.
    """
    store = ClaimStore(spark, location)
    if by_header:
        raw_df = _ingest_by_header(store, headers.read_by_header(spark, input_dir))
    else:
        raw_df = _ingest_deliveries(
            store, deliveries.read_deliveries(spark, input_dir, line_ending)
        )
    return run_etl(raw_df, location, as_of, approximate)
