"""Incremental loads that update stored tables without a full reload.

Each job commits a new table version atomically, so a failure leaves the previous version readable.
Jobs are idempotent: rerunning one on the same input produces the same rows.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct

from claimloom.operators import changes as change_log
from claimloom.operators import cleaning
from claimloom.plans.etl import update_error_flags
from claimloom.schemas import BILL_KEY
from claimloom.session import concurrently, materialise
from claimloom.sources import files
from claimloom.sources.audit_log import AuditLog, AuditEntry
from claimloom.sources.store import ClaimStore
from claimloom.sources.tables import KeyedTable, Table


def _finalise_load(store: ClaimStore, entry: AuditEntry) -> None:
    """Sync the error flags, if they exist, with the clean table and append the audit entry."""
    if store.error_flags.exists:
        update_error_flags(store)
    store.audit_log.append(entry)


def _merge_bills(table: Table, batch_df: DataFrame) -> int:
    """Upsert a materialised batch of clean rows and return the number inserted or updated.

    Only per-month counts are collected, so driver memory is bounded by the number of months.
    """
    bill_key = struct(*BILL_KEY).alias("bill")
    month_counts = dict(batch_df.groupBy("year_month").count().collect())
    stored_df = table.read(lambda month: month in month_counts)
    matched_df = materialise(
        batch_df.select(bill_key, "ingest_seq", "year_month")
        .join(stored_df.select(bill_key, col("ingest_seq").alias("stored_seq")), "bill")
        .drop("bill"),
        "rival-records",
    )
    is_newer = col("ingest_seq") > col("stored_seq")
    match_counts = matched_df.groupBy("year_month", is_newer).count().collect()
    merged_count = sum(month_counts.values()) - sum(
        n for _, newer, n in match_counts if not newer
    )
    if merged_count:
        updated_months = {month for month, newer, _ in match_counts if newer}
        superseded_df = matched_df.filter(is_newer).select(
            col("stored_seq").alias("ingest_seq")
        )
        retained_df = table.read(lambda month: month in updated_months).join(
            superseded_df, "ingest_seq", "left_anti"
        )
        table.replace_partitions(
            batch_df.join(matched_df.filter(~is_newer), "ingest_seq", "left_anti")
            .hint("rebalance", "year_month")
            .unionByName(retained_df, allowMissingColumns=True),
            lambda month: month in updated_months,
        )
    return merged_count


def merge_batch(batch_df: DataFrame, location: str, as_of: date, batch_no: int) -> None:
    """Clean a batch of raw records in isolation and upsert it into the clean table.

    ``ingest_seq`` must be unique across batches. A record replaces the stored row with the same
    bill key only if its ``ingest_seq`` is higher. Matching reads only the key columns of affected
    partitions. New bills are appended, and a partition is rewritten only if a row is replaced.
    """
    store = ClaimStore(batch_df.sparkSession, location)
    is_initial_load = not store.clean.exists
    clean_df = cleaning.clean_claims(batch_df, as_of, gather_months=is_initial_load)
    clean_df = clean_df.withColumn("batch_no", lit(batch_no))
    if is_initial_load:
        merged_count = store.clean.replace(clean_df).count()
    else:
        merged_count = _merge_bills(store.clean, materialise(clean_df, "clean-batch"))
    _finalise_load(
        store,
        AuditEntry("MERGE", "claims_clean", merged_count, f"Merged batch {batch_no}"),
    )


def refresh_months(
    raw_df: DataFrame, location: str, as_of: date, first_month: str
) -> None:
    """Overwrite only the service month partitions from ``first_month`` (``YYYY-MM``) onwards.

    Medians are still computed over the whole feed, but only recent records are shuffled and written.
    """
    start_date = date.fromisoformat(f"{first_month}-01")
    store = ClaimStore(raw_df.sparkSession, location)
    clean_df = cleaning.clean_claims(raw_df, as_of, gather_months=True)
    store.clean.replace_partitions(
        clean_df.filter(col("service_date") >= start_date),
        lambda month: month is not None and month >= first_month,
    )
    loaded_count = store.clean.last_load().count()
    _finalise_load(
        store,
        AuditEntry(
            "REFRESH", "claims_clean", loaded_count, f"Refreshed from {first_month} on"
        ),
    )


def run_table_maintenance(spark: SparkSession, location: str) -> list[str]:
    """Compact the clean table's fragmented partitions and return all unreferenced table folders.

    ``location`` can be the output of any job or stream, but must have no active writers. Once a
    retention job deletes the returned folders, only one copy of each table remains.
    """
    store = ClaimStore(spark, location)
    store.clean.compact()
    if store.error_flags.exists:
        update_error_flags(store)
    tables = (
        Table(spark, f"{location}/{name}") for name in files.list_names(spark, location)
    )
    return [
        folder for table in tables if table.exists for folder in table.unused_folders()
    ]


class ClaimCdcTable:
    """The warehouse claims table at ``location``, maintained by change data capture (CDC).

    A merge writes only the changed claims, recording each one's effective operation in ``effect``.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.states = KeyedTable(spark, f"{location}/claims", ["claim_id"])
        self.refused_changes = Table(spark, f"{location}/refused_changes")
        self.audit_log = AuditLog(spark, f"{location}/claim_audit_log")

    def adopt(self, claims: DataFrame) -> None:
        """Reset the state table from a snapshot of the claims table."""
        states_df = change_log.claims_to_states(claims)
        self.states.replace(states_df.withColumn("effect", lit(change_log.INSERT)))

    def claims(self) -> DataFrame:
        """Return the current claims."""
        return change_log.current_claims(self.states.read())

    def merge(self, changes: DataFrame) -> None:
        """Apply valid changes, quarantine invalid ones and log how many claims were affected."""
        counts, _ = concurrently(
            self.spark,
            [lambda: self._apply(changes), lambda: self._quarantine(changes)],
        )
        self.audit_log.append(
            *(
                AuditEntry(
                    operation,
                    "claims",
                    counts.get(operation, 0),
                    "Merged the change log",
                )
                for operation in (
                    change_log.INSERT,
                    change_log.UPDATE,
                    change_log.DELETE,
                )
            )
        )

    def _apply(self, changes: DataFrame) -> dict[str | None, int]:
        incoming_df = change_log.latest_states(change_log.changes_to_states(changes))
        # Materialise first so Spark can broadcast a small change set and avoid shuffling the table.
        incoming_df = materialise(incoming_df, "proposed-changes")
        stored_df = self.states.find(incoming_df)
        transitions_df = change_log.transitions(stored_df, incoming_df)
        derived_cols = {
            "effect": change_log.effective_operation(),
            "created_at": change_log.resolve_created_at(),
        }
        self.states.upsert(
            transitions_df.withColumns(derived_cols).select(*stored_df.columns)
        )
        return dict(self.states.last_upsert().groupBy("effect").count().collect())

    def _quarantine(self, changes: DataFrame) -> None:
        invalid_df = change_log.invalid_changes(changes)
        if self.refused_changes.exists:
            invalid_df = invalid_df.join(
                self.refused_changes.read(), "change_id", "left_anti"
            )
        self.refused_changes.append(invalid_df)
