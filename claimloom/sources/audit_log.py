"""Append-only audit log of data loads. Assumes a single writer at a time."""

from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimloom.clock import now
from claimloom.schemas import AUDIT_LOG
from claimloom.session import empty_dataframe
from claimloom.sources import files


class AuditEntry(NamedTuple):
    """An audit record for a single operation on a table."""

    operation: str
    table_name: str
    record_count: int
    message: str
    status: str = "SUCCESS"


def build_load_entry(record_count: int) -> AuditEntry:
    """Build the audit entry for a completed load of the clean table."""
    return AuditEntry(
        "LOAD", "claims_clean", record_count, f"ETL run at {now().isoformat()}"
    )


def build_log_rows(log: DataFrame, entries: Sequence[AuditEntry]) -> DataFrame:
    """Convert entries to timestamped log rows with sequential ids after the log's highest id."""
    last_id = log.agg(F.max("log_id")).first()[0] or 0
    rows = [
        {"log_id": log_id, **entry._asdict(), "executed_at": now()}
        for log_id, entry in enumerate(entries, start=last_id + 1)
    ]
    table = pa.Table.from_pylist(rows).select(AUDIT_LOG.names)
    return log.sparkSession.createDataFrame(table, AUDIT_LOG).coalesce(1)


class AuditLog:
    """An audit log stored as a directory of Parquet files. Each append adds one file."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location

    def read(self) -> DataFrame:
        """Return all entries, or an empty DataFrame if the log does not exist yet."""
        if not files.exists(self.spark, self.location):
            return empty_dataframe(self.spark, AUDIT_LOG)
        return self.spark.read.schema(AUDIT_LOG).parquet(self.location)

    def adopt(self, history: DataFrame) -> None:
        """Initialise the log from existing audit history."""
        history.to(AUDIT_LOG).write.parquet(self.location)

    def append(self, *entries: AuditEntry) -> None:
        """Append entries with sequential ids, creating the log if it does not exist."""
        build_log_rows(self.read(), entries).write.parquet(self.location, mode="append")
