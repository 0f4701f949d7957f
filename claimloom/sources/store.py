"""Output tables that the load jobs write under a single location."""

from pyspark.sql import SparkSession

from claimloom.sources.audit_log import AuditLog
from claimloom.sources.tables import JsonTable, Table


class ClaimStore:
    """The clean claims table, partitioned by service month, and its supporting tables and logs."""

    def __init__(self, spark: SparkSession, location: str):
        self.location = location
        self.clean = Table(spark, f"{location}/claims_clean", partition_by="year_month")
        self.error_flags = Table(
            spark, f"{location}/claim_error_flags", partition_by="year_month"
        )
        self.rejected_claims = Table(spark, f"{location}/rejected_claims")
        self.rejected_lines = Table(spark, f"{location}/rejected_lines")
        self.delivered_claims = Table(spark, f"{location}/delivered_claims")
        self.rejected_files = Table(spark, f"{location}/rejected_files")
        self.extraction_log = JsonTable(spark, f"{location}/extraction_log")
        self.audit_log = AuditLog(spark, f"{location}/etl_audit_log")
        self.report_path = f"{location}/etl_audit_report.json"
