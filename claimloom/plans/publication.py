"""Publish the warehouse as Spark catalog tables, with an executive KPI view over them."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from claimloom.functions.claims import processing_days
from claimloom.plans.incremental import ClaimCdcTable
from claimloom.policy import APPROVED, DENIED, PENDING
from claimloom.reports.warehouse.overview import EXECUTIVE_VIEW
from claimloom.schemas import INPUT_TABLES
from claimloom.session import concurrently
from claimloom.sources import files
from claimloom.sources.inputs import WAREHOUSE_TABLES
from claimloom.sources.tables import Table


def _rounded_quotient_sql(numerator: str, denominator: str, scale: int = 2) -> str:
    """Build SQL for an exactly rounded quotient, matching :mod:`claimloom.functions.exact`."""
    factor = 10 ** (scale + 1)
    return f"round((({numerator}) * {factor}BD) DIV nullif({denominator}, 0), -1) / {factor}"


def _executive_kpis_sql(claims_table: str) -> str:
    approved, denied, pending = (
        f"count_if(status = '{s}')" for s in (APPROVED, DENIED, PENDING)
    )
    return f"""
        SELECT count(*) AS total_claims, {approved} AS approved, {denied} AS denied,
            {pending} AS pending,
            {_rounded_quotient_sql(f"100 * {approved}", "count(*)")} AS approval_rate_pct,
            {_rounded_quotient_sql(f"100 * {denied}", "count(*)")} AS denial_rate_pct,
            {_rounded_quotient_sql("sum(processing_days)", "count(processing_days)", 1)} AS avg_tat_days,
            sum(claim_amount) AS total_billed, sum(approved_amount) AS total_approved,
            {_rounded_quotient_sql("100 * sum(approved_amount)", "sum(claim_amount)")} AS collection_ratio_pct,
            {_rounded_quotient_sql("sum(claim_amount)", "count(claim_amount)")} AS avg_claim_value,
            (SELECT count(DISTINCT provider_id) FROM {claims_table}) AS active_providers,
            (SELECT count(DISTINCT payer_id) FROM {claims_table}) AS active_payers,
            (SELECT count(DISTINCT patient_id) FROM {claims_table}) AS unique_patients
        FROM {claims_table}"""


def _quote_sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


class PublishedWarehouse:
    """Seven tables and the executive view in the catalog's ``namespace``, stored at ``location``.

    Analysts query them by name in SQL. New data is written to a separate path before the table
    location is switched, so readers never see a partial write. As with any Parquet table, a session
    that has already read one needs ``REFRESH TABLE`` to see later changes.
    """

    def __init__(self, spark: SparkSession, namespace: str, location: str):
        if not (namespace.isascii() and namespace.isidentifier()):
            raise ValueError(f"{namespace!r} is not a plain name.")
        self.spark = spark
        self.namespace = namespace
        self.location = files.qualify_path(spark, location)
        self.ledger = ClaimCdcTable(spark, f"{self.location}/ledger")

    def publish(self, tables: Mapping[str, DataFrame]) -> None:
        """Create or replace the catalog tables and the executive view over the claims."""
        db_location = _quote_sql_literal(f"{self.location}/namespace")
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self.namespace}` LOCATION {db_location}"
        )
        jobs = [partial(self._replace, name, tables[name]) for name in WAREHOUSE_TABLES]
        concurrently(self.spark, [*jobs, partial(self.ledger.adopt, tables["claims"])])
        kpis_sql = _executive_kpis_sql(self._name("claims"))
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self._name(EXECUTIVE_VIEW)} AS {kpis_sql}"
        )

    def apply_changes(self, changes_df: DataFrame) -> None:
        """Apply a change log to the published claims table. This is idempotent.

        The CDC table keeps the latest change for each claim, including deletes. Plain Parquet
        tables do not support updates, so the published table is fully rewritten from it.
        """
        self.ledger.merge(changes_df)
        self._replace("claims", self.ledger.claims())

    def _name(self, table_name: str) -> str:
        return f"`{self.namespace}`.{table_name}"

    def _replace(self, table_name: str, df: DataFrame) -> None:
        df = df.select(*INPUT_TABLES[table_name].names)
        if table_name == "claims":
            df = df.withColumn("processing_days", processing_days())
        table = Table(self.spark, f"{self.location}/{table_name}")
        schema_ddl = table.replace(df).schema.toDDL()
        full_name = self._name(table_name)
        location_sql = f"LOCATION {_quote_sql_literal(table.paths[0])}"
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {full_name} ({schema_ddl}) USING parquet {location_sql}"
        )
        self.spark.sql(f"ALTER TABLE {full_name} SET {location_sql}")
