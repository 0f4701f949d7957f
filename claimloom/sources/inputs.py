"""Read the raw claims feed and warehouse tables with their declared schemas."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, monotonically_increasing_id

from claimloom.functions.measures import alias_columns, row_count
from claimloom.operators.cleaning import coerce_dates
from claimloom.schemas import INPUT_TABLES, RECORD_FIELDS, TIMESTAMP
from claimloom.session import materialise

WAREHOUSE_TABLES = (
    "payers",
    "providers",
    "patients",
    "diagnosis_codes",
    "claims",
    "claim_errors",
    "claim_audit_log",
)


def read_parquet(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read a Parquet file or folder with the declared schema of ``table``."""
    return spark.read.schema(INPUT_TABLES[table]).parquet(path)


def read_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the table stored at ``<data_dir>/<table>.parquet``."""
    return read_parquet(spark, f"{data_dir}/{table}.parquet", table)


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw claim records as received."""
    return read_input(spark, data_dir, "raw_claims")


def read_inputs(
    spark: SparkSession, data_dir: str, *tables: str
) -> dict[str, DataFrame]:
    """Read multiple tables from ``data_dir`` into a dict keyed by table name."""
    return {table: read_input(spark, data_dir, table) for table in tables}


def extract_dataframe(df: DataFrame, source_name: str) -> DataFrame:
    """Convert any DataFrame with the twenty claim columns to the raw feed schema.

    Values are cast to the declared types, and failed casts (such as NaN) become null. If
    ``ingest_seq`` is missing, it is generated from the current row order and the result is
    materialised so that the sequence numbers stay stable across scans.
    """
    has_ingest_seq = "ingest_seq" in df.columns
    ingest_seq = (
        col("ingest_seq").cast("long")
        if has_ingest_seq
        else monotonically_increasing_id()
    )
    typed_fields = {
        name: col(name).try_cast(data_type) for name, data_type in RECORD_FIELDS.items()
    }
    columns = alias_columns(
        ingest_seq=ingest_seq, **typed_fields, source_name=lit(source_name)
    )
    feed = coerce_dates(df).select(*columns)
    return feed if has_ingest_seq else materialise(feed, "feed")


def extraction_log(raw: DataFrame, extracted_at: datetime) -> DataFrame:
    """Return one log entry per source with its row count, columns and extraction timestamp."""
    return raw.groupBy("source_name").agg(
        *alias_columns(
            rows_extracted=row_count(),
            columns=lit(raw.columns),
            extracted_at=lit(extracted_at.isoformat()).cast(TIMESTAMP),
        )
    )


def extraction_summary(log: DataFrame) -> DataFrame:
    """Return the per-source row counts from an extraction log, with the run totals."""
    return log.select(
        "source_name",
        "rows_extracted",
        log.agg(row_count()).scalar().alias("total_sources"),
        log.agg(F.sum("rows_extracted")).scalar().alias("total_rows"),
    )
