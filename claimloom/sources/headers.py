"""Read CSV deliveries with reordered, extra or missing columns.

All files are read positionally in a single scan. Each file's header gives the indices of its claim
columns, and that layout is joined back to the file's records. Quoted fields may contain newlines,
so each file is read by a single task. Very large deliveries should be split into multiple files.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_position,
    coalesce,
    col,
    get,
    lit,
    monotonically_increasing_id,
    regexp_count,
    regexp_replace,
    size,
    when,
)

from claimloom.functions.measures import alias_columns
from claimloom.operators.joins import SizedTable, lookup, measure
from claimloom.schemas import DATE_COLUMNS, RECORD_FIELDS
from claimloom.session import cached, materialise
from claimloom.sources.deliveries import delivery_name, number_lines, parse_field

# A file missing any of these columns cannot be cleaned.
REQUIRED_COLUMNS = ("claim_id", "patient_id", *DATE_COLUMNS)

# Column count for the initial scan. The files are rescanned if any header is wider.
_DEFAULT_COLUMN_COUNT = 32

_EXPECTED_COLUMNS = ("ingest_seq", *RECORD_FIELDS)


class Deliveries(NamedTuple):
    """Parsed lines and rejected files from a delivery folder."""

    # Same as the output of `read_deliveries`, plus the sender's `ingest_seq` as `stated_seq`.
    lines: DataFrame
    # The `file_name`, `file_path` and `missing_columns` of each file that was rejected entirely.
    unusable_files: DataFrame


def _scan_csv_records(spark: SparkSession, folder: str, column_count: int) -> DataFrame:
    """Read each record's ``fields`` and field count.

    The schema deliberately matches no record, so Spark keeps the raw text as a corrupt record.
    """
    field_names = [f"field_{i}" for i in range(column_count + 1)]
    records = spark.read.csv(
        folder,
        ", ".join(f"{name} string" for name in (*field_names, "text")),
        escape='"',
        multiLine=True,
        columnNameOfCorruptRecord="text",
        recursiveFileLookup=True,
    )
    delimiter_count = regexp_count(regexp_replace("text", '"[^"]*+"', ""), lit(","))
    return records.select(
        "_metadata.file_path",
        *alias_columns(
            position=monotonically_increasing_id(),
            fields=array(*field_names),
            n_fields=coalesce(delimiter_count + 1, lit(len(field_names))),
            text=coalesce("text", array_join(array(*field_names), ",", "")),
        ),
    )


def _parse_header_layouts(records: DataFrame) -> SizedTable:
    """Return each file's ``width``, expected column indices (``places``) and missing columns."""
    header_positions = measure(
        records.groupBy("file_path").agg(F.min("position").alias("start")), "starts"
    )
    joined = lookup(records, header_positions, ["file_path"], spread_by="position")
    return measure(
        joined.filter(col("position") == col("start")).select(
            "file_path",
            *alias_columns(
                width=col("n_fields"),
                places=array(
                    *(array_position("fields", name) - 1 for name in _EXPECTED_COLUMNS)
                ),
                missing_columns=array_except(lit(list(REQUIRED_COLUMNS)), "fields"),
            ),
        ),
        "layouts",
    )


def _map_fields_by_header(records: DataFrame, layouts: SizedTable) -> DataFrame:
    matches_header_width = col("n_fields") == col("width")

    def get_field(name: str) -> Column:
        return when(
            matches_header_width,
            get("fields", col("places")[_EXPECTED_COLUMNS.index(name)].cast("int")),
        )

    joined = lookup(records, layouts, ["file_path"], spread_by="position")
    return joined.filter(size("missing_columns") == 0).select(
        "file_path",
        "position",
        *alias_columns(
            split_start=lit(0), stated_seq=get_field("ingest_seq").try_cast("long")
        ),
        *(parse_field(name, get_field(name)).alias(name) for name in RECORD_FIELDS),
        when(~matches_header_width, col("text")).alias("rejected_line"),
    )


def read_by_header(
    spark: SparkSession, folder: str, column_count: int = _DEFAULT_COLUMN_COUNT
) -> Deliveries:
    """Read every file under ``folder``, mapping its columns by exact header name.

    Unknown columns are ignored, missing columns are null, and duplicate names resolve to the first
    occurrence. A record is rejected if its field count differs from its header's. ``line_no``
    counts records rather than physical lines.
    """
    with cached(_scan_csv_records(spark, folder, column_count)) as records:
        layouts = _parse_header_layouts(records)
        max_header_width = layouts.table.agg(F.max("width")).first()[0] or 0
        if max_header_width <= column_count:
            lines = materialise(
                number_lines(_map_fields_by_header(records, layouts)), "deliveries"
            )
            unusable_files = layouts.table.filter(size("missing_columns") > 0)
            file_columns = (
                delivery_name().alias("file_name"),
                "file_path",
                "missing_columns",
            )
            return Deliveries(lines, unusable_files.select(*file_columns))
    return read_by_header(spark, folder, max_header_width)
