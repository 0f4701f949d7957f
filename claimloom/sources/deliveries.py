"""Read and write claims delivered as CSV files.

A delivery is either a single file or a ``file_name=<name>/`` directory of part files ordered by
path. Every file starts with a header and has no multiline records, so Spark can split a file of
any size.

Files are read as text and validated against the declared record layout. Spark's CSV reader would
silently repair malformed quoting and drop blank-looking lines, but senders need to see which lines
were rejected.
"""

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    count,
    count_if,
    get,
    isnotnull,
    isnull,
    lit,
    lpad,
    monotonically_increasing_id,
    regexp_extract,
    replace,
    size,
    substring_index,
    url_decode,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from claimloom.functions import parsing
from claimloom.functions.exact import integer_divide
from claimloom.functions.measures import alias_columns, row_count, total
from claimloom.operators.joins import lookup_small
from claimloom.operators.ordering import exclusive_running_sum, with_running_total
from claimloom.schemas import AMOUNT_COLUMNS, DATE_COLUMNS, RECORD_FIELDS
from claimloom.session import cached, materialise
from claimloom.sources.files import UNNAMED_PARTITION

LINES_PER_FILE = 500_000

_SPLIT_KEYS = ["file_path", "split_start"]


def write_deliveries(
    lines: DataFrame, folder: str, lines_per_file: int = LINES_PER_FILE
) -> None:
    """Write archived lines to ``folder`` as deliveries, with ``\\n`` as the line ending.

    Large deliveries are split into part files so that no single task has to write all the lines.
    """
    part_number = integer_divide(col("line_no"), lit(lines_per_file))
    lines = lines.withColumn("part", lpad(part_number.cast("string"), 10, "0"))
    headers = lines.select("file_name", "part").distinct()
    headers = headers.withColumn("line_text", lit(",".join(RECORD_FIELDS)))
    (
        lines.filter(col("line_no") != 1)
        .unionByName(headers, allowMissingColumns=True)
        .repartition("file_name", "part")
        .sortWithinPartitions(
            "file_name", "part", asc_nulls_first("line_no"), "line_id"
        )
        .select("file_name", "part", "line_text")
        .write.partitionBy("file_name", "part")
        .mode("append")
        .text(folder, lineSep="\n")
    )


def scan_lines(
    reader: DataFrameReader | DataStreamReader,
    folder: str,
    line_ending: str | None = None,
) -> DataFrame:
    """Read all lines under ``folder`` with their file path and split offset.

    Any standard line ending is accepted by default.
    """
    raw_lines = reader.schema("value string").text(
        folder, lineSep=line_ending, recursiveFileLookup=True
    )
    return raw_lines.select(
        "_metadata.file_path",
        *alias_columns(
            split_start=col("_metadata.file_block_start"), line_text=col("value")
        ),
    )


def _percent_decode(text: Column) -> Column:
    return url_decode(replace(text, lit("+"), lit("%2B")))


def delivery_name() -> Column:
    """Extract the delivery name from ``file_path``."""
    path = _percent_decode(col("file_path"))
    partition_value = regexp_extract(path, "/file_name=([^/]+)/", 1)
    return (
        when(partition_value == "", substring_index(path, "/", -1))
        .when(partition_value == UNNAMED_PARTITION, "")
        .otherwise(_percent_decode(partition_value))
    )


def parse_field(name: str, text: Column) -> Column:
    """Parse a field to the named claim column's type, returning null if it is empty or invalid."""
    if name in DATE_COLUMNS:
        return parsing.iso_date(text)
    return parsing.amount(text) if name in AMOUNT_COLUMNS else when(text != "", text)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse lines into the twenty claim columns, keeping malformed lines in ``rejected_line``.

    An invalid date or amount becomes null without rejecting the line. ``position`` is consecutive
    within a file split.
    """
    text = col("line_text")
    fields = col("fields")
    num_fields = len(RECORD_FIELDS)
    is_valid_record = (size(fields) == num_fields + 1) & (get(fields, num_fields) == "")
    tokenised = (
        lines.withColumn("fields", parsing.csv_fields(text))
        .withColumn("fields", when(is_valid_record, fields))
        .withColumn("position", monotonically_increasing_id())
    )
    return tokenised.select(
        *_SPLIT_KEYS,
        "position",
        *(
            parse_field(name, fields[index]).alias(name)
            for index, name in enumerate(RECORD_FIELDS)
        ),
        when(fields.isNull(), text).alias("rejected_line"),
    )


def number_lines(parsed: DataFrame) -> DataFrame:
    """Add ``file_name``, ``line_no`` and ``ingest_seq``; drop headers and empty lines.

    Running totals of per-split line counts are computed in sorted blocks and joined back.
    ``parsed`` is evaluated more than once, so its splits and positions must be stable. Materialise
    the result to avoid repeating the join on every scan.
    """
    line_offset = exclusive_running_sum(
        "lines", Window.partitionBy("file_path").orderBy("split_start")
    )
    splits = (
        parsed.groupBy(*_SPLIT_KEYS)
        .agg(*alias_columns(lines=row_count(), origin=F.min("position") - 1))
        .withColumns({"file_name": delivery_name(), "line_no": line_offset})
    )
    splits = with_running_total(splits, "end", col("lines"), "file_name", *_SPLIT_KEYS)
    split_line_no = col("position") - col("origin")
    ingest_seq = col("end") - col("lines") + split_line_no
    return (
        lookup_small(parsed, splits, _SPLIT_KEYS, spread_by="position", how="inner")
        .select(
            *alias_columns(
                ingest_seq=ingest_seq, line_no=col("line_no") + split_line_no
            ),
            "file_name",
            *parsed.drop("split_start", "position").columns,
        )
        .filter((col("line_no") > 1) & ~col("rejected_line").eqNullSafe(""))
    )


def read_deliveries(
    spark: SparkSession, folder: str, line_ending: str | None = None
) -> DataFrame:
    """Read one row per delivered line, assigning ``ingest_seq`` by file name, then line order.

    Lines are parsed and numbered once and materialised as Parquet, so that repeated scans during
    cleaning benefit from column pruning.
    """
    with cached(parse_lines(scan_lines(spark.read, folder, line_ending))) as parsed:
        return materialise(number_lines(parsed), "deliveries")


def accepted_records(delivered_lines: DataFrame) -> DataFrame:
    """Return the successfully parsed records."""
    return delivered_lines.filter(isnull("rejected_line")).drop(
        "file_path", "rejected_line"
    )


def rejected_lines(delivered_lines: DataFrame) -> DataFrame:
    """Return the malformed lines.

    ``line_no`` is relative to ``file_path``, since a delivery can have multiple part files.
    """
    malformed = delivered_lines.filter(isnotnull("rejected_line"))
    return malformed.select("file_name", "file_path", "line_no", "rejected_line")


def receipts(accepted: DataFrame, rejected: DataFrame) -> DataFrame:
    """Summarise row counts and billed totals for each delivery with accepted or rejected lines."""
    is_accepted = isnull("rejected_line")
    return (
        accepted.unionByName(rejected, allowMissingColumns=True)
        .groupBy("file_name")
        .agg(
            *alias_columns(
                accepted_rows=count_if(is_accepted),
                rejected_rows=count("rejected_line"),
                missing_amounts=count_if(is_accepted & isnull("claim_amount")),
                total_billed=total("claim_amount"),
            )
        )
    )
