"""Global ranks, quartiles and running totals without moving all rows to a single partition.

The table is range-partitioned into blocks along the sort order. Each block is processed
independently, then adjusted with offsets from a summary that has one row per block. The number of
blocks never exceeds the number of shuffle partitions, so the summary is safe to broadcast.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lag,
    least,
    lit,
    max_by,
    row_number,
    spark_partition_id,
    struct,
    when,
)
from pyspark.sql.window import WindowSpec

from claimloom.functions.exact import integer_divide
from claimloom.session import checkpoint

BLOCK_COLUMN = "_block"


def assign_sorted_blocks(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Range-partition by ``order_by`` into similarly sized blocks and add an ascending block ID.

    The sort key should be unique so that ties cannot skew a block. Range boundaries vary between
    evaluations, so the result is checkpointed.
    """
    return checkpoint(
        df.repartitionByRange(*order_by).withColumn(BLOCK_COLUMN, spark_partition_id())
    )


def exclusive_running_sum(value: Column | str, window: WindowSpec) -> Column:
    """Sum the preceding rows of an ordered window, returning 0 for the first row."""
    return coalesce(
        F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1)), lit(0)
    )


def inclusive_running_sum(value: Column | str, window: WindowSpec) -> Column:
    """Sum the current and preceding rows of an ordered window."""
    return F.sum(value).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def with_running_totals(
    df: DataFrame, values: Mapping[str, Column], *order_by: Column | str
) -> DataFrame:
    """Add an inclusive running total for each named column in ``values``, sorted by ``order_by``."""
    blocks = assign_sorted_blocks(df, *order_by)
    summary_window = Window.orderBy(BLOCK_COLUMN)
    offset_cols = (
        exclusive_running_sum(F.sum(value), summary_window).alias(name)
        for name, value in values.items()
    )
    block_offsets = (
        blocks.groupBy(BLOCK_COLUMN)
        .agg(*offset_cols)
        .select(BLOCK_COLUMN, struct(*values).alias("_carried"))
    )
    block_window = Window.partitionBy(BLOCK_COLUMN).orderBy(*order_by)
    totals = (
        (col("_carried")[name] + inclusive_running_sum(value, block_window)).alias(name)
        for name, value in values.items()
    )
    return blocks.join(broadcast(block_offsets), BLOCK_COLUMN).select(
        *df.columns, *totals
    )


def with_running_total(
    df: DataFrame, name: str, value: Column, *order_by: Column | str
) -> DataFrame:
    """Add a single running total column. See :func:`with_running_totals`."""
    return with_running_totals(df, {name: value}, *order_by)


def _quartile(position: Column, total_rows: Column) -> Column:
    """Compute ``ntile(4)`` from a row's position. Remainder rows go to the earlier quartiles."""
    base_size = integer_divide(total_rows, lit(4))
    remainder = total_rows % 4
    upper_bounds = (
        base_size * tile + least(lit(tile), remainder) for tile in (1, 2, 3)
    )
    return sum(((position > bound).cast("int") for bound in upper_bounds), lit(1))


def _get_block_rank_offsets(blocks: DataFrame) -> DataFrame:
    """Return each block's row offset, the total row count, and the prior block's last value and rank."""
    value_counts = blocks.groupBy(BLOCK_COLUMN, "_value").count()
    summary = value_counts.groupBy(BLOCK_COLUMN).agg(
        F.sum("count").alias("rows"),
        F.max("_value").alias("last_value"),
        max_by("count", "_value").alias("last_ties"),
    )
    summary_window = Window.orderBy(BLOCK_COLUMN)
    summary = summary.withColumn(
        "last_start",
        inclusive_running_sum("rows", summary_window) - col("last_ties") + 1,
    )
    # Tied values can span several blocks, so use the rank from the first of those blocks.
    summary = summary.withColumn(
        "last_rank", F.min("last_start").over(Window.partitionBy("last_value"))
    )
    return summary.select(
        BLOCK_COLUMN,
        exclusive_running_sum("rows", summary_window).alias("_rows_before"),
        F.sum("rows").over(Window.partitionBy()).alias("_rows"),
        lag("last_value").over(summary_window).alias("_carried_value"),
        lag("last_rank").over(summary_window).alias("_carried_rank"),
    )


def with_rank(
    df: DataFrame, name: str, value: Column, key: str, quartile: str | None = None
) -> DataFrame:
    """Add the rank by ascending ``value``, nulls last, and optionally a quartile column.

    Ties share the lowest rank and leave gaps. The unique ``key`` breaks ties for the quartiles.
    """
    nulls_last_key = struct(value.isNull().alias("missing"), value.alias("value"))
    blocks = assign_sorted_blocks(
        df.withColumn("_value", nulls_last_key), "_value", key
    )
    block_window = Window.partitionBy(BLOCK_COLUMN)
    row_offset = col("_rows_before")
    rank = when(col("_value") == col("_carried_value"), col("_carried_rank")).otherwise(
        row_offset + F.rank().over(block_window.orderBy("_value"))
    )
    rank_cols = [rank.alias(name)]
    if quartile:
        position = row_offset + row_number().over(block_window.orderBy("_value", key))
        rank_cols.append(_quartile(position, col("_rows")).alias(quartile))
    return blocks.join(broadcast(_get_block_rank_offsets(blocks)), BLOCK_COLUMN).select(
        *df.columns, *rank_cols
    )
