"""Exact and approximate medians of monetary amounts for groups of any size."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    isnotnull,
    isnull,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    signum,
    sqrt,
    when,
)

from claimloom.operators.joins import lookup_small
from claimloom.operators.ordering import exclusive_running_sum
from claimloom.schemas import MONEY

# A KLL quantile sketch of this size takes about 100 KB and has a rank error below 0.1%.
SKETCH_SIZE = 4_096


def _amount_bucket(amount: Column) -> Column:
    """Bucket an amount by the signed square root of its value in cents.

    The full ``decimal(12,2)`` range maps to two million buckets of at most two million distinct
    values each. Typical amounts fall into buckets only a few dollars wide.
    """
    cents = amount.cast("double") * 100
    return (signum(cents) * sqrt(F.abs(cents))).cast("int")


def _contains_median() -> Column:
    """Check if ``count`` values at offset ``below`` cover a median position of ``size`` values."""
    count_below = col("below")
    group_size = col("size")
    return (count_below * 2 <= group_size) & (
        (count_below + col("count")) * 2 >= group_size
    )


def compute_exact_medians(
    df: DataFrame, key: str, amount_col: str, row_id: str, only_incomplete: bool = False
) -> DataFrame:
    """Return the exact ``median`` per ``key`` with non-null amounts, rounded to cents away from zero.

    The built-in ``median`` holds every distinct amount of a group in one task's memory. This uses
    two scans that shuffle only counts: the first builds a histogram to locate the median bucket,
    and the second counts the amounts within that bucket. ``row_id`` is read only if there are too
    many groups to broadcast, to salt the join for very frequent amounts.

    ``only_incomplete`` restricts the result to keys with at least one null amount. If there are
    none, the second scan is skipped.
    """
    bucketed_df = df.select(
        key, amount_col, row_id, _amount_bucket(col(amount_col)).alias("band")
    )
    key_window = Window.partitionBy(key)
    median_buckets = (
        bucketed_df.groupBy(key, "band")
        .agg(count(amount_col).alias("count"))
        .withColumns(
            {
                "below": exclusive_running_sum("count", key_window.orderBy("band")),
                "size": F.sum("count").over(key_window),
                "wanted": (
                    F.max(isnull("band")).over(key_window)
                    if only_incomplete
                    else lit(True)
                ),
            }
        )
        .filter(col("wanted") & _contains_median())
        .drop("count", "wanted")
    )
    non_null_df = bucketed_df.filter(isnotnull(amount_col))
    candidates = lookup_small(
        non_null_df,
        median_buckets,
        [key, "band"],
        spread_by=row_id,
        how="inner",
        nulls_match=True,
    )
    count_below = F.min("below").over(key_window) + exclusive_running_sum(
        "count", key_window.orderBy(amount_col)
    )
    return (
        candidates.groupBy(key, amount_col, "below", "size")
        .count()
        .withColumn("below", count_below)
        .filter(_contains_median())
        .groupBy(key)
        .agg(avg(amount_col).cast(MONEY).alias("median"))
    )


def build_amount_sketches(df: DataFrame, key: str, amount_col: str) -> DataFrame:
    """Compute ``basis_rows`` and a mergeable quantile ``sketch`` of amounts per key in one scan."""
    return df.groupBy(key).agg(
        count(amount_col).alias("basis_rows"),
        kll_sketch_agg_double(col(amount_col).cast("double"), SKETCH_SIZE).alias(
            "sketch"
        ),
    )


def estimate_medians(sketches: DataFrame, key: str) -> DataFrame:
    """Merge the sketches per ``key`` and return ``basis_rows`` and the approximate ``median``."""
    total_rows = F.sum("basis_rows")
    median = kll_sketch_get_quantile_double(kll_merge_agg_double("sketch"), lit(0.5))
    return sketches.groupBy(key).agg(
        total_rows.alias("basis_rows"),
        when(total_rows > 0, median).cast(MONEY).alias("median"),
    )
