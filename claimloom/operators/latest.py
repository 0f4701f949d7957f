"""Deduplicate to the latest row per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, row_number


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` for each key, treating null keys as equal.

    Spark applies a ``row_number() = 1`` filter on both sides of the shuffle (``WindowGroupLimit``),
    so each map task emits at most one row per key and hot keys do not cause skew.
    Unlike ``max_by`` on a struct, this also lets unused columns be pruned at the scan.
    """
    window = Window.partitionBy(*keys).orderBy(*(desc(name) for name in order_by))
    ranked_df = df.withColumn("_newest", row_number().over(window))
    return ranked_df.filter(col("_newest") == 1).drop("_newest")
