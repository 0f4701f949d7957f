"""Subtotals for drill-down reports."""

from collections.abc import Mapping, Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, grouping, lit, when

from claimloom.functions.measures import alias_columns

GRAND_TOTAL = "total"


def compute_subtotals(
    totals: DataFrame, levels: Mapping[str, Sequence[str]], **measures: Column
) -> DataFrame:
    """Aggregate ``total_claims`` and the measures for each named grouping set and a grand total.

    Keys outside a grouping set are null, so use ``level`` to distinguish subtotals from null keys.
    """
    keys = list(dict.fromkeys(chain.from_iterable(levels.values())))
    levels = {**levels, GRAND_TOTAL: []}
    grouping_flags = array(*(grouping(key) == 0 for key in keys))
    level_names = (
        when(grouping_flags == lit([k in levels[name] for k in keys]), name)
        for name in levels
    )
    # Spark omits the grand total for empty input, so always add a placeholder row with zero claims.
    placeholder_df = totals.sparkSession.range(1, numPartitions=1).toDF("total_claims")
    return (
        totals.unionByName(placeholder_df, allowMissingColumns=True)
        .groupingSets(list(levels.values()), *keys)
        .agg(
            *alias_columns(
                level=coalesce(*level_names),
                total_claims=F.sum("total_claims"),
                **measures
            )
        )
        .filter((col("total_claims") > 0) | (col("level") == GRAND_TOTAL))
        .select("level", *keys, "total_claims", *measures)
    )
