"""Aggregation helper for the dashboard reports."""

from pyspark.sql import Column, DataFrame

from claimloom.functions.measures import alias_columns
from claimloom.reports.analysis.pooling import ensure_weighted


def summarise(claims: DataFrame, *keys: str, **measures: Column) -> DataFrame:
    """Aggregate the measures by the given keys, dropping rows where any key is null."""
    return (
        ensure_weighted(claims)
        .dropna(subset=keys)
        .groupBy(*keys)
        .agg(*alias_columns(**measures))
    )
