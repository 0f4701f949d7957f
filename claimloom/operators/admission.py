"""Validate rows against the warehouse's schema constraints and assign rejection reasons."""

from collections.abc import Iterator, Mapping
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    struct,
    to_json,
    when,
)

from claimloom.functions.measures import alias_columns
from claimloom.operators.constraints import (
    FOREIGN_KEYS,
    ROW_IDS,
    WAREHOUSE_KEYS,
    column_rules,
)
from claimloom.operators.joins import lookup_small

# Rejection reasons in order of precedence. Only the first match is reported.
COLUMN_RULE = "column_rule"
DUPLICATE_KEY = "repeated_key"
MISSING_PARENT = "missing_parent"
REJECTED_PARENT = "refused_parent"

_RECORD_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def tables_by_dependency_level() -> Iterator[tuple[str, ...]]:
    """Yield groups of warehouse tables in topological order, parent tables first."""
    sorter = TopologicalSorter(dict.fromkeys(ROW_IDS, ()))
    for key in FOREIGN_KEYS:
        sorter.add(key.table, key.parent)
    sorter.prepare()
    while ready := sorter.get_ready():
        yield ready
        sorter.done(*ready)


def _reject_duplicate_keys(df: DataFrame, column: str, row_id: str) -> DataFrame:
    """Among valid rows that share a key value, reject all but the one with the lowest id."""
    id_ranges = (
        df.filter(isnull("reason") & isnotnull(column))
        .groupBy(column)
        .agg(*alias_columns(holder=F.min(row_id), last=F.max(row_id)))
    )
    duplicate_keys = id_ranges.filter(col("holder") < col("last")).drop("last")
    duplicate_reason = when(col(row_id) > col("holder"), DUPLICATE_KEY)
    joined = lookup_small(df, duplicate_keys, [column], spread_by=row_id)
    return joined.withColumn("reason", coalesce("reason", duplicate_reason)).drop(
        "holder"
    )


def with_rejection_reason(
    table: str, df: DataFrame, validated_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Add each row's rejection ``reason``, or null if the row is valid.

    ``validated_tables`` must contain this function's output for each parent table.
    """
    row_id = ROW_IDS[table]
    columns = [*df.columns, "reason"]
    violations = (
        when(condition, COLUMN_RULE) for _, _, condition in column_rules(table)
    )
    df = df.withColumn("reason", coalesce(*violations))
    for key in WAREHOUSE_KEYS:
        if (key.table, key.kind) == (table, "unique"):
            df = _reject_duplicate_keys(df, key.column, row_id)

    foreign_keys = [key for key in FOREIGN_KEYS if key.table == table]
    for _, column, parent in foreign_keys:
        parent_status = (
            validated_tables[parent]
            .groupBy(column)
            .agg(bool_or(isnull("reason")).alias(parent))
        )
        df = lookup_small(df, parent_status, [column], spread_by=row_id)
    orphan_conditions = (
        isnotnull(key.column) & isnull(key.parent) for key in foreign_keys
    )
    missing_parent = (
        when(condition, MISSING_PARENT) for condition in orphan_conditions
    )
    rejected_parent = (when(~col(key.parent), REJECTED_PARENT) for key in foreign_keys)
    return df.withColumn(
        "reason", coalesce("reason", *missing_parent, *rejected_parent)
    ).select(*columns)


def accepted_rows(validated_df: DataFrame) -> DataFrame:
    """Return the rows that passed validation, without the ``reason`` column."""
    return validated_df.filter(isnull("reason")).drop("reason")


def rejected_rows(table: str, validated_df: DataFrame) -> DataFrame:
    """Return the rows that failed validation, each with its full ``record`` as JSON."""
    record = to_json(struct(*validated_df.drop("reason").columns), _RECORD_JSON_OPTIONS)
    id_columns = alias_columns(table_name=lit(table), row_id=col(ROW_IDS[table]))
    return validated_df.filter(isnotnull("reason")).select(
        *id_columns, "reason", record.alias("record")
    )
