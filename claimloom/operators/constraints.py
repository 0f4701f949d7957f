"""Warehouse key and column constraints. Parquet does not enforce them, so jobs validate them.

Each check takes a mapping of table names to DataFrames.
"""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    struct,
    when,
)

from claimloom.functions.measures import alias_columns, row_count
from claimloom.operators.joins import lookup
from claimloom.operators.quality import check_status


class Key(NamedTuple):
    """A uniqueness constraint on a column. A ``primary`` key must also be non-null."""

    table: str
    column: str
    kind: str


class ForeignKey(NamedTuple):
    """A column whose values must exist in the parent table's column of the same name."""

    table: str
    column: str
    parent: str


WAREHOUSE_KEYS = (
    Key("payers", "payer_id", "primary"),
    Key("providers", "provider_id", "primary"),
    Key("providers", "npi_number", "unique"),
    Key("patients", "patient_id", "primary"),
    Key("diagnosis_codes", "code_id", "primary"),
    Key("diagnosis_codes", "icd10_code", "unique"),
    Key("claims", "claim_id", "primary"),
    Key("claim_errors", "error_id", "primary"),
    Key("claim_audit_log", "log_id", "primary"),
)
ROW_IDS = {key.table: key.column for key in WAREHOUSE_KEYS if key.kind == "primary"}
FEED_KEY = Key("raw_claims", "claim_id", "primary")

FOREIGN_KEYS = (
    ForeignKey("claims", "patient_id", "patients"),
    ForeignKey("claims", "provider_id", "providers"),
    ForeignKey("claims", "payer_id", "payers"),
    ForeignKey("claims", "icd10_code", "diagnosis_codes"),
    ForeignKey("claim_errors", "claim_id", "claims"),
)

# Columns with a NOT NULL constraint.
REQUIRED = {
    "payers": ("payer_name",),
    "providers": ("provider_name",),
    "diagnosis_codes": ("icd10_code",),
    "claims": ("service_date", "submission_date", "claim_amount"),
}

# Maximum length of each string column, in characters.
MAX_LENGTHS = {
    "payers": {"payer_name": 100, "payer_type": 50, "contact_email": 100},
    "providers": {"provider_name": 150, "specialty": 100, "npi_number": 20, "state": 5},
    "patients": {"gender": 10, "state": 5, "insurance_type": 50},
    "diagnosis_codes": {"icd10_code": 20, "description": 255, "category": 100},
    "claims": {"icd10_code": 20, "status": 30, "denial_reason": 255, "claim_type": 50},
    "claim_errors": {"error_type": 100, "error_severity": 20, "resolved_by": 100},
    "claim_audit_log": {"operation": 50, "table_name": 50, "status": 20},
}

# Exclusive upper bound on the absolute value of each amount column.
AMOUNT_LIMITS = {"claims": {"claim_amount": 10**10, "approved_amount": 10**10}}


def missing_required_reason(table: str) -> Column:
    """Return a message naming the row's first missing required column, or null if all are set."""
    return coalesce(
        *(when(isnull(name), f"missing {name}") for name in REQUIRED[table])
    )


def _union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def _table_column_labels(table: str, column: str) -> list[Column]:
    return alias_columns(table_name=lit(table), column_name=lit(column))


def find_duplicate_keys(
    tables: Mapping[str, DataFrame], keys: Sequence[Key] = WAREHOUSE_KEYS
) -> DataFrame:
    """Return each duplicated non-null key value as a string, with its ``row_count``."""
    return _union_all(
        tables[table]
        .filter(isnotnull(column))
        .groupBy(col(column).alias("value"))
        .agg(row_count().alias("row_count"))
        .filter(col("row_count") > 1)
        .select(
            *_table_column_labels(table, column),
            col("value").cast("string"),
            "row_count",
        )
        for table, column, _ in keys
    )


def check_unique_keys(
    tables: Mapping[str, DataFrame],
    duplicates: DataFrame,
    keys: Sequence[Key] = WAREHOUSE_KEYS,
) -> DataFrame:
    """Return one check result per key, given the output of :func:`find_duplicate_keys`."""
    row_counts = _union_all(
        tables[table].agg(
            *_table_column_labels(table, column),
            *alias_columns(
                key_kind=lit(kind),
                total_rows=row_count(),
                null_rows=count_if(isnull(column)),
            ),
        )
        for table, column, kind in keys
    )
    duplicate_counts = duplicates.groupBy("table_name", "column_name").agg(
        *alias_columns(
            repeated_values=row_count(), surplus_rows=F.sum(col("row_count") - 1)
        )
    )
    passes_null_check = (col("key_kind") == "unique") | (col("null_rows") == 0)
    return (
        row_counts.join(duplicate_counts, ["table_name", "column_name"], "left")
        .fillna(0)
        .withColumn(
            "status", check_status((col("repeated_values") == 0) & passes_null_check)
        )
    )


def check_foreign_keys(
    tables: Mapping[str, DataFrame], foreign_keys: Sequence[ForeignKey] = FOREIGN_KEYS
) -> DataFrame:
    """Return each row and column that references a missing parent. Null foreign keys are valid."""

    def find_orphans(table: str, column: str, parent: str) -> DataFrame:
        row_id = ROW_IDS[table]
        children = tables[table].filter(isnotnull(column))
        parents = tables[parent].select(column)
        return lookup(
            children, parents, [column], spread_by=row_id, how="left_anti"
        ).select(
            *_table_column_labels(table, column),
            *alias_columns(
                row_id=col(row_id), missing_value=col(column).cast("string")
            ),
        )

    return _union_all(find_orphans(*foreign_key) for foreign_key in foreign_keys)


def column_rules(table: str) -> Iterable[tuple[str, str, Column]]:
    """Yield the column, rule name and violation condition for each of a table's rules."""
    for column in REQUIRED.get(table, ()):
        yield column, "not_null", isnull(column)
    for column, limit in AMOUNT_LIMITS.get(table, {}).items():
        yield column, "numeric_range", F.abs(column) >= limit
    for column, limit in MAX_LENGTHS.get(table, {}).items():
        yield column, "max_length", length(column) > limit


def check_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one check result per column rule, scanning each table once."""

    def count_violations(table: str) -> DataFrame:
        results = (
            struct(
                *_table_column_labels(table, column),
                *alias_columns(rule=lit(rule), violations=count_if(is_violated)),
            )
            for column, rule, is_violated in column_rules(table)
        )
        return tables[table].agg(array(*results).alias("rules")).select(inline("rules"))

    counts = _union_all(
        count_violations(table) for table in MAX_LENGTHS | REQUIRED | AMOUNT_LIMITS
    )
    return counts.withColumn("status", check_status(col("violations") == 0))
