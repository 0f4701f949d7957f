"""Helpers for building small synthetic claim tables and comparing results against DuckDB."""

import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import date, timedelta
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from claimloom.operators import joins
from claimloom.schemas import INPUT_TABLES

AS_OF = date(2025, 1, 5)
SUBMITTED = date(2024, 3, 2)

# Make Spark plan small tables like large ones, with multiple partitions and no broadcast joins.
LARGE_TABLE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.files.maxPartitionBytes": "64k",
    "spark.sql.files.openCostInBytes": "1k",
}


class Stopped(Exception):
    """Raised to simulate a job crash."""


def stop(*args, **kwargs) -> None:
    """Raise ``Stopped``. Patch this over a function to simulate a crash at that call."""
    raise Stopped


def lower_size_thresholds(monkeypatch: pytest.MonkeyPatch) -> None:
    """Disable broadcasting and treat any key with more than 20 rows as skewed."""
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)
    monkeypatch.setattr(joins, "ROWS_PER_SLICE", 20)


def measure_shuffle_bytes(
    spark: SparkSession, action: Callable[[], Any]
) -> tuple[Any, int]:
    """Run an action in a local session and return its result and the shuffle bytes written."""
    metrics = spark.sparkContext._jsc.sc().env().metricsSystem()
    shuffle_counter = (
        metrics.getSourcesByName("executor").head().METRIC_SHUFFLE_BYTES_WRITTEN()
    )
    bytes_before = shuffle_counter.getCount()
    return action(), shuffle_counter.getCount() - bytes_before


def make_arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table cast to an input table's schema, filling missing columns with nulls."""
    rows, schema = list(rows), to_arrow_schema(INPUT_TABLES[table_name])
    unknown_columns = {name for row in rows for name in row} - set(schema.names)
    assert not unknown_columns, f"{table_name} has no columns {unknown_columns}"
    columns = [
        pa.array(
            [None if row.get(name) is None else str(row[name]) for row in rows],
            pa.string(),
        )
        for name in schema.names
    ]
    return pa.table(columns, names=schema.names).cast(schema)


def make_dataframe(
    spark: SparkSession, table_name: str, rows: Iterable[Mapping]
) -> DataFrame:
    """Build a DataFrame from the rows using an input table's schema."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), INPUT_TABLES[table_name]
    )


def decided_after(days: int | None) -> dict:
    """Return a ``decision_date`` override that gives the default claim a turnaround of ``days``."""
    return {"decision_date": None if days is None else SUBMITTED + timedelta(days)}


DEFAULT_CLAIM = {
    "patient_id": 1,
    "provider_id": 1,
    "payer_id": 1,
    "icd10_code": "I21.0",
    "service_date": date(2024, 3, 1),
    "submission_date": SUBMITTED,
    **decided_after(5),
    "claim_amount": 100,
    "approved_amount": 90,
    "status": "Approved",
    "claim_type": "Outpatient",
}


def feed(spark: SparkSession, *overrides: Mapping) -> DataFrame:
    """Build one raw claim per override, numbered from 0. Rows are valid and distinct by default."""
    defaults = {
        "provider_name": "North Clinic",
        "provider_specialty": "Heart",
        "payer_name": "Example Mutual",
        "payer_type": "Private",
        "diagnosis_category": "Chest",
        "source_name": "portal",
    }
    rows = (
        {
            **DEFAULT_CLAIM,
            **defaults,
            "ingest_seq": n,
            "claim_id": f"C{n}",
            "patient_id": f"P{n}",
            **override,
        }
        for n, override in enumerate(overrides)
    )
    return make_dataframe(spark, "raw_claims", rows)


def claims(spark: SparkSession, *overrides: Mapping) -> DataFrame:
    """Build one warehouse claim per override, numbered from 0. Rows share an episode by default."""
    rows = (
        {**DEFAULT_CLAIM, "claim_id": n, **override}
        for n, override in enumerate(overrides)
    )
    return make_dataframe(spark, "claims", rows)


def changes(spark: SparkSession, *overrides: Mapping) -> DataFrame:
    """Build one change record per override, numbered from 0. Each defaults to an UPDATE of claim 0."""
    defaults = {
        **DEFAULT_CLAIM,
        "claim_id": 0,
        "operation": "UPDATE",
        "changed_at": SUBMITTED,
    }
    rows = (
        {**defaults, "change_id": n, **override} for n, override in enumerate(overrides)
    )
    return make_dataframe(spark, "claim_changes", rows)


def write_tables(
    output_dir: Path,
    rows_by_table: Mapping[str, Iterable[Mapping]],
    base_dir: Path | None = None,
) -> str:
    """Write every input table as Parquet, appending the given rows to those in ``base_dir`` if set."""
    for table_name in INPUT_TABLES:
        table = make_arrow_table(table_name, rows_by_table.get(table_name, ()))
        if base_dir:
            base_table = pq.read_table(
                base_dir / f"{table_name}.parquet", columns=table.column_names
            )
            table = pa.concat_tables([base_table.cast(table.schema), table])
        pq.write_table(table, output_dir / f"{table_name}.parquet")
    return str(output_dir)


def values(df: DataFrame, *columns: str) -> list:
    """Collect rows in their current order as tuples, or as scalars if one column is requested."""
    rows = _to_tuples((df.select(*columns) if columns else df).toArrow())
    return [row[0] for row in rows] if len(columns) == 1 else rows


def collect_by_key(df: DataFrame, key: str, *columns: str) -> dict:
    """Map each key, which must be unique, to its row's value or tuple of values."""
    rows = values(df, key, *columns)
    values_by_key = {row[0]: row[1] if len(columns) == 1 else row[1:] for row in rows}
    assert len(values_by_key) == len(rows), f"{key} repeats"
    return values_by_key


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the input tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for table_name in INPUT_TABLES:
            connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        return pa.table(connection.sql(sql))


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [round(value, 6) for value in row if isinstance(value, float)]


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-12, abs_tol=1e-8)
    return left == right


def assert_same_rows(
    actual: pa.Table, expected: pa.Table, sorted_by: Sequence[str] = ()
) -> None:
    """Assert that column names, types and rows match. Row order is checked only for ``sorted_by``."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        *(sorted(_to_tuples(table), key=_sort_key) for table in (actual, expected))
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    for name in sorted_by:
        value_pairs = zip(actual[name].to_pylist(), expected[name].to_pylist())
        assert all(
            _values_match(*pair) for pair in value_pairs
        ), f"The rows are not in order of {name}"
