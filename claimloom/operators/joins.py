"""Many-to-one joins that handle data skew by broadcasting or by salting hot keys."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    map_keys,
    map_values,
    octet_length,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from claimloom.session import materialise, empty_dataframe

# Keys with more rows than this are split into salt buckets of about this size.
ROWS_PER_SLICE = 100_000

# Broadcast thresholds. The byte limit applies to all tables, the row limit only to computed ones.
MAX_BROADCAST_BYTES = 10 << 20
MAX_BROADCAST_ROWS = 200_000

_SAMPLED_ROWS_PER_SLICE = 100


class SizedTable(NamedTuple):
    """A table materialised to shared storage, with size metrics collected during the write."""

    table: DataFrame
    rows: int
    bytes: int

    @property
    def is_small(self) -> bool:
        """Whether the table is small enough to broadcast."""
        return self.rows <= MAX_BROADCAST_ROWS and self.bytes <= MAX_BROADCAST_BYTES


def _estimate_value_bytes(value: Column, kind: DataType) -> Column:
    """Estimate a value's size as an 8-byte slot plus any variable-length data."""
    zero = lit(0).cast("long")
    if isinstance(kind, (StringType, BinaryType)):
        data_bytes = octet_length(value)
    elif isinstance(kind, StructType):
        data_bytes = sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in kind
            ),
            zero,
        )
    elif isinstance(kind, ArrayType):
        data_bytes = aggregate(
            value, zero, lambda acc, x: acc + _estimate_value_bytes(x, kind.elementType)
        )
    elif isinstance(kind, MapType):
        key_bytes = _estimate_value_bytes(map_keys(value), ArrayType(kind.keyType))
        data_bytes = key_bytes + _estimate_value_bytes(
            map_values(value), ArrayType(kind.valueType)
        )
    else:
        return zero + 8
    return coalesce(data_bytes, zero) + 8


def measure(df: DataFrame, label: str, dictionary: bool = True) -> SizedTable:
    """Materialise a DataFrame, collecting its row count and uncompressed size in the same pass."""
    row_bytes = sum(
        _estimate_value_bytes(col(field.name), field.dataType) for field in df.schema
    )
    observation = Observation()
    observed_df = df.observe(
        observation, count("*").alias("rows"), F.sum(row_bytes).alias("bytes")
    )
    table = materialise(observed_df, label, dictionary)
    if not observation.get["rows"]:
        return SizedTable(empty_dataframe(df.sparkSession, df.schema), 0, 0)
    return SizedTable(table, **observation.get)


def hot_keys(rows: DataFrame, key: Column, rows_per_bucket: int) -> SizedTable:
    """Return each ``_key`` exceeding ``rows_per_bucket`` and its salt bucket count, ``_slices``.

    Row counts are estimated from a sample. The estimate only affects partitioning: join results
    are the same regardless of which keys are detected.
    """
    fraction = min(1.0, _SAMPLED_ROWS_PER_SLICE / rows_per_bucket)
    bucket_counts = (
        rows.sample(fraction, seed=0)
        .groupBy(key.alias("_key"))
        .agg(ceil(count("*") / (fraction * rows_per_bucket)).alias("_slices"))
    )
    return measure(bucket_counts.filter(col("_slices") > 1), "hot-keys")


def _estimate_table_bytes(table: DataFrame) -> int:
    """Return the optimiser's file-based size estimate, which is very large if size is unknown."""
    return table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def equi_join(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str, nulls_match: bool
) -> DataFrame:
    """Join on columns of the same name, using null-safe equality if ``nulls_match`` is set."""
    key_aliases = {name: f"_found_{name}" for name in on}
    condition = [
        col(left).eqNullSafe(col(right)) if nulls_match else col(left) == col(right)
        for left, right in key_aliases.items()
    ]
    return rows.join(table.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def _key_hash(rows: DataFrame, table: DataFrame, on: Sequence[str]) -> Column:
    """Hash the join key, casting to common types so both sides produce the same hash."""
    common_schema = rows.select(*on).union(table.select(*on)).schema
    return xxhash64(*(col(field.name).cast(field.dataType) for field in common_schema))


def _with_salt_buckets(
    df: DataFrame, key: Column, skewed_keys: SizedTable, salt: Column
) -> DataFrame:
    """Add ``_slices``, the number of salt buckets for each row's key (1 unless the key is hot)."""
    keyed_df = df.withColumn("_key", key)
    if skewed_keys.is_small:
        joined_df = keyed_df.join(broadcast(skewed_keys.table), "_key", "left")
    else:
        # Too many hot keys to broadcast: replicate each per shuffle partition and use a salted join.
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        replicated_df = skewed_keys.table.withColumn(
            "_salt", explode(sequence(lit(0), lit(num_partitions - 1)))
        )
        salted_df = keyed_df.withColumn("_salt", pmod(salt, lit(num_partitions)))
        joined_df = salted_df.join(replicated_df, ["_key", "_salt"], "left")
    return joined_df.drop("_key", "_salt").fillna({"_slices": 1})


def lookup_large(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    *,
    spread_by: str,
    how: str = "left",
    nulls_match: bool = False,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Shuffle-join ``rows`` to a lookup table with one row per key, salting hot keys.

    The salt is derived from ``spread_by``, a column that varies within a key, and only the lookup
    rows for hot keys are replicated. Detecting hot keys takes an extra evaluation of ``rows``, or
    of ``keys_from`` if it is provided as a cheaper source of the same key columns.
    """
    key = _key_hash(rows, table, on)
    skewed_keys = hot_keys(
        rows if keys_from is None else keys_from, key, ROWS_PER_SLICE
    )
    if not skewed_keys.rows:
        return equi_join(rows, table, on, how, nulls_match)
    # Use a hash rather than a random salt so partitioning is deterministic across task retries.
    salt = xxhash64(spread_by)
    num_buckets = col("_slices")
    salted_df = _with_salt_buckets(rows, key, skewed_keys, salt).withColumn(
        "_slice", pmod(salt, num_buckets)
    )
    replicated_df = _with_salt_buckets(table, key, skewed_keys, key).withColumn(
        "_slice", explode(sequence(lit(0), num_buckets - 1))
    )
    join_inputs = salted_df.drop("_slices"), replicated_df.drop("_slices")
    return equi_join(*join_inputs, [*on, "_slice"], how, nulls_match).drop("_slice")


def lookup(
    rows: DataFrame,
    table: DataFrame | SizedTable,
    on: Sequence[str],
    *,
    spread_by: str,
    how: str = "left",
    nulls_match: bool = False,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to a lookup table of any size that has one row per key.

    Broadcasts the table if its measured or estimated size is within the broadcast thresholds.
    Otherwise falls back to :func:`lookup_large`.
    """
    if isinstance(table, SizedTable):
        table, is_small = table.table, table.is_small
    else:
        is_small = _estimate_table_bytes(table) <= MAX_BROADCAST_BYTES
    if is_small:
        return equi_join(rows, broadcast(table), on, how, nulls_match)
    return lookup_large(
        rows,
        table,
        on,
        spread_by=spread_by,
        how=how,
        nulls_match=nulls_match,
        keys_from=keys_from,
    )


def lookup_small(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    *,
    spread_by: str,
    how: str = "left",
    nulls_match: bool = False,
) -> DataFrame:
    """Run :func:`lookup` against a computed table that is expected to be small.

    Spark cannot reliably estimate the size of an aggregate and would shuffle ``rows`` needlessly.
    To avoid that, the table is eagerly materialised once and measured on the executors.
    """
    sized_table = measure(table, "lookup")
    return lookup(
        rows, sized_table, on, spread_by=spread_by, how=how, nulls_match=nulls_match
    )
