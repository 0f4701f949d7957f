"""Size-balanced sharding by sample-based range partitioning, using only DataFrame functions.

Keys are sampled in proportion to record size, and the sample quantiles split the key space into
many more ranges than shards. Exact range sizes are then computed, and oversized ranges are
resampled and split again. Consecutive ranges form a shard, and rows are numbered per range, so
no task holds a whole shard. Only range boundaries and totals are collected to the driver.
"""

import json
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    coalesce,
    col,
    count,
    floor,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    when,
    xxhash64,
)

from claimloom.llm.columns import pack_rows, text_or_empty, unpack_rows
from claimloom.session import materialise

# A range is oversized above twice its target size, so a shard's size differs from the mean by at
# most 2/128, or by one record.
RANGES_PER_SHARD = 128
SAMPLES_PER_RANGE = 16

_KEY_TYPE = "array<long>"


def _array_literal(values: list, element_type: str) -> Column:
    """Build an array literal from JSON, avoiding a JVM call per element."""
    return from_json(lit(json.dumps(values)), f"array<{element_type}>")


def range_index(key: Column, boundaries: list, element_type: str) -> Column:
    """Count the sorted ``boundaries`` of ``element_type`` that are <= ``key``, by binary search."""
    boundary_array = _array_literal(boundaries, element_type)
    steps = [1 << power for power in reversed(range(len(boundaries).bit_length()))]

    def advance(index: Column, step: Column) -> Column:
        return when(
            get(boundary_array, index + step - 1) <= key, index + step
        ).otherwise(index)

    return aggregate(_array_literal(steps, "int"), lit(0), advance)


def _assign_ranges(records: DataFrame, boundaries: list) -> DataFrame:
    return records.withColumn("range", range_index(col("key"), boundaries, _KEY_TYPE))


def _collect_range_totals(ranged_df: DataFrame) -> list[Row]:
    """Collect the byte size, row count and key bounds of each non-empty range, in range order."""
    totals = ranged_df.groupBy("range").agg(
        F.sum("size").alias("bytes"),
        count("*").alias("rows"),
        F.min("key").alias("first"),
        F.max("key").alias("last"),
    )
    return sorted(totals.collect())


def _sample_splitters(
    ranged_df: DataFrame, oversized: list[Row], target_bytes: float, seed: int
) -> set[tuple]:
    """Sample boundary keys that split each oversized range into parts of about ``target_bytes``."""
    uniform = pmod(xxhash64("key", lit(seed)), lit(1 << 52)) / (1 << 52)
    # Size-weighted sampling: each record's expected sample count, stochastically rounded.
    hits = floor(col("size") * (SAMPLES_PER_RANGE / target_bytes) + uniform)
    is_oversized = array_contains(
        _array_literal([row.range for row in oversized], "int"), col("range")
    )
    sample = (
        ranged_df.filter(hits > 0)
        .filter(is_oversized)
        .groupBy("key")
        .agg(F.sum(hits).alias("hits"))
    )

    # A global window is safe: the sample has about SAMPLES_PER_RANGE rows per range at any scale.
    cum_hits = F.sum("hits").over(Window.orderBy("key"))
    is_boundary = floor(cum_hits / SAMPLES_PER_RANGE) > floor(
        (cum_hits - col("hits")) / SAMPLES_PER_RANGE
    )
    boundary_rows = sample.withColumn("chosen", is_boundary).filter("chosen").collect()
    # Isolate a hot key that fills a whole range by adding a boundary right after it.
    hot_keys = (row.key for row in boundary_rows if row.hits >= SAMPLES_PER_RANGE)
    return {tuple(row.key) for row in boundary_rows} | {(*key, 0) for key in hot_keys}


def _find_oversized_ranges(totals: list[Row], num_ranges: int) -> list[Row]:
    max_bytes = 2 * sum(row.bytes for row in totals) / num_ranges
    return [row for row in totals if row.bytes > max_bytes]


def _compute_ranges(records: DataFrame, num_ranges: int) -> tuple[list, list[Row]]:
    """Split until only single-key ranges can be oversized; return the boundaries and range totals."""
    boundaries: list[tuple] = []
    while True:
        ranged_df = _assign_ranges(records, boundaries)
        totals = _collect_range_totals(ranged_df)
        oversized = [
            row
            for row in _find_oversized_ranges(totals, num_ranges)
            if row.first != row.last
        ]
        if not oversized:
            return boundaries, totals
        target_bytes = sum(row.bytes for row in totals) / num_ranges
        sampled = _sample_splitters(
            ranged_df, oversized, target_bytes, seed=len(boundaries)
        )
        # Splitting off the last key guarantees progress even if sampling finds no new boundary.
        boundaries = sorted(
            {*boundaries, *sampled, *(tuple(row.last) for row in oversized)}
        )


def assign_shards(
    docs: DataFrame, shards: int = 16, keep_text: bool = True
) -> DataFrame:
    """Add ``size``, ``shard`` and a contiguous per-shard index ``slot`` to ``(doc_id, text)`` rows.

    The size is the text's UTF-8 byte length plus one. Rows are ordered by text hash and then by id,
    so identical texts are adjacent, and a large group of them spans consecutive shards. If
    ``keep_text`` is false, the text is dropped from the result and never shuffled.

    Null text is treated as empty and null ids sort first. Records are never split, so one larger
    than a shard leaves other shards undersized or empty. Duplicate rows get distinct slots. Other
    columns pass through unless an added column has the same name. Empty input gives empty output.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard.")
    text = text_or_empty("text")
    key = array(xxhash64(text), coalesce(col("doc_id").cast("long"), lit(-(1 << 63))))
    packed_df = pack_rows(
        docs, key.alias("key"), (octet_length(text).cast("long") + 1).alias("size")
    )
    if not keep_text:
        packed_df = materialise(
            packed_df.withColumn("row", col("row").dropFields("text")), "shard-rows"
        )

    shuffle_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_ranges = max(shards * RANGES_PER_SHARD, shuffle_partitions)
    keys_df = packed_df.select("key", "size")
    boundaries, totals = _compute_ranges(
        materialise(keys_df, "shard-keys") if keep_text else keys_df, num_ranges
    )
    if any(row.rows > 1 for row in _find_oversized_ranges(totals, num_ranges)):
        # Salt duplicate keys with a unique id. The id is non-deterministic, so materialise it.
        salted_df = packed_df.withColumn(
            "key", array_append("key", monotonically_increasing_id())
        )
        packed_df = materialise(salted_df, "shard-rows")
        boundaries, totals = _compute_ranges(
            packed_df.select("key", "size"), num_ranges
        )

    # Assign each range to the shard that contains its byte midpoint.
    total_bytes = sum(row.bytes for row in totals)
    shard_row_counts = [0] * shards
    assignments = [None] * (len(boundaries) + 1)
    for row, end_offset in zip(totals, accumulate(row.bytes for row in totals)):
        shard = (2 * end_offset - row.bytes) * shards // (2 * total_bytes)
        assignments[row.range] = {"shard": shard, "first_slot": shard_row_counts[shard]}
        shard_row_counts[shard] += row.rows

    assignment = _array_literal(assignments, "struct<shard: int, first_slot: long>")[
        col("range")
    ]
    row_number = F.row_number().over(Window.partitionBy("range").orderBy("key"))
    sharded_df = _assign_ranges(packed_df, boundaries).withColumns(
        {
            "shard": assignment["shard"],
            "slot": assignment["first_slot"] + row_number - 1,
        }
    )
    return unpack_rows(sharded_df, ["size", "shard", "slot"])


def write_shards(docs: DataFrame, path: str, shards: int = 16) -> None:
    """Write the rows as Parquet to a new ``path``, partitioned by shard and sorted by slot."""
    sharded_df = assign_shards(docs, shards).sortWithinPartitions("shard", "slot")
    sharded_df.write.partitionBy("shard").parquet(path)
