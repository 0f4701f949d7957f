"""Shards must be complete, balanced and contiguously indexed for any input text."""

import bisect
import random
import re
import zlib
from collections import Counter, defaultdict

from pyspark.sql.functions import col, collect_list, input_file_name

from claimloom.llm import queries
from claimloom.llm.sharding import assign_shards, range_index, write_shards
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    collect_by_id,
    documents,
    prose,
    collect_dicts,
    with_colliding_columns,
)
from tests.support import values


def assert_balanced_and_contiguous(rows: list[dict], num_shards: int) -> None:
    slots, shard_sizes = defaultdict(list), Counter()
    for row in rows:
        slots[row["shard"]].append(row["slot"])
        shard_sizes[row["shard"]] += row["size"]
    assert set(slots) <= set(range(num_shards))
    assert all(
        sorted(shard_slots) == list(range(len(shard_slots)))
        for shard_slots in slots.values()
    )
    mean_size = shard_sizes.total() / num_shards
    tolerance = max(mean_size / 64, *(row["size"] for row in rows))
    assert all(
        abs(shard_sizes[shard] - mean_size) <= tolerance for shard in range(num_shards)
    )


def test_range_index_matches_bisect(spark):
    for boundaries in ([], [3], [1, 4, 6], [0, 2, 4, 8]):
        result_df = spark.range(10).select(
            range_index(col("id"), boundaries, "long").alias("range")
        )
        assert values(result_df, "range") == [
            bisect.bisect(boundaries, key) for key in range(10)
        ]


def test_sharding_balances_skewed_texts_and_ignores_row_order(spark):
    rng = random.Random(0)
    texts = [prose(n, int(rng.paretovariate(2) * 4)) for n in range(4_000)] + [
        prose(0, 9)
    ] * 2_000
    rows = list(enumerate(texts))
    rows_by_id = collect_by_id(assign_shards(documents(spark, rows), 7))
    assert [rows_by_id[n]["text"] for n in range(len(texts))] == texts
    assert_balanced_and_contiguous(list(rows_by_id.values()), 7)
    assert (
        collect_by_id(assign_shards(documents(spark, rows[::-1]).repartition(3), 7))
        == rows_by_id
    )


def test_handles_edge_case_texts_null_ids_duplicates_and_column_collisions(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        *[(5, "the same row again")] * 3_000,
    ]
    actual = collect_dicts(
        assign_shards(
            with_colliding_columns(documents(spark, rows), "size", "shard"), 4
        )
    )
    assert_colliding_columns_preserved(actual)
    assert Counter((row["doc_id"], row["text"]) for row in actual) == Counter(rows)
    assert all(row["size"] == len((row["text"] or "").encode()) + 1 for row in actual)
    assert_balanced_and_contiguous(actual, 4)
    assert assign_shards(documents(spark, [])).count() == 0


def test_write_shards_writes_all_rows_in_slot_order(spark, location):
    texts = [prose(n, 20) for n in range(200)]
    write_shards(documents(spark, texts), location, 3)
    written_df = spark.read.parquet(location).withColumn("file", input_file_name())
    assert sorted(values(written_df, "doc_id", "text")) == list(enumerate(texts))
    assert_balanced_and_contiguous(collect_dicts(written_df), 3)
    slots = values(
        written_df.groupBy("file").agg(collect_list("slot").alias("slots")), "slots"
    )
    assert all(file_slots == sorted(file_slots) for file_slots in slots)


def test_byte_shards_query_checksums_all_texts_without_python_udfs(spark, data_root):
    sharded_df = queries.byte_shards(spark, f"{data_root}/sf0.01")
    assert not re.search(
        "Python|Pandas|Arrow", sharded_df._jdf.queryExecution().toString()
    )
    rows_by_id = collect_by_id(sharded_df)
    texts = values(
        spark.read.parquet(f"{data_root}/sf0.01/documents.parquet"), "doc_id", "text"
    )
    assert {doc_id: row["text_crc32"] for doc_id, row in rows_by_id.items()} == {
        doc_id: zlib.crc32(text.encode()) for doc_id, text in texts
    }
    assert_balanced_and_contiguous(list(rows_by_id.values()), queries.SHARDS)
