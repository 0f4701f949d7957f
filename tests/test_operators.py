"""Test distributed operators against brute-force reference implementations in plain Python."""

import itertools
import random
import statistics
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, count, count_distinct, spark_partition_id

from claimloom.operators import joins, ordering
from claimloom.operators.components import connected_components
from claimloom.operators.history import claim_status_history
from claimloom.operators.medians import compute_exact_medians
from tests.awkward_tables import AMOUNTS
from tests.support import changes, claims, collect_by_key, values

SKEWED_KEYS = [1] * 300 + [None] * 90 + list(range(2, 60))
LOOKUP_KEYS = [None, *range(1, 30)]


def table(spark, **columns):
    return spark.createDataFrame(pa.table(columns))


@pytest.fixture(params=["broadcast", "sliced"])
def either_plan(request):
    if request.param == "sliced":
        request.getfixturevalue("large_plans")


@pytest.fixture(scope="module")
def sides(spark):
    fact_df = table(spark, id=range(len(SKEWED_KEYS)), key=SKEWED_KEYS)
    return fact_df, table(
        spark, key=LOOKUP_KEYS, name=[str(key) for key in LOOKUP_KEYS]
    )


@pytest.mark.usefixtures("either_plan")
@pytest.mark.parametrize("join", [joins.lookup, joins.lookup_small])
@pytest.mark.parametrize("nulls_match", [False, True])
def test_lookup_returns_at_most_one_match_per_row(sides, join, nulls_match):
    names = {key: str(key) for key in LOOKUP_KEYS if nulls_match or key is not None}
    joined_df = join(*sides, ["key"], spread_by="id", nulls_match=nulls_match)
    assert collect_by_key(joined_df, "id", "name") == {
        n: names.get(key) for n, key in enumerate(SKEWED_KEYS)
    }


@pytest.mark.usefixtures("large_plans")
def test_hot_key_is_distributed_across_partitions(sides):
    joined_df = joins.lookup(*sides, ["key"], spread_by="id")
    row_counts = Counter(
        values(joined_df.select(spark_partition_id().alias("task"), "name"))
    )
    assert max(row_counts.values()) < SKEWED_KEYS.count(1) / 2


@pytest.mark.usefixtures("either_plan")
@pytest.mark.parametrize("kind", ["int", "double", "decimal(9,1)"])
def test_join_keys_of_different_types_match_with_either_strategy(sides, kind):
    fact_df, lookup_df = sides
    cast_lookup_df = lookup_df.withColumn("key", lookup_df.key.cast(kind))
    joined_df = joins.lookup(fact_df, cast_lookup_df, ["key"], spread_by="id")
    expected = {
        n: str(key) if key and key in LOOKUP_KEYS else None
        for n, key in enumerate(SKEWED_KEYS)
    }
    assert collect_by_key(joined_df, "id", "name") == expected
    assert joined_df.dtypes == [*fact_df.dtypes, ("name", "string")]


@pytest.mark.usefixtures("large_plans")
@pytest.mark.parametrize("broadcast_bytes", [-1, 1 << 20])
def test_many_hot_keys_are_all_distributed_across_partitions(
    spark, monkeypatch, broadcast_bytes
):
    fact_df = spark.range(1_500 * 400).withColumn("key", col("id") % 1_500)
    lookup_df = spark.range(1_500).select(
        col("id").alias("key"), (-col("id")).alias("name")
    )
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    oversized_lookup = joins.SizedTable(lookup_df, rows=10**9, bytes=10**12)

    joined_df = joins.lookup(fact_df, oversized_lookup, ["key"], spread_by="id")
    partitions_df = joined_df.select("key", "name", spark_partition_id().alias("task"))
    stats_df = partitions_df.groupBy("key", "name").agg(
        count("*"), count_distinct("task") > 1
    )
    assert sorted(values(stats_df)) == [(key, -key, 400, True) for key in range(1_500)]


@pytest.mark.usefixtures("either_plan")
def test_exact_medians_match_python_reference(spark):
    rng = random.Random(2)
    groups = {f"g{n}": rng.choices(AMOUNTS, k=rng.randint(1, 12)) for n in range(150)}
    groups[None] = [Decimal(rng.randrange(10**5)) / 100 for _ in range(2_000)]
    groups["one price"] = [Decimal(5)] * 500 + [Decimal("5.01")] * 500
    rows = [
        {"status": key, "claim_amount": amount}
        for key in groups
        for amount in groups[key]
    ]
    claims_df = claims(spark, *rows, {"status": "no amounts", "claim_amount": None})

    medians_df = compute_exact_medians(
        claims_df, "status", "claim_amount", row_id="claim_id"
    )
    assert collect_by_key(medians_df, "status", "median") == {
        key: statistics.median(group).quantize(Decimal("0.01"), ROUND_HALF_UP)
        for key, group in groups.items()
    }


@pytest.mark.usefixtures("large_plans")
@pytest.mark.parametrize("size", [1, 6, 203])
def test_ranks_and_quartiles_are_correct_across_partitions(spark, size):
    scores = random.Random(size).choices([None, None, *[3] * 9, *range(6)], k=size)
    sorted_ids = sorted(range(size), key=lambda n: (scores[n] is None, scores[n], n))
    ranks = [[scores[n] for n in sorted_ids].index(scores[n]) + 1 for n in sorted_ids]
    quartiles = sorted(position % 4 + 1 for position in range(size))

    df = table(spark, id=range(size), score=pa.array(scores, pa.int64()))
    ranked_df = ordering.with_rank(df, "rank", col("score"), "id", quartile="quartile")
    assert collect_by_key(ranked_df, "id", "rank", "quartile") == dict(
        zip(sorted_ids, zip(ranks, quartiles))
    )


@pytest.mark.usefixtures("large_plans")
def test_running_totals_are_correct_across_partitions(spark):
    amounts = random.Random(3).choices(range(-50, 50), k=300)
    df = table(spark, id=range(len(amounts)), amount=amounts)
    totals_df = ordering.with_running_total(df, "total", col("amount"), "id")
    assert collect_by_key(totals_df, "id", "total") == dict(
        enumerate(itertools.accumulate(amounts))
    )


@pytest.mark.usefixtures("large_plans")
def test_status_periods_are_correct_across_partitions(spark):
    runs = [
        ("Pending", 3),
        (None, 1),
        ("Denied", 170),
        ("Pending", 40),
        (None, 30),
        ("Denied", 2),
    ]
    change_rows = [{"status": status} for status, length in runs for _ in range(length)]
    history_df = claim_status_history(changes(spark, *change_rows, {"claim_id": 1}))
    expected = [(0, version, *run) for version, run in enumerate(runs, 1)] + [
        (1, 1, "Approved", 1)
    ]
    assert (
        sorted(values(history_df, "claim_id", "version_no", "status", "change_count"))
        == expected
    )


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(4)
    edges = [(n, n + 1) for n in range(150)] + [(1_000, 1_001 + n) for n in range(150)]
    edges += [tuple(rng.sample(range(2_000, 2_300), 2)) for _ in range(140)]
    component_by_node = {node: frozenset([node]) for edge in edges for node in edge}
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b]
        component_by_node.update(dict.fromkeys(merged, merged))

    a, b = zip(*edges, (7, 7), (8, None))
    labels = collect_by_key(
        connected_components(table(spark, a=a, b=b)), "node", "label"
    )
    assert labels.keys() == component_by_node.keys()
    assert all(labels[node] in component_by_node[node] for node in labels)
    assert len(set(labels.values())) == len(set(component_by_node.values()))
