"""Tests for source mixing: targets match an iterative reference and sources interleave evenly."""

import math
import random
from collections import Counter

import pytest

from claimloom.llm.mixing import MixConfig, golden_ratio_stride, mix_documents, plan_mix
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    documents,
    prose,
    collect_dicts,
    with_colliding_columns,
    split_words,
)
from tests.support import values

MIX = MixConfig(weights=(3, 1, 2), total=1.5, max_epochs=2, block_words=16)


def corpus() -> list[tuple]:
    rng = random.Random(0)
    sources = rng.choices(
        ["web", "Wiki", "books", "é", "", None], [40, 9, 9, 1, 6, 3], k=300
    )
    rows = [
        (n, prose(n, rng.randint(1, 90)), source) for n, source in enumerate(sources)
    ]
    return [
        *rows,
        (300, None, "web"),
        (301, " ", "blank"),
        (302, prose(302, 5_000), "books"),
    ]


def expected_source_targets(sizes: dict) -> dict:
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (3, 1, 2)[n % 3] for n, source in enumerate(sources)}
    targets = {}
    while True:
        rate = (1.5 * sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped = [
            source
            for source, weight in weights.items()
            if weight * rate > 2 * sizes[source]
        ]
        if not capped:
            return targets | {
                source: weight * rate for source, weight in weights.items()
            }
        for source in capped:
            targets[source] = 2 * sizes[source]
            del weights[source]


@pytest.fixture(scope="module")
def plan(spark):
    mix_plan = plan_mix(documents(spark, corpus()), MIX)
    return collect_dicts(mix_plan.documents), collect_dicts(
        mix_plan.schedule.orderBy("slot", "position")
    )


def test_sources_meet_targets_and_documents_respect_max_epochs(plan):
    sizes, sampled_words = Counter(), Counter()
    for _, text, source in corpus():
        sizes[source] += len(split_words(text))
    targets = expected_source_targets(sizes)
    assert sorted((row["doc_id"], row["size"]) for row in plan[0]) == [
        (doc_id, len(split_words(text))) for doc_id, text, _ in corpus()
    ]
    for row in plan[0]:
        assert row["source_size"] == sizes[row["source"]]
        assert row["target"] == pytest.approx(targets[row["source"]])
        assert 0 <= row["taken"] <= 2 * row["size"]
        sampled_words[row["source"]] += row["taken"]
    assert all(
        abs(sampled_words[source] - target) < 1 for source, target in targets.items()
    )


def test_every_schedule_prefix_preserves_source_proportions(plan):
    slots = {run["slot"]: run["source"] for run in plan[1]}
    assert list(slots) == list(range(len(slots)))
    assert all(run["source"] == slots[run["slot"]] for run in plan[1])
    assert all(run["position"] + run["n_words"] <= MIX.block_words for run in plan[1])
    totals = Counter(slots.values())
    prefix_counts = Counter()
    for prefix_len, source in enumerate(slots.values(), 1):
        prefix_counts[source] += 1
        assert all(
            abs(prefix_counts[name] - totals[name] * prefix_len / len(slots)) < 5
            for name in totals
        )


@pytest.mark.usefixtures("large_plans")
def test_plan_is_independent_of_row_order_and_partitioning(spark, plan):
    schedule = plan_mix(documents(spark, corpus()[::-1]).repartition(5), MIX).schedule
    columns = "slot", "position", "doc_id", "first_word", "n_words"
    assert sorted(values(schedule, *columns)) == [
        tuple(map(run.get, columns)) for run in plan[1]
    ]


def test_handles_named_weights_null_ids_duplicates_and_colliding_columns(spark):
    rows = [(1, prose(1, 10), "a"), (1, prose(1, 10), "a"), (None, prose(2, 10), None)]
    rows += [(3, prose(3, 10), "unlisted"), (4, None, "a")]
    docs = with_colliding_columns(documents(spark, rows), "size", "slot", "taken")
    mixed = mix_documents(docs, MixConfig({"a": 4, None: 1}, total=1.2, max_epochs=3))
    actual = collect_dicts(mixed)
    assert mixed.columns == docs.columns
    assert_colliding_columns_preserved(actual)
    assert Counter(row["doc_id"] for row in actual) == {1: 4, None: 1}


def test_empty_input_returns_empty_plan(spark):
    assert plan_mix(documents(spark, []), MIX).documents.count() == 0


@pytest.mark.parametrize("slots", [1, 2, 6, 144, 30_030, 10**12])
def test_golden_ratio_stride_visits_every_slot(slots):
    assert math.gcd(golden_ratio_stride(slots), slots) == 1
    assert abs(golden_ratio_stride(slots) - slots * 0.6180339887498949) < 66
