"""Tests comparing near-duplicate groups with a brute-force pairwise reference."""

import itertools
import random
import re
from collections import Counter

import duckdb
import pyarrow as pa
import pytest

from claimloom.llm import linking, queries, queries_sql
from claimloom.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
    shingle_sets,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    documents,
    prose,
    collect_dicts,
    with_colliding_columns,
    with_typos,
    split_words,
)
from tests.support import assert_same_rows, values


def shingles(text: str | None) -> set:
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return {tuple(words[n : n + 5]) for n in range(max(len(words) - 4, 1)) if words}


def brute_force_clusters(texts: list) -> list[tuple]:
    sets, component = [shingles(text) for text in texts], list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        overlap = len(sets[a] & sets[b])
        if overlap and 100 * overlap >= 75 * (len(sets[a]) + len(sets[b]) - overlap):
            low, high = sorted((component[a], component[b]))
            component = [low if label == high else label for label in component]
    return [
        (n, len(sets[n]), component[n], component[n] == n) for n in range(len(texts))
    ]


def make_near_duplicate_corpus() -> list:
    """Build duplicates, transitive chains, pairs at the threshold and a group mostly just below it."""
    rng = random.Random(0)
    words = prose(1, 400).split()
    texts = [
        *EDGE_CASE_TEXTS,
        "ONE",
        "Two\nwords",
        "İSTANBUL",
        "i̇stanbul",
        *[prose(2)] * 30,
    ]
    texts += [" ".join(words[start : start + 104]) for start in range(0, 290, 10)]
    texts += [" ".join(prose(3, 404).split()[:n]) for n in (404, 304)]
    texts += [" ".join(prose(4, 404).split()[:n]) for n in (404, 303)]
    texts += [with_typos(prose(5, 150), rng.randint(1, 6), n) for n in range(120)]
    texts += [
        f"{prose(6, 100)} {prose(100 + n, rng.randint(5, 60))}" for n in range(60)
    ]
    texts += [prose(7, 30_000), with_typos(prose(7, 30_000), 500, 0)]
    rng.shuffle(texts)
    return texts


def test_hashed_shingle_sets_match_exact_set_sizes():
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        "a b c d e a b c d e f",
        "abcdefghX abcdefghY z",
    ]
    actual = shingle_sets(pa.array(["skipped", *texts])[1:], 5).to_pylist()
    assert [len(hashes) for hashes in actual] == [len(shingles(text)) for text in texts]
    assert all(hashes == sorted(hashes) for hashes in actual)


@pytest.mark.parametrize("slice_items", [linking.SLICE_ITEMS, 7])
def test_groups_match_brute_force_clusters(
    spark, request, monkeypatch, data_root, slice_items
):
    if slice_items != linking.SLICE_ITEMS:
        request.getfixturevalue("large_plans")
        monkeypatch.setattr(linking, "SLICE_ITEMS", slice_items)
    sample = values(
        spark.read.parquet(f"{data_root}/sf0.001/documents.parquet"), "text"
    )
    texts = make_near_duplicate_corpus() + sample
    assert sorted(
        values(near_duplicate_groups(documents(spark, texts)))
    ) == brute_force_clusters(texts)


def test_query_matches_reference_sql(spark, data_root):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_root}/sf0.01/documents.parquet").create_view(
            "documents"
        )
        expected = pa.table(connection.sql(queries_sql.NEAR_DUPLICATES))
    assert_same_rows(
        queries.near_duplicates(spark, f"{data_root}/sf0.01").toArrow(), expected
    )


def test_handles_null_ids_duplicates_and_colliding_columns(spark):
    rows = [
        (None, prose(1)),
        (4, prose(1)),
        (4, prose(1)),
        (9, with_typos(prose(1), 1, 0)),
    ]
    rows += [(None, prose(2)), (9, prose(3)), (5, None), (6, None)]
    docs = with_colliding_columns(documents(spark, rows), "kept", "component_id")
    deduplicated = collect_dicts(drop_near_duplicates(docs))
    assert_colliding_columns_preserved(deduplicated)
    assert Counter((row["doc_id"], row["text"]) for row in deduplicated) == Counter(
        rows[1:3] + rows[4:]
    )


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).count() == 0


def test_minimum_sketch_matches_allows_for_estimation_error():
    assert 24 < SimilarityConfig().least_matches < 0.5 * SimilarityConfig().sketch_size
    assert SimilarityConfig(threshold=1).least_matches == SimilarityConfig().sketch_size
    with pytest.raises(ValueError):
        SimilarityConfig(threshold=0)
