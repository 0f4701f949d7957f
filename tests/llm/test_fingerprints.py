"""Tests comparing scaled sketches with exact containment and Jaccard similarity."""

import pytest
from pyspark.sql.functions import col, size

from claimloom.llm import fingerprints
from claimloom.llm.fingerprints import SketchConfig, fingerprint_documents, sketch
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    documents,
    prose,
    collect_dicts,
    with_colliding_columns,
)

BOOK = prose(1, 50_000).split()


def make_sketches_df(spark, config=SketchConfig(), **texts):
    df = spark.createDataFrame(
        [tuple(" ".join(words) for words in texts.values())], list(texts)
    )
    return df.select(*(sketch(name, config).alias(name) for name in texts))


def test_containment_detects_short_passage_in_long_text(spark):
    half = BOOK[:400] + prose(2, 400).split()
    sketches = make_sketches_df(
        spark, book=BOOK, quote=BOOK[30_000:30_100], half=half, other=prose(3).split()
    )
    containments = (
        fingerprints.containment(col(n), col("book"))
        for n in ("quote", "half", "other")
    )
    quote, half, other, sketch_size = sketches.select(
        *containments, size("book")
    ).first()
    assert (quote, other) == (1, 0) and half == pytest.approx(0.5, abs=0.1)
    assert sketch_size == pytest.approx(len(BOOK) / 4, rel=0.05)


def test_unsampled_sketches_give_exact_jaccard_similarity(spark):
    sketches = make_sketches_df(
        spark, SketchConfig(one_in=1), a=BOOK[:104], b=BOOK[20:124]
    )
    assert (
        sketches.select(fingerprints.jaccard_similarity(col("a"), col("b"))).first()[0]
        == 80 / 120
    )


def test_merge_and_rescale_match_directly_computed_sketches(spark):
    parts = {"start": BOOK[:600], "end": BOOK[596:900], "whole": BOOK[:900]}
    merged, rescaled, whole = (
        make_sketches_df(spark, **parts)
        .select(
            fingerprints.merge(col("start"), col("end")),
            fingerprints.rescale(col("whole"), SketchConfig(one_in=32)),
            "whole",
        )
        .first()
    )
    assert merged == whole
    assert (
        rescaled
        == make_sketches_df(spark, SketchConfig(one_in=32), **parts).first().whole
    )


def test_handles_edge_case_texts_duplicates_and_colliding_columns(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "ONE"), (4, "one")]
    docs = fingerprint_documents(
        with_colliding_columns(documents(spark, rows), "sketch", "fingerprint")
    )
    sketch_col = col("sketch")
    decoded = fingerprints.sketch_from_hex("fingerprint")
    self_similarity = fingerprints.jaccard_similarity(sketch_col, sketch_col)
    actual = collect_dicts(
        docs.withColumns({"again": decoded, "self": self_similarity})
    )
    assert_colliding_columns_preserved(actual)
    assert all(row["again"] == row["sketch"] and row["self"] == 1 for row in actual)
    hex_fingerprints = [row["fingerprint"] for row in actual]
    assert (
        hex_fingerprints[:4] == [""] * 4
        and hex_fingerprints[4] == hex_fingerprints[-1] == hex_fingerprints[-2]
    )
    assert len(set(hex_fingerprints)) == len(EDGE_CASE_TEXTS) - 3
    assert fingerprint_documents(documents(spark, [])).count() == 0
