"""Tests for the toxicity model, evaluated on held-out texts."""

import random

import numpy as np
import pyarrow as pa
import pytest

from claimloom.llm import queries
from claimloom.llm.toxicity import (
    TrainingConfig,
    extract_features,
    fit_toxicity,
    sample_labelled_examples,
    score_toxicity,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    documents,
    prose,
    collect_dicts,
    with_colliding_columns,
)
from tests.support import values

FAST_TRAINING = TrainingConfig(passes=3, shards=2)


def example(seed: int) -> tuple[str, int]:
    """Return a synthetic (text, label) pair that is toxic only if it has the skip-gram "you _ turnip"."""
    words = random.Random(seed).sample(prose(0, 300).split(), 20)
    label = int(seed % 4 == 0)
    if seed % 2 == 0:
        words[5], words[7] = ("you", "turnip") if label else ("turnip", "you")
    return " ".join(words), label


def make_examples_df(spark, rows):
    return spark.createDataFrame(rows, "text string, label int")


@pytest.fixture(scope="module")
def model(spark):
    return fit_toxicity(
        make_examples_df(spark, [example(seed) for seed in range(400)]), FAST_TRAINING
    )


def test_extracts_words_stems_bigrams_and_skip_grams_per_text():
    feature_indices, _, offsets = extract_features(
        pa.array(["", "a b c", "A, b; C!", "a a a", "lengthy"]), 22
    )
    assert np.diff(offsets).tolist() == [0, 3 + 2 + 1, 6, 3, 1 + 3]
    assert feature_indices[:6].tolist() == feature_indices[6:12].tolist()


def test_feature_values_use_log_term_frequency():
    _, feature_values, _ = extract_features(pa.array(["a a a"]), 22)
    assert sorted(feature_values) == pytest.approx(1 + np.log([1, 2, 3]))


def test_learns_skip_gram_with_sparse_weights(spark, model):
    held_out = [example(seed) for seed in range(400, 600)]
    scored_df = score_toxicity(make_examples_df(spark, held_out), model)
    assert values(scored_df, "predicted") == [label for _, label in held_out]
    assert 0 < len(model.weights) < 50


def test_training_ignores_duplicates_unlabelled_rows_and_row_order(spark, model):
    rows = (
        [example(seed) for seed in reversed(range(400))]
        + [example(1)] * 50
        + [("odd", None)]
    )
    retrained = fit_toxicity(
        make_examples_df(spark, rows).repartition(3), FAST_TRAINING
    )
    assert np.array_equal(retrained.coordinates, model.coordinates)
    assert np.allclose(retrained.weights, model.weights)


def test_handles_edge_case_texts_duplicates_and_column_collisions(spark, model):
    trailing_insult = f"{prose(1, 100)} you utter turnip"
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, prose(2, 50_000)),
        (20, trailing_insult),
        (20, trailing_insult),
    ]
    actual = collect_dicts(
        score_toxicity(with_colliding_columns(documents(spark, rows), "score"), model)
    )
    assert_colliding_columns_preserved(actual)
    assert all(0 <= row["score"] <= 1 for row in actual)
    assert [row["predicted"] for row in actual] == [0] * (len(rows) - 2) + [1, 1]
    assert (
        actual[0]["score"] == actual[1]["score"]
        and actual[-1]["score"] == actual[-2]["score"]
    )
    assert score_toxicity(documents(spark, []), model).count() == 0


def test_samples_only_examples_with_valid_labels(spark):
    docs_df = documents(
        spark, [*((n, f"text {n}") for n in range(30)), (None, "no id")]
    )
    rows = [*((n, 0) for n in range(20)), (0, 1), (20, None), (21, 7), (None, 1)]
    labels_df = spark.createDataFrame(rows, "doc_id long, label int")
    all_examples = values(
        sample_labelled_examples(with_colliding_columns(docs_df, "label"), labels_df)
    )
    assert sorted(all_examples) == sorted((f"text {n}", int(n == 0)) for n in range(20))
    sample = set(
        values(
            sample_labelled_examples(docs_df, labels_df, TrainingConfig(max_examples=5))
        )
    )
    assert len(sample) == 5 and sample < set(all_examples)


def test_model_fitted_on_empty_data_scores_one_half(spark):
    empty_model = fit_toxicity(
        make_examples_df(spark, []), TrainingConfig(passes=1, shards=1)
    )
    assert values(
        score_toxicity(documents(spark, ["anything"]), empty_model), "score"
    ) == [0.5]


def test_classifies_held_out_sample_documents_accurately(spark, data_root):
    scored_df = queries.toxicity_scores(spark, f"{data_root}/sf0.1").filter("held_out")
    labelled_df = scored_df.join(
        spark.read.parquet(f"{data_root}/sf0.1/labels.parquet"), "doc_id"
    )
    labels, scores = np.array(values(labelled_df, "toxic", "score")).T
    toxic_scores = scores[labels == 1]
    clean_scores = scores[labels == 0]
    assert (toxic_scores[:, None] > clean_scores).mean() > 0.97
    assert (toxic_scores >= 0.5).mean() > 0.93 and (clean_scores >= 0.5).mean() < 0.02
