"""Toxicity scoring with FTRL-proximal logistic regression (McMahan et al., 2013).

Each text is a bag of hashed words, word stems, bigrams and skip-grams. Per-coordinate learning
rates let rare insults be learned from few examples, and L1 regularisation keeps the weights sparse.
Examples are partitioned into shards; in each epoch every shard trains online from the broadcast
state, and the resulting states are averaged. Scoring needs no shuffle.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    isnotnull,
    lit,
    make_valid_utf8,
    pmod,
    xxhash64,
)

from claimloom.llm import batches
from claimloom.llm.columns import text_or_empty
from claimloom.session import cached, materialise

# Prefix lengths used to approximate stemming, so that inflections of a word share features.
_STEM_BYTES = (4, 5, 6, 7)

# Word distances for pair features: 1 gives bigrams, and larger distances give skip-grams.
_DISTANCES = (1, 2)

# Pseudo-count that smooths each feature's class counts towards the overall class distribution.
_PRIOR_EXAMPLES = 40

# Constant input for the bias term, on about the same scale as an informative feature.
_BIAS_VALUE = 3.0

# Minimum document frequency; rarer features do not generalise.
_MIN_EXAMPLES = 2

# A text's feature indices, log-scaled term frequencies and label.
Example = tuple[np.ndarray, np.ndarray, int]


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters.

    Training uses at most ``max_examples`` distinct labelled texts, sampled uniformly by hash. Of
    the ``2 ** bits`` hashed features, the ``max_coordinates`` most discriminative are selected.
    ``alpha``, ``beta``, ``l1`` and ``l2`` are the FTRL-proximal parameters.
    """

    max_examples: int = 20_000
    max_coordinates: int = 1 << 18
    bits: int = 22
    alpha: float = 1.0
    beta: float = 3.0
    l1: float = 3.0
    l2: float = 0.0
    passes: int = 6
    shards: int = 4


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse linear model: non-zero ``weights`` at the feature indices in ``coordinates``."""

    bits: int
    coordinates: np.ndarray
    weights: np.ndarray
    bias: float


def extract_features(
    texts: pa.Array, bits: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return hashed features in CSR form: feature indices, term frequencies and per-text offsets.

    Term frequency is ``1 + log(count)``, so repeated abuse outweighs an incidental word.
    """
    data, offsets = batches.normalise_text_bytes(texts)
    starts, lengths, word_offsets = batches.find_runs(data != ord(" "), offsets)
    doc_keys = np.arange(len(texts) + 1, dtype=np.uint64) << np.uint64(bits)
    word_doc_keys = np.repeat(doc_keys[:-1], np.diff(word_offsets))
    shift = np.uint64(64 - bits)

    word_hashes = batches.hash_spans(data, starts, lengths)
    key_arrays = [word_doc_keys | (word_hashes >> shift)]
    for width in _STEM_BYTES:
        long_words = np.flatnonzero(lengths > width)
        stem_hashes = batches.mix64(
            batches.prefix_as_uint64(data, starts[long_words], np.array(width))
        )
        key_arrays.append(word_doc_keys[long_words] | (stem_hashes >> shift))
    for gap in _DISTANCES:
        pair_hashes = batches.mix64(
            word_hashes[:-gap] * batches.GOLDEN_RATIO_64
            + word_hashes[gap:]
            + np.uint64(gap)
        )
        key_arrays.append(
            (word_doc_keys[gap:] | (pair_hashes >> shift))[
                word_doc_keys[:-gap] == word_doc_keys[gap:]
            ]
        )

    keys, counts = np.unique(np.concatenate(key_arrays), return_counts=True)
    indices = (keys & np.uint64((1 << bits) - 1)).view(np.int64)
    return (
        indices,
        1 + np.log(counts.astype(np.float32)),
        np.searchsorted(keys, doc_keys),
    )


def _valid_utf8_text(text: Column | str) -> Column:
    return make_valid_utf8(text_or_empty(text))


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(margin, -35, 35)))


def _length_norm(n_features: np.ndarray) -> np.ndarray:
    """Return the length normalisation factor, which stops long texts from accumulating noise."""
    return (1_000 / np.maximum(n_features, 200)) ** 0.3


def _sum_over_shards(
    train_df: DataFrame,
    bits: int,
    partition_fn: Callable[[Iterator[Example]], np.ndarray],
) -> np.ndarray:
    """Apply ``partition_fn`` to each partition's examples and sum the resulting two-row arrays."""

    def iter_examples(record_batches: Iterable[pa.RecordBatch]) -> Iterator[Example]:
        for batch in batches.rebatch_by_text_bytes(record_batches):
            indices, term_freqs, offsets = extract_features(batch["text"], bits)
            for (start, end), label in zip(
                pairwise(offsets.tolist()), batch["label"].to_pylist()
            ):
                # The bias is an extra feature present in every example.
                example_indices = np.append(indices[start:end], 1 << bits)
                yield example_indices, np.append(
                    term_freqs[start:end], np.float32(1)
                ), label

    def process_partition(
        record_batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch(
            {
                "numbers": [
                    zstandard.compress(partition_fn(iter_examples(record_batches)), 1)
                ]
            }
        )

    results = train_df.mapInArrow(process_partition, "numbers binary").collect()
    partials = (
        np.frombuffer(zstandard.decompress(row.numbers), np.float32) for row in results
    )
    return sum(partials, partition_fn(iter(())).ravel()).reshape(2, -1)


def _select_features(
    train_df: DataFrame, config: TrainingConfig
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return the selected feature indices, their scale factors, and the toxic class weight.

    Each scale factor is the feature's absolute log-count ratio (Wang and Manning, 2012), so the
    many common words in a text do not outweigh the few informative ones. The class weight balances
    the two classes.
    """
    bias_index = 1 << config.bits

    def count_features(examples: Iterator[Example]) -> np.ndarray:
        counts = np.zeros((2, bias_index + 1), np.float32)
        for indices, _, label in examples:
            counts[label, indices] += 1
        return counts

    doc_freqs = _sum_over_shards(train_df, config.bits, count_features)
    candidates = np.flatnonzero(doc_freqs[:, :bias_index].sum(axis=0) >= _MIN_EXAMPLES)
    counts = doc_freqs[:, candidates]
    class_share = (counts.sum(axis=1, keepdims=True, dtype=float) + 1) / (
        counts.sum(dtype=float) + 2
    )
    clean_counts, toxic_counts = counts / class_share + _PRIOR_EXAMPLES
    scales = np.abs(np.log(toxic_counts / clean_counts))
    ranked = np.argsort(-scales * np.sqrt(counts.sum(axis=0)), kind="stable")
    top_k = np.sort(ranked[: config.max_coordinates])
    n_clean, n_toxic = np.maximum(doc_freqs[:, bias_index], 1)
    scales = np.append(scales[top_k], _BIAS_VALUE).astype(np.float32)
    return np.append(candidates[top_k], bias_index), scales, float(n_clean / n_toxic)


def _ftrl_weights(z: np.ndarray, n: np.ndarray, config: TrainingConfig) -> np.ndarray:
    soft_thresholded = z - np.clip(z, -config.l1, config.l1)
    return -soft_thresholded / ((config.beta + np.sqrt(n)) / config.alpha + config.l2)


def _train_epoch(
    train_df: DataFrame,
    selected: np.ndarray,
    state: np.ndarray,
    toxic_weight: float,
    config: TrainingConfig,
) -> np.ndarray:
    """Train for one epoch and return the update to the accumulators z and n, averaged over shards.

    The rows of ``state`` are the feature scale factors, z and n.
    """
    broadcast_state = train_df.sparkSession.sparkContext.broadcast((selected, state))

    def train_partition(examples: Iterator[Example]) -> np.ndarray:
        selected_indices, initial_state = broadcast_state.value
        positions = np.full((1 << config.bits) + 1, -1, np.int32)
        positions[selected_indices] = np.arange(len(selected_indices))
        scales, z, n = local_state = initial_state.copy()
        for indices, term_freqs, label in examples:
            active = positions[indices]
            active, term_freqs = active[active >= 0], term_freqs[active >= 0]
            x = scales[active] * term_freqs
            n_before = n[active]
            x[:-1] *= _length_norm(len(indices) - 1)
            weights = _ftrl_weights(z[active], n_before, config)
            gradient = (
                (_sigmoid(weights @ x) - label) * (toxic_weight if label else 1) * x
            )
            n[active] = n_after = n_before + gradient * gradient
            sigma = (np.sqrt(n_after) - np.sqrt(n_before)) / config.alpha
            z[active] += gradient - sigma * weights
        return (local_state - initial_state)[1:]

    total_delta = _sum_over_shards(train_df, config.bits, train_partition)
    broadcast_state.destroy()
    return total_delta / config.shards


def sample_labelled_examples(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> DataFrame:
    """Sample up to ``max_examples`` ids from ``(doc_id, label)`` by hash; return ``(text, label)``.

    Ids are sampled before the join, so the corpus is read once and never shuffled, regardless of
    the number of labels. An id with conflicting labels is treated as toxic. Null ids and labels
    other than 0 and 1 are dropped.
    """
    valid_labels = labels.filter(
        isnotnull("doc_id") & col("label").cast("int").isin(0, 1)
    )
    deduped_labels = valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    sampled_labels = deduped_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        config.max_examples
    )
    labelled_df = docs.select("doc_id", "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    return materialise(labelled_df.select("text", "label"), "examples")


def fit_toxicity(
    examples: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a model on ``(text, label)`` rows, where the label is 1 for toxic and 0 for clean.

    Rows with a null or any other label are dropped, null text is treated as empty, and rows are
    deduplicated. With no examples, every text scores 0.5. Training is deterministic.
    """
    labelled_df = examples.select(
        _valid_utf8_text("text").alias("text"), col("label").cast("int")
    )
    hashed_df = labelled_df.filter(col("label").isin(0, 1)).withColumn(
        "draw", xxhash64("*")
    )
    lowest_hashes = (
        hashed_df.select("draw").distinct().orderBy("draw").limit(config.max_examples)
    )
    sample = hashed_df.filter(
        col("draw") <= lowest_hashes.agg(F.max("draw")).first()[0]
    )
    partition_id = pmod("draw", lit(config.shards)).cast("int")
    partitioned_df = sample.dropDuplicates().repartitionById(
        config.shards, partition_id
    )

    with cached(partitioned_df.sortWithinPartitions("draw")) as train_df:
        selected, scales, toxic_weight = _select_features(train_df, config)
        state = np.stack([scales, 0 * scales, 0 * scales])
        for _ in range(config.passes):
            state[1:] += _train_epoch(train_df, selected, state, toxic_weight, config)

    weights = scales * _ftrl_weights(*state[1:], config)
    nonzero = np.flatnonzero(weights[:-1])
    return ToxicityModel(
        config.bits, selected[nonzero], weights[nonzero], float(weights[-1])
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1 for ``text``, and ``predicted``, 1 if the score is >= 0.5.

    The score depends only on the text, which is never truncated, so duplicate rows score the same.
    Null or empty text is scored on the bias alone. Other columns pass through, nulls included,
    unless an added column has the same name. Empty input gives empty output.
    """
    broadcast_weights = docs.sparkSession.sparkContext.broadcast(
        (model.coordinates, model.weights)
    )
    bits, bias = model.bits, model.bias

    @arrow_udf("double")
    def score(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        weights = np.zeros(1 << bits, np.float32)
        np.put(weights, *broadcast_weights.value)
        for texts in arrays:
            margins = np.full(len(texts), bias)
            for span in batches.split_by_text_bytes(texts):
                indices, term_freqs, offsets = extract_features(texts[span], bits)
                contributions = weights[indices] * term_freqs
                sums = np.add.reduceat(np.append(contributions, 0.0), offsets[:-1])
                counts = np.diff(offsets)
                margins[span] += np.where(counts > 0, sums * _length_norm(counts), 0)
            yield pa.array(_sigmoid(margins))

    scored_df = docs.withColumn("score", score(_valid_utf8_text("text")))
    return scored_df.withColumn("predicted", (col("score") >= 0.5).cast("int"))
