"""Near-duplicate detection using bottom-k MinHash sketches (Broder, 1997).

A document's word shingles are hashed with a single hash function, and the k lowest values form its
sketch. An inverted index on these values finds overlapping documents. For each such pair, the k
lowest values across both sketches are a random sample of the union, and the fraction present in
both estimates the Jaccard similarity. Pairs with a high enough estimate are verified against their
full shingle sets.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    md5,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
    unhex,
)

from claimloom.llm import batches
from claimloom.llm.columns import join_documents, pack_rows, text_or_empty, unpack_rows
from claimloom.llm.linking import (
    Matcher,
    MatchFinder,
    with_group_min,
    cluster_candidates,
)
from claimloom.operators.joins import lookup_large, lookup_small
from claimloom.session import materialise

_DOCUMENT_KEY = ["doc_id", "digest"]


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and sketch settings for near-duplicate detection.

    ``miss_rate`` bounds the estimate's false negative rate for a pair exactly at the threshold.
    That rate drops steeply for more similar pairs and is zero if the union fits in one sketch.
    """

    threshold: float = 0.75
    shingle_words: int = 5
    sketch_size: int = 64
    miss_rate: float = 1e-6

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or min(self.shingle_words, self.sketch_size) < 1:
            raise ValueError("The threshold must be in (0, 1], and the sizes positive.")

    @property
    def least_matches(self) -> int:
        """The minimum number of values in a full union sketch that both documents must contain."""
        k, p = self.sketch_size, self.threshold
        binomial_cdf = accumulate(
            math.comb(k, n) * p**n * (1 - p) ** (k - n) for n in range(k)
        )
        return max(
            1, sum(probability <= self.miss_rate for probability in binomial_cdf)
        )


def shingle_sets(texts: pa.Array, width: int) -> pa.Array:
    """Return the distinct 64-bit hashes of each text's word shingles, in ascending order."""
    data, offsets = batches.text_bytes(pc.ascii_lower(texts))
    starts, lengths, word_offsets = batches.find_runs(
        (data != 32) & (data - np.uint8(9) > 4), offsets
    )
    n_words = np.diff(word_offsets)

    # Zero padding stops shingles from crossing texts and completes a short text's only shingle.
    padded_offsets = batches.lengths_to_offsets(n_words + width - 1)
    padded = np.zeros(padded_offsets[-1], np.uint64)
    padded[batches.concat_ranges(padded_offsets[:-1], n_words)] = batches.hash_spans(
        data, starts, lengths
    )
    counts = np.where(n_words > 0, np.maximum(n_words - width + 1, 1), 0)
    shingle_starts = batches.concat_ranges(padded_offsets[:-1], counts)
    combined = padded[shingle_starts]
    for step in range(1, width):
        combined = combined * batches.GOLDEN_RATIO_64 + padded[shingle_starts + step]

    hashes = batches.mix64(combined).view(np.int64)
    bounds = batches.lengths_to_offsets(counts)
    for start, end in pairwise(bounds.tolist()):
        hashes[start:end].sort()
    is_new = np.ones(len(hashes) + 1, bool)
    is_new[1:-1] = hashes[1:] != hashes[:-1]
    is_new[bounds] = True
    distinct_indices = np.flatnonzero(is_new[:-1])
    return batches.list_array(
        hashes[distinct_indices], np.searchsorted(distinct_indices, bounds)
    )


def _with_shingles(
    texts: DataFrame, width: int, bottom_k: int | None = None
) -> DataFrame:
    """Replace ``text`` with ``n_shingles`` and sorted ``shingles`` (at most ``bottom_k``)."""
    passthrough = texts.drop("text")
    passthrough_cols = passthrough.columns

    def shingle_partition(
        record_batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches.rebatch_by_text_bytes(record_batches):
            full_sets = shingle_sets(batch["text"], width)
            sizes = pc.list_value_length(full_sets).cast(pa.int64())
            shingles = (
                full_sets if bottom_k is None else pc.list_slice(full_sets, 0, bottom_k)
            )
            columns = [*batch.select(passthrough_cols).columns, sizes, shingles]
            yield pa.record_batch(
                columns, [*passthrough_cols, "n_shingles", "shingles"]
            )

    shingles_ddl = "n_shingles long, shingles array<long>"
    return texts.mapInArrow(
        shingle_partition, f"{passthrough.schema.toDDL()}, {shingles_ddl}"
    )


def _build_matcher(config: SimilarityConfig) -> Matcher:
    k = config.sketch_size
    min_matches = config.least_matches
    threshold = Fraction(config.threshold).limit_denominator(10**6)

    def build_match_finder(batch: pa.RecordBatch) -> MatchFinder:
        sizes = batch["n_shingles"].to_numpy()
        starts = batches.lengths_to_offsets(sizes)[:-1]
        # Replace hashes with dense ranks, which preserve order and can index a membership mask.
        unique_hashes, ranks = np.unique(
            batch["shingles"].flatten().to_numpy(), return_inverse=True
        )
        sentinel = len(unique_hashes)
        positions = np.arange(k)
        bottom_k = ranks.take(starts[:, None] + positions, mode="clip")
        sketches = np.where(positions < sizes[:, None], bottom_k, sentinel)
        member_mask = np.zeros(sentinel + 1, bool)

        def contains(members: np.ndarray, values: np.ndarray) -> np.ndarray:
            member_mask[members] = True
            is_member = member_mask[values]
            member_mask[members] = False
            return is_member

        def filter_by_sketch(sketch: np.ndarray, candidates: np.ndarray) -> np.ndarray:
            is_shared = contains(sketch, sketches[candidates])
            has_min_overlap = is_shared.sum(axis=1) * k >= min_matches * len(sketch)
            candidates = candidates[has_min_overlap]
            is_shared = is_shared[has_min_overlap]
            candidate_sketches = sketches[candidates]
            unshared_counts = np.cumsum(
                ~is_shared & (candidate_sketches != sentinel), axis=1
            )
            in_union_sketch = (
                np.searchsorted(sketch, candidate_sketches) + unshared_counts < k
            )
            sample_sizes = np.minimum(len(sketch) + unshared_counts[:, -1], k)
            return candidates[
                (is_shared & in_union_sketch).sum(axis=1) * k
                >= min_matches * sample_sizes
            ]

        def find_matches(row: int, candidates: np.ndarray) -> np.ndarray:
            row_ranks = ranks[starts[row] : starts[row] + sizes[row]]
            candidates = filter_by_sketch(row_ranks[:k], candidates)
            is_shared = contains(
                row_ranks,
                ranks[batches.concat_ranges(starts[candidates], sizes[candidates])],
            )
            n_shared = np.add.reduceat(
                is_shared,
                batches.lengths_to_offsets(sizes[candidates])[:-1],
                dtype=np.int64,
            )
            n_union = sizes[row] + sizes[candidates] - n_shared
            return candidates[
                n_shared * threshold.denominator >= n_union * threshold.numerator
            ]

        return find_matches

    return build_match_finder


def _find_candidates(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Find nodes with enough shared sketch values, and the posting ``lists`` to index them in.

    Uses prefix filtering: two sketches with m values in common still share one after the m - 1 most
    frequent are dropped. This keeps a document out of the long posting lists of common passages
    unless it has little other content.
    """
    postings = texts.select(
        "node", size("sketch").alias("retained"), explode("sketch").alias("value")
    )
    shared_values = postings.groupBy("value").count().filter(col("count") > 1)
    overlaps = lookup_large(
        postings, shared_values, ["value"], spread_by="node", how="inner"
    )
    rarest_first = sort_array(collect_list(struct("count", "value")))["value"]
    min_overlap = ceil(col("retained") * config.least_matches / config.sketch_size)
    excess_overlap = (size("values") - min_overlap).cast("int")
    return (
        overlaps.groupBy("node", "retained")
        .agg(rarest_first.alias("values"), F.sum("count").alias("typicality"))
        .filter(excess_overlap >= 0)
        .select(
            "node",
            "typicality",
            F.slice("values", 1, excess_overlap + 1).alias("lists"),
        )
    )


def _digest(text: Column | str) -> Column:
    return unhex(md5(text_or_empty(text)))


def _is_canonical() -> Column:
    return col("doc_id").eqNullSafe(col("component_id"))


def _assign_components(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return ``(doc_id, digest, n_shingles, component_id)`` for every row."""
    rows = docs.select(
        col("doc_id").cast("long"),
        _digest("text").alias("digest"),
        text_or_empty("text").alias("text"),
    )
    width = config.shingle_words
    checkpoint = partial(materialise, dictionary=False)
    sketches = checkpoint(_with_shingles(rows, width, config.sketch_size), "sketches")
    deduplicated = (
        sketches.filter(col("n_shingles") > 0)
        .groupBy("digest")
        .agg(
            F.min("doc_id").alias("doc_id"),
            count("*").alias("copies"),
            first("shingles").alias("sketch"),
        )
    )
    nodes = checkpoint(
        deduplicated.withColumn("node", monotonically_increasing_id()), "texts"
    )
    candidates = checkpoint(_find_candidates(nodes, config), "candidates")

    # Re-read only the candidate texts, one copy of each, to build their full shingle sets.
    candidate_keys = candidates.drop("lists").join(
        nodes.select("node", "doc_id", "digest"), "node"
    )
    candidate_docs = join_documents(
        rows, candidate_keys, _DOCUMENT_KEY, "inner", sketches
    )
    unique_texts = candidate_docs.select("node", "typicality", "text").distinct()
    full_sets = _with_shingles(unique_texts, width).withColumn(
        "bytes", 8 * col("n_shingles")
    )
    postings = candidates.select(explode("lists").alias("list"), "node")
    clusters = cluster_candidates(
        postings, checkpoint(full_sets, "shingle-sets"), _build_matcher(config)
    )

    duplicates = (
        nodes.join(clusters, "node", "left")
        .filter(col("label").isNotNull() | (col("copies") > 1))
        .select("digest", "doc_id", "node", coalesce("label", "node").alias("label"))
    )
    with_min_id = with_group_min(duplicates, "doc_id", "first_id", spread_by="node")
    canonical_ids = with_min_id.select("digest", "first_id")
    joined = lookup_small(
        sketches.drop("shingles"), canonical_ids, ["digest"], spread_by="doc_id"
    )
    return joined.withColumn("component_id", coalesce("first_id", "doc_id")).drop(
        "first_id"
    )


def near_duplicate_groups(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id, kept)`` for every ``(doc_id, text)`` row.

    Each text is ASCII-lowercased, split on ASCII whitespace and converted to a set of word
    shingles; a text shorter than the shingle width becomes a single shingle. Documents are linked
    if their Jaccard similarity is at least the threshold. ``component_id`` is the minimum id in
    the connected component, and ``kept`` flags the document with that id, so there are no ties.

    Texts are never truncated. A null or blank text has no shingles and no links. Duplicate rows
    each produce an output row. A row with a null id is linked as usual, but is kept only if every
    id in its group is null. Other columns are ignored, and empty input produces empty output.
    """
    return (
        _assign_components(docs, config)
        .drop("digest")
        .withColumn("kept", _is_canonical())
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that :func:`near_duplicate_groups` keeps, with all their columns.

    Rows with the same id and text count as one document and are kept or dropped together.
    """
    components = _assign_components(docs, config)
    duplicate_keys = (
        components.filter(~_is_canonical()).select(*_DOCUMENT_KEY).distinct()
    )
    rows = pack_rows(docs, "doc_id", _digest("text").alias("digest"))
    return unpack_rows(
        join_documents(rows, duplicate_keys, _DOCUMENT_KEY, "left_anti", components)
    )
