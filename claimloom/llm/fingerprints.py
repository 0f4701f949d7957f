"""Scaled MinHash sketches of documents, computed with built-in DataFrame functions and no shuffle.

A sketch holds every shingle hash below a fixed fraction of the hash range (Broder, 1997; Irber et
al., 2022). Its size grows with the document, and all documents sample the same shingles. As a
result, the sketch of a union is the union of the sketches, and containment of a short text in a
very long one can be detected, which is not possible with a fixed-size sketch.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_intersect,
    array_join,
    array_min,
    array_union,
    col,
    concat,
    conv,
    get,
    greatest,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from claimloom.llm.columns import bind, expand_struct, words

_HASH_BITS = 60
_HEX_DIGITS = _HASH_BITS // 4


@dataclass(frozen=True)
class SketchConfig:
    """Sketch parameters: a sampling rate of 1 / ``one_in`` and ``shingle_words`` words per shingle."""

    one_in: int = 4
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if min(self.one_in, self.shingle_words) < 1:
            raise ValueError("The scale and the shingle size must be positive.")

    @property
    def threshold(self) -> int:
        """Exclusive upper bound for sampled hashes."""
        return (1 << _HASH_BITS) // self.one_in


def _sample_hashes(hashes: Column, config: SketchConfig) -> Column:
    return F.filter(hashes, lambda value: value < config.threshold)


def rescale(hashes: Column, config: SketchConfig = SketchConfig()) -> Column:
    """Downsample an array of shingle hashes, or a higher-resolution sketch, into a sketch.

    If no hash is below the threshold, the minimum hash is kept so that short texts still differ.
    """

    def downsample(values: Column) -> Column:
        min_hash = array_compact(array(array_min(values)))
        return sort_array(array_union(_sample_hashes(values, config), min_hash))

    return bind(hashes, downsample)


def sketch(text: Column | str, config: SketchConfig = SketchConfig()) -> Column:
    """Compute the sorted sketch of a text's lowercased word shingles.

    Text shorter than the shingle size produces one shingle. Null or blank text produces none.
    """

    def hash_shingles(hashes: Column) -> Column:
        def hash_shingle(start: Column) -> Column:
            members = (
                get(hashes, start + offset) for offset in range(config.shingle_words)
            )
            return shiftrightunsigned(xxhash64(*members), 64 - _HASH_BITS)

        last_start = greatest(size(hashes) - config.shingle_words, lit(0))
        shingle_hashes = transform(sequence(lit(0), last_start), hash_shingle)
        return when(size(hashes) > 0, shingle_hashes).otherwise(hashes)

    word_hashes = transform(words(lower(text)), lambda word: xxhash64(word))
    return rescale(bind(word_hashes, hash_shingles), config)


def merge(left: Column, right: Column, config: SketchConfig = SketchConfig()) -> Column:
    """Merge the sketches of two documents or collections into the sketch of their union."""
    return rescale(concat(left, right), config)


def containment(
    query: Column, reference: Column, config: SketchConfig = SketchConfig()
) -> Column:
    """Estimate the fraction of ``query`` shingles in ``reference``; null if none were sampled."""
    return bind(
        _sample_hashes(query, config),
        lambda sample: try_divide(
            size(array_intersect(sample, reference)), size(sample)
        ),
    )


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Estimate the Jaccard similarity of two documents. Equal sketches score 1, even if empty."""
    intersection_size = size(array_intersect(left, right))
    union_size = size(array_union(left, right))
    return when(left == right, 1.0).otherwise(try_divide(intersection_size, union_size))


def sketch_to_hex(hashes: Column) -> Column:
    """Encode a sketch as a hexadecimal string with a fixed width per hash."""
    return array_join(transform(hashes, lambda n: lpad(F.hex(n), _HEX_DIGITS, "0")), "")


def sketch_from_hex(fingerprint: Column | str) -> Column:
    """Decode a sketch encoded by :func:`sketch_to_hex`."""
    hex_hashes = regexp_extract_all(fingerprint, lit(f".{{{_HEX_DIGITS}}}"), 0)
    return transform(hex_hashes, lambda value: conv(value, 16, 10).cast("long"))


def fingerprint_documents(
    docs: DataFrame, config: SketchConfig = SketchConfig()
) -> DataFrame:
    """Add a ``sketch`` column computed from ``text``, and its hex encoding as ``fingerprint``.

    Identical texts, including duplicate rows, get identical fingerprints. Null or blank text gets
    an empty fingerprint. Text is never truncated, and empty input produces empty output. Existing
    columns with the output names are replaced; all others pass through, including nulls.
    """
    sketched_df = expand_struct(docs, struct(sketch("text", config).alias("sketch")))
    return sketched_df.withColumn("fingerprint", sketch_to_hex(col("sketch")))
