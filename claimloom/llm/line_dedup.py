"""Corpus-wide removal of exact and near-duplicate lines.

Lines are normalised, and exact duplicates are aggregated into counts. The distinct lines are
shuffled once into size-bounded slices ordered by length, then materialised. Each pair of slices
that may contain similar lines is read back and searched in one task, with no false negatives. The
first occurrence in each connected component is kept.
"""

from bisect import bisect_left
from collections.abc import Iterable, Iterator
from fractions import Fraction
from functools import reduce
from itertools import batched, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    create_map,
    element_at,
    floor,
    left,
    length,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    posexplode,
    sort_array,
    struct,
    substring,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)

from claimloom.llm import batches
from claimloom.llm.columns import (
    bind,
    join_documents,
    pack_rows,
    text_or_empty,
    unpack_rows,
    expand_struct,
)
from claimloom.llm.linking import label_small_graph, with_group_min
from claimloom.llm.similar_lines import allowed_edits, group_roots
from claimloom.operators.components import connected_components
from claimloom.operators.joins import lookup, lookup_small, measure
from claimloom.operators.ordering import exclusive_running_sum
from claimloom.session import materialise, overridden

# Approximate maximum slice size; each task searches two slices. A small corpus uses smaller slices
# to keep all cores busy.
SLICE_BYTES = 32 << 20
_MIN_SLICE_BYTES = 1 << 20
_SLICES_PER_CORE = 3

# A row is copied many times between a file and Python, so each slice is split into this many
# blocks, and Arrow batches are kept small.
_BLOCKS_PER_SLICE = 32
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "1m"}
_ONE_FILE_PER_SLICE_CONF = {"spark.sql.files.maxRecordsPerFile": "0"}

# Maximum number of joins used to pair slices. Each join covers one range of line lengths.
_JOINS = 32
_ONE_FILE_PER_TASK_CONF = {
    "spark.sql.files.maxPartitionBytes": "2g",
    "spark.sql.files.openCostInBytes": "2g",
    "spark.sql.parquet.columnarReaderBatchSize": "1",
}

# Memory overhead per line in a task, excluding its text.
_ROW_BYTES = 64
_LINES_PER_PACK = 10_000
_NODES_PER_BLOCK = 1 << 32
_DOCUMENT_KEY = ["doc_id", "text_hash"]
_POSITION_COLUMNS = [*_DOCUMENT_KEY, "start", "end"]
_LINE_KEY = ["line_hash", "second_hash"]


def normalise(lines: pa.Array) -> pa.Array:
    """Lowercase and trim lines, collapsing each run of ASCII punctuation and spaces to one space."""
    data, offsets = batches.normalise_text_bytes(lines)
    is_space = data == ord(" ")
    extra_spaces = np.flatnonzero(is_space[1:] & is_space[:-1]) + 1
    collapsed = batches.binary_array(
        np.delete(data, extra_spaces), offsets - np.searchsorted(extra_spaces, offsets)
    )
    return pc.ascii_trim(collapsed.view(pa.string()), " ").view(pa.binary())


def _extract_line_records(rows: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches.rebatch_by_text_bytes(rows):
        doc_lines = pc.split_pattern(batch["text"], "\n")
        raw_lines = doc_lines.flatten()
        lines = normalise(raw_lines)
        raw_offsets = batches.lengths_to_offsets(
            pc.binary_length(raw_lines).to_numpy() + 1
        )
        non_empty = np.flatnonzero(pc.binary_length(lines).to_numpy())
        if not len(non_empty):
            continue
        lines = lines.take(non_empty)
        doc_offsets = doc_lines.offsets.to_numpy()
        doc_indices = np.searchsorted(doc_offsets, non_empty, side="right") - 1
        data, offsets = batches.text_bytes(lines)
        lengths = np.diff(offsets)
        yield pa.record_batch(
            {
                **{name: batch[name].take(doc_indices) for name in _DOCUMENT_KEY},
                "start": (
                    raw_offsets[non_empty] - raw_offsets[doc_offsets[doc_indices]]
                ).astype(np.int32),
                "end": (
                    raw_offsets[non_empty + 1] - raw_offsets[doc_offsets[doc_indices]]
                ).astype(np.int32),
                "length": lengths.astype(np.int32),
                "line_hash": batches.hash_spans(data, offsets[:-1], lengths).view(
                    np.int64
                ),
                "line": lines,
            }
        )


def _line_occurrences(texts_df: DataFrame) -> DataFrame:
    """Return the byte span (including newline), text and hashes of each line with a letter or digit."""
    return texts_df.mapInArrow(
        lambda rows: batches.coalesce_batches(
            _extract_line_records(rows), _LINES_PER_PACK
        ),
        "doc_id long, text_hash long, start int, end int, length int, line_hash long, line binary",
    ).withColumn("second_hash", xxhash64("line"))


def _partial_line_counts(texts_df: DataFrame) -> DataFrame:
    """Pre-aggregate line counts per batch so that a frequent line cannot overload one task."""

    def count_lines(rows: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches.coalesce_batches(
            _extract_line_records(rows), _LINES_PER_PACK
        ):
            grouped = pa.table(batch).group_by(
                ["length", "line_hash", "line"], use_threads=False
            )
            yield from grouped.aggregate([([], "count_all")]).to_batches()

    counts_df = texts_df.mapInArrow(
        count_lines, "length int, line_hash long, line binary, count_all long"
    )
    return counts_df.withColumn("second_hash", xxhash64("line"))


def _compress_lines(lines: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd")
    with pa.ipc.new_stream(sink, lines.schema, options=options) as writer:
        writer.write(lines)
    return sink.getvalue().to_pybytes()


def _decompress_blocks(blocks: dict[int, bytes]) -> tuple[pa.Array, np.ndarray]:
    """Decompress lines and their node IDs, emptying ``blocks`` to avoid holding the data twice."""
    data, lengths, node_ids = bytearray(), [], []
    for block_id in sorted(blocks):
        lines = pa.ipc.open_stream(blocks.pop(block_id)).read_next_batch()["line"]
        text, offsets = batches.text_bytes(lines)
        data += text.data
        lengths.append(np.diff(offsets))
        node_ids.append(block_id * _NODES_PER_BLOCK + np.arange(len(lines)))
    offsets = batches.lengths_to_offsets(np.concatenate(lengths))
    return batches.binary_array(np.frombuffer(data, np.uint8), offsets), np.concatenate(
        node_ids
    )


def _build_block(block_id: int, lines: pa.RecordBatch) -> pa.RecordBatch:
    list_offsets = np.array([0, len(lines)])
    length_range = pc.min_max(lines["length"])
    return pa.record_batch(
        {
            "block": [block_id],
            "shortest": pa.repeat(length_range["min"], 1),
            "longest": pa.repeat(length_range["max"], 1),
            "lines": [_compress_lines(lines.select(["line"]))],
            **{
                name: batches.list_array(lines[name], list_offsets)
                for name in (*_LINE_KEY, "count")
            },
            "slice": [block_id // _BLOCKS_PER_SLICE],
        }
    )


def _build_blocks(rows: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield one row per block of each slice, including empty blocks. Expects ``block`` order."""
    populated = (
        (lines["block"][0].as_py(), lines)
        for lines in batches.iter_groups(rows, "block")
    )
    for slice_id, blocks in groupby(
        populated, lambda block: block[0] // _BLOCKS_PER_SLICE
    ):
        empty_ids = set(
            range(slice_id * _BLOCKS_PER_SLICE, (slice_id + 1) * _BLOCKS_PER_SLICE)
        )
        for block_id, lines in blocks:
            empty_ids.remove(block_id)
            yield _build_block(block_id, lines)
        yield from (
            _build_block(block_id, lines.take(np.arange(0)))
            for block_id in sorted(empty_ids)
        )


def _build_slices(texts_df: DataFrame, occurrences_df: DataFrame) -> DataFrame:
    """Materialise distinct ``lines``, hashes and counts: one file per ``slice``, one row per ``block``.

    Lines are sorted by length. Equal-length lines that span several blocks are distributed by hash.
    """
    distinct_df = occurrences_df.select("length", *_LINE_KEY).distinct()
    sizes_df = distinct_df.groupBy("length").agg(
        F.sum(col("length") + _ROW_BYTES).alias("bytes")
    )
    # The unpartitioned window is small: n bytes of lines have fewer than sqrt(2 n) distinct lengths.
    start_offset = exclusive_running_sum("bytes", Window.orderBy("length"))
    length_stats = measure(sizes_df.withColumn("before", start_offset), "line-lengths")
    total_bytes = length_stats.table.agg(F.sum("bytes")).first()[0] or 0
    target_slices = (
        _SLICES_PER_CORE * texts_df.sparkSession.sparkContext.defaultParallelism
    )
    slice_bytes = min(max(total_bytes // target_slices, _MIN_SLICE_BYTES), SLICE_BYTES)

    position = col("before") + pmod("second_hash", "bytes")
    counts_df = _partial_line_counts(texts_df)
    slices_df = (
        lookup(
            counts_df,
            length_stats,
            ["length"],
            spread_by="line_hash",
            keys_from=occurrences_df,
        )
        .withColumn("block", floor(position * _BLOCKS_PER_SLICE / slice_bytes))
        .withColumn("slice", floor(col("block") / _BLOCKS_PER_SLICE).cast("int"))
        .repartitionById(total_bytes // slice_bytes + 1, col("slice"))
        .groupBy("slice", "block", "length", *_LINE_KEY, "line")
        .agg(F.sum("count_all").alias("count"))
        .sortWithinPartitions("block", "length", *_LINE_KEY)
        .mapInArrow(
            _build_blocks,
            "block long, shortest int, longest int, lines binary, line_hash array<long>,"
            " second_hash array<long>, count array<long>, slice long",
        )
    )
    with overridden(
        texts_df.sparkSession, _ONE_FILE_PER_SLICE_CONF | _SMALL_BATCH_CONF
    ):
        return materialise(
            slices_df, "line-slices", dictionary=False, partition_by="slice"
        )


def _candidate_slice_pairs(slices_df: DataFrame, similarity: Fraction) -> DataFrame:
    """Pair each slice with itself and every earlier slice whose lines are long enough to match.

    Each row holds the n-th block of both slices. A Cartesian product task reads both of its files
    directly, so no slice is copied to disk.
    """
    blocks_df = slices_df.select("slice", "block", "lines")
    other_df = blocks_df.toDF("other", "other_block", "other_lines")
    same_block_index = (
        col("block") % _BLOCKS_PER_SLICE == col("other_block") % _BLOCKS_PER_SLICE
    )
    bound_exprs = F.min("shortest").alias("shortest"), F.max("longest").alias("longest")
    slice_bounds = sorted(slices_df.groupBy("slice").agg(*bound_exprs).collect())

    def find_first_candidate(bounds: Row) -> int:
        min_length = bounds.shortest * similarity
        return slice_bounds[
            bisect_left(slice_bounds, min_length, key=lambda row: row.longest)
        ].slice

    searchable = [
        bounds for bounds in slice_bounds if allowed_edits(bounds.longest, similarity)
    ]
    pair_dfs = [blocks_df.crossJoin(other_df).limit(0)]
    for chunk in batched(searchable, len(searchable) // _JOINS + 1):
        first_candidates = create_map(
            *(lit(n) for row in chunk for n in (row.slice, find_first_candidate(row)))
        )
        left_df = blocks_df.filter(
            col("slice").between(chunk[0].slice, chunk[-1].slice)
        )
        right_df = other_df.filter(
            col("other").between(find_first_candidate(chunk[0]), chunk[-1].slice)
        )
        join_condition = same_block_index & col("other").between(
            try_element_at(first_candidates, "slice"), col("slice")
        )
        pair_dfs.append(
            left_df.join(right_df.hint("shuffle_replicate_nl"), join_condition)
        )
    # Long lines are the slowest to compare, so schedule their tasks first.
    return reduce(DataFrame.union, reversed(pair_dfs))


def _iter_slice_pairs(
    rows: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, int, dict[int, bytes]]]:
    """Yield each slice pair from :func:`_candidate_slice_pairs` with its blocks keyed by block ID."""
    pending: dict[tuple[int, int], dict[int, bytes]] = {}
    for row in (row for batch in rows for row in batch.to_pylist()):
        pair = row["slice"], row["other"]
        blocks = pending.setdefault(pair, {})
        blocks |= {row["block"]: row["lines"], row["other_block"]: row["other_lines"]}
        if len(blocks) == _BLOCKS_PER_SLICE * len(set(pair)):
            yield *pair, pending.pop(pair)
    if pending:
        raise RuntimeError(
            f"The blocks of the slices {list(pending)} did not reach one task."
        )


def _cluster_similar_lines(slices_df: DataFrame, similarity: Fraction) -> DataFrame:
    """Return ``(node, label)`` for lines with a near duplicate, labelled by connected component."""

    def find_edges(rows: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for slice_id, other_id, blocks in _iter_slice_pairs(rows):
            lines, nodes = _decompress_blocks(blocks)
            slice_start, other_end = np.searchsorted(
                nodes // (_BLOCKS_PER_SLICE * _NODES_PER_BLOCK),
                [slice_id, other_id + 1],
            )
            roots = nodes[
                group_roots(
                    lines,
                    slice(slice_start, len(nodes)),
                    slice(0, other_end),
                    similarity,
                )
            ]
            yield pa.record_batch(
                {"a": nodes[nodes != roots], "b": roots[nodes != roots]}
            )

    edges_df = _candidate_slice_pairs(slices_df, similarity).mapInArrow(
        find_edges, "a long, b long"
    )
    with overridden(
        slices_df.sparkSession, _ONE_FILE_PER_TASK_CONF | _SMALL_BATCH_CONF
    ):
        edges_df = materialise(edges_df.hint("rebalance"), "line-links")
    return connected_components(edges_df, finish=label_small_graph)


def _bytes_between(data: Column, start: Column, end: Column) -> Column:
    """Extract a byte range as a string. Casting text to binary copies it, so callers cast once."""
    return substring(data, start + 1, end - start).cast("string")


def _find_duplicate_lines(
    texts_df: DataFrame, occurrences_df: DataFrame, similarity: Fraction
) -> DataFrame:
    """Return each document's ``(start, end)`` spans for lines that are not first in their cluster."""
    slices_df = _build_slices(texts_df, occurrences_df)
    exploded_df = slices_df.select("block", posexplode(arrays_zip(*_LINE_KEY, "count")))
    lines_df = exploded_df.select(
        "col.*", (col("block") * _NODES_PER_BLOCK + col("pos")).alias("node")
    )

    clustered_df = lines_df.join(
        _cluster_similar_lines(slices_df, similarity), "node", "left"
    )
    repeated_df = clustered_df.filter((col("count") > 1) | col("label").isNotNull())
    labels_df = repeated_df.select(*_LINE_KEY, coalesce("label", "node").alias("label"))
    positions_df = occurrences_df.select(
        *_LINE_KEY, struct(*_POSITION_COLUMNS).alias("place")
    )
    members_df = lookup_small(
        positions_df, labels_df, _LINE_KEY, spread_by="place", how="inner"
    )
    with_first_df = with_group_min(
        members_df.select("label", "place"), "place", "keeper", spread_by="place"
    )
    duplicates_df = with_first_df.filter(col("place") != col("keeper")).select(
        "place.*"
    )
    sorted_spans = sort_array(collect_set(struct("start", "end")))
    return duplicates_df.groupBy(*_DOCUMENT_KEY).agg(sorted_spans.alias("surplus"))


def _remove_lines(text: Column, spans: Column) -> Column:
    """Remove the given line spans. Removing the last line also removes the preceding newline."""

    def remove_spans(data: Column) -> Column:
        starts = array_prepend(spans["end"], 0)
        size = octet_length(data)
        ends = array_append(spans["start"], size)
        remaining = array_join(
            zip_with(starts, ends, lambda a, b: _bytes_between(data, a, b)), ""
        )
        trimmed = bind(remaining, lambda value: left(value, length(value) - 1))
        return when(element_at(starts, -1) > size, trimmed).otherwise(remaining)

    return bind(make_valid_utf8(text).cast("binary"), remove_spans)


def dedup_lines(docs: DataFrame, similarity: float = 0.85) -> DataFrame:
    """Remove duplicate lines from ``text`` and add the number removed as ``n_removed_lines``.

    Text is split on line feeds, and lines are compared in lower case without ASCII punctuation.
    Identical lines always match. Other lines match when ``1 - edit_distance / max_length``, in
    bytes, is at least ``similarity``. Each connected component keeps its first occurrence in the
    document with the lowest ID, unmodified. The search is exact, and its runtime is quadratic in
    the number of distinct lines of similar length. Disk usage is linear.

    Lines without a letter or digit are always kept, so null and empty texts are unchanged. Lines
    are never truncated for comparison. Null IDs sort first, and different texts with the same ID
    are ordered by hash. Rows with the same ID and text count as one document and get the same
    result. An existing ``n_removed_lines`` column is replaced, and other columns pass through.
    Empty input produces empty output.
    """
    if not 0 < similarity <= 1:
        raise ValueError("The similarity must be in (0, 1].")
    key_cols = col("doc_id").cast("long").alias("doc_id"), xxhash64("text").alias(
        "text_hash"
    )
    texts_df = docs.select(
        *key_cols, make_valid_utf8(text_or_empty("text")).alias("text")
    )
    positions_df = _line_occurrences(texts_df).select(
        *_POSITION_COLUMNS, *_LINE_KEY, "length"
    )
    with overridden(docs.sparkSession, _SMALL_BATCH_CONF):
        occurrences_df = materialise(positions_df, "line-occurrences", dictionary=False)
    threshold = Fraction(similarity).limit_denominator(10**4) or Fraction(1, 10**4)
    duplicates_df = _find_duplicate_lines(texts_df, occurrences_df, threshold)

    text, spans = col("row.text"), col("surplus")
    result = struct(
        when(spans.isNull(), text).otherwise(_remove_lines(text, spans)).alias("text"),
        when(spans.isNull(), 0)
        .otherwise(F.size(spans))
        .cast("long")
        .alias("n_removed_lines"),
    )
    rows = pack_rows(docs, *key_cols)
    joined_df = join_documents(
        rows, duplicates_df, _DOCUMENT_KEY, "left", occurrences_df, concern_most=True
    )
    return unpack_rows(expand_struct(joined_df, result), ["text", "n_removed_lines"])
