"""Cluster similar items from candidate lists without materialising all candidate pairs.

Items can only match if they share a candidate list. Comparing all candidates would be quadratic
for a large cluster of near duplicates, so connected components are built in two steps.

1. Each item picks the item with the highest typicality on its lists as its representative. That
   item's own representative is the *leader*. A leader's followers are split into size-bounded
   cells, each with a replica of the leader, and compared within each cell. This connects most of a
   cluster in linear time.
2. Each leader's followers now form two *partitions*: those connected to it, and the rest. Partitions
   that share a list and are not known to be connected are compared slice by slice. No link is
   missed, and only items that resemble a cluster without having joined it cost superlinear time.

Each task returns one label per item rather than the pairs it compared.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from claimloom.llm.batches import (
    lengths_to_offsets,
    split_by_size,
    align_batches_to_groups,
)
from claimloom.operators.components import connected_components, relabel
from claimloom.operators.joins import lookup, lookup_small, measure
from claimloom.session import materialise

# Approximate slice limits; whichever is reached first applies. A cell holds at most two slices.
SLICE_ITEMS = 512
SLICE_BYTES = 4 << 20

# Small cells are batched into one matcher call, up to about this size.
_BYTES_PER_MATCHER = 1 << 18

_FIRST_TRIES = 8

# A Matcher takes a batch and returns a function that finds the candidate rows matching a given row.
MatchFinder = Callable[[int, np.ndarray], np.ndarray]
Matcher = Callable[[pa.RecordBatch], MatchFinder]


def union_roots(roots: np.ndarray, nodes: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Union ``nodes`` with ``other`` pairwise and return the roots (each component's lowest index)."""
    while len(unmerged := np.flatnonzero(roots[nodes] != roots[other])):
        nodes, other = nodes[unmerged], other[unmerged]
        edge_roots = roots[nodes], roots[other]
        np.minimum.at(roots, np.maximum(*edge_roots), np.minimum(*edge_roots))
        while not np.array_equal(roots, compressed := roots[roots]):
            roots = compressed
    return roots


def _link_cell(
    roots: np.ndarray, start: int, n_left: int, find_matches: MatchFinder
) -> None:
    """Union matching rows in place for the cell starting at row ``start``, keeping the lowest root."""
    is_two_sided = n_left < len(roots)
    for row in range(n_left):
        first_candidate = n_left if is_two_sided else row + 1
        candidates = np.flatnonzero(roots[first_candidate:] != roots[row]) + (
            start + first_candidate
        )
        # One match merges a whole component, so probe a few rows first and skip merged components.
        probe_size = _FIRST_TRIES
        while len(candidates):
            matches = find_matches(start + row, candidates[:probe_size])
            candidates = candidates[probe_size:]
            probe_size *= _FIRST_TRIES
            if len(matches):
                matched_roots = {*roots[matches - start].tolist(), roots[row]}
                roots[(roots[:, None] == list(matched_roots)).any(axis=1)] = min(
                    matched_roots
                )
                if roots.min() == roots.max():
                    return
                candidates = candidates[roots[candidates - start] != roots[row]]


def _merge_cell_labels(
    cells: pa.RecordBatch, offsets: list[int], matcher: Matcher
) -> np.ndarray:
    """Merge labels in a batch of complete cells. Each component takes the label of its first row."""
    labels = cells["label"].to_numpy()
    find_matches = matcher(cells)
    roots = np.empty(len(cells), np.int64)
    left_offsets = lengths_to_offsets(cells["side"].to_numpy() < 1)
    for start, end in pairwise(offsets):
        first_row_by_label: dict[int, int] = {}
        rows = enumerate(labels[start:end].tolist(), start)
        roots[start:end] = [
            first_row_by_label.setdefault(label, row) for row, label in rows
        ]
        if len(first_row_by_label) > 1:
            _link_cell(
                roots[start:end],
                start,
                left_offsets[end] - left_offsets[start],
                find_matches,
            )
    return labels[roots]


def _compare_within_cells(
    assignments_df: DataFrame, payloads_df: DataFrame, matcher: Matcher
) -> DataFrame:
    """Match ``(cell, side, node, label, ...)`` rows within each cell and add their ``new_label``.

    If a cell has rows on side 1, only rows on opposite sides are compared.
    """
    columns = assignments_df.columns

    def label_cells(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in align_batches_to_groups(batches, "cell"):
            offsets = lengths_to_offsets(
                np.unique(batch["cell"].to_numpy(), return_counts=True)[1]
            )
            cell_bytes = np.diff(
                lengths_to_offsets(batch["payload_bytes"].to_numpy())[offsets]
            )
            for span in split_by_size(cell_bytes, _BYTES_PER_MATCHER):
                span_offsets = offsets[span.start : span.stop + 1].tolist()
                cells = batch[span_offsets[0] : span_offsets[-1]]
                labels = _merge_cell_labels(
                    cells,
                    [offset - span_offsets[0] for offset in span_offsets],
                    matcher,
                )
                yield cells.select(columns).append_column("new_label", pa.array(labels))

    joined_df = assignments_df.join(payloads_df, "node").repartition("cell")
    schema = assignments_df.withColumn("new_label", col("label")).schema
    return joined_df.sortWithinPartitions("cell", "side", "node").mapInArrow(
        label_cells, schema
    )


def _slices_needed(item_count: Column, size: Column) -> Column:
    load_factor = greatest(item_count / SLICE_ITEMS, size / SLICE_BYTES)
    return least(ceil(load_factor), item_count).alias("slices")


def _slice_id() -> Column:
    return pmod(xxhash64("node"), col("slices"))


def _explode_slice_ids(count_col: str) -> Column:
    return explode(sequence(lit(0), col(count_col) - 1))


def _assign_representatives(candidates_df: DataFrame, items_df: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``bytes`` and ``guide``, the most typical node on its lists."""
    members_df = candidates_df.join(
        items_df.select("node", "typicality", "bytes"), "node"
    )
    best_df = members_df.groupBy("list").agg(
        F.max(struct("typicality", "node")).alias("best")
    )
    joined_df = lookup(
        members_df,
        measure(best_df, "guides"),
        ["list"],
        spread_by="node",
        keys_from=candidates_df,
    )
    return joined_df.groupBy("node").agg(
        F.max("best")["node"].alias("guide"), F.max("bytes").alias("bytes")
    )


def _assign_leaders(followers_df: DataFrame) -> DataFrame:
    """Map each ``guide`` to its own representative (``leader``) and that leader's slice count."""
    size_exprs = count("*").alias("items"), F.sum("bytes").alias("size")
    sizes_df = followers_df.groupBy("guide").agg(*size_exprs)
    leaders_df = followers_df.select(
        col("node").alias("guide"), col("guide").alias("leader")
    )
    totals = (
        F.sum(name).over(Window.partitionBy("leader")) for name in ("items", "size")
    )
    return sizes_df.join(leaders_df, "guide").select(
        "guide", "leader", _slices_needed(*totals)
    )


def _link_by_leader(
    followers_df: DataFrame, payloads_df: DataFrame, matcher: Matcher
) -> DataFrame:
    """Step 1: assign each follower a ``label`` and a partition (``part``).

    ``met_all`` is true if all of the leader's followers were compared in a single cell.
    """
    leaders = measure(_assign_leaders(followers_df), "leaders")
    sliced_df = lookup(followers_df, leaders, ["guide"], spread_by="node").withColumns(
        {"slice": _slice_id(), "side": lit(0)}
    )
    # The leader's replica sorts first in each cell so that its component takes the leader's label.
    distinct_leaders_df = leaders.table.select("leader", "slices").distinct()
    replicas_df = distinct_leaders_df.select(
        "*", _explode_slice_ids("slices").alias("slice"), col("leader").alias("node")
    ).withColumn("side", lit(-1))
    assignments_df = sliced_df.unionByName(
        replicas_df, allowMissingColumns=True
    ).withColumns({"cell": xxhash64("leader", "slice"), "label": col("node")})
    compared_df = _compare_within_cells(assignments_df, payloads_df, matcher).filter(
        col("side") == 0
    )
    return compared_df.select(
        "node",
        "leader",
        "bytes",
        col("new_label").alias("label"),
        xxhash64("leader", col("new_label") == col("leader")).alias("part"),
        (col("slices") == 1).alias("met_all"),
    )


def _candidate_partition_pairs(
    candidates_df: DataFrame, labelled_df: DataFrame, partitions_df: DataFrame
) -> DataFrame:
    """Return partition pairs that share a candidate list and may still link two components."""
    memberships_df = (
        candidates_df.join(labelled_df.select("node", "part"), "node")
        .select("list", "part")
        .distinct()
    )
    enriched_df = memberships_df.join(partitions_df, "part")
    left_df, right_df = (
        enriched_df.select("list", struct(*partitions_df.columns).alias(n))
        for n in "ab"
    )
    a, b = col("a"), col("b")
    already_connected = coalesce(a["only_label"] == b["only_label"], lit(False))
    already_compared = (a["leader"] == b["leader"]) & a["met_all"]
    return (
        left_df.join(right_df, "list")
        .filter((a["part"] <= b["part"]) & ~already_connected & ~already_compared)
        .select(a["part"], a["slices"], b["part"], b["slices"])
        .toDF("part_0", "slices_0", "part_1", "slices_1")
        .distinct()
    )


def _remaining_links(
    candidates_df: DataFrame,
    labelled_df: DataFrame,
    payloads_df: DataFrame,
    matcher: Matcher,
) -> DataFrame:
    """Step 2: find the connected label pairs that step 1 missed."""
    summary_df = labelled_df.groupBy("part", "leader", "met_all").agg(
        _slices_needed(count("*"), F.sum("bytes")),
        when(F.min("label") == F.max("label"), F.min("label")).alias("only_label"),
    )
    partitions = measure(summary_df, "parts")
    slice_keys = [
        struct(col(f"part_{k}").alias("part"), col(f"slice_{k}").alias("slice"))
        for k in (0, 1)
    ]
    cells_df = (
        _candidate_partition_pairs(candidates_df, labelled_df, partitions.table)
        .withColumn("slice_0", _explode_slice_ids("slices_0"))
        .repartition("part_0", "part_1", "slice_0")
        .withColumn("slice_1", _explode_slice_ids("slices_1"))
        .filter(slice_keys[0] <= slice_keys[1])
        .select(
            xxhash64(*slice_keys).alias("cell"),
            posexplode(array_distinct(array(*slice_keys))).alias("side", "place"),
        )
        .select("cell", "side", "place.*")
    )
    members_df = lookup(
        labelled_df.select("node", "label", "part"),
        partitions,
        ["part"],
        spread_by="node",
    )
    assignments_df = cells_df.join(
        members_df.withColumn("slice", _slice_id()), ["part", "slice"]
    )
    compared_df = _compare_within_cells(
        assignments_df.select("cell", "side", "node", "label"), payloads_df, matcher
    )
    return compared_df.select("label", "new_label")


def label_small_graph(edges: DataFrame) -> DataFrame:
    """Compute connected components as ``(node, label)`` for a graph that fits in one task."""

    def label_components(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        endpoints = [
            column.to_numpy() for column in pa.Table.from_batches(batches).columns
        ]
        nodes, node_indices = np.unique(endpoints, return_inverse=True)
        roots = union_roots(np.arange(len(nodes)), *node_indices.reshape(2, -1))
        yield pa.record_batch({"node": nodes, "label": nodes[roots]})

    return edges.coalesce(1).mapInArrow(label_components, "node long, label long")


def cluster_candidates(
    candidates_df: DataFrame, items_df: DataFrame, matcher: Matcher
) -> DataFrame:
    """Assign each candidate ``node`` the ``label`` of its connected component.

    ``candidates_df`` has ``(list, node)`` rows, and any two nodes that ``matcher`` would link must
    share a list. ``items_df`` has one row per ``node``, with its size in ``bytes``, a ``typicality``
    score that is high for items similar to many others, and the columns that ``matcher`` reads.
    Both inputs are read several times, so they should be materialised. Each label is the ID of a
    node in its component.
    """
    payloads_df = items_df.drop("typicality").withColumnRenamed(
        "bytes", "payload_bytes"
    )
    followers_df = materialise(
        _assign_representatives(candidates_df, items_df), "followers"
    )
    labelled_df = materialise(
        _link_by_leader(followers_df, payloads_df, matcher), "first-labels"
    )

    # A leader's ID labels its followers, but the leader may itself have another leader's label.
    leaders_df = labelled_df.select(col("leader").alias("node")).distinct()
    leader_edges_df = labelled_df.join(leaders_df, "node", "left_semi").select(
        "node", "label"
    )
    edges_df = _remaining_links(candidates_df, labelled_df, payloads_df, matcher).union(
        leader_edges_df
    )
    components_df = connected_components(
        edges_df.toDF("a", "b"), finish=label_small_graph
    )
    return relabel(
        labelled_df.select("node", "label"), "label", components_df, spread_by="node"
    )


def with_group_min(
    members_df: DataFrame, column: str, name: str, spread_by: str
) -> DataFrame:
    """Add a column called ``name`` containing the minimum of ``column`` for each ``label``."""
    members_df = materialise(members_df, "members")
    group_min_df = members_df.groupBy("label").agg(F.min(column).alias(name))
    return lookup_small(members_df, group_min_df, ["label"], spread_by=spread_by)
