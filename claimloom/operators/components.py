"""Connected components by randomised contraction.

Each iteration merges every node into the member of its neighbourhood with the lowest hash and
rewrites the edges between the merged nodes. With a new hash seed per iteration, the graph is
expected to shrink by a constant factor regardless of topology, so even a long chain needs only
O(log n) iterations (Bögeholz, Brand and Todor, "In-database connected component
analysis", 2020).
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from claimloom.operators.joins import lookup, measure
from claimloom.session import materialise


def _normalise_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges, dropping self-loops and edges with a null endpoint."""
    valid_edges = edges.filter(col("a") != col("b"))
    return valid_edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to a ``label``: itself or a neighbour, whichever has the lowest hash."""
    salt = lit(seed)
    min_endpoint = when(xxhash64("a", salt) <= xxhash64("b", salt), col("a")).otherwise(
        col("b")
    )
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), min_endpoint.alias("label")
    )
    return candidates.groupBy("node").agg(
        min_by("label", xxhash64("label", salt)).alias("label")
    )


def relabel(
    df: DataFrame,
    column: str,
    labels: DataFrame,
    spread_by: str,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Replace the nodes in ``column`` with their labels, leaving unlabelled nodes unchanged."""
    mapping = labels.select(col("node").alias(column), col("label").alias("_label"))
    joined = lookup(df, mapping, [column], spread_by=spread_by, keys_from=keys_from)
    return joined.withColumn(column, coalesce("_label", column)).drop("_label")


def connected_components(
    edges: DataFrame, finish: Callable[[DataFrame], DataFrame] | None = None
) -> DataFrame:
    """Assign each node in the edges ``(a, b)`` its component's representative node as ``label``.

    Each iteration is materialised to storage. A checkpoint would also truncate lineage, but keeps
    size estimates that multiply with every join until planning takes longer than execution. If
    provided, ``finish`` labels the remaining graph once its measured size is small enough.
    """
    remaining = measure(_normalise_edges(edges), "edges")
    merge_history = []
    while remaining.rows and not (finish and remaining.is_small):
        targets = materialise(
            _merge_targets(remaining.table, seed=len(merge_history)), "merge-targets"
        )
        merge_history.append(targets)
        contracted = remaining.table.withColumn("edge", F.hash("a", "b"))
        for endpoint in ("a", "b"):
            contracted = relabel(
                contracted,
                endpoint,
                targets,
                spread_by="edge",
                keys_from=remaining.table,
            )
        remaining = measure(_normalise_edges(contracted), "edges")

    # Propagate labels back from the smallest graph so each iteration's table is joined only once.
    labels = remaining.table.toDF("node", "label")
    if remaining.rows:
        labels = materialise(finish(remaining.table), "labels")
    for targets in reversed(merge_history):
        labels = relabel(targets, "label", labels, spread_by="node")
    return labels
