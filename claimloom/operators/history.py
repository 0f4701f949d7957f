"""Build the status history (SCD Type 2) of each claim from the change log.

The log can be heavily skewed towards one claim, so it is range-partitioned into sorted blocks and
windows run on *segments*: the changes of one claim within one block. Nearly every claim has a single
segment. For the few that span blocks, boundary metadata carries state between their segments.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    when,
)
from pyspark.sql.window import WindowSpec

from claimloom.functions.claims import null_as_false
from claimloom.functions.measures import alias_columns, row_count
from claimloom.operators.changes import changes_to_states
from claimloom.operators.ordering import (
    BLOCK_COLUMN,
    assign_sorted_blocks,
    exclusive_running_sum,
)

_CLAIM_BLOCK_KEYS = ["claim_id", BLOCK_COLUMN]


def _claim_block_window() -> WindowSpec:
    return Window.partitionBy(*_CLAIM_BLOCK_KEYS).orderBy("change_id")


def _change_marker(position: Column, changed_at: Column) -> Column:
    """Build a struct of a change's position and timestamp."""
    return struct(*alias_columns(position=position.cast("long"), at=changed_at))


def _with_change_positions(blocks: DataFrame) -> DataFrame:
    """Add each change's ``position`` in its segment and a ``differs`` flag for state transitions."""
    segment_window = _claim_block_window()
    return blocks.withColumns(
        {
            "position": row_number().over(segment_window),
            "differs": null_as_false(lag("state").over(segment_window) != col("state")),
        }
    )


def _get_block_boundaries(blocks: DataFrame) -> DataFrame:
    """Return boundary metadata for the first and last segment of each block.

    ``continues``: whether the segment starts in the previous segment's final state.
    ``periods_before``: the number of periods started in the claim's earlier segments.
    ``next_start``: where the segment's last period ends, relative to the start of the segment.
    """
    block_bounds = blocks.groupBy(BLOCK_COLUMN).agg(
        array(F.min("claim_id"), F.max("claim_id")).alias("ends")
    )
    boundary_keys = block_bounds.select(explode("ends").alias("claim_id"), BLOCK_COLUMN)
    current_change = _change_marker(col("position"), col("changed_at"))
    segments = (
        _with_change_positions(
            blocks.join(broadcast(boundary_keys), _CLAIM_BLOCK_KEYS, "left_semi")
        )
        .groupBy(*_CLAIM_BLOCK_KEYS)
        .agg(
            *alias_columns(
                changes=row_count(),
                opens_in=min_by("state", "position"),
                closes_in=max_by("state", "position"),
                first_change=F.min(current_change),
                first_switch=F.min(when(col("differs"), current_change)),
                switches=count_if("differs"),
            )
        )
    )

    claim_window = Window.partitionBy("claim_id")
    ordered_window = claim_window.orderBy(BLOCK_COLUMN)
    segments = segments.withColumns(
        {
            "continues": null_as_false(
                lag("closes_in").over(ordered_window) == col("opens_in")
            ),
            "offset": exclusive_running_sum("changes", ordered_window),
        }
    )
    continues = col("continues")
    offset = col("offset")
    start = when(continues, col("first_switch")).otherwise(col("first_change"))
    start_in_claim = when(
        start.isNotNull(), _change_marker(offset + start["position"], start["at"])
    )
    following_window = claim_window.orderBy(desc(BLOCK_COLUMN)).rowsBetween(
        Window.unboundedPreceding, -1
    )
    end_sentinel = _change_marker(F.sum("changes").over(claim_window) + 1, lit(None))
    next_start = coalesce(F.min(start_in_claim).over(following_window), end_sentinel)
    return segments.select(
        *_CLAIM_BLOCK_KEYS,
        "continues",
        exclusive_running_sum(
            col("switches") + (~continues).cast("int"), ordered_window
        ).alias("periods_before"),
        _change_marker(next_start["position"] - offset, next_start["at"]).alias(
            "next_start"
        ),
    )


def claim_status_history(changes: DataFrame) -> DataFrame:
    """Return one row per contiguous period in which a claim had the same status or was deleted.

    Changes are ordered by ID rather than timestamp, so ``valid_to`` can precede ``valid_from``.
    """
    is_deleted = col("is_deleted")
    change_log = changes_to_states(changes).select(
        "claim_id",
        col("last_change_id").alias("change_id"),
        "changed_at",
        struct(when(~is_deleted, col("status")).alias("status"), is_deleted).alias(
            "state"
        ),
    )
    blocks = assign_sorted_blocks(change_log.distinct(), "claim_id", "change_id")

    position = col("position")
    period_starts = (
        _with_change_positions(blocks)
        .withColumn("changes", row_count().over(Window.partitionBy(*_CLAIM_BLOCK_KEYS)))
        # Safe to broadcast: at most two boundary rows per block, regardless of log size.
        .join(broadcast(_get_block_boundaries(blocks)), _CLAIM_BLOCK_KEYS, "left")
        .filter(col("differs") | ((position == 1) & ~null_as_false(col("continues"))))
    )
    segment_window = _claim_block_window()
    period_end = coalesce(
        lead(_change_marker(position, col("changed_at"))).over(segment_window),
        col("next_start"),
        _change_marker(col("changes") + 1, lit(None)),
    )
    version = coalesce("periods_before", lit(0)) + row_number().over(segment_window)
    return period_starts.withColumn("end", period_end).select(
        "claim_id",
        version.cast("int").alias("version_no"),
        "state.*",
        *alias_columns(
            first_change_id=col("change_id"),
            change_count=col("end.position") - position,
            valid_from=col("changed_at"),
            valid_to=col("end.at"),
        ),
    )
