"""Mix sources to target weights using a low-discrepancy schedule.

Each source's documents are shuffled, concatenated for as many epochs as its target requires, and
split into blocks of a fixed word count. The mix is a sequence of slots, one per block. Slot j maps
to the golden-ratio point j/φ mod 1 and is assigned to the source whose cumulative weight interval
contains that point. A source's n-th slot is then joined with its n-th block, so even short ranges
of the mix closely match the target proportions.

Planning shuffles only ids and sizes. Running totals are computed in sorted blocks, so neither a
large source nor a large number of sources ends up in a single task.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    call_function,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    struct,
    to_json,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from claimloom.llm.columns import pack_rows, unpack_rows, word_count
from claimloom.operators.joins import SizedTable, lookup, lookup_large, measure
from claimloom.operators.ordering import (
    inclusive_running_sum,
    with_running_total,
    with_running_totals,
)
from claimloom.session import materialise

_POINTS_PER_RUN = 1_024


@dataclass(frozen=True)
class MixConfig:
    """Sampling weights and limits for a source mix.

    ``weights`` is either a mapping from source to weight (unlisted sources are excluded) or a
    sequence cycled over the sources in name order, nulls last. The word budget is ``total`` times
    the corpus word count. Each source is capped at ``max_epochs`` epochs, and any excess is
    redistributed to the other sources.
    """

    weights: Mapping[str | None, float] | Sequence[float] = (1,)
    total: float = 1.0
    max_epochs: float = 2.0
    block_words: int = 2_048
    seed: int = 0

    def __post_init__(self) -> None:
        weights = list(
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if (
            not weights
            or min(*weights, self.total, self.max_epochs) < 0
            or self.block_words < 1
        ):
            raise ValueError(
                "A mix needs weights and a block size, and nothing may be negative."
            )


class MixPlan(NamedTuple):
    """The sampling plan for a mix. ``entry`` identifies an input row and is the join key."""

    # One row per input row: entry, doc_id, row_hash, source, size, source_size, target, taken.
    documents: DataFrame
    # One row per run of a document's words in a slot: slot, position, entry, doc_id, source, epoch,
    # first_word, n_words. Sorting by slot and position gives the mix order.
    schedule: DataFrame


def _floor_div(numerator: Column, denominator: Column | int) -> Column:
    return call_function("div", numerator, lit(denominator))


def _with_prefix_sums(
    sources: DataFrame,
    values: Mapping[str, Column],
    order: Sequence[Column],
    are_few: bool,
) -> DataFrame:
    """Add exclusive prefix sums over the sources, using a single partition if ``are_few``."""
    if are_few:
        window = Window.orderBy(*order)
        totals = sources.withColumns(
            {name: inclusive_running_sum(values[name], window) for name in values}
        )
    else:
        totals = with_running_totals(sources, values, *order)
    return totals.withColumns(
        {name: col(name) - value for name, value in values.items()}
    )


def _source_weight(config: MixConfig) -> Column:
    if isinstance(config.weights, Mapping):
        source = col("source")
        cases = (
            when(source.eqNullSafe(name), weight)
            for name, weight in config.weights.items()
        )
        return coalesce(*cases, lit(0.0))
    return lit([float(weight) for weight in config.weights])[
        col("rank") % len(config.weights)
    ]


def _compute_source_quotas(doc_sizes: DataFrame, config: MixConfig) -> SizedTable:
    """Compute each source's size, ``target``, block count, and word and block offsets."""
    source_sizes = measure(
        doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size")), "sizes"
    )
    add_prefix_sums = partial(_with_prefix_sums, are_few=source_sizes.is_small)
    by_name = asc_nulls_last("source")
    size = col("source_size")
    sources = add_prefix_sums(
        source_sizes.table, {"rank": lit(1), "source_start": size}, [by_name]
    )
    sources = sources.withColumn("weight", _source_weight(config))
    weight = col("weight")
    cap = size * float(config.max_epochs)
    total_words, total_weight = sources.agg(F.sum(size), F.sum(weight)).first()

    # Water-filling: cap the sources that saturate first and split the remainder by weight. Capping
    # the wrong set underestimates the words per unit of weight, so the maximum rate is correct.
    capped_values = {"capped_words": cap, "capped_weight": weight}
    capped_totals = add_prefix_sums(
        sources.filter(weight > 0), capped_values, [cap / weight, by_name]
    )
    remaining_words = config.total * (total_words or 0) - col("capped_words")
    remaining_weight = (total_weight or 0) - col("capped_weight")
    rate = (
        capped_totals.agg(F.max(try_divide(remaining_words, remaining_weight))).first()[
            0
        ]
        or 0.0
    )

    target = least(cap, weight * rate)
    quota = floor(target + 1e-6)
    n_blocks = _floor_div(quota + config.block_words - 1, config.block_words)
    sources = sources.withColumns(
        {"target": target, "quota": quota, "blocks": n_blocks}
    )
    return measure(
        add_prefix_sums(sources, {"first_block": col("blocks")}, [by_name]), "sources"
    )


def golden_ratio_stride(n_slots: int) -> int:
    """Return a stride near ``n_slots / φ`` that visits every slot exactly once, evenly spread.

    Rounding the golden ratio to this grid gives every source its exact slot count. Among nearby
    strides, the one with the smallest continued-fraction terms has the lowest discrepancy.
    """

    def sum_continued_fraction_terms(stride: int) -> int:
        total, dividend = 0, n_slots
        while stride:
            total, dividend, stride = (
                total + dividend // stride,
                stride,
                dividend % stride,
            )
        return total

    ideal = (math.isqrt(5 * n_slots * n_slots) - n_slots) // 2
    candidates = range(max(1, ideal - 64), ideal + 65)
    return min(
        (stride for stride in candidates if math.gcd(stride, n_slots) == 1),
        key=sum_continued_fraction_terms,
    )


def _assign_block_slots(sources: DataFrame) -> DataFrame:
    """Assign a ``slot`` to each ``block``. A source's blocks are numbered from ``first_block``."""
    n_slots = sources.agg(F.sum("blocks")).first()[0] or 1
    first_block = col("first_block")
    end_block = col("first_block") + col("blocks")
    runs = sources.filter(col("blocks") > 0).select(
        first_block,
        "blocks",
        explode(sequence(first_block, end_block - 1, lit(_POINTS_PER_RUN))).alias(
            "run"
        ),
    )
    last_point = least(col("run") + _POINTS_PER_RUN, end_block) - 1
    points = runs.repartition("run").select(
        first_block, explode(sequence("run", last_point)).alias("point")
    )
    # Slot j maps to point j * stride mod n_slots. The modular inverse maps each source's points
    # back to their slots, which avoids a range join.
    inverse = pow(golden_ratio_stride(n_slots), -1, n_slots)
    slot = (
        (col("point").cast("decimal(18, 0)") * inverse % n_slots)
        .cast("long")
        .alias("slot")
    )
    ranked = with_running_total(
        points.select(first_block, slot), "rank", lit(1), first_block, "slot"
    )
    return ranked.select((col("rank") - 1).alias("block"), "slot")


def _with_shuffled_offsets(
    doc_sizes: DataFrame, sources: SizedTable, seed: int
) -> DataFrame:
    """Add source statistics and each document's ``start`` offset within its shuffled source."""
    order = asc_nulls_last("source"), xxhash64("doc_id", "row_hash", lit(seed)), "entry"
    end_offsets = with_running_total(doc_sizes, "end", col("size"), *order)
    joined = lookup(
        end_offsets,
        sources,
        ["source"],
        spread_by="entry",
        nulls_match=True,
        keys_from=doc_sizes,
    )
    start = col("end") - col("size") - col("source_start")
    return materialise(joined.withColumn("start", start), "layout")


def _split_epochs_into_runs(layout: DataFrame, block_words: int) -> DataFrame:
    """Repeat each source's documents up to its quota and split them at block boundaries."""
    start = col("start")
    quota = col("quota")
    source_size = col("source_size")
    epochs = sequence(lit(0), _floor_div(quota - 1 - start, source_size))
    within_quota = layout.filter((col("size") > 0) & (start < quota))
    copies = within_quota.withColumn("epoch", explode(epochs))

    copy_start = start + col("epoch") * source_size
    copy_end = least(copy_start + col("size"), quota)
    spanned_blocks = sequence(
        _floor_div(copy_start, block_words), _floor_div(copy_end - 1, block_words)
    )
    block_start = col("own_block") * block_words
    run_start = greatest(copy_start, block_start)
    return copies.withColumn("own_block", explode(spanned_blocks)).select(
        (col("first_block") + col("own_block")).alias("block"),
        (run_start - block_start).alias("position"),
        *("entry", "doc_id", "source", "epoch"),
        (run_start - copy_start).alias("first_word"),
        (least(copy_end, block_start + block_words) - run_start).alias("n_words"),
    )


def _row_hash() -> Column:
    """Hash rows to distinguish those sharing an id. JSON handles any type and null placement."""
    return xxhash64("text", to_json(struct("*").dropFields("text"))).alias("row_hash")


def plan_mix(docs: DataFrame, config: MixConfig = MixConfig()) -> MixPlan:
    """Plan the mix of ``(doc_id, source, text)`` rows. Sizes are in words.

    Each source contributes exactly its target, rounded down to a whole word, so its last document
    may be truncated. Rows are ordered by a seeded hash, so the order is deterministic with no ties.

    Null is treated as a regular source, and null ids pass through. Null or empty texts have size 0
    and are never sampled; long texts span multiple blocks. Duplicate rows count as separate
    documents. Other columns, regardless of name, only affect the hash. Empty input produces an
    empty plan.
    """
    sizes = docs.select(
        "doc_id", _row_hash(), "source", word_count("text").alias("size")
    )
    doc_sizes = materialise(
        sizes.withColumn("entry", monotonically_increasing_id()), "sized"
    )
    sources = _compute_source_quotas(doc_sizes, config)
    layout = _with_shuffled_offsets(doc_sizes, sources, config.seed)
    schedule = (
        _assign_block_slots(sources.table)
        .join(_split_epochs_into_runs(layout, config.block_words), "block")
        .drop("block")
    )
    sampled_counts = schedule.groupBy("entry").agg(F.sum("n_words").alias("taken"))
    doc_stats = layout.select(*doc_sizes.columns, "source_size", "target")
    return MixPlan(
        doc_stats.join(sampled_counts, "entry", "left").fillna({"taken": 0}), schedule
    )


def mix_documents(docs: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Return the rows of ``docs`` in :func:`plan_mix` order, once for each time they are sampled.

    Each document is emitted whole at its starting slot. A document truncated by its source's
    target is included if at least half of it is sampled.
    """
    plan = plan_mix(docs, config)
    first_runs = plan.schedule.filter(col("first_word") == 0).drop("doc_id", "source")
    remaining_words = col("taken") - col("epoch") * col("size")
    copies = first_runs.join(plan.documents, "entry").filter(
        2 * remaining_words >= col("size")
    )
    # Non-null join keys let the join reuse the deduplication shuffle.
    join_keys = ["doc_id", "row_hash"]
    non_null_id = zeroifnull("doc_id").alias("doc_id")
    copies = materialise(
        copies.select(non_null_id, "row_hash", "slot", "position"), "copies"
    )
    unique_rows = pack_rows(docs, non_null_id, _row_hash()).dropDuplicates(join_keys)
    mixed = lookup_large(copies, unique_rows, join_keys, spread_by="slot", how="inner")
    return unpack_rows(mixed.orderBy("slot", "position"))
