"""Best-fit bin packing of document pieces into training sequences, in bulk-synchronous steps.

Each step range-partitions and sorts the pending pieces together with the gaps (the remaining
capacity of open sequences) by descending size, then assigns each piece to the smallest free gap
that fits it. Pieces competing for a gap are assigned by rank, and the rest fall through to the
next gap. The gaps are then updated, and unassigned pieces carry over to the next step.

Assignment reduces to bracket matching, with gaps opening and pieces closing, so it needs only a
prefix sum across partitions. Any piece can go to any sequence in the corpus, and the number of
steps (about seven) depends on the capacity rather than the number of pieces. Only counts per size
are collected to the driver, and no window holds more than twice ``capacity`` pieces or gaps.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    asc_nulls_first,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    expr,
    isnull,
    lag,
    lit,
    monotonically_increasing_id,
    shiftright,
    struct,
    when,
    xxhash64,
)

from loanscape.llm.columns import unique_column_name
from loanscape.runtime import Scratch, materialize, create_small_df

# Gaps have a null item, pending pieces have a null sequence_id, and placed pieces have both set.
_STATE_SCHEMA = "size int, item long, tie long, sequence_id long"
# monotonically_increasing_id() stores the partition ID above this many low-order bits.
_PARTITION_SHIFT = 33


def pack_pieces(
    pieces: DataFrame, capacity: int = 2048, key: Sequence[str] = ("doc_id", "piece")
) -> DataFrame:
    """Assign each piece a zero-based ``sequence_id`` and an ``offset``, packing contiguously.

    Pieces must have a ``length`` column. Ties are broken by a hash of ``key``, so the result does
    not depend on input partitioning. All rows are packed, including duplicates. Input columns are
    preserved, except that existing ``sequence_id`` and ``offset`` columns are replaced. Both are
    null if the length is null, below 1 or above ``capacity``. Empty input gives empty output.
    """
    spark = pieces.sparkSession
    id_col = unique_column_name(pieces, "item")
    with Scratch(spark) as scratch:
        pieces = scratch.table(
            pieces.drop("sequence_id", "offset").withColumn(
                id_col, monotonically_increasing_id()
            )
        )
        state = pieces.filter(col("length").between(1, capacity)).select(
            col("length").cast("int").alias("size"),
            col(id_col).alias("item"),
            xxhash64(*key).alias("tie"),
            lit(None).cast("long").alias("sequence_id"),
        )
        empty_df = create_small_df(spark, [], f"{_STATE_SCHEMA}, offset long")
        placed = reduce(
            DataFrame.unionByName,
            _iter_packing_steps(state, capacity, scratch),
            empty_df,
        )
        assignments = placed.select(col("item").alias(id_col), "sequence_id", "offset")
        return materialize(pieces.join(assignments, id_col, "left").drop(id_col))


def assemble_sequences(packed: DataFrame, *lineage_cols: str) -> DataFrame:
    """Concatenate the pieces' ``ids`` per ``sequence_id`` and collect their start ``offsets``.

    Each of ``lineage_cols`` is also collected into an array, so ``doc_id`` becomes ``doc_ids``.
    """
    pieces = array_sort(collect_list(struct("offset", "ids", *lineage_cols))).alias(
        "pieces"
    )
    placed = packed.filter("sequence_id IS NOT NULL").repartition("sequence_id")
    ids = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    array_cols = [
        col("pieces")[name].alias(f"{name}s") for name in ("offset", *lineage_cols)
    ]
    sequences = placed.groupBy("sequence_id").agg(pieces)
    return sequences.select("sequence_id", ids.alias("ids"), *array_cols)


def _iter_packing_steps(
    state: DataFrame, capacity: int, scratch: Scratch
) -> Iterator[DataFrame]:
    """Yield the pieces placed in each step until none are pending."""
    spark, n_sequences = state.sparkSession, 0
    while True:
        n_pieces, n_gaps = _count_by_size(state, capacity)
        if not n_pieces.any():
            return
        # Pieces over half the capacity each need a sequence, so place them first in a separate step.
        min_size = capacity // 2 + 1 if n_pieces[capacity // 2 + 1 :].any() else 1
        n_pieces[:min_size] = 0

        n_new = _min_additional_sequences(n_pieces, n_gaps)
        new_sequences = spark.range(n_sequences, n_sequences + n_new).selectExpr(
            f"{capacity} AS size", "NULL AS item", "NULL AS tie", "id AS sequence_id"
        )
        n_sequences += n_new
        n_gaps[capacity] += n_new
        gaps = state.filter("item IS NULL").unionByName(new_sequences)
        pending = state.filter("sequence_id IS NULL")

        slot_counts = create_small_df(
            spark, _slots_by_size(n_pieces, n_gaps), "size int, n_slots int"
        )
        slots = gaps.join(broadcast(slot_counts), "size").selectExpr(
            "size",
            "item",
            "tie",
            "explode(array_repeat(sequence_id, n_slots)) AS sequence_id",
        )
        matched = _match_pieces_to_gaps(
            pending.filter(f"size >= {min_size}").unionByName(slots), scratch
        )
        deferred = pending.filter(f"size < {min_size}")
        updated = _fill_gaps(matched.unionByName(gaps), capacity)
        result = scratch.table(updated.unionByName(deferred, allowMissingColumns=True))
        yield result.filter("item IS NOT NULL AND sequence_id IS NOT NULL")
        state = result.filter("item IS NULL OR sequence_id IS NULL").drop("offset")


def _count_by_size(state: DataFrame, capacity: int) -> np.ndarray:
    """Count the pending pieces and the gaps of each size."""
    counts = np.zeros((2, capacity + 1), np.int64)
    for is_gap, size, count in state.groupBy(isnull("item"), "size").count().collect():
        counts[int(is_gap), size] = count
    return counts


def _min_additional_sequences(n_pieces: np.ndarray, n_gaps: np.ndarray) -> int:
    """Return a lower bound on the number of new sequences needed, to avoid over-allocating.

    Pieces of at least a given size fit only gaps of at least that size. Any shortfall in those
    gaps, in total space or in how many such pieces they can hold, must come from new sequences.
    """
    capacity, lower_bound = len(n_pieces) - 1, 0
    for size in np.flatnonzero(n_pieces):
        sizes = np.arange(size, capacity + 1)
        excess = (n_pieces - n_gaps)[size:]
        space_bound = -(-(excess @ sizes) // capacity)
        count_bound = -(-(excess @ (sizes // size)) // (capacity // size))
        lower_bound = max(lower_bound, space_bound, count_bound)
    return int(lower_bound)


def _slots_by_size(
    n_pieces: np.ndarray, n_gaps: np.ndarray
) -> Iterator[tuple[int, int]]:
    """Yield each gap size with the number of pieces such a gap can accept in one step.

    This is the number guaranteed to fit, capped by how many the smaller gaps may leave unassigned.
    """
    shortest, longest = np.flatnonzero(n_pieces)[[0, -1]].tolist()
    n_remaining = int(n_pieces.sum())
    for size, count in enumerate(n_gaps.tolist()):
        if count and size >= shortest and n_remaining > 0:
            n_slots = min(max(size // longest, 1), -(-n_remaining // count))
            n_remaining -= n_slots * count if size >= longest else 0
            yield size, n_slots


def _match_pieces_to_gaps(entries: DataFrame, scratch: Scratch) -> DataFrame:
    """Assign each piece the ``sequence_id`` of the smallest gap that fits it and is still free.

    In sort order, a gap increments the running count of free gaps and a piece decrements it. Each
    piece is matched to the latest gap that raised the count to its value just before that piece.
    """
    sort_cols = [desc("size"), desc("step"), "sequence_id", "tie", "item"]
    # Range partition bounds are sampled, so materialize the sorted rows before reading them twice.
    sorted_df = scratch.table(
        entries.withColumn("step", expr("if(item IS NULL, 1, -1)"))
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumn("position", monotonically_increasing_id())
    ).withColumn("range", shiftright("position", _PARTITION_SHIFT))

    # A run is a block of same-size gaps or pieces within one partition. There are at most two runs
    # per size, plus one per partition.
    run_keys = ["range", "size", "step"]
    preceding_runs = Window.orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    runs = (
        sorted_df.groupBy(*run_keys)
        .agg(F.min("position").alias("first"), F.sum("step").alias("rise"))
        .withColumn("base", coalesce(F.sum("rise").over(preceding_runs), lit(0)))
    )
    depth = expr("base + step * (position - first) + greatest(step, 0)")
    last_gap = lag("sequence_id").over(Window.partitionBy(depth).orderBy("position"))
    return (
        sorted_df.join(broadcast(runs), run_keys)
        .select("size", "item", "tie", last_gap.alias("sequence_id"))
        .filter("item IS NOT NULL")
    )


def _fill_gaps(state: DataFrame, capacity: int) -> DataFrame:
    """Assign offsets to matched pieces, shrink their gaps and drop the gaps of full sequences."""
    by_sequence = Window.partitionBy(
        "sequence_id", expr("if(sequence_id IS NULL, item, NULL)")
    )
    gap_first = by_sequence.orderBy(asc_nulls_first("tie"), "item")
    preceding = gap_first.rowsBetween(Window.unboundedPreceding, -1)
    all_rows = gap_first.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    used = expr(f"if(item IS NULL, {capacity} - size, size)")
    size = when(isnull("item"), capacity - F.sum(used).over(all_rows)).otherwise(
        col("size")
    )
    filled = state.withColumns(
        {"offset": F.sum(used).over(preceding), "size": size.cast("int")}
    )
    return filled.filter("size > 0")
