"""Best-fit bin packing of pieces into sequences, in bulk-synchronous rounds.

Each round range-sorts the pending pieces together with the gaps (the free space in open sequences)
by descending size. A sequential scan would push each gap onto a stack and pop one for each piece,
giving it the tightest gap not taken by an earlier piece. The stack height can be computed from a
row's position and the counts per size, so all rows are matched in parallel. The gaps are then
updated, and unmatched pieces carry over to the next round.

Only counts per size are collected to the driver. New sequences are opened when those counts show
that the gaps cannot hold the longest pending pieces, and only as many as the lower bound requires.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.llm.frames import (
    long_array,
    with_global_position,
    settle,
    unpack_row,
    wrap,
)
from tillbook.operators.joins import union_all


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a zero-based `sequence_id` and an `offset` within that sequence.

    Pieces in a sequence are contiguous and their total `length` is at most `capacity`. A piece
    whose length is null, non-positive or above `capacity` gets nulls. Duplicate rows are placed
    separately, ties on length follow storage order, and existing output columns are overwritten.
    Empty input returns no rows.
    """
    spark = pieces.sparkSession
    indexed = settle(
        wrap(
            pieces,
            size=F.col("length").cast("long"),
            item=F.monotonically_increasing_id(),
        )
    )
    # Each state row is a pending piece (item set), a gap (sequence_id set) or a placement (both).
    null_long = F.lit(None).cast("long")
    state = indexed.filter(F.col("size").between(1, capacity)).select(
        "size", "item", null_long.alias("sequence_id"), null_long.alias("offset")
    )
    is_placed = F.col("offset").isNotNull()
    placements = [state.filter(is_placed)]
    num_sequences = 0
    while True:
        state = state.filter(~is_placed)
        piece_counts, gap_counts = _count_by_size(state, capacity)
        if not piece_counts.any():
            break
        num_new = _min_new_sequences(piece_counts, gap_counts)
        new_gaps = spark.range(num_sequences, num_sequences + num_new).select(
            F.col("id").alias("sequence_id"), F.lit(capacity).alias("size")
        )
        num_sequences += num_new
        gap_counts[capacity] += num_new
        matched = _match_pieces_to_gaps(
            union_all([state, new_gaps], fill_missing=True), piece_counts, gap_counts
        )
        state = settle(_fill_gaps(matched, capacity))
        placements.append(state.filter(is_placed))
    placed = indexed.join(union_all(placements).drop("size"), "item", "left")
    return unpack_row(placed, sequence_id=F.col("sequence_id"), offset=F.col("offset"))


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its pieces' concatenated `ids`, `doc_ids` and `offsets`."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    return (
        packed.filter(F.col("sequence_id").isNotNull())
        .groupBy("sequence_id")
        .agg(parts)
        .select(
            "sequence_id",
            F.aggregate("parts.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)).alias(
                "ids"
            ),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )


def _is_gap() -> Column:
    return F.col("item").isNull()


def _count_by_size(state: DataFrame, capacity: int) -> np.ndarray:
    """Return size histograms of the pending pieces (row 0) and the gaps (row 1)."""
    counts = np.zeros((2, capacity + 1), np.int64)
    for is_gap, size, count in state.groupBy(_is_gap(), "size").count().collect():
        counts[int(is_gap), size] = count
    return counts


def _reverse_cumsum(values: np.ndarray) -> np.ndarray:
    return np.cumsum(values[::-1])[::-1]


def _min_new_sequences(piece_counts: np.ndarray, gap_counts: np.ndarray) -> int:
    """Return a lower bound on new sequences, from the total size and count of the longest pieces.

    Only pieces that fit in a sequence about as many times as the longest one are considered.
    Opening sequences for shorter ones this early would scatter pieces that could still fill gaps.
    """
    capacity = len(gap_counts) - 1
    per_sequence = capacity // np.flatnonzero(piece_counts)[-1]
    piece_counts = piece_counts * (
        np.arange(capacity + 1) > capacity // (per_sequence + 1 + per_sequence // 3)
    )
    excess = _reverse_cumsum(
        (piece_counts - gap_counts) * np.arange(capacity + 1)
    ).max()
    cumulative_pieces = _reverse_cumsum(piece_counts)
    cumulative_gaps = _reverse_cumsum(gap_counts)
    count_bounds = (
        -(
            (cumulative_gaps[size::size].sum() - cumulative_pieces[size])
            // (capacity // size)
        )
        for size in np.flatnonzero(piece_counts)
    )
    return int(max(0, -(-excess // capacity), *count_bounds))


def _match_pieces_to_gaps(
    state: DataFrame, piece_counts: np.ndarray, gap_counts: np.ndarray
) -> DataFrame:
    """Return the gaps, plus each piece with the `sequence_id` and size (`room`) of its matched gap.

    A gap has one slot (`seat`) for each time the longest pending piece fits in it, and at least
    one, so that short pieces do not need a round each. Gaps too small for any piece are dropped.
    """
    shortest, longest = np.flatnonzero(piece_counts)[[0, -1]].tolist()
    size = F.col("size").cast("int")
    slots_per_gap = np.maximum(np.arange(len(gap_counts)) // longest, 1)
    slots = F.sequence(
        F.lit(1), F.when(_is_gap(), long_array(slots_per_gap)[size]).otherwise(1)
    )
    exploded = state.filter(size >= shortest).withColumn("seat", F.explode(slots))
    sort_keys = F.desc("size"), F.asc_nulls_first("item"), F.desc("sequence_id"), "seat"
    ordered = with_global_position(exploded, *sort_keys)

    slots_before = long_array(_reverse_cumsum(gap_counts * slots_per_gap))[size]
    pieces_before = long_array(_reverse_cumsum(piece_counts) - piece_counts)[size]
    position = F.col("position")
    stack_height = F.when(_is_gap(), position - 2 * pieces_before).otherwise(
        2 * slots_before - position - 1
    )
    # Each stack height occurs at most twice per size, alternating between a slot and a piece.
    height_window = Window.partitionBy("height").orderBy("position")

    def get_gap_value(col_name: str) -> Column:
        return F.when(_is_gap(), F.col(col_name)).otherwise(
            F.lag(col_name).over(height_window)
        )

    return (
        ordered.withColumn("height", stack_height)
        .withColumns(
            {"sequence_id": get_gap_value("sequence_id"), "room": get_gap_value("size")}
        )
        .filter(F.col("seat") == 1)
    )


def _fill_gaps(matched: DataFrame, capacity: int) -> DataFrame:
    """Assign offsets to matched pieces in rank order and shrink each gap by the space used."""
    unmatched_key = F.when(F.col("sequence_id").isNull(), F.col("item"))
    running_window = Window.partitionBy("sequence_id", unmatched_key).orderBy(
        _is_gap(), "position"
    )
    used = F.sum(F.when(_is_gap(), 0).otherwise(F.col("size"))).over(running_window)
    remaining = F.col("room") - used
    return matched.select(
        F.when(_is_gap(), remaining).otherwise(F.col("size")).alias("size"),
        "item",
        "sequence_id",
        F.when(~_is_gap(), capacity - remaining - F.col("size")).alias("offset"),
    )
