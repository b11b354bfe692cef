"""Pack pieces into as few fixed-size sequences as possible using bulk-synchronous best-fit bin packing.

Each superstep applies best-fit decreasing to all pieces in parallel rather than one at a time:

1. Range-partition and sort the pending pieces together with the gaps (free space) of open sequences, longest first.
2. Compute each row's level: a running sum of +1 per gap and -1 per piece, starting from the total of the preceding
   partitions. As in bracket matching, a piece's best fit (the smallest gap not taken by a higher-ranked piece) is the
   previous row on the same level. Each level has at most two rows per length, so skewed lengths can't overload a task.
3. A piece that is first on its level fits no available gap, and its level gives its rank among unmatched pieces. The
   highest-ranked ones open only as many new sequences as are guaranteed to be needed; the rest remain pending.
4. Assign offsets to each sequence's new pieces and emit its remaining capacity as a gap.

Only lengths and row IDs are shuffled, and only row counts per length and partition are collected to the driver.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tendermill.llm.columns import carried, named, unpack_carried_columns
from tendermill.storage.scratch import materialize

# Row kinds in the state DataFrame. For equal lengths, gaps sort before the pieces that can fill them.
_GAP, _WAITING, _PLACED = 0, 1, 2


@dataclass(frozen=True)
class _SuperstepPlan:
    """Global parameters shared by all tasks in a superstep."""

    runs: pa.Table
    new_sequences: int
    opening_pieces: int
    shortest_left: int
    longest_left: int


def _count_sequences_needed(
    n_pieces: np.ndarray, n_gaps: np.ndarray, capacity: int
) -> int:
    """Return the number of sequences to open for unmatched pieces, given piece and gap counts per length.

    Pieces longer than half the capacity are placed first, since their gaps can hold shorter pieces. Otherwise, return
    a lower bound, by volume and by count, on the sequences needed for pieces of each length or longer beyond the
    existing gaps that could hold them.
    """
    if n_over_half := n_pieces[capacity // 2 + 1 :].sum():
        return int(n_over_half)
    lengths = np.arange(capacity + 1)
    n_at_least = np.cumsum(n_pieces[::-1])[::-1]
    by_volume = np.cumsum(((n_pieces - n_gaps) * lengths)[::-1]).max() / capacity
    by_count = (
        (n_at_least[size] - n_gaps @ (lengths // size)) / (capacity // size)
        for size in np.flatnonzero(n_pieces)
    )
    return int(np.ceil(max(0, by_volume, *by_count)))


def _plan_superstep(state: DataFrame, capacity: int) -> _SuperstepPlan:
    """Plan a superstep from row counts per (range, length, kind). Collects at most partitions + 2 * capacity rows."""
    runs = (
        state.groupBy("range", "length", "kind")
        .agg(F.count("*").alias("rows"), F.min("position").alias("run_position"))
        .toArrow()
        .sort_by("run_position")
    )
    lengths = runs["length"].to_numpy()
    counts = runs["rows"].to_numpy()
    is_gap = runs["kind"].to_numpy() == _GAP
    levels = np.cumsum(np.append(0, np.where(is_gap, counts, -counts)))
    unmatched_per_run = -np.diff(np.minimum.accumulate(levels))
    unmatched, gaps = (
        np.bincount(lengths, n, capacity + 1).astype(int)
        for n in (unmatched_per_run, counts * is_gap)
    )

    new_sequences = _count_sequences_needed(unmatched, gaps, capacity)
    opening_pieces = new_sequences * (
        capacity // int(np.flatnonzero(unmatched).max(initial=1))
    )
    pending = np.flatnonzero(
        (unmatched > 0) & (np.cumsum(unmatched[::-1])[::-1] > opening_pieces)
    )
    runs = runs.drop_columns("rows").append_column("run_level", [levels[:-1]])
    return _SuperstepPlan(
        runs,
        new_sequences,
        opening_pieces,
        int(pending.min(initial=capacity)),
        int(pending.max(initial=0)),
    )


def _match_pieces_to_gaps(
    state: DataFrame, plan: _SuperstepPlan, next_id: int, capacity: int
) -> DataFrame:
    """Assign each piece its target ``sequence``, if any, and that sequence's ``free`` space. Gaps pass through."""
    runs = F.broadcast(state.sparkSession.createDataFrame(plan.runs))
    is_gap = F.col("kind") == _GAP
    index_in_run = F.col("position") - F.col("run_position")
    level = F.col("run_level") + F.when(is_gap, index_in_run + 1).otherwise(
        -index_in_run
    )

    gap = F.struct("sequence", "free")
    best_fit_gap = F.lag(gap).over(Window.partitionBy("level").orderBy("position"))
    rank = -F.col("level")
    new_gap = F.struct(
        (next_id + rank % max(plan.new_sequences, 1)).alias("sequence"),
        F.lit(capacity).alias("free"),
    )
    target = F.when(is_gap, gap).otherwise(
        F.coalesce(best_fit_gap, F.when(rank < plan.opening_pieces, new_gap))
    )
    with_levels = state.join(runs, ["range", "length", "kind"]).withColumn(
        "level", level
    )
    return with_levels.withColumn("target", target).select(
        "kind", "length", "rank", "row", "target.*"
    )


def _build_state_row(
    kind: Column, length: Column, rank: Column, **fields: Column
) -> Column:
    """Build a state row struct, filling omitted optional fields with null."""
    types = {"row": "long", "sequence": "long", "free": "int", "offset": "long"}
    optional = (
        fields.get(name, F.lit(None)).cast(type_name).alias(name)
        for name, type_name in types.items()
    )
    return F.struct(
        kind.alias("kind"),
        length.cast("int").alias("length"),
        rank.alias("rank"),
        *optional,
    )


def _update_state(matched: DataFrame, plan: _SuperstepPlan, capacity: int) -> DataFrame:
    """Compute the next state: placed pieces, pending pieces, and gaps large enough for a pending piece.

    A gap that fits several of the longest pending pieces is split into that many slots, so that short pieces don't
    each require a separate superstep.
    """
    is_piece = F.col("kind") != _GAP
    is_placed = F.col("sequence").isNotNull()
    window = Window.partitionBy(F.coalesce("sequence", -1 - F.col("row"))).orderBy(
        F.desc("length"), "rank", "row"
    )
    used = F.when(is_piece, F.col("length")).otherwise(0)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    allocated = matched.withColumns(
        {
            "free": (F.col("free") - F.sum(used).over(running_window)),
            "is_last": F.lead("kind").over(window).isNull(),
        }
    )

    free = F.col("free")
    sequence = F.col("sequence")
    slot_size = plan.longest_left or capacity
    n_slots = F.greatest(F.floor(free / slot_size), F.lit(1))

    def build_gap_row(slot: Column) -> Column:
        length = F.when(slot < n_slots, slot_size).otherwise(
            free - (slot - 1) * slot_size
        )
        return _build_state_row(
            F.lit(_GAP),
            length,
            F.xxhash64(sequence, slot),
            sequence=sequence,
            free=free,
        )

    kind = F.when(is_placed, _PLACED).otherwise(_WAITING)
    offset = capacity - free - F.col("length")
    piece = _build_state_row(
        kind,
        F.col("length"),
        F.col("rank"),
        row=F.col("row"),
        sequence=sequence,
        offset=offset,
    )
    has_usable_gap = is_placed & F.col("is_last") & (free >= plan.shortest_left)
    gaps = F.when(
        has_usable_gap, F.transform(F.sequence(F.lit(1), n_slots), build_gap_row)
    ).otherwise(F.array())
    return allocated.select(
        F.inline(F.concat(F.when(is_piece, F.array(piece)).otherwise(F.array()), gaps))
    )


def _compute_placements(initial_state: DataFrame, capacity: int) -> DataFrame:
    """Run supersteps until all pieces are placed, and return ``(row, sequence, offset)`` for each piece."""
    state, snapshots, next_id = initial_state, [], 0
    while True:
        sort_keys = (F.desc("length"), "kind", "rank", "row")
        sorted_state = state.repartitionByRange(*sort_keys).sortWithinPartitions(
            *sort_keys
        )
        state = materialize(
            sorted_state.withColumns(
                {
                    "range": F.spark_partition_id(),
                    "position": F.monotonically_increasing_id(),
                }
            )
        )
        snapshots.append(state)
        state = state.filter(F.col("kind") != _PLACED)
        plan = _plan_superstep(state, capacity)
        state = _update_state(
            _match_pieces_to_gaps(state, plan, next_id, capacity), plan, capacity
        )
        next_id += plan.new_sequences
        if not plan.longest_left:
            break
    placements = (
        df.filter(F.col("kind") == _PLACED).select("row", "sequence", "offset")
        for df in [*snapshots, state]
    )
    return reduce(DataFrame.union, placements)


def pack_sequences(
    pieces: DataFrame, capacity: int, length: str = "length", key: Sequence[str] = ()
) -> DataFrame:
    """Assign each row a zero-based ``sequence_id`` and an ``offset`` within that sequence.

    Sequences are filled contiguously from offset 0 up to at most ``capacity``, and pieces are never split. Ties in
    length are broken by a hash of the ``key`` columns, so a unique key makes the result independent of partitioning.
    Duplicate rows are placed separately. Rows whose length is null, below 1 or above the capacity get null placements.
    Empty input produces an empty result. Existing ``sequence_id`` and ``offset`` columns are overwritten.
    """
    rank = F.xxhash64(F.lit(0), *map(named, key)).alias("rank")
    row_id = F.monotonically_increasing_id().alias("row")
    indexed = materialize(
        pieces.select(
            carried(pieces.columns), named(length).alias("length"), rank, row_id
        )
    )
    piece = _build_state_row(
        F.lit(_WAITING), F.col("length"), F.col("rank"), row=F.col("row")
    )
    initial_state = (
        indexed.filter(F.col("length").between(1, capacity))
        .select(piece.alias("piece"))
        .select("piece.*")
    )
    placed = indexed.select("row", "carried").join(
        _compute_placements(initial_state, capacity), "row", "left"
    )
    return unpack_carried_columns(
        placed.withColumnRenamed("sequence", "sequence_id"), ["sequence_id", "offset"]
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces into one row per ``sequence_id``, with its token ``ids`` and piece ``offsets``."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces")
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    sequences = (
        packed.filter(F.col("sequence_id").isNotNull())
        .groupBy("sequence_id")
        .agg(pieces)
    )
    return sequences.select(
        "sequence_id",
        concatenated_ids.alias("ids"),
        F.col("pieces.offset").alias("offsets"),
    )
