"""Range-partition ordered groups of rows into contiguous shards, minimising the size of the largest shard.

Uses only built-in DataFrame functions. The cumulative group sizes stay distributed; the capacity search collects
only the few groups at candidate shard boundaries.
"""

from bisect import bisect_right
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from fitloom.functions.vectors import array_literal
from fitloom.llm.tables import (
    compute_partition_offset,
    nest_input_columns,
    unnest_input_columns,
)
from fitloom.operators.ordering import with_row_ids
from fitloom.runtime import materialize

_MAX_ROWS_PER_SLICE = 1_000_000
# One greedy pass checks every capacity that the next eight binary search steps could probe.
_CAPACITIES_PER_PASS = 2**8 - 1


def assign_shards(
    df: DataFrame, n_shards: int, group_key: Column, size: Column, tie_break: Column
) -> DataFrame:
    """Add ``shard`` (0-based) and ``slot`` (consecutive from 0 per shard), replacing columns with those names.

    Rows are ordered by ``group_key`` and then ``tie_break``. Groups are never split, and each shard is a range of
    consecutive groups. The assignment minimises the largest total ``size`` of any shard. Among optimal assignments,
    each boundary is placed closest to an even split of the remaining size.

    Null keys form a single group, which sorts first. A null or non-positive size counts as 1. Duplicate rows each get
    a slot. With fewer groups than shards the trailing shards are empty, and empty input gives an empty result.
    Row numbering for a very large group is spread across many tasks, even though it belongs to one shard.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1.")
    nested = nest_input_columns(
        df,
        key=group_key,
        size=F.greatest(size.cast("bigint"), F.lit(1)),
        tie_break=tie_break,
    )
    numbered = with_row_ids(nested, ["key", "tie_break"], "position")
    groups = _CumulativeGroupSizes(numbered)
    boundaries = _find_balanced_boundaries(
        groups, n_shards, _find_min_capacity(groups, n_shards)
    )

    shard_starts = array_literal(
        [1, *[group.position for group in groups.at(boundaries) if group]], "bigint"
    )
    shard = F.size(F.filter(shard_starts, lambda start: start <= F.col("position"))) - 1
    return unnest_input_columns(
        numbered,
        {"shard": shard, "slot": F.col("position") - F.get(shard_starts, shard)},
    )


def write_shards(sharded_df: DataFrame, folder: str) -> None:
    """Write rows to a new ``folder`` as Parquet, partitioned by shard, with each shard's part files in slot order."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(folder)


class _CumulativeGroupSizes:
    """Prefix sums of the ordered group sizes. Each group covers the offset range ``[start, end)``."""

    def __init__(self, numbered: DataFrame):
        n_partitions = int(
            numbered.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        rows_per_slice = min(
            numbered.count() // (8 * n_partitions) + 1, _MAX_ROWS_PER_SLICE
        )
        groups = numbered.groupBy("key").agg(
            F.sum("size").alias("size"), F.min("position").alias("position")
        )
        groups = materialize(
            groups.select(
                "size",
                "position",
                F.floor(F.col("position") / rows_per_slice).alias("slice"),
            )
        )
        slice_cumsum = F.sum("size").over(
            Window.partitionBy("slice").orderBy("position")
        )
        ends = groups.withColumn(
            "end",
            compute_partition_offset(groups, "slice", F.col("size")) + slice_cumsum,
        )
        self._spans = materialize(
            ends.select(
                (F.col("end") - F.col("size")).alias("start"), "end", "position"
            )
        )
        total, largest = groups.agg(F.sum("size"), F.max("size")).first()
        self.total = total or 0
        self.largest = largest or 0

    def at(self, offsets: Sequence[int]) -> list[Row | None]:
        """Return the group containing each offset, or None past the last group. Collects at most one row per offset."""
        in_range = sorted({offset for offset in offsets if offset < self.total})
        if not in_range:
            return [None] * len(offsets)
        start, end = F.col("start"), F.col("end")
        candidates = self._spans.where((end > in_range[0]) & (start <= in_range[-1]))
        matched_df = candidates.where(
            F.exists(
                array_literal(in_range, "bigint"), lambda x: (start <= x) & (x < end)
            )
        )
        groups = sorted(matched_df.collect())
        starts = [group.start for group in groups]
        return [
            groups[bisect_right(starts, offset) - 1] if offset < self.total else None
            for offset in offsets
        ]

    def last_borders(self, limits: Sequence[int]) -> list[int]:
        """Return the last group boundary at or before each limit."""
        return [group.start if group else self.total for group in self.at(limits)]

    def first_border(self, limit: int) -> int:
        """Return the first group boundary at or after ``limit``."""
        return self.at([limit - 1])[0].end if limit > 0 else 0


def _find_min_capacity(groups: _CumulativeGroupSizes, n_shards: int) -> int:
    avg_shard_size = -(-groups.total // n_shards)
    # A greedily filled shard is less than one group short of its capacity, so the upper bound is always feasible.
    low, high = max(avg_shard_size, groups.largest), avg_shard_size + groups.largest
    while low < high:
        steps = range(1, _CAPACITIES_PER_PASS + 1)
        capacities = sorted(
            {low + (high - low) * step // (_CAPACITIES_PER_PASS + 1) for step in steps}
        )
        for capacity, is_feasible in zip(
            capacities, _check_capacities(groups, n_shards, capacities)
        ):
            if is_feasible:
                high = capacity
                break
            low = capacity + 1
    return high


def _check_capacities(
    groups: _CumulativeGroupSizes, n_shards: int, capacities: Sequence[int]
) -> list[bool]:
    """Return, for each capacity, whether greedy packing fits all groups into ``n_shards`` shards."""
    boundaries = [0] * len(capacities)
    for _ in range(n_shards - 1):
        boundaries = groups.last_borders(
            [boundary + capacity for boundary, capacity in zip(boundaries, capacities)]
        )
    return [
        groups.total - boundary <= capacity
        for boundary, capacity in zip(boundaries, capacities)
    ]


def _find_balanced_boundaries(
    groups: _CumulativeGroupSizes, n_shards: int, capacity: int
) -> list[int]:
    """Return balanced shard boundaries within ``capacity``. Greedy packing would underfill the last shards."""
    # min_boundaries[n] is the first boundary after which the remaining groups still fit into n shards.
    min_boundaries = [groups.total]
    for _ in range(n_shards - 1):
        min_boundaries.append(groups.first_border(min_boundaries[-1] - capacity))

    boundaries, boundary = [], 0
    for n_remaining in range(n_shards - 1, 0, -1):
        target = boundary + (groups.total - boundary) // (n_remaining + 1)
        group, overflow_group = groups.at([target, boundary + capacity])
        if group is None:
            break
        split_before = (
            group.start > boundary and target - group.start <= group.end - target
        )
        max_boundary = overflow_group.start if overflow_group else groups.total
        boundary = min(
            max(
                group.start if split_before else group.end, min_boundaries[n_remaining]
            ),
            max_boundary,
        )
        boundaries.append(boundary)
    return boundaries
