"""A keyed Parquet table with exactly-once upserts from micro-batches."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.operators.joins import MAX_BROADCAST_BYTES, estimate_broadcast_bytes
from fitloom.sources.versions import VersionedTable, Version


@dataclass(frozen=True)
class MergeStrategy:
    """Defines how rows with the same ``keys`` are merged into one."""

    keys: Sequence[str]
    combine: Callable[[DataFrame, list[str]], DataFrame]

    def __call__(self, df: DataFrame) -> DataFrame:
        return self.combine(
            df, [column for column in df.columns if column not in self.keys]
        )


def merge_by_sum(keys: Sequence[str]) -> MergeStrategy:
    """Return a strategy that groups by ``keys`` and sums the non-key columns."""
    return MergeStrategy(
        keys,
        lambda df, value_cols: df.groupBy(*keys).agg(
            *[F.sum(name).alias(name) for name in value_cols]
        ),
    )


def merge_by_max(keys: Sequence[str]) -> MergeStrategy:
    """Return a strategy that keeps the maximum row per key, comparing non-key columns from left to right."""

    def combine(df: DataFrame, value_cols: list[str]) -> DataFrame:
        return (
            df.groupBy(*keys)
            .agg(F.max(F.struct(*value_cols)).alias("greatest"))
            .select(*keys, "greatest.*")
        )

    return MergeStrategy(keys, combine)


class MergeOnReadTable:
    """A table stored as a snapshot plus per-batch deltas, combined by key using ``merge_strategy``.

    A batch writes only its own delta, so its cost does not grow with the table. Once ``max_changes``
    deltas have accumulated, the next batch compacts them into a new snapshot. ``merge_strategy`` must be
    commutative and associative, which makes the result independent of how rows were batched.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        merge_strategy: MergeStrategy,
        max_changes: int = 0,
    ):
        self._merge = merge_strategy
        self._max_changes = max_changes
        self._snapshots = VersionedTable(spark, f"{folder}/snapshots", schema)
        self._changes = VersionedTable(spark, f"{folder}/changes", schema)

    def upsert(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge a batch into the table. It builds on earlier batches only, so retries are idempotent."""
        versions = self._parts(before=batch_id)
        if not versions:
            self._snapshots.store(batch_id, self._merge(batch_df))
            return
        delta_df = self._changes.store(batch_id, batch_df)
        if len(versions) > self._max_changes:
            self._snapshots.store(
                batch_id,
                self._updated(
                    versions[0], delta_df.union(self._changes.read(versions[1:]))
                ),
            )
            # Retain the versions just compacted for one more cycle, since readers may still be using them.
            self._snapshots.retire(before=versions[0].number)
            self._changes.retire(before=versions[0].number)

    def read(self) -> DataFrame:
        """Return the current table contents, with one row per key."""
        versions = self._parts()
        return (
            self._updated(versions[0], self._changes.read(versions[1:]))
            if versions[1:]
            else self._snapshots.read(versions)
        )

    def _updated(self, snapshot: Version, delta_df: DataFrame) -> DataFrame:
        """Merge deltas into a snapshot. Unmatched rows skip the shuffle if the changed keys can be broadcast."""
        snapshot_df = self._snapshots.read([snapshot])
        delta_keys_df = delta_df.select(*self._merge.keys)
        if (
            delta_keys_df.agg(estimate_broadcast_bytes(delta_keys_df)).first()[0] or 0
        ) > MAX_BROADCAST_BYTES:
            return self._merge(snapshot_df.union(delta_df))
        join_condition = [
            snapshot_df[key].eqNullSafe(delta_keys_df[key]) for key in self._merge.keys
        ]
        matched_df, unmatched_df = (
            snapshot_df.join(F.broadcast(delta_keys_df), join_condition, how)
            for how in ("left_semi", "left_anti")
        )
        return unmatched_df.unionByName(self._merge(matched_df.union(delta_df)))

    def _parts(self, before: float = math.inf) -> list[Version]:
        """Return the latest snapshot version, followed by the deltas written after it."""
        snapshot = self._snapshots.latest(before)
        if snapshot is None:
            return []
        deltas = self._changes.newest_first(before)
        return [
            snapshot,
            *takewhile(lambda delta: delta.number > snapshot.number, deltas),
        ]
