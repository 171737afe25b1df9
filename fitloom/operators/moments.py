"""Sufficient statistics for linear models: counts, means and co-moments.

They are computed in one scan with map-side aggregation and can be merged across datasets, so fitting,
scoring, cross-validation, feature selection and incremental refits never rescan the data.
"""

from collections import defaultdict
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

MOMENTS_SCHEMA = "n_rows bigint, means array<double>, scatter array<double>"

_PARTS_PER_BUNDLE = 7


@dataclass(frozen=True, eq=False)
class Moments:
    """The row count, column means and scatter matrix (summed products of deviations) of a non-empty dataset."""

    columns: tuple[str, ...]
    n_rows: int
    means: np.ndarray
    scatter: np.ndarray

    @classmethod
    def from_row(cls, row: Row, columns: Sequence[str]) -> "Moments":
        scatter = np.reshape(row.scatter, (len(columns), len(columns)))
        return cls(tuple(columns), row.n_rows, np.array(row.means), scatter)

    def to_row(self) -> Row:
        return Row(
            n_rows=self.n_rows,
            means=self.means.tolist(),
            scatter=self.scatter.ravel().tolist(),
        )

    @property
    def stds(self) -> np.ndarray:
        """The sample standard deviations; 0 for a constant column or a single row."""
        return np.sqrt(np.diag(self.scatter) / max(self.n_rows - 1, 1))

    def select(self, columns: Sequence[str]) -> "Moments":
        indices = [self.columns.index(column) for column in columns]
        return Moments(
            tuple(columns),
            self.n_rows,
            self.means[indices],
            self.scatter[np.ix_(indices, indices)],
        )

    def merge(self, other: "Moments") -> "Moments":
        """Return the combined moments of both datasets (Chan, Golub and LeVeque, 1979)."""
        n_rows = self.n_rows + other.n_rows
        delta = other.means - self.means
        scatter = (
            self.scatter
            + other.scatter
            + np.outer(delta, delta) * (self.n_rows * other.n_rows / n_rows)
        )
        return Moments(
            self.columns, n_rows, self.means + delta * (other.n_rows / n_rows), scatter
        )

    def correlation(self, first: str, second: str) -> float | None:
        """Return the Pearson correlation of two columns, or None if either is constant."""
        (xx, xy), (_, yy) = self.select([first, second]).scatter
        return float(xy / np.sqrt(xx * yy)) if xx > 0 and yy > 0 else None


def merge_moments(partials: Collection[Moments]) -> Moments | None:
    """Merge partial moments into one; returns None if there are none."""
    return reduce(Moments.merge, partials) if partials else None


def compute_grouped_moments(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return one row per non-empty group, with its ``keys`` and the `MOMENTS_SCHEMA` of non-null double ``columns``.

    A constant column gets its exact value as mean and exact zeros in the scatter matrix. Plain sums would
    leave rounding errors there, which standardisation would amplify.
    """
    # Aggregate each matrix row as a separate group; a single aggregate would be too wide for Spark's codegen.
    matrix_rows = (
        df.select(
            *keys,
            *columns,
            F.posexplode(F.array(*columns)).alias("_position", "_value"),
        )
        .groupBy(*keys, "_position")
        .agg(
            F.expr("count(*) AS n_rows"),
            F.expr("min(_value) < max(_value) AS varies"),
            F.expr("if(min(_value) < max(_value), avg(_value), min(_value)) AS mean"),
            F.array(*[F.regr_sxy("_value", column) for column in columns]).alias(
                "products"
            ),
        )
    )
    scatter = "transform(matrix, x -> zip_with(x.products, matrix, (xy, y) -> if(x.varies AND y.varies, xy, 0D)))"
    return (
        matrix_rows.groupBy(*keys, "n_rows")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(_position, varies, mean, products))) AS matrix"
            )
        )
        .selectExpr(
            *keys, "n_rows", "matrix.mean AS means", f"flatten({scatter}) AS scatter"
        )
    )


def compute_total_moments(df: DataFrame, columns: Sequence[str]) -> Moments | None:
    """Return the moments of all rows, or None if ``df`` is empty."""
    totals = compute_grouped_moments(df, [], columns).collect()
    return Moments.from_row(totals[0], columns) if totals else None


def collect_moments_by_key(
    df: DataFrame, key: str, columns: Sequence[str]
) -> dict[object, Moments]:
    """Collect the moments for each value of ``key``, which must have low cardinality, such as a split or fold."""
    groups = compute_grouped_moments(df, [key], columns).collect()
    return {row[key]: Moments.from_row(row, columns) for row in groups}


def collect_moments_by_each_key(
    df: DataFrame, keys: Sequence[Column], columns: Sequence[str]
) -> list[dict]:
    """Like `collect_moments_by_key`, for many two-valued ``keys`` in one scan.

    Rows are grouped by a small batch of keys at a time, and those groups are then merged per key. Each row is
    therefore aggregated once per batch instead of once per key.
    """
    batches = [
        F.array(*keys[start : start + _PARTS_PER_BUNDLE])
        for start in range(0, len(keys), _PARTS_PER_BUNDLE)
    ]
    batched_df = df.select(
        *columns, F.posexplode(F.array(*batches)).alias("bundle", "values")
    )
    partials = [defaultdict(list) for _ in keys]
    for group in compute_grouped_moments(
        batched_df, ["bundle", "values"], columns
    ).collect():
        for index, value in enumerate(
            group["values"], start=group.bundle * _PARTS_PER_BUNDLE
        ):
            partials[index][value].append(Moments.from_row(group, columns))
    return [
        {value: merge_moments(moments) for value, moments in by_value.items()}
        for by_value in partials
    ]
