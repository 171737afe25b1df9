"""Standardisation of feature vectors to mean 0 and sample standard deviation 1."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitloom.functions.vectors import standardize_vector

SCALER_SCHEMA = "n_rows bigint, means array<double>, stds array<double>"


@dataclass(frozen=True)
class Scaler:
    """The mean and sample standard deviation of each feature; all None if fitted on an empty dataset."""

    n_rows: int
    means: list[float | None]
    stds: list[float | None]

    def scale(self, vector: Column) -> Column:
        """Standardise ``vector``. A feature that was constant during fitting always maps to 0."""
        return standardize_vector(vector, self.means, self.stds)

    def describe(self, features: Sequence[str]) -> list[dict]:
        """Return the name, mean and standard deviation of each feature, for reporting."""
        return [
            {"feature": name, "mean": mean, "std": std}
            for name, mean, std in zip(features, self.means, self.stds)
        ]

    def restore(self, scaled: Sequence[float]) -> list[float]:
        """Inverse-transform a standardised vector to the original feature units."""
        return [
            mean + value * std
            for value, mean, std in zip(scaled, self.means, self.stds, strict=True)
        ]


def fit_scaler(
    df: DataFrame, vector: Column, n_dims: int, copies: Column | None = None
) -> Scaler:
    """Learn the scaling of an ``array<double>`` of ``width`` elements in one pass.

    ``copies`` tells how many equal rows each row stands for.
    """
    weight = F.lit(1.0) if copies is None else copies.cast("double")
    metrics = Summarizer.metrics("mean", "variance", "min", "max").summary(
        array_to_vector(vector), weight
    )
    # Summarizer fails on empty input; grouping by a constant key yields no groups in that case instead.
    groups = (
        df.groupBy(F.lit(True))
        .agg(metrics, F.sum(weight), F.sum(weight * weight))
        .collect()
    )
    if not groups:
        return Scaler(0, [None] * n_dims, [None] * n_dims)

    _, summary, n_rows, squared_weights = groups[0]
    mean, variance, minimum, maximum = (metric.toArray() for metric in summary)
    # MLlib's variance assumes reliability weights; frequency weights need a denominator of n - 1.
    sum_of_squares = variance * max(n_rows - squared_weights / n_rows, 0.0)
    std = np.sqrt(sum_of_squares / max(n_rows - 1, 1))
    varies = minimum < maximum
    return Scaler(
        int(n_rows),
        np.where(varies, mean, minimum).tolist(),
        np.where(varies, std, 0.0).tolist(),
    )


def standardize_wide(df: DataFrame, vector_col: str, output_col: str) -> DataFrame:
    """Add a wide ``array<double>`` in standard units, by MLlib's compiled loop instead of an interpreted one."""
    if df.isEmpty():
        return df.withColumn(output_col, F.col(vector_col))
    vectors = df.withColumn("_unscaled", array_to_vector(vector_col))
    scaled = (
        StandardScaler(inputCol="_unscaled", outputCol=output_col, withMean=True)
        .fit(vectors)
        .transform(vectors)
    )
    return scaled.select(*df.columns, vector_to_array(output_col).alias(output_col))
