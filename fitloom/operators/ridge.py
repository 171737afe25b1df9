"""Ridge regression on standardised features.

With an unpenalised intercept, the model minimises the sum of squared errors plus ``reg_param * (n - 1) / s`` times
the sum of squared coefficients, where ``s`` is the population standard deviation of the label over the ``n``
training rows. This is equivalent to MLlib's ``StandardScaler`` followed by ``LinearRegression``. Models with few
features are solved from `Moments`, so fitting any number of them takes one scan of the data.
"""

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitloom.operators.kernels import (
    from_matrix,
    residual_scatter,
    solve_ridge,
    to_matrix,
)
from fitloom.operators.moments import Moments, compute_grouped_moments, merge_moments
from fitloom.runtime import cached

DEFAULT_REG_PARAM = 1.0

RIDGE_SCHEMA = (
    "label string, features array<string>, intercept double, coefficients array<double>, "
    "raw_intercept double, raw_coefficients array<double>"
)

# Errors within this relative tolerance differ only by rounding and are treated as ties.
_TIE_TOLERANCE = 1e-12

logger = logging.getLogger(__name__)


@dataclass(frozen=True, eq=False)
class RidgeModel:
    """A linear model with coefficients for both standardised and unscaled (``raw_*``) features."""

    label: str
    features: tuple[str, ...]
    intercept: float
    coefficients: list[float]
    raw_intercept: float
    raw_coefficients: list[float]

    def prediction(self) -> Column:
        """Return an expression that predicts the label from the unscaled feature columns."""
        terms = (
            F.col(name) * slope
            for name, slope in zip(self.features, self.raw_coefficients)
        )
        return sum(terms, F.lit(self.raw_intercept))

    def terms(self) -> list[tuple[str, float, float]]:
        """Return the name, standardised coefficient and raw coefficient of the intercept and each feature."""
        return [
            ("intercept", self.intercept, self.raw_intercept),
            *zip(self.features, self.coefficients, self.raw_coefficients),
        ]

    def squared_error(self, moments: Moments) -> float:
        """Return the sum of squared errors on the dataset summarised by ``moments``."""
        moments = moments.select([*self.features, self.label])
        slopes = np.array(self.raw_coefficients)
        mean_error = (
            moments.means[-1] - self.raw_intercept - slopes @ moments.means[:-1]
        )
        return float(
            residual_scatter(moments.scatter, slopes) + moments.n_rows * mean_error**2
        )

    def rmse(self, moments: Moments) -> float:
        return math.sqrt(self.squared_error(moments) / moments.n_rows)

    def r2(self, moments: Moments) -> float | None:
        """Return the coefficient of determination, or None if the label is constant."""
        total_sum_of_squares = moments.select([self.label]).scatter.item()
        return (
            1 - self.squared_error(moments) / total_sum_of_squares
            if total_sum_of_squares > 0
            else None
        )


def fit_ridge(
    moments: Moments,
    features: Sequence[str],
    label: str,
    reg_param: float = DEFAULT_REG_PARAM,
) -> RidgeModel:
    """Fit a ridge model from ``moments``. A constant feature or label gives zero coefficients.

    Values that overflow when squared give NaN coefficients and a warning that lists the affected columns.
    """
    moments = moments.select([*features, label])
    if overflowed := [
        name
        for name, std in zip(moments.columns, moments.stds)
        if not math.isfinite(std)
    ]:
        logger.warning(
            "No model can be fitted: values of %s are too large.", ", ".join(overflowed)
        )
    (coefficients,), (slopes,) = solve_ridge(
        np.array([moments.n_rows]), moments.scatter[None], reg_param
    )
    mean_label = float(moments.means[-1])
    return RidgeModel(
        label=label,
        features=tuple(features),
        intercept=mean_label,
        coefficients=coefficients.tolist(),
        raw_intercept=mean_label - float(slopes @ moments.means[:-1]),
        raw_coefficients=slopes.tolist(),
    )


def argmin_with_tolerance(errors: Sequence[float]) -> int:
    """Return the index of the lowest error, taking the first in a tie. NaN ranks last."""
    values = [math.inf if math.isnan(error) else error for error in errors]
    return next(
        i
        for i, error in enumerate(values)
        if math.isclose(error, min(values), rel_tol=_TIE_TOLERANCE)
    )


def cross_validate_ridge(
    folds: Sequence[Moments], features: Sequence[str], label: str, reg_param: float
) -> list[float]:
    """Return each fold's RMSE for a model scaled and fitted on the other folds."""
    errors = []
    for held_out in folds:
        train_moments = merge_moments([fold for fold in folds if fold is not held_out])
        errors.append(
            fit_ridge(train_moments, features, label, reg_param).rmse(held_out)
        )
    return errors


def run_forward_selection(
    moments: Moments,
    candidates: Sequence[str],
    label: str,
    reg_param: float = DEFAULT_REG_PARAM,
) -> list[tuple[str, float]]:
    """Return all candidate features in greedy selection order, each with the model's RMSE after adding it."""
    selected: dict[str, float] = {}
    while remaining := [name for name in candidates if name not in selected]:
        errors = [
            fit_ridge(moments, [*selected, name], label, reg_param).rmse(moments)
            for name in remaining
        ]
        best_index = argmin_with_tolerance(errors)
        selected[remaining[best_index]] = errors[best_index]
    return list(selected.items())


def fit_ridge_per_group(
    df: DataFrame,
    keys: Sequence[str],
    features: Sequence[str],
    label: str,
    reg_param: float = DEFAULT_REG_PARAM,
) -> DataFrame:
    """Fit one model per group, returning its ``n_rows``, ``intercept``, ``b_<feature>`` and training ``r2``.

    Each group is reduced to its moments by map-side aggregation, so skewed group sizes do not matter. The
    small linear systems are solved on the executors in batches of thousands.
    """
    n_columns = len(features) + 1

    @F.arrow_udf("coefficients array<double>, squared_error double")
    def solve(n_rows: pa.Array, scatter: pa.Array) -> pa.Array:
        matrices = to_matrix(scatter).reshape(-1, n_columns, n_columns)
        coefficients, slopes = solve_ridge(n_rows.to_numpy(), matrices, reg_param)
        results = [
            from_matrix(coefficients),
            pa.array(residual_scatter(matrices, slopes)),
        ]
        return pa.StructArray.from_arrays(results, ["coefficients", "squared_error"])

    fitted_df = compute_grouped_moments(df, keys, [*features, label]).withColumn(
        "fit", solve("n_rows", "scatter")
    )
    return fitted_df.select(
        *keys,
        "n_rows",
        F.element_at("means", -1).alias("intercept"),
        *[
            F.col("fit.coefficients")[i].alias(f"b_{name}")
            for i, name in enumerate(features)
        ],
        (1 - F.try_divide("fit.squared_error", F.element_at("scatter", -1))).alias(
            "r2"
        ),
    )


def score_sparse_ridge(
    train_df: DataFrame,
    df: DataFrame,
    vector_col: str,
    label: str,
    reg_param: float = DEFAULT_REG_PARAM,
) -> DataFrame:
    """Fit on a wide, sparse ``vector_col`` of ``train_df`` and add ``score`` to ``df``; null if ``train_df`` is empty.

    MLlib builds the normal equations from the non-zero entries and standardises the equations instead
    of the rows, so the vectors stay sparse.
    """
    estimator = LinearRegression(
        featuresCol=vector_col,
        labelCol=label,
        predictionCol="score",
        regParam=reg_param,
        solver="normal",
        aggregationDepth=3,
    )
    with cached(train_df.select(vector_col, label)) as cached_df:
        if cached_df.count() == 0:
            return df.withColumn("score", F.lit(None).cast("double"))
        return estimator.fit(cached_df).transform(df)
