"""Arithmetic on feature vectors held as ``array<double>``."""

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Up to this width, arithmetic is unrolled per element and compiled by whole-stage codegen.
# Wider vectors would exceed the JVM's JIT size limit, so they use higher-order functions, which Spark interprets.
_MAX_UNROLLED_WIDTH = 16


def array_literal(values: Sequence, element_type: str = "double") -> Column:
    """Build an array literal, sent to the JVM as one JSON string instead of element by element."""
    return F.from_json(F.lit(json.dumps(values)), f"array<{element_type}>")


def array_sql(values: Sequence[float]) -> str:
    """A short constant ``array<double>`` as SQL text."""
    elements = ", ".join(f"double('{value!r}')" for value in map(float, values))
    return f"array({elements})"


def squared_distance(left: str, right: str, width: int) -> Column:
    """Compute the squared Euclidean distance between two arrays of ``width`` doubles, given as SQL expressions."""
    if width <= _MAX_UNROLLED_WIDTH:
        return F.expr(
            " + ".join(
                f"pow(get({left}, {i}) - get({right}, {i}), 2)" for i in range(width)
            )
        )
    squared_diffs = f"zip_with({left}, {right}, (a, b) -> pow(a - b, 2))"
    return F.expr(f"aggregate({squared_diffs}, 0D, (total, square) -> total + square)")


def standardize_vector(
    vector: Column, means: Sequence[float | None], stds: Sequence[float | None]
) -> Column:
    """Convert each element of ``vector`` to a z-score, or to 0 where the standard deviation is 0."""
    feature_stats = enumerate(zip(means, stds, strict=True))
    return F.array(
        *[
            F.lit(0.0) if std == 0 else (F.get(vector, i) - mean) / std
            for i, (mean, std) in feature_stats
        ]
    )


def is_valid_vector(vector: str, width: int) -> Column:
    """Check whether ``vector`` has exactly ``width`` elements, all non-null and finite."""
    # Spark orders NaN above infinity, so the comparison also excludes NaN.
    return F.expr(
        f"size({vector}) = {width} AND forall({vector}, x -> abs(x) < double('inf'))"
    )
