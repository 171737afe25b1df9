"""Binary encoding of categorical values. Nulls are preserved, so a missing value is never mistaken for a class."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def contains_flag(text: str, needle: str) -> Column:
    """Return 1.0 if ``text`` contains ``needle``, else 0.0."""
    return F.expr(text).contains(needle).cast("double")


def equals_flag(text: str, value: str) -> Column:
    """Return 1.0 if ``text`` equals ``value``, else 0.0."""
    return (F.expr(text) == value).cast("double")


def binary_code(text: str, first: str) -> Column:
    """Encode ``first`` as 1.0 and any other value as 2.0. Matching is case- and whitespace-sensitive."""
    return F.when(
        F.isnotnull(F.expr(text)), F.when(F.expr(text) == first, 1.0).otherwise(2.0)
    )


def predicted_label(probability: str, threshold: float = 0.5) -> Column:
    """Return 1.0 if ``probability`` exceeds ``threshold``, else 0.0."""
    return F.expr(f"double({probability} > {threshold}D)")
