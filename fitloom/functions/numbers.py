"""Parse and validate numeric strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal literal with optional exponent and type suffix, optionally padded with spaces or control characters.
NUMBER_PATTERN = r"\A[\x00-\x20]*+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?[dDfF]?[\x00-\x20]*+\z"


def to_number(text: str) -> Column:
    """Parse a finite decimal number, such as ``' 12 '``, ``'1e3'`` or ``'1d'``; return null otherwise.

    A plain cast would also accept hexadecimal, and incur an exception for every placeholder like ``'?'``.
    Neither starts with a digit from 1 to 9, so the many values that do can skip the regex check.
    """
    may_be_decimal = (
        f"{text} >= '1' AND {text} < ':' OR {text} RLIKE r'{NUMBER_PATTERN}'"
    )
    value = f"CASE WHEN {may_be_decimal} THEN try_cast({text} AS double) END"
    # Modulo infinity preserves finite values and turns an overflow into NaN; a comparison would parse twice.
    return F.expr(f"nanvl({value} % double('inf'), NULL)")


def is_number(text: str) -> Column:
    """Check whether `to_number` can parse ``text``. The result is never null."""
    return F.isnotnull(to_number(text))
