"""Deterministic train/test splits and validation folds based on a hash of the row key.

Unlike a random split, assignments are stable when files, partitions or other rows change, and rows with equal keys
always get the same assignment. A ``seed`` selects a different deterministic split.
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

TRAIN = "train"
TEST = "test"


@dataclass(frozen=True)
class Split:
    """Split settings: the percentage of keys in the training set, its number of validation folds, and the seed."""

    train_percent: int
    n_folds: int = 2
    seed: int | None = None

    def __post_init__(self):
        if not 0 <= self.train_percent <= 100 or self.n_folds < 2:
            raise ValueError(
                "A split needs a training share from 0 to 100 percent, and at least two folds."
            )


def _key_hash_sql(key: str, seed: int | None) -> str:
    """Build SQL that converts the first eight MD5 hex digits of the key (``seed:key`` if seeded) to a bigint."""
    hash_input = f"string({key})" if seed is None else f"'{seed:d}:' || string({key})"
    return f"bigint(conv(substr(md5({hash_input}), 1, 8), 16, 10))"


def split_name(key: str, train_percent: int, seed: int | None = None) -> Column:
    """Assign ``'train'`` to ``train_percent`` percent of keys and ``'test'`` to the rest."""
    return F.expr(
        f"if({_key_hash_sql(key, seed)} % 100 < {train_percent}, '{TRAIN}', '{TEST}')"
    )


def key_percent_bucket(key: str, bucket_percent: int) -> Column:
    """Return the lowest ``train_percent``, in multiples of ``bucket_percent``, whose training set includes the key."""
    return F.expr(
        f"int({_key_hash_sql(key, None)} % 100 DIV {bucket_percent} + 1) * {bucket_percent}"
    )


def fold_number(key: str, n_folds: int, seed: int | None = None) -> Column:
    """Return the key's validation fold, from 0 to ``n_folds - 1``."""
    return F.expr(f"int({_key_hash_sql(key, seed)} % {n_folds})")
