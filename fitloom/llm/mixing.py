"""Resample a corpus to target domain weights when a document can belong to several domains.

Each document gets a sampling rate: its expected number of copies. The rates are fitted by projected gradient descent
on the squared errors of the domains' expected token totals, each divided by the domain's available tokens. Under a
token-weighted distance between rates, the objective's curvature is at most 1, so the step size needs no tuning.
"""

import logging
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitloom.functions.vectors import array_literal
from fitloom.llm.tables import nest_input_columns, unnest_input_columns
from fitloom.runtime import materialize

logger = logging.getLogger(__name__)


def with_sampling_rates(
    df: DataFrame,
    weights: Sequence[float],
    token_share: float = 1.0,
    max_rate: float = 4.0,
    tolerance: float = 1e-4,
    max_steps: int = 50,
    use_up: bool = False,
) -> DataFrame:
    """Add a sampling ``rate`` between 0 and ``max_rate``, replacing any existing column of that name.

    Rows must have ``n_tokens`` and a ``membership`` array ordered like ``weights``. The target mixture size is
    ``token_share`` times the total token count, split in proportion to ``weights``. Gradient descent starts from
    uniform rates and stops when no domain's total changes by more than ``tolerance`` times the mixture size. Each
    step is one aggregation returning a value per domain. A rate depends only on its own row and those values, so
    no rows are shuffled.

    With ``use_up``, the mixture grows beyond ``token_share`` until the domain with the fewest tokens relative to its
    weight is exhausted. The target is never reduced, since a single document from a rare domain could otherwise
    cause nearly all others to be dropped. A warning is logged if the share is below 1 or the weights cannot be met.

    An infeasible target is approached as closely as the bounds allow. The weight of an empty domain is redistributed
    to the others, and a row with no domain keeps the initial rate. Nulls are treated as 0, duplicate rows are each
    counted and get the same rate, and empty input gives an empty result.
    """
    if min(weights) < 0 or sum(weights) <= 0 or token_share <= 0 or max_rate <= 0:
        raise ValueError(
            "Weights must not be negative or all 0, and token_share and max_rate must be positive."
        )
    membership = F.array(
        *[
            F.coalesce(F.get("membership", domain), F.lit(0.0))
            for domain in range(len(weights))
        ]
    )
    membership_df = materialize(
        nest_input_columns(
            df, n_tokens=F.coalesce("n_tokens", F.lit(0)), membership=membership
        )
    )
    *available_tokens, n_tokens = _compute_expected_tokens(
        membership_df, F.lit(1.0), len(weights)
    )
    is_present = np.array(available_tokens) >= 1
    effective_weights = np.array(weights) * is_present
    if use_up:
        token_share = _compute_max_token_share(
            np.array(available_tokens) / (n_tokens or 1),
            effective_weights,
            max_rate,
            token_share,
        )
    target_tokens = (
        token_share * n_tokens * effective_weights / (effective_weights.sum() or 1)
    )

    initial_rate = float(min(token_share, max_rate))
    steps = []
    expected_tokens = initial_rate * np.array(available_tokens)
    previous_tokens = np.inf
    while (
        len(steps) < max_steps
        and np.abs(expected_tokens - previous_tokens).max()
        > tolerance * token_share * n_tokens
    ):
        steps.append(
            is_present
            * (target_tokens - expected_tokens)
            / np.maximum(available_tokens, 1)
        )
        previous_tokens = expected_tokens
        expected_tokens = _compute_expected_tokens(
            membership_df,
            _build_rate_column(initial_rate, steps, max_rate),
            len(weights),
        )[:-1]
    return unnest_input_columns(
        membership_df, {"rate": _build_rate_column(initial_rate, steps, max_rate)}
    )


def n_copies(seed: int = 1) -> Column:
    """Return a row's copy count by unbiased stochastic rounding of its ``rate``, using a hash of its ``doc_id``."""
    uniform_draw = F.pmod(F.xxhash64("doc_id", "n_tokens", F.lit(seed)), 2**32) / 2**32
    return F.floor(F.col("rate") + uniform_draw).cast("int")


def sample_mixture(rates_df: DataFrame, seed: int = 1) -> DataFrame:
    """Sample the mixture by repeating each row `n_copies` times. The same seed gives the same rows on any cluster."""
    return nest_input_columns(
        rates_df, copy=F.explode(F.array_repeat(F.lit(0), n_copies(seed)))
    ).select("row.*")


def _compute_max_token_share(
    domain_shares: np.ndarray, weights: np.ndarray, max_rate: float, min_share: float
) -> float:
    """Return the share of all tokens at which the first domain is exhausted, or ``min_share`` if that is larger."""
    has_weight = weights > 0
    share = max_rate * float(
        np.min(
            domain_shares[has_weight] * weights.sum() / weights[has_weight], initial=1
        )
    )
    if share < min_share:
        logger.warning(
            "The weights are missed: supplies of %s reach a share of %.4f, not %s.",
            domain_shares,
            share,
            min_share,
        )
    elif share < 1:
        logger.warning(
            "Mixing a share of %.4f of the tokens, the most that supplies of %s allow.",
            share,
            domain_shares,
        )
    return max(share, min_share)


def _build_rate_column(
    initial_rate: float, steps: Sequence[np.ndarray], max_rate: float
) -> Column:
    """Build a row's rate by applying the gradient steps, clipping to [0, ``max_rate``] after each one."""

    def apply_step(rate: Column, step: Column) -> Column:
        delta = sum(
            F.col("membership")[domain] * step[domain]
            for domain in range(len(steps[0]))
        )
        return F.least(F.greatest(rate + delta, F.lit(0.0)), F.lit(float(max_rate)))

    return F.aggregate(
        F.array(*[array_literal(step.tolist()) for step in steps]),
        F.lit(initial_rate),
        apply_step,
    )


def _compute_expected_tokens(
    membership_df: DataFrame, rate: Column, n_domains: int
) -> np.ndarray:
    """Return each domain's expected token count at the given rates, followed by the total over all rows."""
    weighted_df = membership_df.select(
        "membership", (rate * F.col("n_tokens")).alias("tokens")
    )
    domain_totals = [
        F.sum(F.col("tokens") * F.col("membership")[domain])
        for domain in range(n_domains)
    ]
    return np.array(
        [
            total or 0.0
            for total in weighted_df.agg(*domain_totals, F.sum("tokens")).first()
        ]
    )
