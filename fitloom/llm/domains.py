"""A naive Bayes classifier that estimates a text's membership in each domain from hashed byte 4-grams."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitloom.llm.ragged import Ragged, iter_slices, to_struct_array, iter_text_slices
from fitloom.llm.tables import with_udf_fields
from fitloom.llm.tokens import broadcast_encoder

_BUCKET_BITS = 16
# A prime near 2**32 divided by the golden ratio, which distributes n-grams evenly across hash buckets.
_HASH_MULTIPLIER = np.uint32(2654435761)
_BYTES_PER_WINDOW = 200
# Each byte appears in four overlapping n-grams, which naive Bayes would otherwise count as independent evidence.
_NGRAM_BYTES = 4


@dataclass(frozen=True)
class DomainClassifier:
    """Fitted classifier. ``log_likelihoods`` has one row per domain, plus a final row for all other labels."""

    domains: tuple[str, ...]
    log_priors: np.ndarray
    log_likelihoods: np.ndarray

    def with_membership(
        self, docs: DataFrame, tokenizer_file: str | None = None
    ) -> DataFrame:
        """Add ``n_tokens`` (including the EOS token) and per-domain ``membership``, computed on the full text.

        Membership is the mean posterior over the text's windows, so a text split evenly between two domains scores
        0.5 for each. The remaining probability mass belongs to other labels. A null or empty text has one token and
        uses the priors as its membership. Rows are scored independently; existing columns with these names are replaced.
        """
        encoder = broadcast_encoder(tokenizer_file)

        def profile_texts(texts: pa.Array) -> pa.Array:
            return to_struct_array(
                n_tokens=encoder()(texts).lengths + 1, membership=self.membership(texts)
            )

        @F.arrow_udf("n_tokens bigint, membership array<double>")
        def profile_udf(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [profile_texts(chunk) for chunk in iter_text_slices(texts)]
            )

        return with_udf_fields(docs, profile_udf, "text")

    def membership(self, texts: pa.Array) -> pa.Array:
        buckets = _buckets(texts)
        windows, sizes = buckets.windows(_BYTES_PER_WINDOW)
        scores = np.column_stack(
            [
                windows.sums(log_probs[windows.values])
                for log_probs in self.log_likelihoods
            ]
        )
        posteriors = _softmax(self.log_priors + scores / _NGRAM_BYTES)
        memberships = (
            sizes.sums(posteriors * sizes.values[:, None])
            / np.maximum(buckets.lengths, 1)[:, None]
        )
        memberships[buckets.lengths == 0] = _softmax(self.log_priors)
        return Ragged(
            memberships[:, :-1].ravel(), len(self.domains) * np.arange(len(texts) + 1)
        ).to_lists()


def fit_domain_classifier(
    labelled_df: DataFrame, domains: Sequence[str]
) -> DomainClassifier:
    """Fit on all rows of a table with ``text`` and ``domain``. Only one count per class and bucket is collected.

    Rows with a null label or no text are ignored, and duplicate rows each count. A domain without examples
    is never predicted; with no examples at all, membership is zero for every domain.
    """
    n_classes = len(domains) + 1
    n_buckets = 2**_BUCKET_BITS

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(n_classes * n_buckets, np.int64)
        for batch in batches:
            for rows in iter_slices(batch["text"]):
                buckets = _buckets(batch["text"][rows])
                flat_idx = (
                    np.repeat(
                        batch["label"][rows].to_numpy() * n_buckets, buckets.lengths
                    )
                    + buckets.values
                )
                totals += np.bincount(flat_idx, minlength=len(totals))
        yield pa.record_batch(
            {"cell": np.flatnonzero(totals), "n_runs": totals[totals > 0]}
        )

    position = F.array_position(
        F.array(*map(F.lit, domains)), F.col("domain").cast("string")
    )
    examples = labelled_df.select(
        "text", F.pmod(position - 1, n_classes).alias("label")
    ).dropna()
    cell_counts = (
        examples.mapInArrow(count_ngrams, "cell bigint, n_runs bigint")
        .groupBy("cell")
        .sum("n_runs")
        .toArrow()
    )
    counts = np.zeros((n_classes, n_buckets))
    counts.flat[cell_counts[0].to_numpy()] = cell_counts[1].to_numpy()

    totals = counts.sum(axis=1)
    # Smooth towards the pooled frequencies; additive smoothing would bias unseen n-grams towards small classes.
    pooled_freqs = (counts.sum(axis=0) + 1) / (totals.sum() + n_buckets)
    likelihoods = 0.99 * counts / np.maximum(totals, 1)[:, None] + 0.01 * pooled_freqs
    if not totals.any():
        totals[-1] = 1
    log_priors = np.log(totals, out=np.full(n_classes, -np.inf), where=totals > 0)
    return DomainClassifier(
        tuple(domains), log_priors, np.log(likelihoods).astype(np.float32)
    )


def _buckets(texts: pa.Array) -> Ragged:
    """Return the hash bucket of the n-gram ending at each byte. N-grams at the start of a text are shorter."""
    data = Ragged.from_binary(texts)
    padded = np.concatenate(
        [np.zeros(_NGRAM_BYTES - 1, np.uint8), data.values, np.zeros(1, np.uint8)]
    )
    ngrams = np.ndarray(len(data.values), ">u4", padded, strides=1).astype(np.uint32)
    for position in range(_NGRAM_BYTES - 1):
        ngrams[data.bounds[:-1][data.lengths > position] + position] &= np.uint32(
            256 ** (position + 1) - 1
        )
    return Ragged(
        (ngrams * _HASH_MULTIPLIER >> np.uint32(32 - _BUCKET_BITS)).astype(np.intp),
        data.bounds,
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
