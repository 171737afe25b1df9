"""Tokenisation and term weighting."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ASCII_WHITE_SPACE = " \t\n\x0b\x0c\r"


def tokenize(text: str) -> Column:
    """Lowercase ``text`` and split it on every ASCII whitespace character.

    As in MLlib's ``Tokenizer``, only trailing empty tokens are dropped; empty text yields one empty token and
    whitespace-only text yields none. Unlike ``Tokenizer``, null input returns null instead of failing the job.
    """
    trimmed = f"trim(TRAILING '{ASCII_WHITE_SPACE}' FROM {text})"
    return F.expr(
        rf"if({trimmed} = '' AND {text} != '', array(), split(lower({trimmed}), r'\s'))"
    )


def remove_empty_tokens(tokens: str | Column) -> Column:
    """Remove the empty tokens produced by consecutive or leading whitespace."""
    return F.array_remove(tokens, "")


def inverse_document_frequency(n_docs: Column, doc_freq: Column) -> Column:
    """Compute the smoothed IDF ``ln((n_docs + 1) / (doc_freq + 1))``, which is 0 for a term in every document."""
    return F.ln((n_docs + 1) / (doc_freq + 1))
