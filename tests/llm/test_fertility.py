import math
import random
from collections import Counter

import pytest
import sentencepiece

from fitloom.llm import queries
from fitloom.llm.fertility import apply_quality_rules
from fitloom.llm.tokens import resolve_vocabulary_path
from fitloom.runtime import create_local_df
from tests.llm import corpus
from tests.support import assert_rows

COUNT_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def expected_counts(doc_id: int | None, text: str | None) -> tuple:
    words = corpus.split_words(text)
    lines = [line for line in (text or "").split("\n") if corpus.split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeated = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(words) < 20 or 100 * n_repeated > 30 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def generate_gibberish(seed: int, alphabet: str) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(alphabet, k=5)) for _ in range(80))


def test_counts_for_edge_case_documents(odd_docs, no_docs):
    result_df = apply_quality_rules(odd_docs)
    expected = [expected_counts(*row[:2]) for row in corpus.EDGE_CASE_ROWS]
    assert_rows(
        result_df.select(*COUNT_COLUMNS, "band", "kept"),
        [(*row, None, not row[-1]) for row in expected],
    )
    assert apply_quality_rules(no_docs).collect() == []


def test_token_metrics_match_sentencepiece(spark):
    text = "The quick fox, the quick 🦊 and Ꙭ"
    model = sentencepiece.SentencePieceProcessor(
        model_file=resolve_vocabulary_path("piece_bpe_32k.model")
    )
    ids = model.encode(text)
    entropy = -sum(
        n / len(ids) * math.log2(n / len(ids)) for n in Counter(ids).values()
    )
    (row,) = apply_quality_rules(corpus.create_documents(spark, {1: text})).collect()
    assert row.chars_per_piece == pytest.approx(len(text.replace(" ", "")) / len(ids))
    assert row.fallback_share == pytest.approx(sum(map(model.is_byte, ids)) / len(ids))
    assert (row.token_entropy, row.entropy_ratio) == pytest.approx(
        (entropy, entropy / math.log2(len(ids)))
    )
    assert row.script == "Latin" and row.fallback_share > 0


def test_bands_are_per_language_with_script_fallback(spark):
    greek = "αβγδεζηθικλμνξοπρστυφχψω"
    rng = random.Random(1)
    baseline = [(doc_id, corpus.generate_prose(doc_id), "en") for doc_id in range(40)]
    baseline += [
        (doc_id, generate_gibberish(doc_id, greek), "el") for doc_id in range(40, 80)
    ]
    cases = {
        (100, generate_gibberish(100, greek), "en"): ("lang en", "chars_per_piece"),
        (101, generate_gibberish(100, greek), None): ("script Greek", None),
        (102, generate_gibberish(100, greek), "rare"): ("script Greek", None),
        (103, corpus.generate_prose(103).replace(".", " 🦊🦉"), "en"): (
            "lang en",
            "fallback_share",
        ),
        (
            104,
            " ".join(rng.choices(corpus.generate_prose(104, 5).split(), k=80)),
            "en",
        ): ("lang en", "entropy_ratio"),
        (105, generate_gibberish(105, "абвгдежзиклмноп"), None): (None, None),
    }
    docs_df = create_local_df(
        spark, [*baseline, *cases], "doc_id bigint, text string, lang string"
    ).coalesce(2)
    rows = {row.doc_id: row for row in apply_quality_rules(docs_df).collect()}
    assert all(rows[doc_id].kept for doc_id, _, _ in baseline)
    for (doc_id, _, _), (band, failed_metric) in cases.items():
        assert (rows[doc_id].band, rows[doc_id].base_failed, rows[doc_id].kept) == (
            band,
            False,
            failed_metric is None,
        )
        assert failed_metric is None or failed_metric in rows[doc_id].out_of_band


def test_bands_reject_junk_and_keep_good_documents_on_sample_corpus(spark, sample_dir):
    rows = queries.fertility_verdicts(spark, sample_dir).collect()
    assert_rows(
        [row[:7] for row in rows],
        [
            expected_counts(*document)
            for document in corpus.read_texts(sample_dir).items()
        ],
    )
    quality_by_id = dict(
        corpus.run_sql(
            sample_dir, "labels", "SELECT doc_id, quality FROM labels"
        ).fetchall()
    )
    confusion_matrix = Counter(
        (quality_by_id.get(row.doc_id), row.kept) for row in rows if not row.base_failed
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, False] > 2 * confusion_matrix[0, True]
    assert not any(row.kept for row in rows if row.base_failed)
