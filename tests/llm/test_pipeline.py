"""Test the five pipeline stages on a small corpus seeded with known cases. All addresses and numbers are synthetic."""

import random

import numpy as np
import pytest

import corpus_pipeline
from fitloom.llm.queries import LANGUAGE_WEIGHTS
from fitloom.llm.tables import DOCUMENT_COLUMNS
from fitloom.runtime import create_local_df, materialize
from tests.llm import corpus
from tests.llm.test_near_duplicates import apply_random_edits
from tests.llm.test_packing import assert_valid_packing
from tests.support import assert_rows

LANGUAGES = ["en"] * 7 + ["de", "fr", "es"]
CLEAN = {
    doc_id: corpus.generate_prose(doc_id, 120, LANGUAGES[doc_id % 10])
    for doc_id in range(400)
}
JUNK = {doc_id: corpus.generate_junk(doc_id) for doc_id in range(1000, 1600, 10)}
NEAR_DUPLICATES = {
    2000 + doc_id: apply_random_edits(CLEAN[doc_id], doc_id % 2, random.Random(doc_id))
    for doc_id in range(20)
}
PII_TEXTS = {
    doc_id: f"{corpus.generate_prose(doc_id, 120)} jo{doc_id}@mail.example or 10.1.2.3"
    for doc_id in range(3000, 3100, 10)
}


@pytest.fixture(scope="module")
def planted_dir(spark, tmp_path_factory) -> str:
    texts = CLEAN | JUNK | NEAR_DUPLICATES | PII_TEXTS
    rows = [
        (doc_id, text, LANGUAGES[doc_id % 10], "test", len(text))
        for doc_id, text in texts.items()
    ]
    labels = [
        (doc_id, int(doc_id in CLEAN), 0)
        for doc_id in [*list(CLEAN)[:200], *list(JUNK)[:30]]
    ]
    return corpus.write_tables(
        tmp_path_factory.mktemp("planted"),
        documents=create_local_df(spark, rows, corpus.SCHEMA),
        labels=create_local_df(spark, labels, "doc_id bigint, quality int, toxic int"),
    )


@pytest.fixture(scope="module")
def outputs(spark, planted_dir) -> dict[str, list]:
    docs_df = spark.read.parquet(f"{planted_dir}/documents.parquet")
    rows_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, planted_dir))
        rows_by_stage[name] = docs_df.collect()
    return rows_by_stage


def get_texts_by_id(rows: list) -> dict[int, str]:
    assert len({row.doc_id for row in rows}) == len(rows)
    assert all(
        tuple(row.asDict()) == DOCUMENT_COLUMNS and row.n_chars == len(row.text)
        for row in rows
    )
    return {row.doc_id: row.text for row in rows}


def test_quality_filter_and_dedup_remove_only_junk_and_duplicates(outputs):
    assert (
        get_texts_by_id(outputs["quality_classifier"])
        == CLEAN | NEAR_DUPLICATES | PII_TEXTS
    )
    assert get_texts_by_id(outputs["near_dedup"]) == CLEAN | PII_TEXTS


def test_redaction_changes_only_documents_with_pii(outputs):
    texts = get_texts_by_id(outputs["personal_data"])
    assert {
        doc_id: text for doc_id, text in texts.items() if doc_id not in PII_TEXTS
    } == CLEAN
    assert all(
        "[EMAIL]" in texts[doc_id]
        and texts[doc_id].endswith("[IP]")
        and "@" not in texts[doc_id]
        for doc_id in PII_TEXTS
    )


def test_mixing_samples_each_language_to_target_capped_at_available_tokens(outputs):
    assert get_texts_by_id(outputs["mixing"]) and set(outputs["mixing"]) < set(
        outputs["personal_data"]
    )
    sizes = {row: len(corpus.id_bytes(row.text)) for row in outputs["personal_data"]}
    sizes_by_lang = {
        lang: np.array([size for row, size in sizes.items() if row.lang == lang])
        for lang in LANGUAGE_WEIGHTS
    }
    max_feasible_size = min(
        sizes_by_lang[lang].sum() / weight for lang, weight in LANGUAGE_WEIGHTS.items()
    )
    target_size = max(
        max_feasible_size, corpus_pipeline.MIN_TOKEN_SHARE * sum(sizes.values())
    )
    for lang, lang_sizes in sizes_by_lang.items():
        rate = min(target_size * LANGUAGE_WEIGHTS[lang] / lang_sizes.sum(), 1)
        sampling_stddev = np.sqrt(rate * (1 - rate) * (lang_sizes**2).sum())
        sampled_size = sum(sizes[row] for row in outputs["mixing"] if row.lang == lang)
        assert abs(sampled_size - rate * lang_sizes.sum()) <= 3 * sampling_stddev


def test_mixing_keeps_all_rows_when_corpus_matches_target_weights(
    spark, planted_dir, monkeypatch
):
    rows = [
        (doc_id, text, LANGUAGES[doc_id % 10], "test", len(text))
        for doc_id, text in CLEAN.items()
    ]
    for lang in LANGUAGE_WEIGHTS:
        monkeypatch.setitem(
            LANGUAGE_WEIGHTS,
            lang,
            sum(len(corpus.id_bytes(row[1])) for row in rows if row[2] == lang),
        )
    assert_rows(
        corpus_pipeline.mix_languages(
            spark, create_local_df(spark, rows, corpus.SCHEMA), planted_dir
        ),
        rows,
    )


def test_end_to_end_run_packs_exactly_the_mixing_output(spark, planted_dir, outputs):
    assert_valid_packing(
        outputs["packing"], list(get_texts_by_id(outputs["mixing"]).items()), 2048
    )
    pieces = corpus_pipeline.run(spark, planted_dir).collect()
    assert_rows([row[:5] for row in pieces], [row[:5] for row in outputs["packing"]])


@pytest.mark.parametrize(
    ("name", "stage"),
    corpus_pipeline.STAGES,
    ids=[name for name, _ in corpus_pipeline.STAGES],
)
def test_every_stage_handles_edge_case_and_empty_input(
    spark, planted_dir, odd_docs, no_docs, name, stage
):
    result_df = stage(spark, odd_docs, planted_dir)
    output_ids = {row.doc_id for row in result_df.collect()}
    input_ids = {row[0] for row in corpus.EDGE_CASE_ROWS}
    excluded_ids = {"quality_classifier": {1, 2, 3}, "near_dedup": {5, 10}}.get(
        name, set()
    )
    required_ids = {"quality_classifier": {6, -9, 10, 11, None}, "mixing": {11}}.get(
        name, input_ids - excluded_ids
    )
    assert required_ids <= output_ids <= input_ids - excluded_ids
    assert (
        name == "packing"
        or result_df.dtypes == odd_docs.select(*DOCUMENT_COLUMNS).dtypes
    )
    assert stage(spark, no_docs, planted_dir).collect() == []
