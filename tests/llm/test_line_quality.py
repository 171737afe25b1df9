import zlib
from itertools import product

import numpy as np
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from fitloom.llm import queries
from fitloom.llm.chain_crf import ChainCrf, fit_crf
from fitloom.llm.line_quality import fit_line_quality
from fitloom.runtime import create_local_df
from tests.llm import corpus
from tests.support import assert_rows, physical_plan

LABELS_SCHEMA = "doc_id bigint, quality int"
BOUNDS = np.array([0, 5, 5, 6, 9])


def make_random_crf() -> tuple[ChainCrf, np.ndarray]:
    rng = np.random.default_rng(1)
    return ChainCrf(rng.normal(size=3), rng.normal(size=(2, 2))), rng.normal(
        size=(BOUNDS[-1], 3)
    )


@pytest.fixture(scope="module")
def training(spark):
    texts = {
        doc_id: (
            corpus.generate_junk(doc_id)
            if doc_id % 4 == 0
            else corpus.generate_prose(doc_id)
        )
        for doc_id in range(120)
    }
    return corpus.create_documents(spark, texts), create_local_df(
        spark, [(doc_id, int(doc_id % 4 > 0)) for doc_id in texts], LABELS_SCHEMA
    )


@pytest.fixture(scope="module")
def model(training):
    return fit_line_quality(*training)


def test_marginals_match_brute_force_enumeration():
    crf, features = make_random_crf()
    expected = []
    for emissions in np.split(features @ crf.weights, BOUNDS[1:-1]):
        label_seqs = np.array(list(product((0, 1), repeat=len(emissions))), int)
        potentials = np.exp(
            label_seqs @ emissions
            + crf.transitions[label_seqs[:, :-1], label_seqs[:, 1:]].sum(axis=1)
        )
        expected.extend(potentials @ label_seqs / potentials.sum())
    assert crf.marginals(features, BOUNDS) == pytest.approx(expected)


def test_gradient_matches_finite_differences_and_is_zero_at_optimum():
    crf, features = make_random_crf()
    labels = np.array([1, 1, 0, 0, 1, 0, 1, 1, 1])
    initial_params = np.append(crf.weights, crf.transitions)

    def compute_loss(params):
        return ChainCrf(params[:3], params[3:].reshape(2, 2)).loss(
            features, BOUNDS, labels
        )

    numerical_gradient = [
        (
            compute_loss(initial_params + step)[0]
            - compute_loss(initial_params - step)[0]
        )
        / 2e-6
        for step in 1e-6 * np.eye(7)
    ]
    assert compute_loss(initial_params)[1] == pytest.approx(
        numerical_gradient, abs=1e-5
    )
    fitted_crf = fit_crf(features, BOUNDS, labels, l2=1.0)
    fitted_params = np.append(fitted_crf.weights, fitted_crf.transitions)
    assert compute_loss(fitted_params)[1] + fitted_params == pytest.approx(
        np.zeros(7), abs=0.01
    )


def test_lines_are_classified_and_weighted_by_length(spark, model):
    prose = corpus.generate_prose(500, 240)
    junk = corpus.generate_junk(501, 96)
    (row,) = model.score(
        corpus.create_documents(spark, {1: f"{prose}\n\n{junk}"})
    ).collect()
    assert [score > 0.5 for score in row.line_scores] == [True] * 10 + [False] * 4
    assert row.score == pytest.approx(
        np.average(
            row.line_scores, weights=list(map(len, f"{prose}\n{junk}".split("\n")))
        )
    )


def test_ambiguous_line_score_depends_on_adjacent_lines(spark, model):
    texts = {
        1: "\nThe end!!\n".join([corpus.generate_junk(0, 24)] * 2),
        2: "\nThe end!!\n".join([corpus.generate_prose(0, 24)] * 2),
    }
    rows = sorted(model.score(corpus.create_documents(spark, texts)).collect())
    score_in_junk, score_in_prose = (row.line_scores[1] for row in rows)
    assert score_in_junk < score_in_prose


def test_long_text_is_scored_without_truncation(spark, model):
    (row,) = model.score(
        corpus.create_documents(
            spark,
            {1: f"{corpus.generate_prose(1, 5000)}\n{corpus.generate_junk(1, 50_000)}"},
        )
    ).collect()
    assert row.predicted == 0


def test_edge_case_documents_are_scored_once_without_shuffle(odd_docs, no_docs, model):
    scored_df = model.score(odd_docs)
    assert_rows(
        scored_df.drop("score", "predicted", "line_scores"),
        odd_docs.drop("score").collect(),
    )
    rows = scored_df.collect()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    assert {row.score for row in rows if not corpus.split_words(row.text)} == {0}
    assert len({(row.text, round(row.score, 9)) for row in rows}) == len(
        {row.text for row in rows}
    )
    plan = physical_plan(scored_df.where("predicted = 1"))
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1
    assert model.score(no_docs).collect() == []


def test_training_ignores_unusable_labels(spark, odd_docs):
    labels_df = create_local_df(
        spark,
        [(None, 1), (10, None), (11, 7), (1, 0), (2, 0), (12345, 1)],
        LABELS_SCHEMA,
    )
    scored_df = fit_line_quality(odd_docs, labels_df).score(
        odd_docs.where("doc_id = 10")
    )
    assert_rows(scored_df.select("score", "predicted"), [(0.5, 1)])


def test_training_sample_respects_size_limits(training):
    for limit in ({"max_documents": 1}, {"max_lines": 4}):
        assert (
            fit_line_quality(*training, **limit)
            .score(training[0])
            .select("predicted")
            .distinct()
            .count()
            == 1
        )


def test_held_out_documents_are_classified_without_label_leakage(
    spark, sample_dir, tmp_path
):
    labels = pq.read_table(f"{sample_dir}/labels.parquet")
    quality_by_id = dict(
        zip(labels["doc_id"].to_pylist(), labels["quality"].to_pylist())
    )
    rows = queries.quality_scores(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    for label in (0, 1):
        held_out_rows = [
            row
            for row in rows
            if row.held_out and quality_by_id.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in held_out_rows]) > 0.9

    train_labels = labels.filter(
        pc.field("doc_id").isin([row.doc_id for row in rows if not row.held_out])
    )
    train_labels_dir = corpus.write_tables(
        tmp_path,
        labels=train_labels,
        documents=pq.read_table(f"{sample_dir}/documents.parquet"),
    )
    assert_rows(queries.quality_scores(spark, train_labels_dir), rows)
