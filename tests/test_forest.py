from collections import Counter

import numpy as np
import pytest
from fitloom.plans import sentiment
from fitloom.plans.inputs import load_labelled_documents, filter_split
from fitloom.runtime import materialize
from tests import brute_force
from tests.support import assert_rows, run_sql


@pytest.fixture(scope="module")
def documents(spark, sample_dir):
    return materialize(load_labelled_documents(spark, sample_dir))


@pytest.fixture(scope="module")
def unseen(documents):
    return filter_split(documents, "test").select("tweet", "words")


def compute_reference_scores(
    nodes, texts, num_features: int, num_trees: int
) -> list[float]:
    nodes_by_id = {(node.tree_id, node.node_id): node.asDict() for node in nodes}

    def predict_tree(tree_id, counts):
        node = nodes_by_id[tree_id, 0]
        while not node["is_leaf"]:
            goes_left = counts.get(node["bucket"], 0) * node["idf"] <= node["threshold"]
            node = nodes_by_id[
                tree_id, node["left_child" if goes_left else "right_child"]
            ]
        return node["probability"]

    hashed_counts = [brute_force.bucket_counts(text, num_features) for text in texts]
    return [
        float(np.mean([predict_tree(tree_id, counts) for tree_id in range(num_trees)]))
        for counts in hashed_counts
    ]


def test_grid_search_ranks_all_twelve_parameter_combinations(spark, sample_dir):
    rows = sentiment.sentiment_grid_search(spark, sample_dir).collect()
    assert sorted(row[:3] for row in rows) == [
        (w, t, d) for w in (10, 100, 1000) for t in (30, 50) for d in (5, 10)
    ]
    n_train = sum(
        brute_force.percentile(key) < 70
        for key, _, _ in brute_force.load_messages(sample_dir)
    )
    for row in rows:
        assert row.n_train == n_train
        assert row.mean_auc == pytest.approx((row.auc_fold0 + row.auc_fold1) / 2)
        min_auc, max_auc = {10: (0.52, 0.78), 100: (0.52, 0.97), 1000: (0.78, 0.97)}[
            row.num_features
        ]
        assert min_auc <= row.mean_auc <= max_auc
    assert [row for row in rows if row.is_best] == [
        max(rows, key=lambda row: row.mean_auc)
    ]


def test_larger_forests_have_higher_holdout_auc(spark, sample_dir):
    rows = sorted(sentiment.sentiment_forest_size_curve(spark, sample_dir).collect())
    label_counts = Counter(
        label for _, label, _ in brute_force.load_test_messages(sample_dir)
    )
    assert [row[:5] for row in rows] == [
        (*size, label_counts[1], label_counts[0]) for size in sentiment.FOREST_SIZE_GRID
    ]
    assert 0.5 < rows[0].auc < 0.8 <= rows[-1].auc


def test_exported_best_forest_meets_minimum_holdout_auc(spark, sample_dir):
    nodes = sentiment.sentiment_best_model_trees(spark, sample_dir).collect()
    _, labels, texts = zip(*brute_force.load_test_messages(sample_dir))
    scores = compute_reference_scores(
        nodes, texts, nodes[0].num_features, nodes[0].num_trees
    )
    assert brute_force.roc_area(labels, scores) >= 0.8


def test_untuned_forest_recall_exceeds_half_for_each_class(spark, sample_dir):
    negative, positive = sorted(
        sentiment.sentiment_forest_untuned(spark, sample_dir).collect()
    )
    label_counts = Counter(
        label for _, label, _ in brute_force.load_test_messages(sample_dir)
    )
    assert (negative.n_rows, positive.n_rows) == (label_counts[0], label_counts[1])
    assert negative.n_predicted_0 > negative.n_predicted_1
    assert positive.n_predicted_1 > positive.n_predicted_0
    assert (
        negative.accuracy
        == positive.accuracy
        == (negative.n_predicted_0 + positive.n_predicted_1) / label_counts.total()
    )
    assert 0.7 <= positive.accuracy <= 0.96


def test_feature_importance_concentrates_on_label_correlated_buckets(spark, sample_dir):
    _, labels, texts = zip(*brute_force.load_messages(sample_dir))
    buckets, top_terms, importances = zip(
        *sorted(sentiment.sentiment_forest_importance(spark, sample_dir).collect())
    )
    assert buckets == tuple(range(1000))
    assert sum(importances) == pytest.approx(1)

    term_counts = Counter(term for text in texts for term in brute_force.tokens(text))
    terms_by_frequency = sorted(
        term_counts, key=lambda term: (-term_counts[term], term), reverse=True
    )
    expected = {
        brute_force.hash_bucket(term, 1000): term for term in terms_by_frequency
    }
    assert top_terms == tuple(expected.get(bucket) for bucket in buckets)

    counts = brute_force.count_matrix(texts, 1000)
    correlation_strength = np.abs(
        brute_force.standardize(counts, counts).T @ np.array(labels)
    )
    assert np.array(importances)[np.argsort(correlation_strength)[-20:]].sum() >= 0.4


def test_batch_scores_correlate_with_training_labels(spark, sample_dir, tmp_path):
    rows = sentiment.feed_batch_score(spark, sample_dir, str(tmp_path)).collect()
    assert {path.name for path in tmp_path.iterdir()} == {"model", "predictions"}
    feed = run_sql(
        sample_dir,
        "SELECT tweet_id, received_at, tweet FROM tweet_feed WHERE tweet IS NOT NULL",
    )
    assert_rows([row[:3] for row in rows], feed.fetchall())
    assert all(row.prediction == (row.probability > 0.5) for row in rows)
    assert brute_force.term_label_correlation(sample_dir, rows) >= 0.8


def test_forest_queries_handle_empty_input(spark, empty_dir):
    assert sentiment.sentiment_forest_untuned(spark, empty_dir).isEmpty()
    assert sentiment.sentiment_forest_size_curve(spark, empty_dir).isEmpty()
    assert_rows(
        sentiment.sentiment_forest_importance(spark, empty_dir),
        [(i, None, 0.0) for i in range(1000)],
    )
    grid_search_df = sentiment.sentiment_grid_search(spark, empty_dir).select(
        "n_train", "mean_auc", "is_best"
    )
    assert_rows(grid_search_df, [(0, None, True)] + [(0, None, False)] * 11)
