from collections import Counter, defaultdict

import numpy as np

from fitloom.plans import sentiment, text_features
from tests import awkward_tables, brute_force
from tests.brute_force import bucket_counts, load_messages, percentile
from tests.support import assert_rows


def test_murmur3_matches_published_test_vectors():
    assert brute_force.murmur3(b"", seed=1) == 0x514E28B7
    assert brute_force.murmur3(b"Hello, world!", seed=0x9747B28C) == 0x24884CBA


def test_hashed_tf_matches_reference(spark, data_dir):
    hashed_docs = [
        (key, bucket_counts(text, 2**18)) for key, _, text in load_messages(data_dir)
    ]
    expected = [
        (key, list(counts), list(counts.values())) for key, counts in hashed_docs
    ]
    assert_rows(text_features.tweets_hashed_tf(spark, data_dir), expected)


def test_hashed_tfidf_fits_idf_on_training_split(spark, data_dir):
    hashed_docs = [
        (key, percentile(key) < 70, bucket_counts(text, 1000))
        for key, _, text in load_messages(data_dir)
    ]
    train_counts = [counts for _, is_train, counts in hashed_docs if is_train]
    doc_freq = Counter(bucket for counts in train_counts for bucket in counts)
    expected = []
    for key, is_train, counts in hashed_docs:
        weights = [
            n * brute_force.idf(len(train_counts), doc_freq[bucket])
            for bucket, n in counts.items()
        ]
        expected.append((key, "train" if is_train else "test", list(counts), weights))
    assert_rows(text_features.tweets_hashed_tfidf(spark, data_dir), expected)


def test_hash_collision_stats_match_reference(spark, data_dir):
    term_counts = Counter(
        term
        for _, _, text in load_messages(data_dir)
        for term in brute_force.tokens(text)
    )
    expected = []
    for num_features in (10, 100, 1000, 2**18):
        buckets = defaultdict(list)
        for term, count in term_counts.items():
            buckets[brute_force.hash_bucket(term, num_features)].append(count)
        sizes = [len(counts) for counts in buckets.values()]
        n_masked = sum(sum(counts) - max(counts) for counts in buckets.values())
        expected.append(
            (
                num_features,
                len(term_counts),
                len(sizes),
                sum(n for n in sizes if n > 1),
                max(sizes, default=0),
                n_masked,
            )
        )
    assert_rows(text_features.hash_width_collisions(spark, data_dir), expected)


def test_sparse_ridge_matches_dense_solution(spark, filled_dir):
    keys, labels, texts = zip(*load_messages(filled_dir))
    keys, labels, counts = (
        np.array(keys),
        np.array(labels),
        brute_force.count_matrix(texts, 1000),
    )
    is_train = np.array([percentile(key) < 70 for key in keys])
    scores = brute_force.ridge_predictions(
        counts[is_train], labels[is_train], counts[~is_train]
    )
    assert_rows(
        sentiment.sentiment_ridge_baseline(spark, filled_dir),
        zip(keys[~is_train], labels[~is_train], scores),
    )


def test_sparse_ridge_handles_empty_or_single_class_training_set(spark, tmp_path):
    test_key = next(key for key in range(100) if percentile(key) >= 70)
    tweets = [(test_key, "0", "so bad", None, None)]
    scored_df = sentiment.sentiment_ridge_baseline(
        spark, awkward_tables.write(tmp_path, {"tweets": tweets})
    )
    assert_rows(scored_df, [(test_key, 0.0, None)])

    tweets += [
        (key, "1", "so " * key, None, None) for key in range(20) if percentile(key) < 70
    ]
    scored_df = sentiment.sentiment_ridge_baseline(
        spark, awkward_tables.write(tmp_path, {"tweets": tweets})
    )
    assert_rows(scored_df, [(test_key, 0.0, 1.0)])
