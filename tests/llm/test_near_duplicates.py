import random
import string
from itertools import combinations

import pytest

from fitloom.llm import queries, queries_sql
from fitloom.llm.components import connected_components
from fitloom.llm.near_duplicates import (
    ChosenPathConfig,
    drop_near_duplicates,
    find_duplicate_groups,
)
from fitloom.runtime import create_local_df
from tests.llm import corpus
from tests.support import assert_rows

LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def get_shingles(text: str | None) -> set[tuple]:
    words = [word.translate(LOWER_CASE) for word in corpus.split_words(text)]
    return (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def find_connected_components(doc_ids, edges) -> dict[int, int]:
    components = {doc_id: {doc_id} for doc_id in doc_ids}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return {doc_id: min(component) for doc_id, component in components.items()}


def brute_force_near_duplicates(texts: dict) -> list[tuple]:
    shingles = {doc_id: get_shingles(text) for doc_id, text in texts.items()}
    pairs = combinations([doc_id for doc_id in shingles if shingles[doc_id]], 2)
    edges = [
        (a, b)
        for a, b in pairs
        if 4 * len(shingles[a] & shingles[b]) >= 3 * len(shingles[a] | shingles[b])
    ]
    return [
        (doc_id, len(shingles[doc_id]), component_id, doc_id == component_id)
        for doc_id, component_id in find_connected_components(shingles, edges).items()
    ]


def apply_random_edits(text: str, n_edits: int, rng: random.Random) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.random()}"
    return " ".join(words)


def numbered_words(start: int, stop: int) -> str:
    return " ".join(f"w{number}" for number in range(start, stop))


@pytest.fixture(scope="module")
def crowded_texts() -> dict[int, str]:
    """Exact duplicates and edited variants of one text, plus shared-prefix texts with a few near-duplicate pairs."""
    rng = random.Random(4)
    texts = [corpus.generate_prose(1)] * 30 + [
        apply_random_edits(corpus.generate_prose(1), rng.randint(1, 4), rng)
        for _ in range(90)
    ]
    texts += [
        f"{corpus.generate_prose(2, 40)} {corpus.generate_prose(seed, 30)}"
        for seed in range(100, 160)
    ]
    texts += [apply_random_edits(text, 1, rng) for text in texts[-10:]]
    return dict(zip(rng.sample(range(1000), len(texts)), texts))


def test_threshold_is_exact_and_grouping_is_transitive(spark):
    # Each text has 35 shingles: a five-word shift gives a Jaccard similarity of 30/40, and a six-word shift 29/41.
    texts = {
        doc_id: numbered_words(start, start + 39)
        for doc_id, start in {7: 0, 3: 5, 9: 10, 1: 16}.items()
    }
    expected = [
        (7, 35, 3, False),
        (3, 35, 3, True),
        (9, 35, 3, False),
        (1, 35, 1, True),
    ]
    assert_rows(find_duplicate_groups(corpus.create_documents(spark, texts)), expected)


def test_finds_all_pairs_at_threshold(spark):
    texts = {
        start: numbered_words(start, start + 39)
        for offset in range(0, 100_000, 100)
        for start in (offset, offset + 5)
    }
    assert (
        find_duplicate_groups(corpus.create_documents(spark, texts))
        .where("component_id = doc_id - 5")
        .count()
        == 1000
    )


@pytest.mark.parametrize("max_depth", [1, 3])
def test_oversized_nodes_do_not_miss_duplicates(spark, crowded_texts, max_depth):
    result_df = find_duplicate_groups(
        corpus.create_documents(spark, crowded_texts),
        ChosenPathConfig(node_size=8, max_depth=max_depth),
    )
    assert_rows(result_df, brute_force_near_duplicates(crowded_texts))


def test_tree_count_increases_with_recall_and_depth():
    assert (
        ChosenPathConfig(max_depth=1).n_trees
        < ChosenPathConfig().n_trees
        < ChosenPathConfig(recall=0.99999).n_trees
    )
    assert ChosenPathConfig(threshold=1).n_trees == 1
    with pytest.raises(ValueError):
        ChosenPathConfig(recall=1)


def test_groups_edge_case_documents(odd_docs, without_broadcasts):
    non_null_id_rows = brute_force_near_duplicates(
        {row[0]: row[1] for row in corpus.EDGE_CASE_ROWS if row[0] is not None}
    )
    null_id_rows = [
        (None, len(get_shingles(row[1])), None, True)
        for row in corpus.EDGE_CASE_ROWS
        if row[0] is None
    ]
    assert_rows(
        find_duplicate_groups(odd_docs),
        [
            *non_null_id_rows,
            *[row for row in non_null_id_rows if row[0] == 11],
            *null_id_rows,
        ],
    )


def test_deduplication_keeps_one_row_per_group_with_all_columns(odd_docs, no_docs):
    assert_rows(
        drop_near_duplicates(odd_docs),
        {row for row in odd_docs.collect() if row.doc_id not in (5, 10)},
    )
    assert drop_near_duplicates(no_docs).collect() == []


def test_connected_components_of_chains_stars_and_cycles(spark):
    chain = random.Random(5).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *[(999, leaf) for leaf in range(200, 400)],
        (500, 501),
        (501, 500),
        (500, 500),
    ]
    result_df = connected_components(
        create_local_df(spark, edges, "doc_id bigint, other_id bigint")
    )
    assert_rows(
        result_df,
        find_connected_components(
            {vertex for edge in edges for vertex in edge}, edges
        ).items(),
    )


def test_query_matches_reference_sql(spark, sample_dir):
    expected = corpus.run_sql(
        sample_dir, "documents", queries_sql.NEAR_DUPLICATE_GROUPS
    )
    result_df = queries.near_duplicate_groups(spark, sample_dir)
    assert result_df.columns == expected.columns
    assert_rows(result_df, expected.fetchall())
