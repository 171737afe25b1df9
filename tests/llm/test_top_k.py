import math

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fitloom.llm import queries, queries_sql
from fitloom.llm.top_k import SortedLists, find_top_k_indices, find_top_k
from fitloom.runtime import create_local_df
from tests.llm import corpus
from tests.support import assert_rows

VECTORS_SCHEMA = "vec_id bigint, vector array<bigint>"

small_vectors = st.lists(
    st.lists(st.integers(-3, 3), min_size=3, max_size=3), min_size=1, max_size=40
)


def brute_force_top_k(queries_by_id: dict, candidates: dict, k: int) -> list[tuple]:
    rows = []
    for query_id, query in queries_by_id.items():
        scores = {
            key: sum(a * b for a, b in zip(query, vector))
            for key, vector in candidates.items()
            if key != query_id
        }
        top_ids = sorted(scores, key=lambda key: (-scores[key], key))[:k]
        rows += [
            (query_id, rank, key, scores[key])
            for rank, key in enumerate(top_ids, start=1)
        ]
    return rows


@settings(deadline=None)
@given(small_vectors, small_vectors, st.integers(1, 6))
def test_top_k_indices_match_full_sort_including_ties(query_vectors, vectors, k):
    query_vectors, vectors, k = (
        np.array(query_vectors, float),
        np.array(vectors, float),
        min(k, len(vectors)),
    )
    expected = np.argsort(-query_vectors @ vectors.T, axis=1, kind="stable")[:, :k]
    assert np.array_equal(
        np.sort(find_top_k_indices(query_vectors, SortedLists(vectors), k)),
        np.sort(expected),
    )


def test_scan_terminates_early_once_top_k_is_final():
    vectors = np.random.default_rng(1).integers(-5, 6, (4096, 8)).astype(float)
    vectors[[10, 20, 30]] = 100
    sorted_lists = SortedLists(vectors)
    assert sorted(find_top_k_indices(np.ones((1, 8)), sorted_lists, 3)[0]) == [
        10,
        20,
        30,
    ]
    assert sorted_lists.depth <= 4096 / 8


def test_top_k_matches_brute_force_across_blocks_and_shards(spark):
    vectors = dict(
        enumerate(np.random.default_rng(2).integers(-9, 10, (120, 6)).tolist())
    )
    vectors |= dict.fromkeys(range(120, 180), vectors[0])
    query_vectors = {key: vector for key, vector in vectors.items() if key % 3 == 0}
    result = find_top_k(
        *[
            create_local_df(spark, rows.items(), VECTORS_SCHEMA)
            for rows in (query_vectors, vectors)
        ],
        k=5,
        rows_per_block=25
    )
    assert_rows(result, brute_force_top_k(query_vectors, vectors, 5))


def test_top_k_handles_edge_case_vectors(spark):
    valid_vectors = {1: [2**30, 1], 2: [2**30, 2, 7], 3: [], -4: [-1], 5: [3, 3]}
    edge_case_rows = [
        (5, [3, 3]),
        (5, [1, 9]),
        (6, None),
        (7, [1, None]),
        (None, [1, 1]),
    ]
    df = corpus.with_conflicting_columns(
        create_local_df(
            spark, [*valid_vectors.items(), *edge_case_rows], VECTORS_SCHEMA
        )
    )
    assert_rows(
        find_top_k(df, df, k=9), brute_force_top_k(valid_vectors, valid_vectors, 9)
    )


def test_scores_are_clamped_to_int64_and_empty_inputs_return_no_rows(spark):
    overflow_df, empty_df = (
        create_local_df(spark, rows, VECTORS_SCHEMA)
        for rows in ([(1, [2**62]), (2, [2**62])], [])
    )
    assert_rows(
        find_top_k(overflow_df, overflow_df, k=1),
        [(1, 1, 2, 2**63 - 1), (2, 1, 1, 2**63 - 1)],
    )
    assert (
        find_top_k(overflow_df, empty_df, k=1).collect()
        == find_top_k(empty_df, overflow_df, k=1).collect()
        == []
    )


@pytest.fixture
def odd_dir(tmp_path):
    vectors = [
        [0.5, -0.001],
        None,
        [math.nan, 1],
        [1, math.inf],
        [None, 1],
        [0.5, -0.001],
        [-1, 0.3],
        [0, 0],
    ]
    columns = {
        "vec_id": [0, 50, 100, 1, 2, 3, -50, 5],
        "embedding": pa.array(vectors, pa.list_(pa.float32())),
    }
    return corpus.write_tables(tmp_path, embeddings=pa.table(columns))


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_nearest_vectors_matches_reference_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    result = queries.nearest_vectors(spark, data_dir)
    assert result.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "bigint"),
    ]
    assert_rows(
        result,
        corpus.run_sql(data_dir, "embeddings", queries_sql.NEAREST_VECTORS).fetchall(),
    )
