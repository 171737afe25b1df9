"""Exact top-k inner product search using the no-random-access (NRA) algorithm (Fagin, Lotem and Naor, 2001).

Candidates are partitioned into shards, and each shard keeps one list per dimension, sorted by descending magnitude.
The lists are scanned sequentially. No unread entry exceeds the next entry of its list in magnitude, which gives each
candidate a lower and an upper bound on its score. A query stops once no other candidate's upper bound reaches the
lower bounds of its current top k, and exact scores are computed only for those k. Spark merges the per-shard results.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitloom.llm.ragged import concat_ranges
from fitloom.operators.ordering import top_n_per_group
from fitloom.runtime import materialize

_QUERIES_PER_SEARCH = 64
_MAX_SCORE = 2**63 - 1


def quantise_vector(vector: Column, scale: int) -> Column:
    """Quantise each component to ``floor(scale * x)``; null if the vector or any component is null or non-finite."""
    is_finite = F.forall(vector, lambda x: F.abs(x) < float("inf"))
    return F.when(
        is_finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    )


def find_top_k(
    queries: DataFrame, candidates: DataFrame, k: int, rows_per_block: int = 8192
) -> DataFrame:
    """Find each query's top ``k`` candidates by inner product, excluding the candidate with the query's own id.

    Both inputs have ``vec_id`` and an integer array ``vector``; other columns are ignored. Returns ``query_id``,
    ``rank`` (1-based, ties broken by smaller id), ``vec_id`` and ``score``. A task holds one block of queries and one
    shard of candidates, of about ``rows_per_block`` rows each, so neither input has to fit in memory.

    Rows with a null id, vector or component are dropped. Rows are deduplicated by id, keeping the greatest vector.
    Shorter vectors are zero-padded, and scores are clipped to the 64-bit range. With fewer than ``k`` candidates
    all are returned, and empty input gives an empty result.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    queries, candidates = _clean_vectors(queries), _clean_vectors(candidates)
    n_blocks, n_shards = (
        df.count() // rows_per_block + 1 for df in (queries, candidates)
    )

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        # Fetch one extra result, since one of them may be a self-match.
        return _search_shard(block, shard.sort_by("vec_id"), k + 1)

    blocks = _partition_and_replicate(
        queries, "block", n_blocks, "shard", n_shards
    ).groupBy("block", "shard")
    shards = _partition_and_replicate(
        candidates, "shard", n_shards, "block", n_blocks
    ).groupBy("block", "shard")
    shard_results = blocks.cogroup(shards).applyInArrow(
        search, "query_id bigint, vec_id bigint, score bigint"
    )
    neighbours = shard_results.where(F.col("query_id") != F.col("vec_id"))
    top_k = top_n_per_group(
        neighbours, ["query_id"], [F.desc("score"), F.asc("vec_id")], k
    )
    return top_k.select("query_id", F.col("place").alias("rank"), "vec_id", "score")


class SortedLists:
    """One sequentially scanned list per dimension. ``known`` holds the components read so far, and 0 elsewhere."""

    def __init__(self, vectors: np.ndarray):
        self._rows = np.argsort(-np.abs(vectors), axis=0, kind="stable")
        self._values = np.take_along_axis(vectors, self._rows, axis=0)
        self.length, self.depth = len(vectors), 0
        self.known = np.zeros_like(vectors)
        self.is_unread = np.ones(vectors.shape, bool)

    def read_on(self) -> None:
        """Advance every list. The step size grows at first, then shrinks near the end, where near-ties are resolved."""
        step = min(
            max(3 * self.depth, self.length // 8, 1),
            (self.length - self.depth + 1) // 2,
        )
        entries = slice(self.depth, self.depth + step)
        np.put_along_axis(
            self.known, self._rows[entries], self._values[entries], axis=0
        )
        np.put_along_axis(self.is_unread, self._rows[entries], False, axis=0)
        self.depth = entries.stop

    def unread_limits(self, rows: np.ndarray) -> np.ndarray:
        """Return an upper bound on the magnitude of each unread component of the given rows."""
        return self.is_unread[rows] * np.abs(
            self._values[min(self.depth, self.length - 1)]
        )


class TopKSearch:
    """Search state for a batch of queries that share one scan of the lists and one set of unpruned candidates."""

    def __init__(self, queries: np.ndarray, n_candidates: int, k: int):
        self._queries, self._k = queries, k
        self._contenders = np.arange(n_candidates)
        self.running = np.arange(len(queries))
        self.winners = np.empty((len(queries), k), np.int64)

    def update(self, lists: SortedLists) -> None:
        """Tighten the score bounds, stop queries whose top k is final, and prune candidates that cannot qualify."""
        # Scale the scores so the row index can act as a tie-breaker, favouring the earlier row.
        queries = self._queries[self.running] * lists.length
        partial_scores = queries @ lists.known[self._contenders].T - self._contenders
        max_error = np.abs(queries) @ lists.unread_limits(self._contenders).T
        lower = partial_scores - max_error
        upper = partial_scores + max_error
        may_qualify = upper >= np.partition(lower, -self._k, axis=1)[:, [-self._k]]

        is_done = may_qualify.sum(axis=1) == self._k
        top_indices = self._contenders[np.nonzero(may_qualify[is_done])[1]]
        self.winners[self.running[is_done]] = top_indices.reshape(-1, self._k)
        self.running = self.running[~is_done]
        self._contenders = self._contenders[may_qualify[~is_done].any(axis=0)]


def find_top_k_indices(queries: np.ndarray, lists: SortedLists, k: int) -> np.ndarray:
    """Return the unordered row indices of each query's top ``k`` candidates, scanning only as deep as needed."""
    starts = range(0, len(queries), _QUERIES_PER_SEARCH)
    searches = [
        TopKSearch(queries[start : start + _QUERIES_PER_SEARCH], lists.length, k)
        for start in starts
    ]
    while active_searches := [search for search in searches if len(search.running)]:
        lists.read_on()
        for search in active_searches:
            search.update(lists)
    return np.concatenate([search.winners for search in searches])


def _clean_vectors(df: DataFrame) -> DataFrame:
    typed_df = df.select(
        F.col("vec_id").cast("bigint"), F.col("vector").cast("array<bigint>")
    )
    valid_df = typed_df.where(F.isnotnull("vec_id") & F.forall("vector", F.isnotnull))
    return materialize(valid_df.groupBy("vec_id").agg(F.max("vector").alias("vector")))


def _partition_and_replicate(
    df: DataFrame, part_col: str, n_parts: int, replica_col: str, n_replicas: int
) -> DataFrame:
    """Assign each row a hash partition and replicate it once per partition of the other table."""
    return df.withColumn(part_col, F.pmod(F.hash("vec_id"), n_parts)).withColumn(
        replica_col, F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1)))
    )


def _search_shard(block: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    if not block.num_rows or not shard.num_rows:
        return pa.table(
            dict.fromkeys(("query_id", "vec_id", "score"), np.empty(0, np.int64))
        )
    queries, vectors = _to_exact_matrices(
        block["vector"].combine_chunks(), shard["vector"].combine_chunks()
    )
    top_indices = find_top_k_indices(
        queries, SortedLists(vectors), min(k, len(vectors))
    )
    scores = np.stack(
        [(queries * vectors[rows]).sum(axis=1) for rows in top_indices.T], axis=1
    )
    return pa.table(
        {
            "query_id": np.repeat(block["vec_id"].to_numpy(), top_indices.shape[1]),
            "vec_id": shard["vec_id"].to_numpy()[top_indices.ravel()],
            "score": np.clip(scores.ravel(), -_MAX_SCORE, _MAX_SCORE).astype(np.int64),
        }
    )


def _to_exact_matrices(
    queries: pa.ListArray, vectors: pa.ListArray
) -> tuple[np.ndarray, np.ndarray]:
    """Convert both inputs to equal-width matrices: float64 if it holds every score bound exactly, else Python ints."""
    combined = pa.concat_arrays([queries, vectors])
    lengths = combined.value_lengths().to_numpy()
    components = combined.flatten().to_numpy()
    n_dims = max(int(lengths.max()), 1)
    max_abs = max(int(components.max(initial=0)), -int(components.min(initial=0)))
    dtype = np.float64 if (max_abs**2 * n_dims + 1) * len(vectors) < 2**52 else object
    matrix = np.zeros((len(combined), n_dims), dtype)
    matrix[np.repeat(np.arange(len(combined)), lengths), concat_ranges(0, lengths)] = (
        components.astype(dtype)
    )
    return matrix[: len(queries)], matrix[len(queries) :]
