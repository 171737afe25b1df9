"""Near-duplicate detection using the chosen-path similarity join (Christiani, Pagh and Sivertsen, 2018).

Documents with identical shingle sets are deduplicated first. The rest are partitioned by several independent trees:
each node selects a few MinHash positions and routes a document to a child by its token at each one. Two documents
follow a branch together with probability equal to their Jaccard similarity. Small nodes are compared exhaustively, by
sketch and then on full sets, and each task emits only enough edges to keep the groups connected.

Branching never shrinks a large group of near-duplicates. Oversized nodes are therefore first compared in random
blocks, which labels most of such a group as connected in linear time. After that, only documents outside a node's
dominant label count towards its size. A node that is still oversized at the maximum depth is split into blocks that
are compared pairwise, so no candidate is ever dropped because of its node's size.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitloom.llm import shingles
from fitloom.llm.components import connected_components
from fitloom.llm.ragged import Ragged
from fitloom.llm.shingles import N_MINHASHES, TOKEN_BYTES
from fitloom.llm.tables import (
    adaptive_lookup_join,
    sparse_lookup_join,
    shuffle_lookup_join,
    nest_input_columns,
)
from fitloom.operators.ordering import top_n_per_group
from fitloom.runtime import materialize

# A document's weight is 1, plus 1 per this many shingles, so capping a node's weight also caps its text volume.
_SHINGLES_PER_WEIGHT = 2000
# This many independent partitions into blocks connect a dense group with near certainty.
_LABELLING_NODES = 3


@dataclass(frozen=True)
class ChosenPathConfig:
    """Similarity threshold and search parameters for the chosen-path join.

    ``recall`` is the probability of finding a pair exactly at ``threshold`` if all its nodes stay oversized down to
    ``max_depth``. Pairs that are more similar, or are in smaller nodes, are almost always found. ``node_size`` is
    the number of documents that one task compares exhaustively.
    """

    threshold: float = 0.75
    n_words: int = 5
    recall: float = 0.999
    node_size: int = 400
    max_depth: int = 6
    seed: int = 1

    def __post_init__(self):
        if not (
            0.3 <= self.threshold <= 1
            and 0 < self.recall < 1
            and min(self.node_size, self.max_depth) >= 1
        ):
            raise ValueError(
                "Expected 0.3 <= threshold <= 1, 0 < recall < 1, and a positive node size and depth."
            )

    def is_linked(
        self, intersection_size: np.ndarray, union_size: np.ndarray
    ) -> np.ndarray:
        ratio = Fraction(str(self.threshold))
        return intersection_size * ratio.denominator >= union_size * ratio.numerator

    @property
    def min_agreement(self) -> int:
        """The minimum number of matching sketch bytes for a candidate pair. Uses 0.1% of the false-negative budget."""
        return int(
            np.searchsorted(np.cumsum(self._agreement_odds()), (1 - self.recall) / 1000)
        )

    @property
    def n_trees(self) -> int:
        """The minimum number of trees that achieves ``recall``, given a mean branching factor of 1 / threshold."""
        extra_branch_prob, n_branches = math.modf(1 / self.threshold)
        agreement = np.arange(N_MINHASHES + 1)
        tree_recall = np.ones(N_MINHASHES + 1)
        for _ in range(self.max_depth):
            miss_prob = 1 - agreement / N_MINHASHES * tree_recall
            tree_recall = 1 - miss_prob**n_branches * (
                1 - extra_branch_prob + extra_branch_prob * miss_prob
            )
        agreement_probs = self._agreement_odds() * (agreement >= self.min_agreement)
        n_trees = 1
        while agreement_probs @ (1 - (1 - tree_recall) ** n_trees) < self.recall:
            n_trees += 1
        return n_trees

    def _agreement_odds(self) -> np.ndarray:
        """Return the binomial distribution of the number of matching MinHash values for a pair at the threshold."""
        p, n = self.threshold, N_MINHASHES
        return np.array(
            [math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)], float
        )


def find_duplicate_groups(
    docs: DataFrame, config: ChosenPathConfig = ChosenPathConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` (its component's smallest id) and ``kept``.

    Shingles are word n-grams from the full ``text``, with A-Z lowercased. A text shorter than one n-gram is a single
    shingle. A null or blank text has no shingles and matches nothing. Rows that share a ``doc_id`` are treated as
    one document, which matches whatever any of its texts matches. A row with a null id matches nothing and is
    kept. Empty input gives an empty result, and other columns are ignored.
    """
    texts_df = docs.select(F.col("doc_id").cast("bigint"), "text")
    signature = shingles.compute_minhash_signature("text", config.n_words, config.seed)
    signatures_df = materialize(
        texts_df.select("doc_id", signature.alias("signature")).select(
            "doc_id", "signature.*"
        )
    )

    valid_df = signatures_df.where(F.isnotnull("doc_id") & (F.col("n_shingles") > 0))
    fingerprints_df = valid_df.groupBy("fingerprint").agg(
        F.min("doc_id").alias("other_id"), F.count("*").alias("uses")
    )
    exact_matches_df = sparse_lookup_join(
        valid_df, materialize(fingerprints_df.where("uses > 1")), "fingerprint", "left"
    )
    distinct_df = exact_matches_df.where(
        F.isnull("other_id") | (F.col("other_id") == F.col("doc_id"))
    )
    weight = 1 + F.col("n_shingles") / _SHINGLES_PER_WEIGHT
    similarity_join = _ChosenPathJoin(
        texts_df,
        materialize(
            distinct_df.select("doc_id", weight.alias("weight"), "tokens", "sketch")
        ),
        config,
    )

    components_df = connected_components(
        similarity_join.links().unionByName(
            exact_matches_df.select("doc_id", "other_id")
        )
    )
    component_id = F.coalesce("component_id", "doc_id")
    is_kept = component_id.eqNullSafe(F.col("doc_id"))
    joined_df = signatures_df.join(components_df, "doc_id", "left")
    return joined_df.select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        is_kept.alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: ChosenPathConfig = ChosenPathConfig()
) -> DataFrame:
    """Return the rows kept by `find_duplicate_groups`, with all their columns, deduplicated by id and text."""
    id_stats_df = (
        find_duplicate_groups(docs, config)
        .groupBy("doc_id")
        .agg(F.min("kept").alias("kept"), F.count("*").alias("uses"))
    )
    duplicate_ids_df = materialize(
        id_stats_df.where(~F.col("kept") | (F.col("uses") > 1))
    )
    nested_df = nest_input_columns(docs, doc_id=F.col("doc_id"))
    flagged_df = sparse_lookup_join(nested_df, duplicate_ids_df, "doc_id", "left")
    unique_df = flagged_df.where(F.isnull("kept")).select("row.*")
    if duplicate_ids_df.where("kept").isEmpty():
        return unique_df
    deduplicated_df = (
        flagged_df.where("kept")
        .groupBy("doc_id", F.md5("row.text"))
        .agg(F.first("row").alias("row"))
    )
    return unique_df.union(deduplicated_df.select("row.*"))


class _ChosenPathJoin:
    """Runs the chosen-path similarity join over one corpus.

    *Member* DataFrames have one row per document and node. Documents known to be connected share a ``label``.
    A *tile* is a bounded set of members that one task compares exhaustively.
    """

    def __init__(
        self, texts_df: DataFrame, signatures_df: DataFrame, config: ChosenPathConfig
    ):
        self._texts = texts_df
        self._signatures = signatures_df
        self._paths = config

    def links(self) -> DataFrame:
        """Return (``doc_id``, ``other_id``) edges with the same connected components as the verified pairs."""
        root_nodes = F.array(
            *[
                F.xxhash64(F.lit(self._paths.seed), F.lit(tree))
                for tree in range(self._paths.n_trees)
            ]
        )
        members_df = self._descend(
            self._signatures.withColumns(
                {"nodes": root_nodes, "label": F.col("doc_id")}
            )
        )
        node_sizes_df = members_df.groupBy("node").agg(
            F.sum("weight").alias("size"), F.count("*").alias("uses")
        )
        members_df = materialize(
            shuffle_lookup_join(
                members_df, materialize(node_sizes_df.where("uses > 1")), "node"
            )
        )

        is_small = F.col("size") <= self._paths.node_size
        tiles_df = members_df.where(is_small).withColumn("tile", F.col("node"))
        oversized_df = members_df.where(~is_small)
        if oversized_df.isEmpty():
            return self._compare(tiles_df)
        components_df = connected_components(
            self._compare(self._random_blocks(oversized_df))
        )
        labelled_df = oversized_df.join(components_df, "doc_id", "left").withColumn(
            "label", F.coalesce("component_id", "doc_id")
        )
        tile_dfs = [
            df.select("tile", "doc_id", "weight", "label")
            for df in (tiles_df, *self._split(labelled_df))
        ]
        return self._compare(reduce(DataFrame.union, tile_dfs)).union(components_df)

    def _descend(self, docs: DataFrame) -> DataFrame:
        """Route each document to the children of its ``nodes`` and return the resulting member rows."""
        # A node's hash determines its number of branches and the MinHash position that each branch selects.
        n_branches = F.floor(
            F.lit(1 / self._paths.threshold) + F.pmod("node", 1024) / 1024
        )
        branches_df = docs.withColumn("node", F.explode("nodes")).withColumn(
            "branch", F.explode(F.sequence(F.lit(1), n_branches))
        )
        position = F.pmod(F.xxhash64("node", "branch"), N_MINHASHES).cast("int")
        token = F.substring("tokens", position * TOKEN_BYTES + 1, F.lit(TOKEN_BYTES))
        return branches_df.select(
            F.xxhash64("node", "branch", token).alias("node"),
            "doc_id",
            "weight",
            "label",
        )

    def _random_blocks(self, members_df: DataFrame) -> DataFrame:
        sampled_df = top_n_per_group(
            members_df, ["doc_id"], [F.col("node")], _LABELLING_NODES
        )
        return sampled_df.withColumn(
            "tile", F.xxhash64("node", _assign_block(self._n_blocks(F.col("size"))))
        )

    def _split(self, members_df: DataFrame) -> Iterator[DataFrame]:
        """Split oversized nodes level by level, yielding tiles for nodes that are small enough or at maximum depth."""
        tokens_df = self._signatures.select("doc_id", "weight", "tokens")
        for depth in range(1, self._paths.max_depth + 1):
            members_df = materialize(
                members_df.select("node", "doc_id", "weight", "label")
            )
            nodes_df = materialize(self._mixed_nodes(members_df))
            joined_df = adaptive_lookup_join(members_df, nodes_df, "node")
            is_leaf = (F.col("n_outside") == 1) | F.lit(depth == self._paths.max_depth)
            yield _build_block_pairs(joined_df.where(is_leaf))
            if nodes_df.where(~is_leaf).isEmpty():
                return
            pending_df = (
                joined_df.where(~is_leaf)
                .groupBy("doc_id", "label")
                .agg(F.collect_set("node").alias("nodes"))
            )
            frontier_df = materialize(
                sparse_lookup_join(
                    tokens_df,
                    materialize(pending_df.withColumn("uses", F.lit(1))),
                    "doc_id",
                )
            )
            tokens_df = frontier_df.select(*tokens_df.columns)
            members_df = self._descend(frontier_df)

    def _mixed_nodes(self, members_df: DataFrame) -> DataFrame:
        """Return nodes that have multiple labels, with the dominant label and block counts inside and outside it."""
        label_stats_df = members_df.groupBy("node", "label").agg(
            F.sum("weight").alias("weight"), F.count("*").alias("uses")
        )
        nodes_df = label_stats_df.groupBy("node").agg(
            F.max(F.struct("weight", "label"))["label"].alias("main_label"),
            self._n_blocks(F.max("weight")).alias("n_inside"),
            self._n_blocks(F.sum("weight") - F.max("weight")).alias("n_outside"),
            F.sum("uses").alias("uses"),
        )
        return nodes_df.where("n_outside > 0")

    def _n_blocks(self, weight: Column) -> Column:
        return F.ceil(weight / self._paths.node_size)

    def _compare(self, tiles_df: DataFrame) -> DataFrame:
        """Find candidate groups in each tile by sketch, then verify them. Only the candidates' texts are shuffled."""
        sketches_df = tiles_df.join(
            self._signatures.select("doc_id", "sketch"), "doc_id"
        )
        tile_members_df = sketches_df.groupBy("tile").agg(
            F.collect_list(F.struct("doc_id", "label", "weight", "sketch")).alias(
                "members"
            )
        )
        config = self._paths
        candidates_df = tile_members_df.mapInArrow(
            lambda batches: _find_candidate_groups(batches, config),
            "candidates bigint, doc_id bigint, label bigint",
        )
        candidate_docs_df = candidates_df.groupBy("doc_id").agg(
            F.collect_set("candidates").alias("candidates"),
            F.min("label").alias("label"),
            F.lit(1).alias("uses"),
        )
        texts_df = sparse_lookup_join(
            self._texts, materialize(candidate_docs_df), "doc_id"
        ).withColumn("candidates", F.explode("candidates"))
        return texts_df.groupBy("candidates").applyInArrow(
            lambda group: _verify_candidate_links(group, config),
            "doc_id bigint, other_id bigint",
        )


def _assign_block(n_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("node", "doc_id"), n_blocks)


def _build_block_pairs(members_df: DataFrame) -> DataFrame:
    """Build a tile for each pair of blocks in a node, unless both belong to its dominant label."""
    n_inside = F.col("n_inside")
    n_outside = F.col("n_outside")
    is_inside = F.col("label") == F.col("main_label")
    block = F.when(is_inside, n_outside + _assign_block(n_inside)).otherwise(
        _assign_block(n_outside)
    )
    n_partners = F.when(is_inside, n_outside).otherwise(n_outside + n_inside)
    pairs_df = members_df.withColumn("block", block).withColumn(
        "partner", F.explode(F.sequence(F.lit(0), n_partners - 1))
    )
    tile = F.xxhash64(
        "node", F.least("block", "partner"), F.greatest("block", "partner")
    )
    return pairs_df.where("block != partner").withColumn("tile", tile)


def _find_candidate_groups(
    batches: Iterator[pa.RecordBatch], config: ChosenPathConfig
) -> Iterator[pa.RecordBatch]:
    """Assign a group id to the members of each tile that are connected by sketch similarity.

    A low-weight group's id is just its smallest label. Every tree that finds the group then assigns the same id, so
    its texts are shuffled once instead of once per tree.
    """
    min_agreement = config.min_agreement
    weight_threshold = config.node_size / config.n_trees
    for batch in batches:
        members = batch["members"].values
        doc_ids, labels, weights = (
            members.field(name).to_numpy() for name in ("doc_id", "label", "weight")
        )
        sketches = Ragged.from_binary(members.field("sketch")).values.reshape(
            -1, N_MINHASHES
        )
        group_ids = np.zeros(len(members), np.int64)
        is_candidate = np.zeros(len(members), bool)
        bounds = batch["members"].offsets.to_pylist()
        for tile, rows in zip(
            batch["tile"].to_pylist(), map(slice, bounds, bounds[1:])
        ):
            group_ids[rows], is_candidate[rows] = shingles.merge_by_sketch(
                sketches[rows], labels[rows], min_agreement
            )
            if weights[rows].sum() > weight_threshold:
                _, group_indices = np.unique(group_ids[rows], return_inverse=True)
                group_ids[rows] ^= np.where(
                    np.bincount(group_indices, weights[rows])[group_indices]
                    > weight_threshold,
                    tile,
                    0,
                )
        yield pa.record_batch(
            {"candidates": group_ids, "doc_id": doc_ids, "label": labels}
        ).filter(is_candidate)


def _verify_candidate_links(group: pa.Table, config: ChosenPathConfig) -> pa.Table:
    labels = group["label"].to_numpy()
    shingle_sets = shingles.build_shingle_sets(
        group["text"].combine_chunks().fill_null(""), config.n_words
    )
    merged_labels = shingles.merge_by_jaccard(shingle_sets, labels, config.is_linked)
    return pa.table({"doc_id": labels, "other_id": merged_labels}).filter(
        labels != merged_labels
    )
