"""Connected components of an edge list, using hooking and shortcutting (based on Liu and Tarjan, 2019)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitloom.llm.tables import adaptive_lookup_join
from fitloom.runtime import materialize


def connected_components(pairs: DataFrame) -> DataFrame:
    """Assign each document in the (``doc_id``, ``other_id``) pairs a ``component_id``: its component's smallest id.

    Each vertex hooks to its smallest neighbour. Each iteration then redirects hook edges to the grandparent and all
    other edges to their endpoints' parents, until only stars remain; a path of n vertices takes about log2(n)
    iterations. Each iteration is materialised in the shared directory, and high-degree vertices are salted to avoid skew.
    """
    edges = _build_edges(pairs, F.col("doc_id"), F.col("other_id"))
    while True:
        vertices = materialize(_aggregate_vertices(edges))
        if vertices.where((F.col("n_smaller") > 0) & (F.col("uses") > 1)).isEmpty():
            return vertices.select(
                F.col("vertex").alias("doc_id"), F.col("parent").alias("component_id")
            )
        for endpoint in ("high", "low"):
            parents = vertices.select(
                F.col("vertex").alias(endpoint),
                F.col("parent").alias(f"{endpoint}_parent"),
                "uses",
            )
            edges = adaptive_lookup_join(edges, parents, endpoint)
        is_hook = F.col("low") == F.col("high_parent")
        edges = _build_edges(
            edges,
            F.when(is_hook, F.col("high")).otherwise(F.col("high_parent")),
            F.col("low_parent"),
        )


def _build_edges(df: DataFrame, src: Column, dst: Column) -> DataFrame:
    edges = df.where(src != dst).select(
        F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")
    )
    return materialize(edges.distinct())


def _aggregate_vertices(edges: DataFrame) -> DataFrame:
    """Compute each vertex's parent (minimum id of itself and its neighbours), degree and smaller-neighbour count."""
    endpoints = edges.select("low", F.explode(F.array("high", "low")).alias("vertex"))
    return endpoints.groupBy("vertex").agg(
        F.min("low").alias("parent"),
        F.count("*").alias("uses"),
        F.count_if(F.col("low") < F.col("vertex")).alias("n_smaller"),
    )
