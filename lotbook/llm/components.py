"""Distributed connected components for graphs of any size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotbook.llm.rows import broadcast_if_small
from lotbook.operators.keyed import lookup_join
from lotbook.sources.scratch import materialize


def _normalize_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.select(
        F.least("one", "other").alias("one"), F.greatest("one", "other").alias("other")
    )
    return materialize(
        canonical_edges.filter(F.col("one") != F.col("other")).distinct()
    )


def _relabel_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its representative in ``mapping``. Unmapped nodes are unchanged."""
    joined_df = lookup_join(df, mapping.toDF(column, "_to"), [column], "left")
    return joined_df.withColumn(column, F.coalesce("_to", column)).drop("_to")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with a representative node of its ``component``, given edges (``one``, ``other``).

    Only nodes with an edge to a different node are returned. Each iteration contracts the graph by mapping
    every node to the lowest-hash node among itself and its neighbours, then dropping self-loops. The graph
    shrinks by a constant factor per iteration, even if it is one long path. Neighbours are only aggregated,
    so no task has to collect all of a node's edges.
    """
    edges, contractions = _normalize_edges(edges), []
    while n_edges := edges.count():
        endpoints = F.array("one", "other")
        neighbours = edges.select(F.explode(endpoints).alias("node"), "*").select(
            "node", F.explode(endpoints).alias("near")
        )
        representative = F.min_by("near", F.xxhash64("near", F.lit(len(contractions))))
        mapping = materialize(
            neighbours.groupBy("node").agg(representative.alias("component"))
        )
        contractions.append((mapping, 2 * n_edges))
        mapping = broadcast_if_small(mapping, 2 * n_edges)
        edges = _normalize_edges(
            _relabel_nodes(_relabel_nodes(edges, "one", mapping), "other", mapping)
        )

    labels = edges.toDF("node", "component")
    max_labels = 0
    for mapping, max_nodes in reversed(contractions):
        labels = _relabel_nodes(
            mapping, "component", broadcast_if_small(labels, max_labels)
        )
        max_labels = max_nodes
    return labels
