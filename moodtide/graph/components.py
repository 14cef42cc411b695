"""Connected components by randomised contraction (after Bögeholz, Brand and Todor, 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodtide.graph.edges import (
    EDGES_PER_TASK,
    Graph,
    PartitionedEdges,
    add_reverse_edges,
)

HOPS_PER_STEP = 5


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each node's ``name``, ``degree``, ``group`` (the smallest name in its component) and ``group_size``.

    Each step labels every node with the lowest-hash node within a few hops, then contracts the graph. The hash is
    reseeded at every step, so the graph shrinks by a constant factor regardless of topology, and even a long chain
    takes only a logarithmic number of steps. Neighbour lists are never collected.
    """
    graph = Graph(edges)
    adjacency = PartitionedEdges(add_reverse_edges(graph.edges), edges_per_task)
    contractions = []
    while adjacency.count or not contractions:
        with adjacency:
            contractions.append(
                _propagate_min_labels(adjacency, step=len(contractions))
            )
        adjacency = PartitionedEdges(
            graph.contract(adjacency.stored, contractions[-1]), edges_per_task
        )
    return graph.groups(contractions).select("name", "degree", "group", "group_size")


def _propagate_min_labels(adjacency: PartitionedEdges, step: int) -> DataFrame:
    min_hash_label = F.min_by("label", F.xxhash64(F.lit(step), "label")).alias("label")
    dst_node = F.col("dst").alias("node")
    labels = (
        adjacency.stored.withColumn("label", F.explode(F.array("src", "dst")))
        .groupBy(dst_node)
        .agg(min_hash_label)
    )
    for _ in range(HOPS_PER_STEP - 1):
        labels = adjacency.send(labels).groupBy(dst_node).agg(min_hash_label)
    return adjacency.run(labels)


def reciprocal_edges(edges: DataFrame) -> DataFrame:
    """Return one edge per pair of nodes connected in both directions. The input edges must be distinct."""
    pair_counts = edges.groupBy(
        F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")
    ).count()
    return pair_counts.filter(F.col("count") == 2).drop("count")
