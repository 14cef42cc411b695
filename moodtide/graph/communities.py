"""Modularity-based community detection using a parallel Louvain method (Blondel et al., 2008)."""

from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodtide.graph.edges import (
    EDGES_PER_TASK,
    Graph,
    PartitionedEdges,
    add_reverse_edges,
    merge_parallel_edges,
)
from moodtide.operators.joins import spread_join
from moodtide.options import InvalidOption
from moodtide.sources.workspace import materialize


def find_communities(
    edges: DataFrame, tolerance: float = 0.005, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each node's ``name``, ``strength``, ``group`` (the smallest name in its community) and ``group_size``.

    Edges are treated as undirected. Nodes move to the neighbouring community with the highest modularity gain until
    a full iteration gains less than ``tolerance``. Each community is then contracted to a single node, so that whole
    communities can merge, and the process repeats until a level also gains less than ``tolerance``. All decisions
    are based on hashes and integer sums, so the result is deterministic.
    """
    if not tolerance > 0:
        raise InvalidOption(f"the tolerance must be positive, got {tolerance}")
    graph = Graph(edges)
    nodes = graph.nodes.select("node", "strength")
    undirected_edges = materialize(_to_undirected(graph.edges))
    level_labels = []
    while True:
        with PartitionedEdges(
            _build_adjacency(undirected_edges, nodes), edges_per_task
        ) as adjacency:
            labels, gain = _optimize_level(
                graph, adjacency, nodes, len(level_labels), tolerance
            )
            level_labels.append(labels)
            if gain < tolerance:
                return graph.groups(level_labels).select(
                    "name", "strength", "group", "group_size"
                )
            nodes, undirected_edges = materialize(
                _aggregate_communities(labels)
            ), adjacency.run(_to_undirected(_label_edges(adjacency, labels)))


def _to_undirected(edges: DataFrame) -> DataFrame:
    """Return one undirected edge per pair of adjacent nodes, summing the weights of both directions."""
    return merge_parallel_edges(
        edges.withColumns(
            {"src": F.least("src", "dst"), "dst": F.greatest("src", "dst")}
        )
    )


def _build_adjacency(undirected_edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return each edge in both directions plus a null-weight self-loop per node, with the target node's strength."""
    dst_nodes = nodes.withColumnRenamed("node", "dst")
    neighbour_edges = spread_join(
        add_reverse_edges(undirected_edges), dst_nodes.hint("shuffle_hash"), ["dst"]
    )
    return neighbour_edges.unionByName(
        dst_nodes.withColumn("src", F.col("dst")), allowMissingColumns=True
    )


def _optimize_level(
    graph: Graph,
    adjacency: PartitionedEdges,
    nodes: DataFrame,
    level: int,
    tolerance: float,
) -> tuple[DataFrame, float]:
    """Return the best labels found at one level and their modularity gain. Parallel moves can also lower modularity."""
    best_labels = nodes.withColumn("label", F.col("node"))
    initial_modularity = best_modularity = _modularity(
        graph, adjacency, nodes, adjacency.stored.limit(0)
    )
    for iteration in count():
        labels = best_labels
        for half in range(2):
            labels = adjacency.run(
                _run_local_moves(graph, adjacency, labels, level, 2 * iteration + half)
            )
        internal_weights = _label_edges(adjacency, labels).selectExpr(
            "IF(src = dst, weight, 0) AS weight"
        )
        gain = (
            _modularity(
                graph, adjacency, _aggregate_communities(labels), internal_weights
            )
            - best_modularity
        )
        if gain > 0:
            best_labels = labels
            best_modularity = best_modularity + gain
        if gain < tolerance:
            return best_labels, best_modularity - initial_modularity


def _label_edges(adjacency: PartitionedEdges, labels: DataFrame) -> DataFrame:
    """Return each undirected edge once, with ``src`` and ``dst`` replaced by their community labels.

    Each edge is shuffled to its lower-strength endpoint. Few nodes are stronger than a hub, so this avoids skew.
    """
    messages = adjacency.send(labels.withColumnRenamed("strength", "src_strength"))
    oriented_edges = messages.filter(
        F.struct("strength", "dst") < F.struct("src_strength", "src")
    )
    dst_labels = labels.selectExpr("node AS dst", "label AS dst_label").hint(
        "shuffle_hash"
    )
    return oriented_edges.join(dst_labels, "dst").selectExpr(
        "label AS src", "dst_label AS dst", "weight"
    )


def _modularity(
    graph: Graph,
    adjacency: PartitionedEdges,
    communities: DataFrame,
    internal_weights: DataFrame,
) -> float:
    """Compute modularity, excluding the constant contribution of edges contracted at earlier levels."""
    volumes = communities.select(
        F.col("strength").cast("decimal(18, 0)").alias("volume")
    )
    terms = internal_weights.select("weight").unionByName(
        volumes, allowMissingColumns=True
    )
    sums = adjacency.first(terms.selectExpr("2 * sum(weight)", "sum(volume * volume)"))
    internal_strength, squared_volume_sum = (int(value or 0) for value in sums)
    total_strength = graph.total_strength or 1
    return internal_strength / total_strength - squared_volume_sum / total_strength**2


def _aggregate_communities(labels: DataFrame) -> DataFrame:
    return labels.groupBy(F.col("label").alias("node")).agg(
        F.sum("strength").alias("strength")
    )


def _with_volumes(labels: DataFrame, max_members: int) -> DataFrame:
    """Add ``volume``, the total strength of each node's community, with at most ``max_members`` rows per window.

    To avoid skew, the volumes of the few larger communities are computed by partial aggregation and broadcast.
    """
    totals = labels.groupBy("label").agg(
        F.sum("strength").alias("volume"), F.count("*").alias("members")
    )
    joined = labels.join(
        F.broadcast(totals.filter(F.col("members") > max_members)), "label", "left"
    )
    community_window = Window.partitionBy(
        "label", F.when(F.isnotnull("members"), F.col("node"))
    )
    return joined.withColumn(
        "volume", F.coalesce("volume", F.sum("strength").over(community_window))
    ).drop("members")


def _run_local_moves(
    graph: Graph, adjacency: PartitionedEdges, labels: DataFrame, level: int, sweep: int
) -> DataFrame:
    """Run local moves for half of the nodes, alternating halves so that neighbours do not just swap communities.

    Each edge makes its source's community a candidate for its target. Self-loops supply the current community.
    """
    if sweep == 0:
        labels = labels.withColumn("volume", F.col("strength"))
    else:
        labels = _with_volumes(labels, adjacency.hub_degree)
    can_move = (
        F.pmod(F.xxhash64("dst", F.lit(level), F.lit(sweep // 2)), F.lit(2))
        == sweep % 2
    )
    messages = adjacency.send(labels.drop("strength")).withColumn(
        "stays", F.col("src") == F.col("dst")
    )
    candidates = messages.filter(can_move | F.col("stays")).withColumnRenamed(
        "dst", "node"
    )
    return adjacency.gather(candidates, lambda df: _select_best_labels(graph, df))


def _select_best_labels(graph: Graph, candidates: DataFrame) -> DataFrame:
    """Select the candidate ``label`` with the highest modularity gain per node. Ties favour the current label."""
    totals = candidates.groupBy("node", "strength", "label", "volume").agg(
        F.coalesce(F.sum("weight"), F.lit(0)).alias("weight"),
        F.bool_or("stays").alias("stays"),
    )
    volume_without_node = F.col("volume") - F.when(
        F.col("stays"), F.col("strength")
    ).otherwise(0)
    gain = F.col("weight") - F.col("strength") * (
        volume_without_node / (graph.total_strength or 1)
    )
    best_label = F.max(F.struct(gain.alias("gain"), "stays", "label"))["label"]
    return totals.groupBy("node", "strength").agg(best_label.alias("label"))
