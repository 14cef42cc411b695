"""Weighted PageRank with a bounded relative error for every node."""

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodtide.graph.edges import EDGES_PER_TASK, Graph, PartitionedEdges
from moodtide.options import InvalidOption

STEPS_PER_CYCLE = 8
MAX_CYCLES = 200

# Fraction of the error budget allocated to the relative term, which allows larger residuals for high ranks.
_RELATIVE_TOLERANCE_FACTOR = 0.1


def pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-3,
    edges_per_task: int = EDGES_PER_TASK,
) -> DataFrame:
    """Return each node's ``name``, ``in_degree`` and ``rank``, with ranks normalized to a mean of 1.

    Dangling nodes distribute their rank uniformly. This only rescales the solution of
    ``rank = 1 + damping * inflow``, so that equation is solved directly and normalized once at the end.

    Steps are batched into cycles, each with one Spark job and one materialized result. A cycle ends with the linear
    combination of its iterates that minimizes the residual (reduced rank extrapolation), roughly halving the number
    of steps. A node's residual is its change in rank after one more step. If no residual exceeds ``a + b * rank``,
    each node's relative error is at most ``a + b * horizon``, where the horizon is the number of steps over which
    rank contributions decay.
    """
    if not 0 < damping < 1 or tolerance <= 0:
        raise InvalidOption(
            "the damping must lie between 0 and 1, and the tolerance must be positive"
        )
    graph = Graph(edges)
    transitions = graph.attach(
        graph.edges, "src", graph.nodes.select("node", "out_weight")
    ).select(
        "src", "dst", (damping * F.col("weight") / F.col("out_weight")).alias("share")
    )
    # Self-loops with a null share keep every node in each step's output and carry its previous iterates forward.
    self_loops = graph.nodes.select(
        F.col("node").alias("src"), F.col("node").alias("dst")
    )

    error_before_scaling = tolerance / (2 + tolerance)
    horizon = (
        math.log((1 - damping) / max(1, graph.node_count), damping)
        + 1
        + 1 / (1 - damping)
    )
    abs_tol = error_before_scaling * (1 - _RELATIVE_TOLERANCE_FACTOR)
    rel_tol = error_before_scaling * _RELATIVE_TOLERANCE_FACTOR / horizon
    residual_tol = abs_tol + rel_tol * F.abs(f"rank_{STEPS_PER_CYCLE}")

    ranks = graph.nodes.select("node", F.lit(1.0).alias("rank"))
    with PartitionedEdges(
        transitions.unionByName(self_loops, allowMissingColumns=True), edges_per_task
    ) as adjacency:
        for _ in range(MAX_CYCLES):
            iterates = _run_cycle(adjacency, ranks).withColumn(
                "allowance", residual_tol
            )
            rank, scaled_residual = _extrapolate_ranks(iterates)
            ranks = iterates.select("node", rank.alias("rank"))
            max_scaled_residual, mean_rank = iterates.agg(
                F.max(F.abs(scaled_residual)), F.avg(rank)
            ).first()
            if max_scaled_residual is None or max_scaled_residual <= 1:
                return graph.nodes.join(ranks, "node").select(
                    "name", "in_degree", (F.col("rank") / mean_rank).alias("rank")
                )
    raise RuntimeError(
        f"PageRank did not reach a tolerance of {tolerance} in {MAX_CYCLES * STEPS_PER_CYCLE} steps"
    )


def _run_cycle(adjacency: PartitionedEdges, ranks: DataFrame) -> DataFrame:
    """Run one cycle, returning each node's initial rank as ``rank_0`` and its rank after step i as ``rank_<i>``."""
    iterates = ranks.withColumnRenamed("rank", "rank_0")
    for step in range(STEPS_PER_CYCLE):
        previous_ranks = (
            F.expr(f"max(IF(share IS NULL, rank_{i}, NULL)) AS rank_{i}")
            for i in range(step + 1)
        )
        next_rank = F.expr(
            f"1 + coalesce(sum(share * rank_{step}), 0) AS rank_{step + 1}"
        )
        iterates = (
            adjacency.send(iterates)
            .groupBy(F.col("dst").alias("node"))
            .agg(*previous_ranks, next_rank)
        )
    return adjacency.run(iterates)


def _extrapolate_ranks(iterates: DataFrame) -> tuple[Column, Column]:
    """Return the extrapolated rank and its residual as a multiple of the per-node tolerance, ``allowance``.

    The weights sum to 1 and minimize the combined step deltas. Only their Gram matrix is collected to the driver.
    """
    deltas = [
        f"((rank_{step + 1} - rank_{step}) / allowance)"
        for step in range(STEPS_PER_CYCLE)
    ]
    row_indices, col_indices = np.triu_indices(STEPS_PER_CYCLE)
    dot_product_exprs = (
        f"coalesce(sum({deltas[i]} * {deltas[j]}), 0)"
        for i, j in zip(row_indices, col_indices)
    )
    gram = np.zeros((STEPS_PER_CYCLE, STEPS_PER_CYCLE))
    gram[row_indices, col_indices] = gram[col_indices, row_indices] = (
        iterates.selectExpr(*dot_product_exprs).first()
    )
    regularized_gram = gram / (np.trace(gram) or 1.0) + 1e-14 * np.eye(STEPS_PER_CYCLE)
    weights = np.linalg.solve(regularized_gram, np.ones(STEPS_PER_CYCLE))
    weights = (weights / weights.sum()).tolist()
    rank = sum(
        weight * F.col(f"rank_{step + 1}") for step, weight in enumerate(weights)
    )
    return rank, sum(weight * F.expr(delta) for weight, delta in zip(weights, deltas))
