"""Shared graph utilities: numeric node ids, skew-tolerant joins and edges partitioned for iterative algorithms."""

from collections.abc import Callable
from contextlib import AbstractContextManager
from itertools import count

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from moodtide.operators.joins import ROWS_PER_SALT, HotKeys, spread_join
from moodtide.sources.session import settings
from moodtide.sources.sizing import fits_broadcast
from moodtide.sources.workspace import materialize

EDGES_PER_TASK = 1_000_000

# Below this many edges, an additional task is not worth the overhead.
_MIN_EDGES_PER_TASK = 20_000

_AQE_ENABLED_KEY = "spark.sql.adaptive.enabled"


class Graph:
    """A materialized edge list with node names mapped to numeric ids for use in iterative algorithms.

    A node's id is a hash of its name, so assigning ids needs no join and is independent of input partitioning.
    The hash is reseeded until there are no collisions. Weights default to 1.
    """

    def __init__(self, edges: DataFrame):
        if "weight" not in edges.columns:
            edges = edges.withColumn("weight", F.lit(1))
        named_edges = materialize(edges.select("src", "dst", "weight"))
        endpoints = named_edges.select(
            "weight", F.posexplode(F.array("src", "dst")).alias("is_target", "name")
        )
        nodes = materialize(
            endpoints.groupBy("name").agg(
                F.count("*").alias("degree"),
                F.sum("is_target").alias("in_degree"),
                F.sum("weight").alias("strength"),
                F.sum(F.col("weight") * (1 - F.col("is_target"))).alias("out_weight"),
            )
        )
        for seed in count():
            self._seed = seed
            summary = nodes.agg(
                F.count("*"), F.count_distinct(self._number("name")), F.sum("strength")
            )
            self.node_count, distinct_id_count, self.total_strength = summary.first()
            if distinct_id_count == self.node_count:
                break
        self.nodes = nodes.withColumn("node", self._number("name"))
        self.edges = named_edges.withColumns(
            {endpoint: self._number(endpoint) for endpoint in ("src", "dst")}
        )
        self._nodes_fit_broadcast = fits_broadcast(self.nodes)

    def attach(
        self, df: DataFrame, join_key: str, node_values: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join ``node_values``, which must have at most one row per ``node``, to ``df`` on ``join_key``."""
        node_values = node_values.withColumnRenamed("node", join_key)
        if self._nodes_fit_broadcast:
            return df.join(F.broadcast(node_values), join_key, how)
        return spread_join(materialize(df), node_values, [join_key], how)

    def contract(self, edges: DataFrame, labels: DataFrame) -> DataFrame:
        """Contract all nodes with the same ``label`` into one node and return the remaining edges."""
        for endpoint in ("src", "dst"):
            labelled_edges = self.attach(
                edges, endpoint, labels.select("node", "label")
            )
            edges = labelled_edges.withColumn(endpoint, F.col("label")).drop("label")
        return merge_parallel_edges(edges)

    def groups(self, contractions: list[DataFrame]) -> DataFrame:
        """Compose successive contractions to give each node its ``group`` (smallest member name) and ``group_size``."""
        *earlier_steps, labels = (step.select("node", "label") for step in contractions)
        for step in reversed(earlier_steps):
            joined = self.attach(step, "label", labels.toDF("node", "onward"), "left")
            labels = joined.select("node", F.coalesce("onward", "label").alias("label"))
        members = materialize(self.nodes.join(labels, "node"))
        group_aggs = F.min("name").alias("group"), F.count("*").alias("group_size")
        groups = members.groupBy(F.col("label").alias("node")).agg(*group_aggs)
        return self.attach(members, "label", groups).drop("node", "label")

    def _number(self, column_name: str) -> Column:
        return F.xxhash64(F.lit(self._seed), column_name)


def add_reverse_edges(edges: DataFrame) -> DataFrame:
    """Return each edge and its reverse in a single pass over the input."""
    reverse_edge = F.struct(F.col("dst").alias("src"), F.col("src").alias("dst"))
    return edges.select(
        F.inline(F.array(F.struct("src", "dst"), reverse_edge)), "weight"
    )


def merge_parallel_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and merge edges with the same source and target, summing their weights."""
    return (
        edges.filter(F.col("src") != F.col("dst"))
        .groupBy("src", "dst")
        .agg(F.sum("weight").alias("weight"))
    )


class PartitionedEdges:
    """Context manager that caches edges partitioned by source, so that each iteration shuffles only node values.

    The cache is backed by ``stored``, a materialized copy in the shared directory. The edges of a hub (high-degree
    node) are salted across several tasks, and its value is replicated to each of them.
    """

    def __init__(self, edges: DataFrame, edges_per_task: int = EDGES_PER_TASK):
        self.stored = edges = materialize(edges)
        degrees = edges.groupBy("src").count()
        self.count, max_degree = (
            value or 0 for value in degrees.agg(F.sum("count"), F.max("count")).first()
        )
        parallelism = edges.sparkSession.sparkContext.defaultParallelism
        self._partitions = max(
            min(parallelism, 2 + self.count // _MIN_EDGES_PER_TASK),
            self.count // edges_per_task,
        )

        self.hub_degree = min(
            edges_per_task, max(ROWS_PER_SALT, self.count // (4 * self._partitions))
        )
        self._hubs = (
            HotKeys(edges, ["src"], self.hub_degree)
            if max_degree > self.hub_degree
            else None
        )
        self._keys = ["src", "salt"] if self._hubs else ["src"]
        self._edges = (self._hubs.spread(edges) if self._hubs else edges).repartition(
            self._partitions, *self._keys
        )

    def __enter__(self) -> "PartitionedEdges":
        # Disable AQE: an adaptive plan hides its output partitioning, so joins would reshuffle the cached edges.
        with settings(self._edges.sparkSession, {_AQE_ENABLED_KEY: False}):
            self._edges.persist()
        return self

    def __exit__(self, *_exc_info: object) -> None:
        self._edges.unpersist()

    def send(self, node_values: DataFrame) -> DataFrame:
        """Join each edge to the row of ``node_values`` whose ``node`` is the edge's source."""
        node_values = node_values.withColumnRenamed("node", "src")
        if self._hubs:
            node_values = self._hubs.repeat(node_values)
        return self._edges.join(node_values.hint("shuffle_hash"), self._keys).drop(
            "salt"
        )

    def gather(
        self, messages: DataFrame, aggregate: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Apply a chain of aggregations, all keyed by ``node``, to messages with about one row per edge.

        Repartitioning by node lets the whole chain run with one shuffle. Hub rows stay distributed to avoid skew.
        """
        if not self._hubs:
            return aggregate(messages.repartition(self._partitions, "node"))
        hub_messages, other_messages = self._hubs.split(
            messages.withColumn("src", F.col("node"))
        )
        return aggregate(
            other_messages.repartition(self._partitions, "node")
        ).unionByName(aggregate(hub_messages))

    def run(self, df: DataFrame) -> DataFrame:
        """Materialize a chain of ``send`` calls and per-target aggregations as a single job.

        Aggregations are co-partitioned with the edges, so each step takes one shuffle and needs no replanning.
        """
        with self._partitioned_alike():
            return materialize(df)

    def first(self, df: DataFrame) -> Row:
        """Return the row of a global aggregation, computed with the same settings as ``run``."""
        with self._partitioned_alike():
            return df.first()

    def _partitioned_alike(self) -> AbstractContextManager[None]:
        return settings(
            self._edges.sparkSession,
            {"spark.sql.shuffle.partitions": self._partitions, _AQE_ENABLED_KEY: False},
        )
