"""Test graph algorithms against reference solutions on graphs with chains, hubs, dangling nodes and closed cycles."""

import random
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from moodtide.graph.communities import find_communities
from moodtide.graph.components import connected_components
from moodtide.graph.edges import Graph, PartitionedEdges
from moodtide.graph.pagerank import pagerank
from moodtide.plans import audience
from moodtide.sources import workspace
from moodtide.sources.session import settings
from moodtide.sources.sizing import BROADCAST_LIMIT_SETTING
from tests.support import list_data_files, create_df, get_physical_plan, collect_rows

EDGE_SCHEMA = "src STRING, dst STRING, weight BIGINT"


def make_random_edges() -> list[tuple]:
    rng = random.Random(3)
    pairs = {(f"r{rng.randrange(150)}", f"r{rng.randrange(150)}") for _ in range(170)}
    pairs |= {(f"chain{n}", f"chain{n + 1}") for n in range(400)}
    pairs |= {("hub", f"fan{n}") for n in range(200)} | {
        (f"fan{n}", "hub") for n in range(150, 400)
    }
    pairs |= {("", "é"), ("é", "😀"), ("😀", ""), ("r1", "")}
    return [
        (src, dst, rng.choice([1, 1, 2, 50]))
        for src, dst in sorted(pairs)
        if src != dst
    ]


def flood_fill(edges) -> dict[str, frozenset]:
    components = {}
    for src, dst, *_ in edges:
        merged = components.get(src, frozenset([src])) | components.get(
            dst, frozenset([dst])
        )
        components |= dict.fromkeys(merged, merged)
    return components


def solve_pagerank(edges) -> dict[str, float]:
    index = {
        name: n
        for n, name in enumerate(sorted({node for edge in edges for node in edge[:2]}))
    }
    weights = np.zeros((len(index), len(index)))
    for src, dst, weight in edges:
        weights[index[dst], index[src]] = weight
    weights[:, weights.sum(axis=0) == 0] = 1
    ranks = np.linalg.solve(
        np.eye(len(index)) - 0.85 * weights / weights.sum(axis=0),
        np.full(len(index), 0.15),
    )
    return dict(zip(index, ranks))


def modularity(edges, community: dict[str, str]) -> float:
    total_weight = sum(weight for *_, weight in edges)
    volumes = Counter()
    for src, dst, weight in edges:
        volumes[community[src]] += weight
        volumes[community[dst]] += weight
    internal_weight = sum(
        weight for src, dst, weight in edges if community[src] == community[dst]
    )
    return internal_weight / total_weight - sum(
        (volume / (2 * total_weight)) ** 2 for volume in volumes.values()
    )


def test_connected_components_match_flood_fill(spark):
    result_df = connected_components(
        create_df(spark, make_random_edges(), EDGE_SCHEMA), edges_per_task=250
    )
    expected = sorted(
        (name, min(members), len(members))
        for name, members in flood_fill(make_random_edges()).items()
    )
    assert collect_rows(result_df, "name", "group", "group_size") == expected


def test_pagerank_matches_exact_solution_within_tolerance(spark):
    ranks_df = pagerank(
        create_df(spark, make_random_edges(), EDGE_SCHEMA), edges_per_task=190
    )
    assert dict(collect_rows(ranks_df, "name", "rank")) == pytest.approx(
        solve_pagerank(make_random_edges()), rel=1e-3
    )
    assert +Counter(dict(collect_rows(ranks_df, "name", "in_degree"))) == Counter(
        dst for _, dst, _ in make_random_edges()
    )


def test_author_influence_matches_pagerank_on_sample_data(spark, sample):
    edges = collect_rows(
        audience.mention_edges(spark, sample), "from_nick", "to_nick", "post_count"
    )
    influence = dict(
        collect_rows(audience.author_influence(spark, sample), "nick", "influence")
    )
    assert influence == pytest.approx(solve_pagerank(edges), rel=1e-3)


def test_author_communities_on_sample_data(spark, sample):
    edges = collect_rows(
        audience.mention_edges(spark, sample), "from_nick", "to_nick", "post_count"
    )
    rows = collect_rows(audience.author_communities(spark, sample))
    community = {nick: name for nick, _, name, _ in rows}
    component = flood_fill(edges)
    assert len(rows) == len(component)
    assert modularity(edges, community) >= 0.5
    for nick, strength, name, size in rows:
        members = {other for other in community if community[other] == name}
        assert (name, size) == (min(members), len(members))
        assert members <= component[nick]
        assert strength == sum(
            weight for *endpoints, weight in edges if nick in endpoints
        )


def test_recovers_planted_communities_regardless_of_row_order_and_partitioning(spark):
    edges = [
        (f"{clique}{a}", f"{clique}{b}", 5)
        for clique in "wxyz"
        for a in range(5)
        for b in range(a)
    ]
    edges += [("w0", "x0", 1), ("x1", "y1", 1)]
    result_df = find_communities(create_df(spark, edges, EDGE_SCHEMA))
    assert all(
        group == f"{name[0]}0"
        for name, group in collect_rows(result_df, "name", "group")
    )
    assert collect_rows(
        find_communities(create_df(spark, edges[::-1], EDGE_SCHEMA).repartition(5))
    ) == collect_rows(result_df)


def test_communities_merge_while_modularity_improves(spark):
    chain = [(f"n{n}", f"n{n + 1}", 1) for n in range(4000)]
    result_df = find_communities(create_df(spark, chain, EDGE_SCHEMA), tolerance=0.01)
    assert modularity(chain, dict(collect_rows(result_df, "name", "group"))) > 0.95


def test_results_are_unchanged_when_graph_is_too_large_to_broadcast(spark, request):
    edges_df = create_df(
        spark,
        [edge for edge in make_random_edges() if not edge[0].startswith("chain")],
        EDGE_SCHEMA,
    )
    communities = collect_rows(find_communities(edges_df, tolerance=0.2))
    ranks = dict(collect_rows(pagerank(edges_df), "name", "rank"))
    request.getfixturevalue("nothing_fits")
    assert collect_rows(find_communities(edges_df, tolerance=0.2)) == communities
    assert dict(collect_rows(pagerank(edges_df), "name", "rank")) == pytest.approx(
        ranks, rel=1e-3
    )


def test_large_graph_community_detection_does_not_materialize_edges_every_iteration(
    spark, tmp_path, monkeypatch
):
    edges = [
        (f"{clique}{a}", f"{clique}{b}", 1)
        for clique in "xyz"
        for a in range(60)
        for b in range(a)
    ]
    monkeypatch.setattr(workspace, "shared_folder", lambda _: str(tmp_path))
    with settings(spark, {BROADCAST_LIMIT_SETTING: 0}):
        rows = collect_rows(
            find_communities(create_df(spark, edges, EDGE_SCHEMA)), "name", "group"
        )
    assert rows == sorted(
        (f"{clique}{n}", f"{clique}0") for clique in "xyz" for n in range(60)
    )
    assert sum(
        pq.read_metadata(path).num_rows for path in list_data_files(tmp_path)
    ) < 5 * len(edges)


def test_results_are_unchanged_when_hubs_and_communities_exceed_task_size(spark):
    edges_df = create_df(
        spark,
        [edge for edge in make_random_edges() if not edge[0].startswith("chain")],
        EDGE_SCHEMA,
    )
    communities_df = find_communities(edges_df, tolerance=0.2, edges_per_task=100)
    assert max(collect_rows(communities_df, "group_size")) > (100,)
    assert collect_rows(communities_df) == collect_rows(
        find_communities(edges_df, tolerance=0.2)
    )


def test_hub_edges_are_distributed_across_partitions(spark):
    star_df = spark.range(1, 4001).select(
        F.lit(0).cast("bigint").alias("src"), F.col("id").alias("dst")
    )
    with PartitionedEdges(star_df, edges_per_task=200) as edges:
        messages_df = edges.send(spark.range(1).toDF("node"))
        partition_sizes = [
            count
            for _, count in collect_rows(
                messages_df.groupBy(F.spark_partition_id()).count()
            )
        ]
    assert sum(partition_sizes) == 4000
    assert max(partition_sizes) < 4000 / 3


def test_send_does_not_shuffle_edges(spark):
    with PartitionedEdges(
        spark.range(100).selectExpr("id AS src", "id + 1 AS dst")
    ) as edges:
        assert (
            get_physical_plan(edges.send(spark.range(100).toDF("node"))).count(
                "ENSURE_REQUIREMENTS"
            )
            == 1
        )


def test_node_ids_are_rehashed_on_collision(spark, monkeypatch):
    monkeypatch.setattr(
        Graph,
        "_number",
        lambda graph, name: F.xxhash64(name) if graph._seed else F.length(name),
    )
    assert (
        len(
            set(
                collect_rows(
                    Graph(create_df(spark, [("a", "b", 1)], EDGE_SCHEMA)).nodes, "node"
                )
            )
        )
        == 2
    )
