"""Exact Hamming distance search over 64-bit fingerprints using vantage-point trees (Yianilos, 1993).

A node splits its fingerprints by their distance from a vantage point. By the triangle inequality, that distance
differs by at most ``r`` for two fingerprints within ``r`` of each other. The inner child therefore also includes
fingerprints up to ``r`` beyond the boundary, so the two children never need to be compared.

This overlap compounds at each level, so it is kept small: two fingerprints within the radius differ by at most half
the radius in one of their 32-bit halves, and one tree is built per half. At radius 3 the cost then grows as about
n^1.25, versus n^1.6 for a single tree on all bits. A node whose members are similar in its half uses all bits.

Spark builds the upper levels from exact counts until every shard fits in a task. Each task builds the rest locally.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodtide.llm.rows import repartition_for_compute
from moodtide.operators.joins import lookup_join
from moodtide.sources.workspace import materialize, release

SHARD_SIZE = 2**17

_LEAF_SIZE = 256
_LINKS_PER_MEMBER = 32
_COMPARISONS_PER_STEP = 2**20

_HALF_MASKS = (2**32 - 1, -(2**32))
_FULL_MASK = -1

# Candidate vantage points tried per node, on its half and on all bits. The one with the lowest split cost is used.
_HALF_TRIALS = 3
_FULL_TRIALS = 2

_PairBatches = Iterator[tuple[np.ndarray, np.ndarray]]


def find_close_pairs(
    fingerprints: DataFrame, radius: int, shard_size: int = SHARD_SIZE
) -> DataFrame:
    """Return all pairs ``src < dst`` of the distinct ``fingerprint`` values that differ in at most ``radius`` bits."""
    return _search_shards(fingerprints, radius, shard_size, _concat_pairs).distinct()


def find_spanning_edges(
    fingerprints: DataFrame, radius: int, shard_size: int = SHARD_SIZE
) -> DataFrame:
    """Return edges ``src < dst`` with the same connected components as ``find_close_pairs``.

    Each shard reduces its pairs to one edge per member, so dense near-duplicate clusters are never written as pairs.
    """
    return _search_shards(fingerprints, radius, shard_size, _spanning_forest).distinct()


def build_overlapping_shards(
    fingerprints: DataFrame, radius: int, shard_size: int = SHARD_SIZE
) -> DataFrame:
    """Return ``node, half, fingerprint`` rows such that any two fingerprints within ``radius`` share a node.

    A node is split as long as it has more than ``shard_size`` members and a split saves comparisons.
    """
    if not 0 <= radius < 64:
        raise ValueError("radius must be from 0 to 63")
    halves = fingerprints.select(
        "fingerprint", F.explode(F.lit(list(_HALF_MASKS))).alias("half")
    )
    members = halves.withColumn("node", F.col("half"))
    while not (
        splits := materialize(_find_best_splits(members, radius, shard_size))
    ).isEmpty():
        boundary_offset = _vantage_distance() - F.col("boundary")
        children = F.array(
            F.when(F.isnull("boundary"), F.col("node")),
            F.when(
                boundary_offset <= _trial_radius(radius),
                F.xxhash64("node", F.lit("inner")),
            ),
            F.when(boundary_offset > 0, F.xxhash64("node", F.lit("outer"))),
        )
        with_splits = lookup_join(members, splits, ["node"], "left")
        previous_members = members
        members = materialize(
            with_splits.select(
                "fingerprint",
                "half",
                F.explode(F.array_compact(children)).alias("node"),
            )
        )
        release(previous_members)
    return members


def _is_half_trial() -> Column:
    return F.col("trial") < _HALF_TRIALS


def _trial_radius(radius: int) -> Column:
    return F.when(_is_half_trial(), radius // 2).otherwise(radius)


def _vantage_distance() -> Column:
    """Return the Hamming distance from a fingerprint to the pseudo-random vantage point of its node and trial."""
    mask = F.when(_is_half_trial(), F.col("half")).otherwise(_FULL_MASK)
    return F.bit_count(
        F.col("fingerprint").bitwiseXOR(F.xxhash64("node", "trial")).bitwiseAND(mask)
    )


def _find_best_splits(members: DataFrame, radius: int, shard_size: int) -> DataFrame:
    """Return the ``trial`` and ``boundary`` of the lowest-cost split for each oversized ``node``."""
    trials = members.withColumn(
        "trial", F.explode(F.lit(list(range(_HALF_TRIALS + _FULL_TRIALS))))
    )
    histogram = trials.groupBy(
        "node", "trial", _vantage_distance().alias("boundary")
    ).count()
    distance_window = Window.partitionBy("node", "trial").orderBy("boundary")

    def cumulative_count(offset: int) -> Column:
        return F.sum("count").over(
            distance_window.rangeBetween(Window.unboundedPreceding, offset)
        )

    size = cumulative_count(Window.unboundedFollowing)
    inner_size = F.when(_is_half_trial(), cumulative_count(radius // 2)).otherwise(
        cumulative_count(radius)
    )
    split_cost = (inner_size / size) ** 2 + (1 - cumulative_count(0) / size) ** 2
    candidates = histogram.repartition("node").withColumns(
        {"size": size, "work_left": split_cost}
    )
    viable_splits = candidates.filter(
        (F.col("size") > shard_size) & (F.col("work_left") < 1)
    )
    best_splits = viable_splits.groupBy("node").agg(
        F.min(F.struct("work_left", "trial", "boundary")).alias("best")
    )
    return best_splits.select("node", "best.trial", "best.boundary")


def _search_shards(
    fingerprints: DataFrame,
    radius: int,
    shard_size: int,
    reduce_pairs: Callable[[_PairBatches, int], np.ndarray],
) -> DataFrame:
    def search(shard: pa.Table) -> pa.Table:
        values = np.sort(shard["fingerprint"].to_numpy())
        src, dst = reduce_pairs(
            iter_close_pairs(values, shard["half"][0].as_py(), radius), len(values)
        )
        return pa.table({"src": values[src], "dst": values[dst]})

    shards = repartition_for_compute(
        build_overlapping_shards(fingerprints, radius, shard_size), "node"
    )
    return shards.groupBy("node").applyInArrow(search, "src long, dst long")


def iter_close_pairs(values: np.ndarray, half_mask: int, radius: int) -> _PairBatches:
    """Yield batches of index pairs ``i < j`` of a shard's close values. Overlapping leaves may yield duplicates."""
    values = values.view(np.uint64)
    for leaf in iter_leaves(values, half_mask, radius):
        leaf_values = values[leaf]
        step = max(1, _COMPARISONS_PER_STEP // len(leaf))
        for start in range(0, len(leaf), step):
            is_close = (
                np.bitwise_count(
                    leaf_values[start : start + step, None] ^ leaf_values[start:]
                )
                <= radius
            )
            rows, columns = np.divmod(np.flatnonzero(is_close), len(leaf) - start)
            if (is_ordered := rows < columns).any():
                yield leaf[start + rows[is_ordered]], leaf[start + columns[is_ordered]]


def iter_leaves(
    values: np.ndarray, half_mask: int, radius: int
) -> Iterator[np.ndarray]:
    """Build one shard's tree and yield the member indices of each leaf in ascending order."""
    masks = np.repeat([half_mask, _FULL_MASK], [_HALF_TRIALS, _FULL_TRIALS]).view(
        np.uint64
    )[:, None]
    trial_radii = np.repeat([radius // 2, radius], [_HALF_TRIALS, _FULL_TRIALS])
    inner_limits = np.minimum(np.arange(65) + trial_radii[:, None], 64)
    rng = np.random.default_rng(0)

    stack = [np.arange(len(values))]
    while stack:
        members = stack.pop()
        if len(members) > _LEAF_SIZE:
            vantage_points = rng.integers(2**64, size=masks.shape, dtype=np.uint64)
            distances = np.bitwise_count((values[members] ^ vantage_points) & masks)
            cdf = np.cumsum(
                [np.bincount(trial, minlength=65) for trial in distances], axis=1
            ) / len(members)
            split_cost = (
                np.take_along_axis(cdf, inner_limits, axis=1) ** 2 + (1 - cdf) ** 2
            )
            trial, boundary = np.unravel_index(split_cost.argmin(), split_cost.shape)
            if split_cost[trial, boundary] < 1:
                stack.append(members[distances[trial] <= boundary + trial_radii[trial]])
                stack.append(members[distances[trial] > boundary])
                continue
        yield members


def _concat_pairs(pairs: _PairBatches, _size: int) -> np.ndarray:
    return np.concatenate([np.empty((2, 0), int), *map(np.stack, pairs)], axis=1)


def _spanning_forest(pairs: _PairBatches, size: int) -> np.ndarray:
    """Return the edges of a shallow, bounded-degree tree per connected component, using vectorized union-find."""
    parent = np.arange(size)

    def find_roots(nodes: np.ndarray) -> np.ndarray:
        while (parent[nodes] != nodes).any():
            parent[nodes] = parent[parent[nodes]]
            nodes = parent[nodes]
        return nodes

    for left, right in pairs:
        while len(left):
            left, right = find_roots(left), find_roots(right)
            needs_union = left != right
            left = left[needs_union]
            right = right[needs_union]
            np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
    roots = find_roots(np.arange(size))
    members = np.argsort(roots, kind="stable")
    component_start = np.searchsorted(roots[members], roots[members])
    position = np.arange(size) - component_start
    return np.stack(
        [members[component_start + (position - 1) // _LINKS_PER_MEMBER], members]
    )[:, position > 0]
