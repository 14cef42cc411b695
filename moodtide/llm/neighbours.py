"""Exact nearest-neighbour search by inner product, implemented as a block matrix join on int8-quantised vectors.

Multiplying two quantised tiles approximates every pair's score within a known error bound. Only pairs whose upper
bound can still reach a query's top k are rescored from the original vectors, so no true neighbour is missed.
"""

import heapq
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from moodtide.operators.ordering import top_per_group

BLOCK_BYTES = 32 * 2**20

_QUERIES_PER_TILE = 256
_CANDIDATES_PER_TILE = 2048
_PRODUCTS_PER_STEP = 2**20
_HEAP_ENTRY_BYTES = 128
_MAX_QUANTIZED_VALUE = 127

# Widens the score bounds by a margin well above their float64 rounding error.
_ROUNDING_TOLERANCE = 1e-9

_NEIGHBOURS_SCHEMA = pa.schema(
    [("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())]
)


def nearest_neighbours(
    queries: DataFrame, candidates: DataFrame, k: int, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return each query's top ``k`` candidates by inner product as ``query_id, rank, vec_id, score``.

    Both inputs need an integer ``vec_id`` and an ``embedding``; other columns are ignored. They are hash-partitioned
    by id into blocks of about ``block_bytes``, so identical vectors cause no skew, and a task holds one block from
    each side at a time. The cost is proportional to the product of the two input sizes.

    Scores are summed in double precision in component order, and ties go to the smaller id. A query never matches
    its own id or vectors of a different dimension, and returns all candidates if there are fewer than ``k``. Rows
    are dropped if their id is null, or their vector is null, empty, zero or has a null or non-finite component.
    Duplicate ids are deduplicated by keeping the greatest vector. An empty input yields no rows.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries = _filter_valid_vectors(queries)
    candidates = _filter_valid_vectors(candidates)
    query_blocks = _block_count(queries, k * _HEAP_ENTRY_BYTES, block_bytes)
    candidate_blocks = _block_count(candidates, 0, block_bytes)
    join_keys = ["length", "query_block", "candidate_block"]

    def group_by_block(
        vectors: DataFrame, query_block: Column, candidate_block: Column
    ):
        deduped = vectors.groupBy("vec_id").agg(F.max("embedding").alias("embedding"))
        blocks = deduped.withColumns(
            dict(zip(join_keys, (F.size("embedding"), query_block, candidate_block)))
        )
        return blocks.repartition(
            _task_count(vectors, query_blocks * candidate_blocks), *join_keys
        ).groupBy(*join_keys)

    block_top_k = (
        group_by_block(
            queries, _hash_block_id(query_blocks), _explode_block_ids(candidate_blocks)
        )
        .cogroup(
            group_by_block(
                candidates,
                _explode_block_ids(query_blocks),
                _hash_block_id(candidate_blocks),
            )
        )
        .applyInArrow(
            lambda left, right: _search_blocks(left, right, k),
            from_arrow_schema(_NEIGHBOURS_SCHEMA),
        )
    )
    top_k = top_per_group(
        block_top_k, ["query_id"], [F.desc("score"), F.asc("vec_id")], k, "rank"
    )
    return top_k.select("query_id", "rank", "vec_id", "score")


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda component: F.abs(component) < math.inf)
    is_nonzero = F.exists("embedding", lambda component: component != 0)
    valid_df = vectors.where(F.isnotnull("vec_id") & is_finite & is_nonzero)
    return valid_df.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")


def _block_count(vectors: DataFrame, extra_bytes_per_row: int, block_bytes: int) -> int:
    """Return the number of blocks needed to stay within ``block_bytes`` and give every core a block pair."""
    total_bytes = (
        vectors.agg(F.sum(8 * (F.size("embedding") + 1) + extra_bytes_per_row)).first()[
            0
        ]
        or 0
    )
    num_cores = vectors.sparkSession.sparkContext.defaultParallelism
    return math.ceil(max(total_bytes / block_bytes, math.sqrt(num_cores)))


def _task_count(vectors: DataFrame, num_block_pairs: int) -> int:
    """Return one task per block pair, capped at 100 per core. Spark would size tasks by bytes, not compute cost."""
    return min(
        num_block_pairs, 100 * vectors.sparkSession.sparkContext.defaultParallelism
    )


def _hash_block_id(num_blocks: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(num_blocks)).cast("int")


def _explode_block_ids(num_blocks: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))


@dataclass(frozen=True)
class Tile:
    """Vectors with their int8 ``codes``. ``errors`` bounds each vector's L2 distance from ``codes * scales``."""

    ids: np.ndarray
    vectors: np.ndarray
    codes: np.ndarray
    scales: np.ndarray
    norms: np.ndarray
    errors: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, vectors: np.ndarray) -> "Tile":
        """Quantise non-zero vectors to int8 with a per-vector scale."""
        vectors = vectors.astype(np.float64)
        scales = np.abs(vectors).max(axis=1) / _MAX_QUANTIZED_VALUE
        scaled = vectors / scales[:, None]
        codes = np.rint(scaled).astype(np.int8)
        norms = np.linalg.norm(scaled, axis=1) * scales
        errors = (
            np.linalg.norm(scaled - codes, axis=1) * scales
            + _ROUNDING_TOLERANCE * norms
        )
        return cls(ids, vectors, codes, scales, norms, errors)

    def score_bounds(self, other: "Tile") -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper bounds on every pair's inner product, using the Cauchy-Schwarz inequality."""
        # NumPy's matmul is only fast for floats, so pick a float dtype that represents these integer sums exactly.
        dtype = (
            np.float32
            if self.codes.shape[1] * _MAX_QUANTIZED_VALUE**2 < 2**24
            else np.float64
        )
        estimate = (self.codes.astype(dtype) @ other.codes.astype(dtype).T) * np.outer(
            self.scales, other.scales
        )
        error = np.column_stack([self.errors, self.norms + self.errors]) @ np.stack(
            [other.norms, other.errors]
        )
        return estimate - error, estimate + error

    def exact_scores(
        self, rows: np.ndarray, other: "Tile", columns: np.ndarray
    ) -> np.ndarray:
        """Compute the selected pairs' inner products, batched to bound memory since ties may select a whole tile."""
        batch_size = max(1, _PRODUCTS_PER_STEP // self.vectors.shape[1])
        scores = np.empty(len(rows))
        for start in range(0, len(rows), batch_size):
            batch = slice(start, start + batch_size)
            scores[batch] = np.cumsum(
                self.vectors[rows[batch]] * other.vectors[columns[batch]], axis=1
            )[:, -1]
        return scores


def _split_into_tiles(block: pa.Table, size: int) -> list[Tile]:
    ids = block["vec_id"].to_numpy()
    vectors = (
        block["embedding"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
    )
    return [
        Tile.of(ids[start : start + size], vectors[start : start + size])
        for start in range(0, len(ids), size)
    ]


def _search_blocks(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    if not len(queries) or not len(candidates):
        return _NEIGHBOURS_SCHEMA.empty_table()
    candidate_tiles = _split_into_tiles(candidates, _CANDIDATES_PER_TILE)
    results = []
    for query_tile in _split_into_tiles(queries, _QUERIES_PER_TILE):
        heaps = [[] for _ in query_tile.ids]
        for candidate_tile in candidate_tiles:
            _merge_tile(heaps, query_tile, candidate_tile, k)
        rows = [
            {"query_id": query_id, "vec_id": -negated_id, "score": score}
            for query_id, heap in zip(query_tile.ids.tolist(), heaps)
            for score, negated_id in heap
        ]
        results.append(pa.Table.from_pylist(rows, _NEIGHBOURS_SCHEMA))
    return pa.concat_tables(results)


def _merge_tile(heaps: list[list], queries: Tile, candidates: Tile, k: int) -> None:
    """Merge a candidate tile into each query's top-k min-heap of (score, negated id), whose root is the worst match."""
    lower, upper = queries.score_bounds(candidates)
    not_self = queries.ids[:, None] != candidates.ids
    thresholds = np.array([heap[0][0] if len(heap) == k else -np.inf for heap in heaps])
    if len(candidates.ids) > k and np.isinf(thresholds).any():
        thresholds = np.maximum(
            thresholds,
            np.partition(np.where(not_self, lower, -np.inf), -k, axis=1)[:, -k],
        )
    rows, columns = np.nonzero((upper >= thresholds[:, None]) & not_self)

    scores = queries.exact_scores(rows, candidates, columns)
    ids = candidates.ids[columns]
    sort_order = np.lexsort((ids, -scores, rows))
    top_k = sort_order[np.arange(len(rows)) - np.searchsorted(rows, rows) < k]
    for row, score, vec_id in zip(
        rows[top_k].tolist(), scores[top_k].tolist(), ids[top_k].tolist()
    ):
        push = heapq.heappush if len(heaps[row]) < k else heapq.heappushpop
        push(heaps[row], (score, -vec_id))
