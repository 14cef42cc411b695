"""Tests for the block matrix nearest-neighbour join, checked against brute force."""

import math

import numpy as np
import pytest

from moodtide.llm import queries
from moodtide.llm.definitions import EMBEDDING_NEIGHBOURS_SQL
from moodtide.llm.neighbours import Tile, nearest_neighbours
from tests.llm.support import query_sample, with_conflicting_columns
from tests.support import assert_rows_equal, collect_rows


def vectors(spark, rows):
    return spark.createDataFrame(rows, "vec_id BIGINT, embedding ARRAY<FLOAT>")


@pytest.mark.parametrize("length", [1, 3, 64, 2000])
def test_score_bounds_are_valid_and_tight(length):
    rng = np.random.default_rng(length)
    left, right = (
        rng.normal(size=(50, length)) * 10.0 ** rng.integers(-9, 9, (50, 1))
        for _ in range(2)
    )
    lower, upper = Tile.of(np.arange(50), left).score_bounds(
        Tile.of(np.arange(50), right)
    )
    assert (lower <= left @ right.T).all() and (left @ right.T <= upper).all()
    assert (
        upper - lower
        < 0.06 * np.outer(np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1))
    ).all()


@pytest.mark.parametrize("block_bytes", [30_000, 2**25])
def test_full_recall_when_one_third_of_vectors_are_identical(spark, block_bytes):
    rng = np.random.default_rng(0)
    matrix = (rng.normal(size=(9000, 8)) * rng.uniform(0.1, 3, (9000, 1))).astype(
        np.float32
    )
    matrix[::3] = 4 * matrix[1]
    df = vectors(spark, list(enumerate(matrix.tolist())))
    expected = []
    for query_id in range(0, len(matrix), 100):
        scores = np.cumsum(matrix.astype(float) * matrix[query_id], axis=1)[:, -1]
        neighbour_ids = [
            i for i in np.argsort(-scores, kind="stable")[:6].tolist() if i != query_id
        ][:5]
        expected += [
            (query_id, rank, i, scores[i]) for rank, i in enumerate(neighbour_ids, 1)
        ]
    assert (
        collect_rows(
            nearest_neighbours(df.filter("vec_id % 100 = 0"), df, 5, block_bytes)
        )
        == expected
    )


def test_handles_invalid_duplicate_and_mixed_dimension_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    valid_rows = [
        (10, [1.0, 0.0]),
        (10, [1.0, 0.0]),
        (11, [-2.0, 1.0]),
        (12, [0.0, 1.0]),
        (12, [3.0, 0.0]),
        (13, [1.0]),
    ]
    df = with_conflicting_columns(
        vectors(spark, [*enumerate(invalid_vectors), *valid_rows, (None, [9.0, 9.0])]),
        "score",
        "length",
    )
    assert collect_rows(nearest_neighbours(df, df, 20)) == [
        (10, 1, 12, 3.0),
        (10, 2, 11, -2.0),
        (11, 1, 10, -2.0),
        (11, 2, 12, -6.0),
        (12, 1, 10, 3.0),
        (12, 2, 11, -6.0),
    ]


def test_handles_empty_inputs(spark):
    empty_df = vectors(spark, [])
    single_row_df = vectors(spark, [(1, [1.0])])
    assert (
        nearest_neighbours(empty_df, single_row_df, 3).collect()
        == nearest_neighbours(single_row_df, empty_df, 3).collect()
        == []
    )


def test_query_matches_reference_sql(spark, sample):
    assert_rows_equal(
        queries.embedding_neighbours(spark, sample),
        query_sample(sample, EMBEDDING_NEIGHBOURS_SQL),
    )
