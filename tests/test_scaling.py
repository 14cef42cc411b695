"""Test the join strategies, pushdown and pruning that keep jobs efficient on large, skewed inputs."""

import math
import random
import re
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from moodtide.operators import trends
from moodtide.operators.authors import opinion_changes
from moodtide.operators.joins import interval_join, lookup_join, spread_join
from moodtide.options import DEFAULT_SCOPE
from moodtide.plans import audience
from moodtide.plans.definitions import load_reference_sql
from moodtide.plans.inputs import Inputs
from moodtide.plans.saved import FIRST_FULL_DAY, LAST_FULL_DAY, all_saved_runs
from moodtide.sources.session import settings
from moodtide.sources.workspace import materialize
from tests.support import (
    assert_rows_equal,
    connect_duckdb,
    create_df,
    get_physical_plan,
    collect_rows,
    sample_dir,
)

PLANS = all_saved_runs()


@pytest.mark.parametrize(
    "name",
    [
        "watchlist_coverage",
        "searched_term_scores",
        "late_post_audit",
        "term_series_correlation",
    ],
)
def test_term_matching_and_range_joins_use_hash_joins(spark, sample, name):
    plan = get_physical_plan(PLANS[name](spark, sample))
    assert "BroadcastHashJoin" in plan
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample):
    with settings(spark, {"spark.sql.maxMetadataStringLength": 2000}):
        plan = get_physical_plan(PLANS["term_scores"](spark, sample))
    assert "EqualTo(language,en)" in plan and "LessThanOrEqual(post_timestamp," in plan
    assert (
        "ReadSchema: struct<content:string,post_timestamp:bigint,sentiment:int,language:string>"
        in plan
    )


def test_empty_query_skips_text_normalization(spark, sample):
    assert "regexp_replace" not in get_physical_plan(
        PLANS["window_metrics"](spark, sample)
    )


@pytest.mark.parametrize("join", [lookup_join, spread_join])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_non_broadcast_join_matches_plain_join_and_salts_hot_key(
    spark, nothing_fits, join, how
):
    posts_df = spark.range(6000).selectExpr(
        "id AS post_id", "IF(id % 2 = 0, 0, nullif(id % 101, 7)) AS key"
    )
    lookup_df = spark.range(80).selectExpr("int(id % 60) AS key", "id AS value")
    with settings(
        spark, {"spark.sql.adaptive.enabled": False, "spark.sql.shuffle.partitions": 32}
    ):
        joined_df = join(posts_df, lookup_df, ["key"], how)
        assert "SortMergeJoin" in get_physical_plan(joined_df)
        assert_rows_equal(joined_df, posts_df.join(lookup_df, "key", how))
        partition_sizes = Counter(
            collect_rows(joined_df.select(F.spark_partition_id()))
        )
    assert max(partition_sizes.values()) < partition_sizes.total() / 5


def test_correlation_candidates_prune_most_pairs_without_false_negatives(spark):
    tagged_df = Inputs(spark, sample_dir("sf0.1")).tagged(DEFAULT_SCOPE)
    normalized_df = materialize(
        trends.normalize_series(
            trends.build_daily_series(tagged_df, FIRST_FULL_DAY, LAST_FULL_DAY)
        )
    )
    names, vectors = zip(*collect_rows(normalized_df))
    correlated_pairs = {
        (names[a], names[b])
        for a, b in zip(*np.nonzero(np.triu(np.corrcoef(vectors), 1) >= 0.8))
    }
    candidates = collect_rows(trends.find_correlation_candidates(normalized_df, 0.8))
    assert correlated_pairs <= set(candidates)
    assert len(candidates) < math.comb(len(names), 2) / 3


def test_interval_join_matches_brute_force(spark):
    rng = random.Random(2)
    timestamps = [*range(-40, 300), -(2**63), 2**63 - 1]
    random_intervals = [
        (start, start + rng.choice([-3, 0, 1, 9, 150]))
        for start in rng.choices(range(-50, 250), k=40)
    ]
    points_df = create_df(
        spark, [(ms,) for ms in [*timestamps, None]], "post_timestamp BIGINT"
    )
    for intervals in (random_intervals, [*random_intervals, (-(2**63), 2**63 - 1)], []):
        joined_df = interval_join(
            points_df, create_df(spark, intervals, "start_ms BIGINT, stop_ms BIGINT")
        )
        assert_rows_equal(
            joined_df,
            [
                (ms, start, stop)
                for ms in timestamps
                for start, stop in intervals
                if start <= ms <= stop
            ],
        )


def test_opinion_changes_are_counted_across_slice_boundaries_within_author_and_timestamp(
    spark, awkward
):
    expected = (
        connect_duckdb(awkward)
        .sql(load_reference_sql(audience.author_opinion_changes))
        .fetchall()
    )
    assert_rows_equal(
        opinion_changes(Inputs(spark, awkward).tagged(DEFAULT_SCOPE), slices=40),
        expected,
    )
