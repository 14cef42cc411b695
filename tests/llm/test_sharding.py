"""Tests for rendezvous hashing: weighted distribution, stability under resharding and slot assignment."""

import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from moodtide.llm import queries
from moodtide.llm.sharding import assign_shards, shard_for_key, write_shards
from tests.llm.support import (
    DOCS_SCHEMA,
    assert_conflicting_columns_preserved,
    assert_no_python_udfs,
    query_sample,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, create_df, collect_rows


def assert_contiguous_slots(assigned_df):
    slots_by_shard = defaultdict(list)
    for shard, slot in collect_rows(assigned_df, "shard", "slot"):
        slots_by_shard[shard].append(slot)
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())


def count_shard_moves(spark, old_weights, new_weights):
    key = F.col("id")
    return Counter(
        collect_rows(
            spark.range(40_000).select(
                shard_for_key(key, old_weights).alias("a"),
                shard_for_key(key, new_weights).alias("b"),
            )
        )
    )


def test_distribution_follows_weights_and_records_move_only_to_new_shard(spark):
    move_counts = count_shard_moves(spark, [1, 2, 5], [1, 2, 5, 2])
    assert all(new in (old, 3) for old, new in move_counts)
    for shard, share in enumerate([0.1, 0.2, 0.5, 0.2]):
        shard_size = sum(
            count for (_, new), count in move_counts.items() if new == shard
        )
        assert shard_size == pytest.approx(40_000 * share, rel=0.05)


def test_draining_a_shard_moves_only_its_records(spark):
    assert set(count_shard_moves(spark, [1, 1, 1], [1, 0, 1])) == {
        (0, 0),
        (2, 2),
        (1, 0),
        (1, 2),
    }


@pytest.mark.parametrize("weights", [[], [0], [1, -1], [float("inf")], [float("nan")]])
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError, match="weights"):
        shard_for_key(F.lit(1), weights)


def test_slots_do_not_depend_on_partitioning(spark):
    single_partition_df, multi_partition_df = (
        assign_shards(spark.range(0, 3000, 1, num_partitions), F.col("id") % 7, [1] * 3)
        for num_partitions in (1, 5)
    )
    assert_rows_equal(single_partition_df, multi_partition_df)
    assert_contiguous_slots(single_partition_df)


def test_handles_nulls_duplicates_long_texts_and_conflicting_columns(spark):
    records_df = create_df(
        spark,
        [(None, None), (None, ""), (1, "x" * 1_000_000), *[(2, "same")] * 5],
        DOCS_SCHEMA,
    )
    assigned_df = assign_shards(
        with_conflicting_columns(records_df, "shard", "slot", "order"),
        F.col("doc_id"),
        [1] * 4,
    )
    assert_rows_equal(assigned_df.select("doc_id", "text"), records_df)
    assert len(set(collect_rows(assigned_df, "doc_id", "shard"))) == 3
    assert_contiguous_slots(assigned_df)
    assert_conflicting_columns_preserved(assigned_df)
    assert assign_shards(records_df.limit(0), F.col("doc_id"), [1]).collect() == []


def test_written_shards_contain_all_records(spark, work_dir):
    write_shards(spark.range(200), F.col("id"), [1, 1], work_dir)
    written_df = spark.read.parquet(work_dir).select("id", "shard", "slot")
    assert_rows_equal(written_df, assign_shards(spark.range(200), F.col("id"), [1, 1]))


def test_shard_manifest_on_sample_data(spark, sample):
    manifest = queries.shard_manifest(spark, sample)
    texts = query_sample(sample, "SELECT doc_id, encode(text) FROM documents")
    assert_rows_equal(
        manifest.select("doc_id", "size", "text_crc32"),
        [(i, len(t) + 1, zlib.crc32(t)) for i, t in texts],
    )
    assert set(collect_rows(manifest, "shard", "grown_shard")) == {
        (old, new) for old in range(8) for new in (old, 8)
    }
    assert_contiguous_slots(manifest)
    assert_no_python_udfs(manifest)
