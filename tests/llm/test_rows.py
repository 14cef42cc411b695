"""Tests that operators which hash whole rows preserve columns that Spark cannot hash."""

import pytest
from pyspark.sql import functions as F

from moodtide.llm.packing import pack_pieces
from moodtide.llm.rows import look_up, unpack_row
from moodtide.llm.sharding import assign_shards
from tests.support import create_df, collect_rows

METADATA = [(doc_id, f'{{"crawl":{doc_id}}}') for doc_id in range(6)]


@pytest.fixture
def docs(spark):
    return create_df(spark, METADATA, "doc_id BIGINT, meta STRING").withColumn(
        "meta", F.parse_json("meta")
    )


def collect_metadata(df):
    return collect_rows(df.withColumn("meta", F.to_json("meta")), "doc_id", "meta")


def test_sharding_preserves_variant_column(docs):
    sharded = assign_shards(docs, F.col("doc_id"), [1])
    assert collect_metadata(sharded) == METADATA and collect_rows(sharded, "slot") == [
        (slot,) for slot in range(6)
    ]


def test_packing_preserves_variant_column(docs):
    assert (
        collect_metadata(pack_pieces(docs.withColumn("length", F.col("doc_id") + 1), 8))
        == METADATA
    )


def test_salted_lookup_preserves_variant_column(spark, docs, nothing_fits):
    joined = look_up(
        docs, F.lit("hot"), create_df(spark, [("hot", 1)], "key STRING, verdict INT")
    )
    assert collect_metadata(unpack_row(joined.filter("verdict = 1"))) == METADATA
