"""Assign records to weighted shards by rendezvous hashing (Thaler and Ravishankar, 1998) with built-in Spark functions.

Each (key, shard) pair gets a pseudo-random score, and the key goes to the highest-scoring shard. A score depends only
on the key, the shard index and its weight, so adding a shard only moves records into that shard, and draining one
only moves its own records.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodtide.llm.rows import pack_row, row_hash, unpack_row
from moodtide.llm.spans import bind_once
from moodtide.operators.ordering import with_preceding_aggregates

# Each shard's records are split into 2^12 blocks, which can be numbered by separate tasks.
_BLOCK_BITS = 12
_FRACTION_BITS = 52


def shard_for_key(key: Column, weights: Sequence[float]) -> Column:
    """Return a key's zero-based shard index. Shards get keys in proportion to their weights; weight 0 drains a shard.

    Keys are hashed as strings, so widening an id's type does not change assignments. Null is a valid key.
    """
    if not any(weights) or not all(0 <= weight < math.inf for weight in weights):
        raise ValueError(
            "weights must be finite and not negative, and at least one must be positive"
        )

    def select_shard(key_hash: Column) -> Column:
        def score_shard(weight: Column, shard: Column) -> Column:
            hash_bits = F.shiftrightunsigned(
                F.xxhash64(key_hash, shard), 64 - _FRACTION_BITS
            )
            return F.struct(
                (weight / -F.log((hash_bits + 0.5) / 2.0**_FRACTION_BITS)).alias("bid"),
                shard.alias("shard"),
            )

        return F.array_max(
            F.transform(F.lit([float(weight) for weight in weights]), score_shard)
        )["shard"]

    return bind_once(F.xxhash64(key.cast("string")), select_shard)


def assign_shards(
    records: DataFrame, key: Column, weights: Sequence[float]
) -> DataFrame:
    """Add each record's ``shard`` and its ``slot``, a contiguous zero-based index within the shard.

    Slots are ordered by a hash of the whole record, which shuffles each shard deterministically and spreads a hot key
    across many tasks. No task sorts a whole shard. Records with equal or null keys share a shard, and duplicate rows
    get consecutive slots. Other columns of any type pass through, except that existing ``shard`` and ``slot`` columns
    are overwritten. Empty input gives empty output.
    """
    sharded = pack_row(
        records,
        shard=shard_for_key(key, weights),
        order=row_hash(records),
        records=F.lit(1),
    )
    block = F.shiftright("order", 64 - _BLOCK_BITS)
    numbered = with_preceding_aggregates(
        sharded, ["shard"], ["order"], block, sums=["records"]
    )
    return unpack_row(numbered, shard=F.col("shard"), slot=F.col("earlier_records"))


def write_shards(
    records: DataFrame, key: Column, weights: Sequence[float], output_dir: str
) -> None:
    """Write records and their slots as Parquet under ``<output_dir>/shard=<n>``. The directory must not exist yet."""
    assign_shards(records, key, weights).write.partitionBy("shard").parquet(output_dir)
