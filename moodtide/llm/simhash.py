"""Near-duplicate detection with SimHash (Charikar, 2002), linking texts whose fingerprints differ in few bits."""

from dataclasses import dataclass
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodtide.graph.components import connected_components
from moodtide.llm.batches import make_text_udf
from moodtide.llm.rows import (
    sha256_key,
    look_up,
    broadcast_or_salted_join,
    unpack_row,
    clean_utf8_text,
)
from moodtide.llm.vantage_trees import SHARD_SIZE, find_spanning_edges
from moodtide.sources.workspace import materialize

_SEED = 42
_HASHES_PER_STEP = 2**15


@dataclass(frozen=True)
class SimHash:
    """Fingerprints texts by shingles of ``shingle_words`` words, linking those within Hamming distance ``max_distance``.

    ASCII letters are lower-cased and words are split on ASCII whitespace. Every shingle of the full text is hashed
    with XXH64, duplicates included, and a fingerprint bit is set if it is set in more than half of the hashes. A text
    with fewer than ``shingle_words`` words forms one shingle. A null or blank text has fingerprint 0 and is linked
    like any other.
    """

    shingle_words: int = 3
    max_distance: int = 3
    shard_size: int = SHARD_SIZE

    def __post_init__(self):
        if self.shingle_words < 1:
            raise ValueError("shingle_words must be at least 1")

    def fingerprint(self, text: Column) -> Column:
        """Compute the fingerprint of a non-null text as a signed 64-bit integer."""
        return make_text_udf(
            partial(_compute_fingerprints, shingle_words=self.shingle_words), pa.int64()
        )(text)

    def components(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``fingerprint``, ``component_id`` and ``component_size`` for each row.

        Linked texts form a connected component, whose id is its minimum ``doc_id`` (null only if all its ids are
        null). Duplicate rows are kept and count towards the size. Other columns are ignored, and empty input gives
        empty output. Texts are read once and never shuffled.
        """
        members = self._members(docs)
        return members.select(
            "doc_id",
            "fingerprint",
            F.col("first.doc_id").alias("component_id"),
            "component_size",
        )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Keep the row with the minimum ``doc_id`` in each component, with all its columns unchanged.

        Null ids sort last. Ties between equal ids are broken by a hash, so exactly one row is kept.
        """
        duplicates = self._members(docs).filter(F.col("component_size") > 1)
        canonical_counts = duplicates.groupBy("key").agg(
            F.count_if(F.col("key") == F.col("first.key")).alias("claims")
        )
        canonical_counts = materialize(canonical_counts.filter(F.col("claims") != 1))
        joined = look_up(docs, sha256_key("doc_id", "text"), canonical_counts)

        deduplicated = joined.filter(F.isnull("claims")).select("row")
        if not canonical_counts.filter(F.col("claims") > 1).isEmpty():
            resolved_ties = (
                joined.filter(F.col("claims") > 1)
                .groupBy("key")
                .agg(F.min_by("row", "identity").alias("row"))
            )
            deduplicated = deduplicated.unionByName(resolved_ties.select("row"))
        return unpack_row(deduplicated)

    def _members(self, docs: DataFrame) -> DataFrame:
        """Return each row's id, ``key`` and fingerprint, with its component's canonical row (``first``) and size."""
        fingerprint = self.fingerprint(clean_utf8_text()).alias("fingerprint")
        fingerprints = materialize(
            docs.select(
                "doc_id", sha256_key("doc_id", "text").alias("key"), fingerprint
            )
        )
        sort_key = F.struct(F.isnull("doc_id").alias("last"), "doc_id", "key")
        fingerprint_stats = fingerprints.groupBy("fingerprint").agg(
            F.min(sort_key).alias("first"), F.count("*").alias("size")
        )
        fingerprint_stats = materialize(fingerprint_stats)

        edges = find_spanning_edges(
            fingerprint_stats, self.max_distance, self.shard_size
        )
        components = connected_components(edges).select(
            F.col("name").alias("fingerprint"), "group"
        )
        duplicates = fingerprint_stats.join(components, "fingerprint", "left").filter(
            F.isnotnull("group") | (F.col("size") > 1)
        )
        duplicates = materialize(
            duplicates.withColumn("group", F.coalesce("group", "fingerprint"))
        )
        component_stats = duplicates.groupBy("group").agg(
            F.min("first").alias("first"), F.sum("size").alias("component_size")
        )
        component_lookup = broadcast_or_salted_join(
            duplicates.select("fingerprint", "group"), component_stats, ["group"]
        ).drop("group")
        return broadcast_or_salted_join(
            fingerprints, component_lookup, ["fingerprint"], "left"
        ).withColumns(
            {
                "first": F.coalesce("first", sort_key),
                "component_size": F.coalesce("component_size", F.lit(1)),
            }
        )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> list[int]:
    return [
        _compute_fingerprint(text, shingle_words)
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join, zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _HASHES_PER_STEP):
        bits = np.unpackbits(hashes[start : start + _HASHES_PER_STEP].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )
