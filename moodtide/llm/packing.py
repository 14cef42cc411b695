"""Pack tokenized documents into training sequences with best-fit decreasing bin packing (Ding et al., 2024).

Only documents longer than a sequence are split. The pieces are then placed longest first, each in the open
sequence with the least remaining capacity that still fits it, which leaves almost no padding.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from moodtide.llm.batches import lengths_to_offsets, iter_chunk_slices, concat_ranges
from moodtide.llm.encoding import DEFAULT_MEMORY_BYTES, TOKEN_DTYPE, BroadcastEncoder
from moodtide.llm.rows import pack_row, row_hash, unpack_row, clean_utf8_text
from moodtide.sources.workspace import materialize

PIECES_PER_GROUP = 2**13


def tokenize_and_split_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int,
    eos_id: int,
    cache_bytes: int = DEFAULT_MEMORY_BYTES,
) -> DataFrame:
    """Tokenize each document, append ``eos_id``, and split it into full-length pieces and a remainder.

    Returns one row per piece with its ``doc_id``, its ``start`` and ``length`` within the document's ``doc_tokens``
    tokens, and its ``ids`` as little-endian 32-bit integers. A null or empty text yields only the EOS token.
    Duplicate rows and null ids are kept, other columns are ignored, and an empty input yields no pieces.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    encoder = BroadcastEncoder(docs.sparkSession, tokenizer_path, cache_bytes)

    def split_chunk(chunk: pa.RecordBatch) -> pa.RecordBatch:
        segments = encoder.local().encode(chunk["text"])
        doc_offsets = segments.token_offsets[segments.first]
        ids = np.insert(segments.ids, doc_offsets[1:], eos_id)
        doc_tokens = np.diff(doc_offsets) + 1
        piece_counts = -(-doc_tokens // capacity)
        doc_indices = np.repeat(np.arange(len(chunk)), piece_counts)
        starts = concat_ranges(np.zeros_like(piece_counts), piece_counts, capacity)
        lengths = np.minimum(doc_tokens[doc_indices] - starts, capacity)
        buffers = [
            None,
            pa.py_buffer(lengths_to_offsets(lengths) * TOKEN_DTYPE.itemsize),
            pa.py_buffer(ids),
        ]
        return pa.record_batch(
            {
                "doc_id": chunk["doc_id"].take(doc_indices),
                "start": starts,
                "length": lengths,
                "doc_tokens": doc_tokens[doc_indices],
                "ids": pa.Array.from_buffers(
                    pa.large_binary(), len(lengths), buffers
                ).cast(pa.binary()),
            }
        )

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            split_chunk(batch[chunk])
            for batch in batches
            for chunk in iter_chunk_slices(batch["text"])
        )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, start long, length long, doc_tokens long, ids binary"
    return docs.select("doc_id", clean_utf8_text().alias("text")).mapInArrow(
        split_batches, schema
    )


def pack_pieces(
    pieces: DataFrame, capacity: int, pieces_per_group: int = PIECES_PER_GROUP
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``; a sequence's pieces are contiguous from offset 0.

    Pieces are hash-partitioned into groups of about ``pieces_per_group``, so each group has the same length
    distribution and wastes about one sequence compared with packing globally. Spark sorts each group and streams it
    through the packer, so no task holds a whole group in memory. Ties in length are broken by the row hash, which
    makes the result independent of input partitioning. Sequence ids are unique but not consecutive.

    Only ``length`` is required, and values outside 1 to ``capacity`` raise an error. Duplicate rows are placed
    separately. Other columns pass through, except that existing ``sequence_id`` and ``offset`` columns are replaced.
    """
    pieces = materialize(
        pack_row(pieces, length=F.col("length"), identity=row_hash(pieces))
    )
    num_groups = max(1, math.ceil(pieces.count() / pieces_per_group))
    partitioned = pieces.withColumn(
        "group", F.pmod("identity", F.lit(num_groups))
    ).repartition("group")
    ordered = partitioned.sortWithinPartitions(
        "group", F.desc("length"), "identity"
    ).select("group", "length", "row")

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_group, sequences = None, None
        for batch in batches:
            sequence_ids, offsets = [], []
            for group, length in zip(
                batch["group"].to_pylist(), batch["length"].to_pylist()
            ):
                if group != current_group:
                    current_group = group
                    sequences = OpenSequences(capacity)
                sequence_index, offset = sequences.place(length)
                sequence_ids.append(sequence_index * num_groups + group)
                offsets.append(offset)
            yield pa.record_batch(
                {"row": batch["row"], "sequence_id": sequence_ids, "offset": offsets}
            )

    schema = (
        StructType([ordered.schema["row"]])
        .add("sequence_id", LongType())
        .add("offset", LongType())
    )
    return unpack_row(
        ordered.mapInArrow(pack_partition, schema),
        sequence_id=F.col("sequence_id"),
        offset=F.col("offset"),
    )


def assemble_sequences(
    packed_pieces: DataFrame, capacity: int, pad_id: int
) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``n_tokens``, piece ``offsets`` and padded ``ids``.

    A sequence is padded to ``capacity`` unless its length is a power of two, which can be batched without padding.
    """
    sequences = packed_pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces"),
    )
    pad_length = (
        F.when(F.bit_count("n_tokens") == 1, 0)
        .otherwise(capacity - F.col("n_tokens"))
        .cast("int")
    )
    padding = F.unhex(
        F.repeat(F.lit(np.array(pad_id, TOKEN_DTYPE).tobytes().hex()), pad_length)
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece))
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.offset").alias("offsets"),
        F.concat(ids, padding).alias("ids"),
    )


class OpenSequences:
    """Tracks partially filled sequences in a segment tree indexed by remaining capacity.

    Leaf r holds r if some sequence has exactly r free tokens, and 0 otherwise. Each internal node holds the maximum
    of its children, so a best-fit lookup takes O(log capacity) regardless of how many sequences are open.
    """

    def __init__(self, capacity: int):
        self._capacity = capacity
        self._width = 1 << capacity.bit_length()
        self._most_room = [0] * (2 * self._width)
        self._with_room: list[list[int]] = [[] for _ in range(capacity)]
        self._opened = 0

    def place(self, length: int) -> tuple[int, int]:
        """Place a piece in the best-fit sequence, or a new one if none fits. Return the sequence index and offset."""
        if length is None or not 1 <= length <= self._capacity:
            raise ValueError(
                f"a piece of length {length} does not fit sequences of {self._capacity} tokens"
            )
        if self._most_room[1] < length:
            sequence_index = self._opened
            remaining = self._capacity
            self._opened += 1
        else:
            remaining = self._tightest(length)
            sequence_index = self._with_room[remaining].pop()
            self._refresh(remaining)
        if remaining > length:
            self._with_room[remaining - length].append(sequence_index)
            self._refresh(remaining - length)
        return sequence_index, self._capacity - remaining

    def _tightest(self, length: int) -> int:
        node = 1
        while node < self._width:
            node = 2 * node + (self._most_room[2 * node] < length)
        return node - self._width

    def _refresh(self, remaining: int) -> None:
        node = self._width + remaining
        self._most_room[node] = remaining if self._with_room[remaining] else 0
        while node := node // 2:
            self._most_room[node] = max(
                self._most_room[2 * node], self._most_room[2 * node + 1]
            )
