"""Helpers for running vectorized NumPy code over text columns in chunks of a few megabytes."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

CHUNK_BYTES = 2**20

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

# 2^64 divided by the golden ratio, the standard Fibonacci hashing multiplier.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to a few chunks, unless the session already configures a batch size.

    By default a batch of documents is tens of megabytes, and the JVM and Python each hold several off-heap copies.
    Spark reads the setting only when a job runs, so it is left set on the session.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, 4 * CHUNK_BYTES)


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the bytes of non-null strings, and their start offsets plus the final end offset."""
    _, offsets, data = texts.buffers()
    offset_dtype = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    offsets = np.frombuffer(offsets, offset_dtype, texts.offset + len(texts) + 1)[
        texts.offset :
    ].astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_utf8_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow string array from UTF-8 bytes and offsets without copying the bytes."""
    buffers = pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, *buffers)


def iter_chunk_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield consecutive slices of whole texts, so memory use scales with chunk size rather than batch size."""
    _, offsets = to_utf8_buffers(texts)
    starts = np.flatnonzero(np.diff(offsets[:-1] // CHUNK_BYTES, prepend=-1)).tolist()
    return (slice(start, stop) for start, stop in pairwise([*starts, len(texts)]))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray, step: int = 1) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - step * offsets[:-1], lengths) + np.arange(
        0, step * offsets[-1], step
    )


def find_flagged_runs(
    flags: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of each run of flagged bytes. Runs never cross text boundaries."""
    continues_run = np.zeros(len(flags) + 1, bool)
    continues_run[1:-1] = flags[:-1] & flags[1:]
    continues_run[offsets] = False
    return (
        np.flatnonzero(flags & ~continues_run[:-1]),
        np.flatnonzero(flags & ~continues_run[1:]) + 1,
    )


def byte_to_char_offsets(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Convert UTF-8 byte offsets to code point offsets."""
    return offsets - np.searchsorted(np.flatnonzero(data >> 6 == 0b10), offsets)


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit values. The mapping is bijective, so it adds no collisions."""
    hashes = hashes * HASH_MULTIPLIER
    return hashes ^ (hashes >> np.uint64(32))


def make_text_udf(
    chunk_fn: Callable[[pa.Array], pa.Array | Sequence], result_type: pa.DataType
) -> Callable[[Column], Column]:
    """Create an Arrow UDF from a function that maps a chunk of non-null texts to one value per text."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        results = [
            pa.array(chunk_fn(texts[chunk]), result_type)
            for chunk in iter_chunk_slices(texts)
        ]
        return pa.chunked_array(results, result_type).combine_chunks()

    return F.arrow_udf(apply_in_chunks, from_arrow_type(result_type))
