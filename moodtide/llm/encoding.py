"""Encode batches of text to token ids with a ``tokenizers`` file, caching the ids of pre-tokenized segments.

A BPE tokenizer first splits a text into words and never merges across those boundaries. Splitting the text at the
same boundaries therefore yields the same ids, and most of the resulting segments are cache hits.
"""

import os
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import chain, compress
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from moodtide.llm.batches import (
    lengths_to_offsets,
    from_utf8_buffers,
    mix_hashes,
    concat_ranges,
    to_utf8_buffers,
)

TOKEN_DTYPE = np.dtype("<u4")

# Cache size per worker. A smaller cache yields the same ids but re-encodes rare words more often.
DEFAULT_MEMORY_BYTES = 128 * 2**20

# A cache entry takes 64 bytes. Its key is the segment's zero-padded bytes followed by its length. Segments that
# exceed the key size or the id limit are rare and are not cached.
_KEY_BYTES = 24
_IDS_PER_ENTRY = 9
_CACHE_ENTRY_DTYPE = np.dtype(
    [
        ("key", "<u8", _KEY_BYTES // 8),
        ("count", TOKEN_DTYPE),
        ("ids", TOKEN_DTYPE, _IDS_PER_ENTRY),
    ]
)
_KEY_MASKS = (255 * np.tri(_KEY_BYTES + 1, _KEY_BYTES, -1, np.uint8)).view("<u8")

_WORDS_PER_CALL = 64

# If splitting this text into segments changes its ids, the encoder falls back to tokenizing whole texts.
_SELF_CHECK_TEXT = "It's  of the Café, e\u0301 \u0301x.\n\n 12345 3.5 a.b,c\t...\u00a0 \r\nΟΔΟΣ. 語\u3000 (end)!\n. "


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to the TOKENIZER_DIR env variable."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"give the folder that holds {name}, or set TOKENIZER_DIR")
    return str(Path(directory) / name)


@dataclass(frozen=True)
class Segments:
    """Tokenized texts, split into segments. Text i covers the segment range ``first[i]:first[i + 1]``.

    ``offsets`` holds the segment boundaries in the texts' bytes, and ``token_offsets`` the boundaries in ``ids``.
    """

    first: np.ndarray
    offsets: np.ndarray
    token_offsets: np.ndarray
    ids: np.ndarray


class Encoder:
    """Caching encoder whose ids match tokenizing each whole text without special tokens or truncation."""

    def __init__(self, definition: str, cache_bytes: int = DEFAULT_MEMORY_BYTES):
        self._definition = definition
        self._slots = max(1, cache_bytes // _CACHE_ENTRY_DTYPE.itemsize)

    def encode(self, texts: pa.Array) -> Segments:
        """Encode an array of non-null texts."""
        if self._can_cut:
            return self._encode_segments(texts)
        ids, counts = self._tokenize_each(texts.to_pylist())
        return Segments(
            np.arange(len(texts) + 1),
            to_utf8_buffers(texts)[1],
            lengths_to_offsets(counts),
            ids,
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark already runs one task per core, so tokenizer threads would oversubscribe the CPU.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _remembered(self) -> np.ndarray:
        return np.zeros(self._slots, _CACHE_ENTRY_DTYPE)

    @cached_property
    def _ends_word(self) -> np.ndarray:
        """Boolean mask of the token ids that end a word; all false if the tokenizer has no end-of-word suffix."""
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self._tokenizer.get_vocab()
        ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        ends_word[
            [
                token_id
                for token, token_id in vocabulary.items()
                if suffix and token.endswith(suffix)
            ]
        ] = True
        return ends_word

    @cached_property
    def _can_cut(self) -> bool:
        added_tokens = " ".join(
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        check_text = f"{_SELF_CHECK_TEXT}{added_tokens} {_SELF_CHECK_TEXT}"
        expected = self._tokenizer.encode(check_text, add_special_tokens=False)
        return (
            self._encode_segments(pa.array([check_text])).ids.tolist() == expected.ids
        )

    def _encode_segments(self, texts: pa.Array) -> Segments:
        data, text_offsets = to_utf8_buffers(texts)
        is_boundary = _segment_start_mask(data)
        is_boundary[text_offsets] = True
        offsets = np.flatnonzero(is_boundary)

        keys, slots = _keys(data, offsets, self._slots)
        entries = self._remembered.take(slots)
        misses = np.flatnonzero(reduce(np.logical_or, (entries["key"] != keys).T))
        distinct_misses = (
            from_utf8_buffers(data, offsets).take(misses).dictionary_encode()
        )
        new_ids, new_starts, new_counts = self._tokenize(
            distinct_misses.dictionary.to_numpy(zero_copy_only=False)
        )

        id_buffer = np.concatenate(
            [entries["ids"].ravel(), new_ids, np.zeros(_IDS_PER_ENTRY, TOKEN_DTYPE)]
        )
        starts = np.arange(len(slots)) * _IDS_PER_ENTRY
        counts = entries["count"].astype(np.int64)
        starts[misses] = entries["ids"].size + new_starts[distinct_misses.indices]
        counts[misses] = new_counts[distinct_misses.indices]

        # The cache is direct-mapped: a new segment evicts its slot's entry. Frequent segments are soon cached again.
        cacheable = misses[
            (np.diff(offsets)[misses] < _KEY_BYTES) & (counts[misses] <= _IDS_PER_ENTRY)
        ]
        new_entries = np.empty(len(cacheable), _CACHE_ENTRY_DTYPE)
        new_entries["key"], new_entries["count"] = keys[cacheable], counts[cacheable]
        new_entries["ids"] = id_buffer[
            starts[cacheable, None] + np.arange(_IDS_PER_ENTRY)
        ]
        self._remembered.put(slots[cacheable], new_entries)

        ids = id_buffer[concat_ranges(starts, counts)]
        return Segments(
            np.searchsorted(offsets, text_offsets),
            offsets,
            lengths_to_offsets(counts),
            ids,
        )

    def _tokenize(
        self, segments: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Tokenize segments and return a flat id array with each segment's start offset and token count.

        The tokenizer has a high per-text overhead. If it marks word endings, alphabetic words are therefore batched
        into one text and split again at the end-of-word markers, provided that each word yields exactly one marker.
        """
        words = [segment.lstrip(" \n") for segment in segments]
        is_word = (
            np.fromiter(map(str.isalpha, words), bool, len(words))
            & self._ends_word.any()
        )
        words = list(compress(words, is_word))
        lines = [
            " ".join(words[start : start + _WORDS_PER_CALL])
            for start in range(0, len(words), _WORDS_PER_CALL)
        ]
        word_ids, _ = self._tokenize_each(lines)
        word_counts = np.diff(np.flatnonzero(self._ends_word[word_ids]), prepend=-1)
        if len(word_counts) != len(words):
            word_ids, word_counts = self._tokenize_each(segments[is_word].tolist())
        other_ids, other_counts = self._tokenize_each(segments[~is_word].tolist())

        counts = np.concatenate([word_counts, other_counts])
        positions = (
            np.where(is_word, np.cumsum(is_word), len(words) + np.cumsum(~is_word)) - 1
        )
        return (
            np.concatenate([word_ids, other_ids]),
            lengths_to_offsets(counts)[positions],
            counts[positions],
        )

    def _tokenize_each(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]
        return np.fromiter(chain.from_iterable(ids), TOKEN_DTYPE), np.fromiter(
            map(len, ids), np.int64
        )


class BroadcastEncoder:
    """Broadcasts a tokenizer definition so that executors do not need access to the file."""

    def __init__(
        self,
        spark: SparkSession,
        tokenizer_path: str,
        cache_bytes: int = DEFAULT_MEMORY_BYTES,
    ):
        self._memory_bytes = cache_bytes
        self._state = spark.sparkContext.broadcast(
            {"definition": Path(tokenizer_path).read_text(encoding="utf-8")}
        )

    def local(self) -> Encoder:
        """Return this worker's encoder. It is stored in the broadcast value, so its cache is reused across tasks."""
        state = self._state.value
        return state.setdefault(
            "encoder", Encoder(state["definition"], self._memory_bytes)
        )


def _keys(
    data: np.ndarray, offsets: np.ndarray, num_slots: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the cache key and slot index of each segment."""
    lengths = np.minimum(np.diff(offsets), _KEY_BYTES)
    padded = np.concatenate([data, np.zeros(_KEY_BYTES, np.uint8)])
    sliding_windows = np.ndarray(len(data) + 1, f"V{_KEY_BYTES}", padded, strides=(1,))
    keys = sliding_windows[offsets[:-1]].view("<u8").reshape(
        -1, _KEY_BYTES // 8
    ) & _KEY_MASKS.take(lengths, axis=0)
    keys.view(np.uint8)[:, -1] = lengths
    hashes = reduce(lambda acc, word: mix_hashes(acc) + word, keys.T)
    return keys, (mix_hashes(hashes) % np.uint64(num_slots)).astype(np.int64)


def _segment_start_mask(data: np.ndarray) -> np.ndarray:
    """Mark the byte offsets that start a segment: where whitespace begins, or a full stop or comma follows a-z.

    Each boundary depends only on its two adjacent characters.
    """
    is_space = (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r")))
    # All non-ASCII whitespace lies in U+0080 to U+00BF and U+1000 to U+3FFF, which have these UTF-8 lead bytes.
    may_end_space = is_space.copy()
    may_end_space[1:] |= data[:-1] == 0xC2
    may_end_space[2:] |= (data[:-2] >= 0xE1) & (data[:-2] <= 0xE3)
    is_lowercase = (data >= ord("a")) & (data <= ord("z"))
    is_punctuation = (data == ord(".")) | (data == ord(","))

    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (~may_end_space[:-1] & is_space[1:]) | (
        is_lowercase[:-1] & is_punctuation[1:]
    )
    return is_boundary
