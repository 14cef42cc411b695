"""Find benchmark passages in training documents by winnowing (Schleimer, Wilkerson and Aiken, 2003).

In each window of words, the k-gram with the minimum hash is selected as a fingerprint. Identical windows select the
same k-gram, so joining documents and benchmark items on fingerprint finds every shared window. Each candidate match
is then extended in both directions by comparing the actual words, so hash collisions cannot cause false positives.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodtide.llm import spans
from moodtide.llm.batches import (
    HASH_MULTIPLIER,
    lengths_to_offsets,
    from_utf8_buffers,
    mix_hashes,
    concat_ranges,
    find_flagged_runs,
    make_text_udf,
    to_utf8_buffers,
)
from moodtide.llm.rows import (
    sha256_key,
    look_up,
    broadcast_or_salted_join,
    unpack_row,
    clean_utf8_text,
)
from moodtide.operators.joins import lookup_join
from moodtide.sources.workspace import materialize

# Maps each byte to its normalized value, or to 0 for word separators (non-alphanumeric ASCII).
_BYTE_NORMALIZATION_TABLE = np.array(
    [
        byte if byte > 127 else ord(chr(byte).lower()) * chr(byte).isalnum()
        for byte in range(256)
    ],
    "u1",
)
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)

_FILTER_WORDS_PER_FINGERPRINT = 16
_MAX_FILTER_WORDS = 2**22

# A selected k-gram at word ``position``, with context: the words ``before`` it (nearest first) and from it ``onward``.
_PROBE_TYPE = pa.struct(
    [
        ("window", pa.int32()),
        ("fingerprint", pa.int64()),
        ("position", pa.int64()),
        ("before", pa.list_(pa.string())),
        ("onward", pa.list_(pa.string())),
    ]
)
_WINNOW_RESULT_TYPE = pa.struct(
    [("n_words", pa.int64()), ("probes", pa.list_(_PROBE_TYPE))]
)


@dataclass(frozen=True)
class Decontaminator:
    """Finds any ``window_words`` consecutive words of a benchmark item, or all of a shorter item, in documents.

    A-Z is lowercased, and a word is a run of ASCII letters, digits and non-ASCII characters. ``gram_words`` only
    affects performance: longer k-grams produce more fingerprints and fewer false candidate matches.
    """

    window_words: int = 10
    gram_words: int = 6

    def __post_init__(self):
        if min(self.window_words, self.gram_words) < 1:
            raise ValueError("window_words and gram_words must be at least 1")

    def overlaps(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_words``, ``n_hit``, ``hit_spans`` and sorted ``item_ids`` for each document row.

        Spans are zero-based word offsets, and a word is a hit if it lies in any matching window. Texts are read in
        full, once, and never shuffled. Null or empty text has no words, so such an item matches nothing. Duplicate
        documents each get a row, and duplicate item ids are listed once. An item with a null id produces hits but is
        not listed. Other columns are ignored. An empty benchmark produces no hits, and empty ``docs`` returns no rows.
        """
        winnowed, hits = self._search(docs, benchmark)
        hit_spans = F.coalesce("hit_spans", F.array())
        n_hit = F.aggregate(
            hit_spans,
            F.lit(0).cast("long"),
            lambda acc, span: acc + span["end"] - span["start"],
        )
        return broadcast_or_salted_join(
            winnowed.drop("probes"), hits, ["key"], "left"
        ).select(
            "doc_id",
            "n_words",
            n_hit.alias("n_hit"),
            hit_spans.alias("hit_spans"),
            F.coalesce("item_ids", F.array()).alias("item_ids"),
        )

    def decontaminate(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return the rows for which ``overlaps`` finds no hits, with all columns unchanged."""
        _, hits = self._search(docs, benchmark)
        flagged_docs = look_up(
            docs,
            sha256_key("text"),
            hits.select("key", F.lit(True).alias("contaminated")),
        )
        return unpack_row(flagged_docs.filter(F.isnull("contaminated")))

    def _search(
        self, docs: DataFrame, benchmark: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Return the winnowed documents and the hits per distinct matching text, both keyed by text hash (``key``)."""
        item_winnow_col = make_text_udf(
            partial(_winnow_items, self.window_words, self.gram_words),
            _WINNOW_RESULT_TYPE,
        )(clean_utf8_text())
        item_probes = materialize(
            benchmark.select("item_id", F.inline(item_winnow_col["probes"]))
            .drop("position")
            .distinct()
        )
        counts_by_window = dict(item_probes.groupBy("window").count().collect())
        bitmap = _build_fingerprint_filter(item_probes, sum(counts_by_window.values()))

        doc_winnow_col = make_text_udf(
            partial(_winnow_docs, sorted(counts_by_window), self.gram_words, bitmap),
            _WINNOW_RESULT_TYPE,
        )(clean_utf8_text())
        winnowed = docs.select(
            "doc_id", sha256_key("text").alias("key"), doc_winnow_col.alias("winnowed")
        )
        winnowed = materialize(winnowed.select("doc_id", "key", "winnowed.*"))

        item_probes = item_probes.withColumnsRenamed(
            {"before": "item_before", "onward": "item_onward"}
        )
        candidates = lookup_join(
            winnowed.select("doc_id", "key", F.inline("probes")),
            item_probes,
            ["window", "fingerprint"],
        )
        extended = candidates.withColumns(
            {
                "start": F.col("position")
                - _common_prefix_length("before", "item_before"),
                "end": F.col("position")
                + _common_prefix_length("onward", "item_onward"),
            }
        )
        verified_matches = extended.filter(
            F.col("end") - F.col("start") >= F.col("window")
        )
        hits = verified_matches.groupBy("key").agg(
            spans.merge(F.sort_array(F.collect_set(F.struct("start", "end")))).alias(
                "hit_spans"
            ),
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        )
        return winnowed, hits


def _winnow_items(window_words: int, gram_words: int, texts: pa.Array) -> pa.Array:
    """Winnow each benchmark item with one window size: ``window_words``, or the item's word count if smaller."""
    words = WordIndex(texts)
    item_windows = np.minimum(np.diff(words.first), window_words)
    fingerprints = {}
    for window in np.unique(item_windows[item_windows > 0]).tolist():
        word_indices, hashes = words.winnow(window, gram_words)
        uses_window = item_windows[words.text_of(word_indices)] == window
        fingerprints[window] = word_indices[uses_window], hashes[uses_window]
    return words.probes(fingerprints, gram_words)


def _winnow_docs(
    windows: Sequence[int], gram_words: int, bitmap: Broadcast, texts: pa.Array
) -> pa.Array:
    """Winnow documents with every window size used by the benchmark, dropping fingerprints absent from the bitmap."""
    words = WordIndex(texts)
    filter_bits = bitmap.value
    fingerprints = {}
    for window in windows:
        word_indices, hashes = words.winnow(window, gram_words)
        is_candidate = (
            filter_bits[(hashes >> 6) % len(filter_bits)] >> (hashes & 63) & 1 == 1
        )
        fingerprints[window] = word_indices[is_candidate], hashes[is_candidate]
    return words.probes(fingerprints, gram_words)


def _build_fingerprint_filter(item_probes: DataFrame, n_fingerprints: int) -> Broadcast:
    """Broadcast a bitmap (at most 32 MiB) with a bit set per item fingerprint. False positives rise as it fills."""
    bitmap = np.zeros(
        min(_MAX_FILTER_WORDS, 1 + _FILTER_WORDS_PER_FINGERPRINT * n_fingerprints),
        np.int64,
    )
    word_index = F.pmod(F.shiftright("fingerprint", 6), F.lit(len(bitmap))).alias(
        "word"
    )
    bit_mask = F.call_function(
        "shiftleft",
        F.lit(1).cast("long"),
        F.col("fingerprint").bitwiseAND(63).cast("int"),
    )
    nonzero_words = (
        item_probes.groupBy(word_index).agg(F.bit_or(bit_mask).alias("bits")).toArrow()
    )
    bitmap[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return item_probes.sparkSession.sparkContext.broadcast(bitmap)


def _common_prefix_length(left: str, right: str) -> Column:
    """Return the length of the common prefix of two word array columns."""
    is_equal = F.zip_with(left, right, lambda x, y: F.coalesce(x == y, F.lit(False)))
    return F.array_position(F.array_append(is_equal, False), False) - 1


class WordIndex:
    """The words in a chunk of texts, indexed across the whole chunk. ``first`` holds each text's first word index."""

    def __init__(self, texts: pa.Array):
        data, offsets = to_utf8_buffers(texts)
        self._data = np.concatenate(
            [_BYTE_NORMALIZATION_TABLE[data], np.zeros(8, np.uint8)]
        )
        self._starts, self._ends = find_flagged_runs(self._data[:-8] > 0, offsets)
        self.first = np.searchsorted(self._starts, offsets)

        # Hash each word by its length and its first and last eight bytes. Collisions only cost an extra comparison.
        uint64_view = np.ndarray(len(data) + 1, "<u8", self._data, strides=(1,))
        lengths = self._ends - self._starts
        byte_masks = _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        head, tail = (
            uint64_view[pos] & byte_masks
            for pos in (self._starts, np.maximum(self._starts, self._ends - 8))
        )
        self._hashes = mix_hashes(mix_hashes(head) + tail + lengths.astype(np.uint64))

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.searchsorted(self.first, word_indices, "right") - 1

    def winnow(self, window: int, gram_words: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the word indices and hashes of the leftmost minimum-hash k-gram of each window within a text."""
        gram_words = min(gram_words, window)
        window_starts = concat_ranges(
            self.first[:-1], np.maximum(np.diff(self.first) - window + 1, 0)
        )
        if not len(window_starts):
            return window_starts, window_starts
        gram_hashes = np.zeros(len(self._hashes) - gram_words + 1, np.uint64)
        for offset in range(gram_words):
            gram_hashes *= HASH_MULTIPLIER
            gram_hashes += self._hashes[offset : offset + len(gram_hashes)]
        gram_hashes = mix_hashes(gram_hashes).view(np.int64)

        min_hash_offsets = np.lib.stride_tricks.sliding_window_view(
            gram_hashes, window - gram_words + 1
        ).argmin(axis=1)
        word_indices = window_starts + min_hash_offsets[window_starts]
        word_indices = word_indices[np.diff(word_indices, prepend=-1) > 0]
        return word_indices, gram_hashes[word_indices]

    def probes(
        self, fingerprints: dict[int, tuple[np.ndarray, np.ndarray]], gram_words: int
    ) -> pa.Array:
        """Return each text's word count and selected k-grams, with enough context to cover any enclosing window."""
        probes = [pa.array([], _PROBE_TYPE)]
        probe_text_indices = [np.empty(0, int)]
        for window, (word_indices, hashes) in fingerprints.items():
            text_indices = self.text_of(word_indices)
            positions = word_indices - self.first[text_indices]
            before = self._lists(
                word_indices - 1, np.minimum(positions, max(window - gram_words, 0)), -1
            )
            onward = self._lists(
                word_indices,
                np.minimum(self.first[text_indices + 1] - word_indices, window),
                1,
            )
            fields = [
                np.full(len(word_indices), window, np.int32),
                hashes,
                positions,
                before,
                onward,
            ]
            probes.append(pa.StructArray.from_arrays(fields, type=_PROBE_TYPE))
            probe_text_indices.append(text_indices)
        probe_text_indices = np.concatenate(probe_text_indices)
        probes_by_text = pa.ListArray.from_arrays(
            lengths_to_offsets(
                np.bincount(probe_text_indices, minlength=len(self.first) - 1)
            ),
            pa.concat_arrays(probes).take(
                np.argsort(probe_text_indices, kind="stable")
            ),
        )
        return pa.StructArray.from_arrays(
            [np.diff(self.first), probes_by_text], type=_WINNOW_RESULT_TYPE
        )

    def _lists(self, starts: np.ndarray, counts: np.ndarray, step: int) -> pa.Array:
        word_indices = concat_ranges(starts, counts, step)
        lengths = self._ends[word_indices] - self._starts[word_indices]
        words = from_utf8_buffers(
            self._data[concat_ranges(self._starts[word_indices], lengths)],
            lengths_to_offsets(lengths),
        )
        return pa.ListArray.from_arrays(
            lengths_to_offsets(counts), words.cast(pa.string())
        )
