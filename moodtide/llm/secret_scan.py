"""Detect credentials using regexes for known formats and a randomness score for unknown ones.

Two character-level Markov models, one for random strings and one for ordinary identifiers, are trained on labelled
samples. A run of key characters is reported if it is much more likely under the random model.
"""

import re
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodtide.llm import spans
from moodtide.llm.batches import (
    lengths_to_offsets,
    byte_to_char_offsets,
    concat_ranges,
    find_flagged_runs,
    make_text_udf,
    to_utf8_buffers,
)
from moodtide.llm.rows import clean_utf8_text

# Known formats: a value assigned to a sensitive name, a cloud access key id, and a long hexadecimal string. A match
# whose capture group is shorter than the given minimum length is dropped, and its text is not searched again.
KNOWN_SECRET_PATTERNS = {
    "assign": (
        r"""(?i)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
RANDOM_KIND = "random"
SECRET_KINDS = (*KNOWN_SECRET_PATTERNS, RANDOM_KIND)

# Characters allowed in keys and identifiers. The models also use a space as start-of-string padding.
KEY_CHARACTERS = string.ascii_letters + string.digits + "+/_-"
KEY_CANDIDATE_PATTERN = "[A-Za-z0-9+/_-]+"

_NUM_SYMBOLS = len(KEY_CHARACTERS) + 1
_BYTE_TO_SYMBOL = np.array(
    [KEY_CHARACTERS.find(chr(byte)) + 1 for byte in range(256)], np.uint8
)

# Smoothing pseudo-count: a context seen this many times has the same weight as the next lower-order model.
_SMOOTHING = 20.0

_SPANS_TYPE = pa.list_(
    pa.struct(
        [
            ("start", pa.int32()),
            ("end", pa.int32()),
            ("kind", pa.string()),
            ("evidence", pa.float64()),
        ]
    )
)


@dataclass(frozen=True)
class RandomnessModel:
    """Trigram model: ``bits[a, b, c]`` is the log2 likelihood ratio (random vs. ordinary) of symbol c after a and b."""

    bits: np.ndarray

    @classmethod
    def fit(cls, samples: DataFrame) -> "RandomnessModel":
        """Fit the model on a DataFrame of any size with ``sample`` and ``is_random`` columns.

        Character trigrams are counted in Spark, and only the counts (at most 67^3 per label) are collected to the
        driver. Rows with a null sample or label are ignored. A label with no samples gets the uniform model.
        """
        runs = samples.dropna(subset=["sample", "is_random"]).select(
            F.col("is_random").cast("boolean"),
            F.explode(
                F.regexp_extract_all("sample", F.lit(KEY_CANDIDATE_PATTERN), 0)
            ).alias("run"),
        )
        positions = runs.withColumn(
            "place", F.explode(F.sequence(F.lit(1), F.length("run")))
        )
        trigram = F.substring(F.concat(F.lit("  "), "run"), F.col("place"), 3).alias(
            "triple"
        )
        trigram_counts = positions.groupBy("is_random", trigram).count().toArrow()

        symbols = _BYTE_TO_SYMBOL[
            np.frombuffer(
                "".join(trigram_counts["triple"].to_pylist()).encode(), np.uint8
            )
        ]
        counts = np.zeros((2, _NUM_SYMBOLS, _NUM_SYMBOLS, _NUM_SYMBOLS))
        counts[
            (
                trigram_counts["is_random"].to_numpy().astype(int),
                *symbols.reshape(-1, 3).T,
            )
        ] = trigram_counts["count"].to_numpy()
        ordinary_probs, random_probs = map(_next_symbol_probabilities, counts)
        return cls(np.log2(random_probs / ordinary_probs).astype(np.float32))

    def evidence(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the log-likelihood ratio, in bits, of each non-empty string in the concatenated ``symbols`` array."""
        positions = concat_ranges(np.zeros_like(lengths), lengths)
        context = (
            np.where(positions >= lag, np.roll(symbols, lag), 0) for lag in (2, 1)
        )
        return np.add.reduceat(
            self.bits[(*context, symbols)],
            lengths_to_offsets(lengths)[:-1],
            dtype=np.float64,
        )


def _next_symbol_probabilities(triples: np.ndarray) -> np.ndarray:
    """Estimate an order-2 Markov model, interpolating each order with the next lower one, down to a uniform prior."""
    probabilities = np.full(_NUM_SYMBOLS, 1 / _NUM_SYMBOLS)
    for counts in (triples.sum(axis=(0, 1)), triples.sum(axis=0), triples):
        probabilities = (counts + _SMOOTHING * probabilities) / (
            counts.sum(axis=-1, keepdims=True) + _SMOOTHING
        )
    return probabilities


@dataclass(frozen=True)
class SecretScanner:
    """Detects known secret formats, and runs of key characters that meet the length and evidence thresholds.

    ``min_bits_per_character`` prevents a very long ordinary string from accumulating enough evidence to be reported.
    """

    model: RandomnessModel
    min_length: int = 16
    min_bits: float = 20.0
    min_bits_per_character: float = 0.5

    def scan(self, docs: DataFrame) -> DataFrame:
        """Add ``secrets``: spans with a ``kind`` (and ``evidence`` for random strings), sorted by start and then kind.

        Spans of different kinds may overlap. Each row is scanned in full and independently, without a shuffle, so
        duplicate rows get identical results and empty input gives empty output. A null or empty text has no spans.
        Other columns pass through, except that an existing ``secrets`` column is overwritten.
        """
        return docs.withColumn(
            "secrets", make_text_udf(self._scan_chunk, _SPANS_TYPE)(clean_utf8_text())
        )

    def redact(self, docs: DataFrame) -> DataFrame:
        """Run ``scan`` and replace each finding in ``text`` with its kind, such as ``[HEX]``. Nulls are preserved."""
        redacted = spans.replace(
            F.make_valid_utf8("text"), F.col("secrets"), spans.placeholder
        )
        return self.scan(docs).withColumn("text", redacted)

    def _scan_chunk(self, texts: pa.Array) -> list[list[tuple]]:
        spans_by_row = [[] for _ in range(len(texts))]
        for row, *span in (*_match_known_patterns(texts), *self._random_runs(texts)):
            spans_by_row[row].append(tuple(span))
        return [
            sorted(row_spans, key=lambda span: (span[0], SECRET_KINDS.index(span[2])))
            for row_spans in spans_by_row
        ]

    def _random_runs(self, texts: pa.Array) -> Iterator[tuple]:
        data, offsets = to_utf8_buffers(texts)
        symbols = _BYTE_TO_SYMBOL[data]
        starts, ends = find_flagged_runs(symbols > 0, offsets)
        long_enough = ends - starts >= self.min_length
        starts, lengths = starts[long_enough], (ends - starts)[long_enough]

        evidence = self.model.evidence(symbols[concat_ranges(starts, lengths)], lengths)
        is_random = evidence >= np.maximum(
            self.min_bits, self.min_bits_per_character * lengths
        )
        starts = starts[is_random]
        lengths = lengths[is_random]
        evidence = evidence[is_random]
        rows = np.searchsorted(offsets, starts, "right") - 1
        starts = byte_to_char_offsets(data, starts) - byte_to_char_offsets(
            data, offsets[rows]
        )
        for row, start, length, bits in zip(
            rows.tolist(), starts.tolist(), lengths.tolist(), evidence.tolist()
        ):
            yield row, start, start + length, RANDOM_KIND, bits


def _match_known_patterns(texts: pa.Array) -> Iterator[tuple]:
    """Yield known-format matches. Arrow's regex engine prefilters, so ``re`` only searches the few matching texts."""
    for kind, (pattern, min_length) in KNOWN_SECRET_PATTERNS.items():
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, pattern)
        ).to_pylist():
            for match in re.finditer(pattern, texts[row].as_py(), re.ASCII):
                if len(match[1]) >= min_length:
                    yield row, match.start(), match.end(), kind, None
