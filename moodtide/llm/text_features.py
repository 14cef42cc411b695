"""Language-agnostic, document-level features that distinguish prose from low-quality text."""

import math
import operator
import string
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from moodtide.llm.batches import make_text_udf

# Byte classes whose relative frequencies are features. All other bytes (a-z, non-ASCII, etc.) count as letters.
BYTE_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "spaces": " \t",
    "line_breaks": "\n\r",
    "stops": ".,",
    "other_punctuation": "\"'()-:;?",
    "symbols": "!#$%&*+/<=>@[\\]^_`{|}~",
}
FEATURE_NAMES = (
    "letters",
    *BYTE_CLASSES,
    "short_words",
    "commonest_word",
    "repeated_words",
    "doubled_words",
    "repeated_triples",
    "repeated_lines",
    "word_length",
    "word_count",
)

_BYTE_TO_CLASS = np.array(
    [
        sum(i for i, chars in enumerate(BYTE_CLASSES.values(), 1) if chr(byte) in chars)
        for byte in range(256)
    ]
)
_SHORT_WORD_BYTES = 3


def text_features(text: Column) -> Column:
    """Return the feature vector of a non-null text, in ``FEATURE_NAMES`` order. An empty text gives all zeros."""

    def compute_batch(texts: pa.Array) -> list[np.ndarray]:
        return [
            compute_features(text) for text in texts.cast(pa.large_binary()).to_pylist()
        ]

    return make_text_udf(compute_batch, pa.list_(pa.float32()))(text)


def compute_features(text: bytes) -> np.ndarray:
    """Compute one text's features. Ratios are square-rooted and sizes log-transformed to stabilise their variance."""
    words = text.split()
    lines = [line for line in text.splitlines() if line]
    word_counts = Counter(words)
    word_lengths = np.fromiter(map(len, words), np.int64, len(words))
    word_stats = [
        np.count_nonzero(word_lengths <= _SHORT_WORD_BYTES),
        max(word_counts.values(), default=1) - 1,
        len(words) - len(word_counts),
        sum(map(operator.eq, words, words[1:])),
        len(words[2:]) - len(set(zip(words, words[1:], words[2:]))),
    ]
    byte_class_counts = np.bincount(
        _BYTE_TO_CLASS, np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    )
    ratios = [
        *(byte_class_counts / max(len(text), 1)),
        *(count / max(len(words), 1) for count in word_stats),
        (len(lines) - len(set(lines))) / max(len(lines), 1),
    ]
    sizes = [word_lengths.sum() / max(len(words), 1), len(words)]
    return np.array([*map(math.sqrt, ratios), *map(math.log1p, sizes)], np.float32)
