"""Tests for the text functions, using examples and a pure Python reference implementation."""

import re
import time

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from moodtide.functions import text
from tests.support import create_df

EXAMPLES = [
    (
        "¡Qué DÍA tan bonito, Señor!",
        "que dia tan bonito senor",
        "que dia tan bonito senor",
    ),
    ("über Über", "ber uber", "über uber"),
    ("fête Straße FÊTE", "f te stra e f te", "fête straße fÊte"),
    ("see https://t.example/abc great phone, really", "see really", "see really"),
    ("x.example one\ntwo", "two", "two"),
    ("wait... what a day", "", ""),
    ("good.morning all! bye", "bye", "bye"),
    ("Nice. Very nice.", "nice very nice", "nice very nice"),
    ("http://a.example/p?id=7 ok", "id 7 ok", "id=7 ok"),
    ("#Spark @Bob don't", "spark bob don t", "spark @bob don t"),
    (
        "covid-19 snake_case 3.14",
        "covid 19 snake_case 3 14",
        "covid-19 snake_case 3 14",
    ),
    (" a\t\nb ", "a b", "a b"),
    (".", "", ""),
    ("cat|dog", "cat dog", "cat|dog"),
    ("ok 😀 ok", "ok ok", "ok 😀 ok"),
    ("\u212aelvin İ", "elvin", "\u212aelvin İ"),
    ("\x01 a\xa0b\x02c \x1f", "a b c", "a\xa0b\x02c"),
    ("cafe\u0301s", "cafe s", "cafe\u0301s"),
    (None, None, ""),
]

TEXT_FRAGMENTS = [
    *"aZ9_ .-/:,\n\t\x0b\x01#@'|üÜñÉê😀",
    "..",
    ".co",
    ".Éa",
    "http://",
    "https://",
    "www",
    "abcdefgh",
]


def apply_column_functions(spark, texts, *functions):
    df = create_df(spark, [(value,) for value in texts], "text STRING")
    return [
        tuple(row)
        for row in df.select(
            *(function(F.col("text")) for function in functions)
        ).collect()
    ]


def reference_normalize(value: str) -> tuple[str, str]:
    for plain, accented in text.ACCENT_VARIANTS.items():
        value = re.sub(f"[{accented}]", plain, value)
    value = re.sub("[A-Z]", lambda match: match[0].lower(), value)
    value = re.sub("(?:https?://)?[a-z0-9.-]+[.][a-z.]{2,6}[a-z0-9_/ .-]*", " ", value)
    query = re.sub(r"\s+", " ", re.sub("[.,/:;()#?¿!¡']", " ", value), flags=re.ASCII)
    return " ".join(re.findall("[a-z0-9_]+", value)), query.strip(
        "".join(map(chr, range(33)))
    )


def test_normalization_matches_examples(spark):
    actual = apply_column_functions(
        spark,
        [example[0] for example in EXAMPLES],
        text.normalize_content,
        text.normalize_query,
    )
    assert actual == [example[1:] for example in EXAMPLES]


@settings(max_examples=15, deadline=None, database=None)
@given(st.randoms(use_true_random=True))
def test_optimized_normalization_matches_reference(spark, rng):
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(16))) for _ in range(2000)
    ]
    actual = apply_column_functions(
        spark, texts, text.normalize_content, text.normalize_query
    )
    assert dict(zip(texts, actual)) == {
        value: reference_normalize(value) for value in texts
    }


def test_normalize_content_is_idempotent(spark):
    normalized = [example[1] for example in EXAMPLES]
    assert apply_column_functions(spark, normalized, text.normalize_content) == [
        (value,) for value in normalized
    ]


def test_long_token_is_normalized_in_linear_time_without_truncation(spark):
    token = "ha" * 500_000
    start_time = time.monotonic()
    assert apply_column_functions(
        spark, [f"{token}, x.example, end"], text.normalize_content
    ) == [(f"{token} end",)]
    assert time.monotonic() - start_time < 60


def test_distinct_words_and_ngrams(spark):
    actual = apply_column_functions(
        spark,
        ["", "a", "a b c a"],
        text.distinct_words,
        lambda col: text.word_ngrams(text.split_words(col), 3),
    )
    assert actual == [([], []), (["a"], []), (["a", "b", "c"], ["a b c", "b c a"])]


def test_extract_prefixed_names_deduplicates_and_ignores_mid_word_prefixes(spark):
    actual = apply_column_functions(
        spark,
        ["#Día #dia x#no ##two #a#b ü#yes # 😀#e_1!"],
        lambda col: text.extract_prefixed_names(col, "#"),
    )
    assert actual == [(["dia", "two", "a", "yes", "e_1"],)]


def test_is_valid_pattern_uses_java_regex_syntax(spark):
    actual = apply_column_functions(
        spark, ["", "a|b", r"\Qa[", "[a", "*a", "a{2 3}", r"\y"], text.is_valid_pattern
    )
    assert [valid for (valid,) in actual] == [True] * 3 + [False] * 4
