"""Tests for winnowing-based decontamination, checked against a brute-force n-gram search."""

import random
import re

import pyarrow as pa
import pytest

from moodtide.llm import queries
from moodtide.llm.decontamination import Decontaminator, WordIndex
from moodtide.llm.definitions import BENCHMARK_OVERLAPS_SQL
from tests.llm.support import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    make_documents,
    generate_prose,
    query_sample,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, create_df, collect_rows

ITEMS_SCHEMA = "item_id BIGINT, text STRING"


def split_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
        re.sub("[A-Z]", lambda m: m[0].lower(), text or ""),
    )


def brute_force_ngram_matches(text, items, window_size):
    doc_words = split_words(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item in items:
        item = split_words(item)
        length = min(window_size, len(item))
        windows = {
            tuple(item[i : i + length]) for i in range(len(item) - length + 1) if length
        }
        for start in range(len(doc_words) - length + 1):
            if tuple(doc_words[start : start + length]) in windows:
                hit_positions.update(range(start, start + length))
                item_ids.add(item_id)
    return len(doc_words), sorted(hit_positions), sorted(item_ids - {None})


def assert_matches_brute_force(spark, decontaminator, texts, items):
    overlaps = decontaminator.overlaps(
        make_documents(spark, texts), create_df(spark, items, ITEMS_SCHEMA)
    ).collect()
    assert len(overlaps) == len(texts)
    for row in overlaps:
        hit_positions = [
            position
            for span in row.hit_spans
            for position in range(span.start, span.end)
        ]
        assert (row.n_words, hit_positions, row.item_ids) == brute_force_ngram_matches(
            texts[row.doc_id], items, decontaminator.window_words
        )
        assert row.n_hit == len(hit_positions)


@pytest.mark.parametrize("window, gram", [(10, 6), (10, 1), (4, 9)])
def test_small_vocabulary_overlaps_match_brute_force(spark, window, gram):
    rng = random.Random(window + gram)
    # The last two words collide: they differ only in the middle, which the word hash ignores.
    vocabulary = ["a", "A", "é", "abcdefgh1ijklmnop", "abcdefgh2ijklmnop"]

    def random_text(length):
        return "".join(
            rng.choice(vocabulary) + rng.choice([" ", ", ", "_", "\n"])
            for _ in range(length)
        )

    items = [
        (i, random_text(length))
        for i, length in enumerate([5, 7, 9, 10, 11, 30, 60, 60])
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *(random_text(rng.randrange(120)).rstrip(" ,_\n") for _ in range(200)),
    ]
    assert_matches_brute_force(spark, Decontaminator(window, gram), texts, items)


def test_detects_ten_word_overlap_at_any_offset_but_not_nine(spark, nothing_fits):
    item_words = generate_prose(40, 1).split()
    texts = [
        " ".join(["before", *item_words[start : start + size], "after"])
        for start in range(31)
        for size in (9, 10)
    ]
    texts += [
        " ".join(item_words[:5]),
        " ".join(item_words[5:10]),
        f"{generate_prose(250_000, 2)} {' '.join(item_words[-10:])}",
    ]
    items = [
        (1, " ".join(item_words)),
        (1, " ".join(item_words)),
        (None, "Ünï"),
        (2, None),
        (3, "?!"),
        (4, "x"),
    ]
    assert_matches_brute_force(
        spark, Decontaminator(), [*texts, *EDGE_CASE_TEXTS], items
    )


def test_winnowing_selects_one_third_of_ngrams():
    positions, _ = WordIndex(pa.array([generate_prose(30_000, 3)])).winnow(10, 6)
    assert len(positions) == pytest.approx(10_000, rel=0.05)


def test_removes_only_contaminated_rows(spark):
    clean_rows = [(None, None), (1, ""), (2, "safe"), (2, "safe")]
    docs = with_conflicting_columns(
        create_df(
            spark,
            [*clean_rows, (2, "a LEAK!"), (None, "leak"), (None, "leak")],
            DOCS_SCHEMA,
        ),
        "contaminated",
    )
    result = Decontaminator().decontaminate(
        docs,
        with_conflicting_columns(
            create_df(spark, [(1, "leak")], ITEMS_SCHEMA), "window"
        ),
    )
    assert_rows_equal(result.select("doc_id", "text"), clean_rows)
    assert result.columns == docs.columns
    assert_conflicting_columns_preserved(result)


def test_handles_empty_inputs(spark):
    assert collect_rows(
        Decontaminator().overlaps(
            make_documents(spark, ["a b"]), create_df(spark, [], ITEMS_SCHEMA)
        )
    ) == [(0, 2, 0, [], [])]
    assert (
        Decontaminator()
        .overlaps(make_documents(spark, []), create_df(spark, [(1, "a")], ITEMS_SCHEMA))
        .collect()
        == []
    )


def test_query_matches_reference_sql(spark, sample):
    expected = query_sample(sample, BENCHMARK_OVERLAPS_SQL)
    assert any(row[-1] for row in expected)
    assert_rows_equal(queries.benchmark_overlaps(spark, sample), expected)
