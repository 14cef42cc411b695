"""Tests for segmented encoding and incremental token counts against re-encoding the full text."""

import json
import random
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from moodtide.llm import queries
from moodtide.llm.encoding import Encoder, resolve_tokenizer_path
from moodtide.llm.identifiers import find_identifiers
from moodtide.llm.spans import placeholder, replace
from moodtide.llm.tables import read_table
from moodtide.llm.token_counts import TokenCounter
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    collect_by_doc_id,
    make_documents,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, collect_rows

TOKENIZERS = ("word_bpe_49k.json", "byte_bpe_50k.json")
EDITED_DOCS_SCHEMA = "doc_id BIGINT, text STRING, changes ARRAY<STRUCT<start: INT, end: INT, replacement: STRING>>"
TEXT_FRAGMENTS = [
    *"  \n\t.,'s1é语Σ😀\u0301\u00a0\u0085\u2003\u3000\x1f!",
    "the",
    "ing",
    "Word",
    "'ll",
    "<|endoftext|>",
]


def random_text(rng, max_fragments):
    return "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(max_fragments)))


def encode_unsegmented(tokenizer_name, texts):
    encodings = Tokenizer.from_file(
        resolve_tokenizer_path(tokenizer_name)
    ).encode_batch(texts, add_special_tokens=False)
    return [encoding.ids for encoding in encodings]


def encode_segmented(tokenizer_json, texts):
    segments = Encoder(tokenizer_json).encode(pa.array(texts))
    bounds = segments.token_offsets[segments.first]
    return [
        segments.ids[start:stop].tolist() for start, stop in zip(bounds, bounds[1:])
    ], segments.first[-1]


@pytest.mark.parametrize("name", TOKENIZERS)
def test_segmentation_preserves_token_ids(name):
    rng = random.Random(1)
    texts = [random_text(rng, 40) for _ in range(5000)]
    ids, num_segments = encode_segmented(
        Path(resolve_tokenizer_path(name)).read_text(encoding="utf-8"), texts
    )
    assert ids == encode_unsegmented(name, texts)
    assert num_segments > 2 * len(texts)


def test_boundary_sensitive_tokenizer_skips_segmentation():
    tokenizer_json = json.loads(
        Path(resolve_tokenizer_path(TOKENIZERS[1])).read_text(encoding="utf-8")
    )
    tokenizer_json["pre_tokenizer"]["add_prefix_space"] = True
    tokenizer_json = json.dumps(tokenizer_json)
    text = "One, two.\nThree"
    assert encode_segmented(tokenizer_json, [text]) == (
        [Tokenizer.from_str(tokenizer_json).encode(text).ids],
        1,
    )


@pytest.mark.parametrize("name", TOKENIZERS)
def test_counts_are_exact_after_random_edits_to_persisted_token_trees(
    spark, name, work_dir
):
    rng = random.Random(2)
    cases = []
    expected_texts = []
    for doc_id in range(120):
        original = text = random_text(rng, rng.choice([3, 300, 3000]))
        edits = []
        for _ in range(12):
            start = rng.randint(0, len(text))
            end = min(len(text), start + rng.choice([0, 1, 3, 200, 5000]))
            edits.append((start, end, random_text(rng, rng.choice([1, 3, 3, 1500]))))
            text = text[:start] + edits[-1][2] + text[end:]
        cases.append((doc_id, original, edits))
        expected_texts.append(text)

    counter = TokenCounter(spark, resolve_tokenizer_path(name))
    counter.edit(
        spark.createDataFrame(cases, EDITED_DOCS_SCHEMA), F.slice("changes", 1, 6)
    ).write.parquet(work_dir)
    actual = collect_rows(
        counter.edit(spark.read.parquet(work_dir), F.slice("changes", 7, 6)),
        "doc_id",
        "text",
        "n_tokens",
    )
    assert actual == [
        (i, text, len(ids))
        for i, (text, ids) in enumerate(
            zip(expected_texts, encode_unsegmented(name, expected_texts))
        )
    ]


@pytest.fixture(scope="module")
def counter(spark):
    return TokenCounter(spark, resolve_tokenizer_path(TOKENIZERS[0]))


def test_editing_long_text_reencodes_only_the_affected_region(spark, counter):
    text = generate_prose(200_000, 1)
    docs = spark.createDataFrame(
        [(1, text, [(900_000, 900_004, "new")])] * 3, EDITED_DOCS_SCHEMA
    ).coalesce(1)
    edited_df = counter.edit(docs, F.col("changes"))
    ((n_tokens, encoded_chars),) = set(
        collect_rows(edited_df, "n_tokens", "encoded_chars")
    )
    assert n_tokens == len(
        encode_unsegmented(TOKENIZERS[0], [text[:900_000] + "new" + text[900_004:]])[0]
    )
    assert encoded_chars < 300
    assert "Exchange" not in get_physical_plan(edited_df)


def test_handles_edge_case_rows_malformed_edits_and_conflicting_columns(spark, counter):
    cases = [
        (1, None, None),
        (2, "", []),
        (3, None, [(5, 9, "a b")]),
        (
            4,
            "a b c",
            [None, (None, 1, "x"), (-3, 2, None), (1, None, " d"), (99, 0, " e")],
        ),
        (5, "a b", [(0, 3, "")]),
        *[(None, "a b", [(1, 2, "")])] * 2,
    ]
    docs = with_conflicting_columns(
        spark.createDataFrame(cases, EDITED_DOCS_SCHEMA),
        "token_tree",
        "n_tokens",
        "encoded_chars",
        "edited",
    )
    edited_df = counter.edit(counter.count(docs), F.col("changes"))
    expected = [
        (1, None, 0),
        (2, "", 0),
        (3, "a b", 2),
        (4, "b d c e", 4),
        (5, "", 0),
        *[(None, "ab", 1)] * 2,
    ]
    assert collect_rows(edited_df, "doc_id", "text", "n_tokens") == expected
    assert (
        collect_rows(counter.edit(docs, F.col("changes")), "doc_id", "text", "n_tokens")
        == expected
    )
    assert_conflicting_columns_preserved(edited_df)
    assert counter.edit(counter.count(docs.limit(0)), F.col("changes")).collect() == []
    counts = collect_by_doc_id(
        counter.count(make_documents(spark, EDGE_CASE_TEXTS)), "n_tokens"
    )
    assert counts == list(
        map(
            len,
            encode_unsegmented(TOKENIZERS[0], [text or "" for text in EDGE_CASE_TEXTS]),
        )
    )


def test_rejects_stale_token_tree(spark, counter):
    counted_df = counter.count(
        spark.createDataFrame([(1, "a b", [(0, 1, "c")])], EDITED_DOCS_SCHEMA)
    )
    with pytest.raises(Exception, match="count it again"):
        counter.edit(
            counted_df.withColumn("text", F.lit("longer text")), F.col("changes")
        ).collect()


def test_token_counts_after_masking_on_sample_data(spark, sample):
    masked = replace(F.col("text"), find_identifiers(F.col("text")), placeholder).alias(
        "masked"
    )
    _, original_texts, masked_texts = zip(
        *collect_rows(
            read_table(spark, sample, "documents").select("doc_id", "text", masked)
        )
    )
    counts = collect_rows(
        queries.token_counts_after_masking(spark, sample),
        "doc_id",
        "tokens_before",
        "tokens_after",
    )
    expected = zip(
        *(
            map(len, encode_unsegmented(TOKENIZERS[0], list(texts)))
            for texts in (original_texts, masked_texts)
        )
    )
    assert [row[1:] for row in counts] == list(expected)
    assert original_texts != masked_texts
