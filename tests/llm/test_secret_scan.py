"""Tests for the secret scanner. All keys and passwords are synthetic."""

import hashlib
import math
import random
import re
import string

import numpy as np
import pytest

from moodtide.llm import queries
from moodtide.llm.secret_samples import generate_labelled_samples
from moodtide.llm.secret_scan import KEY_CHARACTERS, RandomnessModel, SecretScanner
from tests.llm.support import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    collect_by_doc_id,
    make_documents,
    generate_prose,
    query_sample,
    with_conflicting_columns,
)
from tests.support import create_df, get_physical_plan

FAKE_SECRET = "q7Zk2XvB9mWc4LrT8yHn3JdP6sFg"


def known_forms(text):
    """Return the expected spans of known secret formats, using simple regexes followed by length checks."""
    text = text or ""
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    matches = [
        (m.start(), 0, "assign", m.end())
        for m in re.finditer(assignment_pattern, text, re.I | re.A)
        if len(m[2]) >= 6
    ]
    matches += [
        (m.start(), 1, "access", m.end())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 20
    ]
    matches += [
        (m.start(), 2, "hex", m.end())
        for m in re.finditer("[0-9a-f]+", text)
        if len(m[0]) >= 24
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


@pytest.fixture(scope="module")
def scanner(spark):
    corpus = make_documents(spark, [generate_prose(400, seed) for seed in range(100)])
    return SecretScanner(
        RandomnessModel.fit(generate_labelled_samples(corpus, random_strings=10_000))
    )


def test_known_formats_match_reference_regexes(spark, scanner):
    fragments = [
        "Token",
        "api_key",
        "PASSWD",
        "\u017fecret",
        "toKen",
        '"',
        " ",
        "=",
        ": ",
    ]
    fragments += ["AKIA", "ABCD0123", "0a1b2c3d4e5f", "é😀"]
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=40)) for _ in range(400)),
    ]
    actual = collect_by_doc_id(scanner.scan(make_documents(spark, texts)), "secrets")
    expected = list(map(known_forms, texts))
    assert [
        [(s.kind, s.start, s.end) for s in spans if s.kind != "random"]
        for spans in actual
    ] == expected
    assert {span[0] for spans in expected for span in spans} == {
        "assign",
        "access",
        "hex",
    }


def test_detects_unseen_keys_and_ignores_identifiers(spark, scanner):
    rng = random.Random(2)
    alphabets = (
        string.ascii_letters + string.digits,
        string.ascii_uppercase + string.digits,
        KEY_CHARACTERS,
    )
    keys = [
        "".join(rng.choices(alphabet, k=32))
        for alphabet in alphabets
        for _ in range(100)
    ]
    non_secrets = [
        "AbstractSingletonProxyFactoryBean",
        "get_user_account_settings",
        "MAXIMUM_CONNECTION_RETRIES",
        "src/main/resources/application",
        "internationalization",
        "4111111111111111",
        "-" * 60,
        generate_prose(5000, 999),
    ]
    actual = collect_by_doc_id(
        scanner.scan(
            make_documents(spark, [f"é😀 {text} é" for text in keys + non_secrets])
        ),
        "secrets",
    )
    actual = [[(span.kind, span.start, span.end) for span in spans] for spans in actual]
    assert actual[: len(keys)].count([("random", 3, 35)]) >= 0.98 * len(keys)
    assert actual[len(keys) :] == [[]] * len(non_secrets)


def test_likelihood_ratio_reflects_labelled_samples(spark):
    samples = [
        ("abab" * 500, False),
        ("aabb" * 500, True),
        (None, True),
        ("zz", None),
        ("", False),
        ("é", True),
    ]
    model = RandomnessModel.fit(
        create_df(spark, samples, "sample STRING, is_random BOOLEAN")
    )
    a, b = (KEY_CHARACTERS.index(letter) + 1 for letter in "ab")
    non_random_score, random_score = model.evidence(
        np.array([a, b, a, b, a, a, b, b]), np.array([4, 4])
    )
    assert non_random_score < 0 < random_score
    expected_score = (
        model.bits[0, 0, a]
        + model.bits[0, a, a]
        + model.bits[a, a, b]
        + model.bits[a, b, b]
    )
    assert math.isclose(random_score, expected_score, rel_tol=1e-6)


def test_model_fit_on_empty_input_has_zero_weights(spark):
    assert not RandomnessModel.fit(
        create_df(spark, [], "sample STRING, is_random BOOLEAN")
    ).bits.any()


def test_redacts_secret_at_end_of_long_text(spark, scanner):
    filler = generate_prose(300_000, 3)
    docs = create_df(
        spark,
        [
            (1, f"{filler} {FAKE_SECRET}"),
            (2, "é token=" + "ab12" * 8 + "!"),
            (3, None),
            (4, ""),
        ],
        DOCS_SCHEMA,
    )
    assert collect_by_doc_id(scanner.redact(docs), "text") == [
        f"{filler} [RANDOM]",
        "é [ASSIGN]!",
        None,
        "",
    ]


def test_handles_duplicates_null_ids_conflicting_columns_and_empty_input(
    spark, scanner
):
    scanned_df = scanner.scan(
        with_conflicting_columns(
            create_df(spark, [(None, FAKE_SECRET)] * 2, DOCS_SCHEMA), "secrets"
        )
    )
    assert [[span.kind for span in row.secrets] for row in scanned_df.collect()] == [
        ["random"]
    ] * 2
    assert "Exchange" not in get_physical_plan(scanned_df)
    assert_conflicting_columns_preserved(scanned_df)
    empty_df = make_documents(spark, [])
    assert (
        SecretScanner(
            RandomnessModel.fit(generate_labelled_samples(empty_df, random_strings=10))
        )
        .scan(empty_df)
        .isEmpty()
    )


def test_secret_findings_on_sample_data(spark, sample):
    texts = dict(query_sample(sample, "SELECT doc_id, text FROM documents"))
    report = queries.secret_findings(spark, sample).collect()
    assert len(report) == len(texts)
    for row in report:
        expected = known_forms(texts[row.doc_id])
        serialized_spans = ",".join(":".join(map(str, span)) for span in expected)
        assert row.base_sha256 == hashlib.sha256(serialized_spans.encode()).hexdigest()
        assert row.n_assign + row.n_access + row.n_hex == len(expected)
        assert ("random" in row.spans) == bool(expected)
