"""Tests for PII detection and sanitisation of revealing terms. All names, addresses and numbers are synthetic."""

import hashlib
import math
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from moodtide.llm import queries
from moodtide.llm.identifiers import Detector, find_identifiers
from moodtide.llm.sanitisation import Sanitiser
from tests.llm.support import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    assert_no_python_udfs,
    collect_by_doc_id,
    make_documents,
    query_sample,
    with_conflicting_columns,
)
from tests.support import create_df, collect_rows

COMMON_TEXTS = [
    f"write to the zoo at number {word}" for word in "abcdefghijklmnopqrstuvwxyz"
]


def identifiers(text):
    """Return the expected identifier spans, using simple backtracking regexes as a reference."""

    def extract_digits(value):
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def passes_luhn(value):
        return (
            sum(
                sum(divmod(digit * (1 + i % 2), 10))
                for i, digit in enumerate(extract_digits(value)[::-1])
            )
            % 10
            == 0
        )

    detectors = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            "ip",
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        (
            "card",
            r"[0-9]([\x20-]?[0-9])+",
            lambda value: 12 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
        ),
        (
            "phone",
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    ]
    matches = [
        (match.start(), priority, kind, match.end())
        for priority, (kind, pattern, is_valid) in enumerate(detectors)
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def detect_spans(spark, texts):
    spans_per_doc = collect_by_doc_id(
        make_documents(spark, texts).withColumn(
            "spans", find_identifiers(F.col("text"))
        ),
        "spans",
    )
    return [
        [(span.kind, span.start, span.end) for span in spans] for spans in spans_per_doc
    ]


def test_identifiers_match_reference_regexes(spark):
    fragments = [*"a_@.. -+()é😀x", "b@c.d", "1.", "0", "255", "256.", "00000000007"]
    fragments += ["4111 1111", "4111111111111111", "+1 (5"]
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        "a@b.c_d@e.f",
        *("".join(rng.choices(fragments, k=30)) for _ in range(3000)),
    ]
    expected = list(map(identifiers, texts))
    assert detect_spans(spark, texts) == expected
    assert {span[0] for spans in expected for span in spans} == {
        "email",
        "ip",
        "card",
        "phone",
    }


def test_long_inputs_scan_in_linear_time_without_stack_overflow(spark):
    long_prefixes = ["a" * 500_000, "1" * 500_000, "1 " * 250_000, "+1" + "-" * 499_998]
    assert (
        detect_spans(spark, [prefix + ", x@y.z" for prefix in long_prefixes])
        == [[("email", 500_002, 500_007)]] * 4
    )
    assert detect_spans(spark, ["x@y" + ".z" * 200_000, "x@y.z " * 50_000]) == [
        [("email", 0, 400_003)],
        [("email", start, start + 5) for start in range(0, 300_000, 6)],
    ]


def test_revealing_terms_are_generalised_or_removed(spark):
    texts = [
        "Zorvak Qxel: write to zorvak@mail.test",
        "é the qxel, zorvak at ZORVAK@mail.test",
        "once 10.0.0.1",
    ]
    result = Sanitiser().sanitise(make_documents(spark, [*texts, *COMMON_TEXTS]))
    assert collect_by_doc_id(result, "sanitised") == [
        "zo* [REMOVED]: write to [EMAIL]",
        "[REMOVED] the [REMOVED], zo* at [EMAIL]",
        "[REMOVED] [IP]",
        *COMMON_TEXTS,
    ]
    assert_no_python_udfs(result)


@pytest.mark.parametrize("copies", [1, 40])
def test_name_is_sanitised_when_email_occurs_in_one_distinct_text(spark, copies):
    texts = ["Zorvak Qxel: write to zorvak@mail.test"] * copies
    result = Sanitiser().sanitise(make_documents(spark, [*texts, *COMMON_TEXTS]))
    assert (
        collect_by_doc_id(result, "sanitised")
        == ["zo* [REMOVED]: write to [EMAIL]"] * copies + COMMON_TEXTS
    )


def test_revealing_name_is_preserved_in_documents_without_the_email(spark):
    # Among 1,302 documents, a word that occurs in two discloses 90.3% of the email's information content,
    # and a word that occurs in three discloses 84.7%.
    other_texts = ["Zorvak Qxel is away", "Qxel is back", *(COMMON_TEXTS * 50)[1:]]
    result = Sanitiser().sanitise(
        make_documents(spark, ["Zorvak Qxel: write to zorvak@mail.test", *other_texts])
    )
    assert collect_by_doc_id(result, "sanitised") == [
        "zo* Qxel: write to [EMAIL]",
        *other_texts,
    ]


@pytest.mark.parametrize("min_texts", [1, 3])
def test_removes_only_terms_above_pmi_threshold(spark, nothing_fits, min_texts):
    rng = random.Random(2)
    texts = []
    for _ in range(200):
        topic = rng.randrange(12)
        words = [f"w{(topic * 3 + rng.randrange(5)) % 36}" for _ in range(3)] + [
            f"w{rng.randrange(36)}"
        ]
        texts.append(
            " ".join(
                words
                + [
                    f"#{case_id}"
                    for case_id in (topic, topic // 4 + 20)
                    if rng.random() < 0.6
                ]
            )
        )
    texts += [*texts[:20], "lone w1 #90", *["copied w2 #91"] * 3]

    doc_ids_by_word = defaultdict(set)
    for i, text in enumerate(texts):
        for word in text.split():
            doc_ids_by_word[word].add(i)

    def is_revealing(term, entity):
        shared_doc_ids = doc_ids_by_word[term] & doc_ids_by_word[entity]
        pmi = math.log(
            len(texts)
            * len(shared_doc_ids)
            / len(doc_ids_by_word[term])
            / len(doc_ids_by_word[entity])
        )
        information_content = math.log(len(texts) / len(doc_ids_by_word[entity]))
        return (
            len({texts[i] for i in shared_doc_ids}) >= min_texts
            and pmi > 0.6 * information_content
        )

    def sanitise_word(word, text):
        if word[0] == "#":
            return "[CASE]"
        return (
            "[REMOVED]"
            if any(
                is_revealing(word, entity)
                for entity in text.split()
                if entity[0] == "#"
            )
            else word
        )

    expected = [
        " ".join(sanitise_word(word, text) for word in text.split()) for text in texts
    ]
    sanitiser = Sanitiser(
        [Detector("case", r"#\d+")],
        0.6,
        min_texts,
        broader=lambda term: F.lit(None).cast("string"),
    )
    assert (
        collect_by_doc_id(sanitiser.sanitise(make_documents(spark, texts)), "sanitised")
        == expected
    )
    assert 20 < sum("[REMOVED]" in text for text in expected) < 200


def test_handles_edge_case_rows_overlapping_spans_and_conflicting_columns(spark):
    docs = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(None, "rare 1.2.3.4@5.6.7.8 and +4111 1111 1117😀")] * 2,
    ]
    result = Sanitiser().sanitise(
        with_conflicting_columns(
            create_df(spark, docs, DOCS_SCHEMA), "findings", "sanitised", "found"
        )
    )
    masked = "[REMOVED] [EMAIL] [REMOVED] [PHONE]😀"
    assert collect_rows(result, "doc_id", "sanitised") == [
        *enumerate(EDGE_CASE_TEXTS),
        *[(None, masked)] * 2,
    ]
    assert_conflicting_columns_preserved(result)


@pytest.mark.parametrize("texts", [[], ["rare a@b.c", "a@b.c rare"]])
def test_handles_empty_input_and_entity_in_every_document(spark, texts):
    expected = [text.replace("a@b.c", "[EMAIL]") for text in texts]
    assert (
        collect_by_doc_id(
            Sanitiser().sanitise(make_documents(spark, texts)), "sanitised"
        )
        == expected
    )


def test_personal_data_findings_on_sample_data(spark, sample):
    texts = dict(query_sample(sample, "SELECT doc_id, text FROM documents"))
    report = queries.personal_data_findings(spark, sample).collect()
    assert len(report) == len(texts)
    for row in report:
        expected = [":".join(map(str, span)) for span in identifiers(texts[row.doc_id])]
        assert (
            row.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        assert row.n_email + row.n_ip + row.n_card + row.n_phone == len(expected)
        assert set(expected) <= set(row.spans.split(",")) and bool(row.spans) == bool(
            expected
        )
