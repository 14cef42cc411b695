"""Tests for positive-unlabelled learning, evaluated on held-out rows. The junk texts are intentionally corrupted."""

import numpy as np
import pytest

from moodtide.llm import queries
from moodtide.llm.pu_learning import estimate_prior, fit_non_negative_pu
from moodtide.llm.quality import QualityModel
from moodtide.llm.rows import deterministic_sample
from moodtide.llm.text_features import FEATURE_NAMES, compute_features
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
from tests.support import assert_rows_equal, create_df, get_physical_plan, collect_rows


def good(seed):
    return generate_prose(40 + seed % 300, seed)


def junk(seed):
    words = good(seed).split()
    return (
        " ### ".join(words),
        "!! ".join(words).upper(),
        " ".join(words[:2] * len(words)),
    )[seed % 3]


@pytest.fixture(scope="module")
def model(spark):
    docs = make_documents(
        spark, [junk(i) if i % 4 == 0 else good(i) for i in range(2000)]
    )
    positive_ids = [(i,) for i in range(1000) if i % 4] + [(1,), (None,), (10**9,)]
    return QualityModel.fit(
        docs, create_df(spark, positive_ids, "doc_id BIGINT"), max_examples=700
    )


def test_rejects_junk_without_negative_labels(spark, model):
    texts = [
        make_text(seed) for make_text in (good, junk) for seed in range(5000, 5100)
    ]
    assert (
        collect_by_doc_id(model.keep_good(make_documents(spark, texts)), "text")
        == texts[:100]
    )
    assert model.prior == pytest.approx(0.75, abs=0.05)


def test_negative_class_risk_is_clamped_at_zero():
    rng = np.random.default_rng(0)
    positives = rng.normal(size=(30, 40))
    unlabelled = rng.normal(size=(300, 40))
    network = fit_non_negative_pu(positives, unlabelled, 0.8)
    assert (
        network.score(unlabelled).mean() - 0.8 * network.score(positives).mean() > -0.02
    )


def test_estimates_prior_from_score_range_without_negatives():
    assert estimate_prior(
        np.array([0, 4000, 6000]), np.array([4000, 2400, 3600])
    ) == pytest.approx(0.6)


def test_features_include_end_of_long_text():
    long_text = generate_prose(100_000, 1).encode()
    before, after = (
        dict(zip(FEATURE_NAMES, compute_features(text), strict=True))
        for text in (long_text, long_text + b" $$$")
    )
    assert before["symbols"] == 0 < after["symbols"]
    assert not compute_features(b"").any()


def test_handles_edge_case_rows_and_conflicting_columns(spark, model):
    docs = with_conflicting_columns(
        create_df(
            spark, [*enumerate(EDGE_CASE_TEXTS), *[(None, good(1))] * 2], DOCS_SCHEMA
        ),
        "score",
    )
    scores = [score for _, score in collect_rows(model.score(docs), "doc_id", "score")]
    assert all(0 <= score <= 1 for score in scores)
    assert scores[:3] == [0, 0, 0] and scores[-1] == pytest.approx(scores[-2])
    filtered = model.keep_good(docs)
    assert collect_rows(filtered, "doc_id", "score").count((None, "mine")) == 2
    assert filtered.columns == docs.columns and "Exchange" not in get_physical_plan(
        filtered
    )
    assert_conflicting_columns_preserved(filtered)


@pytest.mark.parametrize(
    "texts, trusted", [([], []), (["one", None], []), (["one"], [0])]
)
def test_keeps_all_rows_when_training_data_is_insufficient(spark, texts, trusted):
    docs = make_documents(spark, texts)
    model = QualityModel.fit(
        docs, create_df(spark, [(i,) for i in trusted], "doc_id BIGINT")
    )
    assert_rows_equal(model.keep_good(docs), docs)


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    single_partition, multi_partition = (
        collect_rows(deterministic_sample(spark.range(0, 5000, 1, n), 100))
        for n in (1, 7)
    )
    assert single_partition == multi_partition and len(single_partition) == 100


def test_query_is_accurate_on_held_out_labels(spark, sample):
    labels = dict(query_sample(sample, "SELECT doc_id, quality FROM labels"))
    held_out = [
        row
        for row in queries.quality_scores(spark, sample).collect()
        if row.held_out and row.doc_id in labels
    ]
    assert not {(row.doc_id,) for row in held_out} & set(
        collect_rows(queries.read_positive_doc_ids(spark, sample))
    )
    for label in (0, 1):
        assert (
            np.mean(
                [
                    row.predicted == label
                    for row in held_out
                    if labels[row.doc_id] == label
                ]
            )
            >= 0.9
        )
