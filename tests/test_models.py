"""Test ML models for accuracy on held-out rows, recovery of planted structure, and edge cases."""

import random
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest

from moodtide.functions.clock import day_start_ms
from moodtide.models.associations import PASSAGE_WORDS, Passages
from moodtide.models.forecast import forecast_week
from moodtide.models.related_terms import suggest_related_terms
from moodtide.models.rhythms import cluster_hourly_profiles
from moodtide.models.topics import UNASSIGNED_TOPIC, discover_topics
from moodtide.operators.watchlist import Watchlist
from moodtide.options import DAY_MS, DEFAULT_SCOPE, HOUR_MS
from moodtide.plans import saved, trends
from moodtide.plans.inputs import Inputs
from moodtide.plans.saved import FIRST_FULL_DAY
from tests.support import create_df, make_post, collect_rows, sample_dir, table, terms

TAGGED_SCHEMA = "term STRING, post_timestamp BIGINT, sentiment INT"

# Synthetic topics, as name -> (synonym, post sentiment, context words).
TOPICS = {
    "football": ("footy", 1, ["goal", "keeper", "league", "penalty"]),
    "weather": ("wx", -1, ["rain", "storm", "cloud", "frost"]),
    "ice cream": ("gelato", 0, ["cone", "scoop", "vanilla", "sundae"]),
}


@pytest.fixture(scope="module")
def chatter(spark):
    rng = random.Random(5)
    filler = [f"filler{n}" for n in range(60)]
    posts = [make_post(-1, "", sentiment=0), make_post(-2, "😀 !!!", sentiment=0)]
    posts.append(
        make_post(-3, " ".join(rng.choices(filler, k=2000)) + " football goal")
    )
    for post_id in range(1500):
        name = list(TOPICS)[post_id % 3]
        synonym, sentiment, context_words = TOPICS[name]
        tokens = [
            "the",
            rng.choice([name] * 4 + [synonym]),
            *rng.sample(context_words, 2),
            *rng.sample(filler, 4),
        ]
        posts.append(
            make_post(
                post_id, " ".join(rng.sample(tokens, len(tokens))), sentiment=sentiment
            )
        )
    return table(spark, "posts", posts)


def test_sentiment_model_beats_majority_class_baseline_on_held_out_posts(spark, sample):
    test_rows = collect_rows(
        saved.predict_sentiment(spark, sample).filter("subset = 'test'"),
        "actual",
        "predicted",
    )
    majority_count = max(Counter(actual for actual, _ in test_rows).values())
    assert sum(
        actual == predicted for actual, predicted in test_rows
    ) >= majority_count + 0.4 * len(test_rows)


def test_forecast_beats_seasonal_naive_baseline(spark, sample):
    results = np.array(
        collect_rows(
            saved.forecast_term_volume(spark, sample), "matches", "baseline", "forecast"
        )
    )
    assert (results[:, 2] >= 0).all()
    assert (
        np.abs(results[:, 2] - results[:, 0]).sum()
        < 0.8 * np.abs(results[:, 1] - results[:, 0]).sum()
    )


def test_forecast_captures_weekly_seasonality_without_data_leakage(spark):
    def daily_volume(day):
        return 999 if day >= 14 else 2 if day % 7 < 2 else 10

    start_ms = day_start_ms(FIRST_FULL_DAY)
    posts = [
        ("steady", start_ms + day * DAY_MS, 0)
        for day in range(21)
        for _ in range(daily_volume(day))
    ]
    posts.append(("only later", start_ms + 14 * DAY_MS, 0))
    rows = collect_rows(
        forecast_week(
            create_df(spark, posts, TAGGED_SCHEMA),
            FIRST_FULL_DAY,
            FIRST_FULL_DAY + timedelta(13),
        )
    )
    expected = [
        ("steady", FIRST_FULL_DAY + timedelta(14 + n), 999, daily_volume(n))
        for n in range(7)
    ]
    assert [row[:4] for row in rows] == expected
    assert [row[4] for row in rows] == pytest.approx(
        [daily_volume(n) for n in range(7)], abs=0.5
    )


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_hourly_profile_clusters_are_compact_and_consistent(spark, scale):
    hourly_counts = defaultdict(lambda: np.zeros(24))
    for term, ms in collect_rows(
        Inputs(spark, sample_dir(scale)).tagged(DEFAULT_SCOPE), "term", "post_timestamp"
    ):
        hourly_counts[term][ms // HOUR_MS % 24] += 1
    rows = collect_rows(trends.cluster_term_rhythms(spark, sample_dir(scale)))
    assert [row[:2] for row in rows] == [
        (term, counts.sum())
        for term, counts in hourly_counts.items()
        if counts.sum() >= 10
    ]

    labels = np.array([row[2] for row in rows])
    assert list(dict.fromkeys(labels)) == [1, 2, 3, 4]
    profiles = np.array([hourly_counts[term] / matches for term, matches, *_ in rows])
    distances = np.array(
        [
            np.linalg.norm(profiles - profiles[labels == n].mean(axis=0), axis=1)
            for n in (1, 2, 3, 4)
        ]
    )
    assigned_distances = distances[labels - 1, range(len(rows))]
    assert [row[3] for row in rows] == pytest.approx(assigned_distances, abs=1e-9)
    assert (assigned_distances <= distances.min(axis=0) + 1e-9).all()
    assert (assigned_distances**2).sum() <= 0.9 * (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum()


def test_cluster_count_does_not_exceed_distinct_profile_count(spark):
    posts = [
        (term, hour * HOUR_MS, 0)
        for term, hour in [("a", 1), ("b", 2), ("c", 1)]
        for _ in range(10)
    ]
    clusters_df = cluster_hourly_profiles(
        create_df(spark, [*posts, ("rare", 0, 0)], TAGGED_SCHEMA),
        clusters=4,
        min_matches=10,
    )
    assert collect_rows(clusters_df) == [
        ("a", 10, 1, 0.0),
        ("b", 10, 2, 0.0),
        ("c", 10, 1, 0.0),
    ]


def test_recovers_planted_topics_with_keywords_and_polarity(chatter):
    topics_by_name = {
        row.topic: row for row in discover_topics(chatter, 8, max_share=0.5).collect()
    }
    assert topics_by_name.pop(UNASSIGNED_TOPIC).matches == 2
    assert len(topics_by_name) == len(TOPICS)
    for name, (synonym, sentiment, context_words) in TOPICS.items():
        topic = topics_by_name[min(name.split())]
        assert set(topic.leading_words.split()) == {
            *name.split(),
            synonym,
            *context_words,
        }
        assert (topic.matches, topic.polarity) == (
            501 if name == "football" else 500,
            (sentiment + 1) / 2,
        )


def test_suggests_synonyms_that_never_cooccur_with_term(spark, chatter):
    watchlist = Watchlist.load(terms(spark, *TOPICS, "goal", "unused"))
    suggestions_df = suggest_related_terms(
        chatter, watchlist, limit=3, min_similarity=0.3
    )
    top_suggestions = dict(
        collect_rows(suggestions_df.filter("suggestion_rank = 1"), "term", "suggestion")
    )
    assert {name: top_suggestions[name] for name in TOPICS} == {
        name: topic[0] for name, topic in TOPICS.items()
    }
    assert not any(
        word == "goal" or word.startswith("filler")
        for (word,) in collect_rows(suggestions_df, "suggestion")
    )


def test_discovers_rare_topic(spark):
    noise_posts = [make_post(n, f"only{n}") for n in range(10_000)]
    rare_posts = [make_post(-n, f"quokka island visit{n}") for n in range(1, 9)]
    topics_df = discover_topics(
        table(spark, "posts", noise_posts + rare_posts), 8, max_share=0.5
    )
    assert collect_rows(topics_df, "leading_words", "matches") == [
        ("", 10_000),
        ("island quokka", 8),
    ]


def test_finds_phrase_associations_regardless_of_position_and_length(spark):
    def make_unique_words(post_id, count):
        return " ".join(f"p{post_id}w{n}" for n in range(count))

    long_phrase = make_unique_words(999, PASSAGE_WORDS + 5)
    posts = [
        make_post(
            n,
            f"{make_unique_words(n, PASSAGE_WORDS - 1)} ice cream cone {make_unique_words(n, 40)} far",
        )
        for n in range(5)
    ]
    posts += [
        make_post(n, f"{long_phrase} indeed {make_unique_words(n, 1)}")
        for n in range(5, 10)
    ]
    watchlist = Watchlist.load(terms(spark, "ice cream", long_phrase))
    associations_df = Passages(table(spark, "posts", posts)).term_associations(
        watchlist
    )
    assert collect_rows(associations_df, "term", "word") == [
        ("ice cream", "cone"),
        (long_phrase, "indeed"),
    ]


def test_mutual_associations_match_word_associations_between_anchors(spark):
    posts_df = spark.read.parquet(f"{sample_dir('sf0.001')}/posts.parquet").dropna(
        subset=["content"]
    )
    passages = Passages(posts_df)
    anchors_df = passages.word_counts.filter("passages BETWEEN 3 AND 60").selectExpr(
        "word AS term"
    )
    expected_df = passages.word_associations(anchors_df).join(
        anchors_df.toDF("word"), "word", "left_semi"
    )
    columns = "term", "word", "passages", "loyalty", "evidence"
    assert (
        collect_rows(passages.mutual_associations(anchors_df), *columns)
        == collect_rows(expected_df, *columns)
        != []
    )
