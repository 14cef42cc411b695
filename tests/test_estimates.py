"""Tests that estimates stay within their error bounds, using inputs large enough to saturate the sketches."""

import itertools
import math
from collections import defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from moodtide.functions.clock import day_start_ms, post_day
from moodtide.operators import estimates
from moodtide.operators.posts import filter_by_scope, with_normalized_content
from moodtide.options import DAY_MS, DEFAULT_SCOPE, ALL_LANGUAGES_SCOPE, Scope
from moodtide.plans import audience, saved, store
from moodtide.plans.inputs import Inputs
from moodtide.plans.saved import FIRST_FULL_DAY
from tests.support import START_MS, assert_rows_equal, collect_rows, sample_dir

AUDIENCES = {
    "huge": (0, 90_000),
    "half": (45_000, 135_000),
    "edge": (76_000, 90_000),
    "sliver": (87_000, 91_000),
}


@pytest.fixture(scope="module")
def tagged(spark, awkward):
    columns = ["term", "nick", "post_timestamp", "sentiment"]
    tagged_df = Inputs(spark, awkward).tagged(DEFAULT_SCOPE).select(columns)
    for term, (start, stop) in AUDIENCES.items():
        two_posts_per_author_df = spark.range(2 * start, 2 * stop).selectExpr(
            f"'{term}'",
            "concat('n', id div 2)",
            f"{START_MS} + id % 9 * {DAY_MS}",
            "int(id % 3 - 1)",
        )
        tagged_df = tagged_df.union(two_posts_per_author_df)
    return tagged_df


@pytest.fixture(scope="module")
def authored(tagged):
    return collect_rows(
        tagged.filter("nick IS NOT NULL").select(
            "term", "nick", post_day(), "sentiment"
        )
    )


def assert_reach(actual_rows, nicks_by_key):
    assert {row[:2] for row in actual_rows} == set(nicks_by_key)
    for *key, matches, reach in actual_rows:
        nicks = nicks_by_key[tuple(key)]
        assert matches == len(nicks)
        assert reach >= 1 and reach == pytest.approx(len(set(nicks)), rel=0.05, abs=2)


def test_reach_by_sentiment_class(tagged, authored):
    nicks_by_key = defaultdict(list)
    for term, nick, _, sentiment in authored:
        for sentiment_class in (
            "all",
            "positive" if sentiment > 0 else "negative" if sentiment < 0 else "neutral",
        ):
            nicks_by_key[term, sentiment_class].append(nick)
    actual = collect_rows(estimates.term_reach(tagged))
    assert_reach(actual, nicks_by_key)
    assert (
        collect_rows(estimates.term_reach(tagged.coalesce(1)))
        == collect_rows(estimates.term_reach(tagged.repartition(13)))
        == actual
    )


def test_rolling_weekly_reach(tagged, authored):
    daily_nicks = defaultdict(list)
    for term, nick, day, _ in authored:
        daily_nicks[term, day].append(nick)
    weekly_nicks = {
        (term, day): [
            nick
            for days_ago in range(7)
            for nick in daily_nicks.get((term, day - timedelta(days_ago)), [])
        ]
        for term, day in daily_nicks
    }
    daily_sketches_df = estimates.daily_audiences(tagged)
    assert_reach(collect_rows(estimates.weekly_reach(daily_sketches_df)), weekly_nicks)
    assert daily_sketches_df.agg(F.max(F.length("audience"))).first()[0] < 17_000


def test_incremental_rolling_reach_matches_full_run(spark, awkward, work_dir):
    midnight = day_start_ms(FIRST_FULL_DAY + timedelta(2))
    audience.approx_rolling_reach(
        spark, awkward, scope=Scope(stop_ms=midnight - 1), work_dir=work_dir
    )
    incremental_df = audience.approx_rolling_reach(
        spark, awkward, scope=Scope(start_ms=midnight), work_dir=work_dir
    )
    assert_rows_equal(incremental_df, audience.approx_rolling_reach(spark, awkward))


def test_audience_overlap(tagged, authored):
    nicks_by_term = defaultdict(set)
    for term, nick, *_ in authored:
        nicks_by_term[term].add(nick)
    actual = {
        (a, b): overlap
        for a, b, overlap in collect_rows(estimates.audience_overlap(tagged, 0.1))
    }
    assert ("edge", "huge") in actual
    for a, b in itertools.combinations(sorted(nicks_by_term), 2):
        exact_jaccard = len(nicks_by_term[a] & nicks_by_term[b]) / len(
            nicks_by_term[a] | nicks_by_term[b]
        )
        if (a, b) in actual:
            assert exact_jaccard >= 0.05 and actual[a, b] == pytest.approx(
                exact_jaccard, abs=0.05
            )
        else:
            assert exact_jaccard < 0.15


def test_account_in_every_audience_does_not_pair_all_terms(spark):
    pair_members_df = spark.range(9000).selectExpr(
        "concat('t', id div 30) AS term", "id % 30 + id div 60 * 30 AS account"
    )
    members_df = pair_members_df.union(
        spark.range(300).selectExpr("concat('t', id)", "-1")
    )
    expected_pairs = [tuple(sorted([f"t{n}", f"t{n + 1}"])) for n in range(0, 300, 2)]
    assert_rows_equal(estimates.overlap_candidates(members_df, 0.1), expected_pairs)


@pytest.mark.parametrize("table_size", [2**17, 2**8], ids=["sketched", "recounted"])
def test_frequent_words(spark, awkward, table_size):
    long_tail = spark.range(80_000).selectExpr(
        "'tail' AS language",
        "concat_ws(' ', concat('a', id), concat('b', id), concat('w', 80000 div (id + 1))) AS content",
    )
    posts = (
        Inputs(spark, awkward)
        .eligible(ALL_LANGUAGES_SCOPE)
        .select("language", "content")
        .union(long_tail)
    )
    totals = defaultdict(int)
    exact_counts = defaultdict(int)
    for language, norm in collect_rows(
        with_normalized_content(posts), "language", "norm"
    ):
        totals[language] += 1
        for word in set(norm.split()):
            exact_counts[language, word] += 1

    actual = collect_rows(estimates.frequent_words(posts, 0.005, 0.001, table_size))
    assert {
        key for key, count in exact_counts.items() if 200 * count >= totals[key[0]]
    } <= {row[:2] for row in actual}
    for language, word, total, count in actual:
        assert total == totals[language]
        assert exact_counts[language, word] >= 0.004 * total
        assert abs(count - exact_counts[language, word]) <= 0.001 * total


@pytest.mark.parametrize("scale", ["awkward", "sf0.1"])
def test_arrival_lag_percentiles_are_observed_values_within_rank_error(
    spark, awkward, scale
):
    data_dir = awkward if scale == "awkward" else sample_dir(scale)
    posts = filter_by_scope(
        Inputs(spark, data_dir).table("posts"), ALL_LANGUAGES_SCOPE
    ).filter("language IS NOT NULL")
    lags = defaultdict(list)
    for language, lag in collect_rows(
        posts.selectExpr("language", "stored_ms - post_timestamp")
    ):
        lags[language].append(lag)
    actual = collect_rows(store.approx_arrival_lag(spark, data_dir))
    assert [row[:2] for row in actual] == [
        (language, pct) for language in lags for pct in (50, 90, 95, 99)
    ]
    for language, pct, total, lag in actual:
        assert total == len(lags[language])
        min_rank = math.floor((pct - 0.1) * total / 100)
        max_rank = math.ceil((pct + 0.1) * total / 100)
        assert lag in lags[language][max(min_rank, 1) - 1 : max_rank]


def test_sampled_preview_approximates_full_report(spark):
    data_dir = sample_dir("sf0.1")
    preview = {
        window_end: metrics
        for window_end, *metrics in collect_rows(
            saved.sampled_report_preview(spark, data_dir)
        )
    }
    for window_end, matches, polarity in collect_rows(
        saved.daily_report(spark, data_dir), "window_end", "matches", "polarity"
    ):
        sampled_matches, estimated_matches, sampled_polarity = preview.pop(
            window_end, (0, 0, None)
        )
        assert estimated_matches == 10 * sampled_matches
        assert abs(estimated_matches - matches) <= 20 + 15 * math.sqrt(matches)
        assert not sampled_matches or abs(sampled_polarity - polarity) <= 3 / math.sqrt(
            sampled_matches
        )
    assert not preview


def test_sampling_does_not_depend_on_partitioning(spark, awkward):
    posts = Inputs(spark, awkward).table("posts")
    assert_rows_equal(
        estimates.sample_posts(posts.repartition(7), 10),
        estimates.sample_posts(posts, 10),
    )
    assert_rows_equal(estimates.sample_posts(posts, 1), posts)
