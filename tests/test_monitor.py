"""Test watchlist term matching and incremental monitor runs against the history table."""

import random
import time

import pytest

from moodtide.jobs import monitor
from moodtide.operators.history import audit_runs
from moodtide.operators.posts import eligible
from moodtide.operators.quality import count_mentions_lost_to_links
from moodtide.operators.watchlist import (
    DEFAULT_INLINE_LIMIT,
    INLINE_LIMIT_SETTING,
    Watchlist,
    load_terms,
)
from moodtide.options import DAY_MS, Scope
from moodtide.plans import monitoring as plans
from moodtide.plans.saved import COLLECTION_END_MS
from moodtide.sources.session import settings
from moodtide.sources.sizing import BROADCAST_LIMIT_SETTING
from tests.examples import POSTS, WATCHLIST
from tests.support import (
    START_MS,
    assert_rows_equal,
    from_epoch_ms,
    create_df,
    get_physical_plan,
    make_post,
    collect_rows,
    table,
    terms,
)


@pytest.fixture
def history(spark, work_dir):
    return monitor.history_table(spark, work_dir)


@pytest.fixture
def run(spark, history):
    def run_at(now_ms, posts=POSTS):
        return monitor.run_monitor(
            table(spark, "posts", posts),
            terms(spark, *WATCHLIST),
            history,
            "en",
            1000,
            now_ms,
        )

    return run_at


def test_load_terms_deduplicates_normalized_entries(spark):
    assert collect_rows(load_terms(terms(spark, *WATCHLIST))) == [
        ("absent", 1),
        ("new", 1),
        ("new york", 1),
        ("spark", 2),
    ]


@pytest.mark.parametrize(
    "limits",
    [
        {},
        {INLINE_LIMIT_SETTING: 0},
        {INLINE_LIMIT_SETTING: 0, BROADCAST_LIMIT_SETTING: 0},
    ],
    ids=["in the plan", "broadcast", "salted"],
)
def test_all_matching_strategies_agree_with_brute_force(spark, limits):
    rng = random.Random(1)
    vocabulary = ["a", "ab", "b", "ba", "a_b", "7", "abababab"]

    def make_phrase(max_words):
        return " ".join(rng.choices(vocabulary, k=rng.randint(0, max_words)))

    texts = [make_phrase(7) for _ in range(400)] + [make_phrase(3000)]
    entries = {make_phrase(4) for _ in range(120)} - {""}
    posts_df = table(
        spark, "posts", [make_post(*fields) for fields in enumerate(texts)]
    )
    substring_matches = [
        (n, term, text)
        for n, text in enumerate(texts)
        for term in sorted(entries)
        if term in text
    ]
    word_matches = [
        (n, term)
        for n, term, text in substring_matches
        if f" {term} " in f" {text} " and term != text
    ]

    with settings(spark, limits):
        watchlist = Watchlist.load(terms(spark, *entries, *entries))
        assert collect_rows(watchlist.tag(posts_df), "post_id", "term") == word_matches
        assert collect_rows(watchlist.tag_substrings(posts_df), "post_id", "term") == [
            row[:2] for row in substring_matches
        ]
        terms_per_post = collect_rows(
            watchlist.with_terms(posts_df), "post_id", "terms"
        )
        assert [
            (n, term) for n, matched_terms in terms_per_post for term in matched_terms
        ] == word_matches
        assert len(terms_per_post) == len({n for n, _ in word_matches})


@pytest.mark.parametrize("entries", [DEFAULT_INLINE_LIMIT, DEFAULT_INLINE_LIMIT + 1])
def test_duplicate_posts_without_id_are_preserved_regardless_of_watchlist_size(
    spark, entries
):
    watchlist = Watchlist.load(
        terms(spark, "new", *(f"other{n}" for n in range(entries - 1)))
    )
    assert (
        collect_rows(
            watchlist.with_terms(create_df(spark, [("so new",)] * 2, "content STRING"))
        )
        == [("so new", ["new"])] * 2
    )


def test_only_mentions_after_a_link_count_as_lost(spark):
    texts = [
        "look at http://tea.example/x",
        "tea http://t.example/x",
        "tea t.example now",
        "see t.example/x my tea",
    ]
    posts_df = table(
        spark, "posts", [make_post(*fields) for fields in enumerate(texts)]
    )
    counts_df = count_mentions_lost_to_links(
        posts_df, Watchlist.load(terms(spark, "tea"))
    )
    assert collect_rows(counts_df, "written_posts", "bare_posts", "lost_posts") == [
        (2, 1, 1)
    ]


@pytest.mark.parametrize("plan", [plans.term_scores, plans.monitor_terms])
def test_scores_are_sorted_by_term(spark, awkward, plan):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        scored_terms = [row.term for row in plan(spark, awkward).collect()]
    assert len(scored_terms) > 8 and scored_terms == sorted(scored_terms)


def test_long_phrase_is_matched_in_full(spark):
    phrase = " ".join(f"w{n}" for n in range(500))
    posts_df = table(
        spark,
        "posts",
        [
            make_post(1, f"so {phrase}"),
            make_post(2, f"so {phrase}x"),
            make_post(3, phrase),
        ],
    )
    assert collect_rows(
        Watchlist.load(terms(spark, phrase)).tag(posts_df), "post_id"
    ) == [(1,)]


def test_empty_watchlist_matches_nothing(spark):
    assert (
        Watchlist.load(terms(spark, "!!!", None))
        .with_terms(table(spark, "posts", POSTS))
        .count()
        == 0
    )


def test_run_resumes_from_stored_watermark(run, history):
    def expected_rows(start, stop, *scores):
        return [
            (
                term,
                from_epoch_ms(start),
                from_epoch_ms(stop),
                count,
                float(count),
                result,
            )
            for term, count, result in scores
        ]

    updated_posts = [*POSTS, make_post(15, "spark arrived late", 1800, -1)]
    assert_rows_equal(
        run(2000),
        expected_rows(
            1000, 2000, ("new", 1, 0.0), ("new york", 1, 0.0), ("spark", 2, 1.0)
        ),
    )
    assert_rows_equal(
        run(3500, updated_posts),
        expected_rows(2001, 3500, ("new", 1, 1.0), ("spark", 1, 0.5)),
    )
    assert_rows_equal(run(3500, updated_posts), [])
    assert_rows_equal(
        run(3501, updated_posts), expected_rows(3501, 3501, ("spark", 1, 1.0))
    )
    assert_rows_equal(run(5000, updated_posts), [])
    assert_rows_equal(
        run(6000, [*updated_posts, make_post(16, "spark at last", 4000, -3)]),
        expected_rows(3502, 6000, ("spark", 1, -1.0)),
    )
    assert history.read().count() == 7


def test_run_without_matches_writes_nothing(run, tmp_path):
    assert run(999).count() == 0
    assert not list(tmp_path.iterdir())


def test_interrupted_run_leaves_history_and_watermark_unchanged(run, history, stopped):
    rows_before = collect_rows(run(2000))
    with stopped("term_results"):
        run(3500)
    assert collect_rows(history.read()) == rows_before
    assert collect_rows(run(3500), "term", "start_timestamp") == [
        ("new", from_epoch_ms(2001)),
        ("spark", from_epoch_ms(2001)),
    ]


def test_now_ms_defaults_to_current_time(run):
    (stop,) = set(collect_rows(run(None), "stop_timestamp"))
    assert abs(stop[0].timestamp() - time.time()) < 600


@pytest.mark.parametrize(
    "plan",
    [
        plans.monitor_terms,
        plans.monitor_all_languages,
        plans.run_monitor_requests,
        plans.backfill_new_terms,
        plans.fill_history_gaps,
    ],
)
def test_rerun_is_idempotent(spark, awkward, work_dir, plan):
    assert plan(spark, awkward, work_dir=work_dir).count() > 0
    assert plan(spark, awkward, work_dir=work_dir).count() == 0


def test_backfills_preserve_existing_rows_and_watermark(
    spark, awkward, work_dir, history
):
    original_df = spark.read.parquet(f"{awkward}/term_results.parquet")
    gap_fill_df = plans.fill_history_gaps(spark, awkward, work_dir=work_dir)
    backfill_df = plans.backfill_new_terms(spark, awkward, work_dir=work_dir)
    assert_rows_equal(
        history.read(), original_df.unionByName(gap_fill_df).unionByName(backfill_df)
    )

    before_df = audit_runs(original_df)
    after_df = audit_runs(history.read())
    assert max(collect_rows(after_df, "resume_ms")) == max(
        collect_rows(before_df, "resume_ms")
    )
    assert (
        after_df.filter("status = 'gap'").count()
        < before_df.filter("status = 'gap'").count()
    )


def test_watermark_is_tracked_per_language(spark, work_dir):
    history = monitor.multilingual_history_table(spark, work_dir)

    def run_at(now_ms, *posts):
        result_df = monitor.run_multilingual_monitor(
            table(spark, "posts", posts), terms(spark, "a"), history, 0, now_ms
        )
        return collect_rows(result_df, "language", "start_timestamp", "processed_posts")

    assert run_at(10, make_post(1, "a b", 5, language="")) == [
        ("", from_epoch_ms(0), 1)
    ]
    second_batch = [
        make_post(n, "a b", ms, language=language)
        for n, (ms, language) in enumerate([(6, ""), (15, ""), (6, "es")])
    ]
    assert run_at(20, *second_batch) == [
        ("", from_epoch_ms(11), 1),
        ("es", from_epoch_ms(0), 1),
    ]


def test_single_language_run_resumes_from_its_own_watermark(spark, awkward, work_dir):
    multilingual_df = plans.monitor_all_languages(
        spark, awkward, now_ms=COLLECTION_END_MS
    )
    for language in ("es", "en"):
        language_df = plans.monitor_terms(
            spark,
            awkward,
            language=language,
            now_ms=COLLECTION_END_MS,
            work_dir=work_dir,
        )
        assert_rows_equal(
            language_df,
            multilingual_df.filter(multilingual_df.language == language).drop(
                "language"
            ),
        )


@pytest.mark.parametrize("named", [64, 2])
def test_language_watermarks_are_pushed_down_to_scan(
    spark, awkward, monkeypatch, named
):
    monkeypatch.setattr(monitor, "_LANGUAGES_PER_SCAN", named)
    watermarks = {
        "es": START_MS + DAY_MS,
        "en": START_MS + 9 * DAY_MS,
        "": START_MS + 20 * DAY_MS,
    }
    posts_df = spark.read.parquet(f"{awkward}/posts.parquet")
    unprocessed_df = monitor.filter_unprocessed_posts(
        posts_df,
        create_df(spark, watermarks.items(), "language STRING, start_ms BIGINT"),
        2 * START_MS,
    )
    with settings(spark, {"spark.sql.maxMetadataStringLength": 2000}):
        plan = get_physical_plan(unprocessed_df)
    assert (
        f"And(EqualTo(language,es),GreaterThanOrEqual(post_timestamp,{watermarks['es']}))"
        in plan
    )
    assert (
        f"GreaterThanOrEqual(post_timestamp,{watermarks['en']})" in plan
        and str(START_MS) not in plan
    )
    assert unprocessed_df.count() == sum(
        eligible(posts_df, Scope(*watermark, 2 * START_MS)).count()
        for watermark in watermarks.items()
    )
