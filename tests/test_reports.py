"""Test on-demand reports, from query matching to the stored JSON document."""

import json
import re

import pytest

from moodtide.functions.metrics import METRIC_TYPES
from moodtide.jobs.report import (
    QueryFrequency,
    rejected_table,
    report_table,
    run_report,
    run_report_queue,
)
from moodtide.operators import report, search
from moodtide.operators.posts import eligible, with_normalized_content
from moodtide.operators.search import Search, match_query
from moodtide.options import InvalidOption, ReportRequest, Scope
from moodtide.plans import reports as plans
from moodtide.plans import saved
from moodtide.plans.inputs import Inputs
from moodtide.sources.tables import KeyedTable
from tests.examples import POSTS, SCOPE
from tests.support import (
    assert_rows_equal,
    from_epoch_ms,
    get_physical_plan,
    make_post,
    collect_rows,
    table,
)

SPARK_SECTIONS = [
    ("2000", 1.0, 2, 2, 0, 2, 1.0, 0, 0.0),
    ("3000", 0.25, 2, 1, 1, 0, 0.0, 1, 1.0),
    ("4000", 0.5, 1, 0, 1, 0, 0.0, 0, 0.0),
    ("global", 0.6, 5, 3, 2, 2, 2 / 3, 1, 1 / 3),
]


@pytest.fixture
def posts(spark):
    return table(spark, "posts", POSTS)


@pytest.fixture
def archive(spark, work_dir):
    return report_table(spark, work_dir)


@pytest.fixture
def frequency(spark, work_dir):
    return QueryFrequency(spark, work_dir).start_from(
        table(spark, "query_frequency", [("spark", 3), ("phone", None)])
    )


@pytest.mark.parametrize(
    ("query", "post_ids"),
    [
        ("#Spark", [1, 2, 3, 4, 5]),
        ("+spark", [1, 2, 3, 4, 5]),
        (".", [1, 2, 3, 4, 5, 13, 14]),
        ("spark|phone", [1, 2, 3, 4, 5, 14]),
        (r"\bspark\b", [1, 2, 4, 5]),
        ("^new", [13]),
        ("New  York", [13]),
        ("@spark", []),
    ],
)
def test_queries_match_as_unanchored_regexes(posts, query, post_ids):
    assert collect_rows(match_query(eligible(posts, SCOPE), query), "post_id") == [
        (post_id,) for post_id in post_ids
    ]


@pytest.mark.parametrize(
    "query",
    ["ZUNQÓR plus", "+ new", "24 7", "it s", "uber", "elvin", "example", "@ann", "r_f"],
)
def test_raw_text_prefilter_has_no_false_negatives(spark, awkward, query):
    posts_df = Inputs(spark, awkward).table("posts")
    assert_rows_equal(
        match_query(posts_df, query),
        with_normalized_content(posts_df)
        .filter(Search.parse(spark, query).found())
        .drop("norm"),
    )


def test_run_stores_report_and_increments_query_frequency(posts, archive, frequency):
    stored_df = run_report(
        posts,
        ReportRequest("#Spark", SCOPE, 1000, "nightly", "brand"),
        archive,
        frequency,
    )
    assert_rows_equal(
        report.explode_documents(stored_df.select("result")), SPARK_SECTIONS
    )
    assert collect_rows(archive.read().drop("result")) == [
        ("nightly", "spark", from_epoch_ms(1000), from_epoch_ms(3500), "brand")
    ]
    assert collect_rows(frequency.read()) == [("phone", 0), ("spark", 4)]


@pytest.mark.parametrize(
    "asked",
    [ReportRequest("absent", SCOPE), ReportRequest("absent|", Scope("en", 3500, 1000))],
)
def test_report_without_matches_is_valid_json(posts, archive, frequency, asked):
    (stored_row,) = run_report(posts, asked, archive, frequency).collect()
    assert json.loads(stored_row.result) == {
        "global": dict.fromkeys(METRIC_TYPES, 0),
        "windows": {},
    }
    assert (asked.query, 1) in collect_rows(frequency.read())


def test_invalid_options_are_rejected_before_any_write(posts, archive, frequency):
    with pytest.raises(InvalidOption, match="window size"):
        ReportRequest(window_ms=0)
    with pytest.raises(InvalidOption, match="invalid regular expression"):
        run_report(posts, ReportRequest("[spark"), archive, frequency)
    assert archive.is_new()
    assert collect_rows(frequency.read()) == [("phone", 0), ("spark", 3)]


def test_retry_idempotently_completes_run_interrupted_between_writes(
    posts, archive, frequency, stopped
):
    with stopped("query_frequency"):
        run_report(posts, ReportRequest("spark", SCOPE), archive, frequency, "monday")
    assert ("spark", 3) in collect_rows(frequency.read())
    for _ in range(2):
        run_report(posts, ReportRequest("spark", SCOPE), archive, frequency, "monday")
    assert archive.read().count() == 1
    assert ("spark", 4) in collect_rows(frequency.read())


def test_queue_runs_valid_requests_and_quarantines_invalid_ones(
    spark, posts, archive, frequency, work_dir
):
    def make_request(request_id, query, window=1000, mode=None, start=1000, stop=3500):
        return request_id, None, query, None, start, stop, window, None, mode

    queue = [
        make_request(1, "#Spark"),
        make_request(2, "spark!"),
        make_request(3, "[a"),
        make_request(4, "a", 0),
        make_request(5, "[", 0, 1),
    ]
    queue += [
        make_request(6, "new", 2**63 - 1),
        make_request(7, "love", start=2000, stop=2000),
    ]
    rejected = rejected_table(spark, work_dir)
    reports_df = run_report_queue(
        posts, table(spark, "report_requests", queue), archive, frequency, rejected
    )

    sections_df = report.explode_documents(reports_df)
    assert_rows_equal(
        sections_df.filter("request_id <= 2"),
        [(n, *section) for n in (1, 2) for section in SPARK_SECTIONS],
    )
    assert collect_rows(
        sections_df.filter("request_id > 2"), "request_id", "section", "matches"
    ) == [
        (6, str(2**63 - 1), 2),
        (6, "global", 2),
        (7, "3000", 1),
        (7, "global", 1),
    ]
    assert collect_rows(rejected.read(), "request_id", "status") == [
        (3, "bad_pattern"),
        (4, "bad_window"),
    ]
    assert collect_rows(archive.read(), "result") == collect_rows(reports_df, "result")
    assert collect_rows(frequency.read()) == [
        ("love", 1),
        ("new", 1),
        ("phone", 0),
        ("spark", 5),
    ]


def make_runnable_requests(spark, queries):
    queue = [
        (n, None, query, None, SCOPE.start_ms, SCOPE.stop_ms, None, None, None)
        for n, query in enumerate(queries)
    ]
    return search.filter_runnable_reports(
        search.resolve_requests(table(spark, "report_requests", queue))
    )


@pytest.mark.parametrize("per_pass", [200, 2])
def test_batch_matching_equals_individual_queries_and_uses_literal_patterns(
    spark, posts, monkeypatch, per_pass
):
    monkeypatch.setattr(search, "SEARCHES_PER_PASS", per_pass)
    queries = [
        "spark",
        "#Spark",
        "+ york",
        ".",
        "@spark",
        "spark|phone",
        r"\bspark\b",
        "^new",
        "e$",
        '"é"|k',
    ]
    matched_df = search.match_requests(posts, make_runnable_requests(spark, queries))
    rows_per_query = [
        collect_rows(match_query(eligible(posts, SCOPE), query), "post_id")
        for query in queries
    ]
    assert collect_rows(matched_df, "request_id", "post_id") == [
        (n, *row) for n, rows in enumerate(rows_per_query) for row in rows
    ]
    assert not re.search(r"RLIKE\([^)]*pattern#", get_physical_plan(matched_df))


def test_unmatched_requests_add_no_rows_to_interval_join_input(
    spark, posts, monkeypatch
):
    monkeypatch.setattr(search, "interval_join", lambda matches_df, *_: matches_df)
    queries = [
        "spark",
        *(f"absent{n}" for n in range(1900)),
        *(f"^absent{n}" for n in range(100)),
    ]
    assert (
        search.match_requests(
            eligible(posts, SCOPE), make_runnable_requests(spark, queries)
        ).count()
        == 5
    )


def test_scheduled_report_is_not_written_to_search_archive(
    spark, awkward, work_dir, archive
):
    plans.write_report(spark, awkward, work_dir=work_dir)
    assert archive.is_new()


def test_query_frequency_count_scans_search_log_once(
    spark, awkward, frequency, monkeypatch
):
    upserted_dfs = []
    monkeypatch.setattr(
        KeyedTable, "upsert", lambda _, changes, token: upserted_dfs.append(changes)
    )
    frequency.count(
        Inputs(spark, awkward).table("search_log").selectExpr("search_query AS term")
    )
    assert (
        get_physical_plan(*upserted_dfs).count("ReadSchema: struct<search_query") == 1
    )


@pytest.mark.parametrize(("start", "size"), [(7, 5), (-13, 4), (3, 1)])
def test_assigns_first_window_ending_at_or_after_timestamp(spark, start, size):
    timestamps = range(start, start + 30)
    windowed_df = report.assign_window(
        table(spark, "posts", [make_post(ms, "", ms) for ms in timestamps]), start, size
    )
    window_ends = range(start + size, start + 40, size)
    assert collect_rows(windowed_df, "post_id", "window_end") == [
        (ms, min(end for end in window_ends if end >= ms)) for ms in timestamps
    ]


def test_windows_are_rendered_in_numeric_order(spark):
    posts_df = table(spark, "posts", [make_post(ms, "", ms) for ms in (100, 9, -5, 20)])
    (rendered_row,) = report.render_documents(
        report.window_counts(posts_df, -10, 1)
    ).collect()
    assert list(json.loads(rendered_row.result)["windows"]) == ["-5", "9", "20", "100"]


def test_json_documents_match_metric_tables(spark, awkward):
    unmatched_row, matched_row = sorted(saved.report_json(spark, awkward).collect())
    assert (
        unmatched_row.search_query,
        unmatched_row.window_count,
        unmatched_row.matches,
    ) == ("@nobody", 0, 0)
    assert json.loads(unmatched_row.result) == {
        "global": dict.fromkeys(METRIC_TYPES, 0),
        "windows": {},
    }

    document = json.loads(matched_row.result)
    assert list(document["global"]) == list(METRIC_TYPES)
    assert isinstance(document["global"]["matches"], int)
    assert (matched_row.window_count, matched_row.matches) == (
        len(document["windows"]),
        document["global"]["matches"],
    )
    assert_rows_equal(
        saved.sentiment_metrics(spark, awkward), [tuple(document["global"].values())]
    )
    windows = [
        (int(end), *metrics.values()) for end, metrics in document["windows"].items()
    ]
    assert_rows_equal(
        plans.window_metrics(spark, awkward, query="zunqor").drop("window_rank"),
        windows,
    )


def test_stored_scheduled_report_matches_daily_report(spark, awkward):
    stored_df = report.explode_documents(
        plans.write_report(spark, awkward).select("result")
    ).filter("section <> 'global'")
    daily_rows = collect_rows(
        saved.daily_report(spark, awkward, query=".").drop("window_rank")
    )
    assert_rows_equal(stored_df, [(str(end), *metrics) for end, *metrics in daily_rows])


def test_daily_report_is_sorted_by_window_rank(spark, awkward):
    ranks = [row.window_rank for row in saved.daily_report(spark, awkward).collect()]
    assert ranks == list(range(1, len(ranks) + 1))


@pytest.mark.parametrize("plan", [plans.window_metrics, saved.report_dense_series])
def test_series_is_unchanged_when_sorted_in_multiple_blocks(
    spark, awkward, monkeypatch, plan
):
    single_block_rows = collect_rows(plan(spark, awkward))
    monkeypatch.setattr(report, "WINDOWS_PER_BLOCK", 7)
    assert_rows_equal(plan(spark, awkward), single_block_rows)
