"""Tests for the table state produced by the ingest, merge and repair jobs."""

import json

import pytest
from pyspark.sql import functions as F

from moodtide.jobs import store
from moodtide.jobs.expiry import RetentionManager
from moodtide.jobs.window_counts import WindowCounts
from moodtide.operators.archive import validate_reports
from moodtide.operators.posts import eligible
from moodtide.operators.report import window_counts
from moodtide.operators.watchlist import Watchlist
from moodtide.options import DAY_MS, DEFAULT_SCOPE, DEFAULT_WINDOW_MS
from moodtide.plans import reports, searches
from moodtide.plans import store as plans
from moodtide.plans.inputs import Inputs, Sources
from moodtide.sources.readers import read_lines
from moodtide.sources.session import settings
from moodtide.sources.time_layout import DAY_PARTITION_COLUMN, PendingRewrites
from tests import awkward_tables
from tests.support import (
    START_MS,
    assert_rows_equal,
    connect_duckdb,
    make_post,
    collect_rows,
    table,
    terms,
    measure_row_counts,
)


@pytest.fixture
def inputs(spark, awkward):
    return Inputs(spark, awkward)


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request):
    if request.param == "shuffled":
        request.getfixturevalue("nothing_fits")


@pytest.fixture
def no_automatic_broadcast(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        yield


def day_offset_ms(days):
    return START_MS + days * DAY_MS


def make_cell(post_id, qualifier, value):
    encoded = value.to_bytes(8, "big") if isinstance(value, int) else value
    return post_id, "primary", qualifier, 1, encoded


def seed_post_table(spark, work_dir, seed_rows):
    return store.post_table(spark, work_dir).start_from(
        table(spark, "posts", seed_rows)
    )


def test_each_line_is_loaded_or_quarantined_exactly_once(
    spark, awkward, inputs, work_dir
):
    for _ in range(2):
        plans.ingest_post_lines(spark, awkward, work_dir=work_dir, run_id="monday")
    loaded = store.LoadedPosts(spark, work_dir)
    lines = inputs.table("post_lines")
    valid_ids = collect_rows(loaded.posts(), "line_id")
    quarantined_ids = collect_rows(loaded.quarantine(), "line_id")
    assert valid_ids and sorted(valid_ids + quarantined_ids) == collect_rows(
        lines, "line_id"
    )
    assert set(collect_rows(loaded.quarantine(), "line_id", "raw_line")) <= set(
        collect_rows(lines)
    )
    assert set(collect_rows(loaded.quarantine(), "status")) == {
        ("malformed",),
        ("bad_type",),
        ("no_id",),
    }


def test_loads_lines_from_text_files(spark, tmp_path, work_dir):
    # Synthetic data; the second line is deliberately truncated.
    (tmp_path / "posts.jsonl").write_text(
        '{"post_id": 1, "content": "día"}\n{"post_id": 2, "con\n', encoding="utf-8"
    )
    loaded = store.LoadedPosts(spark, work_dir)
    loaded.load(read_lines(spark, str(tmp_path / "posts.jsonl")))
    assert collect_rows(loaded.posts(), "post_id", "content") == [(1, "día")]
    assert collect_rows(loaded.quarantine(), "raw_line", "status") == [
        ('{"post_id": 2, "con', "malformed")
    ]


def test_repair_archives_valid_json_and_quarantines_original_text(
    spark, awkward, inputs, work_dir
):
    findings = searches.repair_stored_reports(spark, awkward, work_dir=work_dir)
    archive = store.ValidatedArchive(spark, work_dir)
    original_df = inputs.table("reports")
    assert all(
        set(json.loads(result)) == {"global", "windows"}
        for (result,) in collect_rows(archive.reports(), "result")
    )
    assert set(collect_rows(validate_reports(archive.reports()), "status")) == {("ok",)}
    assert set(collect_rows(archive.quarantine(), "status")) == {
        ("unreadable",),
        ("inconsistent",),
    }

    stored_df = archive.reports().unionByName(archive.quarantine().drop("status"))
    assert stored_df.count() == original_df.count()
    assert (
        stored_df.exceptAll(original_df).count()
        == findings.filter("status = 'repaired'").count()
        > 0
    )


@pytest.mark.parametrize("plan", [plans.merge_post_cells, plans.merge_score_updates])
def test_merge_is_atomic_and_idempotent(
    spark, awkward, inputs, work_dir, stopped, plan
):
    posts = store.post_table(spark, work_dir).start_from(inputs.table("posts"))
    with stopped("posts"):
        plan(spark, awkward, work_dir=work_dir)
    assert_rows_equal(posts.read().drop(DAY_PARTITION_COLUMN), inputs.table("posts"))

    assert_rows_equal(plan(spark, awkward, work_dir=work_dir), plan(spark, awkward))
    merged = collect_rows(posts.read())
    plan(spark, awkward, work_dir=work_dir)
    assert collect_rows(posts.read()) == merged


def test_score_merge_preserves_other_columns_and_records_unmatched_updates_once(
    spark, awkward, inputs, work_dir
):
    plans.merge_score_updates(spark, awkward, work_dir=work_dir)
    assert set(
        collect_rows(
            plans.merge_score_updates(spark, awkward, work_dir=work_dir), "outcome"
        )
    ) == {("unchanged",)}
    stored_df = store.post_table(spark, work_dir).read()
    assert_rows_equal(
        stored_df.drop("sentiment", DAY_PARTITION_COLUMN),
        inputs.table("posts").drop("sentiment"),
    )
    assert collect_rows(store.unmatched_update_table(spark, work_dir).read()) == [
        (-99, 1, START_MS),
        (-98, None, START_MS),
    ]


def test_incremental_window_counts_match_full_recompute(
    spark, inputs, work_dir, stopped
):
    updates = inputs.table("score_updates")
    negated_updates = updates.withColumn(
        "sentiment", F.nullif(-F.col("sentiment"), F.lit(0))
    )
    counts = WindowCounts(
        spark,
        work_dir,
        inputs.table("posts"),
        inputs.watchlist,
        DEFAULT_SCOPE,
        DEFAULT_WINDOW_MS,
    )
    merged = store.post_table(spark, work_dir).start_from(inputs.table("posts"))

    def assert_matches_recompute(applied_updates):
        store.merge_scores(
            merged, applied_updates, store.unmatched_update_table(spark, work_dir)
        )
        recomputed_df = window_counts(
            inputs.watchlist.tag(eligible(merged.read())),
            START_MS,
            DEFAULT_WINDOW_MS,
            by=["term"],
        )
        assert_rows_equal(counts.read(), recomputed_df.select(counts.read().columns))

    assert counts.refresh(updates).filter("matches = 0").count() > 0
    assert counts.refresh(updates).count() == 0
    assert_matches_recompute(updates)

    with stopped("window_counts"):
        counts.refresh(negated_updates)
    counts.refresh(negated_updates)
    assert_matches_recompute(negated_updates)


def test_merges_do_not_rewrite_unchanged_partitions(spark, work_dir):
    seed_rows = [make_post(day, "hi", START_MS + day * DAY_MS) for day in range(5)]
    posts = store.post_table(spark, work_dir).start_from(
        table(spark, "posts", seed_rows)
    )

    def get_post_files():
        return set(collect_rows(posts.read().select("post_id", F.input_file_name())))

    files_before = get_post_files()
    next_day = (START_MS + 3 * DAY_MS).to_bytes(8, "big")
    cells = [
        (1, "primary", "content", 1, b"hi"),
        (2, "primary", "post_timestamp", 1, next_day),
    ]
    store.merge_cells(posts, table(spark, "post_cells", cells))
    updates = table(spark, "score_updates", [(1, 1, START_MS), (4, -1, START_MS)])
    store.merge_scores(posts, updates, store.unmatched_update_table(spark, work_dir))
    assert sorted(post_id for post_id, _ in files_before & get_post_files()) == [
        0,
        1,
        3,
    ]
    actual = collect_rows(
        posts.read().select(
            "post_id", F.col(DAY_PARTITION_COLUMN) - START_MS // DAY_MS, "sentiment"
        )
    )
    assert actual == [(0, 0, 1), (1, 1, 1), (2, 3, 1), (3, 3, 1), (4, 4, -1)]


def test_cell_merge_scans_affected_partitions_at_most_twice(spark, work_dir):
    posts = seed_post_table(
        spark, work_dir, [make_post(n, "hi", day_offset_ms(n % 2)) for n in range(2000)]
    )
    cells = [make_cell(n, "content", b"ho") for n in (0, 1)] + [
        make_cell(-1 - n, "post_timestamp", day_offset_ms(n)) for n in (0, 1)
    ]
    row_counts = measure_row_counts(
        spark, lambda: store.merge_cells(posts, table(spark, "post_cells", cells))
    )
    assert 2000 <= row_counts["read"] < 2.1 * 2000
    assert collect_rows(posts.read().filter("content = 'ho'"), "post_id") == [
        (0,),
        (1,),
    ]


def test_cell_merge_detects_changes_without_extra_shuffle(
    spark, work_dir, no_automatic_broadcast
):
    posts = seed_post_table(spark, work_dir, [make_post(n, "hi") for n in range(1000)])
    cells = table(
        spark, "post_cells", [make_cell(n, "content", b"ho") for n in range(1000)]
    )
    # Expected shuffles: group cells by post, join edits to posts (both sides), and repartition changed posts by day.
    assert (
        1000
        <= measure_row_counts(spark, lambda: store.merge_cells(posts, cells))[
            "shuffled"
        ]
        < 4.1 * 1000
    )
    assert collect_rows(posts.read().drop(DAY_PARTITION_COLUMN)) == [
        make_post(n, "ho") for n in range(1000)
    ]


def test_cell_merge_handles_nulls_duplicate_ids_and_empty_input(
    spark, work_dir, either_join
):
    unchanged = [
        make_post(None, "hi"),
        *[make_post(1, "hi")] * 2,
        *[make_post(2, "ho")] * 2,
        make_post(3, "hi"),
        make_post(3, "ho"),
    ]
    edited = [
        *[make_post(4, "hi")] * 2,
        make_post(5, "hi", day_offset_ms(1)),
        make_post(5, "ho", day_offset_ms(2)),
        make_post(6, None, None),
    ]
    posts = seed_post_table(
        spark,
        work_dir,
        [
            *unchanged,
            *edited,
            (7, "ho", *[None] * 5),
            make_post(8, "", day_offset_ms(3)),
        ],
    )
    cells = [
        make_cell(post_id, "content", b"ho") for post_id in (None, 2, 3, 4, 4, 5, 6, 7)
    ]
    cells += [make_cell(8, "post_timestamp", None), make_cell(9, "nick", None)]
    expected = [
        *unchanged,
        (None, "ho", None, None, None, None, 1),
        make_post(4, "ho"),
        make_post(5, "ho", day_offset_ms(1)),
        make_post(6, "ho", None),
        (7, "ho", None, None, None, None, 1),
        make_post(8, "", None, stored_ms=day_offset_ms(3)),
        (9, None, None, None, None, None, 1),
    ]
    for batch in (cells, []):
        store.merge_cells(posts, table(spark, "post_cells", batch))
        assert_rows_equal(posts.read().drop(DAY_PARTITION_COLUMN), expected)


def test_score_merge_shuffles_updates_once_and_only_matching_posts(
    spark, work_dir, no_automatic_broadcast
):
    posts = seed_post_table(spark, work_dir, [make_post(n, "hi") for n in range(5000)])
    updates = table(spark, "score_updates", [(n, -1, START_MS) for n in range(500)])
    unmatched = store.unmatched_update_table(spark, work_dir)
    # Expected shuffles: the updates, their IDs (to build the filter), and the posts that pass the filter.
    assert (
        500
        <= measure_row_counts(
            spark, lambda: store.merge_scores(posts, updates, unmatched)
        )["shuffled"]
        < 3.2 * 500
    )
    assert posts.read().filter("sentiment = -1").count() == 500


def test_score_merge_handles_nulls_duplicate_ids_and_empty_input(spark, work_dir):
    posts = seed_post_table(
        spark,
        work_dir,
        [
            make_post(None, "hi"),
            (1, *[None] * 6),
            make_post(2, "hi"),
            make_post(2, "ho", None, -1),
        ],
    )
    updates = [
        (None, -1, START_MS),
        (1, None, START_MS),
        (2, -1, START_MS),
        *[(3, None, START_MS)] * 2,
        (3, 1, START_MS - 1),
    ]
    unmatched = store.unmatched_update_table(spark, work_dir)
    for batch, expected_outcomes in ((updates, [(2, "rescored")]), ([], [])):
        assert (
            collect_rows(
                store.merge_scores(
                    posts, table(spark, "score_updates", batch), unmatched
                )
            )
            == expected_outcomes
        )
        assert collect_rows(posts.read(), "post_id", "sentiment") == [
            (1, None),
            (2, -1),
            (2, -1),
            (None, 1),
        ]
        assert collect_rows(unmatched.read()) == [
            (3, 1, START_MS - 1),
            (3, None, START_MS),
        ]


def test_ingest_shuffles_once_by_id_and_once_by_day(
    spark, work_dir, no_automatic_broadcast
):
    posts = seed_post_table(spark, work_dir, [make_post(0, "hi")])
    quarantine = store.bad_line_table(spark, work_dir)
    # Synthetic data; one ID already exists, one is duplicated, and the last two lines are deliberately invalid.
    raw_lines = [
        *(json.dumps({"post_id": n % 1000, "content": str(n)}) for n in range(1, 1002)),
        "{}",
        None,
    ]
    lines = table(spark, "post_lines", enumerate(raw_lines))
    assert (
        1000
        <= measure_row_counts(
            spark, lambda: store.ingest_json_lines(posts, lines, quarantine, START_MS)
        )["shuffled"]
        < 2.1 * 1000
    )
    assert collect_rows(posts.read(), "post_id", "content") == [
        (0, "hi"),
        *((n, str(n)) for n in range(1, 1000)),
    ]
    assert collect_rows(quarantine.read(), "status") == [("malformed",), ("no_id",)]


def test_partition_with_cell_and_score_changes_is_written_once(
    spark, tmp_path, work_dir
):
    posts = seed_post_table(spark, work_dir, [make_post(n, "hi") for n in range(2000)])
    change_feeds = {
        "post_cells": [make_cell(0, "content", b"ho")],
        "score_updates": [(0, -1, START_MS), (1, -1, START_MS)],
    }
    sources = Sources(
        awkward_tables.write(tmp_path, {**change_feeds, "terms": [("hi",)]}),
        {"posts": posts},
    )
    row_counts = measure_row_counts(
        spark, lambda: plans.jobs_on_updated_store(spark, sources, work_dir=work_dir)
    )
    assert 2000 <= row_counts["written"] < 1.1 * 2000
    assert collect_rows(
        posts.read().filter("sentiment = -1"), "post_id", "content"
    ) == [(0, "ho"), (1, "hi")]


def test_staged_merges_match_sequential_merges(spark, work_dir, stopped, either_join):
    seed_rows = [make_post(n, "hi", day_offset_ms(n // 2)) for n in range(8)] + [
        make_post(None, None),
        make_post(8, "hi", None, None),
    ]
    seed_rows += [
        make_post(9, "hi"),
        make_post(9, "hi"),
        make_post(9, "hi", day_offset_ms(1), sentiment=-1),
    ]
    cells = [make_cell(post_id, "content", b"ho") for post_id in (None, 0, 2, 20)]
    cells += [
        make_cell(1, "post_timestamp", day_offset_ms(5)),
        make_cell(21, "post_timestamp", day_offset_ms(3)),
    ]
    updates = [(post_id, -1, START_MS) for post_id in (None, 0, 0, 1, 8, 9, 20, 99)] + [
        (4, None, START_MS)
    ]

    def run_merges(target, directory):
        unmatched = store.unmatched_update_table(spark, directory)
        store.merge_cells(target, table(spark, "post_cells", cells))
        outcomes = store.merge_scores(
            target, table(spark, "score_updates", updates), unmatched
        )
        return collect_rows(outcomes), collect_rows(unmatched.read())

    def get_unchanged_partition_files():
        return collect_rows(
            staged_table.read().filter("post_id IN (6, 7)").select(F.input_file_name())
        )

    sequential_table, staged_table = (
        seed_post_table(spark, f"{work_dir}/{name}", seed_rows)
        for name in ("in_turn", "at_once")
    )
    pending = PendingRewrites(staged_table)
    files_before = get_unchanged_partition_files()
    assert run_merges(pending, f"{work_dir}/at_once") == run_merges(
        sequential_table, f"{work_dir}/in_turn"
    )
    with stopped("posts"):
        pending.publish()
    assert_rows_equal(staged_table.read().drop(DAY_PARTITION_COLUMN), seed_rows)
    pending.publish()
    assert_rows_equal(staged_table.read(), sequential_table.read())
    assert get_unchanged_partition_files() == files_before


def test_expiry_counts_each_post_exactly_once_across_failures(spark, work_dir, stopped):
    seed_rows = [
        make_post(n, "so new", START_MS + n // 3 * DAY_MS, stored_ms=n + 1)
        for n in range(6)
    ]
    posts = store.post_table(spark, work_dir).start_from(
        table(spark, "posts", [*seed_rows, make_post(9, None, stored_ms=1)])
    )
    retention = RetentionManager(spark, posts, Watchlist.load(terms(spark, "new")))

    def get_totals():
        return [
            row[1:]
            for row in collect_rows(
                retention.daily_totals(), "post_day", "expired_posts", "kept_posts"
            )
        ]

    with stopped("posts"):
        retention.expire(6)
    assert get_totals() == [(0, 3), (0, 3)]
    with stopped("posts", after_publishing=True):
        retention.expire(3)
    assert get_totals() == [(2, 1), (0, 3)]
    for _ in range(2):
        retention.expire(5)
    assert get_totals() == [(3, 0), (1, 2)]
    assert collect_rows(posts.read().drop(DAY_PARTITION_COLUMN)) == seed_rows[4:]
    assert posts.unused_folders() == []
