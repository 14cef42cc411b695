"""Tests that streaming results are independent of micro-batch boundaries and restarts."""

import os
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from moodtide import schemas
from moodtide.jobs.store import LoadedPosts
from moodtide.options import DAY_MS, DEFAULT_SCOPE, HOUR_MS, MINUTE_MS, ReportRequest
from moodtide.plans import monitoring, streams
from moodtide.plans.definitions import load_reference_sql
from moodtide.plans.inputs import BATCH_BYTES_SETTING, Inputs
from moodtide.sources.session import settings
from moodtide.sources.time_layout import DAY_PARTITION_COLUMN, day_partition
from moodtide.streaming.monitor import BatchHistory
from moodtide.streaming.reports import LiveReport
from moodtide.streaming.store import LineIngest
from moodtide.streaming.timely import SlidingTermWindows
from tests.support import (
    START_MS,
    make_arrow_table,
    assert_rows_equal,
    connect_duckdb,
    list_data_files,
    make_post,
    collect_rows,
    unreadable,
)


class StreamInputFolder:
    """An input directory whose streaming tables start empty and receive files incrementally."""

    def __init__(self, input_dir: Path, source: str, streamed_tables: list[str]):
        self.path, self._source = str(input_dir), source
        for name in schemas.SCHEMA_BY_TABLE:
            if name in streamed_tables:
                (input_dir / f"{name}.parquet").mkdir()
            else:
                shutil.copyfile(
                    f"{source}/{name}.parquet", input_dir / f"{name}.parquet"
                )

    def deliver(self, name: str, *rows: tuple) -> None:
        self._add(name, make_arrow_table(rows, schemas.SCHEMA_BY_TABLE[name]))

    def deliver_third(self, name: str, chunk_index: int) -> None:
        source_table = pq.read_table(f"{self._source}/{name}.parquet")
        chunk_size = len(source_table) // 3 + 1
        self._add(name, source_table.slice(chunk_index * chunk_size, chunk_size))

    def _add(self, name: str, arrow_table) -> None:
        table_dir = Path(self.path) / f"{name}.parquet"
        file_number = 1 + len(list(table_dir.iterdir()))
        pq.write_table(arrow_table, table_dir / f"{file_number}.parquet")
        os.utime(table_dir / f"{file_number}.parquet", (file_number, file_number))


@pytest.mark.parametrize(
    ("plan", "streamed"),
    [
        (streams.stream_ingest_posts, "post_lines"),
        (streams.stream_term_sliding, "posts"),
        (streams.stream_negative_alerts, "posts"),
    ],
)
def test_out_of_order_files_in_bounded_batches_match_reference_sql(
    spark, awkward, tmp_path, work_dir, plan, streamed
):
    feed = StreamInputFolder(tmp_path, awkward, [streamed])
    for chunk_index in (2, 0, 1):
        feed.deliver_third(streamed, chunk_index)
    with settings(spark, {BATCH_BYTES_SETTING: 1}):
        result = plan(spark, feed.path, work_dir=work_dir)
    assert_rows_equal(
        result, connect_duckdb(awkward).sql(load_reference_sql(plan)).fetchall()
    )
    assert len(list(Path(work_dir).glob("checkpoints/*/commits/[0-9]"))) == 3


def test_batch_history_aggregates_to_overall_term_scores(
    spark, awkward, tmp_path, work_dir, stopped
):
    feed = StreamInputFolder(tmp_path, awkward, ["posts"])
    for chunk_index in range(3):
        feed.deliver_third("posts", chunk_index)
    with settings(spark, {BATCH_BYTES_SETTING: 1}):
        with stopped("batch_results", after_publishing=True):
            streams.stream_monitor_history(spark, feed.path, work_dir=work_dir)
        history = streams.stream_monitor_history(spark, feed.path, work_dir=work_dir)
    assert set(collect_rows(history, "batch_id")) == {(0,), (1,), (2,)}
    total_weight = F.sum("total_relevance")
    weighted_mean = F.sum(F.col("result") * F.col("total_relevance")) / total_weight
    totals = history.groupBy("term").agg(
        F.sum("processed_posts"), total_weight, weighted_mean
    )
    assert_rows_equal(totals, monitoring.term_scores(spark, awkward))


def test_batch_history_picks_up_watchlist_changes(spark, empty, tmp_path, work_dir):
    feed = StreamInputFolder(tmp_path, empty, ["posts", "terms"])
    inputs = Inputs(spark, feed.path)
    job = BatchHistory(spark, work_dir, lambda: inputs.table("terms"))
    for batch_id, term in enumerate(["old", "New"]):
        feed.deliver("terms", (term,))
        feed.deliver("posts", make_post(batch_id, "old and new"))
        job.catch_up(inputs.stream("posts"))
    assert collect_rows(job.read(), "batch_id", "term") == [
        (0, "old"),
        (1, "new"),
        (1, "old"),
    ]


def test_late_post_merges_two_episodes(spark, awkward, tmp_path, work_dir):
    feed = StreamInputFolder(tmp_path, awkward, ["posts"])

    def get_episodes_after(*minutes):
        feed.deliver(
            "posts",
            *(
                make_post(minute, "so new", START_MS + minute * MINUTE_MS)
                for minute in minutes
            ),
        )
        episodes_df = streams.stream_term_episodes(spark, feed.path, work_dir=work_dir)
        rows = collect_rows(episodes_df, "first_ms", "last_ms", "matches")
        return [
            ((first - START_MS) // MINUTE_MS, (last - START_MS) // MINUTE_MS, count)
            for first, last, count in rows
        ]

    assert get_episodes_after(10, 40, 70) == [(10, 10, 1), (40, 40, 1), (70, 70, 1)]
    assert get_episodes_after(5, 25) == [(5, 40, 4), (70, 70, 1)]


def test_older_cell_does_not_override_tombstone(spark, empty, tmp_path, work_dir):
    feed = StreamInputFolder(tmp_path, empty, ["post_cells"])

    def get_posts_after(written_ms, **cells):
        feed.deliver(
            "post_cells",
            *((1, "primary", name, written_ms, value) for name, value in cells.items()),
        )
        return collect_rows(
            streams.stream_assemble_posts(spark, feed.path, work_dir=work_dir)
        )

    initial_cells = {
        "content": b"hi",
        "language": b"en",
        "sentiment": b"\xff" * 4,
        "post_timestamp": bytes(8),
    }
    assert get_posts_after(1, **initial_cells) == [(1, "hi", 0, -1, "en", 1)]
    assert get_posts_after(3, content=None) == []
    assert get_posts_after(2, content=b"older") == []


def test_posts_at_both_lag_boundaries_are_counted(spark, awkward, tmp_path, work_dir):
    feed = StreamInputFolder(tmp_path, awkward, ["posts"])
    stored_ms = START_MS + 5 * HOUR_MS
    for ids, lag in [((1, 2, 3), -HOUR_MS), ((4, 5, 6), HOUR_MS)]:
        feed.deliver(
            "posts",
            *(
                make_post(n, "so new", stored_ms - lag, -1, stored_ms=stored_ms)
                for n in ids
            ),
        )
        windows = streams.stream_term_sliding(spark, feed.path, work_dir=work_dir)
        streams.stream_negative_alerts(spark, feed.path, work_dir=work_dir)
    assert collect_rows(windows, "matches") == [(3,)] * 8
    alerts = streams.stream_negative_alerts(spark, feed.path, work_dir=work_dir)
    assert collect_rows(alerts) == [("new", stored_ms - HOUR_MS, "raised", 3, 3)]


def test_late_posts_update_and_retract_alerts(spark, awkward, tmp_path, work_dir):
    feed = StreamInputFolder(tmp_path, awkward, ["posts"])

    def get_alerts_after(hour, sentiment):
        feed.deliver(
            "posts",
            *(
                make_post(n, "so new", START_MS + hour * HOUR_MS, sentiment)
                for n in range(3)
            ),
        )
        alerts_df = streams.stream_negative_alerts(spark, feed.path, work_dir=work_dir)
        return [
            ((end - START_MS) // HOUR_MS, alert)
            for end, alert in collect_rows(alerts_df, "window_end", "alert")
        ]

    assert get_alerts_after(90, -1) == [(90, "raised")]
    assert get_alerts_after(2, -1) == [(2, "raised")]
    assert get_alerts_after(90, 1) == [(2, "raised"), (90, "cleared")]


def _make_post_on_day(day):
    return make_post(day, "so new", START_MS + day * DAY_MS)


@pytest.mark.parametrize(
    ("plan", "streamed", "stored", "row_at"),
    [
        (streams.stream_term_episodes, "posts", "episodes", _make_post_on_day),
        (streams.stream_term_sliding, "posts", "sliding_windows", _make_post_on_day),
        (
            streams.stream_score_join,
            "posts",
            "arrivals",
            lambda day: make_post(day, "", START_MS + day * DAY_MS, None),
        ),
        (
            streams.stream_query_frequency,
            "search_log",
            "counted_searches",
            lambda n: (n << 22, None, f"q{n}", None),
        ),
        (
            streams.stream_ingest_posts,
            "post_lines",
            "ingested_posts",
            lambda n: (n, f'{{"post_id": {n << 22}}}'),
        ),
    ],
)
def test_late_row_does_not_trigger_history_scan(
    spark, awkward, tmp_path, plan, streamed, stored, row_at
):
    feed = StreamInputFolder(tmp_path, awkward, [streamed, "score_updates"])
    work_dir = str(tmp_path / "work")
    feed.deliver(streamed, row_at(10), row_at(20))
    plan(spark, feed.path, work_dir=work_dir)
    feed.deliver(streamed, row_at(1), row_at(30))
    with unreadable(list_data_files(f"{work_dir}/{stored}")):
        resumed_df = plan(spark, feed.path, work_dir=work_dir)
    assert_rows_equal(resumed_df, plan(spark, feed.path))


def test_streams_all_rows_of_table_partitioned_by_day_and_language(
    spark, awkward, tmp_path
):
    feed = StreamInputFolder(tmp_path, awkward, ["posts"])
    posts_df = (
        Inputs(spark, awkward)
        .table("posts")
        .withColumn(DAY_PARTITION_COLUMN, day_partition(F.col("post_timestamp")))
    )
    posts_df.write.mode("append").partitionBy(DAY_PARTITION_COLUMN, "language").parquet(
        f"{feed.path}/posts.parquet"
    )
    for plan in (streams.stream_monitor_terms, monitoring.term_scores):
        assert_rows_equal(plan(spark, feed.path), plan(spark, awkward))


def test_side_outputs_contain_stale_and_quarantined_rows(spark, awkward, work_dir):
    inputs = Inputs(spark, awkward)
    sliding = SlidingTermWindows(spark, work_dir, inputs.watchlist)
    sliding.catch_up(inputs.stream("posts"))
    assert_rows_equal(
        sliding.stale.read(),
        inputs.eligible(DEFAULT_SCOPE).filter(
            "abs(stored_ms - post_timestamp) > 3600000"
        ),
    )

    ingest = LineIngest(spark, work_dir)
    ingest.catch_up(inputs.stream("post_lines"))
    batch_ingest = LoadedPosts(spark, work_dir)
    batch_ingest.load(inputs.table("post_lines"))
    assert_rows_equal(ingest.quarantine.read(), batch_ingest.quarantine())


def test_job_stays_active_with_processing_time_trigger(
    spark, empty, tmp_path, work_dir
):
    feed = StreamInputFolder(tmp_path, empty, ["posts"])
    feed.deliver("posts", make_post(1, "hello"))
    job = LiveReport(spark, work_dir, ReportRequest())
    (query,) = job.start(
        Inputs(spark, feed.path).stream("posts"), interval="200 milliseconds"
    )
    try:
        query.processAllAvailable()
        assert query.isActive
        assert collect_rows(job.read(), "matches") == [(1,)]
    finally:
        query.stop()
