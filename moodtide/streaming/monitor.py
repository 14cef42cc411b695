"""Streaming term monitor. Unlike scheduled runs, it uses no high-water mark, so it also counts late posts."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from moodtide import schemas
from moodtide.functions.clock import floor_div
from moodtide.functions.metrics import (
    monitor_scores,
    polarity,
    sum_aggs,
    base_metric_aggs,
)
from moodtide.operators.history import to_history_rows
from moodtide.operators.posts import eligible
from moodtide.operators.watchlist import Watchlist
from moodtide.options import DEFAULT_SCOPE, MINUTE_MS, Scope, require_positive_window
from moodtide.sources.readers import conform_to_schema
from moodtide.sources.tables import PartitionedTable, Table
from moodtide.sources.time_layout import day_partition
from moodtide.sources.workspace import materialize
from moodtide.streaming.job import StreamJob, batch_token, foreach_batch

DEFAULT_SESSION_GAP_MS = 30 * MINUTE_MS

_SPAN_SCHEMA = (
    "term STRING, first_ms BIGINT, last_ms BIGINT, matches BIGINT, sentiment_sum BIGINT"
)


def _aggregate_spans(tagged_posts: DataFrame, *by: Column) -> DataFrame:
    """Compute the first and last post timestamp, match count and sentiment sum for each term."""
    time_bounds = F.min("post_timestamp").alias("first_ms"), F.max(
        "post_timestamp"
    ).alias("last_ms")
    return conform_to_schema(
        tagged_posts.groupBy("term", *by).agg(*time_bounds, *base_metric_aggs()),
        _SPAN_SCHEMA,
    )


def _merge_spans(spans: DataFrame, *by: Column) -> DataFrame:
    time_bounds = F.min("first_ms").alias("first_ms"), F.max("last_ms").alias("last_ms")
    return conform_to_schema(
        spans.groupBy("term", *by).agg(
            *time_bounds, *sum_aggs("matches", "sentiment_sum")
        ),
        _SPAN_SCHEMA,
    )


def _select_eligible_posts(posts: DataFrame, scope: Scope) -> DataFrame:
    return eligible(posts, scope).select("content", "post_timestamp", "sentiment")


class RunningScores(StreamJob):
    """Maintain a cumulative score for each term. Each batch merges its aggregates into one stored row per term."""

    def __init__(
        self,
        spark: SparkSession,
        work_dir: str,
        watchlist: Watchlist,
        scope: Scope = DEFAULT_SCOPE,
    ):
        super().__init__(spark, work_dir)
        self._watchlist, self._scope = watchlist, scope
        self._totals = PartitionedTable(
            spark, f"{work_dir}/term_totals", _SPAN_SCHEMA, F.lit(0)
        )

    def outputs(self, posts: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "term_totals": foreach_batch(
                _select_eligible_posts(posts, self._scope), self._store
            )
        }

    def read(self) -> DataFrame:
        return self._totals.read().select(
            "term", *monitor_scores(), "first_ms", "last_ms"
        )

    def _store(self, posts: DataFrame, batch_id: int) -> None:
        self._totals.merge(
            _aggregate_spans(self._watchlist.tag(posts)),
            _merge_spans,
            batch_token(batch_id),
        )


class BatchHistory(StreamJob):
    """Append one history row per micro-batch and matched term, reloading the watchlist for every batch.

    A row's interval spans the timestamps of its batch's matching posts. Late posts can make intervals overlap, but
    each post is in exactly one batch, so a term's rows add up to its total.
    """

    def __init__(
        self,
        spark: SparkSession,
        work_dir: str,
        read_terms: Callable[[], DataFrame],
        scope: Scope = DEFAULT_SCOPE,
    ):
        super().__init__(spark, work_dir)
        self._read_terms, self._scope = read_terms, scope
        self._history = Table(
            spark,
            f"{work_dir}/batch_results",
            f"batch_id BIGINT, {schemas.TERM_RESULTS}",
        )

    def outputs(self, posts: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "batch_results": foreach_batch(
                _select_eligible_posts(posts, self._scope), self._store
            )
        }

    def read(self) -> DataFrame:
        return self._history.read()

    def _store(self, posts: DataFrame, batch_id: int) -> None:
        totals = materialize(
            _aggregate_spans(Watchlist.load(self._read_terms()).tag(posts))
        )
        start_ms, stop_ms = totals.agg(F.min("first_ms"), F.max("last_ms")).first()
        if start_ms is not None:
            history_rows = to_history_rows(
                totals.select("term", *monitor_scores()), start_ms, stop_ms
            )
            self._history.append(
                history_rows.withColumn("batch_id", F.lit(batch_id)),
                batch_token(batch_id),
            )


class TermSessions(StreamJob):
    """Sessionize each term's posts. A gap of at least ``session_gap_ms`` starts a new session.

    A post can arrive arbitrarily late and merge two existing sessions. Spark's session windows would either drop it
    or emit all sessions with every batch, and they shuffle all of a term's posts to one task. Instead, each batch is
    pre-aggregated into partial sessions and merged with the stored sessions, reading and rewriting only the affected
    day partitions. A session that crosses midnight is stored as one row per day and merged on read.
    """

    def __init__(
        self,
        spark: SparkSession,
        work_dir: str,
        watchlist: Watchlist,
        scope: Scope = DEFAULT_SCOPE,
        session_gap_ms: int = DEFAULT_SESSION_GAP_MS,
    ):
        super().__init__(spark, work_dir)
        require_positive_window(session_gap_ms)
        self._watchlist = watchlist
        self._scope = scope
        self._silence_ms = session_gap_ms
        self._episodes = PartitionedTable(
            spark,
            f"{work_dir}/episodes",
            _SPAN_SCHEMA,
            day_partition(F.col("first_ms")),
        )

    def outputs(self, posts: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "episodes": foreach_batch(
                _select_eligible_posts(posts, self._scope), self._store
            )
        }

    def read(self) -> DataFrame:
        sessions = self._stitch(self._episodes.read())
        return sessions.select(
            "term", "first_ms", "last_ms", "matches", polarity().alias("polarity")
        )

    def _store(self, posts: DataFrame, batch_id: int) -> None:
        # Each time bucket is one session gap wide, so all of a term's posts in it belong to the same session.
        event_time = F.col("post_timestamp")
        partial_sessions = _aggregate_spans(
            self._watchlist.tag(posts),
            day_partition(event_time),
            floor_div(event_time, self._silence_ms),
        )
        day = day_partition(F.col("first_ms"))
        self._episodes.merge(
            partial_sessions,
            lambda spans: self._stitch(spans, day),
            batch_token(batch_id),
        )

    def _stitch(self, spans: DataFrame, *by: Column) -> DataFrame:
        """Merge each term's spans into sessions. A term has at most a few spans per gap-sized interval."""
        window_spec = Window.partitionBy("term", *by).orderBy("first_ms", "last_ms")
        gap_ms = F.col("first_ms") - F.max("last_ms").over(
            window_spec.rowsBetween(Window.unboundedPreceding, -1)
        )
        with_session_starts = spans.withColumn(
            "after_silence", gap_ms >= self._silence_ms
        )
        with_session_ids = with_session_starts.withColumn(
            "episode", F.count_if("after_silence").over(window_spec)
        )
        return _merge_spans(with_session_ids, *by, F.col("episode"))
