"""Streaming views over on-time posts, meaning those stored within an hour of their event time.

Whether a post is on time depends only on its own timestamps, and each batch adds its counts to the stored totals.
Files can therefore arrive in any order, and there is no watermark that could drop a post.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from moodtide import schemas
from moodtide.functions.clock import bigint
from moodtide.functions.metrics import polarity, base_metric_aggs
from moodtide.operators.posts import eligible
from moodtide.operators.report import window_counts
from moodtide.operators.watchlist import Watchlist
from moodtide.options import DEFAULT_SCOPE, HOUR_MS, MINUTE_MS, Scope
from moodtide.sources.tables import DELETED, KeyedTable, PartitionedTable, Table
from moodtide.sources.time_layout import day_partition
from moodtide.sources.workspace import materialize
from moodtide.streaming.job import (
    StreamJob,
    merge_batch_counts,
    batch_token,
    foreach_batch,
)

MAX_LAG_MS = HOUR_MS
SLIDE_MS = 15 * MINUTE_MS

_KEY_COLUMNS = ("term", "window_end")


def is_on_time() -> Column:
    """Return a predicate for posts stored within ``MAX_LAG_MS`` before or after their event time."""
    event_time = F.col("post_timestamp")
    return F.col("stored_ms").between(event_time - MAX_LAG_MS, event_time + MAX_LAG_MS)


def _open_window_table(
    spark: SparkSession, path: str, value_column: str
) -> PartitionedTable:
    schema = f"term STRING, window_end BIGINT, matches BIGINT, {value_column} BIGINT"
    return PartitionedTable(spark, path, schema, day_partition(F.col("window_end")))


class SlidingTermWindows(StreamJob):
    """Aggregate each term over one-hour windows that slide every 15 minutes.

    Eligible posts that are not on time are written to ``stale``.
    """

    def __init__(
        self,
        spark: SparkSession,
        work_dir: str,
        watchlist: Watchlist,
        scope: Scope = DEFAULT_SCOPE,
    ):
        super().__init__(spark, work_dir)
        self._watchlist, self._scope = watchlist, scope
        self._windows = _open_window_table(
            spark, f"{work_dir}/sliding_windows", "sentiment_sum"
        )
        self.stale = Table(spark, f"{work_dir}/stale_posts", schemas.POSTS)

    def outputs(self, posts: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "sliding_windows": foreach_batch(eligible(posts, self._scope), self._store)
        }

    def read(self) -> DataFrame:
        return self._windows.read().select(
            *_KEY_COLUMNS, "matches", polarity().alias("polarity")
        )

    def _store(self, posts: DataFrame, batch_id: int) -> None:
        self.stale.append(posts.filter(~is_on_time()), batch_token(batch_id))

        # Pre-aggregate into 15-minute buckets, so only the aggregates are exploded into their four windows.
        event_time = F.col("post_timestamp")
        bucket_end = (
            event_time
            + F.pmod(self._scope.start_ms % SLIDE_MS - event_time, bigint(SLIDE_MS))
        ).alias("end")
        bucket_counts = (
            self._watchlist.tag(posts.filter(is_on_time()))
            .groupBy("term", bucket_end)
            .agg(*base_metric_aggs())
        )
        window_ends = F.sequence(
            "end", F.col("end") + HOUR_MS - SLIDE_MS, bigint(SLIDE_MS)
        )
        windows = bucket_counts.select(
            "term",
            F.explode(window_ends).alias("window_end"),
            "matches",
            "sentiment_sum",
        )
        merge_batch_counts(self._windows, windows, _KEY_COLUMNS, batch_id)


class NegativeAlerts(StreamJob):
    """Raise an alert when most of a term's posts in an hour are negative, and clear it when they are not.

    An hourly window is evaluated once it has ``min_matches`` posts and re-evaluated as more arrive, so its alert may
    be updated or retracted. A term has an active alert if and only if its latest row is "raised".
    """

    def __init__(
        self,
        spark: SparkSession,
        work_dir: str,
        watchlist: Watchlist,
        scope: Scope = DEFAULT_SCOPE,
        min_matches: int = 3,
    ):
        super().__init__(spark, work_dir)
        self._watchlist = watchlist
        self._scope = scope
        self._min_matches = min_matches
        self._hours = _open_window_table(spark, f"{work_dir}/term_hours", "neg_matches")
        schema = "term STRING, window_end BIGINT, alert STRING, matches BIGINT, neg_matches BIGINT"
        self._alerts = KeyedTable(spark, f"{work_dir}/alerts", schema, _KEY_COLUMNS)

    def outputs(self, posts: DataFrame) -> dict[str, DataStreamWriter]:
        on_time_posts = eligible(posts, self._scope).filter(is_on_time())
        return {
            "alerts": foreach_batch(
                on_time_posts.select("content", "post_timestamp", "sentiment"),
                self._store,
            )
        }

    def read(self) -> DataFrame:
        return self._alerts.read()

    def _store(self, posts: DataFrame, batch_id: int) -> None:
        hourly_counts = window_counts(
            self._watchlist.tag(posts), self._scope.start_ms, HOUR_MS, by=["term"]
        )
        hourly_counts = materialize(
            hourly_counts.select(*_KEY_COLUMNS, "matches", "neg_matches")
        )
        since_ms = hourly_counts.agg(F.min("window_end")).first()[0]
        if since_ms is not None:
            merge_batch_counts(self._hours, hourly_counts, _KEY_COLUMNS, batch_id)
            self._alerts.upsert(self._corrections(since_ms), batch_token(batch_id))

    def _corrections(self, since_ms: int) -> DataFrame:
        """Return alert upserts and deletes for windows from ``since_ms`` onward. Earlier counts are not read."""
        stored_alerts = self.read()
        is_recent = F.col("window_end") >= since_ms
        hourly_counts = self._hours.read().filter(
            (F.col("slice") >= day_partition(since_ms)) & is_recent
        )
        alerts = materialize(
            self._judge(hourly_counts, stored_alerts.filter(~is_recent))
        )
        retracted_alerts = (
            stored_alerts.filter(is_recent)
            .join(alerts, list(_KEY_COLUMNS), "left_anti")
            .withColumn(DELETED, F.lit(True))
        )
        return (
            alerts.subtract(stored_alerts.filter(is_recent))
            .withColumn(DELETED, F.lit(False))
            .unionByName(retracted_alerts)
        )

    def _judge(self, hourly_counts: DataFrame, earlier_alerts: DataFrame) -> DataFrame:
        initial_state = earlier_alerts.groupBy("term").agg(
            (F.max_by("alert", "window_end") == "raised").alias("in_alert")
        )
        is_mostly_negative = 2 * F.col("neg_matches") > F.col("matches")
        was_mostly_negative = F.lag(is_mostly_negative).over(
            Window.partitionBy("term").orderBy("window_end")
        )
        return (
            hourly_counts.filter(F.col("matches") >= self._min_matches)
            .join(initial_state, "term", "left")
            .withColumn(
                "was_bad", F.coalesce(was_mostly_negative, "in_alert", F.lit(False))
            )
            .filter(is_mostly_negative != F.col("was_bad"))
            .withColumn(
                "alert", F.when(is_mostly_negative, "raised").otherwise("cleared")
            )
            .select(self._alerts.columns)
        )
