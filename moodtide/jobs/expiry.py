"""Retention job that deletes old posts while preserving each term's daily volume and polarity in a summary table."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodtide.functions.clock import post_day
from moodtide.functions.metrics import polarity, sum_aggs, base_metric_aggs
from moodtide.operators.posts import eligible
from moodtide.operators.watchlist import Watchlist
from moodtide.options import ALL_LANGUAGES_SCOPE, Scope
from moodtide.sources.tables import Table
from moodtide.sources.time_layout import PostsByDay

_KEY_COLUMNS = ("language", "term", "post_day")
_SUMMARY_SCHEMA = "expiry STRING, language STRING, term STRING, post_day DATE, matches BIGINT, sentiment_sum BIGINT"


class RetentionManager:
    """Expires posts from a store and maintains a summary table of the expired posts alongside it.

    Each expiry first appends its counts under a new id, then deletes the posts in a commit tagged with that id.
    The counts are used only once that commit exists. Each post is therefore counted in exactly one of the two
    tables, even if a run is interrupted or the store is modified before the next run.
    """

    def __init__(
        self,
        spark: SparkSession,
        posts: PostsByDay,
        watchlist: Watchlist,
        scope: Scope = ALL_LANGUAGES_SCOPE,
    ):
        self._posts = posts
        self._watchlist = watchlist
        self._scope = scope
        self._summary = Table(spark, f"{posts.path}/expired_counts", _SUMMARY_SCHEMA)

    def expire(self, cutoff_ms: int) -> None:
        """Delete all posts stored before ``cutoff_ms``, rewriting only the affected day partitions.

        Obsolete files written by this run are freed immediately; the store's ``unused_folders`` lists those of
        earlier runs.
        """
        is_expired = (F.col("stored_ms") < cutoff_ms) & F.isnotnull("stored_ms")
        if days := self._posts.slices_of(self._posts.read().filter(is_expired)):
            expiry_id = uuid.uuid4().hex
            self._summary.append(
                self._counts(self._posts.read(days).filter(is_expired)).withColumn(
                    "expiry", F.lit(expiry_id)
                )
            )
            self._posts.rewrite(
                days, lambda df: df.filter(~is_expired), token=expiry_id
            )
            self._posts.free()

    def daily_totals(self) -> DataFrame:
        """Return ``expired_posts``, ``kept_posts`` and their combined polarity per language, term and day."""
        summary = self._summary.read()
        expiry_rows = summary.select("expiry").distinct().collect()
        committed_ids = [
            expiry_id
            for (expiry_id,) in expiry_rows
            if self._posts.has_token(expiry_id)
        ]
        expired_counts = summary.filter(F.col("expiry").isin(committed_ids)).withColumn(
            "expired_posts", F.col("matches")
        )
        retained_counts = self._counts(self._posts.read()).withColumn(
            "kept_posts", F.col("matches")
        )
        grouped = expired_counts.unionByName(
            retained_counts, allowMissingColumns=True
        ).groupBy(*_KEY_COLUMNS)
        combined_polarity = polarity(F.sum("sentiment_sum"), F.sum("matches")).alias(
            "polarity"
        )
        return grouped.agg(*sum_aggs("expired_posts", "kept_posts"), combined_polarity)

    def _counts(self, posts: DataFrame) -> DataFrame:
        tagged_posts = self._watchlist.tag(eligible(posts, self._scope))
        return tagged_posts.groupBy("language", "term", post_day()).agg(
            *base_metric_aggs()
        )
