"""Stored counts per term and window, updated incrementally as late or revised scores arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodtide.functions.clock import bigint
from moodtide.operators.changes import get_latest_score_updates
from moodtide.operators.posts import eligible, filter_by_scope
from moodtide.operators.report import assign_window, window_counts
from moodtide.operators.watchlist import Watchlist
from moodtide.options import Scope
from moodtide.sources.tables import DELETED, KeyedTable, Table
from moodtide.sources.workspace import materialize

_KEY_COLUMNS = ["term", "window_end"]
_COUNTS_SCHEMA = "term STRING, window_end BIGINT, matches BIGINT, sentiment_sum BIGINT"
_JOURNAL_SCHEMA = "refresh INT, post_id BIGINT, content STRING, post_timestamp BIGINT, sentiment INT, new_sentiment INT"


class WindowCounts:
    """A table of ``matches`` and ``sentiment_sum`` per term and window, over a fixed set of posts and terms.

    A refresh matches terms only against posts whose score changed, and upserts only windows whose aggregates changed.
    Score changes are first recorded in a write-ahead journal. The journal tracks which score is already counted, which
    makes refreshes idempotent and lets a later refresh complete an interrupted one.
    """

    def __init__(
        self,
        spark: SparkSession,
        work_dir: str,
        posts: DataFrame,
        watchlist: Watchlist,
        scope: Scope,
        window_ms: int,
    ):
        self._counts = KeyedTable(
            spark, f"{work_dir}/window_counts", _COUNTS_SCHEMA, _KEY_COLUMNS
        )
        self._journal = Table(spark, f"{work_dir}/counted_scores", _JOURNAL_SCHEMA)
        self._posts = posts
        self._watchlist = watchlist
        self._scope = scope
        self._window_ms = window_ms

    def read(self) -> DataFrame:
        """Return the current counts for all non-empty windows."""
        return self._counts.read()

    def refresh(self, score_updates: DataFrame) -> DataFrame:
        """Apply score updates and return the changed windows with their old and new aggregates.

        The first refresh seeds the table with counts from the posts' original scores.
        """
        tagged = self._watchlist.tag(eligible(self._posts, self._scope))
        self._counts.start_from(
            window_counts(tagged, self._scope.start_ms, self._window_ms, by=["term"])
        )

        journal = self._journal.read()
        last_refresh_id = (
            0 if self._journal.is_new() else journal.agg(F.max("refresh")).first()[0]
        )
        if last_refresh_id and not self._counts.has_token(
            _refresh_commit_token(last_refresh_id)
        ):
            self._store(
                self._corrections(journal.filter(F.col("refresh") == last_refresh_id)),
                last_refresh_id,
            )

        rescored = materialize(self._rescored_posts(score_updates, journal))
        corrections = self._corrections(rescored)
        if not rescored.isEmpty():
            self._journal.append(
                rescored.withColumn("refresh", F.lit(last_refresh_id + 1))
            )
            self._store(corrections, last_refresh_id + 1)
        return corrections

    def _rescored_posts(
        self, score_updates: DataFrame, journal: DataFrame
    ) -> DataFrame:
        """Return the posts whose ``new_sentiment`` differs from the currently counted ``sentiment``."""
        latest_entries = journal.groupBy("post_id").agg(
            F.max(F.struct("refresh", "new_sentiment")).alias("noted")
        )
        updates = get_latest_score_updates(score_updates).join(
            latest_entries, "post_id", "left"
        )
        current_sentiment = F.when(
            F.col("noted").isNull(), F.col("sentiment")
        ).otherwise(F.col("noted.new_sentiment"))
        return (
            filter_by_scope(self._posts, self._scope)
            .filter(F.col("content").isNotNull() & F.col("language").isNotNull())
            .join(updates, "post_id")
            .select(
                "post_id",
                "content",
                "post_timestamp",
                current_sentiment.alias("sentiment"),
                "new_sentiment",
            )
            .filter(~F.col("sentiment").eqNullSafe(F.col("new_sentiment")))
        )

    def _corrections(self, rescored: DataFrame) -> DataFrame:
        zero = bigint(0)
        matches_delta = F.count("new_sentiment") - F.count("sentiment")
        sum_delta = F.coalesce(F.sum("new_sentiment"), zero) - F.coalesce(
            F.sum("sentiment"), zero
        )
        deltas = (
            assign_window(
                self._watchlist.tag(rescored), self._scope.start_ms, self._window_ms
            )
            .groupBy(_KEY_COLUMNS)
            .agg(matches_delta.alias("added_posts"), sum_delta.alias("added_sum"))
            .filter((F.col("added_posts") != 0) | (F.col("added_sum") != 0))
        )
        old_matches = F.coalesce("matches", zero)
        old_sum = F.coalesce("sentiment_sum", zero)
        corrections = deltas.join(self.read(), _KEY_COLUMNS, "left").select(
            *_KEY_COLUMNS,
            old_matches.alias("old_matches"),
            old_sum.alias("old_sum"),
            (old_matches + F.col("added_posts")).alias("matches"),
            (old_sum + F.col("added_sum")).alias("sentiment_sum"),
        )
        return materialize(corrections)

    def _store(self, corrections: DataFrame, refresh_id: int) -> None:
        self._counts.upsert(
            corrections.withColumn(DELETED, F.col("matches") == 0),
            _refresh_commit_token(refresh_id),
        )


def _refresh_commit_token(refresh_id: int) -> str:
    return f"refresh {refresh_id}"
