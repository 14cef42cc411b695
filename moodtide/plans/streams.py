"""Streaming jobs that use the input tables as file sources.

Each plan processes the files not yet checkpointed in its work directory and returns the stored result. Rerunning with
the same ``work_dir`` resumes after an interruption and picks up new files. Files may arrive in any order. To run a job
continuously, build it from ``moodtide.streaming`` and start it with a trigger interval.
"""

from pyspark.sql import DataFrame, SparkSession

from moodtide.operators.changes import DEFAULT_FAMILY
from moodtide.options import (
    DEFAULT_QUERY,
    DEFAULT_SCOPE,
    DEFAULT_WINDOW_MS,
    HOUR_MS,
    ReportRequest,
    Scope,
)
from moodtide.plans.inputs import DataLocation, Inputs
from moodtide.streaming.monitor import (
    DEFAULT_SESSION_GAP_MS,
    BatchHistory,
    TermSessions,
    RunningScores,
)
from moodtide.streaming.reports import LiveQueryFrequency, LiveReport, StandingReports
from moodtide.streaming.store import LineIngest, PostAssembler, ScoreJoin
from moodtide.streaming.timely import NegativeAlerts, SlidingTermWindows


def stream_window_metrics(
    spark: SparkSession,
    data_dir: DataLocation,
    *,
    query: str = DEFAULT_QUERY,
    scope: Scope = DEFAULT_SCOPE,
    window_ms: int = DEFAULT_WINDOW_MS,
    work_dir: str | None = None,
) -> DataFrame:
    """Incrementally update the window metrics for one search query as posts arrive."""
    inputs = Inputs(spark, data_dir, work_dir)
    job = LiveReport(spark, inputs.work_dir, ReportRequest(query, scope, window_ms))
    return job.catch_up(inputs.stream("posts"))


def stream_standing_reports(
    spark: SparkSession, data_dir: DataLocation, *, work_dir: str | None = None
) -> DataFrame:
    """Update the results of all valid queued report requests from a single stream of posts."""
    inputs = Inputs(spark, data_dir, work_dir)
    job = StandingReports(spark, inputs.work_dir, inputs.table("report_requests"))
    return job.catch_up(inputs.stream("posts"))


def stream_query_frequency(
    spark: SparkSession, data_dir: DataLocation, *, work_dir: str | None = None
) -> DataFrame:
    """Update the query frequency table from a stream of searches that may contain duplicate deliveries."""
    inputs = Inputs(spark, data_dir, work_dir)
    job = LiveQueryFrequency(spark, inputs.work_dir, inputs.table("query_frequency"))
    return job.catch_up(inputs.stream("search_log"))


def stream_monitor_terms(
    spark: SparkSession,
    data_dir: DataLocation,
    *,
    scope: Scope = DEFAULT_SCOPE,
    work_dir: str | None = None,
) -> DataFrame:
    """Maintain a running score for every watchlist term, including late-arriving posts."""
    inputs = Inputs(spark, data_dir, work_dir)
    return RunningScores(spark, inputs.work_dir, inputs.watchlist, scope).catch_up(
        inputs.stream("posts")
    )


def stream_monitor_history(
    spark: SparkSession,
    data_dir: DataLocation,
    *,
    scope: Scope = DEFAULT_SCOPE,
    work_dir: str | None = None,
) -> DataFrame:
    """Append one history row per micro-batch and matched term, reloading the watchlist for each batch."""
    inputs = Inputs(spark, data_dir, work_dir)
    job = BatchHistory(spark, inputs.work_dir, lambda: inputs.table("terms"), scope)
    return job.catch_up(inputs.stream("posts"))


def stream_term_episodes(
    spark: SparkSession,
    data_dir: DataLocation,
    *,
    scope: Scope = DEFAULT_SCOPE,
    silence_ms: int = DEFAULT_SESSION_GAP_MS,
    work_dir: str | None = None,
) -> DataFrame:
    """Sessionize each term's incoming posts, using ``silence_ms`` as the session gap."""
    inputs = Inputs(spark, data_dir, work_dir)
    job = TermSessions(spark, inputs.work_dir, inputs.watchlist, scope, silence_ms)
    return job.catch_up(inputs.stream("posts"))


def stream_term_sliding(
    spark: SparkSession,
    data_dir: DataLocation,
    *,
    scope: Scope = DEFAULT_SCOPE,
    work_dir: str | None = None,
) -> DataFrame:
    """Compute term volume and polarity in one-hour windows that slide every 15 minutes, quarantining stale posts."""
    inputs = Inputs(spark, data_dir, work_dir)
    job = SlidingTermWindows(spark, inputs.work_dir, inputs.watchlist, scope)
    return job.catch_up(inputs.stream("posts"))


def stream_negative_alerts(
    spark: SparkSession,
    data_dir: DataLocation,
    *,
    scope: Scope = DEFAULT_SCOPE,
    work_dir: str | None = None,
) -> DataFrame:
    """Raise an alert when a term's posts turn mostly negative, and clear it when sentiment recovers."""
    inputs = Inputs(spark, data_dir, work_dir)
    return NegativeAlerts(spark, inputs.work_dir, inputs.watchlist, scope).catch_up(
        inputs.stream("posts")
    )


def stream_score_join(
    spark: SparkSession,
    data_dir: DataLocation,
    *,
    patience_ms: int = HOUR_MS,
    work_dir: str | None = None,
) -> DataFrame:
    """Join each incoming unscored post to the score that follows within ``patience_ms``; unmatched posts time out."""
    inputs = Inputs(spark, data_dir, work_dir)
    job = ScoreJoin(spark, inputs.work_dir, patience_ms)
    return job.catch_up(inputs.stream("posts"), inputs.stream("score_updates"))


def stream_assemble_posts(
    spark: SparkSession,
    data_dir: DataLocation,
    *,
    family: str = DEFAULT_FAMILY,
    work_dir: str | None = None,
) -> DataFrame:
    """Maintain a table of complete posts from the store's stream of cell changes."""
    inputs = Inputs(spark, data_dir, work_dir)
    job = PostAssembler(spark, inputs.work_dir, family)
    return job.catch_up(inputs.stream("post_cells"))


def stream_ingest_posts(
    spark: SparkSession, data_dir: DataLocation, *, work_dir: str | None = None
) -> DataFrame:
    """Ingest incoming JSON lines into the post table, validating each line and deduplicating posts."""
    inputs = Inputs(spark, data_dir, work_dir)
    job = LineIngest(spark, inputs.work_dir)
    return job.catch_up(inputs.stream("post_lines"))
