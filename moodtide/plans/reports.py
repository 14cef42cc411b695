"""On-demand reports: match counts and sentiment for a search query, per time window and overall."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodtide.functions.metrics import polarity
from moodtide.jobs import report as jobs
from moodtide.operators import report, search
from moodtide.operators.estimates import sample_posts
from moodtide.options import (
    DAY_MS,
    DEFAULT_JOB_ID,
    DEFAULT_JOB_TAG,
    DEFAULT_QUERY,
    DEFAULT_SCOPE,
    DEFAULT_WINDOW_MS,
    ALL_LANGUAGES_SCOPE,
    HOUR_MS,
    WEEK_MS,
    ReportRequest,
    Scope,
)
from moodtide.plans.inputs import DataLocation, Inputs


def _load_matching_posts(
    spark: SparkSession, data_dir: DataLocation, query: str, scope: Scope
) -> DataFrame:
    return search.match_query(Inputs(spark, data_dir).eligible(scope), query)


def sentiment_report(
    spark: SparkSession,
    data_dir: DataLocation,
    *,
    query: str = DEFAULT_QUERY,
    scope: Scope = DEFAULT_SCOPE,
    window_ms: int = DEFAULT_WINDOW_MS,
    job_id: str = DEFAULT_JOB_ID,
    job_tag: str = DEFAULT_JOB_TAG,
    work_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Run one query, store the report as JSON and increment the query's frequency count.

    The work directory is seeded with copies of ``reports`` and ``query_frequency``. Returns the stored report,
    exploded into one "global" row and one row per window.
    """
    request = ReportRequest(query, scope, window_ms, job_id, job_tag)
    inputs = Inputs(spark, data_dir, work_dir)
    stored_report = jobs.run_report(
        inputs.table("posts"), request, inputs.archive(), inputs.frequency(), run_id
    )
    return report.explode_documents(stored_report)


def write_report(
    spark: SparkSession,
    data_dir: DataLocation,
    *,
    query: str = DEFAULT_QUERY,
    scope: Scope = DEFAULT_SCOPE,
    window_ms: int = DAY_MS,
    job_id: str = DEFAULT_JOB_ID,
    job_tag: str = DEFAULT_JOB_TAG,
    work_dir: str | None = None,
) -> DataFrame:
    """Write a scheduled report to a separate table so it is not counted as a user search. Returns the stored row."""
    request = ReportRequest(query, scope, window_ms, job_id, job_tag)
    inputs = Inputs(spark, data_dir, work_dir)
    rendered_report = jobs.render_report(inputs.table("posts"), request)
    return jobs.scheduled_report_table(spark, inputs.work_dir).append(rendered_report)


def resolve_requests(spark: SparkSession, data_dir: DataLocation) -> DataFrame:
    """Apply defaults to each queued request, route it to a job and validate its options, without reading posts."""
    return search.resolve_requests(Inputs(spark, data_dir).table("report_requests"))


def run_report_requests(
    spark: SparkSession,
    data_dir: DataLocation,
    *,
    work_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Run all valid queued report requests in one pass, store and count them, and quarantine invalid requests.

    Returns the new reports, exploded into one row per request and section.
    """
    inputs = Inputs(spark, data_dir, work_dir)
    new_reports = jobs.run_report_queue(
        inputs.table("posts"),
        inputs.table("report_requests"),
        inputs.archive(),
        inputs.frequency(),
        jobs.rejected_table(spark, inputs.work_dir),
        run_id,
    )
    return report.explode_documents(new_reports)


def match_query(
    spark: SparkSession,
    data_dir: DataLocation,
    *,
    query: str = DEFAULT_QUERY,
    scope: Scope = DEFAULT_SCOPE,
) -> DataFrame:
    """Return the posts that match a report's keyword or pattern."""
    return _load_matching_posts(spark, data_dir, query, scope).select(
        "post_id", "post_timestamp", "sentiment"
    )


def assign_window(
    spark: SparkSession,
    data_dir: DataLocation,
    *,
    scope: Scope = DEFAULT_SCOPE,
    window_ms: int = DEFAULT_WINDOW_MS,
) -> DataFrame:
    """Assign each post to its report window, to support drill-down from a chart."""
    windowed = report.assign_window(
        Inputs(spark, data_dir).eligible(scope), scope.start_ms, window_ms
    )
    return windowed.select("post_id", "post_timestamp", "window_end")


def window_counts(
    spark: SparkSession,
    data_dir: DataLocation,
    *,
    query: str = DEFAULT_QUERY,
    scope: Scope = DEFAULT_SCOPE,
    window_ms: int = DEFAULT_WINDOW_MS,
) -> DataFrame:
    """Return a query's raw counts per window. Unlike the derived metrics, these are additive."""
    return report.window_counts(
        _load_matching_posts(spark, data_dir, query, scope), scope.start_ms, window_ms
    )


def global_counts(
    spark: SparkSession,
    data_dir: DataLocation,
    *,
    query: str = DEFAULT_QUERY,
    scope: Scope = DEFAULT_SCOPE,
) -> DataFrame:
    """Return a query's raw counts over the full time range as a single row, with zeros if nothing matches."""
    return report.global_counts(
        window_counts(spark, data_dir, query=query, scope=scope)
    )


def sentiment_metrics(
    spark: SparkSession,
    data_dir: DataLocation,
    *,
    query: str = DEFAULT_QUERY,
    scope: Scope = DEFAULT_SCOPE,
) -> DataFrame:
    """Return a query's eight summary metrics over the full time range as a single row."""
    return report.with_metrics(global_counts(spark, data_dir, query=query, scope=scope))


def window_metrics(
    spark: SparkSession,
    data_dir: DataLocation,
    *,
    query: str = DEFAULT_QUERY,
    scope: Scope = DEFAULT_SCOPE,
    window_ms: int = DEFAULT_WINDOW_MS,
) -> DataFrame:
    """Return the eight report metrics for each non-empty window, with windows numbered chronologically."""
    counts = window_counts(
        spark, data_dir, query=query, scope=scope, window_ms=window_ms
    )
    return report.with_metrics(report.rank_windows(counts, scope, window_ms))


def daily_report(
    spark: SparkSession,
    data_dir: DataLocation,
    *,
    query: str = DEFAULT_QUERY,
    scope: Scope = DEFAULT_SCOPE,
) -> DataFrame:
    """Return a query's metrics per 24-hour window, sorted by time for display or export."""
    return window_metrics(
        spark, data_dir, query=query, scope=scope, window_ms=DAY_MS
    ).orderBy("window_end")


def report_json(
    spark: SparkSession,
    data_dir: DataLocation,
    *,
    queries: Sequence[str] = (DEFAULT_QUERY,),
    scope: Scope = DEFAULT_SCOPE,
    window_ms: int = DEFAULT_WINDOW_MS,
) -> DataFrame:
    """Render JSON reports for multiple queries in one pass, including queries with no matches."""
    searches = [search.Search.parse(spark, query) for query in queries]
    matching_posts = search.match_searches(
        Inputs(spark, data_dir).eligible(scope), searches
    )
    counts = report.window_counts(
        matching_posts, scope.start_ms, window_ms, by=["search_query"]
    )
    requested_queries = spark.tvf.explode(
        F.lit([parsed.term for parsed in searches])
    ).toDF("search_query")
    return report.render_documents(counts, requested_queries)


def report_dense_series(
    spark: SparkSession,
    data_dir: DataLocation,
    *,
    query: str = DEFAULT_QUERY,
    scope: Scope = DEFAULT_SCOPE,
    window_ms: int = DEFAULT_WINDOW_MS,
) -> DataFrame:
    """Return a query's dense time series for charting, including empty windows and running totals."""
    counts = window_counts(
        spark, data_dir, query=query, scope=scope, window_ms=window_ms
    )
    return report.build_dense_series(counts, scope, window_ms)


def report_multi_resolution(
    spark: SparkSession,
    data_dir: DataLocation,
    *,
    query: str = DEFAULT_QUERY,
    scope: Scope = DEFAULT_SCOPE,
    window_sizes: Sequence[int] = (DEFAULT_WINDOW_MS, HOUR_MS, DAY_MS, WEEK_MS),
) -> DataFrame:
    """Compute a query's metrics at multiple window sizes, to support zooming in a dashboard."""
    matching_posts = _load_matching_posts(spark, data_dir, query, scope)
    return report.with_metrics(
        report.count_by_window_size(matching_posts, scope.start_ms, window_sizes)
    )


def report_by_language(
    spark: SparkSession,
    data_dir: DataLocation,
    *,
    query: str = DEFAULT_QUERY,
    scope: Scope = ALL_LANGUAGES_SCOPE,
    window_ms: int = DAY_MS,
) -> DataFrame:
    """Compute a query's metrics by language, per window and overall."""
    counts = report.window_counts(
        _load_matching_posts(spark, data_dir, query, scope),
        scope.start_ms,
        window_ms,
        by=["language"],
    )
    return report.with_metrics(report.with_global_section(counts, ["language"]))


def sampled_report_preview(
    spark: SparkSession,
    data_dir: DataLocation,
    *,
    query: str = DEFAULT_QUERY,
    scope: Scope = DEFAULT_SCOPE,
    window_ms: int = DAY_MS,
    one_in: int = 10,
) -> DataFrame:
    """Preview a report from a sample. Posts are sampled before text normalization, which dominates the cost."""
    matching_posts = search.match_query(
        sample_posts(Inputs(spark, data_dir).eligible(scope), one_in), query
    )
    return report.window_counts(matching_posts, scope.start_ms, window_ms).select(
        "window_end",
        F.col("matches").alias("sampled_matches"),
        (F.col("matches") * one_in).alias("matches"),
        polarity().alias("polarity"),
    )
