"""On-demand report job: run a search, store the result as JSON and update the query frequency counts.

Pass a ``run_id`` to make a run idempotent: a retry with the same id completes the remaining steps without writing
duplicates.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodtide import schemas
from moodtide.functions.clock import ms_to_timestamp, window_end
from moodtide.functions.metrics import sum_aggs, base_metric_aggs
from moodtide.operators.posts import eligible
from moodtide.operators.report import render_documents, window_counts
from moodtide.operators.search import (
    Search,
    match_requests,
    match_search,
    rejected_requests,
    resolve_requests,
    filter_runnable_reports,
)
from moodtide.operators.searches import count_terms
from moodtide.options import ReportRequest
from moodtide.sources.tables import AppendableTable, KeyedTable, Table
from moodtide.sources.workspace import materialize

_REJECTED_SCHEMA = "request_id BIGINT, job_id STRING, search_query STRING, window_size BIGINT, job_tag STRING, status STRING"


def report_table(spark: SparkSession, work_dir: str) -> Table:
    """Return the report archive table under ``work_dir``."""
    return Table(spark, f"{work_dir}/reports", schemas.REPORTS)


def scheduled_report_table(spark: SparkSession, work_dir: str) -> Table:
    """Return the table of scheduled reports, stored separately so the archive has one row per user search."""
    return Table(spark, f"{work_dir}/scheduled_reports", schemas.REPORTS)


def rejected_table(spark: SparkSession, work_dir: str) -> Table:
    """Return the table of rejected requests, with the rejection reason in ``status``."""
    return Table(spark, f"{work_dir}/rejected_requests", _REJECTED_SCHEMA)


class QueryFrequency:
    """Persistent search counts per normalized query."""

    def __init__(self, spark: SparkSession, work_dir: str):
        self._table = KeyedTable(
            spark, f"{work_dir}/query_frequency", schemas.QUERY_FREQUENCY, key=["term"]
        )

    def start_from(self, counts: DataFrame) -> "QueryFrequency":
        """Seed the table with existing counts, treating nulls as 0. No-op if the table is already initialized."""
        self._table.start_from(counts.fillna(0, ["times"]))
        return self

    def count(self, searches: DataFrame, run_id: str | None = None) -> None:
        """Atomically increment the count for each row's ``term``. Only the searched terms are upserted."""
        counts = count_terms(searches).join(
            self.read().withColumnRenamed("times", "before"), "term", "left"
        )
        self._table.upsert(
            counts.withColumn("times", F.col("times") + F.coalesce("before", F.lit(0))),
            run_id,
        )

    def read(self) -> DataFrame:
        """Return the current count (``times``) for each ``term``."""
        return self._table.read()


class AppendOnlyQueryFrequency:
    """Query frequency counts backed by an append-only table, such as a database table written from Spark.

    Each run appends one row per searched term, so ``term`` must not be a unique key in that table.
    """

    def __init__(self, table: AppendableTable):
        self._table = table

    def count(self, searches: DataFrame, run_id: str | None = None) -> None:
        """Atomically increment the count for each row's ``term``."""
        self._table.append(count_terms(searches), run_id)

    def read(self) -> DataFrame:
        """Return the current count (``times``) for each ``term``, treating nulls as 0."""
        return self._table.read().groupBy("term").agg(*sum_aggs("times"))


FrequencyStore = QueryFrequency | AppendOnlyQueryFrequency


def render_report(posts: DataFrame, request: ReportRequest) -> DataFrame:
    """Build the archive row for a request. Always returns one row with valid JSON, even if no posts match."""
    search = Search.parse(posts.sparkSession, request.query)
    scope = request.scope
    counts = window_counts(
        match_search(eligible(posts, scope), search), scope.start_ms, request.window_ms
    )
    return render_documents(counts).select(
        F.lit(request.job_id).alias("job_id"),
        F.lit(search.term).alias("search_query"),
        ms_to_timestamp(scope.start_ms).alias("start_timestamp"),
        ms_to_timestamp(scope.stop_ms).alias("stop_timestamp"),
        "result",
        F.lit(request.job_tag).alias("job_tag"),
    )


def run_report(
    posts: DataFrame,
    request: ReportRequest,
    reports: AppendableTable,
    frequency: FrequencyStore,
    run_id: str | None = None,
) -> DataFrame:
    """Run a single report request and return the stored report."""
    stored_report = reports.append(render_report(posts, request), run_id)
    frequency.count(stored_report.select(F.col("search_query").alias("term")), run_id)
    return stored_report


def run_report_queue(
    posts: DataFrame,
    requests: DataFrame,
    reports: AppendableTable,
    frequency: FrequencyStore,
    rejected: AppendableTable,
    run_id: str | None = None,
) -> DataFrame:
    """Run all valid report requests in a single scan of the posts and return the ``result`` of each.

    Requests with invalid options are written to ``rejected`` first, so they cannot fail the batch.
    """
    resolved = materialize(resolve_requests(requests))
    rejected.append(rejected_requests(resolved), run_id)

    runnable = filter_runnable_reports(resolved)
    window_end_col = window_end(
        F.col("post_timestamp"), F.col("start_ms"), F.col("window_size")
    ).alias("window_end")
    counts = (
        match_requests(posts, runnable)
        .groupBy("request_id", window_end_col)
        .agg(*base_metric_aggs())
    )
    results = materialize(
        render_documents(counts, runnable.select("request_id")).select(
            "request_id", "result"
        )
    )

    timestamp_cols = {
        name: ms_to_timestamp(F.col(name))
        for name in ("start_timestamp", "stop_timestamp")
    }
    reports.append(
        results.join(runnable, "request_id").withColumns(timestamp_cols), run_id
    )
    frequency.count(runnable.select(F.col("search_query").alias("term")), run_id)
    return results
