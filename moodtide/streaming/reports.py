"""Reports that are updated incrementally from streams of posts and searches.

The post streams use no watermark, because late posts must always be counted. Their state is still bounded:
one entry per window in the time range, or one per saved search.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from moodtide.functions.metrics import (
    BASE_METRICS,
    BASE_METRICS_SCHEMA,
    base_metric_aggs,
)
from moodtide.jobs.report import QueryFrequency, rejected_table
from moodtide.operators.joins import lookup_join
from moodtide.operators.posts import CORE_COLUMNS, drop_incomplete, eligible
from moodtide.operators.report import window_counts, with_metrics
from moodtide.operators.search import (
    match_query,
    match_requests,
    rejected_requests,
    resolve_requests,
    filter_runnable_reports,
)
from moodtide.operators.searches import deduplicate_searches
from moodtide.options import ReportRequest
from moodtide.sources.tables import KeyedTable, PartitionedTable
from moodtide.sources.time_layout import id_partition
from moodtide.sources.workspace import materialize
from moodtide.streaming.job import (
    StateSize,
    StreamJob,
    merge_batch_counts,
    batch_token,
    foreach_batch,
    upsert_each_batch,
)


class LiveReport(StreamJob):
    """Maintain per-window metrics for one search. Each batch of posts upserts only the windows that it changes."""

    state = StateSize.IN_MEMORY

    def __init__(self, spark: SparkSession, work_dir: str, request: ReportRequest):
        super().__init__(spark, work_dir)
        self._request = request
        self._windows = KeyedTable(
            spark,
            f"{work_dir}/windows",
            f"window_end BIGINT, {BASE_METRICS_SCHEMA}",
            ["window_end"],
        )

    def outputs(self, posts: DataFrame) -> dict[str, DataStreamWriter]:
        request = self._request
        matching_posts = match_query(eligible(posts, request.scope), request.query)
        counts = window_counts(
            matching_posts, request.scope.start_ms, request.window_ms
        )
        return {"windows": upsert_each_batch(counts, self._windows)}

    def read(self) -> DataFrame:
        return with_metrics(self._windows.read())


class StandingReports(StreamJob):
    """Maintain overall metrics for many saved searches in a single pass over a stream of posts.

    Requests with invalid options are written to the ``rejected`` table before the stream starts. The searches are
    tied to the work directory, so changing them requires a new one.
    """

    def __init__(self, spark: SparkSession, work_dir: str, requests: DataFrame):
        super().__init__(spark, work_dir)
        resolved_requests = materialize(resolve_requests(requests))
        self.rejected = rejected_table(spark, work_dir).start_from(
            rejected_requests(resolved_requests)
        )
        self._searches = filter_runnable_reports(resolved_requests)
        self._totals = PartitionedTable(
            spark,
            f"{work_dir}/totals",
            f"request_id BIGINT, {BASE_METRICS_SCHEMA}",
            F.lit(0),
        )

    def outputs(self, posts: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "totals": foreach_batch(
                drop_incomplete(posts).select(*CORE_COLUMNS), self._store
            )
        }

    def read(self) -> DataFrame:
        search_totals = self._searches.select("request_id").join(
            self._totals.read(), "request_id", "left"
        )
        return with_metrics(
            search_totals.select("request_id", *BASE_METRICS).fillna(
                0, list(BASE_METRICS)
            )
        )

    def _store(self, posts: DataFrame, batch_id: int) -> None:
        totals = (
            match_requests(posts, self._searches)
            .groupBy("request_id")
            .agg(*base_metric_aggs())
        )
        merge_batch_counts(self._totals, totals, ["request_id"], batch_id)


class LiveQueryFrequency(StreamJob):
    """Maintain the query frequency table from a stream of searches with at-least-once delivery.

    Duplicates can arrive arbitrarily late and may lack a timestamp, so a watermark cannot bound the deduplication
    state. Seen IDs are stored in a table instead, and each batch reads only the ID partitions that it touches.
    """

    def __init__(self, spark: SparkSession, work_dir: str, initial_counts: DataFrame):
        super().__init__(spark, work_dir)
        self._frequency = QueryFrequency(spark, work_dir).start_from(initial_counts)
        partition_expr = id_partition(F.col("search_id"))
        self._counted = PartitionedTable(
            spark, f"{work_dir}/counted_searches", "search_id BIGINT", partition_expr
        )

    def outputs(self, search_log: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "query_frequency": foreach_batch(
                search_log.select("search_id", "search_query"), self._store
            )
        }

    def read(self) -> DataFrame:
        return self._frequency.read()

    def _store(self, search_log: DataFrame, batch_id: int) -> None:
        searches = materialize(deduplicate_searches(search_log))
        if not self._counted.is_new():
            seen_ids = self._counted.read(self._counted.slices_of(searches))
            duplicate_ids = lookup_join(
                seen_ids, searches.select("search_id"), ["search_id"], "left_semi"
            )
            searches = materialize(
                searches.join(duplicate_ids, "search_id", "left_anti")
            )
        # Record the IDs last, so a batch that fails between the two writes treats the same searches as new on retry.
        self._frequency.count(searches, batch_token(batch_id))
        self._counted.append(searches, batch_token(batch_id))
