"""Build reports from matching posts: window aggregates, metrics, time series and the JSON document."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodtide.functions.clock import bigint, truncating_div, window_end
from moodtide.functions.metrics import (
    METRIC_TYPES,
    BASE_METRICS,
    polarity,
    report_metrics,
    sum_aggs,
    base_metric_aggs,
)
from moodtide.operators.ordering import with_preceding_aggregates
from moodtide.options import Scope, require_positive_window

GLOBAL_SECTION = "global"

# Number of windows in each block of a series that a single task sorts.
WINDOWS_PER_BLOCK = 2**18

_METRICS_TYPE = (
    "struct<"
    + ", ".join(f"{name}: {sql_type}" for name, sql_type in METRIC_TYPES.items())
    + ">"
)
_DOCUMENT_TYPE = (
    f"struct<global: {_METRICS_TYPE}, windows: map<string, {_METRICS_TYPE}>>"
)


def assign_window(posts: DataFrame, start_ms: int, window_ms: int) -> DataFrame:
    """Add ``window_end``, which identifies the report window containing each post."""
    require_positive_window(window_ms)
    return posts.withColumn(
        "window_end", window_end(F.col("post_timestamp"), start_ms, window_ms)
    )


def window_counts(
    posts: DataFrame, start_ms: int, window_ms: int, by: Sequence[str] = ()
) -> DataFrame:
    """Compute base metrics per non-empty window. Partial aggregation keeps busy windows from causing skew."""
    return (
        assign_window(posts, start_ms, window_ms)
        .groupBy(*by, "window_end")
        .agg(*base_metric_aggs())
    )


def global_counts(counts: DataFrame) -> DataFrame:
    """Sum the base metrics over all windows. Always returns one row, with zeros if there are no windows."""
    return counts.agg(*sum_aggs(*BASE_METRICS))


def with_metrics(counts: DataFrame) -> DataFrame:
    """Replace the base metrics with the eight report metrics."""
    return counts.select(
        *(name for name in counts.columns if name not in BASE_METRICS),
        *report_metrics(),
    )


def with_global_section(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Sum base metrics per ``section``: one per window, keyed by its end, plus a "global" total for each group."""
    section = F.explode(
        F.array(F.col("window_end").cast("string"), F.lit(GLOBAL_SECTION))
    )
    return (
        counts.withColumn("section", section)
        .groupBy(*by, "section")
        .agg(*sum_aggs(*BASE_METRICS))
    )


def count_by_window_size(
    posts: DataFrame, start_ms: int, window_sizes: Sequence[int]
) -> DataFrame:
    """Compute window base metrics per ``window_size``. Posts are aggregated once at the sizes' GCD, then rolled up."""
    for size in window_sizes:
        require_positive_window(size)
    base_counts = window_counts(posts, start_ms, math.gcd(*window_sizes))
    counts_by_size = base_counts.withColumn(
        "window_size", F.explode(F.array(*map(bigint, sorted(set(window_sizes)))))
    )
    rollup_window_end = window_end(
        F.col("window_end"), start_ms, F.col("window_size")
    ).alias("window_end")
    return counts_by_size.groupBy("window_size", rollup_window_end).agg(
        *sum_aggs(*BASE_METRICS)
    )


def _with_preceding_window_sums(
    windows: DataFrame, scope: Scope, window_ms: int, sums: Sequence[str]
) -> DataFrame:
    block = truncating_div(
        truncating_div(F.col("window_end") - scope.start_ms - 1, window_ms),
        WINDOWS_PER_BLOCK,
    )
    single_block = scope.window_count(window_ms) <= WINDOWS_PER_BLOCK
    return with_preceding_aggregates(
        windows, [], ["window_end"], block, sums=sums, single_block=single_block
    )


def rank_windows(counts: DataFrame, scope: Scope, window_ms: int) -> DataFrame:
    """Add ``window_rank``, the 1-based chronological position of each window in a single series."""
    running_counts = _with_preceding_window_sums(
        counts.withColumn("windows", bigint(1)), scope, window_ms, ["windows"]
    )
    return running_counts.select(
        *counts.columns, (F.col("earlier_windows") + 1).alias("window_rank")
    )


def build_dense_series(counts: DataFrame, scope: Scope, window_ms: int) -> DataFrame:
    """Return every window in the range, including empty ones, with per-window and cumulative volume and polarity."""
    all_windows = counts.sparkSession.range(
        1, scope.window_count(window_ms) + 1
    ).select((F.col("id") * window_ms + scope.start_ms).alias("window_end"))
    sum_columns = ["matches", "sentiment_sum"]
    dense_counts = (
        counts.unionByName(all_windows, allowMissingColumns=True)
        .groupBy("window_end")
        .agg(*sum_aggs(*sum_columns))
    )
    running_matches = F.col("earlier_matches") + F.col("matches")
    running_sum = F.col("earlier_sentiment_sum") + F.col("sentiment_sum")
    return _with_preceding_window_sums(
        dense_counts, scope, window_ms, sum_columns
    ).select(
        "window_end",
        "matches",
        polarity().alias("polarity"),
        running_matches.alias("running_matches"),
        polarity(running_sum, running_matches).alias("running_polarity"),
    )


def render_documents(counts: DataFrame, reports: DataFrame | None = None) -> DataFrame:
    """Return one row per report with its ``window_count``, ``matches`` and JSON document in ``result``.

    ``reports`` holds the key columns of each requested report, so reports without matches are rendered too.
    If it is omitted, all windows belong to one report. A document is a single value whose size scales with the
    number of windows, not the number of posts; for millions of windows, use the per-window table instead.
    """
    keys = []
    if reports is not None:
        keys = reports.columns
        counts = counts.unionByName(reports, allowMissingColumns=True)
    entry = F.when(
        F.col("window_end").isNotNull(),
        F.struct("window_end", F.struct(*report_metrics())),
    )
    totals = counts.groupBy(*keys).agg(
        *sum_aggs(*BASE_METRICS), F.sort_array(F.collect_list(entry)).alias("entries")
    )
    document = F.struct(
        F.struct(*report_metrics()).alias(GLOBAL_SECTION),
        F.map_from_entries("entries").alias("windows"),
    )
    window_count = F.size("entries").cast("bigint").alias("window_count")
    return totals.select(
        *keys, window_count, "matches", F.to_json(document).alias("result")
    )


def explode_documents(reports: DataFrame, rank: str | None = None) -> DataFrame:
    """Parse the ``result`` JSON of newly rendered reports into one row of metrics per ``section``.

    If ``rank`` is set, add a column of that name numbering each report's sections from 1: "global" first, then
    the windows in chronological order.
    """
    passthrough_columns = [name for name in reports.columns if name != "result"]
    parsed = reports.withColumn("document", F.from_json("result", _DOCUMENT_TYPE))
    global_entry = F.struct(
        F.lit(GLOBAL_SECTION).alias("key"), F.col("document.global").alias("value")
    )
    entries = F.posexplode(
        F.array_prepend(F.map_entries("document.windows"), global_entry)
    ).alias("index", "entry")
    rank_columns = [bigint(F.col("index") + 1).alias(rank)] if rank else []
    return parsed.select(*passthrough_columns, entries).select(
        *passthrough_columns,
        F.col("entry.key").alias("section"),
        *rank_columns,
        "entry.value.*",
    )
