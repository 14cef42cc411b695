"""Term scores and the monitor's run history.

The history also serves as the monitor's checkpoint: the next run resumes from the watermark, the latest stored stop time.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodtide.functions.clock import (
    bigint,
    floor_div,
    ms_to_timestamp,
    truncating_div,
    utc_day,
)
from moodtide.functions.metrics import (
    monitor_scores,
    safe_divide,
    sum_aggs,
    base_metric_aggs,
)
from moodtide.operators.joins import interval_join
from moodtide.operators.ordering import with_preceding_aggregates
from moodtide.operators.posts import drop_incomplete, filter_by_language
from moodtide.operators.watchlist import Watchlist
from moodtide.options import WEEK_MS

INTERVAL_COLUMNS = ("start_timestamp", "stop_timestamp")


def term_counts(tagged_posts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate the base metrics per term. Map-side partial aggregation keeps popular terms from causing skew."""
    return tagged_posts.groupBy("term", *by).agg(*base_metric_aggs())


def term_scores(tagged_posts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``processed_posts``, ``total_relevance`` and ``result`` for each term."""
    return term_counts(tagged_posts, by).select("term", *by, *monitor_scores())


def rank_terms(scores: DataFrame) -> DataFrame:
    """Add a 1-based ``term_rank`` in code point order, without sorting all terms in a single task."""
    term_prefix = F.left("term", F.lit(2))
    numbered = with_preceding_aggregates(
        scores.withColumn("terms", bigint(1)), [], ["term"], term_prefix, sums=["terms"]
    )
    return numbered.select(
        *scores.columns, (F.col("earlier_terms") + 1).alias("term_rank")
    )


def to_history_rows(scores: DataFrame, start_ms: int, stop_ms: int) -> DataFrame:
    """Convert term scores to history rows for a run over the given interval."""
    interval_cols = ms_to_timestamp(start_ms).alias("start_timestamp"), ms_to_timestamp(
        stop_ms
    ).alias("stop_timestamp")
    return scores.select(
        "term", *interval_cols, "processed_posts", "total_relevance", "result"
    )


def get_resume_points(history: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``start_ms``, the first millisecond after the watermark, or null if the history is empty."""
    return history.groupBy(*by).agg(
        (F.unix_millis(F.max("stop_timestamp")) + 1).alias("start_ms")
    )


def get_next_interval(
    history: DataFrame, default_start_ms: int, now_ms: int
) -> DataFrame:
    """Return a single row with the ``start_ms`` and ``stop_ms`` of the next run."""
    start = F.coalesce("start_ms", bigint(default_start_ms))
    return get_resume_points(history).select(
        start.alias("start_ms"), bigint(now_ms).alias("stop_ms")
    )


def get_past_intervals(history: DataFrame) -> DataFrame:
    """Return the distinct run intervals, with the first and last whole millisecond inside each."""
    first_ms = -floor_div(-F.unix_micros("start_timestamp"), 1000)
    runs = history.select(*INTERVAL_COLUMNS).distinct()
    return runs.withColumns(
        {"start_ms": first_ms, "stop_ms": F.unix_millis("stop_timestamp")}
    )


def score_intervals(
    posts: DataFrame, watchlist: Watchlist, intervals: DataFrame, language: str
) -> DataFrame:
    """Compute history rows for multiple intervals in one pass. A post counts in every interval that contains it."""
    interval_posts = interval_join(
        filter_by_language(drop_incomplete(posts), language), intervals
    )
    return term_scores(watchlist.tag(interval_posts), INTERVAL_COLUMNS)


def _runs_with_prior_watermark(history: DataFrame) -> DataFrame:
    """Return one row per run with ``earlier_stop_ms``, the watermark of all preceding runs."""
    runs = history.groupBy(*INTERVAL_COLUMNS).agg(
        F.count_distinct("term").alias("term_count"), F.count("*").alias("stored")
    )
    runs = runs.withColumns(
        {
            "start_ms": F.unix_millis("start_timestamp"),
            "stop_ms": F.unix_millis("stop_timestamp"),
        }
    )
    week = truncating_div(F.col("start_ms"), WEEK_MS)
    return with_preceding_aggregates(
        runs, [], ["start_ms", "stop_ms", *INTERVAL_COLUMNS], week, maxima=["stop_ms"]
    )


def audit_runs(history: DataFrame) -> DataFrame:
    """Report whether each run is contiguous with earlier runs, leaves a gap or overlaps, and count its duplicate rows."""
    expected_start = F.col("earlier_stop_ms") + 1
    status = (
        F.when(expected_start.isNull(), "first")
        .when(F.col("start_ms") > expected_start, "gap")
        .when(F.col("start_ms") < expected_start, "overlap")
        .otherwise("contiguous")
    )
    return _runs_with_prior_watermark(history).select(
        "start_ms",
        "stop_ms",
        (F.greatest("stop_ms", "earlier_stop_ms") + 1).alias("resume_ms"),
        status.alias("status"),
        "term_count",
        (F.col("stored") - F.col("term_count")).alias("extra_rows"),
    )


def find_coverage_gaps(history: DataFrame) -> DataFrame:
    """Return the uncovered intervals between the first start and the watermark, in the ``get_past_intervals`` schema."""
    gap_start = F.col("earlier_stop_ms") + 1
    gap_stop = F.col("start_ms") - 1
    return (
        _runs_with_prior_watermark(history)
        .filter(gap_start <= gap_stop)
        .select(
            ms_to_timestamp(gap_start).alias("start_timestamp"),
            ms_to_timestamp(gap_stop).alias("stop_timestamp"),
            gap_start.alias("start_ms"),
            gap_stop.alias("stop_ms"),
        )
    )


def compute_daily_rollup(history: DataFrame) -> DataFrame:
    """Compute each term's daily and cumulative relevance-weighted score, after deduplicating the history rows."""
    daily = (
        history.distinct()
        .groupBy("term", utc_day(F.unix_millis("stop_timestamp")).alias("run_day"))
        .agg(
            F.count("*").alias("runs"),
            *sum_aggs("processed_posts", "total_relevance"),
            F.sum(F.col("result") * F.col("total_relevance")).alias("weighted"),
        )
    )
    running_window = Window.partitionBy("term").orderBy("run_day")
    return daily.withColumns(
        {
            "result": safe_divide("weighted", "total_relevance"),
            "running_posts": F.sum("processed_posts").over(running_window),
            "running_result": safe_divide(
                F.sum("weighted").over(running_window),
                F.sum("total_relevance").over(running_window),
            ),
        }
    ).drop("weighted")


def count_missed_posts(
    posts: DataFrame, score_updates: DataFrame, history: DataFrame, language: str
) -> DataFrame:
    """Count the posts in each past run's interval by status: on time, stored late, scored late or never scored.

    Only unscored posts that were stored on time depend on the score updates. All others are aggregated before the
    join, so few post ids are shuffled.
    """
    runs = get_past_intervals(history)
    interval_posts = interval_join(
        filter_by_language(posts, language).filter(F.col("content").isNotNull()), runs
    )
    is_late = F.col("stored_ms") > F.col("stop_ms")
    unscored_post_id = F.when(~is_late & F.col("sentiment").isNull(), F.col("post_id"))
    post_counts = interval_posts.groupBy(
        *INTERVAL_COLUMNS,
        "stop_ms",
        is_late.alias("came_late"),
        unscored_post_id.alias("post_id"),
    ).count()
    first_scores = (
        score_updates.filter(F.col("sentiment").isNotNull())
        .groupBy("post_id")
        .agg(F.min("scored_ms").alias("first_ms"))
    )
    status = (
        F.when(F.col("came_late"), "stored_late")
        .when(
            F.col("post_id").isNull() | (F.col("first_ms") <= F.col("stop_ms")),
            "on_time",
        )
        .when(F.col("first_ms").isNotNull(), "scored_late")
        .otherwise("never_scored")
    )
    statuses = ["on_time", "stored_late", "scored_late", "never_scored"]
    classified = post_counts.join(first_scores, "post_id", "left").select(
        *INTERVAL_COLUMNS,
        F.col("count").alias("total_posts"),
        *(F.when(status == name, F.col("count")).alias(name) for name in statuses),
    )
    all_runs = classified.unionByName(
        runs.select(*INTERVAL_COLUMNS), allowMissingColumns=True
    )
    return all_runs.groupBy(*INTERVAL_COLUMNS).agg(*sum_aggs("total_posts", *statuses))
