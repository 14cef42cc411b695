"""Plans that read, ingest, merge, expire and validate the post store."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodtide.functions.clock import resolve_now_ms
from moodtide.jobs import store
from moodtide.jobs.expiry import RetentionManager
from moodtide.jobs.monitor import run_monitor
from moodtide.jobs.report import run_report
from moodtide.operators import changes, posts, quality
from moodtide.operators.changes import DEFAULT_FAMILY
from moodtide.operators.estimates import arrival_lags
from moodtide.operators.history import rank_terms
from moodtide.operators.posts import CORE_COLUMNS
from moodtide.operators.report import explode_documents
from moodtide.options import (
    DEFAULT_LANGUAGE,
    DEFAULT_QUERY,
    DEFAULT_SCOPE,
    DEFAULT_START_MS,
    DEFAULT_STOP_MS,
    DEFAULT_WINDOW_MS,
    ALL_LANGUAGES_SCOPE,
    ReportRequest,
    Scope,
)
from moodtide.plans.inputs import DataLocation, Inputs
from moodtide.sources.time_layout import DAY_PARTITION_COLUMN, PendingRewrites


def scan_posts(spark: SparkSession, data_dir: DataLocation) -> DataFrame:
    """Read each post's id and the four typed, nullable columns that the report and the monitor use."""
    return Inputs(spark, data_dir).table("posts").select("post_id", *CORE_COLUMNS)


def drop_incomplete(spark: SparkSession, data_dir: DataLocation) -> DataFrame:
    """Return the posts that have content, a timestamp, a sentiment score and a language."""
    return posts.drop_incomplete(scan_posts(spark, data_dir))


def filter_language(
    spark: SparkSession, data_dir: DataLocation, *, language: str = DEFAULT_LANGUAGE
) -> DataFrame:
    """Filter posts by exact language match, including incomplete posts."""
    return posts.filter_by_language(scan_posts(spark, data_dir), language)


def filter_time_range(
    spark: SparkSession,
    data_dir: DataLocation,
    *,
    start_ms: int = DEFAULT_START_MS,
    stop_ms: int = DEFAULT_STOP_MS,
) -> DataFrame:
    """Filter posts to an inclusive time range, including incomplete posts."""
    in_range_df = posts.filter_by_time_range(
        Inputs(spark, data_dir).table("posts"), start_ms, stop_ms
    )
    return in_range_df.select("post_id", *CORE_COLUMNS)


def flag_polarity(spark: SparkSession, data_dir: DataLocation) -> DataFrame:
    """Flag every scored post as positive, negative or neither, regardless of language and time."""
    scored_df = scan_posts(spark, data_dir).filter(F.col("sentiment").isNotNull())
    return posts.flag_polarity(scored_df.select("post_id", "sentiment"))


def filter_posts(
    spark: SparkSession, data_dir: DataLocation, *, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Select the posts that are eligible for the jobs and add their polarity flags."""
    return posts.flag_polarity(
        Inputs(spark, data_dir)
        .eligible(scope)
        .select("post_id", "post_timestamp", "sentiment")
    )


def normalize_posts(spark: SparkSession, data_dir: DataLocation) -> DataFrame:
    """Normalize the text of every post, as the jobs do before matching."""
    return posts.with_normalized_content(scan_posts(spark, data_dir)).select(
        "post_id", "norm"
    )


def scan_posts_range(
    spark: SparkSession,
    data_dir: DataLocation,
    *,
    start_ms: int = DEFAULT_START_MS,
    stop_ms: int = DEFAULT_STOP_MS,
    work_dir: str | None = None,
) -> DataFrame:
    """Write all posts partitioned by day, once per work directory, and read a time range with partition pruning."""
    post_table = Inputs(spark, data_dir, work_dir).post_store()
    return posts.filter_by_time_range(post_table.read(), start_ms, stop_ms).select(
        "post_id", *CORE_COLUMNS
    )


def scan_post_cells(
    spark: SparkSession, data_dir: DataLocation, *, family: str = DEFAULT_FAMILY
) -> DataFrame:
    """Decode the store's raw, versioned cells into typed posts and count the malformed cells."""
    latest_cells_df = changes.get_latest_cells(
        Inputs(spark, data_dir).table("post_cells"), CORE_COLUMNS, family
    )
    return changes.decode_posts(latest_cells_df).drop("updated_ms")


def ingest_post_lines(
    spark: SparkSession,
    data_dir: DataLocation,
    *,
    work_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Load JSON lines into a typed post table, quarantine invalid lines, and return each line's outcome."""
    inputs = Inputs(spark, data_dir, work_dir)
    return store.LoadedPosts(spark, inputs.work_dir).load(
        inputs.table("post_lines"), run_id
    )


def merge_post_cells(
    spark: SparkSession,
    data_dir: DataLocation,
    *,
    family: str = DEFAULT_FAMILY,
    work_dir: str | None = None,
) -> DataFrame:
    """Upsert cell changes into the post store and return the full table."""
    inputs = Inputs(spark, data_dir, work_dir)
    table = inputs.post_store()
    store.merge_cells(table, inputs.table("post_cells"), family)
    return table.read().drop(DAY_PARTITION_COLUMN)


def merge_score_updates(
    spark: SparkSession, data_dir: DataLocation, *, work_dir: str | None = None
) -> DataFrame:
    """Merge late and corrected scores into the post store and return each post's outcome."""
    inputs = Inputs(spark, data_dir, work_dir)
    table = inputs.post_store()
    unmatched_table = store.unmatched_update_table(spark, inputs.work_dir)
    changed_df = store.merge_scores(
        table, inputs.table("score_updates"), unmatched_table
    )
    return (
        table.read()
        .select("post_id", "sentiment")
        .join(changed_df, "post_id", "left")
        .fillna("unchanged", ["outcome"])
    )


def jobs_on_updated_store(
    spark: SparkSession,
    data_dir: DataLocation,
    *,
    query: str = DEFAULT_QUERY,
    language: str = DEFAULT_LANGUAGE,
    start_ms: int = DEFAULT_START_MS,
    stop_ms: int = DEFAULT_STOP_MS,
    window_ms: int = DEFAULT_WINDOW_MS,
    now_ms: int | None = None,
    work_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Apply new JSON lines, cell changes and late scores to the post store, then run the report and monitor jobs.

    The update is idempotent: reapplying the same inputs changes no posts. Returns the output that both jobs stored:
    one row per report section, ranked in report order, and one row per term, ranked in term order.
    """
    request = ReportRequest(query, Scope(language, start_ms, stop_ms), window_ms)
    now_ms = resolve_now_ms(now_ms)
    inputs = Inputs(spark, data_dir, work_dir)
    table = inputs.post_store()
    store.ingest_json_lines(
        table,
        inputs.table("post_lines"),
        store.bad_line_table(spark, inputs.work_dir),
        now_ms,
    )
    pending_rewrites = PendingRewrites(table)
    store.merge_cells(pending_rewrites, inputs.table("post_cells"))
    store.merge_scores(
        pending_rewrites,
        inputs.table("score_updates"),
        store.unmatched_update_table(spark, inputs.work_dir),
    )
    pending_rewrites.publish()

    posts_df = table.read()
    report_df = run_report(
        posts_df, request, inputs.archive(), inputs.frequency(), run_id
    )
    scores_df = run_monitor(
        posts_df,
        inputs.table("terms"),
        inputs.history(language),
        language,
        start_ms,
        now_ms,
    )
    sections_df = explode_documents(report_df, rank="section_rank")
    return sections_df.selectExpr(
        "'report' AS job", "section", "section_rank", "matches", "polarity"
    ).union(
        rank_terms(scores_df).selectExpr(
            "'monitor'", "term", "term_rank", "processed_posts", "result"
        )
    )


def expire_old_posts(
    spark: SparkSession,
    data_dir: DataLocation,
    *,
    cutoffs: Sequence[int],
    scope: Scope = ALL_LANGUAGES_SCOPE,
    work_dir: str | None = None,
) -> DataFrame:
    """Delete the posts stored before each cutoff, preserving every term's daily volume and polarity.

    Returns the daily totals, combining the aggregates of all expired posts with the remaining posts.
    """
    inputs = Inputs(spark, data_dir, work_dir)
    retention_manager = RetentionManager(
        spark, inputs.post_store(), inputs.watchlist, scope
    )
    for cutoff_ms in cutoffs:
        retention_manager.expire(cutoff_ms)
    return retention_manager.daily_totals()


def post_quality_profile(
    spark: SparkSession,
    data_dir: DataLocation,
    *,
    start_ms: int = DEFAULT_START_MS,
    stop_ms: int = DEFAULT_STOP_MS,
) -> DataFrame:
    """Profile data quality per day: counts of posts the jobs drop, by reason, and of anomalies and duplicates."""
    return quality.compute_daily_profile(
        Inputs(spark, data_dir).table("posts"), start_ms, stop_ms
    )


def approx_arrival_lag(
    spark: SparkSession, data_dir: DataLocation, *, scope: Scope = ALL_LANGUAGES_SCOPE
) -> DataFrame:
    """Estimate ingestion lag percentiles, to decide how far the monitor should run behind the current time."""
    return arrival_lags(
        posts.filter_by_scope(Inputs(spark, data_dir).table("posts"), scope),
        percents=(50, 90, 95, 99),
    )
