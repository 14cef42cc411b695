"""Term monitor job: score watchlist terms over posts since the last run and append the scores to the history table.

The history table is the only state. A run commits its rows and its new watermark in a single write, so a failed run
changes nothing and reruns are idempotent. A run with no matches writes nothing and does not advance the watermark.
Late posts with timestamps behind the watermark are never counted; ``streaming.monitor`` does count them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodtide import schemas
from moodtide.functions.clock import resolve_now_ms, ms_to_timestamp
from moodtide.operators import history as histories
from moodtide.operators.joins import lookup_join
from moodtide.operators.posts import eligible, filter_by_time_range
from moodtide.operators.search import resolve_requests
from moodtide.operators.watchlist import Watchlist
from moodtide.options import DEFAULT_LANGUAGE, DEFAULT_START_MS, Scope
from moodtide.sources.tables import AppendableTable, Table
from moodtide.sources.workspace import materialize

# Maximum number of languages listed in a scan filter. Exceeding it only makes data skipping less effective.
_LANGUAGES_PER_SCAN = 64


def history_table(
    spark: SparkSession, work_dir: str, language: str = DEFAULT_LANGUAGE
) -> Table:
    """Return the history table for one language. Languages are matched exactly, so the path is hex-encoded."""
    return Table(
        spark,
        f"{work_dir}/language_{language.encode().hex()}/term_results",
        schemas.TERM_RESULTS,
    )


def multilingual_history_table(spark: SparkSession, work_dir: str) -> Table:
    """Return the history table shared by all languages, which has an additional ``language`` column."""
    return Table(
        spark,
        f"{work_dir}/term_results_by_language",
        f"language STRING, {schemas.TERM_RESULTS}",
    )


def _append_if_not_empty(history: AppendableTable, df: DataFrame) -> DataFrame:
    df = materialize(df)
    return df if df.isEmpty() else history.append(df.orderBy("term")).orderBy("term")


def score_next_interval(
    posts: DataFrame,
    terms: DataFrame,
    history: DataFrame,
    language: str,
    default_start_ms: int,
    now_ms: int,
) -> DataFrame:
    """Compute the history rows for a run at ``now_ms``, reading only the posts in that run's interval."""
    start_ms, stop_ms = histories.get_next_interval(
        history, default_start_ms, now_ms
    ).first()
    tagged = Watchlist.load(terms).tag(
        eligible(posts, Scope(language, start_ms, stop_ms))
    )
    return histories.to_history_rows(histories.term_scores(tagged), start_ms, stop_ms)


def run_monitor(
    posts: DataFrame,
    terms: DataFrame,
    history: AppendableTable,
    language: str = DEFAULT_LANGUAGE,
    default_start_ms: int = DEFAULT_START_MS,
    now_ms: int | None = None,
) -> DataFrame:
    """Run the monitor up to ``now_ms`` (default: the current time) and return the appended rows."""
    scores = score_next_interval(
        posts, terms, history.read(), language, default_start_ms, resolve_now_ms(now_ms)
    )
    return _append_if_not_empty(history, scores)


def run_multilingual_monitor(
    posts: DataFrame,
    terms: DataFrame,
    history: AppendableTable,
    default_start_ms: int = DEFAULT_START_MS,
    now_ms: int | None = None,
) -> DataFrame:
    """Run the monitor for every language from its own watermark, with one scan of the post text and one write.

    Languages without a watermark are discovered by reading only the language and timestamp columns.
    """
    now_ms = resolve_now_ms(now_ms)
    watermarks = materialize(
        histories.get_resume_points(history.read(), by=["language"])
    )
    known_languages = [language for language, _ in watermarks.take(_LANGUAGES_PER_SCAN)]
    other_posts = filter_by_time_range(posts, default_start_ms, now_ms).filter(
        ~F.col("language").isin(known_languages)
    )
    new_languages = (
        other_posts.select("language")
        .dropna()
        .distinct()
        .join(watermarks, "language", "left_anti")
    )
    start_times = watermarks.unionByName(
        new_languages.withColumn("start_ms", F.lit(default_start_ms))
    )
    return _run_for_languages(posts, materialize(start_times), terms, history, now_ms)


def run_monitor_queue(
    posts: DataFrame,
    terms: DataFrame,
    requests: DataFrame,
    history: AppendableTable,
    now_ms: int | None = None,
) -> DataFrame:
    """Run the monitor for each language in the queued monitor requests, with one scan of the posts and one write.

    Each language resumes from its watermark. Only languages with no history use the earliest requested start time.
    """
    now_ms = resolve_now_ms(now_ms)
    monitor_requests = resolve_requests(requests).filter(F.col("job") == "monitor")
    start_times = materialize(
        monitor_requests.join(
            histories.get_resume_points(history.read(), by=["language"]),
            "language",
            "left",
        )
        .groupBy("language")
        .agg(F.min(F.coalesce("start_ms", "start_timestamp")).alias("start_ms"))
    )
    return _run_for_languages(posts, start_times, terms, history, now_ms)


def filter_unprocessed_posts(
    posts: DataFrame, start_times: DataFrame, now_ms: int
) -> DataFrame:
    """Return eligible posts between their language's ``start_ms`` and ``now_ms``, with ``start_ms`` added as a column.

    Start times are pushed into the scan filter, so one lagging language does not force a rescan of old posts in the
    others. The languages furthest behind get their own predicates; the rest share the latest of those start times.
    """
    lagging = (
        start_times.select("language", "start_ms")
        .orderBy("start_ms", "language")
        .take(_LANGUAGES_PER_SCAN)
    )
    earliest_ms, latest_ms = (
        lagging[index].start_ms if lagging else now_ms for index in (0, -1)
    )
    post_timestamp = F.col("post_timestamp")
    scan_filter = post_timestamp >= latest_ms
    for language, start_ms in lagging:
        if start_ms < latest_ms:
            scan_filter |= (F.col("language") == language) & (
                post_timestamp >= start_ms
            )
    candidates = eligible(posts, Scope(None, earliest_ms, now_ms)).filter(scan_filter)
    return lookup_join(candidates, start_times, ["language"]).filter(
        post_timestamp >= F.col("start_ms")
    )


def _run_for_languages(
    posts: DataFrame,
    start_times: DataFrame,
    terms: DataFrame,
    history: AppendableTable,
    now_ms: int,
) -> DataFrame:
    unprocessed_posts = filter_unprocessed_posts(posts, start_times, now_ms)
    scores = histories.term_scores(
        Watchlist.load(terms).tag(unprocessed_posts), by=["language", "start_ms"]
    )
    interval_cols = {
        "start_timestamp": ms_to_timestamp(F.col("start_ms")),
        "stop_timestamp": ms_to_timestamp(now_ms),
    }
    return _append_if_not_empty(
        history, scores.withColumns(interval_cols).select(history.read().columns)
    )


def backfill_new_terms(
    posts: DataFrame,
    terms: DataFrame,
    history: AppendableTable,
    language: str = DEFAULT_LANGUAGE,
) -> DataFrame:
    """Backfill terms that have no history over all past intervals, without advancing the watermark."""
    history_df = history.read()
    new_terms = Watchlist(
        Watchlist.load(terms).terms.join(history_df, "term", "left_anti")
    )
    return _append_if_not_empty(
        history,
        histories.score_intervals(
            posts, new_terms, histories.get_past_intervals(history_df), language
        ),
    )


def backfill_gaps(
    posts: DataFrame,
    terms: DataFrame,
    history: AppendableTable,
    language: str = DEFAULT_LANGUAGE,
) -> DataFrame:
    """Backfill the coverage gaps left by lost runs, without advancing the watermark.

    Terms with no history are skipped; otherwise ``backfill_new_terms`` would no longer detect them as new.
    """
    history_df = history.read()
    known_terms = Watchlist(
        Watchlist.load(terms).terms.join(history_df, "term", "left_semi")
    )
    gaps = materialize(histories.find_coverage_gaps(history_df))
    return _append_if_not_empty(
        history, histories.score_intervals(posts, known_terms, gaps, language)
    )
