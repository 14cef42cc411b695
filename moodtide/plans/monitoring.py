"""Term monitor plans: watchlist matching, incremental runs and history maintenance."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodtide.functions.clock import resolve_now_ms
from moodtide.functions.metrics import monitor_scores
from moodtide.jobs import monitor
from moodtide.operators import history, quality, watchlist
from moodtide.options import DEFAULT_LANGUAGE, DEFAULT_SCOPE, DEFAULT_START_MS, Scope
from moodtide.plans.inputs import DataLocation, Inputs
from moodtide.sources.tables import Table


def _open_multilingual_history(
    spark: SparkSession, inputs: Inputs, history_language: str
) -> Table:
    initial_history = inputs.table("term_results").withColumn(
        "language", F.lit(history_language)
    )
    return monitor.multilingual_history_table(spark, inputs.work_dir).start_from(
        initial_history
    )


def monitor_terms(
    spark: SparkSession,
    data_dir: DataLocation,
    *,
    language: str = DEFAULT_LANGUAGE,
    history_language: str = DEFAULT_LANGUAGE,
    default_start_ms: int = DEFAULT_START_MS,
    now_ms: int | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Score every watchlist term over the posts since the last run, and append the scores to the history.

    Each language has its own history, and ``term_results`` seeds the one for ``history_language``. ``now_ms``
    defaults to the current time. Returns the new rows sorted by term.
    """
    inputs = Inputs(spark, data_dir, work_dir)
    history_table = inputs.history(language, history_language)
    return monitor.run_monitor(
        inputs.table("posts"),
        inputs.table("terms"),
        history_table,
        language,
        default_start_ms,
        now_ms,
    )


def monitor_terms_resumed(
    spark: SparkSession,
    data_dir: DataLocation,
    *,
    clocks: Sequence[int],
    language: str = DEFAULT_LANGUAGE,
    default_start_ms: int = DEFAULT_START_MS,
    stopped_runs: Sequence[int] = (),
    work_dir: str | None = None,
) -> DataFrame:
    """Rebuild a history by replaying one run per timestamp in ``clocks``, using the posts stored as of that time.

    Also exercises failure recovery: the runs listed in ``stopped_runs`` (1-based) are aborted once, with their
    files staged but not committed, and then retried. Returns the full history.
    """
    inputs = Inputs(spark, data_dir, work_dir)
    history_table = monitor.history_table(spark, inputs.work_dir, language)
    for run_number, now_ms in enumerate(clocks, start=1):
        posts = inputs.table("posts").filter(F.col("stored_ms") <= now_ms)
        terms = inputs.table("terms")
        if run_number in stopped_runs:
            history_table.stage(
                monitor.score_next_interval(
                    posts,
                    terms,
                    history_table.read(),
                    language,
                    default_start_ms,
                    now_ms,
                )
            )
        monitor.run_monitor(
            posts, terms, history_table, language, default_start_ms, now_ms
        )
    return history_table.read()


def monitor_all_languages(
    spark: SparkSession,
    data_dir: DataLocation,
    *,
    history_language: str = DEFAULT_LANGUAGE,
    default_start_ms: int = DEFAULT_START_MS,
    now_ms: int | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Run the monitor for all languages at once, each with its own history and high-water mark.

    The work directory is seeded with ``term_results`` as the history of ``history_language``. Returns the new rows.
    """
    inputs = Inputs(spark, data_dir, work_dir)
    history_table = _open_multilingual_history(spark, inputs, history_language)
    posts = inputs.table("posts")
    terms = inputs.table("terms")
    return monitor.run_multilingual_monitor(
        posts, terms, history_table, default_start_ms, now_ms
    )


def run_monitor_requests(
    spark: SparkSession,
    data_dir: DataLocation,
    *,
    history_language: str = DEFAULT_LANGUAGE,
    now_ms: int | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Process the queued monitor requests, with one run per requested language.

    The work directory is set up as in ``monitor_all_languages``. Returns the new rows.
    """
    inputs = Inputs(spark, data_dir, work_dir)
    history_table = _open_multilingual_history(spark, inputs, history_language)
    posts = inputs.table("posts")
    terms = inputs.table("terms")
    return monitor.run_monitor_queue(
        posts, terms, inputs.table("report_requests"), history_table, now_ms
    )


def backfill_new_terms(
    spark: SparkSession,
    data_dir: DataLocation,
    *,
    language: str = DEFAULT_LANGUAGE,
    history_language: str = DEFAULT_LANGUAGE,
    work_dir: str | None = None,
) -> DataFrame:
    """Backfill the history for terms that were added to the watchlist later. Returns the appended rows."""
    inputs = Inputs(spark, data_dir, work_dir)
    history_table = inputs.history(language, history_language)
    return monitor.backfill_new_terms(
        inputs.table("posts"), inputs.table("terms"), history_table, language
    )


def fill_history_gaps(
    spark: SparkSession,
    data_dir: DataLocation,
    *,
    language: str = DEFAULT_LANGUAGE,
    history_language: str = DEFAULT_LANGUAGE,
    work_dir: str | None = None,
) -> DataFrame:
    """Backfill the gaps in the history left by missing runs. Returns the appended rows."""
    inputs = Inputs(spark, data_dir, work_dir)
    history_table = inputs.history(language, history_language)
    return monitor.backfill_gaps(
        inputs.table("posts"), inputs.table("terms"), history_table, language
    )


def write_term_results(
    spark: SparkSession,
    data_dir: DataLocation,
    *,
    language: str = DEFAULT_LANGUAGE,
    start_ms: int = DEFAULT_START_MS,
    now_ms: int | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Initialize a new history with a single run over all posts to date. Returns the stored rows."""
    inputs = Inputs(spark, data_dir, work_dir)
    history_table = monitor.history_table(spark, inputs.work_dir, language)
    return monitor.run_monitor(
        inputs.table("posts"),
        inputs.table("terms"),
        history_table,
        language,
        start_ms,
        now_ms,
    )


def resume_interval(
    spark: SparkSession,
    data_dir: DataLocation,
    *,
    default_start_ms: int = DEFAULT_START_MS,
    now_ms: int | None = None,
) -> DataFrame:
    """Return the interval that the next monitor run would cover."""
    return history.get_next_interval(
        Inputs(spark, data_dir).table("term_results"),
        default_start_ms,
        resolve_now_ms(now_ms),
    )


def load_terms(spark: SparkSession, data_dir: DataLocation) -> DataFrame:
    """Normalize and deduplicate the raw watchlist into the terms that the monitor matches."""
    return watchlist.load_terms(Inputs(spark, data_dir).table("terms"))


def tag_terms(
    spark: SparkSession, data_dir: DataLocation, *, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Tag every post with each watchlist word or phrase that it contains."""
    return (
        Inputs(spark, data_dir)
        .tagged(scope)
        .select("post_id", "term", "post_timestamp", "sentiment")
    )


def match_any_term(
    spark: SparkSession, data_dir: DataLocation, *, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return one row per post that contains at least one watchlist term."""
    inputs = Inputs(spark, data_dir)
    posts = inputs.eligible(scope).select(
        "post_id", "content", "post_timestamp", "sentiment"
    )
    return inputs.watchlist.with_terms(posts).drop("terms")


def term_counts(
    spark: SparkSession, data_dir: DataLocation, *, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return each term's sentiment sum, post count and relevance. Unlike the score, these are additive."""
    counts = history.term_counts(Inputs(spark, data_dir).tagged(scope))
    return counts.select("term", "sentiment_sum", *monitor_scores()).drop("result")


def term_scores(
    spark: SparkSession, data_dir: DataLocation, *, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Compute monitor scores for any time range, sorted by term, without modifying the history."""
    return history.term_scores(Inputs(spark, data_dir).tagged(scope)).orderBy("term")


def watchlist_coverage(
    spark: SparkSession, data_dir: DataLocation, *, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Compare the monitor's whole-word counts with a report's substring counts, including terms with no matches."""
    inputs = Inputs(spark, data_dir)
    return watchlist.compute_term_coverage(inputs.eligible(scope), inputs.watchlist)


def terms_lost_to_links(
    spark: SparkSession, data_dir: DataLocation, *, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Count the mentions of each term that the monitor misses because link removal also strips them."""
    inputs = Inputs(spark, data_dir)
    return quality.count_mentions_lost_to_links(
        inputs.eligible(scope), inputs.watchlist
    )


def late_post_audit(
    spark: SparkSession, data_dir: DataLocation, *, language: str = DEFAULT_LANGUAGE
) -> DataFrame:
    """Count the posts that each past run missed because they arrived or were scored late."""
    read_table = Inputs(spark, data_dir).table
    return history.count_missed_posts(
        read_table("posts"),
        read_table("score_updates"),
        read_table("term_results"),
        language,
    )


def term_history_rollup(spark: SparkSession, data_dir: DataLocation) -> DataFrame:
    """Roll up the stored runs into daily and cumulative scores per term, without reading posts."""
    return history.compute_daily_rollup(Inputs(spark, data_dir).table("term_results"))


def audit_monitor_history(spark: SparkSession, data_dir: DataLocation) -> DataFrame:
    """Check the history for gaps, overlapping runs and duplicate rows, and report the resume point after each run."""
    return history.audit_runs(Inputs(spark, data_dir).table("term_results"))
