"""Plans for analyzing the user search log and the report archive."""

from pyspark.sql import DataFrame, SparkSession

from moodtide.jobs.store import ValidatedArchive
from moodtide.operators import archive, searches
from moodtide.options import DAY_MS, DEFAULT_SCOPE, Scope
from moodtide.plans.inputs import DataLocation, Inputs


def normalize_queries(spark: SparkSession, data_dir: DataLocation) -> DataFrame:
    """Normalize each logged search to the canonical form used for matching, storage and counting."""
    return searches.deduplicate_searches(Inputs(spark, data_dir).table("search_log"))


def query_frequency(spark: SparkSession, data_dir: DataLocation) -> DataFrame:
    """Recompute query frequencies from the archive, which has one row with the query for each report run."""
    return searches.count_terms(
        Inputs(spark, data_dir)
        .table("reports")
        .withColumnRenamed("search_query", "term")
    )


def upsert_query_frequency(
    spark: SparkSession,
    data_dir: DataLocation,
    *,
    work_dir: str | None = None,
    run_id: str | None = None
) -> DataFrame:
    """Add the logged searches to the work directory's copy of ``query_frequency`` and return the full table."""
    frequency_store = Inputs(spark, data_dir, work_dir).frequency()
    frequency_store.count(normalize_queries(spark, data_dir), run_id)
    return frequency_store.read()


def top_searches_per_day(
    spark: SparkSession, data_dir: DataLocation, *, limit: int = 10
) -> DataFrame:
    """Return the most frequent searches per day and tag."""
    return searches.top_searches(Inputs(spark, data_dir).table("search_log"), limit)


def searched_term_scores(
    spark: SparkSession, data_dir: DataLocation, *, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Score all searched terms as one large watchlist, to identify candidates for monitoring."""
    inputs = Inputs(spark, data_dir)
    return searches.score_searched_terms(
        inputs.table("search_log"), inputs.eligible(scope), inputs.watchlist
    )


def sentiment_at_search_time(
    spark: SparkSession,
    data_dir: DataLocation,
    *,
    scope: Scope = DEFAULT_SCOPE,
    lookback_ms: int = DAY_MS
) -> DataFrame:
    """For each search for a watchlist term, compute its volume and polarity over the preceding ``lookback_ms``."""
    inputs = Inputs(spark, data_dir)
    search_log = inputs.table("search_log")
    return searches.compute_sentiment_before_search(
        search_log, inputs.eligible(scope), inputs.watchlist, lookback_ms
    )


def parse_stored_reports(spark: SparkSession, data_dir: DataLocation) -> DataFrame:
    """Parse the archived JSON reports into a typed table of windows."""
    return archive.explode_report_windows(Inputs(spark, data_dir).table("reports"))


def repair_stored_reports(
    spark: SparkSession,
    data_dir: DataLocation,
    *,
    work_dir: str | None = None,
    run_id: str | None = None
) -> DataFrame:
    """Validate the archive, repair the JSON of reports with no matches, and quarantine malformed reports."""
    inputs = Inputs(spark, data_dir, work_dir)
    return ValidatedArchive(spark, inputs.work_dir).load(
        inputs.table("reports"), run_id
    )


def latest_tagged_reports(spark: SparkSession, data_dir: DataLocation) -> DataFrame:
    """Return the latest stored report for each tag and query, alongside the previous one."""
    return archive.latest_reports(Inputs(spark, data_dir).table("reports"))
