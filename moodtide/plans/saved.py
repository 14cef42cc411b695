"""Saved runs: plans with preset options for one dataset, the posts from July and August 2017.

The plans themselves are not tied to a query, date or run time. These presets show what a team might schedule for
its own dataset, and the reference queries in ``sql`` correspond to them. Explicit options override the presets.
"""

from collections.abc import Callable
from datetime import date, timedelta
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from moodtide.options import DEFAULT_START_MS, WEEK_MS, Scope
from moodtide.plans import (
    all_plans,
    language,
    monitoring,
    reports,
    store,
    streams,
    trends,
)
from moodtide.plans.inputs import DataLocation

MAIN_QUERY = "#Zunqor"

# The first and last UTC days with complete data, and the time at which data collection ended.
FIRST_FULL_DAY = date(2017, 7, 15)
LAST_FULL_DAY = date(2017, 8, 10)
COLLECTION_END_MS = 1_502_409_600_000


def _week_end_ms(week: int) -> int:
    return DEFAULT_START_MS + week * WEEK_MS


# A month of weekly runs, with a duplicate scheduler trigger in the second week.
WEEKLY_RUN_TIMES_MS = tuple(map(_week_end_ms, (1, 2, 2, 3, 4)))


def _bind_options(
    plan: Callable[..., DataFrame], **defaults: object
) -> Callable[..., DataFrame]:
    @wraps(plan)
    def wrapper(
        spark: SparkSession, data_dir: DataLocation, **overrides: object
    ) -> DataFrame:
        return plan(spark, data_dir, **(defaults | overrides))

    return wrapper


sentiment_report = _bind_options(reports.sentiment_report, query=MAIN_QUERY)
match_query = _bind_options(reports.match_query, query=r"Zunqór|\bbrivalq\b|^oxmerq")
window_counts = _bind_options(reports.window_counts, query=MAIN_QUERY)
global_counts = _bind_options(reports.global_counts, query=MAIN_QUERY)
sentiment_metrics = _bind_options(reports.sentiment_metrics, query=MAIN_QUERY)
daily_report = _bind_options(reports.daily_report, query=MAIN_QUERY)
report_json = _bind_options(reports.report_json, queries=(MAIN_QUERY, "@nobody"))
report_dense_series = _bind_options(
    reports.report_dense_series,
    query=MAIN_QUERY,
    scope=Scope(stop_ms=COLLECTION_END_MS),
)
report_multi_resolution = _bind_options(
    reports.report_multi_resolution, query=MAIN_QUERY
)
report_by_language = _bind_options(reports.report_by_language, query=MAIN_QUERY)
sampled_report_preview = _bind_options(reports.sampled_report_preview, query=MAIN_QUERY)
stream_window_metrics = _bind_options(streams.stream_window_metrics, query=MAIN_QUERY)

monitor_terms = _bind_options(monitoring.monitor_terms, now_ms=COLLECTION_END_MS)
monitor_terms_resumed = _bind_options(
    monitoring.monitor_terms_resumed, clocks=WEEKLY_RUN_TIMES_MS, stopped_runs=(4,)
)
monitor_all_languages = _bind_options(
    monitoring.monitor_all_languages, now_ms=COLLECTION_END_MS
)
run_monitor_requests = _bind_options(
    monitoring.run_monitor_requests, now_ms=COLLECTION_END_MS
)
write_term_results = _bind_options(
    monitoring.write_term_results, now_ms=COLLECTION_END_MS
)
resume_interval = _bind_options(monitoring.resume_interval, now_ms=COLLECTION_END_MS)

scan_posts_range = _bind_options(
    store.scan_posts_range, start_ms=_week_end_ms(1), stop_ms=_week_end_ms(2)
)
expire_old_posts = _bind_options(
    store.expire_old_posts, cutoffs=WEEKLY_RUN_TIMES_MS[:3]
)

term_series_correlation = _bind_options(
    trends.term_series_correlation, first_day=FIRST_FULL_DAY, last_day=LAST_FULL_DAY
)
forecast_term_volume = _bind_options(
    trends.forecast_term_volume,
    first_day=FIRST_FULL_DAY,
    last_day=LAST_FULL_DAY - timedelta(days=7),
)
predict_sentiment = _bind_options(
    language.predict_sentiment, test_from_ms=_week_end_ms(3)
)


def all_saved_runs() -> dict[str, Callable[..., DataFrame]]:
    """Return all plans keyed by name, substituting the saved run where one exists."""
    return {name: globals().get(name, plan) for name, plan in all_plans().items()}
