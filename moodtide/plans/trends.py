"""Trend analysis for watchlist terms: time series, rankings, bursts, seasonality and forecasts."""

from datetime import date, timedelta
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from moodtide.functions.clock import day_start_ms, first_full_day
from moodtide.jobs.window_counts import WindowCounts
from moodtide.models.forecast import forecast_week
from moodtide.models.rhythms import cluster_hourly_profiles
from moodtide.operators import report, trends
from moodtide.options import (
    DAY_MS,
    DEFAULT_LANGUAGE,
    DEFAULT_SCOPE,
    DEFAULT_WINDOW_MS,
    Scope,
)
from moodtide.plans.inputs import DataLocation, Inputs

_WEEK = timedelta(days=7)


def _scope_for_days(language: str, first_day: date, last_day: date) -> Scope:
    return Scope(language, day_start_ms(first_day), day_start_ms(last_day) + DAY_MS - 1)


def term_window_series(
    spark: SparkSession,
    data_dir: DataLocation,
    *,
    scope: Scope = DEFAULT_SCOPE,
    window_ms: int = DEFAULT_WINDOW_MS,
) -> DataFrame:
    """Compute the report's full time series for every watchlist term."""
    tagged_df = Inputs(spark, data_dir).tagged(scope)
    return report.with_metrics(
        report.window_counts(tagged_df, scope.start_ms, window_ms, by=["term"])
    )


def refresh_window_counts(
    spark: SparkSession,
    data_dir: DataLocation,
    *,
    scope: Scope = DEFAULT_SCOPE,
    window_ms: int = DEFAULT_WINDOW_MS,
    work_dir: str | None = None,
) -> DataFrame:
    """Apply late and corrected scores to the stored counts per term and window, and return the changed windows."""
    inputs = Inputs(spark, data_dir, work_dir)
    window_counts = WindowCounts(
        spark,
        inputs.work_dir,
        inputs.table("posts"),
        inputs.watchlist,
        scope,
        window_ms,
    )
    return window_counts.refresh(inputs.table("score_updates"))


def term_moving_polarity(
    spark: SparkSession, data_dir: DataLocation, *, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Smooth each term's hourly volume and polarity over a trailing 24-hour window."""
    return trends.compute_moving_polarity(
        Inputs(spark, data_dir).tagged(scope), scope.start_ms
    )


def top_terms_per_day(
    spark: SparkSession,
    data_dir: DataLocation,
    *,
    scope: Scope = DEFAULT_SCOPE,
    limit: int = 10,
) -> DataFrame:
    """Return each day's top terms by volume, with their share of voice and polarity."""
    return trends.rank_top_terms(Inputs(spark, data_dir).tagged(scope), limit)


def term_bursts(
    spark: SparkSession,
    data_dir: DataLocation,
    *,
    scope: Scope = DEFAULT_SCOPE,
    min_matches: int = 5,
    factor: int = 3,
) -> DataFrame:
    """Detect days when a term's volume spikes relative to the previous week, once a full week is in scope."""
    first_day = first_full_day(scope.start_ms) + _WEEK
    return trends.detect_bursts(
        Inputs(spark, data_dir).tagged(scope), first_day, min_matches, factor
    )


def term_sentiment_shifts(
    spark: SparkSession,
    data_dir: DataLocation,
    *,
    scope: Scope = DEFAULT_SCOPE,
    min_matches: int = 3,
    min_shift: float = 0.25,
) -> DataFrame:
    """Detect days when a term's sentiment shifts relative to the previous week."""
    min_shift_fraction = Fraction(min_shift).limit_denominator(10_000)
    return trends.detect_sentiment_shifts(
        Inputs(spark, data_dir).tagged(scope), min_matches, min_shift_fraction
    )


def term_weekly_rhythm(
    spark: SparkSession, data_dir: DataLocation, *, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Compute the weekly seasonality of each term's volume and sentiment."""
    return trends.compute_weekly_seasonality(Inputs(spark, data_dir).tagged(scope))


def term_series_correlation(
    spark: SparkSession,
    data_dir: DataLocation,
    *,
    first_day: date,
    last_day: date,
    language: str = DEFAULT_LANGUAGE,
    threshold: float = 0.8,
) -> DataFrame:
    """Find pairs of terms whose daily volumes are positively correlated."""
    tagged_df = Inputs(spark, data_dir).tagged(
        _scope_for_days(language, first_day, last_day)
    )
    return trends.find_correlated_terms(tagged_df, first_day, last_day, threshold)


def forecast_term_volume(
    spark: SparkSession,
    data_dir: DataLocation,
    *,
    first_day: date,
    last_day: date,
    language: str = DEFAULT_LANGUAGE,
) -> DataFrame:
    """Forecast each term's daily post volume for the week after the training period, alongside the actuals."""
    tagged_df = Inputs(spark, data_dir).tagged(
        _scope_for_days(language, first_day, last_day + _WEEK)
    )
    return forecast_week(tagged_df, first_day, last_day)


def cluster_term_rhythms(
    spark: SparkSession,
    data_dir: DataLocation,
    *,
    scope: Scope = DEFAULT_SCOPE,
    clusters: int = 4,
    min_matches: int = 10,
) -> DataFrame:
    """Cluster terms by their hour-of-day activity profiles."""
    return cluster_hourly_profiles(
        Inputs(spark, data_dir).tagged(scope), clusters, min_matches
    )
