"""Time series analysis of each term's volume and sentiment.

Tagged posts are first aggregated to one row per term and hour or day. Window functions run only on those
aggregates, so their partition sizes are bounded by the time range regardless of how popular a term is.
"""

from datetime import date
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodtide.functions.clock import post_day, utc_hour, iso_weekday
from moodtide.functions.metrics import polarity, base_metric_aggs
from moodtide.operators.joins import (
    TERMS_PER_BLOCK,
    distinct_term_pairs,
    lookup_join,
    spread_join,
)
from moodtide.operators.ordering import top_per_group
from moodtide.operators.report import window_counts
from moodtide.options import DAY_MS, HOUR_MS, InvalidOption
from moodtide.sources.workspace import materialize

# A correlation equal to the threshold to nine decimal places counts as meeting it.
_ROUNDING_TOLERANCE = 5e-10


def compute_daily_counts(tagged_posts: DataFrame) -> DataFrame:
    """Compute base metrics per term and UTC ``post_day``."""
    return tagged_posts.groupBy("term", post_day()).agg(*base_metric_aggs())


def build_daily_series(
    tagged_posts: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Return one row per term with ``series``, its daily post counts over the date range, with gaps zero-filled."""
    daily_counts = compute_daily_counts(tagged_posts).filter(
        F.col("post_day").between(first_day, last_day)
    )
    counts_by_day = daily_counts.groupBy("term").agg(
        F.map_from_entries(F.collect_list(F.struct("post_day", "matches"))).alias(
            "days"
        )
    )
    date_range = F.sequence(F.lit(first_day), F.lit(last_day))
    series = F.transform(
        date_range, lambda day: F.coalesce(F.try_element_at("days", day), F.lit(0))
    )
    return counts_by_day.select("term", series.alias("series"))


def compute_moving_polarity(tagged_posts: DataFrame, start_ms: int) -> DataFrame:
    """Compute each term's hourly volume, and its rolling volume and polarity over the 24 hours ending with that hour."""
    trailing_day_window = (
        Window.partitionBy("term")
        .orderBy("window_end")
        .rangeBetween(HOUR_MS - DAY_MS, 0)
    )
    day_matches = F.sum("matches").over(trailing_day_window)
    return window_counts(tagged_posts, start_ms, HOUR_MS, by=["term"]).select(
        "term",
        "window_end",
        "matches",
        day_matches.alias("day_matches"),
        polarity(F.sum("sentiment_sum").over(trailing_day_window), day_matches).alias(
            "day_polarity"
        ),
    )


def rank_top_terms(tagged_posts: DataFrame, limit: int) -> DataFrame:
    """Return each day's most mentioned terms, with their share of that day's term mentions."""
    voice_share = F.col("matches") / F.sum("matches").over(
        Window.partitionBy("post_day")
    )
    daily_counts = compute_daily_counts(tagged_posts).withColumn(
        "voice_share", voice_share
    )
    top_terms = top_per_group(
        daily_counts,
        ["post_day"],
        [F.desc("matches"), F.asc("term")],
        limit,
        "term_rank",
    )
    return top_terms.select(
        "post_day",
        "term_rank",
        "term",
        "matches",
        "voice_share",
        polarity().alias("polarity"),
    )


def _daily_counts_with_prior_week(tagged_posts: DataFrame) -> DataFrame:
    prior_week_window = (
        Window.partitionBy("term").orderBy(F.unix_date("post_day")).rangeBetween(-7, -1)
    )
    return compute_daily_counts(tagged_posts).withColumns(
        {
            "week_matches": F.coalesce(
                F.sum("matches").over(prior_week_window), F.lit(0)
            ),
            "week_sum": F.coalesce(
                F.sum("sentiment_sum").over(prior_week_window), F.lit(0)
            ),
        }
    )


def detect_bursts(
    tagged_posts: DataFrame, first_day: date, min_matches: int, factor: int
) -> DataFrame:
    """Return the days from ``first_day`` on when a term's volume reaches ``factor`` times its prior-week daily mean."""
    matches = F.col("matches")
    is_burst = (matches >= min_matches) & (
        7 * matches >= factor * F.col("week_matches")
    )
    burst_days = _daily_counts_with_prior_week(tagged_posts).filter(
        is_burst & (F.col("post_day") >= first_day)
    )
    return burst_days.select(
        "term", "post_day", "matches", "week_matches", polarity().alias("polarity")
    )


def detect_sentiment_shifts(
    tagged_posts: DataFrame, min_matches: int, min_shift: Fraction
) -> DataFrame:
    """Return the days on which a term's polarity differs from the prior week's by at least ``min_shift``.

    The comparison is cross-multiplied in decimals, so a shift of exactly the threshold is never lost to rounding.
    """
    matches, sentiment_sum, week_matches, week_sum = (
        F.col(name).cast("decimal(18, 0)")
        for name in ("matches", "sentiment_sum", "week_matches", "week_sum")
    )
    scaled_shift = sentiment_sum * week_matches - week_sum * matches
    meets_min_shift = F.abs(
        scaled_shift
    ) * min_shift.denominator >= matches * week_matches * (2 * min_shift.numerator)
    shift_days = _daily_counts_with_prior_week(tagged_posts).filter(
        (F.least("matches", "week_matches") >= min_matches) & meets_min_shift
    )
    return shift_days.select(
        "term",
        "post_day",
        "matches",
        polarity().alias("polarity"),
        "week_matches",
        polarity("week_sum", "week_matches").alias("week_polarity"),
        F.when(scaled_shift > 0, "up").otherwise("down").alias("direction"),
    )


def compute_weekly_seasonality(tagged_posts: DataFrame) -> DataFrame:
    """Compute each term's volume, share and polarity by UTC weekday and hour, aggregated over all weeks."""
    hour = utc_hour(F.col("post_timestamp")).alias("day_hour")
    weekday_hour_counts = tagged_posts.groupBy(
        "term", iso_weekday(post_day()).alias("week_day"), hour
    ).agg(*base_metric_aggs())
    share = F.col("matches") / F.sum("matches").over(Window.partitionBy("term"))
    return weekday_hour_counts.select(
        "term",
        "week_day",
        "day_hour",
        "matches",
        share.alias("term_share"),
        polarity().alias("polarity"),
    )


def find_correlated_terms(
    tagged_posts: DataFrame, first_day: date, last_day: date, threshold: float
) -> DataFrame:
    """Return all term pairs whose daily series have a Pearson correlation of at least ``threshold``.

    The result is exact. Each series is mean-centred and L2-normalized, so correlation reduces to a dot product,
    which is computed only for the distinct pairs returned by ``find_correlation_candidates``.
    """
    if not 0 < threshold <= 1:
        raise InvalidOption(
            f"the correlation threshold must be above 0 and at most 1, got {threshold}"
        )
    if last_day <= first_day:
        raise InvalidOption("a correlation needs at least two days")
    unit_vectors = materialize(
        normalize_series(build_daily_series(tagged_posts, first_day, last_day))
    )
    pairs = find_correlation_candidates(unit_vectors, threshold)
    for suffix in "ab":
        pairs = lookup_join(
            pairs,
            unit_vectors.toDF(f"term_{suffix}", f"unit_{suffix}"),
            [f"term_{suffix}"],
        )
    day_indices = range((last_day - first_day).days + 1)
    correlation = F.least(
        _dot_product(F.col("unit_a"), F.col("unit_b"), day_indices), F.lit(1.0)
    ).alias("correlation")
    return pairs.select("term_a", "term_b", correlation).filter(
        F.col("correlation") >= threshold - _ROUNDING_TOLERANCE
    )


def normalize_series(series: DataFrame) -> DataFrame:
    """Return each ``term`` with its mean-centred, L2-normalized series as ``unit``, dropping constant series."""
    daily_values = series.filter(
        F.array_min("series") < F.array_max("series")
    ).withColumn("matches", F.explode("series"))
    l2_norm = F.stddev_pop("matches") * F.sqrt(F.count("*"))
    series_stats = daily_values.groupBy("term", "series").agg(
        F.avg("matches").alias("mean"), l2_norm.alias("length")
    )
    return series_stats.select(
        "term",
        F.transform("series", lambda n: (n - F.col("mean")) / F.col("length")).alias(
            "unit"
        ),
    )


def find_correlation_candidates(unit_vectors: DataFrame, threshold: float) -> DataFrame:
    """Return the distinct term pairs that pass an exact prefix filter (based on Anastasiu and Karypis, 2014).

    A series' peaks are its largest-magnitude values, just enough that the residual L2 norm is below ``threshold``;
    one or two usually suffice. A correlated series must have the same sign on at least one of those days, so only
    peaks are joined, and for each pair only those of the series with fewer peaks. The correlation is then bounded
    above by the dot product over those days plus the product of the residual norms.
    """
    relaxed_threshold = threshold - 2 * _ROUNDING_TOLERANCE
    value = F.col("value")
    term_window = Window.partitionBy("term")
    cumulative_norm = F.sqrt(
        F.sum(value * value).over(term_window.orderBy(F.abs(value), "day"))
    )
    residual_norm = F.sqrt(
        F.sum(F.when(F.col("is_peak"), 0).otherwise(value * value)).over(term_window)
    ).alias("rest")
    series_summary = F.struct(
        F.count_if("is_peak").over(term_window).alias("peaks"), residual_norm, "term"
    ).alias("series")
    daily_values = materialize(
        unit_vectors.select("term", F.posexplode("unit").alias("day", "value"))
        .withColumn("is_peak", cumulative_norm >= relaxed_threshold)
        .select("day", (value > 0).alias("is_high"), "value", series_summary, "is_peak")
    )
    peaks = (
        daily_values.filter("is_peak")
        .drop("is_peak")
        .withColumnsRenamed({"value": "peak", "series": "one"})
    )
    peak_matches = spread_join(
        daily_values.withColumnRenamed("series", "other"),
        peaks,
        ["day", "is_high"],
        "inner",
        TERMS_PER_BLOCK,
    )
    residual_bound = F.col("one.rest") * F.sqrt(
        F.greatest(1 - F.sum(value * value), F.lit(0.0))
    )
    upper_bound = (F.sum(F.col("peak") * value) + residual_bound).alias("bound")
    pair_bounds = (
        peak_matches.filter(F.col("one") < F.col("other"))
        .groupBy("one", "other")
        .agg(upper_bound)
    )
    return distinct_term_pairs(pair_bounds.filter(F.col("bound") >= relaxed_threshold))


def _dot_product(left: Column, right: Column, indices: range) -> Column:
    """Unroll the dot product into a balanced sum, which supports codegen; Spark would interpret an array fold."""
    if len(indices) == 1:
        return left[indices[0]] * right[indices[0]]
    mid = len(indices) // 2
    return _dot_product(left, right, indices[:mid]) + _dot_product(
        left, right, indices[mid:]
    )
