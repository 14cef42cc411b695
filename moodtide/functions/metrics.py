"""Sentiment metrics.

Aggregates are stored as four additive base metrics, and ratios are derived only in the final step. This allows
windows, days and micro-batches to be rolled up by summing, with every post weighted equally at each level.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

BASE_METRICS = ("matches", "sentiment_sum", "pos_matches", "neg_matches")
BASE_METRICS_SCHEMA = ", ".join(f"{name} BIGINT" for name in BASE_METRICS)

# The eight report metrics and their types, in the field order of the report's JSON document.
METRIC_TYPES = {
    "polarity": "double",
    "matches": "bigint",
    "pol_matches": "bigint",
    "neutral_matches": "bigint",
    "pos_matches": "bigint",
    "pos_pol_ratio": "double",
    "neg_matches": "bigint",
    "neg_pol_ratio": "double",
}


def base_metric_aggs() -> list[Column]:
    """Return aggregate expressions that compute the base metrics from posts."""
    sentiment = F.col("sentiment")
    return [
        F.count("*").alias("matches"),
        F.sum(sentiment).alias("sentiment_sum"),
        F.count_if(sentiment > 0).alias("pos_matches"),
        F.count_if(sentiment < 0).alias("neg_matches"),
    ]


def sum_aggs(*column_names: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the same name. Empty input sums to 0."""
    return [F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in column_names]


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is 0."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def polarity_or_null(
    sentiment_sum: Column | str = "sentiment_sum", weight: Column | str = "matches"
) -> Column:
    """Return mean sentiment rescaled from [-1, 1] to [0, 1] without clamping, or null if there are no posts."""
    return (F.try_divide(sentiment_sum, weight) + 1) / 2


def polarity(
    sentiment_sum: Column | str = "sentiment_sum", weight: Column | str = "matches"
) -> Column:
    """Return the polarity used in reports, which is 0 rather than the neutral 0.5 if there are no posts."""
    return F.coalesce(polarity_or_null(sentiment_sum, weight), F.lit(0.0))


def report_metrics() -> list[Column]:
    """Derive the eight report metrics from the base metric columns."""
    polarized_count = F.col("pos_matches") + F.col("neg_matches")
    return [
        polarity().alias("polarity"),
        F.col("matches"),
        polarized_count.alias("pol_matches"),
        (F.col("matches") - polarized_count).alias("neutral_matches"),
        F.col("pos_matches"),
        safe_divide("pos_matches", polarized_count).alias("pos_pol_ratio"),
        F.col("neg_matches"),
        safe_divide("neg_matches", polarized_count).alias("neg_pol_ratio"),
    ]


def monitor_scores() -> list[Column]:
    """Derive the three scores stored by the monitor from the base metrics. Every post has a relevance of 1."""
    return [
        F.col("matches").alias("processed_posts"),
        F.col("matches").cast("double").alias("total_relevance"),
        polarity().alias("result"),
    ]


def sentiment_sign() -> Column:
    """Return the sign of a post's sentiment (-1, 0 or 1), or null if the post is unscored."""
    return F.signum("sentiment").cast("int")


def sentiment_label(value: Column) -> Column:
    """Label a value "positive", "negative" or "neutral" according to its sign."""
    return (
        F.when(value > 0, "positive").when(value < 0, "negative").otherwise("neutral")
    )
