"""Data quality metrics: how many stored posts the jobs cannot count, and why."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodtide.functions.clock import utc_day
from moodtide.functions.metrics import polarity_or_null, sum_aggs
from moodtide.functions.text import (
    URL_NO_SPACES_PATTERN,
    fold_case_and_accents,
    contains_term,
    strip_non_word_chars,
    normalize_content,
)
from moodtide.operators.posts import is_complete
from moodtide.operators.watchlist import Watchlist


def compute_daily_profile(posts: DataFrame, start_ms: int, stop_ms: int) -> DataFrame:
    """Count posts with null columns, out-of-range timestamps or scores, and duplicates, per ingestion day.

    A day's duplicate count is its posts with non-null deduplication keys minus the first occurrences ingested that
    day. First occurrences are the minimum ``stored_ms`` per content hash, timestamp and author, so the content is
    never shuffled and partial aggregation collapses any number of duplicates before the shuffle.
    """
    dedup_keys = ["content", "post_timestamp", "nick"]
    has_dedup_keys = F.expr(" AND ".join(f"{name} IS NOT NULL" for name in dedup_keys))
    checks = {
        "total_posts": F.lit(True),
        "complete_posts": is_complete(),
        "no_content": F.isnull("content"),
        "no_timestamp": F.isnull("post_timestamp"),
        "no_sentiment": F.isnull("sentiment"),
        "no_language": F.isnull("language"),
        "out_of_range": ~F.col("post_timestamp").between(start_ms, stop_ms),
        "odd_scores": ~F.col("sentiment").between(-1, 1),
        "collected_again": has_dedup_keys,
    }
    stored_day = utc_day(F.col("stored_ms")).alias("stored_day")
    daily_counts = posts.groupBy(stored_day).agg(
        *(F.count_if(check).alias(name) for name, check in checks.items())
    )
    first_occurrences = (
        posts.filter(has_dedup_keys)
        .groupBy(F.unhex(F.sha2("content", 256)), "post_timestamp", "nick")
        .agg(F.min("stored_ms").alias("stored_ms"))
        .select(stored_day, F.lit(-1).alias("collected_again"))
    )
    return (
        daily_counts.unionByName(first_occurrences, allowMissingColumns=True)
        .groupBy("stored_day")
        .agg(*sum_aggs(*checks))
    )


def count_mentions_lost_to_links(posts: DataFrame, watchlist: Watchlist) -> DataFrame:
    """Count the posts that mention each term, and how many of them the monitor misses.

    Normalization removes a link or an ellipsis along with the words that follow it. This function tags the text
    with only the links removed, then checks whether each match survives full normalization. A term that makes up
    the entire normalized text is also missed, but is counted in ``bare_posts`` rather than as lost.
    """
    content = F.col("content")
    content_without_urls = strip_non_word_chars(
        F.regexp_replace(fold_case_and_accents(content), URL_NO_SPACES_PATTERN, " ")
    )
    normalized_posts = posts.withColumns(
        {"norm": content_without_urls, "cleaned": normalize_content(content)}
    )
    is_term_only = F.col("cleaned") == F.col("term")
    is_lost = ~is_term_only & ~contains_term(F.col("cleaned"), F.col("term"))
    counts = (
        watchlist.tag(normalized_posts)
        .withColumn("lost_sentiment", F.when(is_lost, F.col("sentiment")))
        .groupBy("term")
        .agg(
            F.count("*").alias("written_posts"),
            F.count_if(is_term_only).alias("bare_posts"),
            F.count("lost_sentiment").alias("lost_posts"),
            F.sum("lost_sentiment").alias("lost_sum"),
        )
    )
    return counts.withColumn(
        "lost_polarity", polarity_or_null("lost_sum", "lost_posts")
    ).drop("lost_sum")
