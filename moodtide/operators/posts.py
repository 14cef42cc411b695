"""Row-level filters and transformations for posts. All support streaming input and pass extra columns through."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodtide.functions.text import normalize_content
from moodtide.options import DEFAULT_SCOPE, Scope
from moodtide.sources.time_layout import DAY_PARTITION_COLUMN, day_partition

# Columns that must be non-null for a post to be counted.
CORE_COLUMNS = ("content", "post_timestamp", "sentiment", "language")


def is_complete() -> Column:
    """Return a predicate that checks that all core columns are non-null. Empty strings count as present."""
    return F.expr(" AND ".join(f"{name} IS NOT NULL" for name in CORE_COLUMNS))


def drop_incomplete(posts: DataFrame) -> DataFrame:
    """Drop posts with a null content, timestamp, sentiment or language."""
    return posts.filter(is_complete())


def filter_by_language(posts: DataFrame, language: str | None) -> DataFrame:
    """Filter posts by exact language match, or return all posts if ``language`` is None."""
    return posts if language is None else posts.filter(F.col("language") == language)


def filter_by_time_range(posts: DataFrame, start_ms: int, stop_ms: int) -> DataFrame:
    """Filter posts to an inclusive time range, with partition pruning if the table is partitioned by day."""
    if DAY_PARTITION_COLUMN in posts.columns:
        posts = posts.filter(
            F.col(DAY_PARTITION_COLUMN).between(
                day_partition(start_ms), day_partition(stop_ms)
            )
        )
    return posts.filter(F.col("post_timestamp").between(start_ms, stop_ms))


def filter_by_scope(posts: DataFrame, scope: Scope) -> DataFrame:
    """Filter posts to the scope's language and time range, without checking completeness."""
    return filter_by_time_range(
        filter_by_language(posts, scope.language), scope.start_ms, scope.stop_ms
    )


def eligible(posts: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Return the complete, in-scope posts that jobs count. All predicates are pushed down to the file scan."""
    return filter_by_scope(drop_incomplete(posts), scope)


def flag_polarity(posts: DataFrame) -> DataFrame:
    """Add the 0/1 columns ``is_positive`` and ``is_negative``. A score of 0 is neither."""
    sentiment = F.col("sentiment")
    return posts.withColumns(
        {
            "is_positive": (sentiment > 0).cast("int"),
            "is_negative": (sentiment < 0).cast("int"),
        }
    )


def with_normalized_content(posts: DataFrame) -> DataFrame:
    """Add the normalized content as ``norm``, unless that column already exists."""
    return (
        posts
        if "norm" in posts.columns
        else posts.withColumn("norm", normalize_content(F.col("content")))
    )
