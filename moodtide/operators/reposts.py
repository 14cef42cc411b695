"""Group reposts into cascades and link each cascade to its original post."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodtide.functions.clock import truncating_div
from moodtide.functions.metrics import polarity
from moodtide.operators.joins import prefilter_by_join_key, lookup_join
from moodtide.operators.ordering import with_preceding_aggregates
from moodtide.operators.posts import eligible
from moodtide.options import HOUR_MS, Scope
from moodtide.sources.workspace import materialize

# A repost starts with one "RT @nick: " prefix per account in the repost chain; the last names the original author.
_REPOST_MARKER = "RT @"
_REPOST_PREFIX_PATTERN = rf"\A(?:{_REPOST_MARKER}\w++: )++"


def _cascade_key(nick: Column, message: Column) -> Column:
    """Hash the author and message into a join key, to avoid shuffling the message text."""
    return F.unhex(F.sha2(F.concat(F.sha2(message, 256), nick), 256)).alias("cascade")


def _extract_reposts(posts: DataFrame) -> DataFrame:
    content = F.col("content")
    prefixes = F.col("prefixes")
    candidates = posts.filter(content.startswith(_REPOST_MARKER)).withColumn(
        "prefixes", F.regexp_extract(content, _REPOST_PREFIX_PATTERN, 0)
    )
    source_nick = F.btrim(F.substring_index(prefixes, "@", -1), F.lit(": "))
    message = F.substr(content, F.length(prefixes) + 1)
    return candidates.filter(prefixes != "").select(
        _cascade_key(source_nick, message),
        source_nick.alias("source_nick"),
        "post_id",
        "post_timestamp",
        "sentiment",
        "nick",
    )


def summarize_cascades(posts: DataFrame, scope: Scope) -> DataFrame:
    """Return one row per author and reposted message, with repost counts, timing, polarity and the original post.

    ``half_ms`` is the time by which half of the reposts had been posted. It is computed from per-timestamp counts
    sorted in hourly blocks, so even a cascade that dominates the dataset is never sorted by a single task. The
    original is the author's earliest post with exactly that text, in scope or not; ``original_id`` is null if
    that post is later than the first repost.
    """
    reposts = materialize(_extract_reposts(eligible(posts, scope)))
    sort_key = F.struct("post_timestamp", "post_id")
    totals = materialize(
        reposts.groupBy("cascade", "source_nick").agg(
            F.min(sort_key)["post_id"].alias("first_repost_id"),
            F.count("*").alias("reposts"),
            F.count_distinct("nick").alias("reposters"),
            F.min("post_timestamp").alias("first_ms"),
            F.max("post_timestamp").alias("last_ms"),
            polarity(F.sum("sentiment"), F.count("*")).alias("polarity"),
        )
    )

    timestamp_counts = reposts.groupBy("cascade", "post_timestamp").count()
    hour_block = truncating_div(F.col("post_timestamp"), HOUR_MS)
    running_counts = with_preceding_aggregates(
        timestamp_counts, ["cascade"], ["post_timestamp"], hour_block, sums=["count"]
    )
    median_timestamps = (
        lookup_join(running_counts, totals.select("cascade", "reposts"), ["cascade"])
        .filter(2 * (F.col("earlier_count") + F.col("count")) >= F.col("reposts"))
        .groupBy("cascade")
        .agg(F.min("post_timestamp").alias("half_ms"))
    )

    candidate_originals = posts.dropna(subset=["nick", "content", "post_timestamp"])
    keyed_posts = candidate_originals.select(
        _cascade_key(F.col("nick"), F.col("content")), sort_key.alias("place")
    )
    originals = (
        prefilter_by_join_key(keyed_posts, totals, ["cascade"])
        .groupBy("cascade")
        .agg(F.min("place").alias("original"))
    )
    original_id = F.when(
        F.col("original.post_timestamp") <= F.col("first_ms"), F.col("original.post_id")
    )
    return (
        totals.join(median_timestamps, "cascade")
        .join(originals, "cascade", "left")
        .select(
            "first_repost_id",
            "source_nick",
            original_id.alias("original_id"),
            *("reposts", "reposters", "first_ms", "half_ms", "last_ms", "polarity"),
        )
    )
