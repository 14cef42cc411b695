"""Search log analytics. The log may contain duplicate deliveries of a search, always as identical rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodtide.functions.clock import truncating_div, utc_day
from moodtide.functions.metrics import polarity, polarity_or_null
from moodtide.functions.text import normalize_content, normalize_query
from moodtide.operators.history import term_counts
from moodtide.operators.joins import lookup_join, spread_join
from moodtide.operators.ordering import top_per_group, with_preceding_aggregates
from moodtide.operators.watchlist import Watchlist
from moodtide.options import DEFAULT_JOB_TAG, HOUR_MS, require_positive_window
from moodtide.sources.workspace import materialize


def deduplicate_searches(search_log: DataFrame, *columns: str) -> DataFrame:
    """Return one row per ``search_id`` with its normalized ``term`` and the given columns."""
    return search_log.select(
        "search_id", normalize_query(F.col("search_query")).alias("term"), *columns
    ).distinct()


def count_terms(searches: DataFrame) -> DataFrame:
    """Count the occurrences of each ``term`` as ``times``."""
    return searches.groupBy("term").agg(F.count("*").alias("times"))


def top_searches(search_log: DataFrame, limit: int) -> DataFrame:
    """Return the most searched terms per UTC day and job tag."""
    searches = deduplicate_searches(
        search_log.filter(F.col("asked_at").isNotNull()), "asked_at", "job_tag"
    )
    search_day = utc_day(F.unix_millis("asked_at")).alias("search_day")
    job_tag = F.coalesce("job_tag", F.lit(DEFAULT_JOB_TAG)).alias("job_tag")
    counts = searches.groupBy(search_day, job_tag, "term").agg(
        F.count("*").alias("searches")
    )
    top_terms = top_per_group(
        counts,
        ["search_day", "job_tag"],
        [F.desc("searches"), F.asc("term")],
        limit,
        "term_rank",
    )
    return top_terms.select("search_day", "job_tag", "term_rank", "term", "searches")


def score_searched_terms(
    search_log: DataFrame, posts: DataFrame, watchlist: Watchlist
) -> DataFrame:
    """Score every logged query as if it were a watchlist term, and flag those already on the watchlist."""
    query_counts = (
        search_log.select("search_id", "search_query")
        .distinct()
        .groupBy("search_query")
        .count()
    )
    term = normalize_content(F.col("search_query")).alias("term")
    searched_terms = materialize(
        query_counts.groupBy(term).agg(F.sum("count").alias("searches"))
    ).filter(F.col("term") != "")
    return (
        searched_terms.join(
            term_counts(Watchlist(searched_terms).tag(posts)), "term", "left"
        )
        .join(watchlist.terms.withColumn("watched", F.lit(True)), "term", "left")
        .select(
            "term",
            "searches",
            F.coalesce("matches", F.lit(0)).alias("processed_posts"),
            polarity_or_null().alias("result"),
            F.col("watched").isNotNull().alias("watched"),
        )
    )


def compute_sentiment_before_search(
    search_log: DataFrame, posts: DataFrame, watchlist: Watchlist, lookback_ms: int
) -> DataFrame:
    """For each search of a watchlist term, compute the term's volume and polarity over the lookback window.

    Searches are never joined directly to posts, because a popular term has many of both. Instead, each result is
    the difference between the term's cumulative sums at the search time and ``lookback_ms`` earlier. The sums are
    computed in hourly blocks, so no term is sorted by a single task.
    """
    require_positive_window(lookback_ms)
    timestamped_log = search_log.filter(F.col("asked_at").isNotNull()).withColumn(
        "asked_ms", F.unix_millis("asked_at")
    )
    searches = materialize(
        lookup_join(
            deduplicate_searches(timestamped_log, "asked_ms"), watchlist.terms, ["term"]
        )
    )
    asked_ms = F.col("asked_ms")
    boundaries = searches.select(
        "term",
        F.posexplode(F.array(asked_ms, asked_ms - lookback_ms)).alias("reading", "at"),
    )
    mentions = watchlist.tag(posts).select(
        "term", F.col("post_timestamp").alias("at"), "sentiment"
    )
    timeline = (
        mentions.unionByName(boundaries, allowMissingColumns=True)
        .groupBy("term", "at")
        .agg(
            F.count("sentiment").alias("matches"),
            F.coalesce(F.sum("sentiment"), F.lit(0)).alias("sentiment_sum"),
            F.bool_or(F.col("reading") == 0).alias("ends_span"),
            F.bool_or(F.col("reading") == 1).alias("starts_span"),
        )
    )
    sum_columns = ["matches", "sentiment_sum"]
    sign = F.col("sign")
    lookback_totals = (
        with_preceding_aggregates(
            timeline,
            ["term"],
            ["at"],
            truncating_div(F.col("at"), HOUR_MS),
            sums=sum_columns,
        )
        .filter(F.col("ends_span") | F.col("starts_span"))
        .withColumn(
            "sign",
            F.explode(
                F.array(F.when(F.col("ends_span"), 1), F.when(F.col("starts_span"), -1))
            ),
        )
        .filter(sign.isNotNull())
        .groupBy(
            "term",
            (F.col("at") + F.when(sign < 0, lookback_ms).otherwise(0)).alias(
                "asked_ms"
            ),
        )
        .agg(
            *(
                F.sum(sign * (F.col(f"earlier_{name}") + F.col(name))).alias(name)
                for name in sum_columns
            )
        )
    )
    enriched_searches = spread_join(searches, lookback_totals, ["term", "asked_ms"])
    return enriched_searches.select(
        "search_id", "term", "matches", polarity().alias("polarity")
    )
