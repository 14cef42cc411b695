"""Approximate aggregations with known error bounds, using sketches whose size does not grow with the post count."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodtide.functions.clock import post_day
from moodtide.functions.metrics import sentiment_label, sum_aggs
from moodtide.functions.text import distinct_words
from moodtide.operators.joins import (
    TERMS_PER_BLOCK,
    distinct_term_pairs,
    lookup_join,
    spread_join,
)
from moodtide.operators.ordering import top_per_group
from moodtide.operators.posts import with_normalized_content
from moodtide.options import InvalidOption
from moodtide.sources.workspace import materialize

DAILY_AUDIENCE_SCHEMA = "term STRING, post_day DATE, matches BIGINT, audience BINARY"

# 2**14 entries give a standard error of about 0.8%, so an error of 5% is six standard errors away.
_SKETCH_LG_K = 14

# Maximum number of account hashes in a term's signature, used to find terms with similar audiences.
_SIGNATURE_SIZE = 256

# A frequent-items sketch has a load factor of 0.75 and overcounts by at most 3.5 * items seen / sketch size.
_WORD_SKETCH_SIZE = 2**17
_WORD_SKETCH_LOAD_FACTOR = 0.75
_WORD_ERROR_FACTOR = 3.5

# Roughly the square root of the number of tasks needed to scan 100 TB.
_SKETCH_MERGE_BUCKETS = 1024


def _with_account_hash(tagged_posts: DataFrame) -> DataFrame:
    """Drop posts with a null nick and add its hash as ``account``. Without hashing, sketches would skip empty nicks."""
    return tagged_posts.filter(F.col("nick").isNotNull()).withColumn(
        "account", F.xxhash64("nick")
    )


def term_reach(tagged_posts: DataFrame) -> DataFrame:
    """Count posts and estimate distinct accounts per term, for each sentiment label and for "all".

    A theta sketch retains the smallest hashes, so it is exact for small audiences and independent of row order.
    The sketch for "all" is the union of the three per-label sketches.
    """
    label_sketches = (
        _with_account_hash(tagged_posts)
        .groupBy("term", sentiment_label(F.col("sentiment")).alias("side"))
        .agg(
            F.count("*").alias("matches"),
            F.theta_sketch_agg("account", _SKETCH_LG_K).alias("audience"),
        )
    )
    reach = F.theta_sketch_estimate(F.theta_union_agg("audience", _SKETCH_LG_K))
    return (
        label_sketches.withColumn("side", F.explode(F.array("side", F.lit("all"))))
        .groupBy("term", "side")
        .agg(F.sum("matches").alias("matches"), reach.alias("reach"))
    )


def daily_audiences(tagged_posts: DataFrame) -> DataFrame:
    """Compute the post count and a HyperLogLog sketch of accounts (at most 16 KB) per term and UTC day."""
    audience = F.hll_sketch_agg("account", _SKETCH_LG_K).alias("audience")
    return (
        _with_account_hash(tagged_posts)
        .groupBy("term", post_day())
        .agg(F.count("*").alias("matches"), audience)
    )


def weekly_reach(audiences: DataFrame) -> DataFrame:
    """Compute each term's rolling 7-day post count and estimated distinct accounts from the daily summaries."""
    week_window = (
        Window.partitionBy("term").orderBy(F.unix_date("post_day")).rangeBetween(-6, 0)
    )
    return audiences.select(
        "term",
        "post_day",
        F.sum("matches").over(week_window).alias("week_matches"),
        F.hll_sketch_estimate(F.hll_union_agg("audience").over(week_window)).alias(
            "week_reach"
        ),
    )


def overlap_candidates(term_accounts: DataFrame, threshold: float) -> DataFrame:
    """Return the distinct term pairs whose overlap may reach ``threshold``, given distinct (term, account) rows.

    A term's signature is a bottom-k sample of its account hashes. When both signatures cover their full audiences,
    the minimum overlap follows exactly from their sizes; otherwise a loose bound is used. Prefix and positional
    filtering (Xiao et al., 2008) orders each signature by ascending account frequency and keeps a pair only if both
    have enough accounts remaining from a shared one onward. Accounts common to most terms thus generate few pairs.
    """
    term_window = Window.partitionBy("term")
    size = F.col("size")
    signatures = top_per_group(
        term_accounts, ["term"], [F.asc("account")], _SIGNATURE_SIZE, "place"
    )
    signatures = materialize(
        signatures.select(
            "account", "term", F.count("*").over(term_window).alias("size")
        )
    )
    account_counts = (
        signatures.groupBy("account")
        .agg(F.count("*").alias("uses"))
        .filter(F.col("uses") > 1)
    )
    remaining_count = F.row_number().over(
        term_window.orderBy(F.desc("uses"), "account")
    )
    ranked = materialize(
        spread_join(signatures, account_counts, ["account"]).withColumn(
            "left", remaining_count
        )
    )

    def min_overlap(larger_size: Column, smaller_size: Column) -> Column:
        exact_bound = (larger_size + smaller_size) * (
            threshold / (1 + threshold)
        ) - 1e-9
        return F.when(larger_size < _SIGNATURE_SIZE, exact_bound).otherwise(
            _SIGNATURE_SIZE * threshold / 3
        )

    def select_prefixes(alias: str, unsampled_min_overlap: Column) -> DataFrame:
        in_prefix = F.col("left") >= F.least(
            unsampled_min_overlap, min_overlap(F.lit(_SIGNATURE_SIZE), size)
        )
        return ranked.filter(in_prefix).select(
            "account", F.struct("size", "term", "left").alias(alias)
        )

    larger_prefixes = select_prefixes("one", min_overlap(size, size * threshold))
    smaller_prefixes = select_prefixes("other", min_overlap(size, size))
    pairs = spread_join(
        larger_prefixes, smaller_prefixes, ["account"], rows_per_salt=TERMS_PER_BLOCK
    )
    positional_filter = F.least("one.left", "other.left") >= min_overlap(
        F.col("one.size"), F.col("other.size")
    )
    return distinct_term_pairs(
        pairs.filter((F.col("one") > F.col("other")) & positional_filter)
    )


def audience_overlap(tagged_posts: DataFrame, threshold: float) -> DataFrame:
    """Return the term pairs whose audiences have an estimated Jaccard ``overlap`` of at least ``threshold``.

    Pairs from ``overlap_candidates`` are verified with theta sketches of the full audiences. Pairs whose audience
    sizes differ too much to reach the threshold are pruned first.
    """
    if not 0 < threshold <= 1:
        raise InvalidOption(
            f"the overlap threshold must be above 0 and at most 1, got {threshold}"
        )
    term_accounts = materialize(
        _with_account_hash(tagged_posts).select("term", "account").distinct()
    )
    candidates = overlap_candidates(term_accounts, threshold)
    audience_aggs = F.count("*"), F.theta_sketch_agg("account", _SKETCH_LG_K)
    sketches = materialize(
        term_accounts.groupBy("term").agg(*audience_aggs).toDF("term", "size", "sketch")
    )
    # The pairs are small but expensive to process, so set the partition count to stop AQE from coalescing by size.
    candidates = candidates.repartition(
        tagged_posts.sparkSession.sparkContext.defaultParallelism, "term_a", "term_b"
    )
    for suffix in "ab":
        suffixed_sketches = sketches.toDF(
            *(f"{name}_{suffix}" for name in sketches.columns)
        )
        candidates = lookup_join(candidates, suffixed_sketches, [f"term_{suffix}"])
    size_filtered = candidates.filter(
        F.least("size_a", "size_b") / F.greatest("size_a", "size_b") >= threshold
    )
    intersection_size = F.theta_sketch_estimate(
        F.theta_intersection("sketch_a", "sketch_b")
    )
    size_sum = F.col("size_a") + F.col("size_b")
    pair_stats = materialize(
        size_filtered.select(
            "term_a", "term_b", intersection_size.alias("both"), size_sum.alias("sizes")
        )
    )
    overlap = F.least(F.col("both") / (F.col("sizes") - F.col("both")), F.lit(1.0))
    return pair_stats.select("term_a", "term_b", overlap.alias("overlap")).filter(
        F.col("overlap") >= threshold
    )


def frequent_words(
    posts: DataFrame,
    min_share: float,
    max_error: float,
    sketch_size: int = _WORD_SKETCH_SIZE,
) -> DataFrame:
    """Find the words in at least ``min_share`` of a language's posts, overcounting by at most ``max_error`` of its posts.

    Each task shuffles one sketch per language instead of its full vocabulary. Sketches are merged in two stages so
    that no reducer receives one from every task. The worst-case error depends on the number of words seen, so it is
    checked afterwards, and languages whose posts are too long to meet the bound fall back to an exact count.
    """
    max_items_tracked = int(sketch_size * _WORD_SKETCH_LOAD_FACTOR)
    occurrences = with_normalized_content(posts).select(
        "language",
        F.posexplode_outer(distinct_words(F.col("norm"))).alias("index", "word"),
    )
    is_frequent = F.col("word_posts") >= F.col("total_posts") * (min_share - 1e-12)
    merge_bucket = F.pmod(F.spark_partition_id(), F.lit(_SKETCH_MERGE_BUCKETS))
    partial_sketches = (
        occurrences.withColumn("merger", merge_bucket)
        .groupBy("language", "merger")
        .agg(
            F.count_if(F.coalesce("index", F.lit(0)) == 0).alias("total_posts"),
            F.count("word").alias("seen"),
            F.call_function(
                "approx_top_k_accumulate", F.col("word"), F.lit(max_items_tracked)
            ).alias("sketch"),
        )
    )
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), F.lit(max_items_tracked)
    )
    top_words = F.call_function(
        "approx_top_k_estimate", merged_sketch, F.lit(max_items_tracked)
    ).alias("top")
    estimates = materialize(
        partial_sketches.groupBy("language").agg(
            *sum_aggs("total_posts", "seen"), top_words
        )
    )
    error_bound = F.when(F.col("seen") <= max_items_tracked, 0).otherwise(
        F.col("seen") * (_WORD_ERROR_FACTOR / sketch_size)
    )
    is_accurate = error_bound <= F.col("total_posts") * min(max_error, min_share / 3)

    columns = ["language", "total_posts", "word", "word_posts"]
    counts = (
        estimates.filter(is_accurate)
        .select("language", "total_posts", F.inline("top"))
        .toDF(*columns)
    )
    fallback_languages = estimates.filter(~is_accurate).select(
        "language", "total_posts"
    )
    if not fallback_languages.isEmpty():
        exact_counts = (
            lookup_join(occurrences, fallback_languages, ["language"])
            .groupBy(*columns[:-1])
            .count()
        )
        counts = counts.union(exact_counts)
    return counts.filter(F.col("word").isNotNull() & is_frequent).select(
        "language", "word", "total_posts", "word_posts"
    )


def arrival_lags(posts: DataFrame, percents: Sequence[int]) -> DataFrame:
    """Compute per-language percentiles of ingestion lag (post time to storage time), with a rank error within 0.01%."""
    lag = F.col("stored_ms") - F.col("post_timestamp")
    lag_percentiles = F.percentile_approx(
        lag, [percent / 100 for percent in percents], 10_000
    )
    by_language = posts.filter(F.col("language").isNotNull()).groupBy("language")
    summary = by_language.agg(
        F.count("*").alias("total_posts"), lag_percentiles.alias("lags")
    )
    exploded = summary.select(
        "language", "total_posts", F.posexplode("lags").alias("index", "lag_ms")
    )
    return exploded.select(
        "language",
        F.get(F.lit(list(percents)), "index").alias("pct"),
        "total_posts",
        "lag_ms",
    )


def sample_posts(posts: DataFrame, one_in: int, seed: int = 0) -> DataFrame:
    """Sample about one in ``one_in`` posts by hashing the id, so the result is independent of file layout and retries."""
    if one_in < 1:
        raise InvalidOption(
            f"the sampling rate must be one in 1 or more, got one in {one_in}"
        )
    return posts.filter(F.pmod(F.xxhash64("post_id", F.lit(seed)), F.lit(one_in)) == 0)
