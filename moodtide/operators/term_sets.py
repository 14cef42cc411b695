"""Term co-occurrence analysis: pairs, frequent itemsets and topics.

All three start from baskets, the distinct sets of terms found in posts. Posts with the same set are aggregated
before any combinations are generated, so the cost scales with the number of baskets rather than posts.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodtide.functions.metrics import polarity, sum_aggs, base_metric_aggs
from moodtide.graph.components import connected_components
from moodtide.operators.joins import lookup_join
from moodtide.operators.watchlist import Watchlist
from moodtide.options import InvalidOption
from moodtide.sources.workspace import materialize

_WEIGHT_COLUMNS = ("matches", "sentiment_sum")


def count_baskets(posts: DataFrame, watchlist: Watchlist) -> DataFrame:
    """Return one row per distinct sorted ``terms`` array, with a basket ID, post count and sentiment sum."""
    baskets = watchlist.with_terms(posts).groupBy("terms").agg(*base_metric_aggs())
    return materialize(
        baskets.select(
            F.monotonically_increasing_id().alias("basket"), "terms", *_WEIGHT_COLUMNS
        )
    )


def _init_empty_itemsets(baskets: DataFrame) -> DataFrame:
    return baskets.select(
        F.array().cast("array<string>").alias("members"),
        F.col("terms").alias("later"),
        *_WEIGHT_COLUMNS,
    )


def _extend_itemsets(itemsets: DataFrame) -> DataFrame:
    """Extend each itemset by one term, using only later terms in its basket to avoid generating duplicates."""
    return itemsets.select("*", F.posexplode("later").alias("index", "term")).select(
        F.array_append("members", F.col("term")).alias("members"),
        F.slice("later", F.col("index") + 2, F.size("later")).alias("later"),
        *_WEIGHT_COLUMNS,
    )


def count_term_pairs(baskets: DataFrame) -> DataFrame:
    """Return each co-occurring term pair with ``shared_posts``, ``either_posts`` and the shared posts' polarity."""
    singletons = _extend_itemsets(_init_empty_itemsets(baskets))
    first_term = F.col("members")[0]
    second_term = F.col("members")[1]
    term_totals = singletons.groupBy(first_term).agg(F.sum("matches"))
    pairs = (
        _extend_itemsets(singletons)
        .groupBy(first_term.alias("term_a"), second_term.alias("term_b"))
        .agg(*sum_aggs(*_WEIGHT_COLUMNS))
    )
    return (
        pairs.join(term_totals.toDF("term_a", "posts_a"), "term_a")
        .join(term_totals.toDF("term_b", "posts_b"), "term_b")
        .select(
            "term_a",
            "term_b",
            F.col("matches").alias("shared_posts"),
            (F.col("posts_a") + F.col("posts_b") - F.col("matches")).alias(
                "either_posts"
            ),
            polarity().alias("polarity"),
        )
    )


def find_frequent_itemsets(
    baskets: DataFrame, max_size: int, min_posts: int, support_denominator: int
) -> DataFrame:
    """Return the itemsets of two to ``max_size`` terms that meet the minimum support.

    An itemset must occur in at least ``min_posts`` posts and at least ``1 / support_denominator`` of matched posts.
    Itemsets grow one term at a time and only frequent ones are extended (Apriori pruning), which avoids
    enumerating every combination for a post with many terms.
    """
    if max_size < 2:
        raise InvalidOption(
            f"a set has at least two terms, got a maximum of {max_size}"
        )
    matched_post_count = baskets.agg(*sum_aggs("matches")).first()[0]
    min_support = max(
        min_posts, (matched_post_count + support_denominator - 1) // support_denominator
    )

    itemsets = _init_empty_itemsets(baskets)
    levels = []
    for size in range(1, max_size + 1):
        if levels:
            itemsets = lookup_join(
                itemsets, levels[-1].select("term_set"), ["term_set"], "left_semi"
            )
        itemsets = _extend_itemsets(itemsets).withColumn(
            "term_set", F.array_join("members", "|")
        )
        counts = (
            itemsets.groupBy("term_set")
            .agg(*sum_aggs(*_WEIGHT_COLUMNS))
            .filter(F.col("matches") >= min_support)
        )
        counts = counts.withColumn("set_size", F.lit(size))
        levels.append(materialize(counts) if size < max_size else counts)
    return reduce(DataFrame.unionByName, levels[1:]).select(
        "term_set",
        "set_size",
        F.col("matches").alias("shared_posts"),
        polarity().alias("polarity"),
    )


def group_terms_by_topic(
    baskets: DataFrame, min_posts: int, jaccard_denominator: int
) -> DataFrame:
    """Return each term with its topic, and the topic's size, post count and polarity.

    Two terms share an edge if they co-occur in at least ``min_posts`` posts and their Jaccard similarity is at
    least ``1 / jaccard_denominator``. A topic is a connected component, named after its lexicographically first term.
    """
    shared_posts = F.col("shared_posts")
    edges = count_term_pairs(baskets).filter(
        (shared_posts >= min_posts)
        & (jaccard_denominator * shared_posts >= F.col("either_posts"))
    )
    components = connected_components(
        edges.select(F.col("term_a").alias("src"), F.col("term_b").alias("dst"))
    )
    basket_terms = baskets.withColumn("term", F.explode("terms"))
    topics = materialize(
        basket_terms.select("term")
        .distinct()
        .join(components, F.col("term") == F.col("name"), "left")
        .select(
            "term",
            F.coalesce("group", "term").alias("topic"),
            F.coalesce("group_size", F.lit(1)).alias("topic_size"),
        )
    )
    topic_totals = (
        lookup_join(basket_terms.drop("terms"), topics, ["term"])
        .select("topic", "basket", *_WEIGHT_COLUMNS)
        .distinct()
        .groupBy("topic")
        .agg(*sum_aggs(*_WEIGHT_COLUMNS))
    )
    return topics.join(topic_totals, "topic").select(
        "term",
        "topic",
        "topic_size",
        F.col("matches").alias("topic_posts"),
        polarity().alias("topic_polarity"),
    )
