"""Author analytics: relevance-weighted scores, top authors, sentiment transitions and mentions.

Posts can be heavily skewed by author, so no step shuffles all of an author's posts to a single task.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodtide.functions.clock import post_day
from moodtide.functions.metrics import (
    polarity,
    polarity_or_null,
    sentiment_sign,
    sum_aggs,
    base_metric_aggs,
)
from moodtide.functions.text import fold_case_and_accents, extract_prefixed_names
from moodtide.operators.ordering import top_per_group
from moodtide.sources.workspace import materialize

DEFAULT_RELEVANCE = 1.0


def weighted_scores(tagged_posts: DataFrame, authors: DataFrame) -> DataFrame:
    """Compute term scores weighted by author relevance, which defaults to 1 when missing or invalid.

    Posts are pre-aggregated by term and author, so each author contributes at most one row per term to the join.
    """
    relevance = F.col("relevance")
    valid_authors = authors.filter(
        (relevance >= 0) & (relevance < float("inf"))
    ).select("nick", "relevance")
    weight = F.coalesce(relevance, F.lit(DEFAULT_RELEVANCE))
    totals = (
        tagged_posts.groupBy("term", "nick")
        .agg(*base_metric_aggs())
        .join(valid_authors, "nick", "left")
        .groupBy("term")
        .agg(
            F.sum("matches").alias("processed_posts"),
            F.sum(weight * F.col("matches")).alias("total_relevance"),
            F.sum(weight * F.col("sentiment_sum")).alias("weighted_sum"),
        )
    )
    return totals.withColumn(
        "result", polarity("weighted_sum", "total_relevance")
    ).drop("weighted_sum")


def top_authors(tagged_posts: DataFrame, limit: int) -> DataFrame:
    """Return each term's top authors by post count, with their share of the term's posts and their polarity."""
    # Compute each term's total as a null-nick row that ranks first, so the posts are scanned only once.
    nick = F.col("nick")
    rollup_nick = F.explode(
        F.when(nick.isNull(), F.array(nick)).otherwise(F.array(nick, F.lit(None)))
    )
    counts = (
        tagged_posts.select("term", "sentiment", rollup_nick.alias("nick"))
        .groupBy("term", "nick")
        .agg(*base_metric_aggs())
    )
    ranked = top_per_group(
        counts,
        ["term"],
        [F.desc("matches"), F.asc_nulls_first("nick")],
        limit + 1,
        "place",
    )
    share = F.col("matches") / F.max("matches").over(Window.partitionBy("term"))
    return ranked.select(
        "term",
        (F.col("place") - 1).alias("author_rank"),
        "nick",
        "matches",
        share.alias("term_share"),
        polarity().alias("polarity"),
    ).filter(nick.isNotNull())


def author_deduplicated_scores(tagged_posts: DataFrame) -> DataFrame:
    """Compute each term's score over all posts and over only the latest post per author and day.

    Posts with a null nick are not deduplicated; each counts as one vote.
    """
    last_sentiment = F.max(F.struct("post_timestamp", "post_id", "sentiment"))[
        "sentiment"
    ]
    daily_metrics = tagged_posts.groupBy("term", "nick", post_day()).agg(
        *base_metric_aggs(), last_sentiment.alias("last_sentiment")
    )
    is_anonymous = F.col("nick").isNull()
    totals = daily_metrics.groupBy("term").agg(
        *sum_aggs("matches", "sentiment_sum"),
        F.sum(F.when(is_anonymous, F.col("matches")).otherwise(1)).alias("votes"),
        F.sum(
            F.when(is_anonymous, F.col("sentiment_sum")).otherwise(
                F.col("last_sentiment")
            )
        ).alias("vote_sum"),
    )
    return totals.select(
        "term",
        F.col("matches").alias("processed_posts"),
        polarity().alias("result"),
        "votes",
        polarity("vote_sum", "votes").alias("vote_result"),
    )


def opinion_changes(tagged_posts: DataFrame, slices: int | None = None) -> DataFrame:
    """Count sentiment sign transitions between an author's consecutive posts on a term, and the authors making them.

    Posts are range-partitioned into ``slices`` partitions of similar size (chosen by Spark by default). A boundary
    may fall within one author's posts, or even within one millisecond. Each partition counts its own transitions and
    records its first and last sign, which are used to derive the transitions across partition boundaries.
    """
    group_cols = ["term", "nick"]
    order_cols = ["post_timestamp", "post_id"]
    # Range partitioning samples its input in an extra pass, so materialize to avoid repeating the text matching.
    post_signs = materialize(
        tagged_posts.filter(F.col("nick").isNotNull()).select(
            *group_cols, *order_cols, sentiment_sign().alias("sign")
        )
    )
    repartition_args = (
        [*group_cols, *order_cols]
        if slices is None
        else [slices, *group_cols, *order_cols]
    )
    partitioned = post_signs.repartitionByRange(*repartition_args).withColumn(
        "slice", F.spark_partition_id()
    )

    signs = (-1, 0, 1)
    transition_types = {
        f"kind_{from_sign + 1}{to_sign + 1}": (from_sign, to_sign)
        for from_sign in signs
        for to_sign in signs
    }
    sign, prev_sign = F.col("sign"), F.col("previous")
    conditions = {
        name: (prev_sign == from_sign) & (sign == to_sign)
        for name, (from_sign, to_sign) in transition_types.items()
    }

    partition_window = Window.partitionBy(*group_cols, "slice").orderBy(*order_cols)
    partition_counts = (
        partitioned.withColumns(
            {
                "previous": F.lag(sign).over(partition_window),
                "is_last": F.lead(sign).over(partition_window).isNull(),
            }
        )
        .groupBy(*group_cols, "slice")
        .agg(
            F.max(F.when(prev_sign.isNull(), sign)).alias("sign"),
            F.max(F.when(F.col("is_last"), sign)).alias("last_sign"),
            *(
                F.count_if(condition).alias(name)
                for name, condition in conditions.items()
            ),
        )
    )
    author_counts = (
        partition_counts.withColumn(
            "previous",
            F.lag("last_sign").over(Window.partitionBy(*group_cols).orderBy("slice")),
        )
        .groupBy(*group_cols)
        .agg(
            *(
                (F.sum(name) + F.count_if(condition)).alias(name)
                for name, condition in conditions.items()
            )
        )
    )
    transitions = F.array(
        *(
            F.struct(
                F.lit(from_sign).alias("from_sign"),
                F.lit(to_sign).alias("to_sign"),
                F.col(name).alias("made"),
            )
            for name, (from_sign, to_sign) in transition_types.items()
        )
    )
    return (
        author_counts.select("term", F.inline(transitions))
        .filter(F.col("made") > 0)
        .groupBy("term", "from_sign", "to_sign")
        .agg(F.sum("made").alias("transitions"), F.count("*").alias("author_count"))
    )


def mention_edges(posts: DataFrame) -> DataFrame:
    """Build the edges of the @mention graph, each with its post count and the polarity of its scored posts."""
    content = F.col("content")
    mentions = posts.filter(F.col("nick").isNotNull() & content.contains("@")).select(
        fold_case_and_accents(F.col("nick")).alias("from_nick"),
        "sentiment",
        F.explode(extract_prefixed_names(content, "@")).alias("to_nick"),
    )
    return (
        mentions.filter(F.col("from_nick") != F.col("to_nick"))
        .groupBy("from_nick", "to_nick")
        .agg(
            F.count("*").alias("post_count"),
            polarity_or_null(F.sum("sentiment"), F.count("sentiment")).alias(
                "polarity"
            ),
        )
    )
