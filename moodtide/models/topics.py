"""Topic discovery from post text, without a watchlist or a predefined number of topics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodtide.functions.metrics import polarity, base_metric_aggs
from moodtide.graph.components import connected_components
from moodtide.models.associations import MIN_COOCCURRENCES, Passages
from moodtide.operators.joins import lookup_join
from moodtide.operators.ordering import top_per_group
from moodtide.operators.vocabulary import ANY_WORD, words_and_any
from moodtide.sources.workspace import materialize

# About one in a million word pairs reaches this score by chance.
MIN_ASSOCIATION_SCORE = 12.0

# Minimum fraction of a word's passages that must contain an anchor for the two to be linked. Excludes generic words.
MIN_CONFIDENCE = 0.2

# Label for posts without a topic. Words never contain parentheses, so it cannot collide with a real topic.
UNASSIGNED_TOPIC = "(none)"


def assign_word_topics(passages: Passages, max_share: float) -> DataFrame:
    """Return each ``word`` that has a ``topic``, with its ``passages`` and its confidence (``loyalty``) for its anchor.

    Each word is linked to its most strongly associated anchor, and topics are the connected components of that graph
    (first-neighbour clustering). Even a rare word can be an anchor if its associations score high enough. Only
    words in more than ``max_share`` of the passages are treated as stop words.
    """
    passage_share = F.col("passages") / passages.count
    anchors = passages.word_counts.filter(
        (F.col("passages") >= MIN_COOCCURRENCES) & (passage_share <= max_share)
    )
    is_significant = (F.col("evidence") >= MIN_ASSOCIATION_SCORE) & (
        F.col("loyalty") >= MIN_CONFIDENCE
    )
    associations = passages.mutual_associations(
        anchors.selectExpr("word AS term")
    ).filter(is_significant)
    strongest = associations.groupBy("word", "passages").agg(
        F.max(F.struct("evidence", "term", "loyalty")).alias("tie")
    )
    edges = materialize(strongest.select("word", "passages", "tie.*"))
    components = connected_components(edges.selectExpr("word AS src", "term AS dst"))
    return edges.drop("term").join(
        components.selectExpr("name AS word", "`group` AS topic"), "word"
    )


def discover_topics(
    posts: DataFrame, num_top_words: int, max_share: float
) -> DataFrame:
    """Return one row per topic, named after its most frequent word, with its top words, post counts and polarity.

    Each post is counted once, under the topic with the highest total confidence (``loyalty``) over its words. Posts
    with no topic words are counted under ``UNASSIGNED_TOPIC``, so the rows sum to the total number of posts.
    """
    passages = Passages(posts)
    word_topics = materialize(assign_word_topics(passages, max_share))

    post_words = passages.posts.select(
        "post_id", "sentiment", F.explode(words_and_any()).alias("word")
    )
    topic_metrics = (
        lookup_join(post_words, word_topics.drop("passages"), ["word"], "left")
        .filter(F.isnotnull("topic") | (F.col("word") == ANY_WORD))
        .repartition("post_id")
        .groupBy("post_id", "sentiment", "topic")
        .agg(F.sum("loyalty").alias("votes"))
        .groupBy("post_id", "sentiment")
        .agg(F.max(F.struct("votes", "topic"))["topic"].alias("topic"))
        .groupBy("topic")
        .agg(*base_metric_aggs())
    )
    top_words = top_per_group(
        word_topics,
        ["topic"],
        [F.desc("passages"), F.asc("word")],
        num_top_words,
        "place",
    )
    top_word_lists = top_words.groupBy("topic").agg(
        F.sort_array(F.collect_list(F.struct("place", "word"))).alias("leaders")
    )
    return topic_metrics.join(top_word_lists, "topic", "left").select(
        F.coalesce(F.col("leaders.word")[0], F.lit(UNASSIGNED_TOPIC)).alias("topic"),
        F.concat_ws(" ", "leaders.word").alias("leading_words"),
        "matches",
        "pos_matches",
        "neg_matches",
        polarity().alias("polarity"),
    )
