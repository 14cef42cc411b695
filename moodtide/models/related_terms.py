"""Suggest new words used in similar contexts to a watchlist term, such as its plural, nickname or a misspelling."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodtide.models.associations import Passages
from moodtide.operators.joins import lookup_join
from moodtide.operators.ordering import top_per_group
from moodtide.operators.watchlist import Watchlist
from moodtide.sources.workspace import materialize

# Weaker associations are mostly noise, and a single shared context is not enough to make two words similar.
MIN_ASSOCIATION_SCORE = 6.0
MIN_SHARED_CONTEXTS = 2

# Minimum fraction of a word's passages that must contain a term for it to be a context. Excludes generic words.
MIN_CONFIDENCE = 0.05


def _normalized_context_vectors(
    associations: DataFrame, owner: str, context: str
) -> DataFrame:
    """Return an L2-normalized context vector for each value of the ``owner`` column, weighted by ``evidence``."""
    score = F.col("evidence")
    associations = materialize(associations.filter(score >= MIN_ASSOCIATION_SCORE))
    norms = associations.groupBy(owner).agg(
        F.sqrt(F.sum(score * score)).alias("length")
    )
    weight = (score / F.col("length")).alias(f"{owner}_weight")
    return associations.join(norms, owner).select(
        owner, F.col(context).alias("context"), weight
    )


def suggest_related_terms(
    posts: DataFrame, watchlist: Watchlist, limit: int, min_similarity: float
) -> DataFrame:
    """Return each term's most similar words outside the watchlist, by cosine ``similarity`` of context vectors.

    A term's contexts are its associated words. A second pass finds other words associated with those contexts, so a
    term is compared only with words that share a context. The term and the word need not appear in the same post.
    """
    passages = Passages(posts)
    term_associations = passages.term_associations(watchlist).filter(
        F.col("loyalty") >= MIN_CONFIDENCE
    )
    term_vectors = _normalized_context_vectors(
        term_associations, owner="term", context="word"
    )
    contexts = term_vectors.selectExpr("context AS term").distinct()
    word_vectors = _normalized_context_vectors(
        passages.word_associations(contexts), owner="word", context="term"
    )
    candidate_vectors = word_vectors.join(
        watchlist.terms.selectExpr("term AS word"), "word", "left_anti"
    )

    similarity = F.round(F.sum(F.col("term_weight") * F.col("word_weight")), 6)
    similar_words = (
        lookup_join(candidate_vectors, term_vectors, ["context"])
        .filter(~F.array_contains(F.split("term", " "), F.col("word")))
        .groupBy("term", "word")
        .agg(similarity.alias("similarity"), F.count("*").alias("shared_contexts"))
        .filter(
            (F.col("similarity") >= min_similarity)
            & (F.col("shared_contexts") >= MIN_SHARED_CONTEXTS)
        )
    )
    ranked = top_per_group(
        similar_words,
        ["term"],
        [F.desc("similarity"), F.asc("word")],
        limit,
        "suggestion_rank",
    )
    return ranked.select(
        "term",
        "suggestion_rank",
        F.col("word").alias("suggestion"),
        "similarity",
        "shared_contexts",
    )
