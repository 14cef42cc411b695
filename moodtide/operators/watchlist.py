"""Watchlist loading and term matching against posts."""

from collections import Counter, defaultdict
from collections.abc import Iterable
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodtide.functions.text import (
    contains_term,
    normalize_content,
    word_ngrams,
    split_words,
)
from moodtide.operators.joins import prefilter_by_join_key, lookup_join, spread_join
from moodtide.operators.posts import with_normalized_content
from moodtide.sources.sizing import fits_broadcast
from moodtide.sources.workspace import materialize

INLINE_LIMIT_SETTING = "spark.moodtide.inlineWatchlistEntries"
DEFAULT_INLINE_LIMIT = 2000

_MAX_INLINE_TERM_LENGTH = 1000
_ANCHOR_CHOICES = 8
_HEAD_LENGTH = 6
_LONG_TEXT_LENGTH = 1000


def _normalize_terms(entries: DataFrame) -> DataFrame:
    return entries.select(normalize_content(F.col("term")).alias("term")).filter(
        F.col("term") != ""
    )


def load_terms(entries: DataFrame) -> DataFrame:
    """Normalize and deduplicate raw watchlist terms, counting the source ``entries`` for each."""
    return _normalize_terms(entries).groupBy("term").agg(F.count("*").alias("entries"))


class Watchlist:
    """Normalized words and phrases to match against posts on word boundaries.

    The cost per post does not grow with the list. A short list is inlined into the query plan as a hash set, which
    avoids shuffling posts. A longer list, of any size, is joined to the posts' unigrams and bigrams. List size
    affects only the query plan: the results are the same, and duplicate posts are always preserved.
    """

    def __init__(self, normalized_terms: DataFrame):
        """Wrap a ``term`` column of normalized, non-empty values. Duplicates are allowed."""
        self._entries = normalized_terms.select("term")
        self.terms = self._entries.distinct()

    @classmethod
    def load(cls, entries: DataFrame) -> "Watchlist":
        """Build a watchlist from a raw ``term`` column."""
        return cls(_normalize_terms(entries))

    def tag(self, posts: DataFrame) -> DataFrame:
        """Return one row per post and matching ``term``, regardless of how often the term occurs in the post."""
        posts = with_normalized_content(posts)
        if self._held_terms is not None:
            return posts.withColumn("term", F.explode(self._held_terms))
        if fits_broadcast(self._anchors):
            candidates = _explode_anchors(posts).join(
                F.broadcast(self._anchors), "anchor"
            )
            is_match = (F.col("term") == F.col("anchor")) | contains_term(
                F.col("norm"), F.col("term")
            )
            return candidates.filter(is_match).select(*posts.columns, "term")
        return self._join_terms(posts).select(
            *posts.columns, F.explode("terms").alias("term")
        )

    def with_terms(self, posts: DataFrame) -> DataFrame:
        """Return one row per post that matches any term, with a sorted array of its matching ``terms``."""
        if self._held_terms is None:
            return (
                self._join_terms(with_normalized_content(posts))
                .filter(F.size("terms") > 0)
                .select(*posts.columns, "terms")
            )
        # Drop unmatched posts with explode. Spark would duplicate the whole normalization expression in a filter.
        non_empty_terms = F.filter(
            F.array(F.sort_array(self._held_terms)), lambda terms: F.size(terms) > 0
        )
        return with_normalized_content(posts).select(
            *posts.columns, F.explode(non_empty_terms).alias("terms")
        )

    def tag_substrings(self, posts: DataFrame) -> DataFrame:
        """Return one row per post and ``term`` that occurs as a substring of its text, even inside a word.

        Terms are joined to text positions by prefix, so a text is searched only for terms whose prefix it contains.
        Only the first occurrence of each prefix is kept. That check is cheap for a typical post, and long posts
        are reduced to their distinct prefixes beforehand.
        """
        min_width = min(
            self._entries.agg(F.min(F.length("term"))).first()[0] or 1, _HEAD_LENGTH
        )
        prefix_width = F.when(F.length("term") >= _HEAD_LENGTH, _HEAD_LENGTH).otherwise(
            min_width
        )
        prefixes = self.terms.withColumn("head", F.left("term", prefix_width))
        prefixes = prefixes.withColumn(
            "head_hash", F.xxhash64(F.col("head").cast("binary"), prefix_width)
        )

        width = F.col("width")
        pos = F.col("at")
        segment = F.col("piece")
        distinct_prefixes = F.array_distinct(
            F.regexp_extract_all("norm", F.format_string("(?=(.{%d}))", width), 1)
        )
        segments = F.when(
            F.octet_length("norm") > _LONG_TEXT_LENGTH, distinct_prefixes
        ).otherwise(F.array("norm"))
        # If the text were nullable, Spark would normalize it a second time just for the null check.
        normalized_posts = with_normalized_content(posts).fillna("", ["norm"])
        probes = (
            normalized_posts.withColumn(
                "width", F.explode(F.lit(sorted({min_width, _HEAD_LENGTH})))
            )
            .withColumn("piece", F.explode(segments))
            .withColumn(
                "at",
                F.explode(
                    F.sequence(
                        F.lit(1),
                        F.greatest(F.lit(1), F.octet_length(segment) - width + 1),
                    )
                ),
            )
            # Normalized text is ASCII, so slice by byte offset to avoid scanning the preceding characters.
            .withColumn(
                "head_hash",
                F.xxhash64(F.substring(segment.cast("binary"), pos, width), width),
            )
        )
        is_first = F.instr(segment, F.col("head")) == pos
        matches = lookup_join(probes, prefixes, ["head_hash"]).filter(
            is_first & F.contains("norm", "term")
        )
        return matches.select(*normalized_posts.columns, "term")

    @cached_property
    def _held_terms(self) -> Column | None:
        """An array column of the terms matched in ``norm``, or None if the list is empty or too large to inline."""
        limit = int(
            self._entries.sparkSession.conf.get(
                INLINE_LIMIT_SETTING, str(DEFAULT_INLINE_LIMIT)
            )
        )
        inlinable_term = F.when(
            F.length("term") <= _MAX_INLINE_TERM_LENGTH, F.col("term")
        )
        terms = [
            term for (term,) in self._entries.select(inlinable_term).take(limit + 1)
        ]
        if not terms or len(terms) > limit or None in terms:
            return None
        return _find_terms_in_normalized_content(sorted(set(terms)))

    @cached_property
    def _anchors(self) -> DataFrame:
        """Each term with its ``anchor``, the unigram or bigram used as the join key against posts.

        Any bigram would be correct, since candidates are verified against the full phrase. Each phrase uses the
        least common of its first few bigrams, so that a key like "of the" does not fan out to thousands of phrases.
        """
        words = F.col("parts")
        ngrams = F.when(F.size(words) == 1, words).otherwise(
            F.slice(word_ngrams(words, 2), 1, _ANCHOR_CHOICES)
        )
        candidates = self.terms.withColumn("parts", F.split("term", " ")).select(
            "term", F.explode(ngrams).alias("anchor")
        )
        anchor_counts = candidates.groupBy("anchor").agg(F.count("*").alias("uses"))
        rarest_anchor = F.min(F.struct("uses", "anchor"))["anchor"].alias("anchor")
        return materialize(
            candidates.join(anchor_counts, "anchor").groupBy("term").agg(rarest_anchor)
        )

    def _join_terms(self, posts: DataFrame) -> DataFrame:
        """Return the posts that contain a term's anchor, with a sorted array of verified matching ``terms``.

        The anchor join carries a hash of the text instead of the text itself. The text is shuffled at most once,
        to be verified against all of its candidate terms together.
        """
        posts = posts.withColumn("text_key", F.unhex(F.sha2("norm", 256)))
        probes = prefilter_by_join_key(
            _explode_anchors(posts).select("text_key", "anchor"),
            self._anchors,
            ["anchor"],
        )
        joined = spread_join(materialize(probes.distinct()), self._anchors, ["anchor"])
        candidates = materialize(
            joined.groupBy("text_key").agg(
                F.sort_array(F.collect_list("term")).alias("terms")
            )
        )
        matched_terms = F.filter(
            "terms", lambda term: contains_term(F.col("norm"), term)
        )
        return lookup_join(posts, candidates, ["text_key"]).withColumn(
            "terms", matched_terms
        )


def _explode_anchors(posts: DataFrame) -> DataFrame:
    """Return one row per post and distinct unigram or bigram (``anchor``), excluding any equal to the whole text."""
    words = F.col("parts")
    return (
        posts.withColumn("parts", split_words(F.col("norm")))
        # Exploding a plain column uses codegen. An interpreted explode would copy the text for every word.
        .withColumn(
            "anchors",
            F.array_except(F.concat(words, word_ngrams(words, 2)), F.array("norm")),
        ).select(*posts.columns, F.explode_outer("anchors").alias("anchor"))
    )


def _to_sql_literals(values: Iterable[str]) -> str:
    return ", ".join(
        "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'" for value in values
    )


def _find_terms_in_normalized_content(terms: list[str]) -> Column:
    """Match the words of ``norm`` by set lookup. A phrase is checked only if its least common word is present."""
    word_counts = Counter(word for term in terms for word in set(term.split(" ")))
    terms_by_anchor = defaultdict(list)
    for term in terms:
        terms_by_anchor[
            min(term.split(" "), key=lambda word: (word_counts[word], -len(word)))
        ].append(term)
    phrases = {
        word: group for word, group in terms_by_anchor.items() if group != [word]
    }

    candidates_sql = f"array_distinct(filter(split(norm, ' '), word -> word IN ({_to_sql_literals(terms_by_anchor)})))"
    if phrases:
        map_args = ", ".join(
            f"{_to_sql_literals([word])}, array({_to_sql_literals(group)})"
            for word, group in phrases.items()
        )
        expand_sql = f"word -> IF(word IN ({_to_sql_literals(phrases)}), map({map_args})[word], array(word))"
        candidates_sql = f"flatten(transform({candidates_sql}, {expand_sql}))"
    norm = F.col("norm")
    return F.filter(
        F.expr(candidates_sql),
        lambda term: (term != norm) & (~term.contains(" ") | contains_term(norm, term)),
    )


def compute_term_coverage(posts: DataFrame, watchlist: Watchlist) -> DataFrame:
    """Count the posts with whole-word, substring and exact matches per term, including terms with no matches."""
    is_word_match = contains_term(F.col("norm"), F.col("term"))
    match_timestamp = F.when(is_word_match, F.col("post_timestamp"))
    counts = (
        watchlist.tag_substrings(posts)
        .groupBy("term")
        .agg(
            F.count_if(is_word_match).alias("word_posts"),
            F.count("*").alias("substring_posts"),
            F.count_if(F.col("norm") == F.col("term")).alias("bare_posts"),
            F.min(match_timestamp).alias("first_ms"),
            F.max(match_timestamp).alias("last_ms"),
        )
    )
    return watchlist.terms.join(counts, "term", "left").fillna(
        0, ["word_posts", "substring_posts", "bare_posts"]
    )
