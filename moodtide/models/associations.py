"""Word co-occurrence statistics shared by topic discovery and term suggestions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodtide.functions.text import split_words
from moodtide.operators.joins import lookup_join
from moodtide.operators.posts import with_normalized_content
from moodtide.operators.vocabulary import ANY_WORD, words_and_any
from moodtide.operators.watchlist import Watchlist
from moodtide.sources.workspace import materialize

PASSAGE_WORDS = 30

# Two words are associated if they co-occur in at least this many passages, with at least this lift over chance.
MIN_COOCCURRENCES = 3
MIN_LIFT = 2.0


class Passages:
    """Posts split into short passages, which serve as the windows for counting word co-occurrences.

    A typical post is one passage. A long post is split into several, so all of it is used and the cost stays linear
    in its length. Texts are deduplicated, because a heavily copied post would otherwise associate all of its words.

    Every association method returns rows of a ``term``, an associated ``word`` and the word's ``passages`` count.
    Lift is the word's share of the word positions around the term divided by its share of all positions, so words
    do not appear related just because they occur in long passages. ``evidence`` is the log-likelihood ratio of the
    co-occurrence count against chance, and is high only for associations that are both strong and frequent.
    ``loyalty`` is the confidence: the fraction of the word's passages that contain the term.
    """

    def __init__(self, posts: DataFrame):
        self.posts = materialize(
            with_normalized_content(posts).select("post_id", "sentiment", "norm")
        )
        self._texts = materialize(self.posts.select("norm").distinct())
        starts = F.sequence(
            F.lit(1), F.greatest(F.size("parts"), F.lit(1)), F.lit(PASSAGE_WORDS)
        )
        chunks = F.transform(
            starts, lambda start: F.slice("parts", start, PASSAGE_WORDS)
        )
        passages = self._texts.withColumn("parts", split_words(F.col("norm"))).select(
            F.explode(chunks).alias("passage")
        )
        self._passages = passages.select(
            F.array_union("passage", F.array(F.lit(ANY_WORD))).alias("words")
        )

        occurrences = self._passages.select(F.explode_outer("words").alias("word"))
        counts = materialize(
            occurrences.groupBy("word").agg(F.count("*").alias("passages"))
        )
        self.count, self._places = (
            total or 1
            for total in counts.agg(F.max("passages"), F.sum("passages")).first()
        )
        self.word_counts = counts.filter(F.col("word") != ANY_WORD)

    def word_associations(self, anchors: DataFrame) -> DataFrame:
        """Return the words associated with each single-word ``term`` in ``anchors``."""
        exploded = self._passages.withColumn("term", F.explode_outer("words"))
        anchor_passages = lookup_join(
            exploded, materialize(anchors), ["term"], "left_semi"
        )
        return self._associations(_count_cooccurrences(anchor_passages, F.col("words")))

    def mutual_associations(self, anchors: DataFrame) -> DataFrame:
        """Return the ``word_associations`` whose word is also an anchor, counting each pair once to halve the cost."""
        anchors = materialize(anchors)
        sorted_words = self._passages.select(F.sort_array("words").alias("words"))
        exploded = sorted_words.select(
            "words", F.posexplode_outer("words").alias("earlier", "term")
        )
        anchor_passages = lookup_join(exploded, anchors, ["term"], "left_semi")
        # Pair a term only with words that sort before it. ``ANY_WORD`` always does, so the term's totals are complete.
        pair_counts = _count_cooccurrences(
            anchor_passages, F.slice("words", 1, F.col("earlier"))
        )
        reversed_counts = pair_counts.withColumns(
            {"term": F.col("word"), "word": F.col("term")}
        )
        return self._associations(pair_counts.union(reversed_counts)).join(
            anchors.toDF("word"), "word", "left_semi"
        )

    def term_associations(self, watchlist: Watchlist) -> DataFrame:
        """Return the words associated with each watchlist term, matched on full texts so phrases are never split."""
        is_short = F.size(F.split("norm", " ", PASSAGE_WORDS + 1)) <= PASSAGE_WORDS
        contexts = F.when(is_short, F.array("norm")).otherwise(
            _context_windows(F.col("norm"), F.col("term"))
        )
        term_contexts = watchlist.tag(self._texts).select(
            "term", F.explode(contexts).alias("norm")
        )
        return self._associations(
            _count_cooccurrences(
                term_contexts.withColumn("words", words_and_any()), F.col("words")
            )
        )

    def _associations(self, cooccurrences: DataFrame) -> DataFrame:
        totals = cooccurrences.filter(F.col("word") == ANY_WORD).select(
            "term", "places"
        )
        lift = (F.col("shared") / F.col("places")) / (F.col("passages") / self._places)
        score = F.col("shared") * (F.log(lift) - 1 + 1 / lift)
        confidence = F.least(F.col("shared") / F.col("passages"), F.lit(1.0)).cast(
            "decimal(7, 6)"
        )
        return (
            lookup_join(cooccurrences.drop("places"), totals, ["term"])
            .join(self.word_counts, "word")
            .filter(
                (lift >= MIN_LIFT)
                & ~F.array_contains(F.split("term", " "), F.col("word"))
            )
            .select(
                "term",
                "word",
                "passages",
                confidence.alias("loyalty"),
                score.alias("evidence"),
            )
        )


def _count_cooccurrences(term_passages: DataFrame, context_words: Column) -> DataFrame:
    """Count the passages each ``term`` shares with each context word, and sum the sizes of those passages."""
    pairs = term_passages.select(
        "term", F.size("words").alias("size"), context_words.alias("partners")
    )
    pairs = pairs.select("term", "size", F.explode_outer("partners").alias("word"))
    counts = pairs.groupBy("term", "word").agg(
        F.count("*").alias("shared"), F.sum("size").alias("places")
    )
    return materialize(counts.filter(F.col("shared") >= MIN_COOCCURRENCES))


def _context_windows(normalized_text: Column, term: Column) -> Column:
    """Return up to half a passage of words on each side of every term occurrence, stopping at adjacent occurrences."""
    space = F.lit(" ")
    half_window = PASSAGE_WORDS // 2

    def build_windows(gaps: Column) -> Column:
        def build_window(after: Column, index: Column) -> Column:
            before = F.substring_index(F.get(gaps, index), " ", -half_window)
            return F.concat(before, space, F.substring_index(after, " ", half_window))

        return F.array_distinct(
            F.transform(F.slice(gaps, 2, F.size(gaps)), build_window)
        )

    # Normalized text has no newlines, so they are safe delimiters. Binding the gaps in a lambda evaluates them once.
    delimited = F.replace(
        F.concat(space, normalized_text, space),
        F.concat(space, term, space),
        F.lit("\n"),
    )
    return F.flatten(F.transform(F.array(F.split(delimited, "\n")), build_windows))
