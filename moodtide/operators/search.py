"""Search posts by keyword or pattern, for a single query or a table of requests.

A query is normalized and then treated as a Java regular expression that may match anywhere in a normalized post, so
"spark" also matches "sparkling". The empty query matches every post.
"""

import re
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import islice
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from moodtide import options
from moodtide.functions.text import (
    fold_case_and_accents,
    is_valid_pattern,
    normalize_query,
    query_pattern,
    sql_string_literal,
)
from moodtide.operators.joins import interval_join
from moodtide.operators.posts import drop_incomplete, with_normalized_content
from moodtide.operators.watchlist import Watchlist

MONITOR_MODE = 1

# Maximum number of searches inlined in one query plan. Additional searches need another pass over the posts.
SEARCHES_PER_PASS = 200

# Matches patterns with no regex metacharacters, which can be treated as literal text.
_PLAIN_PATTERN = "[a-z0-9_ @-]*"

_REQUEST_DEFAULTS = {
    "job_id": options.DEFAULT_JOB_ID,
    "search_query": options.DEFAULT_QUERY,
    "language": options.DEFAULT_LANGUAGE,
    "start_timestamp": options.DEFAULT_START_MS,
    "stop_timestamp": options.DEFAULT_STOP_MS,
    "window_size": options.DEFAULT_WINDOW_MS,
    "job_tag": options.DEFAULT_JOB_TAG,
}


class Search(NamedTuple):
    """A validated query: the normalized term used for storage and counting, and its regex pattern."""

    term: str
    pattern: str

    @classmethod
    def parse(cls, spark: SparkSession, query: str) -> "Search":
        """Normalize a raw query with the same expressions used on tables, and reject it if its pattern is invalid."""
        term = normalize_query(F.lit(query))
        pattern = query_pattern(term)
        *fields, is_valid = (
            spark.sql("VALUES (0)")
            .select(term, pattern, is_valid_pattern(pattern))
            .first()
        )
        if not is_valid:
            raise options.InvalidOption(
                f"the query {query!r} becomes {fields[1]!r}, an invalid regular expression"
            )
        return cls(*fields)

    def found(self) -> Column:
        """Return the match predicate on ``norm``. An empty pattern is always true, so Spark skips normalization."""
        return F.col("norm").rlike(self.pattern) if self.pattern else F.lit(True)

    def possible(self) -> Column:
        """Return a prefilter on raw ``content`` that has no false negatives and is much cheaper than normalization.

        After case and accent folding, normalization only replaces text with spaces, so every word of a matching
        literal query is already present in the folded content.
        """
        if not self.pattern or not re.fullmatch(_PLAIN_PATTERN, self.pattern):
            return F.lit(True)
        return fold_case_and_accents(F.col("content")).contains(
            max(self.pattern.split(" "), key=len)
        )


def _prefilter_posts(posts: DataFrame, searches: Sequence[Search]) -> DataFrame:
    return with_normalized_content(
        posts.filter(
            reduce(or_, (search.possible() for search in searches), F.lit(False))
        )
    )


def match_search(posts: DataFrame, search: Search) -> DataFrame:
    """Return the posts that match a parsed search."""
    return (
        _prefilter_posts(posts, [search]).filter(search.found()).select(posts.columns)
    )


def match_query(posts: DataFrame, query: str) -> DataFrame:
    """Return the posts that match a raw query string."""
    return match_search(posts, Search.parse(posts.sparkSession, query))


def match_searches(posts: DataFrame, searches: Sequence[Search]) -> DataFrame:
    """Return one row per post and matching ``search_query``, in a single pass over the posts."""
    matched_terms = F.array(
        *(
            F.when(search.found(), F.lit(search.term))
            for search in dict.fromkeys(searches)
        )
    )
    exploded = _prefilter_posts(posts, searches).withColumn(
        "search_query", F.explode(matched_terms)
    )
    return exploded.filter(F.col("search_query").isNotNull())


def resolve_requests(requests: DataFrame) -> DataFrame:
    """Apply defaults to each request, and add its ``job`` type and validation ``status``."""
    with_defaults = requests.withColumns(
        {
            name: F.coalesce(name, F.lit(value))
            for name, value in _REQUEST_DEFAULTS.items()
        }
    )
    is_monitor = F.col("exec_mode").eqNullSafe(MONITOR_MODE)
    status = (
        F.when(is_monitor, "ok")
        .when(F.col("window_size") <= 0, "bad_window")
        .when(~is_valid_pattern(query_pattern(F.col("search_query"))), "bad_pattern")
        .otherwise("ok")
    )
    return with_defaults.withColumn(
        "search_query", normalize_query(F.col("search_query"))
    ).select(
        "request_id",
        F.when(is_monitor, "monitor").otherwise("report").alias("job"),
        *_REQUEST_DEFAULTS,
        status.alias("status"),
    )


def filter_runnable_reports(resolved_requests: DataFrame) -> DataFrame:
    """Return the resolved report requests that passed validation."""
    return resolved_requests.filter(
        (F.col("job") == "report") & (F.col("status") == "ok")
    )


def rejected_requests(resolved_requests: DataFrame) -> DataFrame:
    """Return the resolved requests that failed validation; ``status`` identifies the invalid option."""
    return resolved_requests.filter(F.col("status") != "ok")


def match_requests(posts: DataFrame, runnable_requests: DataFrame) -> DataFrame:
    """Return one row per complete post and matching request, with the request's ``start_ms`` and ``window_size``.

    Each post is evaluated once per distinct search in its language, however many requests share that search, and
    only the matches are joined to the requests.
    """
    requests = runnable_requests.select(
        "request_id",
        "language",
        "window_size",
        F.col("start_timestamp").alias("start_ms"),
        F.col("stop_timestamp").alias("stop_ms"),
        query_pattern(F.col("search_query")).alias("pattern"),
    )
    passes = _iter_search_passes(
        with_normalized_content(drop_incomplete(posts)), requests
    )
    matches = reduce(lambda acc, df: acc.unionByName(df), passes)
    return interval_join(matches, requests, ["language", "pattern"]).drop("pattern")


def _iter_search_passes(posts: DataFrame, requests: DataFrame) -> Iterator[DataFrame]:
    """Yield one DataFrame per pass over the posts; their union has one row per post and matching ``pattern``.

    Patterns are inlined as literals in the plan, so the JVM compiles each once. If there are too many for one pass,
    plain keywords are matched with a join, whose cost per post does not grow with the number of keywords.
    """
    searches = requests.groupBy("language", "pattern").agg(
        F.min("start_ms"), F.max("stop_ms")
    )
    if len(first_batch := searches.take(SEARCHES_PER_PASS + 1)) <= SEARCHES_PER_PASS:
        yield _match_literals(posts, first_batch)
        return
    is_keyword = F.col("pattern").rlike(rf"\A{_PLAIN_PATTERN}\z") & (
        F.col("pattern") != ""
    )
    keywords = Watchlist(
        requests.filter(is_keyword).select(F.col("pattern").alias("term"))
    )
    yield keywords.tag_substrings(posts).withColumnRenamed("term", "pattern")
    regex_searches = searches.filter(~is_keyword).toLocalIterator()
    while batch := list(islice(regex_searches, SEARCHES_PER_PASS)):
        yield _match_literals(posts, batch)


def _match_literals(posts: DataFrame, searches: Sequence[Row]) -> DataFrame:
    match_exprs = (
        f"IF(language = {sql_string_literal(language)} AND post_timestamp BETWEEN {start_ms}L AND {stop_ms}L"
        f" AND {'contains' if re.fullmatch(_PLAIN_PATTERN, pattern) else 'rlike'}(norm, {sql_string_literal(pattern)}),"
        f" {sql_string_literal(pattern)}, NULL)"
        for language, pattern, start_ms, stop_ms in searches
    )
    matched_patterns = F.expr(f"array_compact(array({', '.join(match_exprs)}))").cast(
        "array<string>"
    )
    language_filter = F.col("language").isin(
        sorted({search.language for search in searches})
    )
    return posts.filter(language_filter).withColumn(
        "pattern", F.explode(matched_patterns)
    )
