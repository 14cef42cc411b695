"""Joins that handle skewed keys. Supported join types are "inner", "left", "left_semi" and "left_anti"."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    MapType,
    StructType,
    VariantType,
)

from moodtide.functions.clock import truncating_div
from moodtide.operators.posts import filter_by_time_range
from moodtide.sources.sizing import fits_broadcast
from moodtide.sources.workspace import materialize

ROWS_PER_SALT = 10_000

# Types that Spark's hash functions do not support.
UNHASHABLE_TYPES = (MapType, VariantType)

# Target number of terms per join key and task in self-joins that generate term pairs.
TERMS_PER_BLOCK = 64

# Keys outside the top N by row count hold too small a share of the rows to need salting.
_MAX_HOT_KEYS = 10_000
_MAX_SALTS = 4096

_BITMAP_WORDS = 2**20
_MIN_CELL_BUDGET = 2**14


def columns_excluding_types(
    rows: DataFrame, *excluded_types: type[DataType]
) -> list[str]:
    """Return the names of the columns that contain none of the given types, at any nesting depth."""

    def contains_excluded_type(data_type: DataType) -> bool:
        if isinstance(data_type, StructType):
            return any(contains_excluded_type(field.dataType) for field in data_type)
        return (
            contains_excluded_type(data_type.elementType)
            if isinstance(data_type, ArrayType)
            else isinstance(data_type, excluded_types)
        )

    return [
        field.name
        for field in rows.schema
        if not contains_excluded_type(field.dataType)
    ]


def _add_salt(rows: DataFrame, on: Sequence[str], num_salts: Column) -> DataFrame:
    """Add a ``salt`` column. It is a hash rather than a random number, so retried tasks partition rows identically.

    Doubles are excluded from the hash because a recomputed sum may differ in its last digit. Types that Spark
    cannot hash are also excluded.
    """
    stable_cols = columns_excluding_types(rows, DoubleType, *UNHASHABLE_TYPES)
    hash_cols = (
        ["post_id"] if "post_id" in stable_cols and "post_id" not in on else stable_cols
    )
    return rows.withColumn(
        "salt", F.pmod(F.xxhash64(*hash_cols), num_salts).cast("int")
    )


def _replicate_per_salt(table: DataFrame, num_salts: Column) -> DataFrame:
    return table.withColumn("salt", F.explode(F.sequence(F.lit(0), num_salts - 1)))


class HotKeys:
    """Detect skewed join keys by row count and determine how many salts each needs."""

    def __init__(self, rows: DataFrame, on: Sequence[str], rows_per_salt: int):
        self._on = list(on)
        counts = rows.groupBy(*on).count().filter(F.col("count") > rows_per_salt)
        num_salts = (
            F.least(F.ceil(F.col("count") / rows_per_salt), F.lit(_MAX_SALTS))
            .cast("int")
            .alias("salts")
        )
        self._salts = materialize(
            counts.orderBy(F.desc("count")).limit(_MAX_HOT_KEYS).select(*on, num_salts)
        )
        self.found = not self._salts.isEmpty()

    def spread(self, rows: DataFrame) -> DataFrame:
        """Assign each row one of its key's salts. Keys that are not hot have a single salt."""
        return _add_salt(self._with_salts(rows), self._on, F.col("salts")).drop("salts")

    def repeat(self, table: DataFrame) -> DataFrame:
        """Replicate each row once per salt of its key."""
        return _replicate_per_salt(self._with_salts(table), F.col("salts")).drop(
            "salts"
        )

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split the rows into those with a hot key and the rest."""
        hot_keys = F.broadcast(self._salts)
        return rows.join(hot_keys, self._on, "left_semi"), rows.join(
            hot_keys, self._on, "left_anti"
        )

    def _with_salts(self, rows: DataFrame) -> DataFrame:
        return rows.join(F.broadcast(self._salts), self._on, "left").fillna(
            1, ["salts"]
        )


def spread_join(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    rows_per_salt: int | None = None,
) -> DataFrame:
    """Join ``rows``, which should be cheap to rescan, to a table that may be equally large, salting only the hot keys.

    If a key is skewed on both sides, lower ``rows_per_salt`` to split its output into smaller blocks.
    """
    hot_keys = HotKeys(rows, on, min(rows_per_salt or ROWS_PER_SALT, ROWS_PER_SALT))
    if not hot_keys.found:
        return rows.join(table, list(on), how)
    return (
        hot_keys.spread(rows)
        .join(hot_keys.repeat(table), [*on, "salt"], how)
        .drop("salt")
    )


def distinct_term_pairs(pairs: DataFrame) -> DataFrame:
    """Return the distinct term pairs from the ``one`` and ``other`` structs, ordered so that ``term_a`` sorts first."""
    term_cols = "one.term", "other.term"
    return pairs.select(
        F.least(*term_cols).alias("term_a"), F.greatest(*term_cols).alias("term_b")
    ).distinct()


def _bitmap_join(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Semi- or anti-join ``rows`` against a fixed-size bitmap of the table's hashed join keys."""
    key_hash = F.xxhash64(*on)
    word_index = F.pmod(F.shiftright(key_hash, 6), F.lit(_BITMAP_WORDS))
    bit_index = F.pmod(key_hash, F.lit(64)).cast("int")
    mask = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index)
    keys = table.select(
        *(F.col(name).try_cast(rows.schema[name].dataType).alias(name) for name in on)
    )
    bitmap = keys.groupBy(word_index.alias("filter_word")).agg(
        F.bit_or(mask).alias("filter_bits")
    )
    might_match = (word_index == F.col("filter_word")) & (
        F.bit_get("filter_bits", bit_index) == 1
    )
    return rows.join(F.broadcast(bitmap), might_match, how)


def prefilter_by_join_key(
    rows: DataFrame, table: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Drop most rows whose join key is not in ``table``, without shuffling them. Matching rows are never dropped."""
    return _bitmap_join(rows, table, on, "left_semi")


def lookup_join(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a much smaller lookup table, which should be cheap to rescan.

    If the table's measured size is small enough, it is broadcast to avoid a shuffle. Otherwise only the rows that
    might match are shuffled, and their keys are counted first to determine how many salts each needs.
    """
    if fits_broadcast(table):
        return rows.join(F.broadcast(table), list(on), how)
    joined = spread_join(prefilter_by_join_key(rows, table, on), table, on, how)
    if how in ("left", "left_anti"):
        return joined.unionByName(
            _bitmap_join(rows, table, on, "left_anti"), allowMissingColumns=True
        )
    return joined


def interval_join(
    posts: DataFrame, intervals: DataFrame, on: Sequence[str] = ()
) -> DataFrame:
    """Join each post to the intervals that contain its timestamp (``start_ms`` to ``stop_ms``, inclusive).

    Each interval is exploded into the time bins it overlaps, which turns the range join into an equi-join. Bins are
    half the median interval length, widened if needed to cap the exploded table at a few rows per interval or a
    fixed budget, whichever is larger. Only posts between the earliest start and the latest stop are read.
    """
    intervals = intervals.filter(F.col("start_ms") <= F.col("stop_ms"))
    length = F.col("stop_ms").cast("double") - F.col("start_ms").cast("double")
    num_intervals, first_ms, last_ms, total_length, median_length = intervals.agg(
        F.count("*"),
        F.min("start_ms"),
        F.max("stop_ms"),
        F.sum(length),
        F.percentile_approx(length, 0.5, 100),
    ).first()
    if not num_intervals:
        first_ms = 1
        last_ms = 0
        total_length = 0
        median_length = 0
    bin_size_ms = min(
        2**62,
        math.ceil(
            max(
                1,
                median_length / 2,
                total_length / max(4 * num_intervals, _MIN_CELL_BUDGET),
            )
        ),
    )
    posts = filter_by_time_range(posts, first_ms, last_ms)

    def to_bin(name: str) -> Column:
        return truncating_div(F.col(name), bin_size_ms)

    binned_intervals = intervals.withColumn(
        "time_cell", F.explode(F.sequence(to_bin("start_ms"), to_bin("stop_ms")))
    )
    candidates = lookup_join(
        posts.withColumn("time_cell", to_bin("post_timestamp")),
        binned_intervals,
        [*on, "time_cell"],
    )
    return candidates.filter(
        F.col("post_timestamp").between(F.col("start_ms"), F.col("stop_ms"))
    ).drop("time_cell")
