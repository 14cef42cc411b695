"""Partitioning by day or by ID range, so that a job reads and rewrites only the affected partitions."""

from collections.abc import Callable, Collection
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodtide import schemas
from moodtide.functions.clock import bigint, clamp, day_start_ms, truncating_div
from moodtide.options import DAY_MS
from moodtide.sources.readers import conform_to_schema
from moodtide.sources.tables import PartitionedTable

DAY_PARTITION_COLUMN = "day_slice"

# Clamp out-of-range timestamps to the first or last partition, so bad clocks cannot inflate the partition count.
_FIRST_PARTITION_MS = day_start_ms(date(2000, 1, 1))
_LAST_PARTITION_MS = day_start_ms(date(2060, 1, 1))

_IDS_PER_FIRST_PARTITION = 2**20
_PARTITIONS_PER_DOUBLING = 256


def day_partition(timestamp_ms: Column | int) -> Column:
    """Return a timestamp's day partition. The mapping is monotonic, so time ranges map to partition ranges."""
    return truncating_div(
        clamp(bigint(timestamp_ms), _FIRST_PARTITION_MS, _LAST_PARTITION_MS), DAY_MS
    ).cast("int")


def in_day_partitions(days: Collection[int | None]) -> Column:
    """Return a predicate for posts in the given day partitions. It is never null and allows partition pruning."""
    non_null_days = sorted(day for day in days if day is not None)
    day = F.col(DAY_PARTITION_COLUMN)
    predicate = (
        day.isNotNull() & day.isin(non_null_days) if non_null_days else F.lit(False)
    )
    return predicate | day.isNull() if None in days else predicate


def id_partition(row_id: Column) -> Column:
    """Return an ID's range partition. IDs increase over time, so a batch touches few partitions.

    Partitions start at about a million IDs and widen as the IDs grow. This bounds the partition count even if IDs
    span all 64 bits, and no partition covers more than a fraction of a percent of the IDs so far.
    """
    doublings = F.log2(
        1
        + F.abs(row_id.cast("double"))
        / (_IDS_PER_FIRST_PARTITION * _PARTITIONS_PER_DOUBLING)
    )
    return (doublings * _PARTITIONS_PER_DOUBLING).cast("int")


class PostsByDay(PartitionedTable):
    """The post store, with one partition per day and one for posts with a null timestamp.

    ``operators.posts.filter_by_time_range`` prunes partitions. Files are sorted so that language and hour filters
    can skip data too.
    """

    def __init__(self, spark: SparkSession, path: str):
        partition_expr = day_partition(F.col("post_timestamp"))
        super().__init__(
            spark,
            path,
            schemas.POSTS,
            partition_expr,
            DAY_PARTITION_COLUMN,
            ["language", "post_timestamp"],
        )

    def start_from(self, posts: DataFrame) -> "PostsByDay":
        """Seed a new store with existing posts. Does nothing if the store is already initialized."""
        if self.is_new():
            self.append(posts)
        return self


class PendingRewrites:
    """Staged rewrites of the post store, batched so that each affected day partition is read and written once.

    Supports the same reads and rewrites as the store. The store itself is not modified until ``publish``.
    """

    def __init__(self, posts: PostsByDay):
        self._posts = posts
        self._stored = posts.read().withColumn("added", F.lit(False))
        self._days: set[int | None] = set()
        self._pending = self._stored.limit(0)

    def slices_of(self, df: DataFrame) -> list[int | None]:
        """Return the day partitions that the rows of ``df`` belong to."""
        return self._posts.slices_of(df)

    def read(self) -> DataFrame:
        """Return the posts with all staged rewrites applied."""
        return (
            self._stored.filter(~in_day_partitions(self._days))
            .unionByName(self._pending)
            .drop("added")
        )

    def rewrite(
        self,
        days: Collection[int | None],
        transform: Callable[[DataFrame], DataFrame],
        added: DataFrame | None = None,
    ) -> None:
        """Apply ``transform`` to the given days, then append ``added``. The transform must preserve extra columns."""
        if days := set(days):
            affected_df = self._pending.filter(in_day_partitions(days)).unionByName(
                self._stored.filter(in_day_partitions(days - self._days))
            )
            is_unaffected = in_day_partitions(self._days - days) | (
                F.col("added") & ~in_day_partitions(days)
            )
            self._pending = transform(affected_df).unionByName(
                self._pending.filter(is_unaffected)
            )
            self._days |= days
        if added is not None:
            staging_columns = {
                DAY_PARTITION_COLUMN: day_partition(F.col("post_timestamp")),
                "added": F.lit(True),
            }
            self._pending = self._pending.unionByName(
                conform_to_schema(added, schemas.POSTS).withColumns(staging_columns)
            )

    def publish(self) -> None:
        """Commit all staged rewrites atomically. Do not reuse the instance afterwards."""
        rewritten_df = self._pending.filter(~F.col("added"))
        added_df = self._pending.filter("added")
        self._posts.rewrite(self._days, lambda _: rewritten_df, added_df)
