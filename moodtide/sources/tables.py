"""Parquet tables with atomic writes.

Each write goes to a new numbered subdirectory and is committed by adding an empty marker file to it. An
interrupted write leaves no marker, so readers still see the previous state of the table. Nothing is renamed or
overwritten, which also makes this safe on object stores.

A write may carry an idempotency token, such as a run id or a micro-batch id. The table skips a write whose token is
already committed, so retrying after a failure adds no duplicates. Each table supports only one writer at a time.
"""

import hashlib
import uuid
from collections import Counter
from collections.abc import Callable, Collection, Iterator, Sequence
from itertools import islice
from typing import NamedTuple, Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from moodtide.sources.files import Folder
from moodtide.sources.readers import conform_to_schema
from moodtide.sources.sizing import fits_broadcast
from moodtide.sources.workspace import materialize

DELETED = "deleted"

_WRITE_COLUMN = "write"
_COMMIT_MARKER = "_PUBLISHED"
_MANIFEST_FILE = "_CONTENTS"
_VACUUMED_TOKENS_DIR = "_tokens"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_ADDED = "added"
_WHOLE = "whole"
_CHANGES = "changes"


class ReadableTable(Protocol):
    """Interface for a table that a job only reads."""

    def read(self) -> DataFrame: ...


class AppendableTable(ReadableTable, Protocol):
    """Interface for the output tables of the report and monitor jobs."""

    def append(self, df: DataFrame, token: str | None = None) -> DataFrame: ...


class Write(NamedTuple):
    """A single attempt to write to a table."""

    number: int
    kind: str
    token_hash: str
    attempt: str

    @property
    def name(self) -> str:
        """The subdirectory name. Spark reads it as a partition value that sorts in write order."""
        return f"{_WRITE_COLUMN}={self.number:010d}-{self.kind}-{self.token_hash}-{self.attempt}"

    @classmethod
    def from_name(cls, name: str) -> "Write":
        number, *rest = name.removeprefix(f"{_WRITE_COLUMN}=").split("-")
        return cls(int(number), *rest)


def _hash_token(token: str | None) -> str:
    return "none" if token is None else hashlib.sha256(token.encode()).hexdigest()[:20]


class _WriteLog:
    """The log of staged and committed writes under a table path."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Sequence[str] = (),
    ):
        self.path = path.rstrip("/")
        self.columns = StructType.fromDDL(schema).fieldNames()
        self._spark = spark
        self._folder = Folder(spark, path)
        self._schema = schema
        self._partition_by = partition_by

    def is_new(self) -> bool:
        """Return whether the table has no committed writes."""
        return next(self._published(), None) is None

    def has_token(self, token: str | None) -> bool:
        """Return whether a write with this token has been committed."""
        if token is None:
            return False
        return self._find(token) is not None or self._folder.holds(
            f"{_VACUUMED_TOKENS_DIR}/{_hash_token(token)}"
        )

    def _attempts(self) -> list[Write]:
        names = [
            name
            for name in self._folder.names()
            if name.startswith(f"{_WRITE_COLUMN}=")
        ]
        return sorted(map(Write.from_name, names), reverse=True)

    def _published(self, token: str | None = None) -> Iterator[Write]:
        """Yield committed writes, newest first, optionally filtered by token."""
        for write in self._attempts():
            if (
                token is None or write.token_hash == _hash_token(token)
            ) and self._folder.holds(f"{write.name}/{_COMMIT_MARKER}"):
                yield write

    def _find(self, token: str | None) -> Write | None:
        return None if token is None else next(self._published(token), None)

    def _stage(self, df: DataFrame, kind: str, token: str | None) -> Write:
        number = 1 + max((write.number for write in self._attempts()), default=0)
        write = Write(number, kind, _hash_token(token), uuid.uuid4().hex[:8])
        conform_to_schema(df, self._schema).write.partitionBy(
            *self._partition_by
        ).parquet(f"{self.path}/{write.name}")
        return write

    def _publish(self, write: Write) -> Write:
        self._folder.touch(f"{write.name}/{_COMMIT_MARKER}")
        return write

    def _read(self, parts: Sequence[str]) -> DataFrame:
        reader = self._spark.read.schema(f"{self._schema}, {_WRITE_COLUMN} STRING")
        if not parts:
            return reader.parquet()
        paths = [f"{self.path}/{part}" for part in parts]
        return reader.option("basePath", self.path).parquet(*paths)


class Table(_WriteLog):
    """An append-only table."""

    def read(self) -> DataFrame:
        """Return a snapshot of the committed rows. Later writes do not affect the returned DataFrame."""
        return self._read([write.name for write in self._published()]).select(
            self.columns
        )

    def stage(self, df: DataFrame, token: str | None = None) -> Write:
        """Write the data files for an append without committing, so readers do not see them yet."""
        return self._stage(df, _ADDED, token)

    def append(self, df: DataFrame, token: str | None = None) -> DataFrame:
        """Append rows atomically and return them as stored."""
        write = self._find(token) or self._publish(self.stage(df, token))
        return self._read([write.name]).select(self.columns)

    def start_from(self, df: DataFrame) -> "Table":
        """Seed a new table with existing rows. Does nothing if the table already has committed writes."""
        if self.is_new():
            self.append(df)
        return self


class _VersionedWriteLog(_WriteLog):
    """A log whose writes may supersede earlier ones. Each write's manifest lists that version's parts (directories).

    A snapshot stays valid for the next ``KEPT_VERSIONS`` writes. After that, superseded parts are vacuumed, but
    only those written by this instance; ``unused_folders`` lists the ones left by earlier runs.
    """

    KEPT_VERSIONS = 8

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Sequence[str] = (),
    ):
        super().__init__(spark, path, schema, partition_by)
        self._made: set[str] = set()

    def free(self, retained_versions: int = 0) -> None:
        """Vacuum directories written by this instance that neither the current nor a retained earlier version needs.

        The token of each deleted committed write is recorded as an empty file, so late retries are still recognised.
        """
        for name in sorted(self._made - self._needed(retained_versions), reverse=True):
            if self._folder.holds(f"{name}/{_COMMIT_MARKER}"):
                self._folder.write_lines(
                    f"{_VACUUMED_TOKENS_DIR}/{Write.from_name(name).token_hash}", []
                )
            Folder(self._spark, f"{self.path}/{name}").remove()
            self._made.remove(name)

    def unused_folders(self) -> list[str]:
        """List the directories whose data files are no longer referenced, for the table owner to delete between runs."""
        referenced_parts = self._needed(0)
        parts = [part for write in self._attempts() for part in self._parts_of(write)]
        return [f"{self.path}/{part}" for part in parts if part not in referenced_parts]

    def _parts_of(self, write: Write) -> list[str]:
        if not self._partition_by:
            return [write.name]
        names = Folder(self._spark, f"{self.path}/{write.name}").names()
        return [f"{write.name}/{name}" for name in sorted(names) if "=" in name]

    def _contents(self, write: Write | None = None) -> list[str]:
        """Return the parts in a write's manifest, oldest first. Defaults to the latest committed write."""
        write = write or next(self._published(), None)
        return (
            self._folder.read_lines(f"{write.name}/{_MANIFEST_FILE}") if write else []
        )

    def _needed(self, retained_versions: int) -> set[str]:
        versions = islice(self._published(), 1 + retained_versions)
        parts = {
            part for write in versions for part in (write.name, *self._contents(write))
        }
        return parts | {part.partition("/")[0] for part in parts}

    def _revise(
        self,
        retained_parts: Sequence[str],
        df: DataFrame,
        kind: str,
        token: str | None = None,
    ) -> None:
        write = self._stage(df, kind, token)
        new_parts = self._parts_of(write)
        self._made |= {write.name, *new_parts}
        self._folder.write_lines(
            f"{write.name}/{_MANIFEST_FILE}", [*retained_parts, *new_parts]
        )
        self._publish(write)
        if write.number % self.KEPT_VERSIONS == 0:
            self.free(self.KEPT_VERSIONS)


class KeyedTable(_VersionedWriteLog):
    """A merge-on-read table with a unique, non-null key, suited to updates scattered across the key space.

    An upsert stores only the changed rows as a delta, and reads merge the deltas with the base snapshot. Once enough
    deltas accumulate, the latest are compacted into one, along with each older write whose size they have reached a
    threshold fraction of. Reads therefore merge few writes, and write cost scales with the changes, not the table size.
    """

    COMPACT_AFTER_UPSERTS = 8
    COMPACT_AT_SHARE = 0.25

    def __init__(self, spark: SparkSession, path: str, schema: str, key: Sequence[str]):
        super().__init__(spark, path, f"{schema}, {DELETED} BOOLEAN")
        self.columns.remove(DELETED)
        self.key = list(key)

    def read(self) -> DataFrame:
        """Return a snapshot of the current rows. Later writes do not affect the returned DataFrame."""
        parts = self._contents()
        base_df = self._read(parts[:1]).select(self.columns)
        if len(parts) < 2:
            return base_df
        keys_df = self._read(parts[1:]).select(self.key)
        unchanged_df = base_df.join(
            F.broadcast(keys_df) if fits_broadcast(keys_df) else keys_df,
            self.key,
            "left_anti",
        )
        changed_df = self._newest(parts[1:]).filter(~F.col(DELETED))
        return unchanged_df.select(self.columns).union(changed_df.select(self.columns))

    def upsert(self, changes_df: DataFrame, token: str | None = None) -> None:
        """Atomically insert or replace one row per key. A row with ``deleted`` set to true deletes its key."""
        if self.has_token(token):
            return
        if DELETED not in changes_df.columns:
            changes_df = changes_df.withColumn(DELETED, F.lit(False))
        if not (parts := self._contents()):
            self._revise([], changes_df.filter(~F.col(DELETED)), _WHOLE, token)
            return
        self._revise(parts, changes_df, _CHANGES, token)
        if len(parts) >= self.COMPACT_AFTER_UPSERTS:
            self._fold()

    def start_from(self, df: DataFrame) -> "KeyedTable":
        """Seed a new table with existing rows. Does nothing if the table already has committed writes."""
        if self.is_new():
            self.upsert(df)
        return self

    def _newest(self, delta_parts: Sequence[str]) -> DataFrame:
        changes_df = self._read(delta_parts)
        if len(delta_parts) == 1:
            return changes_df
        latest_row = F.max_by(F.struct(*self.columns, DELETED), _WRITE_COLUMN)
        value_columns = [
            f"newest.{name}"
            for name in (*self.columns, DELETED)
            if name not in self.key
        ]
        return (
            changes_df.groupBy(self.key)
            .agg(latest_row.alias("newest"))
            .select(*self.key, *value_columns)
        )

    def _fold(self) -> None:
        parts = self._contents()
        sizes = [self._folder.size(part) for part in parts]
        num_retained = len(parts) - 2
        while (
            num_retained
            and sum(sizes[num_retained:])
            >= self.COMPACT_AT_SHARE * sizes[num_retained - 1]
        ):
            num_retained -= 1
        if num_retained:
            self._revise(
                parts[:num_retained], self._newest(parts[num_retained:]), _CHANGES
            )
        else:
            self._revise([], self.read().withColumn(DELETED, F.lit(False)), _WHOLE)


class PartitionedTable(_VersionedWriteLog):
    """A table partitioned by a derived value, such as the day, so reads and writes touch only the relevant partitions.

    ``partition_expr`` computes a row's partition value, an integer or null, and must have bounded cardinality. Reads
    return that value in ``partition_column``. A partition that accumulates too many parts is compacted into one.
    """

    MAX_PARTS_PER_SLICE = 16

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_expr: Column,
        partition_column: str = "slice",
        sort_by: Sequence[str] = (),
    ):
        super().__init__(
            spark, path, f"{schema}, {partition_column} INT", [partition_column]
        )
        self._row_schema = schema
        self._slice_of = partition_expr
        self._slice_name = partition_column
        self._sort_by = sort_by

    def slices_of(self, df: DataFrame) -> list[int | None]:
        """Return the distinct partition values of a DataFrame's rows."""
        return [value for (value,) in df.select(self._slice_of).distinct().collect()]

    def read(self, partitions: Collection[int | None] | None = None) -> DataFrame:
        """Read the current rows of the given partitions, or all by default. Pruned partitions need no file listing."""
        parts = self._contents()
        if partitions is not None:
            selected_partitions = set(partitions)
            parts = [
                part
                for part in parts
                if _parse_partition_value(part) in selected_partitions
            ]
        return self._read(parts).select(self.columns)

    def append(self, df: DataFrame, token: str | None = None) -> None:
        """Append rows atomically."""
        self.rewrite([], added=df, token=token)

    def merge(
        self,
        df: DataFrame,
        aggregate: Callable[[DataFrame], DataFrame],
        token: str | None = None,
    ) -> None:
        """Overwrite the affected partitions with an ``aggregate`` of their stored and new rows, such as a sum by key."""
        if self.has_token(token):
            return
        if self.is_new():
            self.append(aggregate(df), token)
            return
        df = materialize(conform_to_schema(df, self._row_schema))
        partitions = self.slices_of(df)
        self.rewrite(
            partitions,
            added=aggregate(df.union(self.read(partitions).select(df.columns))),
            token=token,
        )

    def rewrite(
        self,
        partitions: Collection[int | None],
        transform: Callable[[DataFrame], DataFrame] | None = None,
        added: DataFrame | None = None,
        token: str | None = None,
    ) -> None:
        """Atomically rewrite partitions with ``transform``, or drop them if it is omitted, and append ``added``.

        Transformed rows must stay in their partition and are written by the tasks that read them. Only added and
        compacted rows are shuffled, and Spark splits a skewed partition of those across several tasks.
        """
        if self.has_token(token):
            return
        parts = self._contents()
        partitions = set(partitions)
        to_compact = {
            value
            for value, count in Counter(map(_parse_partition_value, parts)).items()
            if count >= self.MAX_PARTS_PER_SLICE
        }
        df = self.read(to_compact - partitions)
        if added is not None:
            df = (
                conform_to_schema(added, self._row_schema)
                .withColumn(self._slice_name, self._slice_of)
                .union(df)
            )
        df = df.hint("rebalance", self._slice_name)
        if transform and partitions:
            df = transform(self.read(partitions)).select(self.columns).union(df)
        replaced_partitions = partitions | to_compact
        retained_parts = [
            part
            for part in parts
            if _parse_partition_value(part) not in replaced_partitions
        ]
        self._revise(
            retained_parts,
            df.sortWithinPartitions(self._slice_name, *self._sort_by),
            _CHANGES,
            token,
        )


def _parse_partition_value(part: str) -> int | None:
    value = part.rpartition("=")[2]
    return None if value == _NULL_PARTITION else int(value)


class TableWithQuarantine:
    """A table that stores accepted and quarantined rows.

    The two outputs are separate partitions of the same write. The input is therefore computed once, and a failure
    cannot leave a row in both outputs or in neither.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._table = Table(
            spark, path, f"{schema}, output STRING", partition_by=["output"]
        )

    def append(
        self, df: DataFrame, is_valid: Column, token: str | None = None
    ) -> DataFrame:
        """Accept rows that satisfy ``is_valid``, quarantine the rest, and return both as stored."""
        routed_df = df.withColumn(
            "output", F.when(is_valid, "accepted").otherwise("quarantine")
        )
        return self._table.append(routed_df, token).drop("output")

    def accepted(self) -> DataFrame:
        """Return the rows that passed validation."""
        return self._table.read().filter(F.col("output") == "accepted").drop("output")

    def quarantined(self) -> DataFrame:
        """Return the rows that failed validation."""
        return self._table.read().filter(F.col("output") == "quarantine").drop("output")
