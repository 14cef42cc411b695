"""Resolve a plan's input tables from a directory of files, with optional per-table overrides."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from moodtide import schemas
from moodtide.jobs.monitor import history_table
from moodtide.jobs.report import (
    AppendOnlyQueryFrequency,
    FrequencyStore,
    QueryFrequency,
    report_table,
)
from moodtide.jobs.store import post_table
from moodtide.operators.posts import eligible
from moodtide.operators.watchlist import Watchlist
from moodtide.options import DEFAULT_LANGUAGE, InvalidOption, Scope
from moodtide.sources.readers import read_table, stream_table
from moodtide.sources.tables import AppendableTable, ReadableTable
from moodtide.sources.time_layout import PostsByDay
from moodtide.sources.workspace import new_temp_path

BATCH_BYTES_SETTING = "spark.moodtide.streamBatchBytes"
DEFAULT_BATCH_BYTES = 256 * 2**30


@dataclass(frozen=True)
class Sources:
    """A ``folder`` of input tables, plus overrides by name for external ``tables``, such as a store or a database.

    Files in ``folder`` are read-only: a job that modifies such a table works on a copy in its work directory.
    External tables are modified in place.
    """

    folder: str
    tables: Mapping[str, ReadableTable] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if unknown_tables := set(self.tables) - set(schemas.SCHEMA_BY_TABLE):
            raise InvalidOption(
                f"there is no table called {', '.join(sorted(unknown_tables))}"
            )


DataLocation = str | Sources


class Inputs:
    """Access to a plan's tables. Each table in ``schemas`` is a ``<table>.parquet`` file or directory in the input."""

    def __init__(
        self, spark: SparkSession, data_dir: DataLocation, work_dir: str | None = None
    ):
        self._spark = spark
        self._sources = (
            data_dir if isinstance(data_dir, Sources) else Sources(str(data_dir))
        )
        self._work_dir = work_dir

    @cached_property
    def work_dir(self) -> str:
        """The directory for a job's tables: the given one, to resume from earlier runs, or a new temporary one."""
        return self._work_dir or new_temp_path(self._spark, "job")

    def table(self, name: str) -> DataFrame:
        """Read a table with its declared schema."""
        if name in self._sources.tables:
            return self._sources.tables[name].read()
        return read_table(self._spark, name, self._path(name))

    def stream(self, name: str) -> DataFrame:
        """Read a table's files as a stream, in micro-batches of bounded size."""
        if name in self._sources.tables:
            raise InvalidOption(
                f"the table {name} can be streamed only from the files of the input folder"
            )
        batch_bytes = self._spark.conf.get(
            BATCH_BYTES_SETTING, str(DEFAULT_BATCH_BYTES)
        )
        return stream_table(
            self._spark, name, self._path(name), maxBytesPerTrigger=batch_bytes
        )

    @cached_property
    def watchlist(self) -> Watchlist:
        """The watchlist loaded from the ``terms`` table."""
        return Watchlist.load(self.table("terms"))

    def eligible(self, scope: Scope) -> DataFrame:
        """Return the posts in scope that have all required fields."""
        return eligible(self.table("posts"), scope)

    def tagged(self, scope: Scope) -> DataFrame:
        """Return one row per eligible post and matching watchlist term."""
        return self.watchlist.tag(self.eligible(scope))

    def post_store(self) -> PostsByDay:
        """Return the writable post store."""
        return self._writable(
            "posts", post_table(self._spark, self.work_dir).start_from
        )

    def archive(self) -> AppendableTable:
        """Return the appendable report archive."""
        return self._writable(
            "reports", report_table(self._spark, self.work_dir).start_from
        )

    def frequency(self) -> FrequencyStore:
        """Return the writable query frequency store."""
        if external_table := self._sources.tables.get("query_frequency"):
            return (
                external_table
                if isinstance(external_table, FrequencyStore)
                else AppendOnlyQueryFrequency(external_table)
            )
        return QueryFrequency(self._spark, self.work_dir).start_from(
            self.table("query_frequency")
        )

    def history(
        self, language: str = DEFAULT_LANGUAGE, history_language: str = DEFAULT_LANGUAGE
    ) -> AppendableTable:
        """Return a language's appendable history table. ``term_results`` applies only to ``history_language``."""
        local_table = history_table(self._spark, self.work_dir, language)
        return (
            self._writable("term_results", local_table.start_from)
            if language == history_language
            else local_table
        )

    def _writable(
        self, name: str, create_copy: Callable[[DataFrame], AppendableTable]
    ) -> AppendableTable:
        return self._sources.tables.get(name) or create_copy(self.table(name))

    def _path(self, name: str) -> str:
        return f"{str(self._sources.folder).rstrip('/')}/{name}.parquet"
