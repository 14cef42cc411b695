"""Common support for streaming jobs: work directory, trigger and exactly-once writes.

A job stores its checkpoints and tables in its work directory. When restarted on the same directory, it resumes
from its checkpoints and Spark replays the unfinished micro-batch. Every write uses the batch ID as an idempotency
token, so writes that were already committed are skipped.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from enum import Enum, auto

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from moodtide.functions.metrics import sum_aggs
from moodtide.sources.session import settings
from moodtide.sources.tables import KeyedTable, PartitionedTable
from moodtide.sources.workspace import temporary_steps

_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_MIN_STATE_PARTITIONS = 8


class StateSize(Enum):
    """Size of a job's streaming state: stateless, one entry per term or window, or one entry per post."""

    NONE = auto()
    IN_MEMORY = auto()
    ON_DISK = auto()


class StreamJob(ABC):
    """A job that processes available data and stops, or keeps running if given an ``interval`` such as "1 minute"."""

    state = StateSize.NONE

    def __init__(self, spark: SparkSession, work_dir: str):
        self.spark = spark
        self.work_dir = work_dir

    @abstractmethod
    def outputs(self, *streams: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers, keyed by checkpoint name."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the stored result as of the last completed micro-batch."""

    def checkpoint(self, output_name: str) -> str:
        """Return the checkpoint location for an output."""
        return f"{self.work_dir}/checkpoints/{output_name}"

    def start(
        self, *streams: DataFrame, interval: str | None = None
    ) -> list[StreamingQuery]:
        """Start or resume the job, and return its running queries."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        with settings(self.spark, self._state_settings()):
            return [
                writer.trigger(**trigger)
                .option("checkpointLocation", self.checkpoint(name))
                .start()
                for name, writer in self.outputs(*streams).items()
            ]

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run, and return the stored result."""
        queries = self.start(*streams)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()
        return self.read()

    def _state_settings(self) -> dict[str, object]:
        """Return the state store settings for a new query. Every batch commits all partitions, even empty ones."""
        if self.state is StateSize.NONE:
            return {}
        num_partitions = max(
            _MIN_STATE_PARTITIONS, self.spark.sparkContext.defaultParallelism
        )
        if self.state is StateSize.IN_MEMORY:
            return {
                _SHUFFLE_PARTITIONS_SETTING: min(
                    num_partitions,
                    int(self.spark.conf.get(_SHUFFLE_PARTITIONS_SETTING)),
                )
            }
        defaults = {
            _SHUFFLE_PARTITIONS_SETTING: num_partitions,
            _STATE_STORE_SETTING: _ROCKSDB_PROVIDER,
        }
        return {
            key: self.spark.conf.get(key, None) or value
            for key, value in defaults.items()
        }


def upsert_each_batch(stream_df: DataFrame, table: KeyedTable) -> DataStreamWriter:
    """Keep a table in sync with a streaming aggregate by upserting the rows updated in each micro-batch."""

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.has_token(batch_token(batch_id)):
            # The batch is already written, but the aggregate only commits its state once the batch is fully evaluated.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.upsert(batch_df, batch_token(batch_id))

    return stream_df.writeStream.outputMode("update").foreachBatch(handle_batch)


def foreach_batch(
    stream_df: DataFrame, write_batch: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Call ``write_batch`` with each micro-batch of a stateless stream and its ID, then delete its temporary data."""

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_steps(), settings(
            batch_df.sparkSession, {"spark.sql.adaptive.enabled": True}
        ):
            write_batch(batch_df, batch_id)

    return stream_df.writeStream.foreachBatch(handle_batch)


def merge_batch_counts(
    table: PartitionedTable,
    counts: DataFrame,
    key_columns: Sequence[str],
    batch_id: int,
) -> None:
    """Idempotently add a batch's counts to the stored totals. The sums are independent of batch order."""
    value_columns = [name for name in counts.columns if name not in key_columns]
    table.merge(
        counts,
        lambda df: df.groupBy(*key_columns).agg(*sum_aggs(*value_columns)),
        batch_token(batch_id),
    )


def batch_token(batch_id: int) -> str:
    """Return the idempotency token that tables use to detect a replayed micro-batch."""
    return f"batch {batch_id}"
