"""Helpers for building small inputs and comparing results."""

import math
import os
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from moodtide import schemas
from moodtide.options import DEFAULT_START_MS

START_MS = DEFAULT_START_MS

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "DOUBLE": pa.float64(),
    "BOOLEAN": pa.bool_(),
    "STRING": pa.string(),
    "BINARY": pa.binary(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
}


def sample_dir(scale: str) -> str:
    """Return the directory of the sample tables for a scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def from_epoch_ms(ms: int, micros: int = 0) -> datetime:
    """Convert epoch milliseconds to a UTC datetime."""
    return datetime(1970, 1, 1, tzinfo=timezone.utc) + timedelta(
        milliseconds=ms, microseconds=micros
    )


def make_post(
    post_id,
    content,
    timestamp=START_MS + 1,
    sentiment=1,
    language="en",
    nick="ann",
    stored_ms=None,
) -> tuple:
    """Build a row of the posts table. By default, the post is eligible and has no arrival lag."""
    return (
        post_id,
        content,
        timestamp,
        sentiment,
        language,
        nick,
        stored_ms or timestamp or START_MS,
    )


def make_arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    """Build an Arrow table from rows and a flat DDL schema such as "a BIGINT, b STRING"."""
    arrow_schema = pa.schema(
        (name, _ARROW_TYPES[sql_type])
        for name, sql_type in map(str.split, schema.split(","))
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def create_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from rows and a flat DDL schema."""
    return spark.createDataFrame(make_arrow_table(rows, schema))


def table(spark: SparkSession, name: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame with the declared schema of the named input table."""
    return create_df(spark, rows, schemas.SCHEMA_BY_TABLE[name])


def terms(spark: SparkSession, *entries: str | None) -> DataFrame:
    """Create a terms DataFrame from raw watchlist entries."""
    return table(spark, "terms", [(entry,) for entry in entries])


def _normalize_value(value):
    return (
        value.replace(tzinfo=timezone.utc)
        if isinstance(value, datetime) and value.tzinfo is None
        else value
    )


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        return [
            (value is None, round(value, 7) if isinstance(value, float) else value)
            for value in row
        ]

    return sorted((tuple(map(_normalize_value, row)) for row in rows), key=sort_key)


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, with timestamps as UTC datetimes."""
    arrow_table = (df.select(*columns) if columns else df).toArrow()
    return _sort_rows(zip(*(column.to_pylist() for column in arrow_table.columns)))


def assert_rows_equal(actual: DataFrame, expected: DataFrame | Iterable[tuple]) -> None:
    """Assert that the rows are equal, ignoring order and comparing floats to nine significant digits."""
    actual_rows = collect_rows(actual)
    expected_rows = (
        collect_rows(expected)
        if isinstance(expected, DataFrame)
        else _sort_rows(expected)
    )
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right), f"{left} != {right}"
        for left_value, right_value in zip(left, right):
            use_tolerance = isinstance(left_value, float) and isinstance(
                right_value, (float, int)
            )
            assert (
                math.isclose(left_value, right_value, abs_tol=1e-12)
                if use_tolerance
                else left_value == right_value
            ), f"{left} != {right}"
    assert len(actual_rows) == len(expected_rows)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each input table in the directory."""
    connection = duckdb.connect()
    for name in schemas.SCHEMA_BY_TABLE:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
        )
    return connection


def get_physical_plan(df: DataFrame) -> str:
    """Return the initial physical plan of a DataFrame as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def measure_row_counts(spark: SparkSession, action: Callable[[], object]) -> Counter:
    """Run an action and return the number of rows "read", "shuffled" and "written" by its tasks."""
    sc, tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(tag)
    try:
        action()
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    row_counts = Counter()
    for stage in map(
        jvm_sc.statusStore().lastStageAttempt,
        {stage for job in jobs for stage in job.stageIds},
    ):
        row_counts.update(
            read=stage.inputRecords(),
            shuffled=stage.shuffleWriteRecords(),
            written=stage.outputRecords(),
        )
    return row_counts


def list_data_files(directory: str) -> set[Path]:
    """Recursively list the Parquet files under a directory."""
    return set(Path(directory).rglob("*.parquet"))


@contextmanager
def unreadable(files: Iterable[Path]) -> Iterator[None]:
    """Temporarily corrupt the files so that any query reading them fails, then restore them on exit."""
    original_contents = {path: path.read_bytes() for path in files}
    assert original_contents
    try:
        for path, content in original_contents.items():
            path.write_bytes(bytes(len(content)))
        yield
    finally:
        for path, content in original_contents.items():
            path.write_bytes(content)
