"""JDBC storage for the watchlist, report archive, query counts and monitor history."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodtide import schemas
from moodtide.options import InvalidOption
from moodtide.sources.readers import conform_to_schema, read_table
from moodtide.sources.workspace import materialize

# The run column is "part:<attempt>:<run id>" for query counts and "done:<attempt>:<run id>" for their commit marker.
_PART, _DONE = "part", "done"
_TAG_PATTERN = rf"(?s)^({_PART}|{_DONE}):([0-9a-f]{{32}}):(.*)"


class JdbcTable:
    """A database table that the report and monitor jobs can use in place of a ``Table``.

    ``table`` selects the declared schema, such as "term_results". Options are passed to Spark's JDBC source: ``url``,
    ``dbtable``, credentials and so on. To make runs idempotent, add a text column to the table and pass its name as
    ``run_column``; it records the id of the run that wrote each row.

    Query counts grow with the search log, so with a run column they are written in parallel and become visible only
    once a commit marker row is stored. Without a run column, an atomic write requires a single transaction.
    """

    def __init__(
        self,
        spark: SparkSession,
        table: str,
        run_column: str | None = None,
        **options: str,
    ):
        self._spark = spark
        self._table = table
        self._run_column = run_column
        self._options = options
        self._in_parts = table == "query_frequency" and run_column is not None

    def read(self) -> DataFrame:
        """Read the table. Spark pushes filters and column pruning down to the database."""
        if self._in_parts:
            return conform_to_schema(self._finished_counts(), schemas.QUERY_FREQUENCY)
        return read_table(self._spark, self._table, source="jdbc", **self._options)

    def append(self, df: DataFrame, token: str | None = None) -> DataFrame:
        """Insert a run's rows atomically. A report, or one row per watchlist term, uses a single transaction."""
        schema = schemas.SCHEMA_BY_TABLE[self._table]
        if token is not None:
            if self._run_column is None:
                raise InvalidOption(
                    f"the database table for {self._table} needs a run column to take a run id"
                )
            stored_df = self._finished_counts() if self._in_parts else self._load()
            existing_df = conform_to_schema(
                stored_df.filter(F.col(self._run_column) == token), schema
            )
            if not existing_df.isEmpty():
                return existing_df
        if self._in_parts:
            return self._append_counts(
                conform_to_schema(df, schema),
                uuid.uuid4().hex if token is None else token,
            )
        df = materialize(conform_to_schema(df, schema))
        output_df = (
            df if token is None else df.withColumn(self._run_column, F.lit(token))
        )
        # Spark commits once per partition, so use one. Sorting by the first column stores term scores in term order.
        self._save(output_df.coalesce(1).sortWithinPartitions(df.columns[0]))
        return df

    def _append_counts(self, counts_df: DataFrame, run_id: str) -> DataFrame:
        """Write each partition independently, then the commit marker. An interrupted attempt never gets a marker."""
        counts_df = materialize(
            counts_df.groupBy("term").agg(F.sum("times").alias("times"))
        )
        marker_df = self._spark.range(1, numPartitions=1).select(
            F.lit("").alias("term"), F.col("id").alias("times")
        )
        attempt_id = uuid.uuid4().hex
        for row_type, df in ((_PART, counts_df), (_DONE, marker_df)):
            self._save(
                df.withColumn(
                    self._run_column, F.lit(f"{row_type}:{attempt_id}:{run_id}")
                )
            )
        return counts_df

    def _finished_counts(self) -> DataFrame:
        """Return the counts, with plain run ids, that have a commit marker or were written without the marker protocol."""
        stored_df = self._load().select("term", "times", self._run_column)
        row_type, attempt_id, run_id = (
            F.regexp_extract(self._run_column, _TAG_PATTERN, group)
            for group in (1, 2, 3)
        )
        # Read the markers first, so a run that commits during the read is excluded entirely.
        markers_df = materialize(
            stored_df.filter(row_type == _DONE).select(attempt_id.alias("_attempt"))
        )
        committed_df = (
            stored_df.filter(row_type == _PART)
            .withColumn("_attempt", attempt_id)
            .join(markers_df, "_attempt", "left_semi")
        )
        # Deduplicate because a retried task may commit its partition twice.
        deduped_df = committed_df.select(
            "term", "times", run_id.alias(self._run_column)
        ).dropDuplicates([self._run_column, "term"])
        return stored_df.filter(row_type.isNull() | (row_type == "")).union(deduped_df)

    def _load(self) -> DataFrame:
        return self._spark.read.format("jdbc").options(**self._options).load()

    def _save(self, df: DataFrame) -> None:
        df.write.format("jdbc").options(**self._options).mode("append").save()
