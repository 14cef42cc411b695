"""Streaming ingestion into the post store: JSON lines, cell changes and score updates for unscored posts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from moodtide.jobs.store import bad_line_table
from moodtide.operators.changes import DEFAULT_FAMILY, decode_posts, get_latest_cells
from moodtide.operators.joins import lookup_join, spread_join
from moodtide.operators.lines import (
    JSON_FIELD_TYPES,
    select_invalid_lines,
    deduplicate_valid_lines,
    parse_lines,
)
from moodtide.operators.posts import CORE_COLUMNS, is_complete
from moodtide.options import DAY_MS, HOUR_MS
from moodtide.sources.tables import DELETED, KeyedTable, PartitionedTable
from moodtide.sources.time_layout import day_partition, id_partition
from moodtide.sources.workspace import materialize
from moodtide.streaming.job import (
    StateSize,
    StreamJob,
    batch_token,
    foreach_batch,
    upsert_each_batch,
)


class LineIngest(StreamJob):
    """Ingest posts from JSON lines, deduplicating by ``post_id`` and keeping the lowest ``line_id``.

    Lines may arrive out of order, and invalid ones go to ``quarantine``. Each batch is deduplicated against the
    stored posts, reading only the ID partitions that it touches. New posts are appended; a partition is rewritten
    only if a line with a lower ``line_id`` arrives late for one of its posts.
    """

    def __init__(self, spark: SparkSession, work_dir: str):
        super().__init__(spark, work_dir)
        schema = ", ".join(
            [
                *(
                    f"{name} {data_type}"
                    for name, data_type in JSON_FIELD_TYPES.items()
                ),
                "line_id BIGINT",
            ]
        )
        self._posts = PartitionedTable(
            spark, f"{work_dir}/ingested_posts", schema, id_partition(F.col("post_id"))
        )
        self.quarantine = bad_line_table(spark, work_dir)

    def outputs(self, lines: DataFrame) -> dict[str, DataStreamWriter]:
        return {"ingested_posts": foreach_batch(parse_lines(lines), self._store)}

    def read(self) -> DataFrame:
        return self._posts.read().select(*JSON_FIELD_TYPES, "line_id")

    def _store(self, parsed_lines: DataFrame, batch_id: int) -> None:
        parsed_lines = materialize(parsed_lines)
        token = batch_token(batch_id)
        self.quarantine.append(select_invalid_lines(parsed_lines), token)
        if self._posts.is_new():
            self._posts.append(deduplicate_valid_lines(parsed_lines), token)
            return
        stored_ids = self._posts.read(self._posts.slices_of(parsed_lines)).select(
            "post_id", F.col("line_id").alias("rival")
        )
        duplicate_ids = lookup_join(
            stored_ids, parsed_lines.select("post_id"), ["post_id"], "left_semi"
        )
        candidates = deduplicate_valid_lines(parsed_lines).join(
            duplicate_ids, "post_id", "left"
        )
        upserts = materialize(
            candidates.filter(F.isnull("rival") | (F.col("line_id") < F.col("rival")))
        )
        replaced_ids = upserts.filter(F.isnotnull("rival")).select("post_id")
        partitions = self._posts.slices_of(replaced_ids)
        self._posts.rewrite(
            partitions,
            lambda df: lookup_join(df, replaced_ids, ["post_id"], "left_anti"),
            upserts,
            token,
        )


class PostAssembler(StreamJob):
    """Maintain a table of complete posts from cell changes that may be out of order or duplicated.

    The state holds the latest cell of each column, including tombstones, for both complete and partial posts.
    This prevents a late, older cell from overwriting a newer one, so the state cannot expire.
    """

    state = StateSize.ON_DISK

    def __init__(
        self, spark: SparkSession, work_dir: str, family: str = DEFAULT_FAMILY
    ):
        super().__init__(spark, work_dir)
        self._family = family
        schema = "post_id BIGINT, content STRING, post_timestamp BIGINT, sentiment INT, language STRING, updated_ms BIGINT"
        self._posts = KeyedTable(
            spark, f"{work_dir}/complete_posts", schema, ["post_id"]
        )

    def outputs(self, cells: DataFrame) -> dict[str, DataStreamWriter]:
        posts = decode_posts(get_latest_cells(cells, CORE_COLUMNS, self._family))
        return {
            "complete_posts": upsert_each_batch(
                posts.withColumn(DELETED, ~is_complete()), self._posts
            )
        }

    def read(self) -> DataFrame:
        return self._posts.read()


class ScoreJoin(StreamJob):
    """Left join each unscored post to its earliest score within ``tolerance_ms`` of the post's arrival.

    A watermarked stream-stream join would drop rows whenever one stream runs ahead of the other, and would delay the
    newest posts. Instead, both streams are appended to one table partitioned by day. Each batch recomputes the join
    for the affected posts, reading only nearby partitions. A post is written immediately and updated when its score
    arrives.
    """

    def __init__(self, spark: SparkSession, work_dir: str, tolerance_ms: int = HOUR_MS):
        super().__init__(spark, work_dir)
        self._patience_ms = tolerance_ms
        partition_expr = day_partition(F.col("at_ms"))
        self._log = PartitionedTable(
            spark,
            f"{work_dir}/arrivals",
            "post_id BIGINT, at_ms BIGINT, sentiment INT",
            partition_expr,
        )
        schema = "post_id BIGINT, sentiment INT, wait_ms BIGINT"
        self._pairs = KeyedTable(
            spark, f"{work_dir}/paired_scores", schema, ["post_id"]
        )

    def outputs(
        self, posts: DataFrame, score_updates: DataFrame
    ) -> dict[str, DataStreamWriter]:
        has_score = F.col("sentiment").isNotNull()
        unscored_posts = posts.filter(~has_score).select(
            "post_id", F.col("stored_ms").alias("at_ms"), "sentiment"
        )
        scores = score_updates.filter(has_score).select(
            "post_id", F.col("scored_ms").alias("at_ms"), "sentiment"
        )
        return {
            "paired_scores": foreach_batch(
                unscored_posts.unionByName(scores), self._store
            )
        }

    def read(self) -> DataFrame:
        return self._pairs.read()

    def _store(self, events: DataFrame, batch_id: int) -> None:
        events = materialize(events)
        if not (days := self._log.slices_of(events)):
            return
        self._log.append(events, batch_token(batch_id))

        # Expand by the tolerance twice: first to the posts a new score can match, then to those posts' other scores.
        post_days = self._within_patience(days)
        candidate_events = self._log.read(self._within_patience(post_days))
        affected_events = materialize(
            lookup_join(
                candidate_events, events.select("post_id"), ["post_id"], "left_semi"
            ).distinct()
        )
        has_score = F.col("sentiment").isNotNull()
        posts = affected_events.filter(~has_score & F.col("slice").isin(post_days))
        pairs = self._first_scores(
            posts.select("post_id", F.col("at_ms").alias("stored_ms")),
            affected_events.filter(has_score),
        )
        self._pairs.upsert(pairs, batch_token(batch_id))

    def _within_patience(self, days: list[int]) -> list[int]:
        tolerance_days = -(-self._patience_ms // DAY_MS)
        return sorted(
            {
                day + offset
                for day in days
                for offset in range(-tolerance_days, tolerance_days + 1)
            }
        )

    def _first_scores(self, posts: DataFrame, scores: DataFrame) -> DataFrame:
        wait_ms = F.col("at_ms") - F.col("stored_ms")
        candidate_scores = spread_join(scores, posts, ["post_id"]).filter(
            F.abs(wait_ms) <= self._patience_ms
        )
        earliest_scores = candidate_scores.groupBy("post_id").agg(
            F.max(F.struct((-wait_ms).alias("lead_ms"), "sentiment")).alias("best")
        )
        joined_df = posts.join(earliest_scores, "post_id", "left")
        return joined_df.select(
            "post_id", "best.sentiment", (-F.col("best.lead_ms")).alias("wait_ms")
        )
