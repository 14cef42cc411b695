"""Ingestion, merge and repair jobs for the post store and the report archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodtide import schemas
from moodtide.operators.archive import validate_reports
from moodtide.operators.changes import (
    DEFAULT_FAMILY,
    apply_scores,
    build_cell_edits,
    get_changed_posts,
    edited_timestamps,
    classify_score_updates,
    get_latest_score_updates,
)
from moodtide.operators.joins import prefilter_by_join_key, lookup_join
from moodtide.operators.lines import (
    JSON_FIELD_TYPES,
    PARSED_SCHEMA,
    select_invalid_lines,
    deduplicate_valid_lines,
    parse_lines,
)
from moodtide.sources.readers import conform_to_schema
from moodtide.sources.tables import AppendableTable, TableWithQuarantine, Table
from moodtide.sources.time_layout import PendingRewrites, PostsByDay, in_day_partitions
from moodtide.sources.workspace import materialize


def post_table(spark: SparkSession, work_dir: str) -> PostsByDay:
    """Return the post store under ``work_dir``."""
    return PostsByDay(spark, f"{work_dir}/posts")


def bad_line_table(spark: SparkSession, work_dir: str) -> Table:
    """Return the quarantine table for JSON lines that are not valid posts."""
    return Table(
        spark, f"{work_dir}/bad_lines", "line_id BIGINT, raw_line STRING, status STRING"
    )


def unmatched_update_table(spark: SparkSession, work_dir: str) -> Table:
    """Return the table of score updates that matched no stored post."""
    return Table(spark, f"{work_dir}/unmatched_score_updates", schemas.SCORE_UPDATES)


def ingest_json_lines(
    posts: PostsByDay, lines: DataFrame, quarantine: AppendableTable, now_ms: int
) -> None:
    """Parse JSON lines and atomically append posts with new ids. Invalid lines are quarantined without duplicates."""
    parsed = materialize(parse_lines(lines))
    quarantine.append(select_invalid_lines(parsed).subtract(quarantine.read()))
    existing_ids = lookup_join(
        posts.read().select("post_id"),
        parsed.select("post_id"),
        ["post_id"],
        "left_semi",
    )
    new_posts = deduplicate_valid_lines(parsed).join(
        existing_ids, "post_id", "left_anti"
    )
    posts.append(new_posts.withColumn("stored_ms", F.lit(now_ms)))


def merge_cells(
    posts: PostsByDay | PendingRewrites, cells: DataFrame, family: str = DEFAULT_FAMILY
) -> None:
    """Merge cell changes into the stored posts. The merge is atomic and idempotent.

    Post text is read only from day partitions referenced by the cells' timestamps and from other partitions that
    contain an edited post id. Only partitions in which a stored post actually changes are rewritten.
    """
    edits = materialize(build_cell_edits(cells, family))
    edited_posts = lookup_join(
        posts.read(), edits.select("post_id"), ["post_id"], "left_semi"
    )
    referenced_days = posts.slices_of(edited_timestamps(edits))
    other_days = posts.slices_of(
        edited_posts.filter(~in_day_partitions(referenced_days))
    )
    changed = materialize(
        get_changed_posts(
            edited_posts.filter(in_day_partitions(referenced_days + other_days)), edits
        )
    )
    replaced = changed.filter("was_stored").select(
        "post_id", F.col("former_timestamp").alias("post_timestamp")
    )

    def drop_replaced_posts(stored_posts: DataFrame) -> DataFrame:
        return lookup_join(
            stored_posts, replaced.select("post_id"), ["post_id"], "left_anti"
        )

    posts.rewrite(
        posts.slices_of(replaced), drop_replaced_posts, changed.filter("is_new")
    )


def merge_scores(
    posts: PostsByDay | PendingRewrites,
    score_updates: DataFrame,
    unmatched: AppendableTable,
) -> DataFrame:
    """Atomically apply the latest score update for each post and return the ``outcome`` of every changed post.

    Updates for unknown posts are appended to ``unmatched`` without duplicates, so they can be replayed once the posts
    arrive. Changes are detected without reading post text, and only the affected day partitions are rewritten.
    """
    candidates = prefilter_by_join_key(posts.read(), score_updates, ["post_id"])
    outcomes = materialize(
        classify_score_updates(candidates, get_latest_score_updates(score_updates))
    )
    unknown_ids = outcomes.filter(F.col("outcome") == "unknown").select("post_id")
    unmatched_updates = lookup_join(
        score_updates, unknown_ids, ["post_id"], "left_semi"
    )
    unmatched.append(
        conform_to_schema(unmatched_updates, schemas.SCORE_UPDATES).subtract(
            unmatched.read()
        )
    )
    changed = outcomes.filter(~F.col("outcome").isin("unknown", "unchanged"))
    if affected_days := posts.slices_of(changed):
        posts.rewrite(
            affected_days, lambda stored_posts: apply_scores(stored_posts, changed)
        )
    return changed.select("post_id", "outcome")


class LoadedPosts:
    """Posts loaded from JSON lines, with a quarantine for invalid lines."""

    def __init__(self, spark: SparkSession, work_dir: str):
        self._table = TableWithQuarantine(
            spark, f"{work_dir}/loaded_posts", PARSED_SCHEMA
        )

    def load(self, lines: DataFrame, run_id: str | None = None) -> DataFrame:
        """Parse and store the lines, and return the parse result for each."""
        return self._table.append(
            parse_lines(lines), F.col("status") == "ok", run_id
        ).drop("raw_line")

    def posts(self) -> DataFrame:
        """Return the typed posts, each with its source ``line_id``."""
        return self._table.accepted().select(*JSON_FIELD_TYPES, "line_id")

    def quarantine(self) -> DataFrame:
        """Return the raw invalid lines, with the failure reason in ``status``."""
        return select_invalid_lines(self._table.quarantined())


class ValidatedArchive:
    """Reports with valid JSON and consistent totals, with a quarantine for those that fail validation."""

    def __init__(self, spark: SparkSession, work_dir: str):
        validation_schema = "status STRING, window_count BIGINT, global_matches BIGINT, window_matches BIGINT"
        self._table = TableWithQuarantine(
            spark,
            f"{work_dir}/checked_reports",
            f"{schemas.REPORTS}, {validation_schema}",
        )

    def load(self, reports: DataFrame, run_id: str | None = None) -> DataFrame:
        """Validate, repair and store the reports, and return the validation result for each."""
        is_valid = F.col("status").isin("ok", "repaired")
        return self._table.append(validate_reports(reports), is_valid, run_id).drop(
            "result"
        )

    def reports(self) -> DataFrame:
        """Return the valid reports in the archive schema."""
        return conform_to_schema(self._table.accepted(), schemas.REPORTS)

    def quarantine(self) -> DataFrame:
        """Return the invalid reports as originally stored, with the failure reason in ``status``."""
        return conform_to_schema(
            self._table.quarantined(), f"{schemas.REPORTS}, status STRING"
        )
