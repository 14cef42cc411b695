"""Apply changes to stored posts from the store's raw versioned cells and from late or corrected scores."""

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodtide.functions.decoding import decode_cell
from moodtide.operators.joins import lookup_join
from moodtide.operators.posts import CORE_COLUMNS

DEFAULT_FAMILY = "primary"

# Data types of the post columns that are stored as cells.
CELL_TYPES = {
    "content": "string",
    "post_timestamp": "bigint",
    "sentiment": "int",
    "language": "string",
    "nick": "string",
}

_POST_COLUMNS = ("post_id", *CELL_TYPES, "stored_ms")


def get_latest_cells(
    cells: DataFrame, columns: Sequence[str], family: str = DEFAULT_FAMILY
) -> DataFrame:
    """Return one row per post, with each column's latest cell as a struct of ``written_ms`` and ``cell_value``.

    Uses a single aggregation, which drops old versions before the shuffle and also supports streaming input.
    """
    qualifier = F.col("qualifier")
    version = F.struct("written_ms", "cell_value")
    selected_cells = cells.filter(
        (F.col("cell_family") == family) & qualifier.isin(*columns)
    )
    return selected_cells.groupBy("post_id").agg(
        *(F.max(F.when(qualifier == name, version)).alias(name) for name in columns)
    )


def _decode_cell_value(name: str) -> Column:
    return decode_cell(F.col(f"{name}.cell_value"), CELL_TYPES[name])


def _is_malformed(name: str) -> Column:
    return F.col(f"{name}.cell_value").isNotNull() & _decode_cell_value(name).isNull()


def decode_posts(latest_cells: DataFrame) -> DataFrame:
    """Decode the latest cells into typed core columns. Missing, deleted or malformed cells become null.

    ``bad_cells`` counts the malformed cells, and ``updated_ms`` is the latest write time across the core columns.
    """
    return latest_cells.select(
        "post_id",
        *(_decode_cell_value(name).alias(name) for name in CORE_COLUMNS),
        reduce(add, (_is_malformed(name).cast("int") for name in CORE_COLUMNS)).alias(
            "bad_cells"
        ),
        F.greatest(*(f"{name}.written_ms" for name in CORE_COLUMNS)).alias(
            "updated_ms"
        ),
    )


def build_cell_edits(cells: DataFrame, family: str = DEFAULT_FAMILY) -> DataFrame:
    """Return one row per post that has valid cells, with a ``<column>_edit`` for each and their earliest write time.

    A malformed latest cell is ignored, with no fallback to an older version. A deletion is an edit with a null value.
    """

    def build_edit(name: str) -> Column:
        is_valid = F.col(name).isNotNull() & ~_is_malformed(name)
        return F.when(
            is_valid,
            F.struct(f"{name}.written_ms", _decode_cell_value(name).alias("value")),
        ).alias(f"{name}_edit")

    return (
        get_latest_cells(cells, list(CELL_TYPES), family)
        .select("post_id", *map(build_edit, CELL_TYPES))
        .withColumn(
            "first_written_ms",
            F.least(*(f"{name}_edit.written_ms" for name in CELL_TYPES)),
        )
        .filter(F.col("first_written_ms").isNotNull())
    )


def edited_timestamps(edits: DataFrame) -> DataFrame:
    """Return the new ``post_timestamp`` of each post with a timestamp edit, or null if the edit is a deletion."""
    timestamp_edit = F.col("post_timestamp_edit")
    return edits.filter(timestamp_edit.isNotNull()).select(
        timestamp_edit["value"].alias("post_timestamp")
    )


def apply_edits(posts: DataFrame, edits: DataFrame, how: str = "full") -> DataFrame:
    """Upsert edits into posts. Inserted posts take ``stored_ms`` from the write time of their earliest edit.

    Extra columns pass through. A "right" join omits unedited posts and keeps the result partitioned by post id.
    """

    def merge_column(name: str) -> Column:
        return (
            F.when(F.col(f"{name}_edit").isNull(), F.col(name))
            .otherwise(F.col(f"{name}_edit.value"))
            .alias(name)
        )

    stored_ms = F.coalesce("stored_ms", "first_written_ms").alias("stored_ms")
    extra_cols = (name for name in posts.columns if name not in _POST_COLUMNS)
    return posts.join(edits, "post_id", how).select(
        "post_id", *map(merge_column, CELL_TYPES), stored_ms, *extra_cols
    )


def get_changed_posts(posts: DataFrame, edits: DataFrame) -> DataFrame:
    """Return the merged rows of posts that the edits insert or actually modify, with no shuffle beyond the join.

    ``was_stored`` and ``former_timestamp`` describe the original row. ``is_new`` flags the rows to write. It is true
    for every row, except that a duplicated id gets one flagged row per distinct version not already stored.
    """
    post_struct = F.struct(*_POST_COLUMNS)
    merged = apply_edits(
        posts.withColumn("former", post_struct), edits, "right"
    ).select(
        *_POST_COLUMNS,
        F.col("former").isNotNull().alias("was_stored"),
        F.col("former.post_timestamp").alias("former_timestamp"),
        post_struct.eqNullSafe(F.col("former")).alias("is_same"),
    )
    is_first = (
        F.row_number().over(
            Window.partitionBy(*_POST_COLUMNS).orderBy(F.desc("is_same"))
        )
        == 1
    )
    return (
        merged.withColumn("is_new", is_first & ~F.col("is_same"))
        .withColumn("changes", F.bool_or("is_new").over(Window.partitionBy("post_id")))
        .filter("changes")
        .drop("is_same", "changes")
    )


def get_latest_score_updates(score_updates: DataFrame) -> DataFrame:
    """Return each post's latest score as ``new_sentiment``, taking the highest on a tie. Null withdraws the score."""
    latest_update = F.max(F.struct("scored_ms", "sentiment"))
    return score_updates.groupBy("post_id").agg(
        latest_update["sentiment"].alias("new_sentiment")
    )


def classify_score_updates(posts: DataFrame, latest_updates: DataFrame) -> DataFrame:
    """Set each update's ``outcome``: "unchanged", "scored", "withdrawn", "rescored", or "unknown" if no post matches."""
    old_sentiment = F.col("sentiment")
    new_sentiment = F.col("new_sentiment")
    outcome = (
        F.when(F.col("known").isNull(), "unknown")
        .when(old_sentiment.eqNullSafe(new_sentiment), "unchanged")
        .when(old_sentiment.isNull(), "scored")
        .when(new_sentiment.isNull(), "withdrawn")
        .otherwise("rescored")
    )
    joined = posts.withColumn("known", F.lit(True)).join(
        latest_updates, "post_id", "right"
    )
    return joined.select(
        "post_id", "post_timestamp", new_sentiment, outcome.alias("outcome")
    )


def apply_scores(posts: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Overwrite ``sentiment`` with ``new_sentiment`` for the posts that appear in ``outcomes``."""
    sentiment = F.when(F.col("has_outcome"), F.col("new_sentiment")).otherwise(
        F.col("sentiment")
    )
    scores = outcomes.select(
        "post_id", "new_sentiment", F.lit(True).alias("has_outcome")
    )
    return (
        lookup_join(posts, scores, ["post_id"], "left")
        .withColumn("sentiment", sentiment)
        .select(posts.columns)
    )
