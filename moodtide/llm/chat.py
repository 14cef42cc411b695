"""Format logged conversations as training text, keeping only the latest snapshot of each.

A service that logs the full history with every request stores a conversation once per turn. Training on all of
these snapshots would repeat the early turns many times. This module uses only built-in Spark functions.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodtide.llm.rows import sha256_key, broadcast_or_salted_join, clean_utf8_text
from moodtide.llm.spans import prefix_scan
from moodtide.operators.ordering import with_preceding_aggregates
from moodtide.sources.workspace import materialize

TURNS_PER_PART = 1024

# The rolling hash has two independent 64-bit lanes.
_HASH_LANES = ("low", "high")


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``opening``, role, ``after_role``, text, ``closing``. Defaults to ChatML."""

    opening: str = "<|im_start|>"
    after_role: str = "\n"
    closing: str = "<|im_end|>\n"
    trained_role: str = "assistant"
    missing_role: str = "unknown"


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render conversations from ``conv_id, turn, role, text`` rows, dropping any that is a prefix of a longer one.

    Returns ``conv_id``, ``part``, the conversation's ``n_turns``, the number of logged ``copies``, the part's
    ``text``, and its ``trained_spans``: the code point ranges of the trained role's text, including ``closing``.
    Each conversation produces one row (part 0) unless it has more than ``turns_per_part`` turns, in which case it is
    split across rows so that no task has to hold all of it in memory.

    Conversations are compared by their sequence of roles and full texts; turn numbers only determine the order.
    Identical conversations are deduplicated to the smallest id, and duplicate rows count once. Null turn numbers sort
    last, and ties are broken by role and then by the SHA-256 of the text. Null text is treated as empty and a null
    role as the template's ``missing_role``. Rows with a null id form one conversation, whose id sorts first. Other
    columns are ignored, and empty input returns no rows.
    """
    if turns_per_part < 1:
        raise ValueError("turns_per_part must be at least 1")
    role = F.coalesce("role", F.lit(template.missing_role))
    sort_key = F.struct(
        F.isnull("turn").alias("last"),
        "turn",
        role.alias("role"),
        F.sha2(clean_utf8_text(), 256).alias("text_hash"),
    )
    turns = turns.select(
        F.struct("conv_id").alias("log"),
        sort_key.alias("place"),
        clean_utf8_text().alias("text"),
    )

    hashed_turns = _with_prefix_hashes(
        turns.select("log", "place").distinct(), turns_per_part
    )
    deduplicated_parts = (
        hashed_turns.select("log", "part")
        .distinct()
        .join(_drop_prefix_conversations(hashed_turns), "log")
    )

    turn_key = sha256_key(
        "log.conv_id", "place.turn", "place.role", "place.text_hash"
    ).alias("turn_key")
    overflow_turns = hashed_turns.filter(F.col("part") > 0).select(turn_key, "part")
    parts = (
        broadcast_or_salted_join(
            turns.withColumn("turn_key", turn_key), overflow_turns, ["turn_key"], "left"
        )
        .groupBy("log", F.coalesce("part", F.lit(0)).alias("part"))
        .agg(F.sort_array(F.collect_set(F.struct("place", "text"))).alias("turns"))
    )
    return _render_parts(parts.join(deduplicated_parts, ["log", "part"]), template)


def _with_prefix_hashes(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Add each turn's position, its hash, and the hash of all preceding turns (``earlier_<lane>``).

    A prefix hash is the sum of the (position, role, text) hashes of its turns. Sums can be computed incrementally and
    combined across blocks, so a very long conversation is hashed in parallel by many tasks.
    """
    block = F.coalesce(F.floor(F.col("place.turn") / turns_per_part), F.lit(2**63 - 1))
    numbered = with_preceding_aggregates(
        turns.withColumn("turns", F.lit(1)), ["log"], ["place"], block, sums=["turns"]
    )
    position = F.col("earlier_turns")
    hash_cols = (
        F.xxhash64(F.lit(lane), position, "place.role", "place.text_hash")
        .cast("decimal(38, 0)")
        .alias(lane)
        for lane in _HASH_LANES
    )
    part = F.floor(position / turns_per_part).alias("part")
    hashed_turns = numbered.select(
        "log", "place", position.alias("position"), part, *hash_cols
    )
    return materialize(
        with_preceding_aggregates(
            hashed_turns, ["log"], ["position"], F.col("part"), sums=_HASH_LANES
        )
    )


def _drop_prefix_conversations(hashed_turns: DataFrame) -> DataFrame:
    """Return one ``log`` for each distinct turn sequence that is not a proper prefix of another."""
    key_cols = ["n_turns", *_HASH_LANES]
    prefixes = (
        hashed_turns.select("position", *(f"earlier_{lane}" for lane in _HASH_LANES))
        .toDF(*key_cols)
        .distinct()
    )
    conversations = hashed_turns.groupBy("log").agg(
        F.count("*").alias("n_turns"),
        *(F.sum(lane).alias(lane) for lane in _HASH_LANES),
    )
    deduplicated = conversations.groupBy(*key_cols).agg(
        F.min("log").alias("log"), F.count("*").alias("copies")
    )
    return deduplicated.join(prefixes, key_cols, "left_anti").select(
        "log", "n_turns", "copies"
    )


def _render_parts(parts: DataFrame, template: ChatTemplate) -> DataFrame:
    def render_body(turn: Column) -> Column:
        return F.concat(turn["text"], F.lit(template.closing))

    def render_turn(turn: Column) -> Column:
        return F.concat(
            F.lit(template.opening),
            turn["place"]["role"],
            F.lit(template.after_role),
            render_body(turn),
        )

    def get_trained_span(turn: Column, end: Column) -> Column:
        span = F.struct(
            (end - F.length(render_body(turn))).alias("start"), end.alias("end")
        )
        return F.when(turn["place"]["role"] == template.trained_role, span)

    end_offsets = prefix_scan(
        F.transform("turns", lambda turn: F.length(render_turn(turn)))
    )
    return parts.select(
        "log.conv_id",
        "part",
        "n_turns",
        "copies",
        F.array_join(F.transform("turns", render_turn), "").alias("text"),
        F.array_compact(F.zip_with("turns", end_offsets, get_trained_span)).alias(
            "trained_spans"
        ),
    )
