"""Parse and validate posts from JSON Lines files."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodtide.functions.decoding import json_checksum, wrap_json_with_checksum

# Supported JSON fields and their types. All other fields are ignored.
JSON_FIELD_TYPES = {
    "post_id": "bigint",
    "content": "string",
    "post_timestamp": "bigint",
    "sentiment": "int",
    "language": "string",
    "nick": "string",
}

PARSED_SCHEMA = ", ".join(
    [
        "line_id bigint",
        "status string",
        *(f"{name} {data_type}" for name, data_type in JSON_FIELD_TYPES.items()),
        "raw_line string",
    ]
)


def _extract_typed_field(name: str) -> Column:
    """Extract a field's value, or null if it has the wrong JSON type or does not fit the declared column type."""
    expected_type = "STRING" if JSON_FIELD_TYPES[name] == "string" else "BIGINT"
    return F.when(
        F.col(f"{name}_kind") == expected_type,
        F.try_variant_get("parsed", f"$[0].{name}", JSON_FIELD_TYPES[name]),
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each line and assign a ``status``. "ok" lines get the post columns; all others keep their ``raw_line``.

    The status is "malformed" unless the line is exactly one standard JSON object, "bad_type" if a field has the
    wrong type, and "no_id" if the post id is missing. Lines are parsed as variants to preserve each value's type,
    because parsing with a schema would silently coerce the number 5 to the string "5".
    """
    line = F.col("raw_line")
    is_object = line.rlike(r"\A\s*\{") & (
        F.try_variant_get("parsed", "$[1].seal", "bigint") == json_checksum(line)
    )
    type_cols = {
        f"{name}_kind": F.schema_of_variant(
            F.try_variant_get("parsed", f"$[0].{name}", "variant")
        )
        for name in JSON_FIELD_TYPES
    }
    has_type_mismatch = reduce(
        or_,
        (
            (F.col(f"{name}_kind") != "VOID") & F.col(name).isNull()
            for name in JSON_FIELD_TYPES
        ),
    )
    status = (
        F.when(~is_object.eqNullSafe(True), "malformed")
        .when(has_type_mismatch, "bad_type")
        .when(F.col("post_id").isNull(), "no_id")
        .otherwise("ok")
    )
    classified = (
        lines.withColumn("parsed", F.try_parse_json(wrap_json_with_checksum(line)))
        .withColumns(type_cols)
        .withColumns({name: _extract_typed_field(name) for name in JSON_FIELD_TYPES})
        .withColumn("status", status)
    )
    is_valid = F.col("status") == "ok"
    post_cols = (F.when(is_valid, F.col(name)).alias(name) for name in JSON_FIELD_TYPES)
    return classified.select(
        "line_id", "status", *post_cols, F.when(~is_valid, line).alias("raw_line")
    )


def deduplicate_valid_lines(parsed_lines: DataFrame) -> DataFrame:
    """Deduplicate "ok" lines by post id, keeping the lowest ``line_id``. The result stays partitioned by post id."""
    value_cols = (name for name in JSON_FIELD_TYPES if name != "post_id")
    first_line = F.min_by(F.struct(*value_cols, "line_id"), "line_id").alias("line")
    return (
        parsed_lines.filter(F.col("status") == "ok")
        .groupBy("post_id")
        .agg(first_line)
        .select("post_id", "line.*")
    )


def select_invalid_lines(parsed_lines: DataFrame) -> DataFrame:
    """Return the raw lines that failed validation, with the rejection reason in ``status``."""
    return parsed_lines.filter(F.col("status") != "ok").select(
        "line_id", "raw_line", "status"
    )
