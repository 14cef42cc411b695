"""Parse and validate archived JSON reports, which may be duplicated, truncated or invalid."""

from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodtide.functions.clock import bigint
from moodtide.functions.decoding import (
    STRICT_JSON_OPTIONS,
    json_checksum,
    wrap_json_with_checksum,
)
from moodtide.functions.metrics import METRIC_TYPES
from moodtide.operators.ordering import top_per_group
from moodtide.sources.workspace import materialize

REPORT_METADATA_COLUMNS = (
    "job_id",
    "search_query",
    "start_timestamp",
    "stop_timestamp",
    "job_tag",
)

# Legacy runs wrote counts as floats ("5.0", "1.2E7"), so every metric is first parsed as a double.
_METRICS_SCHEMA = (
    "struct<" + ", ".join(f"{name}: double" for name in METRIC_TYPES) + ">"
)
_CHECKSUMMED_DOCUMENT_SCHEMA = f"array<struct<global: {_METRICS_SCHEMA}, windows: map<string, {_METRICS_SCHEMA}>, seal: bigint>>"


def _has_all_metrics(numbers: Column) -> Column:
    def is_valid(name: str, sql_type: str) -> Column:
        value = numbers[name]
        return value.isNotNull() & value.try_cast(sql_type).cast("double").eqNullSafe(
            value
        )

    return reduce(
        and_, (is_valid(name, sql_type) for name, sql_type in METRIC_TYPES.items())
    )


def with_parsed_document(reports: DataFrame) -> DataFrame:
    """Parse ``result`` into a ``document`` column, which is null unless the entire report is readable.

    Readable means exactly one standard JSON object in which "global" and every window contain all eight metrics as
    numbers, counts are whole numbers, and the window keys are distinct integers.
    """
    parsed = F.col("parsed")
    document = F.get(parsed, 0)
    window_ends = F.transform(
        F.map_keys(document["windows"]),
        lambda key: F.when(key.rlike(r"\A-?\d+\z"), key.try_cast("bigint")),
    )
    is_readable = (
        (F.get(parsed, 1)["seal"] == json_checksum(F.col("result")))
        & _has_all_metrics(document["global"])
        & F.forall(F.map_values(document["windows"]), _has_all_metrics)
        & (
            F.size(F.array_distinct(F.array_compact(window_ends)))
            == F.size(document["windows"])
        )
    )
    return (
        reports.withColumn(
            "parsed",
            F.from_json(
                wrap_json_with_checksum(F.col("result")),
                _CHECKSUMMED_DOCUMENT_SCHEMA,
                STRICT_JSON_OPTIONS,
            ),
        )
        .withColumn("document", F.when(is_readable, document))
        .drop("parsed")
    )


def explode_report_windows(reports: DataFrame) -> DataFrame:
    """Return one typed row per window of each distinct readable report, with the metric values as stored."""
    windows = with_parsed_document(reports.distinct()).select(
        *REPORT_METADATA_COLUMNS, F.inline(F.map_entries("document.windows"))
    )
    metrics = (
        F.col(f"value.{name}").cast(sql_type).alias(name)
        for name, sql_type in METRIC_TYPES.items()
    )
    return windows.select(
        *REPORT_METADATA_COLUMNS,
        F.col("key").cast("bigint").alias("window_end"),
        *metrics,
    )


def validate_reports(reports: DataFrame) -> DataFrame:
    """Assign each report a ``status``: "unreadable", "inconsistent", "repaired" or "ok".

    Legacy runs with no matches omitted the opening brace of the windows object. It is restored in the ``result`` of
    repaired reports; all other reports keep their stored text. Inconsistent means that the global counts do not
    equal the sums over the windows.
    """
    repaired_result = F.regexp_replace("result", r'"windows":\}\}\z', '"windows":{}}')
    parsed = with_parsed_document(
        reports.withColumns({"stored": F.col("result"), "result": repaired_result})
    )

    def global_count(name: str) -> Column:
        return F.col(f"document.global.{name}").cast("bigint")

    def sum_over_windows(name: str) -> Column:
        windows = F.map_values("document.windows")
        return F.aggregate(
            windows,
            bigint(0),
            lambda acc, window: F.try_add(acc, window[name].cast("bigint")),
        )

    count_metrics = ("matches", "pos_matches", "neg_matches")
    status = (
        F.when(F.col("document").isNull(), "unreadable")
        .when(
            reduce(
                or_,
                (
                    ~global_count(name).eqNullSafe(sum_over_windows(name))
                    for name in count_metrics
                ),
            ),
            "inconsistent",
        )
        .when(F.col("result") != F.col("stored"), "repaired")
        .otherwise("ok")
    )
    return parsed.withColumn("status", status).select(
        *REPORT_METADATA_COLUMNS,
        F.when(F.col("status") == "repaired", F.col("result"))
        .otherwise(F.col("stored"))
        .alias("result"),
        "status",
        F.array_size(F.map_keys("document.windows"))
        .cast("bigint")
        .alias("window_count"),
        global_count("matches").alias("global_matches"),
        sum_over_windows("matches").alias("window_matches"),
    )


def latest_reports(reports: DataFrame) -> DataFrame:
    """Return the readable report count and the latest and previous report's metrics per job tag and search query."""
    group_keys = ["job_tag", "search_query"]
    parsed = with_parsed_document(reports.distinct()).select(
        *REPORT_METADATA_COLUMNS, "result", F.col("document.global").alias("totals")
    )
    readable_reports = materialize(parsed).filter(F.col("totals").isNotNull())
    newest_first = [
        F.desc(name)
        for name in ("stop_timestamp", "start_timestamp", "job_id", "result")
    ]

    def value_at_rank(rank: int, value: Column) -> Column:
        return F.max(F.when(F.col("place") == rank, value))

    matches = F.col("totals.matches").cast("bigint")
    polarity = F.col("totals.polarity")
    latest_two = (
        top_per_group(readable_reports, group_keys, newest_first, 2, "place")
        .groupBy(*group_keys)
        .agg(
            value_at_rank(1, F.col("job_id")).alias("job_id"),
            value_at_rank(1, F.col("stop_timestamp")).alias("stop_timestamp"),
            value_at_rank(1, matches).alias("matches"),
            value_at_rank(1, polarity).alias("polarity"),
            value_at_rank(2, matches).alias("previous_matches"),
            value_at_rank(2, polarity).alias("previous_polarity"),
        )
    )
    return (
        readable_reports.groupBy(*group_keys)
        .agg(F.count("*").alias("report_count"))
        .join(latest_two, group_keys)
    )
