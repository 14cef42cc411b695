"""Helpers for hashing texts and rows, and for passing input columns through joins without name collisions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodtide.operators.joins import (
    UNHASHABLE_TYPES,
    columns_excluding_types,
    lookup_join,
)
from moodtide.sources.workspace import materialize


def clean_utf8_text(column: str = "text") -> Column:
    """Normalise a text column for the operators: null becomes an empty string, and invalid UTF-8 becomes U+FFFD."""
    return F.coalesce(F.make_valid_utf8(column), F.lit(""))


def sha256_key(*values: Column | str) -> Column:
    """Build a non-null SHA-256 key that matches only for equal values. Null and the empty string hash differently."""
    columns = [F.col(value) if isinstance(value, str) else value for value in values]
    digests = [
        F.coalesce(F.sha2(column.cast("string"), 256), F.lit("-")) for column in columns
    ]
    return F.unhex(F.sha2(F.concat(*digests), 256))


def _quoted_col(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")


def quoted_columns(df: DataFrame) -> list[Column]:
    """Return all columns, quoted so that names containing dots or backticks resolve correctly."""
    return [_quoted_col(name) for name in df.columns]


def row_hash(df: DataFrame) -> Column:
    """Compute a deterministic 64-bit hash of each row. Columns containing maps or variants are excluded."""
    return F.xxhash64(*map(_quoted_col, columns_excluding_types(df, *UNHASHABLE_TYPES)))


def deterministic_sample(df: DataFrame, limit: int) -> DataFrame:
    """Sample up to ``limit`` rows for model fitting, taking the lowest hashes so partitioning has no effect.

    Rows whose hash is well above the expected cutoff are filtered out first, so that each task does not have to
    return ``limit`` rows.
    """
    normalised_hash = F.shiftrightunsigned(row_hash(df), 1) / 2.0**63
    return (
        df.filter(normalised_hash <= 2 * limit / max(df.count(), 1))
        .orderBy(normalised_hash)
        .limit(limit)
    )


def pack_row(df: DataFrame, **working_cols: Column) -> DataFrame:
    """Select the working columns, and nest the input columns in a ``row`` struct to avoid name collisions."""
    aliased_cols = [column.alias(name) for name, column in working_cols.items()]
    return df.select(*aliased_cols, F.struct(*quoted_columns(df)).alias("row"))


def unpack_row(df: DataFrame, **result_cols: Column) -> DataFrame:
    """Flatten the ``row`` struct and append the result columns. A result replaces an input column of the same name."""
    passthrough_names = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in result_cols
    ]
    with_results = df.select(
        "row", *(column.alias(name) for name, column in result_cols.items())
    )
    return with_results.select(
        *(F.col("row")[name].alias(name) for name in passthrough_names), *result_cols
    )


def repartition_for_compute(df: DataFrame, key: str) -> DataFrame:
    """Repartition small but compute-heavy data, which Spark would otherwise coalesce into a few tasks."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), key
    )


def broadcast_or_salted_join(
    df: DataFrame, lookup_df: DataFrame, on: list[str], how: str = "inner"
) -> DataFrame:
    """Materialize ``lookup_df`` and join it: by broadcast if its measured size is small, else with hot keys salted."""
    return lookup_join(df, materialize(lookup_df), on, how)


def look_up(df: DataFrame, key: Column, lookup_df: DataFrame) -> DataFrame:
    """Pack ``df`` with ``pack_row`` and left join ``lookup_df`` on ``key``. Unmatched rows get null lookup columns."""
    return broadcast_or_salted_join(
        pack_row(df, key=key, identity=row_hash(df)), lookup_df, ["key"], "left"
    )
