"""Helpers for building and checking small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df, get_physical_plan

DOCS_SCHEMA = "doc_id BIGINT, text STRING"

# Names that the operators use for their intermediate columns.
INTERNAL_COLUMN_NAMES = (
    "key",
    "row",
    "identity",
    "salt",
    "count",
    "block",
    "group",
    "words",
    "claims",
    "edits",
    "a.b`c",
)

EDGE_CASE_TEXTS = (None, "", " \t\n", "x", "Ünï 😀 \u0301e", "\x00\x1f a\u00a0b\u2003c")

_SYLLABLES = ("ta", "re", "mo", "lin", "su", "ver", "ka", "do", "pe", "nor", "ti", "sa")
_STOP_WORDS = ("the", "of", "and", "a", "to", "in")


def generate_prose(num_words: int, seed: int) -> str:
    """Generate sentences of random pseudo-words, determined by ``seed``."""
    rng = random.Random(seed)

    def random_word() -> str:
        if rng.random() < 0.35:
            return rng.choice(_STOP_WORDS)
        return "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))

    sentences = []
    while num_words > 0:
        length = min(num_words, rng.randint(5, 16))
        sentences.append(
            " ".join(random_word() for _ in range(length)).capitalize() + "."
        )
        num_words -= length
    return " ".join(sentences)


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a multi-partition documents DataFrame with sequential IDs starting at 0."""
    return create_df(spark, enumerate(texts), DOCS_SCHEMA).repartition(3)


def with_conflicting_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    """Add a column set to "mine" for each internal column name and each of ``extra_names``, plus a map column."""
    conflicting_cols = [
        F.lit("mine").alias(name) for name in (*INTERNAL_COLUMN_NAMES, *extra_names)
    ]
    return df.select(
        "*", *conflicting_cols, F.create_map(F.lit("k"), F.lit(1.5)).alias("tags")
    )


def assert_conflicting_columns_preserved(df: DataFrame) -> None:
    """Assert that the columns from ``with_conflicting_columns`` are unchanged and that all column names are unique."""
    assert len(set(df.columns)) == len(df.columns)
    for row in df.collect():
        assert {row[name] for name in INTERNAL_COLUMN_NAMES} == {"mine"} and row[
            "tags"
        ] == {"k": 1.5}


def collect_by_doc_id(df: DataFrame, column: str) -> list:
    """Collect the values of one column, ordered by ``doc_id``."""
    return [
        row[1]
        for row in sorted(df.select("doc_id", column).collect(), key=lambda row: row[0])
    ]


def assert_no_python_udfs(df: DataFrame) -> None:
    """Assert that the physical plan runs no Python code on the executors."""
    assert not any(
        node in get_physical_plan(df) for node in ("EvalPython", "InPandas", "InArrow")
    )


def query_sample(data_dir: str, sql: str, **overrides: DataFrame) -> list[tuple]:
    """Run SQL in DuckDB over the corpus tables in ``data_dir``, substituting any tables given in ``overrides``."""
    connection = duckdb.connect()
    for name in ("documents", "labels", "benchmark", "embeddings", "conversations"):
        if name in overrides:
            connection.register(name, overrides[name].toArrow())
        else:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
    return connection.sql(sql).fetchall()
