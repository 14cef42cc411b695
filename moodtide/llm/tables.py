"""Read and validate the tables in a corpus directory."""

from pyspark.sql import DataFrame, SparkSession

REQUIRED_COLUMNS = {
    "documents": ("doc_id", "text"),
    "labels": ("doc_id", "quality"),
    "benchmark": ("item_id", "text"),
    "embeddings": ("vec_id", "embedding"),
    "conversations": ("conv_id", "turn", "role", "text"),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` (a file or directory) and check it has the required columns. Extra columns are allowed."""
    df = spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")
    if missing := [
        column for column in REQUIRED_COLUMNS[name] if column not in df.columns
    ]:
        raise ValueError(f"{name} lacks the columns {', '.join(missing)}")
    return df
