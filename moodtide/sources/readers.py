"""Readers that apply each input table's declared schema, regardless of storage format."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from moodtide import schemas
from moodtide.sources.files import Folder

FILE_FORMATS = ("parquet", "orc", "json", "csv")

# By default, Spark's file source ignores files a week older than the latest one, such as copies with preserved mtimes.
_MAX_FILE_AGE = "36500d"


def conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select the schema's columns by name and cast them to its types."""
    fields = StructType.fromDDL(schema).fields
    return df.selectExpr(
        *(
            f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`"
            for f in fields
        )
    )


def read_table(
    spark: SparkSession,
    table: str,
    path: str | None = None,
    source: str = "parquet",
    **options: str,
) -> DataFrame:
    """Read an input table from files or through a connector, such as JDBC or a wide-column store connector.

    Files are read with the declared schema. Connectors supply their own schema, which is cast to the declared one.
    """
    schema = schemas.SCHEMA_BY_TABLE[table]
    reader = spark.read.format(source).options(**options)
    if source in FILE_FORMATS:
        return reader.schema(schema).load(path)
    return conform_to_schema(reader.load(path), schema)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON Lines files as raw text with the ``post_lines`` schema. Line ids are unique within a single read."""
    return (
        spark.read.text(path)
        .toDF("raw_line")
        .select(F.monotonically_increasing_id().alias("line_id"), "raw_line")
    )


def stream_table(
    spark: SparkSession, table: str, path: str, source: str = "parquet", **options: str
) -> DataFrame:
    """Read an input table as a stream of the existing and newly arriving files at a path."""
    if Folder(spark, path).is_file():
        # Spark streams only from a directory or glob, so convert a single file path to a glob matching only that file.
        parent, separator, filename = path.rpartition("/")
        path = f"{parent}{separator}{{{filename}}}"
    reader = (
        spark.readStream.format(source)
        .schema(schemas.SCHEMA_BY_TABLE[table])
        .option("maxFileAge", _MAX_FILE_AGE)
    )
    return reader.options(**options).load(path)
