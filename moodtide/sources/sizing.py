"""DataFrame size estimation for deciding whether to broadcast."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
)

BROADCAST_LIMIT_SETTING = "spark.moodtide.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 2**20

_ROW_OVERHEAD_BYTES = 32


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum size of a broadcast table, in bytes."""
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)))


def _field_size_sql(field: StructField) -> str:
    if isinstance(field.dataType, (StringType, BinaryType)):
        return f"8L + coalesce(octet_length(`{field.name}`), 0)"
    if isinstance(field.dataType, (ArrayType, MapType, StructType)):
        return f"8L + coalesce(octet_length(to_json(`{field.name}`)), 0)"
    return "8L"


def estimate_size_bytes(df: DataFrame) -> int:
    """Estimate a DataFrame's in-memory size from its rows rather than from compressed file sizes."""
    row_size_sql = " + ".join(
        [str(_ROW_OVERHEAD_BYTES), *map(_field_size_sql, df.schema.fields)]
    )
    return df.selectExpr(f"sum({row_size_sql})").first()[0] or 0


def fits_broadcast(df: DataFrame) -> bool:
    """Estimate a DataFrame's size and return whether it is within the broadcast limit."""
    return estimate_size_bytes(df) <= get_broadcast_limit(df.sparkSession)
