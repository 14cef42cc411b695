"""Strict decoding of bytes and JSON. Malformed input yields null instead of failing the task."""

from pyspark.sql import Column
from pyspark.sql import functions as F

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_INTEGER_BYTES = {"int": 4, "bigint": 8}


def decode_cell(value: Column, sql_type: str) -> Column:
    """Decode a binary cell as UTF-8 text ("string") or as a big-endian two's complement "int" or "bigint"."""
    if sql_type == "string":
        return F.try_validate_utf8(value.cast("string"))
    byte_width = _INTEGER_BYTES[sql_type]
    padding_bits = 64 - 8 * byte_width
    raw_long = F.conv(F.hex(value), 16, -10).cast("bigint")
    sign_extended = F.shiftright(F.shiftleft(raw_long, padding_bits), padding_bits)
    return F.when(F.octet_length(value) == byte_width, sign_extended.cast(sql_type))


def json_checksum(text: Column) -> Column:
    """Compute the checksum that ``wrap_json_with_checksum`` appends to the text."""
    return F.xxhash64(text)


def wrap_json_with_checksum(text: Column) -> Column:
    """Wrap text in the JSON array ``[<text>, {"seal": <checksum>}]``.

    Spark's JSON parsers stop after the first value and ignore trailing content. The second array element is the
    checksum only if the text is exactly one JSON value, so a single parse both reads and validates it.
    """
    return F.concat(
        F.lit("["),
        text,
        F.lit(',{"seal":'),
        json_checksum(text).cast("string"),
        F.lit("}]"),
    )
