"""Conversions between binary broker data and strings."""

from pyspark.sql import Column
from pyspark.sql.functions import make_valid_utf8


def decode_utf8(data: Column) -> Column:
    """Decode bytes as UTF-8, replacing invalid sequences with U+FFFD."""
    return make_valid_utf8(data.cast("string"))
