"""Strict JSON object parsing that nulls invalid values without affecting other values.

``from_json`` is fast and correct for well-formed messages. After a type mismatch, however, it may
accept truncated input, keep an earlier value of a duplicate key, or drop an entire array because of
one element. It flags those rows as corrupt, and a fallback parser reparses them value by value. The
fallback also handles the rare decimals in string fields, where ``12.50`` would become ``12.5``.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    exists,
    from_json,
    json_object_keys,
    lit,
    regexp_replace,
    schema_of_variant,
    struct,
    transform,
    when,
    zip_with,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    NumericType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

# The only string values accepted in a numeric field.
_NON_FINITE_LITERALS = ("NaN", "Infinity", "-Infinity")

_MISMATCH = "_mismatch"

# Matches the opening quote of a JSON string that starts with a bracket or a brace.
_QUOTE_BEFORE_BRACKET = r'"(?=[\[{]|\\u00[57][bB])'
# Captures the text from the previous match up to the next unquoted number, then the number itself.
_UP_TO_NUMBER = r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)(-?\d[\d.eE+-]*+)'
# Matches Spark's formatting of a decimal or scientific-notation number read into a string field.
_REFORMATTED_NUMBER = r"^-?\d+\.\d+(?:E-?\d+)?$"


def with_json_object(
    df: DataFrame, output_col: str, json_col: str, schema: StructType
) -> DataFrame:
    """Parse ``json_col`` with ``schema`` and add the result as the struct column ``output_col``.

    Only complete JSON objects are parsed. Keys are case-sensitive, duplicate keys resolve to the
    last value, and missing or wrongly typed fields are null. Numbers in string fields keep their
    original formatting. Malformed input never raises an error.
    """
    raw_json = col(json_col)
    fast_result = col("_quick")
    parse_schema = StructType([*schema, StructField(_MISMATCH, StringType())])
    # Spark parses "INF" and "+Infinity" as numbers without flagging the record as corrupt.
    needs_fallback = (
        fast_result[_MISMATCH].isNotNull()
        | raw_json.contains('INF"')
        | raw_json.contains("+Inf")
    )
    needs_fallback |= _has_reformatted_number(fast_result, schema).eqNullSafe(True)
    is_valid_object = json_object_keys(raw_json).isNotNull()
    fallback_result = _parse_object(raw_json, _to_shape_json(raw_json), schema)
    return (
        df.withColumn(
            "_quick",
            from_json(raw_json, parse_schema, {"columnNameOfCorruptRecord": _MISMATCH}),
        )
        .withColumn(
            output_col,
            when(~needs_fallback, fast_result.dropFields(_MISMATCH)).when(
                is_valid_object, fallback_result
            ),
        )
        .drop("_quick")
    )


def _has_reformatted_number(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StringType):
        return value.contains(".") & value.rlike(_REFORMATTED_NUMBER)
    if isinstance(data_type, ArrayType):
        return exists(
            value, lambda x: _has_reformatted_number(x, data_type.elementType)
        )
    fields = data_type if isinstance(data_type, StructType) else ()
    field_checks = (_has_reformatted_number(value[f.name], f.dataType) for f in fields)
    return reduce(or_, field_checks, lit(False))


def _to_shape_json(raw_json: Column) -> Column:
    """Quote all JSON numbers and prepend a space to strings that start with a bracket or brace.

    When parsed as a string, an array is indistinguishable from a string holding a serialized array.
    ``VariantType`` would distinguish them, but it rejects objects with duplicate keys.
    """
    escaped_json = regexp_replace(raw_json, _QUOTE_BEFORE_BRACKET, '" ')
    return regexp_replace(escaped_json, _UP_TO_NUMBER, '$1"$2"')


def _parse_object(raw_json: Column, shape: Column, schema: StructType) -> Column:
    """Parse each field as a type that accepts any JSON value, then convert it independently."""
    permissive_schema = StructType(
        [StructField(f.name, _permissive_type(f.dataType)) for f in schema]
    )

    def convert_field(values: Column, field: StructField) -> Column:
        value = _convert(
            values["read"][field.name], values["shape"][field.name], field.dataType
        )
        return value.alias(field.name)

    # Bind the parsed values through a single-element array to avoid reparsing the JSON per field.
    parsed = array(_parse_value_and_shape(raw_json, shape, permissive_schema))
    return transform(parsed, lambda x: struct(*(convert_field(x, f) for f in schema)))[
        0
    ]


def _permissive_type(data_type: DataType) -> DataType:
    return VariantType() if isinstance(data_type, NumericType) else StringType()


def _parse_value_and_shape(
    raw_json: Column, shape: Column, data_type: DataType
) -> Column:
    return struct(
        from_json(raw_json, data_type).alias("read"),
        from_json(shape, data_type).alias("shape"),
    )


def _convert(value: Column, shape: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StringType):
        return when(value.rlike(_REFORMATTED_NUMBER), shape).otherwise(value)
    if isinstance(data_type, ArrayType):
        elements = _parse_value_and_shape(
            value, shape, ArrayType(_permissive_type(data_type.elementType))
        )
        converted = zip_with(
            elements["read"],
            elements["shape"],
            lambda a, b: _convert(a, b, data_type.elementType),
        )
        return when(shape.startswith("["), converted)
    if isinstance(data_type, StructType):
        return when(shape.startswith("{"), _parse_object(value, shape, data_type))
    if isinstance(data_type, NumericType):
        is_str_or_bool = schema_of_variant(value).isin("STRING", "BOOLEAN")
        value = when(
            ~is_str_or_bool | value.try_cast("string").isin(*_NON_FINITE_LITERALS),
            value,
        )
    return value.try_cast(data_type)
