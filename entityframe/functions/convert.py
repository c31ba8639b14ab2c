"""Typed reading of tagged values.

``typed(value, dtype, mode)`` turns the JSON text of one tagged value into a
column of ``dtype``. It is built from Spark's own JSON and cast expressions,
recursing through declared arrays, structs and maps, so a projection of any
schema stays one ``select`` evaluated in the JVM.

Modes:

``lenient`` (default)
    Absent or ``nullValue`` gives NULL; the matching tag gives its value; an
    integer widens in a DOUBLE column; a STRING column takes any supported
    tag's payload as text; any other mismatch gives NULL.
``strict``
    As lenient, but any other mismatch fails the job.
``compat``
    Compatibility with readers that fill wrong tags with zero values: absent gives NULL, the
    matching tag its value, every other case the column's zero value (0,
    0.0, false, the epoch, ""); declared array, struct and map columns are
    always NULL.

An integer outside 32 bits read into an INT column fails the job in every
mode. Types the reader does not convert (DECIMAL, BINARY, DATE, ...) read as
NULL in every mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from entityframe.functions.once import with_value
from entityframe.functions.tags import (
    INTEGER_TAGS,
    SUPPORTED_TAGS,
    integer_payload,
    payload,
    payload_text,
    tag_of,
)

MODES = ("lenient", "strict", "compat")

INT_MIN = -(2**31)
INT_MAX = 2**31 - 1

NESTED_TYPES = (T.ArrayType, T.StructType, T.MapType)

ARRAY_PAYLOAD = "struct<values: array<string>>"
ENTITY_PAYLOAD = "struct<properties: map<string, string>>"


def check_mode(mode: str) -> str:
    m = (mode or "lenient").lower()
    if m not in MODES:
        raise ValueError(f"mode must be one of {MODES}, got {mode!r}")
    return m


def zero_value(dtype: T.DataType) -> Column:
    """The zero value that ``compat`` mode returns for a wrong tag."""
    if isinstance(dtype, (T.LongType, T.IntegerType)):
        return F.lit(0).cast(dtype)
    if isinstance(dtype, T.DoubleType):
        return F.lit(0.0).cast(dtype)
    if isinstance(dtype, T.BooleanType):
        return F.lit(False)
    if isinstance(dtype, T.TimestampType):
        return F.timestamp_micros(F.lit(0))
    if isinstance(dtype, T.StringType):
        return F.lit("")
    return F.lit(None).cast(dtype)


def array_elements(value: Column) -> Column:
    """Elements of an ``arrayValue`` payload as tagged JSON texts; ``{}`` is empty."""
    parsed = F.from_json(payload(value, "arrayValue"), ARRAY_PAYLOAD)
    return F.coalesce(parsed["values"], F.array().cast("array<string>"))


def entity_properties(value: Column) -> Column:
    """Properties of an ``entityValue`` payload as a name to tagged-JSON map."""
    parsed = F.from_json(payload(value, "entityValue"), ENTITY_PAYLOAD)
    return F.coalesce(parsed["properties"], F.create_map().cast("map<string,string>"))


def lookup(props: Column, name: str) -> Column:
    """Tagged value of property ``name``; NULL when absent. Names are map keys, never paths."""
    return F.try_element_at(props, F.lit(name))


def _violation(field: str, tag: Column, dtype: T.DataType) -> Column:
    return F.raise_error(
        F.concat(
            F.lit(f"strict projection: property {field!r} of type {dtype.simpleString()} got tag "),
            F.coalesce(tag, F.lit("<none>")),
        )
    )


def _int_checked(long_value: Column, field: str) -> Column:
    in_range = long_value.between(F.lit(INT_MIN), F.lit(INT_MAX))
    return F.when(long_value.isNull(), F.lit(None).cast("int")).when(in_range, long_value.cast("int")).otherwise(
        F.raise_error(
            F.concat(F.lit(f"value out of range for INT column {field!r}: "), long_value.cast("string"))
        ).cast("int")
    )


def typed(value: Column, dtype: T.DataType, mode: str = "lenient", field: str = "value") -> Column:
    """Read the tagged JSON text ``value`` as ``dtype`` under ``mode``."""
    mode = check_mode(mode)
    if not isinstance(dtype, NESTED_TYPES):
        return _typed(value, tag_of(value), dtype, mode, field)
    if mode == "compat":
        return F.lit(None).cast(dtype)
    return with_value(tag_of(value), lambda tag: _typed(value, tag, dtype, mode, field))


def _inner(value: Column, dtype: T.DataType, mode: str, field: str) -> Column:
    """``typed`` for a value inside another: it is looked up, and its tag found, once."""
    return with_value(value, lambda v: with_value(tag_of(v), lambda tag: _typed(v, tag, dtype, mode, field)))


def _typed(value: Column, tag: Column, dtype: T.DataType, mode: str, field: str) -> Column:
    """``typed`` for a value whose tag is known."""
    if isinstance(dtype, T.ArrayType):
        matched = F.transform(array_elements(value), lambda e: _inner(e, dtype.elementType, mode, field + "[]"))
        match_tags = ("arrayValue",)
    elif isinstance(dtype, T.StructType):
        matched = with_value(entity_properties(value), lambda props: F.struct(*[
            _inner(lookup(props, f.name), f.dataType, mode, f"{field}/{f.name}").alias(f.name) for f in dtype.fields
        ]))
        match_tags = ("entityValue",)
    elif isinstance(dtype, T.MapType):
        props = entity_properties(value)
        matched = F.transform_values(props, lambda k, v: _inner(v, dtype.valueType, mode, field + "/*"))
        if not isinstance(dtype.keyType, T.StringType):
            matched = F.transform_keys(matched, lambda k, v: k.cast(dtype.keyType))
        match_tags = ("entityValue",)
    elif isinstance(dtype, (T.LongType, T.IntegerType)):
        as_long = integer_payload(value).try_cast("bigint")
        matched = _int_checked(as_long, field) if isinstance(dtype, T.IntegerType) else as_long
        match_tags = INTEGER_TAGS
    elif isinstance(dtype, T.DoubleType):
        matched = payload(value, "doubleValue").try_cast("double")
        match_tags = ("doubleValue",)
    elif isinstance(dtype, T.BooleanType):
        matched = payload(value, "booleanValue").try_cast("boolean")
        match_tags = ("booleanValue",)
    elif isinstance(dtype, T.TimestampType):
        matched = payload(value, "timestampValue").try_cast("timestamp")
        match_tags = ("timestampValue",)
    elif isinstance(dtype, T.StringType):
        matched = payload(value, "stringValue")
        match_tags = ("stringValue",)
    else:
        # NullType and types the reader never converts.
        return F.lit(None).cast(dtype)

    null_value = zero_value(dtype) if mode == "compat" else F.lit(None).cast(dtype)
    expr = F.when(value.isNull(), F.lit(None).cast(dtype)).when(tag == "nullValue", null_value)
    expr = expr.when(tag.isin(*match_tags), matched)

    if isinstance(dtype, T.DoubleType):
        widened = zero_value(dtype) if mode == "compat" else integer_payload(value).try_cast("bigint").cast("double")
        expr = expr.when(tag.isin(*INTEGER_TAGS), widened)
    if isinstance(dtype, T.StringType):
        other = zero_value(dtype) if mode == "compat" else payload_text(value, tag)
        expr = expr.when(tag.isin(*SUPPORTED_TAGS), other)

    if mode == "lenient":
        return expr.otherwise(F.lit(None).cast(dtype))
    if mode == "strict":
        return expr.otherwise(_violation(field, tag, dtype).cast(dtype))
    return expr.otherwise(zero_value(dtype))


def accepts_strict(value: Column, dtype: T.DataType) -> Column:
    """Whether strict mode accepts this top-level value without failing.

    Mirrors ``typed(..., mode="strict")`` for the top level: absence,
    ``nullValue``, the matching tag, an integer in a DOUBLE column, any
    supported tag in a STRING column, ``arrayValue`` for arrays and
    ``entityValue`` for structs and maps. Unconverted types accept anything.
    """
    tag = tag_of(value)
    if isinstance(dtype, T.ArrayType):
        ok = ("arrayValue",)
    elif isinstance(dtype, (T.StructType, T.MapType)):
        ok = ("entityValue",)
    elif isinstance(dtype, (T.LongType, T.IntegerType)):
        ok = INTEGER_TAGS
    elif isinstance(dtype, T.DoubleType):
        ok = ("doubleValue",) + INTEGER_TAGS
    elif isinstance(dtype, T.BooleanType):
        ok = ("booleanValue",)
    elif isinstance(dtype, T.TimestampType):
        ok = ("timestampValue",)
    elif isinstance(dtype, T.StringType):
        ok = SUPPORTED_TAGS
    else:
        return F.lit(True)
    return value.isNull() | (tag == "nullValue") | tag.isin(*ok)


def parse_type(ddl: str) -> T.DataType:
    """Parse a Spark DDL type string such as ``ARRAY<STRUCT<sku: STRING>>``."""
    return T.DataType.fromDDL(ddl)
