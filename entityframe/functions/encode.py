"""Writing typed values and keys as entity-document JSON.

The inverse of ``convert.typed``: each Spark type maps to one tag
(BIGINT and INT to ``integerValue`` as quoted decimal, DOUBLE to
``doubleValue`` with NaN and the infinities as strings and -0.0 kept,
BOOLEAN to ``booleanValue``, TIMESTAMP to ``timestampValue`` in UTC with six
fraction digits, STRING to ``stringValue``, ARRAY to ``arrayValue``, STRUCT to
``entityValue``). NULL elements and struct fields become ``nullValue``; a NULL
top-level column is left out of the document. All of it is string building
with built-in expressions.
"""

from __future__ import annotations

import json

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from entityframe.functions.once import with_value

NULL_TAGGED = '{"nullValue":null}'

MICROS_PER_DAY = 86_400_000_000


def json_quote(text: Column) -> Column:
    """``text`` as a JSON string literal, quotes and escapes included."""
    # The JSON text is {"s":<literal>}; keep <literal>.
    return with_value(
        F.to_json(F.struct(text.alias("s"))), lambda wrapped: F.substring(wrapped, F.lit(6), F.length(wrapped) - F.lit(6))
    )


def utc_iso(ts: Column) -> Column:
    """RFC 3339 text of an instant in UTC with six fraction digits and ``Z``.

    Computed from epoch microseconds, so the session time zone plays no part.
    """
    return with_value(F.unix_micros(ts), _micros_iso)


def _micros_iso(micros: Column) -> Column:
    days = F.floor(micros / F.lit(MICROS_PER_DAY))
    rest = micros - days * F.lit(MICROS_PER_DAY)
    secs = F.floor(rest / F.lit(1_000_000))
    frac = rest - secs * F.lit(1_000_000)
    day_text = F.date_format(F.date_from_unix_date(days.cast("int")), "yyyy-MM-dd")
    hh = F.lpad(F.floor(secs / 3600).cast("string"), 2, "0")
    mm = F.lpad(F.floor((secs % 3600) / 60).cast("string"), 2, "0")
    ss = F.lpad((secs % 60).cast("string"), 2, "0")
    ff = F.lpad(frac.cast("string"), 6, "0")
    return F.concat(day_text, F.lit("T"), hh, F.lit(":"), mm, F.lit(":"), ss, F.lit("."), ff, F.lit("Z"))


def ntz_as_utc(ts: Column) -> Column:
    """A TIMESTAMP_NTZ read as a UTC wall-clock time, as an instant."""
    return F.concat(ts.cast("string"), F.lit("Z")).try_cast("timestamp")


def double_json(d: Column) -> Column:
    return (
        F.when(F.isnan(d), F.lit('"NaN"'))
        .when(d == F.lit(float("inf")), F.lit('"Infinity"'))
        .when(d == F.lit(float("-inf")), F.lit('"-Infinity"'))
        .otherwise(d.cast("string"))
    )


def tagged(value: Column, dtype: T.DataType) -> Column:
    """Tagged JSON text of a typed value; NULL when the value is NULL."""
    if isinstance(dtype, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        body = F.concat(F.lit('{"integerValue":"'), value.cast("string"), F.lit('"}'))
    elif isinstance(dtype, (T.DoubleType, T.FloatType)):
        body = F.concat(F.lit('{"doubleValue":'), double_json(value.cast("double")), F.lit("}"))
    elif isinstance(dtype, T.BooleanType):
        body = F.concat(F.lit('{"booleanValue":'), F.when(value, F.lit("true")).otherwise(F.lit("false")), F.lit("}"))
    elif isinstance(dtype, T.TimestampType):
        body = F.concat(F.lit('{"timestampValue":"'), utc_iso(value), F.lit('"}'))
    elif isinstance(dtype, T.TimestampNTZType):
        body = F.concat(F.lit('{"timestampValue":"'), utc_iso(ntz_as_utc(value)), F.lit('"}'))
    elif isinstance(dtype, T.StringType):
        body = F.concat(F.lit('{"stringValue":'), json_quote(value), F.lit("}"))
    elif isinstance(dtype, T.ArrayType):
        elems = F.transform(value, lambda e: F.coalesce(tagged(e, dtype.elementType), F.lit(NULL_TAGGED)))
        body = F.concat(F.lit('{"arrayValue":{"values":['), F.array_join(elems, ","), F.lit("]}}"))
    elif isinstance(dtype, T.StructType):
        members = [
            F.concat(
                F.lit(_quoted_name(f.name) + ":"),
                F.coalesce(tagged(value[f.name], f.dataType), F.lit(NULL_TAGGED)),
            )
            for f in sorted(dtype.fields, key=lambda f: f.name)
        ]
        inner = F.concat_ws(",", *members) if members else F.lit("")
        body = F.concat(F.lit('{"entityValue":{"properties":{'), inner, F.lit("}}}"))
    else:
        raise TypeError(f"no entity tag for Spark type {dtype.simpleString()}")
    return F.when(value.isNotNull(), body)


def _quoted_name(name: str) -> str:
    return json.dumps(name, ensure_ascii=False)


def properties_json(columns: list[tuple[str, Column]]) -> Column:
    """``{"name":<tagged>,...}`` from (name, tagged-text) pairs, names in code-point order.

    NULL tagged texts are left out; NULL when nothing is left.
    """
    ordered = sorted(columns, key=lambda nc: nc[0])
    parts = [F.when(c.isNotNull(), F.concat(F.lit(_quoted_name(n) + ":"), c)) for n, c in ordered]
    inner = F.concat_ws(",", *parts)
    return F.when(inner != F.lit(""), F.concat(F.lit("{"), inner, F.lit("}")))


def properties_map_json(props: Column) -> Column:
    """``{"name":<tagged>,...}`` from a name to tagged-text map, names in code-point order.

    NULL for an empty or NULL map.
    """
    entries = F.array_sort(F.map_entries(props))
    members = F.transform(entries, lambda e: F.concat(json_quote(e["key"]), F.lit(":"), e["value"]))
    return F.when(F.size(props) > 0, F.concat(F.lit("{"), F.array_join(members, ","), F.lit("}")))


def key_path_json(path: Column) -> Column:
    """``[{"kind":K,"id":"N"}|{"kind":K,"name":S}|{"kind":K},...]`` from a key-path array."""
    elems = F.transform(
        path,
        lambda e: F.concat(
            F.lit('{"kind":'),
            json_quote(e["kind"]),
            F.when(e["id"].isNotNull(), F.concat(F.lit(',"id":"'), e["id"].cast("string"), F.lit('"')))
            .when(e["name"].isNotNull(), F.concat(F.lit(',"name":'), json_quote(e["name"])))
            .otherwise(F.lit("")),
            F.lit("}"),
        ),
    )
    return F.concat(F.lit("["), F.array_join(elems, ","), F.lit("]"))


def document_json(path: Column, props_json: Column) -> Column:
    """A compact entity document; ``properties`` is left out when ``props_json`` is NULL."""
    return F.concat(
        F.lit('{"key":{"path":'),
        key_path_json(path),
        F.lit("}"),
        F.coalesce(F.concat(F.lit(',"properties":'), props_json), F.lit("")),
        F.lit("}"),
    )
