"""Typed projection of entity frames, and kind scans.

``to_table`` is one ``select`` of map lookups and conversions, so it works on
batch and streaming frames alike and Catalyst drops the columns a query does
not use.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from entityframe.functions.convert import accepts_strict, check_mode, lookup, parse_type, tag_of, typed
from entityframe.operators.schema import infer_schema

KEY_COLUMNS = ("kind", "key_id", "key_name", "parent_kind", "parent_id", "parent_name", "depth")


def as_schema(schema: T.StructType | str | Sequence[tuple[str, str]]) -> T.StructType:
    if isinstance(schema, T.StructType):
        return schema
    if isinstance(schema, str):
        parsed = parse_type(schema if schema.lower().startswith("struct<") else f"struct<{schema}>")
        assert isinstance(parsed, T.StructType)
        return parsed
    return T.StructType([T.StructField(n, parse_type(t) if isinstance(t, str) else t, True) for n, t in schema])


def typed_columns(props: Column, schema: T.StructType, mode: str = "lenient") -> list[Column]:
    """One typed column per schema field, read from a properties map."""
    mode = check_mode(mode)
    return [typed(lookup(props, f.name), f.dataType, mode, f.name).alias(f.name) for f in schema.fields]


def to_table(
    ents: DataFrame,
    schema: T.StructType | str | Sequence[tuple[str, str]],
    mode: str = "lenient",
    keep: Sequence[str | Column] = (),
) -> DataFrame:
    """Project an entity frame onto ``schema`` under ``mode``, after the ``keep`` columns."""
    schema = as_schema(schema)
    return ents.select(*keep, *typed_columns(F.col("properties"), schema, mode))


def violations(props: Column, schema: T.StructType) -> Column:
    """The fields of an entity that make a strict projection fail: an array of field and offending tag.

    An integer outside 32 bits in an INT field is reported with tag ``integerValue``.
    """
    checks = [F.struct(F.lit("").alias("field"), F.lit(None).cast("string").alias("tag"))]
    for f in schema.fields:
        v = lookup(props, f.name)
        bad_tag = F.when(~accepts_strict(v, f.dataType), F.coalesce(tag_of(v), F.lit("<none>")))
        if isinstance(f.dataType, T.IntegerType):
            as_long = F.coalesce(F.get_json_object(v, "$.integerValue"), F.get_json_object(v, "$.longValue"))
            as_long = as_long.try_cast("bigint")
            overflow = tag_of(v).isin("integerValue", "longValue") & ~as_long.between(-(2**31), 2**31 - 1)
            bad_tag = F.when(overflow, F.lit("integerValue")).otherwise(bad_tag)
        checks.append(F.struct(F.lit(f.name).alias("field"), bad_tag.alias("tag")))
    return F.filter(F.array(*checks), lambda c: c["tag"].isNotNull())


def strict_violations(ents: DataFrame, schema: T.StructType, keep: Sequence[str] = KEY_COLUMNS) -> DataFrame:
    """Entity and field pairs that make a strict projection fail, with the offending tag."""
    return ents.select(*keep, F.inline(violations(F.col("properties"), schema)))


def read_kind(
    ents: DataFrame,
    kind: str,
    schema: T.StructType | str | None = None,
    mode: str = "lenient",
    include_key: bool = False,
) -> DataFrame:
    """Typed rows of one kind.

    Without a schema, the schema is inferred from every entity of the kind
    (``compat`` mode infers from the first entity in key order, the
    compatibility rule). With ``include_key`` the key columns come first.
    """
    mode = check_mode(mode)
    of_kind = ents.where(F.col("kind") == F.lit(kind))
    if schema is None:
        schema = infer_schema(ents, kind, sample=1 if mode == "compat" else None)
    keep = KEY_COLUMNS if include_key else ()
    return to_table(of_kind, schema, mode, keep)
