"""Schema discovery over whole collections.

Property tags are counted with one aggregation over the exploded property
maps; only that small per-(kind, property) summary is brought to the driver
to build a ``StructType``.

Inference rule: ignore unsupported tags; ignore ``nullValue`` unless it is all
there is (then ``VOID``); drop a property with nothing else. One supported tag
maps by ``TAG_TYPES``; integer with double gives DOUBLE; any other mix STRING.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from entityframe.functions.convert import parse_type
from entityframe.functions.tags import SUPPORTED_TAGS, tag_of
from entityframe.sources.lines import key_order

# Spark type each supported tag infers to, in the order the tags are documented.
TAG_TYPES = {
    "integerValue": "BIGINT",
    "longValue": "BIGINT",
    "doubleValue": "DOUBLE",
    "booleanValue": "BOOLEAN",
    "timestampValue": "TIMESTAMP",
    "stringValue": "STRING",
    "entityValue": "STRING",
    "arrayValue": "STRING",
    "nullValue": "VOID",
}


def exploded_properties(ents: DataFrame, keep: tuple[str, ...] = ("kind",)) -> DataFrame:
    """One row per entity and property: ``keep`` columns, ``property``, ``tagged`` and ``tag``."""
    df = ents.select(*keep, F.explode("properties").alias("property", "tagged"))
    return df.withColumn("tag", tag_of(F.col("tagged")))


def property_types(ents: DataFrame) -> DataFrame:
    """Entities per (kind, property, tag); every tag is counted, unsupported ones too."""
    return (
        exploded_properties(ents)
        .groupBy("kind", "property", "tag")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def _type_for_tag(tag: Column) -> Column:
    expr = None
    for t, ty in TAG_TYPES.items():
        expr = F.when(tag == t, F.lit(ty)) if expr is None else expr.when(tag == t, F.lit(ty))
    return expr


def type_from_tags(tags: Column) -> Column:
    """Inferred Spark type name from the set of tags a property carries; NULL drops it."""
    real = F.array_distinct(
        F.transform(
            F.filter(tags, lambda t: t.isin(*[x for x in SUPPORTED_TAGS if x != "nullValue"])),
            lambda t: F.when(t == "longValue", F.lit("integerValue")).otherwise(t),
        )
    )
    return (
        F.when(F.size(real) == 0, F.when(F.array_contains(tags, "nullValue"), F.lit("VOID")))
        .when(F.size(real) == 1, _type_for_tag(F.element_at(real, 1)))
        .when(
            (F.size(real) == 2) & F.array_contains(real, "integerValue") & F.array_contains(real, "doubleValue"),
            F.lit("DOUBLE"),
        )
        .otherwise(F.lit("STRING"))
    )


def inferred_types(ents: DataFrame) -> DataFrame:
    """(kind, property, spark_type, position) inferred from all entities of each kind.

    ``position`` ranks the kept property names within a kind in code-point order.
    """
    tags = property_types(ents).groupBy("kind", "property").agg(F.collect_set("tag").alias("tags"))
    typed = tags.select("kind", "property", type_from_tags(F.col("tags")).alias("spark_type"))
    typed = typed.where(F.col("spark_type").isNotNull())
    w = Window.partitionBy("kind").orderBy("property")
    return typed.withColumn("position", F.row_number().over(w).cast("int"))


def sampled_types(ents: DataFrame) -> DataFrame:
    """(kind, property, spark_type) from the first entity of each kind in key order only.

    Each property maps by its own tag; unsupported tags are left out.
    """
    first = ents.groupBy("kind").agg(F.min_by("properties", key_order(F.col("key_path"))).alias("properties"))
    props = exploded_properties(first)
    return props.select("kind", "property", _type_for_tag(F.col("tag")).alias("spark_type")).where(
        F.col("spark_type").isNotNull()
    )


def schema_from_rows(rows, name_col: str = "property", type_col: str = "spark_type") -> T.StructType:
    fields = []
    for r in sorted(rows, key=lambda r: r[name_col]):
        ty = r[type_col]
        dtype = T.NullType() if ty == "VOID" else parse_type(ty)
        fields.append(T.StructField(r[name_col], dtype, True))
    return T.StructType(fields)


def infer_schema(ents: DataFrame, kind: str, sample: int | None = None) -> T.StructType:
    """Schema of one kind: from all entities, or from the first in key order with ``sample=1``.

    The properties are sorted by name. Only the per-property summary reaches
    the driver.
    """
    of_kind = ents.where(F.col("kind") == F.lit(kind))
    if sample is None:
        rows = inferred_types(of_kind).select("property", "spark_type").collect()
    elif sample == 1:
        rows = sampled_types(of_kind).select("property", "spark_type").collect()
    else:
        raise ValueError("sample must be None (all entities) or 1 (first entity in key order)")
    return schema_from_rows(rows)


def declared_schema(declared: DataFrame, kind: str) -> T.StructType:
    """Schema declared for ``kind`` in a (kind, field, field_type, position) table.

    Repeated declarations of the same field count once.
    """
    rows = (
        declared.where(F.col("kind") == F.lit(kind))
        .groupBy("field")
        .agg(F.min("position").alias("position"), F.first("field_type").alias("field_type"))
        .collect()
    )
    rows = sorted(rows, key=lambda r: (r["position"], r["field"]))
    return T.StructType([T.StructField(r["field"], parse_type(r["field_type"]), True) for r in rows])
