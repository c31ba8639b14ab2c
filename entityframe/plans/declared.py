"""Projections onto declared schemas, and the reports that say where they fail."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from entityframe.functions.tags import INTEGER_TAGS, tag_of
from entityframe.operators.project import to_table
from entityframe.operators.schema import declared_schema
from entityframe.plans.common import KEY_OUT, prop, store_entities
from entityframe.plans.reports import of_kind
from entityframe.plans.schema_reports import declared_fields, direct_match, entity_field_pairs

INT_MIN = -(2**31)
INT_MAX = 2**31 - 1


def project_declared(
    spark: SparkSession, tables: str, kind: str, mode: str, keys: dict[str, str]
) -> DataFrame:
    """Kind ``kind`` on its declared schema under ``mode``, after the key columns named in ``keys``."""
    schema = declared_schema(declared_fields(spark, tables), kind)
    ents = of_kind(store_entities(spark, tables, [kind]), kind)
    keep = [F.col(src).alias(dst) for dst, src in keys.items()]
    return to_table(ents, schema, mode, keep=keep)


def project_declared_order(spark: SparkSession, tables: str) -> DataFrame:
    return project_declared(spark, tables, "order", "lenient", {"parent_name": "parent_name", "order_id": "key_id"})


def project_compat_order(spark: SparkSession, tables: str) -> DataFrame:
    return project_declared(spark, tables, "order", "compat", {"parent_name": "parent_name", "order_id": "key_id"})


def project_reading_declared(spark: SparkSession, tables: str) -> DataFrame:
    return project_declared(spark, tables, "reading", "lenient", {"device": "parent_name", "reading_id": "key_id"})


def project_strict(spark: SparkSession, tables: str, kind: str) -> DataFrame:
    """Kind ``kind`` on its declared schema in strict mode; fails on the first violation."""
    return project_declared(spark, tables, kind, "strict", {k: k for k in KEY_OUT})


def strict_violations(spark: SparkSession, tables: str) -> DataFrame:
    """Entity and declared-field pairs that make a strict projection fail, with the offending tag."""
    pairs = entity_field_pairs(store_entities(spark, tables), declared_fields(spark, tables))
    tag, fam = F.col("tag"), F.col("family")
    accepted = (
        F.col("tagged").isNull()
        | (tag == "nullValue")
        | direct_match(fam, tag)
        | ((fam == "double") & tag.isin(*INTEGER_TAGS))
        | ((fam == "string") & tag.isin(
            "integerValue", "longValue", "doubleValue", "booleanValue", "timestampValue",
            "stringValue", "entityValue", "arrayValue"))
        | (fam == "other")
    )
    as_long = F.coalesce(F.get_json_object("tagged", "$.integerValue"), F.get_json_object("tagged", "$.longValue"))
    overflow = (fam == "int") & tag.isin(*INTEGER_TAGS) & ~as_long.try_cast("bigint").between(INT_MIN, INT_MAX)
    bad = F.when(overflow, F.lit("integerValue")).when(~accepted, F.coalesce(tag, F.lit("<none>")))
    out = pairs.withColumn("tag", bad).where(F.col("tag").isNotNull())
    return out.select(*KEY_OUT, "field", "tag")


# Fields of kind legacy read as INT by the range check.
LEGACY_INT_FIELDS = ("a", "A", "big", "small", "wide", "idx")


def int_range_violations(
    spark: SparkSession, tables: str, kind: str = "legacy", fields: tuple[str, ...] = LEGACY_INT_FIELDS
) -> DataFrame:
    """Integers that do not fit a field declared INT; non-empty means the INT projection fails."""
    ents = of_kind(store_entities(spark, tables, [kind]), kind)
    cells = []
    for f in fields:
        v = prop(f)
        value = F.when(tag_of(v).isin(*INTEGER_TAGS), F.coalesce(
            F.get_json_object(v, "$.integerValue"), F.get_json_object(v, "$.longValue")).try_cast("bigint"))
        cells.append(F.struct(F.lit(f).alias("field"), value.alias("value")))
    out = ents.select("key_id", F.explode(F.array(*cells)).alias("_c")).select("key_id", "_c.field", "_c.value")
    return out.where(~F.col("value").between(INT_MIN, INT_MAX))
