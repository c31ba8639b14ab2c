"""Reports on what the stored entities hold: tags, types, coverage and drift."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from entityframe.functions.nested import nested_paths
from entityframe.functions.tags import SUPPORTED_TAGS, tag_of
from entityframe.functions.timeparts import utc_month_start
from entityframe.operators.schema import exploded_properties, inferred_types, property_types, sampled_types
from entityframe.plans.common import read_table, small, store_entities, store_valid_lines


def property_types_report(spark: SparkSession, tables: str) -> DataFrame:
    """Entities per kind, property name and value tag."""
    return property_types(store_entities(spark, tables))


def inferred_schema(spark: SparkSession, tables: str) -> DataFrame:
    return inferred_types(store_entities(spark, tables))


def inferred_schema_sampled(spark: SparkSession, tables: str) -> DataFrame:
    return sampled_types(store_entities(spark, tables))


def _has_real_tag(types: DataFrame) -> DataFrame:
    """``types`` (see ``property_types``) with ``_real``: whether a tag of the property in that kind gives it a column."""
    real = F.col("tag").isin(*[t for t in SUPPORTED_TAGS if t != "nullValue"])
    # One row per tag of a property is left here.
    return types.withColumn("_real", F.max(F.coalesce(real, F.lit(False))).over(Window.partitionBy("kind", "property")))


def unknown_tags(spark: SparkSession, tables: str) -> DataFrame:
    """Top-level values whose tag the reader cannot type; ``dropped`` when the property gets no column."""
    types = _has_real_tag(property_types(store_entities(spark, tables)))
    out = types.where(~F.col("tag").isin(*SUPPORTED_TAGS) | F.col("tag").isNull())
    return out.select("kind", "property", "tag", "n", (~F.col("_real")).alias("dropped"))


def property_coverage(spark: SparkSession, tables: str) -> DataFrame:
    """Share of each kind's entities that carry each property with a non-null value."""
    ents = store_entities(spark, tables)
    per_kind = ents.groupBy("kind").agg(F.count(F.lit(1)).alias("n_entities"))
    per_prop = (
        exploded_properties(ents)
        .groupBy("kind", "property")
        .agg(F.count(F.lit(1)).alias("n_present"), F.sum((F.col("tag") == "nullValue").cast("long")).alias("n_null"))
    )
    out = per_prop.join(per_kind, "kind")
    return out.select(
        "kind",
        "property",
        "n_entities",
        "n_present",
        F.coalesce(F.col("n_null"), F.lit(0)).cast("long").alias("n_null"),
        ((F.col("n_present") - F.coalesce(F.col("n_null"), F.lit(0))) / F.col("n_entities")).alias("share"),
    )


def schema_drift_by_month(spark: SparkSession, tables: str) -> DataFrame:
    """Which tags each property carried, per UTC month of loading; every valid line counts."""
    lines = store_valid_lines(spark, tables)
    props = exploded_properties(lines, keep=("kind", "load_no", "loaded_at"))
    return props.groupBy("kind", "property", "tag", utc_month_start(F.col("loaded_at")).alias("month")).agg(
        F.count(F.lit(1)).alias("n"), F.min("load_no").alias("first_load"), F.max("load_no").alias("last_load")
    )


def case_colliding_properties(spark: SparkSession, tables: str) -> DataFrame:
    """Property names within a kind that differ only by letter case."""
    names = (
        exploded_properties(store_entities(spark, tables))
        .groupBy("kind", "property")
        .agg(F.count(F.lit(1)).alias("n_entities"))
        .withColumn("folded", F.lower("property"))
    )
    w = Window.partitionBy("kind", "folded")
    names = names.withColumn("_names", F.count(F.lit(1)).over(w))
    return names.where(F.col("_names") > 1).select("kind", "property", "folded", "n_entities")


def field_family(field_type: Column) -> Column:
    """Which tag family a declared Spark DDL type reads directly."""
    ft = F.upper(F.trim(field_type))
    return (
        F.when(ft.isin("BIGINT", "LONG"), F.lit("bigint"))
        .when(ft.isin("INT", "INTEGER"), F.lit("int"))
        .when(ft == "DOUBLE", F.lit("double"))
        .when(ft == "BOOLEAN", F.lit("boolean"))
        .when(ft == "TIMESTAMP", F.lit("timestamp"))
        .when(ft == "STRING", F.lit("string"))
        .when(ft.startswith("ARRAY"), F.lit("array"))
        .when(ft.startswith("STRUCT") | ft.startswith("MAP"), F.lit("entity"))
        .otherwise(F.lit("other"))
    )


def direct_match(family: Column, tag: Column) -> Column:
    return (
        (family.isin("bigint", "int") & tag.isin("integerValue", "longValue"))
        | ((family == "double") & (tag == "doubleValue"))
        | ((family == "boolean") & (tag == "booleanValue"))
        | ((family == "timestamp") & (tag == "timestampValue"))
        | ((family == "string") & (tag == "stringValue"))
        | ((family == "array") & (tag == "arrayValue"))
        | ((family == "entity") & (tag == "entityValue"))
    )


def declared_fields(spark: SparkSession, tables: str) -> DataFrame:
    """Declared (kind, field, field_type, position); repeated declarations count once."""
    return read_table(spark, tables, "declared_fields").dropDuplicates(["kind", "field"])


def entity_field_pairs(ents: DataFrame, declared: DataFrame) -> DataFrame:
    """Each entity with each field declared for its kind, and that field's tagged value.

    The declared schema is small, so it is broadcast after a size check.
    """
    decl = small(declared.select("kind", "field", "field_type", "position"))
    pairs = ents.join(decl, "kind")
    v = F.try_element_at(F.col("properties"), F.col("field"))
    return pairs.withColumn("tagged", v).withColumn("tag", tag_of(v)).withColumn(
        "family", field_family(F.col("field_type"))
    )


def declared_vs_observed(spark: SparkSession, tables: str) -> DataFrame:
    """For each declared field: entities matching it, widening, null, absent, other."""
    ents = store_entities(spark, tables)
    decl = declared_fields(spark, tables)
    pairs = entity_field_pairs(ents, decl)
    tag, fam = F.col("tag"), F.col("family")
    cls = (
        F.when(F.col("tagged").isNull(), F.lit("absent"))
        .when(tag == "nullValue", F.lit("null"))
        .when(direct_match(fam, tag), F.lit("match"))
        .when((fam == "double") & (tag == "integerValue"), F.lit("widen"))
        .otherwise(F.lit("other"))
    )
    counts = pairs.withColumn("_c", cls).groupBy("kind", "field").agg(
        *[F.sum((F.col("_c") == c).cast("long")).alias(f"n_{c}") for c in ("match", "widen", "null", "absent", "other")]
    )
    out = decl.join(counts, ["kind", "field"], "left")
    return out.select(
        "kind", "field", "field_type",
        *[F.coalesce(F.col(f"n_{c}"), F.lit(0)).cast("long").alias(f"n_{c}")
          for c in ("match", "widen", "null", "absent", "other")],
    )


def nested_property_paths(spark: SparkSession, tables: str) -> DataFrame:
    """Property paths inside nested entity and array values, with their tags, to any depth.

    Top-level properties are counted in Spark. Nested payloads, whose depth is
    not known in advance, are walked by a small Arrow-batched Python function
    over only the values tagged ``entityValue`` or ``arrayValue``.
    """
    props = exploded_properties(store_entities(spark, tables))
    top = props.select("kind", F.col("property").alias("path"), "tag")
    nested_in = props.where(F.col("tag").isin("entityValue", "arrayValue")).select("kind", "property", "tagged")
    nested = nested_in.mapInPandas(nested_paths, "kind string, path string, tag string")
    return top.unionByName(nested).groupBy("kind", "path", "tag").agg(F.count(F.lit(1)).alias("n"))
