"""Versions of entities over loads: duplicates, conflicts, change feed, snapshots.

Every stored line of a key is a version. Versions are compared parsed: the
properties are rebuilt as one JSON object with names sorted and parsed into a
``VARIANT``, whose objects keep members sorted, so member order and spacing
at any depth do not matter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from entityframe.functions.encode import document_json, properties_map_json
from entityframe.functions.timeparts import utc_instant
from entityframe.plans.common import KEY_OUT, store_entities, store_lines, store_lines_by_key, store_valid_lines
from entityframe.sources.lines import computed_once, latest_per_key, with_key_columns


def canonical_json(text: Column) -> Column:
    """Parsed form of a JSON text, as text with object members in sorted order."""
    return F.to_json(F.try_parse_json(text))


def canonical_properties(props: Column) -> Column:
    """Text that is equal for equal properties; as stored where it can't be parsed."""
    text = properties_map_json(props)
    return F.coalesce(canonical_json(text), text, F.lit("{}"))


def _feed(spark: SparkSession, tables: str) -> DataFrame:
    lines = store_valid_lines(spark, tables).withColumn("_props", canonical_properties(F.col("properties")))
    w = Window.partitionBy("key_path").orderBy("load_no", "line_no")
    prev = F.lag("_props").over(w)
    first = F.row_number().over(w) == 1
    change = F.when(first, F.lit("insert")).when(prev == F.col("_props"), F.lit("repeat")).otherwise(F.lit("update"))
    return lines.select(*KEY_OUT, "load_no", "line_no", "loaded_at", change.alias("change"), "key_path")


def change_feed(spark: SparkSession, tables: str) -> DataFrame:
    """Every valid line as insert (first of its key), repeat (same properties as the previous) or update."""
    return _feed(spark, tables).drop("key_path")


def entity_version_history(spark: SparkSession, tables: str) -> DataFrame:
    """Validity interval of each version, repeats folded away."""
    feed = _feed(spark, tables).where(F.col("change") != "repeat")
    w = Window.partitionBy("key_path").orderBy("load_no", "line_no")
    nxt = F.lead("loaded_at").over(w)
    return feed.select(
        *KEY_OUT, "load_no", "line_no", F.col("loaded_at").alias("valid_from"), nxt.alias("valid_to"),
        nxt.isNull().alias("is_current"),
    )


def snapshot_as_of(spark: SparkSession, tables: str, instant: str = "2024-06-01T00:00:00Z") -> DataFrame:
    """Each key's version current at ``instant``: lines loaded before it, latest per key."""
    lines = store_valid_lines(spark, tables).where(F.col("loaded_at") < utc_instant(instant))
    return latest_per_key(lines).select(*KEY_OUT, "load_no", "line_no")


def _key_versions(lines: DataFrame) -> DataFrame:
    # Grouping may sort by the versions, which would parse their JSON again for every comparison.
    lines = computed_once(lines, canonical_properties(F.col("properties")), "_version")
    return lines.groupBy("key_path").agg(
        F.first("kind").alias("kind"),
        F.first("key_id").alias("key_id"),
        F.first("key_name").alias("key_name"),
        F.first("parent_name").alias("parent_name"),
        F.count(F.lit(1)).alias("n_lines"),
        F.count_distinct("_version").alias("n_versions"),
        F.min("load_no").alias("first_load"),
        F.max("load_no").alias("last_load"),
        F.max(F.struct("load_no", "line_no")).alias("last_line"),
    )


def duplicate_keys(spark: SparkSession, tables: str) -> DataFrame:
    """Keys stored in two or more valid lines, with their distinct versions and load span."""
    keys = _key_versions(store_lines_by_key(spark, tables)).where(F.col("n_lines") >= 2)
    return keys.select(*KEY_OUT, "n_lines", "n_versions", "first_load", "last_load")


def key_conflicts(spark: SparkSession, tables: str) -> DataFrame:
    """Per key with differing versions, each property whose value is not the same in all its lines.

    Absence counts as a value; ``latest`` is the value in the key's latest line.
    """
    lines = store_lines_by_key(spark, tables, together=True)
    # Both sides of the join need the same columns of every line, so Spark parses and shuffles the lines once for both.
    conflicting = _key_versions(lines).where(F.col("n_versions") > 1).select("key_path", "n_lines", "last_line")
    names = F.array_distinct(F.map_keys("properties"))
    cells = lines.join(conflicting, "key_path").select("*", F.explode(names).alias("property"))
    cells = cells.withColumn("_v", F.try_element_at(F.col("properties"), F.col("property")))
    cells = computed_once(cells, F.coalesce(canonical_json(F.col("_v")), F.col("_v")), "_value")
    line = F.struct("load_no", "line_no")
    per = cells.groupBy("key_path", "property").agg(
        F.count_distinct("_value").alias("_present"),
        (F.count("_v") < F.first("n_lines")).cast("bigint").alias("_absent"),
        F.max_by(F.struct(line.alias("line"), F.col("_v").alias("v")), line).alias("_latest"),
        F.first("last_line").alias("last_line"),
    )
    per = with_key_columns(per.withColumn("n_values", F.col("_present") + F.col("_absent")).where(F.col("n_values") > 1))
    latest = F.when(F.col("_latest.line") == F.col("last_line"), F.col("_latest.v"))
    return per.select(*KEY_OUT, "property", "n_values", latest.alias("latest"))


def to_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every entity as one compact document line, property names in code-point order."""
    ents = store_entities(spark, tables)
    return ents.select(
        *KEY_OUT, document_json(F.col("key_path"), properties_map_json(F.col("properties"))).alias("value")
    )


def incremental_export(spark: SparkSession, tables: str, before: str = "2024-08-01T00:00:00Z") -> DataFrame:
    """Entities whose latest version came in a load after the last load begun before ``before``."""
    since = (
        store_lines(spark, tables)
        .where(F.col("loaded_at") < utc_instant(before))
        .agg(F.max("load_no").alias("since"))
        .first()["since"]
    )
    ents = store_entities(spark, tables)
    if since is not None:
        ents = ents.where(F.col("load_no") > F.lit(since))
    return ents.select(
        *KEY_OUT, "load_no",
        document_json(F.col("key_path"), properties_map_json(F.col("properties"))).alias("value"),
    )
