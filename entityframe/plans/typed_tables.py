"""Loading declared kinds into typed tables of their own, with a table of what does not fit."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from entityframe.operators.project import KEY_COLUMNS, to_table, violations
from entityframe.operators.schema import declared_schema
from entityframe.plans.common import read_table, store_entities
from entityframe.session import work_dir


@dataclass(frozen=True)
class TypedTables:
    """Folders of the written tables: one per kind, and the rejected entities of all kinds."""

    schemas: dict[str, T.StructType]
    tables: dict[str, str]
    rejected: str


def load_typed_tables(ents: DataFrame, schemas: dict[str, T.StructType], root: str) -> TypedTables:
    """Write each kind's entities as typed rows, and entities with a value that does not fit to one table apart.

    The entities are parsed and checked once, in a first table that is split
    by kind. A rejected entity keeps its key, its tagged properties and the
    names and tags of all offending fields.
    """
    spark = ents.sparkSession
    checks = F.lit(None).cast("array<struct<field: string, tag: string>>")
    for kind, schema in schemas.items():
        checks = F.when(F.col("kind") == kind, violations(F.col("properties"), schema)).otherwise(checks)
    routed = f"{root}/routed"
    rows = ents.where(F.col("kind").isin(*schemas)).select(*KEY_COLUMNS, "properties", checks.alias("violations"))
    # The folder of a kind is found by its number, whatever characters its name has.
    numbers = {kind: i for i, kind in enumerate(schemas)}
    number = F.element_at(F.create_map(*[F.lit(x) for pair in numbers.items() for x in pair]), F.col("kind"))
    fits = F.size("violations") == 0
    rows.withColumn("_kind", number).withColumn("_fits", fits).write.partitionBy("_fits", "_kind").parquet(routed)
    checked = spark.read.schema(f"{_ddl(rows)}, _kind int, _fits boolean").parquet(routed)
    rejected = f"{root}/rejected"
    checked.where(~F.col("_fits")).drop("_kind", "_fits").write.parquet(rejected)
    tables = {}
    for kind, schema in schemas.items():
        tables[kind] = f"{root}/typed-{numbers[kind]}"
        of_kind = checked.where(F.col("_fits") & (F.col("_kind") == numbers[kind]))
        to_table(of_kind, schema, "lenient", keep=KEY_COLUMNS).write.parquet(tables[kind])
    return TypedTables(schemas, tables, rejected)


def _ddl(df: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)


def count_loaded(spark: SparkSession, loaded: TypedTables) -> DataFrame:
    """Per kind and field, counted in the written tables: rows, values, and entities rejected in all and for the field."""
    counts = None
    for kind, schema in loaded.schemas.items():
        table = spark.read.parquet(loaded.tables[kind])
        values = [F.struct(F.lit(f.name).alias("field"), F.count(F.col(f"`{f.name}`")).alias("n_values")) for f in schema.fields]
        one = table.agg(F.count(F.lit(1)).alias("n_loaded"), F.array(*values).alias("fields"))
        one = one.select(F.lit(kind).alias("kind"), "n_loaded", F.inline("fields"))
        counts = one if counts is None else counts.unionByName(one)
    rejected = spark.read.parquet(loaded.rejected)
    per_kind = rejected.groupBy("kind").agg(F.count(F.lit(1)).alias("n_rejected"))
    per_field = rejected.select("kind", F.explode("violations.field").alias("field")).groupBy("kind", "field")
    per_field = per_field.agg(F.count(F.lit(1)).alias("n_violations"))
    n = lambda name: F.coalesce(F.col(name), F.lit(0)).cast("bigint").alias(name)
    out = counts.join(per_kind, "kind", "left").join(per_field, ["kind", "field"], "left")
    return out.select("kind", "field", "n_loaded", "n_values", n("n_rejected"), n("n_violations"))


def declared_tables_load(spark: SparkSession, tables: str) -> DataFrame:
    """Load every declared kind of the store, and report what each field's column holds."""
    declared = read_table(spark, tables, "declared_fields")
    # Declarations are configuration: one row per field.
    kinds = sorted(r.kind for r in declared.select("kind").distinct().collect())
    schemas = {kind: declared_schema(declared, kind) for kind in kinds}
    loaded = load_typed_tables(store_entities(spark, tables, kinds), schemas, work_dir(spark, "typed-tables"))
    return count_loaded(spark, loaded)
