"""Changing a store as a whole: writing derived values back, and erasing entities with all their traces."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from entityframe.functions.encode import document_json, properties_map_json, tagged
from entityframe.plans.common import exact, numeric, small, store_entities, store_lines
from entityframe.plans.reports import of_kind
from entityframe.session import checkpoint_root, work_dir
from entityframe.sources.lines import entities, parse_lines
from entityframe.sources.store import packed_files, read_store, write_lines, write_packed, write_store_files

TOTALS = ("order_count", "revenue")


def _named_accounts(ents: DataFrame) -> DataFrame:
    return of_kind(ents, "account").where((F.col("depth") == 1) & F.col("key_name").isNotNull())


def with_properties(props: Column, new: dict[str, Column]) -> Column:
    """A properties map with the tagged texts ``new`` set; every other property stays as it is."""
    kept = F.map_filter(props, lambda name, _: ~name.isin(*new))
    return F.map_concat(kept, F.create_map(*[x for name, value in new.items() for x in (F.lit(name), value)]))


def write_order_totals(ents: DataFrame, root: str, load_no: int) -> None:
    """Store each named account of ``ents`` again, with the number and the revenue of its orders, as load ``load_no``."""
    null = F.lit('{"nullValue":null}')
    orders = of_kind(ents, "order").where((F.col("depth") == 2) & (F.col("parent_kind") == "account"))
    totals = orders.where(F.col("parent_name").isNotNull()).groupBy(F.col("parent_name").alias("key_name")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(numeric("total")).alias("revenue")
    )
    rows = _named_accounts(ents).join(totals, "key_name", "left").withColumn("n", F.coalesce("n", F.lit(0).cast("bigint")))
    types = {f.name: f.dataType for f in rows.schema.fields}
    new = {
        "order_count": tagged(F.col("n"), types["n"]),
        "revenue": F.coalesce(tagged(F.col("revenue"), types["revenue"]), null),
    }
    value = document_json(F.col("key_path"), properties_map_json(with_properties(F.col("properties"), new)))
    write_lines(rows.select(value.alias("value"), "kind", F.lit(load_no).cast("bigint").alias("load_no")), root)


def account_totals_write_back(spark: SparkSession, tables: str) -> DataFrame:
    """Copy the accounts' lines to a store, add their order totals there as a new load, and read the accounts back."""
    root = work_dir(spark, "store")
    lines = store_lines(spark, tables, ["account"])
    write_store_files(lines, root)
    last_load = lines.agg(F.max("load_no")).first()[0] or 0
    write_order_totals(store_entities(spark, tables, ["account", "order"]), root, last_load + 1)
    rows = _named_accounts(entities(read_store(spark, root, ["account"])))
    other = F.map_filter("properties", lambda name, _: ~name.isin(*TOTALS))
    return rows.select(
        F.col("key_name").alias("account"), exact("order_count", "integerValue", "bigint").alias("order_count"),
        exact("revenue", "doubleValue", "double").alias("revenue"), F.size(other).cast("bigint").alias("n_properties"),
        other.alias("properties"),
    )


def lines_below(lines: DataFrame, ancestors: DataFrame) -> DataFrame:
    """``lines`` with ``below``: whether a valid line's key path is, or begins with, a key path of ``ancestors``.

    Every version and copy counts; lines that are no documents are below nothing.
    """
    parsed = parse_lines(lines).select(*lines.columns, "key_path")
    starts = F.transform(F.sequence(F.lit(1), F.size("key_path")), lambda n: F.slice("key_path", 1, n))
    starts = F.when(F.size("key_path") > 0, starts)
    # Of a path's starts at most one entry per ancestor matches; the ancestors are compared as text.
    wanted = ancestors.select(F.to_json("key_path").alias("_start")).distinct()
    hits = parsed.select("path", "line_no", F.explode(F.transform(starts, lambda s: F.to_json(s))).alias("_start"))
    checkpoint_root(lines.sparkSession)
    # Kept, so that documents are parsed once however often the lines are read.
    hits = hits.join(small(wanted), "_start", "left_semi").select("path", "line_no").distinct().checkpoint()
    found = lines.join(hits.withColumn("below", F.lit(True)), ["path", "line_no"], "left")
    return found.select(*lines.columns, F.coalesce("below", F.lit(False)).alias("below"))


def erase(lines: DataFrame, ancestors: DataFrame, root: str) -> DataFrame:
    """Write ``lines`` without those below ``ancestors`` to a new store at ``root``; per path: lines, erased and left.

    The new store is packed: each line keeps its path and number. What is left is counted in it.
    """
    spark = lines.sparkSession
    marked = lines_below(lines, ancestors)
    counts = marked.groupBy("path").agg(F.count(F.lit(1)).alias("n_lines"), F.sum(F.col("below").cast("bigint")).alias("n_erased"))
    write_packed(marked.where(~F.col("below")).drop("below"), root, packed_files(lines))
    left = read_store(spark, root).groupBy("path").agg(F.count(F.lit(1)).alias("n_left"))
    out = counts.join(left, "path", "left")
    return out.select("path", "n_lines", "n_erased", F.coalesce("n_left", F.lit(0).cast("bigint")).alias("n_left"))


def erase_closed_accounts(spark: SparkSession, tables: str) -> DataFrame:
    """Erase every account that is closed now, with all its descendants, old versions and copies."""
    accounts = of_kind(store_entities(spark, tables, ["account"]), "account")
    closed = accounts.where(exact("active", "booleanValue") == "false").select("key_path")
    return erase(store_lines(spark, tables), closed, work_dir(spark, "store"))
