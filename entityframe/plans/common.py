"""Inputs shared by the store queries.

``tables`` is a folder of Parquet tables named ``<table>.parquet``; the store
itself is the ``entity_lines`` table (path, line_no, load_no, loaded_at,
value), read exactly as a store folder would be.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from entityframe.functions.tags import payload, tag_of
from entityframe.sources.lines import entities, folder_kind, latest_per_key, valid_lines

# Largest row count a side may have to be broadcast to every task.
BROADCAST_ROWS = 1_000_000
# Stored lines that one task parses, about; it may have to sort them.
TASK_LINES = 100_000


def read_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables.rstrip('/')}/{name}.parquet")


def _tasks(spark: SparkSession, lines: DataFrame) -> int:
    """A multiple of the cluster's cores that gives each task ``TASK_LINES`` of ``lines`` at most."""
    cores = spark.sparkContext.defaultParallelism
    # Counted in the files' footers.
    return cores * max(1, -(-lines.count() // (cores * TASK_LINES)))


def store_lines(spark: SparkSession, tables: str, kinds: Sequence[str] | None = None) -> DataFrame:
    """The stored lines; with ``kinds``, only lines in those kinds' folders (the only ones that can hold them).

    Parsing documents is the costly step, and what follows often sorts them.
    So a scan is spread out first if it has fewer tasks than the cluster has
    cores, or more lines in a task than ``TASK_LINES``: the memory of a task
    does not grow with the table.
    """
    lines = read_table(spark, tables, "entity_lines")
    tasks = _tasks(spark, lines)
    if kinds is not None:
        lines = lines.where(folder_kind(F.col("path")).isin(*kinds))
    if lines.rdd.getNumPartitions() < tasks:
        # By columns: dealing rows out in turn would sort each split as a whole.
        lines = lines.repartition(tasks, "path", "line_no")
    return lines


def store_valid_lines(spark: SparkSession, tables: str, kinds: Sequence[str] | None = None) -> DataFrame:
    """Every valid line, retried copies included, with key columns."""
    return valid_lines(store_lines(spark, tables, kinds))


def _tasks_by_key(spark: SparkSession, tables: str) -> int | None:
    """To how many tasks lines are to be dealt out before they are grouped by key path; None if the session's number will do.

    Grouping shuffles parsed lines to the session's number of partitions, so
    the memory of a task would grow with the table.
    """
    tasks = _tasks(spark, read_table(spark, tables, "entity_lines"))
    return tasks if tasks > int(spark.conf.get("spark.sql.shuffle.partitions")) else None


def store_lines_by_key(spark: SparkSession, tables: str, together: bool = False) -> DataFrame:
    """Every valid line, ready to be grouped by key path; with ``together``, a key's lines are in one partition already."""
    valid, tasks = store_valid_lines(spark, tables), _tasks_by_key(spark, tables)
    if tasks:
        return valid.repartition(tasks, "key_path")
    return valid.repartition("key_path") if together else valid


def store_entities(spark: SparkSession, tables: str, kinds: Sequence[str] | None = None) -> DataFrame:
    """Entities: per whole key path the valid line with the greatest (load_no, line_no)."""
    lines, tasks = store_lines(spark, tables, kinds), _tasks_by_key(spark, tables)
    return latest_per_key(valid_lines(lines).repartition(tasks, "key_path")) if tasks else entities(lines)


def small(df: DataFrame, limit: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast when a count shows it has at most ``limit`` rows.

    Larger inputs are left to a shuffle join.
    """
    return F.broadcast(df) if df.count() <= limit else df


def prop(name: str) -> Column:
    """Tagged JSON text of property ``name`` of the current entity."""
    return F.try_element_at(F.col("properties"), F.lit(name))


def exact(name: str, tag: str, cast: str | None = None) -> Column:
    """Payload of property ``name`` when it carries exactly ``tag``, else NULL."""
    v = prop(name)
    p = F.when(tag_of(v) == tag, payload(v, tag))
    return p.try_cast(cast) if cast else p


def numeric(name: str) -> Column:
    """A finite ``doubleValue`` or an ``integerValue`` of property ``name`` as DOUBLE, else NULL."""
    v = prop(name)
    t = tag_of(v)
    d = payload(v, "doubleValue").try_cast("double")
    finite = ~F.isnan(d) & (F.abs(d) != F.lit(float("inf")))
    return (
        F.when((t == "doubleValue") & finite, d)
        .when(t == "integerValue", payload(v, "integerValue").try_cast("bigint").cast("double"))
    )


def one_row_join(df: DataFrame, single: DataFrame) -> DataFrame:
    """Attach the columns of a one-row aggregate to every row of ``df``."""
    return df.withColumn("_one", F.lit(1)).join(F.broadcast(single.withColumn("_one", F.lit(1))), "_one").drop("_one")


KEY_OUT = ("kind", "key_id", "key_name", "parent_name")
