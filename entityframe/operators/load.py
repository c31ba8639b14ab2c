"""Turning tables into entities and inserting them into a store.

* ``rows_to_documents``: typed columns to tagged properties and a document
  line (the inverse of the typed projection).
* ``assign_ids``: ids for keys that have neither id nor name, as a base plus
  a distributed ordinal per kind, so no kind is numbered in one task.
* ``key_clashes``: keys that already exist or repeat within the new rows,
  found with a join and a grouped count.
* ``insert``: clash check first, then one parallel write of new load folders.
  Inserts are not transactional; assume one writer per kind.
* ``insert_rows``: all of the above for the rows of a table, returning them
  with the complete key that each was stored under.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from entityframe.functions.encode import NULL_TAGGED, document_json, properties_json, tagged
from entityframe.operators.paging import with_positions
from entityframe.session import checkpoint_root
from entityframe.sources.store import read_entities, write_lines


class KeyClashError(RuntimeError):
    """An insert would store a key that exists already or appears twice."""


def key_element(kind: Column | str, key_id: Column | None = None, key_name: Column | None = None) -> Column:
    kind_col = F.lit(kind) if isinstance(kind, str) else kind
    return F.struct(
        kind_col.cast("string").alias("kind"),
        (key_id if key_id is not None else F.lit(None)).cast("bigint").alias("id"),
        F.when(key_id.isNull() if key_id is not None else F.lit(True), key_name if key_name is not None else F.lit(None))
        .cast("string")
        .alias("name"),
    )


def key_path(*elements: Column) -> Column:
    return F.array(*elements)


def rows_to_documents(
    df: DataFrame, path: Column, columns: Sequence[str], nulls: str = "omit", keep: Sequence[str] = ()
) -> DataFrame:
    """Add ``key_path`` and a document ``value`` built from ``columns``.

    ``nulls="omit"`` leaves NULL columns out of the document;
    ``nulls="null_value"`` stores them as ``{"nullValue":null}``.
    """
    if nulls not in ("omit", "null_value"):
        raise ValueError("nulls must be 'omit' or 'null_value'")
    types = {f.name: f.dataType for f in df.schema.fields}
    props = []
    for c in columns:
        t = tagged(F.col(c), types[c])
        if nulls == "null_value":
            t = F.coalesce(t, F.lit(NULL_TAGGED))
        props.append((c, t))
    out = df.withColumn("key_path", path)
    return out.select(*keep, "key_path", document_json(F.col("key_path"), properties_json(props)).alias("value"))


def incomplete(path: Column) -> Column:
    last = F.element_at(path, -1)
    return last["id"].isNull() & last["name"].isNull()


def assign_ids(df: DataFrame, base: DataFrame, order: str, group: str = "kind") -> DataFrame:
    """Give rows whose last key element has neither id nor name the ids base+1, base+2, ... per group.

    ``base`` has one row per group: (``group``, ``base_id``). ``order``
    (unique within a group) decides which row gets which id. Complete keys
    pass through unchanged.
    """
    todo = df.where(incomplete(F.col("key_path")))
    done = df.where(~incomplete(F.col("key_path")))
    numbered = with_positions(todo, group=group, order=F.col(order), name="_ordinal")
    # One row per group: a shuffle by group would put all rows of a kind into one task.
    numbered = numbered.join(F.broadcast(base), group, "left")
    new_id = F.coalesce(F.col("base_id"), F.lit(0)) + F.col("_ordinal") + F.lit(1)
    last = F.element_at(F.col("key_path"), -1)
    completed = F.concat(
        F.slice(F.col("key_path"), 1, F.size("key_path") - 1),
        F.array(F.struct(last["kind"].alias("kind"), new_id.cast("bigint").alias("id"),
                         F.lit(None).cast("string").alias("name"))),
    )
    numbered = numbered.withColumn("key_path", completed).drop("_ordinal", "base_id")
    return done.unionByName(numbered)


def key_clashes(new: DataFrame, stored_keys: DataFrame) -> DataFrame:
    """Key paths of ``new`` that are stored already or appear more than once in ``new``."""
    repeated = new.groupBy("key_path").count().where(F.col("count") > 1).select("key_path")
    existing = new.select("key_path").join(stored_keys.select("key_path"), "key_path", "left_semi")
    return repeated.unionByName(existing).distinct()


def insert(
    docs: DataFrame,
    root: str,
    stored_keys: DataFrame,
    load_no: int,
    rows_per_file: int | None = None,
) -> int:
    """Insert documents (``kind``, ``key_path``, ``value``) as load ``load_no`` of their kinds.

    Raises ``KeyClashError`` and writes nothing if a key exists already or
    repeats. Returns the number of lines written.
    """
    if key_clashes(docs, stored_keys).limit(1).count() > 0:
        raise KeyClashError("insert rejected: a key exists already or repeats in the batch; nothing written")
    out = docs.select("value", "kind", F.lit(load_no).cast("bigint").alias("load_no"))
    write_lines(out, root, rows_per_file=rows_per_file)
    return docs.count()


def insert_rows(
    df: DataFrame,
    root: str,
    kind: str,
    order: str,
    path: Column | None = None,
    columns: Sequence[str] | None = None,
    nulls: str = "null_value",
    rows_per_file: int | None = None,
) -> DataFrame:
    """Insert each row of ``df`` as an entity of ``kind`` and return the rows with their complete ``key_path``.

    ``path`` is the wanted key path, by default one element without an id. A
    key whose last element has neither id nor name gets the next free id of
    the kind, in the order of column ``order``; rows equal in it get theirs in
    any order. Raises ``KeyClashError`` and writes nothing if a wanted key is
    stored already or repeats. The rows become one new load. They are
    checkpointed, so what is returned is what was written.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    columns = columns or df.columns
    keyed = df.withColumn("key_path", path if path is not None else key_path(key_element(kind)))
    stored = read_entities(spark, root, [kind]).select("kind", "key_id", "key_path", "load_no")
    wanted = keyed.select(F.lit(kind).alias("kind"), F.element_at("key_path", -1)["id"].alias("key_id"))
    base = stored.select("kind", "key_id").unionByName(wanted).groupBy("kind").agg(F.max("key_id").alias("base_id"))
    keyed = assign_ids(keyed.withColumn("kind", F.lit(kind)), base, order).drop("kind").checkpoint()
    last_load = stored.agg(F.max("load_no")).first()[0] or 0
    docs = rows_to_documents(keyed, F.col("key_path"), columns, nulls).withColumn("kind", F.lit(kind))
    insert(docs, root, stored, last_load + 1, rows_per_file)
    return keyed
