"""Stored lines to entity frames.

A store is a set of JSON Lines files, one folder per kind and load. Whether
the lines come from files (``entityframe.sources.store``) or from a table with
the same columns, they are parsed here into the *entity frame*:

``key_path``
    ``ARRAY<STRUCT<kind STRING, id BIGINT, name STRING>>``, root first.
``properties``
    ``MAP<STRING, STRING>``: property name to the JSON text of its tagged
    value. Absent or empty properties give an empty map.
``reason``
    NULL for a valid line, else why the line is not an entity document:
    ``not_json``, ``not_object``, ``no_key``, ``bad_key`` or ``kind_mismatch``.

The document is parsed once with ``from_json``; only the rare lines that fail
that parse are inspected again. All of it runs as built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DOC_SCHEMA = (
    "struct<key: struct<path: array<string>>, properties: map<string, string>, _corrupt_record: string>"
)
ELEMENT_SCHEMA = "struct<kind: string, id: string, name: string>"
KEY_ELEMENT = "struct<kind: string, id: bigint, name: string>"

REASONS = ("not_json", "not_object", "no_key", "bad_key", "kind_mismatch")

# Member-type checks on the compact JSON text Spark produces for one key element.
_KIND_IS_STRING = r'[{,]"kind":"'
_ID_IS_DECIMAL_TEXT = r'[{,]"id":"-?[0-9]+"'
_NAME_IS_STRING = r'[{,]"name":"'


def _decoded(path: Column) -> Column:
    """``path`` with its percent escapes resolved; as it is where they are not valid."""
    return F.coalesce(F.try_url_decode(F.replace(path, F.lit("+"), F.lit("%2B"))), path)


def folder_kind(path: Column) -> Column:
    """Kind named by a stored file's folder: ``.../<kind>/<load>/<file>``.

    Hive-style folders (``.../kind=<kind>/...``, at any depth) are understood too;
    their names are escaped once by the writer and once more in file addresses.
    """
    hive = F.regexp_extract(path, r"/kind=([^/]+)/", 1)
    part = F.regexp_replace(F.element_at(F.split(path, "/"), -3), r"^kind=", "")
    return F.when(hive != "", _decoded(_decoded(hive))).otherwise(part)


def _key_elements(elems: Column) -> Column:
    """Key elements with a validity flag, from their JSON texts."""

    def one(e: Column) -> Column:
        parsed = F.from_json(e, ELEMENT_SCHEMA)
        kind_ok = e.rlike(_KIND_IS_STRING)
        id_val = parsed["id"].try_cast("bigint")
        id_ok = e.rlike(_ID_IS_DECIMAL_TEXT) & id_val.isNotNull()
        name_ok = e.rlike(_NAME_IS_STRING)
        return F.struct(
            parsed["kind"].alias("kind"),
            F.when(id_ok, id_val).alias("id"),
            F.when(~id_ok & name_ok, parsed["name"]).alias("name"),
            (F.coalesce(kind_ok, F.lit(False)) & F.coalesce(id_ok | name_ok, F.lit(False))).alias("ok"),
        )

    return F.transform(elems, one)


def computed_once(df: DataFrame, expr: Column, name: str) -> DataFrame:
    """Add ``expr`` as column ``name`` so that it is evaluated once per row.

    Filters on columns derived from a projection are pushed below it with the
    projection's expressions copied in, which would repeat an expensive parse.
    A one-element ``inline`` is a generator, and filters on its output stay
    above it.
    """
    return df.select("*", F.inline(F.array(F.struct(expr.alias(name)))))


def _one_value(text: Column, is_document: bool) -> Column:
    """Whether ``text`` is one JSON value (an object, if ``is_document``) with nothing but white space around it.

    A plain parse stops at the end of the first value. So the text is parsed as
    the first of two array elements; the second holds a hash of the text, which
    the text itself cannot supply by closing the array early.
    """
    mark = F.xxhash64(text).cast("string")
    closing = F.concat(F.lit('{"-":"'), mark, F.lit('"}'))
    # No member of a document has this name, so a document is only skipped through.
    element = "struct<`-`: string>" if is_document else "string"
    both = F.concat(F.lit("["), text, F.lit(","), closing, F.lit("]"))
    values = F.from_json(both, f"array<{element}>", {"allowSingleQuotes": "false"})
    second = F.get(values, F.lit(1))
    marked = second["-"] == mark if is_document else second == closing
    return F.coalesce((F.size(values) == 2) & marked, F.lit(False))


# Doubles that the parser would write in another form: all but plain decimals
# of 0.001 to 9,999,999 with up to eight places and no needless zeros.
_REWRITTEN_DOUBLE = (
    r'"doubleValue"\s*:\s*(?!-?(0|[1-9][0-9]{0,6})\.(0|(?!000)[0-9]{0,7}[1-9])\s*[,}])-?[0-9]+[.eE]'
)


def _doubles_quoted(text: Column) -> Column:
    """``text`` with its doubles as strings that start with ``=``, which a parse leaves as they are.

    Inside a JSON string the quotes around the tag would be escaped, so only real members match.
    """
    return F.regexp_replace(text, r'("doubleValue"\s*:\s*)(-?[0-9][0-9.eE+-]*)', '$1"=$2"')


def _doubles_restored(props: Column) -> Column:
    """Undo ``_doubles_quoted`` in every tagged value."""
    return F.transform_values(props, lambda _, v: F.regexp_replace(v, r'("doubleValue":)"=([^"]*)"', "$1$2"))


def parse_lines(lines: DataFrame, value: str = "value", path: str | None = "path") -> DataFrame:
    """Add ``folder_kind``, ``key_path``, ``properties`` and ``reason`` to a lines frame.

    With ``path=None`` the documents stand alone (a DataFrame column rather
    than stored files) and the kind is not checked against a folder.
    """
    v = F.col(value)
    rewritten = F.coalesce(v.rlike(_REWRITTEN_DOUBLE), F.lit(False))
    df = lines.withColumn("_exact", rewritten)
    df = computed_once(df, F.from_json(F.when(F.col("_exact"), _doubles_quoted(v)).otherwise(v), DOC_SCHEMA), "_doc")
    corrupt = F.col("_doc._corrupt_record").isNotNull()
    # Only lines the struct parse rejected are looked at again: is the text
    # JSON at all, is it an object, and where are its key and properties?
    shape = (
        F.when(v.isNull() | F.col("_doc").isNull(), F.lit("not_json"))
        .when(corrupt & (F.get_json_object(v, "$").isNull() | ~_one_value(v, False)), F.lit("not_json"))
        .when(~corrupt & ~_one_value(v, True), F.lit("not_json"))
        .when(corrupt & F.json_object_keys(v).isNull(), F.lit("not_object"))
    )
    df = df.withColumn("_shape", shape)
    raw_elems = F.when(
        F.col("_shape").isNull(),
        F.when(corrupt, F.from_json(F.get_json_object(v, "$.key.path"), "array<string>")).otherwise(
            F.col("_doc.key.path")
        ),
    )
    df = computed_once(df, _key_elements(raw_elems), "_elems")
    props = F.when(corrupt, F.from_json(F.get_json_object(v, "$.properties"), "map<string,string>")).otherwise(
        F.col("_doc.properties")
    )
    last = F.try_element_at(F.col("_elems"), F.lit(-1))
    df = df.withColumn("folder_kind", folder_kind(F.col(path)) if path else last["kind"])
    reason = (
        F.when(F.col("_shape").isNotNull(), F.col("_shape"))
        .when(F.coalesce(F.size(F.col("_elems")), F.lit(0)) <= 0, F.lit("no_key"))
        .when(F.exists(F.col("_elems"), lambda e: ~e["ok"]), F.lit("bad_key"))
        .when(~last["kind"].eqNullSafe(F.col("folder_kind")), F.lit("kind_mismatch"))
    )
    df = df.withColumn("reason", reason)
    key_path = F.transform(
        F.col("_elems"), lambda e: F.struct(e["kind"].alias("kind"), e["id"].alias("id"), e["name"].alias("name"))
    )
    df = df.withColumn("key_path", F.when(F.col("reason").isNull(), key_path))
    df = df.withColumn(
        "properties",
        F.when(F.col("reason").isNull(), F.coalesce(props, F.create_map().cast("map<string,string>"))),
    )
    exact = F.when(F.col("_exact"), _doubles_restored(F.col("properties"))).otherwise(F.col("properties"))
    return df.withColumn("properties", exact).drop("_doc", "_shape", "_elems", "_exact")


def valid_lines(lines: DataFrame, value: str = "value", path: str | None = "path") -> DataFrame:
    """Valid entity documents only, with key columns (see ``with_key_columns``)."""
    parsed = parse_lines(lines, value, path)
    return with_key_columns(parsed.where(F.col("reason").isNull()).drop("reason"))


def with_key_columns(df: DataFrame, key_path: str = "key_path") -> DataFrame:
    """Add kind, key_id, key_name, parent_kind, parent_id, parent_name and depth."""
    kp = F.col(key_path)
    last = F.element_at(kp, -1)
    parent = F.when(F.size(kp) >= 2, F.element_at(kp, -2))
    return df.select(
        "*",
        last["kind"].alias("kind"),
        last["id"].alias("key_id"),
        last["name"].alias("key_name"),
        parent["kind"].alias("parent_kind"),
        parent["id"].alias("parent_id"),
        parent["name"].alias("parent_name"),
        F.size(kp).cast("int").alias("depth"),
    )


def key_order(key_path: Column) -> Column:
    """Sort key for key order: element by element, kind, then ids (numerically) before names.

    A path that is a prefix of another sorts first.
    """
    return F.transform(
        key_path,
        lambda e: F.struct(
            e["kind"].alias("k"), e["name"].isNotNull().alias("named"), e["id"].alias("i"), e["name"].alias("n")
        ),
    )


def latest_per_key(valid: DataFrame, order: tuple[str, ...] = ("load_no", "line_no")) -> DataFrame:
    """One row per whole key path: the line with the greatest ``order`` columns.

    The rank-1 filter lets Spark insert a partial per-key limit before the
    shuffle, so only candidate winners cross the network.
    """
    # The kind is part of the key path; naming it in the partitioning lets a
    # filter on kind run before the shuffle.
    parts = ["kind", "key_path"] if "kind" in valid.columns else ["key_path"]
    w = Window.partitionBy(*parts).orderBy(*[F.col(c).desc() for c in order])
    return valid.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def entities(lines: DataFrame, value: str = "value", path: str | None = "path") -> DataFrame:
    """Entities of a store: valid lines, latest line per whole key path."""
    return latest_per_key(valid_lines(lines, value, path))
