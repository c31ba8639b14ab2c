"""entityframe: Spark jobs over collections of schemaless entities.

An entity is a key path plus properties whose values each carry their own
type tag. The library reads entity documents from JSON Lines store folders or
any DataFrame column, infers schemas across whole collections, projects
entities into typed columns, pages them in key order, converts tables into
entities, inserts them with assigned keys, exports them as documents and
follows a growing store as a resumable stream.
"""

from entityframe.functions.convert import typed
from entityframe.operators.load import KeyClashError, assign_ids, insert, insert_rows, key_clashes, rows_to_documents
from entityframe.operators.project import read_kind, strict_violations, to_table
from entityframe.operators.schema import infer_schema, inferred_types, property_types, sampled_types
from entityframe.sources.lines import entities, parse_lines, valid_lines
from entityframe.sources.store import read_entities, read_store, write_lines

__all__ = [
    "KeyClashError",
    "assign_ids",
    "entities",
    "infer_schema",
    "inferred_types",
    "insert",
    "insert_rows",
    "key_clashes",
    "parse_lines",
    "property_types",
    "read_entities",
    "read_kind",
    "read_store",
    "rows_to_documents",
    "sampled_types",
    "strict_violations",
    "to_table",
    "typed",
    "valid_lines",
    "write_lines",
]
