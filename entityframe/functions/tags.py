"""Tagged property values.

A property value is a JSON object holding one payload under a type tag, for
example ``{"integerValue": "7"}``. Metadata members such as ``meaning`` or
``excludeFromIndexes`` may stand before or after the tag, so the tag is the
first member whose name ends in ``Value``. Every helper here is a built-in
column expression and stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The tags the typed reader understands, in the order they are documented.
SUPPORTED_TAGS = (
    "integerValue",
    "longValue",
    "doubleValue",
    "booleanValue",
    "timestampValue",
    "stringValue",
    "entityValue",
    "arrayValue",
    "nullValue",
)

# Tags that carry a 64-bit integer as quoted decimal text.
INTEGER_TAGS = ("integerValue", "longValue")


def tag_of(value: Column) -> Column:
    """Tag of a tagged value given as JSON text; NULL if it has none."""
    keys = F.json_object_keys(value)
    return F.get(F.filter(keys, lambda k: k.endswith("Value")), F.lit(0))


def payload(value: Column, tag: str) -> Column:
    """Payload stored under ``tag``, as text (strings unquoted, objects as JSON)."""
    return F.get_json_object(value, f"$.{tag}")


def is_supported(tag: Column) -> Column:
    return tag.isin(*SUPPORTED_TAGS)


def payload_text(value: Column, tag: Column) -> Column:
    """Payload of any supported non-null tag as text, else NULL.

    Only the branch of the row's own tag is evaluated.
    """
    expr = None
    for t in SUPPORTED_TAGS:
        if t == "nullValue":
            continue
        branch = double_text(value) if t == "doubleValue" else payload(value, t)
        expr = F.when(tag == t, branch) if expr is None else expr.when(tag == t, branch)
    return expr


def double_text(value: Column) -> Column:
    """Payload of a double as written: ``1.50`` stays ``1.50``, which a JSON function would shorten."""
    written = F.regexp_extract(value, r'"doubleValue"\s*:\s*(-?[0-9][0-9.eE+-]*)', 1)
    return F.when(written != "", written).otherwise(payload(value, "doubleValue"))


def integer_payload(value: Column) -> Column:
    """Quoted decimal payload of an integer tag, as text."""
    return F.coalesce(payload(value, "integerValue"), payload(value, "longValue"))
