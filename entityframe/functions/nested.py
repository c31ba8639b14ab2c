"""Walking nested tagged values to any depth.

Entity and array payloads nest without a depth bound, which fixed column
expressions cannot follow; this small function runs inside Arrow-batched
``mapInPandas`` tasks over only the values that nest.
"""

from __future__ import annotations

import json
import sys

import pandas as pd
from pyspark import cloudpickle

# Python workers need not have this package installed: ship the code with the task.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _first_value_tag(value) -> str | None:
    if isinstance(value, dict):
        for k in value:
            if k.endswith("Value"):
                return k
    return None


def _walk(path: str, tagged: dict, out: list) -> None:
    tag = _first_value_tag(tagged)
    out.append((path, tag))
    body = tagged.get(tag) if tag else None
    if tag == "entityValue" and isinstance(body, dict):
        for name, child in (body.get("properties") or {}).items():
            _walk(f"{path}/{name}", child, out)
    elif tag == "arrayValue" and isinstance(body, dict):
        for child in body.get("values") or []:
            _walk(f"{path}[]", child, out)


def nested_paths(batches):
    """mapInPandas body: (kind, property, tagged) rows to one (kind, path, tag) row per nested value."""
    for pdf in batches:
        kinds, paths, tags = [], [], []
        for kind, prop_name, text in zip(pdf["kind"], pdf["property"], pdf["tagged"]):
            found: list = []
            _walk(prop_name, json.loads(text), found)
            for p, t in found[1:]:
                kinds.append(kind)
                paths.append(p)
                tags.append(t)
        yield pd.DataFrame({"kind": kinds, "path": paths, "tag": tags})
