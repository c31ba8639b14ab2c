"""Positions over shuffled ranges, kind names in folders, and batch clashes."""

from __future__ import annotations

import json

import pytest

from entityframe import entities, read_store
from entityframe.session import work_dir
from entityframe.sources.store import write_lines


def test_any_kind_name_survives_a_round_trip(spark):
    kinds = ["my kind", "a:b", "a=b", "a%b", "a+b", "007", "plain", "é"]
    docs = [(k, json.dumps({"key": {"path": [{"kind": k, "id": "1"}]}, "properties": {}}), 1) for k in kinds]
    root = work_dir(spark, "test")
    write_lines(spark.createDataFrame(docs, "kind string, value string, load_no bigint"), root)
    assert sorted(r.kind for r in entities(read_store(spark, root)).collect()) == sorted(kinds)
    for kind in kinds:
        assert [r.kind for r in entities(read_store(spark, root, [kind])).collect()] == [kind]
