"""Store queries over a small made-up lines table, against rows worked out by hand."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from entityframe.plans import history, schema_reports
from entityframe.session import work_dir
from support import lines_frame


def doc(kind, key_id, **values):
    return json.dumps({"key": {"path": [{"kind": kind, "id": str(key_id)}]}, "properties": values}, ensure_ascii=False)


def message(text):
    return {"stringValue": text}


def tables_with(spark, frames, **others) -> str:
    """A folder of tables whose stored lines are those of ``frames``."""
    folder = work_dir(spark, "tables")
    lines = frames[0]
    for frame in frames[1:]:
        lines = lines.unionAll(frame)
    lines.withColumn("line_id", F.monotonically_increasing_id()).write.parquet(f"{folder}/entity_lines.parquet")
    for name, table in others.items():
        table.write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.fixture(scope="module")
def tests_kind(spark):
    docs = [
        doc("test", 2, idx={"integerValue": "2"}, message=message("Hello")),
        doc("test", 10, idx={"integerValue": "3"}, message=message("Hello")),
        doc("test", 3, idx={"nullValue": None}, message=message("Hello")),
        doc("test", 4, idx={"integerValue": "4"}),
        doc("test", 5, idx={"integerValue": "6"}, message=message("hello")),
        doc("test", 6, idx={"integerValue": "8"}, message=message("old")),
    ]
    later = [doc("test", 6, message=message("Hello"), idx={"meaning": 1, "integerValue": "8"}), doc("test", 7)]
    requests = spark.createDataFrame(
        [(1, "test", -1, 0), (2, "test", 1, 2), (3, "test", 6, 5), (4, "test", 7, 1), (5, "Test", 0, 1)],
        "request_id bigint, kind string, page_offset bigint, page_limit bigint",
    )
    return tables_with(spark, [lines_frame(spark, docs, "test", 1), lines_frame(spark, later, "test", 2)], page_requests=requests)


def test_documents_are_exported_compactly_and_sorted(spark, tests_kind):
    got = {r.key_id: r.value for r in history.to_documents(spark, tests_kind).collect()}
    assert got[6] == (
        '{"key":{"path":[{"kind":"test","id":"6"}]},"properties":{"idx":{"meaning":1,"integerValue":"8"},"message":{"stringValue":"Hello"}}}'
    )
    assert got[7] == '{"key":{"path":[{"kind":"test","id":"7"}]}}' and len(got) == 7


def test_conflicting_versions_are_listed(spark, tests_kind):
    rows = history.key_conflicts(spark, tests_kind).collect()
    assert {(r.key_id, r.property, r.n_values) for r in rows} == {(6, "message", 2), (6, "idx", 2)}


def test_conflicts_count_absent_and_null_values_once(spark):
    one, two = {"integerValue": "1"}, {"integerValue": "2"}
    docs = [
        doc("k", 1, a=one, b=None, c=one, d=one), doc("k", 1, a=one, c=two, d=None), doc("k", 1, a=one, c=one),
        doc("k", 2, a=one), doc("k", 2, a=one), doc("k", 2), doc("k", 3, a=one), doc("k", 3, a=one), doc("k", 4),
        doc("k", 5), doc("k", 5, a=None), doc("k", 6, a={"meaning": 1, **one}), doc("k", 6, a={**one, "meaning": 1}),
    ]
    tables = tables_with(spark, [lines_frame(spark, docs, "k")])
    rows = history.key_conflicts(spark, tables).collect()
    assert {(r.key_id, r.property): (r.n_values, r.latest) for r in rows} == {
        (1, "c"): (2, '{"integerValue":"1"}'), (1, "d"): (2, None), (2, "a"): (2, None),
    }


def test_nested_paths(spark):
    nested = {"entityValue": {"properties": {"a": {"arrayValue": {"values": [{"integerValue": "1"}, {"nullValue": None}]}}}}}
    tables = tables_with(spark, [lines_frame(spark, [doc("k", 1, e=nested)], "k")])
    found = {tuple(r) for r in schema_reports.nested_property_paths(spark, tables).collect()}
    assert {(r[0], r[1], r[2]) for r in found} == {
        ("k", "e", "entityValue"), ("k", "e/a", "arrayValue"), ("k", "e/a[]", "integerValue"), ("k", "e/a[]", "nullValue"),
    }
