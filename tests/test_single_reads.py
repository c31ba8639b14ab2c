"""Queries that need a store several times parse it once (all input is made up)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from entityframe.plans import common, history, schema_reports, trends
from entityframe.sources import store
from support import lines_frame


def doc(key_id: int, idx: int) -> str:
    return f'{{"key":{{"path":[{{"kind":"test","id":"{key_id}"}}]}},"properties":{{"idx":{{"integerValue":"{idx}"}}}}}}'


@pytest.fixture
def lines(spark, tmp_path):
    lines_frame(spark, [doc(1, 1), doc(2, 2), doc(2, 3)], "test").write.parquet(f"{tmp_path}/entity_lines.parquet")
    return str(tmp_path)


@pytest.fixture
def file_scans(spark):
    """How often a query's plan scans files; what it uses again from one shuffle counts once."""
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield lambda found: found._jdf.queryExecution().executedPlan().toString().count("FileScan parquet")
    spark.conf.unset("spark.sql.adaptive.enabled")


def counted(monkeypatch, module, *names):
    """How often the functions ``names`` of ``module`` are called, as a list that grows."""
    calls = []
    for name in names:
        real = getattr(module, name)
        monkeypatch.setattr(module, name, lambda *a, real=real, name=name, **k: calls.append(name) or real(*a, **k))
    return calls


def test_unknown_tags_are_found_in_one_scan(spark, tmp_path, file_scans):
    values = [
        '"a":{"geoPointValue":1},"b":{"geoPointValue":1},"c":{"keyValue":1},"d":{"x":1},"e":null',
        '"a":{"integerValue":"1"},"b":{"nullValue":null},"c":{"keyValue":2},"d":{"x":2},"e":{"stringValue":"s"}',
    ]
    docs = [f'{{"key":{{"path":[{{"kind":"test","id":"{i}"}}]}},"properties":{{{v}}}}}' for i, v in enumerate([*values, ""])]
    lines_frame(spark, docs, "test").write.parquet(f"{tmp_path}/entity_lines.parquet")
    found = schema_reports.unknown_tags(spark, str(tmp_path))
    assert file_scans(found) == 1
    assert {(r.property, r.tag): (r.n, r.dropped) for r in found.collect()} == {
        ("a", "geoPointValue"): (1, False), ("b", "geoPointValue"): (1, True), ("c", "keyValue"): (2, True),
        ("d", None): (2, True), ("e", None): (1, False),
    }


def test_code_pairs_read_their_items_once(spark, tmp_path, file_scans):
    rows = [(1, "a"), (1, "b"), (1, "b"), (2, "a"), (3, None), (None, "a"), (None, "b"), (None, "c")]
    spark.createDataFrame(rows, "order_key int, sku string").write.parquet(f"{tmp_path}/items")
    found = trends.code_pairs(spark.read.parquet(f"{tmp_path}/items"))
    assert file_scans(found) == 1
    assert [tuple(r) for r in found.collect()] == [("a", "b", 1, 3, 2, 0.5)]


@pytest.mark.parametrize("query", [history.duplicate_keys, history.to_documents, history.incremental_export])
def test_a_task_parses_a_bounded_number_of_lines(spark, tmp_path, monkeypatch, query):
    frame = lines_frame(spark, [doc(i // 2, i) for i in range(100)], "test").withColumn("loaded_at", F.lit(dt.datetime(2024, 9, 1)))
    frame.coalesce(1).write.parquet(f"{tmp_path}/entity_lines.parquet")
    monkeypatch.setattr(common, "TASK_LINES", 10)
    tasks = []
    for name in ("valid_lines", "entities"):
        real = getattr(common, name)
        monkeypatch.setattr(common, name, lambda lines, real=real: tasks.append(lines.rdd.getNumPartitions()) or real(lines))
    assert query(spark, str(tmp_path)).count() == 50
    assert tasks == [12]


def test_conflicting_versions_are_found_in_one_scan(spark, lines, file_scans):
    found = history.key_conflicts(spark, lines)
    assert file_scans(found) == 1
    assert [(r.key_id, r.property, r.n_values, r.latest) for r in found.collect()] == [(2, "idx", 2, '{"integerValue":"3"}')]


@pytest.mark.parametrize("query", [history.duplicate_keys, history.key_conflicts, history.to_documents, history.incremental_export])
def test_a_task_groups_a_bounded_number_of_lines(spark, tmp_path, monkeypatch, query):
    frame = lines_frame(spark, [doc(i // 2, i) for i in range(100)], "test").withColumn("loaded_at", F.lit(dt.datetime(2024, 9, 1)))
    frame.write.parquet(f"{tmp_path}/entity_lines.parquet")
    monkeypatch.setattr(common, "TASK_LINES", 10)
    found = query(spark, str(tmp_path))
    assert found.count() == 50
    assert found.rdd.getNumPartitions() == 12
