"""Stream reads of a store folder, restarts, and the keyed merge sink."""

from __future__ import annotations

import json
import uuid

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from support import lines_frame
from entityframe.session import work_dir
from entityframe.sources import store
from entityframe.sources.store import read_store, write_packed, write_store_files
from entityframe.streaming.merge import merge_batch, read_merged
from entityframe.streaming.windows import follow_windows, read_windows


def doc(key_id: int, idx: int | None, message: str = "Hello") -> str:
    idx_json = '{"nullValue":null}' if idx is None else f'{{"integerValue":"{idx}"}}'
    return (
        f'{{"key":{{"path":[{{"kind":"test","id":"{key_id}"}}]}},"properties":{{"idx":{idx_json},'
        f'"message":{{"stringValue":"{message}"}}}}}}'
    )


def store_with(spark, loads: dict[int, list[str]], root: str | None = None) -> str:
    root = root or work_dir(spark, "teststore")
    for load_no, docs in loads.items():
        write_store_files(lines_frame(spark, docs, "test", load_no=load_no), root)
    return root


def test_copied_store_keeps_line_numbers(spark):
    docs = [doc(i, i) for i in range(1, 8)] + ["not json at all"]
    root = store_with(spark, {5: docs})
    got = read_store(spark, root).select("load_no", "line_no", "value").orderBy("line_no").collect()
    assert [(r.load_no, r.line_no, r.value) for r in got] == [(5, i + 1, d) for i, d in enumerate(docs)]


def test_a_merge_writes_one_file_for_each_bucket(spark):
    target = work_dir(spark, "merged")
    rows = spark.range(0, 400, 1, 8).selectExpr("id % 100 AS k", "id AS load_no").repartition(8)
    merge_batch(rows, 0, target, ["k"], ["load_no"], keep="first", buckets=4)
    merged = read_merged(spark, target, ["k"], ["load_no"], keep="first")
    assert {tuple(r) for r in merged.collect()} == {(k, k) for k in range(100)}
    assert len(merged.inputFiles()) == 4


def _versions(spark, rows):
    return spark.createDataFrame(rows, "k string, load_no bigint, line_no bigint, v string")


def test_merge_is_order_insensitive_and_replay_safe(spark):
    target = work_dir(spark, "merged-" + uuid.uuid4().hex[:6])
    later = _versions(spark, [("a", 2, 1, "a2"), ("b", 1, 5, "b1"), ("c", 3, 1, "c3")])
    earlier = _versions(spark, [("a", 1, 9, "a1"), ("b", 1, 7, "b1b"), ("d", 1, 1, "d1")])
    keys, order = ("k",), ("load_no", "line_no")
    merge_batch(later, 0, target, keys, order, keep="last", buckets=4)
    merge_batch(earlier, 1, target, keys, order, keep="last", buckets=4)
    merge_batch(earlier, 1, target, keys, order, keep="last", buckets=4)  # a replayed micro-batch
    got = {r.k: r.v for r in read_merged(spark, target, keys, order).collect()}
    assert got == {"a": "a2", "b": "b1b", "c": "c3", "d": "d1"}

    first = work_dir(spark, "first")
    merge_batch(later, 0, first, keys, order, keep="first", buckets=4)
    merge_batch(earlier, 1, first, keys, order, keep="first", buckets=4)
    got = {r.k: r.v for r in read_merged(spark, first, keys, order, keep="first").collect()}
    assert got == {"a": "a1", "b": "b1", "c": "c3", "d": "d1"}


def reading(key_id: int, at: str, temp: str = '{"doubleValue":1.5}') -> str:
    return (
        f'{{"key":{{"path":[{{"kind":"reading","id":"{key_id}"}}]}},"properties":{{"at":{{"timestampValue":"2024-01-01T{at}:00Z"}},'
        f'"temp":{temp}}}}}'
    )


def test_late_readings_do_not_depend_on_micro_batches(spark):
    files = [
        [reading(1, "10:10"), reading(2, "10:50", '{"doubleValue":"NaN"}')],
        [reading(3, "13:30", '{"integerValue":"3"}')],
        [reading(4, "10:20")],  # 13:30 does not count yet
        [reading(5, "11:59"), reading(6, "12:29"), "junk"],  # the first one's window is over by 12:30
        ["junk"],
        [reading(7, "12:00", '{"nullValue":null}'), reading(8, "10:00")],
    ]
    lines = None
    for load, docs in enumerate(files, 1):
        one = lines_frame(spark, docs, "reading", load_no=load)
        lines = one if lines is None else lines.unionAll(one)
    store = work_dir(spark, "teststore")
    write_packed(lines, store, files=6)
    for per_trigger in (1, 2, None):
        state = work_dir(spark, "windows")
        follow_windows(spark, store, "reading", state, "1 hour", "1 hour", per_trigger)
        got = read_windows(spark, state).select(F.unix_seconds("window_start") % 86400 / 3600, "n", "n_temp", "avg_temp")
        assert sorted(tuple(r) for r in got.collect()) == [(10, 3, 2, 1.5), (12, 2, 1, 1.5), (13, 1, 1, 3.0)]
