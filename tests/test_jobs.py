"""Reports, imports and store upkeep against rows worked out by hand (all input is made up)."""

from __future__ import annotations

import datetime as dt
import itertools
import json
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from entityframe import KeyClashError, entities, insert_rows, read_kind, read_store
from entityframe.operators.load import assign_ids, key_element
from entityframe.operators.project import as_schema
from entityframe.plans import trends, typed_tables, upkeep
from entityframe.session import work_dir
from entityframe.sources.store import write_store_files
from entityframe.streaming import parents
from entityframe.streaming.parents import follow_orders, read_orders
from entityframe.streaming.status import follow_status, read_changes
from support import lines_frame

D = dt.date


def at(text):
    return dt.datetime.fromisoformat(text)


def tuples(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture(autouse=True)
def utc(spark):
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_insert_completes_keys_and_returns_them(spark):
    root = work_dir(spark, "store")
    df = spark.createDataFrame([(10, "a"), (20, "b"), (30, None)], "n bigint, s string")
    first = insert_rows(df, root, "thing", order="n")
    ids = lambda rows: {r.n: r.key_path[-1]["id"] for r in rows.collect()}
    assert ids(first) == {10: 1, 20: 2, 30: 3}
    wish = F.when(F.col("n") == 20, F.lit(7))
    second = insert_rows(df, root, "thing", order="n", path=F.array(key_element("thing", wish)))
    assert ids(second) == {10: 8, 20: 7, 30: 9}
    stored = read_kind(entities(read_store(spark, root)), "thing", include_key=True)
    assert {(r.key_id, r.n, r.s) for r in stored.collect()} == {(i, n, s) for n, s in [(10, "a"), (20, "b"), (30, None)]
                                                               for i in (ids(first)[n], ids(second)[n])}
    for clash in (F.lit(7), F.lit(50)):  # stored already, and wanted three times
        with pytest.raises(KeyClashError):
            insert_rows(df, root, "thing", order="n", path=F.array(key_element("thing", clash)))
    assert read_store(spark, root).count() == 6


def test_rows_of_one_kind_get_their_ids_in_many_tasks(spark):
    conf = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name, None) for name in conf}
    rows = spark.range(400).select("id", F.lit("k").alias("kind"), F.array(key_element("k")).alias("key_path"))
    base = spark.createDataFrame([("k", 10)], "kind string, base_id bigint").groupBy("kind").agg(F.max("base_id").alias("base_id"))
    try:
        for name, value in conf.items():
            spark.conf.set(name, value)
        got = assign_ids(rows, base, order="id").select("id", F.col("key_path")[0]["id"], F.spark_partition_id()).collect()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    assert sorted((i, new) for i, new, _ in got) == [(i, i + 11) for i in range(400)]
    assert len({task for *_, task in got}) > 1


def test_daily_series_has_no_gaps(spark):
    rows = [
        ("a", 1, "2024-03-01T23:59:59", None), ("a", 2, "2024-03-03T01:00:00", 5.0), ("a", 3, "2024-03-03T01:00:00", 6.0),
        ("a", 4, "2024-03-03T02:00:00", None), ("a", 5, "2024-03-05T00:00:00", 7.0), ("A", 1, "2024-03-01T00:00:00", 1.0),
    ]
    df = spark.createDataFrame([(d, i, at(t), x) for d, i, t, x in rows], "device string, reading_id bigint, at timestamp, temp double")
    day = lambda n: D(2024, 3, n)
    expected = [
        ("A", day(1), 1, 1.0, day(1)), ("a", day(1), 1, None, None), ("a", day(2), 0, None, None), ("a", day(3), 3, 6.0, day(3)),
        ("a", day(4), 0, 6.0, day(3)), ("a", day(5), 1, 7.0, day(5)),
    ]
    assert tuples(trends.daily_series(df)) == sorted(expected, key=repr)


def test_retention_by_month_of_first_order(spark):
    orders = [("a", "2023-12-31T23:00:00", 1.0), ("a", "2024-02-01T00:00:00", None), ("a", "2024-02-09T00:00:00", 2.0),
              ("b", "2023-12-01T00:00:00", None), ("c", "2024-02-02T00:00:00", 4.0)]
    df = spark.createDataFrame([(a, at(t), x) for a, t, x in orders], "account string, placed timestamp, total double")
    assert tuples(trends.retention(df)) == [
        (D(2023, 12, 1), 0, 2, 2, 1.0, 2, 1.0), (D(2023, 12, 1), 2, 2, 1, 0.5, 2, 2.0), (D(2024, 2, 1), 0, 1, 1, 1.0, 1, 4.0),
    ]


@pytest.mark.parametrize("codes_per_task", [1, 4, 1000])
def test_code_pairs_equal_brute_force(spark, codes_per_task):
    rng = random.Random(2)
    orders = {i: [rng.choice("abcdeABé ") for _ in range(rng.randrange(9))] for i in range(40)} | {99: [f"c{i}" for i in range(30)]}
    items = [(i, code) for i, codes in orders.items() for code in codes] + [(1, None)]
    together = Counter(p for codes in orders.values() for p in itertools.combinations(sorted(set(codes)), 2))
    alone = Counter(code for codes in orders.values() for code in set(codes))
    n = sum(bool(codes) for codes in orders.values())
    got = trends.code_pairs(spark.createDataFrame(items, "order_key int, sku string"), codes_per_task).collect()
    assert {(r.sku_a, r.sku_b): (r.n_orders, r.n_a, r.n_b) for r in got} == {(a, b): (k, alone[a], alone[b]) for (a, b), k in together.items()}
    assert len(got) == len(together) and all(r.lift == pytest.approx(r.n_orders * n / r.n_a / r.n_b) for r in got)


def test_days_as_first_reported_and_restated(spark):
    versions = [  # key, load, loaded at, placed, total
        ("k1", 1, "2024-03-01T12:00:00", "2024-03-01T11:00:00", 1.0), ("k1", 2, "2024-03-02T00:00:00", "2024-03-01T11:00:00", 2.0),
        ("k2", 3, "2024-03-02T00:00:01", "2024-03-01T11:00:00", 4.0),
        ("k3", 1, "2024-03-01T12:00:00", "2024-03-01T11:00:00", None), ("k3", 4, "2024-03-05T00:00:00", "2024-03-04T11:00:00", 8.0),
        ("k4", 1, "2024-03-01T12:00:00", "2024-03-01T11:00:00", 16.0), ("k4", 5, "2024-03-06T00:00:00", None, 16.0),
    ]
    df = spark.createDataFrame(
        [(k, n, 1, at(t), p and at(p), x) for k, n, t, p, x in versions],
        "key_path string, load_no bigint, line_no bigint, loaded_at timestamp, placed timestamp, total double",
    )
    assert tuples(trends.restated_days(df)) == [(D(2024, 3, 1), 3, 17.0, 2, 6.0, 1, 2), (D(2024, 3, 4), 0, None, 1, 8.0, 1, 0)]


def doc(path, **values):
    return json.dumps({"key": {"path": [{"kind": k, ("id" if isinstance(n, int) else "name"): str(n)} for k, n in path]}, "properties": values})


def test_typed_tables_set_misfits_apart(spark):
    docs = [
        doc([("k", 1)], n={"integerValue": "5"}, d={"doubleValue": "NaN"}, a={"arrayValue": {}}),
        doc([("k", 2)], n={"integerValue": "3000000000"}, d={"stringValue": "x"}),
        doc([("k", 3)], n={"nullValue": None}, a={"stringValue": "no array"}),
        doc([("k", 4)]),
    ]
    schemas = {"k": as_schema("n INT, d DOUBLE, a ARRAY<STRING>, b BINARY"), "empty:kind": as_schema("x STRING")}
    loaded = typed_tables.load_typed_tables(entities(lines_frame(spark, docs, "k")), schemas, work_dir(spark, "typed"))
    assert tuples(typed_tables.count_loaded(spark, loaded)) == [
        ("empty:kind", "x", 0, 0, 0, 0), ("k", "a", 2, 1, 2, 1), ("k", "b", 2, 0, 2, 0), ("k", "d", 2, 1, 2, 1), ("k", "n", 2, 1, 2, 1),
    ]
    rejected = {r.key_id: [(v.field, v.tag) for v in r.violations] for r in spark.read.parquet(loaded.rejected).collect()}
    assert rejected == {2: [("n", "integerValue"), ("d", "stringValue")], 3: [("a", "stringValue")]}


def test_order_totals_are_written_back(spark):
    root = work_dir(spark, "store")
    odd = {"meaning": 5, "blobValue": "AAE="}
    accounts = [doc([("account", "a")], name={"stringValue": "é\n"}, revenue={"stringValue": "old"}, raw=odd), doc([("account", "b")]), doc([("account", 3)])]
    orders = [doc([("account", "a"), ("order", i)], total=t) for i, t in enumerate([{"doubleValue": 1.5}, {"integerValue": "2"}, {"doubleValue": "NaN"}], 1)]
    lines = lines_frame(spark, accounts, "account", load_no=1)
    write_store_files(lines, root)
    ents = entities(lines.unionAll(lines_frame(spark, orders, "order", load_no=2)))
    upkeep.write_order_totals(ents, root, load_no=3)
    assert read_store(spark, root).count() == 5
    rows = {r.key_name: {k: json.loads(v) for k, v in r.properties.items()} for r in entities(read_store(spark, root)).collect()}
    assert rows == {
        "a": {"name": {"stringValue": "é\n"}, "raw": odd, "order_count": {"integerValue": "3"}, "revenue": {"doubleValue": 3.5}},
        "b": {"order_count": {"integerValue": "0"}, "revenue": {"nullValue": None}}, None: {},
    }


def test_erasing_takes_all_versions_and_descendants(spark):
    docs = [doc([("account", "a")]), doc([("account", "ab")]), "junk", doc([("account", "a")], x={"nullValue": None}), doc([("other", "a")])]
    lines = lines_frame(spark, docs[:4], "account").unionAll(
        lines_frame(spark, [doc([("account", "a"), ("order", 1)]), doc([("account", 1), ("order", 1)])], "order", load_no=2))
    closed = entities(lines).where("key_name = 'a'").select("key_path")
    root = work_dir(spark, "store")
    got = {r.path.split("/")[1]: (r.n_lines, r.n_erased, r.n_left) for r in upkeep.erase(lines, closed, root).collect()}
    assert got == {"account": (4, 2, 2), "order": (2, 1, 1)}
    assert [r.value for r in read_store(spark, root, ["account"]).orderBy("line_no").collect()] == [docs[1], "junk"]
    again = upkeep.erase(read_store(spark, root), closed, work_dir(spark, "store"))
    assert again.agg(F.sum("n_erased")).first()[0] == 0


def test_store_left_after_erasing_has_few_files(spark):
    docs = [doc([("account", "a")]), "junk", doc([("account", "b")])]
    lines = lines_frame(spark, docs, "account").drop("load_no").join(spark.range(1, 13, 1, 1).withColumnRenamed("id", "load_no"))
    lines = lines.withColumn("path", F.format_string("store/account/%020d/part-00000.jsonl", "load_no")).coalesce(1)
    closed = entities(lines).where("key_name = 'a'").select("key_path")
    root = work_dir(spark, "store")
    assert {tuple(r)[1:] for r in upkeep.erase(lines, closed, root).collect()} == {(3, 1, 2)}
    left = read_store(spark, root)
    assert len(left.inputFiles()) == 1
    columns = ["path", "load_no", "line_no", "loaded_at", "value"]
    assert sorted(left.select(*columns).collect()) == sorted(lines.where("line_no > 1").select(*columns).collect())


def test_status_changes_do_not_depend_on_micro_batches(spark):
    rng = random.Random(4)
    loads = []
    for load in range(1, 6):
        ids = [rng.randrange(60) for _ in range(25)]
        loads.append([(f"d{i % 3}", i, rng.random() < 0.5) for i in ids] if load != 3 else loads[0])  # load 3 repeats load 1
    working, seen, expected = {}, set(), []
    for number, rows in enumerate(loads, 1):
        for device, i, ok in rows:
            if (device, i) not in seen:
                seen.add((device, i))
                if ok != working.get(device, True):
                    working[device] = ok
                    expected.append((device, i, ok, at("2024-01-01T00:00:00.123456"), number))
    value = lambda ok: {"ok": {"booleanValue": ok}, "at": {"timestampValue": "2024-01-01T00:00:00.123456789Z"}}
    text = [[doc([("device", d), ("reading", i)], **value(ok)) for d, i, ok in rows] for rows in loads]
    text[1].insert(3, doc([("device", "d1"), ("reading", 999)], ok={"stringValue": "false"}))
    for per_trigger, stops in ((1, [5]), (None, [5]), (2, [1, 3, 5])):
        store, state, done = work_dir(spark, "store"), work_dir(spark, "status"), 0
        for stop in stops:  # the stream ends and starts again at each stop
            for number in range(done + 1, stop + 1):
                lines = lines_frame(spark, text[number - 1], "reading", load_no=number)
                write_store_files(lines.withColumn("loaded_at", F.timestamp_seconds(F.lit(1_700_000_000 + number))), store)
            done = stop
            follow_status(spark, store, "reading", state, per_trigger)
        assert tuples(read_changes(spark, state)) == sorted(expected, key=repr)


def test_orders_find_their_accounts_however_late(spark):
    order = lambda account, i, **status: ("order", doc([("account", account), ("order", i)], **status))
    account = lambda name, tier: ("account", doc([("account", name)], tier={"stringValue": tier}))
    said = lambda text: {"status": {"stringValue": text}}
    loads = [
        [order("a", 1, **said("New ")), order("b", 1, status={"integerValue": "1"}), order("a", 1, **said("later line"))],
        [account("c", "gold")],
        [order("c", 2), order("never", 3, **said("x")), order("a", 1, **said("later load"))],
        [account("a", ""), account("a", "later line"), ("account", doc([("account", 7)]))],
        [account("b", "basic"), account("a", "later load")],
        [order("a", 4, **said("y")), ("order", doc([("order", 5)])), ("order", doc([("device", "a"), ("order", 6)]))],
    ]
    expected = [("a", 1, "New ", "", 4), ("a", 4, "y", "", 6), ("b", 1, None, "basic", 5), ("c", 2, None, "gold", 3), ("never", 3, "x", None, None)]
    for orders, accounts, stops in ((None, None, [6]), (1, None, [2, 6]), (None, 1, [3, 6])):
        store, state, done = work_dir(spark, "store"), work_dir(spark, "orders"), 0
        for stop in stops:  # the streams end and start again at each stop
            for number in range(done + 1, stop + 1):
                rows = loads[number - 1]
                lines = lines_frame(spark, [text for _, text in rows], rows[0][0], load_no=number)
                write_store_files(lines.withColumn("loaded_at", F.timestamp_seconds(F.lit(1_700_000_000 + number))), store)
            done = stop
            follow_orders(spark, store, state, orders, accounts)
        assert tuples(read_orders(spark, state)) == sorted(expected, key=repr)


def test_an_earlier_line_that_arrives_late_is_used(spark):
    place = lambda load: (load, "f", 1)
    known = spark.createDataFrame([("a", 1, place(5), "old"), ("a", None, place(6), "old tier"), ("b", 2, place(5), "other")], parents.USED)
    new = spark.createDataFrame([("a", None, place(2), "tier")], parents.USED)
    assert tuples(parents.joined(new, known)) == [("a", 1, "old", "tier", 5)]
    new = spark.createDataFrame([("a", 1, place(3), "first")], parents.USED)
    assert tuples(parents.joined(new, known)) == [("a", 1, "first", "old tier", 6)]
