"""Tag mapping, projection modes and export on hand-written entity documents."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from support import lines_frame
from entityframe import entities, infer_schema, parse_lines, property_types, read_kind
from entityframe.plans.history import canonical_json

EDGE = [
    '{"key":{"path":[{"kind":"edge","id":"1"}]},"properties":{"arr":{"arrayValue":{"values":[{"integerValue":"1"},'
    '{"integerValue":"2"}]}},"b":{"booleanValue":true},"d":{"doubleValue":1.5},"ent":{"entityValue":{"properties":'
    '{"k":{"integerValue":"9"}}}},"i":{"integerValue":"7"},"n":{"nullValue":null},"s":{"stringValue":"a"},'
    '"t":{"timestampValue":"2024-01-01T00:00:00.123456789Z"},"x":{"blobValue":"AAE="}}}',
    '{"key":{"path":[{"kind":"edge","id":"2"}]},"properties":{"b":{"nullValue":null},"d":{"nullValue":null},'
    '"i":{"nullValue":null},"n":{"stringValue":"late"},"s":{"nullValue":null},"t":{"nullValue":null}}}',
    '{"key":{"path":[{"kind":"edge","id":"3"}]},"properties":{"d":{"integerValue":"2"},"extra":{"booleanValue":false},'
    '"i":{"integerValue":"2147483648"},"s":{"integerValue":"5"}}}',
    '{"key":{"path":[{"kind":"edge","id":"4"}]}}',
]

T = dt.datetime(2024, 1, 1, 0, 0, 0, 123456)


@pytest.fixture(scope="module")
def edge(spark):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return entities(lines_frame(spark, EDGE, "edge")).cache()


def by_id(df, col):
    return [r[col] for r in df.orderBy("key_id").collect()]


def test_every_line_is_an_entity(edge):
    assert edge.count() == 4
    assert sorted(r.key_id for r in edge.collect()) == [1, 2, 3, 4]


def test_lenient_schema_covers_every_entity(edge):
    schema = infer_schema(edge, "edge")
    types = {f.name: f.dataType.simpleString() for f in schema.fields}
    assert types == {
        "arr": "string", "b": "boolean", "d": "double", "ent": "string", "extra": "boolean",
        "i": "bigint", "n": "string", "s": "string", "t": "timestamp",
    }


def test_lenient_values(edge):
    rows = read_kind(edge, "edge", include_key=True)
    assert by_id(rows, "b") == [True, None, None, None]
    assert by_id(rows, "d") == [1.5, None, 2.0, None]
    assert by_id(rows, "i") == [7, None, 2147483648, None]
    assert by_id(rows, "n") == [None, "late", None, None]
    assert by_id(rows, "s") == ["a", None, "5", None]
    assert by_id(rows, "t") == [T, None, None, None]
    assert by_id(rows, "extra") == [None, None, False, None]
    arr = by_id(rows, "arr")
    assert json.loads(arr[0]) == {"values": [{"integerValue": "1"}, {"integerValue": "2"}]}
    assert arr[1:] == [None, None, None]


def test_compat_values_keep_zero_value_quirks(edge):
    rows = read_kind(edge, "edge", mode="compat", include_key=True)
    assert "extra" not in rows.columns and "x" not in rows.columns
    assert by_id(rows, "b") == [True, False, None, None]
    assert by_id(rows, "d") == [1.5, 0.0, 0.0, None]
    assert by_id(rows, "i") == [7, 0, 2147483648, None]
    assert by_id(rows, "s") == ["a", "", "", None]
    assert by_id(rows, "t") == [T, dt.datetime(1970, 1, 1), None, None]
    assert by_id(rows, "arr") == ["", None, None, None]


def test_declared_int_out_of_range_fails_in_every_mode(edge):
    for mode in ("lenient", "compat", "strict"):
        with pytest.raises(Exception):
            read_kind(edge, "edge", schema="i INT", mode=mode).collect()


def test_declared_bigint_over_string_property(edge):
    lenient = read_kind(edge, "edge", schema="s BIGINT", include_key=True)
    assert by_id(lenient, "s") == [None, None, 5, None]
    compat = read_kind(edge, "edge", schema="s BIGINT", mode="compat", include_key=True)
    assert by_id(compat, "s") == [0, 0, 5, None]
    with pytest.raises(Exception):
        read_kind(edge, "edge", schema="s BIGINT", mode="strict").collect()


def test_declared_nested_types_decode(edge):
    rows = read_kind(edge, "edge", schema="arr ARRAY<BIGINT>, ent STRUCT<k: BIGINT>", include_key=True)
    first = rows.orderBy("key_id").first()
    assert first["arr"] == [1, 2]
    assert first["ent"]["k"] == 9
    compat = read_kind(edge, "edge", schema="arr ARRAY<BIGINT>, ent STRUCT<k: BIGINT>", mode="compat")
    assert all(r["arr"] is None and r["ent"] is None for r in compat.collect())


def test_declared_decimal_is_null(edge):
    for mode in ("lenient", "compat", "strict"):
        rows = read_kind(edge, "edge", schema="d DECIMAL(10,2)", mode=mode)
        assert [r["d"] for r in rows.collect()] == [None] * 4


def test_property_types_count_tags(edge):
    got = {(r.property, r.tag): r.n for r in property_types(edge).collect()}
    assert got[("i", "integerValue")] == 2
    assert got[("i", "nullValue")] == 1
    assert got[("x", "blobValue")] == 1
    assert got[("n", "stringValue")] == 1


def test_invalid_lines_carry_a_reason(spark):
    docs = [
        '{"key":{"path":[{"kind":"edge","id":"1"}]}',  # truncated
        "[1, 2]",
        '{"properties":{}}',
        '{"key":{"path":[{"kind":"edge","id":"x1"}]}}',
        '{"key":{"path":[{"kind":"other","id":"1"}]}}',
        '{"key":{"path":[{"kind":"edge","name":"ok"}]},"properties":{}}',
    ]
    parsed = parse_lines(lines_frame(spark, docs, "edge")).orderBy("line_no")
    assert [r.reason for r in parsed.collect()] == [
        "not_json", "not_object", "no_key", "bad_key", "kind_mismatch", None,
    ]


def test_latest_line_per_key_wins(spark):
    docs = [
        '{"key":{"path":[{"kind":"edge","id":"1"}]},"properties":{"v":{"integerValue":"1"}}}',
        '{"key":{"path":[{"kind":"edge","id":"1"}]},"properties":{"v":{"integerValue":"2"}}}',
    ]
    first = lines_frame(spark, docs[:1], "edge", load_no=2)
    second = lines_frame(spark, docs[1:], "edge", load_no=1)
    got = read_kind(entities(first.unionByName(second)), "edge").collect()
    assert [r.v for r in got] == [1]


def test_special_doubles_and_extremes(spark):
    docs = [
        '{"key":{"path":[{"kind":"edge","id":"1"}]},"properties":{"d":{"doubleValue":"NaN"},'
        '"l":{"integerValue":"9223372036854775807"}}}',
        '{"key":{"path":[{"kind":"edge","id":"2"}]},"properties":{"d":{"doubleValue":"-Infinity"},'
        '"l":{"integerValue":"-9223372036854775808"}}}',
        '{"key":{"path":[{"kind":"edge","id":"3"}]},"properties":{"d":{"doubleValue":-0.0},'
        '"l":{"longValue":"5"}}}',
    ]
    rows = read_kind(entities(lines_frame(spark, docs, "edge")), "edge", include_key=True)
    d = by_id(rows, "d")
    assert d[0] != d[0] and d[1] == float("-inf") and d[2] == 0.0
    assert by_id(rows, "l") == [2**63 - 1, -(2**63), 5]


def test_canonical_json_ignores_member_order(spark):
    df = spark.createDataFrame([('{"b":1,"a":{"y":2,"x":1}}', '{"a":{"x":1,"y":2},"b":1}')], "p string, q string")
    row = df.select(canonical_json(F.col("p")).alias("p"), canonical_json(F.col("q")).alias("q")).first()
    assert row.p == row.q

def test_numbers_stay_as_written(spark):
    written = ["12345678.90", "1.50", "-0.0", "1e3", "0.00012", "7", "123456789012345.678", "1.5", "0.001"]
    docs = [
        f'{{"key":{{"path":[{{"kind":"n","id":"{i}"}}]}},"properties":{{"x":{{"meaning":1,"doubleValue": {x} }},'
        f'"s":{{"stringValue":"\\"doubleValue\\":1.50"}}}}}}'
        for i, x in enumerate(written)
    ]
    ents = entities(lines_frame(spark, docs, "n"))
    assert by_id(read_kind(ents, "n", schema="x STRING", include_key=True), "x") == written
    assert by_id(read_kind(ents, "n", schema="x DOUBLE", include_key=True), "x") == [float(x) for x in written]
    assert set(by_id(read_kind(ents, "n", schema="s STRING", include_key=True), "s")) == {'"doubleValue":1.50'}
    assert all(json.loads(r.properties["x"])["doubleValue"] == float(written[r.key_id]) for r in ents.collect())
