"""Why lines are not entity documents, on hand-written lines made up for these tests."""

from __future__ import annotations

import pytest

from entityframe import parse_lines

from support import lines_frame

GOOD = '{"key":{"path":[{"kind":"k","id":"1"}]},"properties":{"s":{"stringValue":"it\'s"}}}'
LINES = {
    GOOD: None,
    f"  {GOOD} ": None,
    f"{GOOD} tail": "not_json",
    f"{GOOD}{GOOD}": "not_json",
    f"{GOOD},{GOOD}": "not_json",
    GOOD + "]": "not_json",
    GOOD + ",{}]": "not_json",
    "[1],{}]": "not_json",
    "{'key':{'path':[{'kind':'k','id':'1'}]}}": "not_json",
    GOOD[:-1]: "not_json",
    "": "not_json",
    "[]": "not_object",
    "{}": "no_key",
    '{"key":{"path":[]}}': "no_key",
}


@pytest.mark.parametrize("path", ["path", None])
def test_reason_of_each_line(spark, path):
    found = parse_lines(lines_frame(spark, list(LINES), "k"), path=path).select("value", "reason").collect()
    assert {r.value: r.reason for r in found} == LINES
