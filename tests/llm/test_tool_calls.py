"""Linked tool calls.  All calls, results and schemas are made up for the tests."""

import json

from tablewright.llm import tool_calls

SCHEMAS = {
    "find": {"type": "object", "required": ["q"], "properties": {"q": {"type": "string"}, "n": {"type": "integer"}}, "additionalProperties": False},
    "sum": {"type": "object", "properties": {"of": {"type": "array", "items": {"type": "number"}}}},
}


def test_calls_are_linked_ordered_and_checked(spark):
    use = lambda *ids: json.dumps({"of": [{"$result": i} for i in ids]})
    calls = [
        (1, 0, "a", "find", '{"q": "x", "n": 2.0}'), (1, 0, "b", "sum", use("a")), (1, 0, "c", "sum", use("b", "a")),
        (1, 1, "d", "sum", use("e")), (1, 1, "e", "sum", use("d")), (1, 2, "f", "find", '{"n": "x", "z": 1}'),
        (1, 3, "g", "find", "{broken"), (1, 3, "h", None, None), (2, 0, "a", "sum", '{"of": [1, "é"]}'), (2, 0, "i", "sum", use("gone")),
        (1, 5, "a", "find", '{"q": "later"}'), (None, 0, "a", "find", "{}"), (2, 1, None, "find", "{}"),
    ]
    results = [(1, "a", "one"), (1, "a", "two"), (1, "b", None), (9, "z", "lost"), (None, "a", "x")]
    linked = tool_calls.link_tool_calls(
        spark.createDataFrame(calls, "conv_id long, turn int, call_id string, name string, arguments string"),
        spark.createDataFrame(results, "conv_id long, call_id string, content string"),
        SCHEMAS,
    )
    rows = linked.collect()
    assert len(rows) == len(calls)
    odd = {(r.conv_id, r.turn, r.call_id): (r.problems[0], r.result) for r in rows if r.conv_id is None or r.call_id is None or r.turn == 5}
    assert odd == {(1, 5, "a"): ("repeated identifier", "two"), (None, 0, "a"): ("no conversation", None), (2, 1, None): ("no identifier", None)}
    got = {(r.conv_id, r.call_id): r for r in rows if (r.conv_id, r.turn, r.call_id) not in odd}
    assert {k: r.level for k, r in got.items()} == {
        (1, "a"): 0, (1, "b"): 1, (1, "c"): 2, (1, "d"): None, (1, "e"): None, (1, "f"): 0, (1, "g"): 0, (1, "h"): 0, (2, "a"): 0, (2, "i"): None,
    }
    assert got[1, "a"].json == '{"arguments":{"n":2,"q":"x"},"id":"a","name":"find","result":"one"}'
    assert got[1, "b"].problems == [] and got[1, "b"].result is None
    assert sorted(got[1, "f"].problems) == ["$.n: not integer", "$.q: missing", "$.z: unknown"]
    assert got[1, "g"].problems == got[1, "h"].problems == ["$: not JSON"]
    assert got[2, "a"].problems == ["$.of[1]: not number"]


def test_odd_arguments_and_schemas_are_reported(spark):
    schemas = {"odd": {"properties": {"a": {"type": "text"}, "b": {"type": ["date", "null"]}}}}
    arguments = ['{"a": "\\ud83d"}', '{"\\ud83d": {"$result": "\\udc00"}}', '{"b": null}', '"\\ud83d\\ude00"', "[1e400]", "NaN", ""]
    calls = [(1, i, str(i), "odd", a) for i, a in enumerate(arguments)]
    linked = tool_calls.link_tool_calls(
        spark.createDataFrame(calls, "conv_id long, turn int, call_id string, name string, arguments string"),
        spark.createDataFrame([], "conv_id long, call_id string, content string"),
        schemas,
    )
    got = {r.turn: (r.arguments, r.problems) for r in linked.collect()}
    assert got[0] == ('{"a":"\\ud83d"}', ["$.a: not text"]) and got[1] == ('{"\\ud83d":{"$result":"\\udc00"}}', [])
    assert got[2] == ('{"b":null}', []) and got[3] == ('"\U0001f600"', [])
    assert all(got[i] == (None, ["$: not JSON"]) for i in (4, 5, 6))


def test_no_calls(spark):
    calls = spark.createDataFrame([], "conv_id long, turn int, call_id string, name string, arguments string")
    results = spark.createDataFrame([], "conv_id long, call_id string, content string")
    assert tool_calls.link_tool_calls(calls, results, SCHEMAS).collect() == []


def test_reused_identifiers_form_a_chain(spark):
    calls = [(1, t, "call_0", "sum", json.dumps({"of": [{"$result": "call_0"}] if t else []})) for t in range(4)]
    linked = tool_calls.link_tool_calls(
        spark.createDataFrame(calls, "conv_id long, turn int, call_id string, name string, arguments string"),
        spark.createDataFrame([(1, t, "call_0", str(9 - t)) for t in range(4)], "conv_id long, turn int, call_id string, content string"),
        SCHEMAS,
    )
    assert sorted((r.turn, r.level, r.result) for r in linked.collect()) == [(0, 0, "9"), (1, 1, "8"), (2, 2, "7"), (3, 3, "6")]
