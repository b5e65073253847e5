"""Tool calls are linked, ordered and checked; all conversations here are made up for the tests."""

from __future__ import annotations

import json

import pytest

from stakeledger.llm.tool_chats import format_tool_chats

MESSAGES = "conv_id long, turn long, role string, text string"
CALLS = "conv_id long, turn long, call_id string, name string, arguments string, after array<string>, depth string, answered int, value int"
RESULTS = "conv_id long, call_id string, content string, step int"
ADD = {"name": "add", "parameters": {"properties": {"x": {"type": "integer"}, "y": {"type": "integer"}}, "required": ["x", "y"]}}
SOUND = '{"y": 2, "x": 1}'


def chat(spark, calls, results=(), tools=(ADD,), messages=()):
    """The formatted lines in order; calls and results also get columns whose names the job uses itself."""
    rows = format_tool_chats(
        spark.createDataFrame(list(messages), MESSAGES),
        spark.createDataFrame([(*c, "x", 1, 1) for c in calls], CALLS),
        spark.createDataFrame([(*r, 1) for r in results], RESULTS),
        list(tools),
    ).collect()
    assert all(r["line"] == json.dumps(json.loads(r["line"]), sort_keys=True, separators=(",", ":")) for r in rows)
    nulls_first = lambda *values: tuple((v is not None, v) for v in values)
    return sorted(rows, key=lambda r: nulls_first(r["conv_id"], r["turn"], r["step"], r["call_id"], r["part"]))


def order(rows):
    return [(json.loads(r["line"])["role"], r["call_id"]) for r in rows]


def test_each_call_is_followed_by_its_result(spark):
    calls = [(1, 1, "b", "add", SOUND, None), (1, 1, "a", "add", SOUND, ["b"]), (1, 1, "c", "add", SOUND, [])]
    rows = chat(spark, calls, [(1, c, "3") for c in "abc"], messages=[(1, 1, "assistant", None), (1, 0, "user", "hi")])
    assert order(rows) == [
        ("user", None), ("assistant", None), ("assistant", "b"), ("tool", "b"), ("assistant", "c"), ("tool", "c"), ("assistant", "a"), ("tool", "a"),
    ]
    assert all(not r["problems"] for r in rows)


def test_results_stay_in_their_conversation(spark):
    calls = [(1, 0, "call_1", "add", SOUND, None), (2, 0, "call_1", "add", SOUND, None), (3, 0, "call_1", "add", SOUND, None)]
    rows = chat(spark, calls, [(1, "call_1", "one"), (2, "call_1", "two"), (4, "call_1", "lost"), (None, None, "lost")])
    told = [(r["conv_id"], json.loads(r["line"])["content"], r["problems"]) for r in rows if r["part"] == 2]
    assert told == [(None, "lost", ["no call"]), (1, "one", []), (2, "two", []), (4, "lost", ["no call"])]
    assert [r["problems"] for r in rows if r["part"] == 1] == [[], [], ["no result"]]


def test_calls_come_after_all_that_they_need(spark):
    needs = {"z": [], "y": ["z"], "x": ["y"], "w": ["z", "x"], "v": ["w"], "u": ["v", "y"], "t": ["u", "w"], "s": ["t"]}
    circle = {"p": ["q"], "q": ["p"], "o": ["p", "z"], "self": ["self"]}
    calls = [(1, 5, c, "add", SOUND, after) for c, after in {**needs, **circle}.items()]
    rows = chat(spark, calls + [(1, 6, "late", "add", SOUND, ["s"]), (1, 4, "early", "add", SOUND, ["s"]), (1, 6, "lost", "add", SOUND, ["none"])])
    step = {r["call_id"]: r["step"] for r in rows}
    assert [step[c] for c in needs] == [1, 2, 3, 4, 5, 6, 7, 8]
    wrong = {r["call_id"]: r["problems"][0] for r in rows if len(r["problems"]) > 1}
    assert wrong == {**{c: "calls wait for each other" for c in circle}, **{c: "needs a call that is not before it" for c in ("early", "lost")}}


def test_long_chains(spark):
    rows = chat(spark, [(1, 0, str(i), "add", SOUND, [str(i - 1)] if i else None) for i in range(300)])
    assert {int(r["call_id"]): r["step"] for r in rows} == {i: i + 1 for i in range(300)}


def test_schemas_hold_at_every_depth(spark):
    place = {"type": "object", "properties": {"lat": {"type": "number", "minimum": -90, "maximum": 90}, "unit": {"enum": ["m", "ft", None]}}, "required": ["lat"]}
    tool = {"name": "go", "parameters": {"type": "object", "properties": {"stops": {"type": "array", "items": place}, "note": {"type": ["string", "null"]}}}}
    cases = {
        '{"stops": [{"lat": 1.5, "unit": "m"}, {"lat": 2, "unit": null}], "note": null}': [],
        '{"stops": [{"lat": 1}, {"lat": 91}, {"lat": -91}]}': ["too large: stops[1].lat", "too small: stops[2].lat"],
        '{"stops": [{"unit": "km"}]}': ["missing stops[0].lat", "value not allowed for stops[0].unit"],
        '{"stops": [{"lat": "1", "far": 1}], "note": 3, "more": {}}': ["wrong type of note", "wrong type of stops[0].lat", "unknown stops[0].far", "unknown more"],
        '{"stops": {"lat": 1}}': ["wrong type of stops"],
        "[]": ["arguments are not an object"],
        "{": ["arguments are not an object"],
        "null": ["arguments are not an object"],
    }
    calls = [(1, i, str(i), "go", text, None) for i, text in enumerate(cases)]
    rows = chat(spark, [*calls, (1, 99, "no text", "go", None, None), (1, 99, "no tool", "fly", "{}", None), (1, 99, None, None, "{}", None)], tools=[ADD, tool])
    found = {r["call_id"]: r["problems"][:-1] for r in rows}
    assert [found[str(i)] for i in range(len(cases))] == list(cases.values())
    assert found["no text"] == ["arguments are not an object"] and found["no tool"] == found[None] == ["unknown tool"]


def test_repeated_rows_and_empty_tables(spark):
    call = (1, 0, "a", "add", SOUND, ["b"])
    rows = chat(spark, [call, call, (1, 0, "b", "add", SOUND, None)], [(1, "a", "3"), (1, "a", "3")])
    assert order(rows) == [("assistant", "b"), ("assistant", "a"), ("assistant", "a"), ("tool", "a"), ("tool", "a")]
    assert chat(spark, []) == []
