"""Linking, ordering, checking and writing of tool calls; all turns are made up for the test."""

import json

import pytest

from vigil.llm import tool_calls

SCHEMAS = {"add": {"type": "object", "required": ["a"], "additionalProperties": False,
                   "properties": {"a": {"type": "integer", "minimum": 0}, "b": {"type": "array", "items": {"type": "string"}}}}}
CALLS = "conv_id long, turn long, call_id string, name string, arguments string, after string"
RESULTS = "conv_id long, turn long, call_id string, content string"


@pytest.mark.parametrize("value, problem", [
    ({"a": 1}, None), ({"a": 1, "b": ["x"]}, None), ({}, "arguments.a: missing"), ([], "arguments: not of type object"),
    ({"a": True}, "arguments.a: not of type integer"), ({"a": -1}, "arguments.a: out of range"),
    ({"a": 1, "b": ["x", 2]}, "arguments.b[1]: not of type string"), ({"a": 1, "c": 2}, "arguments.c: unknown")])
def test_schema_problems(value, problem):
    assert tool_calls.schema_problem(value, SCHEMAS["add"]) == problem


def test_links_order_and_json(spark):
    calls = [(1, 5, "c", "add", '{"b": ["é"],  "a": 1}', "b"), (1, 9, "b", "add", '{"a": 2}', "a"), (1, 7, "a", "add", '{"a": NaN}', None),
             (1, 7, "a", "add", '{"a": NaN}', None), (2, 0, "x", "add", '{"a": 1}', "y"), (2, 1, "y", "add", '{"a": 1}', "x"),
             (2, 2, "z", "add", '{"a": 1}', "y"), (3, 0, None, "other", None, "gone"), (None, None, "a", None, "{}", None)]
    results = [(1, 6, "c", "3"), (1, 8, "c", "later copy"), (4, 1, "a", None), (3, 1, None, "for a call without id")]
    rows = tool_calls.link_tool_calls(spark.createDataFrame(calls, CALLS), spark.createDataFrame(results, RESULTS), SCHEMAS).collect()
    got = {(r.conv_id, r.call_id): r for r in rows}
    assert len(rows) == len(got) == 9
    assert [r.call_id for r in sorted((r for r in rows if r.conv_id == 1), key=lambda r: (r.depth, r.turn))] == ["a", "b", "c"]
    assert got[1, "c"].json == '{"arguments":{"a":1,"b":["é"]},"id":"c","name":"add","result":"3"}'
    assert {k: (r.status, r.problem) for k, r in got.items()} == {
        (1, "a"): ("no_result", "arguments: not JSON"), (1, "b"): ("no_result", None), (1, "c"): ("linked", None),
        (2, "x"): ("cycle", None), (2, "y"): ("cycle", None), (2, "z"): ("cycle", None),
        (3, None): ("linked", "arguments: not JSON"), (None, "a"): ("no_result", "unknown tool"), (4, "a"): ("no_call", None)}
    assert all(json.loads(r.json)["id"] == r.call_id for r in rows)


def test_long_chain_in_one_conversation(spark):
    calls = [(1, 0, str(i), "add", '{"a": 1}', str(i - 1) if i else None) for i in range(300)]
    rows = tool_calls.link_tool_calls(spark.createDataFrame(calls, CALLS), spark.createDataFrame([], RESULTS), SCHEMAS).collect()
    assert {r.call_id: r.depth for r in rows} == {str(i): i for i in range(300)}


def test_empty_tables(spark):
    assert tool_calls.link_tool_calls(spark.createDataFrame([], CALLS), spark.createDataFrame([], RESULTS), SCHEMAS).collect() == []


@pytest.mark.parametrize("value, schema, problem", [
    (None, {"type": ["string", "null"]}, None), (1, {"type": ["string", "null"]}, "arguments: not of type string or null"),
    ("text", {"minimum": 3}, None), (2, {"minimum": 3}, "arguments: out of range"), (True, {"type": ["number", "boolean"]}, None)])
def test_lists_of_types_and_limits_without_type(value, schema, problem):
    assert tool_calls.schema_problem(value, schema) == problem


def test_halves_of_characters_and_spellings_of_numbers(spark):
    calls = [(1, 0, "half", "add", '{"a": 1, "b": ["\\ud83d"]}', None), (1, 1, "whole", "add", '{"a": 1.0, "b": ["\\ud83d\\ude00"]}', None)]
    found = {r.call_id: r for r in tool_calls.link_tool_calls(
        spark.createDataFrame(calls, CALLS), spark.createDataFrame([], RESULTS), SCHEMAS).collect()}
    assert found["half"].problem == "arguments: not JSON" and json.loads(found["half"].json)["arguments"] == calls[0][4]
    assert found["whole"].json == '{"arguments":{"a":1,"b":["😀"]},"id":"whole","name":"add","result":null}'
