"""Chat formatting: link tool calls to their results and put them in order.

Calls and results meet in a hash join on conversation and call id. A call may
name an earlier one whose result it builds on; its depth in that chain orders
the calls, so every call follows what it needs however the messages arrived.
Arguments are checked against the tool's schema, and each linked pair is
written as canonical JSON: sorted keys, no spaces, one spelling per value.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.llm.storage import stored

TYPES = {"string": str, "integer": int, "number": (int, float), "boolean": bool, "object": dict, "array": list,
         "null": type(None)}


def schema_problem(value: object, schema: Mapping, path: str = "arguments") -> str | None:
    """The first way in which ``value`` breaks a JSON schema, else None.

    Understands type (one or a list), enum, minimum and maximum of numbers,
    properties, required, additionalProperties: false and items.
    """
    kinds = schema.get("type", ())
    kinds = [kinds] if isinstance(kinds, str) else kinds
    is_number = isinstance(value, (int, float)) and not isinstance(value, bool)
    if kinds and not any(is_number if kind == "number" else isinstance(value, TYPES[kind]) and (is_number or kind != "integer")
                         for kind in kinds):
        return f"{path}: not of type {' or '.join(kinds)}"
    if "enum" in schema and value not in schema["enum"]:
        return f"{path}: not an allowed value"
    if is_number and not schema.get("minimum", value) <= value <= schema.get("maximum", value):
        return f"{path}: out of range"
    if isinstance(value, dict):
        properties = schema.get("properties", {})
        for name in schema.get("required", ()):
            if name not in value:
                return f"{path}.{name}: missing"
        for name in sorted(value):
            if name not in properties and schema.get("additionalProperties") is False:
                return f"{path}.{name}: unknown"
            if name in properties and (problem := schema_problem(value[name], properties[name], f"{path}.{name}")):
                return problem
    if isinstance(value, list) and "items" in schema:
        return next(filter(None, (schema_problem(v, schema["items"], f"{path}[{i}]") for i, v in enumerate(value))), None)
    return None


def canonical(value: object) -> str:
    """JSON with sorted keys and no spaces, non-ASCII characters as they are; ValueError if half of one is left over."""
    text = json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False)
    text.encode()
    return text


def _number(text: str) -> int | float:
    """Whole numbers are integers however they are written."""
    value = float(text)
    return int(value) if value.is_integer() else value


def _not_json(constant: str):
    raise ValueError(constant)


def chain_depths(calls: DataFrame) -> DataFrame:
    """``calls`` (key, after, ...) with ``depth``: calls before each in its chain; null on or behind a cycle.

    Every round doubles the stretch of the chain that a call looks back over,
    so long chains take few rounds and no conversation has to fit in one task.
    """
    keys = calls.select(F.col("key").alias("after"), F.lit(True).alias("there"))
    steps = stored(calls.join(keys, "after", "left").select(
        "key", F.when(F.col("there"), F.col("after")).alias("up"), F.when(F.col("there"), 1).otherwise(0).alias("depth")),
        "call-chains")
    open_, before = steps.where("up is not null").count(), None
    while open_ and open_ != before:
        above = steps.select(F.col("key").alias("up"), F.col("up").alias("next"), F.col("depth").alias("more"))
        steps = stored(steps.join(above, "up", "left").select(
            "key", F.col("next").alias("up"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth")), "call-chains")
        open_, before = steps.where("up is not null").count(), open_
    return calls.join(steps.select("key", F.when(F.col("up").isNull(), F.col("depth")).alias("depth")), "key")


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: Mapping[str, Mapping]) -> DataFrame:
    """One row per call, plus one per result without a call.

    ``calls``: conv_id, turn, call_id, name, arguments (JSON text), after (call id
    or null). ``results``: conv_id, turn, call_id, content. Calls with the same
    conversation and id count once, the earliest turn's (then smallest) text;
    so do results. Returns conv_id, depth, turn, call_id, status, problem and
    json; (depth, turn, call_id) orders a conversation topologically.
    status: ``linked``, ``no_result``, ``no_call`` or ``cycle``. Null ids are an
    id like any other. Arguments that are no JSON, break their schema or name an
    unknown tool are reported in ``problem`` and written as the text they were.
    """
    key = F.to_json(F.struct("conv_id", "call_id"))
    first = lambda df, *columns: (df.withColumn("key", key).groupBy("key", "conv_id", "call_id")
                                  .agg(F.min(F.struct("turn", *columns)).alias("m")).select("key", "conv_id", "call_id", "m.*"))
    own = first(calls, "name", "arguments", "after").withColumn(
        "after", F.when(F.col("after").isNotNull(), F.to_json(F.struct("conv_id", F.col("after").alias("call_id")))))
    answers = first(results, "content").select(
        "key", F.col("conv_id").alias("result_conv_id"), F.col("call_id").alias("result_call_id"),
        F.col("turn").alias("result_turn"), "content", F.lit(True).alias("answered"))
    linked = chain_depths(stored(own, "calls")).withColumn("called", F.lit(True)).join(answers, "key", "full")
    rows = linked.select(
        F.when(F.col("called"), F.col("conv_id")).otherwise(F.col("result_conv_id")).cast("long").alias("conv_id"),
        F.coalesce("depth", F.lit(0)).cast("int").alias("depth"), F.coalesce("turn", "result_turn").cast("long").alias("turn"),
        F.when(F.col("called"), F.col("call_id")).otherwise(F.col("result_call_id")).alias("call_id"),
        F.when(F.col("called").isNull(), "no_call").when(F.col("depth").isNull(), "cycle")
        .when(F.col("answered"), "linked").otherwise("no_result").alias("status"), "name", "arguments", "content")

    def written(row: dict) -> tuple[str | None, str]:
        message = {"id": row["call_id"], "name": row["name"], "arguments": row["arguments"], "result": row["content"]}
        if row["status"] == "no_call":
            return None, canonical({"id": row["call_id"], "result": row["content"]})
        try:
            arguments = json.loads(row["arguments"] or "", parse_constant=_not_json, parse_float=_number)
            problem = (schema_problem(arguments, schemas[row["name"]]) if row["name"] in schemas else "unknown tool")
            text = canonical(message | {"arguments": arguments})
        except (ValueError, RecursionError):
            return "arguments: not JSON", canonical(message)
        return problem, text if problem is None else canonical(message)

    def formatted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            problems, texts = zip(*map(written, batch.to_pylist())) if batch.num_rows else ((), ())
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], pa.array(problems, pa.string()), pa.array(texts, pa.string())],
                                             [*batch.schema.names[:5], "problem", "json"])

    return rows.mapInArrow(formatted, "conv_id long, depth int, turn long, call_id string, status string, "
                                      "problem string, json string")
