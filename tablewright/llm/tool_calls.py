"""Link tool calls to their results and write them as canonical JSON.

Calls and results meet in a join on conversation and identifier.  A call may
use the result of another one by naming it in its arguments as
``{"$result": "ID"}``; calls are ordered so that each follows those it uses.
"""

from __future__ import annotations

import json
import re

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

REFERENCE = "$result"
KEY = ["conv_id", "call_id"]
TYPES = {
    "string": lambda v: isinstance(v, str),
    "integer": lambda v: isinstance(v, int) and not isinstance(v, bool) or isinstance(v, float) and v.is_integer(),
    "number": lambda v: isinstance(v, (int, float)) and not isinstance(v, bool),
    "boolean": lambda v: isinstance(v, bool),
    "array": lambda v: isinstance(v, list),
    "object": lambda v: isinstance(v, dict),
    "null": lambda v: v is None,
}


def writable(text: str) -> str:
    """The text with halves of surrogate pairs, which JSON may name but no file can hold, as escapes."""
    return re.sub("[\ud800-\udfff]", lambda half: f"\\u{ord(half[0]):04x}", text)


def canonical(value: object) -> str:
    """JSON with sorted keys, no blanks, and one spelling for every number.

    Whole floats are written as integers; keys are ordered by UTF-16 units.
    """
    if isinstance(value, dict):
        keys = sorted(value, key=lambda k: k.encode("utf-16-be", "surrogatepass"))
        return "{" + ",".join(f"{json.dumps(k, ensure_ascii=False)}:{canonical(value[k])}" for k in keys) + "}"
    if isinstance(value, list):
        return "[" + ",".join(map(canonical, value)) + "]"
    if isinstance(value, float) and value.is_integer() and abs(value) < 1e21:
        value = int(value)
    return json.dumps(value, ensure_ascii=False, allow_nan=False)


def references(value: object) -> list[str]:
    """Identifiers of the calls whose results the arguments use."""
    if isinstance(value, dict):
        if set(value) == {REFERENCE} and isinstance(value[REFERENCE], str):
            return [value[REFERENCE]]
        value = list(value.values())
    return [r for v in value for r in references(v)] if isinstance(value, list) else []


def problems(value: object, schema: dict, at: str = "$") -> list[str]:
    """Where a value breaks its schema (type, enum, required, properties, additionalProperties, items).

    A reference to another result fits any schema, and no value fits a type of unknown name.
    """
    if isinstance(value, dict) and set(value) == {REFERENCE}:
        return []
    wanted = schema.get("type")
    kinds = wanted if isinstance(wanted, list) else [wanted] if wanted else []
    if kinds and not any(k in TYPES and TYPES[k](value) for k in kinds):
        return [f"{at}: not {' or '.join(kinds)}"]
    found = [f"{at}: not allowed"] if "enum" in schema and value not in schema["enum"] else []
    if isinstance(value, dict):
        known = schema.get("properties", {})
        found += [f"{at}.{k}: missing" for k in schema.get("required", []) if k not in value]
        for k, v in value.items():
            if k in known:
                found += problems(v, known[k], f"{at}.{k}")
            elif schema.get("additionalProperties") is False:
                found.append(f"{at}.{k}: unknown")
    if isinstance(value, list) and "items" in schema:
        found += [p for i, v in enumerate(value) for p in problems(v, schema["items"], f"{at}[{i}]")]
    return found


def checked_call(name: str | None, arguments: str | None, schemas: dict[str, dict]) -> dict:
    """Canonical arguments, what they refer to, and what is wrong with them."""
    try:
        value = json.loads(arguments or "")
        text = canonical(value)
    except (ValueError, RecursionError):
        return {"arguments": None, "uses": [], "problems": ["$: not JSON"]}
    wrong = problems(value, schemas[name]) if name in schemas else [f"unknown tool: {name}"]
    return {"arguments": writable(text), "uses": sorted({writable(r) for r in references(value)}), "problems": [writable(p) for p in wrong]}


def used_calls(calls: DataFrame) -> DataFrame:
    """Rows (call, source) for every result that a call uses; ``source`` is null if no call has its identifier.

    Of several calls with the identifier, the last one before the using call
    counts, or else the first one.
    """
    at = F.struct("turn", F.lit(0).alias("behind"), F.col("n").alias("n"), F.lit(1).alias("made"))
    made = calls.dropna(subset=KEY).select("conv_id", F.col("call_id").alias("named"), at.alias("at"), F.col("call").alias("source"), F.lit(None).cast("long").alias("call"))
    uses = calls.select("conv_id", "call_id", "turn", "n", "call", F.explode("uses").alias("named"))
    behind = F.when(F.col("named").eqNullSafe(F.col("call_id")), 0).otherwise(1)
    at = F.struct("turn", behind.alias("behind"), F.col("n").alias("n"), F.lit(0).alias("made"))
    used = uses.select("conv_id", "named", at.alias("at"), F.lit(None).cast("long").alias("source"), "call")
    same = Window.partitionBy("conv_id", "named").orderBy("at")
    before = F.last("source", ignorenulls=True).over(same.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    first = F.first("source", ignorenulls=True).over(same.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    source = F.when(F.col("conv_id").isNotNull(), F.coalesce(before, first))
    return made.union(used).select("call", source.alias("source")).where("call is not null")


def call_levels(calls: DataFrame, uses: DataFrame) -> DataFrame:
    """Each call's place in the order of use: 0 if it uses none, else one more than the highest it uses.

    Every round places the calls whose sources are all placed, so there are as
    many rounds as the longest chain.  Calls in or behind a circle, or that use
    an identifier without a call, have no level.
    """
    open_ = uses.checkpoint()
    levels = calls.select("call").join(open_, "call", "left_anti").withColumn("level", F.lit(0)).checkpoint()
    placed = levels
    while not open_.isEmpty() and not placed.isEmpty():
        source = levels.select(F.col("call").alias("source"), F.col("level").alias("below"))
        ready = open_.join(source, "source", "left").groupBy("call").agg(F.max("below").alias("below"), F.bool_and(F.col("below").isNotNull()).alias("all"))
        placed = ready.where("all").select("call", (F.col("below") + 1).alias("level")).checkpoint()
        levels = levels.union(placed).checkpoint()
        open_ = open_.join(placed, "call", "left_anti").checkpoint()
    return levels


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: dict[str, dict]) -> DataFrame:
    """One row per different tool call, with its result, level, problems and canonical JSON.

    ``calls`` has conv_id, turn, call_id, name and arguments (JSON text);
    ``results`` has conv_id, call_id, content and, if known, turn.  Different
    calls and results with one identifier are paired in order of turn, results
    without turns in order of content.  A call without a result has a null one,
    and results without a call are left out.  A missing conversation or
    identifier and a repeated identifier are listed as problems.  Sorting by
    conv_id, level, turn and call_id puts every call behind those it uses.
    """

    @F.arrow_udf("struct<arguments: string, uses: array<string>, problems: array<string>>")
    def check(names: pa.Array, arguments: pa.Array) -> pa.Array:
        kind = pa.struct([("arguments", pa.string()), ("uses", pa.list_(pa.string())), ("problems", pa.list_(pa.string()))])
        return pa.array([checked_call(n, a, schemas) for n, a in zip(names.to_pylist(), arguments.to_pylist(), strict=True)], kind)

    @F.arrow_udf("string")
    def as_json(ids: pa.Array, names: pa.Array, arguments: pa.Array, contents: pa.Array) -> pa.Array:
        rows = zip(ids.to_pylist(), names.to_pylist(), arguments.to_pylist(), contents.to_pylist(), strict=True)
        return pa.array([writable(canonical({"id": i, "name": n, "arguments": a and json.loads(a), "result": c})) for i, n, a, c in rows], pa.string())

    row = F.xxhash64(F.to_json(F.struct("conv_id", "turn", "call_id", "name", "arguments")))
    named = F.col("conv_id").isNotNull() & F.col("call_id").isNotNull()
    # Calls without a key are not numbered, and so need not meet in one place.
    order = Window.partitionBy(*KEY, F.when(~named, F.col("call"))).orderBy("turn", "name", "arguments")
    different = calls.select("conv_id", "turn", "call_id", "name", "arguments").distinct().withColumn("call", row)
    numbered = different.withColumn("n", F.row_number().over(order)).withColumn("checked", check("name", "arguments"))
    of_key = F.array_compact(
        F.array(
            F.when(F.col("conv_id").isNull(), "no conversation"),
            F.when(F.col("call_id").isNull(), "no identifier"),
            F.when(named & (F.col("n") > 1), "repeated identifier"),
        )
    )
    wrong = F.concat(of_key, "checked.problems").alias("problems")
    checked = numbered.select(*KEY, "turn", "name", "checked.arguments", "checked.uses", wrong, "n", "call").checkpoint()
    given = [c for c in ("turn", "content") if c in results.columns]
    replies = results.dropna(subset=KEY).select(*KEY, *given).distinct()
    answers = replies.select(*KEY, F.row_number().over(Window.partitionBy(*KEY).orderBy(*given)).alias("n"), F.col("content").alias("result"))
    linked = checked.join(answers, [*KEY, "n"], "left").join(call_levels(checked, used_calls(checked)), "call", "left").drop("n", "call")
    return linked.withColumn("json", as_json("call_id", "name", "arguments", "result"))
