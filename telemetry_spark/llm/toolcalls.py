"""Link tool calls to their results, order them and write them as canonical JSON."""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetry_spark.llm.graph import saved

# An argument {"$result": "<call id>"} stands for the result of another call.
REFERENCE = "$result"
TYPES = {"string": str, "integer": int, "number": (int, float), "boolean": bool, "array": list, "object": dict,
         "null": type(None)}


def canonical_json(value: object) -> str:
    """JSON with sorted keys and without blanks, so equal values give equal text."""
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False)


def violations(value: object, schema: Mapping, at: str = "") -> list[str]:
    """What in ``value`` breaks a schema of type, enum, required, properties, additionalProperties and items."""
    if isinstance(value, dict) and set(value) == {REFERENCE}:
        return []
    kind = schema.get("type")
    if kind and (not isinstance(value, TYPES[kind]) or isinstance(value, bool) and kind in ("integer", "number")):
        return [f"{at or 'arguments'}: not of type {kind}"]
    found = [f"{at or 'arguments'}: not an allowed value"] if "enum" in schema and value not in schema["enum"] else []
    if isinstance(value, dict):
        known = schema.get("properties", {})
        found += [f"{at}{name}: missing" for name in schema.get("required", []) if name not in value]
        for name in sorted(value):
            if name in known:
                found += violations(value[name], known[name], f"{at}{name}")
            elif schema.get("additionalProperties") is False:
                found.append(f"{at}{name}: unknown")
    if isinstance(value, list) and "items" in schema:
        found += [e for i, item in enumerate(value) for e in violations(item, schema["items"], f"{at}[{i}]")]
    return found


def formatted(call_id: str, name: str | None, arguments: str | None, result: str | None,
              schemas: Mapping[str, Mapping]) -> tuple[str, str | None]:
    """The linked call as canonical JSON, and what is wrong with its arguments."""
    try:
        value = json.loads(arguments or "")
        text = canonical_json({"arguments": value, "id": call_id, "name": name, "result": result})
        wrong = violations(value, schemas[name]) if name in schemas else ["unknown tool"]
    except (ValueError, RecursionError):
        text = canonical_json({"arguments": None, "id": call_id, "name": name, "result": result})
        wrong = ["arguments are not JSON"]
    return text, "; ".join(wrong) or None


def call_steps(calls: DataFrame) -> DataFrame:
    """(conv_id, call_id, step): 0 for calls that use no other call's result, else one more than the last they use.

    References to calls that don't exist are left out; calls in a circle get
    no step.  Each round settles the calls whose references are all settled,
    so there are as many rounds as the longest chain has references.
    """
    ids = calls.select("conv_id", "call_id")
    uses = calls.select("conv_id", "call_id", F.explode(F.array_distinct(F.regexp_extract_all(
        "arguments", F.lit(r'\{\s*"\$result"\s*:\s*"([^"]+)"\s*\}'), F.lit(1)))).alias("used"))
    uses = saved(uses.join(ids.withColumnRenamed("call_id", "used"), ["conv_id", "used"], "left_semi"))
    settled = ids.join(uses, ["conv_id", "call_id"], "left_anti").withColumn("step", F.lit(0))
    newest, step = settled, 0
    while not uses.isEmpty():
        done = newest.select("conv_id", F.col("call_id").alias("used"))
        left = saved(uses.join(done, ["conv_id", "used"], "left_anti"))
        step += 1
        newest = saved(uses.select("conv_id", "call_id").distinct()
                       .join(left, ["conv_id", "call_id"], "left_anti").withColumn("step", F.lit(step)))
        if newest.isEmpty():
            break
        settled, uses = settled.unionByName(newest), left
    return settled


def link_tool_calls(messages: DataFrame, schemas: Mapping[str, Mapping]) -> DataFrame:
    """One row for each tool call or unclaimed result of a conversation.

    ``messages`` has conv_id, turn, text, tool_call_id (of a result) and
    tool_calls, an array<struct<id,name,arguments>> with arguments as JSON.
    With a column role, messages of the role tool are results even without an
    id; other columns are ignored.  ``schemas`` maps a tool's name to the JSON
    schema of its arguments.

    Returns conv_id, step, turn, call_id, name, status, problem and message.
    Ascending (step, turn, call_id) is a topological order: a call comes after
    those whose results its arguments use.  ``status`` is linked, unanswered
    (no result), unclaimed (a result without its call) or circular.
    ``problem`` says how the arguments break the schema, else null.
    ``message`` is canonical JSON.

    Of calls repeated under one id the first counts, and so does the first of
    repeated results.  A call without an id is named by its turn and place; a
    result without one is unclaimed and named by its turn and a hash of its
    text, so equal ones of a turn are one result.  Messages without a conv_id are taken as
    one conversation's.  No calls and no results give no rows.
    """
    conversation = F.coalesce(F.col("conv_id").cast("string"), F.lit("")).alias("conv_id")
    calls = messages.select(conversation, "turn", F.posexplode("tool_calls").alias("place", "c"))
    named = F.coalesce("c.id", F.concat(F.lit("turn "), F.coalesce("turn", F.lit(-1)), F.lit(" call "), F.col("place")))
    calls = calls.groupBy("conv_id", named.alias("call_id")).agg(
        F.min(F.struct("turn", "place", "c.name", "c.arguments")).alias("c"))
    calls = saved(calls.select("conv_id", "call_id", "c.turn", "c.name", "c.arguments"))
    answer = F.col("tool_call_id").isNotNull()
    answered = messages.where(answer | (F.col("role") == "tool") if "role" in messages.columns else answer)
    unnamed = F.concat(F.lit("result "), F.coalesce("turn", F.lit(-1)), F.lit(" "),
                       F.lower(F.hex(F.xxhash64("text"))))
    results = answered.groupBy(conversation, F.coalesce("tool_call_id", unnamed).alias("call_id")).agg(
        F.min(F.struct("turn", "text")).alias("r"))

    linked = (calls.withColumn("called", F.lit(True)).join(results, ["conv_id", "call_id"], "full")
              .join(call_steps(calls), ["conv_id", "call_id"], "left"))
    status = (F.when(F.col("called").isNull(), "unclaimed").when(F.col("step").isNull(), "circular")
              .when(F.col("r").isNull(), "unanswered").otherwise("linked"))

    @F.pandas_udf("message string, problem string")
    def written(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.DataFrame]:
        for columns in batches:
            yield pd.DataFrame([formatted(*row, schemas) for row in zip(*(c.astype(object).where(c.notna(), None) for c in columns))],
                               columns=["message", "problem"])

    return linked.select(
        F.when(F.col("conv_id") != "", F.col("conv_id")).cast(messages.schema["conv_id"].dataType).alias("conv_id"),
        "step", F.coalesce("turn", "r.turn").alias("turn"), "call_id", "name", status.alias("status"),
        written("call_id", "name", "arguments", "r.text").alias("w")).select(
        "conv_id", "step", "turn", "call_id", "name", "status",
        F.when(F.col("status") != "unclaimed", F.col("w.problem")).alias("problem"), "w.message")
