"""Format conversations in which the assistant calls tools.

Calls and results find each other by conversation and call id.  Calls that need
other calls' results come after them, arguments are checked against the tools'
declarations, and every line is canonical JSON: sorted keys and no white space.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stakeledger.session import shared_root

#: Where each JSON schema type starts in the type names of Spark's JSON values.
TYPES = {
    "string": "^STRING",
    "integer": "^(BIGINT|DECIMAL\\(\\d+,0\\))",
    "number": "^(BIGINT|DECIMAL|DOUBLE|FLOAT)",
    "boolean": "^BOOLEAN",
    "array": "^ARRAY",
    "object": "^OBJECT",
    "null": "^VOID",
}
CALL = ["conv_id", "call_id"]
#: The step of calls that wait for each other: after all others.
LAST = 2**62


def chain_ends(needs: DataFrame) -> DataFrame:
    """For each call, the ``top`` of its chain, how ``far`` up it is, and whether it was reached (``done``).

    A chain leads from a call that needs exactly one other to that one, and ends at
    a call that needs none or several.  Each round doubles the distance looked
    back, so long chains take few rounds; those never done go round in a circle.
    """
    ups = needs.groupBy(*CALL).agg(F.min("up").alias("up"), F.count(F.lit(1)).alias("n"))
    known = needs.select(*CALL).unionByName(needs.select("conv_id", F.col("up").alias("call_id"))).distinct()
    single = F.coalesce(F.col("n") == 1, F.lit(False))
    chains = known.join(ups, CALL, "left").select(
        *CALL, F.when(single, F.col("up")).otherwise(F.col("call_id")).alias("top"),
        single.cast("long").alias("far"), (~single).alias("done"),
    ).checkpoint()
    for _ in range(chains.count().bit_length()):
        if chains.where("not done").isEmpty():
            break
        above = chains.select("conv_id", F.col("call_id").alias("top"), F.col("top").alias("next"), F.col("far").alias("more"), F.col("done").alias("ended"))
        chains = chains.join(above, ["conv_id", "top"]).select(
            *CALL, F.when(F.col("done"), F.col("top")).otherwise(F.col("next")).alias("top"),
            F.when(F.col("done"), F.col("far")).otherwise(F.col("far") + F.col("more")).alias("far"),
            (F.col("done") | F.col("ended")).alias("done"),
        ).checkpoint()
    return chains


def call_steps(needs: DataFrame) -> DataFrame:
    """``step`` of every call in ``needs`` (``conv_id``, ``call_id``, ``up``): 1 more than that of any call it needs.

    Calls that wait for each other, and those that need them, get the last step.
    """
    needs = needs.distinct().checkpoint()
    chains = chain_ends(needs)
    several = needs.join(needs.groupBy(*CALL).count().where("count > 1").select(*CALL), CALL, "left_semi")
    links = several.join(chains.withColumnRenamed("call_id", "up"), ["conv_id", "up"]).select(
        *CALL, "top", (F.col("far") + 1).alias("far"), "done"
    ).checkpoint()
    starts = chains.where("done and far = 0").select(*CALL)
    steps = starts.join(links, CALL, "left_anti").withColumn("step", F.lit(1).cast("long")).checkpoint()
    while not links.isEmpty():  # one round for each call with several needs above another
        ready = links.join(steps.withColumnRenamed("call_id", "top"), ["conv_id", "top"], "left").groupBy(*CALL).agg(
            F.max(F.col("step") + F.col("far")).alias("step"), F.every(F.col("done") & F.col("step").isNotNull()).alias("ready")
        ).where("ready").drop("ready").checkpoint()
        if ready.isEmpty():
            break
        steps = steps.unionByName(ready).checkpoint()
        links = links.join(ready, CALL, "left_anti").checkpoint()
    tops = steps.select("conv_id", F.col("call_id").alias("top"), "step")
    reached = F.when(F.col("done"), F.col("step") + F.col("far"))
    return chains.join(tops, ["conv_id", "top"], "left").select(*CALL, F.coalesce(reached, F.lit(LAST)).alias("step"))


def no_faults() -> Column:
    return F.array().cast("array<string>")


def fault_if(wrong: Column, *message: str | Column) -> Column:
    text = F.concat(*[F.lit(m) if isinstance(m, str) else m for m in message])
    return F.when(wrong, F.array(text)).otherwise(no_faults())


def faults(value: Column, schema: dict, path: Column | None = None) -> Column:
    """What in a JSON value breaks its schema, at any depth.

    Checks ``type``, ``enum``, ``minimum``, ``maximum``, ``required``, ``properties`` and
    ``items``.  Properties that are not declared are faults, unless
    ``additionalProperties`` is true or no properties are declared.
    """
    inside = lambda name: F.lit(name) if path is None else F.concat(path, F.lit("."), F.lit(name))
    here = F.lit("arguments") if path is None else path
    found = []
    kinds = schema.get("type", [])
    kinds = [kinds] if isinstance(kinds, str) else kinds
    if kinds:
        found.append(fault_if(~F.regexp(F.schema_of_variant(value), F.lit("|".join(TYPES[k] for k in kinds))), "wrong type of ", here))
    if "enum" in schema:
        allowed = [json.dumps(v, sort_keys=True, separators=(",", ":"), ensure_ascii=False) for v in schema["enum"]]
        found.append(fault_if(~F.to_json(value).isin(allowed), "value not allowed for ", here))
    number = F.try_variant_get(value, "$", "double")
    is_number = F.regexp(F.schema_of_variant(value), F.lit(TYPES["number"]))
    if "minimum" in schema:
        found.append(fault_if(is_number & (number < schema["minimum"]), "too small: ", here))
    if "maximum" in schema:
        found.append(fault_if(is_number & (number > schema["maximum"]), "too large: ", here))
    fields = F.try_variant_get(value, "$", "map<string, variant>")
    declared = schema.get("properties", {})
    for name in sorted({*declared, *schema.get("required", [])}):
        given = F.array_contains(F.map_keys(fields), name)
        if name in schema.get("required", []):
            found.append(fault_if(~given, "missing ", inside(name)))
        if name in declared:
            # The value is taken once, as the element of an array, however many checks it needs.
            inner = F.transform(F.array(F.element_at(fields, name)), lambda v: faults(v, declared[name], inside(name)))
            found.append(F.when(given, F.flatten(inner)).otherwise(no_faults()))
    if declared and not schema.get("additionalProperties", False):
        unknown = F.array_except(F.map_keys(fields), F.array(*[F.lit(name) for name in declared]))
        found.append(F.transform(F.array_sort(unknown), lambda name: F.concat(F.lit("unknown "), *([] if path is None else [path, F.lit(".")]), name)))
    if "items" in schema:
        items = F.try_variant_get(value, "$", "array<variant>")
        found.append(F.flatten(F.transform(items, lambda v, i: faults(v, schema["items"], F.concat(here, F.lit("["), i.cast("string"), F.lit("]"))))))
    return F.concat(no_faults(), *[F.coalesce(f, no_faults()) for f in found])


def argument_faults(name: Column, value: Column, tools: list[dict]) -> Column:
    """What is wrong with the arguments of a call to the tool called ``name``."""
    checked = F.when(name.isNull(), F.array(F.lit("unknown tool")))
    for tool in tools:
        is_object = F.coalesce(F.regexp(F.schema_of_variant(value), F.lit(TYPES["object"])), F.lit(False))
        checked = checked.when(
            name == tool["name"],
            F.when(is_object, faults(value, tool.get("parameters", {}))).otherwise(F.array(F.lit("arguments are not an object"))),
        )
    return checked.otherwise(F.array(F.lit("unknown tool")))


def canonical(line: Column) -> Column:
    """JSON with sorted keys and no white space."""
    return F.to_json(F.parse_json(F.to_json(line)))


def format_tool_chats(messages: DataFrame, calls: DataFrame, results: DataFrame, tools: list[dict]) -> DataFrame:
    """One JSON line for each message, tool call and tool result, with its place in the conversation.

    ``messages`` has ``conv_id``, ``turn``, ``role`` and ``text``; ``calls`` has
    ``conv_id``, ``turn``, ``call_id``, ``name``, ``arguments`` (JSON) and ``after``, the
    list of the calls whose results it needs; ``results`` has ``conv_id``, ``call_id`` and
    ``content``.  Other columns are left out.  ``tools`` are declarations by JSON schema.

    Returns ``conv_id``, ``turn``, ``step``, ``call_id``, ``part``, ``problems`` and ``line``.
    Sorted by ``turn``, ``step``, ``call_id`` and ``part``, the lines of a conversation form
    the chat: a message, then its calls, each followed by its result, and none before a
    call that it needs.  ``problems`` is empty for sound lines and null for messages.  Kept
    and named there are: arguments that break their schema or are not JSON (these stay
    text), calls without a result, results without a call, calls that wait for each
    other (last in their turn), and calls that need one which no turn up to theirs has.

    An id means one call within its conversation.  If several turns use it, its results
    stand in the first of them.  Rows without conversation or id find no partner.
    Repeated rows give repeated lines.  No conversation is gathered in one place, so
    its length does not matter.
    """
    shared_root(messages.sparkSession)
    said = messages.select(
        "conv_id", "turn", F.lit(0).cast("long").alias("step"), F.lit(None).cast("string").alias("call_id"),
        F.lit(0).alias("part"), F.lit(None).cast("array<string>").alias("problems"),
        canonical(F.struct("role", F.col("text").alias("content"))).alias("line"),
    )
    calls = calls.select("conv_id", "turn", "call_id", "name", "arguments", "after")
    results = results.select("conv_id", "call_id", "content")
    first = calls.where("conv_id is not null and call_id is not null").groupBy(*CALL).agg(F.min("turn").alias("first_turn"))
    needed = calls.select(*CALL, "turn", F.explode("after").alias("up")).join(
        first.select("conv_id", F.col("call_id").alias("up"), F.col("first_turn").alias("up_turn")), ["conv_id", "up"], "left"
    )
    unmet = needed.where("up_turn is null or up_turn > turn").select(*CALL).distinct().withColumn("unmet", F.lit(True))
    # Earlier turns come first anyway; only needs within a turn decide its order.
    steps = call_steps(needed.where("up_turn = turn").select(*CALL, "up"))
    answered = results.select(*CALL).distinct().withColumn("answered", F.lit(True))
    placed = calls.join(steps, CALL, "left").join(answered, CALL, "left").join(unmet, CALL, "left").select(
        "*", F.try_parse_json("arguments").alias("value")
    )
    arguments = F.coalesce("value", F.parse_json(F.to_json(F.struct(F.col("arguments").alias("text")))))
    asked = placed.select(
        "conv_id", "turn", F.coalesce("step", F.lit(1)).alias("step"), "call_id", F.lit(1).alias("part"),
        F.concat(
            argument_faults(F.col("name"), F.col("value"), tools),
            fault_if(F.col("step") == LAST, "calls wait for each other"),
            fault_if(F.col("unmet"), "needs a call that is not before it"),
            fault_if(F.col("answered").isNull(), "no result"),
        ).alias("problems"),
        canonical(F.struct(F.lit("assistant").alias("role"), F.struct("call_id", "name", arguments.alias("arguments")).alias("tool_call"))).alias("line"),
    )
    where = first.join(steps, CALL, "left").select(*CALL, F.col("first_turn").alias("turn"), F.coalesce("step", F.lit(1)).alias("step"), F.lit(True).alias("called"))
    answers = results.join(where, CALL, "left").select(
        "conv_id", "turn", "step", "call_id", F.lit(2).alias("part"),
        fault_if(F.col("called").isNull(), "no call").alias("problems"),
        canonical(F.struct(F.lit("tool").alias("role"), "call_id", "content")).alias("line"),
    )
    return said.unionByName(asked).unionByName(answers)
