"""Tool calls of chats, linked to their results, ordered, validated and written as canonical JSON."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from layerhouse.operators.keys import add_surrogate_key
from layerhouse.session import materialize

#: Argument name -> (JSON type, whether it is required); types as in JSON Schema.
ToolSchema = Mapping[str, tuple[str, bool]]
_JSON_TYPES = {
    "string": "STRING",
    "integer": "BIGINT|DOUBLE|FLOAT|DECIMAL.*",
    "number": "BIGINT|DOUBLE|FLOAT|DECIMAL.*",
    "boolean": "BOOLEAN",
    "object": "OBJECT.*",
    "array": "ARRAY.*",
}


#: Strings, which stay as they are, and the zeros after the point of a whole number.
_WHOLE_NUMBER = r'("(?:[^"\\]|\\.)*+")|\.0+(?![0-9])'


def _numbered(rows: DataFrame, columns: list[str]) -> DataFrame:
    """The different rows with their ``copies``, and a ``number`` from 1 among those of one chat and identifier.

    Numbers follow ``columns``.  They are differences of dense keys, so no task sorts all rows of one identifier.
    """
    different = rows.groupBy("conv_id", "call_id", *columns).agg(F.count(F.lit(1)).alias("copies"))
    order = [F.asc_nulls_first(c) for c in ("conv_id", "call_id", *columns)]
    keyed = add_surrogate_key(different, "number", order).df
    first = keyed.groupBy(F.col("conv_id").alias("_conv"), F.col("call_id").alias("_call")).agg(F.min("number").alias("_first"))
    same = F.expr("conv_id <=> _conv and call_id <=> _call")
    return keyed.join(first, same).select(
        "conv_id", "call_id", *columns, "copies", (F.col("number") - F.col("_first") + 1).alias("number")
    )


def argument_errors(name: Column, arguments: Column, schemas: Mapping[str, ToolSchema]) -> Column:
    """What is wrong with a call's arguments (a JSON text), as an array of short texts."""
    parsed = F.try_parse_json(arguments)
    whole = F.schema_of_variant(parsed)
    known = F.when(~F.coalesce(name.isin(*schemas), F.lit(False)), F.array(F.lit("unknown tool"))).when(
        parsed.isNull() | ~whole.startswith("OBJECT"), F.array(F.lit("arguments are no JSON object"))
    )
    for tool, schema in schemas.items():
        checks = []
        for argument, (kind, required) in schema.items():
            value = F.try_variant_get(parsed, f"$['{argument}']", "variant")
            wrong = ~F.schema_of_variant(value).rlike(f"^(?:{_JSON_TYPES[kind]})$")
            if kind == "integer":
                wrong = wrong | (F.try_variant_get(value, "$", "double") % 1 != 0)
            checks.append(F.when(value.isNull(), F.lit(f"{argument} is missing") if required else None).when(wrong, f"{argument} is no {kind}"))
        extra = F.array_except(F.json_object_keys(arguments), F.array(*map(F.lit, schema)).cast("array<string>"))
        unknown = F.transform(F.array_sort(extra), lambda a: F.concat(a, F.lit(" is unknown")))
        known = known.when(name == tool, F.concat(F.array_compact(F.array(*checks).cast("array<string>")), unknown))
    return known


def dependency_steps(calls: DataFrame) -> DataFrame:
    """The topological ``step`` of every call: 0 without open dependencies, else one more than the latest.

    ``calls`` has unique ``conv_id``, ``call_id`` and the array ``needs`` of call identifiers.  Needs that
    name no call of the chat are ignored.  Calls on a cycle, or behind one, get NULL.  There is
    one round per link of the longest chain; each round only looks at calls that still wait.
    """
    keys = calls.select("conv_id", "call_id")
    needs = (
        calls.select("conv_id", "call_id", F.explode("needs").alias("needed"))
        .distinct()
        .alias("n")
        .join(keys.alias("k"), F.expr("n.conv_id <=> k.conv_id and n.needed = k.call_id"), "left_semi")
    )
    needs = materialize(needs)
    waiting = materialize(needs.select("conv_id", "call_id").distinct())
    same = F.expr("w.conv_id <=> o.conv_id and w.call_id <=> o.call_id")
    done = materialize(
        keys.alias("w").join(waiting.alias("o"), same, "left_anti").select("conv_id", "call_id", F.lit(0).alias("step"))
    )
    latest, steps = done, [done]
    while not waiting.isEmpty():
        open_needs = needs.alias("n").join(
            latest.alias("l"), F.expr("n.conv_id <=> l.conv_id and n.needed = l.call_id"), "left_anti"
        )
        needs = materialize(open_needs)
        left = materialize(needs.select("conv_id", "call_id").distinct())
        latest = materialize(
            waiting.alias("w").join(left.alias("o"), same, "left_anti").withColumn("step", F.lit(len(steps)))
        )
        if latest.isEmpty():
            steps.append(waiting.withColumn("step", F.lit(None).cast("int")))
            break
        steps.append(latest)
        waiting = left
    result = steps[0]
    for step in steps[1:]:
        result = result.unionByName(step)
    return result


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: Mapping[str, ToolSchema]) -> DataFrame:
    """One row per tool call or unclaimed result, in an order that respects which call needs which.

    ``calls``: ``conv_id``, ``call_id``, ``position`` (bigint), ``name``, ``arguments`` (JSON text) and ``needs`` (array of
    call identifiers).  ``results``: ``conv_id``, ``call_id``, ``position`` and ``content``.  Other columns are ignored.

    Returns ``conv_id``, ``call_id``, ``number``, ``step`` and ``position`` (sorting a chat by both gives a valid order),
    ``status`` (``linked``, ``invalid``, ``unanswered``, ``early`` for a result before its call, ``cyclic``, or
    ``orphan`` for a result without a call), ``errors``, ``copies`` and ``json``: the call with its result, keys
    sorted, without spaces, and whole numbers without a point; arguments that are no JSON stand there as a string.
    Equal rows count once, and ``copies`` tells how many there were.  Different calls of a chat that share an identifier
    are numbered by position (``number``) and get the results of that identifier in the same order; whoever needs
    the identifier waits for all of them.  NULL identifiers count as one identifier of their chat.
    """
    calls = materialize(_numbered(calls, ["position", "name", "arguments", "needs"]))
    answers = _numbered(results, ["position", "content"]).select(
        F.col("conv_id").alias("_conv"), F.col("call_id").alias("_call"), F.col("number").alias("_number"),
        F.col("position").alias("answered"), "content", F.lit(True).alias("has_result"),
    )
    needs = F.array_distinct(F.flatten(F.collect_set(F.coalesce("needs", F.array().cast("array<string>"))))).alias("needs")
    steps = dependency_steps(materialize(calls.groupBy("conv_id", "call_id").agg(needs))).select(
        F.col("conv_id").alias("s_conv"), F.col("call_id").alias("s_call"), "step", F.lit(True).alias("is_call")
    )
    ordered = calls.join(steps, F.expr("conv_id <=> s_conv and call_id <=> s_call")).drop("s_conv", "s_call")
    both = ordered.join(answers, F.expr("conv_id <=> _conv and call_id <=> _call and number = _number"), "full_outer")
    errors = argument_errors(F.col("name"), F.col("arguments"), schemas)
    status = (
        F.when(F.col("is_call").isNull(), "orphan")
        .when(F.col("step").isNull(), "cyclic")
        .when(F.size(errors) > 0, "invalid")
        .when(F.col("has_result").isNull(), "unanswered")
        .when(F.col("answered") < F.col("position"), "early")
        .otherwise("linked")
    )
    is_call = F.col("is_call").isNotNull()
    message = F.struct(
        F.coalesce(F.try_parse_json("arguments"), F.col("arguments").cast("variant")).alias("arguments"), F.coalesce("call_id", "_call").alias("id"), "name", F.col("content").alias("result")
    )
    return both.select(
        F.when(is_call, F.col("conv_id")).otherwise(F.col("_conv")).alias("conv_id"),
        F.when(is_call, F.col("call_id")).otherwise(F.col("_call")).alias("call_id"),
        F.coalesce("number", "_number").alias("number"),
        "step",
        F.coalesce("position", "answered").alias("position"),
        status.alias("status"),
        F.when(is_call, errors).alias("errors"),
        F.coalesce("copies", F.lit(0)).cast("bigint").alias("copies"),
        F.regexp_replace(F.to_json(message, {"ignoreNullFields": "false"}), _WHOLE_NUMBER, "$1").alias("json"),
    )
