"""Tool calls of conversations: linked to their results, put in order, checked and written as canonical JSON.

All work is done by DataFrame expressions and joins by call id, so that one long
conversation is spread like any other rows.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from breakshot.llm.shared import saved

# How a JSON type looks to schema_of_variant.
JSON_TYPES = {
    "string": "^STRING", "integer": r"^BIGINT|^DECIMAL\(\d+,0\)", "number": "^BIGINT|^DECIMAL|^DOUBLE|^FLOAT",
    "boolean": "^BOOLEAN", "array": "^ARRAY", "object": "^OBJECT",
}
KEY = ["conv_id", "call_id"]


@dataclass(frozen=True)
class Parameter:
    """One argument of a tool: its JSON type and whether a call must give it."""

    type: str
    required: bool = True


def parsed(text: Column) -> Column:
    """A text that is exactly one JSON value, as a VARIANT; null for any other.

    The parser ignores what follows a value.  So the text is parsed as the first
    item of a list that ends with the text's own hash, which it can't contain.
    """
    seal = F.sha2(text, 256)
    items = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), seal, F.lit('"]'))), "$", "array<variant>")
    return F.when((F.size(items) == 2) & (F.try_variant_get(F.get(items, F.lit(1)), "$", "string") == seal), F.get(items, F.lit(0)))


Tools = Mapping[str, Mapping[str, Parameter]]


def problems(name: Column, arguments: Column, tools: Tools) -> Column:
    """What is wrong with a call, sorted; an empty array if nothing is.  ``arguments`` is a VARIANT, null if it wasn't JSON."""
    of_tool = F.array(F.lit("unknown tool"))
    for tool, parameters in tools.items():
        found = []
        for key, parameter in parameters.items():
            value = F.try_variant_get(arguments, "$['" + key + "']", "variant")
            shape = F.schema_of_variant(value)
            if parameter.required:
                found.append(F.when(value.isNull(), F.lit(f"{key} is missing")))
            found.append(F.when(~shape.rlike(JSON_TYPES[parameter.type]), F.lit(f"{key} is not of type {parameter.type}")))
        others = F.array_except(F.json_object_keys(F.to_json(arguments)), F.array(*map(F.lit, parameters)).cast("array<string>"))
        unknown = F.transform(others, lambda k: F.concat(k, F.lit(" is unknown")))
        of_tool = F.when(name == tool, F.concat(F.array_compact(F.array(*found)).cast("array<string>"), unknown)).otherwise(of_tool)
    is_object = F.coalesce(F.schema_of_variant(arguments).startswith("OBJECT"), F.lit(False))
    return F.array_sort(F.when(is_object, of_tool).otherwise(F.array(F.lit("arguments are not a JSON object"))))


def steps(calls: DataFrame) -> DataFrame:
    """``(conv_id, call_id, step)``: how many calls come before each, following ``after`` from call to call.

    Each pass doubles the distance that a call has looked back, so a chain of n
    calls takes about log2(n) passes.  Calls that wait for each other in a circle
    have no order; their step is null.
    """
    known = calls.select("conv_id", F.col("call_id").alias("after"), F.lit(True).alias("exists"))
    links = saved(
        calls.join(known, ["conv_id", "after"], "left")
        .select("conv_id", "call_id", F.when(F.col("exists"), F.col("after")).alias("after"))
        .withColumn("step", F.col("after").isNotNull().cast("long"))
    )
    for _ in range(max(links.count(), 1).bit_length() + 1):
        if links.filter("after is not null").isEmpty():
            break
        earlier = links.select("conv_id", F.col("call_id").alias("after"), F.col("after").alias("before"), F.col("step").alias("more"))
        links = saved(
            links.join(earlier, ["conv_id", "after"], "left")
            .select("conv_id", "call_id", F.col("before").alias("after"), (F.col("step") + F.coalesce("more", F.lit(0))).alias("step"))
        )
    return links.select(*KEY, F.when(F.col("after").isNull(), F.col("step")).alias("step"))


def link(calls: DataFrame, results: DataFrame, tools: Tools) -> DataFrame:
    """One row per tool call: ``(conv_id, step, turn, call_id, answered, problems, json)``.

    ``calls(conv_id, turn, call_id, name, arguments, after)`` hold their arguments
    as JSON text and may name an earlier call of the conversation that they build
    on; ``results(conv_id, turn, call_id, content)`` answer them.  Ordered by step,
    turn and call id, every call follows those that it builds on.  ``json`` holds
    arguments, id, name and result with sorted keys and no spaces.

    Of repeated ids in a conversation the first (by turn, then by content) counts.
    Rows with a null conversation or call id can't be linked and are left out, as
    are results without a call.  A call that names an unknown one starts afresh.
    Extra columns are not read; empty tables give an empty result.
    """
    named = [F.col(c).isNotNull() for c in KEY]
    fields = ["turn", "name", "arguments", "after"]
    first = saved(
        calls.filter(named[0] & named[1]).groupBy(*KEY).agg(F.min(F.struct(*fields)).alias("call")).select(*KEY, "call.*")
    )
    answers = results.filter(named[0] & named[1]).groupBy(*KEY).agg(F.min(F.struct("turn", "content")).alias("answer"))
    checked = first.withColumn("arguments", parsed(F.col("arguments")))
    record = F.struct("arguments", F.col("call_id").alias("id"), "name", F.col("answer.content").alias("result"))
    return (
        checked.join(answers, KEY, "left").join(steps(first.select(*KEY, "after")), KEY)
        .select(
            "conv_id", "step", "turn", "call_id", F.col("answer").isNotNull().alias("answered"),
            problems(F.col("name"), F.col("arguments"), tools).alias("problems"),
            F.to_json(record, {"ignoreNullFields": "false"}).alias("json"),
        )
    )
