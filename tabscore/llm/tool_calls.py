"""Chat formatting of tool use: calls linked with their results, in a valid order.

Calls and results meet by identifier in a hash join. A call may need the results of
others, so calls are put in topological steps; arguments are checked against the tools'
schemas; and each call with its result becomes one line of canonical JSON (sorted keys,
no white space, shortest numbers). All of it is DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabscore.llm.workspace import Workspace

_KEY = ["conv_id", "call_id"]
#: How the types of a JSON schema look as types of parsed values.
_TYPES = {"string": "STRING", "integer": "BIGINT", "number": "BIGINT|DOUBLE|FLOAT|DECIMAL.*", "boolean": "BOOLEAN",
          "array": "ARRAY.*", "object": "OBJECT.*", "null": "VOID"}


def call_steps(calls: DataFrame, space: Workspace) -> DataFrame:
    """``conv_id``, ``call_id`` and ``step`` of each call: 0 if it needs no other call,
    else one more than the last it needs. Calls on a circle, and those that need them,
    are left out; needs that are no call of the conversation count for nothing.

    A call that waits for a single other one is replaced, where it is waited for, by that
    one and the gap between them. So chains take as many rounds as the logarithm of their
    length; only calls that each wait for several others are settled one after another."""
    most = calls.count()

    def gathered(rows: DataFrame) -> DataFrame:
        each = rows.groupBy(*_KEY, "need").agg(F.max("gap").alias("gap"), F.max("least").alias("least"), F.max("moved").alias("moved"))
        return each.groupBy(*_KEY).agg(
            F.max("least").alias("least"), F.max("moved").alias("moved"),
            F.collect_list(F.when(F.col("need").isNotNull(), F.struct("need", "gap"))).alias("waits"))

    known = calls.select("conv_id", F.col("call_id").alias("need"), F.lit(1).cast("long").alias("gap"))
    state = space.store(gathered(
        calls.select(*_KEY, F.explode_outer("needs").alias("need")).join(known, ["conv_id", "need"], "left")
        .select(*_KEY, F.when(F.col("gap").isNotNull(), F.col("need")).alias("need"), "gap",
                F.lit(0).cast("long").alias("least"), F.lit(True).alias("moved"))), "waits-0")
    settled, waiting, turn = state.where(F.size("waits") == 0), state.where(F.size("waits") > 0), 0
    while not (waiting.isEmpty() or state.where("moved").isEmpty()):
        turn += 1
        needed = settled.unionByName(waiting).select(
            "conv_id", F.col("call_id").alias("need"), F.col("least").alias("reached"), F.col("waits").alias("on"))
        links = (waiting.select(*_KEY, "least", F.explode("waits").alias("wait")).select(*_KEY, "least", "wait.*")
                 .join(needed, ["conv_id", "need"]))
        onward = F.get("on", F.lit(0))
        gap = F.col("gap") + F.when(F.size("on") == 1, onward["gap"]).otherwise(0)
        # A gap of more calls than there are goes round a circle.
        need = F.when(gap > most, None).when(F.size("on") == 1, onward["need"]).when(F.size("on") > 1, F.col("need"))
        state = space.store(gathered(links.select(
            *_KEY, need.alias("need"), gap.alias("gap"), (F.size("on") <= 1).alias("moved"),
            F.greatest("least", F.col("reached") + F.col("gap"), F.when(gap > most, gap)).alias("least"))), f"waits-{turn}")
        settled, waiting = settled.unionByName(state.where(F.size("waits") == 0)), state.where(F.size("waits") > 0)
    return settled.where(F.col("least") < most).select(*_KEY, F.col("least").cast("int").alias("step"))


def _argument_errors(arguments: Column, fields: Column) -> Column:
    """What is wrong with arguments (field name to type) under a schema's fields."""
    def wrong_type(f: Column) -> Column:
        allowed = F.element_at(F.create_map(*[F.lit(x) for pair in _TYPES.items() for x in pair]), f["type"])
        return ~F.regexp_like(F.element_at(arguments, f["field"]), F.concat(F.lit("^("), F.coalesce(allowed, F.lit("")), F.lit(")$")))

    def has(f: Column) -> Column:
        return F.map_contains_key(arguments, f["field"])

    names = F.transform(fields, lambda f: f["field"])
    return F.concat(
        F.transform(F.filter(fields, lambda f: f["required"] & ~has(f)), lambda f: F.concat(F.lit("missing argument: "), f["field"])),
        F.transform(F.filter(fields, lambda f: has(f) & wrong_type(f)), lambda f: F.concat(F.lit("wrong type: "), f["field"])),
        F.transform(F.array_except(F.map_keys(arguments), names), lambda k: F.concat(F.lit("unknown argument: "), k)))


def _json_text(value: Column) -> Column:
    """A string as JSON, quoted and escaped; null for NULL."""
    return F.when(value.isNull(), "null").otherwise(F.regexp_replace(F.to_json(F.array(value)), r"^\[|\]$", ""))


def linked_tool_calls(calls: DataFrame, results: DataFrame, schemas: DataFrame, space: Workspace) -> DataFrame:
    """One row per call of a conversation: ``conv_id``, ``call_id``, ``step``, ``turn``,
    ``name``, ``errors`` (none: valid) and ``message``, canonical JSON.

    ``calls`` has ``conv_id``, ``call_id``, ``turn``, ``name``, ``arguments`` (JSON text)
    and ``needs`` (ids of calls whose results it uses); ``results`` has ``conv_id``,
    ``call_id``, ``turn`` and ``content``; ``schemas`` has ``name``, ``field``, ``type`` (as in a JSON
    schema) and ``required``. Conversations in their order are rows by ``step``, ``turn``,
    ``call_id``.

    Where calls or results repeat an identifier, the earliest turn counts (of equal
    turns the smallest text). Rows without conversation or call id go. Errors name a
    missing result, an unknown tool or needed call, a circle (``step`` is then NULL), and arguments that
    are no JSON object, missing, unknown or of the wrong type. Results without a call
    are left out."""
    calls = space.store(
        calls.where("conv_id is not null and call_id is not null").groupBy(*_KEY)
        .agg(F.min(F.struct("turn", "name", "arguments", "needs")).alias("c")).select(*_KEY, "c.*"), "calls")
    results = space.store(
        results.where("conv_id is not null and call_id is not null").groupBy(*_KEY)
        .agg(F.min(F.struct("turn", "content")).alias("r")).select(*_KEY, F.col("r.content").alias("content"), F.lit(True).alias("answered")), "results")
    fields = space.store(schemas.groupBy("name").agg(F.collect_set(F.struct("field", "type", "required")).alias("fields")), "schemas")
    steps = space.store(call_steps(calls, space), "steps")
    unknown = space.store(
        calls.select(*_KEY, F.explode(F.array_distinct("needs")).alias("need"))
        .join(calls.select("conv_id", F.col("call_id").alias("need")), ["conv_id", "need"], "left_anti")
        .groupBy(*_KEY).agg(F.sort_array(F.collect_set(F.concat(F.lit("unknown call: "), "need"))).alias("lost")), "unknown-calls")

    parsed = F.try_parse_json("arguments")
    types = F.expr("transform_values(try_cast(parsed as map<string, variant>), (k, v) -> schema_of_variant(v))")
    none = F.array().cast("array<string>")

    def single(when: Column, text: str) -> Column:
        return F.when(when, F.array(F.lit(text))).otherwise(none)

    errors = F.concat(
        single(F.col("answered").isNull(), "no result"), single(F.col("step").isNull(), "circle of calls"), F.coalesce("lost", none),
        single(F.col("fields").isNull(), "unknown tool"), single(F.col("types").isNull(), "arguments are no object"),
        F.when(F.col("fields").isNotNull() & F.col("types").isNotNull(), F.array_sort(_argument_errors(F.col("types"), F.col("fields")))).otherwise(none))
    message = F.to_json(F.try_parse_json(F.concat(
        F.lit('{"arguments":'), F.coalesce(F.to_json("parsed"), F.lit("null")), F.lit(',"id":'), _json_text(F.col("call_id").cast("string")),
        F.lit(',"name":'), _json_text(F.col("name")),
        F.lit(',"result":'), _json_text(F.col("content")), F.lit("}"))))
    return (calls.join(results, _KEY, "left").join(steps, _KEY, "left").join(unknown, _KEY, "left").join(fields, "name", "left")
            .withColumn("parsed", parsed).withColumn("types", types)
            .select(*_KEY, "step", "turn", "name", errors.alias("errors"), message.alias("message")))
