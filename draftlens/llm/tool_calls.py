"""Chat tool calls linked with their results, ordered, validated and written as JSON."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from draftlens.llm.common import sized_join, store
from draftlens.operators.ranking import bucketed_row_number, keep_first, null_safe_join

ID = ["conv_id", "call_id"]
# Calls of one conversation numbered together.
TURNS_PER_GROUP = 1000
# What a value's type looks like in a variant, for each type that a schema may name.
TYPE_PATTERNS = {"string": "STRING", "integer": "BIGINT", "number": "BIGINT|DOUBLE|FLOAT|DECIMAL.*",
                 "boolean": "BOOLEAN", "array": "ARRAY.*", "object": "OBJECT.*", "null": "VOID"}


def call_levels(calls: DataFrame) -> DataFrame:
    """Topological level of each call: ``conv_id, call_id, level``.

    A call that needs no other is at level 0; others come one level after the last call
    they need. ``calls`` has one row per id and an array ``needs`` of call ids in the same
    conversation; ids that are no calls are ignored. Calls on or behind a cycle have a null level. There
    is one round of joins for each level, and only calls still waiting take part.
    """
    known = calls.select(F.col("conv_id"), F.col("call_id").alias("need"))
    waiting = store(null_safe_join(
        calls.select(*ID, F.explode("needs").alias("need")).distinct(), known,
        ["conv_id", "need"], "left_semi"), "waiting-calls")
    ready = store(null_safe_join(calls.select(*ID), waiting.select(*ID).distinct(), ID, "left_anti"),
                  "ready-calls")
    levels, level = ready.withColumn("level", F.lit(0)), 0
    while not waiting.isEmpty() and not ready.isEmpty():
        level += 1
        left = store(null_safe_join(waiting, ready.select("conv_id", F.col("call_id").alias("need")),
                                    ["conv_id", "need"], "left_anti"), "waiting-calls")
        ready = store(null_safe_join(waiting.select(*ID).distinct(), left.select(*ID).distinct(),
                                     ID, "left_anti"), "ready-calls")
        levels = levels.unionAll(ready.withColumn("level", F.lit(level)))
        waiting = left
    return levels.unionAll(waiting.select(*ID).distinct().withColumn("level", F.lit(None).cast("int")))


def _schema_errors(arguments: Column, text: Column, parameters: Column) -> Column:
    """What is wrong with a call's arguments, in the order of their names."""
    names = F.transform(parameters, lambda p: p["parameter"])
    values = F.try_variant_get(arguments, F.lit("$"), "map<string,variant>")

    def fault(p: Column) -> Column:
        kind = F.schema_of_variant(F.try_element_at(values, p["parameter"]))
        pattern = F.lit("")
        for name, expected in TYPE_PATTERNS.items():
            pattern = F.when(p["type"] == name, F.lit(f"^({expected})$")).otherwise(pattern)
        given = F.coalesce(F.array_contains(F.json_object_keys(text), p["parameter"]), F.lit(False))
        return (F.when(~given & p["required"], F.concat(F.lit("missing "), p["parameter"]))
                .when(given & ~F.rlike(F.coalesce(kind, F.lit("VOID")), pattern),
                      F.concat(p["parameter"], F.lit(" is no "), p["type"])))

    extra = F.transform(F.array_sort(F.array_except(F.json_object_keys(text), names)),
                        lambda k: F.concat(F.lit("unknown "), k))
    return F.concat(F.filter(F.transform(parameters, fault), lambda e: e.isNotNull()),
                    F.coalesce(extra, F.array().cast("array<string>")))


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: DataFrame) -> DataFrame:
    """One row per call or stray result, in an order in which the calls can run.

    ``calls`` has ``conv_id, turn, call_id, name, arguments`` (JSON text) and ``needs`` (ids of
    calls that must come first), ``results`` has ``conv_id, turn, call_id, content`` and
    ``schemas`` has ``name, parameter, type, required``. Other columns are ignored. Of
    several calls or results with one id, the first by turn counts. A null id is an id
    like any other.

    Returns ``conv_id, call_id, position`` (from 1 within the conversation; by level, turn
    and id), ``level``, ``status`` (``linked``, ``no result`` or ``no call``), ``errors`` and
    ``record``: JSON with sorted keys and no spaces, for calls without errors. A call
    whose arguments are no JSON object, whose tool has no schema, or that is on a cycle says
    so in ``errors``.
    """
    call = store(keep_first(calls.select(*ID, "turn", "name", "arguments", "needs"), ID,
                            [F.col("turn").isNull(), F.col("turn"), F.col("name"), F.col("arguments")]),
                 "calls")
    result = keep_first(results.select(*ID, F.col("turn").alias("result_turn"), "content"), ID,
                        [F.col("result_turn").isNull(), F.col("result_turn"), F.col("content")])
    tools = store(schemas.where("name is not null and parameter is not null").distinct()
                  .groupBy("name").agg(F.array_sort(F.collect_list(
                      F.struct("parameter", "type", F.coalesce("required", F.lit(False)).alias("required"))))
                      .alias("parameters")), "tools")
    placed = null_safe_join(call, call_levels(call), ID).withColumn("is_call", F.lit(True))
    r = result.select(F.col("conv_id").alias("r_conv"), F.col("call_id").alias("r_call"),
                      "result_turn", "content", F.lit(True).alias("is_result"))
    linked = (placed.join(r.hint("shuffle_hash"), placed["conv_id"].eqNullSafe(r["r_conv"])
                          & placed["call_id"].eqNullSafe(r["r_call"]), "full_outer")
              .withColumns({"conv_id": F.when(F.col("is_call"), F.col("conv_id")).otherwise(F.col("r_conv")),
                            "call_id": F.when(F.col("is_call"), F.col("call_id")).otherwise(F.col("r_call")),
                            "turn": F.coalesce("turn", "result_turn")}))
    variant = F.try_parse_json("arguments")
    checked = sized_join(linked, tools, ["name"], "left").withColumn("args", variant)
    errors = (F.when(F.col("is_call").isNull(), F.array().cast("array<string>"))
              .when(F.json_object_keys("arguments").isNull() | F.col("args").isNull(),
                    F.array(F.lit("arguments are no JSON object")))
              .when(F.col("parameters").isNull(), F.array(F.lit("unknown tool")))
              .otherwise(_schema_errors(F.col("args"), F.col("arguments"), F.col("parameters"))))
    cycle = F.when(F.col("is_call") & F.col("level").isNull(), F.array(F.lit("needs itself")))
    status = (F.when(F.col("is_call").isNull(), "no call")
              .when(F.col("is_result").isNull(), "no result").otherwise("linked"))
    rows = checked.select(
        *ID, "turn", "level", "name", "args", "content", status.alias("status"),
        F.concat(errors, F.coalesce(cycle, F.array().cast("array<string>"))).alias("errors"))
    # The group rises with the order: by level first, then by turn.
    group = F.struct(F.coalesce("level", F.lit(2**31 - 1)).alias("level"),
                     F.floor(F.coalesce("turn", F.lit(-1)) / TURNS_PER_GROUP).alias("turns"))
    order = [F.coalesce("level", F.lit(2**31 - 1)), F.coalesce("turn", F.lit(-1)), F.col("call_id")]
    numbered = bucketed_row_number(rows, ["conv_id"], order, group, "position", kind="long")
    record = F.to_json(F.struct(F.col("args").alias("arguments"), "call_id", "content", "name", "position"))
    return numbered.select(*ID, "position", "level", "status", "errors",
                           F.when((F.size("errors") == 0) & (F.col("status") != "no call"), record)
                           .alias("record"))
