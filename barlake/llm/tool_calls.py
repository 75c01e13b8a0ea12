"""Link tool calls in chats to their results and write each as one line of canonical JSON.

Messages are rows of ``conv_id, turn, role, text``. A message of the role ``assistant`` may be a JSON
object with ``tool_calls``, a list of ``{"id", "name", "arguments"}``; one of the role ``tool`` is a JSON
object with ``call_id`` and ``content``. An argument ``{"$result": "x"}`` stands for the result of call x,
so that calls can depend on one another. Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barlake.llm.tables import written

#: Spark's names for the JSON types that a schema may ask for.
_TYPES = {"string": "STRING", "integer": "BIGINT", "number": "BIGINT|DOUBLE|DECIMAL.*", "boolean": "BOOLEAN", "object": "OBJECT.*", "array": "ARRAY.*"}
_REFERENCE = r'\{"\$result":"([^"]*)"\}'


def tool_table(spark: SparkSession, tools: dict[str, dict[str, tuple[str, bool]]]) -> DataFrame:
    """``name, parameters`` from ``{tool: {parameter: (JSON type, required)}}``."""
    rows = [(tool, [(p, _TYPES[kind], needed) for p, (kind, needed) in parameters.items()]) for tool, parameters in tools.items()]
    return spark.createDataFrame(rows, "name string, parameters array<struct<name: string, type: string, needed: boolean>>")


def _valid(arguments: Column, parameters: Column) -> Column:
    """Whether all needed parameters are given, none is unknown and every value has its type."""
    given = F.transform(F.map_entries(arguments), lambda e: F.struct(e["key"].alias("name"), F.to_json(e["value"]).alias("json"), F.schema_of_variant(e["value"]).alias("type")))
    complete = F.forall(parameters, lambda p: ~p["needed"] | F.exists(given, lambda g: g["name"] == p["name"]))
    fits = lambda g, p: (g["name"] == p["name"]) & (F.regexp_like(g["type"], F.concat(F.lit("^("), p["type"], F.lit(")$"))) | F.regexp_like(g["json"], F.lit(_REFERENCE)))
    return complete & F.forall(given, lambda g: F.exists(parameters, lambda p: fits(g, p)))


def _onward(calls: DataFrame, known: DataFrame) -> DataFrame:
    """``calls`` whose ``need`` is what their need waits for in turn, if that is known, and the bounds of their levels above that."""
    columns = {"call_id": "need", "need": "next", "least": "below", "more": "farther"}
    found = known.select("conv_id", *[F.col(old).alias(new) for old, new in columns.items()], F.lit(True).alias("hit"))
    return calls.select("conv_id", "call_id", "need", "least", "more").join(found, ["conv_id", "need"], "left").select(
        "conv_id", "call_id", F.when(F.col("hit"), F.col("next")).otherwise(F.col("need")).alias("need"),
        F.greatest("least", F.col("below") + F.col("more")).alias("least"), (F.col("more") + F.coalesce("farther", F.lit(0))).alias("more"), "hit",
    )


def _jump(calls: DataFrame) -> DataFrame:
    """Calls that wait for one other at most (``need``), each sent on to what the last of its chain waits for.

    The steps double, so that a chain of n calls takes log n rounds. A call's level is the greater of ``least``
    and ``more`` above the level of ``need``. Calls in a circle end up waiting for some call of it.
    """
    for _ in range(calls.count().bit_length() + 1):
        calls = written(_onward(calls, calls), "chains")
        if calls.filter("hit").isEmpty():
            break
    return calls.drop("hit")


def _order(calls: DataFrame) -> DataFrame:
    """``conv_id, call_id, level``: 0 for calls that need no other, else one more than those they need.

    Chains of calls that wait for one other are placed at once; only calls that wait for several may take
    more rounds. Calls that need each other in a circle, or one that isn't there, get no row.
    """
    waiting = calls.select("conv_id", "call_id", F.explode_outer("needs").alias("need"), F.lit(0).cast("long").alias("least"), F.lit(1).cast("long").alias("more"))
    placed = None
    while True:
        more = F.coalesce(F.max(F.when(F.col("need").isNotNull(), F.col("more"))), F.lit(0).cast("long"))
        each = waiting.groupBy("conv_id", "call_id").agg(F.count("need").alias("n"), F.max("need").alias("need"), F.max("least").alias("least"), more.alias("more"))
        known = _jump(each.filter("n < 2").drop("n"))
        fresh = known.filter("need is null").select("conv_id", "call_id", F.col("least").alias("level"))
        placed = fresh if placed is None else placed.unionByName(fresh)
        rest = waiting.join(fresh, ["conv_id", "call_id"], "left_anti")
        if fresh.isEmpty() or rest.isEmpty():
            return placed
        moved = _onward(rest, known).groupBy("conv_id", "call_id", "need")
        waiting = written(moved.agg(F.max("least").alias("least"), F.max("more").alias("more")), "waiting-calls")


def _with_link(rows: DataFrame, *order: str) -> DataFrame:
    """Add ``link``, the id if it can be linked by it, and else in ``unlinked`` the reason why not."""
    alone = F.when(F.col("conv_id").isNull() | F.col("call_id").isNull(), F.xxhash64(*order))  # these have nothing to be compared with
    nth = F.row_number().over(Window.partitionBy("conv_id", "call_id", alone).orderBy(*order))
    reason = F.when(F.col("conv_id").isNull(), "no chat").when(F.col("call_id").isNull(), "no id").when(nth > 1, "repeated id")
    return rows.withColumn("unlinked", reason).withColumn("link", F.when(F.col("unlinked").isNull(), F.col("call_id")))


def format_chats(messages: DataFrame, tools: DataFrame) -> DataFrame:
    """``conv_id, level, turn, place, status, line`` for each message, each call and each result without one.

    Sorted by ``level, turn, place`` a chat's calls come after those whose results they need. ``status`` is
    ``message`` for plain messages, for calls ``ok``, ``no result``, ``unknown tool``, ``bad arguments`` or
    ``circular``, and ``no call`` for results without one. ``line`` is JSON with sorted keys and no blanks. Of calls
    or results with the same id in one chat the first are linked, and the others have rows of their own with the
    status ``repeated id``. Calls without an id have ``no id``, and what has no ``conv_id`` has ``no chat``. Text that
    isn't JSON is a plain message.
    """
    parsed = messages.withColumn("json", F.try_parse_json("text"))
    called = F.try_variant_get("json", "$.tool_calls", "array<variant>")
    is_call = F.coalesce((F.col("role") == "assistant") & (F.size(called) > 0), F.lit(False))
    result_of = F.try_variant_get("json", "$.call_id", "string")
    is_result = F.coalesce((F.col("role") == "tool") & result_of.isNotNull(), F.lit(False))

    field = lambda name, kind: F.try_variant_get("call", f"$.{name}", kind)
    calls = parsed.filter(is_call).select("conv_id", "turn", F.posexplode(called).alias("place", "call"))
    calls = calls.select(
        "conv_id", field("id", "string").alias("call_id"),
        "turn", "place", field("name", "string").alias("name"), F.to_json(field("arguments", "variant")).alias("arguments"),
    )
    calls = _with_link(calls, "turn", "place", "name", "arguments")
    calls = calls.withColumn("needs", F.array_distinct(F.regexp_extract_all(F.coalesce("arguments", F.lit("")), F.lit(_REFERENCE), 1)))
    results = parsed.filter(is_result).select("conv_id", result_of.alias("call_id"), F.struct("turn", F.to_json(F.try_variant_get("json", "$.content", "variant")).alias("content")).alias("result"))
    results = _with_link(results, "result").select("conv_id", "link", F.col("call_id").alias("result_of"), "result", F.col("unlinked").alias("result_unlinked"))

    levels = _order(calls.filter("link is not null")).withColumnRenamed("call_id", "link")
    linked = calls.join(results, ["conv_id", "link"], "full").join(levels, ["conv_id", "link"], "left").join(tools, "name", "left")
    arguments = F.try_variant_get(F.try_parse_json("arguments"), "$", "map<string,variant>")
    status = (
        F.when(F.coalesce("unlinked", "result_unlinked").isNotNull(), F.coalesce("unlinked", "result_unlinked"))
        .when(F.col("call_id").isNull(), "no call")
        .when(F.col("parameters").isNull(), "unknown tool")
        .when(~F.coalesce(_valid(arguments, F.col("parameters")), F.lit(False)), "bad arguments")
        .when(F.col("level").isNull(), "circular")
        .when(F.col("result").isNull(), "no result")
        .otherwise("ok")
    )
    line = F.to_json(F.struct(F.try_parse_json("arguments").alias("arguments"), F.coalesce("call_id", "result_of").alias("id"), "name", F.try_parse_json("result.content").alias("result")))
    linked = linked.select("conv_id", "level", F.coalesce("turn", "result.turn").alias("turn"), "place", status.alias("status"), line.alias("line"))
    content = F.coalesce(F.when(is_call, F.try_variant_get("json", "$.content", "string")), F.when(~is_call, F.col("text")))
    plain = parsed.filter(~is_result & (~is_call | content.isNotNull())).select(
        "conv_id", F.lit(0).alias("level"), "turn", F.lit(-1).alias("place"), F.lit("message").alias("status"), F.to_json(F.struct(content.alias("content"), "role")).alias("line")
    )
    return plain.unionByName(linked)
