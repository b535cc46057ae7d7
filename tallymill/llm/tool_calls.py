"""Format tool-use conversations: link calls to their results, order and validate them, and serialize to JSON.

Message rows have ``conv_id``, ``turn``, ``role``, ``text``, ``tool_calls`` and ``tool_call_id``. Each call has
an ``id``, a tool ``name``, JSON-encoded ``arguments``, and the call IDs of its dependencies in ``depends_on``.
A message with the role "tool" is the result of the call referenced by its ``tool_call_id``. Tool rows have
a ``name`` and a JSON Schema in ``parameters``.
"""

import heapq
import re
from collections import defaultdict
from collections.abc import Callable
from functools import cache, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array_join,
    array_size,
    arrow_udf,
    btrim,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    flatten,
    floor,
    lag,
    lead,
    lit,
    md5,
    posexplode_outer,
    size,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)

from tallymill.llm.json_values import canonical, parse, iter_violations
from tallymill.operators.joins import JoinStrategy, join, lookup_join
from tallymill.workspace import materialize

TURNS_PER_PART = 1000

_TURNS_PER_CHUNK = 1000
_EVENT_ORDER = ["message.turn", "is_result", "message.hash", "position"]
_NULL_CALL = dict.fromkeys(["id", "name", "arguments", "depends_on"])
_SERIALIZED_EXCHANGE_TYPE = pa.struct(
    {"json": pa.string(), "problems": pa.list_(pa.string())}
)


def link_tool_calls(messages_df: DataFrame, tools_df: DataFrame) -> DataFrame:
    """Return one row per exchange: a message followed by the results of its tool calls.

    Each row has ``conv_id``, ``turn``, ``n_calls``, ``n_results``, the messages as a canonical ``json`` array,
    and validation ``problems``. Calls are topologically sorted, with ties kept in input order, and their results
    follow in the same order. If a conversation reuses a call ID, a result matches the latest preceding call.
    Only the first result of each call is linked. Validation problems are reported without dropping rows:

    - ``missing_result``, ``orphan_result``: no match, e.g. for a null ID. An orphan becomes its own exchange.
    - ``unknown_tool``, ``broken_schema``: the tool's schema is missing or unusable.
    - ``malformed_arguments``: null or invalid JSON, kept as text. ``invalid_arguments``: a schema violation.
    - ``unmet_dependency``: no call up to this turn has that ID. ``dependency_cycle``: the calls keep input order.

    Duplicate rows are removed. Null roles and texts are serialized as null, and text is never truncated.
    Messages with a null ``conv_id`` are not linked. Other columns are ignored.

    Calls and results are matched on their keys first, and only then is the text shuffled to its exchange.
    """
    content = struct("role", "text", "tool_calls", "tool_call_id")
    keyed_df = messages_df.select(
        struct("conv_id", "turn", xxhash64(to_json(content)).alias("hash")).alias(
            "message"
        ),
        content.alias("content"),
        (
            col("role").eqNullSafe("tool") & (zeroifnull(array_size("tool_calls")) == 0)
        ).alias("is_result"),
    )
    events_df = materialize(_number_events(keyed_df), "tool-events")
    calls_df = events_df.filter(col("position").isNotNull())
    call_keys_df = calls_df.select(
        "identifier", "use", col("message").alias("owner"), "position"
    )
    links_df = join(
        call_keys_df,
        _match_results_to_calls(events_df),
        ["identifier", "use"],
        strategy=JoinStrategy.SHUFFLE_HASH,
    )

    is_linked = col("owner").isNotNull()
    results_df = (
        keyed_df.filter("is_result")
        .dropDuplicates(["message"])
        .join(links_df, "message", "left")
        .select(
            coalesce("owner", "message").alias("message"),
            when(~is_linked, col("content")).alias("content"),
            when(is_linked, struct("position", "content.text")).alias("result"),
        )
    )
    schemas_df = tools_df.groupBy("name").agg(F.min("parameters").alias("parameters"))
    called_tools_df = lookup_join(calls_df, schemas_df, ["name"]).select(
        "message", struct("name", "parameters").alias("tool")
    )
    component_dfs = [
        keyed_df.filter(~col("is_result")).drop("is_result"),
        results_df,
        called_tools_df,
        _find_unmet_dependencies(calls_df),
    ]
    exchanges_df = (
        reduce(lambda acc, df: acc.unionByName(df, True), component_dfs)
        .groupBy("message")
        .agg(
            any_value("content", True).alias("content"),
            *(
                collect_set(name).alias(f"{name}s")
                for name in ("result", "tool", "unmet_id")
            ),
        )
    )
    return exchanges_df.withColumn(
        "written", _serialize_exchange_column(struct(exchanges_df.columns[1:]))
    ).select(
        "message.conv_id",
        "message.turn",
        zeroifnull(array_size("content.tool_calls")).alias("n_calls"),
        size("results").alias("n_results"),
        "written.*",
    )


def build_transcripts(
    exchanges_df: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Aggregate each conversation's messages into a canonical ``json`` object, with counts and ``problems``.

    To bound row size, a conversation is split into a new ``part`` every ``turns_per_part`` turn numbers.
    Exchanges in the same turn are sorted by their JSON. An exchange with a null ``conv_id`` or ``turn``
    cannot be ordered within a conversation and gets its own row.
    """
    fallback_key = when(
        col("conv_id").isNull() | col("turn").isNull(), struct("turn", md5("json"))
    ).alias("alone")
    exchange_fragment = struct(
        "turn", btrim("json", lit("[]")).alias("json"), "problems"
    )
    parts_df = exchanges_df.groupBy(
        "conv_id", floor(col("turn") / turns_per_part).alias("part"), fallback_key
    ).agg(
        F.sum(col("n_results") + 1).alias("n_messages"),
        F.sum("n_calls").alias("n_calls"),
        F.sum("n_results").alias("n_results"),
        sort_array(collect_list(exchange_fragment)).alias("all"),
    )
    transcript_json = concat(
        lit('{"messages":['), array_join("all.json", ","), lit("]}")
    )
    return parts_df.withColumns(
        {"problems": flatten("all.problems"), "json": transcript_json}
    ).drop("alone", "all")


def topological_sort(dependencies: list[set[int]]) -> list[int]:
    """Sort nodes with Kahn's algorithm, lowest ready index first. Omit nodes in or downstream of a cycle."""
    in_degree = [len(node_deps) for node_deps in dependencies]
    dependents = defaultdict(list)
    for index, node_deps in enumerate(dependencies):
        for dependency in node_deps:
            dependents[dependency].append(index)
    ready = [index for index, degree in enumerate(in_degree) if not degree]
    order = []
    while ready:
        order.append(heapq.heappop(ready))
        for index in dependents[order[-1]]:
            in_degree[index] -= 1
            if not in_degree[index]:
                heapq.heappush(ready, index)
    return order


def _number_events(messages_df: DataFrame) -> DataFrame:
    """Return one event per call (with its ``position``) or result, tagged with its ID's occurrence in ``use``.

    An ID can be reused any number of times, so its events are windowed in chunks of turns. ``opens`` and
    ``closes`` flag a chunk's first and last events, and ``is_answer`` flags a result that directly follows a
    call in its chunk. Events with a null conversation or call ID must not match, so their key includes a message hash.
    """
    exploded_call = posexplode_outer("content.tool_calls").alias("position", "call")
    events_df = messages_df.select("*", exploded_call).filter(
        col("is_result") | col("position").isNotNull()
    )
    call_id = when(col("is_result"), col("content.tool_call_id")).otherwise(
        col("call.id")
    )
    fallback_key = when(
        col("message.conv_id").isNull() | call_id.isNull(), xxhash64("message")
    )
    call_key = struct(
        "message.conv_id", call_id.alias("id"), fallback_key.alias("alone")
    ).alias("identifier")
    deduplicated_df = events_df.select(
        call_key, "message", "is_result", "position", "call.name", "call.depends_on"
    ).distinct()

    chunk_window = Window.partitionBy("identifier", "stretch").orderBy(*_EVENT_ORDER)
    return deduplicated_df.withColumn(
        "stretch", floor(col("message.turn") / _TURNS_PER_CHUNK)
    ).withColumns(
        {
            "use": struct(
                "stretch", count("position").over(chunk_window).alias("number")
            ),
            "is_answer": col("is_result")
            & ~lag("is_result", default=True).over(chunk_window),
            "opens": lag("is_result").over(chunk_window).isNull(),
            "closes": lead("is_result").over(chunk_window).isNull(),
        }
    )


def _match_results_to_calls(events_df: DataFrame) -> DataFrame:
    """Return the first result of each call. A result that starts a chunk matches a call that ends the previous one."""
    is_leading_result = col("is_result") & col("opens")
    boundary_df = events_df.filter("opens OR closes").join(
        events_df.filter(is_leading_result).select("identifier"), "identifier", "semi"
    )
    previous_call = lag(when(~col("is_result"), col("use")))
    lagged_df = boundary_df.withColumn(
        "use",
        previous_call.over(Window.partitionBy("identifier").orderBy(*_EVENT_ORDER)),
    )
    cross_chunk_df = materialize(
        lagged_df.filter(is_leading_result & col("use").isNotNull()), "late-answers"
    )
    return (
        events_df.filter("is_answer")
        .unionByName(cross_chunk_df)
        .select("identifier", "use", "message")
    )


def _find_unmet_dependencies(calls_df: DataFrame) -> DataFrame:
    first_calls_df = calls_df.groupBy("identifier.conv_id", "identifier.id").agg(
        F.min("message.turn").alias("made_in")
    )
    dependencies_df = calls_df.select(
        "message.conv_id", "message", explode("depends_on").alias("id")
    )
    is_met = (col("made_in") <= col("message.turn")).eqNullSafe(True)
    unmet_df = join(
        dependencies_df, first_calls_df, ["conv_id", "id"], "left", JoinStrategy.SALTED
    ).filter(~is_met)
    return unmet_df.select("message", col("id").alias("unmet_id"))


def _serialize_exchange_column(exchange_col: Column) -> Column:
    @arrow_udf("struct<json: string, problems: array<string>>")
    def serialize_exchanges(exchanges: pa.Array) -> pa.Array:
        parse_schema = cache(parse)
        return pa.array(
            [
                _serialize_exchange(parse_schema, **exchange)
                for exchange in exchanges.to_pylist()
            ],
            _SERIALIZED_EXCHANGE_TYPE,
        )

    return serialize_exchanges(exchange_col)


def _serialize_exchange(
    parse_schema: Callable,
    content: dict,
    results: list[dict],
    tools: list[dict],
    unmet_ids: list[str],
) -> tuple[str, list[str]]:
    first_message = {"role": content["role"], "content": content["text"]}
    problems = []
    if content["role"] == "tool":
        first_message["tool_call_id"] = content["tool_call_id"]
        problems.append(f"orphan_result {canonical(content['tool_call_id'])}")

    calls = [call or _NULL_CALL for call in content["tool_calls"] or ()]
    index_by_id = {
        call["id"]: index
        for index, call in reversed(list(enumerate(calls)))
        if call["id"] is not None
    }
    problems += [
        f"unmet_dependency {canonical(dep_id)}"
        for dep_id in sorted(unmet_ids)
        if dep_id not in index_by_id
    ]
    sorted_indices = topological_sort(
        [
            {
                index_by_id[dep_id]
                for dep_id in call["depends_on"] or ()
                if dep_id in index_by_id
            }
            for call in calls
        ]
    )
    blocked_indices = sorted(set(range(len(calls))) - set(sorted_indices))
    problems += [
        f"dependency_cycle {canonical(calls[index]['id'])}" for index in blocked_indices
    ]

    result_texts = {result["position"]: result["text"] for result in results}
    schemas = {tool["name"]: tool["parameters"] for tool in tools}
    messages = [first_message]
    for index in sorted_indices + blocked_indices:
        call = calls[index]
        arguments, call_problems = _validate_arguments(
            call["arguments"], schemas.get(call["name"]), parse_schema
        )
        first_message.setdefault("tool_calls", []).append(
            {"id": call["id"], "name": call["name"], "arguments": arguments}
        )
        if index in result_texts:
            messages.append(
                {
                    "role": "tool",
                    "tool_call_id": call["id"],
                    "content": result_texts[index],
                }
            )
        else:
            call_problems.append(("missing_result", ""))
        problems += [
            f"{code} {canonical(call['id'])} {detail}".rstrip()
            for code, detail in call_problems
        ]
    return canonical(messages), problems


def _validate_arguments(
    arguments_json: str | None, schema: str | None, parse_schema: Callable
) -> tuple[object, list[tuple[str, str]]]:
    try:
        arguments = parse(arguments_json or "")
    except ValueError:
        return arguments_json, [("malformed_arguments", "")]
    if schema is None:
        return arguments, [("unknown_tool", "")]
    try:
        return arguments, [
            ("invalid_arguments", violation)
            for violation in iter_violations(arguments, parse_schema(schema))
        ]
    except (
        ValueError,
        TypeError,
        AttributeError,
        LookupError,
        ZeroDivisionError,
        RecursionError,
        re.error,
    ):
        return arguments, [("broken_schema", "")]
