"""Format chat logs with tool calls for training, using only built-in DataFrame operations.

A log has one row per message: ``conv_id``, ``turn``, ``role``, ``text``, ``tool_calls`` and, for
the ``tool`` role, the ``tool_call_id`` it responds to. Results are logged on arrival, so they may
be out of order, late, duplicated or missing.

Messages are sorted topologically under three constraints: turns stay in order, a call follows the
calls in its ``depends_on``, and a result follows its call. No step needs a whole conversation in
one task: calls and results are joined on call ID, and very large conversations are numbered in
slices and serialised in parts.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverlake.llm.json_schema import JsonSchema, find_violations
from coverlake.operators.joins import join_null_safe, materialize_lookup
from coverlake.operators.running import add_running_totals, slice_by_order
from coverlake.operators.skew import find_hot_keys
from coverlake.sources.scratch import materialize

TOOL_CALLS_TYPE = (
    "array<struct<id string, name string, arguments string, depends_on array<string>>>"
)
RESULT_ROLE = "tool"

_LOG_COLUMNS = ("conv_id", "turn", "role", "text", "tool_calls", "tool_call_id")
_CONVERSATION_KEY = ["conv_id"]
_CALL_KEY = ["conv_id", "call_id"]
_SORT_COLUMNS = ["anchor", "rank", "place"]


class Chats(NamedTuple):
    """Conversations with tool calls linked to their results, plus any validation problems.

    ``messages`` has ``conv_id``, a zero-based ``position``, ``n_calls`` and ``message`` as JSON.
    ``problems`` has ``conv_id``, ``call_id`` and ``problem``.
    """

    messages: DataFrame
    problems: DataFrame


def link_tool_calls(log: DataFrame, tool_schemas: Mapping[str, JsonSchema]) -> Chats:
    """Link, order, validate and serialise messages, given the argument schema of each tool.

    The JSON is canonical: keys are sorted recursively, null fields are omitted and no whitespace is
    added. Exact duplicate rows are removed; no other message is dropped. An unmatched result stays
    at its turn, calls in a cycle come last in their message, and non-JSON arguments stay as text;
    each of these is reported as a problem. A reused call ID resolves to its first call. Null turns
    sort first, ties are broken by message hash, and a null ``conv_id`` is treated as a regular
    conversation. Extra columns are ignored.
    """
    messages = _deduplicate_messages(
        log.select(*_LOG_COLUMNS)
        .withColumn(
            "place", F.struct("turn", F.xxhash64(F.to_json(F.struct("*"))).alias("tie"))
        )
        .withColumn("sorted", sort_calls(F.array_compact("tool_calls")))
        .withColumn("tool_calls", F.concat("sorted.ready", "sorted.waiting"))
        .withColumn("acyclic_calls", F.size("sorted.ready"))
        .drop("sorted")
    )
    calls = messages.select(
        "*", F.posexplode("tool_calls").alias("rank", "call")
    ).select(
        "conv_id",
        F.col("call.id").alias("call_id"),
        "place",
        "rank",
        "call",
        "acyclic_calls",
    )
    is_result = F.col("role").eqNullSafe(RESULT_ROLE)
    results = messages.filter(is_result).withColumn("call_id", F.col("tool_call_id"))
    call_stats = materialize(_group_by_call_id(calls, results))

    first_calls = call_stats.dropna(subset=["call_id", "first_call"]).select(
        *_CALL_KEY, "first_call"
    )
    linked_results = join_null_safe(
        results, first_calls.hint("shuffle_hash"), _CALL_KEY, "left"
    )
    sortable = linked_results.unionByName(
        messages.filter(~is_result), allowMissingColumns=True
    ).select(
        "conv_id",
        F.coalesce("first_call.place", "place").alias("anchor"),
        "first_call.rank",
        "place",
        F.nvl(F.array_size("tool_calls"), F.lit(0)).alias("n_calls"),
        _canonical_message().alias("message"),
        F.lit(1).cast("long").alias("one"),
    )
    sliced = slice_by_order(
        sortable,
        find_hot_keys(messages, _CONVERSATION_KEY),
        _CONVERSATION_KEY,
        _SORT_COLUMNS,
    )
    numbered = add_running_totals(
        sliced, _CONVERSATION_KEY, _SORT_COLUMNS, ["one"]
    ).select(
        "conv_id", (F.col("one_through") - 1).alias("position"), "n_calls", "message"
    )
    return Chats(
        numbered,
        _validate_calls(calls, tool_schemas).union(_validate_links(call_stats)),
    )


def serialise_chats(chats: Chats, messages_per_part: int = 256) -> DataFrame:
    """Return one ``json`` record per conversation, or per ``part`` of a long conversation.

    Each part lists its conversation's distinct ``problems``; ``is_valid`` means there are none.
    """
    sorted_messages = F.sort_array(
        F.collect_list(F.struct("position", "message"))
    ).message
    record = F.concat(
        F.lit('{"messages":['), F.array_join(sorted_messages, ","), F.lit("]}")
    )
    part = F.floor(F.col("position") / messages_per_part).alias("part")
    parts = chats.messages.groupBy("conv_id", part).agg(
        F.count("*").alias("n_messages"),
        F.sum("n_calls").alias("n_calls"),
        record.alias("json"),
    )
    problems = chats.problems.groupBy("conv_id").agg(
        F.collect_set("problem").alias("problems")
    )
    return join_null_safe(
        parts, materialize_lookup(problems), _CONVERSATION_KEY, "left"
    ).withColumns(
        {
            "problems": F.sort_array(F.nvl("problems", F.array())),
            "is_valid": F.isnull("problems"),
        }
    )


def sort_calls(calls: Column) -> Column:
    """Topologically sort a message's calls with Kahn's algorithm into ``ready`` and ``waiting``.

    Each step moves unblocked calls to ``ready``. Calls left in ``waiting`` depend on a cycle.
    """

    def move_ready_calls(state: Column, _: Column) -> Column:
        def is_blocked(call: Column) -> Column:
            return F.arrays_overlap(call.depends_on, state.waiting.id).eqNullSafe(True)

        ready = F.concat(
            state.ready, F.filter(state.waiting, lambda call: ~is_blocked(call))
        )
        return F.struct(
            ready.alias("ready"), F.filter(state.waiting, is_blocked).alias("waiting")
        )

    initial_state = F.struct(
        F.slice(calls, 1, 0).alias("ready"), calls.alias("waiting")
    )
    return F.aggregate(calls, initial_state, move_ready_calls)


def _deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Deduplicate and materialize messages, comparing ``place`` (turn and hash) instead of text."""
    key = [*_CONVERSATION_KEY, "place"]
    materialized = materialize(
        messages.withColumn("row", F.monotonically_increasing_id())
    )
    row_bounds = materialized.groupBy(key).agg(
        F.min("row").alias("first_row"), F.max("row").alias("last_row")
    )
    duplicates = materialize_lookup(
        row_bounds.filter(F.col("first_row") < F.col("last_row"))
    )
    if duplicates.isEmpty():
        return materialized.drop("row")
    is_first = F.col("row") == F.nvl("first_row", "row")
    deduplicated = join_null_safe(materialized, duplicates, key, "left").filter(
        is_first
    )
    return materialize(deduplicated.select(messages.columns))


def _group_by_call_id(calls: DataFrame, results: DataFrame) -> DataFrame:
    """Aggregate all uses of a call ID into one row, so duplicate IDs can't cause join fan-out."""
    call_refs = calls.select(
        *_CALL_KEY, F.struct("place", "rank", "call.name").alias("made")
    )
    result_refs = results.select(*_CALL_KEY, F.lit(True).alias("answered"))
    dependency_refs = calls.select(
        "conv_id",
        F.explode("call.depends_on").alias("call_id"),
        F.col("place").alias("needed"),
    )
    return (
        call_refs.unionByName(result_refs, allowMissingColumns=True)
        .unionByName(dependency_refs, allowMissingColumns=True)
        .groupBy(_CALL_KEY)
        .agg(
            F.min("made").alias("first_call"),
            F.min("needed").alias("first_need"),
            F.count_if(F.isnotnull("made") & F.isnotnull("call_id")).alias("calls"),
            F.count("answered").alias("results"),
        )
    )


def _matching_names(conditions: Mapping[str, Column]) -> Column:
    return F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in conditions.items()))
    )


def _validate_links(call_stats: DataFrame) -> DataFrame:
    n_calls = F.col("calls")
    n_results = F.col("results")
    problems = {
        "repeated call": n_calls > 1,
        "no result": (n_calls > 0) & (n_results == 0),
        "repeated result": (n_calls > 0) & (n_results > 1),
        "result without call": (n_calls == 0) & (n_results > 0),
        "unknown dependency": (n_calls == 0) & F.isnotnull("first_need"),
        "dependency called later": F.col("first_need") < F.col("first_call.place"),
    }
    return call_stats.select(
        *_CALL_KEY, F.explode(_matching_names(problems)).alias("problem")
    )


def _validate_calls(
    calls: DataFrame, tool_schemas: Mapping[str, JsonSchema]
) -> DataFrame:
    tool, violations = F.col("call.name"), F.array()
    for name, schema in tool_schemas.items():
        violations = F.when(
            tool == name, find_violations(F.col("parsed"), schema, name)
        ).otherwise(violations)
    problems = {
        "no identifier": F.isnull("call_id"),
        "unknown tool": ~tool.isin(list(tool_schemas)).eqNullSafe(True),
        "malformed arguments": F.isnull("parsed"),
        "dependency cycle": F.col("rank") >= F.col("acyclic_calls"),
    }
    return calls.withColumn("parsed", F.try_parse_json("call.arguments")).select(
        *_CALL_KEY,
        F.explode(F.concat(_matching_names(problems), violations)).alias("problem")
    )


def _canonical_message() -> Column:
    """Build a message's canonical JSON. Fields are listed alphabetically; variants sort their keys."""

    def null_if_empty(array: Column) -> Column:
        return F.when(F.size(array) > 0, array)

    def normalize_call(call: Column) -> Column:
        arguments = F.coalesce(
            F.try_parse_json(call.arguments), call.arguments.cast("variant")
        )
        return F.struct(
            arguments.alias("arguments"),
            F.sort_array(F.array_distinct(null_if_empty(call.depends_on))).alias(
                "depends_on"
            ),
            call.id.alias("id"),
            call["name"].alias("name"),
        )

    message = F.struct(
        F.col("text").alias("content"),
        "first_call.name",
        "role",
        "tool_call_id",
        F.transform(null_if_empty(F.col("tool_calls")), normalize_call).alias(
            "tool_calls"
        ),
    )
    return F.to_json(message, {"ignoreNullFields": "true"})
