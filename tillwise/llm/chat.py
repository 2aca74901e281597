"""Format chat logs as training text after applying a minimum-cost repair to their role sequence.

Conversations are processed in parts of bounded length, and nearly all fit in one. For longer conversations, each part
is reduced to a small matrix of transition costs between automaton states. Combining these matrices with bounded fan-in
determines the state at every part boundary, so parts can be repaired independently at the minimum total cost.
"""

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tillwise.llm.expressions import text_or_empty
from tillwise.llm.joins import broadcast_if_small
from tillwise.llm.turn_automaton import (
    END,
    ROLES,
    START,
    STATES,
    EditCosts,
    RoleRepair,
    min_plus_product,
    find_min_cost_path,
)
from tillwise.operators.ordering import with_running_sums
from tillwise.sources.scratch import materialize

ROLE_ALIASES = {role: role for role in ROLES} | {
    "developer": "system",
    "human": "user",
    "bot": "assistant",
    "gpt": "assistant",
    "model": "assistant",
    "function": "tool",
}

_FORMATTED_SCHEMA = (
    "text string, roles array<string>, assistant_spans array<struct<start: long, end: long>>, "
    "n_turns long, n_merged long, n_relabelled long, n_inserted long, cost long"
)
_FULL_CHAT_STATES = {"first": STATES.index(START), "last": STATES.index(END)}


@dataclass(frozen=True)
class ChatTemplate:
    """Template for rendering turns, ChatML by default. Text matching `markers` is escaped by inserting a space."""

    opening: str = "<|im_start|>{role}\n"
    closing: str = "<|im_end|>\n"
    joint: str = "\n\n"
    markers: str = r"<\|im_(?:start|end)\|>"


DEFAULT_COSTS = EditCosts()
CHATML = ChatTemplate()


def format_chats(
    turns_df: DataFrame,
    costs: EditCosts = DEFAULT_COSTS,
    template: ChatTemplate = CHATML,
    part_turns: int = 1000,
) -> DataFrame:
    """Repair and format conversations, returning one row per `conv_id` and `part` of up to `part_turns` turns.

    Concatenating `text` in part order gives the full conversation. `roles` lists the roles of the turns that start in
    the part, and `assistant_spans` holds the spans to train on, as code point offsets. `n_turns`, `n_merged`,
    `n_relabelled`, `n_inserted` and `cost` are repair metrics. The repair never drops text.

    Turns are sorted by `turn` (nulls first), role and text, and deduplicated on those columns. Null text is treated as
    empty, null or unknown roles are inferred, and rows with a null `conv_id` form a single conversation.
    Empty input returns no rows, and other columns are ignored.
    """
    if part_turns < 2:
        raise ValueError("A part must hold at least two turns")
    repair = RoleRepair(costs)
    role_map = F.create_map(
        *[F.lit(name) for pair in ROLE_ALIASES.items() for name in pair]
    )
    role = role_map[F.lower(F.trim(text_or_empty("role")))]
    normalised_df = turns_df.select(
        F.struct("conv_id").alias("chat"),
        "turn",
        role.alias("role"),
        text_or_empty("text").alias("text"),
    )

    long_chat_counts_df = broadcast_if_small(
        normalised_df.groupBy("chat").count().where(F.col("count") > part_turns)
    )
    short_chats_df = _group_into_parts(
        normalised_df.join(long_chat_counts_df, "chat", "left_anti").withColumn(
            "part", F.lit(0).cast("long")
        )
    )
    parts_df = short_chats_df.withColumns(
        {name: F.lit(state) for name, state in _FULL_CHAT_STATES.items()}
    )
    if max_turns := long_chat_counts_df.agg(F.max("count")).first()[0]:
        long_chats_df = normalised_df.join(long_chat_counts_df, "chat", "left_semi")
        parts_df = parts_df.unionByName(
            _split_long_chats(
                long_chats_df, repair, part_turns, math.ceil(max_turns / part_turns)
            )
        )

    result_type = to_arrow_type(StructType.fromDDL(_FORMATTED_SCHEMA))

    @F.arrow_udf(_FORMATTED_SCHEMA)
    def format_parts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(
                [_render(repair, template, **part) for part in batch.to_pylist()],
                result_type,
            )

    formatted_df = parts_df.select(
        "chat.conv_id",
        "part",
        format_parts(F.struct("turns", "first", "last")).alias("result"),
    )
    return formatted_df.select("conv_id", "part", "result.*")


def _group_into_parts(turns_df: DataFrame) -> DataFrame:
    turns = F.sort_array(F.collect_set(F.struct("turn", "role", "text")))
    return turns_df.groupBy("chat", "part").agg(turns.alias("turns"))


def _split_long_chats(
    turns_df: DataFrame, repair: RoleRepair, part_turns: int, max_parts: int
) -> DataFrame:
    """Split long conversations into parts, each with the required start and end states for its repair."""
    numbered_df = with_running_sums(
        turns_df.distinct().withColumn("n", F.lit(1)),
        ["turn", "role", "text"],
        ["n"],
        by=["chat"],
    )
    assigned_df = materialize(
        numbered_df.withColumn("part", F.floor((F.col("running_n") - 1) / part_turns))
    )

    @F.udf("array<double>", useArrow=True)
    def compute_cost_matrix(roles: list[str | None], is_final: bool) -> list[float]:
        return (
            min_plus_product(repair.matrices([*roles, END] if is_final else roles))
            .ravel()
            .tolist()
        )

    roles = _collect_list_ordered("running_n", "role")
    is_final = F.max("running_n") == F.max("total_n")
    part_costs_df = assigned_df.groupBy("chat", "part").agg(
        compute_cost_matrix(roles, is_final).alias("matrix")
    )
    return _group_into_parts(assigned_df).join(
        _resolve_boundary_states(part_costs_df, max_parts, part_turns), ["chat", "part"]
    )


def _resolve_boundary_states(
    part_costs_df: DataFrame, max_parts: int, fan_in: int
) -> DataFrame:
    """Return the `first` and `last` state of each part by recursively combining runs of `fan_in` parts."""

    def to_square_matrices(matrices: list[list[float]]) -> np.ndarray:
        return np.stack(matrices).reshape(-1, len(STATES), len(STATES))

    run_id = F.floor(F.col("part") / fan_in).alias("run")
    runs_df = materialize(
        part_costs_df.groupBy("chat", run_id).agg(
            _collect_list_ordered("part", "matrix").alias("matrices")
        )
    )
    runs_df = runs_df.withColumnRenamed("run", "part")
    if max_parts > fan_in:
        combine_udf = F.udf(
            lambda matrices: min_plus_product(to_square_matrices(matrices))
            .ravel()
            .tolist(),
            "array<double>",
            useArrow=True,
        )
        parent_states_df = _resolve_boundary_states(
            runs_df.withColumn("matrix", combine_udf("matrices")),
            math.ceil(max_parts / fan_in),
            fan_in,
        )
        runs_df = runs_df.join(parent_states_df, ["chat", "part"])
    else:
        runs_df = runs_df.withColumns(
            {name: F.lit(state) for name, state in _FULL_CHAT_STATES.items()}
        )
    path_udf = F.udf(
        lambda matrices, *endpoints: find_min_cost_path(
            to_square_matrices(matrices), *endpoints
        ),
        "array<int>",
        useArrow=True,
    )
    states_df = runs_df.select(
        "chat", "part", path_udf("matrices", "first", "last").alias("states")
    )
    transitions_df = states_df.select(
        "*", F.posexplode(F.slice("states", 2, fan_in)).alias("place", "last")
    )
    part = F.col("part") * fan_in + F.col("place")
    first = F.col("states")[F.col("place")]
    return transitions_df.select(
        "chat", part.alias("part"), first.alias("first"), "last"
    )


def _collect_list_ordered(order_col: str, value_col: str) -> Column:
    return F.sort_array(F.collect_list(F.struct(order_col, value_col)))[value_col]


def _render(
    repair: RoleRepair, template: ChatTemplate, turns: list[dict], first: int, last: int
) -> dict:
    """Repair and render one part. A turn stays open until the next starts, as the next part may merge text into it."""
    input_roles = [turn["role"] for turn in turns] + [END] * (STATES[last] == END)
    escaped_texts = [
        re.sub(
            template.markers,
            lambda marker: f"{marker[0][0]} {marker[0][1:]}",
            turn["text"],
        )
        for turn in turns
    ]
    steps = repair.steps(input_roles, first, last)

    segments = [[STATES[first], ""]]
    for step, text in zip(steps, [*escaped_texts, ""]):
        for role in () if step.is_merged else (*step.inserted, step.role):
            if segments[-1][0] != START:
                segments[-1][1] += template.closing
            segments.append([role, ""])
        segments[-1][1] += template.joint * step.is_merged + text

    rendered, spans = "", []
    for index, (role, text) in enumerate(segments):
        if index and role != END:
            rendered += template.opening.format(role=role)
        if role == "assistant":
            spans.append({"start": len(rendered), "end": len(rendered) + len(text)})
        rendered += text
    return {
        "text": rendered,
        "roles": [role for role, _ in segments[1:] if role != END],
        "assistant_spans": spans,
        "n_turns": len(turns),
        "n_merged": sum(step.is_merged for step in steps),
        "n_relabelled": sum(
            step.role != role for step, role in zip(steps, input_roles)
        ),
        "n_inserted": sum(len(step.inserted) for step in steps),
        "cost": sum(step.cost for step in steps),
    }
