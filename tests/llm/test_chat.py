"""Tests for chat formatting and role repair. All conversations are synthetic."""

import random
import re
from itertools import groupby, product

import pytest

from tests.llm.support import with_conflicting_columns
from tillwise.llm.chat import ChatTemplate, format_chats
from tillwise.llm.turn_automaton import END, ROLES, START, STATES, EditCosts, RoleRepair
from tillwise.sources.local import create_local_dataframe

COMPACT_TEMPLATE = ChatTemplate(
    opening="<{role}>", closing="</>", joint="+", markers="</>"
)
VALID_ROLE_SEQUENCE = re.compile("s?ua([ut]a)*")


def make_turns_df(spark, rows):
    return create_local_dataframe(
        spark, rows, "conv_id long, turn long, role string, text string"
    ).coalesce(2)


def brute_force_min_cost(roles: tuple, costs: EditCosts) -> int:
    """Return the minimum repair cost over all role assignments, merges, and insertions before or after any turn."""
    valid_costs = []
    insertions = ["", "u", "a", "ua"]
    for assigned in product(*[{role or "user", "user", "assistant"} for role in roles]):
        label_cost = sum(
            (costs.relabel if old else costs.assign)
            for old, new in zip(roles, assigned)
            if old != new
        )
        options = [
            [
                (inserted + role[0], costs.insert * len(inserted))
                for inserted in insertions
            ]
            for role in assigned
        ]
        for i in range(1, len(assigned)):
            options[i] += [("", costs.merge)] * (assigned[i] == assigned[i - 1])
        for edits in product(
            *options,
            [(inserted, costs.insert * len(inserted)) for inserted in insertions],
        ):
            if VALID_ROLE_SEQUENCE.fullmatch(
                "".join(role_codes for role_codes, _ in edits)
            ):
                valid_costs.append(label_cost + sum(cost for _, cost in edits))
    return min(valid_costs)


@pytest.mark.parametrize(
    "costs", [EditCosts(), EditCosts(merge=9, insert=7, relabel=2, assign=2)]
)
def test_repair_cost_matches_brute_force_minimum(costs):
    repair = RoleRepair(costs)
    for input_roles in (
        roles
        for length in (1, 2, 3)
        for roles in product((*ROLES, None), repeat=length)
    ):
        steps = repair.steps(
            [*input_roles, END], STATES.index(START), STATES.index(END)
        )
        assert sum(step.cost for step in steps) == brute_force_min_cost(
            input_roles, costs
        ), input_roles


def test_format_chats_returns_expected_text_edits_and_spans(spark):
    cases = {
        1: (
            [(0, "system", "s"), (2, "assistant", "é"), (1, " Human", "u")],
            "<system>s</><user>u</><assistant>é</>",
        ),
        2: (
            [(0, "user", "a"), (1, "user", "b"), (2, "assistant", None)],
            "<user>a+b</><assistant></>",
        ),
        3: ([(0, "user", "a</>"), (0, "user", "a</>")], "<user>a< /></><assistant></>"),
        4: ([(0, "assistant", "a")], "<user></><assistant>a</>"),
        5: ([(0, "user", "a"), (1, "user", "b")], "<user>a</><assistant>b</>"),
        None: ([(5, "alien", "b"), (None, None, "a")], "<user>a</><assistant>b</>"),
    }
    rows = [(conv_id, *turn) for conv_id, (turns, _) in cases.items() for turn in turns]
    turns_df = with_conflicting_columns(make_turns_df(spark, rows), "part", "chat")
    actual = {
        row.conv_id: row
        for row in format_chats(turns_df, template=COMPACT_TEMPLATE).collect()
    }
    assert {key: row.text for key, row in actual.items()} == {
        key: text for key, (_, text) in cases.items()
    }
    edits = [
        (
            actual[key].n_merged,
            actual[key].n_relabelled,
            actual[key].n_inserted,
            actual[key].cost,
        )
        for key in cases
    ]
    assert edits == [
        (0, 0, 0, 0),
        (1, 0, 0, 3),
        (0, 0, 1, 4),
        (0, 0, 1, 4),
        (0, 1, 0, 5),
        (0, 2, 0, 2),
    ]
    assert [actual[1].text[start:end] for start, end in actual[1].assistant_spans] == [
        "é</>"
    ]


def test_splitting_long_conversations_preserves_repair_cost(spark):
    rng = random.Random(9)
    lengths = {None: 150, 1: 4, 2: 5, 3: 16, 4: 17}
    rows = [
        (key, turn, rng.choice([*ROLES, None]), f"[{turn}]")
        for key in lengths
        for turn in range(lengths[key])
    ]
    unsplit = {
        row.conv_id: row
        for row in format_chats(
            make_turns_df(spark, rows), template=COMPACT_TEMPLATE
        ).collect()
    }
    split = format_chats(
        make_turns_df(spark, rows + rows[::7]), template=COMPACT_TEMPLATE, part_turns=4
    ).collect()
    for key, parts in groupby(
        sorted(split, key=lambda row: (row.conv_id or 0, row.part)),
        lambda row: row.conv_id,
    ):
        parts = list(parts)
        text = "".join(part.text for part in parts)
        assert (
            max(part.n_turns for part in parts) == 4
            and sum(part.cost for part in parts) == unsplit.pop(key).cost
        )
        assert re.fullmatch(
            r"(<\w+>[^<]*</>)+", text
        ) and VALID_ROLE_SEQUENCE.fullmatch("".join(re.findall(r"<(\w)", text)))
        assert re.findall(r"\d+", text) == list(map(str, range(lengths[key])))
    assert not unsplit


def test_handles_very_long_turn_and_empty_input(spark):
    (row,) = format_chats(
        make_turns_df(spark, [(1, 0, "user", "x" * 3_000_000)])
    ).collect()
    assert (
        row.text
        == f"<|im_start|>user\n{'x' * 3_000_000}<|im_end|>\n<|im_start|>assistant\n<|im_end|>\n"
    )
    assert format_chats(make_turns_df(spark, [])).collect() == []
