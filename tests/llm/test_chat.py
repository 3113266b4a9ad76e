"""Test that role repair yields valid conversations at minimum cost. All conversations are synthetic."""

import re
from itertools import combinations_with_replacement, groupby, product
from random import Random

import pytest
from pyspark.sql.functions import lit

from tests.comparison import collect_rows
from tidemark.llm import chat
from tidemark.llm.chat import (
    ASSISTANT,
    FINISH,
    START,
    SYSTEM,
    UNKNOWN,
    USER,
    EditCosts,
    ChatTemplate,
)

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
BRACKET_TEMPLATE = ChatTemplate("<{role[0]}>", "</>", "+")
VALID_CONVERSATION_PATTERN = r"(<s>[^<]*</>)?(<u>[^<]*</><a>[^<]*</>)+"


def brute_force_min_cost(roles, costs: EditCosts) -> float:
    """Return the minimum cost over all order-preserving alignments of turns to valid role sequences."""
    candidate_costs = []
    for system_prefix, num_pairs in product(([], [SYSTEM]), range(1, len(roles) + 1)):
        target_roles = system_prefix + [USER, ASSISTANT] * num_pairs
        for slots in combinations_with_replacement(
            range(len(target_roles)), len(roles)
        ):
            relabeled_roles = [
                role for role, slot in zip(roles, slots) if role != target_roles[slot]
            ]
            relabel_cost = sum(
                costs.label_unknown if r == UNKNOWN else costs.relabel
                for r in relabeled_roles
            )
            num_used_slots = len(set(slots))
            candidate_costs.append(
                relabel_cost
                + costs.merge * (len(roles) - num_used_slots)
                + costs.insert * (len(target_roles) - num_used_slots)
            )
    return min(candidate_costs)


@pytest.mark.parametrize(
    "costs", [EditCosts(), EditCosts(5, 1, 3, 1), EditCosts(2, 4, 1, 0)]
)
def test_repair_is_valid_and_min_cost_for_all_short_conversations(costs):
    repairer = chat.RoleRepairer(costs, BRACKET_TEMPLATE)
    for roles in (
        roles for length in (1, 2, 3, 4) for roles in product(range(4), repeat=length)
    ):
        turns = [{"role": role, "text": str(index)} for index, role in enumerate(roles)]
        text, *_, cost = repairer.render(turns, True, START, FINISH)
        assert re.fullmatch(
            VALID_CONVERSATION_PATTERN, text
        ) and cost == brute_force_min_cost(roles, costs)
        assert re.findall(r"\d", text) == [turn["text"] for turn in turns]


def test_renders_conversations_with_edge_case_rows(spark):
    rows = [
        *[
            (1, 0, "system", "s"),
            (1, 1, " Human ", "😀"),
            (1, 2, "user", "b"),
            (1, 3, "bot", "c"),
        ],
        *[(2, 5, "assistant", "y"), (2, 5, "user", "x"), (2, 5, "user", "x")],
        (2, None, "user", None),
        *[(None, 0, None, "p"), (None, 1, "tool", "q" * 100_000)],
    ]
    turns_df = spark.createDataFrame(rows, TURN_SCHEMA).withColumns(
        {"part": lit(9), "chat": lit(9)}
    )
    result = (
        chat.format_conversations(turns_df, template=BRACKET_TEMPLATE)
        .orderBy("conv_id")
        .collect()
    )
    assert [(row.conv_id, row.text, *row[4:]) for row in result] == [
        (None, f"<u>p</><a>{'q' * 100_000}</>", 2, 0, 2, 0, 1.0),
        (1, "<s>s</><u>😀+b</><a>c</>", 4, 1, 0, 0, 1.0),
        (2, "<u>x</><a>y</><u></><a></>", 3, 0, 0, 1, 2.0),
    ]
    assistant_texts = [
        [row.text[start:end] for start, end in row.assistant_spans]
        for row in result[1:]
    ]
    assert assistant_texts == [["c</>"], ["y</>"]]


def test_splitting_into_parts_preserves_min_repair_cost(spark):
    rng = Random(6)
    rows = [
        (
            conv_id,
            rng.choice([index, index, 7, -index * 10**9, None]),
            role,
            f"t{index}",
        )
        for conv_id, length in [(1, 60), (None, 9), (3, 4), (4, 5)]
        for index, role in enumerate(rng.choices([*chat.ROLES, None], k=length))
    ]
    turns_df = spark.createDataFrame(rows + rows[:5], TURN_SCHEMA)
    unsplit_rows = (
        chat.format_conversations(turns_df, template=BRACKET_TEMPLATE)
        .orderBy("conv_id")
        .collect()
    )
    split_df = chat.format_conversations(
        turns_df, template=BRACKET_TEMPLATE, turns_per_part=4
    )
    groups = groupby(
        split_df.orderBy("conv_id", "part").collect(), key=lambda row: row.conv_id
    )
    for expected, parts in zip(
        unsplit_rows, [list(parts) for _, parts in groups], strict=True
    ):
        text = "".join(part.text for part in parts)
        assert (
            re.fullmatch(VALID_CONVERSATION_PATTERN, text)
            and max(part.n_turns for part in parts) <= 4
        )
        assert re.findall(r"t\d+", text) == re.findall(r"t\d+", expected.text)
        assert sum(part.cost for part in parts) == expected.cost


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_rows(chat.format_conversations(spark.createDataFrame([], TURN_SCHEMA)))
        == []
    )
