"""Chat formatting with minimum-cost role repair.

A valid conversation has an optional system turn followed by alternating user and assistant turns,
ending with the assistant. A state machine accepts exactly these sequences. Dynamic programming over
its states finds the minimum-cost edits that make any sequence valid: merging a turn into the
previous one, relabelling it, or inserting empty turns. No text is ever dropped. The result is
rendered as ChatML.

Long conversations are split into parts. Each part is summarised as a state-to-state cost matrix,
and the matrices are combined by tree reduction. The repair is therefore globally optimal even
though no task holds the whole conversation.

Turns are ordered by ``turn`` with nulls last, breaking ties by role and then by hash. Rows are
deduplicated on id, turn, role and text. Role matching ignores case and surrounding spaces; a null
or unknown role is assigned whichever role fits. Null text is treated as empty. Rows with a null id
form one conversation. Other columns are ignored, and empty input produces an empty result.
"""

from collections import Counter
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bool_or,
    call_function,
    coalesce,
    col,
    collect_list,
    collect_set,
    create_map,
    get,
    inline,
    isnull,
    lit,
    lower,
    make_valid_utf8,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    trim,
    try_element_at,
    xxhash64,
    zeroifnull,
)

from tidemark.llm.batches import batched_udf
from tidemark.llm.corpus import LONG_MAX, checkpoint
from tidemark.operators.folds import total
from tidemark.operators.running import with_running_aggregates

Segment = tuple[str, int | None]
"""Rendered text, and the role that produces it, if any."""

ROLES = ("system", "user", "assistant")
ROLE_ALIASES = {"human": "user", "bot": "assistant", "model": "assistant"}
TURNS_PER_PART = 512

# A state is the role of the most recent turn, or START or FINISH.
SYSTEM, USER, ASSISTANT, START, FINISH = STATES = range(5)
ALLOWED_TRANSITIONS = {
    START: (SYSTEM, USER),
    SYSTEM: (USER,),
    USER: (ASSISTANT,),
    ASSISTANT: (USER, FINISH),
}

# Input symbols in addition to the roles: a turn with an unknown role, and end of conversation.
UNKNOWN, CLOSE = 3, 4

_EDIT_COUNT_COLUMNS = ("n_merged", "n_relabelled", "n_inserted")
_RENDERED_SCHEMA = f"""text string, assistant_spans array<struct<start: long, end: long>>, n_turns int,
    {', '.join(f'{name} int' for name in _EDIT_COUNT_COLUMNS)}, cost double"""


class EditCosts(NamedTuple):
    """Cost of each edit. Relabelling costs the most because it attributes text to another role."""

    merge: float = 1.0
    insert: float = 2.0
    relabel: float = 3.0
    label_unknown: float = 0.5


class ChatTemplate(NamedTuple):
    opening: str = "<|im_start|>{role}\n"
    closing: str = "<|im_end|>\n"
    between_merged: str = "\n\n"


class Transition(NamedTuple):
    """The cost and edits of the state transition for one turn."""

    cost: float
    inserted: tuple[int, ...]
    merges: bool


class RoleRepairer:
    """State machine holding the minimum-cost transition for each input symbol and state pair."""

    def __init__(self, costs: EditCosts, template: ChatTemplate):
        self.template = template
        self.moves: dict[tuple[int, int, int], Transition] = {}
        self.costs = np.full((CLOSE + 1, len(STATES), len(STATES)), np.inf)
        for source in ALLOWED_TRANSITIONS:
            insertions, merge = _find_min_insertions(source).items(), Transition(
                costs.merge, (), True
            )
            candidates = {
                state: Transition(costs.insert * len(roles), roles, False)
                for state, roles in insertions
            }
            candidates[source] = min(candidates.get(source, merge), merge)
            for target, transition in candidates.items():
                for symbol in [CLOSE] if target == FINISH else range(CLOSE):
                    label_cost = {target: 0, UNKNOWN: costs.label_unknown}.get(
                        symbol, costs.relabel
                    )
                    self.moves[symbol, source, target] = transition._replace(
                        cost=transition.cost + label_cost
                    )
                    self.costs[symbol, source, target] = transition.cost + label_cost

    def transfer(self, roles: list[int], is_last: bool) -> list[list[float]]:
        """Return a part's matrix of minimum costs from each entry state to each exit state."""
        return _min_plus_product(self.costs[roles + [CLOSE] * is_last])

    def render(self, turns: list[dict], is_last: bool, entry: int, leave: int) -> tuple:
        """Repair and render a part that starts in state ``entry`` and ends in state ``leave``.

        A turn's closing tag is emitted by the next turn or by the end of the conversation.
        """
        inputs = [(turn["role"], turn["text"]) for turn in turns] + [
            (CLOSE, "")
        ] * is_last
        path = _viterbi_path(self.costs[[symbol for symbol, _ in inputs]], entry, leave)
        segments, edit_counts, cost = [], Counter(), 0.0
        for (symbol, text), source, target in zip(inputs, path, path[1:]):
            transition = self.moves[symbol, source, target]
            if transition.merges:
                segments.append((self.template.between_merged, source))
            else:
                segments += self._change_of_speaker(source, transition.inserted, target)
            segments.append((text, target))
            cost += transition.cost
            edit_counts["n_merged"] += transition.merges
            edit_counts["n_relabelled"] += symbol not in (target, CLOSE)
            edit_counts["n_inserted"] += len(transition.inserted)
        rendered = "".join(text for text, _ in segments)
        return (
            rendered,
            _find_assistant_spans(segments),
            len(turns),
            *map(edit_counts.get, _EDIT_COUNT_COLUMNS),
            cost,
        )

    def _change_of_speaker(
        self, source: int, inserted: Sequence[int], target: int
    ) -> list[Segment]:
        opening, closing, _ = self.template
        segments = [] if source == START else [(closing, source)]
        segments += [
            (opening.format(role=ROLES[role]) + closing, None) for role in inserted
        ]
        return (
            segments
            if target == FINISH
            else [*segments, (opening.format(role=ROLES[target]), None)]
        )


def format_conversations(
    turns: DataFrame,
    costs: EditCosts = EditCosts(),
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Repair and render conversations, returning one row per ``conv_id`` and ``part``.

    ``turns`` must have the columns ``conv_id``, ``turn``, ``role`` and ``text``.

    Concatenating the ``text`` of each part in order gives the rendered conversation.
    ``assistant_spans`` holds the code point ranges of ``text`` to train on. ``n_turns`` counts the
    input turns, and ``n_merged``, ``n_relabelled``, ``n_inserted`` and ``cost`` describe the repair.
    """
    if turns_per_part < 2:
        raise ValueError("a part must hold at least two turns")
    repairer = RoleRepairer(costs, template)
    normalised_turns = _normalise_turns(turns)
    turn_counts = normalised_turns.groupBy("chat").count()
    long_chats = checkpoint(
        turn_counts.filter(col("count") > turns_per_part).select("chat")
    )

    single_part_columns = {"part": lit(0).cast("long"), "is_last": lit(True)}
    parts = _collect_turns(
        normalised_turns.join(long_chats, "chat", "left_anti").withColumns(
            single_part_columns
        )
    )
    parts = parts.withColumns({"entry": lit(START), "leave": lit(FINISH)})
    if not long_chats.isEmpty():
        long_chat_turns = checkpoint(
            normalised_turns.join(long_chats, "chat", "left_semi").distinct()
        )
        long_chat_parts = checkpoint(
            _collect_turns(_split_into_parts(long_chat_turns, turns_per_part))
        )
        cost_matrix = batched_udf(repairer.transfer, "array<array<double>>")(
            "turns.role", "is_last"
        )
        part_costs = long_chat_parts.select("chat", "part", cost_matrix.alias("costs"))
        boundary_states = _compute_boundary_states(part_costs, turns_per_part)
        parts = parts.unionByName(
            long_chat_parts.join(boundary_states, ["chat", "part"])
        )

    rendered = batched_udf(repairer.render, _RENDERED_SCHEMA)(
        "turns", "is_last", "entry", "leave"
    )
    result = parts.select("chat.conv_id", "part", rendered.alias("rendered"))
    return result.select("conv_id", "part", "rendered.*")


def _normalise_turns(turns: DataFrame) -> DataFrame:
    """Normalise turns to non-null columns, wrapping the id in ``chat`` as a null-safe join key."""
    canonical_roles = {**dict(zip(ROLES, ROLES)), **ROLE_ALIASES}
    role_ids = create_map(
        *(
            lit(x)
            for name in canonical_roles
            for x in (name, ROLES.index(canonical_roles[name]))
        )
    )
    role = coalesce(try_element_at(role_ids, lower(trim("role"))), lit(UNKNOWN))
    digest = shiftrightunsigned(xxhash64("role", isnull("text"), "text"), 4)
    return turns.select(
        struct("conv_id").alias("chat"),
        coalesce(col("turn").cast("long"), lit(LONG_MAX)).alias("turn"),
        (shiftleft(role.cast("long"), 60) + digest).alias("tie"),
        role.alias("role"),
        make_valid_utf8(coalesce("text", lit(""))).alias("text"),
    )


def _collect_turns(turns: DataFrame) -> DataFrame:
    sorted_turns = sort_array(collect_set(struct("turn", "tie", "role", "text")))
    grouped = turns.groupBy("chat", "part")
    return grouped.agg(sorted_turns.alias("turns"), bool_or("is_last").alias("is_last"))


def _split_into_parts(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Assign turns to parts with a chunked running count, which also handles skew on ``turn``."""
    chunk_keys = [
        *(shiftright("turn", bits) for bits in (28, 14, 0)),
        shiftright("tie", 46),
    ]
    row_count = total(lit(1))
    numbered_turns = with_running_aggregates(
        turns,
        keys=["chat"],
        chunks=chunk_keys,
        order=["tie"],
        before={"done": row_count},
        after={"due": row_count},
    )
    part = call_function("div", zeroifnull("done"), lit(turns_per_part))
    return numbered_turns.withColumns({"part": part, "is_last": isnull("due")})


def _compute_boundary_states(parts: DataFrame, fan_in: int) -> DataFrame:
    """Compute each part's entry and exit states on its conversation's minimum-cost repair path."""
    parts = checkpoint(parts)
    if parts.filter(col("part") > 0).isEmpty():
        return parts.drop("costs").withColumns(
            {"entry": lit(START), "leave": lit(FINISH)}
        )
    groups = parts.groupBy(
        "chat", call_function("div", "part", lit(fan_in)).alias("part")
    ).agg(sort_array(collect_list(struct("part", "costs")))["costs"].alias("costs"))
    min_plus_udf = batched_udf(_min_plus_product, "array<array<double>>")
    group_states = _compute_boundary_states(
        groups.withColumn("costs", min_plus_udf("costs")), fan_in
    )
    path = batched_udf(_viterbi_path, "array<int>")("costs", "entry", "leave")
    paths = groups.join(group_states, ["chat", "part"]).select(
        "chat", "part", path.alias("path")
    )
    part_states = transform(
        sequence(lit(0), size("path") - 2),
        lambda i: struct(col("part") * fan_in + i, get("path", i), get("path", i + 1)),
    )
    return paths.select("chat", inline(part_states).alias("part", "entry", "leave"))


def _find_min_insertions(source: int) -> dict[int, tuple[int, ...]]:
    """Map each state reachable from ``source`` to the shortest run of empty turns to insert."""
    insertions = {}
    frontier = [(state, ()) for state in ALLOWED_TRANSITIONS[source]]
    for state, inserted in frontier:
        if state not in insertions:
            insertions[state] = inserted
            frontier += [
                (next_state, (*inserted, state))
                for next_state in ALLOWED_TRANSITIONS.get(state, ())
            ]
    return insertions


def _min_plus_product(matrices: Sequence) -> list[list[float]]:
    """Return the min-plus matrix product, the minimum total cost of applying the steps in order."""
    return reduce(
        lambda a, b: (a[:, :, None] + b).min(axis=1), np.asarray(matrices)
    ).tolist()


def _viterbi_path(matrices: Sequence, entry: int, leave: int) -> list[int]:
    """Return the minimum-cost (Viterbi) state path from ``entry`` to ``leave``, inclusive."""
    min_costs = np.where(np.arange(len(STATES)) == entry, 0, np.inf)
    backpointers = []
    for matrix in np.asarray(matrices):
        candidate_costs = min_costs[:, None] + matrix
        backpointers.append(candidate_costs.argmin(axis=0))
        min_costs = candidate_costs.min(axis=0)
    path = [leave]
    for predecessors in reversed(backpointers):
        path.append(int(predecessors[path[-1]]))
    return path[::-1]


def _find_assistant_spans(segments: Sequence[Segment]) -> list[tuple[int, int]]:
    """Return the spans of assistant text, including closing tags.

    Inserted turns are excluded so that the model is not trained on them.
    """
    spans, position = [], 0
    for text, role in segments:
        if role == ASSISTANT and text:
            start = spans.pop()[0] if spans and spans[-1][1] == position else position
            spans.append((start, position + len(text)))
        position += len(text)
    return spans
