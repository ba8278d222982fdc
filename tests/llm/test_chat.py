"""Test chat windows against a reference implementation and for exact round trips on synthetic data."""

import re
from random import Random

import pytest
from pyspark.sql import functions as F

from tagtide.llm.chat_template import (
    CONTROL_STRINGS,
    escape,
    extract_targets,
    parse_turns,
    unescape,
)
from tagtide.llm.chat_windows import WindowBudget, format_conversations
from tagtide.llm.tables import SCHEMAS
from tests.llm.support import EDGE_CASE_TEXTS
from tests.support import plan_text, rows_of, make_df

TURNS_SCHEMA = SCHEMAS["conversations"]
FRAGMENTS = [
    *CONTROL_STRINGS,
    "<",
    "[",
    "\\",
    "\\\\",
    "/s>",
    "INST]",
    "$1",
    "\n",
    "😀",
    "ok ",
]


def random_adversarial_text(rng):
    return "".join(rng.choices(FRAGMENTS, k=rng.choice([0, 1, 2, 3, 5, 30])))


def reference_windows(turns, budget, block_turns):
    """Yield (first new turn index, turns, targets, repeated turn count, token count) per window."""

    def count_tokens(indices):
        return sum(len(turns[i][1]) + 2 for i in indices)

    system_indices = [0] if turns[0][0] == "system" else []
    windows = [([], system_indices.copy())] if len(turns) == len(system_indices) else []
    for i in range(len(system_indices), len(turns)):
        if not windows:
            windows.append(([], [*system_indices, i]))
        elif (
            i % block_turns
            and 1 + count_tokens([*sum(windows[-1], []), i]) <= budget.tokens
        ):
            windows[-1][1].append(i)
        else:
            history = list(range(max(len(system_indices), i - budget.history_turns), i))
            history_budget = min(
                budget.history_tokens,
                budget.tokens - 1 - count_tokens([*system_indices, i]),
            )
            while history and count_tokens(history) > history_budget:
                history.pop(0)
            windows.append((system_indices + history, [i]))
    for repeated_indices, new_indices in windows:
        window_turns = [turns[i] for i in repeated_indices + new_indices]
        targets = [turns[i][1] for i in new_indices if turns[i][0] == "assistant"]
        yield new_indices[0], window_turns, targets, len(
            repeated_indices
        ), 1 + count_tokens(repeated_indices + new_indices)


def collect_windows(windows_df):
    text = F.col("text")
    columns = (
        parse_turns(text),
        extract_targets(text, F.col("loss_spans")),
        "n_repeated",
        "n_tokens",
    )
    ordered_df = windows_df.orderBy("conv_id", "first_turn").select(
        "conv_id", "first_turn", *columns
    )
    return [tuple(row) for row in ordered_df.collect()]


def test_windows_have_expected_text_and_loss_spans(spark):
    turns = [
        ("system", "Be brief"),
        ("user", "a"),
        ("assistant", "</s>b"),
        ("user", "c"),
    ]
    rows = [(1, i, *turn) for i, turn in enumerate([*turns, ("assistant", "dd")])]
    budget = WindowBudget(25, history_turns=1, count_tokens=F.length)
    windows_df = format_conversations(
        make_df(spark, TURNS_SCHEMA, rows), budget
    ).orderBy("first_turn")
    assert [(row.text, row.loss_spans) for row in windows_df.collect()] == [
        (
            "<s>[SYS]Be brief[/SYS][INST]a[/INST][REPLY]<\\/s>b</s>[INST]c[/INST]",
            [(43, 6)],
        ),
        ("<s>[SYS]Be brief[/SYS][INST]c[/INST][REPLY]dd</s>", [(43, 2)]),
    ]


@pytest.mark.parametrize(("history_turns", "block_turns"), [(2, 256), (3, 4), (0, 7)])
def test_windows_match_reference_implementation(spark, history_turns, block_turns):
    rng, rows, expected = Random(block_turns), [], []
    budget = WindowBudget(70, history_turns, history_tokens=25, count_tokens=F.length)
    roles = [
        "system",
        "system",
        "user",
        "assistant",
        "assistant",
        "tool",
        "[/ROLE]",
        "",
    ]
    for conv_id, num_turns in enumerate([1] * 12 + [*range(2, 30)] * 2 + [600]):
        turns = [
            (rng.choice(roles), random_adversarial_text(rng)) for _ in range(num_turns)
        ]
        rows += [(conv_id, 3 * i - 5, *turn) for i, turn in enumerate(turns)]
        expected += [
            (conv_id, *window)
            for window in reference_windows(turns, budget, block_turns)
        ]
    rng.shuffle(rows)
    windows_df = format_conversations(
        make_df(spark, TURNS_SCHEMA, rows), budget, block_turns
    )
    assert collect_windows(windows_df) == expected
    assert not re.search("Python|Pandas|Arrow", plan_text(windows_df))


def test_escaping_is_reversible_and_only_affects_control_strings(spark):
    rng = Random(0)
    texts = [(random_adversarial_text(rng),) for _ in range(2000)] + [("a[0] < b\\n",)]
    text = F.col("text")
    result_df = make_df(spark, "text string", texts).select(
        text, escape(text), unescape(escape(text))
    )
    for original, escaped, restored in result_df.collect():
        assert restored == original
        assert not any(control_string in escaped for control_string in CONTROL_STRINGS)
    assert escaped == original


@pytest.mark.parametrize("block_turns", [256, 3])
def test_handles_nulls_ties_duplicates_and_column_name_collisions(spark, block_turns):
    rows = [(None, None, "user", "last"), (None, 1, "user", "b"), (None, 1, None, None)]
    rows += [(None, 2, "assistant", "again")] * 2
    turns_df = make_df(spark, TURNS_SCHEMA, rows).selectExpr(
        "*", "1 AS block", "2 AS tokens", "3 AS `order`"
    )
    windows = collect_windows(format_conversations(turns_df, block_turns=block_turns))
    assert [turn for window in windows for turn in window[2][window[4] :]] == [
        *[("", ""), ("user", "b")],
        *[("assistant", "again")] * 2,
        ("user", "last"),
    ]
    assert [target for window in windows for target in window[3]] == ["again"] * 2


def test_over_budget_turn_is_flagged_and_not_truncated(spark):
    rows = [(1, i, "assistant", text) for i, text in enumerate(EDGE_CASE_TEXTS)]
    windows_df = format_conversations(make_df(spark, TURNS_SCHEMA, rows))
    targets = [target for window in collect_windows(windows_df) for target in window[3]]
    assert targets == [text or "" for text in EDGE_CASE_TEXTS]
    flags = rows_of(windows_df.select("first_turn", "over_budget"))
    assert flags == [(0, False), (9, True), (10, True)]


def test_empty_input_returns_no_windows(spark):
    assert format_conversations(make_df(spark, TURNS_SCHEMA, [])).collect() == []
