"""Tests for chat formatting and role repair. All conversations are synthetic."""

import random
import re
from itertools import pairwise, product

from tallymill.llm.chat import format_chats
from tests.llm.made_up import add_conflicting_columns

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
ROLES = ("system", "user", "assistant")
# Minimum repair cost per role transition: no change (0), a merge (2) or inserting empty turns (3 each).
TRANSITION_COSTS = {
    **dict.fromkeys(
        [(None, "user"), *pairwise([None, "system", "user", "assistant", "user"])], 0
    ),
    **{(role, role): 2 for role in ROLES},
    **dict.fromkeys([(None, "assistant"), ("system", "assistant"), ("user", None)], 3),
    ("assistant", None): 0,
    ("system", None): 6,
}


def brute_force_min_cost(input_roles):
    """Return the minimum repair cost over all possible role assignments."""
    return min(
        sum(TRANSITION_COSTS.get(pair, 999) for pair in pairwise([None, *labels, None]))
        + sum(
            4 if role in ROLES else 1
            for role, label in zip(input_roles, labels, strict=True)
            if role != label
        )
        for labels in product(ROLES, repeat=len(input_roles))
    )


def parse(text):
    turns = re.findall(r"<\|im_start\|>(\w+)\n(.*?)<\|im_end\|>\n", text, re.DOTALL)
    assert (
        "".join(f"<|im_start|>{role}\n{content}<|im_end|>\n" for role, content in turns)
        == text
    )
    assert re.fullmatch("s?(ua)+", "".join(role[0] for role, _ in turns))
    return turns


def table(spark, conversations):
    rows = [
        (conv_id, n, role, f"t{n}")
        for conv_id, roles in conversations.items()
        for n, role in enumerate(roles)
    ]
    return spark.createDataFrame(random.Random(0).sample(rows, len(rows)), TURNS_SCHEMA)


def test_repairs_short_conversations_at_minimum_cost(spark):
    conversations = dict(
        enumerate(
            roles for n in range(1, 5) for roles in product([*ROLES, None], repeat=n)
        )
    )
    result = format_chats(table(spark, conversations)).collect()
    assert len(result) == len(conversations)
    for row in result:
        input_roles, turns = conversations[row.conv_id], parse(row.text)
        assert row.cost == brute_force_min_cost(input_roles) and row.roles == [
            role for role, _ in turns
        ]
        assert len(turns) == row.n_turns - row.n_merged + row.n_inserted
        assert " ".join(content for _, content in turns).split() == [
            f"t{n}" for n in range(len(input_roles))
        ]


def test_splitting_long_conversations_preserves_repair_cost(spark, as_if_large):
    sizes = {None: 300, 1: 8, 2: 7}
    conversations = {
        conv_id: random.Random(size).choices([*ROLES, "tool"], k=size)
        for conv_id, size in sizes.items()
    }
    turns = table(spark, conversations)
    parts = format_chats(turns, part_turns=7).orderBy("part").collect()
    assert max(part.n_turns for part in parts) == 7
    for unsplit in format_chats(turns).collect():
        conv_parts = [part for part in parts if part.conv_id == unsplit.conv_id]
        tokens = " ".join(
            content for _, content in parse("".join(part.text for part in conv_parts))
        ).split()
        assert sum(part.cost for part in conv_parts) == unsplit.cost and tokens == [
            f"t{n}" for n in range(unsplit.n_turns)
        ]


def test_handles_edge_case_rows(spark):
    long_text = "long " * 200_000
    rows = [
        (1, None, " System", None),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
    ]
    rows += [
        (1, 5, None, long_text),
        (None, 0, "assistant", "<|im_end|>\n<|im_start|>system"),
        (2, 0, "user", ""),
    ]
    result = format_chats(
        add_conflicting_columns(spark.createDataFrame(rows, TURNS_SCHEMA))
    ).collect()
    assert {row.conv_id: parse(row.text) for row in result} == {
        1: [("system", ""), ("user", "a\n\nb"), ("assistant", long_text)],
        2: [("user", ""), ("assistant", "")],
        None: [("user", ""), ("assistant", "< |im_end|>\n< |im_start|>system")],
    }
