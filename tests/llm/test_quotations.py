"""Tests for linking quotations and building conversations. All messages are synthetic."""

import random
import re
from collections import defaultdict

import pytest

from epipanel.llm import quotations
from epipanel.llm.quotations import build_conversations, link_quotations
from tests.llm.support import generate_text
from tests.support import get_physical_plan, rows_of, table

SCHEMA = "conv_id long, turn long, role string, text string"

THREAD_ROWS = [
    (1, 0, "user", "Which pan should I buy? I cook on\ngas."),
    (
        1,
        1,
        "assistant",
        "On Monday, Ada wrote:\n> WHICH pan should\n> I buy?\n\nCast iron.",
    ),
    (
        1,
        2,
        "user",
        "> Ada wrote:\r\n> > I cook on gas.\r\n> Cast iron.\r\nIs it heavy?",
    ),
    (1, 3, "assistant", "Try steel.\n\n>I cook on gas."),
    (1, 4, "user", "> Some proverb that nobody here wrote. Try steel.\nThanks!"),
    (1, 5, "assistant", "```\n>>> 2 > 1\n```"),
    (2, 0, "user", "> Cast iron.\n\n> Later words\nHello"),
    (2, 1, "assistant", "Later words"),
]


def messages(spark, rows):
    conflicting_columns = (
        f"0 AS {name}" for name in ("depth", "part", "branch", "lines", "source")
    )
    return table(spark, SCHEMA, rows).selectExpr("*", *conflicting_columns)


def collect_messages_by_key(conversations_df):
    rows = conversations_df.collect()
    return {
        tuple(row[:3]): [tuple(message) for message in row.messages] for row in rows
    }


def test_links_each_quote_level_to_its_source_turn(spark):
    assert rows_of(link_quotations(messages(spark, THREAD_ROWS))) == [
        (1, 1, 1, 1, 0),
        (1, 2, 1, 2, 0),
        (1, 2, 2, 1, 1),
        (1, 3, 1, 1, 0),
        (1, 4, 0, 1, None),
        (2, 0, 0, 1, None),
        (2, 0, 2, 1, None),
    ]


def test_orders_replies_and_strips_quotes_with_edge_case_rows(spark):
    long_text = generate_text(random.Random(5), 30_000).replace("1 ", "1.\n")
    edge_cases = [
        (None, 0, "user", "lost"),
        (3, None, "user", "lost"),
        (3, 0, None, None),
    ]
    edge_cases += [
        (3, 1, "user", "a"),
        (3, 1, "user", "b"),
        (3, 1, "user", "b"),
        (3, 5, "user", ""),
    ]
    edge_cases += [
        (4, 0, "user", long_text),
        (4, 9, "user", "> " + long_text.replace("\n", "\n> ")),
    ]
    conversations_df = build_conversations(messages(spark, THREAD_ROWS + edge_cases))
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(conversations_df))
    assert collect_messages_by_key(conversations_df) == {
        (1, 0, 0): [
            (0, None, "user", THREAD_ROWS[0][3]),
            (1, 0, "assistant", "Cast iron."),
            (2, 1, "user", "Is it heavy?"),
        ],
        (1, 3, 0): [
            (3, 0, "assistant", "Try steel."),
            (4, 3, "user", "Thanks!"),
            (5, 4, "assistant", THREAD_ROWS[5][3]),
        ],
        (2, 0, 0): [(0, None, "user", "Hello"), (1, 0, "assistant", "Later words")],
        (3, 0, 0): [(0, None, "unknown", ""), (1, 0, "user", "b")],
        (3, 5, 0): [(5, None, "user", "")],
        (4, 0, 0): [(0, None, "user", long_text), (9, 0, "user", "")],
    }
    assert conversations_df.where("conv_id = 2").first().transcript == (
        "<|im_start|>user\nHello<|im_end|>\n<|im_start|>assistant\nLater words<|im_end|>\n"
    )


@pytest.mark.parametrize("size", [100, 2])
def test_reconstructs_reply_tree_of_long_conversation_across_parts(spark, size):
    rng = random.Random(5)
    texts = []
    rows = []
    branches = []
    expected = defaultdict(list)
    seen_parents = {None}
    for turn in range(300):
        parent = (
            (rng.randrange(turn) if rng.random() < 0.1 else turn - 1) if turn else None
        )
        texts.append(generate_text(rng, 8))
        rows.append(
            (1, turn, "user", f"> {texts[parent]}\n{texts[turn]}" if turn else texts[0])
        )
        branches.append(turn if parent in seen_parents else branches[parent])
        seen_parents.add(parent)
        expected[1, branches[turn], turn // size].append(
            (turn, parent, "user", texts[turn])
        )
    assert (
        collect_messages_by_key(
            build_conversations(messages(spark, rows), turns_per_part=size)
        )
        == expected
    )


def test_linear_thread_in_single_part_needs_no_extra_pass(spark, monkeypatch):
    stored_labels = []
    original_store = quotations.store

    def store_spy(df, label):
        stored_labels.append(label)
        return original_store(df, label)

    monkeypatch.setattr(quotations, "store", store_spy)
    thread_df = build_conversations(
        messages(spark, [(1, turn, "user", "a") for turn in range(1000)])
    )
    assert rows_of(thread_df.selectExpr("branch", "size(messages)")) == [(0, 1000)]
    assert stored_labels == ["parsed-messages", "replies", "branches"]


def test_links_all_quotes_of_frequently_quoted_sentence(spark):
    rows = [(1, 0, "user", "Ask me anything.")]
    rows += [(1, turn, "user", "> Ask me anything.\nWhy?") for turn in range(1, 3000)]
    links_df = link_quotations(messages(spark, rows))
    assert rows_of(links_df, "turn", "source") == [(turn, 0) for turn in range(1, 3000)]


def test_empty_table(spark):
    assert build_conversations(messages(spark, [])).collect() == []
