"""Test quote parsing, reply linking and thread building on synthetic messages."""

import random
import textwrap

import pyarrow as pa

from photomill.llm import queries
from photomill.llm.quotes import parse_message
from photomill.llm.threads import build_threads, link_replies
from tests.llm.support import prose, table
from tests.support.compare import assert_matches_sql


def messages(spark, rows):
    string_type, long_type = pa.string(), pa.int64()
    return table(
        spark,
        rows,
        conv_id=long_type,
        turn=long_type,
        role=string_type,
        text=string_type,
    )


def quoted(text: str) -> str:
    return textwrap.indent(text, "> ", lambda line: True)


def test_parse_message_strips_quotes_and_attribution_lines():
    text = "On Monday Ann wrote:\n> Bo wrote:\n> > Is it ripe?\n>It is.\n\n"
    text += "Good.\n> Buy it!\nI will."
    body, passages = parse_message(text)
    assert body == "Good.\n\nI will."
    lengths = sorted((level, n) for level, _, n in passages)
    assert lengths == [(0, 4), (0, 6), (1, 5), (1, 6), (2, 10)]
    for unquoted in ("  She wrote:\n\na > b\n", "```\n>>> 1 + 1\n```"):
        assert parse_message(unquoted)[0] == unquoted


def test_recovers_reply_tree_from_nested_truncated_and_rewrapped_quotes(spark):
    rng = random.Random(0)
    sentences = []
    parents = {0: None}
    rows = []
    for turn in range(120):
        sentences.append(
            [f"{prose(f'{turn} {i}', 12).capitalize()}." for i in range(3)]
            + ["Thanks."]
        )
        lines = []
        if turn:
            parent = parents[turn] = rng.randrange(turn)
            if parents[parent] is not None:
                lines.append(quoted(quoted(" ".join(sentences[parents[parent]]))))
            excerpt = " ".join(sentences[parent][rng.randrange(3) :])
            lines.append(quoted(textwrap.fill(excerpt.upper(), 30)))
        rows.append((7, turn, "user", "\n".join([*lines, " ".join(sentences[turn])])))
    actual = (
        link_replies(messages(spark, rows))
        .select("turn", "parent_turn", "text")
        .collect()
    )
    assert sorted(actual) == [
        (turn, parents[turn], " ".join(sentences[turn])) for turn in range(120)
    ]


def test_build_threads_handles_edge_cases(spark):
    long_text = prose(0, 50_000)
    rows = [
        (1, 0, "user", "Which plum?"),
        (1, 1, "assistant", "The red one."),
        (1, 1, "assistant", "The red one."),
        (1, 2, "assistant", "> Which plum?\nThe gold one."),
        (1, 3, "user", "> > Which plum?\n> The red one.\nWhy?"),
        (1, 4, "user", "> > The gold one.\n> A lost message.\nAgreed."),
        (2, -9000, None, None),
        (2, 9000, "user", "> Which plum?\n> Said later.\nNo idea."),
        (2, 2**40, "user", "Said later."),
        (2, None, "user", long_text),
        (None, 0, "user", ""),
        (None, 1, "user", "Who?"),
    ]
    threads_df = build_threads(
        messages(spark, rows), messages_per_row=2, template="%s: %s|"
    )
    assert set(threads_df.drop("messages").collect()) == {
        (1, 0, 0, None, "user: Which plum?|assistant: The red one.|"),
        (1, 0, 1, 1, "user: Why?|"),
        (1, 2, 0, 0, "assistant: The gold one.|user: Agreed.|"),
        (2, -9000, 0, None, "unknown: |user: No idea.|"),
        (2, -9000, 1, 9000, "user: Said later.|"),
        (2, None, 0, None, f"user: {long_text}|"),
        (None, 0, 0, None, "user: |user: Who?|"),
    }


def test_build_threads_keeps_all_messages_with_same_turn(spark):
    rows = [
        (1, 0, "user", "a"),
        (1, 1, "user", "b"),
        (1, 1, "user", "c"),
        (1, 2, "user", "d"),
    ]
    threads = build_threads(messages(spark, rows)).collect()
    texts = sorted(
        "".join(message.text for message in thread.messages) for thread in threads
    )
    assert texts in (["ab", "cd"], ["ac", "bd"])


def test_conversations_without_quotes_are_ordered_by_turn(spark, sample_dir):
    actual_df = queries.conversation_threads(spark, sample_dir).select(
        "conv_id", "transcript"
    )
    assert_matches_sql(actual_df, sample_dir, queries.TRANSCRIPTS_IN_TURN_ORDER_SQL)


def test_build_threads_handles_empty_input(spark):
    assert build_threads(messages(spark, [])).collect() == []
