"""Tests for conversation snapshot deduplication and chat template rendering. All chat turns are synthetic."""

import random

from moodtide.llm import queries
from moodtide.llm.chat import ChatTemplate, format_conversations
from moodtide.llm.definitions import FORMATTED_CHATS_SQL
from tests.llm.support import (
    assert_no_python_udfs,
    query_sample,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, create_df, collect_rows

TURNS_SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"
PLAIN_TEMPLATE = ChatTemplate("<", ":", ">", trained_role="a")


def make_turns(conv_id, *texts, first_turn=0):
    return [
        (conv_id, first_turn + i, "ua"[i % 2], text) for i, text in enumerate(texts)
    ]


def test_keeps_only_latest_snapshot_per_branch(spark):
    turns = [
        *make_turns(1, "hi"),
        *make_turns(2, "hi", "yes", first_turn=7),
        *make_turns(3, "hi", "yes", "bye"),
        *make_turns(4, "hi", "nö😀"),
        *make_turns(5, "hi", "nö😀"),
        *make_turns(6, "yes", "hi"),
        (7, 0, "a", "hi"),
    ]
    chats = format_conversations(
        with_conflicting_columns(
            create_df(spark, turns, TURNS_SCHEMA), "log", "place", "part"
        ),
        PLAIN_TEMPLATE,
    )
    assert collect_rows(chats, "conv_id", "n_turns", "copies", "text") == [
        (3, 3, 1, "<u:hi><a:yes><u:bye>"),
        (4, 2, 2, "<u:hi><a:nö😀>"),
        (6, 2, 1, "<u:yes><a:hi>"),
        (7, 1, 1, "<a:hi>"),
    ]
    trained_texts = {
        row.conv_id: [row.text[span.start : span.end] for span in row.trained_spans]
        for row in chats.collect()
    }
    assert trained_texts == {3: ["yes>"], 4: ["nö😀>"], 6: ["hi>"], 7: ["hi>"]}
    assert_no_python_udfs(chats)


def test_multipart_conversations_match_brute_force(spark, nothing_fits):
    rng = random.Random(1)
    conversations = {
        conv_id: rng.choices("xy", k=rng.randint(1, 8)) for conv_id in range(150)
    }
    turns = [
        turn
        for conv_id, texts in conversations.items()
        for turn in make_turns(conv_id, *texts, first_turn=conv_id % 5 - 2)
    ]
    expected = {
        conv_id: "".join(
            f"<{role}:{text}>" for _, _, role, text in make_turns(conv_id, *texts)
        )
        for conv_id, texts in conversations.items()
        if not any(
            other[: len(texts)] == texts and (other != texts or i < conv_id)
            for i, other in conversations.items()
        )
    }
    actual = dict.fromkeys(expected, "")
    chats = format_conversations(
        create_df(spark, turns, TURNS_SCHEMA), PLAIN_TEMPLATE, turns_per_part=3
    )
    for conv_id, _, text in collect_rows(chats, "conv_id", "part", "text"):
        assert text.count("<") <= 3
        actual[conv_id] += text
    assert actual == expected


def test_handles_nulls_ties_duplicates_and_long_texts(spark, sample):
    long_text = "z" * 1_000_000
    turns = [
        *[(1, 0, "user", "twice")] * 2,
        (1, None, None, None),
        (1, 1, "user", "tied"),
        (1, 1, "assistant", "tied too"),
        (None, 0, "user", "no id"),
        (None, 1, "assistant", ""),
        (2, 0, "user", "no id"),
        (3, 0, "user", long_text + "a"),
        (4, 0, "user", long_text + "b"),
    ]
    turns = create_df(spark, turns, TURNS_SCHEMA)
    chats = format_conversations(turns).drop("trained_spans")
    assert collect_rows(chats, "conv_id", "n_turns") == [
        (1, 4),
        (3, 1),
        (4, 1),
        (None, 2),
    ]
    assert_rows_equal(
        chats,
        [
            row[:-1]
            for row in query_sample(sample, FORMATTED_CHATS_SQL, conversations=turns)
        ],
    )


def test_handles_empty_input(spark):
    assert format_conversations(create_df(spark, [], TURNS_SCHEMA)).collect() == []


def test_query_matches_reference_sql(spark, sample):
    assert_rows_equal(
        queries.formatted_chats(spark, sample),
        query_sample(sample, FORMATTED_CHATS_SQL),
    )
