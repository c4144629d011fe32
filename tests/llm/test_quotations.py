"""Tests for quotation linking. All chat turns are synthetic."""

import random

import pytest

from hoplake.llm.quotations import format_conversations, link_quotations, parse_messages
from tests.llm.corpus import generate_text, table, add_conflicting_columns

MESSAGE_SCHEMA = "conv_id long, turn long, role string, text string"


def quoted(text):
    return "\n".join(f"> {line}" for line in text.split("\n"))


def test_removes_quotations_and_attribution_lines(spark):
    cases = {
        None: "",
        "> only a quotation": "",
        "On Monday, Kim wrote:\n\n> Hello?\n>> Hi\n\nYes.\n": "Yes.",
        "Above\r\n\r\n > > inner\r\n\r\nbelow": "Above\n\nbelow",
        "As Kim wrote:\n  2 > 1": "As Kim wrote:\n  2 > 1",
    }
    parsed_df = parse_messages(
        table(spark, [(1, 1, "user", text) for text in cases], MESSAGE_SCHEMA)
    )
    assert [row.text for row in parsed_df.collect()] == list(cases.values())


def test_links_quotations_to_original_messages(spark):
    texts = [
        "Shall we brew on Friday?\nThe kettle is free then.",
        "Which hops are left?",
        "> shall we BREW on friday? The\n> kettle is free then\nWrapped anew.",
        "> The kettle is free then.\nQuoted in part.",
        ">> Shall we brew on Friday?\n>> The kettle is free then.\n> Wrapped anew.\nOutermost.",
        "> Nobody said this.\n> > Which hops are left?\nOnly the inner one is known.",
        "> Said later.\n> ...\nNot found.",
        "Said later.\n\nWhich hops are left?",
        "> Which hops are left?\nThe first to write it.",
        "> Outermost.\n\n> Only the inner one is known.\nThe longer one.",
    ]
    rows = [(1, turn, "user", text) for turn, text in enumerate(texts)]
    rows.append((2, 50, "user", "> Which hops are left?\nAnother conversation."))
    links = link_quotations(
        parse_messages(table(spark, rows, MESSAGE_SCHEMA))
    ).collect()
    assert {link.message.turn: (link.original.turn, link.level) for link in links} == {
        2: (0, 1),
        3: (0, 1),
        4: (2, 1),
        5: (1, 2),
        8: (1, 1),
        9: (5, 1),
    }


def test_links_mid_line_sentence_to_original_message(spark):
    expected_parents = {
        'Hello all\nThe malt came. "Is the kettle free?" We brew on\nFriday at noon. Thanks.': None,
        "> Is the kettle free?\nFrom the middle.": 0,
        "> The malt came.\nAfter a line without a stop.": 0,
        "> We brew\n> on Friday at noon.\nAcross lines.": 0,
        "> [...] Is the kettle free? We brew on Friday at noon.\nTwo of them.": 0,
        "Thanks.": None,
        "> Thanks.\nThe whole message goes first.": 5,
        "麦芽到了。锅空着吗？周五酿酒。": None,
        "> 锅空着吗？\nWithout spaces.": 7,
        "> From the middle.\n\n> Is the kettle free?\nThe longer one.": 0,
        "> Is the cellar free?\nNobody asked.": None,
    }
    rows = [(1, turn, "user", text) for turn, text in enumerate(expected_parents)]
    (part,) = format_conversations(table(spark, rows, MESSAGE_SCHEMA)).collect()
    assert {x.turn: x.reply_to for x in part.messages} == dict(
        enumerate(expected_parents.values())
    )


def test_reconstructs_random_threads_and_long_reply_chain(spark, as_if_large):
    rng, rows, expected = random.Random(0), [], {}
    for conv_id, num_turns in enumerate([300, 1, 12, 12, 40]):
        raw_texts, expected_messages = [], []
        for turn in range(num_turns):
            candidate_parents = [turn - 1] if num_turns == 300 else [None, *range(turn)]
            parent = rng.choice(candidate_parents) if turn else None
            body = f"Turn {turn} says {rng.random()}\nand goes on to {rng.random()}"
            parent_lines = [] if parent is None else raw_texts[parent].split("\n")[-6:]
            raw_texts.append(
                "\n".join(["Kim wrote:", *map(quoted, parent_lines), body])
                if parent_lines
                else body
            )
            thread, parent_depth = (
                (turn, -1) if parent is None else expected_messages[parent][:2]
            )
            expected_messages.append((thread, parent_depth + 1, turn, parent, body))
            rows.append((conv_id, turn, "user", raw_texts[-1]))
        expected[conv_id] = sorted(expected_messages)
    rng.shuffle(rows)

    actual = {conv_id: [] for conv_id in expected}
    for part in sorted(
        format_conversations(table(spark, rows, MESSAGE_SCHEMA), part_size=64).collect()
    ):
        assert len(part.messages) <= 64
        assert part.reply_count == sum(
            msg.reply_to is not None for msg in part.messages
        )
        for msg in part.messages:
            actual[part.conv_id].append(
                (msg.thread, msg.depth, msg.turn, msg.reply_to, msg.text)
            )
    assert actual == expected


def test_handles_nulls_duplicates_ties_long_text_and_conflicting_columns(spark):
    long_text = generate_text(0, 100_000)
    rows = [
        (None, None, None, "Last."),
        (None, 1, "user", "First."),
        (None, 1, "user", "First."),
    ]
    rows += [(None, 2, "user", None), (None, 3, "assistant", "> First.\nA reply.")]
    rows += [(7, 1, "user", "Tied."), (7, 1, "assistant", "Tied.")]
    rows += [(8, 1, "user", long_text), (8, 2, "user", f"{quoted(long_text)}\nAgreed.")]
    messages_df = add_conflicting_columns(
        table(spark, rows, MESSAGE_SCHEMA), "message", "part", "level", "depth"
    )
    actual = {row.conv_id: row for row in format_conversations(messages_df).collect()}
    assert actual[None].transcript == (
        "<|user|>\nFirst.<|end|>\n<|assistant|>\nA reply.<|end|>\n<|unknown|>\nLast.<|end|>\n"
    )
    assert [x.turn for x in actual[None].messages] == [1, 3, 2, None]
    assert sorted(x.role for x in actual[7].messages) == ["assistant", "user"]
    assert [(x.reply_to, x.text) for x in actual[8].messages] == [
        (None, long_text),
        (1, "Agreed."),
    ]


@pytest.mark.parametrize("rows", [[], [(1, 0, "user", "")]])
def test_handles_empty_input_and_empty_message(spark, rows):
    parts = format_conversations(table(spark, rows, MESSAGE_SCHEMA)).collect()
    assert [part.transcript for part in parts] == [""] * len(rows)
