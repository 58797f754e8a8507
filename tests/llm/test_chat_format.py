"""Tests for chat formatting. All conversations are synthetic."""

import hashlib
import random
import re
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from feedwarden.llm import chat_format
from feedwarden.llm.chat_format import (
    INSTRUCTION_TEMPLATE,
    ChatTemplate,
    RoleFormat,
    format_turns,
)
from feedwarden.llm.corpus import CORPUS_TABLES
from feedwarden.llm.queries import chat_round_trip
from tests.builders import make_df
from tests.comparison import assert_rows, get_physical_plan
from tests.llm.texts import with_clashing_columns

CONVERSATIONS_SCHEMA = CORPUS_TABLES["conversations"]


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_loss_applies_only_to_escaped_assistant_text(spark):
    turns = [
        (1, 2, "assistant", "a\\b </s>"),
        (1, 1, "user", "[INST]?"),
        (1, 0, "system", None),
    ]
    formatted = format_turns(
        with_clashing_columns(
            make_df(spark, CONVERSATIONS_SCHEMA, turns), "state", "segments"
        )
    )
    (example,) = chat_format.build_training_examples(formatted).collect()
    assert example.text == "<s>[SYS][/SYS][INST][\\INST]?[/INST][REPLY]a\\b <\\/s></s>"
    assert [segment.text for segment in example.segments if segment.loss] == [
        "a\\b <\\/s>"
    ]


def test_validates_role_order_across_blocks(strained):
    role_orders = {
        1: "system user assistant tool assistant",
        2: "user assistant user",
        3: "assistant",
        4: "user assistant system user assistant",
        5: "user narrator assistant",
        6: "user assistant " * 40,
        7: "user assistant " * 20 + "assistant",
    }
    turns = [
        (c, n, role, "")
        for c, roles in role_orders.items()
        for n, role in enumerate(roles.split())
    ]
    formatted = format_turns(make_df(strained, CONVERSATIONS_SCHEMA, turns))
    assert "_block" in get_physical_plan(formatted)
    valid_ids = {1, 6}
    invalid_turns = {3: 1, 4: 3, 5: 2, 7: 41}
    expected = [
        (conv_id, conv_id in valid_ids, invalid_turns.get(conv_id))
        for conv_id in role_orders
    ]
    assert_rows(chat_format.validate_conversations(formatted), expected)


def test_arbitrary_text_and_roles_round_trip(strained):
    rng = random.Random(1)
    fragments = [
        *INSTRUCTION_TEMPLATE.control_strings,
        *"\\<[]\n$ é🔆",
        "\\/s>",
        "INST]",
        "\\\\s>",
    ]

    def random_text():
        return (
            "".join(rng.choices(fragments, k=rng.randrange(8)))
            if rng.random() < 0.9
            else None
        )

    roles = ["user", "assistant", "assistant", "system", None, "[SAYS] odd\\"]
    choices = [None, 1, 1, 1, 2, 3], [None, *range(60)], roles
    turns = [(*map(rng.choice, choices), random_text()) for _ in range(500)]
    turns += [*turns[:20], (4, 0, "assistant", "long </s> " * 100_000)]

    expected = []
    for conv_id in (None, 1, 2, 3, 4):
        conv_turns = [
            (n is None, n or 0, r or "", t or "")
            for c, n, r, t in turns
            if c == conv_id
        ]
        transcript = "".join(
            f"{role}\n{text}\n" for *_, role, text in sorted(conv_turns)
        )
        loss_text = "".join(
            text for *_, role, text in sorted(conv_turns) if role == "assistant"
        )
        expected.append(
            (
                conv_id,
                len(conv_turns),
                sha256(transcript),
                len(loss_text),
                sha256(loss_text),
            )
        )
    result = chat_round_trip(make_df(strained, CONVERSATIONS_SCHEMA, turns))
    assert_rows(result.select(result.columns[:5]), expected)
    assert not re.search("Python|Pandas|InArrow", get_physical_plan(result))


def test_parts_concatenate_to_full_conversation(spark):
    template = ChatTemplate(
        roles={
            "a": RoleFormat("<|a|>", "<|end|>", learn_text=True, learn_closing=True)
        },
        first_roles=["a"],
        next_roles={"a": ["a"]},
        last_roles=["a"],
    )
    formatted = format_turns(
        make_df(spark, CONVERSATIONS_SCHEMA, [(1, n, "a", str(n)) for n in range(5)]),
        template,
    )
    parts = (
        chat_format.build_training_examples(formatted, turns_per_part=2)
        .orderBy("part")
        .collect()
    )
    assembled = chat_format.assemble_conversations(formatted, template)
    assert [len(part.segments) for part in parts] == [6, 6, 3]
    expected = "".join(part.text for part in parts), True, [False, True, True] * 5
    assert_rows(
        assembled.select("text", "is_valid", F.col("segments.loss")), [expected]
    )


def test_rejects_template_with_overlapping_markers():
    with pytest.raises(ValueError, match="told from others"):
        replace(INSTRUCTION_TEMPLATE, beginning="<<s>")


def test_empty_input_returns_no_conversations(spark):
    assert chat_round_trip(make_df(spark, CONVERSATIONS_SCHEMA, [])).isEmpty()
