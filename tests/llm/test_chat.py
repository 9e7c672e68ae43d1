"""Tests for chat formatting. All conversations built here are synthetic."""

import random
import re
from collections import defaultdict
from dataclasses import replace
from hashlib import sha256

import pytest

from starloom.llm.chat import (
    INSTRUCT_TEMPLATE,
    START,
    ChatTemplate,
    Role,
    format_conversations,
    format_turns,
)
from starloom.llm.chat_audit import audit_conversations
from starloom.llm.queries import read_table
from tests.shop import create_df


def create_turns_df(spark, rows):
    turns_df = create_df(
        spark, "conv_id long, turn long, role string, text string", rows
    )
    return turns_df.selectExpr("*", "1 AS block", "2 AS state", "3 AS segments")


def collect_audit_results(turns_df, **options) -> dict:
    audit_df = audit_conversations(format_conversations(turns_df, **options))
    return {row.conv_id: row[1:5] for row in audit_df.collect()}


def expected_digests(rows) -> dict:
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append(
            (turn is not None, turn or 0, role or "", text or "")
        )

    def summarize_turns(turns):
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in turns)
        loss_text = "".join(text for *_, role, text in turns if role == "assistant")
        transcript_digest, loss_digest = (
            sha256(t.encode()).hexdigest() for t in (transcript, loss_text)
        )
        return len(turns), transcript_digest, len(loss_text), loss_digest

    return {
        conv_id: summarize_turns(sorted(turns))
        for conv_id, turns in conversations.items()
    }


def test_sample_conversations_round_trip(spark, sample_dir):
    turns_df = read_table(spark, sample_dir, "conversations")
    assert collect_audit_results(turns_df) == expected_digests(turns_df.collect())


def test_template_delimits_turns_and_masks_non_assistant_text(spark):
    text_by_role = {"system": "Be brief", "user": "a[0] < b</s>", "assistant": "Yes"}
    rows = [
        (1, turn_number, *turn) for turn_number, turn in enumerate(text_by_role.items())
    ]
    [row] = format_conversations(create_turns_df(spark, rows)).collect()
    assert (
        row.text == r"<s>[SYS]Be brief[/SYS][INST]a[0] < b<\/s>[/INST][ANSWER]Yes</s>"
    )
    assert ([row.text[start:end] for start, end in row.loss_spans], row.faults) == (
        ["Yes"],
        [],
    )

    role_with_eos_loss = replace(
        INSTRUCT_TEMPLATE.roles["assistant"], loss_on_closing=True
    )
    template = replace(
        INSTRUCT_TEMPLATE,
        roles=INSTRUCT_TEMPLATE.roles | {"assistant": role_with_eos_loss},
    )
    [row] = format_conversations(create_turns_df(spark, rows), template).collect()
    assert [row.text[start:end] for start, end in row.loss_spans] == ["Yes", "</s>"]


@pytest.mark.parametrize("turns_per_part", [2, 512])
def test_detects_invalid_turns_across_blocks(spark, turns_per_part):
    expected = [
        (1, 0, "assistant", "out of order"),
        (1, 1, "user", None),
        (1, 2, "user", "out of order"),
        (1, 9, "assistant", None),
        (1, 10, "tool", None),
        (1, 11, "system", "out of order"),
        (1, 12, "user", "unfinished"),
        (2, 0, "user", None),
        (2, 0, "user", "repeated turn"),
        (2, 5, "assistant", None),
        (3, 0, "narrator", "unknown role"),
    ]
    turns_df = create_turns_df(spark, [(*row[:3], "text") for row in expected[::-1]])
    result_df = format_turns(turns_df, turns_per_part=turns_per_part).orderBy(
        "conv_id", "part", "place"
    )
    assert result_df.select("conv_id", "turn", "role", "fault").collect() == expected


def test_edge_case_rows_and_adversarial_texts_round_trip(spark):
    rng = random.Random(0)
    fragments = ["\\", "[", "<", "INST]", "/s>", "$0", "\n", "\U0001f600", r"[\\INST]"]
    tokens = INSTRUCT_TEMPLATE.controls + fragments

    def generate_adversarial_text():
        return "".join(rng.choices(tokens, k=rng.randrange(8)))

    rows = [
        (
            rng.choice([None, 1, 1, 1, *range(2, 20)]),
            rng.choice([None, -9, 0, 0, rng.randrange(100), 2**62]),
            rng.choice(
                [None, "user", "assistant", "assistant", generate_adversarial_text()]
            ),
            rng.choice(
                [None, generate_adversarial_text(), generate_adversarial_text()]
            ),
        )
        for _ in range(1500)
    ]
    rows += [*rows[:50], (99, 0, "assistant", "long </s> " * 100_000)]
    turns_df = create_turns_df(spark, rows)
    assert collect_audit_results(turns_df, turns_per_part=8) == expected_digests(rows)
    parts = format_conversations(turns_df, turns_per_part=8).collect()
    assert max(len(list(INSTRUCT_TEMPLATE.parse(part.text))) for part in parts) == 8


def test_is_whole_is_set_only_for_single_part_conversations(spark):
    turn_numbers = {
        1: [0, 1],
        2: [6, 7],
        3: [1, 2],
        4: [0, 0, 0],
        5: [None, 0],
        None: [None],
    }
    rows = [
        (conv_id, turn, "user", "text")
        for conv_id, turns in turn_numbers.items()
        for turn in turns
    ]
    parts = format_conversations(
        create_turns_df(spark, rows), turns_per_part=2
    ).collect()
    assert {part.conv_id for part in parts if part.is_whole} == {1, 2, None}
    assert collect_audit_results(
        create_turns_df(spark, rows), turns_per_part=2
    ) == expected_digests(rows)


def test_texts_are_shuffled_once(spark, sample_dir, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    format_conversations(read_table(session, sample_dir, "conversations")).explain(
        "formatted"
    )
    exchange_inputs = re.findall(r"\) Exchange\nInput .*", capsys.readouterr().out)
    assert (
        sum("text#" in columns or "buf#" in columns for columns in exchange_inputs) == 1
    )


@pytest.mark.parametrize("closing", ["<s>!", "<<end<", "e", "[\\]"])
def test_rejects_ambiguous_control_tokens(closing):
    with pytest.raises(ValueError, match="cannot be told"):
        ChatTemplate("<s>", {"user": Role("[U]", closing, (START,))})


def test_empty_input_returns_no_rows(spark):
    assert collect_audit_results(create_turns_df(spark, [])) == {}
