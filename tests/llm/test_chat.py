"""Tests for chat formatting: role order validation and round-tripping. All turns are synthetic."""

import random
import re

import pytest
from pyspark.sql import functions as F

from footfall.llm.chat import ChatTemplate, assemble_examples, format_turns
from footfall.llm.queries import chat_digests, chat_examples
from footfall.llm.queries_sql import CHAT_DIGESTS
from tests.llm.support import collect_by_id, run_corpus_sql, add_conflicting_columns
from tests.support import (
    LOW_LIMITS_CONF,
    assert_same_table,
    data_dir,
    executed_plans,
    read_rows,
    collect_sorted_rows,
    settings,
)

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
TEMPLATE = ChatTemplate()


def _parse_examples(examples):
    parsed = examples.select("conv_id", TEMPLATE.parse(F.col("text")).alias("turns"))
    return {
        row.conv_id: [tuple(turn) for turn in row.turns] for row in parsed.collect()
    }


def test_segments_have_expected_text_and_loss_flags(frame):
    turns = frame([(1, 1, "assistant", "a </s>"), (1, 0, "user", "hi")], TURNS_SCHEMA)
    template = ChatTemplate("<a>", "<b>", "<c>", loss_on_turn_end=True)
    example = assemble_examples(format_turns(turns, template)).first()
    assert [tuple(segment) for segment in example.segments] == [
        ("<a>user<b>", False),
        ("hi", False),
        ("<c>", False),
        ("<a>assistant<b>", False),
        ("a <\\/s>", True),
        ("<c>", True),
    ]


def test_state_machine_accepts_only_allowed_role_transitions(frame):
    expected_flags = {
        "system user assistant": (True, True),
        "user assistant tool tool assistant user": (True, False),
        "assistant": (False, True),
        "user user assistant": (False, True),
        "user assistant system user": (False, False),
        "user narrator": (False, False),
    }
    rows = [
        (n, *turn, "")
        for n, roles in enumerate(expected_flags)
        for turn in enumerate(roles.split())
    ]
    examples = assemble_examples(format_turns(frame(rows, TURNS_SCHEMA)))
    assert collect_sorted_rows(examples, "conv_id", "valid", "complete") == [
        (n, *flags) for n, flags in enumerate(expected_flags.values())
    ]


def test_adversarial_texts_round_trip_without_injecting_control_tokens(frame):
    rng = random.Random(0)
    fragments = [
        *TEMPLATE.controls,
        "\\",
        "<",
        "<\\",
        "|",
        "|>",
        "<|im_",
        "end|>",
        "/s>",
    ]
    fragments += ["\n", "$1", "😀"]

    def make_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 6)))

    conversations = {
        n: [(make_adversarial_text(), make_adversarial_text()) for _ in range(3)]
        for n in range(300)
    }
    rows = [
        (n, i, *turn)
        for n, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    examples = assemble_examples(format_turns(frame(rows, TURNS_SCHEMA)))
    assert _parse_examples(examples) == conversations
    for row in examples.collect():
        assert [row.text.count(control) for control in TEMPLATE.controls] == [3] * 3 + [
            0
        ] * 5


def test_large_conversation_is_validated_across_slices_and_split_into_parts(
    spark, frame
):
    rows = [
        (1, n, ("user", "assistant")[n % 2], str(n)) for n in range(600) if n != 401
    ]
    with settings(spark, LOW_LIMITS_CONF):
        formatted = format_turns(frame(rows, TURNS_SCHEMA))
        assert collect_sorted_rows(formatted.where("NOT in_order"), "position") == [
            (401,)
        ]
        parts = collect_by_id(assemble_examples(formatted, 256), "part")
    assert [parts[n].valid for n in range(3)] == [True, False, True]
    texts = [segment.text for n in range(3) for segment in parts[n].segments[1::3]]
    assert texts == [row[3] for row in rows]


def test_handles_edge_case_rows(frame):
    long_text = "long " * 200_000
    rows = [(1, None, "user", "last"), (1, 0, "user", "b"), *[(1, 0, "user", "a")] * 2]
    rows += [(None, 0, None, None), (None, 1, "assistant", long_text)]
    turns = add_conflicting_columns(
        frame(rows, TURNS_SCHEMA), "position", "segments", "before", "_slice"
    )
    assert _parse_examples(assemble_examples(format_turns(turns))) == {
        1: [("user", "a"), ("user", "a"), ("user", "b"), ("user", "last")],
        None: [("", ""), ("assistant", long_text)],
    }
    assert assemble_examples(format_turns(turns.limit(0))).count() == 0


def test_query_round_trips_without_python_udfs(spark):
    data_path, expected = data_dir("sf0.01"), {}
    for row in sorted(
        read_rows(data_path, "conversations"), key=lambda row: row["turn"]
    ):
        expected.setdefault(row["conv_id"], []).append((row["role"], row["text"]))
    with executed_plans(spark) as plans:
        assert _parse_examples(chat_examples(spark, data_path)) == expected
    assert plans and not re.search("Python|Pandas|Arrow", "".join(plans))


@pytest.mark.parametrize("marker", ["#", "###", "a\\b", "s>x"])
def test_rejects_markers_vulnerable_to_injection(marker):
    with pytest.raises(ValueError):
        ChatTemplate(turn_end=marker)


def test_round_trip_digests_match_reference_sql(spark):
    data_path = data_dir("sf0.01")
    assert_same_table(
        chat_digests(spark, data_path).toArrow(),
        run_corpus_sql(data_path, CHAT_DIGESTS),
    )
