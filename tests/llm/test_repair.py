"""Compare conversation repair with an exhaustive search. All conversations are synthetic."""

import hashlib
import random
import re
from functools import cache
from itertools import pairwise, product

import pytest
from pyspark.sql import functions as F

from footfall.llm.queries import conversation_audits
from footfall.llm.repair import edits
from footfall.llm.repair.conversations import (
    audit_repairs,
    repair_conversations,
    repaired_turns,
)
from tests.llm.support import add_conflicting_columns
from tests.support import (
    LOW_LIMITS_CONF,
    data_dir,
    executed_plans,
    read_rows,
    collect_sorted_rows,
    settings,
)

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
WELL_FORMED = re.compile("(s?(ua)+)?")


def find_min_cost_edits(rows: list[tuple[str, str | None]]) -> tuple[int, str, tuple]:
    """Return the minimum ``(cost, audit, roles)`` over all edits of ``(role, fault)`` rows.

    Valid continuations depend only on the last two role initials, which keeps the search small.
    """

    @cache
    def search(index: int, prefix: str, num_inserts: int):
        if not any(
            WELL_FORMED.fullmatch(prefix + suffix) for suffix in ("", "a", "ua")
        ):
            return None
        prefix = "ua" if prefix.endswith("ua") else prefix
        candidates = (
            [(0, "", ())]
            if index == len(rows) and WELL_FORMED.fullmatch(prefix)
            else []
        )
        steps = [("I", 2, role) for role in ("user", "assistant") if num_inserts < 4]
        if index < len(rows):
            role, fault = rows[index]
            penalty = fault == "truncated"
            retain_steps = [
                ("K", penalty, role),
                ("R", 2 + penalty, "user"),
                ("R", 2 + penalty, "assistant"),
            ]
            steps += [
                ("D", 3, None),
                *(retain_steps if fault in (None, "truncated") else []),
            ]
        for op, cost, role in steps:
            initial = "" if role is None else role[:1] or "?"
            next_state = (index, num_inserts + 1) if op == "I" else (index + 1, 0)
            if rest := search(next_state[0], prefix + initial, next_state[1]):
                candidates.append((cost + rest[0], op + rest[1], (role, *rest[2])))
        return min(candidates, default=None)

    return search(0, "", 0)


def reference_audit(conv_id: int | None, rows: list[tuple]) -> tuple:
    """Compute the expected audit row from one conversation's ``(turn, role, text)`` rows."""
    rows = sorted(
        (n is not None, n or 0, role or "", text or "") for n, role, text in rows
    )
    faults = []
    for index, (_, _, role, text) in enumerate(rows):
        stripped = text.strip(" \t\n\x0b\x0c\r")
        is_duplicate = (role, text) in [row[2:] for row in rows[:index]]
        is_truncated = not stripped.endswith(tuple(".!?"))
        checks = {
            "blank": not stripped,
            "duplicate": is_duplicate,
            "truncated": is_truncated,
        }
        faults.append(
            next((fault for fault, detected in checks.items() if detected), None)
        )
    cost, audit, roles = find_min_cost_edits(
        [(row[2], fault) for row, fault in zip(rows, faults)]
    )
    texts = iter(row[3] for row in rows)
    messages = [
        (role, "" if op == "I" else next(texts)) for op, role in zip(audit, roles)
    ]
    transcript = "\n".join(
        f"{role}:{text}" for role, text in messages if role is not None
    )
    turns = {turn for has_turn, turn, *_ in rows if has_turn}
    return (
        conv_id,
        max(turns) - min(turns) + 1 - len(turns) if turns else 0,
        *map(faults.count, ("blank", "duplicate", "truncated")),
        sum(a[2][:1] + b[2][:1] not in ("su", "ua", "au") for a, b in pairwise(rows)),
        cost,
        audit,
        hashlib.sha256(transcript.encode()).hexdigest(),
    )


def reference_audits(rows: list[tuple], extra_ids=()) -> list[tuple]:
    ids = sorted(
        {row[0] for row in rows} | set(extra_ids), key=lambda n: (n is not None, n)
    )
    return [reference_audit(n, [row[1:] for row in rows if row[0] == n]) for n in ids]


def random_rows(seed: int, sizes: dict) -> list[tuple]:
    rng = random.Random(seed)
    roles = ["user", "assistant"] * 4 + ["system", "tool", "agent", None]

    def generate_text():
        message = (
            f"said {rng.randrange(60)}{rng.choice(['.', '?', '! ', '.\n', '', ','])}"
        )
        return rng.choice([message] * 12 + [None, "", " \t"])

    return [
        (
            conv_id,
            rng.choice([None, *[rng.randrange(2 * size)] * 20]),
            rng.choice(roles),
            generate_text(),
        )
        for conv_id, size in sizes.items()
        for _ in range(size)
    ]


def test_all_short_sequences_get_min_cost_edits():
    turn_by_symbol = {
        "x": ("user", "blank"),
        "o": ("tool", None),
        "s": ("system", None),
    }
    turn_by_symbol |= {"u": ("user", None), "a": ("assistant", None)}
    turn_by_symbol |= {
        symbol.upper(): (turn_by_symbol[symbol][0], "truncated") for symbol in "sua"
    }
    for symbols in (
        seq for length in range(5) for seq in product(turn_by_symbol, repeat=length)
    ):
        cost, audit, _ = find_min_cost_edits(
            [turn_by_symbol[symbol] for symbol in symbols]
        )
        assert (
            "".join(step.edit for step in edits.cheapest_edits("".join(symbols)))
            == audit
        )
        assert edits.costs_before("".join(symbols), edits.final_costs())[0] == cost


def test_repair_matches_hand_computed_example(frame):
    rows = [(0, "system", "Be brief."), (1, "user", "Hi!"), (1, "user", "Hi!")]
    rows += [(4, "user", "Hello"), (5, "assistant", " "), (6, "user", "Well?")]
    repairs = repair_conversations(frame([(7, *row) for row in rows], TURNS_SCHEMA))
    # KKDRDKI, which reassigns the truncated "Hello" to the assistant, also costs 11.
    assert collect_sorted_rows(audit_repairs(repairs))[0][:-1] == (
        7,
        2,
        1,
        1,
        1,
        2,
        11,
        "KKDDDR",
    )
    assert collect_sorted_rows(repaired_turns(repairs), "turn", "role", "text") == [
        (0, "system", "Be brief."),
        (1, "user", "Hi!"),
        (2, "assistant", "Well?"),
    ]


def test_paginated_repair_of_long_conversations_matches_reference(spark, frame):
    rows = (
        random_rows(1, {1: 150, None: 40, 2: 6, 3: 5}) + [(4, 0, "user", "Again.")] * 70
    )
    with settings(spark, LOW_LIMITS_CONF):
        repairs = repair_conversations(frame(rows, TURNS_SCHEMA), page_turns=5)
        assert collect_sorted_rows(audit_repairs(repairs)) == reference_audits(rows)
    assert dict(repairs.groupBy("conv_id").count().collect()) == {
        1: 12,
        None: 6,
        2: 2,
        3: 1,
        4: 8,
    }


def test_unpaginated_conversations_are_shuffled_once(spark, frame):
    rows = random_rows(3, dict.fromkeys(range(20), 6))
    repairs = repair_conversations(frame(rows, TURNS_SCHEMA))
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}), executed_plans(
        spark
    ) as plans:
        assert collect_sorted_rows(audit_repairs(repairs)) == reference_audits(rows)
    assert [plan.count("Exchange ") for plan in plans] == [1]


def test_paginated_and_unpaginated_repairs_round_trip_through_parquet(
    spark, frame, tmp_path
):
    rows = random_rows(4, {None: 3, 1: 30, 2: 4})
    path = str(tmp_path / "repairs")
    repair_conversations(frame(rows, TURNS_SCHEMA), page_turns=8).write.parquet(path)
    audits = audit_repairs(
        spark.read.parquet(path), frame([(None,), (9,)], "conv_id long")
    )
    assert collect_sorted_rows(audits) == reference_audits(rows, [9])


def test_query_matches_exhaustive_search(spark):
    dataset_dir = data_dir("sf0.01")
    rows = [tuple(row.values()) for row in read_rows(dataset_dir, "conversations")]
    assert collect_sorted_rows(
        conversation_audits(spark, dataset_dir)
    ) == reference_audits(rows)


@pytest.mark.parametrize("count", [0, 120], ids=["empty", "odd"])
def test_edge_case_rows(frame, count):
    rows = random_rows(2, {n or None: 1 + n % 9 for n in range(count)})
    rows += [(5, 1, "user", "long " * 200_000)] * (2 if count else 0)
    turns = add_conflicting_columns(
        frame(rows, TURNS_SCHEMA), "page", "position", "fault", "conversation", "steps"
    )
    expected_ids = frame([(1,), (-5,), (-5,)], "conv_id int").withColumn(
        "audit", F.lit("extra")
    )
    audits = audit_repairs(repair_conversations(turns), expected_ids)
    assert collect_sorted_rows(audits) == reference_audits(rows, [1, -5])
