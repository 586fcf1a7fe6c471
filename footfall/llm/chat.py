"""Chat formatting for fine-tuning, using only built-in Spark functions.

A template defines the turn markers, the roles included in the loss and a finite-state machine over
roles. The state is the previous turn's role, so validating and formatting a turn requires only its
predecessor, and a conversation of any length can be distributed across tasks.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.operators.groups import OrderedGroups, ordered_list

# Initial state of the state machine, before the first turn.
START = None

_ESCAPE = "\\"


def _default_transitions() -> dict[str | None, tuple[str, ...]]:
    return {
        START: ("system", "user"),
        "system": ("user",),
        "user": ("assistant",),
        "assistant": ("user", "tool"),
        "tool": ("assistant", "tool"),
    }


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``turn_start``, role, ``text_start``, text and ``turn_end``.

    ``transitions`` maps each state to the roles allowed next. A conversation is complete if it
    ends in one of ``final_states``. The loss covers the text of ``loss_roles`` turns, plus their
    ``turn_end`` if ``loss_on_turn_end`` is set. Roles and texts are escaped so that they cannot
    contain the markers or the ``reserved`` tokens of other tokenizers.
    """

    turn_start: str = "<|im_start|>"
    text_start: str = "<|im_sep|>"
    turn_end: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")
    transitions: Mapping[str | None, tuple[str, ...]] = field(
        default_factory=_default_transitions
    )
    final_states: tuple[str, ...] = ("assistant",)
    loss_roles: tuple[str, ...] = ("assistant",)
    loss_on_turn_end: bool = False

    def __post_init__(self):
        for token in self.controls:
            if len(token) < 2 or _ESCAPE in token:
                raise ValueError(
                    f"{token!r} is too short to escape or holds a backslash"
                )
            for other in self.controls:
                overlaps = any(
                    other.startswith(token[i:]) for i in range(1, len(token))
                )
                if overlaps or (other != token and other in token):
                    raise ValueError(
                        f"{token!r} overlaps {other!r}, so a text could forge it"
                    )

    @property
    def controls(self) -> tuple[str, ...]:
        """All control tokens, which input text must not be able to inject."""
        return (self.turn_start, self.text_start, self.turn_end, *self.reserved)

    def escape(self, text: Column) -> Column:
        """Double each backslash, then insert one after each control token's first character."""
        text = F.replace(text, F.lit(_ESCAPE), F.lit(2 * _ESCAPE))
        for token in self.controls:
            text = F.replace(text, F.lit(token), F.lit(token[0] + _ESCAPE + token[1:]))
        return text

    def unescape(self, text: Column) -> Column:
        """Reverse ``escape`` to restore the original text."""
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    def allows(self, state: Column, role: Column) -> Column:
        """Return whether the transition from ``state`` to ``role`` is valid."""
        transition_checks = (
            F.when(state.eqNullSafe(from_state), role.isin(*allowed_roles))
            for from_state, allowed_roles in self.transitions.items()
        )
        return F.coalesce(*transition_checks, F.lit(False))

    def segments(self, role: Column, text: Column) -> Column:
        """Return a turn's header, text and end marker as structs of ``text`` and ``loss``."""
        is_loss_role = role.isin(*self.loss_roles)
        header = F.concat(
            F.lit(self.turn_start), self.escape(role), F.lit(self.text_start)
        )
        parts = (
            (header, F.lit(False)),
            (self.escape(text), is_loss_role),
            (F.lit(self.turn_end), is_loss_role & F.lit(self.loss_on_turn_end)),
        )
        return F.array(
            *(F.struct(part.alias("text"), loss.alias("loss")) for part, loss in parts)
        )

    def parse(self, formatted_text: Column) -> Column:
        """Parse formatted text into turns, as structs of the original ``role`` and ``text``."""
        start, separator, end = map(
            re.escape, (self.turn_start, self.text_start, self.turn_end)
        )
        turn_pattern = F.lit(f"(?s){start}(.*?){separator}(.*?){end}")
        return F.zip_with(
            F.regexp_extract_all(formatted_text, turn_pattern, 1),
            F.regexp_extract_all(formatted_text, turn_pattern, 2),
            lambda role, text: F.struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            ),
        )


def format_turns(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Validate and format rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns one row per turn: ``conv_id``, zero-based ``position``, ``role``, ``in_order`` (the
    transition is valid), ``may_end`` (it leads to a final state) and ``segments``. An out-of-order
    turn is still formatted, and its role becomes the next state.

    Null roles and texts are treated as empty, and texts are never truncated. Rows with a null
    ``conv_id`` form one conversation. Null turns sort last, ties are broken by role and then text,
    and duplicate rows are kept as separate turns. Other columns are ignored, and empty input
    returns no rows.
    """
    normalized = turns.select(
        "conv_id",
        F.col("turn").isNull().alias("unnumbered"),
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    ordered = OrderedGroups.of(
        normalized, ["conv_id"], ["unnumbered", "turn", "role", "text"]
    )
    role = F.col("role")
    return (
        ordered.with_position()
        .with_preceding("role", 1, "before")
        .rows.select(
            "conv_id",
            "position",
            role,
            template.allows(F.get("before", 0), role).alias("in_order"),
            role.isin(*template.final_states).alias("may_end"),
            template.segments(role, F.col("text")).alias("segments"),
        )
    )


def assemble_examples(
    formatted_turns: DataFrame, turns_per_example: int | None = 1024
) -> DataFrame:
    """Aggregate the output of ``format_turns`` into training examples.

    Conversations longer than ``turns_per_example`` are split into examples numbered by ``part``.
    With None, each conversation is a single example and must fit in one row. Returns ``conv_id``,
    ``part``, ``valid`` (all turns are in order), ``complete`` (the last turn reaches a final
    state), ``segments`` and their concatenated ``text``.
    """
    part = (
        F.floor(F.col("position") / turns_per_example)
        if turns_per_example
        else F.lit(0)
    )
    examples = formatted_turns.groupBy("conv_id", part.cast("long").alias("part")).agg(
        F.bool_and("in_order").alias("valid"),
        F.max_by("may_end", "position").alias("complete"),
        F.flatten(ordered_list("position", "segments")["segments"]).alias("segments"),
    )
    return examples.withColumn("text", F.array_join("segments.text", ""))
