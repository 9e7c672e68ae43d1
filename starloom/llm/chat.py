"""Format conversations for training using a role state machine and a declarative chat template.

The state is the previous turn's role. A turn with an invalid transition is flagged, and validation
continues from the new role, so one error does not mask or cause others.

A conversation may be too long for one task, so its turns are partitioned into blocks by turn
number. The last roles of adjacent blocks are added to each block as boundary rows, so the text is
shuffled only once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property
from itertools import groupby, product
from operator import itemgetter

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    expr,
    flatten,
    isnull,
    lag,
    lead,
    lit,
    regexp_replace,
    sort_array,
    struct,
    when,
)

from starloom.llm.documents import sanitize_text

# Initial state, before the first turn.
START = None


@dataclass(frozen=True)
class Role:
    """A chat role's delimiters, allowed previous states and loss mask settings."""

    opening: str
    closing: str
    follows: tuple[str | None, ...]
    may_end: bool = False
    loss_on_text: bool = False
    loss_on_closing: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """A template for serializing conversations to text.

    Control tokens inside a message are escaped with a backslash after their first character, even
    if backslashes are already there. Escaping is reversible and leaves all other text unchanged.

    Attributes:
        beginning: Control token that starts a conversation.
        other_role: Delimiters placed before the role name, before the text and after the text
            when a turn's role is not in `roles`. Such turns are kept and flagged.
    """

    beginning: str
    roles: Mapping[str, Role]
    other_role: tuple[str, str, str] = ("[ROLE]", "[TEXT]", "[/ROLE]")

    def __post_init__(self):
        openings = [
            self.beginning,
            self.other_role[0],
            *(r.opening for r in self.roles.values()),
        ]
        if len(set(openings)) < len(openings):
            raise ValueError("each role needs an opening of its own")
        for token, other in product(self.controls, repeat=2):
            overlaps = any(other.startswith(token[i:]) for i in range(1, len(token)))
            if (
                len(token) < 2
                or "\\" in token
                or overlaps
                or token != other
                and token in other
            ):
                raise ValueError(
                    f"{token!r} cannot be told from text or from {other!r}"
                )

    @cached_property
    def controls(self) -> list[str]:
        tokens = [
            token
            for role in self.roles.values()
            for token in (role.opening, role.closing)
        ]
        return sorted({self.beginning, *self.other_role, *tokens})

    def escape(self, text: Column) -> Column:
        return regexp_replace(text, self._control_starts, r"$0\\")

    def unescape(self, text: str) -> str:
        return re.sub(rf"({self._control_starts})\\", r"\1", text)

    def parse(self, formatted: str) -> Iterator[tuple[str, str]]:
        """Yield the role and original text of each turn in a formatted conversation."""
        parts = re.split(f"({'|'.join(map(re.escape, self.controls))})", formatted)
        role_names = {role.opening: name for name, role in self.roles.items()}
        pairs = zip(parts[1::2], map(self.unescape, parts[2::2]), strict=True)
        for token, text in pairs:
            if token != self.beginning:
                yield (
                    (role_names[token], text)
                    if token in role_names
                    else (text, next(pairs)[1])
                )
                next(pairs)

    @cached_property
    def _control_starts(self) -> str:
        """Java/Python regex matching the first character of a control token, escaped or not."""
        suffixes = {
            first: "|".join(re.escape(token[1:]) for token in tokens)
            for first, tokens in groupby(self.controls, itemgetter(0))
        }
        return "|".join(
            rf"{re.escape(first)}(?=\\*(?:{rest}))" for first, rest in suffixes.items()
        )


INSTRUCT_TEMPLATE = ChatTemplate(
    beginning="<s>",
    roles={
        "system": Role("[SYS]", "[/SYS]", follows=(START,)),
        "user": Role("[INST]", "[/INST]", follows=(START, "system", "assistant")),
        "assistant": Role(
            "[ANSWER]", "</s>", ("user", "tool"), may_end=True, loss_on_text=True
        ),
        "tool": Role("[TOOL]", "[/TOOL]", follows=("assistant", "tool")),
    },
)


def format_turns(
    turns: DataFrame,
    template: ChatTemplate = INSTRUCT_TEMPLATE,
    turns_per_part: int = 512,
) -> DataFrame:
    """Format and validate each turn, returning `conv_id`, `turn`, `role`, `segments` (`text` and
    `loss`), `fault`, `is_first`, `is_last`, and the per-conversation sort keys `part` and `place`.

    `fault` is null, "unknown role", "repeated turn", "out of order" or, for a last turn,
    "unfinished". A null text or role becomes an empty string, and text is never truncated. Null
    turn numbers sort first. Rows sharing a turn number, including duplicates, are all kept and
    ordered by role and text. Rows with a null `conv_id` form one conversation. Other columns are
    ignored, and empty input produces empty output.
    """
    blocked_df = turns.select(
        "conv_id",
        "turn",
        coalesce("role", lit("")).alias("role"),
        sanitize_text(),
        expr(f"turn div {turns_per_part}").alias("block"),
        lit(0).alias("side"),
    )
    block_window = Window.partitionBy("conv_id", "block").orderBy(
        "side", "turn", "role", "text"
    )
    preceding_window = block_window.rowsBetween(Window.unboundedPreceding, -1)
    is_turn = col("side") == 0
    state_df = blocked_df.unionByName(
        _get_adjacent_block_roles(blocked_df), allowMissingColumns=True
    ).withColumns(
        {
            "place": count_if(is_turn).over(preceding_window),
            "state": lag("role").over(block_window),
            "same_turn": lag("turn").over(block_window).eqNullSafe(col("turn")),
            "is_last": lead("role").over(block_window).isNull(),
        }
    )
    return state_df.filter(is_turn).select(
        "conv_id",
        struct("block", expr(f"place div {turns_per_part}").alias("overflow")).alias(
            "part"
        ),
        "place",
        "turn",
        "role",
        _build_segments(template).alias("segments"),
        _validate_turn(template).alias("fault"),
        isnull("state").alias("is_first"),
        "is_last",
    )


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = INSTRUCT_TEMPLATE,
    turns_per_part: int = 512,
) -> DataFrame:
    """Aggregate `format_turns` output into `conv_id`, `part`, `text`, `loss_spans` and `faults`.

    Spans are zero-based, end-exclusive code point offsets into `text`. A conversation with more
    than `turns_per_part` turns or turn numbers is split into multiple rows, with `part` as the
    sort key. Any other conversation produces a single row with `is_whole` set.
    """
    formatted_df = format_turns(turns, template, turns_per_part)
    sorted_turns = sort_array(collect_list(struct("place", "segments")))
    parts_df = formatted_df.groupBy("conv_id", "part.block", "part.overflow").agg(
        flatten(sorted_turns["segments"]).alias("segments"),
        sort_array(collect_set("fault")).alias("faults"),
        (bool_or("is_first") & bool_or("is_last")).alias("is_whole"),
    )
    return parts_df.selectExpr(
        "conv_id",
        "struct(block, overflow) AS part",
        "array_join(segments.text, '') AS text",
        """aggregate(
               segments,
               struct(0 AS at, CAST(array() AS array<struct<start: int, end: int>>) AS spans),
               (seen, s) -> struct(
                   seen.at + length(s.text) AS at,
                   if(s.loss,
                      concat(seen.spans, array(struct(seen.at AS start,
                                                      seen.at + length(s.text) AS end))),
                      seen.spans) AS spans)
           ).spans AS loss_spans""",
        "faults",
        "is_whole",
    )


def _get_adjacent_block_roles(blocked_df: DataFrame) -> DataFrame:
    """Return the last `role` of each block's previous (`side` -1) and next (1) block, if any."""
    last_role = F.max(struct("turn", "role"))["role"]
    conversation_window = Window.partitionBy("conv_id").orderBy("block")
    return (
        blocked_df.groupBy("conv_id", "block")
        .agg(last_role.alias("role"))
        .withColumn("earlier", lag("role").over(conversation_window))
        .withColumn("later", lead("role").over(conversation_window))
        .selectExpr(
            "conv_id", "block", "stack(2, -1, earlier, 1, later) AS (side, role)"
        )
        .filter("role IS NOT NULL")
    )


def _validate_turn(template: ChatTemplate) -> Column:
    role, state = col("role"), col("state")
    valid_transitions = [
        (role == name) & state.eqNullSafe(lit(previous))
        for name, role_spec in template.roles.items()
        for previous in role_spec.follows
    ]
    terminal_roles = [
        name for name, role_spec in template.roles.items() if role_spec.may_end
    ]
    return (
        when(~role.isin(*template.roles), "unknown role")
        .when(col("same_turn") & (col("place") > 0), "repeated turn")
        .when(~array_contains(array(valid_transitions), True), "out of order")
        .when(col("is_last") & ~role.isin(*terminal_roles), "unfinished")
    )


def _build_segments(template: ChatTemplate) -> Column:
    def make_segment(text: Column | str, loss: bool = False) -> Column:
        return struct(lit(text).alias("text"), lit(loss).alias("loss"))

    role = col("role")
    text = template.escape(col("text"))
    before_name, before_text, after_text = template.other_role
    unknown_role_parts = (
        before_name,
        template.escape(role),
        before_text,
        text,
        after_text,
    )
    turn_segments = array(*map(make_segment, unknown_role_parts))
    for name, role_spec in template.roles.items():
        role_segments = array(
            make_segment(role_spec.opening),
            make_segment(text, role_spec.loss_on_text),
            make_segment(role_spec.closing, role_spec.loss_on_closing),
        )
        turn_segments = when(role == name, role_segments).otherwise(turn_segments)
    prefix = F.slice(
        array(make_segment(template.beginning)), 1, isnull("state").cast("int")
    )
    return concat(prefix, turn_segments)
