"""Format conversations as training text with a loss mask, using only built-in Spark functions.

A `ChatTemplate` defines the delimiters around each role's text, which segments contribute to the
loss, and a finite-state machine that validates role order. The state is the previous turn's role.

Control strings in the text are escaped with a backslash after their first character, so `</s>`
becomes `<\\/s>`. Sequences that already look escaped get an extra backslash. This makes escaping
reversible and leaves all other text, including backslashes, unchanged.
"""

import dataclasses
import re
from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwarden.operators.blocks import BlockPartitioning
from feedwarden.operators.ordered import (
    BlockWindowFunction,
    running_count,
    with_window_columns,
)

_END_TURN_SENTINEL = 2**63 - 1


@dataclass(frozen=True)
class RoleFormat:
    """A role's delimiters, and whether its text and closing delimiter contribute to the loss."""

    opening: str
    closing: str
    learn_text: bool = False
    learn_closing: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """A conversation format and its allowed role transitions."""

    roles: Mapping[str, RoleFormat]
    first_roles: Collection[str]
    next_roles: Mapping[str, Collection[str]]
    last_roles: Collection[str]
    beginning: str = "<s>"
    other_role: tuple[str, str, str] = ("[ROLE]", "[SAYS]", "[/ROLE]")
    """The prefix, name/text separator and suffix used for roles not in `roles`."""

    def __post_init__(self) -> None:
        controls = self.control_strings
        reserved = {control[:1] for control in controls} | {"\\"}
        for control in controls:
            is_prefix = any(
                other != control and other.startswith(control) for other in controls
            )
            if (
                len(control) < 2
                or control[0] == "\\"
                or reserved & set(control[1:])
                or is_prefix
            ):
                raise ValueError(
                    f"the control string {control!r} could not be told from others"
                )
        openings = [self.other_role[0], *(fmt.opening for fmt in self.roles.values())]
        if len({self.beginning, *openings}) <= len(openings):
            raise ValueError("every role needs an opening of its own")

    @property
    def control_strings(self) -> list[str]:
        """All distinct control strings used by the template, sorted."""
        delimiters = (
            marker
            for fmt in self.roles.values()
            for marker in (fmt.opening, fmt.closing)
        )
        return sorted({self.beginning, *self.other_role, *delimiters})

    def _control_start(self, escape_pattern: str) -> str:
        """Build a regex for a control string's first character when `escape_pattern` follows it."""
        return "|".join(
            f"{re.escape(control[0])}(?={escape_pattern}{re.escape(control[1:])})"
            for control in self.control_strings
        )

    def escape(self, text: Column) -> Column:
        """Escape all control strings in `text`."""
        return F.regexp_replace(text, self._control_start(r"\\*+"), r"$0\\")

    def unescape(self, text: Column) -> Column:
        """Reverse `escape`, restoring the original text."""
        return F.regexp_replace(text, "(" + self._control_start(r"\\++") + r")\\", "$1")


INSTRUCTION_TEMPLATE = ChatTemplate(
    roles={
        "system": RoleFormat("[SYS]", "[/SYS]"),
        "user": RoleFormat("[INST]", "[/INST]"),
        "assistant": RoleFormat("[REPLY]", "</s>", learn_text=True),
        "tool": RoleFormat("[TOOL]", "[/TOOL]"),
    },
    first_roles=("system", "user"),
    next_roles={
        "system": ("user",),
        "user": ("assistant",),
        "assistant": ("user", "tool"),
        "tool": ("assistant", "tool"),
    },
    last_roles=("assistant",),
)


def _is_valid_transition(
    template: ChatTemplate, prev_role: Column, role: Column
) -> Column:
    is_allowed = F.when(prev_role.isNull(), role.isin(*template.first_roles))
    for from_role, to_roles in template.next_roles.items():
        is_allowed = is_allowed.when(prev_role == from_role, role.isin(*to_roles))
    return is_allowed.otherwise(False)


def _build_turn_segments(
    template: ChatTemplate, role: Column, text: Column, is_first: Column
) -> Column:
    def build_segment(content: Column | str, loss: bool = False) -> Column:
        return F.struct(F.lit(content).alias("text"), F.lit(loss).alias("loss"))

    def build_turn(opening: Column, fmt: RoleFormat) -> Column:
        return F.array(
            build_segment(
                F.concat(F.when(is_first, template.beginning).otherwise(""), opening)
            ),
            build_segment(template.escape(text), fmt.learn_text),
            build_segment(fmt.closing, fmt.learn_closing),
        )

    prefix, separator, suffix = template.other_role
    fallback_opening = F.concat(F.lit(prefix), template.escape(role), F.lit(separator))
    segments = build_turn(fallback_opening, RoleFormat(prefix, suffix))
    for name, fmt in template.roles.items():
        segments = F.when(role == name, build_turn(F.lit(fmt.opening), fmt)).otherwise(
            segments
        )
    return segments


def format_turns(
    turns: DataFrame, template: ChatTemplate = INSTRUCTION_TEMPLATE
) -> DataFrame:
    """Apply the chat template to rows of `conv_id`, `turn`, `role` and `text`.

    Returns one row per turn with `conv_id`, `turn_number` (1-based), `role`, `in_order` (whether
    the role transition is valid) and `segments` (opening, text and closing, each with a `loss`
    flag). Very long conversations are split into blocks that are formatted in parallel.

    Turns are ordered by `turn`, nulls last, with ties broken by role and text. No rows are dropped:
    duplicates become separate turns, and out-of-order turns and unknown roles are formatted and
    flagged. A null role or text becomes an empty string, and rows with a null `conv_id` form one
    conversation. Other columns are ignored, and empty input produces an empty result.
    """
    normalized_df = turns.select(
        "conv_id",
        F.coalesce("turn", F.lit(_END_TURN_SENTINEL)).alias("turn"),
        *(F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")),
    )
    blocks = BlockPartitioning.plan(normalized_df, ["conv_id"], ["turn"])
    lag_role = BlockWindowFunction(
        local=lambda window: F.lag("role").over(window),
        summary=F.max(F.struct("turn", "role"))["role"],
        carried=lambda name, block_window: F.lag(name).over(block_window),
        merge=F.coalesce,
    )
    tiebreak_blocks = dataclasses.replace(blocks, order=["turn", "role", "text"])
    prev_role, role = F.col("state"), F.col("role")
    return with_window_columns(
        normalized_df, tiebreak_blocks, state=lag_role, turn_number=running_count()
    ).select(
        "conv_id",
        "turn_number",
        "role",
        _is_valid_transition(template, prev_role, role).alias("in_order"),
        _build_turn_segments(template, role, F.col("text"), prev_role.isNull()).alias(
            "segments"
        ),
    )


def _validation_aggregates(template: ChatTemplate) -> list[Column]:
    has_valid_last_role = F.max_by(
        F.col("role").isin(*template.last_roles), "turn_number"
    )
    return [
        (F.bool_and("in_order") & has_valid_last_role).alias("is_valid"),
        F.min(F.when(~F.col("in_order"), F.col("turn_number"))).alias("first_bad_turn"),
    ]


def _collect_segments() -> Column:
    sorted_turns = F.sort_array(F.collect_list(F.struct("turn_number", "segments")))
    return F.flatten(sorted_turns["segments"]).alias("segments")


def validate_conversations(
    formatted_df: DataFrame, template: ChatTemplate = INSTRUCTION_TEMPLATE
) -> DataFrame:
    """Validate `format_turns` output, returning `is_valid` and `first_bad_turn` per `conv_id`.

    `first_bad_turn` is null if all role transitions are valid, even if the conversation ends early.
    """
    return formatted_df.groupBy("conv_id").agg(*_validation_aggregates(template))


def build_training_examples(
    formatted_df: DataFrame, turns_per_part: int = 1024
) -> DataFrame:
    """Build `segments` and `text` per conversation, splitting long ones into 0-based `part`s."""
    part = F.floor((F.col("turn_number") - 1) / turns_per_part).alias("part")
    parts = formatted_df.groupBy("conv_id", part).agg(_collect_segments())
    return parts.withColumn("text", F.array_join("segments.text", ""))


def assemble_conversations(
    formatted_df: DataFrame, template: ChatTemplate = INSTRUCTION_TEMPLATE
) -> DataFrame:
    """Return `segments`, `text` and validation results per conversation; each must fit in memory."""
    conversations = formatted_df.groupBy("conv_id").agg(
        _collect_segments(), *_validation_aggregates(template)
    )
    return conversations.withColumn("text", F.array_join("segments.text", ""))


def parse_turns(text: Column, template: ChatTemplate = INSTRUCTION_TEMPLATE) -> Column:
    """Parse a formatted conversation into the `role` and original `text` of each turn."""
    prefix, separator, suffix = template.other_role

    def strip_delimiters(turn: Column, opening: str, closing: str) -> Column:
        return F.substring(
            turn, len(opening) + 1, F.length(turn) - len(opening + closing)
        )

    def parse_turn(turn: Column) -> Column:
        role_and_content = strip_delimiters(turn, prefix, suffix)
        role = template.unescape(F.substring_index(role_and_content, separator, 1))
        content = F.substring_index(role_and_content, separator, -1)
        for name, fmt in template.roles.items():
            is_role = turn.startswith(fmt.opening)
            role = F.when(is_role, name).otherwise(role)
            content = F.when(
                is_role, strip_delimiters(turn, fmt.opening, fmt.closing)
            ).otherwise(content)
        return F.struct(role.alias("role"), template.unescape(content).alias("text"))

    formats = [RoleFormat(prefix, suffix), *template.roles.values()]
    turn_pattern = "|".join(
        f"{re.escape(f.opening)}.*?{re.escape(f.closing)}" for f in formats
    )
    return F.transform(
        F.regexp_extract_all(text, F.lit(f"(?s){turn_pattern}"), 0), parse_turn
    )
