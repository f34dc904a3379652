"""Chat formatting: conversations rendered through a declarative template with loss flags.

A template names the control strings, the turn orders it accepts (a finite-state
machine whose state is the last role read) and the roles that are trained on.
Each conversation becomes a list of text segments, every one flagged as inside
or outside the loss; the formatted text is their concatenation.  Control
strings that occur inside a message are escaped, so the text can be read back
into exactly the turns that went in.

Defined results for odd rows: a null text or role counts as empty; turns are
ordered by turn number (null first), then role and text, and repeated rows all
stay; an unlisted role or a turn out of order makes ``valid`` false and
``invalid_turn`` its position, the conversation is still formatted; an empty
table gives an empty result.  One conversation is one output row, so its turns
meet in one task by definition; no other rows do.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START = "start"


@dataclass(frozen=True)
class ChatTemplate:
    """``turn_start role \\n text turn_end`` per turn; ``orders`` maps a state to the roles that may follow."""

    turn_start: str = "<|im_start|>"
    turn_end: str = "<|im_end|>\n"
    loss_roles: tuple[str, ...] = ("assistant",)
    orders: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        START: ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})


def _escape(text: Column) -> Column:
    """A backslash before every backslash and before the bar of ``<|``, so no control string remains."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def _unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def _first_invalid(roles: Column, template: ChatTemplate) -> Column:
    """Position of the first turn the state machine rejects, or null."""
    steps = [f"{a}>{b}" for a, after in template.orders.items() for b in after]
    moves = F.transform(roles, lambda role, i: F.concat_ws(
        ">", F.when(i == 0, F.lit(START)).otherwise(F.get(roles, i - 1)), role))
    bad = F.array_position(F.transform(moves, lambda m: ~m.isin(steps)), True)
    return F.when(bad > 0, bad - 1)


def format_conversations(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """``(conv_id, n_turns, valid, invalid_turn, segments, formatted)`` per conversation.

    ``segments`` is an array of ``(text, loss)``.  Texts are escaped before the
    turns are grouped, row by row in generated code.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    header_role = F.replace(_escape(role), F.lit("\n"), F.lit("\\\n"))
    rows = turns.select("conv_id", F.struct(
        "turn", role.alias("role"), _escape(text).alias("body"), header_role.alias("header")).alias("turn"))
    grouped = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    segments = F.flatten(F.transform("turns", lambda t: F.array(
        F.struct(F.concat(F.lit(template.turn_start), t["header"], F.lit("\n")).alias("text"),
                 F.lit(False).alias("loss")),
        F.struct(t["body"].alias("text"), t["role"].isin(list(template.loss_roles)).alias("loss")),
        F.struct(F.lit(template.turn_end).alias("text"), F.lit(False).alias("loss")))))
    out = grouped.select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                         _first_invalid(F.col("turns.role"), template).alias("invalid_turn"),
                         segments.alias("segments"))
    return out.select("conv_id", "n_turns", F.col("invalid_turn").isNull().alias("valid"), "invalid_turn",
                      "segments", F.array_join("segments.text", "").alias("formatted"))


def parse_formatted(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """The turns ``array<(role, text)>`` read back from a formatted text."""
    parts = F.filter(F.split(formatted, rf"\Q{template.turn_end}\E"), lambda p: p != "")
    skip = len(template.turn_start) + 1
    header = r"(?s)^((?:[^\\\n]|\\.)*)\n"

    def turn(part: Column) -> Column:
        body = F.substr(part, F.lit(skip))
        raw_role = F.regexp_extract(body, header, 1)
        return F.struct(_unescape(raw_role).alias("role"),
                        _unescape(F.substr(body, F.length(raw_role) + 2)).alias("text"))

    return F.transform(parts, turn)


def formatted_digests(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Per conversation: turn count, digests of the turns and of the trained text as read back from the output."""
    done = format_conversations(turns, template)
    trained = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: _unescape(s["text"]))
    read = done.select("*", parse_formatted(F.col("formatted"), template).alias("read"),
                       F.array_join(trained, "").alias("trained"))
    lines = F.array_join(F.transform("read", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("read").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"), "valid", "invalid_turn")
