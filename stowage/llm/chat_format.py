"""Conversations as training text, with the parts that count for the loss marked.

A template states the control strings around a turn, which roles may follow which,
and whose words are learned.  A finite-state machine folds over the roles of a
conversation to tell whether their order is allowed; the same rows then become text
segments, each with a loss flag.  Control strings inside a text are escaped, so the
formatted text can be taken apart again without loss.

A conversation becomes one value, as its order and digests ask, so a single one must
fit in a task's memory; conversations are spread over tasks.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, FAILED = "start", "failed"


@dataclass(frozen=True)
class ChatTemplate:
    """Control strings, allowed turn order and learned roles of a chat format.

    ``opening`` and ``closing`` must begin with ``<|``, the pair that escaping keeps
    out of texts and roles.
    """

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>\n"
    learned: tuple[str, ...] = ("assistant",)
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        START: ("system", "user"),
        "system": ("user",),
        "user": ("assistant",),
        "assistant": ("user",),
    })
    final: tuple[str, ...] = ("assistant",)


CHAT = ChatTemplate()


def escape(text: Column) -> Column:
    """Double backslashes, then break up ``<|``; null becomes empty."""
    doubled = F.replace(F.coalesce(text, F.lit("")), F.lit("\\"), F.lit("\\\\"))
    return F.replace(doubled, F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"\\([\\|])", "$1")


def escape_role(role: Column) -> Column:
    """As ``escape``; a line break, which ends a role, becomes ``\\n``."""
    return F.replace(escape(role), F.lit("\n"), F.lit("\\n"))


def unescape_role(role: Column) -> Column:
    return unescape(F.regexp_replace(role, r"(?<!\\)((?:\\\\)*)\\n", "$1\n"))


def turn_order(roles: Column, template: ChatTemplate = CHAT) -> Column:
    """Fold the state machine over an array of roles; True if it ends in a final state."""
    allowed = F.array(*[F.lit(f"{a}\n{b}") for a, nexts in template.follows.items() for b in nexts])

    def step(state: Column, role: Column) -> Column:
        return F.when(F.array_contains(allowed, F.concat(state, F.lit("\n"), role)), role).otherwise(FAILED)

    state = F.aggregate(F.transform(roles, lambda r: F.coalesce(r, F.lit(""))), F.lit(START), step)
    return state.isin(*template.final)


def format_chats(turns: DataFrame, template: ChatTemplate = CHAT) -> DataFrame:
    """One row per ``conv_id``: ``valid_order`` and ``segments``.

    ``segments`` is an array of ``text`` and ``loss``; its texts joined are the
    formatted conversation.  Turns are ordered by ``turn``, then role and text where
    turns repeat; null turns come first.  Null texts and roles count as empty.
    Conversations in a wrong order are formatted too, with ``valid_order`` false.
    """
    turn = F.struct("turn", "role", "text")
    chats = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def segments(t: Column) -> Column:
        def part(text: Column, loss: Column) -> Column:
            return F.struct(text.alias("text"), loss.alias("loss"))

        quiet = F.lit(False)
        return F.array(
            part(F.concat(F.lit(template.opening), escape_role(t["role"]), F.lit("\n")), quiet),
            part(escape(t["text"]), F.coalesce(t["role"].isin(*template.learned), quiet)),
            part(F.lit(template.closing), quiet))

    return chats.select(
        "conv_id", turn_order(F.col("turns.role"), template).alias("valid_order"),
        F.flatten(F.transform("turns", segments)).alias("segments"))


def formatted_text(segments: Column) -> Column:
    return F.array_join(segments["text"], "")


def learned_text(segments: Column) -> Column:
    """The original words under the loss flag, joined."""
    learned = F.filter(segments, lambda s: s["loss"])
    return F.array_join(F.transform(learned, lambda s: unescape(s["text"])), "")


def read_turns(formatted: Column, template: ChatTemplate = CHAT) -> Column:
    """Take a formatted conversation apart: an array of ``role`` and ``text``."""
    quoted = "\\Q" + template.closing + "\\E"
    pieces = F.split(formatted, quoted)
    turns = F.slice(pieces, F.lit(1), F.size(pieces) - 1)

    def parse(piece: Column) -> Column:
        body = F.substring(piece, F.lit(len(template.opening) + 1), F.length(piece))
        role = F.substring_index(body, "\n", 1)
        text = F.substring(body, F.length(role) + 2, F.length(body))
        return F.struct(unescape_role(role).alias("role"), unescape(text).alias("text"))

    return F.transform(turns, parse)


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, read them back and digest what was read.

    Returns conv_id, n_turns, turns_sha256 (role and text of each turn, each followed
    by a line break), loss_chars and loss_sha256 (the learned words), formatted_chars,
    valid_order.
    """
    chats = format_chats(turns).select(
        "conv_id", "valid_order", formatted_text(F.col("segments")).alias("formatted"),
        learned_text(F.col("segments")).alias("learned"))
    read = chats.withColumn("read", read_turns(F.col("formatted")))
    lines = F.transform("read", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id", F.size("read").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"), "valid_order")
