"""Formatting of conversations as training text with a loss mask.

A template declares the marks around a turn, which roles may follow each other and whose
text is learned.  It defines a finite-state machine whose state is the last role.  Each of
its steps reads one turn, tells whether the turn is in order, and emits the turn's text
segments with their loss flags.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START_STATE = "start"


@dataclass(frozen=True)
class ChatTemplate:
    """Marks and turn order of a chat format.

    A turn is written as ``opening`` + role + line break + text + ``closing``.  Both marks
    start with ``<|``, which never occurs inside a turn: a backslash goes between
    the two characters, after those already there, and is taken out again on reading.
    ``follows`` maps a state (``start`` or the last role) to the roles that may come
    next, ``final`` has the roles that may end a conversation.
    """

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>\n"
    learned: tuple[str, ...] = ("assistant",)
    follows: dict[str, tuple[str, ...]] = field(
        default_factory=lambda: {
            START_STATE: ("system", "user"),
            "system": ("user",),
            "user": ("assistant",),
            "assistant": ("user", "tool"),
            "tool": ("assistant", "tool"),
        }
    )
    final: tuple[str, ...] = ("assistant",)


CHAT = ChatTemplate()


def escape(text: Column) -> Column:
    """Text in which ``<|`` does not occur."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def _escape_role(role: Column) -> Column:
    return escape(F.replace(F.replace(role, F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n")))


def _unescape_role(role: Column) -> Column:
    plain = F.transform(F.split(unescape(role), r"\\\\"), lambda part: F.replace(part, F.lit("\\n"), F.lit("\n")))
    return F.array_join(plain, "\\")


def _steps(rows: Column, template: ChatTemplate) -> Column:
    """The machine's step at every turn: ``in_order``, and ``segments`` of ``text`` and ``loss``.

    A role out of order also becomes the state, so that the turns after it are still written.
    """
    moves = [f"{state}>{role}" for state, roles in template.follows.items() for role in roles]

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    def step(row: Column, number: Column) -> Column:
        state = F.coalesce(F.get(rows, number - 1)["role"], F.lit(START_STATE))
        head = F.concat(F.lit(template.opening), _escape_role(row["role"]), F.lit("\n"))
        return F.struct(
            F.concat(state, F.lit(">"), row["role"]).isin(moves).alias("in_order"),
            F.array(
                segment(head, F.lit(False)),
                segment(escape(row["text"]), row["role"].isin(*template.learned)),
                segment(F.lit(template.closing), F.lit(False)),
            ).alias("segments"),
        )

    return F.transform(rows, step)


def format_conversations(turns: DataFrame, template: ChatTemplate = CHAT) -> DataFrame:
    """One formatted text per conversation, with the segments it is made of.

    ``turns`` has conv_id, ``turn``, ``role`` and ``text``.  Turns are ordered by ``turn``,
    equal ones by role and text; a NULL role or text counts as empty, and rows without
    conv_id form one conversation.  Returns conv_id, ``formatted``, ``segments``
    (consecutive pieces of it as ``text`` and ``loss``) and ``valid``, whether the roles
    follow the template's order.  Conversations out of order are formatted all the same.
    """
    rows = turns.select(
        "conv_id",
        F.struct(
            "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
        ).alias("row"),
    )
    grouped = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("row")).alias("rows"))

    walked = grouped.select(
        "conv_id",
        _steps(F.col("rows"), template).alias("steps"),
        F.element_at("rows", -1)["role"].isin(*template.final).alias("ended"),
    )
    made = walked.select(
        "conv_id",
        F.flatten("steps.segments").alias("segments"),
        (F.col("ended") & F.forall("steps", lambda step: step["in_order"])).alias("valid"),
    )
    return made.select("conv_id", F.array_join(F.col("segments.text"), "").alias("formatted"), "segments", "valid")


def read_turns(formatted: Column, template: ChatTemplate = CHAT) -> Column:
    """The turns of a formatted text, as an array of ``role`` and ``text``."""
    parts = F.split(formatted, r"\Q" + template.opening + r"\E")

    def turn(part: Column) -> Column:
        role = F.substring_index(part, "\n", 1)
        text = F.substring(part, F.length(role) + 2, F.length(part) - F.length(role) - 1 - len(template.closing))
        return F.struct(_unescape_role(role).alias("role"), unescape(text).alias("text"))

    return F.transform(F.slice(parts, 2, F.size(parts)), turn)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Formats conversations and sums up what the formatted texts say when read back.

    ``turns_sha256`` covers role, line break, text and line break of every turn, and
    ``loss_sha256`` the unescaped texts under the loss mask, one after the other.
    """
    made = format_conversations(turns).select(
        "conv_id",
        read_turns(F.col("formatted")).alias("turns"),
        F.array_join(
            F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), ""
        ).alias("learned"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
        "valid",
    )
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return made.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length("learned").cast("bigint").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        "formatted_chars",
        "valid",
    )
