"""Chat formatting with turn-order checks and a loss mask.

A declarative template says how each role's turns are marked, which roles
count towards the training loss, and which role may follow which. A finite
state machine over the roles checks the order. All steps are built-in
DataFrame expressions.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """Marks, loss flags and turn order of a chat format.

    ``turns`` maps a role to (opening mark, closing mark, counts towards loss).
    Turns of roles that are not listed carry their role's name between the
    three marks of ``other``. ``order`` maps (state, role) to the next state,
    from state ``start``; a pair that is not listed breaks the order. A
    conversation may end in the states of ``final``. Marks are separated from
    the text by one space; none may hold a backslash, lie within another, or
    start with the end of another.
    """

    turns: dict[str, tuple[str, str, bool]] = field(default_factory=lambda: {
        "system": ("<<SYS>>", "<</SYS>>", False),
        "user": ("[INST]", "[/INST]", False),
        "assistant": ("<s>", "</s>", True),
    })
    other: tuple[str, str, str] = ("[ROLE]", "[:]", "[/ROLE]")
    order: dict[tuple[str, str], str] = field(default_factory=lambda: {
        ("start", "system"): "instructed",
        ("start", "user"): "asked",
        ("instructed", "user"): "asked",
        ("asked", "assistant"): "answered",
        ("answered", "user"): "asked",
    })
    final: tuple[str, ...] = ("answered",)

    def marks(self) -> list[str]:
        return [m for a, b, _ in self.turns.values() for m in (a, b)] + list(self.other)

    def __post_init__(self) -> None:
        marks = self.marks()
        for a in marks:
            if len(a) < 2 or "\\" in a or a != a.strip():
                raise ValueError(f"unusable mark {a!r}")
            for b in marks:
                if a != b and a in b or any(b.startswith(a[-k:]) for k in range(1, len(a))):
                    raise ValueError(f"marks {a!r} and {b!r} can't be told apart")


def escape(text: Column, template: ChatTemplate) -> Column:
    """Text in which no mark of the template occurs; :func:`unescape` undoes it.

    Backslashes are doubled, and a single one parts the first character of
    every mark from the rest.
    """
    inside = "|".join(f"{re.escape(m[0])}(?={re.escape(m[1:])})" for m in template.marks())
    doubled = F.regexp_replace(text, r"\\", r"\\\\")
    return F.regexp_replace(doubled, f"({inside})", r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"\\(\\?)", "$1")


def format_conversations(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """One formatted text per conversation, cut into segments with loss flags.

    ``turns`` has conv_id, turn, role and text; other columns are ignored.
    Turns are ordered by turn, then role and text; those without a number come
    first. A null role or text counts as empty. Repeated rows are turns of
    their own. Conversations in a wrong order are formatted all the same.

    Returns conv_id, formatted, segments (array of text and loss), order_ok
    and first_bad_turn (position from 0, null if none). A conversation is one
    training text, so its turns end up in one row.
    """
    grouped = turns.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct(
            "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
        ))).alias("turns")
    )

    def segments(turn: Column) -> Column:
        role = turn["role"]
        name, colon, close = template.other
        opening = F.concat(F.lit(name + " "), escape(role, template), F.lit(f" {colon} "))
        closing, loss = F.lit(" " + close), F.lit(False)
        for known, (before, after, counts) in template.turns.items():
            opening = F.when(role == known, F.lit(before + " ")).otherwise(opening)
            closing = F.when(role == known, F.lit(" " + after)).otherwise(closing)
            loss = F.when(role == known, F.lit(counts)).otherwise(loss)
        return F.array(
            F.struct(opening.alias("text"), F.lit(False).alias("loss")),
            F.struct(escape(turn["text"], template).alias("text"), loss.alias("loss")),
            F.struct(closing.alias("text"), F.lit(False).alias("loss")),
        )

    def step(seen: Column, turn: Column) -> Column:
        state = F.lit("broken")
        for (before, role), after in template.order.items():
            state = F.when((seen["state"] == before) & (turn["role"] == role), F.lit(after)).otherwise(state)
        bad = F.when((state == "broken") & seen["bad"].isNull(), seen["position"]).otherwise(seen["bad"])
        return F.struct((seen["position"] + 1).alias("position"), state.alias("state"), bad.alias("bad"))

    start = F.struct(F.lit(0).alias("position"), F.lit("start").alias("state"), F.lit(None).cast("int").alias("bad"))
    checked = grouped.select(
        "conv_id",
        F.flatten(F.transform("turns", segments)).alias("segments"),
        F.aggregate("turns", start, step).alias("end"),
    )
    return checked.select(
        "conv_id",
        F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("formatted"),
        "segments",
        F.col("end.state").isin(*template.final).alias("order_ok"),
        F.col("end.bad").alias("first_bad_turn"),
    )


def read_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """The turns of a formatted text, as an array of role and text."""
    name, colon, close = map(re.escape, template.other)
    opening = "|".join([re.escape(a) for a, _, _ in template.turns.values()] + [f"{name} (.*?) {colon}"])
    closing = "|".join([re.escape(b) for _, b, _ in template.turns.values()] + [close])
    pattern = F.lit(f"(?s)({opening}) (.*?) (?:{closing})")
    parts = F.arrays_zip(*(F.regexp_extract_all(formatted, pattern, F.lit(i)).alias(n)
                           for i, n in ((1, "mark"), (2, "name"), (3, "text"))))

    def turn(part: Column) -> Column:
        role = unescape(part["name"])
        for known, (before, _, _) in template.turns.items():
            role = F.when(part["mark"] == before, F.lit(known)).otherwise(role)
        return F.struct(role.alias("role"), unescape(part["text"]).alias("text"))

    return F.transform(parts, turn)


def conversation_digests(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Digests of what the formatted conversations say when they are read back.

    turns_sha256 covers role, newline, text and newline of every turn;
    loss_sha256 covers the unescaped text under the loss mask.
    """
    read = format_conversations(turns, template).select(
        "conv_id", "formatted", "order_ok", "first_bad_turn",
        read_turns(F.col("formatted"), template).alias("turns"),
        F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), "").alias("learnt"),
    )
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.char_length("learnt").cast("long").alias("loss_chars"),
        F.sha2("learnt", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
        "order_ok", "first_bad_turn",
    )
