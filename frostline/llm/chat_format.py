r"""Conversations as training text, with a mask of what a model learns from. Spark expressions only.

    <|im_start|>user
    First question.<|im_part|>Another one right after it.<|im_end|>
    <|im_start|>assistant
    The answer.<|im_end|>

Consecutive turns of one role become one message whose texts are kept apart by a mark. A text may
itself hold such marks: `<|` is written `<\|` there, `<\|` as `<\\|` and so on, so that only the
template's own marks read `<|` and every text can be read back unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, PART, END = "<|im_start|>", "<|im_part|>", "<|im_end|>\n"


def _pattern(mark: str) -> str:
    return mark.replace("|", r"\|")


def escaped(text: Column) -> Column:
    """`text` with one backslash more in everything that looks like the start of a mark."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _role_out(role: Column) -> Column:
    """A role on one line: backslash and line break as two characters each."""
    return escaped(F.replace(F.replace(role, F.lit("\\"), F.lit("\\b")), F.lit("\n"), F.lit("\\n")))


def _role_in(text: Column) -> Column:
    return F.replace(F.replace(unescaped(text), F.lit("\\n"), F.lit("\n")), F.lit("\\b"), F.lit("\\"))


def _messages(turns: Column) -> Column:
    """Adjacent turns of one role aggregated to (role, texts).

    Goes by positions, so the work is in proportion to the number of turns, however many there are.
    """
    places = F.when(F.size(turns) > 0, F.sequence(F.lit(0), F.size(turns) - 1))
    firsts = F.filter(places, lambda i: (i == 0) | (F.get(turns, i)["role"] != F.get(turns, i - 1)["role"]))
    ends = F.concat(F.slice(firsts, 2, F.size(turns)), F.array(F.size(turns)))
    return F.transform(
        F.arrays_zip(firsts.alias("first"), ends.alias("end")),
        lambda run: F.struct(
            F.get(turns, run["first"])["role"].alias("role"),
            F.transform(F.sequence(run["first"], run["end"] - 1), lambda i: F.get(turns, i)["text"]).alias("texts"),
        ),
    )


def _segment(text: Column, trained: Column) -> Column:
    return F.struct(text.alias("text"), trained.alias("trained"))


def format_conversations(
    turns: DataFrame,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    trained_roles: tuple[str, ...] = ("assistant",),
) -> DataFrame:
    """One row per conversation: its id, `formatted` (the training text) and `segments`.

    The texts of `segments` (text, trained) joined are `formatted`. `trained` is the loss mask: true
    for the texts of `trained_roles`, false for other texts and for all marks.

    Turns are ordered by `turn_col`, nulls first, then role and text; repeated rows all count. A null
    role or text is empty. Turns without a conversation id form one conversation. Other columns
    are not used. A conversation is one value, so it must stay below 2 GB.
    """
    one = F.struct(
        F.col(turn_col).alias("turn"),
        F.coalesce(F.col(role_col).cast("string"), F.lit("")).alias("role"),
        F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"),
    )
    ordered = turns.groupBy(F.col(id_col)).agg(F.array_sort(F.collect_list(one)).alias("turns"))
    merged = ordered.select(id_col, _messages(F.col("turns")).alias("messages"))

    def segments(message: Column) -> Column:
        lead = F.concat(F.lit(START), _role_out(message["role"]), F.lit("\n"))
        texts = F.transform(
            message["texts"],
            lambda text, i: F.array(
                _segment(F.when(i == 0, lead).otherwise(F.lit(PART)), F.lit(False)),
                _segment(escaped(text), message["role"].isin(*trained_roles)),
            ),
        )
        return F.concat(F.flatten(texts), F.array(_segment(F.lit(END), F.lit(False))))

    cut = merged.select(id_col, F.flatten(F.transform("messages", segments)).alias("segments"))
    return cut.select(id_col, F.array_join("segments.text", "").alias("formatted"), "segments")


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) that a formatted conversation was made from, in order."""
    messages = F.split(formatted, _pattern(START), -1)

    def turns(message: Column) -> Column:
        role = F.substring_index(message, "\n", 1)
        body = F.substring(message, F.length(role) + 2, F.length(message) - F.length(role) - 1 - len(END))
        return F.transform(
            F.split(body, _pattern(PART), -1),
            lambda text: F.struct(_role_in(role).alias("role"), unescaped(text).alias("text")),
        )

    return F.flatten(F.transform(F.slice(messages, 2, F.size(messages)), turns))


def trained_text(segments: Column) -> Column:
    """All text under the loss mask, as it was before formatting."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["trained"]), lambda s: unescaped(s["text"])), "")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Formats conversations and reads them back: number and checksum of turns and of the text learned from.

    `turns` has conv_id, turn, role and text. Returns conv_id, n_turns, turns_sha256 (over role, line
    break, text, line break of each turn), loss_chars, loss_sha256 and formatted_chars.
    """
    read = format_conversations(turns).select(
        "conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"), trained_text(F.col("segments")).alias("learned")
    )
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(lines.cast("binary"), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
