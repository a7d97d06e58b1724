r"""Format conversations as training text that can be read back without loss.

A turn is written as ``[INST]text[/INST]`` (user), ``text</s>`` (assistant),
``<<SYS>>text<</SYS>>`` (system) or ``<<ROLE name>>text<</ROLE>>`` (any other
role). A deterministic parser reads the result back. If it does not recover the
source turns, because a text holds control strings itself, the texts are
escaped (one backslash after the control string's first character) and the
result is parsed again; formatting fails rather than return a text that reads
back differently.

A conversation is one row, since it becomes one text; its turns are put in order
by number, then role and text.

Edge cases: NULL texts and roles are empty strings; repeated turns are kept; a
NULL conversation id is a conversation of its own.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CONTROL = r"(/?INST\]|/s>|</?SYS>>|</?ROLE)"
ENDS = r"(?<=\[/INST\]|</s>|<</SYS>>|<</ROLE>>)"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` worked out once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def escape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])(\\*){CONTROL}", r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(\\*){CONTROL}", r"$1$2$3")


def render(turn: Column, text: Column) -> Column:
    role = turn["role"]
    return (F.when(role == "assistant", F.concat(text, F.lit("</s>")))
            .when(role == "user", F.concat(F.lit("[INST]"), text, F.lit("[/INST]")))
            .when(role == "system", F.concat(F.lit("<<SYS>>"), text, F.lit("<</SYS>>")))
            .otherwise(F.concat(F.lit("<<ROLE "), F.url_encode(role), F.lit(">>"), text, F.lit("<</ROLE>>"))))


def pieces(formatted: Column) -> Column:
    """The formatted text cut after each turn."""
    return F.filter(F.split(formatted, ENDS), lambda piece: piece != "")


def parse_turn(piece: Column) -> Column:
    def inner(start: int | Column, end: int) -> Column:
        return F.substring(piece, F.lit(start) if isinstance(start, int) else start, F.length(piece) - start - end + 1)

    def turn(role: Column, text: Column) -> Column:
        return F.struct(role.alias("role"), unescape(text).alias("text"))

    head = F.locate(">>", piece)
    return (F.when(piece.startswith("[INST]"), turn(F.lit("user"), inner(7, 7)))
            .when(piece.startswith("<<SYS>>"), turn(F.lit("system"), inner(8, 8)))
            .when(piece.startswith("<<ROLE "), turn(F.url_decode(F.substring(piece, F.lit(8), head - 8)), inner(head + 2, 9)))
            .otherwise(turn(F.lit("assistant"), inner(1, 4))))


def parse(formatted: Column) -> Column:
    """The turns (role, text) of a formatted text."""
    return F.transform(pieces(formatted), parse_turn)


def format_chats(turns: DataFrame, key: str = "conv_id", order: str = "turn") -> DataFrame:
    """(key, formatted, mask): one row per conversation.

    ``mask`` has for each turn its length in ``formatted`` and how many of its
    first characters are to be learnt: the text of an assistant's turn.
    """
    turn = F.struct(F.col(order).alias("at"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    chats = turns.groupBy(key).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    source = F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    plain = F.array_join(F.transform("turns", lambda t: render(t, t["text"])), "")
    safe = F.array_join(F.transform("turns", lambda t: render(t, escape(t["text"]))), "")
    checked = let(source, lambda s: let(plain, lambda p: F.when(parse(p) == s, p).otherwise(let(safe, lambda e: F.when(
        parse(e) == s, e).otherwise(F.raise_error(F.lit("a conversation can't be read back")))))))
    mask = F.transform(pieces(F.col("formatted")), lambda piece: F.struct(
        F.length(piece).alias("n_chars"),
        F.when(piece.rlike(r"^(?!\[INST\]|<<SYS>>|<<ROLE )"), F.length(piece) - 4).otherwise(0).alias("loss_chars")))
    return chats.select(key, checked.alias("formatted")).select(key, "formatted", mask.alias("mask"))


def learnt_text(formatted: Column, mask: Column) -> Column:
    """All text under the loss mask, as it was in the source."""
    under = F.zip_with(pieces(formatted), mask, lambda piece, m: unescape(F.substring(piece, F.lit(1), m["loss_chars"])))
    return F.array_join(under, "")
