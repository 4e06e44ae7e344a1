"""Chat records of many layouts as one kind of turns, and as training text.

Data sets of conversations name their fields differently: prompt and response,
instruction and output, lists of messages.  The nested field paths that a record
fills are hashed, and the hash selects a mapping from a declared table, which says how the
fields become turns of a role and a text.  A new layout is one more line in the
table.

Turns are then written with a template that marks each of them.  Control strings
inside texts get a backslash, which reading takes away again, so no text can
pretend to be a mark.  Only built-in functions are used.
"""

from __future__ import annotations

import hashlib
from itertools import chain, combinations
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


class Turn(NamedTuple):
    """One turn from single fields; those that are filled are joined by an empty line."""

    role: str
    fields: tuple[str, ...]


class Messages(NamedTuple):
    """One turn for each element of an array of structs; ``roles`` gives other names of roles."""

    field: str
    role: str
    text: str
    roles: tuple[tuple[str, str], ...] = ()


class Layout(NamedTuple):
    name: str
    needs: tuple[str, ...]
    may_have: tuple[str, ...]
    turns: tuple[Turn | Messages, ...]


SYSTEM = Turn("system", ("system",))
SPEAKERS = (("human", "user"), ("gpt", "assistant"), ("bot", "assistant"), ("model", "assistant"))
LAYOUTS = (
    Layout("prompt and response", ("prompt", "response"), ("system",),
           (SYSTEM, Turn("user", ("prompt",)), Turn("assistant", ("response",)))),
    Layout("prompt and completion", ("prompt", "completion"), ("system",),
           (SYSTEM, Turn("user", ("prompt",)), Turn("assistant", ("completion",)))),
    Layout("question and answer", ("question", "answer"), ("context", "system"),
           (SYSTEM, Turn("user", ("context", "question")), Turn("assistant", ("answer",)))),
    Layout("instruction", ("instruction", "output"), ("input", "system"),
           (SYSTEM, Turn("user", ("instruction", "input")), Turn("assistant", ("output",)))),
    Layout("messages", ("messages[].role", "messages[].content"), ("system",),
           (SYSTEM, Messages("messages", "role", "content"))),
    Layout("conversations", ("conversations[].from", "conversations[].value"), ("system",),
           (SYSTEM, Messages("conversations", "from", "value", SPEAKERS))),
)
START, END = "<|im_start|>", "<|im_end|>\n"
# Control strings of common templates: <|...|>, <s> </s>, [INST] [/INST], <<SYS>> <</SYS>>.
OPEN, REST = r"([<\[])", r"(\||/?s>|/?SYS>>|/?INST\])"


def field_paths(kind: T.DataType, above: str = "") -> list[str]:
    """The paths of all fields below ``kind``: ``a``, ``a.b`` and, inside arrays, ``a[].b``."""
    if isinstance(kind, T.ArrayType):
        return field_paths(kind.elementType, above + "[]")
    if not isinstance(kind, T.StructType):
        return [above]
    dot = "." if above else ""
    return [p for f in kind.fields for p in field_paths(f.dataType, above + dot + f.name)]


def _field(path: str) -> Column:
    return F.col(".".join(f"`{part}`" for part in path.split(".")))


def _filled(path: str) -> Column:
    array, inside, field = path.partition("[].")
    return F.exists(_field(array), lambda x: x[field].isNotNull()) if inside else _field(path).isNotNull()


def _fingerprint(paths: tuple[str, ...]) -> str:
    return hashlib.sha256(",".join(sorted(paths)).encode()).hexdigest()


def fingerprints(layout: Layout) -> list[str]:
    """The hashes of all sets of fields that a record of this layout can fill."""
    more = chain.from_iterable(combinations(layout.may_have, n) for n in range(len(layout.may_have) + 1))
    return [_fingerprint(layout.needs + extra) for extra in more]


_TURNS = "array<struct<role:string,text:string>>"


def _text(value: Column) -> Column:
    return F.coalesce(value.cast("string"), F.lit(""))


def _from_messages(turn: Messages) -> Column:
    names = F.create_map(*[F.lit(x) for pair in turn.roles for x in pair]) if turn.roles else None

    def one(message: Column) -> Column:
        role = _text(message[turn.role])
        role = F.coalesce(F.element_at(names, role), role) if turn.roles else role
        return F.struct(role.alias("role"), _text(message[turn.text]).alias("text"))

    return F.transform(_field(turn.field), one)


def _turns(layout: Layout, known: set[str]) -> Column:
    parts = []
    for turn in layout.turns:
        if isinstance(turn, Messages):
            parts.append(_from_messages(turn))
        elif fields := [_field(f).cast("string") for f in turn.fields if f in known]:
            one = F.struct(F.lit(turn.role).alias("role"), F.concat_ws("\n\n", *fields).alias("text"))
            parts.append(F.when(F.coalesce(*fields).isNotNull(), F.array(one)).otherwise(F.array().cast(_TURNS)))
    return F.concat(*[p.cast(_TURNS) for p in parts])


def canonical_turns(records: DataFrame, *keep: str, layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """The columns ``keep`` of every record with its ``fingerprint``, ``layout`` and ``turns``.

    Turns are structs of ``role`` and ``text``.  Only fields that some layout names
    count, so ids, sources and other columns do not matter; NULL fields count as
    missing.  Inside a list of messages, a NULL role or text is an empty one.  A record of no known
    layout stays, with NULL ``layout`` and ``turns``: its fingerprint is what to add to the table.
    """
    named = {p for layout in layouts for p in layout.needs + layout.may_have}
    known = {p for p in field_paths(records.schema) if p in named}
    filled = F.array_compact(F.array(*[F.when(_filled(p), p) for p in sorted(known)]).cast("array<string>"))
    marked = records.withColumn("fingerprint", F.sha2(F.array_join(filled, ","), 256))
    fits = {y: F.col("fingerprint").isin(fingerprints(y)) for y in layouts if known.issuperset(y.needs)}
    name = F.coalesce(F.lit(None).cast("string"), *[F.when(fit, y.name) for y, fit in fits.items()])
    turns = F.coalesce(F.lit(None).cast(_TURNS), *[F.when(fit, _turns(y, known)) for y, fit in fits.items()])
    return marked.select(*keep, "fingerprint", name.alias("layout"), turns.alias("turns"))


def escape(text: Column) -> Column:
    """Put a backslash into every control string; one that already has some gets one more."""
    return F.regexp_replace(text, OPEN + r"(\\*)" + REST, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, OPEN + r"\\(\\*)" + REST, "$1$2$3")


def format_turns(chats: DataFrame, *keep: str, learn: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """``keep``, ``formatted`` and ``loss_mask`` of every row of ``chats``, a table with ``turns``.

    ``loss_mask`` has one element for each turn: skip ``skip`` characters from the end of what the
    last element covered, then learn the next ``learn``.  Those are the texts of the
    roles in ``learn``, without any marks.  No turns (or NULL) give an empty text and mask.
    """
    turns = F.coalesce("turns", F.array().cast(_TURNS))
    pieces = F.transform(turns, lambda t: F.struct(
        F.concat(F.lit(START), F.url_encode(t["role"]), F.lit("\n")).alias("head"), escape(t["text"]).alias("body"), t["role"].isin(*learn).alias("learnt")))
    written = chats.select(*keep, pieces.alias("_pieces"))

    def mask(piece: Column, at: Column) -> Column:
        body = F.length(piece["body"])
        before = F.length(piece["head"]) + F.when(at > 0, len(END)).otherwise(0)
        return F.struct(
            (before + F.when(piece["learnt"], 0).otherwise(body)).alias("skip"), F.when(piece["learnt"], body).otherwise(0).alias("learn"))

    formatted = F.array_join(F.transform("_pieces", lambda p: F.concat(p["head"], p["body"], F.lit(END))), "")
    return written.select(*keep, formatted.alias("formatted"), F.transform("_pieces", mask).alias("loss_mask"))


def read_turns(texts: DataFrame, *keep: str) -> DataFrame:
    """The ``turns`` of formatted texts, each with the part of its text that is ``learnt``, else NULL."""
    pieces = F.split("formatted", r"\Q" + END.strip() + r"\E\n", -1)
    apart = texts.select(*keep, "loss_mask", F.slice(pieces, F.lit(1), F.size(pieces) - 1).alias("_pieces"))

    def turn(piece: Column, at: Column) -> Column:
        head, mask = F.substring_index(piece, "\n", 1), F.get("loss_mask", at)
        start = mask["skip"] - F.when(at > 0, len(END)).otherwise(0) + 1
        return F.struct(
            F.url_decode(F.substring(head, F.lit(len(START) + 1), F.length(head))).alias("role"),
            unescape(F.substring(piece, F.length(head) + 2, F.length(piece))).alias("text"),
            F.when(mask["learn"] > 0, unescape(F.substring(piece, start, mask["learn"]))).alias("learnt"),
        )

    return apart.select(*keep, F.transform("_pieces", turn).alias("turns"))


def messages_of(rows: DataFrame) -> DataFrame:
    """One record ``conv_id, messages`` for each conversation of a table with one row for each turn.

    Messages follow ``turn``, rows without one come last; rows of the same turn follow by role and text.
    Every row becomes a message, repeated ones too.  A conversation is one training text, so it must fit into a row.
    """
    row = F.struct(F.col("turn").isNull().alias("last"), "turn", _text(F.col("role")).alias("role"), _text(F.col("text")).alias("text"))
    rows = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list(row)).alias("rows"))
    return rows.select("conv_id", F.transform("rows", lambda r: F.struct(r["role"].alias("role"), r["text"].alias("content"))).alias("messages"))


def chat_report(rows: DataFrame) -> DataFrame:
    """Format every conversation and sum up what reading the formatted texts gives back."""
    formatted = format_turns(canonical_turns(messages_of(rows), "conv_id"), "conv_id")
    back = read_turns(formatted.withColumn("formatted_chars", F.length("formatted").cast("long")), "conv_id", "formatted_chars")
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    learnt = F.array_join(F.transform("turns", lambda t: t["learnt"]), "")
    return back.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length(learnt).cast("long").alias("loss_chars"), F.sha2(learnt, 256).alias("loss_sha256"), "formatted_chars",
    )
