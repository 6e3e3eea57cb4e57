"""Turn conversations of different layouts into one marked-up text with a loss mask.

Chat data comes as prompt and response, as instruction, input and output, or as lists of
messages with differently named fields. A ``Layout`` states declaratively which field
paths hold which turns. Every record's own layout is recognised by its schema
fingerprint: the hash of the nested field paths that hold a value. The fingerprint
selects the layout that turns the record into canonical (role, text) turns.

The template writes each turn as ``<|im_start|>role<|im_sep|>text<|im_end|>``. Control
strings inside roles and texts, this template's and other common ones, are quoted with a
zero-width space after their first character. One that is already quoted gets another
zero-width space, so taking one away restores every text exactly.

Defined cases: fields that no layout names are ignored, whatever they are called; a
record whose paths fit no layout has null turns and a null text; a null role or text
inside a message is empty; an empty list of messages gives an empty text.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
QUOTE = "​"
#: Control strings of this and other common chat templates, without their first character.
CONTROL_TAILS = (
    r"\|[a-z0-9_]+\|>", "/?s>", r"/?INST\]", "/?SYS>>", "/?bos>", "/?eos>", "/?pad>", "/?unk>",
    "start_of_turn>", "end_of_turn>",
)
CONTROL = r"([<\[])(" + QUOTE + "*)(" + "|".join(CONTROL_TAILS) + ")"
QUOTED = r"([<\[])" + QUOTE + "(" + QUOTE + "*)(" + "|".join(CONTROL_TAILS) + ")"


@dataclass(frozen=True)
class Layout:
    """Where a kind of record keeps its turns.

    Either ``messages`` names a list of structs and its role and text fields, or
    ``turns`` lists (role, field paths); the texts of one turn's fields are joined by an
    empty line. Paths in ``optional`` may be missing.
    """

    name: str
    turns: tuple[tuple[str, tuple[str, ...]], ...] = ()
    messages: tuple[str, str, str] | None = None
    optional: tuple[str, ...] = ()

    def paths(self) -> list[str]:
        if self.messages:
            listed, role, text = self.messages
            return [f"{listed}[].{role}", f"{listed}[].{text}"]
        return [path for _, paths in self.turns for path in paths]


#: Common layouts of chat and instruction data.
LAYOUTS = (
    Layout("messages", messages=("messages", "role", "content")),
    Layout("conversations", messages=("conversations", "from", "value")),
    Layout("prompt-response", turns=(("system", ("system",)), ("user", ("prompt",)), ("assistant", ("response",))),
           optional=("system",)),
    Layout("prompt-completion", turns=(("user", ("prompt",)), ("assistant", ("completion",)))),
    Layout("instruction", turns=(("user", ("instruction", "input")), ("assistant", ("output",))), optional=("input",)),
)
#: Roles by the names other layouts give them.
ROLE_NAMES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}


def _fingerprint(paths: list[str]) -> int:
    value = xxhash.xxh64_intdigest("\n".join(sorted(paths)), 42)
    return value - (1 << 64) if value >= 1 << 63 else value


def _field(schema: T.StructType, path: str) -> T.DataType | None:
    """Type of a field path in ``schema``, or None where the data has no such field."""
    kind: T.DataType = schema
    for part in path.split("."):
        if isinstance(kind, T.ArrayType):
            kind = kind.elementType
        name = part.removesuffix("[]")
        if not isinstance(kind, T.StructType) or name not in kind.names:
            return None
        kind = kind[name].dataType
        if part.endswith("[]") and not isinstance(kind, T.ArrayType):
            return None
    return kind


def _present(path: str) -> Column:
    """Whether a record holds a value at the path; a list counts as soon as it is there."""
    return F.col(path.split("[]")[0]).isNotNull()


def schema_fingerprint(schema: T.StructType, layouts: tuple[Layout, ...] = LAYOUTS) -> Column:
    """Hash of the sorted field paths that hold a value, among all paths the layouts know."""
    known = sorted({p for layout in layouts for p in layout.paths() if _field(schema, p) is not None})
    return F.xxhash64(F.concat_ws("\n", *[F.when(_present(p), F.lit(p)) for p in known]))


def _turn(role: Column, text: Column) -> Column:
    return F.struct(F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))


def _turns(layout: Layout) -> Column:
    if layout.messages:
        listed, role, text = layout.messages
        names = F.create_map(*[F.lit(x) for pair in ROLE_NAMES.items() for x in pair])
        return F.transform(
            F.col(listed),
            lambda m: _turn(F.coalesce(F.try_element_at(names, F.coalesce(m[role], F.lit(""))), m[role]), m[text]),
        )
    made = [
        F.when(F.coalesce(*[F.col(p) for p in paths]).isNotNull(),
               _turn(F.lit(role), F.concat_ws("\n\n", *[F.col(p) for p in paths])))
        for role, paths in layout.turns
    ]
    return F.filter(F.array(*made), lambda t: t.isNotNull())


def canonical_turns(records: DataFrame, layouts: tuple[Layout, ...] = LAYOUTS) -> Column:
    """The record's turns, array<struct<role, text>>, by the layout its fingerprint selects."""
    schema, chosen = records.schema, F.lit(None).cast("array<struct<role:string,text:string>>")
    found = schema_fingerprint(schema, layouts)
    for layout in reversed(layouts):
        there = {p for p in layout.paths() if _field(schema, p) is not None}
        if set(layout.paths()) - there - set(layout.optional):
            continue
        usable = Layout(
            layout.name,
            tuple((role, tuple(p for p in paths if p in there)) for role, paths in layout.turns if there & set(paths)),
            layout.messages,
        )
        needed, spare = sorted(there - set(layout.optional)), sorted(there & set(layout.optional))
        prints = [_fingerprint([*needed, *some]) for n in range(len(spare) + 1) for some in combinations(spare, n)]
        chosen = F.when(found.isin(prints), _turns(usable)).otherwise(chosen)
    return chosen


def quote(text: Column) -> Column:
    """The text with its control strings made harmless."""
    return F.regexp_replace(text, CONTROL, f"$1$2{QUOTE}$3")


def unquote(text: Column) -> Column:
    """The text as it was before ``quote``."""
    return F.regexp_replace(text, QUOTED, "$1$2$3")


def format_turns(turns: Column) -> Column:
    """The conversation as one text."""
    each = F.transform(
        turns, lambda t: F.concat(F.lit(START), quote(t["role"]), F.lit(SEPARATOR), quote(t["text"]), F.lit(END))
    )
    return F.array_join(each, "")


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, exactly as they were before formatting."""
    marked = F.filter(F.split(formatted, r"<\|im_end\|>", -1), lambda part: part != "")
    parts = F.transform(marked, lambda part: F.split(F.substring(part, len(START) + 1, 1 << 30), r"<\|im_sep\|>", -1))
    return F.transform(parts, lambda p: F.struct(unquote(p[0]).alias("role"), unquote(p[1]).alias("text")))


def loss_spans(turns: Column, role: str = "assistant") -> Column:
    """Where the texts of ``role`` stand in the formatted conversation: array<struct<start, length>>, in characters."""
    empty = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))

    def add(state: Column, turn: Column) -> Column:
        start = state["at"] + len(START) + F.length(quote(turn["role"])) + len(SEPARATOR)
        length = F.length(quote(turn["text"]))
        span = F.struct(start.alias("start"), length.alias("length"))
        spans = F.when(turn["role"] == role, F.array_append(state["spans"], span)).otherwise(state["spans"])
        return F.struct((start + length + len(END)).alias("at"), spans.alias("spans"))

    return F.aggregate(turns, empty, add, lambda state: state["spans"])


def masked_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, unquoted, with nothing between the spans."""
    return F.array_join(
        F.transform(spans, lambda s: unquote(F.substring(formatted, s["start"] + 1, s["length"]))), ""
    )


def gather_messages(turns: DataFrame) -> DataFrame:
    """One record per conversation, (conv_id, messages), from one row per turn (conv_id, turn, role, text).

    Messages are in the order of ``turn``, null turns first and ties by role and text.
    A conversation is one training example, so its turns meet in one row by design.
    """
    rows = F.sort_array(F.collect_list(F.struct("turn", "role", "text")))
    return turns.groupBy("conv_id").agg(
        F.transform(rows, lambda r: F.struct(r["role"].alias("role"), r["text"].alias("content"))).alias("messages")
    )


def format_conversations(records: DataFrame) -> DataFrame:
    """conv_id, the formatted text and its loss spans, for records of any known layout."""
    turned = records.select("conv_id", canonical_turns(records).alias("turns"))
    return turned.select("conv_id", format_turns(F.col("turns")).alias("formatted"), loss_spans(F.col("turns")).alias("loss_spans"))


def digest(formatted: DataFrame) -> DataFrame:
    """Per conversation, read back from its formatted text: counts and digests of turns and of the text under the mask."""
    turns = read_turns(F.col("formatted"))
    return formatted.select(
        "conv_id", "formatted", turns.alias("turns"), masked_text(F.col("formatted"), F.col("loss_spans")).alias("loss")
    ).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""), 256)
        .alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
