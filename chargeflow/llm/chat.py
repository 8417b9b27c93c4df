"""Chat formatting from a declarative template, with a loss mask.

A template names its control strings, the roles whose text is trained on, and the
turn order as a finite-state machine over roles.  Each conversation becomes one
string and a list of segments with loss flags.  Control strings inside a text are
escaped by one backslash after their first character, and one more where some
stand there already, so any text can be read back.  Everything is a DataFrame
expression.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """``open`` role ``close_role`` text ``end`` is one turn.  ``reserved`` holds more
    strings with a meaning to tokenizers.  ``follows`` maps a role, or ``start``, to
    the roles that may come next; a conversation may stop after a role in ``final``.

    No control string may be the start of another or hold its own first character
    twice."""

    open: str = "<|turn|>"
    close_role: str = "<|text|>"
    end: str = "<|end|>"
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]")
    trained: tuple[str, ...] = ("assistant",)
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "start": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})
    final: tuple[str, ...] = ("assistant",)

    @property
    def controls(self) -> tuple[str, ...]:
        return (self.open, self.close_role, self.end, *self.reserved)

    def escape(self, text: Column) -> Column:
        return F.regexp_replace(text, F.lit(self._pattern("")), F.lit(r"$1\\$2"))

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, F.lit(self._pattern(r"\\")), F.lit("$1$2"))

    def _pattern(self, dropped: str) -> str:
        """A control string's first character, ``dropped``, any backslashes and its remainder."""
        heads = "".join(sorted({re.escape(c[0]) for c in self.controls}))
        tails = "|".join(re.escape(c[1:]) for c in self.controls)
        return rf"([{heads}]){dropped}(\\*(?:{tails}))"


def format_chats(turns: DataFrame, template: ChatTemplate = ChatTemplate(), id_col: str = "conv_id",
                 turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per conversation: its id, ``formatted``, ``segments`` (text, loss) and
    ``valid_order``, whether the turn order follows the template.

    All rows are formatted, repeated ones too, in the order of turn, role and text.
    NULL roles and texts count as empty.  A conversation is one output value, so it
    has to fit into a row.  An empty table gives an empty result."""
    role, text = F.coalesce(role_col, F.lit("")), F.coalesce(text_col, F.lit(""))
    rows = turns.select(F.col(id_col), F.struct(
        F.col(turn_col).alias("turn"), role.alias("role"), text.alias("text")).alias("row"))
    chats = rows.groupBy(id_col).agg(F.array_sort(F.collect_list("row")).alias("rows"))

    def segments(row: Column) -> Column:
        def part(text: Column, loss: Column) -> Column:
            return F.struct(text.alias("text"), loss.alias("loss"))
        head = F.concat(F.lit(template.open), template.escape(row["role"]), F.lit(template.close_role))
        return F.array(part(head, F.lit(False)),
                       part(template.escape(row["text"]), row["role"].isin(*template.trained)),
                       part(F.lit(template.end), F.lit(False)))

    allowed = [f"{a}>{b}" for a, following in template.follows.items() for b in following]
    last = F.aggregate(
        "rows", F.lit("start"),
        lambda state, row: F.when(F.concat(state, F.lit(">"), row["role"]).isin(*allowed), row["role"])
        .otherwise(F.lit("out of order")))
    chats = chats.select(id_col, F.flatten(F.transform("rows", segments)).alias("segments"),
                         last.isin(*template.final).alias("valid_order"))
    return chats.select(id_col, F.array_join("segments.text", "").alias("formatted"), "segments", "valid_order")


def read_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """The (role, text) turns of a formatted conversation, as they were before formatting."""
    first, middle, end = (re.escape(s) for s in (template.open, template.close_role, template.end))
    pattern = F.lit(f"(?s){first}(.*?){middle}(.*?){end}")
    roles, texts = (F.regexp_extract_all(formatted, pattern, F.lit(k)) for k in (1, 2))
    return F.transform(F.arrays_zip(roles.alias("role"), texts.alias("text")), lambda t: F.struct(
        template.unescape(t["role"]).alias("role"), template.unescape(t["text"]).alias("text")))


def trained_text(segments: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """All text under the loss mask, in order, with control strings as they were."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]),
                                    lambda s: template.unescape(s["text"])), "")


def chat_digests(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Digests of every conversation as read back from its formatted form, to compare
    with the source: its turns, the text under the loss mask, and the length."""
    chats = format_chats(turns, template)
    chats = chats.select("conv_id", "formatted", "valid_order", read_turns(F.col("formatted"), template).alias("t"),
                         trained_text(F.col("segments"), template).alias("loss"))
    said = F.array_join(F.transform("t", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return chats.select(
        "conv_id", F.size("t").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"), "valid_order")
