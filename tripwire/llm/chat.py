"""Chat conversations as training text: turn order, markers and a loss mask.

A template states declaratively how turns are marked, which roles are trained
on and which role may follow which. Conversations become a list of segments,
each with a flag that says whether the loss counts there. Control strings inside
texts are broken by a backslash after their first character, which is undone
exactly on reading back, so no text can pass for a marker.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """Each turn is written as start, role, middle, text, end."""

    start: str = "<|start|>"
    middle: str = "<|message|>"
    end: str = "<|end|>"
    loss_roles: tuple[str, ...] = ("assistant",)
    #: Markers of other common templates, which texts may not contain either.
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>",
                                 "<|im_start|>", "<|im_end|>", "<|endoftext|>")
    #: The roles that may follow each state; "" is the state before the first turn.
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})
    final: tuple[str, ...] = ("assistant",)

    @property
    def controls(self) -> tuple[str, ...]:
        return (self.start, self.middle, self.end, *self.reserved)

    def escape(self, text: Column) -> Column:
        controls = "|".join(map(re.escape, self.controls))
        return F.regexp_replace(text, rf"(?s)(\\|(?={controls}).)", r"$1\\")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_conversations(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """One row per conversation of ``turns(conv_id, turn, role, text)``.

    Returns ``conv_id``, ``valid`` (the roles follow the template's order and end
    in a final state), ``bad_turn`` (place of the first turn out of order, from
    0, or null) and ``segments``, an array of (``text``, ``loss``) whose texts in
    sequence are the training text. Conversations out of order are formatted too
    and left to the caller.

    A null role or text counts as empty. Turns are ordered by ``turn``, ties by
    role and text, null first; repeated rows are repeated turns. Rows without
    ``conv_id`` form one conversation. An empty table gives an empty result, and
    other columns are ignored.
    """
    rows = turns.select("conv_id", F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")).alias("t"))
    held = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))
    allowed = F.array(*[F.lit(f"{a}\n{b}") for a, after in template.follows.items() for b in after])
    previous = F.concat(F.array(F.lit("")), F.expr("turns.role"))
    steps = F.zip_with(previous, F.expr("turns.role"), lambda a, b: F.when(
        b.isNotNull(), ~F.array_contains(allowed, F.concat(a, F.lit("\n"), b))).otherwise(False))
    bad = F.array_position(steps, F.lit(True))

    def segments(t: Column) -> Column:
        head = F.concat(F.lit(template.start), template.escape(t["role"]), F.lit(template.middle))
        part = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
        return F.array(part(head, F.lit(False)),
                       part(template.escape(t["text"]), t["role"].isin(*template.loss_roles)),
                       part(F.lit(template.end), F.lit(False)))

    return held.select(
        "conv_id",
        ((bad == 0) & F.element_at("turns", -1)["role"].isin(*template.final)).alias("valid"),
        F.when(bad > 0, bad - 1).alias("bad_turn"),
        F.flatten(F.transform("turns", segments)).alias("segments"))


def read_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """The turns in a training text, as an array of (``role``, ``text``)."""
    turns = F.split(formatted, re.escape(template.end))

    def turn(part: Column) -> Column:
        body = F.split(part, re.escape(template.middle), 2)
        return F.struct(template.unescape(F.substr(body[0], F.lit(len(template.start) + 1))).alias("role"),
                        template.unescape(body[1]).alias("text"))
    return F.transform(F.slice(turns, F.lit(1), F.size(turns) - 1), turn)


def conversation_digests(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Formats conversations and describes what is read back from the result.

    ``turns_sha256`` is over role and text of each turn, each followed by a line
    break; ``loss_sha256`` over all text that counts for the loss.
    """
    done = format_conversations(turns, template).select(
        "conv_id", "valid", F.array_join("segments.text", "").alias("formatted"),
        template.unescape(F.array_join(F.transform(
            F.filter("segments", lambda s: s["loss"]), lambda s: s["text"]), "")).alias("loss"))
    back = done.withColumn("turns", read_turns(F.col("formatted"), template))
    whole = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(whole, 256).alias("turns_sha256"),
        F.char_length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"), "valid")
