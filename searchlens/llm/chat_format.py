"""Chat transcripts as training text with a loss mask, from a declarative template."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import without

# Inside texts and role names the characters of the markers are written as two
# characters each. No "<" or ">" is left, so a text can never end or open a turn.
_ESCAPES = [("\\", "\\b"), ("<", "\\l"), (">", "\\g")]


@dataclass(frozen=True)
class ChatTemplate:
    """How turns are written, who may follow whom, and whose text is trained on.

    ``moves`` lists the allowed steps of the state machine over roles, from the role
    before ("" at the start) to the next one; ``may_end`` lists the roles after which
    a conversation may stop. Markers must start with "<" and end with ">" or ">\\n".
    """

    open_before_role: str = "<turn "
    open_after_role: str = ">\n"
    close: str = "</turn>\n"
    moves: tuple[tuple[str, str], ...] = (
        ("", "system"),
        ("", "user"),
        ("system", "user"),
        ("user", "assistant"),
        ("assistant", "user"),
    )
    may_end: tuple[str, ...] = ("assistant",)
    loss_roles: tuple[str, ...] = ("assistant",)


DEFAULT_TEMPLATE = ChatTemplate()


def escape(text: Column) -> Column:
    for plain, coded in _ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(coded))
    return text


def unescape(text: Column) -> Column:
    for plain, coded in reversed(_ESCAPES):
        text = F.replace(text, F.lit(coded), F.lit(plain))
    return text


def _first_wrong_turn(turns: Column, template: ChatTemplate) -> Column:
    """Run the state machine over the roles; the index of the first turn out of order, else NULL."""
    allowed = F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b")) for a, b in template.moves])
    start = F.struct(F.lit("").alias("role"), F.lit(0).alias("at"), F.lit(None).cast("int").alias("wrong"))

    def step(state: Column, turn: Column) -> Column:
        fits = F.array_contains(allowed, F.struct(state["role"].alias("a"), turn["role"].alias("b")))
        return F.struct(
            turn["role"].alias("role"),
            (state["at"] + 1).alias("at"),
            F.when(state["wrong"].isNull() & ~fits, state["at"]).otherwise(state["wrong"]).alias("wrong"),
        )

    def finish(state: Column) -> Column:
        ended = state["role"].isin(*template.may_end)
        return F.coalesce(state["wrong"], F.when(~ended, state["at"]))

    return F.aggregate(turns, start, step, finish)


def format_chats(turns: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE) -> DataFrame:
    """One row per conversation: ``conv_id``, ``segments``, ``wrong_turn``, ``valid``.

    ``turns`` has conv_id, turn, role and text. ``segments`` is an array of (text, loss):
    joined, the texts are the training text; ``loss`` marks the parts to train on.
    ``wrong_turn`` is the index of the first turn that the template's order forbids (the
    number of turns if the end comes too early), NULL if ``valid``. Conversations out of
    order are formatted too; filter on ``valid`` to leave them out.

    * NULL text or role is empty. An unknown role is written, but out of order.
    * Turns are ordered by ``turn`` (NULL first); ties by role and text. Repeated rows
      are repeated turns.
    * Rows without a conversation id form one conversation with a NULL id.
    * Other columns are ignored.
    """
    turn = F.struct(
        F.col("turn"),
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    chats = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))

    def write(t: Column) -> Column:
        head = F.concat(F.lit(template.open_before_role), escape(t["role"]), F.lit(template.open_after_role))
        return F.array(
            F.struct(head.alias("text"), F.lit(False).alias("loss")),
            F.struct(escape(t["text"]).alias("text"), t["role"].isin(*template.loss_roles).alias("loss")),
            F.struct(F.lit(template.close).alias("text"), F.lit(False).alias("loss")),
        )

    wrong = _first_wrong_turn(F.col("turns"), template)
    return chats.select(
        "conv_id",
        F.flatten(F.transform("turns", write)).alias("segments"),
        wrong.alias("wrong_turn"),
    ).withColumn("valid", F.col("wrong_turn").isNull())


def read_chats(formatted: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE) -> DataFrame:
    """Recover from ``segments`` alone what was written.

    Adds ``formatted`` (the training text), ``turns`` (array of role and text, parsed from
    that text by the template's markers) and ``loss_text`` (all text under the loss mask,
    unescaped). Input columns of these names are replaced.
    """
    formatted = without(formatted, "formatted", "turns", "loss_text")
    text = F.array_join(F.transform("segments", lambda s: s["text"]), "")

    def parse(written: Column) -> Column:
        body = F.substr(written, F.lit(len(template.open_before_role) + 1))
        role = F.substring_index(body, template.open_after_role, 1)
        said = F.substr(body, F.length(role) + len(template.open_after_role) + 1)
        return F.struct(unescape(role).alias("role"), unescape(said).alias("text"))

    # The mark is literal text, whatever its characters mean in a pattern.
    written = F.filter(F.split("formatted", rf"\Q{template.close}\E"), lambda t: t != "")
    trained = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"]))
    return formatted.withColumn("formatted", text).select(
        "*", F.transform(written, parse).alias("turns"), F.array_join(trained, "").alias("loss_text")
    )
