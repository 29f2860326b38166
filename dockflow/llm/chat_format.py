"""Conversations as training text, with a mask of what a model learns from.

A formatted conversation looks like this; a turn that follows one of the same
role joins it behind a ``more`` mark, so the original turns can be read back:

    <|turn|>user<|text|>First question<|more|>and one more<|end|><|turn|>assistant<|text|>Answer<|end|>

In texts and roles, every ``<|`` gets a backslash before its ``|`` (and one more
if backslashes stand there already), so that only real marks start with ``<|``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, MORE, END = "<|turn|>", "<|text|>", "<|more|>", "<|end|>"


def format_conversations(
    turns: DataFrame,
    conversation_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    learned_role: str = "assistant",
) -> DataFrame:
    """One row per conversation: its id, ``formatted`` and ``loss_runs``.

    ``loss_runs`` masks ``formatted``: each entry skips so many characters and
    then takes so many that count in the loss, namely the texts of
    ``learned_role``. Turns are put in order of turn, role and text, so ties and
    repeated rows keep a fixed place. Null roles and texts count as empty, null
    turns come first, and rows without a conversation id form one conversation.
    Other columns are ignored.
    """
    turn = F.struct(
        F.col(turn_col).alias("turn"), _escape(role_col).alias("role"), _escape(text_col).alias("text")
    )
    sorted_turns = turns.groupBy(F.col(conversation_col)).agg(F.array_sort(F.collect_list(turn)).alias("_turns"))
    learned = F.lit(learned_role)

    def head(t: Column, i: Column) -> Column:
        opening = F.concat(F.lit(TURN), t["role"], F.lit(TEXT))
        return (
            F.when(i == 0, opening)
            .when(F.col("_turns")[i - 1]["role"] == t["role"], F.lit(MORE))
            .otherwise(F.concat(F.lit(END), opening))
        )

    def run(t: Column, i: Column) -> Column:
        taken = F.when(t["role"] == learned, F.length(t["text"])).otherwise(0)
        return F.struct((F.length(head(t, i)) + F.length(t["text"]) - taken).alias("skip"), taken.alias("take"))

    return sorted_turns.select(
        conversation_col,
        F.concat(
            F.array_join(F.transform("_turns", lambda t, i: F.concat(head(t, i), t["text"])), ""), F.lit(END)
        ).alias("formatted"),
        F.transform("_turns", run).alias("loss_runs"),
    )


def _escape(name: str) -> Column:
    return F.regexp_replace(F.coalesce(F.col(name).cast("string"), F.lit("")), r"<(\\*)\|", r"<$1\\|")


def read_back(formatted: str | Column = "formatted", loss_runs: str | Column = "loss_runs") -> Column:
    """The turns of a formatted conversation and the text its mask takes, unescaped.

    A struct of ``turns`` (each with ``role`` and ``text``) and ``loss_text``.
    """
    formatted = F.col(formatted) if isinstance(formatted, str) else formatted
    inner = formatted.substr(F.lit(len(TURN) + 1), F.length(formatted) - len(TURN) - len(END))
    blocks = F.transform(F.split(inner, _pattern(END + TURN)), lambda block: F.split(block, _pattern(TEXT)))

    def block_turns(block: Column) -> Column:
        return F.transform(
            F.split(block[1], _pattern(MORE)), lambda text: F.struct(_plain(block[0]).alias("role"), _plain(text).alias("text"))
        )

    # Each entry of the mask covers one turn with the marks before it, so it is applied to that piece alone.
    pieces = F.split(formatted, f"(?={_pattern(MORE)}|{_pattern(END + TURN)})")
    taken = F.zip_with(pieces, loss_runs, lambda piece, run: _plain(piece.substr(run["skip"] + 1, run["take"])))
    return F.struct(F.flatten(F.transform(blocks, block_turns)).alias("turns"), F.array_join(taken, "").alias("loss_text"))


def _pattern(mark: str) -> str:
    return mark.replace("|", r"\|")


def _plain(escaped: Column) -> Column:
    return F.regexp_replace(escaped, r"<\\(\\*)\|", "<$1|")
