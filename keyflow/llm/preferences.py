"""Preference pairs as one prompt and two completions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _turns(side: str) -> Column:
    """The turns of one conversation in order, as (role, text)."""
    rows = F.collect_list(F.when(F.col("side") == side, F.struct("turn", "role", "text")))
    return F.transform(F.sort_array(rows), lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))


def _pieces(turns: Column) -> Column:
    """Each turn as a header that is not trained and a body that is if the assistant says it."""
    return F.flatten(
        F.transform(
            turns,
            lambda t: F.array(
                F.struct(F.concat(F.lit("<|"), t["role"], F.lit("|>\n")).alias("text"), F.lit(False).alias("trained")),
                F.struct(F.concat(t["text"], F.lit("<|end|>\n")).alias("text"), (t["role"] == "assistant").alias("trained")),
            ),
        )
    )


def preference_examples(turns: DataFrame, pair_col: str = "pair_id", side_col: str = "side", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """Format pairs of conversations, of which one was chosen and one rejected.

    ``turns`` has one row for each turn, with ``side`` chosen or rejected. The
    turns that both begin with, alike in role and text, are rendered once as
    ``prompt``; ``chosen`` and ``rejected`` hold what follows, as pieces
    (text, trained) whose texts join to the completion. Only what the assistant
    says is trained; ``shared_turns`` counts the turns of the prompt.

    Turns are ordered by number, then role and text, so ties have one order. A
    null role counts as user and a null text as empty; rows of another side,
    or without a pair id, are left out. A side without turns has no pieces,
    nor have two equal conversations. Markers within a text are broken up by a
    space, so that no text can end its turn."""
    text = F.replace(F.coalesce(F.col(text_col).cast("string"), F.lit("")), F.lit("<|"), F.lit("< |"))
    rows = turns.select(
        F.col(pair_col).alias("pair"), F.col(side_col).alias("side"), F.col(turn_col).alias("turn"), F.coalesce(F.col(role_col), F.lit("user")).alias("role"), text.alias("text")
    ).where("pair is not null and side in ('chosen', 'rejected')")
    both = rows.groupBy("pair").agg(_turns("chosen").alias("a"), _turns("rejected").alias("b"))
    differs = F.array_position(F.zip_with("a", "b", lambda x, y: x.eqNullSafe(y)), False)
    both = both.withColumn("n", F.when(differs > 0, differs - 1).otherwise(F.size("a")).cast("int"))
    rest = {side: _pieces(F.slice(side, F.col("n") + 1, F.size(side))) for side in "ab"}
    return both.select(
        F.col("pair").alias(pair_col),
        F.array_join(F.transform(_pieces(F.slice("a", 1, F.col("n"))), lambda p: p["text"]), "").alias("prompt"),
        rest["a"].alias("chosen"),
        rest["b"].alias("rejected"),
        F.col("n").alias("shared_turns"),
    )
