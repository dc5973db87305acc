"""Turn pairs of a chosen and a rejected conversation into training text.

Both conversations of a pair usually begin with the same turns.  That longest
common prefix is rendered once, as the prompt; what follows is rendered per side
as its completion, with the spans on which the loss is taken: what the assistant says.

The turns of a side are ordered, so the common prefix ends at the first turn
that only one side has.  It is found as a minimum per pair, without bringing the
turns of a pair together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<|{role}|>\n", "<|end|>\n"
# Turn numbers that one row of the result covers.
PIECE_TURNS = 1000


def _opening(turn: Column) -> Column:
    return F.replace(F.lit(OPEN), F.lit("{role}"), F.coalesce(turn["role"], F.lit("")))


def _said(turn: Column) -> Column:
    return F.concat(F.coalesce(turn["text"], F.lit("")), F.lit(CLOSE))


def _rendered(turns: str) -> Column:
    return F.array_join(F.transform(turns, lambda t: F.concat(_opening(t), _said(t))), "")


def _starts(turns: str) -> Column:
    """Where each turn begins in the rendered text."""
    size = lambda t: F.length(_opening(t)) + F.length(_said(t))
    return F.aggregate(turns, F.array(F.lit(0)), lambda at, t: F.array_append(at, F.element_at(at, -1) + size(t)))


def _spans(turns: str, starts: str, speaker: str) -> Column:
    """The spans of the rendered text that ``speaker`` says."""
    return F.array_compact(F.transform(turns, lambda t, i: F.when(t["role"] == speaker, F.struct(
        (F.get(F.col(starts), i) + F.length(_opening(t))).alias("start"), F.length(_said(t)).alias("length")))))


def format_preferences(turns: DataFrame, pair: str = "pair_id", side: str = "side",
                       turn: str = "turn", role: str = "role", text: str = "text",
                       speaker: str = "assistant") -> DataFrame:
    """Render preference pairs given as turns with ``side`` 'chosen' or 'rejected'.

    Returns a row per pair: ``pair_id``, ``piece``, ``prompt``, ``chosen``, ``chosen_loss``, ``rejected``
    and ``rejected_loss``.  The loss columns list spans (``start`` from 0, ``length``, in
    characters) of the completion beside them: the speaker's words and the end mark.
    Prompt and completion joined are the side's training text.  Pairs with turn numbers of
    ``PIECE_TURNS`` and more go on in further rows, numbered by ``piece``; turns without a
    number have a null piece, the last one.

    Turns are ordered by number, those without one last, then by role and text, nulls
    first; each counts once, and no different turn is lost.  Sides that never differ have
    empty completions, as has a missing side.  Null role and text render as empty; rows
    with another side are passed over.
    """
    on = lambda name: F.bool_or(F.col(side) == name).alias(name)
    # struct fields in the order in which turns are compared
    said = F.struct(F.isnull(turn).alias("unnumbered"), F.col(turn).alias("turn"), F.col(role).alias("role"),
                    F.col(text).alias("text")).alias("said")
    both = (turns.where(F.col(side).isin("chosen", "rejected")).select(F.col(pair).alias("pair_id"), side, said)
            .groupBy("pair_id", "said").agg(on("chosen"), on("rejected")))
    parting = both.groupBy(F.col("pair_id").alias("of")).agg(
        F.min(F.when(F.col("chosen") != F.col("rejected"), F.col("said"))).alias("parting"))
    split = both.join(parting, F.col("pair_id").eqNullSafe(F.col("of")))
    common = F.col("parting").isNull() | (F.col("said") < F.col("parting"))
    part = lambda rows, name: F.array_sort(F.collect_list(F.when(rows, F.col("said")))).alias(name)
    sides = ("chosen", "rejected")
    rows = (split.groupBy("pair_id", F.floor(F.col("said.turn") / PIECE_TURNS).alias("piece"))
            .agg(part(common, "_prompt"), *[part(~common & F.col(s), f"_{s}") for s in sides])
            .select("*", *[_starts(f"_{s}").alias(f"_{s}_starts") for s in sides]))
    completions = [(_rendered(f"_{s}").alias(s), _spans(f"_{s}", f"_{s}_starts", speaker).alias(f"{s}_loss")) for s in sides]
    return rows.select("pair_id", "piece", _rendered("_prompt").alias("prompt"), *completions[0], *completions[1])
